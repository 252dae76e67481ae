import pytest
from pyspark.sql import functions as F

from hourlake import session
from hourlake.operators import hourly as hourly_ops
from hourlake.plans import jobs, refresh
from hourlake.plans.context import WeatherRun
from hourlake.plans.publish import VersionedTable
from brute_force import Model


def _busiest_run(run):
    return (run.landed.filter(F.col("run_id").isNotNull()).groupBy("run_id").count()
            .orderBy(F.col("count").desc(), "run_id").first()["run_id"])


def _target(spark):
    return VersionedTable(spark, session.new_work_dir(spark, "test_published"))


def _run_refresh(spark, run, run_id, target, decoded=None, locations=None):
    decoded = decoded if decoded is not None else run.decoded.filter(F.col("run_id") == run_id)
    return refresh.refresh(decoded, locations if locations is not None else run.inputs.locations,
                           run.variables, run_id, target, session.new_work_dir(spark, "q"),
                           hourly_ops.run_instant())


def test_refresh_publishes_and_is_idempotent(spark, data_dir):
    run = WeatherRun(spark, f"{data_dir}/sf0.001")
    run_id = _busiest_run(run)
    target = _target(spark)
    first = _run_refresh(spark, run, run_id, target)
    assert first.published and first.rows_sent > 0 and first.rows_stored == first.rows_sent
    assert first.attempted == first.succeeded + first.failed
    second = _run_refresh(spark, run, run_id, target)
    assert second.rows_stored == first.rows_stored
    assert target.read().count() == first.rows_sent


def test_empty_run_keeps_previous_table(spark, data_dir):
    run = WeatherRun(spark, f"{data_dir}/sf0.001")
    run_id = _busiest_run(run)
    target = _target(spark)
    good = _run_refresh(spark, run, run_id, target)
    empty = run.decoded.filter(F.lit(False))
    report = _run_refresh(spark, run, run_id, target, decoded=empty)
    assert not report.published and report.rows_sent == 0
    assert report.rows_stored == good.rows_stored


def test_null_required_column_rejects_load(spark, data_dir):
    run = WeatherRun(spark, f"{data_dir}/sf0.001")
    run_id = _busiest_run(run)
    target = _target(spark)
    good = _run_refresh(spark, run, run_id, target)
    # A location table with a missing latitude, made up for the test.
    bad_locations = run.inputs.locations.withColumn("latitude", F.lit(None).cast("double"))
    report = _run_refresh(spark, run, run_id, target, locations=bad_locations)
    assert report.rows_sent > 0 and not report.published
    assert report.rows_stored == good.rows_stored
    assert target.read().filter(F.col("latitude").isNull()).count() == 0


def test_refresh_run_entry_point(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    model = Model(folder)
    newest = max(r["run_id"] for r in model.fetch_runs)
    payloads = [p for p in model.decoded if p["run_id"] == newest]
    rows = sum(r["run_id"] == newest for r in model.readings())
    [report] = jobs.refresh_run(spark, folder).collect()
    fetched = sum(p["fetched"] for p in payloads)
    assert tuple(report)[:5] == (newest, len(payloads), fetched, len(payloads) - fetched, rows)
    assert report["published"] == (rows > 0) and (not rows or report["rows_stored"] == rows)


def test_only_a_missing_path_means_no_table(spark, tmp_path):
    assert session.table_or_none(spark, f"{tmp_path}/nothing") is None
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        session.table_or_none(spark, str(broken))
