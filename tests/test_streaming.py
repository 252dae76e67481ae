import pyarrow.parquet as pq
import pytest

from hourlake import schemas, session
from hourlake.plans import jobs
from hourlake.plans.area import LandingArea
from hourlake.plans.stores import CurrentReadingsStore
from hourlake.sources.tables import Inputs, requested_variables
from hourlake.streaming import jobs as stream_jobs
from hourlake.streaming.payload_stream import payload_stream, read_batch_folders
from helpers import assert_same_rows, rows_of


def _split_landing(spark, folder, parts=3):
    """Copy the payloads into `parts` files in landing order, so a stream sees
    several arrivals, with a delivery copy of an early payload in a later file."""
    target = session.new_work_dir(spark, "test_landing")
    table = pq.read_table(f"{folder}/payloads.parquet")
    n = table.num_rows
    import os
    os.makedirs(target)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, 1)])
        path = f"{target}/part-{i}.parquet"
        files.append((path, chunk))
    return target, files


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stream_hourly_table_resumes_without_loss_or_repeats(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    inputs = Inputs.from_folder(spark, folder)
    variables = requested_variables(inputs.hourly_variables)
    landing, files = _split_landing(spark, folder)
    table, checkpoint = f"{landing}-out", f"{landing}-ckpt"
    for path, chunk in files:
        pq.write_table(chunk, path)
        stream_jobs.start_hourly_table(payload_stream(spark, landing, max_files_per_trigger=1),
                                       inputs.locations, variables, table, checkpoint)
    got = read_batch_folders(spark, table, None)
    batch = jobs.hourly_table(spark, folder).drop("temp_deviation_from_daily_mean", "fetched_at")
    names = [c for c in schemas.STREAM_HOURLY_NAMES if c != "fetched_at"]
    assert_same_rows(rows_of(got, names), rows_of(batch, names))


def test_stream_latest_readings_matches_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    inputs = Inputs.from_folder(spark, folder)
    variables = requested_variables(inputs.hourly_variables)
    landing, files = _split_landing(spark, folder)
    store = CurrentReadingsStore(spark, f"{landing}-store")
    checkpoint = f"{landing}-ckpt"
    for path, chunk in files:
        pq.write_table(chunk, path)
        stream_jobs.start_latest_readings(payload_stream(spark, landing), inputs.locations, variables,
                                          store, checkpoint)
    assert_same_rows(rows_of(store.table()), rows_of(jobs.latest_readings(spark, folder)))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("stream_name,batch_name", [
    ("stream_payload_rejects", "payload_rejects"),
    ("stream_fetch_summary", "fetch_summary"),
    ("stream_daily_summary_latest", "daily_summary_latest"),
    ("stream_latest_readings", "latest_readings"),
])
def test_stream_entry_points_match_batch(spark, data_dir, stream_name, batch_name, name):
    folder = f"{data_dir}/{name}"
    got = getattr(stream_jobs, stream_name)(spark, folder)
    want = getattr(jobs, batch_name)(spark, folder)
    assert_same_rows(rows_of(got, want.columns), rows_of(want))


def test_watermarked_summary_emits_each_day_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = stream_jobs.stream_daily_summary_watermarked(spark, folder)
    got = rows_of(out, schemas.DAILY_SUMMARY_NAMES)
    # All payloads arrive in one batch, so every day that the watermark has passed is complete.
    whole = {tuple(r) for r in rows_of(jobs.daily_summary(spark, folder))}
    assert got and len({r[:2] for r in got}) == len(got) and set(got) <= whole


@pytest.mark.parametrize("name", ["stream_hourly_table", "stream_payload_rejects", "stream_fetch_summary", "stream_daily_summary_watermarked"])
def test_second_call_goes_on_and_repeats_nothing(spark, data_dir, name):
    first, second = (rows_of(getattr(stream_jobs, name)(spark, f"{data_dir}/sf0.001")) for _ in range(2))
    assert_same_rows(first, second)


def test_second_run_history_repeats_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = rows_of(jobs.run_history(spark, folder))
    assert_same_rows(rows_of(jobs.run_history(spark, folder)), first)
    stored = session.table_or_none(spark, f"{LandingArea(spark, folder).home}/run_history")
    assert stored.count() == len(first)
