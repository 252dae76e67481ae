import pytest
from pyspark.sql import functions as F

from hourlake import schemas
from hourlake.functions import readings
from hourlake.operators import hourly as hourly_ops
from hourlake.operators import reports
from hourlake.plans import jobs
from brute_force import Model
from helpers import assert_same_rows, rows_of

NAMES = [n for n in schemas.HOURLY_TABLE_NAMES if n != "fetched_at"]


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_hourly_table_matches_model(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    out = jobs.hourly_table(spark, folder)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schemas.HOURLY_TABLE]
    assert out.select("fetched_at").distinct().count() == 1
    expected = [tuple(r[c] for c in NAMES) for r in Model(folder).hourly_table()]
    assert_same_rows(rows_of(out, NAMES), expected)


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_daily_summary_matches_model(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    model = Model(folder)
    out = jobs.daily_summary(spark, folder)
    assert tuple(out.columns) == schemas.DAILY_SUMMARY_NAMES
    assert_same_rows(rows_of(out), model.daily_summary(model.hourly_table()), ordered=True)


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_extreme_moments_matches_model(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    model = Model(folder)
    out = jobs.extreme_moments(spark, folder)
    assert_same_rows(rows_of(out), model.extreme_moments(model.hourly_table()), ordered=True)


def test_extreme_moments_plans_a_top_k(spark, data_dir):
    plan = jobs.extreme_moments(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_heat_index_edges(spark):
    rows = [(27.0, 40.0, 26.9), (32.0, 70.0, 40.4), (26.95, 90.0, 26.95), (35.0, 39.9, 35.0),
            (30.0, None, 30.0), (None, 80.0, None)]
    df = spark.createDataFrame(rows, "t double, r double, expected double")
    got = df.select(readings.heat_index(F.col("t"), F.col("r")).alias("h"), "expected").collect()
    for g in got:
        assert g["h"] == g["expected"]


def test_severe_flag_edges(spark):
    df = spark.createDataFrame([(64,), (65,), (99,), (100,), (None,)], "c long")
    got = [r[0] for r in df.select(readings.severe_flag(F.col("c"))).collect()]
    assert got == [False, True, True, False, False]


def test_deviation_edges(spark):
    df = spark.createDataFrame([("A", 1, 10.0), ("A", 2, 11.0), ("A", 3, 13.0), ("A", 4, None)],
                               "city_name string, i int, temperature_2m double")
    df = df.withColumn("date", F.lit("2026-03-04").cast("date"))
    got = {r["i"]: r["temp_deviation_from_daily_mean"]
           for r in hourly_ops.with_daily_deviation(df).collect()}
    assert got == {1: -1.33, 2: -0.33, 3: 1.67, 4: None}


def test_deviation_ties_round_half_to_even(spark):
    # Mean 10.125: deviations -0.125 and 0.125 are exact ties at two places.
    vals = [10.0, 10.25, 10.0, 10.25]
    df = spark.createDataFrame([("A", i, v) for i, v in enumerate(vals)], "city_name string, i int, temperature_2m double")
    df = df.withColumn("date", F.lit("2026-03-04").cast("date"))
    got = sorted(r["temp_deviation_from_daily_mean"] for r in hourly_ops.with_daily_deviation(df).collect())
    assert got == [-0.12, -0.12, 0.12, 0.12]


def test_extreme_filter_is_strict_and_keeps_severe_nulls(spark):
    rows = [("A", False, 50.0, 5.0), ("B", True, None, None), ("C", False, 50.1, None)]
    df = spark.createDataFrame(rows, "city_name string, is_severe_weather boolean, wind_gusts_10m double, precipitation double")
    assert sorted(r[0] for r in reports.extreme_filter(df).collect()) == ["B", "C"]


def test_coercion_of_elements(spark):
    texts = ["1.5", "x", None, "2.5", "NaN", "", "-", "n/a", "65.0", "65.5", "1e2", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(readings.read_measure(F.col("t")).alias("m"), readings.read_code(F.col("t")).alias("c")).collect()
    assert [r["m"] for r in got] == [1.5, None, None, 2.5, None, None, None, None, 65.0, 65.5, 100.0, None]
    assert [r["c"] for r in got] == [None, None, None, None, None, None, None, None, 65, None, 100, None]


def _readings(spark, temperatures):
    """Made-up rows of one location-day with these temperatures."""
    rows = [("Testville", t) for t in temperatures]
    df = spark.createDataFrame(rows, "city_name string, temperature_2m double")
    others = {c: F.lit(None).cast("double") for c in ("relative_humidity_2m", "precipitation", "wind_speed_10m", "wind_gusts_10m", "heat_index")}
    return df.withColumns({"date": F.lit("2026-03-04").cast("date"), "is_severe_weather": F.lit(False), **others})


@pytest.mark.parametrize(("temperatures", "mean", "low", "high", "span"), [
    ([1e13, 10.0], 5000000000005.0, 10.0, 1e13, 9999999999990.0),
    ([9e12, 9e12], 9e12, 9e12, 9e12, 0.0),
    ([0.0499999999], 0.0, 0.0, 0.0, 0.0),
    ([0.05, 0.05], 0.1, 0.1, 0.1, 0.0),
    ([-0.1, 0.25, None], 0.1, -0.1, 0.3, 0.4),
])
def test_summary_of_any_magnitude(spark, temperatures, mean, low, high, span):
    r = reports.daily_summary(_readings(spark, temperatures)).first()
    assert (r.avg_temp_c, r.min_temp_c, r.max_temp_c, r.temp_range_c) == (mean, low, high, span)


def test_deviation_of_any_magnitude(spark):
    rows = hourly_ops.with_daily_deviation(_readings(spark, [5e12, 1.0, 2.0, None]))
    found = {r.temperature_2m: r.temp_deviation_from_daily_mean for r in rows.collect()}
    assert found[None] is None and found[5e12] > 3.3e12 and found[1.0] < -1.6e12


def test_summary_of_one_run(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    model = Model(folder)
    rows = model.hourly_table()
    scheduled = {r["run_id"] for r in model.fetch_runs}
    newest = max(r["run_id"] for r in rows if r["run_id"] in scheduled)
    expected = model.daily_summary([r for r in rows if r["run_id"] == newest])
    assert_same_rows(rows_of(jobs.daily_summary_by_run(spark, folder)), expected, ordered=True)
    assert_same_rows(rows_of(jobs.daily_summary_by_run(spark, folder, newest)), expected, ordered=True)
    assert jobs.daily_summary_by_run(spark, folder, 1).count() == 0
