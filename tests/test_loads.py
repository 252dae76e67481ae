"""Incremental loads, backfills, repaired readings and reports by date against the plain model."""

import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from hourlake import session
from hourlake.plans import jobs
from hourlake.plans.stores import CurrentReadingsStore
from brute_force import MEASURES, Model, days
from helpers import assert_same_rows, rows_of

VALUES = (*MEASURES, "weather_code")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    m = Model(folder)
    return folder, m, m.current()


def source(r):
    return r["requested_at"], r["payload_id"], r["position"]


def newest(rows, table=None):
    """The newest reading of each location-hour, on top of ``table``."""
    table = dict(table or {})
    for r in rows:
        key = r["city_name"], r["timestamp"]
        if key not in table or source(r) > source(table[key]):
            table[key] = r
    return table


def loads(m):
    """Expected log: one load after the other."""
    by_day, by_payload = defaultdict(list), defaultdict(list)
    for r in m.readings():
        by_payload[r["payload_id"]].append(r)
    for p in m.payloads:
        by_day[p["landed_at"].date()].append(p["payload_id"])
    table, log = {}, []
    for day, payloads in sorted(by_day.items()):
        after = newest([r for p in payloads for r in by_payload[p]], table)
        added = [k for k in after if k not in table]
        changed = [k for k in after if k in table and any(after[k][c] != table[k][c] for c in VALUES)]
        table = after
        log.append((day, len(payloads), len(added), len(changed), len({(c, t.date()) for c, t in added + changed}), len(table)))
    return log


def test_incremental_load(spark, case):
    folder, m, current = case
    expected = loads(m)
    path = session.new_work_dir(spark, "test_loads")
    middle = expected[len(expected) // 2][0]
    assert_same_rows(rows_of(jobs.incremental_load(spark, folder, until=middle, store_path=path)), [r for r in expected if r[0] <= middle])
    for _ in range(2):  # the rest, then nothing new
        assert_same_rows(rows_of(jobs.incremental_load(spark, folder, store_path=path)), expected)
    assert_same_rows(rows_of(jobs.incremental_load(spark, folder)), expected)
    store = CurrentReadingsStore(spark, path)
    assert_same_rows(rows_of(store.table()), rows_of(jobs.latest_readings(spark, folder)))
    assert_same_rows(rows_of(store.summary()), m.daily_summary(current))


@pytest.mark.parametrize("whole", [True, False])
def test_historical_backfill(spark, case, whole):
    folder, m, current = case
    backfills = {r["run_id"] for r in m.fetch_runs if r["run_kind"] == "backfill"}
    rows = m.readings()
    start, end = min(r["date"] for r in current), max(r["date"] for r in current)
    if not whole:
        start, end = start + timedelta(days=20), end - timedelta(days=9)
    held = defaultdict(set)
    for city, moment in newest([r for r in rows if r["run_id"] not in backfills]):
        held[city, moment.date()].add(moment.hour)
    answers = defaultdict(set)
    for r in rows:
        if r["run_id"] in backfills:
            answers[r["city_name"], r["date"]].add(r["hour"])
    expected = []
    for city in m.loc:
        run = []
        for day in [*days(start, end), None]:
            if day and len(held[city, day]) < 24:
                run.append(day)
            elif run:
                expected.append((city, run[0], run[-1], sum(24 - len(held[city, d]) for d in run), sum(len(answers[city, d] - held[city, d]) for d in run)))
                run = []
    path = session.new_work_dir(spark, "test_backfill")
    span = () if whole else (start, end)
    assert_same_rows(rows_of(jobs.historical_backfill(spark, folder, *span, store_path=path)), expected)
    requests = rows_of(spark.read.parquet(f"{path}/requests"), ["city_name", "start_date", "end_date", "hourly"])
    assert_same_rows(requests, [(*r[:3], ",".join(m.variables)) for r in expected])
    before = rows_of(CurrentReadingsStore(spark, path).table())
    again = rows_of(jobs.historical_backfill(spark, folder, *span, store_path=path))
    assert sum(r[4] for r in again) == 0
    assert_same_rows(rows_of(CurrentReadingsStore(spark, path).table()), before)


def repaired(m):
    """Expected repaired rows by location-hour, as dicts."""
    groups = defaultdict(list)
    for r in m.readings():
        groups[r["city_name"], r["timestamp"]].append(r)
    limits = {"temperature_2m": (-60, 60), "relative_humidity_2m": (0, 100)}
    out = []
    for rs in groups.values():
        rs.sort(key=source, reverse=True)
        row = dict(rs[0], _exact=dict(rs[0]["_exact"]), replaced=0, removed=0)
        for c in VALUES:
            low, high = limits.get(c, (float("-inf"), float("inf")))
            chosen = next((r for r in rs if r[c] is not None and low <= r[c] <= high), None)
            row[c] = chosen and chosen[c]
            if c in MEASURES:
                row["_exact"][c] = chosen and chosen["_exact"][c]
            row["replaced"] += row[c] is not None and row[c] != rs[0][c]
            row["removed"] += row[c] is None and rs[0][c] is not None
        out.append(row)
    return m.derive(out)


def test_repaired_readings(spark, case):
    folder, m, current = case
    got = jobs.repaired_readings(spark, folder)
    assert_same_rows(rows_of(got), [tuple(r[c] for c in got.columns) for r in repaired(m)])
    assert got.count() == len(current)


def test_weather_records(spark, case):
    folder, m, _ = case
    by_day = defaultdict(lambda: defaultdict(list))
    for r in repaired(m):
        by_day[r["city_name"]][r["date"]].append(r)
    expected = []
    kinds = {"hottest": ("temperature_2m", max, 1), "coldest": ("temperature_2m", min, -1), "wettest": ("precipitation", sum, 1), "windiest": ("wind_gusts_10m", max, 1)}
    for city, dates in by_day.items():
        for kind, (name, combine, sign) in kinds.items():
            best = None
            for day, rows in sorted(dates.items()):
                values = [r["_exact"][name] for r in rows if r[name] is not None]
                if not values:
                    continue
                value = combine(values)
                if best is not None and sign * value > sign * best[0]:
                    expected.append((city, day, kind, float(value), float(best[0]), best[1]))
                if best is None or sign * value > sign * best[0]:
                    best = value, day
    assert_same_rows(rows_of(jobs.weather_records(spark, folder)), expected)


@pytest.mark.parametrize("length", [None, 3, 500, 0])
def test_reports_for_dates(spark, case, length):
    folder, m, current = case
    end = max(r["date"] for r in current)
    start = end - timedelta(days=(7 if length is None else length) - 1)
    rows = [r for r in current if start <= r["date"] <= end]
    expected = []
    for day in m.daily_summary(rows):
        top = m.extreme_moments([r for r in rows if (r["city_name"], r["date"]) == day[:2]], k=24 * 60)
        expected.append((*day, len(top), *((top[0][1], top[0][5], top[0][4], top[0][6]) if top else (None,) * 4)))
    got = jobs.reports_for_dates(spark, folder, *(() if length is None else (start, end)))
    assert_same_rows(rows_of(got), expected, ordered=True)


@pytest.mark.parametrize("report", ["daily_summary", "extreme_moments"])
def test_reports_read_only_their_dates(spark, case, report):
    folder, m, _ = case
    rows = m.hourly_table()
    start = min(r["date"] for r in rows) + timedelta(days=30)
    end = start + timedelta(days=10)
    got = getattr(jobs, report)(spark, folder, start, end)
    assert_same_rows(rows_of(got), getattr(m, report)([r for r in rows if start <= r["date"] <= end]), ordered=True)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "from_json" not in plan and "body#" not in plan
    assert getattr(jobs, report)(spark, folder, date(1999, 1, 1), date(1999, 1, 2)).count() == 0


@pytest.mark.parametrize("name", ["fetch_summary", "decode_payloads", "failure_rates_by_location", "freshness_check", "orphan_payloads",
                                  "consecutive_failures", "late_payloads", "expected_vs_loaded", "location_coverage", "run_history"])
def test_monitoring_reads_small_columns_only(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan and not re.search(r"\b(body|series)#", plan)


def made_up_area(tmp_path, data_dir):
    """A landing folder with one location; returns a function that lands a file of bodies made up for the test."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(pa.table({"city_name": ["Testville"], "latitude": [1.5], "longitude": [2.5]}), tmp_path / "locations.parquet")
    for name in ("hourly_variables", "fetch_runs"):
        pq.write_table(pq.read_table(f"{data_dir}/sf0.001/{name}.parquet"), tmp_path / f"{name}.parquet")
    (tmp_path / "payloads.parquet").mkdir()
    schema = pq.read_schema(f"{data_dir}/sf0.001/payloads.parquet")

    def land(file, bodies):
        moment = date(2026, 3, 1)
        rows = [{"payload_id": i, "city_name": "Testville", "attempt": 1, "requested_at": moment, "received_at": moment, "landed_at": moment,
                 "status": "ok", "http_status": 200, "body": body} for i, body in bodies.items()]
        columns = {f.name: pa.array([r.get(f.name) for r in rows]).cast(f.type) if f.name != "run_id" else pa.nulls(len(rows), f.type) for f in schema}
        pq.write_table(pa.table(columns), tmp_path / "payloads.parquet" / f"{file}.parquet")

    return str(tmp_path), land


def body(values, name="temperature_2m", day=1):
    times = ", ".join(f'"2026-02-{day:02}T{h:02}:00"' for h in range(len(values)))
    return f'{{"hourly": {{"time": [{times}], "{name}": [{", ".join(values)}]}}}}'


def test_new_files_are_landed_once(spark, data_dir, tmp_path):
    folder, land = made_up_area(tmp_path, data_dir)
    land("a", {1: body(["1.0"]), 2: body(["2.0"])})
    assert jobs.decode_payloads(spark, folder).count() == 2
    land("b", {2: body(["2.0"]), 3: body(["3.0"], day=2)})
    assert sorted(r["payload_id"] for r in jobs.decode_payloads(spark, folder).collect()) == [1, 2, 3]
    assert [r["payload_id"] for r in jobs.dedupe_payloads(spark, folder).where("payload_id > 1").orderBy("payload_id").collect()] == [2, 3]
    assert sorted(rows_of(jobs.latest_readings(spark, folder), ["hour", "temperature_2m"])) == [(0, 2.0), (0, 3.0)]


def test_numbers_stay_as_written_and_exact(spark, data_dir, tmp_path):
    folder, land = made_up_area(tmp_path, data_dir)
    written = ["12.50", "1e2", "12345678.9", "-0.0", '"7.10, 8"', "null", "NaN", "1E-3"]
    ties = [["39.6718963", "-15.7718963", "11.95"], ["1000000.25", "-1000000.25", "0.15"], ["0.05", "-0.0000001", "0.0000001"]]
    land("a", {1: body(written), **{10 + i: body(t, day=10 + i) for i, t in enumerate(ties)},
               20: body(["0.0049999", "0.0000001"], "precipitation", 20)})
    texts = [r[0] for r in jobs.flatten_hourly(spark, folder).where("payload_id = 1").orderBy("position").select("temperature_2m").collect()]
    assert texts == ["12.50", "1e2", "12345678.9", "-0.0", "7.10, 8", None, "NaN", "1E-3"]
    summary = {r["date"].day: r for r in jobs.daily_summary(spark, folder).collect()}
    for i, tie in enumerate(ties):
        mean = sum(map(Decimal, tie)) / 3
        half_away = mean.copy_abs().quantize(Decimal("0.1"), "ROUND_HALF_UP").copy_sign(mean)
        assert summary[10 + i]["avg_temp_c"] == float(half_away)
        spread = max(map(Decimal, tie)) - min(map(Decimal, tie))
        assert summary[10 + i]["temp_range_c"] == float(spread.quantize(Decimal("0.1"), "ROUND_HALF_UP"))
        for r in jobs.hourly_table(spark, folder).where(f"day(date) = {10 + i}").collect():
            exact = Decimal(tie[r["hour"]]) * 3 - sum(map(Decimal, tie))
            assert r["temp_deviation_from_daily_mean"] == float((exact / 3).quantize(Decimal("0.01"), "ROUND_HALF_EVEN")) + 0.0
    assert summary[20]["total_precipitation_mm"] == 0.01
