import json
import math
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hourlake import schemas, session
from hourlake.plans import jobs
from hourlake.plans.context import WeatherRun
from hourlake.plans.publish import VersionedTable
from hourlake.plans.stores import CurrentReadingsStore, HighWaterMarkStore
from brute_force import Model, days
from helpers import assert_same_rows, rows_of

NAMES = list(schemas.HOURLY_TABLE_NAMES)
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    m = Model(folder)
    return folder, m, m.current()


def test_latest_readings(spark, case):
    folder, m, current = case
    assert_same_rows(rows_of(jobs.latest_readings(spark, folder)), [tuple(r[c] for c in NAMES) for r in current])


def test_upsert_in_batches_and_any_order_gives_same_table(spark, case):
    folder, m, current = case
    run = WeatherRun(spark, folder)
    rows = run.readings.withColumn("_batch", F.pmod(F.xxhash64("payload_id"), F.lit(3)))
    store = CurrentReadingsStore(spark, session.new_work_dir(spark, "test_upsert"))
    for b in (2, 0, 1, 0):
        store.upsert(rows.filter(F.col("_batch") == b).drop("_batch"))
    assert_same_rows(rows_of(store.table()), [tuple(r[c] for c in NAMES) for r in current])


def test_daily_summary_latest(spark, case):
    folder, m, current = case
    assert_same_rows(rows_of(jobs.daily_summary_latest(spark, folder)), m.daily_summary(current), ordered=True)


def test_extreme_moments_latest(spark, case):
    folder, m, current = case
    assert_same_rows(rows_of(jobs.extreme_moments_latest(spark, folder)), m.extreme_moments(current), ordered=True)


def test_extreme_moments_by_city(spark, case):
    folder, m, current = case
    expected = []
    for city in {r["city_name"] for r in current}:
        top = m.extreme_moments([r for r in current if r["city_name"] == city], k=10)
        expected += [(t[0], i + 1, *t[1:]) for i, t in enumerate(top)]
    assert_same_rows(rows_of(jobs.extreme_moments_by_city(spark, folder)), expected)


def _runs(rows, keep):
    """Maximal runs of hourly-consecutive timestamps among rows where keep(row)."""
    out = []
    by_city = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["city_name"], r["timestamp"])):
        by_city[r["city_name"]].append(r)
    for city, rs in by_city.items():
        cur = []
        for r in rs:
            if keep(r) and cur and r["timestamp"] - cur[-1]["timestamp"] == HOUR:
                cur.append(r)
            else:
                if cur:
                    out.append((city, cur))
                cur = [r] if keep(r) else []
        if cur:
            out.append((city, cur))
    return out


def test_severe_weather_episodes(spark, case):
    folder, m, current = case
    expected = []
    for city, run in _runs(current, lambda r: r["is_severe_weather"]):
        p = [r["precipitation"] for r in run if r["precipitation"] is not None]
        expected.append((city, run[0]["timestamp"], run[-1]["timestamp"], len(run), max(p) if p else None))
    assert_same_rows(rows_of(jobs.severe_weather_episodes(spark, folder)), expected)


def test_variable_outages(spark, case):
    folder, m, current = case
    expected = []
    for v in schemas.READING_COLUMNS:
        for city, run in _runs(current, lambda r, v=v: r[v] is None):
            expected.append((city, v, run[0]["timestamp"], run[-1]["timestamp"], len(run)))
    assert_same_rows(rows_of(jobs.variable_outages(spark, folder)), expected)


def test_hour_gaps(spark, case):
    folder, m, current = case
    expected = []
    by_city = defaultdict(list)
    for r in current:
        by_city[r["city_name"]].append(r["timestamp"])
    for city, ts in by_city.items():
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            if b - a > HOUR:
                start, end = a + HOUR, b - HOUR
                expected.append((city, start, end, int((end - start) / HOUR) + 1))
    assert_same_rows(rows_of(jobs.hour_gaps(spark, folder)), expected)


def test_variable_completeness(spark, case):
    folder, m, current = case
    expected = []
    for city in {r["city_name"] for r in current}:
        rs = [r for r in current if r["city_name"] == city]
        for v in schemas.READING_COLUMNS:
            filled = sum(r[v] is not None for r in rs)
            expected.append((city, v, len(rs), filled, filled / len(rs)))
    assert_same_rows(rows_of(jobs.variable_completeness(spark, folder)), expected)


def test_backfill_gaps(spark, case):
    folder, m, current = case
    lo, hi = min(r["date"] for r in current), max(r["date"] for r in current)
    hours = defaultdict(set)
    for r in current:
        hours[(r["city_name"], r["date"])].add(r["hour"])
    expected = [(loc["city_name"], d, len(hours[(loc["city_name"], d)]))
                for loc in m.locations for d in days(lo, hi) if len(hours[(loc["city_name"], d)]) < 24]
    assert_same_rows(rows_of(jobs.backfill_gaps(spark, folder)), expected)


def test_hourly_profile_and_monthly_summary(spark, case):
    folder, m, current = case

    def values(rows, name):
        return [Fraction(m._exact(r, name)) for r in rows if r[name] is not None]

    def mean(rows, name):
        found = values(rows, name)
        return m._round_away(sum(found) / len(found), 1) if found else None

    def rounded(found, combine, digits):
        return m._round_away(combine(found), digits) if found else None

    hours, months = defaultdict(list), defaultdict(list)
    for r in current:
        hours[r["city_name"], r["hour"]].append(r)
        months[r["city_name"], r["date"].replace(day=1)].append(r)
    assert_same_rows(rows_of(jobs.hourly_profile(spark, folder)), [
        (*key, len(rows), *[mean(rows, c) for c in ("temperature_2m", "relative_humidity_2m", "heat_index")]) for key, rows in hours.items()])
    expected = []
    for key, rows in months.items():
        t, p = values(rows, "temperature_2m"), values(rows, "precipitation")
        expected.append((*key, len({r["date"] for r in rows}), mean(rows, "temperature_2m"), rounded(t, min, 1), rounded(t, max, 1),
                         rounded(p, sum, 2), sum(r["is_severe_weather"] for r in rows)))
    assert_same_rows(rows_of(jobs.monthly_summary(spark, folder)), expected)


def test_daily_quantiles_are_within_rank_bounds(spark, case):
    folder, m, current = case
    by_date = defaultdict(list)
    for r in current:
        if r["temperature_2m"] is not None:
            by_date[r["date"]].append(r["temperature_2m"])
    out = {r[0]: r for r in rows_of(jobs.approx_daily_temperature_quantiles(spark, folder))}
    assert set(out) == set(by_date)
    for d, vals in by_date.items():
        vals.sort()
        n = len(vals)
        assert out[d][1] == n
        for q, got in ((0.5, out[d][2]), (0.95, out[d][3])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_reading_revisions(spark, case):
    folder, m, current = case
    g = defaultdict(list)
    for r in m.readings():
        g[(r["city_name"], r["timestamp"])].append(r)
    expected = []
    for (city, ts), rs in g.items():
        ps = {r["payload_id"] for r in rs}
        if len(ps) >= 2:
            t = [r["temperature_2m"] for r in rs if r["temperature_2m"] is not None]
            tuples = {tuple(r[c] for c in schemas.READING_COLUMNS) for r in rs}
            expected.append((city, ts, len(ps), min(t) if t else None, max(t) if t else None, len(tuples) > 1))
    assert_same_rows(rows_of(jobs.reading_revisions(spark, folder)), expected)


def test_watermark_append(spark, case):
    folder, m, current = case
    rows = m.readings()
    by_payload = defaultdict(list)
    for r in rows:
        by_payload[r["payload_id"]].append(r)
    order = sorted(by_payload, key=lambda p: (by_payload[p][0]["requested_at"], p))
    mark, expected = {}, []
    cols = ["payload_id", "position", "city_name", "timestamp", "date", "hour", *schemas.HOURLY_TABLE_NAMES[6:15]]
    for p in order:
        rs = by_payload[p]
        city = rs[0]["city_name"]
        before = mark.get(city)
        kept = [r for r in rs if before is None or r["timestamp"] > before]
        expected += [tuple(r[c] for c in cols) for r in kept]
        if kept:
            mark[city] = max([before] * (before is not None) + [r["timestamp"] for r in kept])
    assert_same_rows(rows_of(jobs.watermark_append(spark, folder), cols), expected)


def test_watermark_marks_carry_across_runs(spark, data_dir):
    run = WeatherRun(spark, f"{data_dir}/sf0.001")
    rows = run.readings
    cutoff = rows.agg(F.expr("percentile_approx(unix_micros(requested_at), 0.5)")).first()[0]
    early = rows.filter(F.unix_micros("requested_at") <= cutoff)
    late = rows.filter(F.unix_micros("requested_at") > cutoff)
    store = HighWaterMarkStore(spark, session.new_work_dir(spark, "test_marks"))
    store.append(early)
    store.append(late)
    once = HighWaterMarkStore(spark, session.new_work_dir(spark, "test_marks_once"))
    once.append(rows)
    assert_same_rows(rows_of(store.table()), rows_of(once.table().select(*store.table().columns)))


def test_interrupted_append_is_repeated_without_loss(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    path = session.new_work_dir(spark, "test_interrupted")

    def stop(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", stop)
        with pytest.raises(OSError):
            jobs.watermark_append(spark, folder, path)
    once = rows_of(jobs.watermark_append(spark, folder))
    assert_same_rows(rows_of(jobs.watermark_append(spark, folder, path)), once)
    # All of these payloads are below the marks now, so nothing is added.
    assert_same_rows(rows_of(jobs.watermark_append(spark, folder, path)), once)


def test_interrupted_upsert_leaves_the_table_as_it_was(spark, data_dir, monkeypatch):
    run = WeatherRun(spark, f"{data_dir}/sf0.001")
    half = F.pmod(F.xxhash64("payload_id"), F.lit(2)) == 0
    store = CurrentReadingsStore(spark, session.new_work_dir(spark, "test_interrupted_upsert"))
    store.upsert(run.readings.where(half))
    before = rows_of(store.table())

    def stop(*_):
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(CurrentReadingsStore, "_commit", stop)
        with pytest.raises(OSError):
            store.upsert(run.readings.where(~half))
    assert_same_rows(rows_of(store.table()), before)
    store.upsert(run.readings.where(~half))
    assert_same_rows(rows_of(store.table()), rows_of(jobs.latest_readings(spark, run.folder)))


def test_reading_history(spark, case):
    folder, m, current = case
    measures = schemas.READING_COLUMNS
    states = defaultdict(dict)
    for r in sorted(m.readings(), key=lambda r: r["position"]):
        states[(r["city_name"], r["timestamp"])][(r["requested_at"], r["payload_id"])] = tuple(r[c] for c in measures)
    expected = []
    for key, held in states.items():
        versions = []
        for (since, _), values in sorted(held.items()):
            if not versions or versions[-1][1] != values:
                versions.append((since, values))
        ends = [since for since, _ in versions[1:]] + [None]
        expected += [(*key, i + 1, since, end, *values) for i, ((since, values), end) in enumerate(zip(versions, ends))]
    got = jobs.reading_history(spark, folder)
    assert_same_rows(rows_of(got), expected)
    latest = [(r["city_name"], r["timestamp"], *[r[c] for c in measures]) for r in current]
    assert_same_rows(rows_of(got.where("valid_to is null"), ["city_name", "timestamp", *measures]), latest)


@pytest.mark.parametrize("length", [None, 3, 40])
def test_period_comparison(spark, case, length):
    folder, m, current = case
    end = max(r["date"] for r in current) - timedelta(days=0 if length is None else 2)
    start = end - timedelta(days=(length or 7) - 1)
    first = start - (end - start) - timedelta(days=1)
    by_city = defaultdict(lambda: ([], []))
    for r in current:
        if first <= r["date"] <= end:
            by_city[r["city_name"]][r["date"] < start].append(r)

    def values(rows, name):
        return [Fraction(r["_exact"][name]) for r in rows if r[name] is not None]

    def rounded(value, digits):
        return None if value is None else m._round_away(value, digits)

    expected = []
    for city, periods in by_city.items():
        temps, rain = ([values(rows, c) for rows in periods] for c in ("temperature_2m", "precipitation"))
        means = [sum(t) / len(t) if t else None for t in temps]
        change = None if None in means else means[0] - means[1]
        expected.append((city, *map(len, periods), *[rounded(x, 1) for x in (*means, change)],
                         *[rounded(sum(p) if p else None, 2) for p in rain],
                         *[sum(r["is_severe_weather"] for r in rows) for rows in periods]))
    given = () if length is None else (start, end)
    assert_same_rows(rows_of(jobs.period_comparison(spark, folder, *given)), expected)


def test_period_comparison_reads_only_its_dates(spark, data_dir):
    folder, path = f"{data_dir}/sf0.001", session.new_work_dir(spark, "test_periods")
    jobs.latest_readings(spark, folder, path)
    day = max(CurrentReadingsStore(spark, path).dates())
    report = jobs.period_comparison(spark, "no such folder", day, day, path)
    assert len(report.inputFiles()) > 0
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert jobs.period_comparison(spark, folder, day, day - timedelta(days=3), path).count() == 0


def test_severe_weather_by_utc_hour(spark, case):
    folder, m, current = case
    bodies = {p["payload_id"]: p["body"] for p in m.payloads}
    groups = defaultdict(list)
    for r in current:
        offset = json.loads(bodies[r["payload_id"]]).get("utc_offset_seconds")
        known = isinstance(offset, (int, float)) and not isinstance(offset, bool) and abs(offset) <= 86400 and offset == int(offset)
        moment = r["timestamp"] - timedelta(seconds=int(offset)) if known else None
        groups[moment and moment.replace(minute=0, second=0, microsecond=0)].append(r)

    def largest(rows, name):
        return max((r[name] for r in rows if r[name] is not None), default=None)

    expected = [(hour, len({r["city_name"] for r in rows}), len({r["city_name"] for r in rows if r["is_severe_weather"]}),
                 largest(rows, "precipitation"), largest(rows, "wind_gusts_10m")) for hour, rows in groups.items()]
    assert_same_rows(rows_of(jobs.severe_weather_by_utc_hour(spark, folder)), expected)
