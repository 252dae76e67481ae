import math
from collections import defaultdict

import pytest

from hourlake.plans import jobs
from brute_force import Model, TRANSPORT, loose_name
from helpers import assert_same_rows, rows_of

SMALL = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SMALL)
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, Model(folder)


def test_fetch_summary(spark, case):
    folder, m = case
    g = defaultdict(lambda: [0, 0, 0])
    for d in m.decoded:
        x = g[d["run_id"]]
        x[0] += 1
        x[1] += d["fetched"]
        x[2] += d["decoded_status"] == "empty_series"
    expected = [(k, a, f, a - f, e) for k, (a, f, e) in g.items()]
    assert_same_rows(rows_of(jobs.fetch_summary(spark, folder)), expected)


def test_failure_rates_by_location(spark, case):
    folder, m = case
    g = defaultdict(lambda: [0, 0, 0])
    for d in m.decoded:
        x = g[d["city_name"]]
        x[0] += 1
        x[1] += d["decoded_status"] == "ok"
        x[2] += d["decoded_status"] in TRANSPORT
    expected = [(k, a, ok, t, a - ok - t, (a - ok) / a) for k, (a, ok, t) in g.items()]
    assert_same_rows(rows_of(jobs.failure_rates_by_location(spark, folder)), expected)


def test_late_payloads(spark, case):
    folder, m = case
    expected = []
    for p in m.payloads:
        delay = p["landed_at"] - p["requested_at"]
        if delay.total_seconds() > 24 * 3600:
            expected.append((p["payload_id"], p["run_id"], p["city_name"], p["status"], p["requested_at"],
                             p["landed_at"], delay.total_seconds() / 3600))
    assert_same_rows(rows_of(jobs.late_payloads(spark, folder)), expected)


def test_freshness_check(spark, case):
    folder, m = case
    as_of = max(p["landed_at"] for p in m.payloads_raw)
    last = {}
    for d in m.decoded:
        if d["fetched"] and d["received_at"] is not None:
            last[d["city_name"]] = max(last.get(d["city_name"], d["received_at"]), d["received_at"])
    expected = []
    for loc in m.locations:
        t = last.get(loc["city_name"])
        stale = t is None or (as_of - t).total_seconds() > 25 * 3600
        expected.append((loc["city_name"], t, stale))
    assert_same_rows(rows_of(jobs.freshness_check(spark, folder)), expected)


def test_orphan_payloads(spark, case):
    folder, m = case
    names = {loc["city_name"] for loc in m.locations}
    loose = {}
    for n in sorted(names):
        loose.setdefault(loose_name(n), n)
    expected = [(d["payload_id"], d["city_name"], d["decoded_status"], loose.get(loose_name(d["city_name"])))
                for d in m.decoded if d["city_name"] not in names]
    assert_same_rows(rows_of(jobs.orphan_payloads(spark, folder)), expected)


def test_consecutive_failures(spark, case):
    folder, m = case
    by_city = defaultdict(list)
    for d in m.decoded:
        if d["run_id"] is not None:
            by_city[d["city_name"]].append(d)
    expected = []
    for city, ds in by_city.items():
        ds.sort(key=lambda d: (d["requested_at"], d["payload_id"]))
        oks = [i for i, d in enumerate(ds) if d["fetched"]]
        streak = len(ds) - (oks[-1] + 1) if oks else len(ds)
        if streak > 0:
            expected.append((city, streak, ds[oks[-1]]["requested_at"] if oks else None))
    assert_same_rows(rows_of(jobs.consecutive_failures(spark, folder)), expected)


def test_rerun_recovery(spark, case):
    folder, m = case
    runs = m.fetch_runs
    status = defaultdict(lambda: [False, False])
    for d in m.decoded:
        s = status[(d["run_id"], d["city_name"])]
        s[0] |= d["fetched"]
        s[1] |= not d["fetched"]
    expected = []
    for rr in runs:
        if rr["run_kind"] != "rerun":
            continue
        for dr in runs:
            if dr["run_kind"] == "daily" and dr["started_at"].date() == rr["started_at"].date():
                for (rid, city), (ok, bad) in status.items():
                    if rid == dr["run_id"] and bad and not ok:
                        expected.append((rr["run_id"], dr["run_id"], city, status.get((rr["run_id"], city), [False])[0]))
    assert_same_rows(rows_of(jobs.rerun_recovery(spark, folder)), expected)


def test_fetch_latency(spark, case):
    folder, m = case
    g = defaultdict(list)
    for p in m.payloads:
        if p["received_at"] is not None:
            g[p["run_id"]].append((p["received_at"] - p["requested_at"]).total_seconds())
    expected = []
    for k, ds in g.items():
        ds.sort()
        expected.append((k, len(ds), ds[math.ceil(len(ds) / 2) - 1], ds[-1]))
    assert_same_rows(rows_of(jobs.fetch_latency(spark, folder)), expected)


def test_expected_vs_loaded(spark, case):
    folder, m = case
    names = {loc["city_name"] for loc in m.locations}
    past = {r["run_id"]: r["past_days"] for r in m.fetch_runs}
    loaded = defaultdict(int)
    for r in m.readings():
        loaded[(r["run_id"], r["city_name"])] += 1
    pairs = {(p["run_id"], p["city_name"]) for p in m.payloads if p["run_id"] is not None and p["city_name"] in names}
    expected = []
    for run_id, city in pairs:
        e = past[run_id] * 24 if run_id in past else None
        lh = loaded.get((run_id, city), 0)
        expected.append((run_id, city, e, lh, None if e is None else e - lh))
    assert_same_rows(rows_of(jobs.expected_vs_loaded(spark, folder)), expected)


def test_run_history(spark, case):
    folder, m = case
    produced = defaultdict(int)
    for r in m.readings():
        produced[r["run_id"]] += 1
    expected = []
    for run in m.fetch_runs:
        ds = [d for d in m.decoded if d["run_id"] == run["run_id"]]
        failed = sum(not d["fetched"] for d in ds)
        received = [d["received_at"] for d in ds if d["received_at"] is not None]
        dur = (max(received) - run["started_at"]).total_seconds() if received else None
        expected.append((run["run_id"], run["run_kind"], run["started_at"], len(ds), failed,
                         failed / len(ds) if ds else None, produced.get(run["run_id"], 0), dur))
    assert_same_rows(rows_of(jobs.run_history(spark, folder)), expected)


def test_location_coverage(spark, case):
    folder, m = case
    current = m.current()
    expected = []
    for loc in m.locations:
        n_ok = sum(1 for d in m.decoded if d["city_name"] == loc["city_name"] and d["decoded_status"] == "ok")
        ts = [r["timestamp"] for r in current if r["city_name"] == loc["city_name"]]
        expected.append((loc["city_name"], n_ok, min(ts) if ts else None, max(ts) if ts else None, len(ts)))
    assert_same_rows(rows_of(jobs.location_coverage(spark, folder)), expected)
