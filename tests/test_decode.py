import json

import pytest

from hourlake.operators import decode as decode_ops
from hourlake.plans import jobs
from hourlake.sources.tables import requested_variables
from brute_force import Model
from helpers import assert_same_rows, rows_of

FOLDERS = ["sf0.001", "odd", "sf0.01"]
VARIABLES = ["temperature_2m", "relative_humidity_2m", "weather_code"]


@pytest.mark.parametrize("name", FOLDERS)
def test_decode_matches_model(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    model = Model(folder)
    expected = [(d["payload_id"], d["run_id"], d["city_name"], d["decoded_status"], d["fetched"], d["hours"])
                for d in model.decoded]
    assert_same_rows(rows_of(jobs.decode_payloads(spark, folder)), expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_flatten_matches_model(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    model = Model(folder)
    cols = ["payload_id", "position", "city_name", "time_text", *model.variables]
    expected = [tuple(r[c] for c in cols) for r in model.flat()]
    assert_same_rows(rows_of(jobs.flatten_hourly(spark, folder), cols), expected)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_dedupe_keeps_one_row_per_payload(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    model = Model(folder)
    out = jobs.dedupe_payloads(spark, folder)
    cols = out.columns
    assert_same_rows(rows_of(out), [tuple(p[c] for c in cols) for p in model.payloads])


# Bodies below are made up for the test: each one exercises a single rule.
CASES = [
    ("ok", "ok", '{"hourly":{"time":["2026-03-04T17:00","2026-03-04T18:00:30"],'
                 '"temperature_2m":[1.5,"x"],"relative_humidity_2m":[null,"2.5"],"weather_code":[65.0,NaN]}}'),
    ("timeout", "timeout", None),
    ("ok", "invalid_json", '{"hourly":{"time":["2026-03-04T17:00"'),
    ("ok", "invalid_json", '{"hourly":{}} {"hourly":{}}'),
    ("ok", "invalid_json", ''),
    ("ok", "invalid_json", '{"hourly":{"time":["2026-03-04T17:00"]}}] junk'),
    ("ok", "invalid_json", '{"hourly":{"time":["2026-03-04T17:00"]}}],[1'),
    ("ok", "invalid_json", '{"hourly":{"time":["2026-03-04T17:00"],"temperature_2m":[INF]}}'),
    ("ok", "invalid_json", '{"hourly":{"time":["2026-03-04T17:00"],"temperature_2m":[+Infinity]}}'),
    ("ok", "ok", '{"note":"+Infinity \\" INF","hourly":{"time":["2026-03-04T17:00"],"temperature_2m":[-Infinity]}}'),
    ("ok", "invalid_json", "{'hourly': 1}"),
    ("ok", "missing_hourly", '{}'),
    ("ok", "missing_hourly", 'null'),
    ("ok", "missing_hourly", '[1, 2]'),
    ("ok", "missing_hourly", '{"hourly": null}'),
    ("ok", "missing_hourly", '{"hourly": "text"}'),
    ("ok", "missing_hourly", '{"Hourly": {"time": ["2026-03-04T17:00"]}}'),
    ("ok", "empty_series", '{"hourly": {}}'),
    ("ok", "empty_series", '{"hourly": {"time": []}}'),
    ("ok", "empty_series", '{"hourly": {"time": null}}'),
    ("ok", "empty_series", '{"hourly": {"time": "2026-03-04T17:00"}}'),
    ("ok", "ragged", '{"hourly": {"time": ["2026-03-04T17:00"], "temperature_2m": [1, 2]}}'),
    ("ok", "ragged", '{"hourly": {"time": ["2026-03-04T17:00"], "weather_code": ["x", "y"]}}'),
    ("ok", "bad_time", '{"hourly": {"time": ["2026-02-30T10:00"]}}'),
    ("ok", "bad_time", '{"hourly": {"time": ["2026-03-04T17:00", null]}}'),
    ("ok", "bad_time", '{"hourly": {"time": ["n/a"]}}'),
    ("ok", "bad_time", '{"hourly": {"time": ["2026-03-04 17:00"]}}'),
    ("ok", "ok", ' {"hourly": {"time": ["2026-03-04T17:00"], "temperature_2m": 5, "extra": [1]}}\n'),
]


def test_each_bad_payload_gets_its_own_status(spark):
    rows = [(i, 1, "X", st, body) for i, (st, _, body) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "payload_id long, run_id long, city_name string, status string, body string")
    got = {r["payload_id"]: r["status"] for r in decode_ops.decode_payloads(df, VARIABLES).collect()}
    for i, (_, expected, body) in enumerate(CASES):
        assert got[i] == expected, f"{body!r}: {got[i]} != {expected}"


def test_hours_and_fetched(spark):
    rows = [(0, "ok", '{"hourly":{"time":[]}}'), (1, "ok", '{}'),
            (2, "http_error", '{"hourly":{"time":["2026-03-04T17:00"]}}'),
            (3, "ok", json.dumps({"hourly": {"time": ["2026-03-04T17:00"] * 3}}))]
    df = spark.createDataFrame([(i, None, "X", s, b) for i, s, b in rows],
                               "payload_id long, run_id long, city_name string, status string, body string")
    got = {r["payload_id"]: (r["status"], r["fetched"], r["hours"])
           for r in decode_ops.decode_payloads(df, VARIABLES).collect()}
    assert got == {0: ("empty_series", True, 0), 1: ("missing_hourly", False, 0),
                   2: ("http_error", False, 1), 3: ("ok", True, 3)}


def test_requested_variables_follow_position(spark, data_dir):
    from hourlake.sources.tables import Inputs
    inputs = Inputs.from_folder(spark, f"{data_dir}/sf0.001")
    assert requested_variables(inputs.hourly_variables)[:2] == ("temperature_2m", "relative_humidity_2m")
