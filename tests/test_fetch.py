from hourlake.sources import fetch


def _transport(outcomes):
    calls = iter(outcomes)

    def call(params):
        kind = next(calls)
        if kind == "timeout":
            raise TimeoutError()
        if kind == "refused":
            raise ConnectionError()
        return kind, '{"hourly": {}}'
    return call


def test_retries_retryable_statuses_then_succeeds():
    waits = []
    row = fetch.fetch_one({"city_name": "A"}, _transport([503, 503, 200]), sleep=waits.append)
    assert row["status"] == "ok" and row["attempt"] == 3 and row["http_status"] == 200
    assert waits == [0.5, 1.0]


def test_does_not_retry_client_errors():
    row = fetch.fetch_one({"city_name": "A"}, _transport([404]), sleep=lambda s: None)
    assert row["status"] == "http_error" and row["attempt"] == 1 and row["http_status"] == 404


def test_gives_up_after_retries():
    row = fetch.fetch_one({"city_name": "A"}, _transport(["timeout"] * 4), sleep=lambda s: None)
    assert row["status"] == "timeout" and row["attempt"] == 4 and row["body"] is None


def test_distributed_fetch_isolates_failures(spark):
    requests = spark.createDataFrame([("A",), ("B",), ("C",)], "city_name string")

    def factory(timeout):
        def call(params):
            if params["city_name"] == "B":
                raise ConnectionError()
            return 200, '{"hourly": {"time": []}}'
        return call

    out = {r["city_name"]: r["status"] for r in
           fetch.fetch_payloads(requests, factory, partitions=2, sleep=lambda s: None).collect()}
    assert out == {"A": "ok", "B": "connection_error", "C": "ok"}


def test_flow_from_requests_to_published_table(spark, data_dir):
    from hourlake import session
    from hourlake.plans import refresh
    from hourlake.plans.publish import VersionedTable

    places = spark.createDataFrame([("A", 1.0, 2.0), ("B", 3.0, 4.0)], "city_name string, latitude double, longitude double")

    def factory(timeout):  # made-up answers
        return lambda params: (200, '{"hourly": {"time": ["2026-01-01T00:00"], "temperature_2m": [1.5]}}') if params["city_name"] == "A" else (404, "no")

    target = VersionedTable(spark, session.new_work_dir(spark, "test_flow"))
    got = refresh.fetch_and_publish(places, places, ("temperature_2m",), factory, target)
    assert {tuple(r) for r in got.collect()} == {("A", 1, "ok", 1), ("B", 1, "http_error", 0)}
    assert [r["temperature_2m"] for r in target.read().collect()] == [1.5]


def test_standing_answers_end_at_the_first_final_one(spark):
    rows = [("A", 1, "timeout", None), ("A", 2, "http_error", 503), ("A", 3, "ok", 200), ("A", 4, "ok", 200), ("B", 1, "timeout", None),
            ("C", 1, "http_error", 404), *[("D", n, "http_error", 500 + n % 2 * 3) for n in (1, 2, 3, 4)]]  # made-up records
    tries = spark.createDataFrame([(c, n, s, h, f"{c}{n}") for c, n, s, h in rows], "city_name string, try int, status string, http_status int, body string")
    tries = tries.selectExpr("*", "timestamp'2026-01-01' AS requested_at", "timestamp'2026-01-01' AS received_at")
    requests = spark.createDataFrame([(c,) for c in "ABCDE"], "city_name string")
    got = {r["city_name"]: (r["attempt"], r["status"], r["body"]) for r in fetch.standing_answers(requests, tries).collect()}
    assert got == {"A": (3, "ok", "A3"), "B": (4, "connection_error", None), "C": (1, "http_error", "C1"), "D": (4, "http_error", "D4"),
                   "E": (4, "connection_error", None)}
