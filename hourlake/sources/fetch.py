"""Fetching payloads from the weather service as a distributed job.

Requests are spread over a bounded number of partitions and each partition
fetches its requests with one reusable transport, so concurrency is
``partitions`` connections at most (the service has a daily call budget). The
transport is injected: a callable ``(params) -> (http_status, body)`` that may
raise ``TimeoutError`` or ``ConnectionError``, and that gives up on a request
after the timeout it was made with. Each request is tried up to
1 + ``max_retries`` times; retried HTTP statuses back off exponentially.
Results are landed as raw bodies with their transport status, never parsed
here, so that a fetch is never repeated when later stages re-read it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake import config, schemas

FETCH_RESULT_SCHEMA = (
    "city_name string, attempt int, requested_at timestamp, received_at timestamp, "
    "status string, http_status int, body string"
)

Transport = Callable[[dict], tuple[int, str]]


def fetch_one(params: dict, transport: Transport, max_retries: int = config.MAX_RETRIES,
              backoff: float = config.RETRY_BACKOFF_FACTOR,
              retry_statuses=config.RETRY_STATUSES, sleep=time.sleep) -> dict:
    """Fetch one request with retries; returns a landing row as a dict."""
    requested_at = datetime.now(timezone.utc)
    attempt = 0
    while True:
        attempt += 1
        try:
            code, body = transport(params)
        except TimeoutError:
            status, code, body = "timeout", None, None
        except ConnectionError:
            status, code, body = "connection_error", None, None
        except Exception:
            status, code, body = "request_error", None, None
        else:
            status = "ok" if code == 200 else "http_error"
            if code in retry_statuses and attempt <= max_retries:
                sleep(backoff * (2 ** (attempt - 1)))
                continue
        if status in ("timeout", "connection_error") and attempt <= max_retries:
            sleep(backoff * (2 ** (attempt - 1)))
            continue
        received = datetime.now(timezone.utc) if code is not None else None
        return {"city_name": params["city_name"], "attempt": attempt, "requested_at": requested_at,
                "received_at": received, "status": status, "http_status": code, "body": body}


def fetch_payloads(requests: DataFrame, transport_factory: Callable[[float], Transport],
                   partitions: int = 8, run_id: int | None = None,
                   timeout: float = config.REQUEST_TIMEOUT_SECONDS, **policy) -> DataFrame:
    """Run every request through the transport, ``partitions`` at a time.

    ``transport_factory`` takes the seconds after which a request times out. It is
    called once per partition on the executor, so a connection is reused for all
    requests of that partition. Returns payload rows, ready to be landed.
    """
    cols = requests.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory(timeout)
        for batch in batches:
            rows = [fetch_one(dict(zip(cols, rec)), transport, **policy)
                    for rec in batch.itertuples(index=False, name=None)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FETCH_RESULT_SCHEMA.split(", ")])

    fetched = requests.repartition(partitions).mapInPandas(run, FETCH_RESULT_SCHEMA)
    return fetched.select(
        F.xxhash64(F.lit(uuid.uuid4().hex), "city_name").alias("payload_id"), F.lit(run_id).cast("long").alias("run_id"),
        "*", F.current_timestamp().alias("landed_at")).select(*schemas.PAYLOADS.fieldNames())


def standing_answers(requests: DataFrame, tries: DataFrame, run_id: int | None = None,
                     max_retries: int = config.MAX_RETRIES) -> DataFrame:
    """The answer that stands for each request, from the recorded answers to its tries.

    ``tries`` holds payload rows and the number of the ``try`` they answer, from 1. The first
    answer that isn't retried stands, else that of the last try allowed; a try without a
    record got no connection. Returns payload rows, ready to be landed.
    """
    again = F.col("status").isin("timeout", "connection_error") | (
        (F.col("status") == "http_error") & F.coalesce(F.col("http_status").isin(*config.RETRY_STATUSES), F.lit(False)))
    stands = F.when(~again | (F.col("try") == 1 + max_retries), F.col("try"))
    kept = ["requested_at", "received_at", "status", "http_status", "body"]
    standing = tries.groupBy("city_name").agg(F.min(stands).alias("attempt"), F.min_by(F.struct(*kept), stands).alias("answer"))
    answered = F.col("attempt").isNotNull()
    return requests.select("city_name").join(standing, "city_name", "left").select(
        F.xxhash64(F.lit(uuid.uuid4().hex), "city_name").alias("payload_id"), F.lit(run_id).cast("long").alias("run_id"), "city_name",
        F.coalesce("attempt", F.lit(1 + max_retries)).alias("attempt"), F.coalesce("answer.requested_at", F.current_timestamp()).alias("requested_at"),
        F.when(answered, F.col("answer.received_at")).alias("received_at"), F.current_timestamp().alias("landed_at"),
        F.when(answered, F.col("answer.status")).otherwise("connection_error").alias("status"),
        F.when(answered, F.col("answer.http_status")).alias("http_status"), F.when(answered, F.col("answer.body")).alias("body"))


def land_fetch_results(results: DataFrame, path: str) -> DataFrame:
    """Write fetch results to the landing folder once and return them read back.

    Later stages read the landed copy, so recomputing a partition never calls
    the service again.
    """
    results.write.mode("errorifexists").parquet(path)
    return results.sparkSession.read.schema(schemas.PAYLOADS).parquet(path)
