"""One scheduled refresh, end to end.

Classify the run's payloads, quarantine the rejects, build the run's hourly
table with the fixed schema and write it once as a new version. Publish that
version atomically unless it is empty or a required column holds a NULL, then
read back the stored row count. A location whose fetch failed is simply
absent from the new table; the previous version stays readable on any failure.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake import schemas, session
from hourlake.operators import decode as decode_ops
from hourlake.operators import hourly as hourly_ops
from hourlake.operators import quality
from hourlake.plans.publish import VersionedTable
from hourlake.sources import fetch

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

REPORT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("attempted", T.LongType()),
    T.StructField("succeeded", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("rows_sent", T.LongType()),
    T.StructField("rows_stored", T.LongType()),
    T.StructField("published", T.BooleanType()),
])


@dataclass
class RefreshReport:
    run_id: int | None
    attempted: int
    succeeded: int
    failed: int
    rows_sent: int
    rows_stored: int
    published: bool


def refresh(decoded_run: DataFrame, locations: DataFrame, variables, run_id: int | None,
            target: VersionedTable, quarantine_path: str, fetched_at) -> RefreshReport:
    """Run the refresh for the already-deduplicated, decoded payloads of one run."""
    spark = decoded_run.sparkSession
    counts = decoded_run.agg(F.count(F.lit(1)).alias("a"), F.count_if("fetched").alias("s")).first()
    attempted, succeeded = int(counts["a"]), int(counts["s"] or 0)

    decode_ops.rejects(decoded_run).write.mode("overwrite").parquet(quarantine_path)

    rows = hourly_ops.hourly_readings(decoded_run, locations, variables)
    rows = session.materialize(rows, "refresh_rows")
    version = target.stage(hourly_ops.hourly_table(rows, fetched_at))
    staged = spark.read.schema(schemas.HOURLY_TABLE).parquet(f"{target.root}/{version}")
    log.info("first rows of the built table: %s", staged.orderBy("city_name", "timestamp").limit(PREVIEW_ROWS).collect())
    rows_sent = staged.count()

    published = False
    if rows_sent > 0:
        try:
            quality.assert_required(quality.required_check(staged))
        except quality.RequiredColumnError as error:
            log.error("not published: %s", error)
        else:
            target.commit(version, rows_sent)
            published = True

    current = target.read(schemas.HOURLY_TABLE)
    rows_stored = 0 if current is None else current.count()
    return RefreshReport(run_id, attempted, succeeded, attempted - succeeded, rows_sent,
                         rows_stored, published)


def report_frame(spark, report: RefreshReport) -> DataFrame:
    return spark.createDataFrame([tuple(report.__dict__.values())], REPORT_SCHEMA)


def fetch_and_publish(requests: DataFrame, locations: DataFrame, variables: Sequence[str],
                      transport_factory: Callable[[float], fetch.Transport], target: VersionedTable,
                      run_id: int | None = None, **fetch_options) -> DataFrame:
    """Request every location, land the answers, and publish the table built from them."""
    answers = fetch.fetch_payloads(requests, transport_factory, run_id=run_id, **fetch_options)
    landed = fetch.land_fetch_results(answers, session.new_work_dir(requests.sparkSession, "fetched"))
    return publish_answers(landed, locations, variables, target, run_id)


def publish_answers(landed: DataFrame, locations: DataFrame, variables: Sequence[str], target: VersionedTable,
                    run_id: int | None = None) -> DataFrame:
    """Publish the table built from one landed answer per location.

    Returns one row per answer: its tries, its status, and its rows in the new table. A
    failed location only lacks rows; if no location gives any, the previous table stays.
    """
    spark = landed.sparkSession
    decoded = session.materialize(decode_ops.decode(landed, variables), "fetched_payloads")
    report = refresh(decoded, locations, variables, run_id, target, session.new_work_dir(spark, "quarantine"),
                     hourly_ops.run_instant())
    outcome = decoded.select("city_name", F.col("attempt").alias("attempts"), "status")
    if not report.published:
        return outcome.withColumn("rows_published", F.lit(0).cast("long"))
    rows = target.read(schemas.HOURLY_TABLE).groupBy("city_name").agg(F.count("*").alias("rows_published"))
    return outcome.join(rows, "city_name", "left").fillna(0, ["rows_published"])
