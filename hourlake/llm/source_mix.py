"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a fixed shuffled order, again from the start
once they are through. A document finishes at a virtual time: the words of its
source up to and including it, divided by the source's target. The mix takes
documents by virtual finish time, over all sources, up to the total budget. At time 1
every source reaches its own target, so that is about where the budget ends.

Running totals never gather a source in one task: documents fall into buckets of
bounded size by their place in the order, the buckets' totals are summed first,
and each bucket then adds its own rows.

Edge cases: a null text has no words, and documents without words are taken zero
times. A null source is a source of its own, last in order. Rows that repeat a
document each count and are taken alike. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.frames import hide_columns
from hourlake.session import configure, materialize

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 5000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source (columns source, source_size, n_docs in; target added).

    Sources by code point, null last, weigh ``weights`` in turn. Together they get
    ``share`` times all words, none more than ``most`` times its own: what a source
    can't take goes to the others by weight. That is one level L with
    target = min(most * size, L * weight), found by filling the sources that reach
    their limit first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = (sources
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rest = F.sum("limit").over(full_first.rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(rest, F.lit(0.0)))
             / F.sum("weight").over(full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    levels = ranked.withColumn("level", level)
    # The level rises while sources ahead in order are rightly full, then falls again.
    target = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).select("source", "source_size", "n_docs", "target")


def _within_budget(queue: DataFrame, budget: float, rows: int) -> float:
    """Latest virtual finish time that the budget reaches, of rows (finish, size)."""
    buckets = max(1, rows // ROWS_PER_BUCKET)
    # The budget ends near time 1; what finishes after time 2 shares a bucket.
    binned = queue.withColumn("bucket", F.floor(F.least(F.col("finish"), F.lit(2.0)) * buckets))
    totals = binned.groupBy("bucket").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.orderBy("bucket")) - F.col("total")
    last = (totals.withColumn("before", before).where(F.col("before") <= budget)
            .orderBy(F.desc("bucket")).first())
    if last is None:
        return -1.0
    running = F.sum("size").over(Window.orderBy("finish")) + F.lit(last["before"])
    cut = (binned.where(F.col("bucket") == last["bucket"]).withColumn("running", running)
           .where(F.col("running") <= budget).agg(F.max("finish")).first()[0])
    return cut if cut is not None else last["bucket"] / buckets - 1e-12


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, the words that the mix takes."""
    configure(docs.sparkSession)
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "source-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = materialize(source_targets(totals, weights, share, most), "source-targets")
    n_docs, budget = sources.agg(F.sum("n_docs"), F.sum("target")).first()
    if not n_docs:
        return sized.select("doc_id", "size", F.lit(0).cast("long").alias("source_size"),
                            F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("taken"))

    joined = sized.withColumnRenamed("source", "_source").join(
        sources, F.col("_source").eqNullSafe(F.col("source")), "left").drop("_source")
    place = F.xxhash64("doc_id", F.lit("shuffle"))
    buckets = F.greatest(F.lit(1), F.floor(F.col("n_docs") / ROWS_PER_BUCKET))
    placed = (joined.withColumn("place", place)
              .withColumn("bucket", F.pmod(F.shiftrightunsigned("place", 20), buckets)))
    summed = placed.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.partitionBy("source").orderBy("bucket")) - F.col("total")
    starts = materialize(summed.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
                                       before.alias("before")), "source-buckets")
    in_bucket = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    queued = placed.withColumn("within", F.sum("size").over(in_bucket)).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    finish = F.try_divide(F.col("before") + F.col("within"), F.col("target"))
    again = F.try_divide("source_size", "target")
    queued = materialize(queued.select("doc_id", "size", "source_size", "target",
                                       finish.alias("finish"), again.alias("again")), "source-queue")

    turns = F.explode(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: F.col("finish") + k * F.col("again")))
    entries = queued.where("size > 0").select("size", turns.alias("finish"))
    cut = _within_budget(entries, budget, n_docs)
    times = sum((F.when(F.col("finish") + F.lit(k) * F.col("again") <= cut, 1).otherwise(0) for k in range(most)), F.lit(0))
    taken = F.when(F.col("size") > 0, F.col("size") * times).otherwise(0).cast("long")
    return queued.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """Documents that the mix takes, with ``times``, how often each is repeated."""
    docs = docs.drop("times")
    hidden, _ = hide_columns(docs, ["doc_id", "source", "text"])
    taken = mix_sources(hidden, **options).where("taken > 0")
    times = taken.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    chosen = hidden.join(times.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return chosen.select(*hidden.columns, "_times").toDF(*docs.columns, "times")
