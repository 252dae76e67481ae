"""Prepare a corpus for training: five stages from raw documents to a weighted mix.

Each stage takes the documents that the one before kept and returns the same columns;
the last adds ``times``, how often the mix repeats a document. Between stages the
documents are stored as Parquet, so a lost executor never recomputes an earlier stage.

    from corpus_pipeline import run
    run(spark, "/data/corpus")     # a folder with documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourlake.llm import decontaminate, jaccard_join, language_id, line_dedup, source_mix
from hourlake.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language_id.keep_identified(docs, language_id.train_on(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of two or more lines that occur earlier; documents that lose every line go."""
    return line_dedup.drop_repeated_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with sets of 5-word n-grams at least 80 % similar."""
    return jaccard_join.keep_one_of_each(docs, length=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target weights."""
    return source_mix.take_mix(docs)


STAGES = [
    ("identify language", identify_language),
    ("remove repeated lines", remove_repeated_lines),
    ("remove near copies", remove_near_copies),
    ("remove benchmark leaks", remove_benchmark_leaks),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
