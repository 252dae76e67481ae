"""Corpus jobs over a folder of tables: each reads its whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm import (decontaminate, language_id, lexical_search, line_dedup, source_mix, substring_dedup,
                          text_model, token_alignment, url_filter, vector_search, vector_tree, warc)

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back by byte range."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier in the corpus."""
    return substring_dedup.repeats_report(_table(spark, folder, "documents"), window=20)


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of two or more lines that occur earlier in the corpus."""
    found = line_dedup.dedupe_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_removed", "kept_text")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text with a byte model and a word model that don't know a held-out part."""
    return text_model.held_out_scores(_table(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by rule, else by a model trained on the URLs with rules."""
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decide how many words of every document a weighted mix of the sources takes."""
    return source_mix.mix_sources(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that doesn't know a held-out part."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    model = language_id.train_on(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark passages of 10 words that documents hold."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), length=10)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding, among all others."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), every=50, k=5, scale=256)


def nearest_vectors_by_tree(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest by inner product for every twentieth embedding, among all others."""
    return vector_tree.nearest(_table(spark, folder, "embeddings"), every=20, k=20)


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def align_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer from the folder ``tokenizers``, by default $TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.tiktoken",
                                        f"{tokenizers}/piece_bpe_32k.model")
