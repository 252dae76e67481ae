"""Allowing or blocking URLs: rules first, a model of lexical features for the rest.

A rule names a host and the start of a path, such as ``example.org/es/``. It fits that
host and its subdomains; the longest fitting rule decides. URLs with a rule are the
labelled examples: gradient-boosted trees learn from a sample of them, of bounded
size, and judge the URLs that no rule fits. Features are length, depth, shares of
digits, character entropy, counts of parameters and host labels, and how often the
host's last label was blocked in the sample. Everything runs in the JVM.

Edge cases: a null URL, or one without "://", has an empty host and path, and no rule
fits it. Without labelled URLs all others are allowed; with labels of one kind they
get that verdict. Repeated rows are judged alike. Very long URLs count in full. Input
columns named like a result are replaced.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.session import configure, materialize

ALLOW, BLOCK = "allow", "block"
SAMPLE_ROWS = 20_000
FEATURES = ["f_length", "f_host", "f_path", "f_depth", "f_digits", "f_entropy", "f_parameters", "f_labels", "f_hyphens", "f_suffix"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase), F.regexp_extract(url, parts, 2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def _with_features(urls: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1)).cast("double")

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def share(c: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length

    entropy = F.aggregate(F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "f_length": F.length(url).cast("double"), "f_host": F.length("host").cast("double"), "f_path": F.length("path").cast("double"),
        "f_depth": count(F.col("path"), "/"), "f_digits": count(url, "[0-9]") / length, "f_entropy": entropy,
        "f_parameters": count(F.regexp_extract(url, r"\?([^#]*)", 1), "[^&]+"), "f_labels": count(F.col("host"), r"[^.]+"),
        "f_hyphens": count(F.col("host"), "-"), "_suffix": F.substring_index("host", ".", -1)})


def _labelled_sample(ruled: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled URLs, chosen by the hash of the URL."""
    labelled = ruled.where("verdict is not null")
    part = min(1.0, rows / max(1, labelled.count()))
    picked = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < part * (1 << 20)).limit(rows)
    return materialize(_with_features(picked.withColumn("label", (F.col("verdict") == BLOCK).cast("double"))), "labelled-urls")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``pages`` with host, path, the rule that decided (or null) and the verdict."""
    configure(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    base = pages.drop("host", "path", "rule", "verdict", "probability", "prediction", "rawPrediction", "features", "_suffix", *FEATURES)
    ruled = base.withColumns({"host": host, "path": path})
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = ruled.withColumns({"rule": rule, "verdict": verdict})
    columns = ruled.columns

    sample = _labelled_sample(ruled.select("url", "host", "path", "verdict"), sample_rows)
    kinds = [r[0] for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit(BLOCK if kinds == [1.0] else ALLOW)))
    # How often each suffix was blocked among all labelled URLs, drawn towards one half where it is rare.
    suffixes = materialize(ruled.where("verdict is not null").groupBy(F.substring_index("host", ".", -1).alias("_known")).agg(
        ((F.count_if(F.col("verdict") == BLOCK) + 1) / (F.count("*") + 2)).alias("f_suffix")), "url-suffixes")

    def assembled(frame: DataFrame) -> DataFrame:
        joined = frame.join(suffixes, F.col("_suffix") == F.col("_known"), "left").fillna(0.5, ["f_suffix"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(joined)

    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=11).fit(assembled(sample).select("features", "label").coalesce(4))
    judged = trees.transform(assembled(_with_features(ruled)))
    learned = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("verdict", learned)).select(*columns)
