"""Language identification with averaged subword embeddings and a linear softmax.

A text's subwords are the runs of three and four bytes inside and at the edges
of its words, hashed into a fixed number of buckets. Each bucket has an
embedding; the average of a text's embeddings goes through a linear softmax.
The model is trained by stochastic gradient descent on a sample of labelled rows
of bounded size, spread evenly over the languages. Part of that sample fits the
temperature that calibrates the scores. Tasks score whole texts in place; nothing
is shuffled.

The softmax only tells the learned languages apart: it can be sure of a text in none
of them. So a text is rejected by how common its subwords are in the learned language
it resembles most. Rows held back set the limit, each also rated as if its own language
had never been learned. At most 1 % of the rows predicted right may fall below it.

Edge cases: a text that is null or has no letter gets language "und", score 0
and is rejected. Without labelled rows every text does. Very long texts count in
full. Repeated rows get equal results. Input columns named like a result are
replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import add_columns, emit_rows, hide_columns
from hourlake.llm.words import text_buffer

UNKNOWN = "und"
RESULTS = "lang_pred string, score double, rejected boolean"
LOST = 0.01  # share of right predictions that may be rejected
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def _letters() -> np.ndarray:
    """Byte map: letters lower-cased, all other ASCII bytes as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[65:91] = table[97:123] = np.arange(97, 123)
    return table


def _subwords(batch: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, document) of every subword, and the number of subwords per document."""
    data, offsets = text_buffer(batch.column("text"))
    # A space before and after each text, so that its edges count as word edges.
    lengths = np.diff(offsets)
    starts = offsets[:-1] + 2 * np.arange(len(lengths))
    padded = np.full(len(data) + 2 * len(lengths), 32, dtype=np.uint8)
    owner = np.repeat(np.arange(len(lengths)), lengths + 2)
    inside = np.ones(len(padded), dtype=bool)
    inside[starts] = inside[starts + lengths + 1] = False
    padded[inside] = _letters()[data]
    wide, found, owners = padded.astype(np.uint32), [], []
    shift = np.uint32(32 - (buckets - 1).bit_length())
    for size in (3, 4):
        n = max(0, len(wide) - size + 1)
        h = np.full(n, size, dtype=np.uint32)
        for i in range(size):
            h = (h ^ wide[i:i + n]) * _FACTORS[i]
            h ^= h >> np.uint32(15)
        # Skip runs across documents and those with a space inside.
        keep = (owner[:n] == owner[size - 1:]) & (padded[1:n + 1] != 32) & (padded[size - 2:n + size - 2] != 32)
        found.append(((h[keep] * _FACTORS[0]) >> shift).astype(np.int64))
        owners.append(owner[:n][keep])
    bucket, owner = np.concatenate(found), np.concatenate(owners)
    return bucket, owner, np.bincount(owner, minlength=len(lengths))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # per bucket and language: embedding times softmax layer
    temperature: float
    familiar: np.ndarray  # per bucket and language: log2 of how much more common it is than by chance
    reject_below: float  # least familiarity of a text

    def scores(self, mean: np.ndarray) -> np.ndarray:
        return _softmax(mean / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def labelled_sample(docs: DataFrame, rows: int, buckets: int) -> tuple[np.ndarray, list[str]]:
    """Subword shares of at most ``rows`` labelled documents, evenly over the languages."""
    named = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in named.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(rows).collect()}
    if not counts:
        return np.zeros((0, buckets)), []
    quota = rows / len(counts)
    # The id's hash picks the rows, so reruns pick the same ones.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, quota / n))])
    picked = named.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).limit(rows)

    def features(batch: pa.RecordBatch) -> list[pa.Array]:
        bucket, owner, total = _subwords(batch, buckets)
        counted = np.bincount(owner * buckets + bucket, minlength=batch.num_rows * buckets).reshape(-1, buckets)
        shares = (counted / np.maximum(total, 1)[:, None]).astype(np.float32)
        return [batch.column("lang"), pa.array([x.tobytes() for x in shares], pa.binary())]

    got = emit_rows(picked.select("lang", "text"), features, "lang string, shares binary").toPandas()
    return np.stack([np.frombuffer(x, np.float32) for x in got["shares"]]) if len(got) else np.zeros((0, buckets)), got["lang"].tolist()


def _bounded(gradient: np.ndarray, most: float = 1.0) -> np.ndarray:
    """Shorten long gradients: texts that repeat few words would make training diverge."""
    return gradient * min(1.0, most / max(float(np.linalg.norm(gradient)), 1e-12))


def familiarity(shares: np.ndarray, target: np.ndarray, languages: int) -> np.ndarray:
    """log2 of each bucket's share in each language over an even share; a tenth of it is spread evenly."""
    means = np.stack([shares[target == i].mean(axis=0) if (target == i).any() else np.zeros(shares.shape[1]) for i in range(languages)], axis=1)
    return np.log2(0.9 * means * shares.shape[1] + 0.1)


def least_familiarity(rated: np.ndarray, target: np.ndarray, right: np.ndarray) -> float:
    """Limit between rows of learned languages and the same rows without their own language."""
    if not right.any():
        return -np.inf
    known = float(np.quantile(rated.max(axis=1)[right], LOST, method="lower"))
    others = np.where(np.arange(rated.shape[1]) == target[:, None], -np.inf, rated).max(axis=1)
    # An even mix of subwords, which has no language, rates 0 at most.
    unknown = max(0.0, float(others.max()))
    return known if unknown >= known else (known + unknown) / 2


def train(shares: np.ndarray, labels: list[str], dimensions: int = 16, epochs: int = 40, seed: int = 7) -> LanguageModel | None:
    """Fit embeddings and softmax by gradient descent, then calibrate on rows held back."""
    languages = sorted(set(labels))
    if not languages:
        return None
    random = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    order = np.lexsort((shares @ random.normal(size=shares.shape[1]), target))  # no matter how rows arrived
    held = np.zeros(len(order), dtype=bool)
    held[4::5] = True
    fit, check = order[~held], order[held] if held.any() else order
    scale = np.sqrt(shares.shape[1])
    embedding = random.normal(0, 0.1, (shares.shape[1], dimensions))
    layer = random.normal(0, 0.1, (dimensions, len(languages)))
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 32)):
            x = shares[rows] * scale
            hidden = x @ embedding
            error = _softmax(hidden @ layer)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ layer.T
            layer -= rate * _bounded(hidden.T @ error)
            embedding -= rate * _bounded(x.T @ back)
    weights = scale * embedding @ layer
    logits = shares[check] @ weights
    truth = np.arange(len(check)), target[check]
    loss = {t: -np.log(_softmax(logits / t)[truth] + 1e-12).mean() for t in np.geomspace(0.25, 16, 25)}
    temperature = min(loss, key=loss.get)
    familiar = familiarity(shares[fit], target[fit], len(languages))
    reject = least_familiarity(shares[check] @ familiar, target[check], logits.argmax(axis=1) == target[check])
    return LanguageModel(languages, weights.astype(np.float32), float(temperature), familiar.astype(np.float32), reject)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Documents with their predicted language, calibrated score and whether it is rejected."""
    shared = SimpleNamespace(value=model)  # pickled with the task, class included

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        model, lettered = shared.value, np.array(batch.column("_lettered").to_pylist(), dtype=bool)
        if model is None:
            lettered[:] = False
            best, score = np.zeros(len(lettered), dtype=int), np.zeros(len(lettered))
            names = [UNKNOWN]
            low = lettered
        else:
            bucket, owner, total = _subwords(batch, len(model.weights))
            mean, familiar = (np.stack([np.bincount(owner, weights=column[bucket], minlength=len(total)) for column in table.T], axis=1)
                              / np.maximum(total, 1)[:, None] for table in (model.weights, model.familiar))
            chances = model.scores(mean)
            best, score, names = chances.argmax(axis=1), chances.max(axis=1), model.languages
            low = familiar.max(axis=1) < model.reject_below
        found = [names[b] if known else UNKNOWN for b, known in zip(best, lettered)]
        return [pa.array(found, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(low | ~lettered)]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return add_columns(docs.withColumn("_lettered", lettered), predict, RESULTS).drop("_lettered")


def train_on(docs: DataFrame, rows: int = 3000, buckets: int = 2048) -> LanguageModel | None:
    """Model from the non-null ``lang`` of at most ``rows`` documents."""
    return train(*labelled_sample(docs, rows, buckets))


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Documents whose language the model recognises, columns unchanged."""
    hidden, restore = hide_columns(docs, ["text"])
    return restore(identify(hidden, model).where("not rejected"))
