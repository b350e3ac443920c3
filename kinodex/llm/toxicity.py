"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and the first letters of longer words, hashed into
buckets. From a bounded sample of labelled documents, the buckets that go with a
label are chosen by a chi-squared test, and a factorization machine learns their
weights and a weight for each pair of them. So two terms that are harmless alone,
such as an insult and the name of a group, can count together. Scoring runs over
all documents in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinodex.session import ship_package

BUCKETS = 1 << 20
STEM = 5
WORD = re.compile(r"[^\W\d_]+")


def term_buckets(word: str) -> list[int]:
    """Buckets of a lower-case word: the word's own, and that of its first letters."""
    out = [crc32(word.encode()) % BUCKETS]
    if len(word) > STEM:
        out.append(crc32(b"^" + word[:STEM].encode()) % BUCKETS)
    return out


@dataclass
class FactorizationMachine:
    """``sigmoid(bias + sum w_i + sum <v_i, v_j>)`` over the chosen buckets that a text holds."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, held: list[int]) -> float:
        v = self.factors[held]
        pairs = ((v.sum(axis=0) ** 2).sum() - (v**2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[held].sum() + pairs, -30, 30))))


def choose_buckets(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """All buckets associated with a label, by chi-squared (3 texts and a value of 10 at least)."""
    held, bad = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for text, label in zip(texts, toxic):
        held[text] += 1
        bad[text] += label
    n, p = len(texts), toxic.mean()
    spread = held * p * (1 - p) * (1 - held / n)
    value = np.where((held >= 3) & (spread > 0), (bad - held * p) ** 2 / np.maximum(spread, 1e-9), 0)
    return np.flatnonzero(value >= 10)


class HeldTerms:
    """A matrix of texts by chosen buckets, 1 where a text holds one; only these places are stored."""

    def __init__(self, texts: list[np.ndarray], buckets: np.ndarray):
        place = np.full(BUCKETS, -1, np.int32)
        place[buckets] = np.arange(len(buckets))
        held = [found[found >= 0] for found in (place[text] for text in texts)]
        sizes = np.array([len(h) for h in held])
        self.shape = len(texts), len(buckets)
        self.column = np.concatenate(held)
        row = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        self.row = row[np.argsort(self.column, kind="stable")]
        self.filled, self.row_starts = np.flatnonzero(sizes), (np.cumsum(sizes) - sizes)[sizes > 0]
        self.column_starts = np.searchsorted(np.sort(self.column), np.arange(len(buckets)))

    def times(self, values: np.ndarray) -> np.ndarray:
        """Sums of the values (one row a bucket) that each text holds."""
        out = np.zeros((self.shape[0], values.shape[1]), np.float32)
        if len(self.column):
            out[self.filled] = np.add.reduceat(values[self.column], self.row_starts, axis=0)
        return out

    def turned_times(self, values: np.ndarray) -> np.ndarray:
        """Sums of the values (one row a text) over the texts that hold each bucket."""
        if not len(self.column):
            return np.zeros((self.shape[1], values.shape[1]), np.float32)
        return np.add.reduceat(values[self.row], self.column_starts, axis=0)


def fit(texts: list[np.ndarray], toxic: np.ndarray, rank: int = 8, steps: int = 300, decay: float = 1e-4) -> FactorizationMachine:
    """Fit by Adam on the log loss. Without both labels, the score is the share of toxic texts."""
    share = float(np.clip(toxic.mean(), 1e-6, 1 - 1e-6)) if len(toxic) else 1e-6
    bias = float(np.log(share / (1 - share)))
    if not 1e-6 < share < 1 - 1e-6:
        return FactorizationMachine(np.empty(0, np.int64), bias, np.zeros(0), np.zeros((0, rank)))
    buckets = choose_buckets(texts, toxic)
    x = HeldTerms(texts, buckets)
    y = toxic.astype(np.float32)
    params = np.concatenate([np.zeros((len(buckets), 1)), np.random.default_rng(0).normal(0, 0.05, (len(buckets), rank))], axis=1).astype(np.float32)
    mean, square, bias_mean, bias_square = np.zeros_like(params), np.zeros_like(params), 0.0, 0.0
    for step in range(1, steps + 1):
        v = params[:, 1:]
        sums = x.times(np.concatenate([params[:, :1] - (v**2).sum(axis=1, keepdims=True) / 2, v], axis=1))  # x is 0 or 1
        xv = sums[:, 1:]
        logit = bias + sums[:, 0] + (xv**2).sum(axis=1) / 2
        error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / len(y)).astype(np.float32)
        grad = x.turned_times(np.concatenate([error[:, None], error[:, None] * xv], axis=1))
        grad[:, 1:] -= v * grad[:, :1]
        grad += decay * params
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        bias_mean, bias_square = 0.9 * bias_mean + 0.1 * error.sum(), 0.99 * bias_square + 0.01 * error.sum() ** 2
        warm, warm_square = 1 - 0.9**step, 1 - 0.99**step
        params = params - 0.05 * (mean / warm) / (np.sqrt(square / warm_square) + 1e-8)
        bias = float(bias - 0.05 * (bias_mean / warm) / (np.sqrt(bias_square / warm_square) + 1e-8))
    return FactorizationMachine(buckets, bias, params[:, 0].astype(float), params[:, 1:].astype(float))


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> FactorizationMachine:
    """Learn from ``labels (doc_id, toxic)`` on about ``sample`` of the labelled documents.

    ``sample`` bounds what the driver holds; the rows are chosen by a hash of
    doc_id. Rows with a null label or id teach nothing.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    fraction = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(fraction * (1 << 20)))

    @F.pandas_udf("binary")
    def held(texts: pd.Series) -> pd.Series:
        terms = ({b for w in set(WORD.findall((t or "").lower())) for b in term_buckets(w)} for t in texts)
        return pd.Series([np.array(sorted(t), "<i4").tobytes() for t in terms], dtype=object)

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(held("text").alias("held"), "toxic").toPandas()
    return fit([np.frombuffer(h, "<i4") for h in rows.held], rows.toxic.to_numpy(bool))


def scorer(model: FactorizationMachine) -> Callable[[Column], Column]:
    """The model as a column function from text to a score between 0 and 1; null counts as empty."""
    place = {int(b): i for i, b in enumerate(model.buckets)}
    known: dict[str, tuple[int, ...]] = {}

    def terms(word: str) -> tuple[int, ...]:
        found = tuple(place[b] for b in term_buckets(word) if b in place)
        if len(known) > 100_000:
            known.clear()
        known[word] = found
        return found

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            held: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                found = known.get(word)
                held.update(terms(word) if found is None else found)
            out.append(model.score(sorted(held)))
        return pd.Series(out, dtype="float64")

    return score


def held_out(doc_id: Column) -> Column:
    """A third of all documents, never learned from: CRC-32 of the id as text leaves 1 when divided by 3."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``: how likely the text is toxic, from 0 to 1.

    The model learns from labels of documents that aren't held out, and sees
    nothing but texts. A null text scores like an empty one; repeated rows score
    alike; a column named score is replaced.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.withColumn("score", scorer(model)("text"))


def toxic_documents(spark, source_dir: str) -> DataFrame:
    """Toxicity scores of all documents; 0.7 or more is predicted toxic."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    scored = with_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
