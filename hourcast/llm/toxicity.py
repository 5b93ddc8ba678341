"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The weights are fitted by follow-the-regularised-leader (proximal form): every coordinate has
its own learning rate, and the L1 term keeps most weights at exactly zero, so the model is a
short list of (feature, weight) pairs that fits any broadcast. Features are present or absent;
a text of any length is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.texts import hashed_sample, hashes, mixed, words

#: Hashed feature space; also the bound on the model's size.
FEATURE_BITS = 22
MAX_TRAINING_ROWS = 20_000


def features(text: str | None) -> np.ndarray:
    """Distinct feature numbers: words, pairs of neighbours and pairs with one word between.

    Punctuation around a word is left off.
    """
    found = hashes([w.strip(b".,;:!?\"'()[]-") for w in words(text or "")])
    pairs = [mixed(found[:-gap] * np.uint64(5) + found[gap:] + np.uint64(gap)) for gap in (1, 2)]
    every = np.concatenate([found, *pairs]) >> np.uint64(64 - FEATURE_BITS)
    return np.unique(every.astype(np.int32))


@dataclass
class ToxicityModel:
    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, np.float32)
        out[self.feature] = self.weight
        return out


def fit_ftrl(rows: list[np.ndarray], labels: list[int], passes: int = 8, alpha: float = 2.0,
             beta: float = 1.0, l1: float = 5.0, l2: float = 0.0) -> ToxicityModel:
    """Follow-the-regularised-leader over one row at a time, in the given order."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size), np.zeros(size)
    bias = bias_n = 0.0
    for _ in range(passes):
        for at, label in zip(rows, labels):
            zi, ni = z[at], n[at]
            w = np.where(np.abs(zi) <= l1, 0.0,
                         (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            p = 1.0 / (1.0 + np.exp(-np.clip(w.sum() + bias, -35, 35)))
            g = p - label
            rate = (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha
            z[at] = zi + g - rate * w
            n[at] = ni + g * g
            bias_n += g * g
            bias -= alpha * g / (beta + np.sqrt(bias_n))
    kept = np.flatnonzero(np.abs(z) > l1)
    weight = (np.sign(z[kept]) * l1 - z[kept]) / ((beta + np.sqrt(n[kept])) / alpha + l2)
    return ToxicityModel(kept.astype(np.int32), weight.astype(np.float32), float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a NULL in either are ignored and a document
    labelled both ways counts as toxic. Without any labelled document every score is 0.5.
    """
    known = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")))
    # At most max_rows rows of two numbers, so this side may be broadcast.
    chosen = F.broadcast(hashed_sample(known, max_rows, "doc_id"))
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id").limit(max_rows)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                rows.append(features(text))
                marks.append(int(toxic > 0))
        if rows:
            order = np.random.default_rng(11).permutation(len(rows))
            model = fit_ftrl([rows[i] for i in order], [marks[i] for i in order])
            yield pa.RecordBatch.from_pydict({"feature": pa.array([-1, *model.feature.tolist()], pa.int32()),
                                              "weight": pa.array([model.bias, *model.weight.tolist()], pa.float64())})

    # The bounded sample is small enough for one task; the limit already gathers it there.
    fitted = labelled.select("text", "toxic").coalesce(1).mapInArrow(fit, "feature int, weight double").collect()
    pairs = [(r[0], r[1]) for r in fitted if r[0] >= 0]
    bias = next((r[1] for r in fitted if r[0] < 0), 0.0)
    return ToxicityModel(np.array([p[0] for p in pairs], np.int32),
                         np.array([p[1] for p in pairs], np.float32), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",),
                   text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and its ``score`` between 0 and 1.

    NULL and empty texts get the score of a text without features. ``keep`` may not hold ``score``.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for batch in batches:
            totals = np.array([weights[features(t.as_py())].sum(dtype=np.float64)
                               for t in batch.column("_scored_text")])
            scores = 1.0 / (1.0 + np.exp(-np.clip(totals + model.bias, -35, 35)))
            kept = batch.drop_columns(["_scored_text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(scores, pa.float64())],
                                             schema=kept.schema.append(pa.field("score", pa.float64())))

    rows = docs.select(*keep, F.col(text).alias("_scored_text"))
    schema = docs.select(*keep).withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose score reaches ``threshold``."""
    renamed = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    scored = score_toxicity(renamed, model, renamed.columns, f"c{docs.columns.index(text)}")
    return scored.filter(scored["score"] < threshold).drop("score").toDF(*docs.columns)
