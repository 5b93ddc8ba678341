"""Language identification from character n-grams.

A sparse multinomial logistic regression over hashed character n-grams, weighted by term
frequency and inverse document frequency. Document frequencies come from all documents that may
be learned from; the weights are fitted by follow-the-regularised-leader with an elastic-net
penalty on a bounded sample per language, and a temperature fitted on a held-back part of that
sample makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.texts import mixed

FEATURE_BITS = 16
MAX_ROWS_PER_LANGUAGE = 2_000
UNDETERMINED = "und"


def grams(text: str) -> np.ndarray:
    """Feature numbers of all character n-grams (1 to 3) of the lower-cased text, in order.

    Line breaks and tabs count as blanks, and a blank is added at either end.
    """
    lowered = " " + text.lower().replace("\n", " ").replace("\t", " ") + " "
    codes = np.frombuffer(lowered.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = two[:-1] << np.uint64(21) | codes[2:]
    shift = np.uint64(64 - FEATURE_BITS)
    return np.concatenate([(mixed(part + np.uint64(k)) >> shift).astype(np.uint16)
                           for k, part in enumerate((codes[1:-1], two, three))])


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """For every feature the number of texts that hold it, and the number of texts.

    Tasks count into one array each; the sums, one row per feature, are all that is gathered.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                if (t := value.as_py()) is not None:
                    present = np.zeros(1 << FEATURE_BITS, bool)
                    present[grams(t)] = True
                    held += present
                    rows += 1
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"feature": pa.array([-1, *at.tolist()], pa.int32()),
                                          "n": pa.array([rows, *held[at].tolist()], pa.int64())})

    out, rows = np.zeros(1 << FEATURE_BITS), 0
    for feature, n in docs.select(text).mapInArrow(count, "feature int, n bigint").groupBy(
            "feature").agg(F.sum("n")).collect():
        if feature < 0:
            rows = n
        else:
            out[feature] = n
    return out, rows


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray      #: features x languages, inverse document frequency included
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        at = grams(text)
        logits = (self.weights[at].mean(axis=0, dtype=np.float64) + self.bias) / self.temperature
        raised = np.exp(logits - logits.max())
        return raised / raised.sum()


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], classes: int,
             passes: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-3,
             l2: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression over sparse rows (features, values), one row at a time."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros((size, classes)), np.zeros((size, classes))
    bias, bias_n = np.zeros(classes), np.zeros(classes)

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for (at, value), label in zip(rows, labels):
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            logits = value @ w + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1.0
            g = value[:, None] * p[None, :]
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] = ni + g * g
            bias_n += p * p
            bias -= 0.1 * p / (beta + np.sqrt(bias_n))
    return weights(z, n), bias


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss, from a geometric grid."""
    def loss(t):
        scaled = logits / t
        top = scaled.max(axis=1)
        total = top + np.log(np.exp(scaled - top[:, None]).sum(axis=1))
        return (total - scaled[np.arange(len(labels)), labels]).mean()
    return min(np.geomspace(0.05, 20, 121).tolist(), key=loss) if len(labels) else 1.0


def fit_language(docs: DataFrame, rows_per_language: int = MAX_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``docs`` (``text``, ``lang``); rows with a NULL in either or no letter are ignored.

    At most about ``rows_per_language`` different texts of each language, chosen by a hash of the
    text, feed the regression. Without usable rows the model knows no language.
    """
    usable = docs.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    held, total = document_frequencies(usable)
    idf = np.log((1.0 + total) / (1.0 + held)) + 0.1
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    place = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30))
    # One row per language, as many as the model has columns, so this side may be broadcast.
    # Copies share a place, so of a text with many copies one stands for all.
    sample = (usable.join(F.broadcast(sizes), "lang").filter(place < F.lit(float(rows_per_language)) / F.col("_n") * (1 << 30))
              .select("text", "lang").distinct())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, names = [], []
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found = grams(text)
                at, times = np.unique(found, return_counts=True)
                rows.append((at, times / len(found) * idf[at] * 10))
                names.append(lang)
        if not rows:
            return
        languages = sorted(set(names))
        order = np.random.default_rng(5).permutation(len(rows))
        rows, marks = [rows[i] for i in order], [languages.index(names[i]) for i in order]
        # Every fifth row is held back for the temperature.
        taught = [i for i in range(len(rows)) if i % 5 != 4 or len(rows) < 50]
        apart = [i for i in range(len(rows)) if i % 5 == 4]
        weights, bias = fit_ftrl([rows[i] for i in taught], [marks[i] for i in taught], len(languages))
        logits = np.array([rows[i][1] @ weights[rows[i][0]] + bias for i in apart]).reshape(-1, len(languages))
        temperature = fit_temperature(logits, np.array([marks[i] for i in apart], int))
        for k, language in enumerate(languages):
            at = np.flatnonzero(weights[:, k])
            scaled = weights[at, k] * idf[at] * 10
            yield pa.RecordBatch.from_pydict({
                "lang": [language], "feature": pa.array([at.tolist()], pa.list_(pa.int32())),
                "weight": pa.array([scaled.tolist()], pa.list_(pa.float64())),
                "bias": [float(bias[k])], "temperature": [temperature]})

    fitted = sorted(sample.repartition(1).mapInArrow(
        fit, "lang string, feature array<int>, weight array<double>, bias double, temperature double"
    ).collect())
    weights = np.zeros((1 << FEATURE_BITS, len(fitted)), np.float32)
    for k, row in enumerate(fitted):
        weights[row["feature"], k] = row["weight"]
    return LanguageModel([r["lang"] for r in fitted], weights, np.array([r["bias"] for r in fitted]),
                         fitted[0]["temperature"] if fitted else 1.0)


def identify_language(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",),
                      text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, ``lang_pred`` and its probability ``score``.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if the model
    knows no language. ``keep`` may not hold the names of the new columns.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for value in batch.column("_read_text"):
                t = value.as_py()
                if model.languages and has_letter(t):
                    p = model.probabilities(t)
                    names.append(model.languages[int(p.argmax())])
                    scores.append(float(p.max()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            kept = batch.drop_columns(["_read_text"])
            schema = kept.schema.append(pa.field("lang_pred", pa.string())).append(
                pa.field("score", pa.float64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], schema=schema)

    schema = docs.select(*keep).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.select(*keep, F.col(text).alias("_read_text")).mapInArrow(identify, schema)
