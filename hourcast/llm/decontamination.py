"""Finding benchmark items inside documents, long ones included.

An item is contained in a document if at least ``percent`` of its distinct shingles lie within
one window of the document. Min-hashes of items and windows say which to compare: the chance that
they agree is their Jaccard similarity, which would vanish between a short item and a long
document. Items are therefore partitioned by size, and each size class searches windows about
twice as long as its items, so that the similarity of a contained item stays high whatever the length of the document.
Agreeing pairs are verified by exact containment of the shingles. Items of a few words would be small
beside any window; each of their shingles is looked up instead, so none of them is missed.

With ``HASHES`` min-hashes an item contained whole is missed with a chance below one in a million,
one at the threshold of 75% with a chance of about one in ten thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.texts import mixed, settled, shingles, text_key

HASHES = 32
#: Shingles per block; windows start at every second block or less often.
BLOCK = 4
#: Windows of class c have ``BLOCK * 2**c`` shingles; class 3 (32 shingles) is the smallest.
SMALLEST_CLASS = 3
#: Class of the items with fewer than ``FEW`` distinct shingles, which are looked up one by one.
DIRECT, FEW = 0, 12
#: Bits of the filter that keeps windows without any item's min-hash from being sent at all.
FILTER_BITS = 26
_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def size_class(n: int) -> int:
    """The smallest class in which a run of ``n`` shingles always lies within one window."""
    c = SMALLEST_CLASS
    while n > BLOCK * 2 ** c - stride(c) * BLOCK:
        c += 1
    return c


def stride(c: int) -> int:
    """Blocks from one window of class ``c`` to the next: a quarter of the window."""
    return 2 ** (c - 2)


def block_minima(found: np.ndarray) -> np.ndarray:
    """Min-hashes (one row per hash function) of every ``BLOCK`` shingles, in pieces, so that a
    very long text needs no more memory than its hashes."""
    padded = -len(found) % BLOCK
    pieces = []
    for start in range(0, len(found), 65_536):
        hashed = found[start:start + 65_536][None, :] * _FACTORS[:, None]
        if start + 65_536 >= len(found) and padded:
            hashed = np.concatenate([hashed, np.full((HASHES, padded), _NONE)], axis=1)
        pieces.append(hashed.reshape(HASHES, -1, BLOCK).min(axis=2))
    return np.concatenate(pieces, axis=1)


def signature_keys(minima: np.ndarray, c: int) -> np.ndarray:
    """64-bit keys of min-hashes, different for every hash function and size class."""
    return mixed(minima + mixed(np.arange(HASHES, dtype=np.uint64) + np.uint64(1000 * c))[:, None])


def direct_keys(found: np.ndarray) -> np.ndarray:
    """64-bit keys of single shingles."""
    return mixed(found + np.uint64(1))


def windows(found: np.ndarray, classes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(shingles in a window, shingles from one to the next, keys by hash function and window) for each class."""
    if DIRECT in classes:
        # A window starts at every shingle, so one starts at the first that an item has there.
        yield BLOCK * 2 ** SMALLEST_CLASS, 1, direct_keys(found)[None, :]
    classes = [c for c in classes if c != DIRECT]
    if not classes:
        return
    level, c = block_minima(found), 0
    for wanted in sorted(classes):
        while c < wanted:
            half = 2 ** c
            if level.shape[1] > half:
                level = np.concatenate([np.minimum(level[:, :-half], level[:, half:]), level[:, -half:]], axis=1)
            c += 1
        yield BLOCK * 2 ** c, BLOCK * stride(c), signature_keys(level[:, ::stride(c)], c)


def item_signatures(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``item``, ``class``, its distinct ``shingles`` and ``keys``, one row per item with words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, value in enumerate(batch.column("_text")):
                found = shingles(value.as_py() or "", size)
                if len(found):
                    c = size_class(len(found))
                    distinct = np.unique(found)
                    if c == SMALLEST_CLASS and len(distinct) < FEW:
                        c, keys = DIRECT, direct_keys(distinct)
                    else:
                        minima = (distinct[None, :] * _FACTORS[:, None]).min(axis=1)
                        keys = signature_keys(minima[:, None], c)[:, 0]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("item").slice(i, 1), pa.array([c], pa.int32()),
                         pa.array([distinct.view(np.int64)], pa.list_(pa.int64())),
                         pa.array([keys.view(np.int64)], pa.list_(pa.int64()))],
                        names=["item", "class", "shingles", "keys"])

    kind = dict(items.dtypes)[key]
    return settled(items.select(F.col(key).alias("item"), F.col(text).alias("_text")).mapInArrow(
        sign, f"item {kind}, class int, shingles array<bigint>, keys array<bigint>"))


def filter_words(signatures: DataFrame) -> np.ndarray:
    """A bit for every key of any item. Its size is fixed, whatever the number of items."""
    keys = signatures.select(F.explode("keys").alias("key"))
    bits = keys.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("p")).groupBy(F.shiftright("p", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("bits"))
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in bits.toLocalIterator():
        words[row["word"]] = row["bits"]
    return words.view(np.uint64)


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
               item_text: str = "text", percent: int = 75, size: int = 5) -> DataFrame:
    """``text_key``, ``item`` and ``containment`` (0 to 1) for every text and item it contains.

    Items and texts that are NULL or without words are never found. An item with fewer than
    ``size`` words is one shingle, its word sequence, and only equals a text with the same words.
    Equal texts share one row.
    """
    signatures = item_signatures(items, item_key, item_text, size)
    classes = sorted(r[0] for r in signatures.select("class").distinct().collect())
    present = filter_words(signatures)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for key, value in zip(batch.column("key").to_pylist(), batch.column("text")):
                if key in seen or not value.is_valid:
                    continue
                seen.add(key)
                found = shingles(value.as_py(), size)
                if not len(found):
                    continue
                for length, step, keys in windows(found, classes):
                    place = keys >> np.uint64(64 - FILTER_BITS)
                    hit = (present[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                    for w in np.flatnonzero(hit.any(axis=0)):
                        start = w * step
                        yield pa.RecordBatch.from_pydict({
                            "text_key": [key],
                            "window": pa.array([np.unique(found[start:start + length]).view(np.int64)],
                                               pa.list_(pa.int64())),
                            "keys": pa.array([keys[hit[:, w], w].view(np.int64)], pa.list_(pa.int64()))})

    texts = docs.select(text_key(text).alias("key"), F.col(text).alias("text"))
    hits = texts.mapInArrow(search, "text_key bigint, window array<bigint>, keys array<bigint>")
    agreeing = (hits.select("text_key", "window", F.explode("keys").alias("_key"))
                .join(signatures.select("item", "shingles", F.explode("keys").alias("_key")), "_key"))
    common = F.size(F.array_intersect("window", "shingles"))
    return (agreeing.withColumn("_common", common)
            .filter(F.col("_common") * 100 >= F.size("shingles") * percent)
            .groupBy("text_key", "item").agg(F.max(F.col("_common") / F.size("shingles")).alias("containment")))


def contaminated_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                           item_key: str = "item_id", item_text: str = "text", percent: int = 75,
                           size: int = 5) -> DataFrame:
    """``key``, ``item_key`` and ``containment`` for every row of ``docs`` that contains an item."""
    found = find_items(docs, items, text, item_key, item_text, percent, size)
    keyed = docs.select(F.col(key).alias("_doc"), text_key(text).alias("text_key"))
    return keyed.join(found, "text_key").select(
        F.col("_doc").alias(key), F.col("item").alias(item_key), "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                      item_text: str = "text", percent: int = 75, size: int = 5) -> DataFrame:
    """``docs`` without the rows that contain an item; rows without text stay."""
    found = find_items(docs, items, text, item_key, item_text, percent, size).select(
        F.col("text_key").alias("_found")).distinct()
    return docs.join(found, text_key(text) == F.col("_found"), "left_anti")
