"""Words, shingles and text keys shared by the text operators.

A word is a run of characters other than ASCII white space, with A-Z lower-cased. A shingle is
``size`` consecutive words; a text with fewer words has one shingle, its whole word sequence, and
a text without words has none. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.session import ensure_checkpoint_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[bytes]:
    """Lower-cased words; ``bytes`` methods treat exactly ASCII letters and white space."""
    return text.encode("utf-8", "replace").lower().split()


def hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (wrapping multiplication)."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def chained(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in text order."""
    size = min(size, len(word_hashes))
    if not size:
        return word_hashes
    count = len(word_hashes) - size + 1
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(3) + word_hashes[k:k + count])
    return out


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Shingle hashes of the whole text in order, repeats included."""
    return chained(hashes(words(text)), size)


def text_key(text: Column | str) -> Column:
    """64-bit key of a text: rows with equal texts share it. Among n distinct texts about
    n * n / 2**65 pairs are expected to collide (0.03 for a billion)."""
    return F.xxhash64(text)


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def hashed_sample(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """About ``rows`` rows, never more, chosen by a hash of ``columns``; all if there are fewer.

    Only for fitting models: the same rows are chosen on every run.
    """
    total = df.count()
    if total <= rows:
        return df
    share = int(0.95 * rows / total * (1 << 30))
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), *columns), F.lit(1 << 30)) < share).limit(rows)
