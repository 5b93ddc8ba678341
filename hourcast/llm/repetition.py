"""Stretches of a text that repeat themselves periodically, such as looping model output.

A *run* is a stretch of words with a smallest period ``q``: words ``q`` apart are equal, it is at least
``2 * q`` long and cannot be extended. Runs are found over the suffixes of a text. Neighbours in suffix
order are united by decreasing common prefix (LCP), as Kruskal's method joins edges, and each class keeps
its positions in order. Two positions that become adjacent in a class, no farther apart than the LCP at
which their classes unite, are one period apart in a run; no other positions need to be compared.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_SEED = np.uint64(0x9E3779B97F4A7C15)


def may_repeat(ids: np.ndarray, shortest: int) -> bool:
    """False only for texts without runs of ``shortest`` words; tells ordinary texts apart at once.

    The first half of a run consists of short stretches that recur within a period, one after another.
    """
    size = shortest // 2
    count = len(ids) - size + 1
    if count <= 1:
        return False
    mixed = np.zeros(count, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _SEED + ids[k:k + count].astype(np.uint64)
    order = np.argsort(mixed, kind="stable")
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    if not len(same):
        return False
    places = np.sort(order[same])
    ahead = np.zeros(count, np.int64)
    ahead[order[same]] = order[same + 1] - order[same]
    breaks = np.flatnonzero(np.diff(places) > 1) + 1
    starts = np.concatenate([[0], breaks])
    lengths = np.diff(np.concatenate([starts, [len(places)]]))
    return bool((np.minimum.reduceat(ahead[places], starts) <= lengths + size - 1).any())


def suffix_order(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each has in common with the next, by doubled prefixes."""
    n, width = len(ids), 1
    ranks = [np.unique(ids, return_inverse=True)[1].astype(np.int64)]
    while True:
        second = np.zeros(n, np.int64)
        second[:n - width] = ranks[-1][width:] + 1
        pair = ranks[-1] * (n + 1) + second
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(pair[order[1:]] != pair[order[:-1]])])
        width *= 2
        if new[-1] == n - 1 or width >= n:
            break
        rank = np.empty(n, np.int64)
        rank[order] = new
        ranks.append(rank)
    a, b = order[:-1], order[1:]
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = np.flatnonzero((x < n) & (y < n))
        equal = inside[ranks[level][x[inside]] == ranks[level][y[inside]]]
        shared[equal] += 1 << level
    return order, shared


def find_runs(ids: np.ndarray, shortest: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``shortest`` words, by start and period."""
    if not may_repeat(ids, shortest):
        return []
    order, shared = suffix_order(ids)
    words, suffixes = ids.tolist(), order.tolist()
    owner, members, found = {}, {}, []
    edges = np.flatnonzero(shared >= shortest // 2)
    edges = edges[np.argsort(-shared[edges], kind="stable")]

    def class_of(place: int) -> int:
        top = place
        while (above := owner.get(top, top)) != top:
            top = above
        while place != top:
            owner[place], place = top, owner[place]
        return top

    for edge, lcp in zip(edges.tolist(), shared[edges].tolist()):
        small, large = class_of(suffixes[edge]), class_of(suffixes[edge + 1])
        mine, others = members.pop(small, None) or [small], members.pop(large, None) or [large]
        if len(mine) > len(others):
            small, large, mine, others = large, small, others, mine
        owner[small] = large
        for place in mine:
            insort(others, place)
        own = set(mine)
        for place in mine:
            at = bisect_left(others, place)
            for i, j in zip(others[max(at - 1, 0):at + 1], others[max(at, 1):at + 2]):
                # Only at a run's start do the words before both places differ.
                if (j - i <= lcp and j - i + lcp >= shortest and not (i in own and j in own)
                        and (i == 0 or words[i - 1] != words[j - 1])):
                    found.append((i, j - i + lcp, j - i))
        members[large] = others
    return sorted(found)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, of each run only the first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def collapse_repetition(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 12) -> DataFrame:
    """``key``, ``runs`` and ``text`` with each run of ``shortest`` words or more cut to its first period.

    ``runs`` has ``start`` (word number from 0), ``length`` and ``period``, by start and then period. Words are
    separated by ASCII white space and compared exactly; they come back joined by single spaces. A NULL text,
    or one without words, has no runs and comes back empty. Every row is handled by itself.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for value in batch.column("text"):
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                first = {}
                ids = np.fromiter(map(first.setdefault, words, range(len(words))), np.int64, len(words))
                own = find_runs(ids, shortest)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                texts.append(collapsed(words, own).decode())
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(runs, kind), pa.array(texts, pa.string())],
                                             ["key", "runs", "text"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        each, f"key {kind}, runs {RUNS}, text string").select(F.col("key").alias(key), "runs", F.col("text").alias(text))
