"""Exact similarity join of documents on their sets of word n-grams.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of distinct
shingles. The join is exact and proceeds in three steps.

1. *Candidates.* Of every set the part with the smallest hashes is dealt out by shingle. Linked
   sets share at least ``kept_share`` of a set within that part, so each may disregard its most
   widespread shingles (a passage that thousands of documents quote, say) and still keep one in
   common with every partner. All sets that keep a shingle join the group of its *leader*, the
   smallest key that holds it; linked sets therefore meet in at least one group, and near copies
   of one text share a few groups rather than one per shingle.
2. *Prefix tree.* Within a group the sets, sorted by how common each shingle is there, are
   stored in a trie. Each set walks it once: sets below a node share the overlap counted on the
   way, subtrees that cannot reach the threshold with what is left of either side are cut, and
   sets that are connected already are passed over. What comes out is a spanning forest of the
   links. Large groups are split into blocks, and every pair of blocks is a task of its own.
3. *Components* of those links.

Documents with equal texts are one node throughout, however many there are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hourcast.llm.components import components
from hourcast.llm.texts import settled, shingles, text_key

#: Share of every set that is dealt out by shingle; more costs shuffle and prunes better.
DEALT_SHARE = 0.5
#: Shingles of the sets in one block of a group; two blocks are in memory at a time.
BLOCK_SHINGLES = 1_000_000


def dealt_size(n, percent: int, share: float):
    """Shingles dealt out of a set with ``n`` (a number or an array)."""
    return np.minimum(n, np.maximum(n + (-percent * n // 100) + 1, np.ceil(share * n).astype(np.int64)))


@lru_cache(maxsize=100_000)
def prefix_sizes(n: int, percent: int, share: float) -> tuple[int, int]:
    """(dealt, kept) of a set with ``n`` shingles: linked sets share one of the ``kept`` rarest
    among the ``dealt`` shingles with the smallest hashes.

    Of the shingles that a set and a partner have in common, both deal at least ``both``. The rarest of
    those is kept if there is room for all that the set deals beside them, whatever the partner's size.
    """
    partner = np.arange(-(-percent * n // 100), 100 * n // percent + 1)
    common = -(-percent * (n + partner) // (100 + percent))
    dealt = int(dealt_size(np.int64(n), percent, share))
    both = np.minimum(dealt - (n - common), dealt_size(partner, percent, share) - (partner - common))
    return dealt, max(n + (-percent * n // 100) + 1, dealt - int(both.min()) + 1)


class Forest:
    """Union-find over positions 0 to n - 1."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


class Node:
    """A stretch of shingles that the sets ``first`` to ``last`` - 1 of the sorted list share."""

    __slots__ = ("part", "end", "first", "last", "smallest", "longest", "children")

    def __init__(self, part, end, first, last, smallest, longest):
        self.part, self.end, self.first, self.last = part, end, first, last
        self.smallest, self.longest, self.children = smallest, longest, []


def build_trie(paths: list[list[int]], sizes: list[int]) -> list[Node]:
    """Roots of the compressed trie over sorted ``paths``; ``sizes`` are the sizes of the sets."""
    roots: list[Node] = []
    work = [(0, len(paths), 0, roots)]
    while work:
        lo, hi, depth, siblings = work.pop()
        while lo < hi:
            path = paths[lo]
            # Sets that end here, or all that go on with the same shingle.
            head = path[depth:depth + 1]
            last = lo + 1
            while last < hi and paths[last][depth:depth + 1] == head:
                last += 1
            other, end = paths[last - 1], depth
            while end < len(path) and end < len(other) and path[end] == other[end]:
                end += 1
            node = Node(frozenset(path[depth:end]), path[end - 1] if end else -1, lo, last,
                        min(sizes[lo:last]), max(map(len, paths[lo:last])) - end)
            siblings.append(node)
            if path != other:
                work.append((lo, last, end, node.children))
            lo = last
    return roots


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Positions of linked sets: a spanning forest of all links among ``sets`` (distinct hashes)."""
    if len(sets) < 2:
        return
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(count), np.int64)
    order[np.argsort(-count, kind="stable")] = np.arange(len(count))
    shared = int((count > 1).sum())  # the rest comes last in the order and overlaps with nothing
    ranks = order[place]
    bounds = np.cumsum([0, *map(len, sets)])
    paths = [np.sort(r[r < shared]).tolist() for r in map(ranks.__getitem__, map(slice, bounds, bounds[1:]))]
    at = sorted(range(len(sets)), key=paths.__getitem__)
    paths, sizes = [paths[i] for i in at], [len(sets[i]) for i in at]
    roots, forest = build_trie(paths, sizes), Forest(len(at))
    for i, path in enumerate(paths):
        held, size = set(path), sizes[i]
        work = [(node, 0) for node in roots]
        while work:
            node, overlap = work.pop()
            if node.first >= i or node.last - node.first == 1 and forest.find(node.first) == forest.find(i):
                continue
            overlap += len(node.part & held)
            left = min(node.longest, len(path) - bisect_left(path, node.end + 1))
            if (overlap + left) * (100 + percent) < percent * (size + node.smallest):
                continue
            if node.children:
                work.extend((child, overlap) for child in node.children)
                continue
            for j in range(node.first, min(i, node.last)):
                if overlap * (100 + percent) >= percent * (size + sizes[j]) and forest.join(i, j):
                    yield at[i], at[j]


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    """Key and text of the rows whose key this task has not met yet."""
    seen: set[int] = set()
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            if key not in seen and text.is_valid:
                seen.add(key)
                yield key, text.as_py()


def set_sizes(docs: DataFrame, keep: list[str], text: str, size: int) -> DataFrame:
    """The columns ``keep`` of every row and ``n_shingles``, the size of its set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(np.unique(shingles(t.as_py() or "", size))) for t in batch.column("_set_text")]
            kept = batch.drop_columns(["_set_text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(n, pa.int64())], schema=kept.schema.append(
                pa.field("n_shingles", pa.int64())))

    schema = docs.select(*keep).withColumn("n_shingles", F.lit(0).cast("bigint")).schema
    return docs.select(*keep, F.col(text).alias("_set_text")).mapInArrow(count, schema)


def candidate_groups(texts: DataFrame, percent: int, size: int) -> DataFrame:
    """``key`` and ``leader``: every text joins the groups of the shingles it keeps."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, parts, waiting = [], [], [], 0

        def flushed():
            lengths = [len(p) for p in parts]
            return pa.RecordBatch.from_pydict({
                "token": pa.array(np.concatenate(parts).view(np.int64)),
                "key": pa.array(np.repeat(np.array(keys, np.int64), lengths)),
                "n": pa.array(np.repeat(np.array(counts, np.int32), lengths))})

        for key, text in _first_of_each(batches):
            found = np.unique(shingles(text, size))
            if len(found):
                parts.append(found[:prefix_sizes(len(found), percent, DEALT_SHARE)[0]])
                keys.append(key)
                counts.append(len(found))
                waiting += len(parts[-1])
            if waiting > 500_000:
                yield flushed()
                keys, counts, parts, waiting = [], [], [], 0
        if parts:
            yield flushed()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, leaders = [], []
            for key, n, shared in zip(batch.column("key").to_pylist(), batch.column("n").to_pylist(),
                                      batch.column("shared").to_pylist()):
                dealt, kept = prefix_sizes(n, percent, DEALT_SHARE)
                # Shingles that no other text holds are the rarest, so they use up places first.
                rarest = sorted((s["df"], s["token"], s["leader"]) for s in shared)[:max(0, kept - (dealt - len(shared)))]
                chosen = {leader for _, _, leader in rarest}
                keys += [key] * len(chosen)
                leaders += chosen
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()),
                                              "leader": pa.array(leaders, pa.int64())})

    holders = Window.partitionBy("token")
    shared = (texts.mapInArrow(deal, "token bigint, key bigint, n int")
              .withColumn("df", F.count(F.lit(1)).over(holders))
              .withColumn("leader", F.min("key").over(holders))
              .withColumn("_other", F.max("key").over(holders)).filter("leader < _other"))
    return (shared.groupBy("key", "n").agg(F.collect_set(F.struct("df", "token", "leader")).alias("shared"))
            .mapInArrow(choose, "key bigint, leader bigint"))


def jaccard_links(docs: DataFrame, text: str = "text", percent: int = 75, size: int = 5) -> DataFrame:
    """``a``, ``b``: text keys of linked texts, enough of them to connect all that are linked."""
    texts = docs.select(text_key(text).alias("key"), F.col(text).alias("text")).filter("text is not null")
    groups = settled(candidate_groups(texts, percent, size))

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, value in _first_of_each(batches):
            yield pa.RecordBatch.from_pydict({"key": [key], "text": pa.array([value], pa.string())})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, value in _first_of_each(batches):
            found = np.unique(shingles(value, size)).view(np.int64)
            yield pa.RecordBatch.from_pydict({"key": [key], "tokens": pa.array([found], pa.list_(pa.int64()))})

    wanted = groups.select("key").distinct()
    sets = (texts.mapInArrow(once, "key bigint, text string").join(wanted, "key", "left_semi")
            .mapInArrow(collect, "key bigint, tokens array<bigint>").dropDuplicates(["key"]))
    members = groups.join(sets, "key")
    blocks = members.groupBy("leader").agg(
        F.ceil(F.sum(F.size("tokens")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    pairs = (members.join(blocks, "leader").withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("_low", F.least("_own", "_other")).withColumn("_high", F.greatest("_own", "_other")))

    def link(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_numpy()
        sets = [np.asarray(t.values) for t in group.column("tokens")]
        found = [(keys[i], keys[j]) for i, j in linked_sets(sets, percent)]
        return pa.table({"a": pa.array([p[0] for p in found], pa.int64()),
                         "b": pa.array([p[1] for p in found], pa.int64())})

    return (pairs.select("leader", "_low", "_high", "key", "tokens").groupBy("leader", "_low", "_high")
            .applyInArrow(link, "a bigint, b bigint"))


def text_groups(docs: DataFrame, key: str, text: str, percent: int, size: int) -> DataFrame:
    """``text_key``, ``root`` (text key shared by all connected texts) and the smallest ``key`` of
    the component, for every distinct text."""
    roots = components(jaccard_links(docs, text, percent, size))
    least = docs.filter(F.col(text).isNotNull()).groupBy(text_key(text).alias("text_key")).agg(
        F.min(key).alias("_least"))
    rooted = settled(least.join(roots, F.col("text_key") == F.col("node"), "left").select(
        "text_key", F.coalesce("root", "text_key").alias("root"), "_least"))
    return rooted.join(rooted.groupBy("root").agg(F.min("_least").alias("component_id")), "root")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75,
                      size: int = 5) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest key reachable over links, the row's own included. A NULL or
    wordless text has no shingles and is its own component. Rows with a NULL key take part; a
    component without any key has a NULL id. Rows that repeat are returned as often.
    """
    sized = set_sizes(docs.withColumn("_text_key", text_key(text)), [key, "_text_key"], text, size)
    groups = text_groups(docs, key, text, percent, size).select("text_key", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key))
    return sized.join(groups, F.col("_text_key") == F.col("text_key"), "left").select(
        key, "n_shingles", own.alias("component_id"))


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75,
                 size: int = 5) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest key.

    Rows without words are kept as they are.
    """
    groups = settled(text_groups(docs, key, text, percent, size))
    chosen = groups.filter(F.col("_least").eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.min("text_key").alias("_kept"), F.first("component_id").alias("_kept_id"))
    keyed = docs.withColumn("_text_key", text_key(text))
    worded = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = (keyed.filter(worded).join(chosen, (F.col("_text_key") == F.col("_kept"))
                                      & F.col(key).eqNullSafe(F.col("_kept_id")))
            .dropDuplicates(["_text_key"]))
    return kept.select(*docs.columns).unionByName(docs.filter(~worded))
