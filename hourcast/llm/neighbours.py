"""Approximate nearest neighbours over balanced posting lists.

Centroids come from halving a bounded sample again and again, so every list gets a like share.
Every vector is filed under its nearest centroid and, near a boundary, under others almost as
near. A query reads the lists whose centroids are at most ``reach`` times as far as the nearest
one. Centroids are searched through a graph that every task holds in memory. Distances are exact
(Euclidean, double precision, on the original vectors); only the choice of lists approximates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.texts import hashed_sample, settled

SAMPLE_ROWS = 20_000
#: Bound on the centroids, which every task holds. Up to it there are about as many lists as each
#: has rows (the square root of all), so a query compares and returns less than in proportion.
MAX_LISTS = 4096
REPLICAS = 4
SHELF_LISTS = 16
PART_ROWS = 5_000
PART_QUERIES = 1_000


def usable(vector: str) -> Column:
    """True for vectors that are not NULL or zero and have only finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``; rounding may cost a few digits."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` parts of the sample (rounded up to a power of two), equal in size.

    Each part is cut at the median between two means that are fitted to it.
    """
    rng, parts = np.random.default_rng(3), [np.arange(len(sample))]
    while len(parts) < lists and min(map(len, parts)) >= 2:
        halves = []
        for part in parts:
            own = sample[part]
            means = own[rng.choice(len(own), 2, replace=False)]
            for _ in range(8):
                near = distances(own, means)
                order = np.argsort(near[:, 0] - near[:, 1], kind="stable")
                cut = len(own) // 2
                means = np.stack([own[order[:cut]].mean(0), own[order[cut:]].mean(0)])
            halves += [part[order[:cut]], part[order[cut:]]]
        parts = halves
    return np.stack([sample[part].mean(0) for part in parts])


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few at random."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, near: int = 12, far: int = 4) -> CentroidGraph:
        count = len(centroids)
        closest = np.concatenate([np.argsort(distances(centroids[i:i + 512], centroids), axis=1)[:, :near + 1]
                                  for i in range(0, count, 512)])
        return cls(centroids, np.concatenate(
            [closest, np.random.default_rng(1).integers(0, count, (count, far))], axis=1))

    def search(self, vectors: np.ndarray, beam: int = 24) -> np.ndarray:
        """Distances (not squared) from every vector to the centroids met on the way, else infinity.

        All vectors walk at once: each looks at the links of its ``beam`` nearest centroids so far
        until that shows it nothing new.
        """
        count = len(self.centroids)
        met = np.full((len(vectors), count), np.inf)
        entries = np.unique(np.linspace(0, count - 1, min(count, beam)).astype(int))
        met[:, entries] = np.sqrt(distances(vectors, self.centroids[entries]))
        moving, width = np.arange(len(vectors)), min(beam, count)
        while len(moving):
            best = np.argpartition(met[moving], width - 1, axis=1)[:, :width]
            seen = np.zeros((len(moving), count), bool)
            seen[np.arange(len(moving))[:, None], self.links[best].reshape(len(moving), -1)] = True
            row, column = np.nonzero(seen & np.isinf(met[moving]))
            for i in range(0, len(row), 100_000):
                r, c = moving[row[i:i + 100_000]], column[i:i + 100_000]
                met[r, c] = np.sqrt(((vectors[r] - self.centroids[c]) ** 2).sum(1))
            moving = moving[np.unique(row)]
        return met


def file_vectors(near: np.ndarray, boundary: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) pairs: the nearest list and up to ``REPLICAS`` - 1 almost as near."""
    order = np.argsort(near, axis=1, kind="stable")[:, :REPLICAS]
    ranked = np.take_along_axis(near, order, axis=1)
    chosen = ranked <= ranked[:, :1] * boundary
    row, place = np.nonzero(chosen)
    return row, order[row, place]


def lists_to_read(near: np.ndarray, sizes: np.ndarray, reach: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) pairs: all lists within ``reach``, and more, nearest first, until ``wanted``
    different vectors are certain to be among them."""
    order = np.argsort(near, axis=1, kind="stable")
    ranked = np.take_along_axis(near, order, axis=1)
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    row, place = np.nonzero((ranked <= ranked[:, :1] * reach) | (before < wanted * REPLICAS))
    return row, order[row, place]


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding", reach: float = 1.5, boundary: float = 1.1) -> DataFrame:
    """For every row marked by ``is_query`` its ``k`` nearest other rows found: ``query_id``,
    ``rank`` (from 1), ``key`` and ``score``, the Euclidean distance; ties go to the smaller key.

    Rows take no part if the key is NULL or the vector is not ``usable``. Vectors have neighbours of their own
    length; those of a length other than the most frequent one are all compared. Rows with the query's own key
    are not its neighbours; a vector stored twice under one key counts once, at its smaller distance. With fewer than ``k`` other rows, all are
    returned. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("asks")).filter(
        F.col("id").isNotNull() & usable("v"))
    common = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = f"query_id {dict(vectors.dtypes)[key]}, id {dict(vectors.dtypes)[key]}, score double"
    renamed = [F.col("query_id"), F.col("rank"), F.col("id").alias(key), F.col("score")]
    if common is None:
        return spark.createDataFrame([], schema).withColumn("rank", F.lit(1)).select(*renamed)
    others = rows.filter(F.size("v") != common["d"]).withColumn("list", -F.size("v"))
    rows = rows.filter(F.size("v") == common["d"])
    wanted = min(MAX_LISTS, round(common["count"] ** 0.5))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_matrix(batch.column("v")) for batch in batches if batch.num_rows]
        if parts:
            every = np.concatenate(parts)
            # In a fixed order, so that every run finds the same centroids.
            found = balanced_centroids(every[np.lexsort(every.T)], wanted)
            yield pa.RecordBatch.from_pydict({"c": pa.array(found.tolist(), pa.list_(pa.float64()))})

    # A bounded sample, gathered in one task; its means are at most MAX_LISTS rows.
    sample = hashed_sample(rows, SAMPLE_ROWS, "id", "v").select("v").repartition(1)
    graph = CentroidGraph.over(np.array([r["c"] for r in sample.mapInArrow(fit, "c array<double>").collect()]))

    def with_lists(choose):
        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    row, found = choose(graph.search(_matrix(part.column("v"))))
                    taken = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found, pa.int32())],
                                                     schema=taken.schema.append(pa.field("list", pa.int32())))
        return listed

    filed_schema = rows.withColumn("list", F.lit(0)).schema
    filed = settled(rows.mapInArrow(with_lists(lambda near: file_vectors(near, boundary)), filed_schema))
    sizes = np.zeros(len(graph.centroids), np.int64)
    for row in filed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    asked = settled(rows.filter("asks").mapInArrow(
        with_lists(lambda near: lists_to_read(near, sizes, reach, k + 1)), filed_schema))
    # Lists with neighbouring centroids lie on one shelf, so that a query gets one answer for all of them.
    # Long shelves are read in parts and many queries in blocks; every pair of them is one group.
    shelf = F.when(F.col("list") < 0, F.col("list")).otherwise(F.floor(F.col("list") / SHELF_LISTS).cast("int"))
    filed = filed.unionByName(others).withColumn("shelf", shelf)
    asked = asked.unionByName(others.filter("asks")).withColumn("shelf", shelf)
    parts = filed.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    blocks = asked.groupBy("shelf").agg(F.ceil(F.count_distinct("id") / PART_QUERIES).cast("int").alias("blocks"))
    split = settled(parts.join(blocks, "shelf"))
    numbered = F.xxhash64("id")
    candidates = (filed.withColumn("asks", F.lit(False)).join(split, "shelf")
                  .withColumn("part", F.pmod(numbered, F.col("parts")).cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    queries = (asked.join(split, "shelf").withColumn("block", F.pmod(numbered, F.col("blocks")).cast("int"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def compare(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids = group.column("id").to_numpy()
        lists = group.column("list").to_numpy()
        every = _matrix(group.column("v").combine_chunks())
        out, order = [], np.argsort(ids[asks], kind="stable")
        asked_ids, asked_lists, asked_vectors = ids[asks][order], lists[asks][order], every[asks][order]
        starts = np.flatnonzero(np.concatenate([[True], asked_ids[1:] != asked_ids[:-1]])) if len(order) else order
        for start, end in zip(starts, [*starts[1:], len(order)]):
            query, q = asked_ids[start], asked_vectors[start]
            read = np.flatnonzero(~asks & np.isin(lists, asked_lists[start:end]))
            other_ids = ids[read]
            far = np.sqrt(((every[read] - q) ** 2).sum(axis=1))
            far[other_ids == query] = np.inf
            near = np.lexsort((other_ids, far))
            # A vector near a boundary lies on several lists.
            near = near[np.sort(np.unique(other_ids[near], return_index=True)[1])]
            near = near[np.isfinite(far[near])][:k]
            out += [(query, other_ids[i], far[i]) for i in near]
        return pa.table({"query_id": [r[0] for r in out], "id": [r[1] for r in out],
                         "score": pa.array([r[2] for r in out], pa.float64())})

    columns = ["shelf", "list", "part", "block", "id", "v", "asks"]
    found = (candidates.select(*columns).unionByName(queries.select(*columns))
             .groupBy("shelf", "part", "block").applyInArrow(compare, schema))
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select(*renamed))
