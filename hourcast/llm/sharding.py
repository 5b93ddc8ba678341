"""Consistent placement of documents in shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The shards
take turns, each claiming the first free slot of its order, until the table is full; so every
shard owns the same number of slots, give or take one, and adding or removing a shard moves few
documents besides those it has to. A document hashes to a slot and the table names its shard.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The table is broadcast, so its size is bounded; a primes' table of this size is a few MB.
MAX_SLOTS = 1_000_003


def is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: list[str], slots: int = 65_537) -> list[int]:
    """For each slot the position in ``shards`` of its owner.

    The preference order of a shard is ``offset + j * skip`` modulo the prime ``slots``, a
    permutation for every skip. Equal names would own the same order, so they are refused, as are
    more shards than slots.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shard names must be distinct, at least one and at most one per slot")
    if not is_prime(slots) or slots > MAX_SLOTS:
        raise ValueError(f"slots must be a prime up to {MAX_SLOTS}, not {slots}")
    seeds = [(zlib.crc32(b"offset:" + s.encode()), zlib.crc32(b"skip:" + s.encode())) for s in shards]
    nearest = [offset % slots for offset, _ in seeds]
    skips = [skip % (slots - 1) + 1 for _, skip in seeds]
    owners = [-1] * slots
    free = slots
    while free:
        for shard in range(min(len(shards), free)):
            slot = nearest[shard]
            while owners[slot] >= 0:
                slot = (slot + skips[shard]) % slots
            owners[slot] = shard
            nearest[shard] = (slot + skips[shard]) % slots
            free -= 1
    return owners


def lookup_frame(spark: SparkSession, owners: list[int]) -> DataFrame:
    """The table as rows ``_slot``, ``_shard``."""
    owned = F.split(F.lit(",".join(map(str, owners))), ",")
    return spark.range(1).select(F.posexplode(owned).alias("_slot", "_shard")).select(
        "_slot", F.col("_shard").cast("int"))


def placement_key(key: str, text: str) -> Column:
    """Hash that places a row: of its key, or of its text where the key is NULL."""
    return F.when(F.col(key).isNull(), F.xxhash64(F.lit("text"), text)).otherwise(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: list[str], slots: int = 65_537,
                    key: str = "doc_id", text: str = "text", out: str = "shard") -> DataFrame:
    """Add the column ``out``, the position in ``shards`` of each row's shard.

    No row moves: the bounded lookup table is broadcast. Rows with the same key share a shard;
    rows without a key are placed by their text, and rows with neither go to one shard. An
    existing column ``out`` is replaced.
    """
    table = lookup_frame(docs.sparkSession, lookup_table(shards, slots))
    slot = F.pmod(placement_key(key, text), F.lit(slots)).cast("int")
    placed = docs.drop(out).withColumn("_slot", slot).join(F.broadcast(table), "_slot")
    return placed.drop("_slot").withColumnRenamed("_shard", out)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000,
                 shard: str = "shard") -> None:
    """Write one folder per shard under the new folder ``path``; a large shard is written by
    many tasks, because each task holds a range of (shard, hash)."""
    (sharded.withColumn("_order", F.rand(7)).repartitionByRange(shard, "_order").drop("_order")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy(shard).parquet(path))
