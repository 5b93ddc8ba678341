"""``rank()`` within a group without sending a whole group to one task.

A window ``rank() OVER (PARTITION BY g ORDER BY v)`` sorts each group in a single task; when a
group is a day or month of every location, that task grows with the data. Here rows are range
partitioned on (g, v) instead, so a large group is spread over many tasks in order. Equal keys
always fall in the same range partition, so ties never straddle a partition boundary and a
row's rank is its rank inside its partition plus the number of rows of its group in earlier
partitions. Those per-(partition, group) counts are a small table of their own, summed by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEFORE = (Window.unboundedPreceding, -1)


def rank_within(df: DataFrame, group: str, order: Column, out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = rank() over (partition by ``group`` order by ``order``) as a bigint.

    ``order`` is a sort order such as ``F.col("v").desc_nulls_first()``. The range-partitioned
    rows are checkpointed so the partition of every row is fixed before it is counted.
    ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    ranges = [partitions] if partitions else []
    ranged = (df.repartitionByRange(*ranges, F.col(group).asc_nulls_first(), order)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(*BEFORE)
    offsets = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.rank().over(Window.partitionBy("_pid", group).orderBy(order))
    return (ranged.withColumn("_local", local).join(offsets, ["_pid", group])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))


def number_rows(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Add ``out``, the place of each row (from 1) when all rows are sorted by ``order``.

    Ranges of ``order`` are numbered in parallel; only one count per range is summed in order.
    """
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    offsets = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(*BEFORE)),
                           F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (ranged.withColumn("_local", local).join(offsets, "_pid")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))
