"""Rule checks on stored tables and on incoming batches.

Parquet tables accept NULLs in key columns and have no unique constraints, so the rules of the
stored table are checked explicitly, as aggregates, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourcast.functions import name_too_long
from hourcast.schema import DOUBLE_COLUMNS, KEY, TABLE_SCHEMA


def batch_rule_flags() -> dict:
    """Per-row rule predicates that reject a whole batch (or run) before it is merged."""
    return {
        "null_location_name": F.col("location_name").isNull(),
        "null_time": F.col("time").isNull(),
        "name_too_long": F.coalesce(name_too_long("location_name"), F.lit(False)),
    }


def batch_violations(kept: DataFrame, group: str = "batch_id") -> DataFrame:
    """One row per (group, rule) with at least one violating row among de-duplicated rows.

    Every rule looks at the location and time alone, so Spark can drop sound rows before it de-duplicates.
    """
    flags = batch_rule_flags()
    broken = kept.filter(flags["null_location_name"] | flags["null_time"] | flags["name_too_long"])
    counts = broken.groupBy(group).agg(*[F.count_if(v).alias(k) for k, v in flags.items()])
    stack = ", ".join(f"'{r}', `{r}`" for r in flags)
    return (counts.select(group, F.expr(f"stack({len(flags)}, {stack}) AS (rule, violations)"))
            .withColumn("violations", F.col("violations").cast("bigint"))
            .filter(F.col("violations") > 0))


def table_rule_counts(table: DataFrame, double_columns: list[str] | None = None) -> DataFrame:
    """Number of rows breaking each rule of the stored forecast table (0 when none)."""
    doubles = [c for c in (double_columns or DOUBLE_COLUMNS) if c in table.columns]
    # Duplicates are counted from two grouped counts (partial aggregates), not from windows.
    ids = table.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    keys = table.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    any_nan = F.lit(False)
    for c in doubles:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    simple = table.agg(
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.col("location_name").isNull()).alias("null_location_name"),
        F.count_if(F.col("time").isNull()).alias("null_time"),
        F.count_if(F.coalesce(name_too_long("location_name"), F.lit(False))).alias("name_too_long"),
        F.count_if(any_nan).alias("nan_value"),
    )
    dup_id = ids.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                     .alias("duplicate_id"))
    dup_key = keys.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                       .alias("duplicate_key"))
    parts = [simple.select(F.expr(
        "stack(5, 'null_id', null_id, 'null_location_name', null_location_name, "
        "'null_time', null_time, 'name_too_long', name_too_long, 'nan_value', nan_value) "
        "AS (rule, violations)")),
        dup_id.select(F.lit("duplicate_id").alias("rule"), F.col("duplicate_id").alias("violations")),
        dup_key.select(F.lit("duplicate_key").alias("rule"),
                       F.col("duplicate_key").alias("violations"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("violations").cast("bigint").alias("violations"))


def conform_to_schema(batch: DataFrame, with_id: bool = False, schema: StructType = TABLE_SCHEMA) -> DataFrame:
    """Bind a batch by name to the stored table's columns and types (``id`` optional).

    Extra columns are dropped and missing ones become NULL, so a batch with an added variable
    still loads; the rules above are checked separately before anything is written.
    """
    cols = []
    for f in schema.fields:
        if f.name == "id" and not with_id:
            continue
        value = F.col(f.name) if f.name in batch.columns else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return batch.select(*cols)
