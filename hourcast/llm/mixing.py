"""Mixing sources to target weights with a cap on repetition.

Capped water-filling sets how many words each source contributes: the total is dealt out by
weight, a source that would exceed ``max_epochs`` times its size is clamped there, and what it
leaves is dealt out again among the others until no source is above its cap. Documents are then
taken whole as often as the target covers the source, and a seeded order decides which of them
the remaining fraction repeats once more; the last one of those is taken in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.texts import settled, word_count

#: Ordered slices of a source, so that the running sum over a large source is split over tasks.
SLICES = 4096


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``size``, ``weight`` > 0), one row per source.

    Each round is one small aggregate: sources whose share exceeds their cap are clamped, and
    the level (words per unit of weight) is set anew for the rest. A source once above its cap
    stays above it, because the level only rises.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)).alias("used"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
                          F.count_if(full).alias("n")).first()
        if row["n"] == clamped or not row["weight"]:
            break
        clamped, level = row["n"], max(0.0, total - row["used"]) / row["weight"]
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(
        cap, F.col("weight") * F.lit(level)) if row["weight"] else cap).otherwise(0.0))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 2.0,
                seed: int = 0, key: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """Say for every document how many of its words the mix takes.

    ``weights`` has one row per source: ``source`` and ``weight`` (a NULL source is a source;
    sources without a row weigh 0 and are left out of the mix). ``share`` is the size of the mix
    relative to all words. Returns ``key``, ``source``, ``text_key``, ``size``, ``source_size``, ``target`` and
    ``taken``; the words taken of a source add up to its rounded target. Rows that agree in key,
    size and text are alike to the seeded order. A source without words has target 0.
    """
    sized = docs.select(F.col(key).alias("_key"), F.col(source).alias("_source"),
                        F.xxhash64(text).alias("_text"), word_count(text).alias("size")).withColumn(
        "_slice", F.pmod(F.xxhash64(F.lit(seed), "_key", "_text"), F.lit(SLICES)))
    slices = settled(sized.groupBy("_source", "_slice").agg(F.sum("size").alias("_words")))
    sizes = slices.groupBy("_source").agg(F.sum("_words").alias("size"))
    weighted = (sizes.join(weights.select(F.col("source").alias("_name"), "weight"),
                           F.col("_source").eqNullSafe(F.col("_name")), "left").drop("_name")
                .withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0))))
    total = share * (weighted.agg(F.sum("size")).first()[0] or 0)
    targets = water_fill(weighted, total, max_epochs).withColumnRenamed("size", "source_size")
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    plan = (offsets.alias("o").join(targets.alias("t"),
                                    F.col("o._source").eqNullSafe(F.col("t._source")))
            .select(F.col("o._source").alias("_s"), F.col("_slice").alias("_p"), "_before",
                    "source_size", "target"))
    within = Window.partitionBy("_source", "_slice").orderBy("_key", "_text").rowsBetween(
        Window.unboundedPreceding, -1)
    wanted = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    rest = wanted - whole * F.col("source_size")
    start = F.col("_before") + F.coalesce(F.col("_within"), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return (sized.withColumn("_within", F.sum("size").over(within))
            .join(plan, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_p")))
            .select(F.col("_key").alias(key), "size", "source_size", "target",
                    (whole * F.col("size") + part).cast("bigint").alias("taken"),
                    F.col("_source").alias(source), F.col("_text").alias("text_key")))


def apply_mix(docs: DataFrame, mix: DataFrame, key: str = "doc_id", source: str = "source",
              text: str = "text") -> DataFrame:
    """The mixed documents: each row as often as the mix takes it, with the columns of ``docs``.

    A part of a document keeps its leading words and the white space between them. Documents
    without words have nothing to take and are left out.
    """
    taken = (mix.filter("taken > 0")
             .groupBy(F.col(key).alias("_k"), F.col(source).alias("_s"), F.col("text_key").alias("_t"))
             .agg(F.max("size").alias("_size"), F.sum("taken").alias("_taken"),
                  F.count(F.lit(1)).alias("_rows")))
    one = docs.withColumn("_text_key", F.xxhash64(text)).join(
        taken, F.col(key).eqNullSafe(F.col("_k")) & F.col(source).eqNullSafe(F.col("_s"))
        & (F.col("_text_key") == F.col("_t")))
    # Rows that repeat exactly share what the mix takes of them, to the nearest word.
    words = F.floor(F.col("_taken") / F.col("_rows"))
    lengths = F.transform(F.sequence(F.lit(0), F.floor((words - 1) / F.col("_size"))),
                          lambda i: F.least(F.col("_size"), words - i * F.col("_size")))
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(F.col("_words") == F.col("_size"), F.col(text)).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), ""))
    return (one.filter(words > 0).withColumn("_words", F.explode(lengths)).withColumn(text, cut)
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0),
                   source: str = "source") -> DataFrame:
    """Weights for sources nobody has weighed yet: ``cycle``, repeated over the sources in code
    point order, a NULL source last. One row per source."""
    names = docs.select(F.col(source).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return names.withColumn("weight", F.get(weights, F.pmod(place, F.lit(len(cycle)))))
