"""Lines that many documents share, dropped from all of them.

Each document sends one slim row per line: a hash of the line, the document and the line's position.
The rows are partitioned by ranges of hashes and sorted by document and position inside them, so that
each document's first occurrence of a line is told by the row before it. What comes back is a compressed
bitmap for each document that loses lines, never text.

A very frequent line is dealt over many ranges, as these also go by a bucket of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.texts import settled

SPACE = " \t\n\x0b\f\r"
BUCKETS = 64
#: Lines that one number of a bitmap stands for.
WORD_BITS = 63


def text_lines(text: str) -> Column:
    """The lines of a text, split at line feeds; a NULL or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space around it, with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(SPACE))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, capitals, capitals.lower()))


def _document(key: str, text: str) -> Column:
    return F.xxhash64(key, text)


def shared_line_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 10,
                        min_chars: int = 1) -> DataFrame:
    """``document`` and ``dropped`` for each document with lines found in at least ``min_docs`` documents.

    ``dropped`` lists the parts of a bitmap that are not empty, as ``word`` and ``bits``: line ``n``, from 0,
    is dropped if bit ``n % 63`` of word ``n / 63`` is set. Keys of under ``min_chars`` characters are never
    dropped. Repeated rows of one document count once.
    """
    found = F.transform(text_lines(text), lambda line: line_key(line))
    hashed = F.transform(found, lambda k: F.when(F.length(k) >= min_chars, F.xxhash64(k)))
    rows = (docs.select(_document(key, text).alias("document"), F.posexplode(hashed).alias("place", "line"))
            .filter("line is not null").withColumn("bucket", F.pmod("document", F.lit(BUCKETS)).cast("int")))
    ranged = settled(rows.repartitionByRange("line", "bucket").sortWithinPartitions("line", "bucket", "document", "place"))
    inside = Window.partitionBy("line", "bucket").orderBy("document", "place")
    first = ~F.lag("document").over(inside).eqNullSafe(F.col("document"))
    frequent = (ranged.withColumn("first", first).filter("first").groupBy("line").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_docs).select("line"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place") % WORD_BITS)
    words = (ranged.join(frequent, "line", "left_semi").groupBy("document", F.floor(F.col("place") / WORD_BITS).cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("bits")))
    return words.groupBy("document").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents have; the others are joined again.

    Lines count as equal without ASCII white space around them and without regard to A-Z or a-z. Adds
    ``n_lines``, before dropping, and ``n_dropped``. A NULL text is one empty line, so it becomes empty.
    """
    bitmaps = shared_line_bitmaps(docs, key, text, min_docs, min_chars)
    # The caller's columns stay packed, so none of their names can clash.
    packed = docs.select(F.struct(*docs.columns).alias("row"), _document(key, text).alias("own"))
    joined = packed.join(bitmaps, F.col("own") == F.col("document"), "left").withColumn("words", F.map_from_entries("dropped"))

    def kept(_, place):
        bits = F.try_element_at("words", F.floor(place / WORD_BITS).cast("int"))
        return F.coalesce(F.getbit(bits, place % WORD_BITS), F.lit(0)) == 0
    lines = text_lines(f"row.{text}")
    left = F.when(F.col("words").isNull(), lines).otherwise(F.filter(lines, kept))
    dropped = F.coalesce(F.aggregate("dropped", F.lit(0).cast("bigint"), lambda n, w: n + F.bit_count(w["bits"])), F.lit(0))
    others = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    return joined.select(
        *[F.col(f"row.`{c}`").alias(c) for c in others], F.array_join(left, "\n").alias(text),
        F.size(lines).cast("bigint").alias("n_lines"), dropped.cast("bigint").alias("n_dropped"))
