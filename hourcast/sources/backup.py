"""Plain-text dumps of the forecast table: tab-separated ``COPY`` data lines.

Export turns each row into one line; restore reads dump lines (``line_no``, ``line``), keeps the
data block between the ``COPY ... FROM stdin;`` header and the ``\\.`` terminator, and parses it
back into a typed table. Both directions are column expressions over distributed rows.

Text format: ``\\N`` is NULL; inside text a backslash is ``\\\\`` and tab, newline and carriage
return are ``\\t``, ``\\n`` and ``\\r``; doubles use their shortest round-trip decimal text without
a trailing ``.0``; times are UTC with ``+00`` and only as many fraction digits as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.functions.numeric import shortest_scientific
from hourcast.operators.validation import table_rule_counts
from hourcast.schema import KEY, TABLE_COLUMNS, TABLE_SCHEMA

NULL_TOKEN = "\\N"
END_OF_DATA = "\\."
TABLE_NAME = "public.weather_forecast"


def copy_header(table_name: str = TABLE_NAME) -> str:
    return f"COPY {table_name} ({', '.join(TABLE_COLUMNS)}) FROM stdin;"


# ---------------------------------------------------------------- export
def _escape(c: Column) -> Column:
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def _double_text(name: str) -> Column:
    """Shortest decimal text; a value written with an exponent has its point moved instead."""
    text = F.col(name).cast("string")
    power = "cast(substring_index(t, 'e', -1) as int)"
    digits = "rtrim('0', translate(substring_index(t, 'e', 1), '.-', ''))"
    moved = F.expr(f"""transform(array({shortest_scientific(name)}), t -> transform(array({digits}), d -> concat(
        if(t like '-%', '-', ''),
        if({power} < 0, concat('0.', repeat('0', -{power} - 1), d), rpad(d, {power} + 1, '0')),
        if({power} >= 0 and length(d) > {power} + 1, concat('.', substring(d, {power} + 2)), '')))[0])[0]""")
    # Only texts with an exponent need the costly way.
    return (F.when(text.contains("E"), moved)
            .when(text.endswith(".0"), F.expr(f"substring(cast({name} as string), 1, length(cast({name} as string)) - 2)"))
            .otherwise(text))


def _time_text(c: Column) -> Column:
    frac = F.regexp_replace(F.lpad((F.unix_micros(c) % 1000000).cast("string"), 6, "0"), "0+$", "")
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                    F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
                    F.lit("+00"))


def _field(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        text = _escape(c)
    elif isinstance(dtype, T.DoubleType):
        text = _double_text(name)
    elif isinstance(dtype, T.TimestampType):
        text = _time_text(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def export_backup(table: DataFrame) -> DataFrame:
    """One dump line per table row: (id, line)."""
    fields = [_field(f.name, f.dataType) for f in TABLE_SCHEMA.fields]
    return table.select("id", F.concat_ws("\t", *fields).alias("line"))


def write_backup(table: DataFrame, path: str, table_name: str = TABLE_NAME) -> DataFrame:
    """Write the dump and return its data lines (id, line).

    ``path`` must be new. Lines are formatted once and kept as Parquet under ``path/lines``;
    the text dump is three
    folders, ``1-header``, ``2-data`` and ``3-end``, whose files concatenated in name order
    form one dump. Data lines need no global order: a restore reads them in any order.
    """
    spark = table.sparkSession
    export_backup(table).write.mode("errorifexists").parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")
    spark.createDataFrame([(copy_header(table_name),)], "line STRING").coalesce(1) \
        .write.mode("errorifexists").text(f"{path}/1-header")
    lines.select("line").write.mode("errorifexists").text(f"{path}/2-data")
    spark.createDataFrame([(END_OF_DATA,)], "line STRING").coalesce(1) \
        .write.mode("errorifexists").text(f"{path}/3-end")
    return lines


# ---------------------------------------------------------------- restore
def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``, with their place as ``line_no``.

    Files count in the order of their paths. A place is the file, the start of the part of it that a task
    reads, and the order within; places compare as line numbers do, though none is counted.
    """
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.txt").text(path))
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
                     F.monotonically_increasing_id().alias("row"))
    return text.select(place.alias("line_no"), F.col("value").alias("line"))


def _fixed(place) -> Column:
    return F.struct(*[F.lit(v).alias(k) for k, v in place.asDict().items()]) if isinstance(place, Row) else F.lit(place)


def _unescape(c: Column) -> Column:
    hold = "\u0000"  # NUL cannot occur in dumped text, so it can stand in for a backslash
    c = F.replace(c, F.lit("\\\\"), F.lit(hold))
    for esc, raw in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
        c = F.replace(c, F.lit(esc), F.lit(raw))
    return F.replace(c, F.lit(hold), F.lit("\\"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines strictly between the first ``COPY`` header and the next ``\\.`` line."""
    start = lines.filter(F.col("line").startswith("COPY ")).agg(F.min("line_no")).first()[0]
    if start is None:
        raise ValueError("no COPY block in the dump")
    end = (lines.filter((F.col("line") == END_OF_DATA) & (F.col("line_no") > _fixed(start)))
           .agg(F.min("line_no")).first()[0])
    block = F.col("line_no") > _fixed(start)
    if end is not None:
        block = block & (F.col("line_no") < _fixed(end))
    return lines.filter(block)


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Typed table rows from data lines (line_no, line)."""
    parts = F.split(F.col("line"), "\t", -1)
    cols = []
    for i, f in enumerate(TABLE_SCHEMA.fields):
        raw = parts[i]
        value = F.when(raw != NULL_TOKEN, raw)
        if isinstance(f.dataType, T.StringType):
            cols.append(_unescape(value).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(value.cast("timestamp").alias(f.name))
        else:
            cols.append(value.cast(f.dataType).alias(f.name))
    return lines.select(*cols)


def restore_backup(lines: DataFrame) -> DataFrame:
    """Dump lines back into a typed forecast table (ids kept). Lazy; see ``checked_restore``."""
    return parse_data_lines(data_lines(lines))


def checked_restore(lines: DataFrame) -> DataFrame:
    """Restore and verify non-null keys, unique id and unique key; raises on a violation."""
    table = restore_backup(lines)
    rules = ["null_id", "null_location_name", "null_time", "duplicate_id", "duplicate_key"]
    bad = (table_rule_counts(table).filter(F.col("rule").isin(rules) & (F.col("violations") > 0))
           .collect())
    if bad:
        raise ValueError("restored table breaks its rules: "
                         + ", ".join(f"{r['rule']}={r['violations']}" for r in bad))
    return table


def verify_backup(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Every location and hour that the dump or the table lacks, or whose columns differ.

    NULL equals NULL and NaN equals NaN. A dump of the same table gives no rows.
    """
    others = sorted(c for c in TABLE_COLUMNS if c not in KEY)
    def side(df, name):
        return df.select(*KEY, F.struct(*others).alias(name))
    both = side(restore_backup(lines), "_dump").join(side(table, "_table"), KEY, "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_dump.{c}").eqNullSafe(F.col(f"_table.{c}")), F.lit(c)) for c in others]))
    status = (F.when(F.col("_table").isNull(), "only_in_backup").when(F.col("_dump").isNull(), "only_in_table")
              .when(F.size(changed) > 0, "changed"))
    return both.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        *KEY, "status", F.col("_dump.id").alias("backup_id"), F.col("_table.id").alias("table_id"),
        F.when(F.col("status") == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
