"""Formatting conversations as training windows with a loss mask.

Every turn is written as ``<turn ROLE>\\nTEXT</turn>\\n``. Inside roles and texts ``&`` and ``<``
become ``&amp;`` and ``&lt;``, so no text can imitate a marker and reading back is exact.

Windows are aligned to turns. Prefix sums of the turns' words choose the spans: a turn belongs
to the window in which its last word falls, in steps of half the budget. A later window begins
with the conversation's system turn and with the closing turns of the window before, up to a
quarter of the budget; these repeat text, so the loss mask covers only assistant turns that are
new. A window exceeds its budget only where a single turn is longer than half of it, or the
system turn longer than a quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.texts import word_count

TURN_END = "</turn>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame, budget: int = 2048) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (from 0), ``text``, ``n_repeated`` (leading
    turns seen before), ``n_turns`` (all turns in it) and ``loss`` (array of ``start``, ``length``
    in characters of ``text``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    go by number, those with equal numbers by role and text; a NULL role or text is empty, and
    rows with a NULL ``conv_id`` form one conversation. The system turn is the first turn, if its
    role is ``system``. An empty table gives no windows.
    """
    step, history, by_place = budget // 2, budget // 4, Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    placed = (rows.withColumn("_words", word_count("text") + 1)
              .withColumn("_place", F.row_number().over(by_place))
              .withColumn("_end", F.sum("_words").over(so_far))
              .withColumn("_step", F.floor((F.col("_end") - 1) / step))
              .withColumn("window", F.dense_rank().over(
                  Window.partitionBy("conv_id").orderBy("_step")) - 1))
    span = Window.partitionBy("conv_id", "window")
    spanned = (placed.withColumn("_span_end", F.max("_end").over(span))
               .withColumn("_last", F.max("window").over(Window.partitionBy("conv_id"))))
    system = (F.col("_place") == 1) & (F.col("role") == "system")
    later = F.col("window") < F.col("_last")
    # The windows each turn appears in: its own, the next as history, all later ones if system.
    uses = F.when(system & later, F.sequence("window", "_last")).when(
        later & (F.col("_span_end") - F.col("_end") + F.col("_words") <= history),
        F.array(F.col("window"), F.col("window") + 1)).otherwise(F.array("window"))
    used = (spanned.withColumn("_own", F.col("window")).withColumn("window", F.explode(uses))
            .withColumn("_new", F.col("window") == F.col("_own")))
    opening = F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">\n"))
    pieces = (used.withColumn("_open", opening).withColumn("_body", escaped(F.col("text")))
              .withColumn("_piece", F.concat("_open", "_body", F.lit(TURN_END)))
              .withColumn("_to", F.sum(F.length("_piece")).over(
                  span.orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))))
    start = F.col("_to") - F.length("_piece") + F.length("_open")
    masked = F.when(F.col("_new") & (F.col("role") == "assistant"), F.struct(
        start.alias("start"), F.length("_body").cast("bigint").alias("length")))
    collected = pieces.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("_place", "_piece"))).alias("_pieces"),
        F.count_if(~F.col("_new")).alias("n_repeated"), F.count(F.lit(1)).alias("n_turns"),
        F.array_sort(F.collect_list(masked)).alias("loss"))
    return collected.select("conv_id", "window",
                            F.array_join(F.col("_pieces._piece"), "").alias("text"),
                            "n_repeated", "n_turns", "loss")


def read_turns(windows: DataFrame) -> DataFrame:
    """Add ``turns`` to formatted windows: ``role`` and ``text`` of each new turn, unescaped."""
    pieces = F.slice(F.split("text", TURN_END), F.col("n_repeated").cast("int") + 1,
                     (F.col("n_turns") - F.col("n_repeated")).cast("int"))

    def turn(piece):
        at = F.instr(piece, ">\n")
        return F.struct(unescaped(F.substr(piece, F.lit(7), at - 7)).alias("role"),
                        unescaped(F.substr(piece, at + 2)).alias("text"))
    return windows.withColumn("turns", F.transform(pieces, turn))


def read_loss(windows: DataFrame) -> DataFrame:
    """Add ``loss_text`` to formatted windows: all text under the loss mask, unescaped."""
    return windows.withColumn("loss_text", F.array_join(F.transform("loss", lambda s: unescaped(
        F.substr(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""))


def conversation_digest(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: ``n_turns``, ``turns_sha256`` (of role, line
    feed, text and line feed per turn), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                F.lit("\n"))), "")
    parts = read_loss(read_turns(windows)).groupBy("conv_id").agg(
        F.sum(F.size("turns")).cast("bigint").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("window", told.alias("told"), "loss_text"))).alias("_all"),
        F.sum(F.length("text")).cast("bigint").alias("formatted_chars"))
    loss = F.array_join(F.col("_all.loss_text"), "")
    return parts.select("conv_id", "n_turns",
                        F.sha2(F.array_join(F.col("_all.told"), ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("bigint").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
