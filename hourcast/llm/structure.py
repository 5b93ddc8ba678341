"""Conversations brought into the form of an optional system turn and pairs of user and assistant turns.

The cheapest edits are found by dynamic programming backwards over the turns, with one cost for each state
of the form. Cost vectors are stored only at checkpoints, about as many as the square root of the turns;
walking forward, each block between two checkpoints is computed again and gives its edits.

Turns are read as a sorted stream. Of a conversation a task holds a few bytes for each turn, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5
#: Faults of a turn, by their code.
FAULTS = ["none", "blank", "duplicate", "truncated"]
#: States: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after the turn that is due: a user's, or the assistant's after a user's.
DUE = (USER, USER, ASSISTANT, USER)
#: Costs after the last turn: a pair may be completed.
END = (0, 2 * INSERT, INSERT, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}


def kept_state(state: int, initial: str) -> int | None:
    """State after keeping a turn whose role starts with ``initial``, or None if it cannot stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    return DUE[state] if initial == ("a" if state == USER else "u") else None


def _options(state: int, turn: tuple[str, int], after: tuple, now: list) -> list[tuple[str, int, int]]:
    """(edit, total cost, next state) of each edit before or at a turn, in the order of their letters."""
    initial, fault = turn
    found = [("D", DELETE + after[state], state), ("I", INSERT + now[DUE[state]], DUE[state])]
    if FAULTS[fault] not in ("blank", "duplicate"):
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        kept = kept_state(state, initial)
        if kept is not None:
            found.append(("K", extra + after[kept], kept))
        found.append(("R", RELABEL + extra + after[DUE[state]], DUE[state]))
    return found


def _before(turn: tuple[str, int], after: tuple) -> tuple:
    """Costs in each state before ``turn`` from those after it."""
    now = [10 ** 18] * 4
    # Two turns inserted in a row lead back to the same state, so two more passes settle the costs.
    for _ in range(3):
        now = [min(cost for _, cost, _ in _options(state, turn, after, now)) for state in range(4)]
    return tuple(now)


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, of equal ones the first in ASCII order.

    ``turns`` has the initial of each role and the code of its fault. K keeps a turn, R gives it the role that
    is due, D deletes it and I inserts an empty one.
    """
    block = isqrt(len(turns)) + 1
    marks, costs = {}, END
    for i in range(len(turns) - 1, -1, -1):
        if (i + 1) % block == 0:
            marks[i + 1] = costs
        costs = _before(turns[i], costs)
    letters, state, total = [], START, costs[START]
    for start in range(0, len(turns), block):
        end = min(start + block, len(turns))
        vectors = [marks.get(end, END)]
        for i in range(end - 1, start - 1, -1):
            vectors.append(_before(turns[i], vectors[-1]))
        vectors.reverse()
        for i in range(start, end):
            now, after = vectors[i - start], vectors[i - start + 1]
            while True:
                letter, _, state = next(o for o in _options(state, turns[i], after, now) if o[1] == now[state])
                letters.append(letter)
                if letter != "I":
                    break
    while END[state]:
        letters.append("I")
        state = DUE[state]
    return total, "".join(letters)


def _keyed(rows: DataFrame) -> DataFrame:
    """Turns with two hashes of role and text, which tell repeated ones and order those of equal number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return rows.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                       role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("_a"), F.hash(text, role).alias("_b"))


def _flagged(rows: DataFrame) -> DataFrame:
    """Turns with their sort keys, the initial of their role and their fault."""
    keyed = _keyed(rows)
    again = F.row_number().over(Window.partitionBy("conv_id", "_a", "_b").orderBy(F.col("turn").asc_nulls_first())) > 1
    visible = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    last = keyed.select("conv_id", "turn", "_a", "_b", F.substring("role", 1, 1).alias("initial"), visible.alias("_last"))
    fault = (F.when(F.col("_last") == "", FAULTS.index("blank")).when(again, FAULTS.index("duplicate"))
             .when(~F.col("_last").isin(".", "!", "?"), FAULTS.index("truncated")).otherwise(FAULTS.index("none")))
    return last.select("conv_id", "turn", "_a", "_b", "initial", fault.alias("fault"))


AUDIT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation; ``rows`` has ``conv_id``, ``turn``, ``role``, ``text``.

    Turns go by ``turn``, NULL first, equal ones in a fixed order; a NULL role or text counts as empty. A turn's
    first fault counts: blank, duplicate (role and text seen earlier) or truncated (no ``.``, ``!`` or ``?`` at
    its end). ``gaps`` are turn numbers missing between the first and the last, ``illegal`` neighbouring roles
    that cannot follow each other. ``audit`` has the letters of ``cheapest_edits``.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in AUDIT.split(", ")]
        # One shared object for each kind of turn, so that a turn costs a reference.
        kinds, now, turns, numbers, out = {}, None, [], [], []

        def audited():
            counts = [sum(fault == code for _, fault in turns) for code in (1, 2, 3)]
            illegal = sum(a[0] + b[0] not in _LEGAL for a, b in zip(turns, turns[1:]))
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return (now[0], gaps, *counts, illegal, *cheapest_edits(turns))

        def sent(rows):
            kinds = [pa.int64()] * 7 + [pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for conv, turn, initial, fault in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault")]):
                if now is None or now[0] != conv:
                    if now is not None:
                        out.append(audited())
                    now, turns, numbers = (conv,), [], []
                turns.append(kinds.setdefault((initial, fault), (initial, fault)))
                if turn is not None:
                    # First and last number, and how many different ones there are.
                    if not numbers:
                        numbers = [turn, turn, 1]
                    elif turn != numbers[1]:
                        numbers[1:] = turn, numbers[2] + 1
            if len(out) >= 1000:
                yield sent(out)
                out = []
        if now is not None:
            out.append(audited())
        if out:
            yield sent(out)

    sort = ["conv_id", F.col("turn").asc_nulls_first(), "_a", "_b", "fault"]
    return _flagged(rows).repartition("conv_id").sortWithinPartitions(*sort).mapInArrow(each, AUDIT)



def repaired_turns(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of ``audits``: ``conv_id``, ``place``, ``role``, ``text``.

    Rows of one conversation lie together and in order, from place 0. A conversation whose turns were all
    deleted has none.
    """
    kind = "conv_id bigint, place bigint, role string, text string"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, letters, state, place = [], "", START, 0

        def added(conv, role, text, next_state):
            nonlocal state, place
            out.append((conv, place, role, text))
            state, place = next_state, place + 1

        def inserted(conv):
            nonlocal at
            while letters[at:at + 1] == "I":
                added(conv, ROLES[DUE[state]], "", DUE[state])
                at += 1

        def sent():
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "role", "text"])

        at = 0
        for batch in batches:
            for conv, audit, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
                if audit is not None:
                    letters, at, state, place = audit, 0, START, 0
                else:
                    if letters[at] == "K":
                        added(conv, role, text, kept_state(state, role[:1]))
                    elif letters[at] == "R":
                        added(conv, ROLES[DUE[state]], text, DUE[state])
                    at += 1
                inserted(conv)
            if out:
                yield sent()
                out = []

    texts = _keyed(rows).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "_a", "_b", "role", "text")
    first = audits.select("conv_id", "audit")
    # The audit comes before the turns of its conversation.
    sort = ["conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "_a", "_b"]
    return (texts.unionByName(first, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*sort)
            .select("conv_id", "audit", "role", "text").mapInArrow(each, kind))


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of ``role:text`` of all its turns, joined by line feeds.

    ``turns`` come from ``repaired_turns``; they are hashed as they stream by.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def sent(rows):
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array(
                [r[1].hexdigest() for r in rows], pa.string())], ["conv_id", "sha256"])
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")]):
                if place == 0:
                    if state is not None:
                        done.append((now, state))
                    now, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode("utf-8", "replace"))
            if done:
                yield sent(done)
        if state is not None:
            yield sent([(now, state)])
    return turns.mapInArrow(each, "conv_id bigint, sha256 string")
