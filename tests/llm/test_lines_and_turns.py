"""Shared lines, periodic runs and conversation repair against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from hourcast.llm.lines import drop_shared_lines
from hourcast.llm.repetition import collapse_repetition, collapsed, find_runs
from hourcast.llm.structure import FAULTS, audit_conversations, cheapest_edits, repaired_turns, turn_digests

SPACE = " \t\n\x0b\f\r"


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def test_shared_lines_leave_every_document(spark):
    rng = random.Random(2)
    pool = ["Share this", " share THIS\t", "ÉTÉ", "été", "", "   ", "menu", "a ", "a"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 9)) + [f"own {i}"] * rng.randrange(2)), "x") for i in range(60)]
    rows += [(100, None, "x"), (101, "", None), (102, "\n" * 200 + "menu", "x"), (103, "rare\nrare\nrare\nrare", "x")]
    rows += [rows[0]] * 12
    docs = {(i, t) for i, t, _ in rows}
    held = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            held.setdefault(key_of(line), set()).add((doc, text))
    common = {k for k, d in held.items() if k and len(d) >= 10}
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, dropped string")
    found = drop_shared_lines(frame).collect()
    assert len(found) == len(rows) and common
    texts = dict(docs)
    for r in found:
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [line for line in lines if key_of(line) not in common]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_shared_lines(frame.limit(0)).count() == 0


def plain_runs(words, shortest=12):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(shortest, 2 * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_are_those_of_every_period():
    rng = random.Random(3)
    for trial in range(1500):
        kinds, size = rng.choice((1, 2, 3, 9)), rng.randrange(0, 70)
        words = [rng.randrange(kinds) for _ in range(size)]
        if trial % 2:
            part = words[:rng.randrange(1, 15)]
            words = words + part * rng.randrange(2, 6) + part[:rng.randrange(len(part) + 1)] + words[::-1]
        assert find_runs(np.array(words, np.int64)) == plain_runs(words), words
    long = list(range(300)) * 70
    assert find_runs(np.array(long)) == [(0, 21000, 300)] and find_runs(np.zeros(30000, np.int64)) == [(0, 30000, 1)]


def test_repetition_is_cut_to_its_first_period(spark):
    texts = [None, "", " \n", "a b " * 20 + "c", "x y  z", ("one two three four five six seven\n" * 3).upper()]
    found = {r["doc_id"]: r for r in collapse_repetition(spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert [found[i]["text"] for i in range(6)] == ["", "", "", "a b c", "x y z", "ONE TWO THREE FOUR FIVE SIX SEVEN"]
    assert [tuple(r) for r in found[3]["runs"]] == [(0, 40, 2)] and found[4]["runs"] == []
    assert collapsed([b"a"] * 12, [(0, 12, 1)]) == b"a"


def plain_edits(turns):
    """The cheapest edits by trying every script with up to two turns inserted at each place."""
    best = None
    options = [[("D", "", 2)] if FAULTS[f] in ("blank", "duplicate") else
               [("D", "", 2), ("K", i, 5 * (f == 3)), ("R", "u", 1 + 5 * (f == 3)), ("R", "a", 1 + 5 * (f == 3))] for i, f in turns]
    inserts = ["", "u", "a", "ua", "au"]
    for script in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            cost = sum(c for _, _, c in script) + 5 * sum(map(len, added))
            if best and cost > best[0]:
                continue
            roles = added[0] + "".join(r + a for (_, r, _), a in zip(script, added[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                letters = "I" * len(added[0]) + "".join(e + "I" * len(a) for (e, _, _), a in zip(script, added[1:]))
                best = min(best or (cost, letters), (cost, letters))
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    assert cheapest_edits([]) == (0, "")
    for _ in range(150):
        turns = [(rng.choice("suuaa "), rng.choice((0, 0, 0, 1, 2, 3))) for _ in range(rng.randrange(1, 5))]
        assert cheapest_edits(turns) == plain_edits(turns), turns
    assert cheapest_edits([("u", 0), ("a", 0)] * 5000) == (0, "K" * 10000)


def test_repaired_conversations_have_the_form(spark):
    # Made-up turns: blank, repeated, cut off, with wrong roles and without numbers.
    rng, rows = random.Random(7), []
    for conv in range(80):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, rng.choice((turn, turn, None, turn + 3)), rng.choice(("system", "user", "assistant", "user", None)),
                         rng.choice(("Yes.", "No!", "cut off", " \n", None, f"Turn {turn}?"))))
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    audits = audit_conversations(frame)
    turns = repaired_turns(frame, audits)
    found, digests = {}, {r["conv_id"]: r["sha256"] for r in turn_digests(turns).collect()}
    for r in turns.collect():
        found.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"]))
    held = {r["conv_id"]: r for r in audits.collect()}
    assert sorted(held) == list(range(80)) and digests.keys() == found.keys()
    for conv, r in held.items():
        own = sorted(found.get(conv, []))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in own))
        assert len(own) == len(r["audit"]) - r["audit"].count("D")
        numbers = [t for c, t, _, _ in rows if c == conv and t is not None]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r["blank"] == sum(c == conv and not (x or "").strip() for c, _, _, x in rows)
        if own:
            assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in own).encode()).hexdigest()
    assert audit_conversations(frame.limit(0)).count() == 0
