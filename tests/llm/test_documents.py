"""Operators on documents against plain-Python readings of small tables made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm.components import components
from hourcast.llm.decontamination import contaminated_documents, drop_contaminated
from hourcast.llm.jaccard import drop_similar, linked_sets, similar_documents
from hourcast.llm.language import fit_language, identify_language
from hourcast.llm.licences import NOTICES, file_notices, scan_licences
from hourcast.llm.mixing import apply_mix, cycled_weights, mix_sources
from hourcast.llm.passages import (compact_windows, further_parts, meeting_pieces, repeated_passages, similar_parts,
                                    similar_stretches)
from hourcast.llm.sharding import lookup_table, shard_documents
from hourcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random prose with near copies at many distances, exact copies, and odd rows."""
    rng = random.Random(4)
    out, quoted = [], prose(rng, 60)
    for _ in range(25):
        base = prose(rng, rng.randrange(4, 220))
        out.append(base)
        for _ in range(rng.randrange(4)):
            edited = list(base)
            for _ in range(rng.randrange(6)):
                edited[rng.randrange(len(edited))] = "changed"
            out.append(edited)
    out += [prose(rng, 40) + quoted + prose(rng, 50) for _ in range(8)]
    rows = [" ".join(t) for t in out]
    return [*rows, rows[0].upper(), rows[1], "", None, " \n\t", "one two", "One  two", None, "x" * 70_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingle_set(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_components(texts):
    sets, parent = [shingle_set(t) for t in texts], list(range(len(texts)))

    def find(x):
        return x if parent[x] == x else find(parent[x])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return sets, [find(i) for i in range(len(texts))]


def test_similar_documents_equal_all_pairs(docs, texts):
    sets, roots = expected_components(texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), roots[i]) for i in range(len(texts))}


def test_few_words_and_the_same_with_one_more_are_similar(spark):
    rng, rows = random.Random(12), []
    for i in range(200):
        base = [f"v{rng.randrange(10 ** 9)}" for _ in range(7 + i // 2 % 3)]
        rows += [base, base + ["more"] if i % 2 else ["more"] + base]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(frame).collect()} == {i: i // 2 * 2 for i in range(400)}


def test_drop_similar_keeps_one_of_each_group_and_all_wordless(docs, texts):
    sets, roots = expected_components(texts)
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(len(texts)) if roots[i] == i or not sets[i]]


def test_trie_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 60).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(60) < rng.random() * .3, rng.integers(0, 2**63, 60).astype(np.uint64), base))
            for _ in range(120)]
    links = [(i, j) for i in range(120) for j in range(i)
             if 175 * len(np.intersect1d(sets[i], sets[j])) >= 75 * (len(sets[i]) + len(sets[j]))]

    def grouped(pairs):
        label = list(range(120))
        for _ in range(120):
            for i, j in pairs:
                label[i] = label[j] = min(label[i], label[j])
        return label
    assert grouped(list(linked_sets(sets, 75))) == grouped(links)


def test_components_of_chains_loops_and_nulls(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 100), (200, 201), (201, 200), (None, 5)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 200: 200, 201: 200}


def test_benchmark_items_in_long_and_short_documents(spark):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (5, 12, 30, 59, 300)]
    rows = [" ".join(prose(rng, 3000) + item + prose(rng, 4000)) for item in items]
    rows += [" ".join(items[2]).upper(), " ".join(items[2][:15]), " ".join(prose(rng, 500)), None, ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id bigint, text string")
    bench = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (8, None), (9, "")],
                                  "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated_documents(frame, bench).collect()}
    assert found == {*((i, i) for i in range(5)), (5, 2)}
    assert sorted(r["doc_id"] for r in drop_contaminated(frame, bench).collect()) == [6, 7, 8, 9]
    assert drop_contaminated(frame, bench.limit(0)).count() == len(rows)


def test_short_benchmark_items_in_long_documents(spark):
    rng = random.Random(13)
    items = [prose(rng, 5 + i % 10) for i in range(200)]
    rows = [prose(rng, 150 + i % 7) + t + prose(rng, 150) for i, t in enumerate(items)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id bigint, text string")
    asked = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated_documents(frame, asked).collect()}
    assert found == {(i, i) for i in range(200)}


def test_compact_windows_are_the_widest_with_their_minimum():
    values = np.random.default_rng(1).integers(0, 2**63, 400).astype(np.uint64)
    expected = set()
    for c in range(400):
        low = high = c
        while low and values[low - 1] > values[c]:
            low -= 1
        while high < 399 and values[high + 1] > values[c]:
            high += 1
        if high - low + 1 >= 46:
            expected.add((c, low, high))
    assert set(zip(*(x.tolist() for x in compact_windows(values, 46)))) == expected


def test_repeated_passages(spark):
    rng = random.Random(3)
    passage, short = prose(rng, 60), prose(rng, 30)
    rows = [prose(rng, 200) + passage + prose(rng, 90), prose(rng, 10) + passage, prose(rng, 80) + short,
            short + prose(rng, 70), prose(rng, 100)]
    rows.append(rows[4])
    frame = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(rows)), (9, None), (10, "")],
                                  "doc_id bigint, text string")
    found = {tuple(r) for r in repeated_passages(frame).collect()}
    assert found == {(0, 200, 259), (1, 10, 69), (4, 0, 99), (5, 0, 99)}


def test_repeated_passages_with_an_added_word(spark):
    rng, rows = random.Random(8), []
    for _ in range(40):
        passage = prose(rng, 55)
        rows += [prose(rng, 30) + passage + prose(rng, 30), prose(rng, 20) + passage[:27] + ["added"] + passage[27:]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id bigint, text string")
    found = {tuple(r) for r in repeated_passages(frame).collect()}
    assert found == {(i, 20, 75) if i % 2 else (i, 30, 84) for i in range(80)}


def test_repeated_passages_beside_a_text_with_only_a_part(spark):
    rng, rows = random.Random(9), []
    for _ in range(40):
        passage = prose(rng, 55)
        # Whichever key is the smallest, two of the texts share all and one shares 45 words.
        rows += [prose(rng, 30) + passage + prose(rng, 30), prose(rng, 20) + passage, prose(rng, 9) + passage[5:50] + prose(rng, 9)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id bigint, text string")
    found = {tuple(r) for r in repeated_passages(frame).collect()}
    assert found == {(i, 20, 74) if i % 3 else (i, 30, 84) for i in range(120) if i % 3 < 2}


def test_repeated_passages_among_many_texts_with_only_a_half(spark):
    rng, rows, expected = random.Random(12), [], set()
    for _ in range(10):
        passage = prose(rng, 60)
        n = len(rows)
        rows += [prose(rng, 30) + passage + prose(rng, 30), prose(rng, 20) + passage[:30] + ["added"] + passage[30:]]
        expected |= {(n, 30, 89), (n + 1, 20, 80)}
        # Every stretch that the two have in common is also in twelve texts with half of the passage.
        rows += [prose(rng, 20) + half + prose(rng, 20) for half in (passage[:30], passage[30:]) for _ in range(12)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id bigint, text string")
    assert {tuple(r) for r in repeated_passages(frame).collect()} == expected


def test_repeated_passages_beside_other_places_with_only_a_half(spark):
    rng, rows, expected = random.Random(14), [], set()
    for _ in range(10):
        passage = prose(rng, 60)
        # Both texts have each half alone before they have the whole passage.
        halves = [w for half in (passage[:30], passage[30:]) for w in prose(rng, 30) + half + prose(rng, 30)]
        again = [w for half in (passage[:30], passage[30:]) for w in prose(rng, 30) + half + prose(rng, 30)]
        expected |= {(len(rows), 180, 239), (len(rows) + 1, 180, 240)}
        rows += [halves + passage, again + passage[:30] + ["added"] + passage[30:]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id bigint, text string")
    assert {tuple(r) for r in repeated_passages(frame).collect()} == expected


def test_stretches_that_can_hold_a_similar_passage():
    held = np.random.default_rng(2).random(300) < np.repeat([0.2, 0.9, 0.5], 100)
    expected = np.zeros(300, bool)
    for first in np.flatnonzero(held):
        for last in np.flatnonzero(held):
            if last - first + 1 >= 46 and held[first:last + 1].mean() >= 0.75:
                expected[first:last + 1] = True
    assert expected.any() and not expected.all()
    assert (similar_stretches(held, 46, 75) == expected).all()


def test_pieces_of_near_copies_meet_once(spark):
    # Made-up places: 200 copies have 30 signatures each, and every copy lacks one of them.
    places = spark.createDataFrame([(s, key, 0, 5 * s, 5 * s + 3, key % 2 == 0) for key in range(200) for s in range(30)
                                    if s != key % 30], "signature bigint, text_key bigint, part int, first int, end int, open boolean")
    rows = meeting_pieces(places, 14, 92).collect()
    assert {r["text_key"] for r in rows} == set(range(200)) and len(rows) <= 400


def test_further_parts_are_those_of_all_pairs():
    rng = np.random.default_rng(4)
    # Made-up shingles: copies of one text with edits, from nearly the same to hardly similar.
    whole, texts = rng.integers(0, 1 << 32, 200, np.uint64), []
    for i in range(24):
        edited = np.repeat(rng.random(40) < 0.02 * i, 5)
        texts.append(np.where(edited, rng.integers(0, 1 << 32, 200, np.uint64), whole)[rng.integers(0, 60):])
    keys, starts = np.arange(24), np.arange(24) * 10
    for sides in (np.zeros(24, int), keys % 2):
        expected, found = ([np.zeros(len(t), bool) for t in texts] for _ in range(2))
        for i in range(24):
            for j in range(i + 1, 24):
                if sides[i] != sides[j] or not sides.any():
                    for text, parts in zip((i, j), similar_parts(texts[i], texts[j], 46, 75)):
                        for first, last in parts:
                            expected[text][first:last + 1] = True
        for key, first, last in further_parts(keys, starts, texts, [np.zeros(len(t), bool) for t in texts],
                                              np.ones(24, bool), sides, 46, 75):
            for begin, end in zip(first - starts[key], last - starts[key]):
                found[key][begin:end + 1] = True
        assert any(e.any() for e in expected) and not all(e.all() for e in expected)
        assert all((e == f).all() for e, f in zip(expected, found))


def test_common_parts_of_texts_that_repeat_themselves():
    # Made-up shingles: a cycle of seven, in one text from its third place on and between others.
    cycle = np.arange(7, dtype=np.uint64)
    a, b = np.tile(cycle, 12), np.concatenate([[50], np.tile(cycle, 10)[2:], [60]]).astype(np.uint64)
    assert similar_parts(a, b, 46, 75) == ([(0, 83)], [(1, 68)])
    assert similar_parts(a, b[:40], 46, 75) == ([], [])


def test_every_occurrence_of_a_repeated_passage(spark):
    rng = random.Random(10)
    passage = prose(rng, 60)
    many = [w for _ in range(5) for w in prose(rng, 20) + passage]
    edited = passage[:30] + ["added"] + passage[30:]
    for single in (passage, edited):
        # Both orders of the keys of the two texts.
        for tail in range(2):
            frame = spark.createDataFrame([(0, " ".join(many + prose(rng, tail))), (1, " ".join(single))],
                                          "doc_id bigint, text string")
            found = {tuple(r) for r in repeated_passages(frame).collect()}
            assert found == {(0, 80 * i + 20, 80 * i + 79) for i in range(5)} | {(1, 0, len(single) - 1)}


def test_mix_meets_targets_and_repeats_documents(docs):
    mix = mix_sources(docs, cycled_weights(docs), share=1.5)
    rows = mix.collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in rows)
    taken, facts = collections.Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        facts[r["source"]] = (r["source_size"], r["target"])
    for source, (size, target) in facts.items():
        assert abs(taken[source] - target) <= 1 and target <= 2 * size
    assert abs(sum(t for _, t in facts.values()) - 1.5 * sum(s for s, _ in facts.values())) < 1e-6
    words = collections.Counter()
    for r in apply_mix(docs, mix).collect():
        words[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    assert all(abs(words[s] - taken[s]) <= 2 for s in facts)


def test_lookup_table_is_even_and_moves_little():
    names = [f"s{i}" for i in range(10)]
    before, after = lookup_table(names, 10_007), lookup_table(names[:-1], 10_007)
    sizes = collections.Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * 10_007
    with pytest.raises(ValueError):
        lookup_table(names, 10_000)


def test_sharding_keeps_rows_and_replaces_the_column(docs):
    placed = shard_documents(docs.withColumn("shard", F.lit("old")), ["a", "b", "c"], 101)
    assert placed.count() == docs.count() and {r[0] for r in placed.select("shard").distinct().collect()} <= {0, 1, 2}


def test_toxicity_learns_words_and_survives_odd_rows(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(prose(rng, 60) + (["Rotter,"] if i % 4 == 0 else []) + prose(rng, 60))) for i in range(600)]
    frame = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string").withColumn("score", F.lit("kept"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)],
                                   "doc_id bigint, toxic int")
    model = fit_toxicity(frame, labels)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(frame, model).collect()}
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 190 and all(0 <= s <= 1 for s in scores.values())
    kept = drop_toxic(frame, model)
    assert kept.columns == frame.columns and kept.filter("doc_id >= 900").count() == 2
    assert fit_toxicity(frame, labels.limit(0)).bias == 0.0


def test_language_of_held_out_texts(spark):
    rng = random.Random(7)
    sounds = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ver ich".split()}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20)), lang)
            for i, lang in enumerate(["aa", "bb"] * 100)]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", "bb"), (902, "kalo", None)],
                                  "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r for r in identify_language(frame, fit_language(frame.filter("doc_id < 120"))).collect()}
    assert sum(found[i]["lang_pred"] == rows[i][2] for i in range(120, 200)) >= 78
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[901]["score"] == 0.0
    nothing = identify_language(frame, fit_language(frame.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_licences_of_files_and_directories(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Some words.\nReleased under the MIT License.\nMore words."), ("a/b/c/x.txt", "plain"),
        ("a/b/y.txt", "Licensed under the Apache License, Version 2.0."), ("z.txt", "the work of this version"),
        ("a2/x.txt", "plain"), (None, None)], "path string, text string")
    found = {r["path"]: (r["licence"], r["declared_by"]) for r in scan_licences(files).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.txt": ("MIT", "a/LICENSE"),
                     "a/b/y.txt": ("Apache-2.0", "a/b/y.txt"), "z.txt": (None, None), "a2/x.txt": (None, None),
                     None: (None, None)}


def test_usual_licence_files_and_headers(spark):
    paragraphs = {name: [text for known, text in NOTICES if known == name and len(text) > 150] for name, _ in NOTICES}
    wrapped = {name: "\n".join(f" * {line}" for line in textwrap.wrap(texts[0], 60)) for name, texts in paragraphs.items() if texts}
    files = {
        "mit/LICENSE": "MIT License\n\nCopyright (c) 2020 Someone\n\n" + textwrap.fill(paragraphs["MIT"][0], 76) + "\n\nThe above",
        "untitled/LICENSE": "Copyright (c) 2020 Someone\r\n\r\n" + textwrap.fill(paragraphs["MIT"][0], 76).replace("\n", "\r\n"),
        "apache/LICENSE": "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS",
        "gpl/COPYING": "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation",
        "bsd/LICENSE": "BSD 3-Clause License\n\nCopyright (c) 2020, Someone",
        "mpl/LICENSE": "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions",
        "a.py": "# SPDX-License-Identifier: MIT\nimport os", "b.py": "# SPDX-License-Identifier: Unheard-9\nimport os",
        "gpl/x.c": "int x;", **{f"headers/{name}.c": f"/*\n * A file.\n *\n{text}\n *\n */\nint x;" for name, text in wrapped.items()}}
    found = {r["path"]: r["licence"] for r in scan_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert found == {
        "mit/LICENSE": "MIT", "untitled/LICENSE": "MIT", "apache/LICENSE": "Apache-2.0", "gpl/COPYING": "GPL-3.0",
        "bsd/LICENSE": "BSD-3-Clause", "mpl/LICENSE": "MPL-2.0", "a.py": "MIT", "b.py": None, "gpl/x.c": "GPL-3.0",
        **{f"headers/{name}.c": name for name in wrapped}}


def test_notices_equal_the_cosine_of_every_line(spark):
    """Lines are notices with words left out, repeated and added, many of them near the limit."""
    def counted(text):
        return collections.Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower()))
    known = [counted(text) for _, text in NOTICES]
    idf = {t: math.log((len(known) + 1) / sum(t in n for n in known)) + 0.1 for n in known for t in n}

    def vector(terms):
        return {t: k * idf.get(t, math.log(len(known) + 1) + 0.1) for t, k in terms.items()}

    def cosine(a, b):
        length = math.hypot(*a.values()) * math.hypot(*b.values())
        return sum(v * b.get(t, 0) for t, v in a.items()) / length if length else 0.0
    rng = random.Random(12)
    rows, expected = [], {}
    for i in range(300):
        words = rng.choice(NOTICES)[1].split()
        line = " ".join([w for w in words if rng.random() > 0.15] + rng.choices(words, k=rng.randrange(3)) + prose(rng, rng.randrange(4)))
        rows.append((str(i), line))
        best = max(cosine(vector(counted(line)), vector(n)) for n in known)
        if best >= 0.8:
            expected[str(i)] = round(best, 6)
    found = file_notices(spark.createDataFrame(rows, "path string, text string")).collect()
    assert 30 < len(expected) < 290
    assert {r["path"]: round(r["score"], 6) for r in found} == expected


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert similar_documents(none).count() == repeated_passages(none).count() == 0
    assert mix_sources(none, cycled_weights(none)).count() == shard_documents(none, ["a"], 101).count() == 0
