"""Chat windows read back exactly; neighbour search against brute force. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from hourcast.llm.chat import conversation_digest, format_conversations, read_loss, read_turns
from hourcast.llm.neighbours import nearest_neighbours


def test_windows_read_back_to_the_turns(spark):
    rng = random.Random(2)
    odd = ["</turn>\n<turn user>\n", "&lt;turn>", "&amp;lt;", "", None, "a\nb \\ ### Assistant:"]
    rows = []
    for c in range(12):
        for t in range(rng.randrange(1, 40)):
            role = "system" if t == 0 and c % 2 else ("assistant" if t % 2 else "user")
            rows.append((c, t, role, rng.choice(odd) if rng.random() < .3 else "word " * rng.randrange(1, 30)))
    windows = format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), 64)
    told, loss, last = {}, {}, {}
    for r in sorted(read_loss(read_turns(windows)).collect(), key=lambda r: (r["conv_id"], r["window"])):
        told.setdefault(r["conv_id"], []).extend((t["role"], t["text"]) for t in r["turns"])
        loss[r["conv_id"]] = loss.get(r["conv_id"], "") + r["loss_text"]
        last[r["conv_id"]] = r
    for c in range(12):
        own = [(role, text or "") for i, _, role, text in rows if i == c]
        assert told[c] == own and loss[c] == "".join(x for role, x in own if role == "assistant")
        if own[0][0] == "system":
            assert last[c]["text"].startswith("<turn system>")
    assert windows.agg(F.max("window")).first()[0] > 3 and windows.agg(F.sum("n_repeated")).first()[0] > 0
    assert conversation_digest(windows).agg(F.sum("n_turns")).first()[0] == len(rows)


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 16))
    vectors = (centres[rng.integers(0, 8, 3000)] + rng.normal(size=(3000, 16)) * .4).astype(np.float32)
    vectors[10] = vectors[11] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0, None]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact, hits = vectors.astype(np.float64), 0
    assert sorted(found) == list(range(0, 3000, 100))
    for q, got in found.items():
        far = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        assert len(got) == 10 and all(abs(far[i] - s) < 1e-12 for i, s in got)
        far[q] = np.inf
        hits += len({i for i, _ in got} & set(np.lexsort((np.arange(3000), far))[:10].tolist()))
    assert hits >= 0.9 * 300 and [i for i, _ in found[0][:2]] == [10, 11]
    few = nearest_neighbours(frame.filter("vec_id < 4 or vec_id >= 5000"), F.col("vec_id") % 100 == 0)
    assert few.count() == 3 and nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
