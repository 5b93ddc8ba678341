"""Passages that repeat in other documents, edited ones included.

For one hash function, the *compact window* of a position is the widest stretch of a text in
which its hash is the smallest; every shorter stretch inside that holds the position has that same
min-hash. The windows are read off a Cartesian tree of the hashes; cut to stretches of one length, they
follow from the smallest hash of each stretch. Where windows of several hash functions overlap, all
stretches in the overlap share the whole signature, so one row stands for them.

Two similar passages have a run of equal shingles between two edits whose least length follows from
the similarity (``equal_run``). Windows are taken for stretches of that length, so the texts of two
similar passages always agree in a signature.

1. *Regions.* Compact windows of one hash function that only one text holds are dropped, and with them
   all text out of their reach.
2. *Signatures.* In what is left, overlaps with the windows of the other functions are joined.
3. *Exact repeats.* Every stretch of ``min_words`` words made of shared signatures is looked up by
   its hash. This finds each occurrence, however many texts share it.
4. *Edited repeats.* What exact repeats leave over is compared with the same place in the first and the
   last text of its signature: a slice of one text with a slice of the other.
5. *All others.* Where these two leave words over that could still belong to a similar passage, the place is
   compared with all other places of its signature. Such words stand in a stretch most of whose shingles some
   other text has too, which rules out places that share no more than a common phrase. Pieces of text meet in
   groups here, as rows for single pairs would take disk with the square of the copies.

Each step groups slim rows by a hash with partial aggregates and joins the result back, so that a
signature held by a large share of all texts can be split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.jaccard import _first_of_each
from hourcast.llm.texts import chained, mixed, settled, shingles, text_key

#: Seeds of the hash functions whose compact windows are joined.
SEEDS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)
#: Rows sent to Spark at a time.
BATCH_ROWS = 200_000
#: Signatures of two texts this near to each other are verified together.
SLICE = 256
#: Places of a text this near to each other are one piece where all that share a signature are compared.
PIECE = 1024
#: Shingles of the pieces compared in one task, from either side.
BLOCK_SHINGLES = 500_000
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PLACE = np.uint64((1 << 30) - 1)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def least_places(hashed: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first start, centre) of the compact windows, cut to the starts of stretches of ``width`` positions.

    One window ends where the next starts, as every such stretch has one smallest hash.
    """
    n = len(hashed)
    if n < width:
        return (np.zeros(0, np.int64),) * 2
    # The place breaks ties, and tells where a minimum came from.
    order = (hashed & ~_PLACE) | np.arange(n, dtype=np.uint64)
    padded = np.concatenate([order, np.full(-n % width, 0xFFFFFFFFFFFFFFFF, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n - width + 1], ahead[width - 1:n])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return starts, (least[starts] & _PLACE).astype(np.int64)


def compact_windows(hashed: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(centre, first, last) of all compact windows with at least ``width`` positions, in full."""
    n, centres = len(hashed), least_places(hashed, width)[1]
    order = (hashed[centres] & ~_PLACE) | centres.astype(np.uint64)
    # Neighbours in the Cartesian tree bound a window: the nearest smaller hash on either side.
    first, last, open_ = [], [n - 1] * len(centres), []
    values, places = order.tolist(), centres.tolist()
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            last[open_.pop()] = places[i] - 1
        first.append(places[open_[-1]] + 1 if open_ else 0)
        open_.append(i)
    return centres, np.array(first, np.int64), np.array(last, np.int64)


def equal_run(width: int, percent: int, size: int) -> int:
    """Shingles in the longest equal run that any two similar passages of ``width`` or more have.

    An edit costs the two passages at least ``2 * size - 3`` shingles together, so few edits fit
    into a similar passage, and the equal runs between them are long.
    """
    runs = [width]
    for edits in range(1, width):
        equal = max(-(-2 * percent * width // (100 + percent)),
                    -(-edits * max(1, 2 * size - 3) * percent // max(1, 100 - percent)))
        runs.append(-(-equal // (edits + 1)))
    return min(runs)


def signatures(found: np.ndarray, run: int, seeds: np.ndarray = SEEDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, end of the starts, signature) of the stretches of ``run`` shingles.

    The compact windows of one hash function divide the starts into intervals. Joining the intervals of
    all functions leaves those whose stretches agree in every min-hash. Two neighbouring shingles are hashed
    together, as single ones of 32 bits would meet by chance in a large corpus.
    """
    neighbours, bounds, least = chained(found, 2), [], []
    for seed in seeds:
        hashed = mixed(neighbours ^ seed)
        first, centres = least_places(hashed, run - 1)
        bounds.append(first)
        least.append(hashed[centres])
    starts = np.unique(np.concatenate(bounds))
    joined = np.zeros(len(starts), np.uint64)
    for bound, value in zip(bounds, least):
        joined = mixed(joined * np.uint64(3) + value[np.searchsorted(bound, starts, "right") - 1])
    return starts, np.append(starts[1:], max(0, len(found) - run + 1))[:len(starts)], joined


def powers(factor: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, factor)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def stretch_hashes(found: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` shingles from each of ``starts``, the same wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found) * powers(_FACTOR, len(found)), dtype=np.uint64)])
    return mixed((sums[starts + width] - sums[starts]) * powers(_INVERSE, len(found))[starts])


def repeatable(n: int, first: np.ndarray, end: np.ndarray, width: int, run: int) -> np.ndarray:
    """Starts of the stretches of ``width`` shingles, of ``n`` in all, in which every run of ``run``
    shingles starts in one of the intervals from ``first`` to before ``end``."""
    change = np.bincount(first, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    alone = np.concatenate([[0], np.cumsum(np.cumsum(change)[:n - run + 1] == 0)])
    starts = np.arange(n - width + 1)
    return starts[alone[starts + width - run + 1] == alone[starts]]


def shifts(a: np.ndarray, b: np.ndarray, least: int) -> tuple[np.ndarray, bool]:
    """How far each shingle of ``a`` stands from its first and last place in ``b``, and whether ``b`` repeats any.
    None if fewer than ``least`` are in ``b``."""
    values, first = np.unique(b, return_index=True)
    at = np.minimum(np.searchsorted(values, a), len(values) - 1)
    here = np.flatnonzero(values[at] == a)
    if len(here) < least:
        return here[:0], False
    if len(values) == len(b):
        return here - first[at[here]], False
    last = len(b) - 1 - np.unique(b[::-1], return_index=True)[1]
    return np.concatenate([here - first[at[here]], here - last[at[here]]]), True


def common_runs(a: np.ndarray, b: np.ndarray, least: int = 1) -> list[tuple[int, int, int, int]]:
    """Runs of equal shingles, (first, last) in ``a`` and in ``b``, by their place in ``a``; none if fewer
    than ``least`` shingles of either are in the other.

    Every place in either text is compared with the first and the last one of the same shingle in the other.
    """
    moves, repeats = shifts(a, b, least)
    if repeats:
        back = shifts(b, a, least)[0]
        moves = np.concatenate([moves, -back]) if len(back) else back
    if not len(moves):
        return []
    # One line for each shift of ``b`` along ``a``, with a place before and after that is never equal.
    moves, n = np.unique(moves), len(a)
    beyond = np.full(n, 0xFFFFFFFFFFFFFFFF, np.uint64)
    lines = np.lib.stride_tricks.sliding_window_view(np.concatenate([beyond, b, beyond]), n)[n - moves]
    equal = np.zeros((len(moves), n + 2), bool)
    np.equal(lines, a, out=equal[:, 1:-1])
    line, edge = np.divmod(np.flatnonzero(equal.ravel()[1:] != equal.ravel()[:-1]), n + 2)
    first, last, shift = edge[::2], edge[1::2] - 1, moves[line[::2]]
    return sorted(zip(first.tolist(), last.tolist(), (first - shift).tolist(), (last - shift).tolist()))


def merged(found: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches from ``first`` to ``last``, those that overlap or adjoin as one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(set(found)):
        if out and first <= out[-1][1] + 1:
            first, last = out[-1][0], max(last, out.pop()[1])
        out.append((first, last))
    return out


def shared_passages(a: np.ndarray, b: np.ndarray, width: int, percent: int) -> list[tuple[int, int, int, int]]:
    """(first, last) shingle in ``a`` and in ``b`` of their common passages of ``width`` or more.

    A run continues the passage before it that it shares most with, while the shingles they share stay at
    ``percent`` of all shingles in it. Stray matches in between do not end a passage. Where runs of ``width``
    or more already cover all that the texts share, they are the passages.
    """
    # All equal shingles of a similar passage count here, so most pairs need no closer look.
    runs = common_runs(a, b, -(-2 * percent * width // (100 + percent)))
    if not runs:
        return []
    # Texts that repeat themselves have many runs, but seldom need the search below.
    ends = [(min(r[i] for r in runs), max(r[i + 1] for r in runs)) for i in (0, 2)]
    if min(last - first for first, last in ends) + 1 < width:
        return []
    whole_runs = [r for r in runs if r[1] - r[0] + 1 >= width]
    if all(merged(r[i:i + 2] for r in whole_runs) == [end] for i, end in zip((0, 2), ends)):
        return whole_runs
    out, open_ = set(whole_runs), []
    for run in runs:
        first, last, other, other_last = run
        same, best, most = last - first + 1, None, 0
        open_ = [p for p in open_ if first <= p[5]]
        for start, end, other_start, other_end, equal, _ in open_:
            if last > end and other_last > other_end and first > start and other > other_start:
                # Where a word repeats beside an edit, two runs can overlap by some shingles.
                over = max(end - first, other_end - other) + 1
                together = equal + same - over if over > 0 else equal + same
                if over < same and together > most and together * (100 + percent) >= percent * (
                        last - start + other_last - other_start + 2):
                    best, most = (start, last, other_start, other_last), together
        # Beyond this place not even a run of ``width`` could go on with a passage.
        open_.append((*run, same, last + (same + width) * 2 * (100 - percent) // percent + 2))
        if best:
            open_.append((*best, most, last + (most + width) * 2 * (100 - percent) // percent + 2))
            out.add(best)
    return sorted(p for p in out if min(p[1] - p[0], p[3] - p[2]) + 1 >= width)


def similar_parts(a: np.ndarray, b: np.ndarray, width: int, percent: int) -> tuple[list[tuple[int, int]], ...]:
    """What ``a`` and ``b`` have in common, as (first, last) shingles of either, overlaps merged."""
    passages = shared_passages(a, b, width, percent)
    return merged(p[:2] for p in passages), merged(p[2:] for p in passages)


def sent(parts: Iterator[tuple], names: tuple[str, ...], types: tuple[pa.DataType, ...]) -> Iterator[pa.RecordBatch]:
    """Record batches of many rows from small groups of columns; a scalar fills its whole column."""
    waiting, rows = [], 0

    def batch() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*waiting)]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)], names)

    for part in parts:
        n = max(np.size(c) for c in part)
        waiting.append([c if np.ndim(c) else np.full(n, c) for c in part])
        rows += n
        if rows >= BATCH_ROWS:
            yield batch()
            waiting, rows = [], 0
    if waiting:
        yield batch()


def finished(step: DataFrame) -> DataFrame:
    """``step``, settled, after which Spark deletes the shuffle files that only led to it.

    Otherwise they would stay until its driver collects garbage, by default every half hour, and a
    large corpus would fill the executors' disks before.
    """
    conf = step.sparkSession.conf
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")
    try:
        # Spark reads the setting when it plans, so the step is planned anew.
        return settled(step.select("*"))
    finally:
        conf.set(CLEAN_UP, before)


def spans(found: DataFrame) -> DataFrame:
    """``found`` with overlapping and adjoining stretches of a text, ``first`` to ``last``, merged."""
    by_start = Window.partitionBy("text_key").orderBy("first", "last")
    reach = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("_new", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
            .withColumn("_span", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("text_key", "_span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_span"))


def hashed_texts(docs: DataFrame, text: str, width: int, size: int) -> DataFrame:
    """``text_key`` and ``shingles`` (32-bit hashes in order) of every different text that is long enough."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, waiting = [], [], 0
        for value, content in _first_of_each(batches):
            found = shingles(content, size)
            if len(found) >= width:
                keys.append(value)
                held.append((found >> np.uint64(32)).astype("<u4").tobytes())
                waiting += len(held[-1])
            if waiting > 4_000_000:
                yield pa.RecordBatch.from_pydict({"text_key": keys, "shingles": held})
                keys, held, waiting = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pydict({"text_key": keys, "shingles": held})

    return docs.select(text_key(text).alias("key"), F.col(text).alias("text")).filter("text is not null").mapInArrow(
        read, "text_key bigint, shingles binary").dropDuplicates(["text_key"])


def numbers(content: pa.Scalar) -> np.ndarray:
    return np.frombuffer(content.as_buffer(), "<u4").astype(np.uint64)


def shared_windows(texts: DataFrame, run: int) -> DataFrame:
    """``text_key``, ``first`` and ``end`` of the compact windows of one function that two texts or more hold."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                for value, content in zip(batch.column("text_key").to_pylist(), batch.column("shingles")):
                    first, end, least = signatures(numbers(content), run, SEEDS[:1])
                    yield least.view(np.int64), value, first, end
        yield from sent(parts(), ("least", "text_key", "first", "end"), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))

    held = texts.mapInArrow(read, "least bigint, text_key bigint, first int, end int")
    return held.join(held_by_two(held, "least"), "least").select("text_key", "first", "end")


def held_by_two(held: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` in two texts or more, with the smallest and the greatest key of these."""
    return held.groupBy(column).agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).filter("low < high")


def regions(texts: DataFrame, windows: DataFrame, run: int, reach: int) -> DataFrame:
    """What of each text lies within ``reach`` of its shared windows: ``shingles`` from place ``part``, and the
    windows (``first`` to before ``end``) in it. Windows near enough to be verified together share a region."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, content, held in zip(batch.column("text_key").to_pylist(), batch.column("shingles"), batch.column("held")):
                first, end = (c.to_numpy() for c in held.values.flatten())
                order = np.argsort(first)
                first, end = first[order], end[order]
                whole = content.as_buffer()
                for here in np.split(np.arange(len(first)), np.flatnonzero(first[1:] - end[:-1] > 2 * (SLICE + reach + run)) + 1):
                    part = max(0, int(first[here[0]]) - reach)
                    stop = min(whole.size // 4, int(end[here[-1]]) + 2 * run + reach)
                    rows.append((value, part, whole.slice(part * 4, (stop - part) * 4).to_pybytes(), first[here], end[here]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), *[pa.list_(pa.int32())] * 2))],
                    ["text_key", "part", "shingles", "first", "end"])

    held = windows.groupBy("text_key").agg(F.collect_list(F.struct("first", "end")).alias("held"))
    return texts.join(held, "text_key").select("text_key", "shingles", "held").mapInArrow(
        read, "text_key bigint, part int, shingles binary, first array<int>, end array<int>")


def shared_signatures(near: DataFrame, run: int) -> DataFrame:
    """The signatures that two texts or more hold, and where (``first`` to before ``end``, in region ``part``).
    ``outer`` marks the first place, in each region, of the texts with the smallest and the greatest key."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                places = zip(batch.column("text_key").to_pylist(), batch.column("part").to_pylist())
                for (value, part), content, *held in zip(places, *(batch.column(c) for c in ("shingles", "first", "end"))):
                    first, end, joined = signatures(numbers(content), run)
                    opened, closed = (c.values.to_numpy() - part for c in held)
                    window = np.searchsorted(opened, first, "right") - 1
                    kept = (window >= 0) & (first < closed[window])
                    joined, again = joined[kept], np.ones(np.count_nonzero(kept), np.int8)
                    again[np.unique(joined, return_index=True)[1]] = 0
                    yield joined.view(np.int64), value, part, first[kept] + part, end[kept] + part, again
        yield from sent(parts(), ("signature", "text_key", "part", "first", "end", "again"),
                        (pa.int64(), pa.int64(), *[pa.int32()] * 3, pa.int8()))

    held = near.mapInArrow(read, "signature bigint, text_key bigint, part int, first int, end int, again tinyint")
    outer = F.col("text_key").isin(F.col("low"), F.col("high")) & (F.col("again") == 0)
    return held.join(held_by_two(held, "signature"), "signature").select(
        "signature", "text_key", "part", "first", "end", outer.alias("outer"))


def exact_repeats(near: DataFrame, shared: DataFrame, width: int, run: int) -> DataFrame:
    """``text_key``, ``first`` and ``last`` shingle of what another text repeats word for word."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                places = zip(batch.column("text_key").to_pylist(), batch.column("part").to_pylist())
                for (value, part), content, held in zip(places, batch.column("shingles"), batch.column("held")):
                    found, (first, end) = numbers(content), (c.to_numpy() - part for c in held.values.flatten())
                    starts = repeatable(len(found), first, end, width, run)
                    if len(starts):
                        yield stretch_hashes(found, starts, width).view(np.int64), value, starts + part
        yield from sent(parts(), ("stretch", "text_key", "first"), (pa.int64(), pa.int64(), pa.int32()))

    held = shared.groupBy("text_key", "part").agg(F.collect_list(F.struct("first", "end")).alias("held"))
    stretches = near.select("text_key", "part", "shingles").join(held, ["text_key", "part"]).mapInArrow(
        read, "stretch bigint, text_key bigint, first int")
    return spans(stretches.join(held_by_two(stretches, "stretch"), "stretch", "left_semi").select(
        "text_key", "first", (F.col("first") + width - 1).alias("last")))


def edited_repeats(near: DataFrame, shared: DataFrame, exact: DataFrame, width: int, run: int, percent: int,
                   reach: int) -> DataFrame:
    """``text_key``, ``first`` and ``last`` shingle of what the outer texts of a signature repeat with small edits.

    Signatures well inside an exact repeat need no further look.
    """
    known = exact.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("known"))
    left = shared.join(known, "text_key", "left").filter(~F.coalesce(F.exists(
        "known", lambda s: (s["first"] + run <= F.col("first")) & (s["last"] - run >= F.col("end") + run - 2)), F.lit(False)))
    return compared(near, left, shared.filter("outer").withColumn("end", F.col("first")), exact, width, run, percent, reach)


def similar_stretches(held: np.ndarray, width: int, percent: int) -> np.ndarray:
    """Marks the places in stretches of ``width`` or more that start and end with a place in ``held`` and have
    ``percent`` of their places in it. All similar passages lie in such stretches."""
    n, first = len(held), np.flatnonzero(held)
    score = np.concatenate([[0], np.cumsum(np.where(held, 100 - percent, -percent))])
    # The furthest end at which the score is not below that of the start.
    end = n - np.searchsorted(np.maximum.accumulate(score[::-1]), score[first])
    end = np.concatenate([[0], np.maximum.accumulate(np.where(held, np.arange(1, n + 1), 0))])[end]
    long = end - first >= width
    return np.cumsum(np.bincount(first[long], minlength=n + 1) - np.bincount(end[long], minlength=n + 1))[:n] > 0


def open_places(near: DataFrame, shared: DataFrame, found: DataFrame, width: int, run: int, percent: int,
                reach: int) -> DataFrame:
    """The places of ``shared``, but for the outer ones, that can lie in a similar passage. ``open`` marks those
    beside words that can lie in one too and are not in ``found``. A text that repeats itself has a signature
    at many places, so those within ``SLICE`` are one."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                places = zip(batch.column("text_key").to_pylist(), batch.column("part").to_pylist())
                for (value, part), content, held in zip(places, batch.column("shingles"), batch.column("held")):
                    content, (_, first, end) = numbers(content), (c.to_numpy() for c in held.values.flatten())
                    n = len(content)
                    beside = np.cumsum(np.bincount(np.maximum(first - part - reach, 0), minlength=n + 1)
                                       - np.bincount(np.minimum(end - part + 2 * run + reach, n), minlength=n + 1))
                    here = np.flatnonzero(beside[:n])
                    yield content[here].astype(np.uint32).view(np.int32), value, part, here
        yield from sent(parts(), ("shingle", "text_key", "part", "place"), (pa.int32(), pa.int64(), *[pa.int32()] * 2))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                places = zip(batch.column("text_key").to_pylist(), batch.column("part").to_pylist())
                for (value, part), common, held, known in zip(places, *(batch.column(c) for c in ("common", "held", "known"))):
                    common, (signature, first, end) = common.values.to_numpy(), (c.to_numpy() for c in held.values.flatten())
                    n = max(common.max(), end.max() - part) + 1
                    likely = similar_stretches(np.bincount(common, minlength=n) > 0, width, percent)
                    new = likely.copy()
                    for start, last in zip(*(c.to_numpy() - part for c in known.values.flatten())) if known.is_valid else ():
                        new[max(start, 0):max(last + 1, 0)] = False
                    likely, new = (np.concatenate([[0], np.cumsum(c)]) for c in (likely, new))
                    kept = likely[end - part] > likely[first - part]
                    signature, first, end = signature[kept], first[kept], end[kept]
                    if len(first):
                        more = new[np.minimum(end - part + run + reach, n)] > new[np.maximum(first - part - reach, 0)]
                        yield signature, value, part, first, end, more
        yield from sent(parts(), ("signature", "text_key", "part", "first", "end", "open"),
                        (pa.int64(), pa.int64(), *[pa.int32()] * 3, pa.bool_()))

    inner = shared.filter("not outer").groupBy("text_key", "part").agg(
        F.collect_list(F.struct("signature", "first", "end")).alias("held"))
    words = near.select("text_key", "part", "shingles").join(inner, ["text_key", "part"]).mapInArrow(
        read, "shingle int, text_key bigint, part int, place int")
    common = words.join(held_by_two(words, "shingle"), "shingle").groupBy("text_key", "part").agg(
        F.collect_list("place").alias("common"))
    known = found.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("known"))
    return inner.join(common, ["text_key", "part"]).join(known, "text_key", "left").mapInArrow(
        mark, "signature bigint, text_key bigint, part int, first int, end int, open boolean").groupBy(
        "signature", "text_key", "part", F.floor(F.col("first") / SLICE).alias("_slice")).agg(
        F.min("first").alias("first"), F.max("end").alias("end"), F.max("open").alias("open")).drop("_slice")


def adds_words(a: np.ndarray, b: np.ndarray, start: int, known: list[dict] | None, width: int, percent: int) -> bool:
    """Whether a passage of ``a``, from place ``start`` of its text, can be similar to one of ``b`` and go beyond ``known``."""
    likely = similar_stretches(np.isin(a, b), width, percent)
    for span in known or ():
        likely[max(0, span["first"] - start):max(0, span["last"] + 1 - start)] = False
    return bool(likely.any())


def compared(near: DataFrame, left: DataFrame, others: DataFrame, found: DataFrame, width: int, run: int, percent: int,
             reach: int) -> DataFrame:
    """``text_key``, ``first`` and ``last`` shingle of the similar passages around the places of ``left`` and those
    of ``others`` with the same signature in another text. Pairs that can add nothing to ``found`` are passed over."""
    met = left.join(others.select("signature", F.col("text_key").alias("other_key"), F.col("part").alias("other_part"),
                                  F.col("first").alias("other_first"), F.col("end").alias("other_end")),
                    "signature").filter("other_key != text_key")
    mine = F.struct("text_key", "part", "first", F.col("end").alias("last"))
    its = F.struct(F.col("other_key").alias("text_key"), F.col("other_part").alias("part"),
                   F.col("other_first").alias("first"), F.col("other_end").alias("last"))
    # The smaller key comes first, so that two texts which name each other are compared once.
    ordered = F.col("text_key") < F.col("other_key")
    pairs = (met.select(F.when(ordered, mine).otherwise(its).alias("a"), F.when(ordered, its).otherwise(mine).alias("b"))
             .groupBy(F.col("a.text_key").alias("text_key"), F.col("b.text_key").alias("other_key"),
                      F.col("a.part").alias("part"), F.col("b.part").alias("other_part"),
                      F.floor(F.col("a.first") / SLICE).alias("_slice"),
                      F.floor((F.col("a.first") - F.col("b.first")) / SLICE).alias("_shift"))
             .agg(F.min("a.first").alias("first"), F.max("a.last").alias("end"),
                  F.min("b.first").alias("other_first"), F.max("b.last").alias("other_end")))

    def cut(part: str, first: str, end: str) -> tuple[Column, Column]:
        start = F.greatest(F.col(first) - reach, F.col(part))
        return start, F.substring("shingles", (start - F.col(part)) * 4 + 1, (F.col(end) + 2 * run + reach - start) * 4)

    known = found.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("known"))
    pairs, near = finished(pairs), near.select("text_key", "part", "shingles").join(known, "text_key", "left")
    start, piece = cut("part", "first", "end")
    pairs = pairs.join(near, ["text_key", "part"]).select(
        "text_key", "other_key", "other_part", "other_first", "other_end", start.alias("start"), piece.alias("a"),
        F.col("known").alias("known_a"))
    start, piece = cut("other_part", "other_first", "other_end")
    pairs = pairs.join(near.withColumnsRenamed({"text_key": "other_key", "part": "other_part"}), ["other_key", "other_part"]).select(
        "text_key", "other_key", "start", start.alias("other_start"), "a", piece.alias("b"), "known_a", F.col("known").alias("known_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                places = zip(*(batch.column(c).to_pylist() for c in (
                    "text_key", "other_key", "start", "other_start", "known_a", "known_b")))
                for (mine, its, start, other, *known), a, b in zip(places, batch.column("a"), batch.column("b")):
                    a, b = numbers(a), numbers(b)
                    if not (adds_words(a, b, start, known[0], width, percent) or adds_words(b, a, other, known[1], width, percent)):
                        continue
                    for text, base, found in zip((mine, its), (start, other), similar_parts(a, b, width, percent)):
                        if found:
                            first, last = np.array(found).T + base
                            yield text, first, last
        yield from sent(parts(), ("text_key", "first", "last"), (pa.int64(), pa.int32(), pa.int32()))

    return pairs.mapInArrow(verify, "text_key bigint, first int, last int")


def around_stretches(start: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """Marks, in every row, the places in stretches of ``width`` or more whose ``start`` score is not above their ``end`` score."""
    rows, n = start.shape
    out = np.zeros((rows, n), bool)
    if n < width:
        return out
    start, ahead = start[:, :n - width + 1], np.maximum.accumulate(end[:, ::-1], axis=1)[:, ::-1][:, width - 1:]
    # A stretch around a place starts ``width`` places before it or further, or nearer.
    out[:, width - 1:] = np.minimum.accumulate(start, axis=1) <= ahead
    nearer = np.zeros((rows, n + width), np.int32)
    np.cumsum(start <= ahead, axis=1, out=nearer[:, width:n + 1])
    nearer[:, n + 1:] = nearer[:, n:n + 1]
    return out | (nearer[:, width:] > nearer[:, :n])


def similar_places(first: np.ndarray, last: np.ndarray, width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks the places of a text that can lie in a passage similar to one of another text, for many others at once:
    by the length of the passage in this text, and by that in both.

    ``first`` and ``last`` tell where each of the others (rows) has the shingle of each place, -1 if nowhere. A passage
    starts and ends with a common shingle, which bounds its length in the other text.
    """
    common, place = first >= 0, np.arange(first.shape[1])
    count = np.cumsum(common, axis=1, dtype=np.int64)

    def marked(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return around_stretches(np.where(common, start, 1 << 60), np.where(common, end, -(1 << 60)), width)

    mine = marked(100 * (count - 1) - percent * (place - 1), 100 * count - percent * place)
    both = marked((100 + percent) * (count - 1) - percent * (place + last - 2), (100 + percent) * count - percent * (place + first))
    return mine, mine & both


def further_parts(keys: np.ndarray, starts: np.ndarray, texts: list[np.ndarray], known: list[np.ndarray], wanted: np.ndarray,
                  sides: np.ndarray, width: int, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(key, first, last) of what the ``wanted`` ones of ``texts`` have in common with others, beyond the marks in ``known``.

    Texts with one key, and those of one side where there are two, are not compared. The shingles of all others
    are looked up at once, and only those that can add a word are compared closely, the most promising first.
    """
    owner, place = (np.concatenate(c) for c in zip(*((np.full(len(t), i), np.arange(len(t))) for i, t in enumerate(texts))))
    values = np.concatenate(texts)
    order = np.lexsort((place, owner, values))
    values, owner, place = values[order], owner[order], place[order]
    new = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])]))
    values, owner, place, final = values[new], owner[new], place[new], place[np.append(new[1:], len(place)) - 1]
    least, two = -(-2 * percent * width // (100 + percent)), sides.min() < sides.max()
    for i in np.flatnonzero(wanted):
        low, n = np.searchsorted(values, texts[i]), len(texts[i])
        times = np.searchsorted(values, texts[i], "right") - low
        found, mine = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times), np.repeat(np.arange(n), times)
        others = (keys != keys[i]) & (~two | (sides != sides[i])) & (np.bincount(owner[found], minlength=len(texts)) >= least)
        row, others = np.cumsum(others) - 1, np.flatnonzero(others)
        kept = np.isin(owner[found], others)
        found, mine = found[kept], mine[kept]
        first = np.full((len(others), n), -1)
        last = first.copy()
        first[row[owner[found]], mine], last[row[owner[found]], mine] = place[found], final[found]
        mine, likely = similar_places(first, last, width, percent)
        for at in np.argsort(-np.count_nonzero(mine & ~known[i], axis=1), kind="stable"):
            if not (likely[at] & ~known[i]).any():
                continue
            pair = sorted((i, others[at]), key=keys.__getitem__)
            for text, parts in zip(pair, similar_parts(texts[pair[0]], texts[pair[1]], width, percent)):
                if parts:
                    for begin, stop in parts:
                        known[text][begin:stop + 1] = True
                    begin, stop = np.array(parts).T + starts[text]
                    yield keys[text], begin, stop


def meeting_pieces(places: DataFrame, run: int, reach: int) -> DataFrame:
    """The pieces of text (``size`` shingles from ``start``) around ``places`` that share a signature with another text,
    where one of them is open, by the ``leader`` under which they meet.

    That is the piece with the smallest hash of those with the signature. Most signatures of near copies have
    the same one, so a piece has a few rows, not one for each signature or pair.
    """
    places = places.withColumn("piece", F.xxhash64("text_key", "part", F.floor(F.col("first") / PIECE)))
    leaders = places.groupBy("signature").agg(F.min("piece").alias("leader"), F.max("open").alias("any"),
                                              F.min("text_key").alias("low"), F.max("text_key").alias("high"))
    start = F.greatest(F.min("first") - reach, F.col("part"))
    return places.join(leaders.filter("any and low < high").select("signature", "leader"), "signature").groupBy(
        "leader", "piece", "text_key", "part").agg(
        F.max("open").alias("open"), start.alias("start"), (F.max("end") + 2 * run + reach - start).alias("size"))


def further_repeats(near: DataFrame, places: DataFrame, found: DataFrame, width: int, run: int, percent: int,
                    reach: int) -> DataFrame:
    """``text_key``, ``first`` and ``last`` shingle of the similar passages around the open ones of ``places`` and
    any other place with the same signature, where they go beyond ``found``.

    Pieces that are too many for one task are dealt into blocks, and each pair of blocks is compared on its own.
    """
    members = finished(meeting_pieces(places, run, reach))
    blocks = members.groupBy("leader").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    known = found.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("known"))
    sent_to = (members.join(blocks, "leader").withColumn("side", F.pmod("piece", "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .join(near.select("text_key", "part", "shingles"), ["text_key", "part"]).join(known, "text_key", "left")
               .select("leader", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side",
                       "text_key", "start", "open", F.substring("shingles", (F.col("start") - F.col("part")) * 4 + 1,
                                                                F.col("size") * 4).alias("shingles"),
                       F.filter("known", lambda s: (s["last"] >= F.col("start")) & (s["first"] < F.col("start") + F.col("size"))
                                ).alias("known")))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("text_key", "ascending"), ("start", "ascending")]).combine_chunks()
        keys, starts, sides, wanted = (group.column(c).to_numpy() for c in ("text_key", "start", "side", "open"))
        texts, marks = [numbers(t) for t in group.column("shingles")], []
        for text, start, spans_ in zip(texts, starts, group.column("known").to_pylist()):
            marks.append(np.zeros(len(text), bool))
            for span in spans_ or ():
                marks[-1][max(0, span["first"] - start):max(0, span["last"] + 1 - start)] = True
        parts = list(further_parts(keys, starts, texts, marks, wanted, sides, width, percent))
        return pa.table({"text_key": pa.array(np.repeat([p[0] for p in parts], [len(p[1]) for p in parts]), pa.int64()),
                         **{name: pa.array(np.concatenate([p[i] for p in parts]) if parts else [], pa.int64()).cast(pa.int32())
                            for i, name in ((1, "first"), (2, "last"))}})

    return sent_to.groupBy("leader", "low", "high").applyInArrow(compare, "text_key bigint, first int, last int")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50,
                      percent: int = 75, size: int = 5) -> DataFrame:
    """``key``, ``first_word`` and ``last_word`` (from 0) of every passage of at least ``min_words``
    words that also occurs in another row, near-duplicates included.

    Overlapping finds are merged into one passage. A text that several rows have in full is one
    passage from its first to its last word. Rows without text, or with a shorter one, have none.
    """
    width = min_words - size + 1
    run = equal_run(width, percent, size)
    reach = 2 * width
    texts = finished(hashed_texts(docs, text, width, size))
    near = finished(regions(texts, finished(shared_windows(texts, run)), run, reach))
    shared = finished(shared_signatures(near, run))
    exact = finished(exact_repeats(near, shared, width, run))
    keyed = docs.select(F.col(key).alias("_doc"), text_key(text).alias("text_key"))
    copied = keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    whole = texts.select("text_key", F.lit(0).alias("first"), (F.length("shingles") / 4 - 1).cast("int").alias("last")).join(
        copied, "text_key", "left_semi")
    edited = finished(edited_repeats(near, shared, exact, width, run, percent, reach))
    found = finished(spans(exact.unionByName(edited).unionByName(whole)))
    places = finished(open_places(near, shared, found, width, run, percent, reach))
    others = finished(further_repeats(near, places, found, width, run, percent, reach))
    found = spans(found.unionByName(others))
    return keyed.join(found, "text_key").select(
        F.col("_doc").alias(key), F.col("first").cast("bigint").alias("first_word"),
        (F.col("last") + size - 1).cast("bigint").alias("last_word"))
