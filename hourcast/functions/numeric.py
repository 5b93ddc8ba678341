"""Exact decimal arithmetic on doubles of any size.

Reports treat every double as its shortest decimal text (14.2 is 14.2, not the nearest binary
fraction), sum and average exactly, and round half away from zero. NaN and infinities count as
missing. Everything stays inside JVM expressions.

*Plain* values, below a billion with at most 15 decimals, are summed as decimals. Weather files also
hold others, such as 9.96921e36 for "no value". Those are summed apart by magnitude: a value is
``scaled * 10 ** (8 * band)`` with ``scaled`` below 10 ** 8, and only values of one band are added.
The parts are then put together as digits in base 10 ** 8, and divided or rounded.

Those steps are SQL text, in which ``_let`` names a value so that it is written and computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

# 22 integer digits and 16 decimals: a scaled value, or the sum of ten trillion of them.
EXACT = "decimal(38,16)"
PLAIN = "decimal(25,15)"
BASE = "100000000"
NO_DIGITS = "cast(array() as array<bigint>)"


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


# ---------------------------------------------------------------- SQL text: values and their parts
def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _finite(x: str) -> str:
    # NaN is above all numbers.
    return f"abs({x}) < double('infinity')"


def _plain(x: str) -> str:
    """The value as a decimal if it is plain, else NULL."""
    return f"if(abs({x}) < 1e9, if(cast(cast({x} as {PLAIN}) as double) = {x}, cast({x} as {PLAIN}), null), null)"


def shortest_scientific(x: str) -> str:
    """``d.ddde+xx`` with the fewest digits that read back as the same double; NULL for NULL."""
    texts = [f"format_string('%.{digits}e', v)" for digits in (14, 15, 16)]
    tried = [f"if(try_cast({t} as double) = v, {t}, null)" for t in texts[:2]]
    return f"if({x} is null, null, {_let('v', x, f'coalesce({tried[0]}, {tried[1]}, {texts[2]})')})"


def _part(band: str, scaled: str) -> str:
    return f"struct(cast({band} as int) as band, cast({scaled} as {EXACT}) as scaled)"


def _odd(x: str, plain: str) -> str:
    """Band and scaled value of a finite value that is not ``plain``, else NULL."""
    power = "cast(substring_index(t, 'e', -1) as int)"
    part = _part(f"floor({power} / 8)", f"concat(substring_index(t, 'e', 1), 'e', pmod({power}, 8))")
    return f"if({plain} is null and {_finite(x)}, {_let('t', shortest_scientific(x), part)}, null)"


def _value(x: str) -> str:
    return f"coalesce({_odd(x, _plain(x))}, {_part('0', _plain(x))})"


# ---------------------------------------------------------------- SQL text: putting parts together
#: A scaled decimal as five signed digits in base 10 ** 8, two of them after the point.
_DIGITS = _let("w", "struct(cast(floor(abs(p.scaled)) as decimal(22,0)) as whole, abs(p.scaled) as size)", _let(
    "n", """struct(w.whole div 10000000000000000 as high, cast(w.whole % 10000000000000000 as bigint) as low,
    cast(cast(w.size - w.whole as decimal(16,16)) * 10000000000000000 as bigint) as rest)""",
    f"""transform(array(n.high, n.low div {BASE}, n.low % {BASE}, n.rest div {BASE}, n.rest % {BASE}),
    d -> d * if(p.scaled < 0, -1, 1))"""))


def _fold(digits: str, carried: str, out: str) -> str:
    """Goes along ``digits`` with the state ``s``; ``carried`` and ``out`` are made of ``t``, digit plus carry."""
    step = _let("t", "d", f"struct(cast({carried} as bigint) as carried, concat(s.digits, array(cast({out} as bigint))) as digits)")
    return f"aggregate({digits}, struct(0L as carried, {NO_DIGITS} as digits), (s, d) -> {step})"


def _carried(digits: str) -> str:
    """Digits, lowest first, each brought to 0 up to the base; what is left over is -1 for a negative number."""
    return _fold(digits, f"(t + s.carried - pmod(t + s.carried, {BASE})) div {BASE}", f"pmod(t + s.carried, {BASE})")


def _quotient(parts: str, count: str, decimals: int | None, body: str) -> str:
    """``body`` of the sum of ``parts`` over ``count``, where ``q`` holds the digits of its size, ``negative``
    its sign, and ``e.top`` the power of 10 ** 8 of the first digit. To round, half a unit is added first."""
    held = f"transform({parts}, p -> struct(p.band as band, {_DIGITS} as digits))"
    # One place above takes carries; the quotient goes on for some places below the sum.
    bounds = f"""struct(h as held, cast({count} as bigint) as count,
        greatest(array_max(transform(h, p -> p.band)), 0) + 3 as top,
        least(array_min(transform(h, p -> p.band)), 0) - 5 as bottom)"""
    summed = """transform(sequence(e.bottom, e.top), place -> aggregate(
        e.held, 0L, (total, p) -> total + coalesce(get(p.digits, 2 - place + p.band), 0L)))"""
    half = "0" if decimals is None else f"e.count * {5 * 10 ** (7 - decimals)}"
    size = f"transform(u, (d, i) -> if(negative, -d, d) + if(i + e.bottom = -1, {half}, 0))"
    divided = _fold(f"reverse({_carried(size)}.digits)", f"(s.carried * {BASE} + t) % e.count",
                    f"(s.carried * {BASE} + t) div e.count")
    return _let("h", held, _let("e", bounds, _let("u", summed, _let(
        "negative", f"{_carried('u')}.carried < 0", _let("q", f"{divided}.digits", body)))))


def _double(parts: str, count: str = "1", decimals: int | None = None) -> str:
    """The sum of ``parts``, an array of ``band`` and ``scaled``, over ``count``, above 0, as the nearest double,
    first rounded to ``decimals`` (7 at most)."""
    after = "array_join(slice(shown, e.top + 2, size(shown)), '')"
    text = f"""concat(if(negative, '-', ''), array_join(slice(shown, 1, e.top + 1), ''), '.',
        {after if decimals is None else f'substring({after}, 1, {decimals})'})"""
    shown = _let("shown", "transform(q, d -> lpad(cast(d as string), 8, '0'))", text)
    # Adding zero turns -0.0 into 0.0.
    return f"(cast({_quotient(parts, count, decimals, shown)} as double) + 0D)"


#: A value that sorts as numbers do: the place of the first digit other than 0, then all digits up to the last
#: such one. The mark after a negative number sorts it above those that go on with further digits.
_SORTED = _let("f", "array_min(transform(q, (d, i) -> if(d <> 0, i + 1, null)))", f"""if(f is null,
    struct(0 as place, {NO_DIGITS} as digits),
    struct(if(negative, -1, 1) * (e.top - f + 1000) as place, concat(
        transform(slice(q, f, array_max(transform(q, (d, i) -> if(d <> 0, i + 1, null))) - f + 1), d -> if(negative, -d, d)),
        if(negative, array(1L), {NO_DIGITS})) as digits))""")


# ---------------------------------------------------------------- single values
def rounded(column: str, decimals: int) -> Column:
    """A double rounded half away from zero by its shortest text."""
    plain = _plain(column)
    return F.expr(f"""case when {plain} is not null then cast(round({plain}, {decimals}) as double)
        when {_finite(column)} then {_double(f'array({_value(column)})', '1', decimals)} end""")


def difference(a: str, b: str, decimals: int | None = None) -> Column:
    """Column ``a`` minus ``b``, exact and then rounded half away from zero; NULL if either is missing."""
    plain = f"({_plain(a)} - {_plain(b)})"
    parts = f"array({_value(a)}, {_let('m', _value(b), _part('m.band', '-m.scaled'))})"
    return F.expr(f"""case
        when {plain} is not null then cast({plain if decimals is None else f'round({plain}, {decimals})'} as double)
        when {_finite(a)} and {_finite(b)} then {_double(parts, '1', decimals)} end""")


# ---------------------------------------------------------------- totals, columns made by the two functions below
def _parts(total: str) -> str:
    return f"concat(array({_part('0', f'coalesce({total}.plain, 0)')}), {total}.odd)"


def sum_of(total: str, decimals: int | None = None) -> Column:
    """The rounded sum of a total; NULL without values."""
    plain = f"{total}.plain" if decimals is None else f"round({total}.plain, {decimals})"
    return F.expr(f"""case when {total}.count = 0 then null when size({total}.odd) = 0 then cast({plain} as double)
        else {_double(_parts(total), '1', decimals)} end""")


def mean_of(total: str, decimals: int) -> Column:
    """The rounded mean of a total; NULL without values."""
    mean = f"({total}.plain / cast({total}.count as decimal(20,0)))"
    # Division rounds at the 16th decimal. Only there can a mean look like a tie without being one.
    tie = f"abs({mean} - round({mean}, {decimals})) = {5 / 10 ** (decimals + 1):.{decimals + 1}f}"
    return F.expr(f"""case when {total}.count = 0 then null
        when size({total}.odd) = 0 and not {tie} then cast(round({mean}, {decimals}) as double)
        else {_double(_parts(total), f'{total}.count', decimals)} end""")


def mean_order(total: str) -> Column:
    """A value that sorts as the exact means do; NULL without values."""
    return F.expr(f"if({total}.count = 0, null, {_quotient(_parts(total), f'{total}.count', None, _SORTED)})")


def sum_order(total: str) -> Column:
    """A value that sorts as the exact sums do; NULL without values."""
    return F.expr(f"if({total}.count = 0, null, {_quotient(_parts(total), '1', None, _SORTED)})")


def less(total: str, minus: str) -> Column:
    """Total of differences: ``total`` less ``minus``, which has as many values."""
    return F.expr(f"""struct(cast({total}.plain - {minus}.plain as {EXACT}) as plain, {total}.count as count,
        concat({total}.odd, transform({minus}.odd, p -> {_part('p.band', '-p.scaled')})) as odd)""")


def exact_over(column: str, window: WindowSpec) -> Column:
    """Total of a column over a window whose frames are short: other than plain values are listed."""
    plain = _plain(column)
    return F.struct(F.sum(F.expr(plain).cast(EXACT)).over(window).alias("plain"),
                    F.collect_list(F.expr(_odd(column, plain))).over(window).alias("odd"),
                    F.count(F.expr(f"if({_finite(column)}, 1, null)")).over(window).alias("count"))


#: How partial results of each kind are put together.
_AGAIN = {F.count: F.sum, F.count_if: F.sum, F.min: F.min, F.max: F.max}


def exact_groups(rows: DataFrame, keys: list, totals: dict[str, str], **others) -> DataFrame:
    """One row per group of ``keys`` with an exact total for each column named in ``totals``.

    ``others`` are further aggregates, ``name=(F.count | F.count_if | F.min | F.max, column)``.
    Values are first summed by group and band, in one pass. As hardly any value is not plain, that gives
    one row per group, and never more than the number of combined bands, however many rows there are.
    """
    read = rows.select(*keys, *[F.col(c).alias(f"_{n}") for n, c in totals.items()],
                       *[c.alias(f"_{n}") for n, (_, c) in others.items()])
    names = read.columns[:len(keys)]
    read = read.select("*", *[F.expr(_plain(f"_{n}")).alias(f"_plain_{n}") for n in totals])
    read = read.select("*", *[F.expr(_odd(f"_{n}", f"_plain_{n}")).alias(f"_odd_{n}") for n in totals])
    value = {n: F.expr(f"coalesce(cast(_plain_{n} as {EXACT}), _odd_{n}.scaled)") for n in totals}
    first = read.groupBy(*names, *[F.col(f"_odd_{n}.band").alias(f"_band_{n}") for n in totals]).agg(
        *[F.sum(v).alias(f"_sum_{n}") for n, v in value.items()],
        *[F.count(v).alias(f"_count_{n}") for n, v in value.items()],
        *[how(f"_{n}").alias(n) for n, (how, _) in others.items()])
    exact = [F.expr(f"""struct(
        cast(sum(if(_band_{n} is null, _sum_{n}, null)) as {EXACT}) as plain, sum(_count_{n}) as count,
        collect_list(if(_band_{n} is null, null, {_part(f'_band_{n}', f'_sum_{n}')})) as odd)""").alias(n) for n in totals]
    return first.groupBy(*names).agg(*exact, *[_AGAIN[how](n).alias(n) for n, (how, _) in others.items()])
