"""DuckDB SQL fragments used to state report results independently of Spark.

Each report module keeps a reference SQL text for its queries; these helpers spell out the same
numeric rules there: NaN as NULL, exact decimals of the shortest text, sums rounded half away
from zero, and means rounded exactly through 128-bit integers (a plain DuckDB ``avg`` of
decimals returns a double, which could round a true .x5 the wrong way).
"""

from __future__ import annotations

_UNITS = 10 ** 15  # one unit of the 15th decimal place


def nn(x: str) -> str:
    """NaN becomes NULL."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def dec(x: str) -> str:
    """Exact decimal of a double's shortest text; NaN and NULL give NULL."""
    return f"CAST(CAST({nn(x)} AS VARCHAR) AS DECIMAL(38,15))"


def rnd(decimal_expr: str, digits: int) -> str:
    """Round a decimal half away from zero, as a double."""
    return f"CAST(round({decimal_expr}, {digits}) AS DOUBLE)"


def mean_of(sum_expr: str, count_expr: str, digits: int) -> str:
    """Exact mean sum/count rounded half away from zero to ``digits``; NULL when count is 0."""
    units = f"CAST(abs({sum_expr}) * {_UNITS} AS HUGEINT)"
    scale = 10 ** digits
    q = (f"(({units} * {2 * scale} + CAST({count_expr} AS HUGEINT) * {_UNITS}) "
         f"// (CAST({count_expr} AS HUGEINT) * {2 * _UNITS}))")
    return (f"(CASE WHEN {count_expr} > 0 THEN sign({sum_expr}) * CAST({q} AS DOUBLE) / {scale} "
            f"END)")


def mean(decimal_col: str, digits: int, over: str = "") -> str:
    """Exact mean of a decimal column (aggregate, or window when ``over`` is given)."""
    o = f" OVER {over}" if over else ""
    return mean_of(f"sum({decimal_col}){o}", f"count({decimal_col}){o}", digits)


def utc(col: str = '"time"') -> str:
    """A zoned timestamp as naive UTC wall-clock time."""
    return f"({col} AT TIME ZONE 'UTC')"


def zoned(naive: str) -> str:
    """Naive UTC wall-clock time back to a zoned timestamp."""
    return f"({naive} AT TIME ZONE 'UTC')"
