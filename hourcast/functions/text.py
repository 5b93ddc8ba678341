"""Name handling: normalising variable names and checking name lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.schema import MAX_NAME_LENGTH


def normalise_name(c) -> Column:
    """Lower-case, strip leading and trailing white space, then turn each space into ``_``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(F.regexp_replace(F.lower(c), r"(?U)^\s+|\s+$", ""), F.lit(" "), F.lit("_"))


def name_too_long(c, limit: int = MAX_NAME_LENGTH) -> Column:
    """True when a name has more than ``limit`` Unicode code points."""
    c = F.col(c) if isinstance(c, str) else c
    return F.char_length(c) > limit
