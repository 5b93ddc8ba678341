"""Weather condition labels for WMO codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.schema import OTHER_LABEL, WMO_LABELS


def weather_condition(code, labels: dict[int, str] | None = None) -> Column:
    """Label of a weather code; ``Other`` for unlabelled codes and NULL for a NULL code."""
    code = F.col(code) if isinstance(code, str) else code
    labels = WMO_LABELS if labels is None else labels
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.when(code.isNotNull(), F.coalesce(F.try_element_at(lookup, code), F.lit(OTHER_LABEL)))
