"""Column expressions shared by every stage."""

from hourcast.functions.labels import weather_condition
from hourcast.functions.numeric import (
    difference, exact_groups, exact_over, less, mean_of, mean_order, nan_to_null, rounded, sum_of, sum_order,
)
from hourcast.functions.text import name_too_long, normalise_name

__all__ = [
    "difference", "exact_groups", "exact_over", "less", "mean_of", "mean_order", "nan_to_null", "rounded",
    "sum_of", "sum_order",
    "weather_condition", "name_too_long", "normalise_name",
]
