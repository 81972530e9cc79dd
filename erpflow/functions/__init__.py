"""Column expressions shared by the operators."""

from erpflow.functions.dates import months_before, sunday_week_start, weeks_back_start
from erpflow.functions.exprs import (
    distinct_values,
    first_key_part_null,
    like_pattern,
    null_safe_changed,
    nullify_sentinels,
)
from erpflow.functions.taxonomy import expense_subtype, expense_type

__all__ = [
    "distinct_values",
    "expense_subtype",
    "expense_type",
    "first_key_part_null",
    "like_pattern",
    "months_before",
    "null_safe_changed",
    "nullify_sentinels",
    "sunday_week_start",
    "weeks_back_start",
]
