"""General column expressions: patterns, NULL-aware comparisons, sentinels."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The "empty" values that ERP extracts store instead of NULL.
EMPTY_DATE = dt.date(1970, 1, 1)

_NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def like_regex(pattern: str) -> str:
    """Translate a SQL ``LIKE`` pattern into an anchored Java regex.

    ``%`` is any string and ``_`` any one character; every other character,
    backslash included, stands for itself (no escape character), and the match
    is case-sensitive.
    """
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "(?s)^" + "".join(parts) + "$"


def like_pattern(column: Column | str, pattern: str) -> Column:
    """``column LIKE pattern`` with no escape character; NULL stays NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(like_regex(pattern))


def like_any(column: Column | str, patterns: Iterable[str]) -> Column:
    """True when ``column`` matches at least one ``LIKE`` pattern."""
    pats = list(patterns)
    if not pats:
        return F.lit(False)
    regex = "|".join("(?:" + like_regex(p) + ")" for p in pats)
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(regex)


def null_safe_changed(old: Column | str, new: Column | str) -> Column:
    """True when two values differ, treating NULL as a value (never NULL)."""
    o = F.col(old) if isinstance(old, str) else old
    n = F.col(new) if isinstance(new, str) else new
    return ~o.eqNullSafe(n)


def first_key_part_null(keys: Sequence[str]) -> Column:
    """True when any of the key columns is NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def distinct_values(columns: Sequence[str]) -> Column:
    """A single value standing for a tuple of columns, NULL parts included.

    ``count(DISTINCT a, b)`` skips tuples with a NULL part; a struct is never
    NULL itself, so counting distinct structs keeps them, with NULL equal to NULL.
    """
    return F.struct(*[F.col(c) for c in columns])


def nullify_sentinels(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Turn the ERP "empty" values into NULL in one projection.

    Strings ``''``, numbers ``0`` and the date 1970-01-01 become NULL; other
    types and the excluded columns pass through. No trimming or case folding.
    """
    skip = {c.lower() for c in exclude}
    cols = []
    for field in df.schema.fields:
        name = field.name
        col = F.col(name)
        if name.lower() in skip:
            cols.append(col)
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.nullif(col, F.lit("")).alias(name))
        elif isinstance(field.dataType, _NUMERIC_TYPES):
            cols.append(F.when(col != 0, col).alias(name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.when(col != F.lit(EMPTY_DATE), col).alias(name))
        else:
            cols.append(col)
    return df.select(*cols)
