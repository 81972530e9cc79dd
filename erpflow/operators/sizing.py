"""Sizes of joins: what is small enough to broadcast, and how many tasks share the rest."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this many rows a side is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Above this many rows a table is not broadcast just because its files are small.
FILE_BROADCAST_ROWS = 200_000

# Rows that one task of a large join handles on average.
JOIN_ROWS_PER_TASK = 250_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast; callers pass the bound their construction proves.

    Use only where the row count follows from the plan itself (a fixed
    calendar, one row per bucket, a literal list), never from the data.
    """
    if max_rows <= DEFAULT_BROADCAST_ROWS:
        return F.broadcast(df)
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it: at most ``max_rows`` rows.

    Costs one counting job; beyond the limit the caller's join stays a shuffle
    join, which adaptive execution may still turn into a broadcast at run time.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def shuffled_if_large(df: DataFrame) -> DataFrame:
    """Keep a join from broadcasting ``df`` if it has many rows.

    Spark judges a table by the size of its files, and well compressed ones take up a
    hundred times as much memory once every task and the driver hold them as a hash table.
    """
    return df.hint("merge") if df.count() > FILE_BROADCAST_ROWS else df


def join_tasks(spark: SparkSession, rows: int) -> int:
    """How many tasks share a join of ``rows`` rows, so that the rows of one task do not grow with the tables."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / JOIN_ROWS_PER_TASK))


def dealt_by_key(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """``df`` dealt out by key to exactly ``tasks`` partitions.

    Adaptive execution merges partitions by their compressed size, which says little about the memory that well
    compressed rows need; it leaves a number that was asked for as it is.
    """
    return df.repartition(tasks, *keys)
