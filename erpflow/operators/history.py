"""Versions of keyed records, replayed from an append-only change log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.exprs import first_key_part_null
from erpflow.operators.cdc import DELETE, OVERWRITE_FLAGS, flag_rank


def record_versions(
    raw: DataFrame,
    keys: Sequence[str],
    tie_order: Sequence[str] = (),
    ts: str = "recordstamp",
    op: str = "operation_flag",
) -> DataFrame:
    """Every version of each key: the columns of the row that opened it, ``valid_from`` and ``valid_to``.

    Changes are replayed by stamp. While a version is open, 'D' ends it, 'I' and
    'U' end it and open the next, and other flags change nothing. With none open,
    every flag but 'D' opens one. ``valid_to`` is NULL while a version is open.
    So versions of a key never overlap.

    Of several changes at one stamp one counts: flags rank as in a merge, then
    the row whose ``tie_order`` columns, and after them all others, come first (NULL
    first). Rows with a NULL key part are left out; an empty log gives no rows.

    What a flag does depends only on whether the change before it was a delete,
    so the replay is a few window functions over one shuffle and one sort.
    """
    rest = [c for c in raw.columns if c not in {*keys, ts, op, *tie_order}]
    by_key = Window.partitionBy(*keys).orderBy(
        F.col(ts), flag_rank(F.col(op)).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in (*tie_order, *rest)]
    )
    before = F.lag(ts).over(by_key)
    winners = raw.filter(~first_key_part_null(keys)).withColumn("__before", before)
    winners = winners.filter(F.col("__before").isNull() | (F.col("__before") != F.col(ts))).drop("__before")

    flag = F.coalesce(op, F.lit(""))
    closed = F.coalesce(F.lag(flag == DELETE).over(by_key), F.lit(True))
    effective = winners.withColumn("__closed", closed).filter(F.col("__closed") | flag.isin(DELETE, *OVERWRITE_FLAGS))
    ended = effective.withColumn("valid_to", F.lead(ts).over(by_key)).filter(flag != DELETE)
    return ended.withColumnRenamed(ts, "valid_from").drop("__closed", op)


def state_at(
    raw: DataFrame,
    moment: dt.datetime,
    keys: Sequence[str],
    tie_order: Sequence[str] = (),
    ts: str = "recordstamp",
    op: str = "operation_flag",
) -> DataFrame:
    """The records as of ``moment``: of each key the version open then, stamped with the time that opened it.

    Later changes are never read, so the filter on the stamp reaches the scan.
    """
    versions = record_versions(raw.filter(F.col(ts) <= F.lit(moment)), keys, tie_order, ts, op)
    columns = [F.col("valid_from").alias(ts) if c == ts else F.col(c) for c in raw.columns if c != op]
    return versions.filter(F.col("valid_to").isNull()).select(columns)
