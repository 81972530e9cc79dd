"""Top-1 per key and global running shares."""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpflow.operators.sizing import bounded_broadcast


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (SQL ``QUALIFY row_number() = 1``).

    Catalyst turns the filter on ``row_number`` into a group limit on both sides
    of the shuffle, so at most one row per key and task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def running_share_desc(
    df: DataFrame,
    value: str,
    cumulative: str = "cumulative_value",
    total: str = "grand_total",
    buckets: int | None = None,
    by: str | None = None,
) -> DataFrame:
    """Add, for each row, the sum of ``value`` over all rows whose value is at least its own.

    This is ``sum(value) OVER (ORDER BY value DESC)`` with its default range
    frame (ties included) plus the grand total, computed without moving every
    row into one partition:

    1. tied values collapse to one row per distinct value, so a value held by
       many rows costs one row;
    2. distinct values are cut into ``buckets`` value ranges at approximate
       quantiles (a handful of numbers fetched to the driver), and the running
       sum runs inside each range in parallel;
    3. the per-range totals (one row per range, so at most ``buckets`` rows)
       are added up on the driver into the offset of every range and the
       grand total, which join back by broadcast: their size is the bucket
       count, not the data;
    4. the per-value result joins back to the rows on the value.

    The bucket bounds only balance the work; they never change the result.
    ``value`` must not be NULL. With ``by``, a column of few values and no NULL, each of its
    values has running sums and a total of its own.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1024))
    v = F.col(value)
    group = F.lit(0) if by is None else F.col(by)
    per_value = df.groupBy(group.alias("__by"), v.alias("__v")).agg(F.sum(v).alias("__tie_total"))

    bounds: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        qs = per_value.select(F.col("__v").cast("double").alias("__d")).approxQuantile("__d", probs, 0.001)
        bounds = sorted(set(q for q in qs if q is not None))
    vd = F.col("__v").cast("double")
    if bounds:
        bucket = F.aggregate(
            F.array(*[F.lit(b) for b in bounds]),
            F.lit(0),
            lambda acc, b: acc + F.when(vd > b, F.lit(1)).otherwise(F.lit(0)),
        )
    else:
        bucket = F.lit(0)
    per_value = per_value.withColumn("__bucket", bucket)

    in_bucket = Window.partitionBy("__by", "__bucket").orderBy(F.col("__v").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_value = per_value.withColumn("__cum_in_bucket", F.sum("__tie_total").over(in_bucket))

    # One row per bucket (at most ``buckets``, for each value of ``by``): small enough to total on the
    # driver, where each bucket's offset is the sum of all higher buckets.
    total_type = per_value.schema["__tie_total"].dataType
    by_type = per_value.schema["__by"].dataType
    rows = per_value.groupBy("__by", "__bucket").agg(F.sum("__tie_total").alias("__t")).collect()
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        if isinstance(total_type, T.DecimalType):
            zero = decimal.Decimal(0)
        elif isinstance(total_type, T.IntegralType):
            zero = 0
        else:
            zero = 0.0
        offsets_rows = []
        for value_of_by in {r["__by"] for r in rows}:
            totals = {r["__bucket"]: r["__t"] or zero for r in rows if r["__by"] == value_of_by}
            grand, running = sum(totals.values(), zero), zero
            for b in sorted(totals, reverse=True):
                offsets_rows.append((value_of_by, b, running, grand))
                running = running + totals[b]
    offsets = spark.createDataFrame(
        offsets_rows,
        T.StructType(
            [
                T.StructField("__by", by_type),
                T.StructField("__bucket", T.IntegerType()),
                T.StructField("__offset", total_type),
                T.StructField(total, total_type),
            ]
        ),
    )
    offsets = bounded_broadcast(offsets, max_rows=max(1, len(offsets_rows)))
    keys = [value] if by is None else [by, value]
    per_value = per_value.join(offsets, ["__by", "__bucket"]).select(
        *([] if by is None else [F.col("__by").alias(by)]),
        F.col("__v").alias(value),
        (F.col("__offset") + F.col("__cum_in_bucket")).alias(cumulative),
        F.col(total),
    )
    return df.join(per_value, keys)
