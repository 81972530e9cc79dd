"""Reconciliation between layers: counts, key coverage and row differences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.exprs import distinct_values, nullify_sentinels

# Relative standard deviation of the approximate distinct count; about 1% keeps
# the estimate well within 5% of the exact count.
APPROX_RSD = 0.01


def key_counts(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Row count and distinct-key count per table.

    Keys with NULL parts count as values (NULL equal to NULL). Each table is
    one aggregation; the per-table rows are unioned.
    """
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(distinct_values(list(keys))).alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_keys")
        for name, (df, keys) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_hash(keys: Sequence[str]):
    """64-bit hash of a key tuple that tells NULL parts apart by position.

    Spark's hashes skip NULL inputs, so ('a', NULL) and (NULL, 'a') would
    collide; hashing each part together with its NULL flag keeps them apart.
    """
    parts = []
    for k in keys:
        parts += [F.col(k), F.col(k).isNull()]
    return F.xxhash64(*parts)


def approx_key_counts(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], rsd: float = APPROX_RSD
) -> DataFrame:
    """Exact row count and HyperLogLog estimate of distinct keys per table.

    The estimate needs no shuffle of the keys: each task keeps a fixed-size
    sketch and only the sketches are merged.
    """
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct(_key_hash(keys), rsd).alias("approx_distinct_keys"),
        ).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.col("approx_distinct_keys").cast("double").alias("approx_distinct_keys"),
        )
        for name, (df, keys) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _renamed_keys(right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]) -> DataFrame:
    return right.select(*[F.col(r).alias(l) for l, r in zip(left_keys, right_keys)])


def missing_keys(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str] | None = None
) -> DataFrame:
    """Distinct left keys with no equal key on the right; a key with a NULL part is always missing."""
    right_keys = list(right_keys or left_keys)
    lk = left.select(*left_keys).distinct()
    return lk.join(_renamed_keys(right, left_keys, right_keys), list(left_keys), "left_anti")


def matched_keys(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str] | None = None
) -> DataFrame:
    """Distinct left keys that also occur on the right (NULL never matches)."""
    right_keys = list(right_keys or left_keys)
    lk = left.select(*left_keys).distinct()
    return lk.join(_renamed_keys(right, left_keys, right_keys), list(left_keys), "left_semi")


def table_diff(
    got: DataFrame,
    expected: DataFrame,
    exclude: Sequence[str] = (),
    normalize: bool = True,
    both_ways: bool = False,
) -> DataFrame:
    """Distinct rows of ``got`` equal to no row of ``expected`` (NULL equal to NULL).

    Both sides drop ``exclude`` and, with ``normalize``, turn the empty
    sentinels ('' , 0, 1970-01-01) into NULL first. Columns pair by name.
    One-way by default; ``both_ways`` also returns the expected rows missing
    from ``got``, with a ``side`` column ('got' or 'expected').
    """
    drop = {c.lower() for c in exclude}
    cols = [c for c in got.columns if c.lower() not in drop]
    g = got.select(*cols)
    e = expected.select(*cols)
    if normalize:
        g, e = nullify_sentinels(g), nullify_sentinels(e)
    if not both_ways:
        return g.subtract(e)
    return g.subtract(e).withColumn("side", F.lit("got")).unionByName(
        e.subtract(g).withColumn("side", F.lit("expected"))
    )


# Sketches of 2^14 registers estimate within about 2.5% in 99.7% of cases.
SKETCH_BITS = 14


def load_sketches(rows: DataFrame, keys: Sequence[str], ts: str = "recordstamp") -> DataFrame:
    """``load_date, rows_loaded, sketch``: a load's number of rows and a summary of its distinct keys.

    A load is what was stamped on one UTC day. NULL is a value in a key. The sketch has a fixed size however many keys there are.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))
    return rows.groupBy(day.alias("load_date")).agg(
        F.count("*").alias("rows_loaded"), F.hll_sketch_agg(_key_hash(keys), SKETCH_BITS).alias("sketch")
    )


def key_growth(sketches: DataFrame) -> DataFrame:
    """``load_date, rows_loaded, keys_loaded, keys_so_far`` from kept sketches, without the loads themselves.

    Sketches of a day that was loaded in parts are joined. Days add up within their year, and whole years before it are
    added to them. A load without a day comes before all others.
    """
    days = sketches.groupBy("load_date").agg(F.sum("rows_loaded").alias("rows_loaded"), F.hll_union_agg("sketch").alias("sketch"))
    days = days.withColumn("__year", F.year("load_date"))
    so_far = Window.partitionBy("__year").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    years = days.groupBy("__year").agg(F.hll_union_agg("sketch").alias("sketch"))
    later = years.withColumn("__later", F.explode(days.agg(F.collect_set("__year")).scalar()))
    earlier = later.filter("__year IS NULL OR __year < __later").groupBy(F.col("__later").alias("__year"))
    earlier = earlier.agg(F.hll_union_agg("sketch").alias("__earlier"))
    added = days.withColumn("__so_far", F.hll_union_agg("sketch").over(so_far)).join(earlier, "__year", "left")
    return added.select(
        "load_date",
        "rows_loaded",
        F.hll_sketch_estimate("sketch").cast("double").alias("keys_loaded"),
        F.hll_sketch_estimate(F.coalesce(F.hll_union("__earlier", "__so_far"), "__so_far")).cast("double").alias("keys_so_far"),
    )


# Key ranges that two tables are compared by at first.
DIGEST_RANGES = 65_536


def _ranges(df: DataFrame, keys: Sequence[str], ranges: int) -> DataFrame:
    """``__range, rows, digest``: number and order-independent checksum of the rows in each range of key hashes."""
    row_hash = _key_hash(df.columns).cast("decimal(20,0)")
    return df.groupBy(F.pmod(_key_hash(keys), F.lit(ranges)).alias("__range")).agg(
        F.count("*").alias("rows"), F.sum(row_hash).alias("digest")
    )


def key_findings(got: DataFrame, expected: DataFrame, keys: Sequence[str], ranges: int = DIGEST_RANGES) -> DataFrame:
    """``keys, finding, differing_columns`` for every key on which two tables of the same columns disagree.

    ``expected`` has one row per key. The finding is the first that applies: 'missing' from ``got``, 'unexpected' there,
    'repeated' there, or 'different' in the columns named, in order. NULL equals NULL, also in keys.

    Both tables are first summed up by ranges of their keys' hashes. Only rows of ranges whose sums
    differ are shuffled and compared, so tables that mostly agree cost little more than reading them.
    """
    compared = [c for c in got.columns if c not in keys]
    theirs = _ranges(expected.select(got.columns), keys, ranges).select(
        "__range", F.col("rows").alias("__rows"), F.col("digest").alias("__digest")
    )
    same = F.col("rows").eqNullSafe(F.col("__rows")) & F.col("digest").eqNullSafe(F.col("__digest"))
    # At most ``ranges`` numbers, whatever the tables hold.
    suspect = F.broadcast(_ranges(got, keys, ranges).join(theirs, "__range", "full").filter(~same).select("__range"))

    def rows_of(df: DataFrame, side: str) -> DataFrame:
        ranged = df.withColumn("__range", F.pmod(_key_hash(keys), F.lit(ranges))).join(suspect, "__range", "left_semi")
        values = F.struct(*compared)
        return ranged.select(*keys, *[(values if s == side else F.lit(None)).alias(s) for s in ("__got", "__expected")])

    # Equal rows of a key are counted and kept once, so a key that is repeated very often stays small.
    distinct = rows_of(got, "__got").union(rows_of(expected, "__expected")).groupBy(*keys, "__got", "__expected").agg(
        F.count("*").alias("__n")
    )
    by_key = distinct.groupBy(*keys).agg(
        F.sum(F.when(F.col("__got").isNotNull(), F.col("__n"))).alias("__n_got"),
        F.collect_list("__got").alias("__rows"),
        F.first("__expected", ignorenulls=True).alias("__want"),
    )

    def differs(column: str):
        return F.exists("__rows", lambda row: ~row[column].eqNullSafe(F.col("__want")[column]))

    both = F.col("__n_got").isNotNull() & F.col("__want").isNotNull()
    names = F.array_compact(F.array(*[F.when(both & differs(c), F.lit(c)) for c in compared]))
    finding = (
        F.when(F.col("__n_got").isNull(), "missing")
        .when(F.col("__want").isNull(), "unexpected")
        .when(F.col("__n_got") > 1, "repeated")
        .when(F.size("differing_columns") > 0, "different")
    )
    found = by_key.withColumn("differing_columns", names).withColumn("finding", finding)
    return found.filter("finding IS NOT NULL").select(*keys, "finding", "differing_columns")
