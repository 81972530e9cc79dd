"""Inventory analysis: consumption, ABC/XYZ classes, stock position, shortages, overdue orders.

All functions map DataFrames to DataFrames and take the reporting day
``as_of`` as an argument, so a run is reproducible for any day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.dates import (
    months_before,
    sunday_week_start,
    sunday_week_start_value,
    to_date_value,
    weeks_back_start,
)
from erpflow.operators.ranking import first_per_key, running_share_desc
from erpflow.operators.sizing import broadcast_if_small, shuffled_if_large
from erpflow.sources.warehouse import checkpoint_dir

# Movement types that count as consumption: goods receipts, issues to cost
# centres, projects and orders, scrapping and deliveries, with their reversals.
CONSUMPTION_MOVEMENT_TYPES = ["101", "201", "202", "221", "222", "261", "262", "551", "601"]

# Debit/credit indicator of a movement that adds to the quantity.
DEBIT = "S"

# ABC cut-offs on the cumulative value share, XYZ cut-offs on the coefficient of variation.
ABC_A_SHARE = "0.80"
ABC_B_SHARE = "0.95"
XYZ_X_COV = 0.5
XYZ_Y_COV = 1.0

# Consumption values: three decimals of the quantity, two of the price and up to six for the price unit.
VALUE_TYPE = "decimal(34,11)"

# Stock characteristics that feed the stock position.
UNRESTRICTED = "Unrestricted"
BLOCKED = "Blocked"

# Flag values on purchase order items.
DELIVERY_COMPLETE = "X"
SHORTAGE = "X"

WEEKLY_COLUMNS = [
    "materialnumber",
    "materialtext",
    "consumption_week",
    "final_net_consumption_quantity",
    "final_consumption_value",
]


def priced_movements(
    matdoc: DataFrame,
    ledger: DataFrame,
    as_of: dt.date | str,
    weeks: int = 52,
    types: Sequence[str] = CONSUMPTION_MOVEMENT_TYPES,
    keep_ledger_flag: bool = False,
) -> DataFrame:
    """Consumption movements of the trailing window with signed quantity and unit price.

    Keeps movements posted in ``[as_of - 7 * weeks days, as_of]`` with a listed
    movement type and a non-zero quantity. The quantity is positive on debit
    (``shkzg = 'S'``) and negative otherwise. Each movement meets every ledger
    row of its material, plant (valuation area), fiscal year and posting period
    (the calendar month of the posting date). The unit price is the moving
    average price per price unit when that average is positive, else the
    standard cost per price unit when positive, else 0; a zero or missing
    price unit gives NULL, and a movement without a ledger row is priced 0.

    The filters reach the Parquet scan; the ledger join is on four equality
    keys, so even the busiest material spreads over plants and periods.
    """
    as_of_d = to_date_value(as_of)
    start = weeks_back_start(as_of_d, weeks)
    moves = matdoc.filter(
        F.col("budat").between(F.lit(start), F.lit(as_of_d))
        & F.col("bwart").isin(list(types))
        & (F.col("erfmg") != 0)
    ).select(
        "matnr",
        "werks",
        "mjahr",
        "budat",
        F.when(F.col("shkzg") == DEBIT, F.col("erfmg")).otherwise(-F.col("erfmg")).alias("signed_qty"),
        F.month("budat").alias("__period"),
    )
    prices = ledger.select(
        F.col("materialnumber_matnr").alias("matnr"),
        F.col("valuationarea_bwkey").alias("werks"),
        F.col("fiscalyear").alias("mjahr"),
        F.col("postingperiod").try_cast("int").alias("__period"),
        F.col("movingaverageprice").alias("__map"),
        F.col("standardcost_stprs").alias("__std"),
        F.col("priceunit_peinh").alias("__unit"),
        F.lit(True).alias("__has_ledger"),
    )
    joined = moves.join(shuffled_if_large(prices), ["matnr", "werks", "mjahr", "__period"], "left")
    # Quantity times price is exact, and so is its quotient for every price unit that is a power
    # of ten, the usual case. Dividing first would round.
    unit = F.nullif(F.col("__unit").cast("decimal(10,0)"), F.lit(0).cast("decimal(10,0)"))
    price = F.when(F.col("__map") > 0, F.col("__map")).when(F.col("__std") > 0, F.col("__std"))
    unit_price = F.when(price.isNull(), 0.0).otherwise(F.try_divide(price.cast("double"), unit.cast("double")))
    value = F.try_divide((F.col("signed_qty") * price).cast("decimal(28,5)"), unit)
    extra = ["mjahr", "__has_ledger"] if keep_ledger_flag else []
    return joined.select(
        "matnr",
        "werks",
        "budat",
        "signed_qty",
        unit_price.alias("unit_price"),
        F.when(price.isNull(), 0).otherwise(value).cast(VALUE_TYPE).alias("consumption_value"),
        *extra,
    )


def unpriced_movements(
    matdoc: DataFrame,
    ledger: DataFrame,
    as_of: dt.date | str,
    weeks: int = 52,
    types: Sequence[str] = CONSUMPTION_MOVEMENT_TYPES,
) -> DataFrame:
    """Consumption movements of the trailing window that the valuation cannot price.

    Per material, plant, fiscal year, period and reason: the number of
    movements and their net quantity. Reason 'no ledger row' means no ledger
    row has the movement's material, plant, year and period (valued 0);
    'no price unit' means that every matching ledger row has a positive price but a
    zero or missing price unit (valued NULL). Same movement filter as
    :func:`priced_movements`. The ledger is first reduced to one row per key, one that
    gives a price if there is any, so each movement counts once.
    """
    has_price = (F.col("movingaverageprice") > 0) | (F.col("standardcost_stprs") > 0)
    usable = ~F.coalesce(has_price, F.lit(False)) | (F.coalesce("priceunit_peinh", F.lit(0)) != 0)
    key = ["materialnumber_matnr", "valuationarea_bwkey", "fiscalyear", "__period"]
    best = F.max(F.struct(usable.alias("usable"), "postingperiod", "movingaverageprice", "standardcost_stprs", "priceunit_peinh"))
    ledger = ledger.withColumn("__period", F.col("postingperiod").try_cast("int"))
    ledger = ledger.groupBy(*key).agg(best.alias("best")).select(*key[:3], "best.*")
    priced = priced_movements(matdoc, ledger, as_of, weeks, types, keep_ledger_flag=True)
    reason = F.when(F.col("__has_ledger").isNull(), F.lit("no ledger row")).when(
        F.col("unit_price").isNull(), F.lit("no price unit")
    )
    return (
        priced.select(
            "matnr",
            "werks",
            F.col("mjahr").alias("fiscalyear"),
            F.month("budat").alias("period"),
            reason.alias("reason"),
            "signed_qty",
        )
        .filter(F.col("reason").isNotNull())
        .groupBy("matnr", "werks", "fiscalyear", "period", "reason")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("signed_qty").alias("net_quantity"))
    )


def weekly_sums(priced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Net quantity and value per material and Sunday-start week with movements (and per ``by``)."""
    return priced.groupBy(
        *by, F.col("matnr").alias("materialnumber"), sunday_week_start(F.col("budat")).alias("consumption_week")
    ).agg(
        F.sum("signed_qty").alias("qty"), F.sum("consumption_value").alias("value"), F.count("*").alias("movements")
    )


def updated_sums(sums: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Weekly sums (:func:`weekly_sums`) after movements were removed and added, with what they were before.

    Per material and week: ``qty, value, movements`` and ``old_qty, old_value``. Only the sums and the changed movements are
    read. A week whose last movement went has ``movements`` 0.
    """
    names = ["qty", "value", "movements"]

    def part(df: DataFrame, sign: int, before: bool) -> DataFrame:
        signed = [(F.col(c) * sign).cast(sums.schema[c].dataType).alias(c) for c in names]
        old = [(F.col(c) if before else F.lit(None)).cast(sums.schema[c].dataType).alias(f"old_{c}") for c in names[:2]]
        return df.select("materialnumber", "consumption_week", *signed, *old)

    parts = part(sums, 1, True).union(part(weekly_sums(removed), -1, False)).union(part(weekly_sums(added), 1, False))
    return parts.groupBy("materialnumber", "consumption_week").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(parts.schema[c].dataType).alias(c) for c in [*names, "old_qty", "old_value"]]
    )


def _dense_weeks(active: DataFrame, keys: Sequence[str], first_week: Column, last_week: Column) -> DataFrame:
    """One row per week of the calendar for each key of ``active`` (:func:`weekly_sums`), idle weeks 0."""
    qty_type, value_type = active.schema["qty"].dataType, active.schema["value"].dataType
    # At most one entry a week: bounded by the calendar, not the data.
    per_key = active.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("consumption_week", F.struct("qty", "value")))).alias("__by_week")
    )
    calendar = F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))

    def dense_week(week):
        hit = F.try_element_at(F.col("__by_week"), week)
        return F.struct(
            week.alias("consumption_week"),
            F.coalesce(hit["qty"], F.lit(0).cast(qty_type)).alias("final_net_consumption_quantity"),
            F.coalesce(hit["value"], F.lit(0).cast(value_type)).alias("final_consumption_value"),
        )

    return per_key.select(*keys, F.explode(F.transform(calendar, dense_week)).alias("__w")).select(*keys, "__w.*")


def weekly_consumption(
    priced: DataFrame,
    texts: DataFrame,
    as_of: dt.date | str,
    weeks: int = 52,
) -> DataFrame:
    """Zero-filled net quantity and value per material and Sunday-start week.

    Every material that moved in the window gets one row per week of the
    ``weeks + 1`` weeks from the week of ``as_of - 7 * weeks days`` to the week
    of ``as_of``, per material text row (none: a NULL text; two: two copies).
    Weeks without movements hold 0; NULL values are skipped in the sums.

    The dense grid is not a join and reads the movements once: movements are
    summed per material and week (map-side partial sums keep a busy material
    cheap), each material's weekly sums (at most 53) are gathered into a map,
    and its 53-week calendar is expanded from that map with zeros for idle
    weeks. Quantity sums stay exact decimals.
    """
    return weekly_table(weekly_sums(priced), texts, as_of, weeks)


def weekly_table(sums: DataFrame, texts: DataFrame, as_of: dt.date | str, weeks: int = 52) -> DataFrame:
    """The rows of :func:`weekly_consumption` from the sums of the weeks with movements (:func:`weekly_sums`)."""
    as_of_d = to_date_value(as_of)
    first_week = sunday_week_start_value(weeks_back_start(as_of_d, weeks))
    last_week = sunday_week_start_value(as_of_d)

    weekly = _dense_weeks(sums, ["materialnumber"], F.lit(first_week), F.lit(last_week))
    names = texts.select(
        F.col("materialnumber_matnr").alias("materialnumber"),
        F.col("materialtext_maktx").alias("materialtext"),
    )
    return weekly.join(names, "materialnumber", "left").select(*WEEKLY_COLUMNS)


def weekly_consumption_windows(
    matdoc: DataFrame, ledger: DataFrame, texts: DataFrame, days: Sequence[dt.date | str], weeks: int = 52
) -> DataFrame:
    """:func:`weekly_consumption` as of several days at once, with the day as ``as_of``.

    The movements are read and priced once. Each goes to all the trailing windows that it falls in.
    """
    ends = sorted(to_date_value(day) for day in days)
    starts = [weeks_back_start(end, weeks) for end in ends]
    reach = weeks + -(-(ends[-1] - ends[0]).days // 7)
    window = F.array(
        *[
            F.struct(
                F.lit(end).alias("as_of"),
                F.lit(start).alias("start"),
                F.lit(sunday_week_start_value(start)).alias("first_week"),
                F.lit(sunday_week_start_value(end)).alias("last_week"),
            )
            for start, end in zip(starts, ends, strict=True)
        ]
    )
    priced = priced_movements(matdoc, ledger, ends[-1], reach)
    entered = F.filter(window, lambda w: F.col("budat").between(w["start"], w["as_of"]))
    active = weekly_sums(priced.withColumn("__window", F.explode(entered)).select("*", "__window.*"), ["as_of", "first_week", "last_week"])
    keys = ["as_of", "first_week", "last_week", "materialnumber"]
    weekly = _dense_weeks(active, keys, F.col("first_week"), F.col("last_week"))
    names = texts.select(
        F.col("materialnumber_matnr").alias("materialnumber"), F.col("materialtext_maktx").alias("materialtext")
    )
    return weekly.join(names, "materialnumber", "left").select("as_of", *WEEKLY_COLUMNS)


def material_metrics(weekly: DataFrame, absolute: bool = False, by: str | None = None) -> DataFrame:
    """Per material: total value, exact quantity sum, week count, mean and sample stddev of weekly quantity.

    One aggregation shared by the ABC and XYZ classifications. With
    ``absolute`` the weekly quantities enter the statistics as magnitudes, so
    receipts and issues both count as demand.
    """
    q = F.col("final_net_consumption_quantity")
    if absolute:
        q = F.abs(q)
    per_material = weekly.groupBy(*([by] if by else []), "materialnumber").agg(
        F.sum("final_consumption_value").alias("total_value"),
        F.sum(q).alias("sum_qty"),
        F.count(q).alias("n_weeks"),
        F.stddev_samp(q.cast("double")).alias("std_qty"),
    )
    per_material = per_material.withColumn(
        "avg_qty", F.try_divide(F.col("sum_qty").cast("double"), F.col("n_weeks").cast("double"))
    )
    # Read by the quantile job, both branches of the running share and the
    # final join: kept once in the checkpoint folder instead of re-aggregating
    # the weekly rows for each.
    checkpoint_dir(weekly.sparkSession)
    return per_material.checkpoint(eager=True)


def _with_abc(metrics: DataFrame, a_share: str, b_share: str, by: str | None = None) -> DataFrame:
    ranked = running_share_desc(metrics, "total_value", "cum_value", "grand_total", by=by)
    cum, total = F.col("cum_value"), F.col("grand_total")
    a, b = F.lit(a_share).cast("decimal(4,2)"), F.lit(b_share).cast("decimal(4,2)")

    def within(share):
        # One digit more would make Spark round the product.
        limit = share * total.cast("decimal(33,11)")
        return F.when(total > 0, cum <= limit).otherwise(cum >= limit)

    abc = (
        F.when((total == 0) | total.isNull(), F.lit("C"))
        .when(within(a), F.lit("A"))
        .when(within(b), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.withColumn("abc_class", abc)


def _with_xyz(metrics: DataFrame, x_cov: float, y_cov: float) -> DataFrame:
    cov = F.when(F.col("sum_qty") != 0, F.try_divide(F.col("std_qty"), F.col("avg_qty")))
    xyz = (
        F.when(F.col("sum_qty") == 0, F.lit("Z"))
        .when(cov < x_cov, F.lit("X"))
        .when(cov <= y_cov, F.lit("Y"))
        .otherwise(F.lit("Z"))
    )
    return metrics.withColumn("coefficient_of_variation", cov).withColumn("xyz_class", xyz)


def abc_classify(weekly: DataFrame, a_share: str = ABC_A_SHARE, b_share: str = ABC_B_SHARE) -> DataFrame:
    """ABC class per material by total consumption value.

    Materials are ordered by total value, descending; the share of a material
    is the value of all materials at least as valuable (ties included) over the
    grand total. Share <= ``a_share`` is A, <= ``b_share`` is B, else C; a zero
    grand total gives C. The comparison is ``cum <= share * total`` (flipped
    for a negative total), with no division. The running share uses
    :func:`running_share_desc`, which never gathers the materials into one
    partition.
    """
    ranked = _with_abc(material_metrics(weekly), a_share, b_share)
    return ranked.select(
        "materialnumber",
        F.col("total_value").cast("double").alias("total_consumption_value"),
        F.try_divide(F.col("cum_value"), F.col("grand_total")).alias("cumulative_share"),
        "abc_class",
    )


def xyz_classify(
    weekly: DataFrame, x_cov: float = XYZ_X_COV, y_cov: float = XYZ_Y_COV, absolute: bool = False
) -> DataFrame:
    """XYZ class per material by the coefficient of variation of weekly quantity.

    CoV = sample stddev / mean. A mean of exactly 0 (exact decimal sum) is Z;
    CoV < ``x_cov`` is X; <= ``y_cov`` is Y; else Z (an undefined CoV is Z). A
    negative mean gives a negative CoV, hence X, unless ``absolute``.
    """
    scored = _with_xyz(material_metrics(weekly, absolute), x_cov, y_cov)
    return scored.select(
        "materialnumber",
        F.col("avg_qty").alias("avg_weekly_consumption"),
        F.col("std_qty").alias("stdev_weekly_consumption"),
        "coefficient_of_variation",
        "xyz_class",
    )


def abc_xyz(
    weekly: DataFrame,
    a_share: str = ABC_A_SHARE,
    b_share: str = ABC_B_SHARE,
    x_cov: float = XYZ_X_COV,
    y_cov: float = XYZ_Y_COV,
    absolute: bool = False,
    by: str | None = None,
) -> DataFrame:
    """One row per material (and value of ``by``, each classified by itself): value class (ABC, :func:`abc_classify`) and
    demand-steadiness class (XYZ, :func:`xyz_classify`), from one shared
    per-material aggregate."""
    metrics = material_metrics(weekly, absolute, by)
    both = _with_xyz(_with_abc(metrics, a_share, b_share, by), x_cov, y_cov)
    return both.select(
        *([by] if by else []),
        "materialnumber",
        F.col("total_value").cast("double").alias("total_consumption_value"),
        "abc_class",
        F.col("avg_qty").alias("avg_weekly_consumption"),
        F.col("std_qty").alias("stdev_weekly_consumption"),
        "coefficient_of_variation",
        "xyz_class",
    )


def class_changes(classes: DataFrame, days: Sequence[dt.date | str]) -> DataFrame:
    """Materials whose ABC or XYZ class differs from the day before in ``days``: one row per material and such day.

    ``classes``: :func:`abc_xyz` by ``as_of``. A material that is missing on a day has NULL classes there, which
    differ from every class.
    """
    ordered = sorted(to_date_value(day) for day in days)
    by_day = F.map_from_entries(F.collect_list(F.struct("as_of", F.struct("abc_class", "xyz_class"))))
    steps = F.array(*[F.struct(F.lit(a).alias("before"), F.lit(b).alias("day")) for a, b in zip(ordered, ordered[1:])])
    pairs = classes.groupBy("materialnumber").agg(by_day.alias("__classes")).withColumn("__step", F.explode(steps))
    old, new = (F.try_element_at("__classes", F.col(f"__step.{end}")) for end in ("before", "day"))
    return pairs.select(
        "materialnumber",
        F.col("__step.day").alias("quarter_end"),
        old["abc_class"].alias("previous_abc_class"),
        new["abc_class"].alias("abc_class"),
        old["xyz_class"].alias("previous_xyz_class"),
        new["xyz_class"].alias("xyz_class"),
    ).filter("NOT (abc_class <=> previous_abc_class AND xyz_class <=> previous_xyz_class)")


def abc_xyz_matrix(classes: DataFrame) -> DataFrame:
    """Number of materials and their consumption value per ABC/XYZ cell (the classification's summary)."""
    return classes.groupBy("abc_class", "xyz_class").agg(
        F.count(F.lit(1)).alias("materials"),
        F.sum("total_consumption_value").alias("consumption_value"),
    )


def high_volume_movements(matdoc: DataFrame, min_qty: float = 1500) -> DataFrame:
    """All movements of every material with at least one movement of ``min_qty`` or more.

    A semi join against the distinct qualifying materials. That set is counted
    first and broadcast when it is within the broadcast row limit, so
    the movements are filtered where they are read and never shuffled by
    material, however many rows the busiest material holds. A larger set
    joins by shuffle, where adaptive execution splits skewed partitions.
    """
    qualifying = matdoc.filter(F.col("erfmg") >= F.lit(min_qty)).select("matnr").distinct()
    return matdoc.join(broadcast_if_small(qualifying), "matnr", "left_semi").select(
        "matnr", "erfmg", "shkzg", "budat", "werks", "mjahr", "bwart"
    )


def movement_types_in_window(
    matdoc: DataFrame, as_of: dt.date | str, types: Sequence[str], weeks: int = 52
) -> DataFrame:
    """Distinct listed movement types posted in the trailing window."""
    as_of_d = to_date_value(as_of)
    start = weeks_back_start(as_of_d, weeks)
    return (
        matdoc.filter(F.col("bwart").isin(list(types)) & F.col("budat").between(F.lit(start), F.lit(as_of_d)))
        .select("bwart")
        .distinct()
    )


def zero_consumption_months(monthly: DataFrame, as_of: dt.date | str, months: int = 6) -> DataFrame:
    """Stock and consumption per month end and material over recent snapshots without consumption."""
    since = months_before(to_date_value(as_of), months)
    return (
        monthly.filter((F.col("monthenddate") >= F.lit(since)) & (F.col("totalconsumptionquantity") == 0))
        .groupBy("monthenddate", "materialnumber_matnr")
        .agg(
            F.sum("quantitymonthlycumulative").alias("stock_quantity"),
            F.sum("totalconsumptionquantity").alias("consumption_quantity"),
        )
    )


def stock_turnover(monthly: DataFrame, as_of: dt.date | str, months: int = 12) -> DataFrame:
    """Stock turnover and days of supply per material over the month ends of the last ``months`` months.

    Month ends in ``(as_of - months, as_of]`` are summed across plants first
    (NULLs skipped). Per material: consumption is the sum of monthly
    consumption, average stock the mean of the monthly stock sums; turnover is
    consumption / average stock and days of supply 365 * average stock /
    consumption, NULL on a zero or NULL divisor. Two aggregations, the first
    one map-side combined.
    """
    as_of_d = to_date_value(as_of)
    since = months_before(as_of_d, months)
    per_month = (
        monthly.filter((F.col("monthenddate") > F.lit(since)) & (F.col("monthenddate") <= F.lit(as_of_d)))
        .groupBy("materialnumber_matnr", "monthenddate")
        .agg(
            F.sum("quantitymonthlycumulative").alias("stock"),
            F.sum("totalconsumptionquantity").alias("consumption"),
        )
    )
    per_material = per_month.groupBy("materialnumber_matnr").agg(
        F.count(F.lit(1)).alias("month_ends"),
        F.sum("consumption").alias("consumption_quantity"),
        F.avg(F.col("stock").cast("double")).alias("average_stock_quantity"),
    )
    consumption = F.col("consumption_quantity").cast("double")
    avg_stock = F.col("average_stock_quantity")
    return per_material.select(
        "materialnumber_matnr",
        "month_ends",
        "consumption_quantity",
        "average_stock_quantity",
        F.try_divide(consumption, F.nullif(avg_stock, F.lit(0.0))).alias("turnover"),
        F.try_divide(F.lit(365.0) * avg_stock, F.nullif(consumption, F.lit(0.0))).alias("days_of_supply"),
    )


def dead_stock_value(
    monthly: DataFrame, weekly_stock: DataFrame, as_of: dt.date | str, months: int = 12
) -> DataFrame:
    """Material/plant pairs holding stock without any consumption over the last ``months`` month ends.

    Over month ends in ``(as_of - months, as_of]``: a pair is dead when its
    consumption sums to exactly 0 (a month with NULL consumption does not
    count as idle) and its stock at the latest of those month ends is positive.
    The value is the unrestricted stock amount of the pair's latest week end
    on or before ``as_of`` (NULL when it has none). Aggregations and a
    top-1-per-key, joined on the material/plant key.
    """
    as_of_d = to_date_value(as_of)
    since = months_before(as_of_d, months)
    keys = ["materialnumber_matnr", "plant_werks"]
    recent = monthly.filter((F.col("monthenddate") > F.lit(since)) & (F.col("monthenddate") <= F.lit(as_of_d)))
    per_month = recent.groupBy(*keys, "monthenddate").agg(
        F.sum("quantitymonthlycumulative").alias("stock"),
        F.sum("totalconsumptionquantity").alias("consumption"),
        F.count(F.lit(1)).alias("rows"),
        F.count("totalconsumptionquantity").alias("known"),
    )
    per_pair = per_month.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("month_ends"),
        F.sum("consumption").alias("consumption"),
        F.sum(F.col("rows") - F.col("known")).alias("unknown"),
        F.max_by("stock", "monthenddate").alias("stock_quantity"),
        F.max("monthenddate").alias("last_month_end"),
    )
    dead = per_pair.filter(
        (F.col("consumption") == 0) & (F.col("unknown") == 0) & (F.col("stock_quantity") > 0)
    )
    weekly = weekly_stock.filter(F.col("weekenddate") <= F.lit(as_of_d)).groupBy(*keys, "weekenddate").agg(
        F.sum(F.when(F.col("stockcharacteristic") == UNRESTRICTED, F.col("amountweeklycumulative"))).alias("amount")
    )
    latest = first_per_key(weekly, keys, [F.col("weekenddate").desc()]).select(
        *keys, F.col("amount").alias("stock_value")
    )
    return dead.join(latest, keys, "left").select(
        *keys, "last_month_end", "month_ends", "stock_quantity", "stock_value"
    )


def stock_position(weekly_stock: DataFrame) -> DataFrame:
    """Unrestricted and blocked quantity and amount per material, text, unit, week end and safety stock.

    Plants are not a grouping column, so plants of one material merge when
    their safety stock is equal (NULL equal to NULL) and stay apart otherwise.
    """
    char = F.col("stockcharacteristic")
    qty, amt = F.col("quantityweeklycumulative"), F.col("amountweeklycumulative")
    zero_q, zero_a = F.lit(0).cast("decimal(18,3)"), F.lit(0).cast("decimal(18,2)")
    return weekly_stock.groupBy(
        "materialnumber_matnr",
        "materialtext_maktx",
        "baseunitofmeasure_meins",
        "weekenddate",
        "safetystock_eisbe",
    ).agg(
        F.sum(F.when(char == UNRESTRICTED, qty).otherwise(zero_q)).alias("StockInHand"),
        F.sum(F.when(char == BLOCKED, qty).otherwise(zero_q)).alias("BlockedQty"),
        F.sum(F.when(char == UNRESTRICTED, amt).otherwise(zero_a)).alias("AmountInHand"),
        F.sum(F.when(char == BLOCKED, amt).otherwise(zero_a)).alias("BlockedAmount"),
    )


def obsolete_stock(monthly: DataFrame, as_of: dt.date | str, months: int = 6) -> DataFrame:
    """Distinct (month end, material) of recent snapshots with stock but no consumption."""
    since = months_before(to_date_value(as_of), months)
    return (
        monthly.filter(
            (F.col("monthenddate") >= F.lit(since))
            & (F.col("totalconsumptionquantity") == 0)
            & (F.col("quantitymonthlycumulative") > 0)
        )
        .select("monthenddate", "materialnumber_matnr")
        .distinct()
    )


def safety_obsolete_stock(position: DataFrame, obsolete: DataFrame, dedupe: bool = False) -> DataFrame:
    """Stock position with a critical-shortage flag and an obsolete-stock marker.

    Each position row meets every obsolete month of its material, so it repeats
    once per such month; ``ObsoleteStock`` is the material number then, else
    NULL. With ``dedupe`` a material is marked once, however many months were
    idle. ``CriticalShortageIndicator`` is 'X' when stock in hand is below the
    safety stock (a NULL safety stock is never short), else ''.
    """
    marks = obsolete.select(
        F.col("materialnumber_matnr").alias("__obs_matnr"),
    )
    if dedupe:
        marks = marks.distinct()
    joined = position.join(marks, position["materialnumber_matnr"] == marks["__obs_matnr"], "left")
    short = F.coalesce(F.col("StockInHand") < F.col("safetystock_eisbe"), F.lit(False))
    return joined.select(
        F.col("materialnumber_matnr").alias("MaterialNumber"),
        F.col("materialtext_maktx").alias("Description"),
        F.col("__obs_matnr").alias("ObsoleteStock"),
        "StockInHand",
        "BlockedQty",
        F.col("baseunitofmeasure_meins").alias("Unit"),
        "AmountInHand",
        "BlockedAmount",
        F.col("weekenddate").alias("currentdate"),
        F.col("safetystock_eisbe").alias("SafetyStockQty"),
        F.when(short, F.lit(SHORTAGE)).otherwise(F.lit("")).alias("CriticalShortageIndicator"),
    )


def _shortage_columns() -> list:
    return [
        F.col("MaterialNumber").alias("materialnumber"),
        F.col("Description").alias("description"),
        F.col("StockInHand").alias("stockinhand"),
        F.col("AmountInHand").alias("amountinhand"),
        F.col("currentdate"),
        F.col("SafetyStockQty").alias("safetystockqty"),
        F.col("BlockedQty").alias("blockedqty"),
        F.col("BlockedAmount").alias("blockedamount"),
    ]


def _shortage_tie_break() -> list:
    """Deterministic order among rows of one material and date."""
    return [
        F.col("Description").asc_nulls_first(),
        F.col("Unit").asc_nulls_first(),
        F.col("SafetyStockQty").asc_nulls_first(),
        F.col("ObsoleteStock").asc_nulls_first(),
    ]


def obsolete_materials(stock: DataFrame) -> DataFrame:
    """Distinct materials that carry an obsolete-stock marker."""
    return stock.filter(F.col("ObsoleteStock").isNotNull()).select(
        F.col("MaterialNumber").alias("materialnumber")
    ).distinct()


def critical_shortages(stock: DataFrame) -> DataFrame:
    """Latest short row per material; a material that recovered later still shows its last short week."""
    short = stock.filter(F.col("CriticalShortageIndicator") == SHORTAGE)
    latest = first_per_key(short, ["MaterialNumber"], [F.col("currentdate").desc(), *_shortage_tie_break()])
    return latest.select(*_shortage_columns())


def critical_shortages_current(stock: DataFrame) -> DataFrame:
    """Materials short of safety stock in their latest week; recovered materials drop out."""
    w = Window.partitionBy("MaterialNumber")
    latest_rows = stock.withColumn("__latest", F.max("currentdate").over(w)).filter(
        (F.col("currentdate") == F.col("__latest")) & (F.col("CriticalShortageIndicator") == SHORTAGE)
    )
    chosen = first_per_key(latest_rows, ["MaterialNumber"], _shortage_tie_break())
    return chosen.select(*_shortage_columns())


def blocked_stock(weekly_stock: DataFrame) -> DataFrame:
    """Weekly stock rows whose characteristic is exactly 'Blocked'."""
    return weekly_stock.filter(F.col("stockcharacteristic") == BLOCKED).select(
        "materialnumber_matnr",
        "materialtext_maktx",
        "plant_werks",
        "weekenddate",
        "quantityweeklycumulative",
    )


def overdue_purchase_orders(
    items: DataFrame,
    schedule: DataFrame,
    as_of: dt.date | str,
    null_deletion_is_live: bool = True,
) -> DataFrame:
    """Schedule lines due before ``as_of`` whose item is neither delivered in full nor deleted.

    Keeps items with a delivery-complete flag that is present and not 'X', and
    a deletion flag that is '' (or NULL when ``null_deletion_is_live``). Every
    matching item and schedule-line pair gives one row, with the days overdue.
    Both sides are filtered before the join on document and item.
    """
    as_of_d = to_date_value(as_of)
    live = F.col("loekz") == ""
    if null_deletion_is_live:
        live = live | F.col("loekz").isNull()
    open_items = items.filter(
        F.col("elikz").isNotNull() & (F.col("elikz") != DELIVERY_COMPLETE) & live
    ).select("ebeln", "ebelp", "matnr")
    due = schedule.filter(F.col("eindt") < F.lit(as_of_d)).select("ebeln", "ebelp", "menge", "eindt")
    return open_items.join(due, ["ebeln", "ebelp"]).select(
        F.col("ebeln").alias("DocumentNumber"),
        F.col("matnr").alias("materialnumber"),
        F.col("menge").alias("Quantity"),
        F.datediff(F.lit(as_of_d), F.col("eindt")).alias("OverDueByDays"),
    )


def update_where_in(
    df: DataFrame,
    key: str,
    chosen_keys: DataFrame,
    assignments: dict,
    limit: int | None = None,
) -> DataFrame:
    """Set columns on every row whose ``key`` is among ``chosen_keys`` (``UPDATE ... WHERE key IN (...)``).

    ``chosen_keys`` has one column of key values; with ``limit`` only the
    ``limit`` smallest distinct keys are used (ordered, so reruns choose the
    same keys), which bounds that side and lets it join by broadcast. Without a
    limit the keys join by shuffle, or by broadcast when adaptive execution
    finds them small. ``assignments`` maps column names to new values (Python
    literals or Columns).
    """
    keys = chosen_keys.select(F.col(chosen_keys.columns[0]).alias("__key")).distinct()
    if limit is not None:
        keys = F.broadcast(keys.orderBy("__key").limit(limit))
    hit = df.join(keys.withColumn("__hit", F.lit(True)), df[key] == F.col("__key"), "left")
    cols = []
    for c in df.columns:
        if c in assignments:
            value = assignments[c]
            value = value if isinstance(value, Column) else F.lit(value)
            cols.append(F.when(F.col("__hit"), value).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return hit.select(*cols)


def reset_delivery_flag(items: DataFrame, overdue: DataFrame, limit: int = 100) -> DataFrame:
    """Blank ``elikz`` on every item of the ``limit`` smallest overdue document numbers."""
    return update_where_in(items, "ebeln", overdue.select("DocumentNumber"), {"elikz": ""}, limit=limit)


def overdue_by_supplier(headers: DataFrame, items: DataFrame, schedule: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Overdue schedule lines per supplier and plant: ``lifnr, werks, overdue_lines, overdue_quantity``.

    A line is overdue if it was due before ``as_of`` and its item is neither delivered in
    full nor deleted; an item whose delivery flag is NULL is left out. Exact repeats of
    a row count once. Orders without a header count under a NULL supplier.
    """
    due = schedule.distinct().filter(F.col("eindt") < F.lit(to_date_value(as_of))).select("ebeln", "ebelp", "menge")
    live = items.distinct().filter((F.col("elikz") != "X") & (F.coalesce("loekz", F.lit("")) == ""))
    suppliers = headers.groupBy("ebeln").agg(F.first("lifnr").alias("lifnr"))
    return (
        live.select("ebeln", "ebelp", "werks")
        .join(due, ["ebeln", "ebelp"])
        .join(suppliers, "ebeln", "left")
        .groupBy("lifnr", "werks")
        .agg(F.count("*").alias("overdue_lines"), F.sum("menge").cast("decimal(28,3)").alias("overdue_quantity"))
    )


def late_shipments(
    delivery_items: DataFrame,
    deliveries: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Delivery items whose goods issue came after the order's planned delivery date.

    Inputs: delivery items (``vbeln, vgbel, vgpos, matnr, lfimg``), delivery
    headers (``vbeln, wadat_ist``), order items (``vbeln, posnr, matnr``) and
    order headers (``vbeln, vdatu``). Joins are inner equi-joins on document
    keys; the date comparison runs as soon as both dates are joined.
    """
    lips = delivery_items.select(
        F.col("vbeln").alias("delivery_number"),
        F.col("vgbel").alias("sales_order_number"),
        F.col("vgpos").alias("sales_order_item"),
        F.col("matnr").alias("material_number"),
        F.col("lfimg").alias("late_shipment_quantity"),
    )
    likp = deliveries.select(
        F.col("vbeln").alias("delivery_number"),
        F.to_date("wadat_ist").alias("actual_goods_issue_date"),
    )
    vbap = order_items.select(
        F.col("vbeln").alias("sales_order_number"),
        F.col("posnr").alias("sales_order_item"),
        F.col("matnr").alias("material_number_in_so"),
    )
    vbak = orders.select(
        F.col("vbeln").alias("sales_order_number"),
        F.to_date("vdatu").alias("planned_delivery_date"),
    )
    # Headers first: the lateness test needs only the two dates, so the item
    # join afterwards sees late delivery items only.
    late = (
        lips.join(likp, "delivery_number")
        .join(vbak, "sales_order_number")
        .filter(F.col("actual_goods_issue_date") > F.col("planned_delivery_date"))
    )
    joined = late.join(vbap, ["sales_order_number", "sales_order_item"])
    return joined.select(
        "material_number",
        "late_shipment_quantity",
        "delivery_number",
        "sales_order_number",
        "sales_order_item",
        "material_number_in_so",
        "actual_goods_issue_date",
        "planned_delivery_date",
        F.datediff("actual_goods_issue_date", "planned_delivery_date").alias("days_late"),
    )


def kpi_board(stock: DataFrame, overdue: DataFrame, late: DataFrame) -> DataFrame:
    """One row per material with a finding in the stock, overdue purchase order or late shipment table.

    ``obsolete``, ``last_shortage`` (latest week below safety stock), ``overdue_lines, overdue_quantity``,
    ``late_items, max_days_late``; 0, false or NULL where a table has nothing. Rows without a material are left out.
    Each table is summed up per material before they meet.
    """
    short = F.col("CriticalShortageIndicator") == SHORTAGE
    parts = [
        stock.groupBy(F.col("MaterialNumber").alias("materialnumber")).agg(
            F.max(F.col("ObsoleteStock").isNotNull()).alias("obsolete"), F.max(F.when(short, F.col("currentdate"))).alias("last_shortage")
        ).filter("obsolete OR last_shortage IS NOT NULL"),
        overdue.groupBy("materialnumber").agg(F.count("*").alias("overdue_lines"), F.sum("Quantity").alias("overdue_quantity")),
        late.groupBy(F.col("material_number").alias("materialnumber")).agg(
            F.count("*").alias("late_items"), F.max("days_late").alias("max_days_late")
        ),
    ]
    met = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).filter("materialnumber IS NOT NULL")
    return met.groupBy("materialnumber").agg(
        F.coalesce(F.max("obsolete"), F.lit(False)).alias("obsolete"),
        F.max("last_shortage").alias("last_shortage"),
        F.coalesce(F.sum("overdue_lines"), F.lit(0)).alias("overdue_lines"),
        F.coalesce(F.sum("overdue_quantity"), F.lit(0)).cast("decimal(28,3)").alias("overdue_quantity"),
        F.coalesce(F.sum("late_items"), F.lit(0)).alias("late_items"),
        F.coalesce(F.max("max_days_late"), F.lit(0)).cast("int").alias("max_days_late"),
    )
