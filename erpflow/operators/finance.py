"""Finance analysis: P&L roll-up, expense anomalies and overdue-invoice aging."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpflow.functions.dates import to_date_value
from erpflow.functions.taxonomy import (
    COMPANY_REPORT_OTHER_OPEX_NODES,
    GROSS_REVENUE,
    OTHER_OPERATING_EXPENSE,
    expense_subtype,
    expense_type,
    is_known_parent,
)
from erpflow.operators.sizing import bounded_broadcast
from erpflow.sources.warehouse import checkpoint_dir

# Anomaly thresholds, strongest first: (flag, |percent deviation| above, |z score| above).
ANOMALY_LEVELS = [
    ("High Anomaly", 0.5, 3.0),
    ("Medium Anomaly", 0.3, 2.0),
    ("Low Anomaly", 0.2, 1.0),
]
NOT_ANOMALY = "Not Anomaly"

# The P&L slice the reports read unless told otherwise.
REPORT_LEDGER = "0L"
REPORT_LANGUAGE = "E"
REPORT_CURRENCY = "USD"

GROUP_KEYS = ["CompanyCode", "FiscalYear", "FiscalMonth", "FiscalQuarter", "ExpenseType", "ExpSubType"]

ANOMALY_COLUMNS = [
    "CompanyCode",
    "FiscalYear",
    "FiscalMonth",
    "FiscalQuarter",
    "ExpenseType",
    "ExpSubType",
    "ExpenseAmount",
    "AvgMonthlyExpense",
    "StdDevMonthlyExpense",
    "AvgQuarterlyExpense",
    "StdDevQuarterlyExpense",
    "MonthlyPercentDeviation",
    "MonthlyZScore",
    "QuarterlyPercentDeviation",
    "QuarterlyZScore",
]


def classify_accounts(pnl: DataFrame) -> DataFrame:
    """Every P&L line with its expense type and subtype from the account taxonomy."""
    return pnl.select(
        "companycode",
        "fiscalyear",
        "fiscalperiod",
        "glaccount",
        "glparenttext",
        "glnodetext",
        expense_type("glparenttext").alias("ExpenseType"),
        expense_subtype("glparenttext", "glnodetext").alias("ExpSubType"),
    )


def fiscal_quarter(month: Column) -> Column:
    """Quarter of a fiscal month: 1-3, 4-6, 7-9 map to 1, 2, 3; anything else (NULL too) to 4."""
    return (
        F.when(month.between(1, 3), F.lit(1))
        .when(month.between(4, 6), F.lit(2))
        .when(month.between(7, 9), F.lit(3))
        .otherwise(F.lit(4))
    )


def report_lines(
    pnl: DataFrame,
    years: Sequence[str],
    ledger: str = REPORT_LEDGER,
    language: str = REPORT_LANGUAGE,
    currency: str = REPORT_CURRENCY,
    companies: Sequence[str] | None = None,
    other_opex_nodes: Sequence[str] | None = None,
) -> DataFrame:
    """The P&L lines a report reads: non-zero local amount, chosen years, ledger,
    language and currency, one of the five known parents; optionally some
    companies only, and Other Operating Expense limited to listed nodes."""
    cond = (
        (F.col("amountinlocalcurrency") != 0)
        & F.col("fiscalyear").isin(list(years))
        & (F.col("ledgeringeneralledgeraccounting") == ledger)
        & (F.col("languagekey_spras") == language)
        & (F.col("currencykey") == currency)
        & is_known_parent("glparenttext")
    )
    if companies is not None:
        cond = cond & F.col("companycode").isin(list(companies))
    if other_opex_nodes is not None:
        cond = cond & (
            (F.col("glparenttext") != OTHER_OPERATING_EXPENSE) | F.col("glnodetext").isin(list(other_opex_nodes))
        )
    return pnl.filter(cond)


def monthly_pnl(lines: DataFrame) -> DataFrame:
    """Revenue, expenses and total per company, fiscal year, month, quarter, type and subtype.

    The month is the fiscal period as an integer (a NULL period forms its own
    group in quarter 4). Map-side partial sums make a large company cheap.
    """
    month = F.col("fiscalperiod").cast("bigint")
    amount = F.col("amountintargetcurrency")
    revenue_line = F.col("glparenttext") == GROSS_REVENUE
    zero = F.lit(0).cast("decimal(18,2)")
    return (
        lines.select(
            F.col("companycode").alias("CompanyCode"),
            F.col("fiscalyear").alias("FiscalYear"),
            month.alias("FiscalMonth"),
            fiscal_quarter(month).alias("FiscalQuarter"),
            expense_type("glparenttext").alias("ExpenseType"),
            expense_subtype("glparenttext", "glnodetext").alias("ExpSubType"),
            F.when(revenue_line, amount).otherwise(zero).alias("__rev"),
            F.when(~revenue_line, amount).otherwise(zero).alias("__exp"),
            amount.alias("__amt"),
        )
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("__rev").alias("Revenue"),
            F.sum("__exp").alias("Expenses"),
            F.sum("__amt").alias("AmountInTargetCurrency"),
        )
    )


def _deviation(x: Column, mean: Column) -> Column:
    return F.try_divide(x - mean, F.nullif(mean, F.lit(0.0)))


def _zscore(x: Column, mean: Column, std: Column) -> Column:
    return F.try_divide(x - mean, F.nullif(std, F.lit(0.0)))


def anomaly_flag(scores: Sequence[Column]) -> tuple[Column, Column]:
    """(AnomalyFlag, NeedsAction) from percent deviations and z scores.

    ``scores`` alternates percent deviation and z score. A level fires when
    any absolute deviation or absolute z score exceeds its threshold; NULL
    scores never fire.
    """
    devs, zs = scores[0::2], scores[1::2]
    flag = None
    for name, dev_limit, z_limit in ANOMALY_LEVELS:
        cond = F.lit(False)
        for d in devs:
            cond = cond | F.coalesce(F.abs(d) > dev_limit, F.lit(False))
        for z in zs:
            cond = cond | F.coalesce(F.abs(z) > z_limit, F.lit(False))
        flag = F.when(cond, F.lit(name)) if flag is None else flag.when(cond, F.lit(name))
    flag = flag.otherwise(F.lit(NOT_ANOMALY))
    needs_action = F.when(flag == ANOMALY_LEVELS[0][0], F.lit("Yes")).otherwise(F.lit("No"))
    return flag, needs_action


def period_baselines(monthly: DataFrame, monthly_baseline: str = "month") -> DataFrame:
    """Monthly rows with the mean and sample stddev of their monthly and quarterly baselines.

    The quarterly baseline is per company, year, quarter, type and subtype
    (NULL-month rows included). The monthly baseline is per company, year,
    month, type and subtype, the same grain as the rows, so it equals the
    amount and has no stddev; ``monthly_baseline="year"`` compares a month with
    all months of its year instead. Baselines are window aggregates over the
    already aggregated rows: no join back to separate aggregate tables.
    """
    x = F.col("AmountInTargetCurrency").cast("double")
    if monthly_baseline == "month":
        # The quarter follows from the month, so adding it changes no group but
        # matches the aggregation's partitioning and saves a shuffle.
        month_keys = ["CompanyCode", "FiscalYear", "FiscalMonth", "FiscalQuarter", "ExpenseType", "ExpSubType"]
    elif monthly_baseline == "year":
        month_keys = ["CompanyCode", "FiscalYear", "ExpenseType", "ExpSubType"]
    else:
        raise ValueError(f"monthly_baseline must be 'month' or 'year', not {monthly_baseline!r}")
    quarter_keys = ["CompanyCode", "FiscalYear", "FiscalQuarter", "ExpenseType", "ExpSubType"]
    wm, wq = Window.partitionBy(*month_keys), Window.partitionBy(*quarter_keys)
    return monthly.select(
        *GROUP_KEYS,
        F.col("AmountInTargetCurrency").alias("ExpenseAmount"),
        "Revenue",
        F.avg(x).over(wm).alias("AvgMonthlyExpense"),
        F.stddev_samp(x).over(wm).alias("StdDevMonthlyExpense"),
        F.avg(x).over(wq).alias("AvgQuarterlyExpense"),
        F.stddev_samp(x).over(wq).alias("StdDevQuarterlyExpense"),
    )


def deviation_scores(baselined: DataFrame) -> DataFrame:
    """Percent deviation (x - mean) / mean and z score (x - mean) / stddev against both baselines.

    NULL on a zero or NULL divisor. Rows without a month are dropped here,
    after they have fed the quarterly baseline.
    """
    amt = F.col("ExpenseAmount").cast("double")
    return baselined.filter(F.col("FiscalMonth").isNotNull()).select(
        "*",
        _deviation(amt, F.col("AvgMonthlyExpense")).alias("MonthlyPercentDeviation"),
        _zscore(amt, F.col("AvgMonthlyExpense"), F.col("StdDevMonthlyExpense")).alias("MonthlyZScore"),
        _deviation(amt, F.col("AvgQuarterlyExpense")).alias("QuarterlyPercentDeviation"),
        _zscore(amt, F.col("AvgQuarterlyExpense"), F.col("StdDevQuarterlyExpense")).alias("QuarterlyZScore"),
    )


def expense_anomalies(
    monthly: DataFrame,
    monthly_baseline: str = "month",
    include_revenue: bool = True,
) -> DataFrame:
    """Score each monthly amount against its baselines and flag anomalies.

    See :func:`period_baselines` and :func:`deviation_scores`; the flag is
    :func:`anomaly_flag` over the four scores.
    """
    scored = deviation_scores(period_baselines(monthly, monthly_baseline))
    flag, needs_action = anomaly_flag(
        [
            F.col("MonthlyPercentDeviation"),
            F.col("MonthlyZScore"),
            F.col("QuarterlyPercentDeviation"),
            F.col("QuarterlyZScore"),
        ]
    )
    out = ANOMALY_COLUMNS + (["Revenue"] if include_revenue else [])
    return scored.select(*out, flag.alias("AnomalyFlag"), needs_action.alias("NeedsAction"))


def company_report_lines(pnl: DataFrame, company: str, years: Sequence[str]) -> DataFrame:
    """Lines of the single-company report: one company, Other Operating Expense limited to eight nodes."""
    return report_lines(pnl, years, companies=[company], other_opex_nodes=COMPANY_REPORT_OTHER_OPEX_NODES)


def _status_columns(day: Column) -> tuple[Column, Column]:
    due, doc, cleared = F.col("net_due_date"), F.col("clearing_document"), F.col("clearing_date")
    outstanding = F.coalesce((due < day) & (doc.isNull() | (cleared >= day)), F.lit(False))
    age = F.when(outstanding, F.datediff(day, due)).otherwise(F.lit(0))
    return outstanding, age


def invoice_daily_status(invoices: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day of ``[start, end]`` and invoice posted by that day: overdue flag and days past due.

    An invoice is overdue on day d when its net due date is before d and it has
    no clearing document or was cleared on or after d. A clearing document
    without a date, or a missing due date, is never overdue. Each invoice
    expands only over its own days, so the work is invoices times range days,
    with no join against a calendar.
    """
    s, e = to_date_value(start), to_date_value(end)
    first = F.greatest(F.col("posting_date"), F.lit(s))
    # An empty range (start after end) expands to nothing, never to a countdown.
    expanded = invoices.filter((F.col("posting_date") <= F.lit(e)) & F.lit(s <= e)).select(
        F.explode(F.sequence(first, F.lit(e))).alias("calendar_date"),
        "invoice_id",
        "posting_date",
        "net_due_date",
        "clearing_document",
        "clearing_date",
        "amount",
    )
    outstanding, age = _status_columns(F.col("calendar_date"))
    return expanded.select(
        "calendar_date",
        F.col("invoice_id").alias("Invoice_ID"),
        F.col("posting_date").alias("Posting_date"),
        F.col("clearing_date").alias("Clearing_date"),
        F.col("amount").alias("Amount"),
        outstanding.alias("IsOutstandingOnDate"),
        age.alias("Invoice_Age_Days"),
    )


def overdue_invoice_days(invoices: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Only the (day, invoice) pairs where the invoice is overdue.

    An invoice is overdue from ``max(posted, due + 1, start)`` to ``end``, or
    to ``min(cleared, end)`` when it has a clearing document. Rows that can
    never be overdue (no posting or due date, a clearing document without a
    date) are dropped before expanding, and empty intervals expand to nothing.
    """
    s, e = to_date_value(start), to_date_value(end)
    valid = invoices.filter(
        F.col("posting_date").isNotNull()
        & F.col("net_due_date").isNotNull()
        & (F.col("clearing_document").isNull() | F.col("clearing_date").isNotNull())
    )
    lo = F.greatest(F.col("posting_date"), F.date_add(F.col("net_due_date"), 1), F.lit(s))
    hi = F.when(F.col("clearing_document").isNull(), F.lit(e)).otherwise(F.least(F.col("clearing_date"), F.lit(e)))
    bounded = valid.select("invoice_id", "net_due_date", "amount", lo.alias("__lo"), hi.alias("__hi")).filter(
        F.col("__lo") <= F.col("__hi")
    )
    exploded = bounded.select(
        "invoice_id", "net_due_date", "amount", F.explode(F.sequence("__lo", "__hi")).alias("calendar_date")
    )
    return exploded.select(
        "calendar_date",
        "invoice_id",
        "amount",
        F.datediff(F.col("calendar_date"), F.col("net_due_date")).alias("age"),
    )


def aging_trend(
    invoices: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    dense: bool = False,
) -> DataFrame:
    """Per day: distinct overdue invoices, their mean age and total amount, and the change in mean age.

    Without ``dense`` only days with overdue invoices appear and the change
    compares with the previous such day. With ``dense`` every day of the range
    appears (count 0, NULL mean and amount when nothing is overdue) and the
    change compares consecutive calendar days.

    The dense trend finds the previous day by an equi-join on the date; the
    sparse trend needs a ``lag`` over the ordered days, which runs on the
    per-day aggregate: one row per day of the range, a bounded, tiny input.
    """
    days = overdue_invoice_days(invoices, start, end)
    daily = days.groupBy("calendar_date").agg(
        F.count_distinct("invoice_id").alias("Number_of_Outstanding_Invoices"),
        F.avg(F.col("age").cast("double")).alias("Average_Outstanding_Age"),
        F.sum("amount").alias("Total_Outstanding_Amount"),
    )
    if dense:
        s, e = to_date_value(start), to_date_value(end)
        n_days = (e - s).days + 1
        spark = invoices.sparkSession
        calendar = (
            spark.range(1)
            .filter(F.lit(s <= e))
            .select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias("calendar_date"))
        )
        daily = bounded_broadcast(daily, max_rows=n_days)
        daily = calendar.join(daily, "calendar_date", "left").select(
            "calendar_date",
            F.coalesce(F.col("Number_of_Outstanding_Invoices"), F.lit(0).cast("bigint")).alias(
                "Number_of_Outstanding_Invoices"
            ),
            "Average_Outstanding_Age",
            "Total_Outstanding_Amount",
        )
        # Every day is present, so the previous day is the calendar day before:
        # an equi-join on the date, no ordering of the whole series.
        previous = daily.select(
            F.date_add("calendar_date", 1).alias("calendar_date"),
            F.col("Average_Outstanding_Age").alias("Previous_Day_Average_Age"),
        )
        prev_col = F.col("Previous_Day_Average_Age")
        daily = daily.join(bounded_broadcast(previous, max_rows=n_days), "calendar_date", "left")
    else:
        # Only days with overdue invoices are present: the previous present day
        # needs the order of the days (one row per day of the range).
        prev_col = F.lag("Average_Outstanding_Age", 1).over(Window.orderBy("calendar_date"))
    return daily.select(
        "calendar_date",
        "Number_of_Outstanding_Invoices",
        "Average_Outstanding_Age",
        "Total_Outstanding_Amount",
        prev_col.alias("Previous_Day_Average_Age"),
        (F.col("Average_Outstanding_Age") - prev_col).alias("Change_In_Average_Age"),
    )


# Age buckets of overdue receivables: (label, first day, last day or None for open-ended).
AGING_BUCKETS = [("001-030", 1, 30), ("031-060", 31, 60), ("061-090", 61, 90), ("091+", 91, None)]


def aging_buckets(invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Overdue receivables per company and age bucket on one day.

    An invoice row is overdue on ``as_of`` by the rule of
    :func:`invoice_daily_status` (posted by then, due before, not cleared
    before); its age is the days past due. Per company and bucket: distinct
    invoices and the summed amount (repeated rows count twice). One filter and
    one aggregation: no expansion over days.
    """
    day = F.lit(to_date_value(as_of))
    posted = invoices.filter(F.col("posting_date") <= day)
    outstanding, age = _status_columns(day)
    label = None
    for name, lo, hi in AGING_BUCKETS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return (
        posted.filter(outstanding)
        .select("companycode", label.alias("age_bucket"), "invoice_id", "amount")
        .groupBy("companycode", "age_bucket")
        .agg(
            F.count_distinct("invoice_id").alias("overdue_invoices"),
            F.sum("amount").alias("overdue_amount"),
        )
    )


def overdue_movement(invoices: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Per company, how overdue receivables changed between two days.

    ``opening_amount`` and ``closing_amount`` are what is overdue on ``start`` and ``end``;
    ``newly_overdue_amount`` is overdue at the end only and ``settled_amount`` at the
    start only, so opening + newly overdue - settled = closing. The ages are mean days past due,
    NULL if nothing is overdue then. Exact repeats of a row count once.
    """
    days = {"opening": to_date_value(start), "closing": to_date_value(end)}

    def overdue(day: dt.date) -> Column:
        open_then = F.col("clearing_document").isNull() | (F.col("clearing_date") >= F.lit(day))
        return F.coalesce(
            (F.col("posting_date") <= F.lit(day)) & (F.col("net_due_date") < F.lit(day)) & open_then, F.lit(False)
        )

    rows = invoices.distinct().select(
        "companycode",
        "net_due_date",
        F.coalesce("amount", F.lit(0)).alias("amount"),
        *[overdue(day).alias(name) for name, day in days.items()],
    )

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("amount")).otherwise(0)).cast("decimal(28,2)").alias(name)

    opening, closing = F.col("opening"), F.col("closing")
    return (
        rows.filter(opening | closing)
        .groupBy("companycode")
        .agg(
            total(opening, "opening_amount"),
            total(closing & ~opening, "newly_overdue_amount"),
            total(opening & ~closing, "settled_amount"),
            total(closing, "closing_amount"),
            *[
                F.avg(F.when(F.col(name), F.datediff(F.lit(day), "net_due_date"))).alias(f"{name}_age")
                for name, day in days.items()
            ],
        )
    )


def anomaly_drivers(lines: DataFrame) -> DataFrame:
    """The accounts behind each expense anomaly that needs action: the month's ``amount`` and the ``usual_amount``.

    ``lines``: the lines of an expense report (:func:`report_lines`). Every account of the anomaly's quarter, type and
    subtype has a row, also one without lines in the month itself. Over the accounts, ``amount`` adds up to
    the flagged amount and ``usual_amount`` to the quarterly baseline: an account's sum over the quarter, divided by the months that
    have an amount. A missing amount counts as 0; lines without a month belong to quarter 4.

    The lines are read once, for sums by account and month. Months and quarters follow from these.
    """
    month = F.col("fiscalperiod").cast("bigint")
    quarter_keys = [k for k in GROUP_KEYS if k != "FiscalMonth"]
    accounts = lines.groupBy(
        F.col("companycode").alias("CompanyCode"),
        F.col("fiscalyear").alias("FiscalYear"),
        month.alias("FiscalMonth"),
        fiscal_quarter(month).alias("FiscalQuarter"),
        expense_type("glparenttext").alias("ExpenseType"),
        expense_subtype("glparenttext", "glnodetext").alias("ExpSubType"),
        "glaccount",
    ).agg(F.sum("amountintargetcurrency").alias("amount"))
    checkpoint_dir(lines.sparkSession)
    accounts = accounts.checkpoint(eager=True)

    monthly = accounts.groupBy(*GROUP_KEYS).agg(F.sum("amount").alias("AmountInTargetCurrency"))
    monthly = monthly.withColumn("Revenue", F.lit(0))
    flagged = expense_anomalies(monthly).filter("NeedsAction = 'Yes'").select(
        "CompanyCode", "FiscalYear", "FiscalMonth", fiscal_quarter(F.col("FiscalMonth")).alias("FiscalQuarter"), "ExpenseType", "ExpSubType"
    )
    months = monthly.groupBy(*quarter_keys).agg(F.count("AmountInTargetCurrency").alias("__months"))
    # An account has a few months a quarter, so its amounts fit into one small map.
    per_month = F.collect_list(F.when(F.col("FiscalMonth").isNotNull(), F.struct("FiscalMonth", F.coalesce("amount", F.lit(0)))))
    quarterly = accounts.groupBy(*quarter_keys, "glaccount").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("__total"), F.map_from_entries(per_month).alias("__by_month")
    )

    def same_quarter(left: DataFrame, right: DataFrame) -> DataFrame:
        named = right.select([F.col(c).alias(f"__r_{c}") if c in quarter_keys else F.col(c) for c in right.columns])
        equal = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in quarter_keys]
        return left.join(named, equal).drop(*[f"__r_{k}" for k in quarter_keys])

    found = same_quarter(same_quarter(flagged, months), quarterly)
    return found.select(
        "CompanyCode",
        "FiscalYear",
        "FiscalMonth",
        "ExpenseType",
        "ExpSubType",
        "glaccount",
        F.coalesce(F.try_element_at("__by_month", "FiscalMonth"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        (F.col("__total").cast("double") / F.col("__months")).alias("usual_amount"),
    )


def customer_overdue_history(invoices: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per customer: days with overdue invoices, the highest overdue amount and its first day, and the amount on ``as_of``.

    An invoice is overdue from the day after its due date, not before its posting, up to and including the day of its
    clearing. One with a clearing document but no date never is. Repeated rows count once, a missing amount is 0, and a
    missing customer is one of its own. Customers that were never overdue have no row.

    An invoice adds its amount on the first of these days and takes it back after the last, so years
    of history cost two events an invoice.
    """
    last_day = F.lit(to_date_value(as_of))
    posted, due, cleared = F.col("posting_date"), F.col("net_due_date"), F.col("clearing_date")
    first = F.when(posted.isNotNull() & due.isNotNull(), F.greatest(posted, F.date_add(due, 1)))
    last = F.when(F.col("clearing_document").isNull(), last_day).when(cleared.isNotNull(), F.least(cleared, last_day))
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(28,2)")
    event = F.array(
        F.struct(F.col("__first").alias("day"), F.lit(1).alias("open"), amount.alias("owed")),
        F.struct(F.date_add("__last", 1).alias("day"), F.lit(-1).alias("open"), (-amount).alias("owed")),
    )
    days = (
        invoices.distinct()
        .select("customer_kunnr", "amount", first.alias("__first"), last.alias("__last"))
        .filter("__first <= __last")
        .select("customer_kunnr", F.explode(event).alias("__e"))
        .groupBy("customer_kunnr", F.col("__e.day").alias("day"))
        .agg(F.sum("__e.open").alias("open"), F.sum("__e.owed").alias("owed"))
        .filter(F.col("day") <= last_day)
    )
    by_day = Window.partitionBy("customer_kunnr").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("day").over(by_day), F.date_add(last_day, 1))
    spans = days.select(
        "customer_kunnr", "day", F.sum("open").over(so_far).alias("open"), F.sum("owed").over(so_far).alias("owed"), until.alias("until")
    ).filter("open > 0")
    peak = F.max(F.struct("owed", (-F.unix_date("day")).alias("day"))).alias("peak")
    now = F.sum(F.when(F.col("until") > last_day, F.col("owed")))
    return spans.groupBy("customer_kunnr").agg(
        F.sum(F.datediff("until", "day")).alias("overdue_days"), peak, F.coalesce(now, F.lit(0)).alias("current_amount")
    ).select(
        "customer_kunnr",
        "overdue_days",
        F.col("peak.owed").cast("decimal(28,2)").alias("peak_amount"),
        F.date_from_unix_date(-F.col("peak.day")).alias("peak_date"),
        F.col("current_amount").cast("decimal(28,2)").alias("current_amount"),
    )
