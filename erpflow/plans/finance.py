"""Scheduled finance jobs: P&L roll-up, expense anomalies, receivables aging."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from erpflow.operators import finance as fin
from erpflow.plans.common import REPORT_DAY
from erpflow.sources.tables import Tables

# Fiscal years the anomaly reports cover.
REPORT_YEARS = ("2022", "2023")

# The company of the single-company expense report.
REPORT_COMPANY = "C006"

# Row order of the anomaly reports.
REPORT_ORDER = ("FiscalYear", "FiscalMonth", "ExpenseType", "ExpSubType")

# The receivables trend range: three weeks ending on the month-end close.
AGING_START = "2025-04-13"
AGING_END = "2025-05-03"


def classify_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every P&L line labelled with expense type and subtype from the account taxonomy."""
    return fin.classify_accounts(Tables(spark, tables_dir).pnl_lines)


def monthly_pnl(spark: SparkSession, tables_dir: str, years: Sequence[str] = REPORT_YEARS) -> DataFrame:
    """Revenue, expenses and total per company, fiscal month and account subtype."""
    lines = fin.report_lines(Tables(spark, tables_dir).pnl_lines, years)
    return fin.monthly_pnl(lines)


def expense_anomaly_report(spark: SparkSession, tables_dir: str, years: Sequence[str] = REPORT_YEARS) -> DataFrame:
    """Monthly amounts per company and subtype flagged against monthly and quarterly baselines."""
    lines = fin.report_lines(Tables(spark, tables_dir).pnl_lines, years)
    return fin.expense_anomalies(fin.monthly_pnl(lines)).orderBy(*REPORT_ORDER)


def company_expense_anomalies(
    spark: SparkSession,
    tables_dir: str,
    company: str = REPORT_COMPANY,
    years: Sequence[str] = REPORT_YEARS,
) -> DataFrame:
    """The anomaly flags for one company, Other Operating Expense limited to eight accounts."""
    lines = fin.company_report_lines(Tables(spark, tables_dir).pnl_lines, company, years)
    return fin.expense_anomalies(fin.monthly_pnl(lines), include_revenue=False).orderBy(*REPORT_ORDER)


def expense_anomalies_year_baseline(
    spark: SparkSession, tables_dir: str, years: Sequence[str] = REPORT_YEARS
) -> DataFrame:
    """Anomaly flags where each month is compared with all months of its year."""
    lines = fin.report_lines(Tables(spark, tables_dir).pnl_lines, years)
    return fin.expense_anomalies(fin.monthly_pnl(lines), monthly_baseline="year").orderBy(*REPORT_ORDER)


def invoice_daily_status(
    spark: SparkSession, tables_dir: str, start: dt.date | str = AGING_START, end: dt.date | str = AGING_END
) -> DataFrame:
    """Per day and invoice posted by then: overdue or not, and days past due."""
    return fin.invoice_daily_status(Tables(spark, tables_dir).ar_invoices, start, end)


def invoice_aging_trend(
    spark: SparkSession, tables_dir: str, start: dt.date | str = AGING_START, end: dt.date | str = AGING_END
) -> DataFrame:
    """Daily overdue count, mean age and amount, with the change from the previous day that had any."""
    return fin.aging_trend(Tables(spark, tables_dir).ar_invoices, start, end)


def invoice_aging_trend_dense(
    spark: SparkSession, tables_dir: str, start: dt.date | str = AGING_START, end: dt.date | str = AGING_END
) -> DataFrame:
    """The daily trend with every day of the range, so changes compare consecutive days."""
    return fin.aging_trend(Tables(spark, tables_dir).ar_invoices, start, end, dense=True)


def invoice_aging_buckets(spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """Overdue receivables per company in 1-30, 31-60, 61-90 and 91+ day buckets on one day."""
    return fin.aging_buckets(Tables(spark, tables_dir).ar_invoices, as_of)


def overdue_receivables_movement(
    spark: SparkSession, tables_dir: str, start: dt.date | str = "13-Apr-25", end: dt.date | str = "03-May-25"
) -> DataFrame:
    """Newly overdue and settled receivables per company between two days, with the mean age before and after."""
    return fin.overdue_movement(Tables(spark, tables_dir).ar_invoices, start, end)


def expense_anomaly_drivers(spark: SparkSession, tables_dir: str, years: Sequence[str] = REPORT_YEARS) -> DataFrame:
    """The G/L accounts behind each expense anomaly that needs action, with their usual amounts."""
    return fin.anomaly_drivers(fin.report_lines(Tables(spark, tables_dir).pnl_lines, years))


def customer_overdue_history(spark: SparkSession, tables_dir: str, as_of: dt.date | str = REPORT_DAY) -> DataFrame:
    """Credit review: overdue days, highest overdue amount and amount now for each customer."""
    return fin.customer_overdue_history(Tables(spark, tables_dir).ar_invoices, as_of)
