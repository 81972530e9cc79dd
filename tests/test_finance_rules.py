"""Finance rules on small hand-built rows (all rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from erpflow.operators import finance as fin
from erpflow.sources.tables import SCHEMAS

D = dt.date


def pnl(spark, rows):
    """rows: (company, year, period, parent, node, amount); other columns fixed to the report slice."""
    return spark.createDataFrame(
        [(c, y, p, "GL1", parent, node, Decimal(str(a)), Decimal("1.00"), "0L", "E", "USD")
         for c, y, p, parent, node, a in rows],
        SCHEMAS["pnl_lines"],
    )


def report(spark, rows, **kw):
    return fin.expense_anomalies(fin.monthly_pnl(fin.report_lines(pnl(spark, rows), ["2023"])), **kw)


def test_exact_taxonomy_matching(spark):
    rows = pnl(spark, [
        ("C1", "2023", "001", "Travel Expense", "Travel Expenses - Meals", 1),
        ("C1", "2023", "001", "Travel Expense", "Travel Expenses - Meals ", 1),
        ("C1", "2023", "001", "Gross Revenue", "Anything", 1),
        ("C1", "2023", "001", "Unknown Parent", "X", 1),
        ("C1", "2023", "001", "Operating Expense", "Depreciation & Amortization", 1),
    ])
    got = [(r.ExpenseType, r.ExpSubType) for r in fin.classify_accounts(rows).collect()]
    assert got == [
        ("Travel Expense", "Meals"),
        ("Travel Expense", "Other Travel Expense"),
        ("Revenue", "Other Revenue"),
        ("Other", None),
        ("Operating Expense", "Depreciation & Amortization"),
    ]


def test_quarter_baseline_flags(spark):
    rows = [("C1", "2023", f"{m:03d}", "Operating Expense", "Employee Expense", a) for m, a in [(1, 100), (2, 100), (3, 400)]]
    out = {r.FiscalMonth: r for r in report(spark, rows).collect()}
    assert [round(out[m].QuarterlyPercentDeviation, 6) for m in (1, 2, 3)] == [-0.5, -0.5, 1.0]
    assert [out[m].AnomalyFlag for m in (1, 2, 3)] == ["Medium Anomaly", "Medium Anomaly", "High Anomaly"]
    assert [out[m].NeedsAction for m in (1, 2, 3)] == ["No", "No", "Yes"]
    # the monthly baseline has the grain of the rows: deviation 0, no stddev
    assert {out[m].MonthlyPercentDeviation for m in (1, 2, 3)} == {0.0}
    assert {out[m].StdDevMonthlyExpense for m in (1, 2, 3)} == {None}


def test_small_quarter_cannot_reach_z_two(spark):
    rows = [("C1", "2023", f"{m:03d}", "Operating Expense", "Employee Expense", a) for m, a in [(1, 100), (2, 100), (3, 101)]]
    out = {r.FiscalMonth: r for r in report(spark, rows).collect()}
    assert [out[m].AnomalyFlag for m in (1, 2, 3)] == ["Not Anomaly", "Not Anomaly", "Low Anomaly"]
    assert round(out[3].QuarterlyZScore, 3) == 1.155


def test_special_and_missing_periods(spark):
    rows = [
        ("C1", "2023", "013", "Operating Expense", "Employee Expense", 100),
        ("C1", "2023", None, "Operating Expense", "Employee Expense", 300),
    ]
    out = report(spark, rows).collect()
    assert len(out) == 1
    assert (out[0].FiscalMonth, out[0].FiscalQuarter, out[0].AvgQuarterlyExpense) == (13, 4, 200.0)
    monthly = fin.monthly_pnl(fin.report_lines(pnl(spark, rows), ["2023"])).collect()
    assert sorted((r.FiscalMonth is None, r.FiscalQuarter) for r in monthly) == [(False, 4), (True, 4)]


def test_year_baseline_lets_the_monthly_test_fire(spark):
    rows = [("C1", "2023", f"{m:03d}", "Operating Expense", "Employee Expense", a)
            for m, a in [(1, 100), (2, 100), (3, 100), (4, 100), (5, 100), (6, 100), (7, 100), (8, 100), (9, 100), (10, 1000)]]
    out = {r.FiscalMonth: r for r in report(spark, rows, monthly_baseline="year").collect()}
    assert out[10].MonthlyPercentDeviation > 0.5 and out[10].AnomalyFlag == "High Anomaly"
    assert round(out[1].AvgMonthlyExpense, 6) == 190.0


def test_company_report_limits_other_operating_expense(spark):
    rows = pnl(spark, [
        ("C006", "2023", "001", "Other Operating Expense", "Bad Debt Expense", 5),
        ("C006", "2023", "001", "Other Operating Expense", "Unlisted Node", 5),
        ("C1", "2023", "001", "Other Operating Expense", "Bad Debt Expense", 5),
    ])
    full = fin.expense_anomalies(fin.monthly_pnl(fin.report_lines(rows, ["2023"])))
    company = fin.expense_anomalies(fin.monthly_pnl(fin.company_report_lines(rows, "C006", ["2023"])), include_revenue=False)
    assert {r.ExpSubType for r in full.collect()} == {"Bad Debt", "Other Operating Expense"}
    assert [(r.CompanyCode, r.ExpSubType) for r in company.collect()] == [("C006", "Bad Debt")]
    assert "Revenue" not in company.columns


def invoices(spark, rows):
    """rows: (id, posted, due, amount, clearing document, clearing date)."""
    return spark.createDataFrame(
        [(i, p, d, None if a is None else Decimal(str(a)), doc, cd, "C1", "K1") for i, p, d, a, doc, cd in rows],
        SCHEMAS["ar_invoices"],
    )


def test_aging_trend_skips_empty_days(spark):
    inv = invoices(spark, [
        ("A", D(2025, 4, 1), D(2025, 4, 12), 10, "CL1", D(2025, 4, 14)),
        ("B", D(2025, 4, 1), D(2025, 4, 15), 20, None, None),
        ("C", D(2025, 4, 1), D(2025, 4, 1), 30, "CL2", None),  # cleared without a date: never overdue
        ("E", D(2025, 4, 1), None, 40, None, None),           # no due date: never overdue
    ])
    rows = fin.aging_trend(inv, D(2025, 4, 13), D(2025, 4, 16)).orderBy("calendar_date").collect()
    assert [r.calendar_date.day for r in rows] == [13, 14, 16]
    assert [r.Average_Outstanding_Age for r in rows] == [1.0, 2.0, 1.0]
    assert [r.Change_In_Average_Age for r in rows] == [None, 1.0, -1.0]
    dense = fin.aging_trend(inv, D(2025, 4, 13), D(2025, 4, 16), dense=True).orderBy("calendar_date").collect()
    assert [r.Number_of_Outstanding_Invoices for r in dense] == [1, 1, 0, 1]
    assert [r.Change_In_Average_Age for r in dense] == [None, 1.0, None, None]


def test_overdue_days_equal_brute_force_status(spark):
    inv = invoices(spark, [
        (f"I{i}", D(2025, 3, 1) + dt.timedelta(days=i % 50), D(2025, 3, 20) + dt.timedelta(days=i % 37),
         i if i % 11 else None,
         None if i % 3 else ("" if i % 9 == 0 else f"CL{i}"),
         None if i % 5 == 0 else D(2025, 4, 1) + dt.timedelta(days=i % 29))
        for i in range(300)
    ] + [("DUP", D(2025, 4, 2), D(2025, 4, 3), 5, None, None)] * 2 + [("NP", None, D(2025, 4, 3), 5, None, None)])
    fast = fin.overdue_invoice_days(inv, D(2025, 4, 13), D(2025, 5, 3))
    brute = fin.invoice_daily_status(inv, D(2025, 4, 13), D(2025, 5, 3)).filter("IsOutstandingOnDate")
    a = sorted((r.calendar_date, r.invoice_id, r.age) for r in fast.collect())
    b = sorted((r.calendar_date, r.Invoice_ID, r.Invoice_Age_Days) for r in brute.collect())
    assert a == b and len(a) > 100


@pytest.mark.parametrize("start,end", [("2025-04-13", "2025-04-12")])
def test_empty_range_gives_no_rows(spark, start, end):
    inv = invoices(spark, [("A", D(2025, 4, 1), D(2025, 4, 2), 1, None, None)])
    assert fin.aging_trend(inv, start, end).count() == 0


def test_empty_range_daily_status_and_dense_trend(spark):
    inv = invoices(spark, [("A", D(2025, 4, 1), D(2025, 4, 2), 1, None, None)])
    assert fin.invoice_daily_status(inv, "2025-04-13", "2025-04-12").count() == 0
    assert fin.aging_trend(inv, "2025-04-13", "2025-04-12", dense=True).count() == 0
