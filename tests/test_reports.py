"""Reports that build on other results, against plain recomputation. All small rows are made up."""

from __future__ import annotations

import datetime as dt
import fnmatch
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erpflow.operators import finance as fin
from erpflow.operators import inventory as inv
from erpflow.operators.lineage import source_map
from erpflow.operators.reconcile import key_findings, key_growth, load_sketches
from erpflow.operators.supply import open_receipts, stock_shortages, supply_cover
from erpflow.plans import finance, inventory, upkeep
from tests.conftest import tables_dir

DAY = dt.date(2025, 6, 30)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_supply_cover(spark):
    stock = spark.createDataFrame(
        [
            ("exact", "1", day(-2), Decimal(10), "Unrestricted", Decimal(4)),
            ("exact", "1", day(-2), Decimal(10), "Unrestricted", Decimal(4)),
            ("exact", "1", day(-2), Decimal(10), "Blocked", Decimal(90)),
            ("exact", "1", day(-9), Decimal(99), "Unrestricted", Decimal(1)),
            ("late", "1", day(-2), Decimal(10), None, None),
            ("never", "1", day(-2), Decimal(10), "Unrestricted", None),
            ("full", "1", day(-2), Decimal(10), "Unrestricted", Decimal(10)),
            ("unset", "1", day(-2), None, "Unrestricted", Decimal(-5)),
        ],
        "materialnumber_matnr string, plant_werks string, weekenddate date, safetystock_eisbe decimal(18,3),"
        " stockcharacteristic string, quantityweeklycumulative decimal(18,3)",
    )
    items = spark.createDataFrame(
        [("1", "1", "exact", "1", "", None), ("1", "1", "exact", "1", "", None), ("2", "1", "late", "1", "", "")]
        + [("3", "1", "never", "1", "X", ""), ("4", "1", "never", "1", None, ""), ("5", "1", "never", "1", "", "L")],
        "ebeln string, ebelp string, matnr string, werks string, elikz string, loekz string",
    )
    lines = [("1", "1", "1", day(3), 5, 2), ("1", "1", "2", day(3), 3, None), ("1", "1", "3", day(9), 1, 4), ("1", "1", "4", day(-1), 50, 0)]
    lines += [("2", "1", "1", day(0), 9, 0), ("2", "1", "2", day(40), 1, 0), ("2", "1", "2", day(40), 1, 0), ("2", "1", "3", None, 70, 0)]
    lines += [(order, "1", "1", day(1), 99, 0) for order in "345"]
    schedule = spark.createDataFrame(lines, "ebeln string, ebelp string, etenr string, eindt date, menge int, wemng int")
    found = supply_cover(stock_shortages(stock), open_receipts(items, schedule, DAY)).collect()
    assert {r.materialnumber: (r.shortage, r.incoming, r.covered_on) for r in found} == {
        "exact": (6, 6, day(3)),
        "late": (10, 10, day(40)),
        "never": (10, 0, None),
    }


def test_class_changes_equal_single_builds(spark):
    folder = tables_dir("odd")
    builds = {}
    for end in inventory.REVIEW_DAYS:
        rows = inventory.abc_xyz_build(spark, folder, as_of=end).collect()
        builds[end] = {r.materialnumber: (r.abc_class, r.xyz_class) for r in rows}
    expected = set()
    for before, end in zip(inventory.REVIEW_DAYS, inventory.REVIEW_DAYS[1:]):
        for material in {*builds[before], *builds[end]}:
            old, new = builds[before].get(material, (None, None)), builds[end].get(material, (None, None))
            if old != new:
                expected.add((material, dt.date.fromisoformat(end), old[0], new[0], old[1], new[1]))
    found = [tuple(r) for r in inventory.abc_xyz_changes(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_anomaly_drivers_add_up(spark):
    folder = tables_dir("odd")
    keys = ("CompanyCode", "FiscalYear", "FiscalMonth", "ExpenseType", "ExpSubType")
    report = finance.expense_anomaly_report(spark, folder).filter("NeedsAction = 'Yes'").collect()
    sums = defaultdict(lambda: [Decimal(0), 0.0])
    for row in finance.expense_anomaly_drivers(spark, folder).collect():
        total = sums[tuple(row[k] for k in keys)]
        total[0] += row.amount
        total[1] += row.usual_amount
    assert set(sums) == {tuple(r[k] for k in keys) for r in report}
    for r in report:
        amount, usual = sums[tuple(r[k] for k in keys)]
        assert amount == r.ExpenseAmount and usual == pytest.approx(r.AvgQuarterlyExpense)


def test_overdue_history_matches_a_plain_calendar(spark):
    random.seed(8)
    rows = [
        (
            str(i),
            random.choice([None, day(-random.randint(0, 60))]),
            random.choice([None, *[day(-random.randint(-5, 60)) for _ in range(6)]]),
            random.choice([None, Decimal(-5), Decimal(7), Decimal(20)]),
            random.choice([None, "", "9"]),
            random.choice([None, day(-random.randint(-5, 40))]),
            random.choice([None, *"abcd"]),
        )
        for i in range(60)
    ]
    names = "invoice_id string, posting_date date, net_due_date date, amount decimal(18,2), clearing_document string"
    invoices = spark.createDataFrame(rows + rows[:20], f"{names}, clearing_date date, customer_kunnr string")
    owed = defaultdict(lambda: defaultdict(Decimal))
    for _, posted, due, amount, document, cleared, customer in rows:
        for d in (day(-n) for n in range(70, -1, -1)):
            if posted and due and posted <= d and due < d and (document is None or (cleared and cleared >= d)):
                owed[customer][d] += amount or 0
    expected = {}
    for customer, days in owed.items():
        peak = max(days.values())
        expected[customer] = (len(days), peak, min(d for d in days if days[d] == peak), days.get(DAY, 0))
    assert {r[0]: tuple(r)[1:] for r in fin.customer_overdue_history(invoices, DAY).collect()} == expected


def test_source_map_reads_patterns_without_escape(spark):
    names = ["Z_A1", "ZXA1", "ZXA12", "z_a1", "A%B", "AxxB", "A\\B", "", None]
    rows = [(f"t{i}", "A", n, f"to{i}") for i, n in enumerate(names)] + [("m", "M", "ZXA1", "old")]
    flows = spark.createDataFrame(rows, "tranid string, objvers string, sourcename string, targetname string")
    patterns = ["Z_A1%", "ZXA1", "%", "A%B", "A\\%", "%1_", "none%"]
    asked = spark.createDataFrame([(p,) for p in [*patterns, "none%", None]], "pattern string")
    expected = set()
    for p in patterns:
        glob = p.replace("%", "*").replace("_", "?")
        hits = [(p, n, f"to{i}", f"t{i}") for i, n in enumerate(names) if n is not None and fnmatch.fnmatchcase(n, glob)]
        expected.update(hits or [(p, None, None, None)])
    assert sorted(map(repr, map(tuple, source_map(flows, asked).collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("ranges", [1, 64])
def test_key_findings(spark, ranges):
    schema = "k string, a string, b int"
    got = [("same", "x", None), ("extra", "x", 1), ("twice", "x", 1), ("twice", "x", 1), ("both", "x", 1), ("both", "y", 1), ("off", None, 1)]
    want = [("same", "x", None), ("gone", "x", 1), ("twice", "x", 1), ("both", "x", 1), ("off", "1", None)]
    found = key_findings(spark.createDataFrame(got, schema), spark.createDataFrame(want, schema), ["k"], ranges)
    assert {r.k: (r.finding, r.differing_columns) for r in found.collect()} == {
        "extra": ("unexpected", []),
        "gone": ("missing", []),
        "twice": ("repeated", []),
        "both": ("repeated", ["a"]),
        "off": ("different", ["a", "b"]),
    }


def test_key_growth_from_parts(spark):
    stamp = F.timestamp_seconds(F.lit(1_750_000_000) + (F.col("id") % 5) * 86_400)
    rows = spark.range(60_000).select(
        (F.col("id") % 20_011).cast("string").alias("k"), F.when(F.col("id") % 2 == 0, "p").alias("p"), stamp.alias("recordstamp")
    )
    parts = [load_sketches(rows.filter(F.col("k").cast("int") % 2 == n), ["k", "p"]) for n in (0, 1)]
    exact = {r[0]: r for r in rows.groupBy(F.to_date("recordstamp")).agg(F.count("*"), F.count_distinct(F.struct("k", "p"))).collect()}
    found = key_growth(parts[0].union(parts[1])).orderBy("load_date").collect()
    assert len(found) == 5
    for r in found:
        assert r.rows_loaded == exact[r.load_date][1] and r.keys_loaded == pytest.approx(exact[r.load_date][2], rel=0.05)
    assert found[-1].keys_so_far == pytest.approx(rows.select("k", "p").distinct().count(), rel=0.05)


def test_key_growth_goes_on_over_years(spark):
    stamps = [None, "2022-12-31 10:00:00", "2024-01-01 00:00:00", "2024-12-31 23:59:59", "2025-01-01 00:00:00"]
    rows = spark.createDataFrame([(f"{n}-{i}", s) for n, s in enumerate(stamps) for i in range(10)] + [("0-0", stamps[-1])], "k string, s string")
    growth = key_growth(load_sketches(rows.withColumn("recordstamp", F.col("s").cast("timestamp")), ["k"]))
    found = [(str(r.load_date), r.rows_loaded, r.keys_loaded, r.keys_so_far) for r in growth.orderBy("load_date").collect()]
    assert found == [
        ("None", 10, 10, 10),
        ("2022-12-31", 10, 10, 20),
        ("2024-01-01", 10, 10, 30),
        ("2024-12-31", 10, 10, 40),
        ("2025-01-01", 11, 11, 50),
    ]


def test_migrated_tables_account_for_every_row(spark):
    folder = tables_dir("odd")
    for row in upkeep.migrate_erp_tables(spark, folder, namespace="test_unique").collect():
        assert row.rows_read == row.repeats_dropped + row.rows_quarantined + row.rows_migrated
        copy, keys = spark.table(f"test_unique.{row.table_name}"), upkeep.MIGRATED_TABLES[row.table_name]
        assert copy.count() == copy.select(keys).distinct().count() == row.rows_migrated
        aside = spark.table(f"test_unique.{row.table_name}_quarantine")
        assert aside.groupBy(*keys).count().filter("count < 2").isEmpty()


def test_kpi_board(spark):
    stock = spark.createDataFrame(
        [("a", None, "X", day(-7)), ("a", None, "", day(0)), ("b", "b", "", day(0)), ("calm", None, "", day(0)), (None, "x", "X", day(0))],
        "MaterialNumber string, ObsoleteStock string, CriticalShortageIndicator string, currentdate date",
    )
    overdue = spark.createDataFrame([("a", Decimal(3)), ("a", None), ("c", None)], "materialnumber string, Quantity decimal(18,3)")
    late = spark.createDataFrame([("d", 4), ("d", 9), (None, 1)], "material_number string, days_late int")
    assert {r[0]: tuple(r)[1:] for r in inv.kpi_board(stock, overdue, late).collect()} == {
        "a": (False, day(-7), 2, 3, 0, 0),
        "b": (True, None, 0, 0, 0, 0),
        "c": (False, None, 1, 0, 0, 0),
        "d": (False, None, 0, 0, 2, 9),
    }
