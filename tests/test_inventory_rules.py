"""Inventory rules on small hand-built rows (all rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from erpflow.operators import inventory as inv
from erpflow.sources.tables import SCHEMAS

D = dt.date


def matdoc_rows(spark, rows):
    """rows: (matnr, werks, budat, bwart, shkzg, erfmg); other columns filled."""
    full = []
    for i, (matnr, werks, budat, bwart, shkzg, erfmg) in enumerate(rows):
        full.append(
            ("100", f"49{i:08d}", str(budat.year), "0001", "0", "00", "000", matnr, werks, "", "",
             str(budat.year), budat, bwart, shkzg, Decimal(str(erfmg)) if erfmg is not None else None,
             "EA", Decimal("1.00"), "USD", "1000", "", "", "", dt.datetime(2025, 1, 1))
        )
    return spark.createDataFrame(full, SCHEMAS["matdoc"])


def ledger_rows(spark, rows):
    """rows: (matnr, plant, year, period, moving average, standard cost, price unit)."""
    return spark.createDataFrame(
        [(m, p, y, per, None if a is None else Decimal(str(a)), None if s is None else Decimal(str(s)), u)
         for m, p, y, per, a, s, u in rows],
        SCHEMAS["material_ledger"],
    )


def texts(spark, rows):
    return spark.createDataFrame([(m, t, "EA", "FERT", None) for m, t in rows], SCHEMAS["material_texts"])


def test_weeks_start_on_sunday_and_window_has_365_days(spark):
    as_of = D(2025, 6, 30)
    md = matdoc_rows(spark, [
        ("M1", "1000", D(2024, 3, 9), "201", "S", 1),   # Saturday
        ("M1", "1000", D(2024, 3, 10), "201", "S", 2),  # Sunday
        ("M2", "1000", as_of - dt.timedelta(days=364), "201", "S", 5),
        ("M2", "1000", as_of - dt.timedelta(days=365), "201", "S", 7),
    ])
    priced = inv.priced_movements(md, ledger_rows(spark, []), as_of)
    kept = {(r.matnr, r.budat) for r in priced.collect()}
    assert (("M2", as_of - dt.timedelta(days=364)) in kept) and (("M2", as_of - dt.timedelta(days=365)) not in kept)
    weekly = inv.weekly_consumption(inv.priced_movements(md, ledger_rows(spark, []), D(2024, 3, 16)),
                                    texts(spark, []), D(2024, 3, 16))
    got = {(r.consumption_week, float(r.final_net_consumption_quantity))
           for r in weekly.filter("materialnumber = 'M1'").collect()}
    assert (D(2024, 3, 3), 1.0) in got and (D(2024, 3, 10), 2.0) in got
    assert len(got) == 53


def test_quantity_sign_and_movement_type_filter(spark):
    md = matdoc_rows(spark, [
        ("M1", "1000", D(2025, 6, 1), "201", "S", 10),
        ("M1", "1000", D(2025, 6, 2), "201", "H", 4),
        ("M1", "1000", D(2025, 6, 3), "201", None, 1),
        ("M1", "1000", D(2025, 6, 4), "311", "S", 100),  # transfer: not consumption
        ("M1", "1000", D(2025, 6, 5), "201", "S", 0),    # zero quantity: dropped
    ])
    rows = inv.priced_movements(md, ledger_rows(spark, []), D(2025, 6, 30)).collect()
    assert sorted(float(r.signed_qty) for r in rows) == [-4.0, -1.0, 10.0]


def test_unit_price_rules(spark):
    md = matdoc_rows(spark, [
        ("A", "1000", D(2025, 6, 1), "201", "S", 1),
        ("B", "1000", D(2025, 6, 1), "201", "S", 1),
        ("C", "1000", D(2025, 6, 1), "201", "S", 1),
        ("N", "1000", D(2025, 6, 1), "201", "S", 1),
    ])
    ledger = ledger_rows(spark, [
        ("A", "1000", "2025", "006", 20, 9, 10),
        ("B", "1000", "2025", "006", 0, 9, 1),
        ("C", "1000", "2025", "006", 20, 9, 0),
    ])
    prices = {r.matnr: r.unit_price for r in inv.priced_movements(md, ledger, D(2025, 6, 30)).collect()}
    assert prices == {"A": 2.0, "B": 9.0, "C": None, "N": 0.0}


def test_text_copies_repeat_weeks(spark):
    md = matdoc_rows(spark, [("M1", "1000", D(2025, 6, 1), "201", "S", 1)])
    weekly = inv.weekly_consumption(
        inv.priced_movements(md, ledger_rows(spark, []), D(2025, 6, 30)),
        texts(spark, [("M1", "Bolt"), ("M1", "BOLT  ")]),
        D(2025, 6, 30),
    )
    assert weekly.count() == 2 * 53


def weekly_frame(spark, series):
    rows = []
    for m, values in series.items():
        for i, (q, v) in enumerate(values):
            rows.append((m, None, D(2025, 1, 5) + dt.timedelta(days=7 * i), Decimal(str(q)), float(v)))
    return spark.createDataFrame(
        rows, "materialnumber string, materialtext string, consumption_week date, "
              "final_net_consumption_quantity decimal(28,3), final_consumption_value double")


@pytest.mark.parametrize("quantities,expected", [
    ([5, 5, 5], "X"), ([1, 2, 3], "Y"), ([0, 1, 2], "Y"), ([0, 0, 9], "Z"), ([-1, 0, 1], "Z"), ([0, 0, -9], "X"),
])
def test_xyz_classes(spark, quantities, expected):
    weekly = weekly_frame(spark, {"M": [(q, 1) for q in quantities]})
    assert inv.abc_xyz(weekly).collect()[0].xyz_class == expected


@pytest.mark.parametrize("totals,expected", [
    ([80, 15, 5], ["A", "B", "C"]), ([45, 45, 10], ["B", "B", "C"]), ([96, 4], ["C", "C"]), ([0, 0], ["C", "C"]),
])
def test_abc_classes_with_ties(spark, totals, expected):
    weekly = weekly_frame(spark, {f"M{i}": [(1, t)] for i, t in enumerate(totals)})
    got = {r.materialnumber: r.abc_class for r in inv.abc_xyz(weekly).collect()}
    assert [got[f"M{i}"] for i in range(len(totals))] == expected


def test_a_share_of_exactly_the_limit_stays_inside_it(spark):
    """Values such as 0.1 have no exact binary form, so only decimal sums meet the limit exactly."""
    # Movements of 0.1 each: quantity 1, price 10 for 100 pieces.
    counts = {"A": 12, "B": 2, "C": 1}
    days = [D(2025, 6, 1) + dt.timedelta(days=i) for i in range(12)]
    md = matdoc_rows(spark, [(m, "1000", days[i], "201", "S", 1) for m, n in counts.items() for i in range(n)])
    ledger = ledger_rows(spark, [(m, "1000", "2025", "006", 10, 0, 100) for m in counts])
    priced = inv.priced_movements(md, ledger, D(2025, 6, 30))
    weekly = inv.weekly_consumption(priced, texts(spark, []), D(2025, 6, 30))
    got = {r.materialnumber: (r.total_consumption_value, r.abc_class) for r in inv.abc_xyz(weekly).collect()}
    assert got == {"A": (1.2, "A"), "B": (0.2, "B"), "C": (0.1, "C")}


def stock_weekly(spark, rows):
    """rows: (matnr, plant, week end, safety stock, characteristic, quantity, amount)."""
    return spark.createDataFrame(
        [(m, p, "Text", "EA", w, None if s is None else Decimal(str(s)), c,
          Decimal(str(q)), None if a is None else Decimal(str(a))) for m, p, w, s, c, q, a in rows],
        SCHEMAS["stock_weekly"],
    )


def stock_monthly(spark, rows):
    return spark.createDataFrame(
        [(m, p, d, Decimal(str(q)), Decimal(str(c))) for m, p, d, q, c in rows], SCHEMAS["stock_monthly"])


def test_plants_merge_when_safety_stock_equal(spark):
    sw = stock_weekly(spark, [
        ("M1", "1000", D(2025, 6, 7), 10, "Unrestricted", 6, 60),
        ("M1", "2000", D(2025, 6, 7), 10, "Unrestricted", 6, None),
        ("M1", "2000", D(2025, 6, 7), 10, "Blocked", 2, 20),
        ("M1", "2000", D(2025, 6, 7), 10, None, 100, 100),
    ])
    rows = inv.stock_position(sw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.StockInHand, r.BlockedQty, r.AmountInHand, r.BlockedAmount) == (12, 2, 60, 20)
    out = inv.safety_obsolete_stock(inv.stock_position(sw), inv.obsolete_stock(stock_monthly(spark, []), D(2025, 6, 30)))
    assert out.collect()[0].CriticalShortageIndicator == ""


def test_obsolete_months_repeat_stock_rows(spark):
    sw = stock_weekly(spark, [("M1", "1000", D(2025, 6, 7), None, "Unrestricted", 5, 5)])
    sm = stock_monthly(spark, [
        ("M1", "1000", D(2025, 1, 31), 5, 0), ("M1", "1000", D(2025, 2, 28), 5, 0),
        ("M1", "1000", D(2025, 3, 31), 5, 0), ("M1", "1000", D(2024, 11, 30), 5, 0),  # too old
        ("M1", "1000", D(2025, 4, 30), 0, 0),  # no stock
    ])
    out = inv.safety_obsolete_stock(inv.stock_position(sw), inv.obsolete_stock(sm, D(2025, 6, 30))).collect()
    assert len(out) == 3 and {r.ObsoleteStock for r in out} == {"M1"}
    assert {r.CriticalShortageIndicator for r in out} == {""}  # NULL safety stock is never short


def test_shortage_reports_keep_or_drop_recovered_materials(spark):
    sw = stock_weekly(spark, [
        ("M1", "1000", D(2025, 6, 7), 10, "Unrestricted", 3, 3),    # short
        ("M1", "1000", D(2025, 6, 14), 10, "Unrestricted", 30, 3),  # recovered
        ("M2", "1000", D(2025, 6, 14), 10, "Unrestricted", 1, 1),   # short now
    ])
    stock = inv.safety_obsolete_stock(inv.stock_position(sw), inv.obsolete_stock(stock_monthly(spark, []), D(2025, 6, 30)))
    latest = {r.materialnumber: r.currentdate for r in inv.critical_shortages(stock).collect()}
    assert latest == {"M1": D(2025, 6, 7), "M2": D(2025, 6, 14)}
    current = {r.materialnumber for r in inv.critical_shortages_current(stock).collect()}
    assert current == {"M2"}


def test_overdue_flags(spark):
    items = spark.createDataFrame([
        ("D1", "00010", "M", "1000", Decimal("1"), "EA", Decimal("1"), "", None, None),
        ("D2", "00010", "M", "1000", Decimal("1"), "EA", Decimal("1"), None, "", None),
        ("D3", "00010", "M", "1000", Decimal("1"), "EA", Decimal("1"), "X", "", None),
        ("D4", "00010", "M", "1000", Decimal("1"), "EA", Decimal("1"), "", "L", None),
        ("D5", "00010", "M", "1000", Decimal("1"), "EA", Decimal("1"), "", "", None),
        ("D6", "00010", "M", "1000", Decimal("1"), "EA", Decimal("1"), " X", "", None),
    ], SCHEMAS["po_items"])
    schedule = spark.createDataFrame(
        [(d, "00010", "0001", D(2025, 6, 1), Decimal("2"), Decimal("0")) for d in ["D1", "D2", "D3", "D4", "D5", "D6"]]
        + [("D5", "00010", "0002", None, Decimal("1"), Decimal("0")), ("D9", "00010", "0001", D(2025, 1, 1), Decimal("1"), None)],
        SCHEMAS["po_schedule"],
    )
    live = inv.overdue_purchase_orders(items, schedule, D(2025, 6, 30)).collect()
    assert sorted(r.DocumentNumber for r in live) == ["D1", "D5", "D6"]
    assert {r.OverDueByDays for r in live} == {29}
    strict = inv.overdue_purchase_orders(items, schedule, D(2025, 6, 30), null_deletion_is_live=False).collect()
    assert sorted(r.DocumentNumber for r in strict) == ["D5", "D6"]
    reset = {r.ebeln: r.elikz for r in inv.reset_delivery_flag(items, inv.overdue_purchase_orders(items, schedule, D(2025, 6, 30)), limit=2).collect()}
    assert reset == {"D1": "", "D2": None, "D3": "X", "D4": "", "D5": "", "D6": " X"}


def test_high_volume_movements_keep_all_rows_of_qualifying_materials(spark):
    md = matdoc_rows(spark, [
        ("M1", "1000", D(2024, 1, 1), "101", "S", 1500),
        ("M1", "1000", D(2023, 1, 1), "311", "H", 1),
        ("M2", "1000", D(2024, 1, 1), "101", "S", 1499.999),
        ("", "1000", D(2024, 1, 1), "101", "S", 2000),
    ])
    got = sorted((r.matnr, float(r.erfmg)) for r in inv.high_volume_movements(md).collect())
    assert got == [("", 2000.0), ("M1", 1.0), ("M1", 1500.0)]


def test_separate_classifiers_and_absolute_option(spark):
    weekly = weekly_frame(spark, {"M": [(-5, 1), (-5, 1), (-5, 1)], "N": [(1, 9), (-1, 9), (1, 9)]})
    xyz = {r.materialnumber: r.xyz_class for r in inv.xyz_classify(weekly).collect()}
    assert xyz == {"M": "X", "N": "Z"}
    absolute = {r.materialnumber: r.xyz_class for r in inv.xyz_classify(weekly, absolute=True).collect()}
    assert absolute == {"M": "X", "N": "X"}
    abc = {r.materialnumber: (r.abc_class, round(r.cumulative_share, 6)) for r in inv.abc_classify(weekly).collect()}
    assert abc == {"N": ("B", 0.9), "M": ("C", 1.0)}


def test_obsolete_marker_dedupe_option(spark):
    sw = stock_weekly(spark, [("M1", "1000", D(2025, 6, 7), None, "Unrestricted", 5, 5)])
    sm = stock_monthly(spark, [("M1", "1000", D(2025, 1, 31), 5, 0), ("M1", "1000", D(2025, 2, 28), 5, 0)])
    out = inv.safety_obsolete_stock(inv.stock_position(sw), inv.obsolete_stock(sm, D(2025, 6, 30)), dedupe=True)
    assert out.count() == 1


def test_update_where_in_without_limit(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("a", "y"), (None, "z")], "k string, v string")
    keys = spark.createDataFrame([("a",), ("a",), ("c",)], "k string")
    got = sorted((r.k or "", r.v) for r in inv.update_where_in(df, "k", keys, {"v": "SET"}).collect())
    assert got == [("", "z"), ("a", "SET"), ("a", "SET"), ("b", "x")]


def test_weekly_rows_are_53_per_material_with_unique_texts(spark):
    from tests.conftest import tables_dir

    from erpflow.sources.tables import Tables

    t = Tables(spark, tables_dir("sf0.01"))
    texts_once = t.material_texts.dropDuplicates(["materialnumber_matnr"])
    weekly = inv.weekly_consumption(inv.priced_movements(t.matdoc, t.material_ledger, D(2025, 6, 30)), texts_once, D(2025, 6, 30))
    materials = weekly.select("materialnumber").distinct().count()
    assert weekly.count() == 53 * materials and materials > 0
