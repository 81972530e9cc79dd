"""The two-level profit-and-loss account taxonomy.

Every P&L line carries a parent text (``glparenttext``) and a node text
(``glnodetext``). Five parents are known; each maps to an expense type, and
each (parent, node) pair maps to a subtype, with one fallback subtype per
parent for nodes that are not listed. Matching is exact: case and trailing
blanks count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GROSS_REVENUE = "Gross Revenue"
OTHER_OPERATING_EXPENSE = "Other Operating Expense"

# The five known parents and the expense type each one gets.
EXPENSE_TYPES = {
    "Gross Revenue": "Revenue",
    "Travel Expense": "Travel Expense",
    "Operating Expense": "Operating Expense",
    "Other Operating Expense": "Other Operating Expense",
    "Cost of Goods Sold": "Cost of Goods Sold",
}

# Type of a line under any other parent.
UNKNOWN_PARENT_TYPE = "Other"

# Subtype per (parent text, node text), in the taxonomy's own order.
SUBTYPES = [
    ("Gross Revenue", "Revenue Domestic - Product", "Domestic"),
    ("Gross Revenue", "Sales Revenue w/ Cost Element", "Sales w/ Cost Element"),
    ("Gross Revenue", "Revenue Foreign - Product", "Foreign"),
    ("Gross Revenue", "Revenue Affiliate - Product", "Affiliate"),
    ("Travel Expense", "Travel Expenses - Hotel and Accommodation", "Hotel"),
    ("Travel Expense", "Travel Expenses - Meals", "Meals"),
    ("Travel Expense", "Travel Expenses - Ground Transportation", "Ground Transportation"),
    ("Travel Expense", "Travel Expenses - Entertainment", "Entertainment"),
    ("Travel Expense", "Travel Expenses - Airfare, Rail, Mileage", "Airfare/Rail/Mileage"),
    ("Travel Expense", "Travel Expenses - Miscellaneous", "Miscellaneous"),
    ("Operating Expense", "Employee Expense", "Employee"),
    ("Operating Expense", "Building Expense", "Building"),
    ("Operating Expense", "Depreciation & Amortization", "Depreciation & Amortization"),
    ("Operating Expense", "Other Operating Expense", "Other"),
    ("Other Operating Expense", "Bad Debt Expense", "Bad Debt"),
    ("Other Operating Expense", "Advertising and Sales Costs", "Advertising & Sales"),
    ("Other Operating Expense", "Marketing Expenses", "Marketing"),
    ("Other Operating Expense", "Subcontracting Services", "Subcontracting"),
    ("Other Operating Expense", "Other Operating Expenses", "Other"),
    ("Other Operating Expense", "Commission/Charge (TRM)", "Commission/Charge"),
    ("Other Operating Expense", "Other Expenses (TRM)", "Other (TRM)"),
    ("Other Operating Expense", "Cash Discounts Expense", "Cash Discounts"),
    (
        "Cost of Goods Sold",
        "Cost of Goods Sold (SF & Finish Goods w/o Cost El)",
        "COGS (SF & Finish Goods w/o Cost El)",
    ),
    ("Cost of Goods Sold", "COGS Third Party", "COGS Third Party"),
    ("Cost of Goods Sold", "Consumption - Raw Material", "Consumption - Raw Material"),
    ("Cost of Goods Sold", "Consumption - Packaging Material", "Consumption - Packaging Material"),
    ("Cost of Goods Sold", "Consumption - Trading Goods", "Consumption - Trading Goods"),
    ("Cost of Goods Sold", "Consumption - Subcontracting", "Consumption - Subcontracting"),
    ("Cost of Goods Sold", "Loss Price Variance (PRD)", "Loss Price Variance"),
    (
        "Cost of Goods Sold",
        "Inventory Change - Cost of own Goods sold w/C.Elem",
        "Inventory Change - Cost of own Goods sold w/C.Elem",
    ),
    (
        "Cost of Goods Sold",
        "Inventory Change - Scrap own Products",
        "Inventory Change - Scrap own Products",
    ),
    ("Cost of Goods Sold", "Inventory Change - Finished Goods", "Inventory Change - Finished Goods"),
    (
        "Cost of Goods Sold",
        "Adjustment Plant Activity Production Order",
        "Adjustment Plant Activity Production Order",
    ),
    ("Cost of Goods Sold", "Cost of Goods Sold (Affiliated)", "COGS (Affiliated)"),
    ("Cost of Goods Sold", "Discount Received", "Discount Received"),
]

# Subtype of a node that is not listed under a known parent.
FALLBACK_SUBTYPES = {
    "Gross Revenue": "Other Revenue",
    "Travel Expense": "Other Travel Expense",
    "Operating Expense": "Other Operating Expense",
    "Other Operating Expense": "Other Operating Expense",
    "Cost of Goods Sold": "Other COGS",
}

# The eight Other Operating Expense nodes kept by the single-company report.
COMPANY_REPORT_OTHER_OPEX_NODES = [
    "Bad Debt Expense",
    "Advertising and Sales Costs",
    "Marketing Expenses",
    "Subcontracting Services",
    "Other Operating Expenses",
    "Commission/Charge (TRM)",
    "Other Expenses (TRM)",
    "Cash Discounts Expense",
]


def _literal_map(pairs: list[tuple[object, str]]) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def expense_type(parent: Column | str) -> Column:
    """Expense type of a parent text: known parents map, anything else is 'Other'."""
    p = F.col(parent) if isinstance(parent, str) else parent
    known = _literal_map(list(EXPENSE_TYPES.items()))
    return F.coalesce(F.try_element_at(known, p), F.lit(UNKNOWN_PARENT_TYPE))


def expense_subtype(parent: Column | str, node: Column | str) -> Column:
    """Subtype of a (parent, node) pair; the parent's fallback, or NULL for unknown parents.

    The lookup is a literal map, so it stays inside whole-stage code
    generation and needs no join.
    """
    p = F.col(parent) if isinstance(parent, str) else parent
    n = F.col(node) if isinstance(node, str) else node
    listed = F.create_map(
        *[
            x
            for (par, nod, sub) in SUBTYPES
            for x in (F.struct(F.lit(par).alias("p"), F.lit(nod).alias("n")), F.lit(sub))
        ]
    )
    fallback = _literal_map(list(FALLBACK_SUBTYPES.items()))
    return F.coalesce(F.try_element_at(listed, F.struct(p.alias("p"), n.alias("n"))), F.try_element_at(fallback, p))


def is_known_parent(parent: Column | str) -> Column:
    p = F.col(parent) if isinstance(parent, str) else parent
    return p.isin(list(EXPENSE_TYPES))
