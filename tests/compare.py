"""Order-insensitive comparison of Spark results with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(f"{float(value):.{digits}g}") if abs(value) >= 1 << 53 else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _exact_part(row: tuple) -> tuple:
    """The row with floating-point values blanked: the part that must match exactly."""
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _float_part(row: tuple) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def assert_same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Same multiset of rows; floating-point values match to ``rel`` relative tolerance.

    Decimals are compared as numbers (engines differ in decimal scale), other
    values exactly. Rows are grouped on their exact part and paired inside each
    group in order of their floats, so summation order does not matter.
    """
    g = [tuple(_norm(v, 17) for v in r) for r in got]
    e = [tuple(_norm(v, 17) for v in r) for r in expected]
    gk, ek = Counter(_exact_part(r) for r in g), Counter(_exact_part(r) for r in e)
    if gk != ek:
        extra = list((gk - ek).items())[:5]
        missing = list((ek - gk).items())[:5]
        raise AssertionError(
            f"rows differ: {len(g)} got vs {len(e)} expected;\n"
            f"only in got: {extra}\nonly in expected: {missing}"
        )
    groups_g: dict = {}
    groups_e: dict = {}
    for row in g:
        groups_g.setdefault(_exact_part(row), []).append(row)
    for row in e:
        groups_e.setdefault(_exact_part(row), []).append(row)
    for key, rows in groups_g.items():
        ordered_g = sorted(rows, key=lambda r: [(x is None, x or 0.0) for x in _float_part(r)])
        ordered_e = sorted(groups_e[key], key=lambda r: [(x is None, x or 0.0) for x in _float_part(r)])
        for a, b in zip(ordered_g, ordered_e):
            assert _close(a, b, rel), f"values differ beyond tolerance: {a} vs {b}"
