"""Versions of records against a plain replay of made-up change logs."""

from __future__ import annotations

import datetime as dt
import random

from erpflow.operators.history import record_versions, state_at

START = dt.datetime(2025, 1, 1)
SCHEMA = "k string, value string, note string, operation_flag string, recordstamp timestamp"


def first(text: str | None) -> tuple:
    return text is not None, text or ""


def plain_versions(log: list[tuple]) -> set[tuple]:
    """``k, value, note, from, to``, replayed change by change."""
    out = set()
    for key in {row[0] for row in log} - {None}:
        opened = None
        for stamp in sorted({row[4] for row in log if row[0] == key}):
            equal = [row for row in log if row[0] == key and row[4] == stamp]
            rank = {None: ""} | {f: "ZZ" if f == "D" else f for f in ("D", "I", "U", "X")}
            best = max(rank[row[3]] for row in equal)
            winner = min((row for row in equal if rank[row[3]] == best), key=lambda r: (first(r[1]), first(r[2])))
            flag = winner[3]
            if opened and flag in ("D", "I", "U"):
                out.add((key, *opened, stamp))
                opened = None
                if flag == "D":
                    continue
            if not opened and flag != "D":
                opened = (*winner[1:3], stamp)
        if opened:
            out.add((key, *opened, None))
    return out


def test_versions_match_a_plain_replay(spark):
    random.seed(11)
    log = [
        (
            random.choice([None, *"abcdefghijklmnop"]),
            random.choice([None, "", "1", "2"]),
            random.choice([None, "x", "y"]),
            random.choice([None, "I", "U", "D", "D", "X"]),
            START + dt.timedelta(hours=random.randint(0, 30)),
        )
        for _ in range(500)
    ]
    rows = spark.createDataFrame(log + log[:50], SCHEMA)
    expected = plain_versions(log)
    found = [(r.k, r.value, r.note, r.valid_from, r.valid_to) for r in record_versions(rows, ["k"], ["value"]).collect()]
    assert len(found) == len(expected) and set(found) == expected
    for key in {v[0] for v in expected}:
        spans = sorted((v[3], v[4] or dt.datetime.max) for v in found if v[0] == key)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))

    for hours in (0, 9, 17, 40):
        moment = START + dt.timedelta(hours=hours)
        state = state_at(rows, moment, ["k"], ["value"])
        assert state.columns == ["k", "value", "note", "recordstamp"]
        valid = {v[:4] for v in expected if v[3] <= moment and (v[4] is None or v[4] > moment)}
        assert sorted(map(repr, state.collect())) == sorted(map(repr, spark.createDataFrame(list(valid), state.schema).collect()))


def test_empty_log(spark):
    assert record_versions(spark.createDataFrame([], SCHEMA), ["k"]).collect() == []
