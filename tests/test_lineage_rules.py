"""Lineage rules and graph walks on small hand-built metadata (all rows here are made up for the tests)."""

from __future__ import annotations

import random

import pytest

from erpflow.operators import lineage as lin
from erpflow.operators.graph import edges_on_cycles, reachable_edges
from erpflow.sources.tables import SCHEMAS


def edges(spark, rows):
    """rows: (tranid, objvers, sourcename, targetname)."""
    return spark.createDataFrame(
        [(t, v, "ODSO", s, "ODSO", d, None) for t, v, s, d in rows], SCHEMAS["bw_transformations"])


def test_like_wildcards_and_exact_names(spark):
    e = edges(spark, [("T1", "A", "A_1", "X"), ("T2", "A", "AB1", "X"), ("T3", "A", "A1", "X"), ("T4", "M", "A_1", "Y")])
    got = sorted(r.tranid for r in lin.lineage_hops(e, "A_1%", hops=1).collect())
    assert got == ["T1", "T2"]


def test_hops_repeat_edges_reachable_at_several_hops(spark):
    e = edges(spark, [("T1", "A", "S", "A"), ("T2", "A", "A", "B"), ("T3", "A", "S", "B"), ("T4", "A", "B", "C")])
    got = sorted((r.hop, r.tranid) for r in lin.lineage_hops(e, "S").collect())
    assert got == [(1, "T1"), (1, "T3"), (2, "T2"), (2, "T4"), (3, "T4")]


def test_downstream_lineage_ends_on_cycles_with_smallest_hop(spark):
    e = edges(spark, [
        ("T1", "A", "Z_DS_0001", "N1"), ("T2", "A", "N1", "N5"), ("T3", "A", "N5", "N16"),
        ("T4", "A", "N16", "N1"), ("T5", "A", "N5", "OUT"), ("T6", "M", "OUT", "GONE"),
        ("T7", "A", "Z_DS_0002", "N5"),
    ])
    got = {(r.seed, r.tranid): r.hop for r in lin.downstream_lineage(e, ["Z%_DS_000%"]).collect()}
    assert got == {
        ("Z_DS_0001", "T1"): 1, ("Z_DS_0001", "T2"): 2, ("Z_DS_0001", "T3"): 3, ("Z_DS_0001", "T4"): 4,
        ("Z_DS_0001", "T5"): 3, ("Z_DS_0002", "T7"): 1, ("Z_DS_0002", "T3"): 2, ("Z_DS_0002", "T5"): 2,
        ("Z_DS_0002", "T4"): 3, ("Z_DS_0002", "T2"): 4,
    }


def _brute_cycle_edges(pairs):
    adj = {}
    for _, s, d in pairs:
        adj.setdefault(s, set()).add(d)

    def reaches(a, b):
        seen, todo = set(), [a]
        while todo:
            n = todo.pop()
            if n == b:
                return True
            if n in seen:
                continue
            seen.add(n)
            todo.extend(adj.get(n, ()))
        return False

    return {t for t, s, d in pairs if reaches(d, s)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cycle_edges_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"N{i}" for i in range(25)]
    pairs = [(f"T{i}", rnd.choice(nodes), rnd.choice(nodes)) for i in range(45)]
    df = spark.createDataFrame(pairs, "edge_id string, src string, dst string")
    got = {r.edge_id for r in edges_on_cycles(df).collect()}
    assert got == _brute_cycle_edges(pairs)


@pytest.mark.parametrize("seed", [4, 5])
def test_reachable_edges_equal_breadth_first_search(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"N{i}" for i in range(20)]
    pairs = [(f"T{i}", rnd.choice(nodes), rnd.choice(nodes)) for i in range(40)]
    seeds = ["N0", "N1", "N2"]
    expected = {}
    for s in seeds:
        frontier, hop, seen_nodes = {s}, 1, {s}
        while frontier:
            nxt = set()
            for t, a, b in pairs:
                if a in frontier and (s, t) not in expected:
                    expected[(s, t)] = hop
                    if b not in seen_nodes:
                        seen_nodes.add(b)
                        nxt.add(b)
            frontier, hop = nxt, hop + 1
    df = spark.createDataFrame(pairs, "edge_id string, src string, dst string")
    sd = spark.createDataFrame([(s, s) for s in seeds], "seed string, node string")
    got = {(r.seed, r.edge_id): r.hop for r in reachable_edges(df, sd).collect()}
    assert got == expected


def test_resolve_transformation_refuses_ambiguity(spark):
    e = edges(spark, [("T1", "A", "SRC_1", "INFO"), ("T2", "A", "SRC_1", "OTHER")])
    with pytest.raises(lin.AmbiguousLookup):
        lin.resolve_transformation(e, "SRC_1")
    one = edges(spark, [("T1", "A", "SRC_1", "IN_O"), ("T9", "M", "SRC_1", "INFO")])
    assert lin.resolve_transformation(one, "SRC_1") == ("IN_O", "T1")
    assert lin.resolve_transformation(one, "NOTHING") == (None, None)


def rule_fields(spark, rows):
    return spark.createDataFrame(rows, "tranid string, ruleid int, paramtype string, paramnm string, objvers string")


def test_field_mappings_keep_the_precedence_slip(spark):
    fields = rule_fields(spark, [
        ("T1", 1, "0", "F", "A"), ("T1", 1, "1", "0OBJ", "A"), ("T2", 1, "0", "G", "A"), ("T2", 2, "1", "0ZZ", "A"),
    ])
    asked = spark.createDataFrame([("T1",)], "tranid string")
    loose = sorted(r.mapping for r in lin.field_mappings(fields, asked).collect())
    assert loose == ["f AS obj,", "g AS obj,"]
    scoped = sorted(r.mapping for r in lin.field_mappings(fields, asked, scoped=True).collect())
    assert scoped == ["f AS obj,"]
    rules = {tuple(r) for r in lin.transformation_rules(fields, asked).collect()}
    assert rules == {("T1", 1, None, "0OBJ"), ("T1", 1, "F", None)}


def test_apply_field_mappings_renames_columns(spark):
    df = spark.createDataFrame([("a", "b", "c")], "MATNR string, werks string, other string")
    out = lin.apply_field_mappings(df, [("matnr", "0MATERIAL"), ("WERKS", "0PLANT"), ("matnr", "0IGNORED")])
    assert out.columns == ["material", "plant", "other"]


def test_chain_run_picks_last_run_of_earliest_day(spark):
    import datetime as dt

    runs = spark.createDataFrame(
        [("C", "L1", dt.date(2025, 1, 1), "080000"), ("C", "L2", dt.date(2025, 1, 1), "170000"),
         ("C", "L3", dt.date(2025, 1, 2), "090000")], "chain_id string, log_id string, datum date, zeit string")
    assert lin.chain_run(runs).collect()[0].log_id == "L2"
    assert lin.chain_run(runs, pick="latest").collect()[0].log_id == "L3"


def test_resolve_many_patterns_in_one_job(spark):
    e = edges(spark, [
        ("T1", "A", "SRC_1", "IN_O"), ("T2", "A", "SRC_2", "INFO2"), ("T3", "M", "SRC_2", "OLD"),
        ("T4", "A", "SRC_3", "X"), ("T5", "A", "SRC_3", "Y"),
    ])
    got = {tuple(r) for r in lin.resolve_transformations(e, ["SRC_1", "SRC_2", "NONE"]).collect()}
    assert got == {("SRC_1", "IN_O", "T1"), ("SRC_2", "INFO2", "T2"), ("NONE", None, None)}
    with pytest.raises(lin.AmbiguousLookup):
        lin.resolve_transformations(e, ["SRC_1", "SRC_3"])
