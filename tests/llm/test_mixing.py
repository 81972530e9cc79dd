"""Mixing sources: targets by the rules, copies by rate and hash."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from erpflow.llm.mixing import mix_documents, repetition_plan, source_targets


def targets(spark, sizes, weights, **options) -> dict:
    found = source_targets(
        spark.createDataFrame(sizes, "source string, size long"),
        spark.createDataFrame(weights, "source string, weight double"),
        **options,
    )
    return {r.source: r.target for r in found.collect()}


def test_excess_is_dealt_again(spark):
    """1,500 words at 5:2:1: a is full at 200; of the other 1,300, b would get 867 and is full at 600."""
    sizes = [("a", 60), ("a", 40), ("b", 300), ("c", 600)]
    found = targets(spark, sizes, [("a", 5.0), ("b", 2.0), ("c", 1.0)])
    assert found == pytest.approx({"a": 200, "b": 600, "c": 700})


def test_sources_without_weight_or_name(spark):
    found = targets(spark, [(None, 100), ("x", 100), ("y", 0)], [(None, 3.0), (None, 1.0), ("y", 1.0), ("x", None)])
    assert found == pytest.approx({None: 200, "x": 0, "y": 0})
    assert targets(spark, [], [("a", 1.0)]) == {}
    assert targets(spark, [("a", 10)], []) == {"a": 0}


def test_copies_come_near_the_target(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.expr("repeat('w ', cast(id % 7 as int))").alias("text"),
        F.expr("if(id % 3 = 0, 'web', if(id % 3 = 1, 'books', NULL))").alias("source"),
        F.lit("other").alias("size"),
    )
    weights = spark.createDataFrame([("web", 1.0), ("books", 4.0), (None, 3.0)], "source string, weight double")
    plan = repetition_plan(docs, weights).withColumn("taken", F.col("size") * F.col("copies"))
    by_source = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(by_source) == 3
    for row in by_source:
        assert row.taken == pytest.approx(row.target, rel=0.03)
    assert plan.filter("copies > 2").isEmpty()
    assert plan.exceptAll(repetition_plan(docs, weights).withColumn("taken", F.col("size") * F.col("copies"))).isEmpty()

    mixed = mix_documents(docs, plan.select("source", "source_size", "target").distinct())
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]


def test_odd_documents(spark):
    rows = [(1, None, "a"), (1, "", "a"), (None, "one word two\x0bthree", "a"), (2, "x" * 10_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    found = repetition_plan(docs, weights).collect()
    assert sorted((r.source or "", r["size"], r.copies) for r in found) == [("", 1, 0), ("a", 0, 2), ("a", 0, 2), ("a", 3, 2)]
    assert repetition_plan(docs.filter("false"), weights).collect() == []
