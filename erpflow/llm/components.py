"""Groups of records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.llm.common import cut


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group_id``: the smallest node that each node of ``links`` (``a, b``) is connected with.

    Every round, a node takes the smallest group among its neighbours, its own group
    being one of them. Groups so at least double their reach, and
    a chain of n links needs about log n rounds. Minima are combined before the
    shuffle, so a node with very many links costs no more than others. No link,
    no rows; a NULL end drops the link.

    Spark's driver keeps a thread and records for every shuffle, and holds what it broadcasts. So a round
    is one join and one grouping, and the join never broadcasts.
    """
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut(links.filter("a != b").select(F.inline(ends)).distinct())
    groups = cut(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group_id")))
    while True:
        near = both.union(groups.select("node", "group_id"))
        seen = near.join(groups.withColumnRenamed("node", "b").hint("merge"), "b").select(F.col("a").alias("node"), "group_id")
        known = groups.withColumn("__old", F.col("group_id")).unionByName(seen, allowMissingColumns=True)
        moved = cut(known.groupBy("node").agg(F.min("group_id").alias("group_id"), F.max("__old").alias("__old")))
        groups = moved.select("node", "group_id")
        if moved.filter(F.col("group_id") != F.col("__old")).isEmpty():
            return groups
