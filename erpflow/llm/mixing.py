"""Mix the sources of a corpus to target weights by repeating or leaving out whole documents.

The words of each source are added up, and its target divided by that sum is its
repetition rate. A document is taken as often as the rate's whole part says, and once more
with the probability of the rest, decided by a hash of its id. So every
document is judged by itself, and a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.common import cut, text_or_empty

SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17

# Above this number of sources their rates are joined by a shuffle instead of a broadcast.
BROADCAST_SOURCES = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of runs without ASCII white space."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(
    sizes: DataFrame, weights: DataFrame, *, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``source, source_size, target`` from ``sizes`` (``source, size``) and ``weights`` (``source, weight``).

    ``share`` times all words are dealt to the sources by weight. A source takes at
    most ``max_repeats`` times its own words; what it can't take is dealt to the others by
    weight, until no source is above that. NULL is a source like others. One that
    has no weight, or none above 0, gets nothing; of repeated weights the largest counts.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.groupBy(F.col("source").alias("__source")).agg(F.max("weight").alias("__weight"))
    sources = cut(
        totals.join(known, F.col("source").eqNullSafe(F.col("__source")), "left").select(
            "source",
            "source_size",
            F.greatest(F.coalesce("__weight", F.lit(0)), F.lit(0)).cast("double").alias("weight"),
            (F.col("source_size") * F.lit(float(max_repeats))).alias("most"),
        )
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # The level is the words for each unit of weight. It rises as more sources are full, until no further one is.
    level, full_before = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.count_if(full).alias("full"),
            F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row["full"] == full_before or not row["weight"]:
            break
        level, full_before = (budget - row["taken"]) / row["weight"], row["full"]
    if not row["weight"]:
        level = float("inf")
    target = F.when(F.col("weight") > 0, F.least("most", F.col("weight") * F.lit(level))).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def _with_rates(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Documents (``source``) with ``source_size, target`` of their source."""
    rates = targets.withColumnRenamed("source", "__source")
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    return docs.join(rates, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")


def n_copies(doc_id: Column, rate: Column, seed: int = SEED) -> Column:
    """How often a document is taken at a rate: the whole part, and one more with the probability of the rest."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def _rate() -> Column:
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)


def repetition_plan(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per document: ``id, source, size, source_size, target, copies``, by the rules of :func:`source_targets`.

    ``copies`` is never above ``max_repeats`` rounded up. A NULL or empty text has no words. Rows
    that share an id, or have none, are taken equally often if their source is the same. Other columns
    are not read. An empty table gives no rows.
    """
    sized = cut(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"), n_words(text_or_empty(text_column)).alias("size")
        )
    )
    planned = _with_rates(sized, source_targets(sized, weights, share=share, max_repeats=max_repeats))
    return planned.select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target", n_copies(F.col("id"), _rate(), seed).alias("copies")
    )


def mix_documents(
    docs: DataFrame,
    targets: DataFrame,
    *,
    seed: int = SEED,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as its source's target in ``targets`` asks for."""
    columns = [F.col(f"__doc.`{c}`").alias(c) for c in docs.columns]
    packed = docs.select(F.struct("*").alias("__doc"), F.col(source_column).alias("source"), F.col(id_column).alias("id"))
    repeated = F.array_repeat(F.lit(True), n_copies(F.col("id"), _rate(), seed).cast("int"))
    return _with_rates(packed, targets).withColumn("__copy", F.explode(repeated)).select(columns)
