"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept and returns them with
the same columns; the last returns the packed pieces. :func:`run` writes every
stage as Parquet on shared storage and reads it back, so a lost executor or a
restart repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.common import read_table, text_or_empty
from erpflow.llm.decontaminate import find_leaks
from erpflow.llm.jobs import default_tokenizer
from erpflow.llm.near_duplicates import near_duplicates
from erpflow.llm.packing import pack_documents
from erpflow.llm.personal_data import find_personal_data, redact, train_judge
from erpflow.llm.quality import keep_passing
from erpflow.sources.warehouse import checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the default quality policy."""
    return keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id.

    Another text under the same id is judged by itself. Repeated rows and rows without an id stay once for each text.
    """
    copies = near_duplicates(docs).filter("NOT stands_for_group").select("doc_id", F.col("text_hash").alias("__text_hash"))
    hashed = docs.withColumn("__text_hash", F.xxhash64(text_or_empty("text")))
    kept = hashed.join(copies.distinct(), ["doc_id", "__text_hash"], "left_anti")
    return kept.dropDuplicates(["doc_id", "__text_hash"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind, and their new length."""
    found = find_personal_data(docs, train_judge(docs))
    clean = found.withColumn("text", redact(F.col("text"), F.col("personal_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as token pieces of equal lengths."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
