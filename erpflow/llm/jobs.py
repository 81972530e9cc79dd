"""Corpus jobs over the tables of a folder.

Every job takes the session and the folder and returns a DataFrame. It reads
whole tables and derives short digests from what its operator returns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.alignment import align_tokens
from erpflow.llm.common import read_table
from erpflow.llm.decontaminate import find_leaks
from erpflow.llm.html_text import extract_main_text
from erpflow.llm.licenses import find_licenses
from erpflow.llm.near_duplicates import near_duplicates
from erpflow.llm.packing import pack_documents
from erpflow.llm.personal_data import STRICT_KINDS, find_personal_data, train_judge
from erpflow.llm.quality import BASE_POLICY, DEFAULT_POLICY, passes, quality_ledger
from erpflow.llm.repeats import remaining_bytes, repeated_spans
from erpflow.llm.toxicity import score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the default policy for every document."""
    ledger = quality_ledger(read_table(spark, tables_dir, "documents"))
    judged = ledger.withColumns({"base_failed": ~passes(BASE_POLICY), "kept": passes(DEFAULT_POLICY)})
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, number of links and group of near-duplicates for every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links", "group_id")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the covered share of each item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of every document with a checksum of their token ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path or default_tokenizer())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs, _ = align_tokens(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE)
    )
    return docs


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))


def _places(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs.select("doc_id", "text"), train_judge(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind.name) for kind in STRICT_KINDS],
        F.sha2(_places("strict_spans"), 256).alias("base_sha256"),
        _places("personal_spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document and a digest of what it leaves."""
    found = repeated_spans(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(remaining_bytes("content", "spans"), 256).alias("kept_sha256"),
    )
