"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Three steps keep the work in proportion to the input however many copies a text
has:

1. Documents with the same set of n-grams form a class, and one stands for all.
2. The minima of many hash functions over a set, its MinHash, agree between two
   sets with the probability of their similarity. Classes that agree in a whole band of
   minima meet by a shuffle on the band's hash, where each is linked with the
   smallest class only. The number of bands and their rows follow from the recall that is
   asked for.
3. Classes that are linked so, directly or through others, are compared on their full sets. Large
   collections are cut into blocks, and every pair of blocks is a task of its own.
   A task returns how many links each class has and which classes hang together, never
   the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from erpflow.llm.common import cut, text_or_empty
from erpflow.llm.components import connected_groups

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
MAX_HASHES = 128

# What one side of a comparison task holds at most: n-grams (8 bytes each) and classes.
BLOCK_GRAMS = 1_000_000
BLOCK_CLASSES = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_shape(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find pairs of at least ``similarity`` with probability ``recall``.

    The longest bands that keep to ``max_hashes`` are taken, as they bring the
    fewest pairs below the similarity together.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        agree = similarity**rows
        bands = 1 if agree >= 1 else max(1, math.ceil(math.log(1 - recall) / math.log1p(-agree)))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hashes do not reach a recall of {recall} at {similarity}")
    return best


def ngram_hashes(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams, lower-cased.

    A text of fewer words is one n-gram as a whole; one without words has none.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = min(words, len(tokens))
    grams = np.zeros(len(tokens) - n + 1, np.uint64)
    for k in range(n):
        grams = (grams ^ hashes[k : k + len(grams)]) * _MIX
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _minhash(grams: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over the n-grams."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 4096):
        part = low[start : start + 4096]
        np.minimum(least, (factors[:, None] * part + offsets[:, None]).min(axis=1), out=least)
    return least


def _signatures(texts: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``id, text_hash, set_id, n_grams, bands`` for every row of ``id, text_hash, text``; ``set_id`` is NULL without n-grams."""
    schema = T.StructType(
        [
            T.StructField("id", texts.schema["id"].dataType),
            T.StructField("text_hash", T.LongType()),
            T.StructField("set_id", T.BinaryType()),
            T.StructField("n_grams", T.LongType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_schema = to_arrow_schema(schema)
        random = np.random.default_rng(7)
        factors = random.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        offsets = random.integers(0, 2**32, bands * rows, np.uint32)
        for batch in batches:
            set_ids, sizes, signed = [], [], []
            for text in batch.column(2):
                grams = ngram_hashes(text.as_py(), words)
                sizes.append(len(grams))
                if not len(grams):
                    set_ids.append(None)
                    signed.append(None)
                    continue
                minima = _minhash(grams, factors, offsets).astype(np.uint64).reshape(bands, rows)
                band = np.zeros(bands, np.uint64)
                for r in range(rows):
                    band = (band ^ minima[:, r]) * _MIX
                    band ^= band >> np.uint64(31)
                set_ids.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                signed.append(band.view(np.int64))
            made = [pa.array(c, out_schema.field(i).type) for i, c in enumerate((set_ids, sizes, signed), 2)]
            columns = [batch.column(0).cast(out_schema.field(0).type), batch.column(1), *made]
            yield pa.RecordBatch.from_arrays(columns, schema=out_schema)

    return texts.select("id", "text_hash", "text").mapInArrow(sign, schema)


def _compare(left: list[np.ndarray], right: list[np.ndarray] | None, similarity: float) -> Iterator[np.ndarray]:
    """For each set on the left, the places of the sets on the right that are similar (itself not among them)."""
    others = left if right is None else right
    sizes = np.array([len(g) for g in others])
    owners = np.repeat(np.arange(len(others)), sizes)
    grams = np.concatenate(others)
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    for i, own in enumerate(left):
        first, last = np.searchsorted(grams, own, "left"), np.searchsorted(grams, own, "right")
        runs = last - first
        at = np.repeat(last - runs.cumsum(), runs) + np.arange(runs.sum())
        shared = np.bincount(owners[at], minlength=len(others))
        similar = shared >= similarity * (len(own) + sizes - shared) - 1e-9
        if right is None:
            similar[i] = False
        yield np.flatnonzero(similar)


def _verified_links(members: DataFrame, similarity: float, words: int) -> DataFrame:
    """``a, links, b``: documents that a class is similar to, by task, and a class it hangs together with.

    ``members``: ``set_id, copies, n_grams, group_id, text``. The similar classes of a task that
    hang together all name the same of them as ``b``.
    """
    schema = "a binary, links long, b binary"

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low = (group["block"] == group["low"]).to_numpy()
        one = group["low"].iloc[0] == group["high"].iloc[0]
        if not one and (low.all() or not low.any()):
            # One of the two blocks is empty; the other is compared with itself by a task of its own.
            return pd.DataFrame({"a": group["set_id"][:0], "links": group["copies"][:0], "b": group["set_id"][:0]})
        order = np.argsort(~low, kind="stable")
        ids, copies = group["set_id"].to_numpy()[order], group["copies"].to_numpy()[order]
        sets = [ngram_hashes(t, words) for t in group["text"].to_numpy()[order]]
        n_low = int(low.sum())
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        pairs = _compare(sets, None, similarity) if one else _compare(sets[:n_low], sets[n_low:], similarity)
        for i, similar in enumerate(pairs):
            if not len(similar):
                continue
            similar = similar if one else similar + n_low
            links[i] += copies[similar].sum()
            if not one:
                links[similar] += copies[i]
            joined = np.unique(np.append(root[similar], root[i]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        linked = links > 0
        return pd.DataFrame({"a": ids[linked], "links": links[linked], "b": ids[root[linked]]})

    # A collection has as many blocks as its n-grams or classes need; a class goes to all pairs that hold its block.
    blocks = F.greatest(
        F.ceil(F.sum("n_grams") / F.lit(BLOCK_GRAMS)), F.ceil(F.count("*") / F.lit(BLOCK_CLASSES)), F.lit(1)
    )
    sizes = members.groupBy("group_id").agg(blocks.cast("int").alias("blocks"), F.count("*").alias("classes"))
    placed = (
        members.join(sizes.filter("classes > 1").hint("merge"), "group_id")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    columns = ["group_id", "low", "high", "block", "set_id", "copies", "text"]
    return placed.select(columns).groupBy("group_id", "low", "high").applyInPandas(compare, schema)


def near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: ``id, class_id, n_links, group_id, text_hash, stands_for_group``.

    ``class_id`` is the smallest id with the same set of word n-grams, ``n_links``
    the number of other documents whose sets are at least ``similarity`` alike,
    copies included, and ``group_id`` the smallest id that is linked with the
    document directly or through others. A document without links has its own id in both.
    ``stands_for_group`` is true for one text of each group, that of the smallest id.

    NULL texts are empty. Texts without words are not alike. Rows that repeat an id with the
    same text are copies of each other. Different texts under one id are documents of their own, which ``text_hash``
    (the 64-bit xxHash of the text) tells apart. Rows without an id are left out. An empty table gives no rows.
    Only the id and the text are read, so other columns cannot clash.
    """
    bands, rows = band_shape(similarity, recall)
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")).filter("id IS NOT NULL")
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    signed = cut(_signatures(texts, words, bands, rows))

    classes = cut(
        signed.filter("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(
            F.min(F.struct("id", "text_hash")).alias("first"),
            F.count("*").alias("copies"),
            F.first("n_grams").alias("n_grams"),
            F.first("bands").alias("bands"),
        )
    )
    # Classes can be as many as texts, so their joins are told to merge: none gathers a side on Spark's driver.
    # The class of the smallest id is often the same in many bands, so few links remain.
    keys = classes.select(F.struct("first.id", "set_id").alias("class"), F.posexplode("bands").alias("band", "hash"))
    shared = keys.groupBy("band", "hash").agg(F.min("class").alias("b"), F.max("class").alias("__last")).filter("b != __last")
    met = keys.join(shared.drop("__last").hint("merge"), ["band", "hash"])
    collections = connected_groups(met.select(F.col("class.set_id").alias("a"), F.col("b.set_id").alias("b")))
    candidates = collections.withColumnRenamed("node", "set_id").join(classes.drop("bands").hint("merge"), "set_id")
    # One text for each class.
    members = (
        cut(candidates.select("set_id", "copies", "n_grams", "group_id", "first.id", "first.text_hash"))
        .join(texts.hint("merge"), ["id", "text_hash"])
        .dropDuplicates(["id", "text_hash"])
    )

    verified = cut(_verified_links(members, similarity, words))
    links = verified.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    groups = connected_groups(verified.select("a", "b")).withColumnRenamed("node", "set_id")
    firsts = groups.join(classes.select("set_id", "first").hint("merge"), "set_id")
    leaders = firsts.groupBy("group_id").agg(F.min("first").alias("leader"))
    led = groups.join(leaders.hint("merge"), "group_id").select("set_id", "leader")

    found = classes.select("set_id", "first", "copies").join(links.hint("merge"), "set_id", "left")
    found = found.join(led.hint("merge"), "set_id", "left")
    leader = F.coalesce("leader", "first")
    return signed.select("id", "text_hash", "set_id").join(found.hint("merge"), "set_id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("first.id", "id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce(leader["id"], "id").alias("group_id"),
        "text_hash",
        F.coalesce((leader["id"] == F.col("id")) & (leader["text_hash"] == F.col("text_hash")), F.lit(True)).alias(
            "stands_for_group"
        ),
    )
