"""Which tokens of two tokenizers stand for the same bytes, and in how many documents.

Where tokens of both tokenizers end at the same byte, a text is cut into groups;
within a group every token of one is linked with every token of the other. How
many documents hold a linked pair is counted by an inverted index:

1. A task works through its documents in blocks. For each pair it keeps a bitmap with one
   bit for each document of the block, and further bitmaps, the planes, with the
   binary digits of how often a document links the pair more than once. Only bytes
   with a bit in them are stored.
2. The bits of a pair are counted in every block and added up over the corpus.
3. The counts go back along the bitmaps to the documents that they belong to.

A block is bounded in bytes, so a pair that stands in every document is no larger in any task
than another one.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from erpflow.llm.common import text_or_empty
from erpflow.sources.warehouse import checkpoint_dir

# A block ends with the document that brings it to so many characters or documents; a place in a
# bitmap is a byte's 16-bit number.
BLOCK_CHARS = 8 << 20
BLOCK_DOCS = 1 << 19

# Segments that a process remembers from one block to the next. It keeps the first it meets, as they are the frequent ones.
REMEMBERED_SEGMENTS = 250_000

# White space and what follows it, up to the next blank or line break behind another character.
# No token of either tokenizer crosses such a place, so segments can be encoded one by one.
SEGMENT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")

# A text that is encoded the same by segments as whole only where that holds.
SAMPLE = " It's  a\ttest,\r\n\n of  12 Über-words;\r\n あ　い <|endoftext|></s>  "

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece tokenizer (B) and the bytes of their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level_path)
        self._a.encode_special_tokens = True
        letters = byte_level_letters()
        self._letters = {b: letter for letter, b in letters.items()}
        self.a_bytes = {
            i: bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()
            for entry, i in self._a.get_vocab().items()
        }
        self._b = SentencePieceProcessor(model_file=piece_path)
        self._blank = self._b.piece_to_id("▁")
        self._a_model = self._a.model
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))
        ]
        by_segment = [self.encode(s) for s in SEGMENT.findall(" " + SAMPLE)]
        expected = self._a.encode(" " + SAMPLE, add_special_tokens=False).ids, self._b.encode(SAMPLE)
        crossing = [b for b in self.b_bytes if re.search(rb"[^ \n][ \n]|[ \n]\n", b)]
        if crossing or tuple(sum((s[k] for s in by_segment), []) for k in (0, 1)) != expected:
            raise ValueError(f"{byte_level_path} and {piece_path} do not encode texts segment by segment")
        self._a_sizes = {i: len(b) for i, b in self.a_bytes.items()}
        self._b_sizes = [len(b) for b in self.b_bytes]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers for a segment, which begins with a blank or a line break."""
        if text[1:].isalpha() and text[0] == " ":
            # One word is not split any further: the tokenizer's model alone is much faster.
            letters = text.encode("utf-8").decode("latin-1").translate(self._letters)
            a_ids = [token.id for token in self._a_model.tokenize(letters)]
        else:
            a_ids = self._a.encode(text, add_special_tokens=False).ids
        # B puts a blank in front. It takes the place of the segment's own, or is a token by itself before a line break.
        if text == " ":
            return a_ids, [self._blank]
        return a_ids, self._b.encode(text[1:]) if text[0] == " " else self._b.encode(text)[1:]

    def groups(self, text: str) -> list[tuple[list[int], list[int]]] | None:
        """The ids of both between the places where tokens of both end; None if either doesn't give back the text."""
        a_ids, b_ids = self.encode(text)
        content = text.encode("utf-8")
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != content:
            return None
        if b"".join(map(self.b_bytes.__getitem__, b_ids)) != content:
            return None
        a_sizes, b_sizes = self._a_sizes, self._b_sizes
        found, i, j = [], 0, 0
        while i < len(a_ids):
            first_a, first_b = i, j
            # How many bytes A is ahead of B.
            ahead = a_sizes[a_ids[i]] - b_sizes[b_ids[j]]
            i, j = i + 1, j + 1
            while ahead:
                if ahead < 0:
                    ahead += a_sizes[a_ids[i]]
                    i += 1
                else:
                    ahead -= b_sizes[b_ids[j]]
                    j += 1
            found.append((a_ids[first_a:i], b_ids[first_b:j]))
        return found


class Segments(dict[str, int]):
    """Aligned segments by number, found when first asked for, with their links in flat arrays."""

    def __init__(self, tokenizers: TokenizerPair):
        super().__init__()
        self._tokenizers = tokenizers
        self.shown: list[bytes] = []
        self.counts = array("q")
        self.pairs: dict[int, int] = {}
        self.link_pairs, self.link_times, self.link_ends = array("q"), array("q"), array("q", [0])

    def forget(self, kept: int) -> None:
        """Forget all segments but the first ``kept``."""
        while len(self) > kept:
            self.popitem()
        del self.shown[kept:], self.counts[len(COUNTS) * kept :], self.link_ends[kept + 1 :]
        del self.link_pairs[self.link_ends[-1] :], self.link_times[self.link_ends[-1] :]
        n_pairs = max(self.link_pairs, default=-1) + 1
        while len(self.pairs) > n_pairs:
            self.pairs.popitem()

    def __missing__(self, segment: str) -> int:
        groups = self._tokenizers.groups(segment)
        links: dict[int, int] = {}
        shown = []
        n_a = n_b = n_links = 0
        for a_ids, b_ids in groups or ():
            n_a += len(a_ids)
            n_b += len(b_ids)
            n_links += len(a_ids) * len(b_ids)
            if len(a_ids) == len(b_ids) == 1:
                pair = a_ids[0] << 32 | b_ids[0]
                links[pair] = links.get(pair, 0) + 1
                shown.append(f"{a_ids[0]}|{b_ids[0]}")
                continue
            b_times = Counter(b_ids).items()
            for a, times in Counter(a_ids).items():
                for b, more in b_times:
                    pair = a << 32 | b
                    links[pair] = links.get(pair, 0) + times * more
            shown.append(f"{','.join(map(str, a_ids))}|{','.join(map(str, b_ids))}")
        for pair in links:
            self.link_pairs.append(self.pairs.setdefault(pair, len(self.pairs)))
        self.link_times.extend(links.values())
        self.link_ends.append(len(self.link_pairs))
        self.counts.extend((-1, 0, 0, 0) if groups is None else (n_a, n_b, len(groups), n_links))
        self.shown.append(";".join(shown).encode())
        self[segment] = number = len(self.shown) - 1
        return number


@lru_cache(maxsize=1)
def _segments(byte_level_path: str, piece_path: str) -> Segments:
    """The segments that this Python process knows, kept from one task to the next."""
    return Segments(TokenizerPair(byte_level_path, piece_path))


def _bitmaps(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """``pairs, ends, places, bits, ones`` of the bitmaps of documents per pair, from entries sorted by both."""
    places = docs >> 3
    byte_starts = np.flatnonzero(np.append(True, (np.diff(pairs) != 0) | (np.diff(places) != 0)))
    bits = np.bitwise_or.reduceat(np.left_shift(1, docs & 7), byte_starts).astype(np.uint8)
    owners = pairs[byte_starts]
    starts = np.flatnonzero(np.append(True, np.diff(owners) != 0))
    ones = np.add.reduceat(np.bitwise_count(bits).astype(np.int64), starts)
    return owners[starts], np.append(starts, len(bits)), places[byte_starts].astype("<u2"), bits, ones


def _binaries(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    """One binary value for each stretch of an array."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _postings(segments: Segments, docs: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, ...]]]:
    """``plane, pair numbers, bitmaps`` of a block, whose documents are given as their segments' numbers."""
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    if not sizes.sum():
        return
    seen, times = np.unique(
        np.repeat(np.arange(len(docs)), sizes) * len(segments.shown) + np.concatenate(docs), return_counts=True
    )
    owners, numbers = np.divmod(seen, len(segments.shown))
    ends = np.frombuffer(segments.link_ends, np.int64)
    runs = ends[numbers + 1] - ends[numbers]
    links = np.repeat(ends[numbers + 1] - runs.cumsum(), runs) + np.arange(runs.sum())
    keys = np.frombuffer(segments.link_pairs, np.int64)[links] * len(docs) + np.repeat(owners, runs)
    times = np.frombuffer(segments.link_times, np.int64)[links] * np.repeat(times, runs)
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.append(True, np.diff(keys) != 0))
    pairs, owners = np.divmod(keys[starts], len(docs))
    further = np.add.reduceat(times, starts) - 1
    yield 0, _bitmaps(pairs, owners)
    plane = 1
    while further.any():
        odd = (further & 1).astype(bool)
        if odd.any():
            yield plane, _bitmaps(pairs[odd], owners[odd])
        further >>= 1
        plane += 1


def _index_schema(id_type: T.DataType) -> T.StructType:
    fields = [
        ("posting", T.BooleanType()),
        ("block", T.LongType()),
        ("id", id_type),
        ("place", T.IntegerType()),
        *[(name, T.LongType()) for name in COUNTS],
        ("groups_sha256", T.StringType()),
        ("a", T.IntegerType()),
        ("b", T.IntegerType()),
        ("plane", T.IntegerType()),
        ("ones", T.LongType()),
        ("places", T.BinaryType()),
        ("bits", T.BinaryType()),
    ]
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


def _index(texts: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Rows of two kinds: the documents of every block, and the bitmaps of the pairs in it (``posting``)."""
    schema = _index_schema(texts.schema["id"].dataType)

    def batch_of(n: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        out = to_arrow_schema(schema)
        return pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in out], schema=out
        )

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = _segments(byte_level_path, piece_path)
        block = TaskContext.get().partitionId() << 32
        ids: list = []
        docs: list[np.ndarray] = []
        digests: list[str] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            n = len(docs)
            counts = np.frombuffer(segments.counts, np.int64).reshape(-1, len(COUNTS)) if segments else None
            totals = np.array([counts[d].sum(axis=0) if len(d) else [0] * len(COUNTS) for d in docs], np.int64)
            yield batch_of(
                n,
                {
                    "posting": pa.array([False] * n),
                    "block": pa.array(np.full(n, block)),
                    "id": pa.array(ids, batch_type),
                    "place": pa.array(np.arange(n)),
                    "groups_sha256": pa.array(digests),
                }
                | {name: pa.array(totals[:, k]) for k, name in enumerate(COUNTS)},
            )
            names = np.fromiter(segments.pairs, np.int64, len(segments.pairs))
            for plane, (pairs, ends, places, bits, ones) in _postings(segments, docs):
                k = len(pairs)
                yield batch_of(
                    k,
                    {
                        "posting": pa.array([True] * k),
                        "block": pa.array(np.full(k, block)),
                        "a": pa.array(names[pairs] >> 32),
                        "b": pa.array(names[pairs] & 0xFFFFFFFF),
                        "plane": pa.array(np.full(k, plane)),
                        "ones": pa.array(ones),
                        "places": _binaries(ends, places),
                        "bits": _binaries(ends, bits),
                    },
                )

        for batch in batches:
            batch_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                numbers = [segments[s] for s in SEGMENT.findall(" " + text)] if text else []
                if any(segments.counts[len(COUNTS) * k] < 0 for k in set(numbers)):
                    numbers = []
                ids.append(doc_id)
                docs.append(np.array(numbers, np.int64))
                digest = hashlib.sha256(b";".join([segments.shown[k] for k in numbers]))
                digests.append(digest.hexdigest() if numbers else "")
                held += len(text)
                if held >= BLOCK_CHARS or len(docs) >= BLOCK_DOCS:
                    yield from flush()
                    ids, docs, digests, held = [], [], [], 0
                    block += 1
                    segments.forget(REMEMBERED_SEGMENTS)
        if docs:
            yield from flush()
            segments.forget(REMEMBERED_SEGMENTS)

    return texts.mapInArrow(index, schema)


def _scored(docs: pa.Table, postings: pa.Table, schema: pa.Schema) -> pa.Table:
    """The documents of a block with the scores that its bitmaps lead to them."""
    docs = docs.combine_chunks()
    n_best, count_sum = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    at = np.argsort(docs["place"].to_numpy())
    for part in postings.to_batches():
        sizes = np.fromiter((len(b.as_buffer()) for b in part["bits"]), np.int64, len(part))
        places = np.frombuffer(b"".join(part["places"].to_pylist()), "<u2").astype(np.int64)
        bits = np.frombuffer(b"".join(part["bits"].to_pylist()), np.uint8)
        times = np.left_shift(1, np.maximum(part["plane"].to_numpy().astype(np.int64) - 1, 0))
        counts = np.repeat(times * part["count"].to_numpy(), sizes)
        best = np.repeat(times * part["best"].to_numpy(zero_copy_only=False), sizes)
        for bit in range(8):
            set_here = np.flatnonzero(bits & (1 << bit))
            owners = places[set_here] * 8 + bit
            np.add.at(count_sum, owners, counts[set_here])
            np.add.at(n_best, owners, best[set_here])
    columns = {name: docs[name].take(pa.array(at)) for name in ("id", *COUNTS, "groups_sha256")}
    columns |= {"n_best": pa.array(n_best), "count_sum": pa.array(count_sum)}
    return pa.table([columns[f.name] for f in schema], schema=schema)


def align_tokens(
    docs: DataFrame,
    byte_level_path: str,
    piece_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The documents and the linked pairs of a corpus under two tokenizers, A and B.

    Documents: ``id, n_a, n_b, n_groups, n_links`` (tokens of each, groups, links), ``n_best`` (links whose
    pair stands in as many documents as any pair of its A token), ``count_sum`` (documents of the pair, added up over the links)
    and ``groups_sha256``, a digest of all groups. Pairs: ``a, b, count`` (documents) and ``links``.

    Both tokenizers read the text with one blank in front, and special tokens as plain text. A NULL or
    empty text, or one that either tokenizer does not give back byte by byte,
    has no tokens: zeros and an empty digest. Rows with a repeated or NULL id are documents of their own.
    Other columns are not read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    folder = f"{checkpoint_dir(spark)}/alignment-{uuid.uuid4().hex}"
    schema = _index_schema(texts.schema["id"].dataType)
    _index(texts, byte_level_path, piece_path).write.partitionBy("posting").parquet(folder)
    postings = spark.read.schema(schema).parquet(folder).filter("posting").select("block", "a", "b", "plane", "ones", "places", "bits")

    times = F.when(F.col("plane") > 1, F.expr("shiftleft(1L, plane - 1)")).otherwise(F.lit(1))
    pairs = postings.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("ones"))).alias("count"), F.sum(F.col("ones") * times).alias("links")
    )
    highest = pairs.groupBy("a").agg(F.max("count").alias("highest"))
    scores = pairs.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    returned = postings.join(scores, ["a", "b"]).select("block", "plane", "places", "bits", "count", "best")

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    types = {f.name: f.dataType for f in schema}
    out = T.StructType([T.StructField(name, types.get(name, T.LongType())) for name in names])
    out_arrow = to_arrow_schema(out)

    def score(block_docs: pa.Table, block_postings: pa.Table) -> pa.Table:
        return _scored(block_docs, block_postings, out_arrow)

    held = spark.read.schema(schema).parquet(folder).filter("NOT posting").select("block", "id", "place", *COUNTS, "groups_sha256")
    scored = held.groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(score, out)
    return scored.withColumnRenamed("id", id_column), pairs
