"""Find and remove long passages that occur more than once in a corpus.

A passage is a string of ``length`` bytes that starts at two places or more, in
one document or in two. Comparing every position of a corpus with every other is
out of the question, so positions meet at anchors:

1. In each window of ``length`` bytes, the short string with the smallest hash is
   the window's anchor. Equal windows have equal anchors at the same place. Neighbouring
   windows mostly share theirs, so there is about one anchor for 170 bytes.
2. Anchors that occur once in the corpus are dropped. Around the others, the bytes of all
   their windows are cut out, and equal cut-outs are counted instead of kept.
3. The cut-outs of one anchor are suffix-sorted to either side of it.
   Neighbours in that order have the longest common extensions; those of ``length`` bytes or
   more are repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpflow.llm.common import cut, text_or_empty
from erpflow.llm.suffixes import HashedBytes

PASSAGE_BYTES = 400
ANCHOR_BYTES = 64

# Windows whose anchors a task looks for at once, the bytes of cut-outs that it sorts at once, and the
# places of one anchor above which its windows are compared by a shuffle instead. A cut-out has less than two passages'
# bytes, so those of one anchor are 16 MB at most, and sorting them takes about 20 times as much.
WINDOWS_AT_ONCE = 1 << 18
SORTED_BYTES = 2 << 20
SORTED_CONTEXTS = 20_000

# The members of nested ranges that are compared at once.
MEMBERS_AT_ONCE = 1 << 17

# The bytes of cut-outs in a batch, and the cut-outs that a task remembers having sent.
CUT_BYTES = 8 << 20
REMEMBERED_CONTEXTS = 200_000

_POSITION = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

SPANS = "array<struct<start: long, end: long>>"


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def anchors(data: bytes, length: int, anchor_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays ``at, first, last, hash``: each anchor and the first and last start of the windows it stands for."""
    windows, reach = len(data) - length + 1, length - anchor_bytes + 1
    for base in range(0, windows, WINDOWS_AT_ONCE):
        n = min(WINDOWS_AT_ONCE, windows - base)
        text = HashedBytes(np.frombuffer(data, np.uint8, n + length - 1, base))
        hashes = _mixed(text.hashes(np.arange(n + reach - 1), anchor_bytes))
        # The smallest hash of every window: minima over 1, 2, 4 ... places; the position breaks ties and tells where.
        least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        at = (np.minimum(least[:n], least[reach - width : reach - width + n]) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        last = np.append(first[1:], n) - 1
        yield at[first] + base, first + base, last + base, hashes[at[first]].view(np.int64)


def _repeated_in(contexts: list[bytes], places: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and from its anchor on each context shares with others of its group; zeros if none.

    Only strings of ``length`` bytes or more count. All of a context's strings hold its anchor, so together they are one
    span. ``places`` are the anchors' places in the contexts and ``groups`` ascending numbers.
    """
    lead, reach = np.zeros(len(contexts), np.int64), np.zeros(len(contexts), np.int64)
    sizes = np.array([len(c) for c in contexts])
    data = np.frombuffer(b"".join(contexts), np.uint8)
    at = sizes.cumsum() - sizes + places
    behind = sizes - places
    hashed = HashedBytes(data)

    rank = np.empty(len(at), np.int64)
    rank[hashed.sort(at, behind, groups)] = np.arange(len(at))
    order = hashed.sort(at, places, groups, backwards=True)
    a, b = order[:-1], order[1:]
    shared = hashed.common(at[a], at[b], np.minimum(places[a], places[b]), backwards=True)
    shared[groups[a] != groups[b]] = -1

    # Ranges of the backward order whose members share so many bytes before the anchor, and no wider range does.
    ranges: list[tuple[int, int, int]] = []
    pending: list[tuple[int, int]] = []
    for i, depth in enumerate([*shared.tolist(), -1]):
        start = i
        while pending and pending[-1][1] > depth:
            start, deeper = pending.pop()
            ranges.append((start, i + 1, deeper))
        if depth >= 0 and (not pending or pending[-1][1] < depth):
            pending.append((start, depth))
    if not ranges:
        return lead, reach
    starts, stops, depths = np.array(ranges).T
    # Ranges in portions, as members of nested ranges stand in each of them.
    portions = np.flatnonzero(np.diff((stops - starts).cumsum() // MEMBERS_AT_ONCE, prepend=-1))
    for low, high in zip(portions, np.append(portions[1:], len(starts)), strict=True):
        counts = stops[low:high] - starts[low:high]
        range_of = np.repeat(np.arange(low, high), counts)
        member = order[np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts) + starts[range_of]]
        by_right = np.lexsort((rank[member], range_of))
        member, range_of = member[by_right], range_of[by_right]
        a, b = member[:-1], member[1:]
        after = hashed.common(at[a], at[b], np.minimum(behind[a], behind[b]))
        before = depths[range_of[:-1]]
        long_enough = (range_of[:-1] == range_of[1:]) & (before + after >= length)

        def grows(k: np.ndarray | int) -> np.ndarray:
            """Whether a match adds to the span of either of its contexts."""
            one, two = a[k], b[k]
            return (before[k] > np.minimum(lead[one], lead[two])) | (after[k] > np.minimum(reach[one], reach[two]))

        found = np.flatnonzero(long_enough)
        for k in found[grows(found)]:
            if not grows(k):
                continue
            pair, back, on = [a[k], b[k]], int(before[k]), int(after[k])
            (one, p), (two, q) = ((contexts[c], int(places[c])) for c in pair)
            if one[p - back : p + on] != two[q - back : q + on]:
                # The hashes collided: what counts is the bytes.
                on = len(commonprefix([one[p:], two[q:]]))
                back = len(commonprefix([one[:p][::-1], two[:q][::-1]]))
            if back + on >= length:
                lead[pair] = np.maximum(lead[pair], back)
                reach[pair] = np.maximum(reach[pair], on)
    return lead, reach


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ascending spans that cover the same bytes and do not touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def repeated_spans(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = PASSAGE_BYTES,
    anchor_bytes: int = ANCHOR_BYTES,
    sorted_contexts: int = SORTED_CONTEXTS,
) -> DataFrame:
    """Every document with ``content`` (its text as UTF-8 bytes) and ``spans``, the byte ranges to remove.

    A byte is in a span if a string of ``length`` bytes covers it that starts
    at another place too, in the same document or elsewhere; copies may overlap. Spans are
    ascending and apart from each other. Every copy is marked, the first one included.

    NULL texts are empty and have no spans, like all texts shorter than ``length``. Rows that repeat
    an id and a text are copies of each other; rows without an id are left out. An empty
    table gives no rows. Other columns are not read.
    """
    if not 0 < anchor_bytes < length:
        raise ValueError("an anchor must be shorter than a passage")
    id_field = T.StructField("id", docs.schema[id_column].dataType)
    key = ["id", "version"]
    # The hash tells apart texts that share an id.
    texts = docs.select(
        F.col(id_column).alias("id"), F.encode(text_or_empty(text_column), "UTF-8").alias("content")
    ).filter("id IS NOT NULL")
    texts = texts.withColumn("version", F.xxhash64("content"))

    def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
        return T.StructType([id_field, *[T.StructField(n, t) for n, t in (("version", T.LongType()), *fields)]])

    long, binary = T.LongType(), T.BinaryType()
    anchor_schema = schema(("at", long), ("first", long), ("last", long), ("anchor", long))
    context_schema = schema(("first", long), ("anchor", long), ("place", long), ("context_id", binary), ("context", binary))
    span_schema = schema(("start", long), ("end", long))

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, found = [], []
            for row, content in enumerate(batch["content"]):
                for columns in anchors(content, length, anchor_bytes):
                    owners.append(np.full(len(columns[0]), row))
                    found.append(columns)
            if found:
                rows = batch[key].iloc[np.concatenate(owners)].reset_index(drop=True)
                for name, parts in zip(("at", "first", "last", "anchor"), zip(*found, strict=True), strict=True):
                    rows[name] = np.concatenate(parts)
                yield rows

    def cut_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        sent: set[bytes] = set()
        size = 0
        for batch in batches:
            for doc, version, content, wanted in batch[[*key, "content", "anchors"]].itertuples(index=False, name=None):
                for a in wanted:
                    context = content[a["first"] : a["last"] + length]
                    place = a["at"] - a["first"]
                    context_id = hashlib.blake2b(context, digest_size=16, salt=place.to_bytes(8, "little")).digest()
                    # A task sends the bytes of equal cut-outs once.
                    new = context_id not in sent
                    if new:
                        sent.add(context_id)
                        size += len(context)
                    rows.append((doc, version, a["first"], a["anchor"], place, context_id, context if new else None))
                if size >= CUT_BYTES:
                    yield pd.DataFrame(rows, columns=context_schema.names)
                    rows, size = [], 0
                    if len(sent) > REMEMBERED_CONTEXTS:
                        sent.clear()
        yield pd.DataFrame(rows, columns=context_schema.names)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """The repeated spans of documents, from all cut-outs of some anchors."""
        code = pd.factorize(rows["context_id"])[0]
        rows = rows.assign(code=code)
        copies = np.bincount(code)
        distinct = rows[rows["context"].notna()].drop_duplicates("code").sort_values(["anchor", "code"])
        spans = [(c, 0, len(t)) for c, t in zip(distinct["code"], distinct["context"], strict=True) if copies[c] > 1]
        several = distinct[distinct.duplicated("anchor", keep=False)]
        if len(several):
            codes, places, groups = several["code"].to_numpy(), several["place"].to_numpy(), pd.factorize(several["anchor"])[0]
            lead, reach = _repeated_in(several["context"].tolist(), places, groups, length)
            shared = (reach + lead > 0) & (copies[codes] == 1)
            spans += zip(codes[shared], (places - lead)[shared], (places + reach)[shared], strict=True)
        joined = rows[[*key, "first", "code"]].merge(pd.DataFrame(spans, columns=["code", "start", "end"]), on="code")
        joined["start"] += joined["first"]
        joined["end"] += joined["first"]
        return joined[span_schema.names]

    def compare_in_portions(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Compare whole anchors, ``SORTED_BYTES`` of cut-outs at a time or one anchor that has more."""
        before = rows["context"].str.len().fillna(0).cumsum()
        portion = before.groupby(rows["anchor"]).transform("min") // SORTED_BYTES
        for _, part in rows.groupby(portion):
            yield compare(part)

    def sort_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch["context"].str.len().sum()
            if size >= SORTED_BYTES:
                rows = pd.concat(held, ignore_index=True)
                # The last anchor may go on in the next batch.
                whole = rows["anchor"] != rows["anchor"].iloc[-1]
                if whole.any():
                    yield from compare_in_portions(rows[whole])
                held = [rows[~whole]]
                size = held[0]["context"].str.len().sum()
        if held:
            yield from compare_in_portions(pd.concat(held, ignore_index=True))

    def cut_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for context_id, context, copies in batch[["context_id", "context", "copies"]].itertuples(index=False, name=None):
                starts = range(len(context) - length + 1)
                windows = [hashlib.blake2b(context[i : i + length], digest_size=16).digest() for i in starts]
                yield pd.DataFrame({"context_id": context_id, "start": starts, "window": windows, "copies": copies})

    found = texts.mapInPandas(find_anchors, anchor_schema)
    counts = cut(found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"))

    def contexts(anchors_of: DataFrame) -> DataFrame:
        """The cut-outs around the given anchors."""
        wanted = found.join(anchors_of.select("anchor"), "anchor").groupBy(key)
        listed = wanted.agg(F.collect_set(F.struct("at", "first", "last", "anchor")).alias("anchors"))
        return texts.join(listed, key).select(*key, "content", "anchors").mapInPandas(cut_contexts, context_schema)

    few = contexts(counts.filter(F.col("n") <= sorted_contexts))
    sorted_spans = few.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(sort_contexts, span_schema)

    # Anchors of very many places are not gathered: each of their windows meets its equals by a shuffle of its own.
    crowded = counts.filter(F.col("n") > sorted_contexts)
    spans = sorted_spans
    if not crowded.isEmpty():
        many = contexts(crowded)
        distinct = many.groupBy("context_id").agg(
            F.first("context", ignorenulls=True).alias("context"), F.count("*").alias("copies")
        )
        windows = distinct.mapInPandas(cut_windows, "context_id binary, start long, window binary, copies long")
        common = windows.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1")
        repeated = windows.join(common, "window").groupBy("context_id").agg(F.collect_set("start").alias("starts"))
        placed = many.select(*key, "first", "context_id").join(repeated, "context_id")
        starts = placed.select(*key, F.explode(F.transform("starts", lambda s: s + F.col("first"))).alias("start"))
        spans = spans.union(starts.withColumn("end", F.col("start") + length))
    by_document = spans.groupBy(key).agg(F.collect_set(F.struct("start", "end")).alias("found"))

    @F.pandas_udf(T.ArrayType(T.StructType([T.StructField("start", long), T.StructField("end", long)])))
    def merge(column: pd.Series) -> pd.Series:
        merged = [merged_spans([(s["start"], s["end"]) for s in spans]) if spans is not None else [] for spans in column]
        return pd.Series([[{"start": a, "end": b} for a, b in spans] for spans in merged])

    return texts.join(by_document, key, "left").select(F.col("id").alias(id_column), "content", merge("found").alias("spans"))


def remaining_bytes(content: str, spans: str) -> Column:
    """Each document's bytes without its repeated passages, given as ascending spans.

    Whole texts stay in Spark's own rows: batches of them in Python would take several times their size.
    """
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col(f"{spans}.end"))
    ends = F.concat(F.col(f"{spans}.start"), F.array(F.octet_length(content).cast("long")))
    # Only text can be joined in one go, so the pieces are joined as hexadecimal digits.
    pieces = F.zip_with(starts, ends, lambda a, b: F.hex(F.substring(content, (a + 1).cast("int"), (b - a).cast("int"))))
    return F.when(F.size(spans) == 0, F.col(content)).otherwise(F.unhex(F.array_join(pieces, "")))
