"""Find documents that hold benchmark items, also when their passages are reordered.

Documents and items meet by a join on the hashes of short word runs, the seeds.
Each pair that shares enough of them is tiled: the longest run of words that
both have and no earlier tile uses is marked, again and again. What share of an
item the tiles cover does not depend on the order in which its passages stand.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpflow.llm.common import cut, text_or_empty
from erpflow.operators.sizing import broadcast_if_small

SEED_WORDS = 5
COVERAGE = 0.5

# Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"

_BASE = 1_000_003
_MODULUS = (1 << 61) - 1

TILES = T.ArrayType(
    T.StructType(
        [
            T.StructField("doc_start", T.LongType()),
            T.StructField("item_start", T.LongType()),
            T.StructField("length", T.LongType()),
        ]
    )
)


def _unmarked_windows(marked: list[bool], length: int) -> list[int]:
    """Starts of the windows of ``length`` words without a marked one."""
    starts, run = [], 0
    for i, taken in enumerate(marked):
        run = 0 if taken else run + 1
        if run >= length:
            starts.append(i - length + 1)
    return starts


def _rolling_hashes(words: list[int], starts: list[int], length: int) -> list[int]:
    """Karp-Rabin hashes of the windows at the given ascending starts."""
    lead = pow(_BASE, length - 1, _MODULUS)
    hashes: list[int] = []
    value, previous = 0, None
    for start in starts:
        if previous is not None and start == previous + 1:
            value = ((value - words[previous] * lead) * _BASE + words[start + length - 1]) % _MODULUS
        else:
            value = 0
            for word in words[start : start + length]:
                value = (value * _BASE + word) % _MODULUS
        hashes.append(value)
        previous = start
    return hashes


def greedy_tiles(doc: list[str], item: list[str], shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping common word runs ``(doc_start, item_start, length)``, longest first.

    Running Karp-Rabin greedy string tiling: windows of a search length are
    compared by rolling hashes and equal ones are extended word by word. The
    search length halves until it is ``shortest``; if a much longer run turns up, the
    search starts again from that length, so that longer runs are always marked first.
    """
    numbers: dict[str, int] = {}
    for word in item:
        numbers.setdefault(word, len(numbers) + 1)
    b = [numbers[w] for w in item]
    a = [numbers.get(w, 0) for w in doc]
    marked_a, marked_b = [n == 0 for n in a], [False] * len(b)
    tiles: list[tuple[int, int, int]] = []
    length = max(shortest, min(len(b), 32))
    while True:
        places = defaultdict(list)
        starts_b = _unmarked_windows(marked_b, length)
        for start, value in zip(starts_b, _rolling_hashes(b, starts_b, length), strict=True):
            places[value].append(start)
        starts_a = _unmarked_windows(marked_a, length)
        matches = []
        for i, value in zip(starts_a, _rolling_hashes(a, starts_a, length), strict=True):
            for j in places.get(value, ()):
                # A run that could begin one word earlier was found there.
                if i and j and not marked_a[i - 1] and not marked_b[j - 1] and a[i - 1] == b[j - 1]:
                    continue
                k = 0
                while (
                    i + k < len(a)
                    and j + k < len(b)
                    and a[i + k] == b[j + k]
                    and not marked_a[i + k]
                    and not marked_b[j + k]
                ):
                    k += 1
                if k >= length:
                    matches.append((k, i, j))
        longest = max(matches, default=(0, 0, 0))[0]
        if longest > 2 * length:
            length = longest
            continue
        clipped = False
        for k, i, j in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if any(marked_a[i : i + k]) or any(marked_b[j : j + k]):
                clipped = True
                continue
            marked_a[i : i + k] = [True] * k
            marked_b[j : j + k] = [True] * k
            tiles.append((i, j, k))
        if clipped:
            continue
        if length == shortest:
            return tiles
        length = max(shortest, length // 2)


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces, every character is a word."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.filter(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _seeds(words: str, length: int) -> Column:
    """The hash of every run of ``length`` words, in order."""
    hashed = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, length)]))
    return F.slice(hashed, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    seed_words: int = SEED_WORDS,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it covers: ``id, item_id, item_words, covered_words, coverage, tiles``.

    A pair is returned if common runs of at least ``seed_words`` words cover the
    share ``coverage`` of the item. ``tiles`` places them in words of letters and
    digits, lower-cased. Each character of a script without spaces, such as Chinese, counts as a word.

    NULL and empty texts match nothing, and neither do items of fewer than
    ``seed_words`` words, which ordinary text holds by chance. Items with the same id and
    text count once; rows without an id are left out. An empty table gives no rows.
    """
    items = (
        benchmark.select(F.col(item_column).alias("item"), text_or_empty(item_text_column).alias("__text"))
        .filter("item IS NOT NULL")
        .distinct()
        .withColumn("item_words", _words(F.col("__text")))
        .filter(F.size("item_words") >= seed_words)
        .select("item", "item_words")
    )
    item_seeds = items.select(
        "item", F.size("item_words").alias("n"), F.posexplode(_seeds("item_words", seed_words)).alias("at", "seed")
    )
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("__text")).filter("id IS NOT NULL")
    doc_seeds = texts.withColumn("__words", _words(F.col("__text"))).select(
        "id", F.explode(_seeds("__words", seed_words)).alias("seed")
    )
    # Tiles as short as a seed cover the most words for the seeds they share: one seed for seed_words words.
    needed = F.ceil(F.lit(coverage) * F.col("n") / F.lit(seed_words))
    pairs = cut(
        doc_seeds.join(broadcast_if_small(item_seeds), "seed")
        .groupBy("id", "item")
        .agg(F.count_distinct("at").alias("shared"), F.first("n").alias("n"))
        .filter(F.col("shared") >= needed)
        .select("id", "item")
    )

    @F.pandas_udf(TILES)
    def tile(doc_words: pd.Series, item_words: pd.Series) -> pd.Series:
        pairs_of_words = zip(doc_words, item_words, strict=True)
        return pd.Series(
            [
                [dict(zip(("doc_start", "item_start", "length"), t, strict=True)) for t in greedy_tiles(list(d), list(i), seed_words)]
                for d, i in pairs_of_words
            ]
        )

    compared = (
        texts.join(broadcast_if_small(pairs), "id")
        .join(items, "item")
        .select("id", "item", F.size("item_words").alias("n"), tile(_words(F.col("__text")), "item_words").alias("tiles"))
    )
    covered = F.aggregate("tiles", F.lit(0).cast("long"), lambda total, t: total + t["length"])
    return (
        compared.withColumn("covered_words", covered)
        .filter(F.col("covered_words") >= F.lit(coverage) * F.col("n"))
        .select(
            F.col("id").alias(id_column),
            F.col("item").alias(item_column),
            F.col("n").cast("long").alias("item_words"),
            "covered_words",
            (F.col("covered_words") / F.col("n")).alias("coverage"),
            "tiles",
        )
    )
