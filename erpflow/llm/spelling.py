"""Spelling variants: words of a corpus that differ by one letter, and the common form of each.

All words are entered in two tries, one forwards and one backwards, and every
node has a number. A word without its letter at place i is then the pair of the
prefix node before i and the suffix node behind it, and a word that is only split at i is
such a pair as well. Words with a pair in common differ by exactly one letter:

* two words that both skip a letter there differ in that letter;
* where one skips a letter and the other is only split, the letter is inserted or deleted.

At most one word for each letter of the alphabet can have the same pair, so no group of words
grows with the corpus.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.llm.common import cut, text_or_empty

MIN_LENGTH = 6
MIN_OCCURRENCES = 5
FORM_RATIO = 5

# Distinct words that a task counts before it passes its counts on.
COUNTED_WORDS = 200_000

# Latin-1 bytes: A-Z to lower case, a-z and U+00C0 to U+00FF as they are, all else to blanks.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def latin_words(text: str) -> list[bytes]:
    """The runs of Latin letters of a text in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(
    docs: DataFrame,
    *,
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in whole texts, A-Z in lower case.

    Tasks add up their own counts first, so a very frequent word costs one row a
    task. NULL and empty texts have no words; repeated rows count each time.
    Other columns are not read. An empty table gives no rows.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            found = [(word.decode("latin-1"), n) for word, n in seen.items() if len(word) >= min_length]
            seen.clear()
            words, counts = zip(*found, strict=True) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(latin_words(text.as_py()))
                if len(seen) >= COUNTED_WORDS:
                    yield flush()
        yield flush()

    counted = docs.select(text_or_empty(text_column)).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_occurrences)


def _node_digests(word: str) -> list[bytes]:
    """A digest for each beginning of the word but the empty one."""
    digest, out = hashlib.blake2b(digest_size=16), []
    for letter in word:
        digest.update(letter.encode("utf-8", "surrogatepass"))
        out.append(digest.digest())
    return out


def _numbered_words(words: DataFrame) -> DataFrame:
    """``id, word, heads, tails``: the numbers of the trie nodes that each word passes, from the root (0) on.

    Digests of beginnings only bring equal nodes together; a node is known by its number from then on.
    """

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, backwards, depths, digests = [], [], [], []
            for word_id, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for back, letters in ((False, word), (True, word[::-1])):
                    found = _node_digests(letters)
                    ids += [word_id] * len(found)
                    backwards += [back] * len(found)
                    depths += range(1, len(found) + 1)
                    digests += found
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(backwards, pa.bool_()),
                    pa.array(depths, pa.int32()),
                    pa.array(digests, pa.binary()),
                ],
                ["id", "back", "depth", "digest"],
            )

    passed = words.select("id", "word").mapInArrow(walk, "id long, back boolean, depth int, digest binary")
    nodes = cut(passed.select("back", "digest").distinct().withColumn("node", F.monotonically_increasing_id() + 1))
    step = F.struct("depth", "node")

    def path(back: bool):
        steps = F.array_sort(F.collect_list(F.when(F.col("back") == back, step)))
        return F.transform(steps, lambda s: s["node"])

    paths = passed.join(nodes, ["back", "digest"]).groupBy("id").agg(path(False).alias("heads"), path(True).alias("tails"))
    root = F.array(F.lit(0).cast("long"))
    below = {name: F.concat(root, F.coalesce(name, F.array().cast("array<long>"))) for name in ("heads", "tails")}
    return words.select("id", "word").join(paths, "id", "left").withColumns(below)


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, nearest``: number of words that differ from each word by one letter, and the least ``id`` of them.

    ``words``: distinct ``word`` with a distinct long ``id``. Words without a near word are absent.
    """
    length = F.size("heads") - 1
    # Without either of two equal neighbours a word is the same, so only the first of them stands for the deletion.
    pairs = (
        _numbered_words(words)
        .select("id", "heads", "tails", "word", length.alias("length"), F.explode(F.sequence(F.lit(0), length)).alias("at"))
        .withColumns(
            {
                "head": F.col("heads")[F.col("at")],
                "first": (F.col("at") == 0) | (F.expr("substr(word, at + 1, 1) != substr(word, at, 1)")),
            }
        )
    )
    split = pairs.select("head", F.expr("tails[length - at]").alias("tail"), "id", F.lit(False).alias("skips"), F.lit(False).alias("first"))
    skip = pairs.filter("at < length").select(
        "head", F.expr("tails[length - at - 1]").alias("tail"), "id", F.lit(True).alias("skips"), "first"
    )
    met = (
        split.union(skip)
        .groupBy("head", "tail")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("skips"), F.col("id")))).alias("skipping"),
            F.array_sort(F.collect_list(F.when(F.col("first"), F.col("id")))).alias("longer"),
            F.max(F.when(~F.col("skips"), F.col("id"))).alias("shorter"),
        )
    )
    replaced = met.filter("size(skipping) > 1").select(
        F.explode("skipping").alias("id"),
        (F.size("skipping") - 1).alias("found"),
        F.col("skipping")[0].alias("best"),
        F.col("skipping")[1].alias("second"),
    )
    inserted = met.filter("shorter IS NOT NULL AND size(longer) > 0")
    found = (
        replaced.select("id", "found", F.when(F.col("id") == F.col("best"), F.col("second")).otherwise(F.col("best")).alias("near"))
        .union(inserted.select(F.col("shorter"), F.size("longer"), F.col("longer")[0]))
        .union(inserted.select(F.explode("longer"), F.lit(1), F.col("shorter")))
    )
    return found.groupBy("id").agg(F.sum("found").alias("n_near"), F.min("near").alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """``id, root``: the last word that the forms (``id, form_id``) of a word lead to. Each round doubles the steps taken."""
    roots = cut(forms.select("id", F.col("form_id").alias("root")))
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("__next"))
        moved = cut(roots.join(further, "root", "left").select("id", F.coalesce("__next", "root").alias("root"), "__next"))
        roots = moved.select("id", "root")
        if moved.filter("__next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, *, form_ratio: float = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``words`` (``word, n``).

    ``n_near`` counts the words that differ by one inserted, deleted or replaced
    code point. The most frequent of them, on a tie the first in code-point
    order, is the word's ``form`` if it occurs at least ``form_ratio`` times as
    often; ``root`` is the form of the form and so on, or the word itself.

    Rows that repeat a word are added up, a NULL ``n`` as 0. A NULL word is left out, an empty one is
    a word like others. Other columns are dropped. An empty table gives no rows.
    """
    if form_ratio <= 1:
        raise ValueError(f"a form must be more frequent than its variants: {form_ratio}")
    counted = words.filter("word IS NOT NULL").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    # Numbers rise from the most frequent word to the rarest, so the least number among near words is the form.
    ranked = cut(counted.orderBy(F.desc("n"), "word").withColumn("id", F.monotonically_increasing_id()))
    near = cut(near_words(ranked))

    best = ranked.select(F.col("id").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    linked = ranked.join(near, "id", "left").join(best, "nearest", "left")
    is_form = F.col("form_n") >= F.lit(form_ratio) * F.col("n")
    found = cut(
        linked.select(
            "id",
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            *[F.when(is_form, F.col(c)).alias(a) for c, a in (("nearest", "form_id"), ("form", "form"), ("form_n", "form_n"))],
        )
    )
    roots = _roots(found.filter("form_id IS NOT NULL")).join(
        ranked.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root"
    )
    return found.join(roots.drop("root"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
