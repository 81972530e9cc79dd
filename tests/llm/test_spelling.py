"""Spelling variants against a plain reading of the rules."""

from __future__ import annotations

import random

import pytest

from erpflow.llm.spelling import count_words, spelling_variants


def near(a: str, b: str) -> bool:
    """True if one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], ratio: float = 5) -> dict[str, tuple]:
    forms, n_near = {}, {}
    for word, n in counts.items():
        found = [other for other in counts if near(word, other)]
        n_near[word] = len(found)
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
    out = {}
    for word, n in counts.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        out[word] = (forms[word], root, n, n_near[word], counts.get(forms[word]))
    return out


def variants(spark, rows) -> dict[str, tuple]:
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def test_variants_match_plain_reading(spark):
    """Short words over few letters, so that runs of equal letters and ties are frequent."""
    random.seed(3)
    words = {"".join(random.choices("abé", k=random.randint(0, 6))) for _ in range(250)}
    counts = {w: random.choice([1, 2, 5, 25, 26, 125, 700]) for w in sorted(words)}
    assert variants(spark, list(counts.items())) == plain_variants(counts)


def test_roots_follow_long_chains(spark):
    word, counts = "abcdefghijkl", {}
    for step in range(9):
        counts[word[: 12 - step]] = 5**step
    found = variants(spark, list(counts.items()))
    assert found == plain_variants(counts)
    assert found[word][1] == "abcd"


def test_odd_words(spark):
    """Repeated rows are added up, NULL words are left out, and a very long word is a word like others."""
    long = "x" * 20_000
    found = variants(spark, [("color", 1), ("color", None), ("colour", 5), (None, 9), (long, 1), (long + "y", 50)])
    assert found == {
        "color": ("colour", "colour", 1, 1, 5),
        "colour": (None, "colour", 5, 1, None),
        long: (long + "y", long + "y", 1, 1, 50),
        long + "y": (None, long + "y", 50, 1, None),
    }
    assert variants(spark, []) == {}
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("a", 1)], "word string, n long"), form_ratio=1)


def test_count_words(spark):
    docs = spark.createDataFrame(
        [("Élan élan ÉLAN elan1elan\n", "x"), (None, None), ("", ""), ("漢字elan-Straße×", "y")], "text string, n string"
    )
    found = {r.word: r.n for r in count_words(docs, min_length=4, min_occurrences=1).collect()}
    # Only A-Z change their case, and U+00D7 stands among the letters.
    assert found == {"Élan": 2, "élan": 1, "elan": 3, "straße×": 1}
    assert count_words(docs.filter("false")).collect() == []
    assert count_words(docs, min_length=4, min_occurrences=3).collect()[0].n == 3
