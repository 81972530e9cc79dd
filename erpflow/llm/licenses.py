"""Find licence notices in documents through a positional index of rare words.

The index lists at which places each word stands in the notices below. For each notice, a document
looks up only the rarest of the notice's words that it holds, so a file may bundle any number of licences. Occurrences that keep the same distance as in
a notice line up, and a notice is recognised if enough of its rare words do so and the
document holds its mandatory phrase. How rare a word is, is counted over
all documents. Besides, three plain phrases count wherever they stand.

Everything is DataFrame expressions and joins with the index, whose size is that of
the list below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.common import text_or_empty

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that name a licence by themselves, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    """A licence's label, the phrase that a document must hold, and the words that a notice has."""

    label: str
    mandatory: str
    text: str


# Opening words of well-known licences and the notices that refer to them.
NOTICES = (
    Notice("mit", "mit license", "released under the mit license"),
    Notice(
        "mit",
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
    ),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("gpl", "general public license", "licensed under the gnu general public license version 3"),
    Notice(
        "gpl",
        "general public license",
        "free software you can redistribute it and or modify it under the terms of the gnu general public license as"
        " published by the free software foundation",
    ),
    Notice("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
    ),
    Notice("bsd", "bsd license", "licensed under the bsd license"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted",
    ),
    Notice("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc0", "cc0", "dedicated to the public domain under cc0 1 0 universal"),
    Notice("unlicense", "released into the public domain", "free and unencumbered software released into the public domain"),
)

# Words that a document looks up for each notice, and the share of a notice's rare words, by weight, that must line up.
RARE_WORDS = 12
ALIGNED_SHARE = 0.6


def license_words(text: Column) -> Column:
    """Runs of letters and digits with A-Z in lower case; every character beyond ASCII counts as a letter."""
    lower = F.translate(text, CAPITALS, SMALL)
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def _places(words: str, phrase: str) -> Column:
    """``start, label`` wherever the phrase's words stand one after another."""
    first, *rest = phrase.split()

    def starts(word: Column, i: Column) -> Column:
        here = word == first
        for k, other in enumerate(rest, 1):
            here = here & F.coalesce(F.get(words, i + k) == other, F.lit(False))
        return F.when(here, F.struct(i.cast("long").alias("start"), F.lit(PHRASES[phrase]).alias("label")))

    return F.filter(F.transform(words, starts), lambda place: place.isNotNull())


def _index(texts: DataFrame, n_docs: int) -> DataFrame:
    """``word, notice, place, weight, total``: postings of the notices, weighted by rarity in the documents.

    ``total`` is the weight of the notice's :data:`RARE_WORDS` rarest words.
    """
    notices = F.array(*[F.lit(notice.text) for notice in NOTICES])
    index = (
        texts.sparkSession.range(1)
        .select(F.posexplode(notices).alias("notice", "text"))
        .select("notice", F.posexplode(F.split("text", " ")).alias("place", "word"))
    )
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for notice in NOTICES for w in notice.text.split()})])
    known = texts.select(F.explode(F.array_intersect("words", vocabulary)).alias("word")).groupBy("word")
    frequency = known.agg(F.count("*").alias("df"))
    weight = F.log((n_docs + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 0.01
    weighted = index.join(frequency, "word", "left").select("word", "notice", "place", weight.alias("weight"))
    rarest = F.slice(F.sort_array(F.collect_list("weight"), asc=False), 1, RARE_WORDS)
    totals = weighted.groupBy("notice").agg(F.aggregate(rarest, F.lit(0.0), lambda a, w: a + w).alias("total"))
    return weighted.join(totals, "notice")


def find_licenses(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the licences that it names.

    ``id, n_words``; ``n_base``, ``first_word`` and ``last_word`` for the places of
    the plain phrases, counted in words from 0; ``base_labels``, and ``labels`` with those of the recognised
    notices added, both sorted and joined by commas; ``score`` from 0 to 1, the best share of
    a notice that lines up, or 1 if a plain phrase occurs.

    A NULL or empty text has no words, no labels and a score of 0. Repeated rows get equal results. An empty table
    gives no rows. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("version"), license_words(F.col("text")).alias("words"))
    none = F.array().cast("array<struct<start: long, label: string>>")
    places = F.when(F.array_contains("words", "license"), F.concat(*[_places("words", p) for p in PHRASES])).otherwise(none)
    base = texts.withColumn("places", places).select(
        "id",
        "version",
        F.size("words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["start"])).alias("last_word"),
        F.array_distinct(F.transform("places", lambda p: p["label"])).alias("named"),
    )

    # Documents with a notice's mandatory phrase look up the notice's rarest words.
    joined = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    held = F.array(*[F.when(F.contains("joined", F.lit(f" {n.mandatory} ")), F.lit(i)) for i, n in enumerate(NOTICES)])
    # The outer form keeps Spark from filtering by the phrases first, which would split every text once for each.
    likely = (
        texts.withColumn("joined", joined)
        .select("id", "version", "words", F.explode_outer(F.array_compact(held)).alias("notice"))
        .filter("notice IS NOT NULL")
        .dropDuplicates(["id", "version", "notice"])
    )
    hits = likely.select("id", "version", "notice", F.posexplode("words").alias("at", "word")).join(
        F.broadcast(_index(texts, docs.count())), ["notice", "word"]
    )
    ranked = hits.groupBy("id", "version", "notice").agg(F.collect_set(F.struct("weight", "word")).alias("w"))
    rare = ranked.select(
        "id", "version", "notice", F.explode(F.slice(F.sort_array("w", asc=False), 1, RARE_WORDS)["word"]).alias("word")
    )
    labels = F.create_map(*[x for i, n in enumerate(NOTICES) for x in (F.lit(i), F.lit(n.label))])
    found = (
        hits.join(rare, ["id", "version", "notice", "word"])
        .groupBy("id", "version", "notice", (F.col("at") - F.col("place")).alias("shift"))
        .agg((F.sum("weight") / F.first("total")).alias("share"))
        .filter(F.col("share") >= ALIGNED_SHARE)
        .groupBy("id", "version")
        .agg(F.collect_set(labels[F.col("notice")]).alias("recognised"), F.least(F.max("share"), F.lit(1.0)).alias("share"))
    )
    empty = F.array().cast("array<string>")
    return base.join(found, ["id", "version"], "left").select(
        F.col("id").alias(id_column),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.sort_array("named"), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("named", F.coalesce("recognised", empty))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
