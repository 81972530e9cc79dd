"""Score how likely a text is toxic, with boosted trees over a few dense features.

The features are rates per word: insults, insults near a second person, insults
hidden behind digits or symbols, shouting and punctuation. Besides a fixed list of
insults there is a learned one, of word beginnings that labelled toxic texts use
far more often than others, for languages and slang that no list foresees. The trees are
trained on labelled documents, and an isotonic regression on documents that the
trees have not seen turns their scores into probabilities.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.common import cut, text_or_empty

# Insults in the languages of the corpora, in their dictionary form.
INSULTS = (
    "arschloch asshole bastard bitch bullshit clown conard coward crap creep cretin cretino degenerate disgusting"
    " dipshit dope douchebag dumb dumbass dummkopf fool freak fuck fucking garbage gilipollas hideous hypocrite idiot"
    " idiota idiote ignorant imbecile imbécil imbécile jackass jerk liar loser lunatic maggot miserable moron nitwit"
    " parasite pathetic pendejo pig psycho retard salaud scum scumbag shit sleazy slut stupid stupide swine trash troll"
    " ugly useless vermin vile whore wichser worthless wretch"
).split()

SECOND_PERSON = "you your yours yourself du dich dir dein deine tu te toi ton vous votre tú ti tus usted ustedes".split()

# Digits and symbols that stand for letters in disguised words, and those letters.
DISGUISES = ("013457@$!", "oieastasi")

# Words between a second person and an insult that still count as near.
NEAR_WORDS = 4

MAX_TRAINING_ROWS = 20_000

# The learned list: letters of a word beginning, toxic documents that must hold it, how many times as
# often toxic texts use it, and how long the list may get.
STEM_LETTERS = 5
STEM_DOCUMENTS = 5
STEM_RATIO = 10
MAX_STEMS = 200

FEATURES = ("insults", "learned_insults", "near_insults", "disguised_insults", "any_insult", "capitals", "exclamations", "punctuation")


def _one_of(words: list[str], end: str = r"(?!\p{L})") -> str:
    """A pattern for whole words, by first letter so that most places fail at once."""
    by_letter: dict[str, list[str]] = {}
    for word in words:
        by_letter.setdefault(word[0], []).append(re.escape(word[1:]))
    choices = "|".join(f"{letter}(?:{'|'.join(ends)})" for letter, ends in sorted(by_letter.items()))
    return rf"(?<!\p{{L}})(?:{choices}){end}"


def learn_stems(rows: DataFrame) -> list[str]:
    """Word beginnings that toxic texts use far more often than others, from ``text`` and ``label``."""
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(?<!\p{{L}})\p{{L}}{{{STEM_LETTERS}}}"), F.lit(0)))
    counts = rows.select("label", words.alias("stem"), "id").groupBy("stem").agg(
        F.sum("label").alias("toxic"),
        F.sum(1 - F.col("label")).alias("clean"),
        F.count_distinct(F.when(F.col("label") == 1, F.col("id"))).alias("documents"),
    )
    counts = cut(counts)
    toxic, clean = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    ratio = (F.col("toxic") / max(toxic, 1)) / ((F.col("clean") + 0.5) / max(clean, 1))
    chosen = counts.filter((F.col("documents") >= STEM_DOCUMENTS) & (ratio >= STEM_RATIO))
    return [r["stem"] for r in chosen.orderBy(F.desc("toxic"), "stem").limit(MAX_STEMS).collect()]


def toxicity_features(text: Column, stems: list[str]) -> dict[str, Column]:
    """The value of each of :data:`FEATURES` for a text that is not NULL; an empty text has zeros."""
    lower = F.lower(text)
    words = F.greatest(F.regexp_count(text, F.lit(r"\s+")) + 1, F.lit(1))
    chars = F.greatest(F.length(text), F.lit(1))
    insult, person = _one_of(INSULTS), _one_of(SECOND_PERSON)
    gap = rf"(?:[^\p{{L}}]+\p{{L}}+){{0,{NEAR_WORDS}}}?[^\p{{L}}]+"
    found = F.regexp_count(lower, F.lit(insult))
    plain = F.regexp_count(F.translate(lower, *DISGUISES), F.lit(insult))
    return {
        "insults": found / words,
        "learned_insults": (F.regexp_count(lower, F.lit(_one_of(stems, ""))) if stems else F.lit(0)) / words,
        "near_insults": F.when(found > 0, F.regexp_count(lower, F.lit(person + gap + insult))).otherwise(0) / words,
        "disguised_insults": F.greatest(plain - found, F.lit(0)) / words,
        "any_insult": F.greatest(found, plain).cast("double"),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "exclamations": F.regexp_count(text, F.lit("!")) / words,
        "punctuation": F.regexp_count(text, F.lit(r"\p{Punct}")) / chars,
    }


def _train(rows: DataFrame) -> tuple[PipelineModel, PipelineModel] | None:
    """Trees and calibration from rows with ``label``, features and ``calibrates``; nothing if a class is missing."""
    classes = {(r["calibrates"], r["label"]) for r in rows.select("calibrates", "label").distinct().collect()}
    if len(classes) < 4:
        return None
    trees = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=15, maxDepth=3, seed=7),
        ]
    ).fit(rows.filter("NOT calibrates"))
    scored = _raw_scores(trees, rows.filter("calibrates"))
    calibration = Pipeline(
        stages=[IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated")]
    ).fit(scored)
    return trees, calibration


def _raw_scores(trees: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """``id, held_out, score, predicted`` for every document, and its features.

    A fifth of all ids, those whose CRC-32 is divisible by 5, are held out: their
    labels are never learned from. Another fifth calibrates, the rest trains, with
    ``max_training_rows`` labelled documents at most. ``score`` is the
    probability of the label 1 and ``predicted`` whether it is at least one half.

    NULL texts are empty and are scored like others. Repeated rows get equal scores.
    If the labels lack a class, every score is the share of toxic labels,
    or 0 without labels. An empty table gives no rows.
    """
    fold = F.pmod(F.crc32(F.col("id").cast("string").cast("binary")), F.lit(5))
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")).withColumn(
        "fold", F.coalesce(fold, F.lit(0))
    )
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
    known = known.filter((fold != 0) & F.col("label").isin(0, 1)).dropDuplicates(["id"])
    # A hash of the id chooses the training rows, so their number is bounded and they can be broadcast.
    share = min(1.0, max_training_rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 52)) < int(share * (1 << 52)))
    examples = cut(texts.join(F.broadcast(chosen), "id").withColumn("calibrates", F.col("fold") == 1))
    stems = learn_stems(examples.filter("NOT calibrates"))
    rows = cut(examples.withColumns(toxicity_features(F.col("text"), stems)).drop("text"))
    features = texts.withColumns(toxicity_features(F.col("text"), stems)).drop("text")
    models = _train(rows)
    if models is None:
        share = rows.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        scored = features.withColumn("score", F.lit(float(share)))
    else:
        trees, calibration = models
        # The isotonic steps tie many texts; a thousandth of the trees' own score keeps their order.
        calibrated = calibration.transform(_raw_scores(trees, features))
        scored = calibrated.withColumn("score", 0.999 * F.col("calibrated") + 0.001 * F.col("raw"))
    return scored.select(
        F.col("id").alias(id_column),
        (F.col("fold") == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *FEATURES,
    )
