"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit for each failed rule. A policy is a named version with a set of
rules: applying one, changing it later, or finding out what a rule removes are
bit operations on the ledger and never read the texts again.

Everything is plain Spark expressions on one row at a time: no shuffle, and no
limit on the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.common import text_or_empty

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements under which a document fails."""

    name: str
    fails: Callable[[], Column]


def _per(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


# The position of a rule is its bit in the ledger: add new rules at the end and never move one.
RULES: tuple[Rule, ...] = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_words", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("symbols", lambda: _per("n_symbols", "n_words") > 0.1),
    # In a text of few lines, one repeated heading says little.
    Rule("repeated_lines", lambda: (_per("n_dup_lines", "n_lines") > 0.3) & (F.col("n_dup_lines") >= 5)),
    Rule("word_length", lambda: ~_per("word_chars", "n_words").between(3, 12)),
    Rule("capitals", lambda: _per("n_capitals", "word_chars") > 0.4),
)


@dataclass(frozen=True)
class Policy:
    """A version of what is rejected: documents that fail any of the named rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule.name: 1 << bit for bit, rule in enumerate(RULES)}
        return sum(bits[name] for name in set(self.rules))


BASE_POLICY = Policy("base", ("few_words", "repeated_words"))
DEFAULT_POLICY = Policy("default", tuple(rule.name for rule in RULES))


def _count_of(characters: str, text: str) -> Column:
    return (F.length(text) - F.length(F.translate(F.col(text), characters, ""))).cast("long")


def _covered_words(positions: Column) -> Column:
    """How many words the three-word windows at the given ascending positions cover together."""
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(
        positions,
        start,
        lambda seen, p: F.struct(
            (seen["covered"] + p + 3 - F.greatest(p, seen["end"])).alias("covered"), (p + 3).alias("end")
        ),
        lambda seen: seen["covered"].cast("long"),
    )


def measure(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and measurements of every document, all ``long``.

    ``n_words`` (runs of anything but white space), ``word_chars``,
    ``n_symbols``, ``n_capitals``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words``
    (words inside three-word windows that occur at least twice in the text).

    A NULL or empty text measures 0 throughout. Repeated rows are measured one
    by one. Only the id and the text are read, so other columns cannot clash.
    """
    trimmed = F.btrim(F.col("__text"), F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))
    lines = F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    # Windows are compared by 64-bit hashes; sorting brings equal ones together.
    windows = F.transform(
        "__words",
        lambda word, i: F.struct(
            F.xxhash64(word, F.get("__words", i + 1), F.get("__words", i + 2)).alias("window"), i.alias("at")
        ),
    )
    whole_windows = F.sort_array(F.slice(windows, 1, F.greatest(F.size("__words") - 2, F.lit(0))))
    repeated = F.filter(
        "__windows",
        lambda w, i: F.coalesce(w["window"] == F.get("__windows", i - 1)["window"], F.lit(False))
        | F.coalesce(w["window"] == F.get("__windows", i + 1)["window"], F.lit(False)),
    )
    measured = F.struct(
        F.size("__words").cast("long").alias("n_words"),
        (F.length("__text") - _count_of(WHITE_SPACE, "__text")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS, "__text").alias("n_symbols"),
        _count_of(CAPITALS, "__text").alias("n_capitals"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        _covered_words(F.sort_array(F.transform(repeated, lambda w: w["at"]))).alias("n_repeat_words"),
    )
    # Spark moves a later filter before a plain projection and would then measure once for
    # every mention of a column. It cannot move one before a generator.
    return (
        docs.select(id_column, text_or_empty(text_column).alias("__text"))
        .withColumns({"__words": words, "__lines": lines})
        .withColumn("__windows", whole_windows)
        .select(id_column, F.inline_outer(F.array(measured)))
    )


def quality_ledger(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """The measurements of every document and ``failures``, with one bit set for each rule it fails."""
    failures = F.lit(0).cast("long")
    for bit, rule in enumerate(rules):
        failures = failures.bitwiseOR(F.when(rule.fails(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, id_column=id_column, text_column=text_column).withColumn("failures", failures)


def passes(policy: Policy, failures: str = "failures") -> Column:
    """Whether the ledger's failure bits are free of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def keep_passing(docs: DataFrame, policy: Policy = DEFAULT_POLICY, *, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their columns as they are."""
    rows = docs.select(F.struct("*").alias("__row"), F.col(text_column).alias("__text_in"))
    ledger = quality_ledger(rows, id_column="__row", text_column="__text_in")
    return ledger.filter(passes(policy)).select("__row.*")


def ablations(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each rule of a policy does: ``version, rule, n_failing, n_only_this``.

    ``n_only_this`` documents would be kept if the rule were dropped. The ledger
    is first counted by its failure bits, at most 2 to the number of rules rows.
    A rule that no document fails is listed with zeros; so is every rule of an
    empty ledger.
    """
    spark = ledger.sparkSession
    rules = [(rule.name, 1 << bit) for bit, rule in enumerate(RULES) if rule.name in policy.rules]
    names = spark.createDataFrame(rules, "rule string, bit long")
    broken = F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long"))
    counts = ledger.groupBy(broken.alias("broken")).agg(F.count("*").alias("n"))
    joined = F.broadcast(names).join(counts, F.col("broken").bitwiseAND(F.col("bit")) != 0, "left")
    return joined.groupBy("rule").agg(
        F.lit(policy.version).alias("version"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_failing"),
        F.coalesce(F.sum(F.when(F.col("broken") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this"),
    )
