"""Find and redact personal data in texts.

Strict formats (mail and network addresses, payment cards, international
telephone numbers) count wherever they occur. Other writings of the same data are
proposed by generators that rather find too much: local telephone numbers, spelled-out mail
addresses, long numbers. Boosted trees judge those proposals by their format and context. They are
trained on the corpus itself, where the strict formats show what real data and its
surroundings look like, and only scores above a calibrated threshold are accepted.
International telephone numbers without their prefix show what local ones look like. A
number that may itself be a local one is no example of either sort.

The trained trees become one Spark expression, so every text is searched, judged
and redacted in the row it stands in, without Python and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.llm.common import cut, text_or_empty

SPAN_TYPE = "array<struct<kind: string, start: int, end: int, value: string>>"

# Patterns find what the plain forms in the comments find, without trying a long run of characters from each of its places.
# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
# [0-9]([ -]?[0-9])+
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether the digits' check sum ends in 0, with every second digit from the right doubled."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


@dataclass(frozen=True)
class Kind:
    """A format: its pattern, the check that a match must pass, and characters without which a text has none."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    needs: str = ""


STRICT_KINDS = (
    Kind("email", EMAIL, lambda v: F.lit(True), "@"),
    Kind("ip", IP, lambda v: v.rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"), "."),
    Kind("card", CARD, lambda v: F.length(_digits(v)).between(13, 19) & _passes_luhn(v)),
    Kind("phone", PHONE, lambda v: F.length(_digits(v)).between(9, 15), "+"),
)

LOCAL_PHONE = r"(?<![0-9+.-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,5}){2,4}(?![0-9])"

_YEAR, _DAY = "(?:19|20)[0-9]{2}", "(?:0[1-9]|[12][0-9]|3[01])"
DATE = rf"\A(?:{_YEAR}([.-]){_DAY}\1{_DAY}|{_DAY}([.-]){_DAY}\2{_YEAR})(?![0-9])"

# Generators of proposals; the trees decide on those that pass the check.
PROPOSED_KINDS = (
    Kind(
        "spelled_email",
        r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?[(\[]at[)\]] ?[a-z0-9-]++(?: ?(?:[(\[]dot[)\]]|\.) ?[a-z0-9-]++)++",
        lambda v: F.lit(True),
        "",
    ),
    Kind("local_phone", LOCAL_PHONE, lambda v: F.length(_digits(v)).between(7, 15) & ~v.rlike(DATE)),
)

CONTEXT_CHARS = 30
CONTEXT_WORDS = "call|card|contact|e-?mail|fax|mail|mobile|phone|reach|tel|telefon|text me|visa|whatsapp|write"

# The share of accepted proposals that must be right.
PRECISION = 0.98


def find_kind(text: Column, kind: Kind) -> Column:
    """All matches of a kind, left to right, with their places in code points (end exclusive)."""
    # The text between matches and the matches take turns, so their lengths add up to the places.
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value"))
    none = F.array().cast(SPAN_TYPE)

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(
            end.alias("at"), F.when(piece["value"].isNull(), seen["spans"]).otherwise(F.concat(seen["spans"], F.array(span))).alias("spans")
        )

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(F.contains(text, F.lit(kind.needs)) & text.rlike(kind.pattern), found).otherwise(none)


def _matches(text: Column, kinds: tuple[Kind, ...], valid: bool = True) -> Column:
    """The matches of some kinds that pass their check, or those that do not, by kind and place."""

    def chosen(kind: Kind) -> Column:
        return F.filter(find_kind(text, kind), lambda span: kind.valid(span["value"]) == valid)

    return F.concat(*map(chosen, kinds))


def strict_spans(text: Column) -> Column:
    """The valid matches of all strict kinds, by kind and place."""
    return _matches(text, STRICT_KINDS)


def _features(text: Column, span: Column) -> list[Column]:
    """What the trees look at: the format of a span and its surroundings."""
    value = span["value"]
    before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
    digits = F.length(_digits(value))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    numbers = [
        F.length(value),
        digits,
        F.length(F.regexp_replace(value, r"[^ ().+-]", "")),
        F.length(F.regexp_replace(value, r"[^A-Za-z]", "")),
        F.size(F.split(value, "[^0-9]+")),
        F.lower(before).rlike(CONTEXT_WORDS).cast("int"),
        before.rlike(r"[\p{L}\p{N}]\z").cast("int"),
        after.rlike(r"[\p{L}\p{N}]").cast("int"),
        before.rlike(r"[0-9][^\p{L}]*\z").cast("int"),
    ]
    return [F.coalesce(n.cast("double"), F.lit(0.0)) for n in numbers]


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _local_numbers(phone: Column) -> Column:
    """An international number's span with the number as it is written at home: without prefix, with or without 0 and brackets."""
    rest = F.regexp_replace(phone["value"], r"\A\+[0-9]{1,3}[ .-]+", "")
    writings = F.array_distinct(F.array(rest, F.concat(F.lit("0"), rest), F.regexp_replace(rest, "[()]", "")))
    local = F.filter(writings, lambda value: value.rlike(rf"\A{LOCAL_PHONE}\z"))
    return F.transform(local, lambda value: phone.withField("value", value))


def _examples(text: Column) -> Column:
    """``span, label`` for all spans of a text that are surely personal data (1) or surely not (0)."""

    def label(spans: Column, value: float) -> Column:
        return F.transform(spans, lambda span: F.struct(span.alias("span"), F.lit(value).alias("label")))

    def of(strict: Column, possible: Column) -> Column:
        phones = F.filter(strict, lambda s: s["kind"] == "phone")
        invalid = _matches(text, STRICT_KINDS + PROPOSED_KINDS, valid=False)
        wrong = F.filter(invalid, lambda s: ~_overlaps(s, strict) & ~_overlaps(s, possible))
        return F.concat(label(strict, 1.0), label(F.flatten(F.transform(phones, _local_numbers)), 1.0), label(wrong, 0.0))

    # A list of one pair holds both lists of spans, so that they are searched once.
    pair = F.array(F.struct(strict_spans(text).alias("strict"), _matches(text, PROPOSED_KINDS).alias("possible")))
    return F.flatten(F.transform(pair, lambda p: of(p["strict"], p["possible"])))


def _tree_column(node, features: Column) -> Column:
    """A trained tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    goes_left = features[split.featureIndex()] <= float(split.threshold())
    return F.when(goes_left, _tree_column(node.leftChild(), features)).otherwise(_tree_column(node.rightChild(), features))


@dataclass(frozen=True)
class Judge:
    """Accepts proposed spans whose score reaches the threshold."""

    score: Callable[[Column], Column]
    threshold: float


def train_judge(docs: DataFrame, *, text_column: str = "text") -> Judge | None:
    """Boosted trees that tell valid matches of the strict formats from invalid ones by format and context.

    All documents are read. Examples that look the same to the trees are one row with their number as its
    weight, so training stays small however many there are. Without examples of both sorts, or if
    no threshold reaches the precision, there is no judge and no proposal is accepted.
    """
    text = F.col("__text")
    texts = docs.select(text_or_empty(text_column).alias("__text"))
    examples = texts.filter(text.rlike("[0-9@]")).select("__text", F.explode(_examples(text)).alias("e")).select(
        F.array(*_features(text, F.col("e.span"))).alias("f"),
        F.col("e.label").alias("label"),
        (F.pmod(F.xxhash64("__text", "e.span.start"), F.lit(4)) == 0).alias("calibrates"),
    )
    alike = examples.groupBy("f", "label", "calibrates").agg(F.count("*").cast("double").alias("weight"))
    examples = cut(alike.sortWithinPartitions("f", "label", "calibrates"))
    if examples.filter("NOT calibrates").select("label").distinct().count() < 2:
        return None
    n = len(_features(text, F.col("e.span")))
    columns = examples.select("label", "weight", "calibrates", "f", *[F.col("f")[i].alias(f"f{i}") for i in range(n)])
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(n)], outputCol="features").transform(columns)
    model = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=10, maxDepth=3, seed=7).fit(
        vectors.filter("NOT calibrates")
    )
    roots = [(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]

    def score(features: Column) -> Column:
        margin = sum((F.lit(float(w)) * _tree_column(root, features) for root, w in roots), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    steps = (
        examples.filter("calibrates")
        .groupBy(F.floor(score(F.col("f")) * 100).alias("step"))
        .agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
        .orderBy(F.desc("step"))
        .collect()
    )
    right = total = 0.0
    threshold = None
    for step in steps:
        right, total = right + step["right"], total + step["all"]
        if right >= PRECISION * total:
            threshold = step["step"] / 100
    return None if threshold is None else Judge(score, max(threshold, 0.5))


def find_personal_data(docs: DataFrame, judge: Judge | None, *, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``strict_spans`` and ``personal_spans``.

    Spans are ``kind, start, end, value``, by kind and place, in code points with the
    end exclusive. ``personal_spans`` are the strict ones and the accepted proposals that do
    not overlap them. A NULL or empty text has none. Columns of these names are replaced.
    """
    text = text_or_empty(text_column)
    found = docs.withColumn("strict_spans", strict_spans(text))
    if judge is None:
        return found.withColumn("personal_spans", F.col("strict_spans"))
    strict = F.col("strict_spans")

    def accepted(span: Column) -> Column:
        return ~_overlaps(span, strict) & F.exists(F.array(F.array(*_features(text, span))), lambda f: judge.score(f) >= judge.threshold)

    return found.withColumn("personal_spans", F.concat(strict, F.filter(_matches(text, PROPOSED_KINDS), accepted)))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def add(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(span["start"] < seen["at"], seen["out"]).otherwise(F.concat(seen["out"], gap, mark)).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, rest)).otherwise(text)
