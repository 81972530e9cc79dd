"""Bring chat records of different layouts into one form and render them for training.

Sources name the same things differently: ``prompt`` and ``completion``,
``instruction``, ``input`` and ``output``, or lists of messages with ``role`` and
``content`` or ``from`` and ``value``. A record's fingerprint is a hash of its
nested field paths. It selects the mapping, a list of paths and roles, that turns
the record into canonical turns; a new layout needs a new mapping and no code.

Rendered turns keep apart markup and text: a control string inside a text is
escaped so that no tokenizer takes it for markup, and reading back restores it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])


@dataclass(frozen=True)
class Field:
    """A text at ``path``, spoken by ``role`` or by whom ``role_path`` names."""

    path: str
    role: str = ""
    role_path: str = ""


@dataclass(frozen=True)
class Layout:
    """The field paths of a kind of record, and the turns they hold in order.

    ``[]`` in a path stands for every element of a list. Fields under one list
    are read element by element.
    """

    name: str
    fields: tuple[Field, ...]
    other_paths: tuple[str, ...] = ()

    @property
    def fingerprint(self) -> str:
        paths = {p for f in self.fields for p in (f.path, f.role_path) if p}
        return fingerprint(paths | set(self.other_paths))


def fingerprint(paths: set[str]) -> str:
    """The hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


LAYOUTS = (
    Layout("messages", (Field("messages[].content", role_path="messages[].role"),)),
    Layout("share", (Field("conversations[].value", role_path="conversations[].from"),)),
    Layout("turn", (Field("text", role_path="role"),)),
    Layout("prompt", (Field("prompt", "user"),)),
    Layout("completion", (Field("completion", "assistant"),)),
    Layout("prompt_completion", (Field("prompt", "user"), Field("completion", "assistant"))),
    Layout("prompt_response", (Field("prompt", "user"), Field("response", "assistant"))),
    Layout("instruction", (Field("instruction", "user"), Field("output", "assistant"))),
    Layout("instruction_input", (Field("instruction", "system"), Field("input", "user"), Field("output", "assistant"))),
    Layout("question_answer", (Field("question", "user"), Field("answer", "assistant"))),
)

# Names that sources give to the three roles; any other role stays as it is.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, prefix: str = "") -> Iterator[str]:
    """The path of every value in a parsed record that is not an object or list itself."""
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from field_paths(inner, f"{prefix}.{key}" if prefix else str(key))
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{prefix}[]")
    else:
        yield prefix


def _values(record: object, path: str) -> list[object]:
    """The values at a path, one for each element of the lists on the way."""
    found = [record]
    for step in path.split("."):
        name = step.removesuffix("[]")
        found = [v.get(name) if isinstance(v, dict) else None for v in found]
        if step.endswith("[]"):
            found = [inner for v in found for inner in (v or [])]
    return found


def _as_text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: str | None, layouts: dict[str, Layout]) -> tuple[str | None, list[dict[str, str]]]:
    """The name of the layout that a JSON record has, and its turns; no name and no turns if none fits."""
    try:
        parsed = json.loads(record or "")
    except ValueError:
        return None, []
    layout = layouts.get(fingerprint(set(field_paths(parsed))))
    if layout is None:
        return None, []
    turns = []
    for f in layout.fields:
        texts = _values(parsed, f.path)
        roles = _values(parsed, f.role_path) if f.role_path else [f.role] * len(texts)
        for role, text in zip(roles, texts, strict=True):
            turns.append({"role": ROLE_NAMES.get(_as_text(role), _as_text(role)), "text": _as_text(text)})
    return layout.name, turns


def normalize_records(
    records: DataFrame,
    *,
    conversation: str = "conv_id",
    order: str = "turn",
    record: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Canonical turns ``conversation, order, layout, part, role, text`` of JSON records.

    A record holds a whole conversation or some turns of it; ``order`` places the
    records of one conversation and ``part`` the turns within a record. A record
    that is NULL, not JSON or of an unknown layout gives one row with a NULL
    ``layout`` and ``role``, so that nothing is lost unseen. Repeated records
    repeat their turns. NULL texts and roles are read as empty.
    """
    by_fingerprint = {layout.fingerprint: layout for layout in layouts}
    result = T.StructType([T.StructField("layout", T.StringType()), T.StructField("turns", T.ArrayType(TURN))])

    @F.pandas_udf(result)
    def parse(column: pd.Series) -> pd.DataFrame:
        parsed = [canonical_turns(value, by_fingerprint) for value in column]
        return pd.DataFrame({"layout": [p[0] for p in parsed], "turns": [p[1] for p in parsed]})

    parsed = records.select(
        F.col(conversation), F.col(order), parse(F.col(record).cast("string")).alias("__parsed")
    )
    return parsed.select(
        conversation, order, "__parsed.layout", F.posexplode_outer("__parsed.turns").alias("part", "__turn")
    ).select(conversation, order, "layout", "part", "__turn.role", "__turn.text")


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``open`` role, a line feed, text, ``close``.

    ``controls`` are all strings that tokenizers may take for markup, the
    template's own included. Inside a text, a backslash goes behind the first
    character of each; one that has backslashes there already gets one more.
    So the written text holds no control string, and taking one backslash away
    gives the text back.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>\n"
    controls: tuple[str, ...] = (
        "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "<pad>",
        "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    )

    def _pattern(self, backslashes: str) -> str:
        ends = "|".join(re.escape(c[0]) + backslashes + "(?=" + re.escape(c[1:]) + ")" for c in self.controls)
        return f"({ends})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\*"), r"$1\\")

    def read_text(self, written: str) -> str:
        """The text that :meth:`escape` was given."""
        return re.sub(self._pattern(r"\\+"), lambda m: m[1][:-1], written)

    def read_turn(self, written: str) -> tuple[str, str]:
        """Role and text of a rendered turn."""
        inner = written.removeprefix(self.open).removesuffix(self.close)
        role, _, text = inner.partition("\n")
        return self.read_text(role), self.read_text(text)


DEFAULT_TEMPLATE = Template()


def render_turns(turns: DataFrame, template: Template = DEFAULT_TEMPLATE, trained_role: str = "assistant") -> DataFrame:
    """All columns of ``turns`` with ``formatted``, ``loss_start`` and ``loss_length``.

    Reads ``role`` and ``text`` (NULL: empty). The loss mask of a turn covers the
    text that a ``trained_role`` says, in code points of ``formatted``; it is
    empty for other roles. A conversation is its turns' ``formatted`` strings in
    order, so the longest conversation is never one value. A line feed in a role
    becomes a space.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    head = F.concat(F.lit(template.open), template.escape(role), F.lit("\n"))
    written = template.escape(F.coalesce("text", F.lit("")))
    return turns.withColumns(
        {
            "formatted": F.concat(head, written, F.lit(template.close)),
            "loss_start": F.length(head).cast("long"),
            "loss_length": F.when(F.col("role") == trained_role, F.length(written)).otherwise(0).cast("long"),
        }
    )


def summarize_conversations(
    rendered: DataFrame,
    *,
    conversation: str = "conv_id",
    order: Sequence[str] = ("turn", "part"),
    template: Template = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Per conversation, lengths and digests read back from the rendered turns.

    ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed per turn;
    ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, unescaped;
    ``formatted_chars``. Turns that share a place are taken in the order of their
    rendered text, and those without a place come last. Turns are sorted by Spark and hashed one after another, so a
    task holds one batch of them however long a conversation is.
    """
    schema = T.StructType(
        [
            T.StructField(conversation, rendered.schema[conversation].dataType),
            T.StructField("n_turns", T.LongType()),
            T.StructField("turns_sha256", T.StringType()),
            T.StructField("loss_chars", T.LongType()),
            T.StructField("loss_sha256", T.StringType()),
            T.StructField("formatted_chars", T.LongType()),
        ]
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, begun = None, False
        done: list[tuple] = []
        for batch in batches:
            for conv, formatted, start, length in batch.itertuples(index=False, name=None):
                conv = None if pd.isna(conv) else conv
                if not begun or conv != current:
                    if begun:
                        done.append((current, turns, all_turns.hexdigest(), loss, under_loss.hexdigest(), chars))
                    current, begun = conv, True
                    turns, loss, chars, all_turns, under_loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, text = template.read_turn(formatted)
                trained = template.read_text(formatted[start : start + length])
                turns, loss, chars = turns + 1, loss + len(trained), chars + len(formatted)
                all_turns.update(f"{role}\n{text}\n".encode())
                under_loss.update(trained.encode())
            yield pd.DataFrame(done, columns=schema.names)
            done = []
        if begun:
            last = (current, turns, all_turns.hexdigest(), loss, under_loss.hexdigest(), chars)
            yield pd.DataFrame([last], columns=schema.names)

    return (
        rendered.repartition(F.col(conversation))
        .sortWithinPartitions(conversation, *[F.col(c).asc_nulls_last() for c in order], "formatted")
        .select(conversation, "formatted", "loss_start", "loss_length")
        .mapInPandas(digest, schema)
    )
