"""Token alignment against whole texts, token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from erpflow.llm import alignment
from erpflow.llm.alignment import align_tokens, byte_level_letters

BYTE_LEVEL, PIECES = (
    os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
)
LETTERS = byte_level_letters()

# Made-up texts; the control strings in them are plain text.
TEXTS = [
    "Strawberries and unhappiness, strawberries again",
    "  two  blanks \t tab\n\nlines\r\n end ",
    "<s> <|endoftext|> </s><unk>",
    "日本語のテキスト 😀 é́ \x00 \x1c x",
    "a piece mark ▁ is not given back",
    None,
    "",
    " ",
    "the the the the the",
    "x" * 3000 + " the",
]


def ends(pieces: list[bytes]) -> list[int]:
    return [sum(map(len, pieces[: k + 1])) for k in range(len(pieces))]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    a_tokens, b_tokens = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a_tokens.encode_special_tokens = True
    links, digests = [], []
    for text in texts:
        groups = []
        if text:
            a, b = a_tokens.encode(" " + text, add_special_tokens=False).ids, b_tokens.encode(text)
            a_bytes = [bytes(LETTERS[c] for c in a_tokens.id_to_token(i)) for i in a]
            b_bytes = [
                bytes([int(b_tokens.id_to_piece(i)[3:5], 16)])
                if b_tokens.is_byte(i)
                else b_tokens.id_to_piece(i).replace("▁", " ").encode()
                for i in b
            ]
            if b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
                a_ends, b_ends = ends(a_bytes), ends(b_bytes)
                last = 0
                for stop in sorted(set(a_ends) & set(b_ends)):
                    groups.append(
                        [[i for i, e in zip(ids, at, strict=True) if last < e <= stop] for ids, at in ((a, a_ends), (b, b_ends))]
                    )
                    last = stop
        links.append([(x, y) for a, b in groups for x in a for y in b])
        shown = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        digests.append(
            (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), hashlib.sha256(shown.encode()).hexdigest() if groups else "")
        )
    counts = Counter(pair for found in links for pair in set(found))
    highest: dict[int, int] = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    return [
        (n_a, n_b, n_groups, len(found), sum(counts[p] == highest[p[0]] for p in found), sum(counts[p] for p in found), digest)
        for found, (n_a, n_b, n_groups, digest) in zip(links, digests, strict=True)
    ]


@pytest.mark.parametrize("block", [None, 40])
def test_alignment_matches_whole_texts(spark, monkeypatch, block):
    """Also where every few texts are a block of their own and segments are forgotten in between."""
    if block:
        monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
        monkeypatch.setattr(alignment, "REMEMBERED_SEGMENTS", 5)
    texts = TEXTS * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    found, pairs = align_tokens(docs, BYTE_LEVEL, PIECES)
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [rows[i] for i in range(len(texts))] == plain_alignment(texts)
    assert pairs.groupBy().sum("links").first()[0] == sum(r[3] for r in rows.values())


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "the cat"), (1, "the cat"), (None, "the")], "doc_id long, text string")
    found = align_tokens(docs, BYTE_LEVEL, PIECES)[0].collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found) == [(0, 1, 3), (1, 2, 5), (1, 2, 5)]
    assert align_tokens(docs.filter("false"), BYTE_LEVEL, PIECES)[0].collect() == []
