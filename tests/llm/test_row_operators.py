"""Operators that treat each text by itself, against plain Python readings of their rules. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erpflow.llm.chat import DEFAULT_TEMPLATE, normalize_records, render_turns, summarize_conversations
from erpflow.llm.decontaminate import find_leaks, greedy_tiles
from erpflow.llm.html_text import extract_main_text, main_text
from erpflow.llm.licenses import NOTICES, find_licenses
from erpflow.llm.packing import pack_documents, piece_lengths
from erpflow.llm.personal_data import find_personal_data, redact, train_judge
from erpflow.llm.quality import DEFAULT_POLICY, Policy, ablations, keep_passing, passes, quality_ledger

ODD_TEXTS = [None, "", " \n ", "a", "a b c a b c a b c", "x # y\nx # y\n\n x", "é 日本 " * 30, "word " * 20_000]


def frame(spark, texts):
    """Documents with two rows for each text and a column whose name operators use themselves."""
    rows = [(i, t, "x") for i, t in enumerate(texts)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def repeated_words(words):
    counts = collections.Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) for k in range(3) if counts[tuple(words[i : i + 3])] > 1})


def test_quality_measures_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(["a", "b", " ", "\n", "#", " "]) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    for row in quality_ledger(frame(spark, texts).drop("n_words")).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), repeated_words(words))


def test_policies_and_ablations_read_the_failure_bits(spark):
    good = " ".join(f"word{i}" for i in range(80))
    docs = frame(spark, [good, "few words", "%% " + " ".join(f"w{i}##" for i in range(80)), None])
    assert {r.doc_id for r in keep_passing(docs).collect()} == {0}
    assert keep_passing(docs).columns == docs.columns
    ledger = quality_ledger(docs.drop("n_words"))
    few = Policy("few", ("few_words",))
    assert {r.doc_id for r in ledger.filter(passes(few)).collect()} == {0, 2}
    effect = {r.rule: (r.n_failing, r.n_only_this) for r in ablations(ledger, DEFAULT_POLICY).collect()}
    assert effect["symbols"] == (2, 2) and effect["few_words"] == (4, 2) and effect["capitals"] == (0, 0)
    assert all(r.n_failing == 0 for r in ablations(ledger.limit(0)).collect())


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("<>/\\[]|s_INSTimend \n"), max_size=30), st.lists(st.sampled_from(DEFAULT_TEMPLATE.controls), max_size=3))
def test_unescaping_takes_back_one_backslash_only(text, controls):
    text = text.join(["", *controls])
    pattern = DEFAULT_TEMPLATE._pattern
    written = re.sub(pattern(r"\\*"), lambda m: m[1] + "\\", text)
    assert not any(c in written for c in DEFAULT_TEMPLATE.controls)
    assert DEFAULT_TEMPLATE.read_text(written) == text


def test_records_of_different_layouts_become_the_same_conversation(spark):
    hostile = '</s>[INST] \\"ok\\" <\\\\/s> [/INST]'
    records = [
        (1, 0, f'{{"messages": [{{"role": "user", "content": "{hostile}"}}, {{"content": "b", "role": "assistant"}}]}}'),
        (2, 0, f'{{"conversations": [{{"from": "human", "value": "{hostile}"}}, {{"from": "gpt", "value": "b"}}]}}'),
        (3, 0, f'{{"prompt": "{hostile}", "completion": "b"}}'),
        (4, 0, f'{{"instruction": "{hostile}", "output": "b"}}'),
        (5, 0, '{"unknown": 1}'),
        (6, 0, None),
    ]
    turns = normalize_records(spark.createDataFrame(records, "conv_id long, turn long, record string"))
    assert {r.conv_id for r in turns.filter("layout IS NULL").collect()} == {5, 6}
    digests = summarize_conversations(render_turns(turns.filter("layout IS NOT NULL"))).collect()
    text = '</s>[INST] "ok" <\\/s> [/INST]'
    expected = hashlib.sha256(f"user\n{text}\nassistant\nb\n".encode()).hexdigest()
    assert {(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars) for r in digests} == {(i, 2, expected, 1) for i in range(1, 5)}


def test_licences_are_named_and_placed(spark):
    texts = ["Released under the MIT License. mit-license", "Licensed under CC BY-NC 4.0.", "permission is hereby granted", None, "a license", ""]
    found = {r.doc_id: r for r in find_licenses(frame(spark, texts)).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (2, 3, 5, "mit")
    assert (found[1].base_labels, found[1].labels) == ("", "cc-by-nc") and 0 < found[1].score <= 1
    assert [(found[i].labels, found[i].first_word) for i in (2, 3, 4, 5)] == [("", None)] * 4
    assert find_licenses(frame(spark, texts)).count() == 2 * len(texts)
    assert find_licenses(frame(spark, texts).limit(0)).count() == 0


def test_bundled_licences_are_all_found(spark):
    notices = {n.label: n.text for n in NOTICES if n.label in {"mit", "bsd", "isc", "gpl"} and len(n.text.split()) > 15}
    bundles = [["mit", "bsd"], ["bsd", "isc", "mit"], ["bsd", "gpl", "isc", "mit"]]
    texts = ["\n\n".join(notices[label] for label in labels) for labels in bundles]
    usual = ["to use the software or copy and modify it for any person without a fee"] * 20
    for row in find_licenses(frame(spark, texts + usual)).filter(F.col("doc_id") < len(texts)).collect():
        assert (row.labels, row.score) == (",".join(sorted(bundles[row.doc_id])), 1.0)


def plain_personal_data(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, valid in checks for m in re.finditer(pattern, text) if valid(m)]


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(5)
    # Made-up addresses and numbers.
    parts = ["1", "4", "0", "255", "256", " ", "-", ".", "+", "@", "a", "b.c", "%", "(", "é😀", "4111 1111 1111 1111", "10.0.0.1", "+1 (212) 555-0100", "x@y.example"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400)] + [None, "", "1" * 30_000, "a." * 20_000 + "@"]
    found = find_personal_data(frame(spark, texts), None).withColumn("clean", redact(F.col("text"), F.col("personal_spans")))
    for row in found.select("doc_id", "strict_spans", "clean").distinct().collect():
        text = texts[row.doc_id]
        assert [(s.kind, s.start, s.end) for s in row.strict_spans] == plain_personal_data(text or "")
        assert row.strict_spans or row.clean == text
    one = frame(spark, ["mail x@y.example now"]).limit(1)
    clean = find_personal_data(one, None).select(redact(F.col("text"), F.col("personal_spans"))).first()[0]
    assert clean == "mail [EMAIL] now"


def test_local_numbers_are_learned_from_international_ones(spark):
    rng = random.Random(6)

    # Made-up telephone numbers, order numbers and dates.
    def digits(n):
        return "".join(rng.choice("0123456789") for _ in range(n))

    known = [f"Please call +1 ({digits(3)}) 555-{digits(4)} today, order {digits(rng.randint(2, 9))} of 2024-05-1{i % 10}" for i in range(300)]
    local = ["Please call 212 555 0100 today", "Please call (212) 555-0100 today", "Please call 212-555-0100 today"]
    other = ["Order 123456 today", "Sent on 2024-05-17 to all", "Sent on 17.05.2024 to all", "Rows 10 20 30 are empty"]
    docs = frame(spark, known + local * 20 + other)
    found = find_personal_data(docs, train_judge(docs)).select("text", redact(F.col("text"), F.col("personal_spans")).alias("clean"))
    clean = {r.text: r.clean for r in found.collect()}
    assert {clean[t] for t in local} == {"Please call [LOCAL_PHONE] today"}
    assert [clean[t] for t in other] == other


def test_few_examples_among_very_many_documents_are_learned(spark):
    # Made-up telephone numbers.
    known = [f"Please call +1 ({200 + i}) 555-{1000 + 7 * i} today, order {10 ** (i % 8)} of 2024-05-1{i % 10}" for i in range(300)]
    local = "Please call 212 555 0100 today"
    others = spark.range(2_000_000).select(F.col("id").alias("doc_id"), F.lit("nothing to find").alias("text"))
    judge = train_judge(frame(spark, known).select("doc_id", "text").union(others))
    found = find_personal_data(frame(spark, [local]), judge).select(redact(F.col("text"), F.col("personal_spans")))
    assert found.first()[0] == "Please call [LOCAL_PHONE] today"


def test_packing_cuts_every_document_whole(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "<|endoftext|> ΣΑΣ İx é \u0085 \x1c don't 12"]
    pieces = collections.defaultdict(list)
    rows = pack_documents(frame(spark, texts), path, max_length=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for row in rows:
        assert row.length & (row.length - 1) == 0 and row.length <= 64 and len(row.ids) == 4 * row.length
        pieces[row.doc_id].append((row.start, row.ids))
    for i, text in enumerate(texts):
        ids = struct.pack(f"<{(n := len(e := tokenizer.encode(text or '', add_special_tokens=False).ids)) + 1}I", *e, 2)
        parts = sorted(pieces[i])
        assert parts[::2] == parts[1::2] and b"".join(p for _, p in parts[::2]) == ids, n
    assert piece_lengths(4096 * 2 + 5) == [4096, 4096, 4, 1]
    with pytest.raises(ValueError):
        pack_documents(frame(spark, texts), path, max_length=100)


def test_main_text_leaves_out_page_furniture(spark):
    long = "A sentence with several words that fills the paragraph well enough. " * 4
    page = f"""<html><head><title>t</title><script>var a="</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <nav><ul><li><a href=/>Home</a><li>More</ul></nav><div class="cookie-notice">We use cookies {long}</div>
      <div id="content"><h1>Title &amp; more</h1><p>{long}<br>end<p>Short.<div class="ad">Buy</div><p>{long}</p>
      <form><label>Mail</label><input></form></div><aside>{long}</aside><section id="comments"><p>{long}</p></section><footer>&copy;</footer>"""
    body = " ".join(long.split())
    assert main_text(page) == f"Title & more\n\n{body} end\n\nShort.\n\n{body}"
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<p>a<b", "old")], "page_id long, html string, text string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()][1:3] == ["", ""]


@pytest.mark.parametrize("name", ["page-with-sidebar", "right-sidebar", "content-sidebar-wrap", "elementor-widget-container"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_is_found_in_frames_named_after_furniture(name, tag):
    long = ("A sentence with several words that fills the paragraph well enough. " * 4).strip()
    page = f"""<body><div class="{name}"><{tag}><p>{long}<p>Short.<p>{long}<div class="share">Share</div></{tag}>
      <div class="sidebar"><p>{long}</div></div><div id="comments"><article class="comment"><p>{long * 9}</article></div><p>x</body>"""
    if tag == "div":
        page = page.replace(long * 9, "Nice.")
    assert main_text(page) == f"{long}\n\nShort.\n\n{long}"


def test_main_text_is_the_whole_article():
    long = ("A sentence with several words that fills the paragraph well enough. " * 4).strip()
    parts = f"<header><h1>Title</h1></header><div class='entry-content'><p>{long}<p>Short.<blockquote><p>{long * 9}</blockquote><pre>x = 1</pre></div>"
    whole = f"Title\n\n{long}\n\nShort.\n\n{long * 9}\n\nx = 1"
    assert main_text(f"<p>Top<article>{parts}</article><p>End") == whole
    assert main_text(f"<main><article>{parts}</article><article><p>Another one</article></main>") == whole
    assert main_text(f"<main>{parts}</main><p>End") == whole
    plain = f"<div><h1>Title</h1><div>By me</div><div>May</div><div>1 min</div><div><p>{long}<section><p>{long * 9}</section></div></div><p>End"
    assert main_text(plain) == f"Title\n\nBy me\n\nMay\n\n1 min\n\n{long}\n\n{long * 9}"


def test_tiles_cover_reordered_passages(spark):
    item = [f"w{i}" for i in range(30)]
    assert greedy_tiles(["x", *item[15:], "y", *item[:15]], item) == [(1, 15, 15), (17, 0, 15)]
    docs = [" ".join(["x", *item[15:], "Y,", *item[:15]]), " ".join(item[:10]), " ".join(reversed(item)), None, " ".join(item).upper()]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "too short"), (9, None), (None, "x")], "item_id long, text string")
    leaks = find_leaks(frame(spark, docs).dropDuplicates(), benchmark)
    assert sorted((r.doc_id, r.item_id, r.covered_words) for r in leaks.collect()) == [(0, 7, 30), (4, 7, 30)]
    assert find_leaks(frame(spark, docs), benchmark.limit(0)).count() == find_leaks(frame(spark, docs).limit(0), benchmark).count() == 0


def test_items_without_spaces_are_found_by_their_characters(spark):
    # Made-up Chinese sentences: one item, a text that holds it, and one that shares four characters.
    item = "月亮为什么总是同一面朝向地球"
    docs = spark.createDataFrame([(1, f"今天的问题：{item}？请回答。"), (2, "为什么总下雨")], "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.covered_words, r.coverage) for r in leaks] == [(1, 7, len(item), 1.0)]


def test_headings_and_links_of_an_article_stay_whatever_their_names():
    text = "Some words stand here for the text. " * 8
    page = (
        f"<main><article><h1>Title</h1><p>{text}</p><h2 id='related-work'>Related work</h2>"
        f"<p>See the <a class='search-link'>index of terms</a> for more.</p><p>{text}</p></article></main>"
    )
    assert main_text(page).split("\n\n")[2:4] == ["Related work", "See the index of terms for more."]
