"""Operators that compare texts with each other, against brute force, and the pipeline. All small texts are made up."""

from __future__ import annotations

import collections
import itertools
import random

import corpus_pipeline
from erpflow.llm.common import read_table
from erpflow.llm.components import connected_groups
from erpflow.llm.near_duplicates import band_shape, near_duplicates
from erpflow.llm.repeats import remaining_bytes, repeated_spans
from erpflow.llm.toxicity import score_toxicity
from tests.conftest import tables_dir


def test_band_shape_reaches_the_recall():
    for similarity, recall in ((0.8, 0.9999), (0.5, 0.9)):
        bands, rows = band_shape(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall and bands * rows <= 128


def test_groups_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    groups = {r.node: r.group_id for r in connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert groups == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


def test_a_round_of_groups_takes_few_shuffles(spark):
    # Spark's driver keeps records and a thread for every shuffle.
    context = spark.sparkContext
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    context.setJobGroup("groups", "groups of a chain")
    connected_groups(links)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    # Six or seven rounds: three shuffles, a checkpoint and the look for changes each.
    assert 0 < len(tracker.getJobIdsForGroup("groups")) <= 45


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    base = [[rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(60)] for _ in range(6)]
    texts = [None, "", "one two", "One  two"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(60)] = "new"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    links = collections.Counter()
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0:
            links.update((i, j))
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in near_duplicates(docs).collect():
        assert (row.n_links, row.group_id) == (links[row.doc_id], group[row.doc_id])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_by_themselves(spark):
    one, other = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    rows = [(1, one, "x"), (2, one + " end", "x"), (2, other, "x"), (2, other, "x"), (3, None, "x"), (None, other, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id string")
    found = {(r.doc_id, r.group_id, r.n_links, r.stands_for_group) for r in near_duplicates(docs).collect()}
    assert found == {(1, 1, 1, True), (2, 1, 1, False), (2, 2, 1, True), (3, 3, 0, True)}
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[4], rows[5]} and kept.count() == 4


def test_links_count_once_however_blocks_fill(spark, monkeypatch):
    monkeypatch.setattr("erpflow.llm.near_duplicates.BLOCK_GRAMS", 60)
    texts = [" ".join([*(f"w{pair}x{i}" for i in range(60)), end]) for pair in range(24) for end in ("a", "b")]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_links, r.group_id) for r in found} == {(i, 1, i - i % 2) for i in range(48)}


def test_repeated_spans_equal_brute_force(spark):
    rng = random.Random(4)
    source = "".join(rng.choice("ab é") for _ in range(500))
    texts = ["", None, "a" * 90, "ab" * 50, "a" * 90]
    for _ in range(40):
        cuts = [(a := rng.randint(0, 480), a + rng.randint(1, 80)) for _ in range(rng.randint(0, 5))]
        texts.append("".join(source[a:b] + rng.choice(["", "xyz", "q"]) for a, b in cuts))
    content = [(t or "").encode() for t in texts]
    windows = collections.Counter(t[i : i + 20] for t in content for i in range(len(t) - 19))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (20_000, 3):
        for row in repeated_spans(docs, length=20, anchor_bytes=6, sorted_contexts=most).collect():
            text = content[row.doc_id]
            expected = {i + k for i in range(len(text) - 19) if windows[text[i : i + 20]] > 1 for k in range(20)}
            assert {b for s in row.spans for b in range(s.start, s.end)} == expected


def test_remaining_bytes_are_cut_without_python_batches_of_texts(spark):
    rows = [("aébc".encode(), [(0, 2), (4, 5)]), (b"abc", []), (b"", []), (b"abc", [(0, 3)]), (b"abcdef", [(1, 2), (3, 5)])]
    docs = spark.createDataFrame(rows, "content binary, spans array<struct<start: long, end: long>>")
    kept = docs.select(remaining_bytes("content", "spans").alias("kept"))
    assert [bytes(r.kept) for r in kept.collect()] == ["aébc".encode()[2:4], b"abc", b"", b"", b"acf"]
    assert "Python" not in kept._jdf.queryExecution().executedPlan().toString()


def test_toxicity_is_learned_for_documents_held_out(spark):
    folder = tables_dir("sf0.1")
    labels = read_table(spark, folder, "labels")
    scores = score_toxicity(read_table(spark, folder, "documents"), labels)
    held_out = [(r.score, r.toxic) for r in scores.join(labels, "doc_id").filter("held_out").select("score", "toxic").collect()]
    toxic, clean = [s for s, t in held_out if t], [s for s, t in held_out if not t]
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert wins / (len(toxic) * len(clean)) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert [r.score for r in score_toxicity(odd, labels.limit(0)).collect()] == [0.0] * 3


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    folder = tables_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, folder).checkpoint()
        assert kept.columns == docs.columns and 0.5 * before < kept.count() <= before, name
    assert kept.select("doc_id").distinct().count() == kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert packed.select("doc_id").distinct().count() == kept.count()
    assert corpus_pipeline.run(spark, folder).count() == packed.count()
