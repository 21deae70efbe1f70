"""Sharding, decontamination, toxicity and the whole pipeline, on texts made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from eventweave.llm import toxicity
from eventweave.llm.decontamination import _automaton, benchmark_matches, best_match, find_items
from eventweave.llm.sharding import EXACT_BELOW, SIZE_LEVEL, balanced_shards, longest_first
from eventweave.llm.toxicity import document_toxicity, fit, toxicity_scores
from eventweave.sources.tables import read_table


@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 40)), min_size=1),
    st.lists(st.integers(0, 900), min_size=1, max_size=7),
)
def test_schedule_over_sizes_equals_placing_groups_singly(classes, before):
    classes = sorted(dict(classes).items(), reverse=True)
    heap = sorted(before)
    for size, count in classes:
        for _ in range(count):
            heapq.heapreplace(heap, heap[0] + size)
    sizes, counts = zip(*classes, strict=True)
    taken = longest_first(list(sizes), list(counts), before)
    assert [sum(t) for t in taken] == list(counts)
    loads = [x + sum(s * t[i] for s, t in zip(sizes, taken, strict=True)) for i, x in enumerate(before)]
    assert sorted(loads) == sorted(heap)


def test_shards_keep_equal_texts_together(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice([None, "", "twin", "é" * draw.randint(1, 50)]), -1) for i in range(300)]
    rows += rows[:3]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id bigint, text string, shard int"), 4).collect()
    text, shards, slots = {r[0]: r[1] or "" for r in rows}, defaultdict(set), defaultdict(list)
    for r in found:
        assert r["size"] == len(text[r.doc_id].encode()) + 1
        shards[text[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert balanced_shards(spark.createDataFrame(rows, "doc_id bigint, text string, x int").limit(0)).count() == 0


def test_short_texts_even_out_long_ones(spark):
    draw = random.Random(6)
    sizes = [draw.randint(4000, 200_000) for _ in range(150)] + [draw.randint(1, 300) for _ in range(3000)]
    rows = [(i, str(i).ljust(n, "x")) for i, n in enumerate(sizes)]
    loads = defaultdict(int)
    for r in balanced_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 4).collect():
        loads[r.shard] += r["size"]
    assert len(loads) == 4 and max(loads.values()) - min(loads.values()) <= 301


def test_size_levels_are_few(spark):
    sizes = spark.range(1, 2_000_000, 3).select(F.col("id").alias("bytes")).withColumn("level", F.expr(SIZE_LEVEL))
    found = sizes.agg(
        F.countDistinct("level").alias("levels"),
        F.max((F.col("bytes") - F.col("level")) / F.col("bytes")).alias("off"),
        F.max(F.when(F.col("bytes") < EXACT_BELOW, F.col("bytes") - F.col("level"))).alias("small_off"),
    ).first()
    assert found.levels < 4096 + 9 * 2048 and found.off < 1 / 2048 and found.small_off == 0


@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=30))
def test_bit_parallel_distance_equals_the_table(item, text):
    column = list(range(len(item) + 1))
    best = column[-1]
    for char in text:
        last, column[0] = column[:], 0
        for i, own in enumerate(item, 1):
            column[i] = min(last[i] + 1, column[i - 1] + 1, last[i - 1] + (own != char))
        best = min(best, column[-1])
    assert best_match(item, text)[0] == best


@given(st.lists(st.text("ab ", min_size=4, max_size=24), min_size=1, max_size=3), st.text("ab ", max_size=60), st.data())
def test_items_within_their_budget_are_found_with_their_distance(items, text, data):
    if data.draw(st.booleans()):
        text += items[0] + text[:5]
    found = find_items(text, items, _automaton(items, 0.2), 0.2)
    least = {i: best_match(item, text)[0] for i, item in enumerate(items)}
    assert {i: edits for i, (edits, _) in found.items()} == {
        i: edits for i, edits in least.items() if edits <= int(len(items[i]) * 0.2)
    }


def test_benchmark_items_are_found_with_edits(spark):
    item = "what is the capital of the largest country on the southern continent by area"
    docs = [
        (1, f"Intro. {item.upper()}! End."),
        (2, f"so {item.replace('largest', 'larges').replace('by', 'my')} ok"),
        (3, "what is the capital of the smallest city on the northern island by population"),
        (4, None),
        (5, ""),
        (6, "word " * 50_000 + item),
    ]
    items = [(10, item), (11, item), (12, None), (13, "?!")]
    found = benchmark_matches(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, item_id string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
    )
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {
        (d, i, edits) for d, edits in ((1, 0), (2, 2), (6, 0)) for i in (10, 11)
    }
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_matches(spark.createDataFrame(docs, "doc_id bigint, text string"), none).count() == 0


def test_risk_estimator_separates_positives_hidden_in_unlabelled_text():
    draw = random.Random(6)
    clean = lambda: " ".join(draw.choices([f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], k=30))
    bad = lambda: f"{clean()} {draw.choice(['vile', 'vilest', 'nasty'])} {clean()}"  # stands for toxic text
    weights, bias = fit([bad() for _ in range(150)], [bad() if i % 10 == 0 else clean() for i in range(1500)], 0.1)
    from eventweave.llm.toxicity import text_features

    score = lambda text: 1 / (1 + np.exp(-bias - sum(weights.get(f, 0) * x for f, x in text_features(text).items())))
    assert np.mean([score(bad()) >= 0.3 for _ in range(300)]) > 0.95
    assert np.mean([score(clean()) >= 0.3 for _ in range(300)]) < 0.05


def test_beginnings_count_by_density_and_repeated_lines_once():
    from eventweave.llm.toxicity import text_features

    long = " ".join(f"{a}{b}" for a in "bcdfghjk" for b in "aeiouxyzäöüéèñçß")
    dense, thin = text_features("vilest vileness vilely"), text_features(f"vilest {long}")
    assert dense["vile-"] == 1 and 0.2 < thin["vile-"] < 0.4 and thin["vilest"] == 1
    assert text_features("Vilest one.\nVilest one.") == text_features("vilest one")
    assert text_features("") == {}


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.toxic for r in read_table(spark, sf001, "labels").collect()}
    rows = [r for r in document_toxicity(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    right = sum(r.predicted == labels[r.doc_id] for r in rows)
    assert len(rows) > 50 and right / len(rows) > 0.85


def test_training_texts_are_bounded_where_an_id_repeats(spark, monkeypatch):
    read = []

    def fit_nothing(positive, unlabelled, prior):
        read.append((len(positive), len(unlabelled)))
        return {}, 0.0

    monkeypatch.setattr(toxicity, "fit", fit_nothing)
    docs = spark.range(200).selectExpr("id % 2 AS doc_id", "concat('text ', id) AS text")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, toxic int")
    assert toxicity_scores(docs, labels, positives=5, unlabelled=7).count() == 200
    assert read == [(5, 7)]


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "a", "x")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, None)], "doc_id bigint, toxic int")
    assert [r.predicted for r in toxicity_scores(docs, labels).collect()] == [0, 0]
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_pipeline_stages_keep_the_columns_and_drop_copies(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
    assert 0 < docs.count() < before
    assert docs.groupBy("text").count().where("count > 1").count() == 0
    assert corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().count() == docs.count()
