"""Exact, fuzzy and passage deduplication against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from eventweave.llm.components import component_roots
from eventweave.llm.passage_dedup import FACTOR, _powers, parted, remove_repeated_passages, repeated_windows
from eventweave.llm.radix_dedup import exact_groups
from eventweave.llm.scratch import Scratch, one_of_each
from eventweave.llm.simhash_dedup import codeword_indices, fingerprint, fuzzy_keys, golay_tables, near_duplicates

SCHEMA = "doc_id bigint, text string, keep_id string, `group` string"


def frame(spark, rows):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)


def test_exact_groups_equal_a_dictionary(spark):
    long = "ab" * 3000
    texts = ["A b", "a B", "a b ", "", None, "é", "É", long, long + "c", long.upper(), "a b", "a"]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in exact_groups(frame(spark, rows), first_digit=2, widen=4).collect()}
    lower = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t in rows}
    for i, own in lower.items():
        same = [j for j, other in lower.items() if other == own]
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256(own.encode()).hexdigest()


def test_one_of_repeated_rows_stays(spark):
    docs = frame(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (2, "A")])
    kept = one_of_each(docs, exact_groups(docs))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "c"), (1, "b"), (2, "A")]
    assert kept.columns == docs.columns


@pytest.mark.parametrize("operator", [exact_groups, near_duplicates, remove_repeated_passages])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(frame(spark, [(1, "a")]).limit(0)).collect() == []


def test_golay_indices_are_shared_within_two_bits():
    draw = random.Random(1)
    words = [draw.getrandbits(23) for _ in range(300)]
    near = [w ^ sum(1 << b for b in draw.sample(range(23), draw.randint(0, 2))) for w in words]
    tables = golay_tables()
    for a, b in zip(*(codeword_indices(np.array(x), tables) for x in (words, near)), strict=True):
        assert set(a[a >= 0]) & set(b[b >= 0])


def test_fingerprints_within_three_bits_share_a_key():
    draw = random.Random(2)
    one = np.array([draw.getrandbits(64) for _ in range(3000)], np.uint64)
    flips = [sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for _ in one]
    tables = golay_tables()
    keys = []
    for prints in (one, one ^ np.array(flips, np.uint64)):
        found = [set() for _ in one]
        for key, row in zip(*fuzzy_keys(prints, tables), strict=True):
            found[row].add(key)
        keys.append(found)
    assert all(a & b for a, b in zip(*keys, strict=True))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    base = [" ".join(draw.choices("red green blue cyan pink gold".split(), k=400)) for _ in range(6)]
    texts = ["", None, " \n", "one", "ONE", "one two"]
    for text in base:
        for _ in range(30):
            words = text.split()
            words[draw.randrange(400)] = draw.choice("red tan".split())
            texts.append(" ".join(words))
    found = {r.doc_id: r for r in near_duplicates(frame(spark, enumerate(texts))).collect()}
    prints = [fingerprint(t or "") for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)
    }
    assert len(set(prints)) > len(set(label)) + 10  # links between different fingerprints are tested


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    roots = component_roots(spark.createDataFrame(links, "a bigint, b bigint"), Scratch(spark, "test"))
    assert {tuple(r) for r in roots.collect()} == {(i, 0) for i in range(1, 41)} | {
        (i, 100) for i in range(101, 140)
    }


def test_repeated_windows_equal_counting():
    draw = random.Random(4)
    segments = [draw.choices([b"a", b"b", b"c"], k=draw.randint(4, 30)) for _ in range(40)]
    copies = [draw.randint(1, 2) for _ in segments]
    counts = Counter()
    for words, n in zip(segments, copies, strict=True):
        for i in range(len(words) - 3):
            counts[tuple(words[i : i + 4])] += n
    for words, again in zip(segments, repeated_windows(segments, copies, 4), strict=True):
        assert again.tolist() == [counts[tuple(words[i : i + 4])] > 1 for i in range(len(words) - 3)]


@pytest.mark.parametrize("window", [3, 12])
@pytest.mark.parametrize("crowd", [500, 1])
def test_passage_removal_equals_brute_force(spark, window, crowd):
    draw = random.Random(window)
    common = [str(draw.random()) for _ in range(40)]
    rows = [(0, None), (1, ""), (2, "a"), (3, "same again " * 50), (4, "x y z"), (4, "x y z"), (None, "x y z")]
    for i in range(5, 60):
        at = draw.randrange(30)
        own = [str(draw.random()) for _ in range(40)]
        rows.append((i, " \n".join(own[:20] + common[at : at + draw.randrange(25)] + own[20:])))
    counts = Counter()
    split = [(i, (t or "").split()) for i, t in rows]
    for _, words in split:
        counts.update(tuple(words[k : k + window]) for k in range(len(words) - window + 1))
    expected = []
    for i, words in split:
        gone = {
            k + j
            for k in range(len(words) - window + 1)
            if counts[tuple(words[k : k + window])] > 1
            for j in range(window)
        }
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((i is None, i, len(words), len(gone), kept))
    found = remove_repeated_passages(frame(spark, rows), window, crowd).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == sorted(expected)


def test_contexts_of_a_common_line_part():
    draw = random.Random(9)
    line = [b"common%d" % i for i in range(12)]
    powers, inverse = _powers(FACTOR, 1 << 10), _powers(pow(FACTOR, -1, 1 << 64), 1 << 10)
    routes = Counter()
    for _ in range(2000):
        around = [b"w%d" % draw.randrange(10**9) for _ in range(68)]
        text = around[:34] + line + around[34:]
        for begin, windows, route, _ in zip(*parted(text, 35, powers, inverse), strict=True):
            routes[route] += 1
            assert 0 <= begin < begin + windows <= len(text) - 34
    # All windows with the line would meet at the anchor that lies in it; now few do.
    assert max(routes.values()) < 0.2 * 2000
