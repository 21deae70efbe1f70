"""Packing: ids equal the tokenizer's, every id is packed once, shares hold."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweave.llm.mixture_packing import Dealer, deal_phases, encoder, pack, served

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, source string, length string"


@pytest.fixture(scope="module")
def plain_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encode():
    with open(FILE, encoding="utf-8") as file:
        return encoder(file.read())


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(" \n\t ab'sé1,.<|>🙂end") | st.characters(exclude_categories=["Cs"])))
def test_ids_are_the_tokenizers(encode, plain_ids, text):
    assert np.frombuffer(encode(text), "<u4").tolist() == plain_ids(text)


def test_special_tokens_that_a_text_spells_out(encode, plain_ids):
    text = "a <|endoftext|> b"
    assert np.frombuffer(encode(text), "<u4").tolist() == plain_ids(text)
    assert 50256 in plain_ids(text)
    with open(FILE, encoding="utf-8") as file:
        ordinary = np.frombuffer(encoder(file.read(), read_special=False)(text), "<u4").tolist()
    assert 50256 not in ordinary and len(ordinary) > len(plain_ids(text))


@given(st.lists(st.integers(0, 50), min_size=1, max_size=6), st.data())
def test_served_slots_add_up_and_never_fall(slots, data):
    weights = data.draw(st.lists(st.integers(0, 5), min_size=len(slots), max_size=len(slots)))
    phases = deal_phases(slots, weights)
    assert [sum(x) for x in zip(*(p.slots for p in phases), strict=True)] == (slots if any(slots) else [])
    for phase in phases:
        before = [0] * len(slots)
        for dealt in range(1, sum(phase.slots) + 1):
            now = served(phase, dealt)
            assert sum(now) == dealt and all(a <= b for a, b in zip(before, now, strict=True))
            before = now
        assert before == list(phase.slots)


def test_proportions_hold_in_every_sequence():
    dealer = Dealer([6400, 3200, 3200], [2, 1, 1], 16, 128)
    for queue, share in ((0, 64), (1, 32), (2, 32)):
        per_sequence, token = defaultdict(int), 0
        while token < dealer.totals[queue]:
            _, end, place = dealer.run_at(queue, token)
            per_sequence[place // 128] += end - token
            token = end
        assert all(abs(n - share) <= 16 for n in per_sequence.values())


@pytest.mark.parametrize("weights", [None, {"a": 3.0, "b": 1.0}])
def test_every_id_lies_in_exactly_one_piece(spark, plain_ids, weights):
    texts = {1: "one two " * 400, 2: None, 3: "", 4: "x", 5: "word  two\n\nthree " * 90, 6: "é" * 999, 7: "x <|endoftext|> y"}
    rows = [(i, t, [None, "a", "b"][i % 3], "clash") for i, t in texts.items()]
    pieces = pack(spark.createDataFrame(rows, SCHEMA).repartition(3), FILE, weights, 64, 16).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own = np.array(plain_ids(texts[p.doc_id] or "")[p.start : p.start + p.length], "<u4")
        assert (len(own), zlib.crc32(own.tobytes())) == (p.length, p.ids_crc32)
        docs[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))

    def covered(spans):
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        return end

    assert {i: covered(s) for i, s in docs.items()} == {i: len(plain_ids(t or "")) for i, t in texts.items()}
    filled = [covered(sequences[i]) for i in range(len(sequences))]
    assert set(filled[:-1]) == {64} and 0 < filled[-1] <= 64


def test_repeated_rows_and_an_empty_table(spark):
    same = spark.createDataFrame([(1, "a b", "s", "")] * 3, SCHEMA)
    assert sum(p.length for p in pack(same, FILE).collect()) == 9
    assert pack(same.limit(0), FILE).collect() == []
