"""Encoding and decoding against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from eventweave.llm.bpe_codec import (
    Stretches,
    compile_automaton,
    decode_documents,
    document_token_digests,
    encode_documents,
)
from eventweave.llm.merge_automaton import MergeAutomaton

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
with open(FILE, encoding="utf-8") as source:
    DEFINITION = source.read()
LIBRARY = Tokenizer.from_file(FILE)
AUTOMATON = compile_automaton(DEFINITION)
STRETCHES = Stretches(DEFINITION, AUTOMATON)


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet="aehinorst!é", min_size=1, max_size=24))
def test_words_follow_the_accepted_path(word):
    for symbols, _ in LIBRARY.pre_tokenizer.pre_tokenize_str(word):
        assert AUTOMATON.encode(symbols) == [t.id for t in LIBRARY.model.tokenize(symbols)]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12), st.text("abc", min_size=1, max_size=14))
def test_any_list_of_merges(picks, word):
    """Random merges of three letters, repeated letters among them."""
    vocabulary, merges = {"a": 0, "b": 1, "c": 2}, []
    for i, j in picks:
        tokens = list(vocabulary)
        pair = tokens[i % len(tokens)], tokens[j % len(tokens)]
        if "".join(pair) not in vocabulary:
            merges.append(pair)
            vocabulary["".join(pair)] = len(vocabulary)
    expected = [t.id for t in BPE(vocabulary, merges).tokenize(word)]
    assert MergeAutomaton(vocabulary, merges).encode(word) == expected


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet=st.sampled_from("aB's'tll 12!?<|>\t\n\x7f") | st.characters(exclude_categories=["Cs"])))
def test_stretches_equal_the_library(text):
    found = b"".join(map(STRETCHES.__getitem__, text.encode().split()))
    assert np.frombuffer(found, "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_documents_equal_the_library_both_ways(spark):
    texts = [
        None, "", " \n\t ", "Hello  WORLD!! it's 12,5", "a<|endoftext|>B<|startoftext|>", "<|endoftext", "ΑΣ Σ İ ß ﬁ",
        "é ́x", "x\x1cy\x85z\xa0q​w", "漢字かな交じり文", "😀😀 👩‍👩‍👧", "\x00\x01", "z" * 5000, "Straße über " * 20000,
    ]
    rows = [(i, text, 0) for i, text in enumerate(texts)] + [(None, "no id", 0), (3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    found = decode_documents(encode_documents(docs, DEFINITION), DEFINITION).collect()
    assert len(found) == len(rows)
    expected = {i: LIBRARY.encode(text or "", add_special_tokens=False).ids for i, text, _ in rows}
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id]
        assert r.text == LIBRARY.decode(expected[r.doc_id], skip_special_tokens=False)
    assert encode_documents(docs.limit(0), DEFINITION).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    layout = json.loads(DEFINITION)
    layout["model"]["end_of_word_suffix"] = None
    with pytest.raises(ValueError):
        compile_automaton(json.dumps(layout))


def test_digests_of_the_document_table(spark, odd_or_small):
    texts = spark.read.parquet(f"{odd_or_small}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in texts:
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        decoded = LIBRARY.decode(ids, skip_special_tokens=False).encode()
        packed = np.array(ids, "<u4").tobytes()
        expected.append((doc_id, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
    found = [tuple(r) for r in document_token_digests(spark, odd_or_small).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
