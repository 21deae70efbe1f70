"""Fill-in-the-middle texts against a plain-Python model, on texts made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from pyspark.sql import functions as F

from eventweave.llm.fill_in_middle import document_middles, fill_in_middle, restored_text

TEXTS = ["", None, "a", "éß漢😀", "has <S> inside", "<", "x<P", ">", "two\nlines\r\n", "\x00", "wörter und 漢字 " * 3000]


def model(doc_id, text):
    """Form, prefix and middle length, and output of one document."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_bytes", [1 << 20, 7])
def test_outputs_equal_the_model_and_can_be_undone(spark, piece_bytes):
    rows = [(i, text, 0) for i, text in enumerate(TEXTS * 20)] + [(None, "no id", 0), (3, "again", 0), (3, "again", 0)]
    if piece_bytes == 7:
        rows = [(i, text and text[:60], n) for i, text, n in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n int").repartition(3)
    out = fill_in_middle(docs, piece_bytes=piece_bytes)
    found = out.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted((str(r.doc_id), r.restored) for r in found) == sorted((str(i), text or "") for i, text, _ in rows)
    for r in found:
        assert r.n == len(r.restored)
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == model(r.doc_id, r.restored)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_ambiguous_markers_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    for markers in (("<P>", "<P>", "<M>"), ("<P", "<P>", "<M>"), ("", "<S>", "<M>"), ("<<P>", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=markers)


def test_digests_of_the_document_table(spark, odd_or_small):
    found = {r.doc_id: r for r in document_middles(spark, odd_or_small).collect()}
    rows = spark.read.parquet(f"{odd_or_small}/documents.parquet").select("doc_id", "text").distinct().collect()
    assert len(rows) >= len(found) > 0
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, []).append(text or "")
    for doc_id, r in found.items():
        assert r.restored_sha256 in {hashlib.sha256(t.encode()).hexdigest() for t in texts[doc_id]}
        assert r.output_sha256 in {hashlib.sha256(model(doc_id, t)[3].encode()).hexdigest() for t in texts[doc_id]}
