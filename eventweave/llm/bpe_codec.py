"""Byte-pair encoding and decoding of documents with a tokenization automaton.

The automaton is compiled once from the merges of a ``tokenizers`` file and sent
to the tasks.  It suits tokenizers that mark word ends and drop white space: there
a stretch between white space always has the same ids, so each stretch is looked
up once and reused.  Ids are stored as little-endian unsigned 32-bit integers, which is
compact and can be hashed as it is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.batches import portions
from eventweave.llm.merge_automaton import MergeAutomaton
from eventweave.llm.scratch import whole_text
from eventweave.sources.tables import read_table

KNOWN_STRETCHES = 600_000
LONGEST_KNOWN = 64


class Words(dict):
    """Ids of pre-split words, filled as they are asked for."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> list[int]:
        ids = self.automaton.encode(word)
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_STRETCHES:
                self.clear()
            self[word] = ids
        return ids


class Stretches(dict):
    """Ids of stretches of text without white space, as bytes, filled as they are asked for."""

    def __init__(self, definition: str, automaton: MergeAutomaton):
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer, layout = Tokenizer.from_str(definition), json.loads(definition)
        self.words = Words(automaton)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.added = {t["content"]: t["id"] for t in layout["added_tokens"]}
        self.cut = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.ascii_words = ascii_splitter(layout)

    def _ids(self, plain: str) -> list[int]:
        if self.ascii_words and plain.isascii() and plain.isprintable():
            return [i for word in self.ascii_words(plain.lower()) for i in self.words[word]]
        if self.normalizer:
            plain = self.normalizer.normalize_str(plain)
        return [i for word, _ in self.splitter.pre_tokenize_str(plain) for i in self.words[word]]

    def __missing__(self, stretch: bytes) -> bytes:
        text, ids, at = stretch.decode("utf-8", "replace"), [], 0
        for found in self.cut.finditer(text):
            ids += self._ids(text[at : found.start()])
            ids.append(self.added[found[0]])
            at = found.end()
        ids += self._ids(text[at:])
        packed = np.array(ids, "<u4").tobytes()
        if len(stretch) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_STRETCHES:
                self.clear()
            self[stretch] = packed
        return packed


def ascii_splitter(layout: dict) -> Callable[[str], list[str]] | None:
    """A quick way to split lower-case printable ASCII, for files that only lower-case and match a pattern."""
    steps = [step["type"] for step in (layout["normalizer"] or {}).get("normalizers", ())]
    splits = (layout["pre_tokenizer"] or {}).get("pretokenizers", ())
    if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        return None
    split, byte_level = splits
    # Bytes of such characters stand for themselves in a byte-level vocabulary.
    if split["behavior"] != "Removed" or not split["invert"] or byte_level["use_regex"] or byte_level["add_prefix_space"]:
        return None
    return regex.compile(split["pattern"]["Regex"]).findall


def compile_automaton(definition: str) -> MergeAutomaton:
    """The automaton of a ``tokenizers`` file's content.

    Raises ``ValueError`` for tokenizers that keep white space or otherwise need
    more than the text between white space.
    """
    layout = json.loads(definition)
    model = layout["model"]
    odd = [t for t in layout["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]]
    if (
        model["type"] != "BPE"
        or not model["end_of_word_suffix"]
        or model["continuing_subword_prefix"]
        or model["dropout"]
        or model["ignore_merges"]
        or odd
        or any(re.search(r"\s", t["content"]) for t in layout["added_tokens"])
    ):
        raise ValueError("needs a byte-pair tokenizer with word ends and plain added tokens")
    merges = (tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
    return MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])


def labels(definition: str) -> pa.Array:
    """The text on the arcs of each id, followed by a space; ids without a token have none."""
    layout = json.loads(definition)
    tokens = layout["model"]["vocab"] | {t["content"]: t["id"] for t in layout["added_tokens"]}
    out = [""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        out[i] = f"{token} "
    return pa.array(out, pa.string())


def _encoded(
    definition: str, automaton: MergeAutomaton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    known = Stretches(definition, automaton)
    for batch in batches:
        for some in portions(batch, "text"):
            # Splitting bytes divides at ASCII white space only, which every such tokenizer drops.
            ids = [b"".join(map(known.__getitem__, text.as_buffer().to_pybytes().split())) for text in some["text"]]
            yield some.drop_columns("text").append_column("ids", pa.array(ids, pa.binary()))


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every document, from rows ``doc_id, text``.

    ``definition`` is the content of a ``tokenizers`` JSON file; its truncation and
    padding are not used and no special tokens are added.  Special tokens that a
    text spells out become their ids.  Null and empty texts have no ids, repeated
    rows each get a row, and other columns are ignored.

    Returns ``doc_id, ids``, four bytes an id.
    """
    automaton = compile_automaton(definition)
    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), whole_text(docs).alias("text")).mapInArrow(
        partial(_encoded, definition, automaton), "doc_id bigint, ids binary"
    )


def _decoded(names: pa.Array, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in portions(batch, "ids", 1 << 20):
            texts = []
            for ids in some["ids"]:
                said = names.take(pa.array(np.frombuffer(ids.as_buffer(), "<u4"))) if ids.is_valid else names[:0]
                # The labels lie one after the other in the array's data.
                data = said.buffers()[2]
                texts.append(data.to_pybytes()[:-1] if data else b"")
            yield some.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``text``: the labels of its ``ids``, special ones too, joined by spaces.

    A null or empty ``ids`` gives an empty text.  An id that the tokenizer lacks
    fails the job.
    """
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(partial(_decoded, labels(definition)), "doc_id bigint, ids binary, text string")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode all ``documents`` and digest both results.

    The tokenizer defaults to the byte-pair one with word ends in ``TOKENIZER_DIR``.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as source:
        definition = source.read()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), definition)
    return decode_documents(encoded, definition).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "utf-8"), 256).alias("decoded_sha256"),
    )
