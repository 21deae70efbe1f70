"""Benchmark items inside documents, found by pigeonhole edit matching.

An item with an error budget of ``e`` edits is split into ``e + 1`` pieces: a
copy with at most ``e`` edits leaves one piece intact.  An Aho-Corasick
automaton finds all pieces in one pass over a document, and Myers' bit-parallel
edit distance verifies the place around each hit.

Items are a stated query set.  They are taken in blocks of bounded size, each
of which is carried past all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventweave.llm.scratch import Scratch, text_key, whole_text
from eventweave.sources.tables import read_table

MATCHES = "doc_id bigint, text_key bigint, item_id bigint, edits int, passage string"
BLOCK_CHARS = 4_000_000
NOT_WORD = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower-case words with single spaces between and around them."""
    return f" {NOT_WORD.sub(' ', text.lower()).strip()} "


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any stretch of ``text``, and the stretch's end.

    Myers' algorithm: one column of the distance table is two bit vectors.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    up, down, distance = full, 0, size
    best = (size, 0)
    for end, char in enumerate(text, 1):
        equal = where.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        if right & top:
            distance += 1
        elif left & top:
            distance -= 1
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item's ``budget + 1`` pieces with their starts; lengths differ by at most one."""
    cuts = [i * len(item) // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _automaton(items: list[str], error_rate: float):
    found: dict[str, list[tuple[int, int]]] = {}
    for i, item in enumerate(items):
        for start, piece in pieces(item, int(len(item) * error_rate)):
            found.setdefault(piece, []).append((i, start))
    automaton = ahocorasick.Automaton()
    for piece, places in found.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton


def find_items(text: str, items: list[str], automaton, error_rate: float) -> dict[int, tuple[int, str]]:
    """By item, the fewest edits and the passage, for items within their budget."""
    best: dict[int, tuple[int, str]] = {}
    seen: dict[int, int] = {}
    for last, (length, places) in automaton.iter(text):
        for i, start in places:
            at = last + 1 - length - start
            item = items[i]
            budget = int(len(item) * error_rate)
            # The pieces of one copy point to one place, but for shifts by its insertions and deletions.
            if seen.get(i) == at:
                continue
            seen[i] = at
            low = max(0, at - budget)
            edits, end = best_match(item, text[low : at + len(item) + budget])
            if edits <= budget and (i not in best or edits < best[i][0]):
                end += low
                best[i] = (edits, text[max(0, end - len(item)) : end].strip())
    return best


def _matches(items: list[tuple[int, str]], error_rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [text for _, text in items]
        automaton = _automaton(texts, error_rate)
        for batch in batches:
            out = []
            ids = zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), strict=True)
            for names, text in zip(ids, batch["text"], strict=True):
                for i, (edits, passage) in find_items(
                    plain(text.as_py()), texts, automaton, error_rate
                ).items():
                    out.append((*names, items[i][0], edits, passage))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                    ["doc_id", "text_key", "item_id", "edits", "passage"],
                )

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Documents that hold a benchmark item with at most ``error_rate`` edits a character.

    Case, punctuation and white space are ignored on both sides, and an item
    only matches whole words.  Null or wordless texts and items match nothing;
    repeated rows on either side are reported as often as they occur.

    Returns ``doc_id, text_key, item_id, edits, passage``: the best match of each
    item in each document, with its normalised passage.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    scratch = Scratch(docs.sparkSession, "decontamination")
    texts = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        text_key(docs).alias("text_key"),
        whole_text(docs).alias("text"),
    )
    found, block, size = [], [], 0

    def scan(items):
        found.append(scratch.keep(texts.mapInArrow(_matches(items, error_rate), MATCHES)))

    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = plain(row.text or "")
        if not item.strip():
            continue
        block.append((row.item_id, item))
        size += len(item)
        if size >= BLOCK_CHARS:
            scan(block)
            block, size = [], 0
    if block or not found:
        scan(block or [(None, "\0")])
    return reduce(DataFrame.unionByName, found)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of all ``benchmark`` items in all ``documents``."""
    return benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    ).drop("text_key")
