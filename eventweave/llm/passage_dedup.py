"""Removal of passages that occur more than once in a corpus.

Every run of ``window`` words whose sequence also starts somewhere else is
found with FM-indexes, one per shard, and its words are removed.

All occurrences of one window must meet in one shard, so windows are routed by
their content: each has an anchor, the least hash of the short word runs in it,
and neighbouring windows with one anchor form a segment.  Only segments whose
anchor occurs again can repeat.  Equal segments are collapsed with a count
before any text moves, so thousands of copies reach a shard as one.  There the
segments are indexed and streamed against the index, which gives the length of
the longest repeated match at each word; matches as long as a window are
reported.

A common phrase can be the anchor of very many different segments.  Those are cut
again where further, independent anchors change, and travel by all their anchors.
Equal windows have equal anchors and still meet, while windows that only share the
phrase mostly part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.fm_index import FMIndex
from eventweave.llm.scratch import Scratch, whole_text
from eventweave.sources.tables import read_table

ANCHOR_WORDS = 8
SHARD_WORDS = 300_000
CROWD = 500  # different segments of one anchor from which on they are cut again
# Odd factors that give each further anchor an order of its own.
FURTHER = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)
FACTOR = 0x9E3779B97F4A7C15  # odd, so its powers can be undone modulo 2^64
SEGMENTS = (
    "doc_id bigint, doc_key bigint, begin int, windows int, anchor bigint, content bigint, hits int"
)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


class Windows:
    """Hashes of a text's words that give those of any stretch of it."""

    def __init__(self, words: list[bytes], window: int, powers: np.ndarray, inverse: np.ndarray):
        self.window, self.inverse, self.count = window, inverse, len(words) - window + 1
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * powers[: len(words)], dtype=np.uint64)]
        size = min(ANCHOR_WORDS, window)
        self.runs = (self.sums[size:] - self.sums[:-size]) * inverse[: len(words) - size + 1]

    def anchors(self, factor: int = 1) -> np.ndarray:
        """The least hash of the short word runs in each window."""
        least, width, target = _mixed(self.runs * np.uint64(factor)), 1, len(self.runs) - self.count + 1
        while width < target:
            step = min(width, target - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        return least

    def segments(self, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and content hash of the stretches between changes."""
        begin = np.flatnonzero(np.r_[True, changes])
        windows = np.diff(np.r_[begin, self.count])
        content = (self.sums[begin + windows + self.window - 1] - self.sums[begin]) * self.inverse[begin]
        return begin, windows, _mixed(content)


def anchored_segments(words: list[bytes], window: int, powers: np.ndarray, inverse: np.ndarray):
    """Segments of a text: first window, number of windows, anchor, content hash, hits.

    ``hits`` is 2 where the anchor's word run occurs again in the same text.
    """
    text = Windows(words, window, powers, inverse)
    least = text.anchors()
    begin, windows, content = text.segments(least[1:] != least[:-1])
    ordered = np.sort(_mixed(text.runs))
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    hits = 1 + np.isin(least[begin], twice) if len(twice) else np.ones(len(begin), np.int64)
    return begin, windows, least[begin], content, hits


def parted(words: list[bytes], window: int, powers: np.ndarray, inverse: np.ndarray):
    """Cut a segment where further anchors change: first window, number of windows, route, content."""
    text = Windows(words, window, powers, inverse)
    changes, route = np.zeros(text.count - 1, bool), np.zeros(text.count, np.uint64)
    for factor in FURTHER:
        least = text.anchors(factor)
        changes |= least[1:] != least[:-1]
        route = _mixed(route * np.uint64(FACTOR) + least)
    begin, windows, content = text.segments(changes)
    return begin, windows, route[begin], content


def _segments(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        undo = pow(FACTOR, -1, 1 << 64)
        powers, inverse = _powers(FACTOR, 1 << 16), _powers(undo, 1 << 16)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some, found, of = batch.slice(at, 500), [], []
                for row, text in enumerate(some["text"]):
                    words = text.as_py().encode().split()
                    if len(words) < window:
                        continue
                    if len(words) >= len(powers):
                        powers, inverse = _powers(FACTOR, 2 * len(words)), _powers(undo, 2 * len(words))
                    found.append(anchored_segments(words, window, powers, inverse))
                    of.append(np.full(len(found[-1][0]), row))
                if not found:
                    continue
                begin, windows, anchor, content, hits = (np.concatenate(x) for x in zip(*found, strict=True))
                rows = pa.array(np.concatenate(of))
                yield pa.RecordBatch.from_arrays(
                    [
                        some["doc_id"].take(rows),
                        some["doc_key"].take(rows),
                        pa.array(begin.astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array(hits.astype(np.int32)),
                    ],
                    [x.split()[0] for x in SEGMENTS.split(", ")],
                )

    return run


PIECES = (
    "anchor bigint, content bigint, copies bigint, crowded boolean, shift int, route bigint, piece bigint, words binary"
)


def _cut_segments(window: int):
    """The words of each segment placed in a document, in several pieces where its anchor is crowded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        undo = pow(FACTOR, -1, 1 << 64)
        powers, inverse = _powers(FACTOR, 1 << 12), _powers(undo, 1 << 12)
        names, kinds = zip(*(column.split() for column in PIECES.split(", ")), strict=True)
        arrow = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                out = []
                for row in batch.slice(at, 200).to_pylist():
                    words = row["text"].encode().split()
                    for s in row["segments"]:
                        own = words[s["begin"] : s["begin"] + s["windows"] + window - 1]
                        known = (s["anchor"], s["content"], s["copies"], s["crowded"])
                        if not s["crowded"]:
                            out.append((*known, 0, s["anchor"], s["content"], b" ".join(own)))
                            continue
                        if len(own) >= len(powers):
                            powers, inverse = _powers(FACTOR, 2 * len(own)), _powers(undo, 2 * len(own))
                        for begin, windows, route, content in zip(*parted(own, window, powers, inverse), strict=True):
                            part = own[begin : begin + windows + window - 1]
                            route, content = (int(x.view(np.int64)) for x in (route, content))
                            out.append((*known, int(begin), route, content, b" ".join(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, arrow[kind]) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names
                )

    return run


def repeated_windows(segments: list[list[bytes]], copies: list[int], window: int) -> list[np.ndarray]:
    """For each segment, which of its windows occur more than once among all segments."""
    numbers: dict[bytes, int] = {}
    text = np.fromiter(
        (n for s in segments for n in (*(numbers.setdefault(w, len(numbers) + 1) for w in s), 0)), np.int64
    )
    lengths = np.array([len(s) + 1 for s in segments])
    index = FMIndex(text, np.repeat(copies, lengths), window)
    starts = np.cumsum(lengths) - lengths
    windows = lengths - window
    edges = np.cumsum(windows)
    ends = np.arange(edges[-1]) + np.repeat(starts + window - (edges - windows), windows)
    again = index.matching_lengths(text, ends, window) >= window
    return np.split(again, edges[:-1])


def _search(window: int):
    """Index one shard after another and report the repeated word ranges of its segments."""

    def shard(rows: list[tuple]) -> pa.RecordBatch:
        routes, pieces, copies, texts = zip(*rows, strict=True)
        out = []
        found = repeated_windows([t.split(b" ") for t in texts], list(copies), window)
        for route, piece, again in zip(routes, pieces, found, strict=True):
            edges = np.flatnonzero(np.diff(np.r_[False, again, False].astype(np.int8)))
            for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                out.append((route, piece, first, last + window - 1))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            ["route", "piece", "first", "last"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0
        for batch in batches:
            for row in zip(*(batch[n].to_pylist() for n in ("route", "piece", "copies", "words")), strict=True):
                # A shard holds all pieces of its routes.
                if words >= SHARD_WORDS and row[0] != held[-1][0]:
                    yield shard(held)
                    held, words = [], 0
                held.append(row)
                words += row[3].count(b" ") + 1
        if held:
            yield shard(held)

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
            words = text.as_py().encode().split()
            kept = words
            if spans:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, [s["first"] for s in spans], 1)
                np.add.at(depth, [s["last"] for s in spans], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            out.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n_words, n_removed, kept = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(n_words, pa.int64()),
                pa.array(n_removed, pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                pa.array([x.decode() for x in kept], pa.string()),
            ],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 35, crowd: int = CROWD) -> DataFrame:
    """Remove every word in a run of ``window`` words that also starts elsewhere.

    Words are split at ASCII white space and compared unchanged.  Runs lie
    within one document, may repeat within it, and are judged on the input, so
    no occurrence stays.  A null text has no words.  Repeated rows are copies of
    each other and lose all runs.  Other columns are ignored.

    Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text``, the kept
    words joined by one space.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    text = whole_text(docs)
    texts = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        # Tells apart rows that share an id.
        F.xxhash64(text).alias("doc_key"),
        text.alias("text"),
    )
    segments = scratch.keep(texts.mapInArrow(_segments(window), SEGMENTS))
    anchors = scratch.keep(
        segments.groupBy("anchor").agg(F.sum("hits").alias("hits")).where("hits > 1").select("anchor")
    )
    again = scratch.keep(segments.drop("hits").join(anchors, "anchor"))
    distinct = scratch.keep(
        again.groupBy("anchor", "content").agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("doc_key", "doc_id", "begin", "windows")).alias("at"),
        )
    )
    crowds = distinct.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor", F.lit(True).alias("crowd"))
    places = (
        distinct.join(crowds, "anchor", "left")
        .withColumn("crowded", F.coalesce("crowd", F.lit(False)))
        .groupBy(F.col("at.doc_id").alias("in_id"), F.col("at.doc_key").alias("in_key"))
        .agg(F.collect_list(F.struct("anchor", "content", "copies", "crowded", "at.begin", "at.windows")).alias("segments"))
    )
    pieces = scratch.keep(
        texts.join(places, F.expr("doc_key = in_key AND doc_id <=> in_id"))
        .select("text", "segments")
        .mapInArrow(_cut_segments(window), PIECES)
    )
    crowded = pieces.where("crowded")
    # Many segments of a crowded anchor have a piece in common, which travels once.
    shared = crowded.groupBy("route", "piece").agg(F.sum("copies").alias("copies"), F.first("words").alias("words"))
    found = scratch.keep(
        pieces.where("NOT crowded")
        .select("route", "piece", "copies", "words")
        .unionByName(shared)
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(_search(window), "route bigint, piece bigint, first int, last int")
    )
    placed = crowded.select("anchor", "content", "shift", "route", "piece").join(found, ["route", "piece"])
    found = found.select(F.col("route").alias("anchor"), F.col("piece").alias("content"), "first", "last").unionByName(
        placed.select(
            "anchor", "content", (F.col("shift") + F.col("first")).alias("first"), (F.col("shift") + F.col("last")).alias("last")
        )
    )
    spans = (
        again.join(found, ["anchor", "content"])
        .groupBy(F.col("doc_id").alias("in_id"), F.col("doc_key").alias("in_key"))
        .agg(
            F.collect_set(
                F.struct((F.col("begin") + F.col("first")).alias("first"), (F.col("begin") + F.col("last")).alias("last"))
            ).alias("spans")
        )
    )
    return (
        texts.join(spans, F.expr("doc_key = in_key AND doc_id <=> in_id"), "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _without, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"
        )
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` without passages of 35 repeated words."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")
