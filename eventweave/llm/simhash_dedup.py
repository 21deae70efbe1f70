"""Near-duplicate groups from SimHash fingerprints, found by Golay-code hashing.

A 64-bit fingerprint is cut into two 23-bit segments and an 18-bit tail.  The
perfect binary Golay code gives each 23-bit segment one or six nearby codeword
indices such that segments differing in at most two bits share an index.  With
at most three differing bits in the whole fingerprint, pigeonholing the errors
over the segments leaves a few cases, and each has keys of 33 bits or more
that both fingerprints share:

* at most one tail error, at most two in each segment: an index of both
  segments and the intact half of the tail;
* one segment intact, at most two errors in the other: the intact segment and
  an index of the other;
* three errors in one segment: the other segment and the tail.

Equal fingerprints are collapsed first.  Fingerprints sharing a key are
verified by their exact bit distance inside sorted partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.components import component_roots
from eventweave.llm.scratch import Scratch, text_key, whole_text
from eventweave.sources.tables import read_table

SEED = 42
DISTANCE = 3
GOLAY_POLYNOMIAL = 0b110001110101
SEGMENT = 23


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; zero for a text without words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array(
                [fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(prints.view(np.int64))],
                ["doc_id", "text_key", "print"],
            )

    return run


def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits, and by syndrome the error patterns to undo.

    The first pattern leads to the nearest codeword (at most three errors); the
    five others, where the nearest is three away, to the codewords four away.
    """

    def syndrome(word: int) -> int:
        for bit in range(SEGMENT - 1, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_POLYNOMIAL << (bit - 11)
        return word

    low = np.array([syndrome(w) for w in range(1 << 12)], np.int64)
    high = np.array([syndrome(w << 12) for w in range(1 << 11)], np.int64)
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(SEGMENT), weight):
            word = sum(1 << b for b in bits)
            errors[syndrome(word)].append(word)
    table = np.full((1 << 11, 6), -1, np.int64)
    for s, found in enumerate(errors):
        table[s, : len(found)] = found
    return low, high, table


def codeword_indices(segments: np.ndarray, golay: tuple[np.ndarray, ...]) -> np.ndarray:
    """Six nearby codeword indices for each 23-bit segment; -1 where there is only one."""
    low, high, table = golay
    errors = table[low[segments & 0xFFF] ^ high[segments >> 12]]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def fuzzy_keys(prints: np.ndarray, golay: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints, and for each key the row of its fingerprint."""
    whole = prints.astype(np.uint64)
    mask = np.uint64((1 << SEGMENT) - 1)
    a = (whole & mask).astype(np.int64)
    b = (whole >> np.uint64(SEGMENT) & mask).astype(np.int64)
    tail = (whole >> np.uint64(2 * SEGMENT)).astype(np.int64)
    near_a, near_b = codeword_indices(a, golay), codeword_indices(b, golay)
    pair = (near_a[:, :, None] << 12 | near_b[:, None, :]).reshape(len(whole), 36)
    pair[((near_a < 0)[:, :, None] | (near_b < 0)[:, None, :]).reshape(len(whole), 36)] = -1
    cases = [
        (pair, (tail & 511)[:, None], 9),
        (pair, (tail >> 9)[:, None], 9),
        (near_b, a[:, None], SEGMENT),
        (near_a, b[:, None], SEGMENT),
        (a[:, None], tail[:, None], 18),
        (b[:, None], tail[:, None], 18),
    ]
    keys = [
        np.where(first < 0, -1, (np.int64(case) << 60) | (first << bits) | second)
        for case, (first, second, bits) in enumerate(cases)
    ]
    keys = np.concatenate(keys, axis=1)
    rows, columns = np.nonzero(keys >= 0)
    return keys[rows, columns], rows


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    golay = golay_tables()
    for batch in batches:
        prints = batch["print"].to_numpy()
        for start in range(0, len(prints), 1000):
            part = prints[start : start + 1000]
            keys, rows = fuzzy_keys(part.view(np.uint64), golay)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["key", "print"])


def _spanning(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a bucket's fingerprints as all its close pairs would."""
    found, rest, queue = [], prints, []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = np.bitwise_count(rest ^ at) <= distance
        if near.any():
            new = rest[near]
            found.append((np.full(len(new), at), new))
            queue.extend(new)
            rest = rest[~near]
    return found


def _bucket_links(keys: np.ndarray, prints: np.ndarray, distance: int):
    """Verified links among fingerprints with equal keys; rows are sorted by key."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(edges)
    found = []
    large = sizes > 16
    for i in np.flatnonzero(large):
        found += _spanning(prints[edges[i] : edges[i + 1]], distance)
    small = np.repeat(~large, sizes)
    keys, prints = keys[small], prints[small]
    for lag in range(1, 16):
        same = np.flatnonzero(keys[lag:] == keys[:-lag])
        if not len(same):
            break
        one, other = prints[same], prints[same + lag]
        near = np.bitwise_count(one ^ other) <= distance
        found.append((one[near], other[near]))
    if not found:
        return np.empty((2, 0), np.uint64)
    return np.unique(np.array([np.concatenate(x) for x in zip(*found, strict=True)]), axis=1)


def _verified(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held):
            keys, prints = (np.concatenate(x) for x in zip(*held, strict=True))
            a, b = _bucket_links(keys, prints, distance).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, prints = batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[-1][0][-1] != keys[0]):
                yield links([*held, (keys[:cut], prints[:cut])])
                held = []
            held.append((keys[cut:], prints[cut:]))
        if held:
            yield links(held)

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` bits or fewer.

    ``distance`` may be 0 to 3, the range the keys cover.  Texts are lower-cased
    for A-Z, split at ASCII white space and hashed as word shingles; a text with
    fewer words than ``shingle`` is one shingle, and a null, empty or blank text
    has fingerprint zero and links like any other.  Repeated rows each get a
    row.  Other columns are ignored.

    Returns ``doc_id, fingerprint`` (16 hex digits), ``component_id``, the
    smallest ``doc_id`` reachable over links, and the row's ``text_key``.
    """
    if not 0 <= distance <= DISTANCE:
        raise ValueError(f"distance must lie between 0 and {DISTANCE}")
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.keep(
        docs.select(
            docs["doc_id"].cast("bigint").alias("doc_id"),
            text_key(docs).alias("text_key"),
            whole_text(docs).alias("text"),
        ).mapInArrow(_fingerprints(shingle), "doc_id bigint, text_key bigint, print bigint")
    )
    prints = scratch.keep(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    links = (
        prints.select("print")
        .mapInArrow(_keyed, "key bigint, print bigint")
        .repartition("key")
        .sortWithinPartitions("key", "print")
        .mapInArrow(_verified(distance), "a bigint, b bigint")
    )
    roots = component_roots(links, scratch)
    rooted = scratch.keep(
        prints.join(roots, prints["print"] == roots["node"], "left").select(
            "print", "first_id", F.coalesce("root", "print").alias("root")
        )
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = scratch.keep(rooted.join(least, "root").select("print", "component_id"))
    return rows.join(groups, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
        "text_key",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")
