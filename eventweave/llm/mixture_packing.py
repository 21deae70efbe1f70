"""Packing token streams into fixed-length sequences at controlled proportions.

Each source is a queue of token ids.  Deficit round-robin deals the slots of a
sequence (``quantum`` tokens each) to the queues: a queue is owed its share of
all slots dealt so far and is served the whole slots it is owed, while what is
left over stays as its deficit for the next sequences.  When a queue runs dry
the others divide its share.

The deficits after any number of slots follow from the shares alone, so every
task computes them where its documents lie in their queues: deficits carry
over sequences and partitions, and no token is shuffled or sorted.  A queue's
order is the order in which the input was read.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.llm.batches import portions
from eventweave.llm.scratch import Scratch, whole_text
from eventweave.sources.tables import read_table

ID = np.dtype("<u4")
# Where byte-level BPE splits a text: word endings, words, numbers, signs, white space.
BYTE_LEVEL_SPLIT = (
    r"'(?:[smdt]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, source string"
)


def _byte_ranks(layout: dict) -> dict[bytes, int] | None:
    """Tokens as bytes with their ids, if the file is plain byte-level BPE with ids in merge order."""
    splits, model = layout.get("pre_tokenizer") or {}, layout["model"]
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", ())]
    vocabulary = model.get("vocab", {})
    if (
        splits.get("type") != "ByteLevel"
        or splits.get("add_prefix_space")
        or not splits.get("use_regex", True)
        or layout.get("normalizer")
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] or not t["special"] for t in layout["added_tokens"])
        or any(vocabulary.get(m.replace(" ", "")) != 256 + i for i, m in enumerate(merges))
    ):
        return None
    # Such files write a visible Latin-1 byte as itself and the others as the characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {
        bytes(byte[c] for c in token): i for token, i in vocabulary.items() if i < 256 + len(merges)
    }


def encoder(definition: str, end_id: int = 0, read_special: bool = True):
    """A function from text to its ids as little-endian 32-bit bytes, ``end_id`` last.

    ``definition`` is the content of a ``tokenizers`` JSON file.  A special token
    that a text spells out becomes its id, or with ``read_special`` off ordinary text.
    Byte-level BPE goes through ``tiktoken``, which is faster and gives the same ids.
    """
    layout = json.loads(definition)
    ranks, end = _byte_ranks(layout), ID.type(end_id).tobytes()
    if ranks:
        import tiktoken

        special = {t["content"]: t["id"] for t in layout["added_tokens"]} if read_special else {}
        fast = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special
        )
        return lambda text: fast.encode_to_numpy(text, allowed_special="all").astype(ID).tobytes() + end

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not read_special
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes() + end


def _tokenised(definition: str, read_special: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, part, ahead = encoder(definition, read_special=read_special), TaskContext.get().partitionId(), {}
        for batch in batches:
            for some in portions(batch, "text"):
                ids = [encode(text.as_py()) for text in some["text"]]
                starts = []
                for source, own in zip(some["source"].to_pylist(), ids, strict=True):
                    starts.append(ahead.get(source, 0))
                    ahead[source] = starts[-1] + len(own) // ID.itemsize
                yield pa.RecordBatch.from_arrays(
                    [
                        some["doc_id"],
                        some["source"],
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "source", "part", "ahead", "ids"],
                )

    return run


class Phase(NamedTuple):
    """Slots dealt while the same queues last: by queue, and before the phase."""

    start: int
    slots: tuple[int, ...]
    before: tuple[int, ...]


def deal_phases(slots: list[int], weights: list[float]) -> list[Phase]:
    """Split the queues' whole slots into phases with constant shares.

    Queues of weight zero are served after all others, by their length.
    """
    left, phases = list(slots), []
    while any(left):
        live = [w if n else 0 for n, w in zip(left, weights, strict=True)]
        if not any(live):
            live = left
        rounds = min(n / w for n, w in zip(left, live, strict=True) if w)
        taken = tuple(
            n if w and n / w <= rounds else min(n, int(w * rounds))
            for n, w in zip(left, live, strict=True)
        )
        before = tuple(n - x for n, x in zip(slots, left, strict=True))
        phases.append(Phase(sum(before), taken, before))
        left = [n - x for n, x in zip(left, taken, strict=True)]
    return phases


def served(phase: Phase, dealt: int) -> list[int]:
    """Slots each queue has had after ``dealt`` slots of the phase.

    Every queue gets the whole part of its share in what the earlier queues
    left, so the counts add up to ``dealt`` and never fall as it grows.
    """
    rest, total, out = dealt, sum(phase.slots), []
    for own in phase.slots:
        out.append(rest * own // total if total else 0)
        rest, total = rest - out[-1], total - own
    return out


class Dealer:
    """Finds where tokens of a queue lie in the packed stream."""

    def __init__(self, totals: list[int], weights: list[float], quantum: int, length: int):
        self.quantum, self.per_round = quantum, max(1, length // quantum)
        self.whole = [n // quantum for n in totals]
        self.phases = deal_phases(self.whole, weights)
        # What is left of each queue after its whole slots closes the stream.
        short = [n % quantum for n in totals]
        self.tail = [sum(self.whole) * quantum + x for x in accumulate([0, *short])]
        self.totals = totals
        self.round = lru_cache(4096)(self._round)
        self.near: dict[int, tuple[int, int]] = {}  # by queue: phase and round of the last run

    def _round(self, k: int, number: int) -> list[tuple[int, int, int]]:
        """By queue: first and last-plus-one slot served in a round of phase ``k``, and their place."""
        phase = self.phases[k]
        dealt = number * self.per_round
        have = served(phase, dealt)
        will = served(phase, min(sum(phase.slots), dealt + self.per_round))
        places = accumulate((b - a for a, b in zip(have, will, strict=True)), initial=phase.start + dealt)
        return list(zip(have, will, places, strict=False))

    def run_at(self, queue: int, token: int) -> tuple[int, int, int]:
        """First and last-plus-one token of the run holding ``token``, and its place."""
        slot = token // self.quantum
        if slot >= self.whole[queue]:
            return self.whole[queue] * self.quantum, self.totals[queue], self.tail[queue]
        # Neighbouring runs mostly lie in neighbouring rounds.
        k, number = self.near.get(queue, (0, 0))
        before = self.phases[k].before[queue]
        first, end, place = self.round(k, number)[queue]
        if not first <= slot - before < end:
            k = bisect_right(self.phases, slot, key=lambda p: p.before[queue]) - 1
            before = self.phases[k].before[queue]
            number, high = 0, -(-sum(self.phases[k].slots) // self.per_round)
            while high - number > 1:
                middle = (number + high) // 2
                if self.round(k, middle)[queue][0] <= slot - before:
                    number = middle
                else:
                    high = middle
            first, end, place = self.round(k, number)[queue]
        rounds = -(-sum(self.phases[k].slots) // self.per_round)
        self.near[queue] = (k, number + 1) if number + 1 < rounds else (k, number)
        return (before + first) * self.quantum, (before + end) * self.quantum, place * self.quantum

    def runs(self, queue: int, begin: int, end: int) -> Iterator[tuple[int, int]]:
        """First token and place of all runs with tokens from ``begin`` to before ``end``."""
        while begin < end:
            first, begin, place = self.run_at(queue, begin)
            yield first, place


def cut_pieces(firsts: np.ndarray, sizes: np.ndarray, queue: int, dealer: Dealer, length: int):
    """Cut documents of one queue, given by first token and size, into pieces that fit in a sequence.

    Returns for each piece its document's number, its first token, size and place.
    """
    order = np.argsort(firsts, kind="stable")
    first, end = firsts[order], (firsts + sizes)[order]
    gap = np.flatnonzero(first[1:] != end[:-1]) + 1
    runs = [
        run
        for a, b in zip(first[np.r_[0, gap]].tolist(), end[np.r_[gap - 1, -1]].tolist(), strict=True)
        for run in dealer.runs(queue, a, b)
    ]
    begin, place = np.array(sorted(set(runs)), np.int64).T
    # A run is no longer than a sequence, so at most one border of sequences lies in it.
    starts = np.unique(np.concatenate([first, begin, begin + -place % length]))
    owner = np.searchsorted(first, starts, "right") - 1
    inside = (owner >= 0) & (starts < end[owner])
    starts, owner = starts[inside], owner[inside]
    stops = np.minimum(np.r_[starts[1:], end[-1]], end[owner])
    run = np.searchsorted(begin, starts, "right") - 1
    return order[owner], starts, stops - starts, place[run] + starts - begin[run]


def _cut(sources: list[str | None], dealer: Dealer, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in PIECES.split(", ")]
        for batch in batches:
            for some in portions(batch, "ids"):
                ids, first = some["ids"], some["first"].to_numpy()
                offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
                data, sizes = memoryview(ids.buffers()[2]), np.diff(offsets) // ID.itemsize
                for queue, source in enumerate(sources):
                    mask = pc.is_null(some["source"]) if source is None else pc.equal(some["source"], source)
                    rows = np.flatnonzero(pc.fill_null(mask, False))
                    if not len(rows):
                        continue
                    row, token, size, place = cut_pieces(first[rows], sizes[rows], queue, dealer, length)
                    row = rows[row]
                    start = token - first[row]
                    at = offsets[row] + start * ID.itemsize
                    to = at + size * ID.itemsize
                    checks = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), to.tolist(), strict=True)]
                    columns = (start, size, checks, sizes[row], place // length, place % length)
                    yield pa.RecordBatch.from_arrays(
                        [
                            some["doc_id"].take(pa.array(row)),
                            *(pa.array(column, pa.int64()) for column in columns),
                            pa.array([source] * len(row), pa.string()),
                        ],
                        names,
                    )

    return run


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    weights: Mapping[str | None, float] | None = None,
    length: int = 1024,
    quantum: int = 128,
    read_special: bool = True,
) -> DataFrame:
    """Pack every document's ids, each followed by id 0, into full sequences.

    ``weights`` are target proportions by ``source``; sources without one are
    packed last.  By default each source gets its share of all tokens, so all
    queues end together.  Only the last sequence can be short.  ``quantum``
    must divide ``length``: proportions hold to within one quantum a source.
    ``read_special`` says whether special tokens that a text spells out become their ids.

    A null or empty text is the single id 0, a null source is a queue of its
    own, repeated rows are packed as often as they occur, and other columns are
    ignored.  An empty table gives no pieces.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, source``.
    """
    if length % quantum:
        raise ValueError("quantum must divide length")
    scratch = Scratch(docs.sparkSession, "packing")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokens = scratch.keep(
        docs.select(
            docs["doc_id"].cast("bigint").alias("doc_id"),
            docs["source"].cast("string").alias("source"),
            whole_text(docs).alias("text"),
        ).mapInArrow(
            _tokenised(definition, read_special), "doc_id bigint, source string, part int, ahead bigint, ids binary"
        )
    )
    # One row for each source and input partition.
    sums = scratch.keep(
        tokens.groupBy("source", "part").agg(
            F.sum(F.octet_length("ids") / ID.itemsize).cast("bigint").alias("own")
        )
    )
    earlier = Window.partitionBy("source").orderBy("part")
    starts = sums.select(
        "source", "part", (F.sum("own").over(earlier) - F.col("own")).alias("first")
    )
    queues = sums.groupBy("source").agg(F.sum("own").alias("own")).orderBy("source").collect()
    totals = [q.own for q in queues]
    shares = totals if weights is None else [weights.get(q.source, 0) for q in queues]
    dealer = (totals, shares, quantum, length)
    names = [q.source for q in queues]

    def cut(batches):
        return _cut(names, Dealer(*dealer), length)(batches)

    return (
        tokens.alias("t")
        .join(starts.alias("s"), F.expr("t.part = s.part AND t.source <=> s.source"))
        .select("doc_id", "t.source", (F.col("first") + F.col("ahead")).alias("first"), "ids")
        .mapInArrow(cut, PIECES)
    )


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all ``documents``; the tokenizer defaults to the byte-level BPE in ``TOKENIZER_DIR``."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, data_dir, "documents"), file)
