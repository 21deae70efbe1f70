"""Repair of damaged conversations with the fewest costly edits.

A sound conversation may start with a system turn and then alternates between user
and assistant, the assistant having the last word.  Each turn is kept, given another
role or deleted, and empty turns may be inserted.  Of the cheapest ways to get a
sound conversation, the one whose edits come first in ASCII order is taken.

The search runs backward over the turns with one cost for each state that a
conversation can be in, then walks forward along edits that keep to those costs.
Only the costs at every ``sqrt(n)``-th turn are stored; the walk computes those
between two of them again.  Conversations are cut into parts of bounded length, so a
very long one is spread over tasks.  A part is summed up by what leading from one
state to another costs, which gives the costs at every border, and is then walked
from each state it may be entered in.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweave.llm.scratch import Scratch
from eventweave.llm.sharding import positions

PART_TURNS = 512
BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, COMPLETE = 4, 3, 3, 3
# States: nothing said yet, then after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
# Where a turn with a free choice of role leads, and that role.
WRITTEN = (USER, USER, ASSISTANT, USER)
ROLES = ("user", "user", "assistant", "user")
# Turns to insert where a conversation ends too early, and the cost of that.
CLOSING = (0, 2, 1, 0)
CLOSED = tuple(INSERT * n for n in CLOSING)
FOLLOWS = frozenset(("su", "ua", "au"))


class Step(NamedTuple):
    """What one turn adds, going backward."""

    before: tuple[float, ...]  # costs by state, the least being zero
    shift: float  # what was taken off them
    moves: tuple[tuple[float, str, int], ...]  # by state: cost to the end, edits, next state


class Steps(dict):
    """Steps by the costs after a turn and the turn's code; there are few different ones."""

    def __missing__(self, key: tuple[tuple[float, ...], str]) -> Step:
        after, (initial, fault) = key
        moves = []
        for state in range(4):
            ways = [(DELETE + after[state], "D", state)]
            if fault not in "bd":
                extra = COMPLETE if fault == "t" else 0
                if (state, initial) in KEPT:
                    kept = KEPT[state, initial]
                    ways.append((extra + after[kept], "K", kept))
                ways.append((extra + REROLE + after[WRITTEN[state]], "R", WRITTEN[state]))
            moves.append(min(ways))
        for _ in range(2):  # more than two inserted turns lead back to the same state
            inserted = [moves[WRITTEN[state]] for state in range(4)]
            moves = [min(a, (INSERT + b[0], "I" + b[1], b[2])) for a, b in zip(moves, inserted, strict=True)]
        least = min(move[0] for move in moves)
        self[key] = Step(tuple(move[0] - least for move in moves), least, tuple(moves))
        return self[key]


def costs_before(codes: list[str], after: tuple[float, ...], steps: Steps) -> list[float]:
    """Least cost by state in front of some turns, given the costs behind them."""
    total = 0.0
    for code in reversed(codes):
        step = steps[after, code]
        after, total = step.before, total + step.shift
    return [cost + total for cost in after]


def cheapest_edits(codes: list[str], after: tuple[float, ...], state: int, steps: Steps) -> tuple[list[str], int]:
    """Edits for each turn when entered in ``state``, and the state behind the last one."""
    width = isqrt(len(codes)) + 1
    checkpoints = []
    for begin in reversed(range(0, len(codes), width)):
        checkpoints.append(after)
        for code in reversed(codes[begin : begin + width]):
            after = steps[after, code].before
    edits = []
    for begin in range(0, len(codes), width):
        after, block = checkpoints.pop(), []
        for code in reversed(codes[begin : begin + width]):
            block.append(steps[after, code])
            after = block[-1].before
        for step in reversed(block):
            _, edit, state = step.moves[state]
            edits.append(edit)
    return edits, state


def repaired_part(turns: list[dict], edits: list[str], state: int, last: bool, exit_state: int) -> dict:
    """The turns of a part after its edits, its audit and cost."""
    out, cost = [], 0
    for turn, edit in zip(turns, edits, strict=True):
        for letter in edit:
            if letter == "D":
                cost += DELETE
                continue
            if letter != "I" and turn["code"][1] == "t":
                cost += COMPLETE
            if letter == "K":
                out.append((turn["role"], turn["text"]))
                state = KEPT[state, turn["code"][0]]
                continue
            cost += INSERT if letter == "I" else REROLE
            out.append((ROLES[state], "" if letter == "I" else turn["text"]))
            state = WRITTEN[state]
    missing = CLOSING[state] if last else 0
    for _ in range(missing):
        out.append((ROLES[state], ""))
        state = WRITTEN[state]
    return {
        "exit": exit_state,
        "cost": cost + INSERT * missing,
        "audit": "".join(edits) + "I" * missing,
        "repaired": [{"role": role, "text": text} for role, text in out],
    }


PASSAGES = "conv_id bigint, part bigint, passage array<double>"
BORDERS = "conv_id bigint, part bigint, after array<double>, inner boolean, last boolean"
ENTRIES = "conv_id bigint, part bigint, entry int"
WALKED = (
    "conv_id bigint, part bigint, illegal bigint, first string, final string, "
    "ways array<struct<exit: int, cost: bigint, audit: string, repaired: array<struct<role: string, text: string>>>>"
)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs from each state before a part to each state behind it."""
    steps = Steps()
    for batch in batches:
        found = []
        for codes in batch["codes"].to_pylist():
            ways = [costs_before(codes, tuple(0.0 if s == to else inf for s in range(4)), steps) for to in range(4)]
            found.append([ways[to][state] for state in range(4) for to in range(4)])
        yield batch.drop_columns("codes").append_column("passage", pa.array(found, pa.list_(pa.float64())))


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs behind each part of a long conversation, from its last part to its first."""
    for batch in batches:
        for row in batch.to_pylist():
            out, after = [], list(map(float, CLOSED))
            for i, (part, passage) in reversed(list(enumerate((p["part"], p["passage"]) for p in row["parts"]))):
                out.append((row["conv_id"], part, after, i > 0, i == len(row["parts"]) - 1))
                after = [min(passage[4 * s + to] + after[to] for to in range(4)) for s in range(4)]
            columns = zip(*out, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.bool_(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "part", "after", "inner", "last"]
            )


def _walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = Steps()
    way = pa.struct(
        [
            ("exit", pa.int32()),
            ("cost", pa.int64()),
            ("audit", pa.string()),
            ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ]
    )
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(way))
    for batch in batches:
        for at in range(0, batch.num_rows, 50):
            out = []
            for row in batch.slice(at, 50).to_pylist():
                turns = row["turns"]
                codes = [turn["code"] for turn in turns]
                after = row["after"] or CLOSED
                least = min(after)
                after = tuple(float(cost - least) for cost in after)
                last = row["last"] is not False
                ways = []
                for state in range(4 if row["inner"] else 1):
                    edits, end = cheapest_edits(codes, after, state, steps)
                    ways.append(repaired_part(turns, edits, state, last, end))
                pairs = zip(codes, codes[1:], strict=False)
                illegal = sum(a[0] + b[0] not in FOLLOWS for a, b in pairs)
                out.append((row["conv_id"], row["part"], illegal, codes[0][0], codes[-1][0], ways))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                ["conv_id", "part", "illegal", "first", "final", "ways"],
            )


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each part of a long conversation is entered."""
    for batch in batches:
        for row in batch.to_pylist():
            out, state = [], START
            for part in row["parts"]:
                out.append((row["conv_id"], part["part"], state))
                state = part["exits"][state]
            kinds = (pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], ["conv_id", "part", "entry"]
            )


def _same_part(other: DataFrame, own: DataFrame) -> Column:
    return own["part"].eqNullSafe(other["part"]) & own["conv_id"].eqNullSafe(other["conv_id"])


def _coded_turns(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Turns in order with ``code``: the role's initial, and the turn's first fault."""
    rows = turns.select(
        turns["conv_id"].cast("bigint").alias("conv_id"),
        turns["turn"].cast("bigint").alias("turn"),
        F.coalesce(turns["role"], F.lit("")).alias("role"),
        F.coalesce(turns["text"], F.lit("")).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2(F.encode("text", "utf-8"), 256)))
    order = ["conv_id", "turn", "role", "digest"]
    # Equal rows are in any order among themselves, as nothing tells them apart.
    rows = scratch.keep(positions(rows, order, scratch))
    repeated = (
        rows.groupBy("conv_id", "role", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("position").alias("earliest"))
        .where("copies > 1")
        .select(F.col("conv_id").alias("in_conv"), F.col("role").alias("as_role"), F.col("digest").alias("said"), "earliest")
    )
    said = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(said == "", "b")
        .when(F.col("position") > F.col("earliest"), "d")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "t")
        .otherwise("-")
    )
    initial = F.substring("role", 1, 1)
    return rows.join(repeated, F.expr("conv_id <=> in_conv AND role = as_role AND digest = said"), "left").select(
        "conv_id",
        "turn",
        "role",
        "text",
        "position",
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault).alias("code"),
    )


def repair_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Repair every conversation of ``turns``, rows ``conv_id, turn, role, text``.

    Turns are ordered by number, null numbers first, then role and text.  A turn is
    blank if it has no text but white space, a duplicate if an earlier turn has the same role
    and text, and truncated if it does not end in ``.``, ``!`` or ``?``; the first that holds counts.
    Blank turns and duplicates are deleted.

    Edits: ``K`` keeps a turn, ``R`` makes it a user's or an assistant's (3), ``D`` deletes
    it (4), ``I`` inserts an empty one (3).  A truncated turn that stays adds 3 for
    completing it; its text is left as it is.

    Null roles and texts count as empty, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored.

    Returns one row for each part of at most ``part_turns`` turns: ``conv_id, part, blank,
    duplicate, truncated, illegal, first, final, cost, audit, repaired``.  Parts in order make
    the conversation; ``repaired`` holds ``role, text``.  ``illegal`` counts neighbouring roles that a
    sound conversation can't have, ``first`` and ``final`` are the initials at the part's ends.
    """
    scratch = Scratch(turns.sparkSession, "conversation-repair")
    of_part = F.struct("position", "code", "role", "text")
    parts = scratch.keep(
        _coded_turns(turns, scratch)
        .groupBy("conv_id", F.floor(F.col("position") / part_turns).alias("part"))
        .agg(F.sort_array(F.collect_list(of_part)).alias("turns"))
    )
    long = parts.groupBy("conv_id").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1")
    codes = parts.select("conv_id", "part", F.col("turns.code").alias("codes"))
    borders = (
        codes.join(long, codes["conv_id"].eqNullSafe(long["conv_id"]), "left_semi")
        .mapInArrow(_passages, PASSAGES)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "passage"))).alias("parts"))
        .mapInArrow(_borders, BORDERS)
    )
    walked = scratch.keep(
        parts.join(borders, _same_part(borders, parts), "left")
        .select(parts["conv_id"], parts["part"], "turns", "after", "inner", "last")
        .mapInArrow(_walked, WALKED)
    )
    entries = (
        walked.select("conv_id", "part", F.col("ways.exit").alias("exits"))
        .join(long, walked["conv_id"].eqNullSafe(long["conv_id"]), "left_semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "exits"))).alias("parts"))
        .mapInArrow(_entries, ENTRIES)
    )
    way = F.element_at("ways", F.coalesce("entry", F.lit(START)) + 1)
    faults = parts.select(
        "conv_id",
        "part",
        *(
            F.expr(f"bigint(size(filter(turns, t -> right(t.code, 1) = '{fault}')))").alias(name)
            for name, fault in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))
        ),
    )
    return (
        walked.join(entries, _same_part(entries, walked), "left")
        .join(faults, _same_part(faults, walked))
        .select(
            walked["conv_id"], walked["part"], "blank", "duplicate", "truncated", "illegal", "first", "final",
            way["cost"].alias("cost"), way["audit"].alias("audit"), way["repaired"].alias("repaired"),
        )
    )


def audit_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Faults, edits and a digest of the repaired turns of every conversation.

    ``gaps`` counts the missing numbers between the least and the largest turn number.
    ``repaired_sha256`` is taken over lines ``role:text``, so here a conversation's text has to
    fit in one row.  See :func:`repair_conversations` for the rest.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    parts = repair_conversations(turns, part_turns).withColumn("lines", F.when(F.size("repaired") > 0, lines))
    audits = (
        parts.groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
            F.sort_array(F.collect_list(F.struct("part", "first", "final", "audit", "lines"))).alias("parts"),
        )
        .withColumn("between", F.expr("transform(slice(parts, 2, size(parts)), (p, i) -> concat(parts[i].final, p.first))"))
    )
    numbers = turns.groupBy(turns["conv_id"].cast("bigint").alias("of_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")
    )
    return audits.join(numbers, F.expr("conv_id <=> of_conv")).select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        (F.col("illegal") + F.size(F.filter("between", lambda pair: ~pair.isin(*FOLLOWS)))).alias("illegal"),
        "cost",
        F.array_join("parts.audit", "").alias("audit"),
        # Parts without a turn left have null lines, which are left out.
        F.sha2(F.encode(F.array_join("parts.lines", "\n"), "utf-8"), 256).alias("repaired_sha256"),
    )
