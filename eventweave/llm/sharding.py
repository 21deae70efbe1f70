"""Shards of near-equal size by longest-processing-time scheduling.

Groups that must stay together (equal texts) are taken from the largest to the
smallest, each going to the shard with the least bytes so far.  Groups of the
same size are interchangeable, so the schedule is made over sizes and their
counts.  Sizes from 4096 bytes up count as equal when their twelve leading bits
are, so there are at most 2048 of them for each doubling, however large the data
is.  What these groups really weigh is then summed up for each shard, and the
smaller ones, whose sizes are exact, even out the loads.  Which group takes which
place follows from its position in a distributed sort.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.llm.scratch import Scratch, whole_text
from eventweave.sources.tables import read_table

# Sizes below this are scheduled exactly.
EXACT_BELOW = 4096
# ``bytes`` without the bits after its twelve leading ones.
SIZE_LEVEL = (
    "shiftleft(shiftright(bytes, greatest(length(bin(bytes)) - 12, 0)), greatest(length(bin(bytes)) - 12, 0))"
)


def positions(df: DataFrame, order: list, scratch: Scratch) -> DataFrame:
    """``df`` with ``position``, gapless from 0 in the given order.

    Rows are range-partitioned and numbered inside partitions; only one count
    a partition is summed up.  Add a unique column to ``order`` where many rows
    tie.
    """
    placed = scratch.keep(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
    )
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before")
    )
    return placed.join(F.broadcast(before), part == F.col("_part")).select(
        *df.columns, (F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).alias("position")
    )


def longest_first(sizes: list[int], counts: list[int], loads: list[int]) -> list[list[int]]:
    """How many groups of each size every shard takes on top of its load; sizes come in falling order.

    A heap yields the least-loaded shard for each group.  Of many groups with
    one size, those that fill all shards up to a common level go at once; this
    gives what placing them singly would.
    """
    shards, loads, out = len(loads), list(loads), []
    for size, count in zip(sizes, counts, strict=True):
        taken = [0] * shards
        if count > shards:
            low, high = min(loads), max(loads) + size * count
            while high - low > 1:
                level = (low + high) // 2
                if sum(max(0, -(-(level - x) // size)) for x in loads) <= count:
                    low = level
                else:
                    high = level
            taken = [max(0, -(-(low - x) // size)) for x in loads]
            loads = [x + n * size for x, n in zip(loads, taken, strict=True)]
        heap = [(x, i) for i, x in enumerate(loads)]
        heapq.heapify(heap)
        for _ in range(count - sum(taken)):
            load, i = heap[0]
            heapq.heapreplace(heap, (load + size, i))
            taken[i] += 1
            loads[i] = load + size
        out.append(taken)
    return out


def scheduled(groups: DataFrame, levels: pd.DataFrame, loads: list[int]) -> DataFrame:
    """The ``groups`` of the given size levels with their ``shard``.

    ``levels`` has ``level, groups, bytes, first`` in falling order; ``first`` is the
    position of a level's first group.
    """
    sizes = (levels["bytes"] / levels["groups"]).round().astype("int64").tolist()
    taken = longest_first(sizes, levels["groups"].tolist(), loads)
    # By level: the places up to which each shard takes groups.
    places = [
        (int(level), int(first), np.cumsum(x).tolist())
        for level, first, x in zip(levels["level"], levels["first"], taken, strict=True)
    ]
    plan = groups.sparkSession.createDataFrame(places, "level bigint, first bigint, upto array<bigint>")
    shard = F.expr("size(filter(upto, x -> x <= position - first))").cast("int")
    return groups.join(F.broadcast(plan), "level").select("text_key", "bytes", shard.alias("shard"))


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign each row to one of ``shards`` shards; equal texts share a shard.

    A row's size is the UTF-8 length of its text plus one; a null text has no
    bytes and is grouped with the empty ones.  A group larger than a fair share
    has a shard nearly to itself, as it cannot be divided.  Repeated rows each
    get a slot.  Other columns are ignored.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; the law
    is ``bytes`` and ``grown_shard`` is null.  Slots run from 0 in each shard,
    with the rows of a group next to each other.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.encode(whole_text(docs), "utf-8")
    rows = scratch.keep(
        docs.select(
            docs["doc_id"].alias("doc_id"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("text_key"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    groups = scratch.keep(
        rows.groupBy("text_key").agg(F.sum("size").alias("bytes")).withColumn("level", F.expr(SIZE_LEVEL))
    )
    levels = groups.groupBy("level").agg(F.count(F.lit(1)).alias("groups"), F.sum("bytes").alias("bytes"))
    levels = levels.toPandas().sort_values("level", ascending=False, ignore_index=True)
    levels["first"] = levels["groups"].cumsum() - levels["groups"]
    numbered = positions(groups, [F.desc("level"), "text_key"], scratch)
    is_large = levels["level"] >= EXACT_BELOW
    large = scratch.keep(
        scheduled(numbered.where(F.col("level") >= EXACT_BELOW), levels[is_large], [0] * shards)
    )
    loads = [0] * shards
    for row in large.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect():
        loads[row.shard] = row.bytes
    small = scheduled(numbered.where(F.col("level") < EXACT_BELOW), levels[~is_large], loads)
    placed = large.unionByName(small).select("text_key", "shard")
    ordered = positions(rows.join(placed, "text_key"), ["shard", "text_key", "row"], scratch)
    starts = ordered.groupBy("shard").agg(F.min("position").alias("start"))
    return ordered.join(F.broadcast(starts), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("position") - F.col("start")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of all ``documents``."""
    return balanced_shards(read_table(spark, data_dir, "documents"))
