"""Exact deduplication by most-significant-digit radix partitioning.

Documents are split into groups by successive runs of bytes (the digits)
until a group holds one document or its texts have ended.  Documents still
together at their end are equal byte by byte, so no digest decides anything.
Digits widen from round to round, which keeps the number of rounds
logarithmic in the longest text, and only documents that still share a group
are read again.

Each round counts groups with a map-side aggregate and joins the groups of
two or more back to the rows.  Both join inputs are written tables or plain
scans, so adaptive execution can split the partition of a hot group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.scratch import Scratch, text_key, whole_text
from eventweave.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def exact_groups(docs: DataFrame, first_digit: int = 256, widen: int = 16) -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z only; a null text
    counts as empty.  Of equal texts the row with the largest ``doc_id`` stays
    (null ids come last); if that id itself repeats, each row with it reports
    ``kept``.  Other input columns are ignored; an empty table gives no rows.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, text_key``; the
    hashes are labels for readers and take no part in the comparison.
    """
    scratch = Scratch(docs.sparkSession, "radix-dedup")
    rest = F.encode(F.translate(whole_text(docs), UPPER, UPPER.lower()), "utf-8")
    rows = docs.select(
        docs["doc_id"].alias("doc_id"),
        F.lit(0).cast("bigint").alias("group"),
        rest.alias("rest"),
        F.sha2(rest, 256).alias("text_sha256"),
        text_key(docs).alias("text_key"),
    )
    width, done = first_digit, []
    while True:
        rows = rows.withColumn("digit", F.substring("rest", 1, width))
        groups = scratch.keep(
            rows.groupBy("group", "digit")
            .agg(F.count(F.lit(1)).alias("size"), F.max("doc_id").alias("top"))
            .where("size > 1")
            .withColumn("next", F.monotonically_increasing_id())
        )
        open_group = F.col("next").isNotNull() & (F.octet_length("digit") == width)
        split = scratch.keep(
            rows.join(groups, ["group", "digit"], "left").select(
                "doc_id",
                "text_sha256",
                "text_key",
                F.when(open_group, F.col("next")).alias("group"),
                # Past the digit; a text that ended with it goes on as empty.
                F.when(open_group, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
                F.when(F.col("next").isNull(), F.col("doc_id")).otherwise(F.col("top")).alias("keep_id"),
                F.coalesce("size", F.lit(1)).alias("group_size"),
            )
        )
        done.append(split.where("group IS NULL"))
        rows = split.where("group IS NOT NULL").select("doc_id", "group", "rest", "text_sha256", "text_key")
        if rows.isEmpty():
            break
        width *= widen
    return reduce(DataFrame.unionByName, done).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def document_exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all ``documents``."""
    return exact_groups(read_table(spark, data_dir, "documents")).drop("text_key")


EXACT_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(t) AS text_sha256
FROM (SELECT doc_id,
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                       'abcdefghijklmnopqrstuvwxyz') AS t
      FROM documents)
WINDOW same AS (PARTITION BY t)
"""
