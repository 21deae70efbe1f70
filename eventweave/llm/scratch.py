"""Intermediate tables in the shared folder, and helpers for operator inputs.

Every table lies in a fresh run folder below ``spark.checkpoint.dir``, so it
outlives the executors that wrote it and cuts the plan that made it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.sources.workspace import new_run_dir


class Scratch:
    """Tables of one run, each written once and read back."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self._made = 0

    def path(self) -> str:
        """A location below the run folder that nothing has used yet."""
        self._made += 1
        return f"{self.root}/{self._made:04d}"

    def keep(self, df: DataFrame, codec: str = "zstd") -> DataFrame:
        """Write ``df`` and return the written table."""
        path = self.path()
        df.write.option("compression", codec).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def text_key(df: DataFrame, column: str = "text") -> Column:
    """A hash of the whole text; with ``doc_id`` it names a row where ids repeat."""
    return F.xxhash64(whole_text(df, column))


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose decision is not false.

    ``decisions`` has ``doc_id, text_key, kept`` for rows of ``docs``; rows
    without one stay.  The columns of ``docs`` stay as they are.
    """
    gone = decisions.where("NOT kept").select(
        decisions["doc_id"].alias("gone_id"), decisions["text_key"].alias("gone_key")
    )
    same = gone["gone_key"].eqNullSafe(text_key(docs)) & gone["gone_id"].eqNullSafe(docs["doc_id"])
    return docs.join(gone, same, "left_anti")


def one_of_each(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """As :func:`keep_rows`, but of rows that repeat a kept id and text one stays."""
    left = keep_rows(docs, decisions)
    tied = (
        decisions.where("kept")
        .groupBy(decisions["doc_id"].alias("tied_id"), decisions["text_key"].alias("tied_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
    )
    if tied.isEmpty():
        return left
    same = tied["tied_key"].eqNullSafe(text_key(left)) & tied["tied_id"].eqNullSafe(left["doc_id"])
    return left.join(tied, same, "left_anti").unionByName(
        left.join(tied, same, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def whole_text(df: DataFrame, column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(df[column].cast("string"), F.lit(""))
