"""Parquet sinks and read-back.

Writes replace their target (``overwrite``) unless told otherwise, so a
rerun never doubles a dataset.  ``write_parquet_bounded`` caps the number
of data files: with key columns it hash-partitions on them first, so all
rows of one key land in one file; without keys it merges partitions with
``coalesce``, which adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(
    df: DataFrame,
    uri: str,
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as Parquet at ``uri`` and return ``uri``."""
    writer = df.write.mode(mode).options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)
    return uri


def write_parquet_bounded(
    df: DataFrame,
    uri: str,
    files: int,
    keys: Sequence[str] = (),
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
) -> str:
    """Write at most ``files`` data files; rows of one key share a file.

    With ``keys``, the data is hash-partitioned into exactly ``files``
    partitions on those keys (one shuffle); some partitions may be empty and
    write nothing.  Without keys, partitions are merged with ``coalesce``.
    ``maxRecordsPerFile`` is pinned to 0 so a session default cannot split
    files past the bound.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    laid_out = df.repartition(files, *keys) if keys else df.coalesce(files)
    opts = {"maxRecordsPerFile": "0", **dict(options or {})}
    return write_parquet(laid_out, uri, mode=mode, options=opts)


def read_parquet(
    spark: SparkSession,
    uri: str,
    schema: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet dataset, optionally with a declared DDL schema."""
    reader = spark.read.options(**dict(options or {}))
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(uri)


def count_data_files(spark: SparkSession, uri: str) -> int:
    """Number of data files in a Parquet dataset (from its file listing)."""
    return len(spark.read.parquet(uri).inputFiles())


def files_per_key(spark: SparkSession, uri: str, keys: Sequence[str]) -> DataFrame:
    """For each key value, the number of distinct data files holding it."""
    return (
        spark.read.parquet(uri)
        .select(*keys, F.input_file_name().alias("_file"))
        .groupBy(*keys)
        .agg(F.countDistinct("_file").alias("files"))
    )
