"""Partitioning, partition profiles, reuse and lineage cuts.

Only ``partition_profile`` produces new rows; the rest keep the rows of
their input and change how Spark lays them out or keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.sources.workspace import ensure_checkpoint_dir


def cluster_by(df: DataFrame, n: int, keys: Sequence[str], ranges: bool = False) -> DataFrame:
    """Hash-partition into exactly ``n`` partitions so equal keys share one.

    NULL keys hash like any value.  Some partitions may be empty.  The
    explicit count is kept by adaptive execution.

    Hashes can put most of a few keys into one partition.  With ``ranges`` the
    partitions, at most ``n``, hold ranges of the keys with about as many rows each.
    """
    return df.repartitionByRange(n, *keys) if ranges else df.repartition(n, *keys)


def compact(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle."""
    return df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: ``partition_id int, rows bigint``.

    Counted where the rows sit: the partition id is taken in the stage
    that holds the partitions and pre-aggregated there, so only one row per
    partition is shuffled.
    """
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


@contextmanager
def reused(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Keep ``df`` materialised for several actions, then release it.

    The first action fills the cache; later ones read it.  The cache is
    released when the block exits, also on error.  A DataFrame derived
    inside the block recomputes from the input after release unless it was
    materialised (see :func:`cut_lineage`).
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its plan.

    Uses a reliable checkpoint (written to ``spark.checkpoint.dir``), so
    the result survives the loss of the executors that computed it; later
    use reads the files instead of recomputing from the input.  When eager,
    the rows are kept (memory, spilling to disk) while the checkpoint runs,
    because writing a checkpoint otherwise recomputes the rows that the
    triggering action just computed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if not eager or df.is_cached:
        # Already cached rows are the caller's to release.
        return df.checkpoint(eager=eager)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
