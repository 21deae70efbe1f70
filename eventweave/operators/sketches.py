"""Approximate distinct counts and heavy hitters.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a
  fixed-size register array per group, merged in the partial aggregation,
  so the shuffle carries sketches rather than distinct values.
* Heavy hitters are counted exactly.  Counts are pre-aggregated in each task, so
  the shuffle carries at most one row per task and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    name: str = "approx_distinct",
    rsd: float = 0.01,
) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per ``by`` group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_distinct_tuples(
    df: DataFrame, columns: Sequence[str], name: str = "approx_distinct", rsd: float = 0.01
) -> DataFrame:
    """Estimated number of distinct ``columns`` tuples, NULL as a value.

    The tuple is packed into a struct, which is never NULL itself, so a
    tuple with NULL fields is counted like any other.
    """
    packed = F.struct(*[F.col(c) for c in columns])
    return df.agg(F.approx_count_distinct(packed, rsd).alias(name))


def heavy_hitters(
    df: DataFrame,
    column: str,
    threshold: float = 0.01,
    name: str = "cnt",
) -> DataFrame:
    """Non-NULL values of ``column`` holding more than ``threshold`` of rows.

    The share is taken over all rows, NULLs included.  Every value is counted
    exactly, pre-aggregated in each task, so any threshold finds all of them.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1")
    total = df.agg(F.count(F.lit(1))).scalar()
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .filter(F.col(name) > total * F.lit(threshold))
    )
