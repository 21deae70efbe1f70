"""Grouped counts, group totals and top-k.

Counts use Spark's two-phase hash aggregation: each task pre-aggregates
its rows before the shuffle, so the shuffle carries at most one row per
group per task and a hot key costs no more than a cold one.  Top-k keeps
sort and limit adjacent so the plan is ``TakeOrderedAndProject``, a
per-task bounded heap instead of a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "cnt") -> DataFrame:
    """One row per distinct ``keys`` (NULL is a group) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "cnt") -> DataFrame:
    """A one-row table with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_groups(df: DataFrame, keys: Sequence[str], name: str = "groups") -> DataFrame:
    """Number of distinct ``keys`` combinations, NULL counting as a value."""
    return row_count(df.select(*keys).distinct(), name)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order.

    Give a total order (append tie-breakers) when the result must be
    deterministic.
    """
    return df.orderBy(*order_by).limit(k)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int = 1,
    rank_name: str | None = None,
) -> DataFrame:
    """Rows whose dense rank within ``by`` is at most ``n``; ties are kept.

    Filtering on the rank lets Spark insert a ``WindowGroupLimit`` on both
    sides of the shuffle, so each task forwards only its top ranks per
    group and a hot group is cut down before it reaches one reducer.
    """
    name = rank_name or "_rank"
    w = Window.partitionBy(*by).orderBy(*order_by)
    out = df.withColumn(name, F.dense_rank().over(w)).filter(F.col(name) <= n)
    return out if rank_name else out.drop(name)


def count_through_join(
    fact: DataFrame,
    fact_keys: Sequence[str],
    joins: Sequence[tuple[DataFrame, str, str, bool]],
    group_keys: Sequence[str],
    name: str = "cnt",
) -> DataFrame:
    """Count joined rows per ``group_keys`` without joining every fact row.

    Equivalent to joining ``fact`` through ``joins`` (each ``(dimension,
    key, how, broadcast)``) and counting rows per ``group_keys``, but the
    facts are first counted per join key and ``fact_keys`` (partially
    aggregated in every task), then the counts are joined and summed.  A
    fact row joined to n dimension rows contributes n, exactly as in the
    row-level join.  The join shuffles counts instead of events, and a key
    with very many facts becomes a single row per fact key.
    """
    first_key = joins[0][1]
    current = fact.groupBy(first_key, *fact_keys).agg(F.count(F.lit(1)).alias("_n"))
    for dim, key, how, hint in joins:
        right = F.broadcast(dim) if hint else dim
        current = current.join(right, key, how)
    return current.groupBy(*group_keys).agg(F.sum("_n").alias(name))
