"""Equi-joins of facts to dimensions.

Strategy: a dimension whose size is fixed by construction (a literal
lookup, a fixed market table) is broadcast with a hint.  A dimension that
grows with the data is left to Catalyst, which broadcasts it only while
its estimated size stays below ``spark.sql.autoBroadcastJoinThreshold``
and, with adaptive execution, converts a sort-merge join to a broadcast
join when the measured size is small enough.  Above the threshold the join
shuffles both sides, and adaptive skew-join handling splits the partition
of a very active key so one user cannot stall a single task.

Join keys share one name on both sides and appear once in the output.
NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    broadcast: bool = False,
) -> DataFrame:
    """Join ``dim`` attributes onto ``fact``.

    ``broadcast=True`` is for dimensions with a size bound known up front;
    otherwise the planner chooses by measured size.  A fact row appears once
    per matching dimension row, so duplicate dimension keys multiply it.
    """
    right = F.broadcast(dim) if broadcast else dim
    return fact.join(right, _keys(on), how)


def orphans(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Fact rows with no dimension row of equal key, fact columns only.

    NULL keys match nothing, so they are kept (unlike ``NOT IN``).  An anti
    join never multiplies rows, so the dimension is not made distinct first:
    an aggregate there would keep adaptive execution from splitting a hot key.
    """
    keys = _keys(on)
    dim_keys = dim.select(*keys).dropna()
    return fact.join(dim_keys, keys, "left_anti").select(*fact.columns)


def keys_without_facts(
    dim: DataFrame, fact: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Distinct dimension keys that no fact row carries.

    Both sides are reduced to distinct keys before the anti join, with
    partial aggregation on the fact side, so a very active key is
    collapsed to one row per task before anything is shuffled.
    """
    keys = _keys(on)
    fact_keys = fact.select(*keys).dropna().distinct()
    return dim.select(*keys).distinct().join(fact_keys, keys, "left_anti")
