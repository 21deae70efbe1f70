"""Reduce versioned or repeated rows to one row per key.

Both reductions are single aggregates over a struct: ``max`` (or ``min``)
of a struct compares field by field, with NULL as the smallest value, so
the winning row is chosen inside Spark's partial aggregation.  That keeps
the shuffle to one row per key per task, even for a key with a very large
number of rows, where a window would need all of them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(
    df: DataFrame, key: Sequence[str], order: Sequence[str], fn, name: str
) -> DataFrame:
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    return (
        df.groupBy(*key)
        .agg(fn(packed).alias(name))
        .select(*key, *[F.col(f"{name}.{c}").alias(c) for c in (*order, *rest)])
        .select(*df.columns)
    )


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``key`` (NULL smallest).

    Columns not in ``order`` break remaining ties, so the choice is
    deterministic; rows tied on every column are identical anyway.
    """
    return _pick(df, key, order, F.max, "_latest")


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per ``key`` (NULL smallest)."""
    return _pick(df, key, order, F.min, "_earliest")


# The current profile of a user: latest update, then the larger market id,
# the larger market code and the later sign-up.
PROFILE_ORDER = ("updated_at", "country_id", "country", "signup_ts")


def latest_profiles(users: DataFrame) -> DataFrame:
    """One current profile row per ``user_id``."""
    return latest_per_key(users, ["user_id"], PROFILE_ORDER)
