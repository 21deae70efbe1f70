"""Derived key columns: remainders used for bucketing and layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def modulo_key(c: str | Column, modulus: int) -> Column:
    """``c % modulus``; the sign follows the dividend, as in SQL."""
    col = F.col(c) if isinstance(c, str) else c
    return col % F.lit(modulus)


def bucket_columns(
    c: str | Column, count: int = 10, modulus: int = 7, prefix: str = "c"
) -> dict[str, Column]:
    """A family of columns ``{prefix}{i} = (c + i) % modulus`` for i < count.

    Returned as a dict for one ``DataFrame.withColumns`` call, which adds a
    single projection instead of ``count`` nested ones.
    """
    col = F.col(c) if isinstance(c, str) else c
    return {f"{prefix}{i}": (col + F.lit(i)) % F.lit(modulus) for i in range(count)}
