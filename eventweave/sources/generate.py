"""Generated and literal tables.

``range_source`` builds a distributed table of ids with remainder keys,
generated inside the executors (no data passes through the driver).
``lookup_table`` turns a handful of literal rows into a table; it is meant
for small fixed mappings, such as an event-type-to-category lookup, that
are joined to large facts with a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_source(
    spark: SparkSession,
    n: int,
    keys: Mapping[str, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Ids ``0 .. n-1`` as ``id bigint`` plus ``{name: id % modulus}`` keys."""
    df = spark.range(0, n, 1, num_partitions)
    if keys:
        df = df.withColumns({k: F.col("id") % F.lit(m) for k, m in keys.items()})
    return df


def lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """A small table from literal rows with a declared DDL schema.

    The rows are embedded in the plan as a local relation, whose known size
    lets the planner decide on a broadcast.
    """
    return spark.createDataFrame([tuple(r) for r in rows], schema)
