"""Connected components of a link table, by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest one, then does
the same for the smaller neighbours, until nothing changes.  The number of
rounds grows with the logarithm of the largest component.  Links stay in
tables throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.llm.scratch import Scratch


def _star(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Re-link each neighbour ``b`` of ``a`` to the least node around ``a``."""
    # Written first, so that the join reads it through an exchange of its own and a hub's rows can be split.
    least = scratch.keep(links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")))
    return links.join(least, "a")


def _one_round(links: DataFrame, scratch: Scratch) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (
        _star(both, scratch)
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )
    large = scratch.keep(large)
    small = _star(large, scratch)
    hung = small.select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = small.select("a", F.col("low").alias("b"))
    return scratch.keep(hung.unionByName(own).where("a > b").distinct())


def component_roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, root`` for every linked node that is not its component's least.

    ``links`` holds bigint pairs ``a, b`` in any direction, repeats and loops
    included.  Nodes without links, and the roots themselves, have no row.
    """
    links = scratch.keep(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
    )
    before = None
    while True:
        now = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        links = _one_round(links, scratch)
