"""Running totals, row numbers, dense ranks and carried values, safe under skew.

A window partitioned by group puts every row of a group in one task.  When
one group holds a large share of all rows (a load-test account, anonymous
traffic under a NULL user), that task sorts and scans a large share of the
data alone.  The functions here cut by position instead:

1. **Cut the full order into pieces.**  The rows are range-partitioned on the
   group and all order columns, and written to the shared folder with their
   piece number.  Pieces have about equal numbers of rows whatever the values
   are: a far-off time, many ties in the first order column or many NULLs
   don't make one piece large.  Writing them fixes the cuts, which Spark draws
   from a sample and would draw anew when it computes the rows again.
2. **Window within pieces.**  Values are computed per group and piece.
3. **Add what came before.**  Only a group that began in an earlier piece
   needs more, and each piece has at most one such group.  The table of these
   additions has at most one row per piece, so it is always broadcast.

Orders are ascending with NULL first, or descending with NULL last.  Without
group columns the whole table is one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweave.sources.workspace import stored

_PIECE = "_pfx_piece"
_LOCAL_SUM, _LOCAL_ROWS, _LOCAL_LAST = "_pfx_lsum", "_pfx_lrows", "_pfx_llast"
_PRIOR_SUM, _PRIOR_ROWS, _PRIOR_LAST = "_pfx_psum", "_pfx_prows", "_pfx_plast"


def _order_cols(order_by: Sequence[str], descending: bool) -> list[Column]:
    if descending:
        return [F.col(c).desc_nulls_last() for c in order_by]
    return [F.col(c).asc_nulls_first() for c in order_by]


def _match(pairs: Sequence[tuple[str, str]]) -> Column:
    """Null-safe equality of uniquely named column pairs (NULL matches NULL)."""
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond


def in_pieces(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with the number of its piece of the order, as stored."""
    pieces = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(c).asc_nulls_first() for c in by]
    ranged = df.repartitionByRange(pieces, *groups, *order)
    return stored(ranged.withColumn(_PIECE, F.spark_partition_id()), "ordered-pieces")


def _add_prior(
    windowed: DataFrame, totals: DataFrame, by: Sequence[str], prior: dict[str, Column]
) -> DataFrame:
    """Join what the earlier pieces of a row's group hold (NULL if none)."""
    keys = [f"_pfx_by_{c}" for c in by]
    earlier = totals.select(
        *[F.col(c).alias(k) for c, k in zip(by, keys)],
        F.col(_PIECE).alias("_pfx_of"),
        *[column.alias(name) for name, column in prior.items()],
    ).filter(F.col(_PRIOR_ROWS).isNotNull())
    return windowed.join(F.broadcast(earlier), _match([*zip(by, keys), (_PIECE, "_pfx_of")]), "left")


def _before(by: Sequence[str]):
    return Window.partitionBy(*by).orderBy(_PIECE).rowsBetween(Window.unboundedPreceding, -1)


def ordered_running(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str | None = None,
    running_name: str = "running_total",
    number_name: str | None = "row_number",
    descending: bool = False,
) -> DataFrame:
    """Add a running sum of ``value`` and/or a row number within ``by``.

    The sum covers the non-NULL values from the group's first row through the
    current row and is NULL while all of them are NULL.  Give a total order
    for reproducible results.
    """
    order = _order_cols(order_by, descending)
    pieces = in_pieces(df, by, order)
    w = Window.partitionBy(*by, _PIECE).orderBy(*order)
    local, totals = {}, [F.count(F.lit(1)).alias(_PRIOR_ROWS)]
    if value is not None:
        so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local[_LOCAL_SUM] = F.sum(value).over(so_far)
        totals.append(F.sum(value).alias(_PRIOR_SUM))
    if number_name is not None:
        local[_LOCAL_ROWS] = F.row_number().over(w)
    per_piece = pieces.groupBy(*by, _PIECE).agg(*totals)
    prior = {c: F.sum(c).over(_before(by)) for c in per_piece.columns if c in (_PRIOR_ROWS, _PRIOR_SUM)}
    joined = _add_prior(pieces.withColumns(local), per_piece, by, prior)

    out = {}
    if value is not None:
        both = F.col(_LOCAL_SUM) + F.col(_PRIOR_SUM)
        out[running_name] = F.coalesce(both, F.col(_LOCAL_SUM), F.col(_PRIOR_SUM))
    if number_name is not None:
        number = F.col(_LOCAL_ROWS) + F.coalesce(F.col(_PRIOR_ROWS), F.lit(0))
        out[number_name] = number.cast("int")
    return joined.withColumns(out).select(*df.columns, *out)


def last_known(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the latest non-NULL ``value`` up to and including each row of a group."""
    order = _order_cols(order_by, False)
    pieces = in_pieces(df, by, order)
    so_far = (
        Window.partitionBy(*by, _PIECE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = F.when(F.col(value).isNotNull(), F.struct(*order_by, value))
    per_piece = pieces.groupBy(*by, _PIECE).agg(
        F.count(F.lit(1)).alias(_PRIOR_ROWS), F.max(known)[value].alias(_PRIOR_LAST)
    )
    prior = {
        _PRIOR_ROWS: F.sum(_PRIOR_ROWS).over(_before(by)),
        _PRIOR_LAST: F.last(_PRIOR_LAST, ignorenulls=True).over(_before(by)),
    }
    windowed = pieces.withColumn(_LOCAL_LAST, F.last(value, ignorenulls=True).over(so_far))
    joined = _add_prior(windowed, per_piece, by, prior)
    return joined.withColumn(name, F.coalesce(_LOCAL_LAST, _PRIOR_LAST)).select(*df.columns, name)


def dense_rank_desc(
    df: DataFrame, by: Sequence[str], value: str, name: str = "dense_rank"
) -> DataFrame:
    """Dense rank of ``value`` within ``by``, largest first, NULL last.

    The rank of a value is its position among the group's distinct values,
    so it is computed on the distinct ``(by, value)`` pairs (a partially
    aggregated shuffle) with :func:`ordered_running`, then joined back to
    the rows on the group and value, NULL matching NULL.
    """
    distinct = df.select(*by, value).distinct()
    ranked = ordered_running(distinct, by, [value], number_name=name, descending=True)
    ranked = ranked.select(
        *[F.col(c).alias(f"_pfx_r_{c}") for c in (*by, value)], F.col(name)
    )
    cond = _match([(c, f"_pfx_r_{c}") for c in (*by, value)])
    return df.join(ranked, cond, "inner").select(*df.columns, name)
