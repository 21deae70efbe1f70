"""Clean raw event text: type, default, validate, split, deduplicate, publish.

The raw feed carries four text fields per line.  Cleaning happens in one
projection of built-in expressions (no Python in the row path):

1. ``normalize`` types the four fields (see :mod:`eventweave.functions`).
2. ``fill_defaults`` sets a missing or unreadable amount to 0.
3. ``flag_valid`` adds ``is_valid``: user, type and time all present.  The
   amount never makes a line invalid, and an empty type counts as present.
4. ``split_valid`` yields the valid side without the flag and the
   quarantine side with it.
5. The valid side is deduplicated on its four typed columns, so lines that
   differ only in padding, case or number spelling collapse.  The
   quarantine keeps every line, repeats included.

Deduplication is a hash aggregate on all four columns: it is partially
aggregated before the shuffle and spreads even a very active user over all
reducers, because the event time is part of the key.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweave.functions.parsing import parse_int, parse_timestamp
from eventweave.functions.text import normalize_text
from eventweave.sources.workspace import staged

RAW_FIELDS = ("user_id_raw", "event_type_raw", "event_time_raw", "amount_raw")
LANDING_FIELDS = ("ingested_at", "source_file")
TYPED_FIELDS = ("user_id", "event_type", "event_ts", "amount")
REQUIRED_FIELDS = ("user_id", "event_type", "event_ts")
FLAG = "is_valid"
DAY = "event_date"

# Declared schemas of the published datasets, used to read them back even
# when a run wrote no rows.
TYPED_SCHEMA = "user_id int, event_type string, event_ts timestamp_ntz, amount int"
QUARANTINE_SCHEMA = TYPED_SCHEMA + ", is_valid boolean"

# Which raw field feeds which typed field.
RAW_SOURCE = dict(zip(TYPED_FIELDS, RAW_FIELDS))


def typed_fields(time_format: str | None = None) -> dict[str, Column]:
    """Typed expressions for the four raw text fields."""
    return {
        "user_id": parse_int("user_id_raw"),
        "event_type": normalize_text("event_type_raw"),
        "event_ts": parse_timestamp("event_time_raw", time_format),
        "amount": parse_int("amount_raw"),
    }


def normalize(
    raw: DataFrame, keep: Sequence[str] = (), time_format: str | None = None
) -> DataFrame:
    """One typed row per raw line: ``keep`` columns, then the typed fields."""
    typed = typed_fields(time_format)
    return raw.select(*keep, *[expr.alias(name) for name, expr in typed.items()])


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column by its default literal."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def validity(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """True when every required column is non-NULL; never NULL itself."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def flag_valid(
    df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS, name: str = FLAG
) -> DataFrame:
    """Add a never-NULL boolean ``name`` from :func:`validity`."""
    return df.withColumn(name, validity(required))


def split_valid(flagged: DataFrame, flag: str = FLAG) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the flag, quarantined rows with it)."""
    valid = flagged.filter(F.col(flag)).drop(flag)
    quarantine = flagged.filter(~F.col(flag))
    return valid, quarantine


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (all columns when None).

    Without ``order_by`` any copy survives, which is exact when the copies
    are identical.  With ``order_by`` the first row in that order survives.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys) if keys else None)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        df.withColumn("_dedupe_rank", F.row_number().over(w))
        .filter(F.col("_dedupe_rank") == 1)
        .drop("_dedupe_rank")
    )


def type_and_flag(
    raw: DataFrame, keep: Sequence[str] = (), time_format: str | None = None
) -> DataFrame:
    """Typed raw lines with amount defaulted to 0 and ``is_valid`` added."""
    typed = normalize(raw, keep=keep, time_format=time_format)
    return flag_valid(fill_defaults(typed, {"amount": 0}))


def _input_roots(df: DataFrame) -> list[str]:
    """The files and folders that ``df`` was told to read."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots: list[str] = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(i).toUri().toString() for i in range(paths.size())]
    return roots


def _location(uri: str) -> str:
    """``uri`` without scheme, encoded characters and repeated slashes."""
    parts = urlsplit(uri)
    return re.sub("/+", "/", unquote(f"/{parts.netloc}/{parts.path}/"))


def _check_outputs_not_inputs(raw: DataFrame, outputs: Sequence[str]) -> None:
    """Refuse outputs that equal, hold or lie in a location the input is read from."""
    inputs = [_location(root) for root in _input_roots(raw)]
    for uri in outputs:
        out = _location(uri)
        if any(i.startswith(out) or out.startswith(i) for i in inputs):
            raise ValueError(f"output location {uri!r} overlaps an input")


@dataclass(frozen=True)
class CleanResult:
    """The three views of one cleaning run over the same flagged rows."""

    flagged: DataFrame
    valid: DataFrame
    quarantine: DataFrame


def clean_events(raw: DataFrame, time_format: str | None = None) -> CleanResult:
    """Type, default, flag and split raw lines; deduplicate the valid side."""
    flagged = type_and_flag(raw, time_format=time_format)
    valid, quarantine = split_valid(flagged)
    return CleanResult(flagged, deduplicate(valid, TYPED_FIELDS), quarantine)


def publish(
    raw: DataFrame,
    valid_uri: str,
    quarantine_uri: str,
    options: Mapping[str, str] | None = None,
    time_format: str | None = None,
) -> CleanResult:
    """Clean ``raw`` and write both outputs as Parquet, replacing targets.

    The flagged rows are stored in the shared folder first, so both writes
    see the same reading of the input.  An output location that overlaps the
    input is refused.  Returns the datasets as read back.
    """
    _check_outputs_not_inputs(raw, [valid_uri, quarantine_uri])
    opts = dict(options or {})
    flagged = type_and_flag(raw, time_format=time_format)
    with staged(flagged, "flagged") as rows:
        valid, quarantine = split_valid(rows)
        deduplicate(valid, TYPED_FIELDS).write.options(**opts).mode("overwrite").parquet(valid_uri)
        quarantine.write.options(**opts).mode("overwrite").parquet(quarantine_uri)
    reader = raw.sparkSession.read.options(**opts)
    return CleanResult(
        flagged=flagged,
        valid=reader.schema(TYPED_SCHEMA).parquet(valid_uri),
        quarantine=reader.schema(QUARANTINE_SCHEMA).parquet(quarantine_uri),
    )


def quarantine_reason(
    rules: Sequence[tuple[str, str]] = (
        ("user_id", "missing_user_id"),
        ("event_type", "missing_event_type"),
        ("event_ts", "bad_event_ts"),
    ),
) -> Column:
    """Name of the first rule a row breaks, in ``rules`` order."""
    expr = None
    for column, reason in rules:
        test = F.col(column).isNull()
        expr = F.when(test, F.lit(reason)) if expr is None else expr.when(test, F.lit(reason))
    return expr


def quarantine_reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per first-broken rule: ``reason, cnt``."""
    return quarantine.groupBy(quarantine_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def parse_failure_report(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Per raw field: lines lacking it and lines whose text fails to parse.

    One scan with a global aggregate, then ``stack`` unpivots the single
    row into ``field, missing, unparsed, total``.
    """
    typed = typed_fields(time_format)
    aggs = [F.count(F.lit(1)).alias("total")]
    for field, raw_col in RAW_SOURCE.items():
        present = F.col(raw_col).isNotNull()
        aggs.append(F.count_if(~present).alias(f"{field}__missing"))
        aggs.append(F.count_if(present & typed[field].isNull()).alias(f"{field}__unparsed"))
    wide = raw.agg(*aggs)
    pairs = ", ".join(
        f"'{f}', `{f}__missing`, `{f}__unparsed`" for f in TYPED_FIELDS
    )
    return wide.selectExpr(
        f"stack({len(TYPED_FIELDS)}, {pairs}) as (field, missing, unparsed)", "total"
    ).select(
        "field",
        F.col("missing").cast("bigint"),
        F.col("unparsed").cast("bigint"),
        F.col("total").cast("bigint"),
    )


def quarantine_by_file(flagged_with_file: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per landing file: lines delivered and lines quarantined."""
    return flagged_with_file.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col(FLAG)).cast("bigint").alias("quarantined"),
    )
