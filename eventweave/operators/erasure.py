"""Erase users from the stored tables, on their request.

The tables are written anew without the users' rows; the given files stay for their owner
to remove.  All new copies appear at once (:mod:`eventweave.sources.run_tables`), so a run
that failed part-way left nothing behind that a reader sees, and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweave.functions.parsing import parse_int
from eventweave.operators import cleaning as C
from eventweave.operators.repair import strip_white
from eventweave.sources.run_tables import RunTables
from eventweave.sources.tables import SCHEMAS

ERASED_SCHEMAS = {
    **{name: SCHEMAS[name] for name in ("raw_events", "app_events", "payments", "users")},
    "valid_events": C.TYPED_SCHEMA,
    "quarantine": C.QUARANTINE_SCHEMA,
}


def _clean(raw: DataFrame) -> dict[str, DataFrame]:
    valid, quarantine = C.split_valid(C.type_and_flag(raw))
    return {"valid_events": C.deduplicate(valid, C.TYPED_FIELDS), "quarantine": quarantine}


def erase_users(tables: RunTables, stored: dict[str, DataFrame], user_ids: DataFrame) -> DataFrame:
    """Write ``stored`` to ``tables`` without the rows of ``user_ids``; returns ``table_name, removed, kept``.

    ``stored`` has ``raw_events, app_events, payments, users``; ``valid_events`` and
    ``quarantine`` are made from the raw lines left.  A raw line belongs to the user whose
    id can be read from it in any known way of writing, be the line valid or not.  Rows without a
    readable id stay.  ``user_ids`` has a column ``user_id`` and may be of any length.
    """
    erased = user_ids.select(F.col("user_id").cast("bigint").alias("_erased")).dropna().distinct()
    owner = {name: F.col("user_id") for name in stored} | {"raw_events": parse_int(strip_white("user_id_raw"))}
    kept, removed = {}, {}
    for name, rows in stored.items():
        own = owner[name].cast("bigint") == F.col("_erased")
        kept[name], removed[name] = rows.join(erased, own, "left_anti"), rows.join(erased, own, "left_semi")
    run = tables.new_run()
    for name, rows in kept.items():
        tables.write(rows, name, run)
    # No typed row comes both from an erased user's line and from another's.
    for name, rows in _clean(tables.read_run("raw_events", ERASED_SCHEMAS["raw_events"], run)).items():
        tables.write(rows, name, run)
    removed |= _clean(removed["raw_events"])
    report = [
        (name, removed[name].count(), tables.read_run(name, schema, run).count())
        for name, schema in ERASED_SCHEMAS.items()
    ]
    tables.commit(run, list(ERASED_SCHEMAS), replaced=list(ERASED_SCHEMAS))
    return tables.spark.createDataFrame(report, "table_name string, removed bigint, kept bigint")
