"""Declared schemas of the event tables and a reader for them.

Schemas are declared rather than inferred: inference cannot type an
all-NULL column, and a declared schema makes the raw feed's four text
fields nullable strings whatever a particular file happens to contain.
Each table is one Parquet dataset named ``<name>.parquet`` under a data
directory; reads are lazy, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Landing feed: every field still text, plus landing metadata.
    "raw_events": (
        "user_id_raw string, event_type_raw string, event_time_raw string, "
        "amount_raw string, ingested_at timestamp_ntz, source_file string"
    ),
    # Typed application event log.
    "app_events": (
        "event_id bigint, user_id bigint, event_type string, "
        "event_ts timestamp_ntz, amount bigint, received_at timestamp_ntz, "
        "props string"
    ),
    # User dimension export; a user may have several profile rows.
    "users": (
        "user_id bigint, country string, country_id int, "
        "signup_ts timestamp_ntz, updated_at timestamp_ntz"
    ),
    # Fixed market dimension (50 rows).
    "countries": "country_id int, country_code string, country_name string",
    # Card payments.
    "payments": "payment_id bigint, user_id bigint, ts timestamp_ntz, amount bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    ``options`` are per-read settings, for example
    ``ObjectStore(...).options()`` for tables kept in an object store.
    """
    reader = spark.read.options(**dict(options or {}))
    if name in SCHEMAS:
        reader = reader.schema(StructType.fromDDL(SCHEMAS[name]))
    return reader.parquet(table_path(data_dir, name))
