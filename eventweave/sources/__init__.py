"""Table readers, generated and inline tables, and sinks."""

from eventweave.sources.tables import SCHEMAS, read_table, table_path
from eventweave.sources.generate import lookup_table, range_source
from eventweave.sources.sinks import (
    count_data_files,
    read_parquet,
    write_parquet,
    write_parquet_bounded,
)
from eventweave.sources.object_store import ObjectStore
from eventweave.sources.workspace import new_run_dir, shared_dir

__all__ = [
    "SCHEMAS",
    "ObjectStore",
    "count_data_files",
    "lookup_table",
    "new_run_dir",
    "range_source",
    "read_parquet",
    "read_table",
    "shared_dir",
    "table_path",
    "write_parquet",
    "write_parquet_bounded",
]
