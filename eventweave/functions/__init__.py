"""Column expressions used by the operators."""

from eventweave.functions.parsing import (
    DECIMAL_TEXT_PATTERN,
    TIMESTAMP_TEXT_PATTERN,
    parse_int,
    parse_timestamp,
)
from eventweave.functions.text import json_text, lower_full, normalize_text, trim_spaces
from eventweave.functions.columns import bucket_columns, modulo_key

__all__ = [
    "DECIMAL_TEXT_PATTERN",
    "TIMESTAMP_TEXT_PATTERN",
    "bucket_columns",
    "json_text",
    "lower_full",
    "modulo_key",
    "normalize_text",
    "parse_int",
    "parse_timestamp",
    "trim_spaces",
]
