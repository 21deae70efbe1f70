"""Text normalisation expressions.

Spark's ``trim`` removes only U+0020 spaces, so tabs and no-break spaces
survive it, and ``lower`` applies the full Unicode lower-case mapping
(for example U+0130 becomes ``i`` followed by U+0307).  Both stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove surrounding U+0020 spaces only; other whitespace stays."""
    return F.trim(_col(c))


def lower_full(c: str | Column) -> Column:
    """Unicode full lower-case mapping; NULL stays NULL."""
    return F.lower(_col(c))


def normalize_text(c: str | Column) -> Column:
    """Trim surrounding spaces, then lower-case.  Blank text becomes empty."""
    return lower_full(trim_spaces(c))


def json_text(document: str | Column, field: str) -> Column:
    """The non-empty text under ``field`` of a JSON object, else NULL; numbers aren't text."""
    value = F.try_variant_get(F.try_parse_json(_col(document)), f"$.{field}", "variant")
    text = F.try_variant_get(value, "$", "string")
    return F.when((F.schema_of_variant(value) == "STRING") & (text != ""), text)
