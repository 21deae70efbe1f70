"""Lenient parsing of text fields into typed values.

Raw landing data arrives as text.  A cast that throws on bad input would
fail the whole job under ANSI mode, and ``try_cast`` alone is both too
lenient (it accepts tabs and other whitespace) and too strict (it rejects
``1.5``).  The parsers here first check the text against an exact pattern
and only then convert it, so every input maps to a value or to NULL and
never to an error, independent of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweave.functions.text import trim_spaces

# Optional sign, then digits with an optional point and more digits ("6.",
# "1.5"), or a point followed by digits (".5").  ASCII digits only.
DECIMAL_TEXT_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Exactly yyyy-MM-dd HH:mm:ss with two-digit fields and hour 00-23.
TIMESTAMP_TEXT_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column, trim: bool = True) -> Column:
    """Read text as a 32-bit integer, truncating any fraction toward zero.

    Surrounding U+0020 spaces are removed first (when ``trim``).  The rest
    must match :data:`DECIMAL_TEXT_PATTERN`; the text before the point
    (with ``0`` appended when no digit precedes it, as in ``.5`` or ``-.5``)
    is then cast with ``try_cast``, which yields NULL for values outside the
    32-bit range.  Exponents, hex, underscores, commas, tabs, no-break
    spaces, empty text and NULL all give NULL.  Truncating the text instead
    of casting through a decimal keeps very long fractions exact, and one
    pattern match per value keeps the cost to a single regular expression.
    """
    text = trim_spaces(c) if trim else _col(c)
    before_point = F.substring_index(text, ".", 1)
    integer_text = F.when(
        before_point.isin("", "+", "-"), F.concat(before_point, F.lit("0"))
    ).otherwise(before_point)
    return F.when(
        text.rlike(DECIMAL_TEXT_PATTERN), integer_text.try_cast("int")
    ).cast("int")


def parse_timestamp(c: str | Column, fmt: str | None = None) -> Column:
    """Read text as a zone-less timestamp (TIMESTAMP_NTZ).

    With the default format, the text must be exactly
    ``yyyy-MM-dd HH:mm:ss`` (two-digit fields, hour 00-23, nothing before or
    after) and a real calendar date; anything else is NULL.  The result
    does not depend on the session time zone.  Another ``fmt`` uses Spark's
    datetime patterns through ``try_to_timestamp``, cast to NTZ.
    """
    text = _col(c)
    if fmt is None or fmt == "yyyy-MM-dd HH:mm:ss":
        return F.when(
            text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz")
        ).cast("timestamp_ntz")
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
