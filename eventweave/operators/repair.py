"""A second, wider reading of user ids and event times that failed the first.

User ids may be surrounded by tabs, line breaks and no-break spaces.  Times may
have slashes, a ``T``, one-digit fields, a fraction of a second or a final
`` UTC``, or be milliseconds since 1970.  Everything else stays unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweave.functions.parsing import parse_int, parse_timestamp

EDGE_SPACE = r"[ \t\r\n\u00A0]+"
DATE_TIME = (
    r"\A([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})[ T]"
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([.][0-9]+)?\z"
)
EPOCH_MILLIS = r"\A[0-9]{13}\z"


def strip_white(c: str) -> Column:
    """Text without surrounding spaces, tabs, line breaks and no-break spaces."""
    return F.regexp_replace(c, rf"\A{EDGE_SPACE}|{EDGE_SPACE}\z", "")


def reread_timestamp(c: str) -> Column:
    """The time that ``c`` names in one of the wider layouts, cut to the second."""
    text = F.regexp_replace(strip_white(c), r" UTC\z", "")

    def part(group: int) -> Column:
        return F.lpad(F.regexp_extract(text, DATE_TIME, group), 2, "0")

    date = F.concat_ws("-", F.regexp_extract(text, DATE_TIME, 1), part(3), part(4))
    written = F.concat_ws(" ", date, F.concat_ws(":", part(5), part(6), part(7)))
    seconds = F.floor(text.try_cast("bigint") / 1000)
    days = F.floor(seconds / 86400).cast("int")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    since_epoch = F.make_dt_interval(days, F.lit(0), F.lit(0), seconds % 86400)
    return F.when(text.rlike(DATE_TIME), parse_timestamp(written)).when(
        text.rlike(EPOCH_MILLIS), epoch + since_epoch
    )


def reread_fields(lines: DataFrame) -> DataFrame:
    """Read ``user_id`` and ``event_ts`` anew; the first reading moves to ``first_*``."""
    return lines.withColumnsRenamed(
        {"user_id": "first_user_id", "event_ts": "first_event_ts"}
    ).withColumns(
        {
            "user_id": parse_int(strip_white("user_id_raw")),
            "event_ts": reread_timestamp("event_time_raw"),
        }
    )
