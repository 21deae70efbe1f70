"""Lenient parsing and text normalisation, against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventweave.functions import normalize_text, parse_int, parse_timestamp

INT_PATTERN = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")


def model_int(text):
    """Plain-Python model of the integer rule."""
    if text is None:
        return None
    t = text.strip(" ")
    if not INT_PATTERN.fullmatch(t):
        return None
    sign = -1 if t.startswith("-") else 1
    digits = t.lstrip("+-").split(".")[0] or "0"
    value = sign * int(digits)
    return value if -(2**31) <= value < 2**31 else None


def model_ts(text):
    if text is None or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", text
    ):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


# Made-up text values for the test, many of them deliberately malformed.
INT_CASES = [
    (" 7 ", 7), ("+4", 4), ("-1.9", -1), (".5", 0), ("6.", 6), ("1.5", 1), ("-0", 0),
    ("007", 7), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("2147483648", None), ("3000000000", None), ("n/a", None), ("", None), ("   ", None),
    ("-", None), ("+", None), (".", None), ("1e2", None), ("1_0", None), ("0x10", None),
    ("1,5", None), ("\t7", None), ("7 ", None), ("x", None), (None, None),
    ("1.99999999999999999999999", 1), ("-.5", 0), ("１２", None), ("+-1", None),
]


def test_parse_int_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in INT_CASES], "s string")
    got = [r.v for r in df.select(parse_int("s").alias("v")).collect()]
    assert got == [v for _, v in INT_CASES]


# Made-up time texts for the test, many deliberately malformed.
TS_CASES = [
    ("2026-03-01 10:00:00", dt.datetime(2026, 3, 1, 10, 0, 0)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2026-02-29 10:00:00", None), ("2026-02-30 10:00:00", None),
    ("2026-03-01T10:00:00", None), ("2026-03-01 10:00:00.5", None),
    (" 2026-03-01 10:00:00", None), ("2026-03-01 10:00:00 UTC", None),
    ("2026-3-1 10:00:00", None), ("2026/03/01 10:00:00", None),
    ("2026-03-01 24:00:00", None), ("bad_ts", None), ("1772359200000", None), (None, None),
    # Kept as written even where a daylight-saving gap would apply.
    ("2026-03-08 02:30:00", dt.datetime(2026, 3, 8, 2, 30, 0)),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_timestamp_cases(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _ in TS_CASES], "s string")
        out = df.select(parse_timestamp("s").alias("v"))
        assert out.schema["v"].dataType.simpleString() == "timestamp_ntz"
        assert [r.v for r in out.collect()] == [v for _, v in TS_CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_never_throw(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(s,) for s, _ in INT_CASES], "s string")
        rows = df.select(parse_int("s"), parse_timestamp("s")).collect()
        assert len(rows) == len(INT_CASES)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_normalize_text(spark):
    cases = [
        (" CLICK ", "click"), ("View", "view"), ("   ", ""), ("", ""), (None, None),
        ("\tclick", "\tclick"), ("click ", "click "),
        ("ＣＬＩＣＫ", "ｃｌｉｃｋ"), ("CLİCK", "cli̇ck"),
    ]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r.v for r in df.select(normalize_text("s").alias("v")).collect()]
    assert got == [v for _, v in cases]


text_alphabet = st.sampled_from(list("0123456789+-. e_x,\t") + [" "])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(text_alphabet, max_size=12)), min_size=1, max_size=40))
def test_parse_int_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(parse_int(F.col("s")).alias("v")).collect()]
    assert got == [model_int(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.builds(
            lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
            st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
            st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_parse_timestamp_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(parse_timestamp("s").alias("v")).collect()]
    assert got == [model_ts(v) for v in values]


def test_parse_timestamp_other_format(spark):
    # Made-up time texts for the test in a slash layout.
    df = spark.createDataFrame([("2026/03/01 10:05",), ("2026-03-01 10:05",), ("junk",), (None,)], "s string")
    out = df.select(parse_timestamp("s", "yyyy/MM/dd HH:mm").alias("v"))
    assert out.schema["v"].dataType.simpleString() == "timestamp_ntz"
    assert [r.v for r in out.collect()] == [dt.datetime(2026, 3, 1, 10, 5), None, None, None]


def test_line_breaks_after_a_value_are_not_ignored(spark):
    # Made-up texts for the test.
    rows = [(f"12{end}", f"2026-03-01 00:00:00{end}") for end in ("\n", "\r", "\r\n", "\u2028")]
    df = spark.createDataFrame(rows, "n string, t string")
    assert df.select(parse_int("n"), parse_timestamp("t")).distinct().collect() == [(None, None)]
