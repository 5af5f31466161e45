"""Scalar expressions on small invented values, including awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commutelens.functions import (
    county_of,
    field_count,
    first_field,
    geocode_length,
    is_header,
    safe_ratio,
    split_fields,
    strip_carriage_return,
    to_count,
    tract_of,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).collect()[0]["x"]


@pytest.mark.parametrize("text,expected", [
    ("7", 7), (" 7 ", 7), ("+12", 12), ("-3", -3), ("007", 7), ("\t5\r", 5),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None), ("", None), ("NA", None), ("x", None), ("-", None),
    ("1.0", None), ("2.5", None), ("1e3", None), ("SA01", None), ("1 2", None), (None, None),
])
def test_to_count(spark, text, expected):
    assert _one(spark, to_count, text) == expected


@pytest.mark.parametrize("line,fields", [
    ("a,b,c", ["a", "b", "c"]),
    ("", [""]),
    (",a,,b,", ["", "a", "", "b", ""]),
    (' "x, y" ,z', [' "x', ' y" ', "z"]),
    ("a,b\r", ["a", "b\r"]),
])
def test_split_fields(spark, line, fields):
    assert _one(spark, split_fields, line) == fields
    assert _one(spark, field_count, line) == len(fields)


@pytest.mark.parametrize("line,expected", [
    ("w_geocode,h_geocode", True), ("h_geocode,C000", True), ("x,geocode", False),
    ("GEOCODE,1", False), ("", False), ("mygeocodes", True),
])
def test_is_header(spark, line, expected):
    assert _one(spark, is_header, line) is expected


def test_first_field_and_length(spark):
    assert _one(spark, first_field, "abc,def") == "abc"
    assert _one(spark, first_field, "abc") == "abc"
    assert _one(spark, geocode_length, "") == 0
    # Code points, not bytes.
    assert _one(spark, geocode_length, "ééü,1") == 3


def test_prefixes_keep_text(spark):
    assert _one(spark, tract_of, "090010101011000") == "09001010101"
    assert _one(spark, county_of, "090010101011000") == "09001"
    assert _one(spark, tract_of, "9001010") == "9001010"


def test_strip_carriage_return(spark):
    assert _one(spark, strip_carriage_return, "a,b\r") == "a,b"
    assert _one(spark, strip_carriage_return, "a\r,b") == "a\r,b"


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 2), (3, 0), (0, 0), (None, 1)], "a bigint, b bigint")
    got = [r["r"] for r in df.select(safe_ratio("a", "b").alias("r")).collect()]
    assert got == [0.5, None, None, None]


def _count_rule(text):
    """The count rule in plain Python: white space around ASCII digits with an
    optional sign, within the signed 64-bit range."""
    import re
    stripped = text.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?[0-9]+", stripped):
        return None
    value = int(stripped)
    return value if -2**63 <= value < 2**63 else None


def test_to_count_matches_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789+-. eE\tx\r,") + ["٣", "１", "\x0b"])
    samples = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet, max_size=22))
    def collect(text):
        samples.append(text)

    collect()
    samples += ["9223372036854775807", "-9223372036854775808", "9223372036854775808", "+0", "-0"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r["x"] for r in df.select(to_count(F.col("v")).alias("x")).collect()]
    assert got == [_count_rule(s) for s in samples]
