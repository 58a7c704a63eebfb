"""Scalar functions: tokenizing, strict parsing and JVM-style double text."""

from __future__ import annotations

import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.parse import price, split_fields, strict_double, strict_long
from eventide.functions.text import java_double_text, tokens


def _jvm_split_space(line: str) -> list[str]:
    """What the JVM's String.split(" ") returns: trailing empty strings dropped."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_follow_jvm_split(spark):
    lines = ["how are you", "hello world", "hello scala", "spark", "a  b ", " a", "", "  ",
             "tab\there", "x\t ", "é ü 中文"]
    got = spark.createDataFrame([(s,) for s in lines], "value string") \
        .select("value", tokens("value").alias("t")).collect()
    for row in got:
        assert row.t == _jvm_split_space(row.value), row.value


def test_word_counts_of_the_sample_words(spark):
    lines = ["how are you", "hello world", "hello scala", "spark"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    counts = dict(df.select(F.explode(tokens("value")).alias("w")).groupBy("w").count()
                  .collect())
    assert counts == {"how": 1, "are": 1, "you": 1, "hello": 2, "world": 1, "scala": 1,
                      "spark": 1}


def test_strict_long_and_price(spark):
    values = ["12", "-7", "007", " 5", "5 ", "1.0", "", None, "12\n", "9223372036854775807",
              "9223372036854775808", "+3", "1,299.00", "12.5", "12.55", "12.555", "-1", "NaN"]
    rows = spark.createDataFrame([(v,) for v in values], "v string") \
        .select("v", strict_long("v").alias("n"), price("v").alias("p")).collect()
    got = {r.v: (r.n, None if r.p is None else str(r.p)) for r in rows}
    assert got["12"] == (12, "12.00")
    assert got["-7"] == (-7, None)
    assert got["007"] == (7, "7.00")
    assert got[" 5"] == (None, None) and got["5 "] == (None, None)
    assert got["1.0"] == (None, "1.00")
    assert got["12\n"] == (None, None)
    assert got["9223372036854775807"][0] == 9223372036854775807
    assert got["9223372036854775808"][0] is None
    assert got["+3"] == (None, None)
    assert got["1,299.00"] == (None, None)
    assert got["12.55"][1] == "12.55" and got["12.555"][1] is None
    assert got[None] == (None, None)


def test_strict_double(spark):
    values = {" 1.5 ": 1.5, "1e3": 1000.0, "-2.5E-2": -0.025, "NaN": "nan", "Infinity": "inf",
              "-Infinity": "-inf", "1.": 1.0, ".5": 0.5, "hot": None, "-": None, "": None,
              "1,5": None, "0x10": None, "65.3\r": 65.3}
    rows = spark.createDataFrame([(k,) for k in values], "v string") \
        .select("v", strict_double("v").alias("d")).collect()
    for r in rows:
        want = values[r.v]
        if want == "nan":
            assert math.isnan(r.d)
        elif want in ("inf", "-inf"):
            assert r.d == float(want)
        else:
            assert r.d == want, r.v


def test_split_fields_drops_trailing_empty(spark):
    rows = spark.createDataFrame([("a,b,,",), ("",), (",,",), ("a,,b",)], "v string") \
        .select("v", split_fields("v", ",").alias("f")).collect()
    got = {r.v: r.f for r in rows}
    assert got == {"a,b,,": ["a", "b"], "": [""], ",,": [], "a,,b": ["a", "", "b"]}


def test_java_double_text_examples():
    assert java_double_text(1.4000000000000004) == "1.4000000000000004"
    assert java_double_text(1e7) == "1.0E7"
    assert java_double_text(9999999.0) == "9999999.0"
    assert java_double_text(0.001) == "0.001"
    assert java_double_text(0.0001) == "1.0E-4"
    assert java_double_text(-999.0) == "-999.0"
    assert java_double_text(float("nan")) == "NaN"
    assert java_double_text(float("inf")) == "Infinity"
    assert java_double_text(float("-inf")) == "-Infinity"
    assert java_double_text(1e23) == "1.0E23"
    assert java_double_text(123456789.123) == "1.23456789123E8"
    assert java_double_text(-0.0) == "-0.0"
    assert java_double_text(100.0) == "100.0"
    assert java_double_text(35.80018327300259) == "35.80018327300259"


@settings(max_examples=500, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_java_double_text_round_trips(v):
    text = java_double_text(v)
    assert float(text) == v
    mantissa = text.split("E")[0].lstrip("-")
    assert "." in mantissa and mantissa.split(".")[1] != ""
    if v != 0 and (abs(v) < 1e-3 or abs(v) >= 1e7):
        assert "E" in text
    else:
        assert "E" not in text
    # Shortest: the same significant digits as Python's shortest repr.
    ours = mantissa.replace(".", "").lstrip("0").rstrip("0") or "0"
    shortest = repr(abs(v)).split("e")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
    assert ours == shortest


def test_double_text_column_matches_python(spark):
    values = [1.4000000000000004, 1e7, 0.0001, -999.0, float("nan"), None, 2e23,
              struct.unpack("d", struct.pack("Q", 0x3FF0000000000001))[0]]
    from eventide.functions.text import double_text
    rows = spark.createDataFrame([(v,) for v in values], "v double") \
        .select("v", double_text("v").alias("t")).collect()
    for r in rows:
        assert r.t == (None if r.v is None else java_double_text(r.v))
