"""Event times at the ends of the 64-bit range must not stop a job."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.joins import interval_join
from eventide.operators.sequence import first_follower, match_sequence
from eventide.plans.ticks import window_counts

LOW, HIGH = -(1 << 63), (1 << 63) - 1


def test_interval_join_at_the_ends(spark):
    left = spark.createDataFrame([("u", t) for t in (LOW, -5, 0, HIGH)], "k string, t long")
    right = spark.createDataFrame([("u", t) for t in (LOW, 3, HIGH)], "rk string, rt long")
    got = interval_join(left, right, [("k", "rk")], "t", "rt", -10, 10).select("t", "rt").collect()
    assert sorted(map(tuple, got)) == [(LOW, LOW), (-5, 3), (0, 3), (HIGH, HIGH)]


def test_patterns_at_the_ends(spark):
    rows = [(i, t, c) for i, (t, c) in enumerate([(LOW, "1"), (LOW + 1, "2"), (-1, "1"), (0, "2"), (HIGH, "1")])]
    df = spark.createDataFrame(rows, "seq long, t long, code string")
    pair = match_sequence(df, [F.col("code") == "1", F.col("code") == "2"], keys=[], time_col="t",
                          order=["t", "seq"], within=1000, carry=["seq"])
    assert sorted((r.step0.seq, r.step1.seq) for r in pair.collect()) == [(0, 1), (2, 3)]
    follow = first_follower(df, F.col("code") == "1", F.col("code") == "2", keys=["code"], time_col="t",
                            order=["t", "seq"], within=1000, carry=["seq"])
    assert [r.matched for r in follow.collect()] == [False] * 3


def test_windows_beyond_milliseconds(spark):
    ticks = spark.createDataFrame([("a", 10), ("a", 99_999_999_999_999_990)], "key string, window_start long")
    got = {r.window_start: r.window_end for r in window_counts(ticks, 10).collect()}
    assert got == {10_000: 20_000, None: None}
