"""Operators against small hand-built inputs and brute-force Python versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from eventide.session import table_store
from eventide.operators.dedup import first_arrival, last_arrival
from eventide.operators.joins import interval_join, interval_semi_join
from eventide.operators.ordered import max_before, previous_value, running_total
from eventide.operators.sequence import first_follower, match_sequence, match_sequence_unkeyed
from eventide.operators.windows import tag_late


# Interval joins ------------------------------------------------------------

def _clicks_and_browses(spark):
    clicks = spark.createDataFrame(
        [(i, "user_2", t) for i, t in enumerate([2000, 1500, 2000, 1501])],
        "click_seq long, user_id string, click_time long")
    browses = spark.createDataFrame(
        [(i, "user_2", t) for i, t in enumerate([4000, 1000, 1500, 1501, 4000, 1502])],
        "browse_seq long, b_user string, browse_time long")
    return clicks, browses


def test_forward_interval_join_sample(spark):
    clicks, browses = _clicks_and_browses(spark)
    pairs = interval_join(clicks, browses, [("user_id", "b_user")], "click_time",
                          "browse_time", 0, 10)
    got = sorted((r.click_time, r.browse_time) for r in pairs.collect())
    assert got == [(1500, 1500), (1500, 1501), (1500, 1502), (1501, 1501), (1501, 1502)]


def test_symmetric_interval_join_sample(spark):
    clicks, browses = _clicks_and_browses(spark)
    pairs = interval_join(clicks, browses, [("user_id", "b_user")], "click_time",
                          "browse_time", -10, 10)
    got = sorted((r.click_time, r.browse_time) for r in pairs.collect())
    assert (1501, 1500) in got and len(got) == 6


@pytest.mark.parametrize("lower,upper,width", [(0, 10, None), (-10, 10, None), (-3, 7, 2),
                                               (5, 5, None), (-20, -5, 4)])
def test_interval_join_equals_brute_force(spark, lower, upper, width):
    rng = random.Random(lower * 100 + upper)
    # Made-up keys and times with many ties, a hot key and null keys.
    left = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randint(-30, 60)) for i in range(120)]
    right = [(i, rng.choice(["a", "b", "b", None]), rng.randint(-30, 60)) for i in range(150)]
    ldf = spark.createDataFrame(left, "lid long, lk string, lt long")
    rdf = spark.createDataFrame(right, "rid long, rk string, rt long")
    got = sorted((r.lid, r.rid) for r in interval_join(ldf, rdf, [("lk", "rk")], "lt", "rt",
                                                        lower, upper, width).collect())
    want = sorted((a[0], b[0]) for a in left for b in right
                  if a[1] is not None and a[1] == b[1] and lower <= b[2] - a[2] <= upper)
    assert got == want
    semi = sorted(r.lid for r in interval_semi_join(ldf, rdf, [("lk", "rk")], "lt", "rt",
                                                    lower, upper, width).collect())
    assert semi == sorted({p[0] for p in want})


# Ordered scans ---------------------------------------------------------------

def _ordered_rows(seed, n=300):
    rng = random.Random(seed)
    # Made-up keyed rows; the hot key "k0" holds most of them, orders tie.
    return [(i, rng.choice(["k0", "k0", "k0", "k1", "k2"]), rng.randint(0, 50),
             rng.randint(0, 9), float(rng.randint(-5, 5))) for i in range(n)]


def test_running_total_equals_brute_force(spark):
    rows = _ordered_rows(1)
    df = spark.createDataFrame(rows, "id long, k string, t long, chunk long, v double") \
        .withColumn("chunk", F.floor(F.col("t") / 7))
    got = {r.id: r.total for r in running_total(df, ["k"], ["t", "id"], "chunk", "v",
                                                 "total").collect()}
    for i, k, t, _, v in rows:
        want = sum(r[4] for r in rows if r[1] == k and (r[2], r[0]) <= (t, i))
        assert got[i] == want


def test_previous_value_equals_brute_force(spark):
    rows = _ordered_rows(2)
    df = spark.createDataFrame(rows, "id long, k string, t long, chunk long, v double") \
        .withColumn("chunk", F.floor(F.col("t") / 5))
    got = {r.id: r.prev for r in previous_value(df, ["k"], ["t", "id"], "chunk", "v",
                                                 "prev").collect()}
    for i, k, t, _, v in rows:
        earlier = sorted((r[2], r[0], r[4]) for r in rows if r[1] == k and (r[2], r[0]) < (t, i))
        assert got[i] == (earlier[-1][2] if earlier else None)


def test_max_before_global_equals_brute_force(spark):
    rows = _ordered_rows(3)
    df = spark.createDataFrame(rows, "id long, k string, t long, chunk long, v double") \
        .withColumn("chunk", F.floor(F.col("t") / 4))
    got = {r.id: r.seen for r in max_before(df, [], ["t", "id"], "chunk", "v",
                                             "seen").collect()}
    for i, _, t, _, _ in rows:
        earlier = [r[4] for r in rows if (r[2], r[0]) < (t, i)]
        assert got[i] == (max(earlier) if earlier else None)


def test_late_ticks_sample(spark):
    # Arrival order a 1, a 12, a 3, a 11, b 4, a 20 with 10 s windows.
    ticks = [(1, "a", 1), (2, "a", 12), (3, "a", 3), (4, "a", 11), (5, "b", 4), (6, "a", 20)]
    df = spark.createDataFrame(ticks, "seq long, key string, t long") \
        .withColumn("chunk", F.floor(F.col("seq") / 2))
    late = {r.seq: r.late for r in tag_late(df, "t", 10, ["seq"], "chunk").collect()}
    assert late == {1: False, 2: False, 3: True, 4: False, 5: True, 6: False}


# Patterns --------------------------------------------------------------------

def _logins(spark, rows):
    return spark.createDataFrame(rows, "seq long, user_id string, ip string, state string, "
                                       "timestamp long")


def _runs(df, keys):
    fail = F.col("state") == "fail"
    return match_sequence(df, [fail, fail, fail], keys=keys, time_col="timestamp",
                          order=["timestamp", "seq"], within=10_000,
                          carry=["seq", "user_id", "ip", "timestamp"])


SAMPLE_LOGINS = [(1, "user1", "0.0.0.1", "fail", 1000), (2, "user1", "0.0.0.2", "fail", 2000),
                 (3, "user1", "0.0.0.3", "success", 3000),
                 (4, "user1", "0.0.0.1", "fail", 4000), (5, "user1", "0.0.0.2", "fail", 5000),
                 (6, "user1", "0.0.0.1", "fail", 6000)]


def test_failed_login_sample(spark):
    got = [(r.step0.user_id, r.step0.ip, r.step1.ip, r.step2.ip)
           for r in _runs(_logins(spark, SAMPLE_LOGINS), []).collect()]
    assert got == [("user1", "0.0.0.1", "0.0.0.2", "0.0.0.1")]


def test_failed_login_variants(spark):
    more = SAMPLE_LOGINS + [(7, "user1", "0.0.0.9", "fail", 7000)]
    assert _runs(_logins(spark, more), []).count() == 2
    edge = [(1, "u", "i", "fail", 1000), (2, "u", "i", "fail", 2000), (3, "u", "i", "fail", 11000)]
    assert _runs(_logins(spark, edge), []).count() == 0
    edge[2] = (3, "u", "i", "fail", 10999)
    assert _runs(_logins(spark, edge), []).count() == 1
    other = SAMPLE_LOGINS + [(7, "user2", "0.0.0.7", "success", 4500)]
    assert _runs(_logins(spark, other), []).count() == 0
    assert _runs(_logins(spark, other), ["user_id"]).count() == 1


def _brute_runs(rows, keyed, within, bucket_seed):
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[1] if keyed else None, []).append(r)
    for seq in groups.values():
        seq = sorted(seq, key=lambda r: (r[4], r[0]))
        for i in range(len(seq) - 2):
            a, b, c = seq[i:i + 3]
            if all(x[3] == "fail" for x in (a, b, c)) and c[4] - a[4] < within:
                out.append(a[0])
    return sorted(out)


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("bucket", [10_000, 25_000, 80_000])
def test_runs_equal_brute_force(spark, keyed, bucket):
    rng = random.Random(bucket + keyed)
    t = 0
    rows = []
    for i in range(400):
        t += rng.choice([0, 0, 500, 1500, 4000, 9000])  # ties and gaps
        rows.append((i, rng.choice(["u1", "u1", "u2", "u3"]), f"ip{i % 5}",
                     rng.choice(["fail", "fail", "fail", "success", "FAIL"]), t))
    fail = F.col("state") == "fail"
    got = match_sequence(_logins(spark, rows), [fail, fail, fail],
                         keys=["user_id"] if keyed else [], time_col="timestamp",
                         order=["timestamp", "seq"], within=10_000, carry=["seq"],
                         bucket=bucket)
    assert sorted(r.step0.seq for r in got.collect()) == _brute_runs(rows, keyed, 10_000, 0)


@pytest.mark.parametrize("ranges", [1, 7, 150])
def test_unkeyed_runs_of_a_burst_equal_brute_force(spark, ranges):
    rng = random.Random(ranges)
    # 300 logins within a minute, many at the same time; 150 ranges leave some with one row.
    rows = [(i, "u", f"ip{i}", rng.choice(["fail", "fail", "fail", "success"]), rng.randrange(0, 60_000, 250))
            for i in range(300)]
    stored, fail = [], F.col("state") == "fail"
    keep = table_store(spark, "burst")

    def store(df):
        stored.append(keep(df))
        return stored[-1]
    got = match_sequence_unkeyed(_logins(spark, rows), [fail, fail, fail], time_col="timestamp",
                                 order=["timestamp", "seq"], within=10_000, carry=["seq"],
                                 store=store, ranges=ranges)
    assert sorted(r.step0.seq for r in got.collect()) == _brute_runs(rows, False, 10_000, 0)
    assert stored[0].select("_range").distinct().count() > ranges // 2


def _orders(spark, rows):
    return spark.createDataFrame(rows, "seq long, order_id string, event_type string, "
                                       "event_time long")


def _outcomes(df, bucket=None):
    return first_follower(df, F.col("event_type") == "create", F.col("event_type") == "pay",
                          keys=["order_id"], time_col="event_time",
                          order=["event_time", "seq"], within=5000,
                          carry=["seq", "event_time"], bucket=bucket)


def test_order_timeout_cases(spark):
    cases = {
        "matched": [("create", 1000), ("pay", 5999)],
        "timeout_exact": [("create", 1000), ("pay", 6000)],
        "skip_modify": [("create", 1000), ("modify", 2000), ("pay", 3000)],
        "first_pay": [("create", 1000), ("pay", 2000), ("pay", 3000)],
        "two_creates": [("create", 1000), ("create", 2000), ("pay", 3000)],
        "pay_alone": [("pay", 1000)],
    }
    rows, seq = [], 0
    for order, events in cases.items():
        for kind, t in events:
            seq += 1
            rows.append((seq, order, kind, t))
    got = {}
    for r in _outcomes(_orders(spark, rows)).collect():
        got.setdefault(r.order_id, []).append((r.start.event_time, r.matched,
                                               r.follower.event_time if r.follower else None))
    assert got["matched"] == [(1000, True, 5999)]
    assert got["timeout_exact"] == [(1000, False, None)]
    assert got["skip_modify"] == [(1000, True, 3000)]
    assert got["first_pay"] == [(1000, True, 2000)]
    assert sorted(got["two_creates"]) == [(1000, True, 3000), (2000, True, 3000)]
    assert "pay_alone" not in got


@pytest.mark.parametrize("bucket", [5000, 12_000, None])
def test_follower_equals_brute_force(spark, bucket):
    rng = random.Random(bucket or 7)
    rows = []
    for i in range(400):
        rows.append((i, rng.choice(["o1", "o1", "o2", "o3"]),
                     rng.choice(["create", "pay", "modify", "PAY"]), rng.randint(0, 60) * 500))
    got = {r.start.seq: (r.follower.seq if r.follower else None)
           for r in _outcomes(_orders(spark, rows), bucket).collect()}
    want = {}
    for r in rows:
        if r[2] != "create":
            continue
        later = sorted((x[3], x[0]) for x in rows if x[1] == r[1] and x[2] == "pay"
                       and (x[3], x[0]) > (r[3], r[0]))
        want[r[0]] = later[0][1] if later and later[0][0] < r[3] + 5000 else None
    assert got == want


# Deduplication ---------------------------------------------------------------

def test_first_and_last_arrival(spark):
    # Made-up resent rows: same identity, later arrival.
    rows = [(1, "o1", "pay", 10, 100), (2, "o1", "pay", 10, 50), (3, "o1", "pay", 10, 50),
            (4, "o2", "pay", 10, 70), (5, None, "pay", 10, 1), (6, None, "pay", 10, 0)]
    df = spark.createDataFrame(rows, "seq long, order_id string, event_type string, "
                                     "event_time long, arrival long")
    first = sorted(r.seq for r in first_arrival(df, ["order_id", "event_type", "event_time"],
                                                ["arrival", "seq"]).collect())
    last = sorted(r.seq for r in last_arrival(df, ["order_id", "event_type", "event_time"],
                                              ["arrival", "seq"]).collect())
    assert first == [2, 4, 6]
    assert last == [1, 4, 5]
