"""Jobs that correct or complete their results when late rows come, against plain Python.

The events are made up.  They arrive in a few batches, cut at any point, and each batch runs
with another number of state partitions.
"""

from __future__ import annotations

import datetime as dt
import random

from test_stream_resume import EVENTS, START_MS, _at, _run_in_steps

from eventide.streaming.laterows import late_join_batch, timed_rows
from eventide.streaming.lockouts import write_lockouts
from eventide.streaming.revisions import write_outcome_revisions

LOGINS = "seq long, user_id string, ip string, state string, timestamp long, received_at timestamp"
MESSAGES = "msg_partition int, msg_offset long, msg_time timestamp, payload binary"
PARTITIONS = [3, 2, 4, 3, 2]


def _cut(rows: list, parts: int, rnd: random.Random) -> list[list]:
    cuts = sorted(rnd.sample(range(1, len(rows)), parts - 1))
    return [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]


def _outcomes(rows: list[tuple]) -> list[tuple]:
    out = []
    for n, (seq, order, kind, time, _) in enumerate(rows):
        if kind != "create":
            continue
        pays = [(t, m, s) for m, (s, o, k, t, _) in enumerate(rows)
                if k == "pay" and o == order and (t, m) > (time, n) and t < time + 5000]
        reached = next((m for m, r in enumerate(rows) if r[3] >= time + 5000), len(rows))
        first = min((p for p in pays if p[1] <= max(n, reached)), default=(0, 0, None))[2]
        last = min(pays, default=(0, 0, None))[2]
        name = {True: "timed_out", False: "matched"}
        out.append((order, seq, name[first is None], first, name[last is None], last))
    return sorted(out, key=repr)


def test_outcomes_are_published_at_their_deadline_and_revised(spark):
    rnd = random.Random(1)
    rows = []
    for seq in range(160):  # one event a second, some minutes late
        late = rnd.choice([0, 0, 1, 3, 7, 200])
        rows.append((seq, rnd.choice(["a", "b", "c", None]), rnd.choice(["create", "pay", "view"]),
                     START_MS + 1000 * (seq - late) + rnd.randrange(1000), _at(seq)))
    end = [(None, None, "end", 4_102_444_800_000, dt.datetime(2100, 1, 1))]
    got = _run_in_steps(spark, [*_cut(rows, 3, rnd), end], EVENTS, write_outcome_revisions, PARTITIONS)
    want = _outcomes(rows)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert any(r[2] != r[4] for r in want)


def _locks(rows: list[tuple]) -> list[tuple]:
    out, users = [], {}
    for row in rows:
        users.setdefault(row[1], []).append((row[4], row[5], row[0], row[3]))
    for user, own in users.items():
        until, failures = None, []
        for time, _, seq, state in sorted(own):
            if until is not None and time < until:
                out[-1][3] += 1
                out[-1][4] += state == "success"
                continue
            if until is not None:
                until, failures = None, []
            failures = [*failures, time] if state == "fail" else []
            if len(failures) >= 3 and time - failures[-3] < 10_000:
                out.append([seq, user, time, 0, 0])
                until = time + 60_000
    return sorted(map(tuple, out))


def test_lockouts_follow_from_each_other_across_chunks_and_late_rows(spark):
    rnd = random.Random(2)
    rows = []
    for seq in range(500):  # a user under attack for over two hours, and a quiet one
        time = START_MS + rnd.randrange(7200) * 1000 if seq % 3 else START_MS + 3_590_000 + seq * 100
        rows.append((seq, "busy" if seq % 5 else "calm", "ip", rnd.choice(["fail"] * 5 + ["success", "Fail"]),
                     time, _at(seq)))
    got = _run_in_steps(spark, _cut(rows, 3, rnd), LOGINS, write_lockouts, PARTITIONS)
    want = _locks(rows)
    assert sorted(map(tuple, got.collect())) == want
    assert sum(r[3] > 0 for r in want) > 5


def test_late_clicks_and_browses_keep_their_pairs(spark, tmp_path):
    rnd = random.Random(3)
    start = START_MS // 1000
    rows = [(rnd.choice(["click", "browse"]), seq, rnd.choice(["u", "v"]),
             start + seq - rnd.choice([0, 0, 1, 2, 30]), _at(seq)) for seq in range(200)]
    batches = _cut(rows, 3, rnd)
    schema = "source string, seq long, user_id string, t long, received_at timestamp"
    join = late_join_batch(str(tmp_path))
    for n, batch in enumerate(batches):
        for _ in range(2):  # a repeated batch changes nothing
            join(spark.createDataFrame(batch, schema), n)
    late, tops = [], {}
    for source, seq, user, t, _ in rows:
        if len(tops) == 2 and t < min(tops.values()) - 1:
            late.append((source, seq, user, t))
        tops[source] = max(t, tops.get(source, t))
    stored = spark.read.parquet(f"{tmp_path}/late").select("source", "seq", "user_id", "event_time")
    assert late and sorted(map(tuple, stored.collect())) == sorted(late)
    pairs = sorted((c[1], b[1]) for c in rows for b in rows if c[0] == "click" and b[0] == "browse"
                   and c[2] == b[2] and 0 <= b[3] - c[3] <= 10)
    found = spark.read.parquet(f"{tmp_path}/pairs").select("click_seq", "browse_seq")
    assert sorted(map(tuple, found.collect())) == pairs


def test_log_rows_without_user_or_sound_time_take_no_part(spark):
    rows = [(1, "u", "1709251200", _at(0)), (2, None, "1709251200", _at(0)), (3, "u", "-5", _at(0)),
            (4, "u", "1709251200000", _at(0)), (5, "u", "1709251200\n", _at(0)), (6, "u", None, _at(0))]
    log = spark.createDataFrame(rows, "seq long, user_id string, event_time string, received_at timestamp")
    assert [r.seq for r in timed_rows(log, "click").collect()] == [1]
