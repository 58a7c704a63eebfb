"""Streams that stop and resume, meet very late records, or repeat a batch."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from eventide.plans.orders import payment_outcomes
from eventide.plans.sensors import feed_pairs
from eventide.sources.files import table_stream
from eventide.streaming import words
from eventide.streaming.orders import write_payment_outcomes
from eventide.streaming.sensors import on_time_window_counts, late_tagging_batch, write_feed_pairs
from eventide.streaming.words import write_running_counts

EVENTS = "seq long, order_id string, event_type string, event_time long, received_at timestamp"
READINGS = "reading_id long, sensor_id string, time_stamp long, temperature double, " \
           "feed string, received_at timestamp"
START = dt.datetime(2024, 5, 1, 12)
START_MS = int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
END_MS = 4_102_444_800_000


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def _run_in_steps(spark, batches, schema, run, partitions):
    """Let each batch arrive, then run the job with that many state partitions."""
    folder = tempfile.mkdtemp(prefix="eventide-resume-")
    result = None
    try:
        for i, (rows, count) in enumerate(zip(batches, partitions)):
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/in/b{i:03d}")
            spark.conf.set("eventide.streaming.statePartitions", str(count))
            stream = table_stream(spark, f"{folder}/in/b*/*.parquet", schema)
            result = run(stream, f"{folder}/out", f"{folder}/checkpoint")
    finally:
        spark.conf.unset("eventide.streaming.statePartitions")
    return result


def test_order_outcomes_survive_another_cluster_size_and_late_events(spark):
    creates = [(i, f"o{i}", "create", START_MS + i, _at(1)) for i in range(12)]
    pays = [(100 + i, f"o{i}", "pay", START_MS + 3000 + i, _at(4)) for i in range(0, 12, 2)]
    # Hours late: a payment that was in time, and a creation before its payment.
    late = [(200, "o1", "pay", START_MS + 2000, _at(7200)),
            (201, "o2", "create", START_MS + 2500, _at(7201)),
            (202, None, "create", START_MS, _at(7202))]
    end = [(None, None, "end", END_MS, dt.datetime(2100, 1, 1))]
    history = spark.createDataFrame(creates + pays + late, EVENTS)
    got = _run_in_steps(spark, [creates, pays, [(300, "x", "view", START_MS + 7_000_000, _at(7000))],
                                late, end, end], EVENTS,
                        lambda *a: write_payment_outcomes(*a, history=history), [4, 3, 2, 3, 4, 4])
    columns = ["create_seq", "status", "pay_seq"]
    want = payment_outcomes(history).select(*columns)
    assert got.select(*columns).orderBy("create_seq").collect() == \
        want.orderBy("create_seq").collect()
    assert {r.create_seq: r.status for r in got.collect()}[1] == "matched"


def test_running_counts_survive_another_cluster_size(spark):
    words = [f"w{i}" for i in range(20)]
    batches = [[(i, "f", i, " ".join(words))] for i in (1, 2)]
    schema = "line_id long, file_name string, line_no long, value string"
    counts = _run_in_steps(spark, batches, schema, write_running_counts, [4, 3])
    got = {(r.line_id, r.word): r.running_count for r in counts.collect()}
    assert got == {(i, w): i for i in (1, 2) for w in words}


def test_running_counts_of_a_frequent_word_in_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(words, "FULL_TOTALS", 2)
    out = tempfile.mkdtemp(prefix="eventide-counts-") + "/out"
    write = words.running_count_batch(out, chunk_lines=3)
    want, seen = {}, {}
    for batch in range(5):
        lines = [(i, f"the w{i % 4} the" if batch != 2 else "the") for i in range(batch * 10, batch * 10 + 10)]
        frame = spark.createDataFrame(lines, "line_id long, value string")
        for _ in range(2):  # a repeated batch changes nothing
            write(frame, batch)
        for i, value in lines:
            for pos, word in enumerate(value.split(" ")):
                seen[word] = seen.get(word, 0) + 1
                want[i, pos] = (word, seen[word])
    rows = spark.read.parquet(f"{out}/counts").collect()
    assert len(rows) == len(want) and {(r.line_id, r.token_pos): (r.word, r.running_count) for r in rows} == want
    # Counting starts anew in each chunk, so no task numbers a word's tokens alone.
    starts = spark.read.parquet(f"{out}/starts").where("word = 'the' AND batch = 1 AND chunk IS NOT NULL")
    assert starts.count() == 4


def test_feed_join_pairs_readings_in_the_wrong_unit(spark):
    # Both stamped in seconds instead of milliseconds, and arriving two hours apart.
    first = [(1, "s", START_MS // 1000, 1.0, "a", _at(0)), (2, "s", START_MS, 1.0, "a", _at(0))]
    second = [(3, "s", START_MS // 1000 + 5, 1.0, "b", _at(7200)),
              (4, "s", START_MS + 7_200_000, 1.0, "b", _at(7200)),
              (5, "s", START_MS + 7_200_001, 1.0, "a", _at(7201))]
    history = spark.createDataFrame(first + second, READINGS)
    pairs = _run_in_steps(spark, [first, second], READINGS,
                          lambda s, *a: write_feed_pairs(s, s, *a, history=history), [2, 2])
    got = sorted((r.left_id, r.right_id) for r in pairs.collect())
    assert got == [(1, 3), (5, 4)]
    assert len(got) == feed_pairs(history).count()


def test_repeated_batch_counts_once(spark):
    out = tempfile.mkdtemp(prefix="eventide-repeat-") + "/out"
    rows = [(1, "s", START_MS, 1.0, "a", _at(0)), (2, "s", START_MS + 60_000, 1.0, "a", _at(60)),
            (3, "s", START_MS + 1, 1.0, "a", _at(61))]
    batch = spark.createDataFrame(rows, READINGS)
    tag = late_tagging_batch(out, "sensor_id", "time_stamp", 60_000, ["received_at", "reading_id"],
                             batch.columns, 60)
    for _ in range(2):
        tag(batch, 0)
    got = {r.window_start - START_MS: r.reading_count for r in on_time_window_counts(spark, out).collect()}
    assert got == {0: 1, 60_000: 1}
    late = spark.read.parquet(f"{out}/rows").where(F.col("late") == "true").select("reading_id").collect()
    assert [r.reading_id for r in late] == [3]
