"""Stream operators on small inputs that the tests write as arriving files."""

from __future__ import annotations

import math
import sys
import tempfile

from pyspark import cloudpickle

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventide.sources.files import table_stream
from eventide.streaming.joins import stream_interval_join
from eventide.streaming.runtime import flat_map_with_state, run_until_done


# The step function below runs in Python workers, which cannot import tests.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _arriving(spark, batches, schema):
    """Write each batch of rows as its own file, in order; return a stream of them."""
    folder = tempfile.mkdtemp(prefix="eventide-stream-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/in/b{i:03d}")
    return table_stream(spark, f"{folder}/in/b*/*.parquet", schema, files_per_trigger=1), folder


def _run(df, folder):
    run_until_done(df.writeStream.format("parquet").option("path", f"{folder}/out")
                   .outputMode("append"), f"{folder}/ck")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/out").collect()


def _jump_step(row, state):
    if math.isnan(row["temperature"]) if row["temperature"] is not None else False:
        return [], (row["temperature"],)
    if state is None:
        return [], (row["temperature"],)
    diff = abs(row["temperature"] - state[0])
    out = [(row["sensor_id"], row["temperature"], diff)] if diff > 1.4 else []
    return out, (row["temperature"],)


def test_flat_map_with_state_jump_rule(spark):
    series = {"s1": [65.0, 66.0, 68.0, 68.5, 66.0], "s2": [100.0], "s3": [0.0, 1.4],
              "s4": [10.0, 11.4], "s5": [1.0, 2.0, 3.0], "s6": [1.0, float("nan"), 9.0]}
    rows = [(s, i, t) for s, temps in series.items() for i, t in enumerate(temps)]
    # Two micro-batches split in the middle of every sensor's readings.
    batches = [[r for r in rows if r[1] < 2], [r for r in rows if r[1] >= 2]]
    stream, folder = _arriving(spark, batches, "sensor_id string, pos long, temperature double")
    state = StructType([StructField("previous", DoubleType())])
    alerts = flat_map_with_state(stream, ["sensor_id"], ["pos"], _jump_step, state,
                                 "sensor_id string, temperature double, diff double")
    got = sorted((r.sensor_id, r.temperature, r.diff) for r in _run(alerts, folder))
    assert got == [("s1", 66.0, 2.5), ("s1", 68.0, 2.0), ("s4", 11.4, 1.4000000000000004)]


def test_stream_interval_join_sample(spark):
    clicks = [(i, "user_2", t) for i, t in enumerate([2000, 1500, 2000, 1501])]
    browses = [(i, "user_2", t) for i, t in enumerate([4000, 1000, 1500, 1501, 4000, 1502])]
    cs, folder = _arriving(spark, [clicks], "click_seq long, user_id string, ct long")
    bs, _ = _arriving(spark, [browses], "browse_seq long, b_user string, bt long")
    cs = cs.withColumn("c_arr", F.timestamp_seconds("ct"))
    bs = bs.withColumn("b_arr", F.timestamp_seconds("bt"))
    pairs = stream_interval_join(cs, bs, [("user_id", "b_user")], "ct", "bt", 0, 10, unit="s",
                                 left_arrival="c_arr", right_arrival="b_arr", lateness=3600)
    got = sorted((r.ct, r.bt) for r in _run(pairs.select("ct", "bt"), folder))
    assert got == [(1500, 1500), (1500, 1501), (1500, 1502), (1501, 1501), (1501, 1502)]


def test_word_totals_resume_without_double_counting(spark):
    from eventide.streaming.words import write_word_totals

    folder = tempfile.mkdtemp(prefix="eventide-restart-")
    schema = "line_id long, file_name string, line_no long, value string"
    first = [(1, "f", 1, "hello world"), (2, "f", 2, "hello  spark ")]
    second = [(3, "f", 3, "world hello"), (4, "f", 4, "")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{folder}/in/b000")
    stream = table_stream(spark, f"{folder}/in/b*/*.parquet", schema)
    write_word_totals(stream, f"{folder}/out", f"{folder}/ck")
    # Stopped; more lines arrive; the same checkpoint resumes.
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{folder}/in/b001")
    stream = table_stream(spark, f"{folder}/in/b*/*.parquet", schema)
    totals = write_word_totals(stream, f"{folder}/out", f"{folder}/ck")
    got = {r.word: r["count"] for r in totals.collect()}
    assert got == {"hello": 3, "world": 2, "": 2, "spark": 1}


def test_running_counts_resume_where_they_stopped(spark):
    from eventide.streaming.words import write_running_counts

    folder = tempfile.mkdtemp(prefix="eventide-restart-")
    schema = "line_id long, file_name string, line_no long, value string"
    lines = [(1, "f", 1, "a b a"), (2, "f", 2, "b"), (3, "f", 3, "a  a")]
    spark.createDataFrame(lines[:2], schema).coalesce(1).write.parquet(f"{folder}/in/b000")
    stream = table_stream(spark, f"{folder}/in/b*/*.parquet", schema)
    write_running_counts(stream, f"{folder}/out", f"{folder}/ck")
    spark.createDataFrame(lines[2:], schema).coalesce(1).write.parquet(f"{folder}/in/b001")
    stream = table_stream(spark, f"{folder}/in/b*/*.parquet", schema)
    counts = write_running_counts(stream, f"{folder}/out", f"{folder}/ck")
    got = sorted((r.line_id, r.token_pos, r.word, r.running_count) for r in counts.collect())
    assert got == [(1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (2, 0, "b", 2),
                   (3, 0, "a", 3), (3, 1, "", 1), (3, 2, "a", 4)]
