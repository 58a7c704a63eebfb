"""Sensor readings as a live stream: jump alerts, feed join, lateness, latest table.

* Jump alerts keep each sensor's previous temperature in checkpointed value
  state and fold every micro-batch over it in arrival order, so alerts do not
  depend on where micro-batches begin and end.
* The feed join is a stream-stream interval join with bounded state.
* Late tagging compares each reading with the largest event time of all
  readings that arrived before it: earlier micro-batches (a one-row progress
  table per batch) and earlier rows of the same batch.
* The latest-reading table is upserted by sensor after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from eventide.operators.ordered import max_before, time_chunk
from eventide.operators.windows import window_start
from eventide.plans.sensors import (ARRIVAL, ARRIVAL_CHUNK_SECONDS, COLUMNS, FEED_GAP_MS,
                                    JUMP_THRESHOLD, MINUTE_MS)
from eventide.streaming.joins import stream_interval_join
from eventide.streaming.late import late_interval_pairs
from eventide.streaming.runtime import run_until_done, use_rocksdb_state
from eventide.streaming.state import PreviousValueAlerts

LATENESS_MS = 60 * 60 * 1000


def jump_alert_stream(readings: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Stream of jump alerts: reading_id, sensor_id, temperature, diff."""
    known = readings.where(F.col("temperature").isNotNull()).select(
        "reading_id", "sensor_id", F.col("temperature").alias("value"),
        F.unix_micros("received_at").alias("arrival_us"))
    alerts = known.groupBy("sensor_id").transformWithStateInPandas(
        PreviousValueAlerts(threshold, order=["arrival_us", "reading_id"],
                            emit=["reading_id", "sensor_id", "value"]),
        outputStructType="reading_id long, sensor_id string, value double, diff double",
        outputMode="Append", timeMode="None")
    return alerts.select("reading_id", "sensor_id", F.col("value").alias("temperature"), "diff")


def write_jump_alerts(readings: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Append jump alerts to a table at ``out_dir``; return the table."""
    use_rocksdb_state(readings.sparkSession)
    alerts = jump_alert_stream(readings)
    run_until_done(alerts.writeStream.format("parquet").option("path", out_dir)
                   .outputMode("append"), checkpoint)
    return readings.sparkSession.read.schema(alerts.schema).parquet(out_dir)


def _feed_pairs(join, readings_a: DataFrame, readings_b: DataFrame, gap: int,
                lateness: int) -> DataFrame:
    left = readings_a.where(F.col("feed") == "a").select(
        F.col("reading_id").alias("left_id"), "sensor_id",
        F.col("time_stamp").alias("left_time"), F.col("received_at").alias("left_arrival"))
    right = readings_b.where(F.col("feed") == "b").select(
        F.col("reading_id").alias("right_id"), F.col("sensor_id").alias("right_sensor"),
        F.col("time_stamp").alias("right_time"), F.col("received_at").alias("right_arrival"))
    pairs = join(left, right, [("sensor_id", "right_sensor")], "left_time", "right_time",
                 -gap, gap, unit="ms", left_arrival="left_arrival",
                 right_arrival="right_arrival", lateness=lateness)
    return pairs.select("left_id", "right_id", "sensor_id", "left_time", "right_time")


def feed_pair_stream(readings_a: DataFrame, readings_b: DataFrame,
                     gap: int = FEED_GAP_MS, lateness: int = LATENESS_MS) -> DataFrame:
    """Stream of feed a / feed b pairs of one sensor within ``gap`` ms."""
    return _feed_pairs(stream_interval_join, readings_a, readings_b, gap, lateness)


def write_feed_pairs(readings_a: DataFrame, readings_b: DataFrame, out_dir: str,
                     checkpoint: str, history: DataFrame,
                     lateness: int = LATENESS_MS) -> DataFrame:
    """Append feed pairs to a table at ``out_dir``; return all pairs so far.

    ``history`` is the stored readings that the streams read; the pairs of readings
    beyond ``lateness`` come from there.
    """
    pairs = feed_pair_stream(readings_a, readings_b, lateness=lateness)
    run_until_done(pairs.writeStream.format("parquet").option("path", out_dir)
                   .outputMode("append"), checkpoint)
    stored = readings_a.sparkSession.read.schema(pairs.schema).parquet(out_dir)
    return stored.unionByName(
        _feed_pairs(late_interval_pairs, history, history, FEED_GAP_MS, lateness))


def with_field(schema: StructType, name: str, kind=None) -> StructType:
    """``schema`` plus one more field (``bigint`` unless ``kind`` is given)."""
    return StructType(schema.fields + [StructField(name, kind or LongType())])


def _read_or_none(spark, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def late_tagging_batch(out_dir: str, key: str, time_col: str, size: int, order: list[str],
                       columns: list[str], chunk_seconds: int):
    """A ``foreachBatch`` function that tags late rows and counts the others by window.

    Rows go to ``out_dir/rows/batch=<id>/late=<flag>``, the batch's on-time rows per
    ``key`` and window to ``out_dir/counts/batch=<id>``, and the largest event time
    after the batch to ``out_dir/progress/batch=<id>``.  All of them replace an earlier
    attempt of the same batch, so a replay counts nothing twice.
    The batch is cached, as it is read twice (rows and largest time).
    """
    def tag(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            _tag(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _tag(spark, batch: DataFrame, batch_id: int) -> None:
        prior = None
        # Each progress row is the running maximum, so the previous batch's row
        # is enough; all earlier rows are read only if that one is missing.
        previous = _read_or_none(spark, f"{out_dir}/progress/batch={batch_id - 1}",
                                 "seen bigint")
        if previous is not None:
            prior = previous.agg(F.max("seen")).first()[0]
        elif batch_id > 0:
            progress = _read_or_none(spark, f"{out_dir}/progress",
                                     "seen bigint, batch bigint")
            if progress is not None:
                prior = progress.where(F.col("batch") < batch_id) \
                    .agg(F.max("seen")).first()[0]
        chunked = batch.withColumn("_chunk", time_chunk(order[0], chunk_seconds))
        seen = max_before(chunked, [], order, "_chunk", F.col(time_col), "_seen")
        if prior is not None:
            seen = seen.withColumn("_seen", F.greatest("_seen", F.lit(prior)))
        end = window_start(time_col, size) + F.lit(size)
        tagged = seen.withColumn("late", F.coalesce(end <= F.col("_seen"), F.lit(False)))
        tagged.select(*columns, "late").write.mode("overwrite").partitionBy("late") \
            .parquet(f"{out_dir}/rows/batch={batch_id}")
        stored = spark.read.schema(with_field(batch.select(*columns).schema, "late", BooleanType())) \
            .parquet(f"{out_dir}/rows/batch={batch_id}")
        stored.where(~F.col("late")).groupBy(key, window_start(time_col, size).alias("window_start")) \
            .agg(F.count(F.lit(1)).alias("rows")) \
            .write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}")
        top = batch.agg(F.max(time_col).alias("seen")).first()[0]
        known = [v for v in (prior, top) if v is not None]
        best = max(known) if known else None
        spark.createDataFrame([(best,)], "seen bigint").write.mode("overwrite") \
            .parquet(f"{out_dir}/progress/batch={batch_id}")
    return tag


def write_tagged_readings(readings: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Tag late readings of a stream; return all rows with ``late``."""
    run_until_done(readings.writeStream.foreachBatch(
        late_tagging_batch(out_dir, "sensor_id", "time_stamp", MINUTE_MS, ARRIVAL, COLUMNS,
                           ARRIVAL_CHUNK_SECONDS)), checkpoint)
    schema = with_field(with_field(readings.select(*COLUMNS).schema, "batch"), "late",
                        BooleanType())
    return readings.sparkSession.read.schema(schema).parquet(f"{out_dir}/rows")


def tagged_window_counts(spark, out_dir: str, key: str) -> DataFrame:
    """On-time rows per ``key`` and window so far: the sum of what each batch counted."""
    counts = spark.read.schema(f"{key} string, window_start bigint, rows bigint") \
        .parquet(f"{out_dir}/counts")
    return counts.groupBy(key, "window_start").agg(F.sum("rows").alias("rows"))


def on_time_window_counts(spark, out_dir: str) -> DataFrame:
    """Minute windows per sensor of the on-time readings tagged under ``out_dir``."""
    return tagged_window_counts(spark, out_dir, "sensor_id").select(
        "sensor_id", "window_start", (F.col("window_start") + MINUTE_MS).alias("window_end"),
        F.col("rows").alias("reading_count"))


def upsert_latest_batch(table: str):
    """A ``foreachBatch`` function upserting per-sensor latest rows into ``table``.

    Every batch writes a full new version ``table/batch=<id>``: the previous
    version without the updated sensors, plus the updates.  Readers take the
    newest version; a replayed batch rewrites its own version only.
    """
    def upsert(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        rows = updates.select("latest.*")
        names = rows.columns
        versions = _read_or_none(spark, table, with_field(rows.schema, "batch"))
        merged = rows
        if versions is not None:
            last = versions.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
            if last is not None:
                previous = versions.where(F.col("batch") == last).select(*names)
                merged = previous.join(rows.select("sensor_id"), "sensor_id", "left_anti") \
                    .select(*names).unionByName(rows)
        merged.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    return upsert


def latest_table(spark, table: str, schema: StructType) -> DataFrame:
    """The newest version of an upserted table."""
    versions = spark.read.schema(with_field(schema, "batch")).parquet(table)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == newest).drop("batch")


def write_latest_readings(readings: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep each sensor's latest reading with a temperature, upserted per batch."""
    columns = ["sensor_id", "reading_id", "time_stamp", "temperature", "feed", "received_at"]
    latest = readings.where(F.col("temperature").isNotNull()) \
        .groupBy("sensor_id") \
        .agg(F.max_by(F.struct(*columns), F.struct(*ARRIVAL)).alias("latest"))
    run_until_done(latest.writeStream.outputMode("update")
                   .foreachBatch(upsert_latest_batch(table)), checkpoint)
    return latest_table(readings.sparkSession, table, readings.select(*columns).schema)
