"""Ten-second tick windows on a live line stream, with a late-line side output.

Each micro-batch is tagged against everything that arrived before it (see
:func:`eventide.streaming.sensors.late_tagging_batch`); late lines go to their
own output, and the on-time lines of each batch are counted per key and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.ticks import ARRIVAL, ARRIVAL_CHUNK_SECONDS, WINDOW_SECONDS, \
    parse_tick_lines, with_bounds
from eventide.sinks import batch_writer, read_batches
from eventide.streaming.runtime import run_until_done
from eventide.streaming.sensors import late_tagging_batch, tagged_window_counts

COUNTS = "key string, window_start bigint, rows bigint"


def write_tagged_ticks(lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Tag late tick lines of a stream; return all parsed lines with ``late``."""
    parsed = parse_tick_lines(lines).where("parsed").select("seq", "key", "t", "received_at")
    run_until_done(parsed.writeStream.foreachBatch(
        late_tagging_batch(out_dir, "key", "t", WINDOW_SECONDS, ARRIVAL,
                           ["seq", "key", "t"], ARRIVAL_CHUNK_SECONDS)), checkpoint)
    return lines.sparkSession.read \
        .schema("seq bigint, key string, t bigint, batch bigint, late boolean") \
        .parquet(f"{out_dir}/rows")


def on_time_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ten-second windows per key of the on-time lines tagged under ``out_dir``."""
    return with_bounds(tagged_window_counts(spark, out_dir, "key")
                       .withColumnRenamed("rows", "line_count"))


def closing_windows_batch(out_dir: str):
    """A ``foreachBatch`` function that reports each window once, when event time has passed it.

    Tags the batch's lines first (late ones go to their own output), adds its on-time counts to
    the windows that are still open, writes those that end by now to ``out_dir/closed`` and
    hands the rest to the next batch.  Lines of a closed window are late, so what was reported
    stays true, and open windows are those around the newest event time only.
    """
    tag = late_tagging_batch(out_dir, "key", "t", WINDOW_SECONDS, ARRIVAL, ["seq", "key", "t"],
                             ARRIVAL_CHUNK_SECONDS)

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag(batch, batch_id)
        counts = spark.read.schema(COUNTS).parquet(f"{out_dir}/counts/batch={batch_id}")
        if batch_id > 0:
            counts = counts.union(spark.read.schema(COUNTS).parquet(f"{out_dir}/open/batch={batch_id - 1}"))
        seen = spark.read.schema("seen bigint").parquet(f"{out_dir}/progress/batch={batch_id}").first()[0]
        ended = F.coalesce(F.try_add("window_start", F.lit(WINDOW_SECONDS)) <= F.lit(seen).cast("bigint"), F.lit(False))
        totals = counts.groupBy("key", "window_start").agg(F.sum("rows").alias("rows")).persist()
        try:
            batch_writer(f"{out_dir}/closed")(totals.where(ended), batch_id)
            batch_writer(f"{out_dir}/open")(totals.where(~ended), batch_id)
        finally:
            totals.unpersist()
    return close


def write_closing_windows(lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Report the ten-second windows of a stream of tick lines as they close; return them all.

    The rows that come last are of windows that the input ended in: ``closed`` is false.
    """
    spark = lines.sparkSession
    parsed = parse_tick_lines(lines).where("parsed").select("seq", "key", "t", "received_at")
    run_until_done(parsed.writeStream.foreachBatch(closing_windows_batch(out_dir)), checkpoint)
    closed = read_batches(spark, f"{out_dir}/closed", COUNTS)
    still = read_batches(spark, f"{out_dir}/open", COUNTS)
    last = still.where(F.col("batch") == newest_batch(spark, out_dir))
    both = closed.withColumn("closed", F.lit(True)).unionByName(last.withColumn("closed", F.lit(False)))
    return with_bounds(both.withColumnRenamed("rows", "line_count"), also=["closed"])


def newest_batch(spark: SparkSession, out_dir: str) -> int | None:
    """Number of the newest batch that was settled."""
    return spark.read.schema("seen bigint, batch bigint").parquet(f"{out_dir}/progress").agg(F.max("batch")).first()[0]
