"""Order payment matching with five-second timeouts on a live stream.

Creations wait in state until the watermark passes their event-time bucket; each
then either has its first later payment within five seconds or times out.  Orders
with events later than the lateness bound are judged again from the stored events.  Matches and timeouts go to two outputs
(the ``status`` folders of one table).  An end-of-input marker far in the
future closes every open creation when a bounded input ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans.orders import ORDER, PAY_WITHIN_MS, payment_outcomes
from eventide.streaming.late import settle_late_buckets
from eventide.streaming.patterns import stream_bucket, stream_first_follower
from eventide.streaming.runtime import run_until_done, use_rocksdb_state

# How long (ms) open creations wait for events that arrive late.
LATENESS_MS = 20 * 60 * 1000
COLUMNS = ["order_id", "create_seq", "create_time", "status", "pay_seq", "timeout_at"]


def payment_outcome_stream(events: DataFrame, lateness: int = LATENESS_MS) -> DataFrame:
    """One row per creation: matched with its payment or timed out."""
    pairs = stream_first_follower(events, F.col("event_type") == F.lit("create"),
                                  F.col("event_type") == F.lit("pay"), keys=["order_id"],
                                  time_col="event_time", order=ORDER, within=PAY_WITHIN_MS,
                                  carry=["order_id", "seq", "event_time"],
                                  arrival="received_at", lateness=lateness)
    return pairs.select(
        F.col("start_order_id").alias("order_id"), F.col("start_seq").alias("create_seq"),
        F.col("start_event_time").alias("create_time"),
        F.when(F.col("matched"), "matched").otherwise("timed_out").alias("status"),
        F.col("next_seq").alias("pay_seq"),
        F.when(~F.col("matched"), F.col("start_event_time") + F.lit(PAY_WITHIN_MS))
        .alias("timeout_at"))


def write_payment_outcomes(events: DataFrame, out_dir: str, checkpoint: str, history: DataFrame,
                           lateness: int = LATENESS_MS) -> DataFrame:
    """Write matches and timeouts as two outputs under ``out_dir``; return both.

    ``history`` is the stored events that the stream read; it settles the outcomes
    that events beyond ``lateness`` change.
    """
    use_rocksdb_state(events.sparkSession)
    outcomes = payment_outcome_stream(events, lateness)
    run_until_done(outcomes.writeStream.format("parquet").option("path", out_dir)
                   .partitionBy("status").outputMode("append"), checkpoint)
    stored = events.sparkSession.read.schema(outcomes.schema).parquet(out_dir)
    settled = settle_late_buckets(
        stored.select(*COLUMNS), "create_time", history,
        lambda rows: payment_outcomes(rows).select(*COLUMNS), keys=["order_id"],
        time_col="event_time", arrival="received_at", within=PAY_WITHIN_MS, lateness=lateness,
        bucket=stream_bucket(PAY_WITHIN_MS))
    return settled.drop("create_time")
