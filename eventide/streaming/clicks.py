"""Click-to-browse interval join on two live streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans.clicks import FORWARD, usable_events
from eventide.streaming.joins import stream_interval_join
from eventide.streaming.late import late_interval_pairs
from eventide.streaming.runtime import run_until_done

# How long (seconds) join state waits for a record after its event time.
LATENESS_S = 30 * 60


def _pairs(join, clicks: DataFrame, browses: DataFrame, lateness: int) -> DataFrame:
    left = usable_events(clicks).select(
        F.col("seq").alias("click_seq"), "user_id", F.col("t").alias("click_time"),
        F.col("received_at").alias("click_arrival"))
    right = usable_events(browses).select(
        F.col("seq").alias("browse_seq"), F.col("user_id").alias("browse_user"),
        F.col("t").alias("browse_time"), F.col("received_at").alias("browse_arrival"))
    pairs = join(left, right, [("user_id", "browse_user")], "click_time", "browse_time",
                 *FORWARD, unit="s", left_arrival="click_arrival",
                 right_arrival="browse_arrival", lateness=lateness)
    return pairs.select("click_seq", "browse_seq", "user_id", "click_time", "browse_time")


def click_browse_stream(clicks: DataFrame, browses: DataFrame,
                        lateness: int = LATENESS_S) -> DataFrame:
    """Stream of (click, browse) pairs of one user, browse 0 to 10 s after the click."""
    return _pairs(stream_interval_join, clicks, browses, lateness)


def write_click_browse_pairs(clicks: DataFrame, browses: DataFrame, out_dir: str,
                             checkpoint: str, history: tuple[DataFrame, DataFrame],
                             lateness: int = LATENESS_S) -> DataFrame:
    """Append the pairs to a table at ``out_dir``; return all pairs so far.

    ``history`` is the stored clicks and browses that the streams read; the pairs of
    records beyond ``lateness`` come from there.
    """
    pairs = click_browse_stream(clicks, browses, lateness)
    run_until_done(pairs.writeStream.format("parquet").option("path", out_dir)
                   .outputMode("append"), checkpoint)
    stored = clicks.sparkSession.read.schema(pairs.schema).parquet(out_dir)
    return stored.unionByName(_pairs(late_interval_pairs, *history, lateness))
