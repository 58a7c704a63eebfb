"""Click-to-browse join whose late rows are reported and still find their partners.

Event time on two inputs moves with the slower one.  A row is late when both logs had moved
past its event time before it arrived.  Late rows go to their own output, and unlike in a
join on stream state their pairs aren't lost: every micro-batch joins its rows with all
earlier ones near them, read from an event log, and appends the pairs to the join's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parse import strict_long
from eventide.operators.joins import interval_join
from eventide.operators.ordered import max_before, time_chunk
from eventide.plans.clicks import FORWARD
from eventide.sinks import batch_writer, read_batches
from eventide.streaming.eventlog import EventLog, carried, carry, largest
from eventide.streaming.runtime import run_until_done

ROWS = "source string, seq bigint, user_id string, t bigint, received_at timestamp"
PAIRS = "click_seq bigint, browse_seq bigint, user_id string, click_time bigint, browse_time bigint"
LATE = "source string, seq bigint, user_id string, event_time bigint"
PROGRESS = "click bigint, browse bigint"
#: Event times that a log line can have: from 2000 to before 2100, in seconds.
FIRST_TIME, END_TIME = 946_684_800, 4_102_444_800
#: Seconds that a row may lie behind without being late.
GRACE_S = 1
HOUR_S = 3600
SCAN_SECONDS = 60


def timed_rows(log: DataFrame, source: str) -> DataFrame:
    """Rows of a click or browse log with a user and a plausible event time."""
    t = F.when(F.col("event_time").rlike(r"^[0-9]+\z"), strict_long("event_time"))
    return log.select(F.lit(source).alias("source"), "seq", "user_id", t.alias("t"), "received_at") \
        .where(F.col("user_id").isNotNull() & (F.col("t") >= FIRST_TIME) & (F.col("t") < END_TIME))


def with_lateness(rows: DataFrame, before: dict, grace: int = GRACE_S) -> DataFrame:
    """Add ``late``: both logs were more than ``grace`` past the row's time when it arrived.

    ``before`` holds the largest time of each log in earlier batches.  Rows arrive in the
    order of ``received_at``, clicks first, then ``seq``.
    """
    order = ["received_at", "later_log", "seq"]
    seen = rows.withColumn("later_log", F.col("source") == "browse") \
        .withColumn("chunk", time_chunk("received_at", SCAN_SECONDS))
    late: Column = F.lit(True)
    for source in ("click", "browse"):
        seen = max_before(seen, [], order, "chunk", F.when(F.col("source") == source, F.col("t")), f"seen_{source}")
        top = F.greatest(f"seen_{source}", F.lit(before.get(source)).cast("bigint"))
        late = late & F.coalesce(F.col("t") < top - F.lit(grace), F.lit(False))
    return seen.withColumn("late", late).select(*rows.columns, "late")


def _pairs(clicks: DataFrame, browses: DataFrame) -> DataFrame:
    left = clicks.select(F.col("seq").alias("click_seq"), "user_id", F.col("t").alias("click_time"))
    right = browses.select(F.col("seq").alias("browse_seq"), F.col("user_id").alias("browse_user"),
                           F.col("t").alias("browse_time"))
    return interval_join(left, right, [("user_id", "browse_user")], "click_time", "browse_time", *FORWARD) \
        .select("click_seq", "browse_seq", "user_id", "click_time", "browse_time")


def late_join_batch(out_dir: str, slot: int = HOUR_S):
    """A ``foreachBatch`` function writing ``late/`` rows and new ``pairs/`` under ``out_dir``.

    A pair is written with the later of its two rows, so each is written once.
    """
    def join(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        try:
            log = EventLog(spark, f"{out_dir}/rows", ROWS, "t", slot)
            log.append(rows, batch_id)
            before = carried(spark, f"{out_dir}/progress", PROGRESS, batch_id)
            tops = {s: F.max(F.when(F.col("source") == s, F.col("t"))).alias(s) for s in ("click", "browse")}
            now = rows.agg(*tops.values()).first()
            carry(spark, f"{out_dir}/progress", PROGRESS, batch_id,
                  {s: largest(before.get(s), now[s]) for s in tops})
            batch_writer(f"{out_dir}/late")(with_lateness(rows, before).where("late").select(
                "source", "seq", "user_id", F.col("t").alias("event_time")), batch_id)
            reach = max(abs(x) for x in FORWARD)
            near = log.near(rows.select("t"), -reach, reach, batch_id)
            new, old = near.where(F.col("batch") == batch_id), near.where(F.col("batch") < batch_id)
            clicks, browses = F.col("source") == "click", F.col("source") == "browse"
            batch_writer(f"{out_dir}/pairs")(
                _pairs(new.where(clicks), near.where(browses)).union(_pairs(old.where(clicks), new.where(browses))),
                batch_id)
        finally:
            rows.unpersist()
    return join


def write_late_rows(clicks: DataFrame, browses: DataFrame, out_dir: str, checkpoint: str,
                    slot: int = HOUR_S) -> DataFrame:
    """Join two streams; return the late rows so far, each with the number of its pairs.

    ``slot`` (seconds of event time) is how finely the log is cut; see
    :func:`eventide.streaming.revisions.write_outcome_revisions`.
    """
    spark = clicks.sparkSession
    rows = timed_rows(clicks, "click").unionByName(timed_rows(browses, "browse"))
    run_until_done(rows.writeStream.foreachBatch(late_join_batch(out_dir, slot)), checkpoint)
    late = read_batches(spark, f"{out_dir}/late", LATE).drop("batch")
    pairs = read_batches(spark, f"{out_dir}/pairs", PAIRS)
    ends = F.array(*[F.struct(F.lit(s).alias("of"), F.col(f"{s}_seq").alias("n")) for s in ("click", "browse")])
    counts = pairs.select(F.explode(ends).alias("e")).groupBy("e.of", "e.n").agg(F.count("*").alias("pairs"))
    return late.join(counts, (F.col("source") == F.col("of")) & (F.col("seq") == F.col("n")), "left").select(
        "source", "seq", "user_id", "event_time", F.coalesce("pairs", F.lit(0).cast("bigint")).alias("pairs"))
