"""Order lifecycle: payment matching with timeouts, dedup and running counts.

Each ``create`` pairs with the first later ``pay`` of the same order (order by
event time, then arrival, then sequence number; other event types are
skipped).  The pair matches when the payment is less than five seconds after
the creation; otherwise the creation times out at ``create + 5 s``.  Matches
and timeouts are two outputs of one job, written side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedup import first_arrival
from eventide.operators.ordered import running_total, time_chunk
from eventide.operators.sequence import first_follower
from eventide.plans.logins import utc_day
from eventide.session import run_folder
from eventide.sources.tables import read_table

PAY_WITHIN_MS = 5_000
# How long after creation a payment still counts as a late payment.
LATE_PAY_WITHIN_MS = 3_600_000
ORDER = ["event_time", "received_at", "seq"]
COUNT_CHUNK_SECONDS = 60

ORDER_PAYMENT_OUTCOMES_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY order_id
                                        ORDER BY event_time, received_at, seq) AS rn
           FROM order_events WHERE event_type IN ('create', 'pay')),
     c AS (SELECT * FROM o WHERE event_type = 'create'),
     p AS (SELECT * FROM o WHERE event_type = 'pay'),
     n AS (SELECT c.*, (SELECT min(p.rn) FROM p WHERE p.order_id = c.order_id AND p.rn > c.rn)
                  AS prn FROM c),
     m AS (SELECT n.*, p.seq AS p_seq, p.event_time AS p_time,
                  coalesce(p.event_time < n.event_time + 5000, false) AS ok
           FROM n LEFT JOIN p ON p.order_id = n.order_id AND p.rn = n.prn)
SELECT order_id, seq AS create_seq, event_time AS create_time,
       CASE WHEN ok THEN 'matched' ELSE 'timed_out' END AS status,
       CASE WHEN ok THEN p_seq END AS pay_seq, CASE WHEN ok THEN p_time END AS pay_time,
       CASE WHEN NOT ok THEN event_time + 5000 END AS timeout_at
FROM m
"""

ORDER_PAY_MATCHED_SQL = f"""
SELECT order_id, create_seq, create_time, pay_seq, pay_time
FROM ({ORDER_PAYMENT_OUTCOMES_SQL}) WHERE status = 'matched'
"""

ORDER_PAY_TIMEOUTS_SQL = f"""
SELECT order_id, create_seq, create_time, timeout_at
FROM ({ORDER_PAYMENT_OUTCOMES_SQL}) WHERE status = 'timed_out'
"""

ORDER_PAYMENT_DAILY_SQL = f"""
SELECT CAST(epoch_ms(create_time) AS DATE) AS day, CAST(count(*) AS BIGINT) AS creates,
       CAST(count(*) FILTER (WHERE status = 'matched') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE status = 'timed_out') AS BIGINT) AS timed_out,
       avg(pay_time - create_time) FILTER (WHERE status = 'matched') AS mean_pay_ms
FROM ({ORDER_PAYMENT_OUTCOMES_SQL}) GROUP BY 1
"""

ORDER_LATE_PAYMENTS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY order_id
                                        ORDER BY event_time, received_at, seq) AS rn
           FROM order_events WHERE event_type IN ('create', 'pay')),
     c AS (SELECT * FROM o WHERE event_type = 'create'),
     p AS (SELECT * FROM o WHERE event_type = 'pay'),
     n AS (SELECT c.*, (SELECT min(p.rn) FROM p WHERE p.order_id = c.order_id AND p.rn > c.rn)
                  AS prn FROM c)
SELECT n.order_id, n.seq AS create_seq, n.event_time AS create_time, p.seq AS pay_seq,
       p.event_time AS pay_time, p.event_time - (n.event_time + 5000) AS late_by_ms
FROM n JOIN p ON p.order_id = n.order_id AND p.rn = n.prn
WHERE p.event_time >= n.event_time + 5000 AND p.event_time < n.event_time + 3600000
"""

RUNNING_ORDER_EVENT_COUNTS_SQL = """
SELECT seq, event_type, CAST(count(*) OVER (PARTITION BY event_type ORDER BY received_at, seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                             AS BIGINT) AS running_count
FROM order_events
"""

ORDER_EVENT_DEDUP_SQL = """
SELECT seq, order_id, event_type, event_time, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, event_type, event_time
                               ORDER BY received_at, seq) AS rn FROM order_events)
WHERE rn = 1
"""


ORDER_PROCESS_PATHS_SQL = """
WITH e AS (SELECT * FROM order_events QUALIFY row_number() OVER (
             PARTITION BY order_id, event_type, event_time ORDER BY received_at, seq) = 1),
     o AS (SELECT order_id, string_agg(event_type, ' > ' ORDER BY event_time, received_at, seq) AS path,
                  max(event_time)::HUGEINT - min(event_time) AS took
           FROM e GROUP BY order_id)
SELECT path, CAST(count(*) AS BIGINT) AS orders, count(*) / (SELECT count(*) FROM o) AS share,
       avg(took) AS mean_duration_ms
FROM o GROUP BY path
"""


def payment_outcomes(events: DataFrame, within: int = PAY_WITHIN_MS) -> DataFrame:
    """One row per ``create``: its outcome, the paying event or the deadline."""
    pairs = first_follower(events, F.col("event_type") == F.lit("create"),
                           F.col("event_type") == F.lit("pay"),
                           keys=["order_id"], time_col="event_time", order=ORDER,
                           within=within, carry=["seq", "event_time"])
    create_time = F.col("start.event_time")
    return pairs.select(
        "order_id", F.col("start.seq").alias("create_seq"), create_time.alias("create_time"),
        F.when(F.col("matched"), "matched").otherwise("timed_out").alias("status"),
        F.col("follower.seq").alias("pay_seq"), F.col("follower.event_time").alias("pay_time"),
        F.when(~F.col("matched"), create_time + F.lit(within)).alias("timeout_at"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events",
                      ["seq", "order_id", "event_type", "event_time", "received_at"])


def write_outcomes(outcomes: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write matches and timeouts as two outputs; return both read back.

    One pass writes both: the ``status`` column picks the output folder.
    """
    outcomes.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    stored = outcomes.sparkSession.read.schema(outcomes.schema).parquet(out_dir)
    return (stored.where(F.col("status") == "matched").drop("status"),
            stored.where(F.col("status") == "timed_out").drop("status"))


def order_payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order creation with its outcome, matched or timed out."""
    return payment_outcomes(_events(spark, data_dir))


def order_pay_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations paid within five seconds (timeouts go to their own output)."""
    matched, _ = write_outcomes(payment_outcomes(_events(spark, data_dir)),
                                run_folder(spark, "order_payments"))
    return matched.select("order_id", "create_seq", "create_time", "pay_seq", "pay_time")


def order_pay_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output: creations not paid within five seconds."""
    _, timed_out = write_outcomes(payment_outcomes(_events(spark, data_dir)),
                                  run_folder(spark, "order_payments"))
    return timed_out.select("order_id", "create_seq", "create_time", "timeout_at")


def order_payment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: creations, matches, timeouts and mean time to pay."""
    outcomes = payment_outcomes(_events(spark, data_dir))
    matched = F.col("status") == F.lit("matched")
    return outcomes.groupBy(utc_day(F.col("create_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count(F.when(matched, 1)).alias("matched"),
        F.count(F.when(~matched, 1)).alias("timed_out"),
        F.avg(F.when(matched, F.col("pay_time") - F.col("create_time"))
              .cast("double")).alias("mean_pay_ms"))


def order_late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations that timed out but were paid within the hour, and how late.

    The payment is the create's first later payment (the one that decides
    its outcome); it is late when it came at or after the five-second
    deadline and less than an hour after creation.
    """
    pairs = first_follower(_events(spark, data_dir), F.col("event_type") == F.lit("create"),
                           F.col("event_type") == F.lit("pay"), keys=["order_id"],
                           time_col="event_time", order=ORDER, within=LATE_PAY_WITHIN_MS,
                           carry=["seq", "event_time"])
    deadline = F.col("start.event_time") + F.lit(PAY_WITHIN_MS)
    return pairs.where(F.col("matched") & (F.col("follower.event_time") >= deadline)).select(
        "order_id", F.col("start.seq").alias("create_seq"),
        F.col("start.event_time").alias("create_time"), F.col("follower.seq").alias("pay_seq"),
        F.col("follower.event_time").alias("pay_time"),
        (F.col("follower.event_time") - deadline).alias("late_by_ms"))


def running_order_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event in arrival order, the running count of its type."""
    events = _events(spark, data_dir).select("seq", "event_type", "received_at") \
        .withColumn("_chunk", time_chunk("received_at", COUNT_CHUNK_SECONDS))
    counted = running_total(events, ["event_type"], ["received_at", "seq"], "_chunk",
                            F.lit(1).cast("bigint"), "running_count")
    return counted.select("seq", "event_type", "running_count")


def dedup_events(events: DataFrame) -> DataFrame:
    """First arrival of each (order, type, time) identity."""
    return first_arrival(events, ["order_id", "event_type", "event_time"],
                         ["received_at", "seq"])


def order_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resent order events dropped, written to a table and read back."""
    out = run_folder(spark, "order_event_dedup")
    dedup_events(_events(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("seq", "order_id", "event_type", "event_time",
                                          "received_at")


def order_process_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sequences of events orders go through, how many take each and how long they need.

    A resent event counts once, at its first arrival.
    """
    events = _events(spark, data_dir).groupBy("order_id", "event_type", "event_time") \
        .agg(F.min(F.struct("received_at", "seq")).alias("arrival"))
    steps = F.sort_array(F.collect_list(F.struct("event_time", "arrival", "event_type")))
    exact = F.col("event_time").cast("decimal(20,0)")
    paths = events.groupBy("order_id").agg(
        F.array_join(F.transform(steps, lambda e: e["event_type"]), " > ").alias("path"),
        (F.max(exact) - F.min(exact)).alias("took")) \
        .groupBy("path").agg(F.count(F.lit(1)).alias("orders"), F.sum("took").cast("double").alias("took"))
    total = _events(spark, data_dir).select(F.count_distinct("order_id")).scalar()
    return paths.select("path", "orders", (F.col("orders") / total).alias("share"),
                        (F.col("took") / F.col("orders")).alias("mean_duration_ms"))
