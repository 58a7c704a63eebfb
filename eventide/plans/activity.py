"""What users do across logs: sessions, retention, hot pages and taken-over accounts.

Rows are first added up per user (or page) and short slice of event time.  The slices
of a busy user are few however many rows they hold, so later steps stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.parse import strict_long
from eventide.operators.joins import interval_join
from eventide.operators.sequence import match_sequence, own_bucket
from eventide.plans.clicks import USABLE_SQL, usable_events
from eventide.plans.logins import ORDER
from eventide.sources.tables import read_table

SESSION_GAP_S = 1800
DAY_S = 86_400
# Valid event times: 2000-01-01 to 2100-01-01 UTC, in epoch seconds.
TIME_RANGE_S = (946_684_800, 4_102_444_800)
HOT_WINDOW_S, HOT_STEP_S, HOT_PAGES = 3600, 300, 3
FAILS_WITHIN_MS, SUCCESS_WITHIN_MS = 10_000, 60_000

_BOTH_SQL = f"""
SELECT user_id, CAST(event_time AS BIGINT) AS t, 1 AS c, 0 AS b FROM click_log WHERE {USABLE_SQL}
UNION ALL
SELECT user_id, CAST(event_time AS BIGINT), 0, 1 FROM browse_log WHERE {USABLE_SQL}
"""

CLICK_SESSION_WINDOWS_SQL = f"""
WITH e AS ({_BOTH_SQL}),
     o AS (SELECT *, t::HUGEINT - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap FROM e),
     s AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap >= {SESSION_GAP_S})
                     OVER (PARTITION BY user_id ORDER BY t) AS n FROM o)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, CAST(sum(c) AS BIGINT) AS clicks,
       CAST(sum(b) AS BIGINT) AS browses
FROM s GROUP BY user_id, n
"""

USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, t // {DAY_S} AS day FROM ({_BOTH_SQL})
           WHERE t >= {TIME_RANGE_S[0]} AND t < {TIME_RANGE_S[1]}),
     f AS (SELECT user_id, min(day) AS first FROM d GROUP BY user_id),
     n AS (SELECT first, count(*) AS size FROM f GROUP BY first)
SELECT DATE '1970-01-01' + CAST(first AS INTEGER) AS cohort_day, CAST(day - first AS INTEGER) AS day_offset,
       count(*) AS active_users, any_value(size) AS cohort_size,
       count(*) / any_value(size) AS retention
FROM d JOIN f USING (user_id) JOIN n USING (first) GROUP BY first, day
"""

HOT_PAGES_SQL = f"""
WITH c AS (SELECT page_id, TRY_CAST(event_time AS BIGINT) AS t FROM click_log
           WHERE regexp_full_match(event_time, '[0-9]+')),
     w AS (SELECT t // {HOT_STEP_S} * {HOT_STEP_S} - k * {HOT_STEP_S} AS window_start, page_id, count(*) AS clicks
           FROM c, range({HOT_WINDOW_S // HOT_STEP_S}) r(k)
           WHERE t >= {TIME_RANGE_S[0]} AND t < {TIME_RANGE_S[1]} GROUP BY ALL)
SELECT window_start, CAST(row_number() OVER p AS INTEGER) AS rank, window_start + {HOT_WINDOW_S} AS window_end,
       page_id, clicks
FROM w WINDOW p AS (PARTITION BY window_start ORDER BY clicks DESC, page_id NULLS LAST)
QUALIFY rank <= {HOT_PAGES}
"""

ACCOUNT_TAKEOVER_REPORT_SQL = f"""
WITH o AS (SELECT *, lag(state, 1) OVER w AS s3, lag(state, 2) OVER w AS s2, lag(state, 3) OVER w AS s1,
                  lag(timestamp, 1) OVER w AS t3, lag(timestamp, 3) OVER w AS t1
           FROM login_events
           WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, received_at, seq)),
     k AS (SELECT * FROM o WHERE state = 'success' AND s1 = 'fail' AND s2 = 'fail' AND s3 = 'fail'
           AND t3 - t1 < {FAILS_WITHIN_MS} AND timestamp - t3 < {SUCCESS_WITHIN_MS})
SELECT k.seq AS success_seq, k.user_id, k.ip, k.timestamp AS login_time,
       CAST(coalesce(sum(e.c), 0) AS BIGINT) AS clicks, CAST(coalesce(sum(e.b), 0) AS BIGINT) AS browses
FROM k LEFT JOIN ({_BOTH_SQL}) e ON e.user_id = k.user_id
     AND e.t::HUGEINT * 1000 - k.timestamp >= 0 AND e.t::HUGEINT * 1000 - k.timestamp < {DAY_S * 1000}
GROUP BY k.seq, k.user_id, k.ip, k.timestamp
"""


def activity(clicks: DataFrame, browses: DataFrame) -> DataFrame:
    """``user_id, t, click, browse`` of every usable row of both logs; ``t`` in seconds."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    return usable_events(clicks).select("user_id", "t", one.alias("click"), none.alias("browse")) \
        .unionByName(usable_events(browses).select("user_id", "t", none.alias("click"),
                                                   one.alias("browse")))


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity(*[read_table(spark, data_dir, t, ["user_id", "event_time"])
                      for t in ("click_log", "browse_log")])


def sessions(events: DataFrame, gap: int = SESSION_GAP_S) -> DataFrame:
    """Per user, runs of activity in which no two neighbours are ``gap`` or more apart.

    All rows of a ``gap``-wide slice belong to one session, so slices are added up
    first and only they are put in order.
    """
    slices = events.groupBy("user_id", own_bucket("t", gap).alias("slice")).agg(
        F.min("t").alias("start"), F.max("t").alias("end"),
        F.sum("click").alias("clicks"), F.sum("browse").alias("browses"))
    user = Window.partitionBy("user_id").orderBy("slice")
    near = F.coalesce(F.try_subtract("start", F.lag("end").over(user)) < F.lit(gap), F.lit(False))
    numbered = slices.withColumn("opens", (~near).cast("int")) \
        .withColumn("session", F.sum("opens").over(user))
    return numbered.groupBy("user_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("clicks").alias("clicks"), F.sum("browses").alias("browses")).drop("session")


def click_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of clicks and browses, separated by half an hour without either."""
    return sessions(_activity(spark, data_dir))


def in_range(t: str = "t") -> Column:
    """Whether an event time in seconds lies from 2000 to before 2100."""
    return (F.col(t) >= TIME_RANGE_S[0]) & (F.col(t) < TIME_RANGE_S[1])


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of first activity, the share of its users active on each later day."""
    days = _activity(spark, data_dir).where(in_range()) \
        .select("user_id", F.expr(f"CAST(t DIV {DAY_S} AS INT)").alias("day")).distinct()
    joined = days.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))
    active = joined.groupBy("first", "day").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("day") == F.col("first"), F.col("active_users"))) \
        .over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", size).select(
        F.date_from_unix_date("first").alias("cohort_day"),
        (F.col("day") - F.col("first")).alias("day_offset"), "active_users", "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most clicked pages of each hour, a new hour starting every five minutes."""
    clicks = read_table(spark, data_dir, "click_log", ["event_time", "page_id"]) \
        .withColumn("t", strict_long("event_time")).where(in_range())
    step = clicks.groupBy("page_id", (F.col("t") - F.pmod("t", F.lit(HOT_STEP_S))).alias("step")) \
        .agg(F.count(F.lit(1)).alias("clicks"))
    starts = F.sequence(F.col("step") - (HOT_WINDOW_S - HOT_STEP_S), F.col("step"),
                        F.lit(HOT_STEP_S).cast("long"))
    counts = step.select("page_id", "clicks", F.explode(starts).alias("window_start")) \
        .groupBy("window_start", "page_id").agg(F.sum("clicks").alias("clicks"))
    rank = F.row_number().over(Window.partitionBy("window_start")
                               .orderBy(F.desc("clicks"), F.asc_nulls_last("page_id")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= HOT_PAGES).select(
        "window_start", "rank", (F.col("window_start") + HOT_WINDOW_S).alias("window_end"),
        "page_id", "clicks")


def account_takeover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins right after three quick failures, with the next day's activity."""
    logins = read_table(spark, data_dir, "login_events",
                        ["seq", "user_id", "ip", "state", "timestamp", "received_at"])
    fail, success = F.col("state") == F.lit("fail"), F.col("state") == F.lit("success")
    runs = match_sequence(logins, [fail, fail, fail, success], keys=["user_id"],
                          time_col="timestamp", order=ORDER,
                          within=FAILS_WITHIN_MS + SUCCESS_WITHIN_MS,
                          carry=["seq", "user_id", "ip", "timestamp"])
    third = F.col("step2.timestamp")
    takeovers = runs.where((third - F.col("step0.timestamp") < FAILS_WITHIN_MS)
                           & (F.col("step3.timestamp") - third < SUCCESS_WITHIN_MS)) \
        .select(F.col("step3.seq").alias("success_seq"), F.col("step3.user_id").alias("user_id"),
                F.col("step3.ip").alias("ip"), F.col("step3.timestamp").alias("login_time"))
    seconds = _activity(spark, data_dir).groupBy("user_id", "t").agg(
        F.sum("click").alias("clicks"), F.sum("browse").alias("browses")) \
        .select(F.col("user_id").alias("active_user"), "clicks", "browses",
                F.try_multiply("t", F.lit(1000).cast("long")).alias("active_at")) \
        .where(F.col("active_at").isNotNull())
    followed = interval_join(takeovers.select(F.col("success_seq").alias("of"), "user_id", "login_time"),
                             seconds, [("user_id", "active_user")], "login_time", "active_at",
                             0, DAY_S * 1000 - 1) \
        .groupBy("of", F.col("user_id").alias("by"), F.col("login_time").alias("at")) \
        .agg(F.sum("clicks").alias("clicks"), F.sum("browses").alias("browses"))
    none = F.lit(0).cast("long")
    same = (F.col("success_seq") == F.col("of")) & (F.col("user_id") == F.col("by")) \
        & (F.col("login_time") == F.col("at"))
    return takeovers.join(followed, same, "left").select(
        "success_seq", "user_id", "ip", "login_time", F.coalesce("clicks", none).alias("clicks"),
        F.coalesce("browses", none).alias("browses"))
