"""A table of daily activity over all user logs, loaded one day of arrivals after the other.

Each load stores its events by day of event time, then restates only the days it holds
events of.  Loading a day again replaces what its first load stored, so nothing changes.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import strict_long
from eventide.plans.activity import DAY_S, TIME_RANGE_S
from eventide.session import run_folder
from eventide.sources.tables import read_table

# Per log: event time, its units in a second, and the other columns that tell events apart.
LOGS = {
    "clicks": ("click_log", "event_time", 1, ["user_id", "event_type", "page_id"]),
    "browses": ("browse_log", "event_time", 1, ["user_id", "event_type", "product_id", "product_price"]),
    "logins": ("login_events", "timestamp", 1000, ["user_id", "state", "ip"]),
    "order_events": ("order_events", "event_time", 1000, [None, "event_type", "order_id"]),
}
PARTS = ["user_id", "event_time", "what", "item", "price"]
EVENT_SCHEMA = "log string, " + ", ".join(f"{c} string" for c in PARTS) + ", day int, arrived date"
TABLE_SCHEMA = ", ".join(f"{log} bigint" for log in LOGS) + ", active_users bigint, updated_on date, day int"


def _log_sql(log: str) -> str:
    table, time, unit, (user, what, *rest) = LOGS[log]
    item, price = [*rest, "NULL"][:2]
    return f"""SELECT '{log}' AS log, {user or 'NULL'} AS user_id, CAST({time} AS VARCHAR) AS event_time, {what} AS what,
       {item} AS item, {price} AS price, TRY_CAST({time} AS BIGINT) // {DAY_S * unit} AS day, received_at FROM {table}
WHERE regexp_full_match(CAST({time} AS VARCHAR), '[0-9]+')
  AND TRY_CAST({time} AS BIGINT) >= {TIME_RANGE_S[0] * unit} AND TRY_CAST({time} AS BIGINT) < {TIME_RANGE_S[1] * unit}"""


DAILY_ACTIVITY_TABLE_SQL = f"""
WITH e AS (SELECT * EXCLUDE (received_at), min(CAST(received_at AS DATE)) AS arrived
           FROM ({" UNION ALL ".join(_log_sql(log) for log in LOGS)}) GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day,
       {", ".join(f"CAST(count(*) FILTER (WHERE log = '{log}') AS BIGINT) AS {log}" for log in LOGS)},
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users, max(arrived) AS updated_on
FROM e GROUP BY day
"""


def arrival_day(received_at: str = "received_at") -> Column:
    """UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(received_at) / F.lit(DAY_S)).cast("int"))


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all logs with a usable event time, in the columns of ``PARTS``."""
    frames = []
    for log, (table, time, unit, others) in LOGS.items():
        t = strict_long(F.col(time).cast("string"))
        user, what, item, price = [F.lit(None) if c is None else F.col(c) for c in [*others, None][:4]]
        frames.append(read_table(spark, data_dir, table)
                      .where((t >= TIME_RANGE_S[0] * unit) & (t < TIME_RANGE_S[1] * unit))
                      .select(F.lit(log).alias("log"), user.cast("string").alias("user_id"),
                              F.col(time).cast("string").alias("event_time"), what.alias("what"), item.alias("item"),
                              price.cast("string").alias("price"),
                              F.floor(t / F.lit(DAY_S * unit)).cast("int").alias("day"), "received_at"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])


def _replace(df: DataFrame, folder: str, *by: str) -> None:
    """Write ``df``, replacing only the partitions that it has rows of."""
    df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*by).parquet(folder)


def load_arrivals(events: DataFrame, day: datetime.date, folder: str) -> list[int]:
    """Load the ``events`` that arrived on ``day``; return the days that were restated.

    An event counts once, for the arrival day of the first of its equal rows.
    """
    spark, store = events.sparkSession, f"{folder}/events"
    new = events.select("log", *PARTS, "day").distinct().withColumn("arrived", F.lit(day)).persist()
    try:
        # One number per day of event time, at most 36,525 of them.
        days = sorted(r.day for r in new.select("day").distinct().collect())
        if not days:
            return days
        _replace(new, store, "day", "arrived")
    finally:
        new.unpersist()
    known = spark.read.schema(EVENT_SCHEMA).option("basePath", store).parquet(*[f"{store}/day={d}" for d in days])
    once = known.groupBy("log", *PARTS, "day").agg(F.min("arrived").alias("arrived"))
    _replace(once.groupBy("day").agg(
        *[F.count_if(F.col("log") == log).alias(log) for log in LOGS],
        F.count_distinct("user_id").alias("active_users"), F.max("arrived").alias("updated_on")), f"{folder}/days", "day")
    return days


def activity_days(spark: SparkSession, folder: str) -> DataFrame:
    """The table as the loads so far have left it; there must have been one with events."""
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{folder}/days") \
        .select(F.date_from_unix_date("day").alias("day"), *LOGS, "active_users", "updated_on")


def daily_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity after every arrival day of the logs has been loaded in turn."""
    folder = run_folder(spark, "daily_activity_table")
    events = log_events(spark, data_dir)
    arrivals = sorted(r.a for r in events.select(arrival_day().alias("a")).distinct().collect())
    if not arrivals:
        columns = ", ".join(["day date", *[f"{log} bigint" for log in LOGS], "active_users bigint", "updated_on date"])
        return spark.createDataFrame([], columns)
    for day in arrivals:
        start = F.timestamp_seconds(F.lit((day - datetime.date(1970, 1, 1)).days * DAY_S))
        load_arrivals(events.where((F.col("received_at") >= start)
                                   & (F.col("received_at") < start + F.expr("INTERVAL 24 HOURS"))), day, folder)
    return activity_days(spark, folder)
