"""Click and browse logs: interval joins, conversion and spend.

Both logs arrive as text records.  A row takes part in a join only when it
has a user and its ``event_time`` is a plain integer (epoch seconds); rows with
blank, padded, decimal or lettered times are skipped.  Joins are bucketed
interval joins (:mod:`eventide.operators.joins`), so the busiest user does not
serialize the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import price, strict_long
from eventide.functions.text import record_text, text_or_null
from eventide.operators.joins import interval_join, interval_semi_join
from eventide.operators.ordered import running_total, time_chunk
from eventide.sources.tables import read_table

FORWARD = (0, 10)
SYMMETRIC = (-10, 10)
# Arrival-time slice used to split running sums of busy users.
SPEND_CHUNK_SECONDS = 60

USABLE_SQL = """user_id IS NOT NULL AND regexp_full_match(event_time, '-?[0-9]+')
      AND TRY_CAST(event_time AS BIGINT) IS NOT NULL"""

CLICK_BROWSE_JOIN_SQL = f"""
WITH c AS (SELECT *, CAST(event_time AS BIGINT) AS t FROM click_log WHERE {USABLE_SQL}),
     b AS (SELECT *, CAST(event_time AS BIGINT) AS t FROM browse_log WHERE {USABLE_SQL})
SELECT c.seq AS click_seq, b.seq AS browse_seq, c.user_id, c.t AS click_time,
       b.t AS browse_time, c.page_id, b.product_id,
       'UserClickLog(' || c.user_id || ',' || c.event_time || ',' || c.event_type || ','
         || c.page_id || ') ==> UserBrowseLog(' || b.user_id || ',' || b.event_time || ','
         || b.event_type || ',' || b.product_id || ',' || coalesce(b.product_price, 'null')
         || ')' AS pair_text
FROM c JOIN b ON c.user_id = b.user_id AND b.t - c.t BETWEEN 0 AND 10
"""

CLICK_BROWSE_SYMMETRIC_JOIN_SQL = f"""
WITH c AS (SELECT *, CAST(event_time AS BIGINT) AS t FROM click_log WHERE {USABLE_SQL}),
     b AS (SELECT *, CAST(event_time AS BIGINT) AS t FROM browse_log WHERE {USABLE_SQL})
SELECT c.seq AS click_seq, b.seq AS browse_seq, c.user_id, c.t AS click_time,
       b.t AS browse_time, b.t - c.t AS offset_s
FROM c JOIN b ON c.user_id = b.user_id AND b.t - c.t BETWEEN -10 AND 10
"""

CLICK_TO_BROWSE_CONVERSION_SQL = f"""
WITH c AS (SELECT *, CAST(event_time AS BIGINT) AS t FROM click_log WHERE {USABLE_SQL}),
     b AS (SELECT *, CAST(event_time AS BIGINT) AS t FROM browse_log WHERE {USABLE_SQL}),
     flagged AS (SELECT c.page_id, EXISTS (SELECT 1 FROM b WHERE b.user_id = c.user_id
                   AND b.t - c.t BETWEEN 0 AND 10) AS conv FROM c)
SELECT page_id, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS conversion
FROM flagged GROUP BY page_id
"""

_PRICE_SQL = """CASE WHEN regexp_full_match(product_price, '[0-9]+(\\.[0-9]{1,2})?')
      THEN CAST(product_price AS DECIMAL(20,2)) END"""

BROWSE_PRICE_TOTALS_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS browses, CAST(count(p) AS BIGINT) AS priced,
       CAST(coalesce(sum(p), 0) AS DECIMAL(20,2)) AS price_total
FROM (SELECT product_id, {_PRICE_SQL} AS p FROM browse_log) GROUP BY product_id
"""

RUNNING_BROWSE_SPEND_SQL = f"""
SELECT seq, user_id, p AS price,
       CAST(sum(p) OVER (PARTITION BY user_id ORDER BY received_at, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2))
         AS running_total
FROM (SELECT *, {_PRICE_SQL} AS p FROM browse_log) WHERE user_id IS NOT NULL AND p IS NOT NULL
"""


def usable_events(log: DataFrame) -> DataFrame:
    """Rows with a user and an integer event time, with ``t`` in seconds."""
    return log.withColumn("t", strict_long("event_time")) \
        .where(F.col("user_id").isNotNull() & F.col("t").isNotNull())


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "click_log",
                     ["seq", "user_id", "event_time", "event_type", "page_id"])
    return usable_events(log).select(
        F.col("seq").alias("click_seq"), F.col("user_id"), F.col("t").alias("click_time"),
        F.col("event_time").alias("c_event_time"), F.col("event_type").alias("c_event_type"),
        "page_id")


def _browses(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "browse_log",
                     ["seq", "user_id", "event_time", "event_type", "product_id",
                      "product_price"])
    return usable_events(log).select(
        F.col("seq").alias("browse_seq"), F.col("user_id").alias("b_user_id"),
        F.col("t").alias("browse_time"), F.col("event_time").alias("b_event_time"),
        F.col("event_type").alias("b_event_type"), "product_id", "product_price")


def _pairs(spark: SparkSession, data_dir: str, bounds: tuple[int, int]) -> DataFrame:
    return interval_join(_clicks(spark, data_dir), _browses(spark, data_dir),
                         [("user_id", "b_user_id")], "click_time", "browse_time", *bounds)


def click_browse_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with each browse of its user 0 to 10 s later, as text too."""
    pair_text = F.concat(
        record_text("UserClickLog", *[text_or_null(c) for c in
                                      ("user_id", "c_event_time", "c_event_type", "page_id")]),
        F.lit(" ==> "),
        record_text("UserBrowseLog", *[text_or_null(c) for c in
                                       ("b_user_id", "b_event_time", "b_event_type",
                                        "product_id", "product_price")]))
    return _pairs(spark, data_dir, FORWARD).select(
        "click_seq", "browse_seq", "user_id", "click_time", "browse_time", "page_id",
        "product_id", pair_text.alias("pair_text"))


def click_browse_symmetric_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and browses of one user within 10 s either way."""
    return _pairs(spark, data_dir, SYMMETRIC).select(
        "click_seq", "browse_seq", "user_id", "click_time", "browse_time",
        (F.col("browse_time") - F.col("click_time")).alias("offset_s"))


def click_to_browse_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the share of clicks followed by a browse within 10 s."""
    clicks = _clicks(spark, data_dir).select("click_seq", "user_id", "click_time", "page_id")
    browses = _browses(spark, data_dir).select("b_user_id", "browse_time")
    converted = interval_semi_join(clicks, browses, [("user_id", "b_user_id")],
                                   "click_time", "browse_time", *FORWARD)
    # Both sides are aggregated per page before they meet.
    totals = clicks.groupBy("page_id").agg(F.count(F.lit(1)).alias("clicks"))
    hits = converted.groupBy("page_id").agg(F.count(F.lit(1)).alias("converted"))
    return totals.join(hits, "page_id", "left") \
        .select("page_id", "clicks",
                F.coalesce("converted", F.lit(0).cast("bigint")).alias("converted")) \
        .withColumn("conversion", F.col("converted") / F.col("clicks"))


def browse_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: browses, browses with a valid price and their exact total."""
    log = read_table(spark, data_dir, "browse_log", ["product_id", "product_price"])
    p = price("product_price")
    return log.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("browses"),
        F.count(p).alias("priced"),
        F.coalesce(F.sum(p), F.lit(0)).cast("decimal(20,2)").alias("price_total"))


def running_browse_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per priced browse, its user's running total of valid prices."""
    log = read_table(spark, data_dir, "browse_log",
                     ["seq", "user_id", "product_price", "received_at"])
    priced = log.withColumn("price", price("product_price")) \
        .where(F.col("user_id").isNotNull() & F.col("price").isNotNull()) \
        .withColumn("_chunk", time_chunk("received_at", SPEND_CHUNK_SECONDS))
    spend = running_total(priced, ["user_id"], ["received_at", "seq"], "_chunk",
                          "price", "running_total")
    return spend.select("seq", "user_id", "price",
                        F.col("running_total").cast("decimal(20,2)").alias("running_total"))
