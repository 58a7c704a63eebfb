"""What browses are worth: to the pages that led to them, to related products and per user."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.parse import strict_long
from eventide.operators.ordered import running_total
from eventide.operators.sequence import own_bucket
from eventide.plans.activity import TIME_RANGE_S, in_range
from eventide.session import table_store
from eventide.sources.tables import read_table

CREDIT_S = 1800
TOGETHER_S, RELATED_PRODUCTS = 600, 10
SCORES = 5
METRICS = {"recency_score": "last_browse", "frequency_score": "browses", "value_score": "browse_value"}
# 1 to 18 ASCII digits, optionally a point and one or two digits.
VALUE_PATTERN = r"^[0-9]{1,18}(\.[0-9]{1,2})?\z"

_TIMED_SQL = f"""user_id IS NOT NULL AND regexp_full_match(event_time, '[0-9]+')
      AND TRY_CAST(event_time AS BIGINT) >= {TIME_RANGE_S[0]} AND TRY_CAST(event_time AS BIGINT) < {TIME_RANGE_S[1]}"""
_VALUE_SQL = """CAST(coalesce(sum(CASE WHEN regexp_full_match(product_price, '[0-9]{1,18}(\\.[0-9]{1,2})?')
      THEN CAST(product_price AS DECIMAL(20,2)) END), 0) AS DECIMAL(38,2))"""

LAST_CLICK_PAGE_VALUE_SQL = f"""
WITH c AS (SELECT *, CAST(event_time AS BIGINT) AS t FROM click_log WHERE {_TIMED_SQL}),
     b AS (SELECT *, CAST(event_time AS BIGINT) AS t FROM browse_log WHERE {_TIMED_SQL}),
     p AS (SELECT b.seq, b.product_price, c.page_id FROM b JOIN c
             ON c.user_id = b.user_id AND b.t - c.t >= 0 AND b.t - c.t < {CREDIT_S}
           QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.t DESC, c.received_at DESC, c.seq DESC) = 1)
SELECT page_id, CAST(count(*) AS BIGINT) AS browses, {_VALUE_SQL} AS browse_value FROM p GROUP BY page_id
"""

RELATED_PRODUCTS_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, product_id, CAST(event_time AS BIGINT) AS t FROM browse_log WHERE {_TIMED_SQL}),
     p AS (SELECT a.product_id, b.product_id AS related_id, count(DISTINCT a.user_id) AS users
           FROM b a JOIN b ON a.user_id = b.user_id AND a.product_id <> b.product_id
                           AND abs(a.t - b.t) <= {TOGETHER_S}
           GROUP BY a.product_id, b.product_id)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS rank, related_id, CAST(users AS BIGINT) AS users
FROM p WINDOW w AS (PARTITION BY product_id ORDER BY users DESC, related_id) QUALIFY rank <= {RELATED_PRODUCTS}
"""

USER_VALUE_SCORES_SQL = f"""
WITH b AS (SELECT DISTINCT * EXCLUDE (seq, received_at) FROM browse_log WHERE {_TIMED_SQL}),
     u AS (SELECT user_id, max(CAST(event_time AS BIGINT)) AS last_browse, CAST(count(*) AS BIGINT) AS browses,
                  {_VALUE_SQL} AS browse_value FROM b GROUP BY user_id)
SELECT *, {", ".join(f"CAST(1 + {SCORES} * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS INTEGER)"
                     f" AS {score}" for score, value in METRICS.items())}
FROM u
"""


def timed(log: DataFrame) -> DataFrame:
    """Rows with a user and an event time ``t`` in seconds from 2000 to before 2100."""
    return log.withColumn("t", strict_long("event_time")).where(in_range() & F.col("user_id").isNotNull())


def browse_value() -> Column:
    """Sum of the valid prices, exact to the cent, 0 when there is none."""
    price = F.when(F.col("product_price").rlike(VALUE_PATTERN), F.col("product_price").try_cast("decimal(20,2)"))
    return F.coalesce(F.sum(price), F.lit(0)).cast("decimal(38,2)")


def last_clicks(clicks: DataFrame, browses: DataFrame, within: int = CREDIT_S) -> DataFrame:
    """Every browse with ``page_id``, the page its user clicked last less than ``within`` before.

    Users' rows are scanned in slices of ``within``.  The last click of a slice is all that
    the next one needs to know, so only that click is copied into it.
    """
    slot = own_bucket("t", within)
    click = F.struct("t", "received_at", "seq", "page_id")
    taken = clicks.select("user_id", slot.alias("slot"), click.alias("click"))
    handed = taken.groupBy("user_id", (F.col("slot") + 1).alias("slot")).agg(F.max("click").alias("click"))
    rows = taken.unionByName(handed).select("*", F.col("click.t").alias("t"), F.lit(None).cast("string")
                                            .alias("product_price"), F.lit(False).alias("browse")) \
        .unionByName(browses.select("user_id", slot.alias("slot"), F.lit(None).alias("click"), "t",
                                    "product_price", F.lit(True).alias("browse")))
    # At equal times clicks come first, in order of arrival.
    so_far = Window.partitionBy("user_id", "slot").orderBy("t", "browse", "click") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("click", F.last("click", ignorenulls=True).over(so_far)) \
        .where(F.col("browse") & (F.col("t") - F.col("click.t") < within)) \
        .select("user_id", "t", "product_price", "click.page_id")


def last_click_page_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the browses that followed a click on it and the sum of their prices."""
    clicks = timed(read_table(spark, data_dir, "click_log",
                              ["seq", "user_id", "event_time", "page_id", "received_at"]))
    browses = timed(read_table(spark, data_dir, "browse_log", ["user_id", "event_time", "product_price"]))
    return last_clicks(clicks, browses).groupBy("page_id") \
        .agg(F.count(F.lit(1)).alias("browses"), browse_value().alias("browse_value"))


def browsed_together(browses: DataFrame, within: int = TOGETHER_S) -> DataFrame:
    """``a``, ``b`` and ``users``: how many users browse both products at most ``within`` apart.

    ``a`` is the smaller product.  Two rows in one slice of ``within`` are always near enough,
    and across neighbouring slices only the last row of the earlier and the first of the later
    matter.  So a user's rows shrink to one per slice and product before they are paired.
    """
    seen = browses.groupBy("user_id", own_bucket("t", within).alias("slot"), "product_id") \
        .agg(F.min("t").alias("first"), F.max("t").alias("last"))
    later = seen.select(F.col("user_id").alias("by"), F.col("product_id").alias("other"), F.col("first").alias("from"),
                        F.col("slot").alias("in"), F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("meets"))
    same = F.col("slot") == F.col("in")
    near = F.when(same, F.col("product_id") < F.col("other")) \
        .otherwise((F.col("product_id") != F.col("other")) & (F.col("from") - F.col("last") <= within))
    pairs = seen.join(later, (F.col("user_id") == F.col("by")) & (F.col("slot") == F.col("meets")) & near)
    return pairs.select("user_id", F.least("product_id", "other").alias("a"), F.greatest("product_id", "other").alias("b")) \
        .distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("users"))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the ten that the most users browse together with it."""
    browses = timed(read_table(spark, data_dir, "browse_log", ["user_id", "event_time", "product_id"]))
    ways = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("related_id"))
                     for x, y in (("a", "b"), ("b", "a"))])
    both = browsed_together(browses).select("users", F.inline(ways))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("users"), "related_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= RELATED_PRODUCTS) \
        .select("product_id", "rank", "related_id", "users")


def share_scores(users: DataFrame, metrics: dict[str, str], store: Callable[[DataFrame], DataFrame],
                 scores: int = SCORES) -> DataFrame:
    """Add a score from 1 to ``scores`` per metric, by the share of rows with a smaller value.

    ``metrics`` maps each new column to the non-null number it rates.  Rows are counted per
    distinct value, and the values are put in order in ranges, not in one task.  All that
    comes back to the rows is the smallest value of each score.  ``store`` writes a table and
    reads it back, such as :func:`eventide.session.table_store`.
    """
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(v).cast("decimal(38,2)").alias("value"))
                       for m, v in metrics.items()])
    counts = users.select(F.inline(values)).groupBy("metric", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = store(counts.repartitionByRange("metric", "value").withColumn("range", F.spark_partition_id()))
    ranked = running_total(placed, ["metric"], ["value"], "range", "n", "upto")
    total = placed.where(F.col("metric") == next(iter(metrics))).select(F.sum("n")).scalar()
    bounds = ranked.select("metric", "value", (scores * (F.col("upto") - F.col("n"))).alias("share"),
                           total.alias("total"))
    starts = store(bounds.agg(*[
        F.min(F.when((F.col("metric") == m) & (F.col("share") >= k * F.col("total")), F.col("value"))).alias(f"{m}_{k}")
        for m in metrics for k in range(1, scores)]))
    passed = {m: [F.coalesce((F.col(v) >= starts.select(f"{m}_{k}").scalar()).cast("int"), F.lit(0))
                  for k in range(1, scores)] for m, v in metrics.items()}
    return users.select("*", *[sum(steps, F.lit(1)).alias(m) for m, steps in passed.items()])


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users rated from 1 to 5 on how recently, how often and for how much they browse."""
    rows = read_table(spark, data_dir, "browse_log").drop("seq", "received_at").distinct()
    store = table_store(spark, "user_value_scores")
    users = store(timed(rows).groupBy("user_id").agg(
        F.max("t").alias("last_browse"), F.count(F.lit(1)).alias("browses"), browse_value().alias("browse_value")))
    return share_scores(users, METRICS, store)
