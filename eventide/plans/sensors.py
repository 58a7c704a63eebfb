"""Sensor readings from two collector feeds: alerts, windows, joins and checks.

Readings arrive in ``received_at, reading_id`` order.  Exact repeated rows
(same ``reading_id``) are separate rows in that order; they are identical, so
any order among them gives the same results.  Per-sensor scans in arrival
order are split into arrival-hour chunks (:mod:`eventide.operators.ordered`),
so the busiest sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import double_text, record_text
from eventide.operators.dedup import first_arrival, last_arrival
from eventide.operators.joins import interval_join
from eventide.operators.ordered import previous_value, time_chunk
from eventide.operators.sequence import own_bucket
from eventide.operators.windows import tag_late, window_start
from eventide.session import run_folder
from eventide.sources.tables import read_table

JUMP_THRESHOLD = 1.4
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
FEED_GAP_MS = 10_000
SCAN_CHUNK_SECONDS = 60
ARRIVAL_CHUNK_SECONDS = 60
ARRIVAL = ["received_at", "reading_id"]
SENTINEL = -999.0
# Valid event-time range: 2000-01-01 to 2100-01-01 UTC, in epoch ms.
TIME_RANGE_MS = (946_684_800_000, 4_102_444_800_000)
COLUMNS = ["reading_id", "sensor_id", "time_stamp", "temperature", "feed", "received_at"]


HOUR_MS = 3_600_000
ANOMALY_BASELINE, ANOMALY_DEVIATIONS = 30, 3.0
ANOMALY_TEMPERATURES = (-999.0, 1_000_000.0)

SENSOR_ANOMALIES_SQL = f"""
WITH r AS (SELECT DISTINCT reading_id, sensor_id, time_stamp, temperature FROM sensor_readings
           WHERE NOT isnan(temperature) AND temperature > {ANOMALY_TEMPERATURES[0]} AND temperature < {ANOMALY_TEMPERATURES[1]}),
     b AS (SELECT *, count(*) OVER w AS n, avg(temperature) OVER w AS m, stddev_samp(temperature) OVER w AS d
           FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY time_stamp
                               RANGE BETWEEN {HOUR_MS} PRECEDING AND 1 PRECEDING))
SELECT reading_id, sensor_id, time_stamp, temperature, n AS baseline_count, m AS baseline_mean,
       d AS baseline_deviation
FROM b WHERE n >= {ANOMALY_BASELINE} AND abs(temperature - m) > {ANOMALY_DEVIATIONS} * d
"""


def java_double_sql(x: str) -> str:
    """DuckDB expression printing double ``x`` as the JVM does (``null`` for NULL)."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    ip, fp = f"split_part({s}, '.', 1)", f"split_part({s}, '.', 2)"
    big_digits = f"rtrim({ip} || {fp}, '0')"
    small_digits = f"rtrim(ltrim({fp}, '0'), '0')"
    sci_from_plain = f"""CASE WHEN {ip} <> '0'
        THEN {big_digits}[1] || '.' || coalesce(nullif({big_digits}[2:], ''), '0')
             || 'E' || CAST(length({ip}) - 1 AS VARCHAR)
        ELSE {small_digits}[1] || '.' || coalesce(nullif({small_digits}[2:], ''), '0')
             || 'E' || CAST(-(length({fp}) - length(ltrim({fp}, '0')) + 1) AS VARCHAR) END"""
    mant = f"split_part({s}, 'e', 1)"
    sci_from_exp = f"""{mant} || CASE WHEN {mant} LIKE '%.%' THEN '' ELSE '.0' END
        || 'E' || CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR)"""
    return f"""(CASE WHEN {x} IS NULL THEN 'null'
      WHEN isnan({x}) THEN 'NaN'
      WHEN {x} = 'infinity'::DOUBLE THEN 'Infinity'
      WHEN {x} = '-infinity'::DOUBLE THEN '-Infinity'
      WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN CAST({x} AS VARCHAR)
      ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END)
           || (CASE WHEN {s} LIKE '%e%' THEN {sci_from_exp} ELSE {sci_from_plain} END) END)"""


_ALERTS_SQL = """
SELECT *, abs(temperature - prev) AS diff FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id) AS prev
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE prev IS NOT NULL AND NOT isnan(abs(temperature - prev)) AND abs(temperature - prev) > 1.4
"""

JUMP_ALERT_STATE_SQL = f"SELECT reading_id, sensor_id, temperature, diff FROM ({_ALERTS_SQL})"

JUMP_ALERT_TEXT_SQL = f"""
SELECT reading_id, 'warn :(' || sensor_id || ',' || {java_double_sql('temperature')} || ','
       || {java_double_sql('diff')} || ')' AS message
FROM ({_ALERTS_SQL})
"""

JUMP_ALERTS_PER_SENSOR_HOUR_SQL = f"""
SELECT sensor_id, CAST(floor(time_stamp / 3600000.0) * 3600000 AS BIGINT) AS hour_start,
       CAST(count(*) AS BIGINT) AS alerts
FROM ({_ALERTS_SQL}) GROUP BY 1, 2
"""

SENSOR_DEDUP_READINGS_SQL = """
SELECT reading_id, sensor_id, time_stamp, temperature, feed, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, time_stamp, feed
                               ORDER BY received_at, reading_id) AS rn FROM sensor_readings)
WHERE rn = 1
"""

_USABLE = "temperature IS NOT NULL AND NOT isnan(temperature)"

SENSOR_MINUTE_WINDOWS_SQL = f"""
SELECT sensor_id, ws AS window_start, ws + 60000 AS window_end,
       CAST(count(*) AS BIGINT) AS reading_count,
       CAST(count(*) FILTER (WHERE {_USABLE}) AS BIGINT) AS usable_count,
       avg(temperature) FILTER (WHERE {_USABLE}) AS avg_temperature,
       min(temperature) FILTER (WHERE {_USABLE}) AS min_temperature,
       max(temperature) FILTER (WHERE {_USABLE}) AS max_temperature
FROM (SELECT *, CAST(floor(time_stamp / 60000.0) * 60000 AS BIGINT) AS ws FROM sensor_readings)
GROUP BY sensor_id, ws
"""

_TAGGED_SQL = """
SELECT *, CAST(floor(time_stamp / 60000.0) * 60000 AS BIGINT) AS ws,
       coalesce(CAST(floor(time_stamp / 60000.0) * 60000 AS BIGINT) + 60000 <= seen, false) AS late
FROM (SELECT *, max(time_stamp) OVER (ORDER BY received_at, reading_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM sensor_readings)
"""

LATE_SENSOR_READINGS_SQL = f"""
SELECT reading_id, sensor_id, time_stamp, temperature, feed, received_at
FROM ({_TAGGED_SQL}) WHERE late
"""

ON_TIME_SENSOR_WINDOWS_SQL = f"""
SELECT sensor_id, ws AS window_start, ws + 60000 AS window_end,
       CAST(count(*) AS BIGINT) AS reading_count
FROM ({_TAGGED_SQL}) WHERE NOT late GROUP BY sensor_id, ws
"""

_PAIRS_SQL = """
SELECT a.reading_id AS left_id, b.reading_id AS right_id, a.sensor_id,
       a.time_stamp AS left_time, b.time_stamp AS right_time,
       a.temperature AS left_temperature, b.temperature AS right_temperature
FROM sensor_readings a JOIN sensor_readings b
  ON a.sensor_id = b.sensor_id AND b.time_stamp - a.time_stamp BETWEEN -10000 AND 10000
WHERE a.feed = 'a' AND b.feed = 'b'
"""

SENSOR_FEED_JOIN_SQL = f"""
SELECT *, 'SensorReading(' || sensor_id || ',' || left_time || ','
          || {java_double_sql('left_temperature')} || ') ==> SensorReading(' || sensor_id
          || ',' || right_time || ',' || {java_double_sql('right_temperature')} || ')'
          AS pair_text
FROM ({_PAIRS_SQL})
"""

SENSOR_FEED_GAP_STATS_SQL = f"""
SELECT sensor_id, CAST(count(*) AS BIGINT) AS pair_count,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS usable_pairs,
       avg(abs(left_temperature - right_temperature)) FILTER (WHERE ok) AS mean_abs_gap,
       max(abs(left_temperature - right_temperature)) FILTER (WHERE ok) AS max_abs_gap
FROM (SELECT *, left_temperature IS NOT NULL AND NOT isnan(left_temperature)
                AND right_temperature IS NOT NULL AND NOT isnan(right_temperature) AS ok
      FROM ({_PAIRS_SQL}))
GROUP BY sensor_id
"""

SENSOR_READING_VALIDATION_SQL = """
SELECT reading_id, sensor_id, time_stamp, CASE
    WHEN temperature IS NULL THEN 'null_temperature'
    WHEN isnan(temperature) THEN 'nan_temperature'
    WHEN temperature = -999.0 THEN 'sentinel_temperature'
    WHEN time_stamp < 946684800000 OR time_stamp > 4102444800000 THEN 'time_out_of_range'
    WHEN NOT regexp_full_match(sensor_id, 'sensor_[0-9]+') THEN 'bad_sensor_id'
    WHEN feed NOT IN ('a', 'b') THEN 'bad_feed' END AS reason
FROM sensor_readings
"""

SENSOR_HOURLY_ROLLUP_SQL = f"""
SELECT sensor_id, hs AS hour_start, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE {_USABLE}) AS BIGINT) AS usable,
       avg(temperature) FILTER (WHERE {_USABLE}) AS avg_temperature,
       min(temperature) FILTER (WHERE {_USABLE}) AS min_temperature,
       max(temperature) FILTER (WHERE {_USABLE}) AS max_temperature
FROM (SELECT *, CAST(floor(time_stamp / 3600000.0) * 3600000 AS BIGINT) AS hs
      FROM ({SENSOR_DEDUP_READINGS_SQL}))
GROUP BY sensor_id, hs
"""

LATEST_READING_PER_SENSOR_SQL = """
SELECT sensor_id, reading_id, time_stamp, temperature, feed, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY received_at DESC,
                                                                reading_id DESC) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE rn = 1
"""


def readings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings", list(cols) or COLUMNS)

SERIES_MAX_AGE_MS = 300_000

SENSOR_MINUTE_SERIES_SQL = f"""
WITH u AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
             AND temperature <> {SENTINEL} AND time_stamp >= {TIME_RANGE_MS[0]} AND time_stamp < {TIME_RANGE_MS[1]}),
     m AS (SELECT u.*, (time_stamp + 59999) // 60000 * 60000 + k * 60000 AS minute FROM u, range(5) r(k))
SELECT sensor_id, minute, temperature, minute - time_stamp AS age_ms FROM m
WHERE minute - time_stamp < {SERIES_MAX_AGE_MS}
QUALIFY row_number() OVER (PARTITION BY sensor_id, minute
                           ORDER BY time_stamp DESC, received_at DESC, reading_id DESC) = 1
"""


def usable(temperature: Column) -> Column:
    """Temperature is neither null nor NaN (the sentinel -999.0 counts)."""
    return temperature.isNotNull() & ~F.isnan(temperature)


# Jump alerts ---------------------------------------------------------------

def jump_alerts(df: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Readings whose temperature moved more than ``threshold`` from the previous one.

    Previous means the sensor's previous reading with a temperature, in
    arrival order; NaN and the sentinel count as readings.  Adds ``diff``.
    """
    known = df.where(F.col("temperature").isNotNull()) \
        .withColumn("_chunk", time_chunk("received_at", SCAN_CHUNK_SECONDS))
    with_prev = previous_value(known, ["sensor_id"], ARRIVAL, "_chunk", "temperature", "_prev")
    diff = F.abs(F.col("temperature") - F.col("_prev"))
    # NaN > x is true in Spark, so a NaN difference is excluded explicitly.
    return with_prev.withColumn("diff", diff) \
        .where(F.col("_prev").isNotNull() & ~F.isnan("diff") & (F.col("diff") > threshold)) \
        .drop("_prev", "_chunk")


def jump_alert_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts as ``warn :(id,temperature,diff)`` messages."""
    alerts = jump_alerts(readings(spark, data_dir, "reading_id", "sensor_id", "temperature",
                                  "received_at"))
    message = F.concat(F.lit("warn :("), F.col("sensor_id"), F.lit(","),
                       double_text("temperature"), F.lit(","), double_text("diff"), F.lit(")"))
    return alerts.select("reading_id", message.alias("message"))


def jump_alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts as typed columns: sensor, temperature and difference."""
    alerts = jump_alerts(readings(spark, data_dir, "reading_id", "sensor_id", "temperature",
                                  "received_at"))
    return alerts.select("reading_id", "sensor_id", "temperature", "diff")


def jump_alerts_per_sensor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of jump alerts per sensor and event-time hour."""
    alerts = jump_alerts(readings(spark, data_dir, "reading_id", "sensor_id", "time_stamp",
                                  "temperature", "received_at"))
    return alerts.groupBy("sensor_id", window_start("time_stamp", HOUR_MS).alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("alerts"))


# Deduplication and latest state ---------------------------------------------

def sensor_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each (sensor, time, feed) reading."""
    return first_arrival(readings(spark, data_dir), ["sensor_id", "time_stamp", "feed"],
                         ARRIVAL).select(*COLUMNS)


def latest_readings(df: DataFrame) -> DataFrame:
    """Each sensor's last reading with a temperature, in arrival order."""
    return last_arrival(df.where(F.col("temperature").isNotNull()), ["sensor_id"], ARRIVAL) \
        .select("sensor_id", "reading_id", "time_stamp", "temperature", "feed", "received_at")


def latest_reading_per_sensor_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's latest usable reading (table form)."""
    return latest_readings(readings(spark, data_dir))


# Windows and lateness ------------------------------------------------------

def sensor_minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and minute: readings, usable ones and their mean, min and max."""
    df = readings(spark, data_dir, "sensor_id", "time_stamp", "temperature")
    t = F.when(usable(F.col("temperature")), F.col("temperature"))
    return df.groupBy("sensor_id", window_start("time_stamp", MINUTE_MS).alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("reading_count"), F.count(t).alias("usable_count"),
             F.avg(t).alias("avg_temperature"), F.min(t).alias("min_temperature"),
             F.max(t).alias("max_temperature")) \
        .select("sensor_id", "window_start",
                (F.col("window_start") + MINUTE_MS).alias("window_end"), "reading_count",
                "usable_count", "avg_temperature", "min_temperature", "max_temperature")


def sensor_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour, over deduplicated readings: counts and stats.

    Repeated and redelivered readings are dropped first (first arrival of each
    sensor, time and feed), so a collector that resends does not skew the hour.
    """
    unique = first_arrival(readings(spark, data_dir, "sensor_id", "time_stamp", "temperature",
                                    "feed", "received_at", "reading_id"),
                           ["sensor_id", "time_stamp", "feed"], ARRIVAL)
    t = F.when(usable(F.col("temperature")), F.col("temperature"))
    return unique.groupBy("sensor_id", window_start("time_stamp", HOUR_MS).alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("readings"), F.count(t).alias("usable"),
             F.avg(t).alias("avg_temperature"), F.min(t).alias("min_temperature"),
             F.max(t).alias("max_temperature"))


def tagged_readings(df: DataFrame) -> DataFrame:
    """Readings with ``late``: their minute window closed before they arrived."""
    chunked = df.withColumn("_chunk", time_chunk("received_at", ARRIVAL_CHUNK_SECONDS))
    return tag_late(chunked, "time_stamp", MINUTE_MS, ARRIVAL, "_chunk").drop("_chunk")


def write_tagged(tagged: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write on-time and late readings as two outputs; return both read back."""
    tagged.select(*COLUMNS, "late").write.mode("errorifexists").partitionBy("late") \
        .parquet(out_dir)
    stored = tagged.sparkSession.read.schema(tagged.select(*COLUMNS, "late").schema) \
        .parquet(out_dir)
    return stored.where(~F.col("late")).drop("late"), stored.where(F.col("late")).drop("late")


def late_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output: readings that arrived after their minute window closed."""
    _, late = write_tagged(tagged_readings(readings(spark, data_dir)),
                           run_folder(spark, "sensor_lateness"))
    return late


def on_time_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute window counts per sensor over readings that were not late."""
    on_time = tagged_readings(readings(spark, data_dir)).where(~F.col("late"))
    return on_time.groupBy("sensor_id",
                           window_start("time_stamp", MINUTE_MS).alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("reading_count")) \
        .select("sensor_id", "window_start",
                (F.col("window_start") + MINUTE_MS).alias("window_end"), "reading_count")


# Feed joins ------------------------------------------------------------------

def feed_pairs(df: DataFrame, gap: int = FEED_GAP_MS, *extra: tuple[str, Column]) -> DataFrame:
    """Feed ``a`` and feed ``b`` readings of one sensor within ``gap`` ms.

    ``extra`` adds per-reading columns (name, expression) to both sides as
    ``left_<name>`` and ``right_<name>``; computing them before the join costs
    one evaluation per reading instead of one per pair.
    """
    left = df.where(F.col("feed") == "a").select(
        F.col("reading_id").alias("left_id"), F.col("sensor_id"),
        F.col("time_stamp").alias("left_time"), F.col("temperature").alias("left_temperature"),
        *[expr.alias(f"left_{name}") for name, expr in extra])
    right = df.where(F.col("feed") == "b").select(
        F.col("reading_id").alias("right_id"), F.col("sensor_id").alias("_right_sensor"),
        F.col("time_stamp").alias("right_time"),
        F.col("temperature").alias("right_temperature"),
        *[expr.alias(f"right_{name}") for name, expr in extra])
    return interval_join(left, right, [("sensor_id", "_right_sensor")], "left_time",
                         "right_time", -gap, gap).drop("_right_sensor")


def sensor_feed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of feed a and feed b readings within ten seconds, also as text."""
    text = record_text("SensorReading", F.col("sensor_id"), F.col("time_stamp").cast("string"),
                       double_text("temperature", "null"))
    pairs = feed_pairs(readings(spark, data_dir, "reading_id", "sensor_id", "time_stamp",
                                "temperature", "feed"), FEED_GAP_MS, ("text", text))
    pair_text = F.concat(F.col("left_text"), F.lit(" ==> "), F.col("right_text"))
    return pairs.select("left_id", "right_id", "sensor_id", "left_time", "right_time",
                        "left_temperature", "right_temperature", pair_text.alias("pair_text"))


def sensor_feed_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, how far the two feeds disagree on readings 10 s apart or less."""
    pairs = feed_pairs(readings(spark, data_dir, "reading_id", "sensor_id", "time_stamp",
                                "temperature", "feed"))
    ok = usable(F.col("left_temperature")) & usable(F.col("right_temperature"))
    gap = F.when(ok, F.abs(F.col("left_temperature") - F.col("right_temperature")))
    return pairs.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("pair_count"), F.count(gap).alias("usable_pairs"),
        F.avg(gap).alias("mean_abs_gap"), F.max(gap).alias("max_abs_gap"))


# Quantiles and validation ----------------------------------------------------

def approx_sensor_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per sensor (rank error 1/accuracy)."""
    df = readings(spark, data_dir, "sensor_id", "temperature") \
        .where(usable(F.col("temperature")))
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    return df.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("usable_count"),
                                       q.alias("_q")) \
        .select("sensor_id", "usable_count", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p95"))


def validation_reason() -> Column:
    """First failed check of a reading, or null for a clean one."""
    t = F.col("temperature")
    lo, hi = TIME_RANGE_MS
    return F.when(t.isNull(), "null_temperature") \
        .when(F.isnan(t), "nan_temperature") \
        .when(t == F.lit(SENTINEL), "sentinel_temperature") \
        .when((F.col("time_stamp") < lo) | (F.col("time_stamp") > hi), "time_out_of_range") \
        .when(~F.col("sensor_id").rlike(r"^sensor_[0-9]+\z"), "bad_sensor_id") \
        .when(~F.col("feed").isin("a", "b"), "bad_feed")


def sensor_reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its quarantine reason; clean and bad rows written apart."""
    out = run_folder(spark, "sensor_validation")
    checked = readings(spark, data_dir).withColumn("reason", validation_reason()) \
        .withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    checked.write.mode("errorifexists").partitionBy("table").parquet(out)
    stored = spark.read.schema(checked.schema).parquet(out)
    return stored.select("reading_id", "sensor_id", "time_stamp", "reason")


def minute_series(df: DataFrame, max_age: int = SERIES_MAX_AGE_MS) -> DataFrame:
    """Each sensor's latest usable reading at every full minute, at most ``max_age`` old.

    Only the last reading before each minute can be carried forward, so readings are
    reduced to one per sensor and minute before they are.
    """
    t = F.col("time_stamp")
    good = df.where(usable(F.col("temperature")) & (F.col("temperature") != SENTINEL)
                    & (t >= TIME_RANGE_MS[0]) & (t < TIME_RANGE_MS[1]))
    first = t + F.pmod(-t, F.lit(MINUTE_MS))
    latest = F.max(F.struct("time_stamp", "received_at", "reading_id", "temperature")).alias("r")
    last = good.groupBy("sensor_id", first.alias("first")).agg(latest)
    minutes = F.sequence(F.col("first"), F.col("r.time_stamp") + F.lit(max_age - 1),
                         F.lit(MINUTE_MS).cast("long"))
    carried = last.select("sensor_id", F.explode(minutes).alias("minute"), "r") \
        .groupBy("sensor_id", "minute").agg(F.max("r").alias("r"))
    return carried.select("sensor_id", "minute", F.col("r.temperature").alias("temperature"),
                          (F.col("minute") - F.col("r.time_stamp")).alias("age_ms"))


def sensor_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as a regular one-minute series, carried forward for up to five minutes."""
    return minute_series(readings(spark, data_dir, "reading_id", "sensor_id", "time_stamp",
                                  "temperature", "received_at"))


def anomalies(df: DataFrame, span: int = HOUR_MS, least: int = ANOMALY_BASELINE,
              deviations: float = ANOMALY_DEVIATIONS) -> DataFrame:
    """Readings further from the mean of the ``span`` before them than ``deviations`` allow.

    A moving frame would add up each reading's hour anew.  Instead running sums gain a reading
    at its time and lose it once it is older than ``span``, within slices of ``span`` that
    start from the slice before.  The sums are exact decimals, so nothing is left of a large
    outlier after it has gone.  Temperatures are rounded to nine decimals for them.
    """
    x = F.col("temperature").cast("decimal(16,9)")
    own, at = own_bucket("time_stamp", span), F.pmod("time_stamp", F.lit(span))
    reading = F.struct("reading_id", "time_stamp", "temperature")
    none = F.when(F.lit(False), reading)
    steps = F.array(*[
        F.struct(piece.alias("slice"), when.cast("long").alias("at"), F.lit(sign).alias("sign"), r.alias("r"))
        for piece, when, sign, r in ((own, at, 1, reading), (own + 1, F.lit(-1), 1, none), (own + 1, at, -1, none))])
    moves = df.select("sensor_id", x.alias("x"), F.inline(steps))
    before = Window.partitionBy("sensor_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    signed = F.when(F.col("sign") > 0, F.col("x")).otherwise(-F.col("x"))
    sums = moves.select("sensor_id", "r", F.sum("sign").over(before).alias("n"),
                        F.sum(signed).over(before).cast("double").alias("s"),
                        F.sum(signed * F.col("x")).over(before).cast("double").alias("q")) \
        .where(F.col("r").isNotNull() & (F.col("n") >= least))
    n, mean = F.col("n"), F.col("s") / F.col("n")
    variance = F.greatest((F.col("q") - F.col("s") * mean) / (n - 1), F.lit(0.0))
    return sums.select("r.reading_id", "sensor_id", "r.time_stamp", "r.temperature", n.alias("baseline_count"),
                       mean.alias("baseline_mean"), F.sqrt(variance).alias("baseline_deviation")) \
        .where(F.abs(F.col("temperature") - F.col("baseline_mean")) > deviations * F.col("baseline_deviation"))


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far outside what their sensor measured during the hour before."""
    low, high = ANOMALY_TEMPERATURES
    df = readings(spark, data_dir, "reading_id", "sensor_id", "time_stamp", "temperature")
    return anomalies(df.where((F.col("temperature") > low) & (F.col("temperature") < high))
                     .dropDuplicates(["reading_id"]))
