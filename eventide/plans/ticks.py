"""Tick lines: ten-second windows that keep late lines apart.

A tick line is ``key epoch_seconds``; it counts when, split at every single
space, it has at least two fields and the second is a plain integer.  Lines
arrive in ``received_at, seq`` order.  A line is late when its window had
already closed on arrival (:func:`eventide.operators.windows.tag_late`); late
lines leave the windows and go to their own output instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import strict_long
from eventide.operators.ordered import time_chunk
from eventide.operators.windows import tag_late, window_start
from eventide.plans.codes import parse_code_lines
from eventide.session import run_folder
from eventide.sources.tables import read_table

WINDOW_SECONDS = 10
ARRIVAL_CHUNK_SECONDS = 60
ARRIVAL = ["received_at", "seq"]

PARSED_TICK_LINES_SQL = """
SELECT seq, received_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS t
FROM (SELECT *, string_split(value, ' ') AS f FROM tick_lines)
WHERE len(f) >= 2 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

TAGGED_TICKS_SQL = f"""
SELECT *, CAST(floor(t / 10.0) * 10 AS BIGINT) AS ws,
       coalesce(CAST(floor(t / 10.0) * 10 AS BIGINT) + 10 <= seen, false) AS late
FROM (SELECT *, max(t) OVER (ORDER BY received_at, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM ({PARSED_TICK_LINES_SQL}))
"""

TICK_WINDOW_CLOSE_SQL = f"""
SELECT key, ws * 1000 AS window_start, (ws + 10) * 1000 AS window_end,
       CAST(count(*) AS BIGINT) AS line_count
FROM ({TAGGED_TICKS_SQL}) WHERE NOT late GROUP BY key, ws
"""

LATE_TICKS_SQL = f"SELECT seq, key, t FROM ({TAGGED_TICKS_SQL}) WHERE late"

TICK_WINDOW_CONTENTS_SQL = f"""
SELECT key, ws * 1000 AS window_start, list_sort(list(t)) AS times
FROM ({TAGGED_TICKS_SQL}) WHERE NOT late GROUP BY key, ws
"""

LATE_SHARE_PER_HOUR_SQL = f"""
SELECT CAST(floor(t / 3600.0) * 3600 AS BIGINT) * 1000 AS hour_start,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM ({TAGGED_TICKS_SQL}) GROUP BY 1
"""

TICK_LINE_QUARANTINE_SQL = """
SELECT 'tick' AS source, seq, value FROM tick_lines
WHERE NOT (len(string_split(value, ' ')) >= 2
           AND coalesce(regexp_full_match(string_split(value, ' ')[2], '-?[0-9]+'), false)
           AND TRY_CAST(string_split(value, ' ')[2] AS BIGINT) IS NOT NULL)
UNION ALL
SELECT 'code' AS source, seq, value FROM code_lines
WHERE NOT (len(string_split(value, ' ')) >= 3
           AND coalesce(regexp_full_match(string_split(value, ' ')[2], '-?[0-9]+'), false)
           AND TRY_CAST(string_split(value, ' ')[2] AS BIGINT) IS NOT NULL)
"""


def parse_tick_lines(lines: DataFrame) -> DataFrame:
    """Add ``key`` and ``t`` (seconds); ``parsed`` says whether the line counts."""
    fields = F.split("value", " ", -1)
    t = strict_long(F.get(fields, 1))
    parsed = (F.size(fields) >= 2) & t.isNotNull()
    return lines.withColumn("parsed", F.coalesce(parsed, F.lit(False))) \
        .withColumn("key", F.get(fields, 0)).withColumn("t", t)


def tagged_ticks(lines: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Parsed tick lines with ``window_start`` (seconds) and ``late``."""
    parsed = parse_tick_lines(lines).where("parsed") \
        .withColumn("_chunk", time_chunk("received_at", ARRIVAL_CHUNK_SECONDS))
    return tag_late(parsed, "t", size, ARRIVAL, "_chunk") \
        .withColumn("window_start", window_start("t", size)).drop("_chunk")


def write_tagged(tagged: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write on-time and late lines as two outputs; return both read back."""
    tagged.select("seq", "key", "t", "window_start", "late") \
        .write.mode("errorifexists").partitionBy("late").parquet(out_dir)
    stored = tagged.sparkSession.read \
        .schema("seq bigint, key string, t bigint, window_start bigint, late boolean") \
        .parquet(out_dir)
    return stored.where(~F.col("late")), stored.where(F.col("late"))


def _millis(seconds: Column) -> Column:
    return F.try_multiply(seconds, F.lit(1000).cast("long"))


def window_counts(on_time: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Per key and window, the number of on-time lines, bounds in epoch ms.

    Bounds that milliseconds can't express in 64 bits are null.
    """
    counts = on_time.groupBy("key", "window_start").agg(F.count(F.lit(1)).alias("line_count"))
    return with_bounds(counts, size)


def with_bounds(counts: DataFrame, size: int = WINDOW_SECONDS, also: list[str] | None = None) -> DataFrame:
    """Window counts with both bounds in epoch ms, from ``window_start`` in seconds.

    Columns named in ``also`` are kept.
    """
    return counts.select("key", _millis(F.col("window_start")).alias("window_start"),
                         _millis(F.col("window_start") + size).alias("window_end"), "line_count", *(also or []))


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_lines", ["seq", "value", "received_at"])


def tick_window_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second window counts per key without late lines (those go aside)."""
    on_time, _ = write_tagged(tagged_ticks(_ticks(spark, data_dir)),
                              run_folder(spark, "tick_windows"))
    return window_counts(on_time)


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output: tick lines that arrived after their window closed."""
    _, late = write_tagged(tagged_ticks(_ticks(spark, data_dir)),
                           run_folder(spark, "tick_windows"))
    return late.select("seq", "key", "t")


def tick_window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and window, the sorted event times of its on-time lines."""
    on_time = tagged_ticks(_ticks(spark, data_dir)).where(~F.col("late"))
    return on_time.groupBy("key", "window_start") \
        .agg(F.sort_array(F.collect_list("t")).alias("times")) \
        .select("key", _millis(F.col("window_start")).alias("window_start"), "times")


def late_share_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: parsed lines, late lines and their share."""
    tagged = tagged_ticks(_ticks(spark, data_dir))
    return tagged.groupBy(_millis(window_start("t", 3600)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines")) \
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))


def bad_socket_lines(ticks: DataFrame, codes: DataFrame) -> DataFrame:
    """Tick and code lines that do not parse: source, seq, value."""
    bad_ticks = parse_tick_lines(ticks).where(~F.col("parsed")) \
        .select(F.lit("tick").alias("source"), "seq", "value")
    bad_codes = parse_code_lines(codes).where(~F.col("parsed")) \
        .select(F.lit("code").alias("source"), "seq", "value")
    return bad_ticks.unionByName(bad_codes)


def tick_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable tick and code lines, written to a quarantine table."""
    out = run_folder(spark, "socket_line_quarantine")
    codes = read_table(spark, data_dir, "code_lines", ["seq", "value"])
    ticks = read_table(spark, data_dir, "tick_lines", ["seq", "value"])
    bad_socket_lines(ticks, codes).write.mode("errorifexists").parquet(out)
    return spark.read.schema("source string, seq bigint, value string").parquet(out)
