"""Coded events from socket lines: strict 1, 2, 3 sequences within a minute.

A code line is ``key epoch_ms code``; it counts when, split at every single
space, it has at least three fields and the second is a plain integer.  Extra
fields are ignored; other lines are dropped (and listed by the tick-line
quarantine job).  The order is event time, then arrival, then sequence number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import strict_long
from eventide.operators.sequence import match_sequence, match_sequence_unkeyed
from eventide.session import table_store
from eventide.sources.tables import read_table

WITHIN_MS = 60_000
CODES = ["1", "2", "3"]
ORDER = ["t", "received_at", "seq"]

PARSED_CODE_LINES_SQL = """
SELECT seq, received_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS t, f[3] AS code
FROM (SELECT *, string_split(value, ' ') AS f FROM code_lines)
WHERE len(f) >= 3 AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

_SEQUENCE_SQL = f"""
WITH o AS (
  SELECT *, lead(code, 1) OVER w AS c2, lead(code, 2) OVER w AS c3,
         lead(seq, 1) OVER w AS seq2, lead(seq, 2) OVER w AS seq3,
         lead(key, 1) OVER w AS k2, lead(key, 2) OVER w AS k3,
         lead(t, 1) OVER w AS t2, lead(t, 2) OVER w AS t3
  FROM ({PARSED_CODE_LINES_SQL}) WINDOW w AS ({{partition}} ORDER BY t, received_at, seq))
SELECT seq AS first_seq, seq2 AS second_seq, seq3 AS third_seq, key AS first_key,
       k2 AS second_key, k3 AS third_key, t AS first_time, t2 AS second_time, t3 AS third_time
FROM o WHERE code = '1' AND c2 = '2' AND c3 = '3' AND t3 - t < 60000
"""

CODE_SEQUENCE_SQL = _SEQUENCE_SQL.format(partition="")
CODE_SEQUENCE_PER_KEY_SQL = _SEQUENCE_SQL.format(partition="PARTITION BY key")


def parse_code_lines(lines: DataFrame) -> DataFrame:
    """Add ``key``, ``t`` (ms) and ``code``; ``parsed`` says whether the line counts."""
    fields = F.split("value", " ", -1)
    t = strict_long(F.get(fields, 1))
    parsed = (F.size(fields) >= 3) & t.isNotNull()
    return lines.withColumn("parsed", F.coalesce(parsed, F.lit(False))) \
        .withColumn("key", F.get(fields, 0)).withColumn("t", t) \
        .withColumn("code", F.get(fields, 2))


def _named(matches: DataFrame) -> DataFrame:
    names = ["first", "second", "third"]
    cols = [F.col(f"step{i}.{c}").alias(f"{n}_{out}")
            for c, out in (("seq", "seq"), ("key", "key"), ("t", "time")) for i, n in enumerate(names)]
    return matches.select(*cols)


def code_sequences(events: DataFrame, keys: list[str], codes: list[str] = CODES,
                   within: int = WITHIN_MS) -> DataFrame:
    """Adjacent parsed lines with ``codes`` in turn, the last within ``within`` ms."""
    steps = [F.col("code") == F.lit(c) for c in codes]
    # Without keys a task holds all rows of a bucket, so keep those narrow.
    bucket = within * 2 if not keys else None
    return _named(match_sequence(events, steps, keys=keys, time_col="t", order=ORDER,
                                 within=within, carry=["seq", "key", "t"], bucket=bucket))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "code_lines", ["seq", "value", "received_at"])
    return parse_code_lines(lines).where("parsed")


def code_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed 1, 2, 3 sequences over all code lines."""
    steps = [F.col("code") == F.lit(c) for c in CODES]
    return _named(match_sequence_unkeyed(
        _events(spark, data_dir), steps, time_col="t", order=ORDER, within=WITHIN_MS,
        carry=["seq", "key", "t"], store=table_store(spark, "code_sequence")))


def code_sequence_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """1, 2, 3 sequences of each key."""
    return code_sequences(_events(spark, data_dir), keys=["key"])
