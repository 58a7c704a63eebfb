"""Order-dependent scans over keyed streams, split so hot keys stay parallel.

A running total, "the previous reading" or "the largest time seen so far" is a
scan in arrival order.  Written as one window per key, every row of a hot key
(or, for a global scan, every row at all) lands in a single task.  These
operators cut the order into chunks instead: a chunk is a run of consecutive
positions, such as an arrival minute or a block of line ids, chosen by the
caller.  Each (key, chunk) is scanned in its own task, a small per-chunk
summary carries the state of earlier chunks, and a join adds it back:

    row result = combine(carry of earlier chunks, scan inside own chunk)

The summary has one row per key and chunk, so its size depends on the time
span and the chunk width, not on the number of rows.  It is aggregated
map-side from a second read of the pruned input, so its shuffle carries one
row per key, chunk and task; reusing the scanned rows instead would read the
big shuffle twice and sort it twice.

Key columns must be non-null; the chunk column must be a non-decreasing
function of the order columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: list[str]) -> list[Column]:
    return [F.col(n) for n in names]


def time_chunk(ts: Column | str, seconds: int) -> Column:
    """Chunk number of a timestamp: whole ``seconds``-wide slices of epoch time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def running_total(df: DataFrame, keys: list[str], order: list[str], chunk: str,
                  value: Column | str, out: str) -> DataFrame:
    """Add ``out``, the running sum of ``value`` per key in ``order``.

    The sum includes the current row.
    """
    value = F.col(value) if isinstance(value, str) else value
    df = df.withColumn("_v", value)
    inside = Window.partitionBy(*keys, chunk).orderBy(*_cols(order)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = df.withColumn("_in", F.sum("_v").over(inside))
    earlier = Window.partitionBy(*keys).orderBy(chunk) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = df.groupBy(*keys, chunk).agg(F.sum("_v").alias("_chunk_total")) \
        .withColumn("_carry", F.sum("_chunk_total").over(earlier)) \
        .drop("_chunk_total")
    zero = F.lit(0).cast(scanned.schema["_in"].dataType)
    return scanned.join(carry, [*keys, chunk]) \
        .withColumn(out, F.coalesce(F.col("_carry"), zero) + F.col("_in")) \
        .drop("_v", "_in", "_carry")


def previous_value(df: DataFrame, keys: list[str], order: list[str], chunk: str,
                   value: Column | str, out: str) -> DataFrame:
    """Add ``out``, the key's ``value`` on the row before in ``order``.

    ``value`` must be non-null; ``out`` is null on a key's first row.
    """
    value = F.col(value) if isinstance(value, str) else value
    df = df.withColumn("_v", value)
    inside = Window.partitionBy(*keys, chunk).orderBy(*_cols(order))
    scanned = df.withColumn("_prev_in", F.lag("_v").over(inside)) \
        .withColumn("_first_in", F.row_number().over(inside) == 1)
    earlier = Window.partitionBy(*keys).orderBy(chunk)
    carry = df.groupBy(*keys, chunk) \
        .agg(F.max_by("_v", F.struct(*_cols(order))).alias("_last")) \
        .withColumn("_carry", F.lag("_last").over(earlier)) \
        .drop("_last")
    return scanned.join(carry, [*keys, chunk]) \
        .withColumn(out, F.when(F.col("_first_in"), F.col("_carry"))
                    .otherwise(F.col("_prev_in"))) \
        .drop("_v", "_prev_in", "_first_in", "_carry")


def max_before(df: DataFrame, keys: list[str], order: list[str], chunk: str,
               value: Column | str, out: str) -> DataFrame:
    """Add ``out``, the largest ``value`` on strictly earlier rows of the key.

    ``out`` is null on the first row.  With ``keys=[]`` the scan is global; it
    still runs one task per chunk, and only the per-chunk maxima (one row per
    chunk) meet in a single window.
    """
    value = F.col(value) if isinstance(value, str) else value
    df = df.withColumn("_v", value)
    inside = Window.partitionBy(*keys, chunk).orderBy(*_cols(order)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumn("_max_in", F.max("_v").over(inside))
    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy(chunk) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = df.groupBy(*keys, chunk).agg(F.max("_v").alias("_chunk_max")) \
        .withColumn("_carry", F.max("_chunk_max").over(earlier)) \
        .drop("_chunk_max")
    return scanned.join(carry, [*keys, chunk]) \
        .withColumn(out, F.greatest("_carry", "_max_in")) \
        .drop("_v", "_max_in", "_carry")
