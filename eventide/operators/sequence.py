"""Event-pattern matching over ordered streams.

Two pattern shapes are supported, each with a time limit on the whole match:

* :func:`match_sequence` -- strict contiguity: ``n`` adjacent rows, each
  satisfying its own step predicate, the last less than ``within`` after the
  first.  Matches may overlap (no skip strategy).
* :func:`first_follower` -- "followed by": every start row pairs with the first
  later row that satisfies the follower predicate, other rows in between being
  skipped.  One follower may complete several starts; a start whose follower
  is missing or too late times out at ``start + within``.

Both run as window functions partitioned by the key *and* an event-time bucket,
so a hot key doesn't collapse into one task.
A match that starts in bucket ``b`` can only reach ``within`` into bucket
``b + 1``, so that leading slice of every bucket is copied into the previous
one (:func:`extend_buckets`).  Each partition then holds a contiguous slice of
the stream's order, leads inside it are exact, and only matches starting on an
original (not copied) row are kept.

:func:`match_sequence_unkeyed` finds the first shape over a whole stream.  It cuts the
total order into ranges of about equally many rows, whatever their times, so a burst
within a second spreads over many tasks too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def default_bucket(within: int) -> int:
    """Bucket width for a time limit: wide enough that few rows are copied."""
    return max(int(within) * 8, 1)


def own_bucket(time_col: str, bucket: int) -> Column:
    """Number of the ``bucket``-wide slice of event time that holds ``time_col``."""
    t = F.col(time_col)
    # Exact for the whole 64-bit range; the quotient rounds towards zero.
    below = (t < 0) & (F.pmod(t, F.lit(bucket)) != 0)
    return F.call_function("div", t, F.lit(bucket)) - F.when(below, 1).otherwise(0)


def extend_buckets(df: DataFrame, time_col: str, bucket: int, reach: int) -> DataFrame:
    """Add ``_bucket`` and ``_orig``; copy each bucket's first ``reach`` back.

    A row with ``time - bucket_start < reach`` also appears, with
    ``_orig = false``, in the previous bucket.  ``reach`` must not exceed
    ``bucket``.
    """
    if reach > bucket:
        raise ValueError("reach must not exceed the bucket width")
    own = own_bucket(time_col, bucket)
    copied = F.pmod(F.col(time_col), F.lit(bucket)) < F.lit(reach)
    return df.withColumn("_own_bucket", own) \
        .withColumn("_bucket", F.explode(F.when(copied, F.array(own, own - 1))
                                         .otherwise(F.array(own)))) \
        .withColumn("_orig", F.col("_bucket") == F.col("_own_bucket")) \
        .drop("_own_bucket")


def match_sequence(df: DataFrame, steps: list[Column], *, keys: list[str],
                   time_col: str, order: list[str], within: int,
                   carry: list[str], bucket: int | None = None) -> DataFrame:
    """Find runs of ``len(steps)`` adjacent rows matching ``steps`` in turn.

    ``order`` must be a total order (end it with a unique column) and start with
    ``time_col``.  Adjacency is judged on all rows of ``df``, so do not filter
    it to the rows the steps accept.  The result has one row per match with
    columns ``step0 .. step{n-1}``, structs of the ``carry`` columns.
    """
    bucket = bucket or default_bucket(within)
    flagged = _flagged(df, steps, {time_col, *keys, *order}, carry)
    # Rows no step accepts cannot start a match; they still break adjacency.
    ext = extend_buckets(flagged, time_col, bucket, within)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order])
    matched, cols = _lead_match(w, len(steps), time_col, within)
    return ext.select((F.col("_orig") & matched).alias("_m"), *cols).where("_m").drop("_m")


def _flagged(df: DataFrame, steps: list[Column], needed: set[str], carry: list[str]) -> DataFrame:
    """``df`` with one flag per step, the carried columns as ``_row`` and the ``needed`` ones."""
    return df.select(*[F.coalesce(s, F.lit(False)).alias(f"_p{i}") for i, s in enumerate(steps)],
                     F.struct(*[F.col(c) for c in carry]).alias("_row"), *needed)


def _lead_match(w: WindowSpec, n: int, time_col: str, within: int) -> tuple[Column, list[Column]]:
    """Whether a row of ``w`` starts a match of ``n`` steps, and the rows of that match."""
    matched, cols = F.col("_p0"), [F.col("_row").alias("step0")]
    for i in range(1, n):
        matched = matched & F.coalesce(F.lead(f"_p{i}", i).over(w), F.lit(False))
        cols.append(F.lead("_row", i).over(w).alias(f"step{i}"))
    last_time = F.lead(time_col, n - 1).over(w)
    return matched & (F.try_subtract(last_time, F.col(time_col)) < F.lit(within)), cols


def match_sequence_unkeyed(df: DataFrame, steps: list[Column], *, time_col: str, order: list[str],
                           within: int, carry: list[str],
                           store: Callable[[DataFrame], DataFrame], ranges: int | None = None) -> DataFrame:
    """:func:`match_sequence` over one total order, without time buckets.

    The rows are cut into ``ranges`` runs of neighbours (by default as many as the session
    shuffles into).  Matches inside a range are found there.  One that crosses into later
    ranges lies wholly within the first and last ``n - 1`` rows of the ranges; these few
    rows, a number that depends on the ranges only, are matched once more in order.
    ``store`` writes a table and reads it back, such as :func:`eventide.session.table_store`,
    so that ranges stay the same when a task is repeated.
    """
    n = len(steps)
    flagged = _flagged(df, steps, {time_col, *order}, carry)
    by_order = [F.col(c) for c in order]
    spread = flagged.repartitionByRange(ranges, *by_order) if ranges else flagged.repartitionByRange(*by_order)
    placed = store(spread.withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy("_range").orderBy(*by_order)
    matched, cols = _lead_match(inside, n, time_col, within)
    place, ends = F.row_number().over(inside), F.lead(F.lit(True), n - 1).over(inside).isNull()
    flags = [f"_p{i}" for i in range(n)]
    scanned = store(placed.select(
        F.coalesce(matched, F.lit(False)).alias("_m"), place.alias("_place"), ends.alias("_ends"),
        "_range", "_row", time_col, *flags, *cols).where((F.col("_place") < n) | F.col("_ends") | F.col("_m")))
    names = [f"step{i}" for i in range(n)]
    seams = scanned.where((F.col("_place") < n) | F.col("_ends")).drop(*names)
    crossing, cols = _lead_match(Window.orderBy("_range", "_place"), n, time_col, within)
    crossed = seams.select((F.col("_ends") & crossing).alias("_m"), *cols).where("_m")
    return scanned.where("_m").select(*names).unionByName(crossed.select(*names))


def first_follower(df: DataFrame, is_start: Column, is_follower: Column, *,
                   keys: list[str], time_col: str, order: list[str], within: int,
                   carry: list[str], bucket: int | None = None) -> DataFrame:
    """Pair every start row with the first later follower row of its key.

    Returns one row per start row: the ``keys``, ``start`` (struct of ``carry``), ``follower``
    (struct of ``carry``, null when there is no follower less than ``within``
    after the start) and ``matched``.  ``order`` must be a total order starting
    with ``time_col``.
    """
    bucket = bucket or default_bucket(within)
    flagged = df.select(F.coalesce(is_start, F.lit(False)).alias("_start"),
                        F.coalesce(is_follower, F.lit(False)).alias("_follow"),
                        F.struct(*[F.col(c) for c in carry]).alias("_row"),
                        *{time_col, *keys, *order}) \
        .where("_start OR _follow")
    ext = extend_buckets(flagged, time_col, bucket, within)
    # Descending order with a growing frame: the nearest later follower is the
    # last non-null follower among the rows already seen.  A frame running to
    # unbounded following would be re-evaluated per row.
    later = Window.partitionBy(*keys, "_bucket") \
        .orderBy(*[F.col(c).desc() for c in order]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    follower = F.last(F.when(F.col("_follow"),
                             F.struct(F.col(time_col).alias("_t"), F.col("_row").alias("r"))),
                      ignorenulls=True).over(later)
    paired = ext.withColumn("_next", follower).where("_start AND _orig")
    matched = F.col("_next").isNotNull() & \
        F.coalesce(F.try_subtract(F.col("_next._t"), F.col(time_col)) < F.lit(within), F.lit(False))
    return paired.select(*keys, F.col("_row").alias("start"),
                         F.when(matched, F.col("_next.r")).alias("follower"),
                         matched.alias("matched"))
