"""Account lockouts: a state machine over each user's logins that late rows can correct.

Three quick failures in a row lock an account for a minute.  Whether a row counts depends on
the locks before it, so no window over the rows can tell; they must be followed one by one.
A user's time is therefore cut into chunks.  Each chunk is followed on its own, from the small
state in which the chunk before it ended to the small state in which it ends itself.  A
micro-batch follows only the chunks that got new rows, and then the chunks after them as long
as the state handed over differs from the one they started from, which is rare: a lock outlives
its chunk by a minute at most.  So there is one state per user and chunk, a busy user's chunks
are followed in parallel, and rows may be late by any time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package
from eventide.streaming.eventlog import EventLog
from eventide.streaming.runtime import run_until_done

FAILURES = 3
FAILURES_WITHIN_MS = 10_000
LOCK_MS = 60_000
CHUNK_MS = 3_600_000
ORDER = ["timestamp", "received_at", "seq"]
ROWS = "seq bigint, user_id string, state string, timestamp bigint, received_at timestamp"
LOCK = "struct<seq: bigint, at: bigint, blocked: bigint, successes: bigint>"
#: What a chunk hands over: the lock that is still on, or the times of the last failures in a row.
STATE = "struct<seq: bigint, at: bigint, failures: array<bigint>>"
#: A followed chunk: where it starts, the states it began and ended with, and the locks that
#: it set or that still blocked rows in it.
CHUNK = f"user_id string, start bigint, entry {STATE}, exit {STATE}, locks array<{LOCK}>"


class Account:
    """One account while its rows are followed in order."""

    def __init__(self, entry: dict | None):
        entry = entry if isinstance(entry, dict) else {}
        self.locks: list[dict] = []
        self.open: dict | None = None
        self.failures = [int(t) for t in entry["failures"]] if entry.get("failures") is not None else []
        if entry.get("seq") is not None:
            self._lock(int(entry["seq"]), int(entry["at"]))

    def _lock(self, seq: int, at: int) -> None:
        self.open = {"seq": seq, "at": at, "blocked": 0, "successes": 0}
        self.locks.append(self.open)
        self.failures = []

    def step(self, seq: int, state: str, time: int) -> None:
        if self.open and time < self.open["at"] + LOCK_MS:
            self.open["blocked"] += 1
            self.open["successes"] += state == "success"
            return
        self.open = None
        if state != "fail":
            self.failures = []
        elif len(self.failures) == FAILURES - 1 and time - self.failures[0] < FAILURES_WITHIN_MS:
            self._lock(seq, time)
        else:
            self.failures = [*self.failures, time][1 - FAILURES:]

    def exit(self, end: int) -> dict | None:
        """The state that can still matter to rows from ``end`` on."""
        if self.open and self.open["at"] + LOCK_MS > end:
            return {"seq": self.open["seq"], "at": self.open["at"], "failures": []}
        recent = not self.open and self.failures and end - self.failures[-1] < FAILURES_WITHIN_MS
        return {"seq": None, "at": None, "failures": self.failures} if recent else None


def _follow(frames: Iterable[pd.DataFrame], chunk_ms: int) -> Iterator[pd.DataFrame]:
    """Follow rows sorted by user, chunk and order; a chunk may span any number of frames."""
    key, entry, account = None, None, None

    def done() -> list:
        return [(*key, entry, account.exit(key[1] + chunk_ms), account.locks)]

    columns = ["user_id", "start", "entry", "exit", "locks"]
    for frame in frames:
        rows = []
        for user, start, given, seq, state, time in zip(*(frame[c] for c in (
                "user_id", "start", "entry", "seq", "state", "timestamp"))):
            if (user, start) != key:
                rows += done() if key else []
                key, entry = (user, start), given if isinstance(given, dict) else None
                account = Account(entry)
            account.step(seq, state, time)
        if rows:
            yield pd.DataFrame(rows, columns=columns)
    if key:
        yield pd.DataFrame(done(), columns=columns)


def follow_chunks(rows: DataFrame, entries: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Follow the rows of the chunks in ``entries(user_id, start, entry)``; see ``CHUNK``."""
    start = F.col("timestamp") - F.pmod("timestamp", F.lit(chunk_ms))
    given = rows.withColumn("start", start).join(entries, ["user_id", "start"])
    ship_package()
    return given.repartition("user_id", "start").sortWithinPartitions("user_id", "start", *ORDER) \
        .select("user_id", "start", "entry", "seq", "state", "timestamp") \
        .mapInPandas(lambda frames: _follow(frames, chunk_ms), CHUNK)


def _latest(chunks: DataFrame, version: str) -> DataFrame:
    rest = [c for c in chunks.columns if c not in ("user_id", "start")]
    return chunks.groupBy("user_id", "start").agg(F.max_by(F.struct(*rest), version).alias("c")) \
        .select("user_id", "start", "c.*")


def lockout_batch(out_dir: str, chunk_ms: int = CHUNK_MS, slot: int = CHUNK_MS):
    """A ``foreachBatch`` function that keeps the followed chunks under ``out_dir/chunks``."""
    def _next(start: str = "start") -> Column:
        return (F.col(start) + F.lit(chunk_ms)).alias("start")

    def settle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = EventLog(spark, f"{out_dir}/rows", ROWS, "timestamp", slot)
        chunks = EventLog(spark, f"{out_dir}/chunks", CHUNK, "start", slot)
        log.append(batch.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()), batch_id)
        touched = spark.read.schema("user_id string, timestamp bigint, batch bigint").parquet(f"{out_dir}/rows") \
            .where(F.col("batch") == batch_id).select(
                "user_id", (F.col("timestamp") - F.pmod("timestamp", F.lit(chunk_ms))).alias("start")).distinct()
        known = _latest(chunks.near(touched.select("start"), -chunk_ms, 0, batch_id - 1), "batch").drop("batch")
        handed = known.select("user_id", _next(), F.col("exit").alias("entry"))
        wanted = touched.join(handed, ["user_id", "start"], "left")
        followed, turn = None, 0
        while True:
            path = f"{out_dir}/turns/batch={batch_id}/turn={turn}"
            follow_chunks(log.near(wanted.select("start"), 0, 0, batch_id), wanted, chunk_ms) \
                .withColumn("turn", F.lit(turn)).write.mode("overwrite").parquet(path)
            new = spark.read.schema(f"{CHUNK}, turn int").parquet(path)
            followed = new if followed is None else followed.unionByName(new)
            # Chunks that began with another state than the one now handed to them.
            later = chunks.near(new.select("start"), 0, chunk_ms, batch_id - 1).withColumn("turn", F.lit(-1)) \
                .withColumn("version", F.struct("turn", "batch")).select("user_id", "start", "entry", "version") \
                .unionByName(followed.select("user_id", "start", "entry", F.struct(
                    "turn", F.lit(batch_id).cast("bigint").alias("batch")).alias("version")))
            given = new.select("user_id", _next(), F.col("exit").alias("given"))
            wanted = _latest(later, "version").join(given, ["user_id", "start"]) \
                .where(~F.col("entry").eqNullSafe(F.col("given"))).select("user_id", "start", F.col("given").alias("entry"))
            turn += 1
            if wanted.isEmpty():
                break
        chunks.append(_latest(followed, "turn").drop("turn"), batch_id)
    return settle


def write_lockouts(logins: DataFrame, out_dir: str, checkpoint: str, slot: int = CHUNK_MS) -> DataFrame:
    """Follow a stream of logins; return every lock so far with what it blocked.

    Rows without a user or a time belong to no account.  ``slot`` (ms of event time) is how
    finely the stored rows are cut, about the time that a micro-batch spans.
    """
    spark = logins.sparkSession
    run_until_done(logins.select("seq", "user_id", "state", "timestamp", "received_at")
                   .writeStream.foreachBatch(lockout_batch(out_dir, slot=slot)), checkpoint)
    chunks = spark.read.schema(f"{CHUNK}, batch bigint").parquet(f"{out_dir}/chunks")
    return _latest(chunks, "batch").select("user_id", F.explode("locks").alias("lock")) \
        .groupBy(F.col("lock.seq").alias("lock_seq"), "user_id", F.col("lock.at").alias("locked_at")) \
        .agg(F.sum("lock.blocked").alias("blocked"), F.sum("lock.successes").alias("blocked_successes"))
