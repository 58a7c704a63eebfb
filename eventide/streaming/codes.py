"""Unkeyed 1, 2, 3 code sequences on a live line stream.

Lines are parsed on the stream and unparseable ones dropped.  The pattern is
unkeyed, so its state is keyed by event-time bucket alone: each bucket holds
two minutes of lines and is judged once the watermark passes it, which
spreads the work over tasks instead of sending the whole stream to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans.codes import CODES, ORDER, WITHIN_MS, code_sequences, parse_code_lines
from eventide.streaming.late import settle_late_buckets
from eventide.streaming.patterns import stream_bucket, stream_match_sequence
from eventide.streaming.runtime import run_until_done, use_rocksdb_state

LATENESS_MS = 30 * 60 * 1000


def code_sequence_stream(lines: DataFrame, lateness: int = LATENESS_MS) -> DataFrame:
    """Stream of unkeyed sequences of codes 1, 2, 3 within a minute."""
    events = parse_code_lines(lines).where("parsed")
    steps = [F.col("code") == F.lit(c) for c in CODES]
    matches = stream_match_sequence(events, steps, keys=[], time_col="t", order=ORDER,
                                    within=WITHIN_MS, carry=["seq", "key", "t"],
                                    arrival="received_at", lateness=lateness)
    names = ["first", "second", "third"]
    return matches.select(*[F.col(f"seq_{i}").alias(f"{n}_seq") for i, n in enumerate(names)],
                          *[F.col(f"key_{i}").alias(f"{n}_key") for i, n in enumerate(names)],
                          *[F.col(f"t_{i}").alias(f"{n}_time") for i, n in enumerate(names)])


def write_code_sequences(lines: DataFrame, out_dir: str, checkpoint: str, history: DataFrame,
                         lateness: int = LATENESS_MS) -> DataFrame:
    """Append the sequences to a table at ``out_dir``; return all sequences so far.

    ``history`` is the stored lines that the stream read; it settles the buckets
    that lines beyond ``lateness`` belong to.
    """
    use_rocksdb_state(lines.sparkSession)
    matches = code_sequence_stream(lines, lateness)
    run_until_done(matches.writeStream.format("parquet").option("path", out_dir)
                   .outputMode("append"), checkpoint)
    stored = lines.sparkSession.read.schema(matches.schema).parquet(out_dir)
    return settle_late_buckets(
        stored, "first_time", parse_code_lines(history).where("parsed"),
        lambda rows: code_sequences(rows, keys=[]), keys=[], time_col="t",
        arrival="received_at", within=WITHIN_MS, lateness=lateness,
        bucket=stream_bucket(WITHIN_MS, keyed=False))
