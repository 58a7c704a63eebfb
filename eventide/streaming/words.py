"""Word counts over a live stream of text lines.

* Totals: a native streaming aggregation in update mode; each trigger
  writes the words whose totals changed, the totals live in checkpointed
  state, and the newest total of each word is the table's value.
* Running counts: each trigger numbers its tokens in ``line_id, position``
  order, continuing from the totals per word that earlier triggers stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.plans.words import LINE_CHUNK, line_tokens
from eventide.sinks import batch_writer, read_batches
from eventide.streaming.runtime import run_until_done

# Every so many batches the totals of all words are stored, otherwise those of the batch's
# words; a batch reads back to the last full ones.
FULL_TOTALS = 50
# Where each chunk of lines starts to count a word; a null chunk is a total of earlier batches.
_STARTS = "word string, chunk bigint, start bigint, n bigint"
_LAST = 2 ** 63 - 1  # the chunk of lines without an id


def word_total_updates(lines: DataFrame) -> DataFrame:
    """Streaming word totals; in update mode each trigger emits the changed ones."""
    return line_tokens(lines).groupBy(F.col("token").alias("word")) \
        .agg(F.count(F.lit(1)).alias("count"))


def write_word_totals(lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Run the totals stream; return the newest total per word."""
    run_until_done(word_total_updates(lines).writeStream.outputMode("update")
                   .foreachBatch(batch_writer(out_dir)), checkpoint)
    updates = read_batches(lines.sparkSession, out_dir, "word string, count bigint")
    return updates.groupBy("word").agg(F.max_by("count", "batch").alias("count"))


def running_count_batch(out_dir: str, chunk_lines: int = LINE_CHUNK) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that numbers every token of its lines among those of its word.

    Occurrences are counted per word and chunk of lines first; their sums, on top of the
    totals that earlier batches left, say where each chunk starts to count.  So a word that
    stands in every line is numbered by many tasks, and none holds a word's tokens in memory.
    """
    def write(lines: DataFrame, batch_id: int) -> None:
        toks = line_tokens(lines, "line_id").select(
            "line_id", F.col("token_pos").cast("int").alias("token_pos"), F.col("token").alias("word"),
            F.coalesce(F.floor(F.col("line_id") / F.lit(chunk_lines)), F.lit(_LAST)).alias("chunk"))
        counts = toks.groupBy("word", "chunk").agg(F.count(F.lit(1)).alias("n"))
        if batch_id:
            first = (batch_id - 1) // FULL_TOTALS * FULL_TOTALS
            totals = read_batches(lines.sparkSession, f"{out_dir}/starts", _STARTS) \
                .where(F.col("batch").between(first, batch_id - 1)) \
                .groupBy("word").agg(F.max(F.col("start") + F.col("n")).alias("n"))
            counts = counts.unionByName(totals.withColumn("chunk", F.lit(None).cast("bigint")))
        earlier = Window.partitionBy("word").orderBy(F.col("chunk").asc_nulls_first()) \
            .rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.select("word", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), "n")
        if batch_id % FULL_TOTALS:
            starts = starts.where(F.col("chunk").isNotNull())
        batch_writer(f"{out_dir}/starts")(starts, batch_id)

        stored = lines.sparkSession.read.schema(_STARTS).parquet(f"{out_dir}/starts/batch={batch_id}")
        place = F.row_number().over(Window.partitionBy("word", "chunk").orderBy(
            F.col("line_id").asc_nulls_last(), "token_pos"))
        counted = toks.withColumn("place", place).join(stored.hint("merge"), ["word", "chunk"])
        batch_writer(f"{out_dir}/counts")(counted.select(
            "line_id", "token_pos", "word", (F.col("start") + F.col("place")).alias("running_count")), batch_id)
    return write


def write_running_counts(lines: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Append running counts to a table below ``out_dir``; return the table."""
    run_until_done(lines.select("line_id", "value").writeStream.foreachBatch(running_count_batch(out_dir)), checkpoint)
    return read_batches(lines.sparkSession, f"{out_dir}/counts",
                        "line_id bigint, token_pos int, word string, running_count bigint").drop("batch")
