"""What a stream has read, kept by event time, so that late rows can still be answered.

Stream state forgets rows once event time has passed them.  Some results must take late
rows into account however late they come: a payment that turns a timeout into a match, a
click that belongs to a browse of hours ago.  An :class:`EventLog` stores the rows of every
micro-batch in folders by event-time slot.  A micro-batch then reads back only the slots near
its own rows, usually the newest one or two, instead of all history.

Everything is written per batch and replaces an earlier attempt of the same batch, so a
repeated batch changes nothing.  There is no state bound to a number of partitions: a job may
resume on any number of cores.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders of a log.  Slots are numbered in a circle, so even times that make no sense
#: can't create more.
SLOTS = 4096


class EventLog:
    """Rows with ``columns`` (DDL) by the slot of their ``time``; slots are ``width`` wide."""

    def __init__(self, spark: SparkSession, folder: str, columns: str, time: str, width: int):
        self.spark, self.folder, self.columns, self.time, self.width = spark, folder, columns, time, width

    def _slot(self, time: Column) -> Column:
        return F.pmod(F.floor(time / F.lit(self.width)), F.lit(SLOTS)).cast("int")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a micro-batch; large slots get several files, small ones one."""
        rows.withColumn("slot", self._slot(F.col(self.time))).withColumn("batch", F.lit(batch_id)) \
            .hint("rebalance", "slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("slot", "batch").parquet(self.folder)

    def near(self, times: DataFrame, lower: int, upper: int, batch_id: int) -> DataFrame:
        """Stored rows in the slots from ``lower`` to ``upper`` around the one column of ``times``.

        Covers the batches up to ``batch_id`` and adds their number as ``batch``; the slots
        may hold rows further away as well.  ``upper - lower`` may be at most one slot.
        """
        time = F.col(times.columns[0])
        found = times.select(F.explode(F.array(self._slot(time + lower), self._slot(time + upper)))).distinct()
        slots = ",".join(str(r[0]) for r in found.collect())  # at most SLOTS numbers
        schema = f"{self.columns}, slot int, batch bigint"
        try:
            stored = self.spark.read.schema(schema).option("basePath", self.folder) \
                .parquet(f"{self.folder}/slot={{{slots}}}")
        except AnalysisException:  # nothing was ever stored there
            stored = self.spark.createDataFrame([], schema)
        return stored.where(F.col("batch") <= batch_id).drop("slot")


def carried(spark: SparkSession, folder: str, columns: str, batch_id: int) -> dict:
    """The values that the last batch before ``batch_id`` left in ``folder``; empty at the start."""
    try:
        rows = spark.read.schema(columns).parquet(f"{folder}/batch={batch_id - 1}").collect()
    except AnalysisException:
        try:
            rows = spark.read.schema(f"{columns}, batch bigint").parquet(folder) \
                .where(F.col("batch") < batch_id).orderBy(F.desc("batch")).limit(1).drop("batch").collect()
        except AnalysisException:
            return {}
    return rows[0].asDict() if rows else {}


def carry(spark: SparkSession, folder: str, columns: str, batch_id: int, values: dict) -> None:
    """Leave ``values`` for the next batch."""
    spark.createDataFrame([tuple(values.values())], columns).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def largest(*values):
    """The largest value that isn't None, or None."""
    return max((v for v in values if v is not None), default=None)
