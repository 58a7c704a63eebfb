"""Sinks: tables written per micro-batch, topics, the console and fan-out.

Stream sinks here are idempotent: each micro-batch writes (or overwrites) its
own ``batch=<id>`` folder, so a batch replayed after a failure or restart
replaces its earlier attempt instead of adding to it.  Together with the
query checkpoint this gives exactly-once output.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_writer(folder: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``folder/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{folder}/batch={batch_id}")
    return write


def read_batches(spark, folder: str, schema: str) -> DataFrame:
    """Everything written by :func:`batch_writer`, with its ``batch`` number."""
    return spark.read.schema(f"{schema}, batch bigint").parquet(folder)


def write_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Publish the string column ``value`` to a Kafka topic, without a key."""
    df.select(F.col("value").cast("string")).write.format("kafka") \
        .option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def topic_publisher(servers: str, topic: str) -> Callable[[DataFrame], None]:
    """A function publishing the column ``value`` of a frame to a Kafka topic."""
    return partial(write_topic, servers=servers, topic=topic)


def folder_publisher(folder: str) -> Callable[[DataFrame], None]:
    """A function appending the column ``value`` of a frame to a folder of text lines.

    For consumers that read files; takes the place of :func:`topic_publisher`.
    """
    def publish(df: DataFrame) -> None:
        df.select("value").write.mode("append").text(folder)
    return publish


def _print_rows(rows: Iterable) -> None:
    out = sys.stdout
    for row in rows:
        out.write(",".join("null" if v is None else str(v) for v in row) + "\n")
    out.flush()


def print_records(df: DataFrame) -> None:
    """Print every record to the console of the task that holds it.

    Like a stream ``print`` sink, each task prints its own rows, so nothing is
    gathered on the driver.
    """
    df.foreachPartition(_print_rows)


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function feeding one read of each micro-batch to all ``sinks``.

    The batch is cached once, written by every sink and released.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return write
