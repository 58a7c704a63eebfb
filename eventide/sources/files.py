"""Line, CSV, folder-stream and message-topic sources.

Streams read from folders pick up new files in modification-time order, so a
folder that receives files over time is replayed in arrival order.  By default a
micro-batch takes all files that have arrived; ``files_per_trigger`` bounds it.  A topic is read through Spark's
Kafka source; its ``value`` bytes stay binary until a parser decodes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``value``; only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path)


def _file_stream(spark: SparkSession, files_per_trigger: int | None) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of the lines of files arriving in ``folder``."""
    return _file_stream(spark, files_per_trigger).option("lineSep", "\n").text(folder)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless CSV with a declared schema; nothing is inferred."""
    return spark.read.schema(schema).option("header", False).option("mode", "DROPMALFORMED") \
        .csv(path)


def csv_stream(spark: SparkSession, folder: str, schema: StructType | str,
               files_per_trigger: int | None = None) -> DataFrame:
    """Headerless CSV files arriving in ``folder``, read with a declared schema."""
    return _file_stream(spark, files_per_trigger).schema(schema).option("header", False) \
        .option("mode", "DROPMALFORMED").csv(folder)


def table_stream(spark: SparkSession, folder: str, schema: StructType | str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a declared schema."""
    return _file_stream(spark, files_per_trigger).schema(schema).parquet(folder)


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "latest") -> DataFrame:
    """Messages of a Kafka topic as a stream: partition, offset, time and bytes.

    The first start reads from ``starting_offsets``; after that the query's
    checkpoint holds the position, so a restart neither skips nor repeats.
    """
    raw = spark.readStream.format("kafka") \
        .option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topic) \
        .option("startingOffsets", starting_offsets) \
        .option("failOnDataLoss", "true").load()
    return raw.selectExpr("CAST(partition AS INT) AS msg_partition",
                          "offset AS msg_offset", "timestamp AS msg_time",
                          "value AS payload")
