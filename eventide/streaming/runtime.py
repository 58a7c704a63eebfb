"""Running streaming queries and stamping event time.

Event time on a stream is guarded against corrupt stamps.  A stream's
watermark follows the largest event time seen, so one record stamped in the
wrong unit (milliseconds read as seconds, say) would move it decades ahead and
every later record would count as late.  :func:`with_event_time` therefore
watermarks a *guarded* time: the event time clamped into
``[arrival - lateness, arrival]``.  For records that arrive within
``lateness`` of their event time the guarded time is the event time itself;
a record cannot pull the watermark past its own arrival, and since the
watermark trails by ``lateness``, no record is ever behind it on arrival.
Operators keep computing on the true event time; the guarded column only
drives watermarks, state eviction and timers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.session import ship_package

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# State groups of the sharded operators.  Rows find their state by a hash modulo
# this number, so it is the same on every cluster and at every restart.
STATE_SHARDS = 128
_UNIT_PER_SECOND = {"s": 1, "ms": 1000}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (required by the state-v2 operators).

    Also ships this package to the Python workers that run the processors.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ship_package(spark)


def state_partitions(spark: SparkSession) -> int:
    """Number of state partitions for a new stream query.

    ``eventide.streaming.statePartitions`` if set, else the shuffle partitions
    capped at the cluster's default parallelism: every state partition is a
    state store opened and committed in every micro-batch, so more partitions
    than cores only add per-batch cost.
    """
    configured = spark.conf.get("eventide.streaming.statePartitions", None)
    if configured:
        return int(configured)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(shuffle, spark.sparkContext.defaultParallelism))


def run_until_done(writer: DataStreamWriter, checkpoint: str,
                   spark: SparkSession | None = None) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``.

    The query starts with :func:`state_partitions` shuffle partitions; a
    query resumed from a checkpoint keeps the number it started with.
    """
    spark = spark or SparkSession.getActiveSession()
    use_rocksdb_state(spark)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions(spark)))
    try:
        query = writer.option("checkpointLocation", checkpoint) \
            .trigger(availableNow=True).start()
        # The stream reads the setting when its first batch is planned.
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def arrival_in(unit: str, arrival: str) -> Column:
    """Arrival timestamp as an epoch number in ``unit`` ('s' or 'ms')."""
    return F.unix_seconds(arrival) if unit == "s" else F.unix_millis(arrival)


def guarded_time(time_col: str, unit: str, arrival: str, lateness: int) -> Column:
    """Event time clamped to ``[arrival - lateness, arrival]``, in ``unit``."""
    arr = arrival_in(unit, arrival)
    return F.least(F.greatest(F.col(time_col), arr - F.lit(lateness)), arr)


def to_timestamp(value: Column, unit: str) -> Column:
    return F.timestamp_seconds(value) if unit == "s" else F.timestamp_millis(value)


def with_event_time(df: DataFrame, time_col: str, unit: str, arrival: str,
                    lateness: int, out: str = "_wm") -> DataFrame:
    """Add the guarded event-time column ``out`` and a watermark on it.

    ``lateness`` is in ``unit``; it is both the clamp and the watermark delay.
    """
    if unit not in _UNIT_PER_SECOND:
        raise ValueError("unit must be 's' or 'ms'")
    guarded = to_timestamp(guarded_time(time_col, unit, arrival, lateness), unit)
    delay_ms = lateness * (1000 // _UNIT_PER_SECOND[unit])
    return df.withColumn(out, guarded).withWatermark(out, f"{delay_ms} milliseconds")


def interval_literal(amount: int, unit: str) -> Column:
    """A day-time interval literal of ``amount`` in ``unit``."""
    ms = amount * (1000 // _UNIT_PER_SECOND[unit])
    return F.expr(f"INTERVAL '{ms / 1000:.3f}' SECOND")


def flat_map_with_state(stream: DataFrame, keys: list[str], order: list[str], step,
                        state_schema, output_schema) -> DataFrame:
    """Keyed stateful flat-map: fold every key's rows, in ``order``, through ``step``.

    ``step(row: dict, state: tuple | None) -> (list of output tuples, new state)``
    runs once per row, in order within each micro-batch; the state is kept per
    key in the query checkpoint between micro-batches.  ``output_schema`` is a
    ``StructType`` or DDL string of the output tuples.
    """
    from pyspark.sql.types import StructType
    from eventide.streaming.state import StatefulFlatMap

    use_rocksdb_state(stream.sparkSession)
    out = output_schema if isinstance(output_schema, StructType) \
        else StructType.fromDDL(output_schema)
    return stream.groupBy(*keys).transformWithStateInPandas(
        StatefulFlatMap(step, order, state_schema, [f.name for f in out.fields]),
        outputStructType=out, outputMode="Append", timeMode="None")
