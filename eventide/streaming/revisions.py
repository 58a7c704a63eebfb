"""Order payment outcomes that are published at their deadline and revised by late events.

A creation's outcome is published as soon as event time has reached its deadline, from what
is known by then.  A payment that arrives later but belongs before the deadline makes a
revision: the timeout becomes a match, or the match gets an earlier payment.  Both go to
their own table, so readers see what was said first and what is true now.

"What is known by then" is judged row by row in arrival order, not by micro-batch, so the
outcomes don't depend on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import interval_join
from eventide.operators.ordered import max_before
from eventide.plans.orders import PAY_WITHIN_MS
from eventide.sinks import batch_writer, read_batches
from eventide.streaming.eventlog import EventLog, carried, carry, largest
from eventide.streaming.runtime import run_until_done

EVENTS = "seq bigint, order_id string, event_type string, event_time bigint, received_at timestamp"
CREATE = "order_id string, create_seq bigint, create_time bigint"
HOUR_MS = 3_600_000
SCAN_MS = 60_000
ARRIVAL = ["received_at", "seq"]


def first_reached(times: DataFrame, events: DataFrame) -> DataFrame:
    """Add to ``times(due, ...)`` when the first event with ``event_time >= due`` arrived.

    ``reached`` is a struct of ``received_at`` and ``seq``, null if there is no such event.
    The scan runs from late to early event times, in slices of a minute.
    """
    # The largest negated arrival is the earliest one.
    back = F.struct((-F.unix_micros("received_at")).alias("us"), (-F.coalesce("seq", F.lit(0))).alias("n"))
    names = times.columns
    both = events.select(F.col("event_time").alias("due"), F.lit(0).alias("asks"), back.alias("back")) \
        .unionByName(times.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    both = both.withColumn("down", -F.col("due")).withColumn("slice", F.floor(F.col("down") / F.lit(SCAN_MS)))
    scanned = max_before(both, [], ["down", "asks"], "slice", F.col("back"), "found").where("asks = 1")
    reached = F.struct(F.timestamp_micros(-F.col("found.us")).alias("received_at"), (-F.col("found.n")).alias("seq"))
    return scanned.select(*names, F.when(F.col("found").isNotNull(), reached).alias("reached"))


def _order_key(order_id: str) -> Column:
    """Orders compare exactly; events without an order are one order."""
    return F.coalesce(F.concat(F.lit("="), F.col(order_id)), F.lit(""))


def outcome_batch(out_dir: str, within: int = PAY_WITHIN_MS, slot: int = HOUR_MS):
    """A ``foreachBatch`` function that publishes and revises outcomes under ``out_dir``.

    ``first/`` gets each creation once, ``revised/`` every change afterwards.
    """
    def settle(batch: DataFrame, batch_id: int) -> None:
        events = batch.persist()
        try:
            _settle(events, batch_id)
        finally:
            events.unpersist()

    def _settle(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        log = EventLog(spark, f"{out_dir}/events", EVENTS, "event_time", slot)
        log.append(events.where(F.col("event_type").isin("create", "pay")), batch_id)
        before = carried(spark, f"{out_dir}/progress", "seen bigint", batch_id).get("seen")
        seen = largest(before, events.agg(F.max("event_time")).first()[0])
        carry(spark, f"{out_dir}/progress", "seen bigint", batch_id, {"seen": seen})

        # Open creations of earlier batches lie less than `within` before the time then seen.
        at = spark.createDataFrame([(before,)], "t bigint").where("t IS NOT NULL")
        pays = events.where("event_type = 'pay'").select("event_time")
        stored = log.near(events.select("event_time").where("event_type IN ('create', 'pay')").union(at),
                          -within, within, batch_id)
        creates = stored.where("event_type = 'create'").select(
            "order_id", F.col("seq").alias("create_seq"), F.col("event_time").alias("create_time"),
            (F.col("event_time") + F.lit(within)).alias("due"), F.struct(*ARRIVAL).alias("arrived"),
            (F.col("batch") == batch_id).alias("new"))
        already = F.coalesce(F.col("due") <= F.lit(before), F.lit(False))
        due = first_reached(creates.where((F.col("new") | ~already) & (F.col("due") <= F.lit(seen))), events) \
            .withColumn("known", F.when(already, F.col("arrived")).otherwise(F.greatest("arrived", "reached")))
        told = creates.where(~F.col("new") & already).withColumn("known", F.lit(None).cast(due.schema["known"].dataType))
        asked = due.drop("reached").unionByName(told).withColumn("left_order", _order_key("order_id"))

        pays = stored.where("event_type = 'pay'").select(
            _order_key("order_id").alias("pay_order"), F.col("event_time").alias("pay_time"),
            F.struct("event_time", *ARRIVAL).alias("pay"), F.struct(*ARRIVAL).alias("pay_arrived"),
            F.col("batch").alias("pay_batch"))
        pairs = interval_join(asked, pays, [("left_order", "pay_order")], "create_time", "pay_time", 0, within - 1) \
            .where(F.col("pay") > F.struct(F.col("create_time").alias("event_time"), "arrived.received_at", "arrived.seq"))
        said = F.when(F.col("known").isNotNull(), F.col("pay_arrived") <= F.col("known")) \
            .otherwise(F.col("pay_batch") < batch_id)
        decided = pairs.groupBy("create_seq").agg(F.min(F.when(said, F.col("pay"))).alias("said"), F.min("pay").alias("now"))
        outcomes = asked.join(decided.withColumnRenamed("create_seq", "of"), F.col("create_seq") == F.col("of"), "left") \
            .select("order_id", "create_seq", "create_time", F.col("known").isNotNull().alias("first"),
                    F.col("said.seq").alias("said"), F.col("now.seq").alias("now")) \
            .where(F.col("first") | ~F.col("said").eqNullSafe(F.col("now"))).persist()
        try:
            batch_writer(f"{out_dir}/first")(outcomes.where("first").select(
                "order_id", "create_seq", "create_time", F.col("said").alias("pay_seq")), batch_id)
            batch_writer(f"{out_dir}/revised")(outcomes.where("NOT said <=> now").select(
                "order_id", "create_seq", "create_time", F.col("now").alias("pay_seq")), batch_id)
        finally:
            outcomes.unpersist()
    return settle


def _status(pay_seq: str) -> Column:
    return F.when(F.col(pay_seq).isNull(), "timed_out").otherwise("matched")


def write_outcome_revisions(events: DataFrame, out_dir: str, checkpoint: str, slot: int = HOUR_MS) -> DataFrame:
    """Publish and revise the outcomes of a stream; return each creation's first and last one.

    ``slot`` (ms of event time) is how finely the log is cut.  About the time that a
    micro-batch spans is right: each batch reads back the slots that it touches.
    """
    spark = events.sparkSession
    run_until_done(events.writeStream.foreachBatch(outcome_batch(out_dir, slot=slot)), checkpoint)
    schema = f"{CREATE}, pay_seq bigint"
    first = read_batches(spark, f"{out_dir}/first", schema).select(
        "order_id", "create_seq", F.col("pay_seq").alias("first_pay_seq"))
    last = read_batches(spark, f"{out_dir}/revised", schema).groupBy(F.col("create_seq").alias("of")).agg(
        F.max_by(F.struct("pay_seq"), "batch").alias("revised"))
    final = F.when(F.col("revised").isNotNull(), F.col("revised.pay_seq")).otherwise(F.col("first_pay_seq"))
    return first.join(last, F.col("create_seq") == F.col("of"), "left").withColumn("final_pay_seq", final).select(
        "order_id", "create_seq", _status("first_pay_seq").alias("first_status"), "first_pay_seq",
        _status("final_pay_seq").alias("final_status"), "final_pay_seq")
