"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables (side outputs, quarantines, stream sinks, their
checkpoints) put them under the cluster's shared checkpoint folder, the one
named by ``spark.checkpoint.dir``.  The folder is read from the running
session; each run takes a fresh sub-folder so a retried or concurrent run never
overwrites another run's output.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Session settings every job in this library relies on.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a setting fixed at startup keeps its value
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when neither ``SparkContext.setCheckpointDir`` nor
    ``spark.checkpoint.dir`` names one: jobs must not fall back to a
    machine-local temporary folder on a cluster.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def table_store(spark: SparkSession, job: str) -> Callable[[DataFrame], DataFrame]:
    """A function writing each table it gets into a fresh run folder and reading it back.

    Cuts lineage in loops; the tables survive lost executors.
    """
    folder, count = run_folder(spark, job), itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{folder}/t{next(count)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return store


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package's Python-side operators run in any Python worker.

    Pandas UDFs and stateful processors are pickled and run in worker
    processes, including the driver-side helper that prepares state-v2
    operators; none of them needs this package installed, because its modules
    are pickled by value.
    """
    import eventide
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(eventide)
