"""Helpers shared by the corpus operators: stored intermediates, components, hot groups."""

from __future__ import annotations

import tempfile
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.components import connected_components
from eventide.session import run_folder, ship_package

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the cluster's shared checkpoint folder.

    A local session without such a folder gets a temporary one; on a cluster the
    setting is required, because executors don't share local disks.
    """
    sc = spark.sparkContext
    named = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not named and sc.master.startswith("local[") or sc.master == "local" and not named:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-work-"))
    return run_folder(spark, job)


class Workspace:
    """Stores intermediate tables as Parquet, which cuts lineage and survives lost executors.

    Also lets tasks run this package's Python functions where it isn't installed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_folder(spark, job)
        self._count = 0
        ship_package()

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` once and return it as read back; an empty partitioned table has no files."""
        return self.spark.read.schema(df.schema).parquet(self.write(df, *partition_by))

    def write(self, df: DataFrame, *partition_by: str) -> str:
        """Write ``df`` into a new table of this workspace and return its path."""
        self._count += 1
        path = f"{self.folder}/t{self._count}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(path)
        return path


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches by the links ``left[k]``-``right[k]``."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        open_ = a != b
        if not open_.any():
            return root
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (jumped := root[root]).tobytes() != root.tobytes():
            root = jumped


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """Connected components of ``links(a, b)`` as rows ``node, root``; roots have no row."""
    return connected_components(links, work.store)


def in_tiles(df: DataFrame, keys: list[str], row: str, limit: int) -> DataFrame:
    """Deal the rows of each ``keys`` group to tiles in which pairs can be compared.

    Adds ``tile`` and ``side``.  A group of at most ``limit`` rows is one tile with
    ``side`` 0.  A larger one is cut into chunks by a hash of ``row``, and each two
    chunks share a tile, as sides 0 and 1, besides a tile for each chunk alone.
    Every pair of rows therefore meets exactly once: within a tile that only has
    side 0, or between the two sides.  Groups of a single row are left out.
    """
    sizes = df.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    cut = df.join(sizes, keys).withColumn("chunks", F.ceil(F.col("n") / limit)).withColumn(
        "chunk", F.pmod(F.xxhash64(F.lit(17), F.col(row)), F.col("chunks")))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda other: F.struct(
        (F.least("chunk", other) * F.col("chunks") + F.greatest("chunk", other)).alias("tile"),
        (F.col("chunk") > other).cast("int").alias("side")))
    return cut.select(*df.columns, F.explode(tiles).alias("t")).select(*df.columns, "t.*")


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; ``lower`` does that much faster where all is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, stay: DataFrame, key: str, text_hash) -> DataFrame:
    """The rows of ``docs`` whose id and text hash stand in ``stay(doc_id, <key>)``, each once.

    ``text_hash`` is the column expression that ``stay`` holds as ``key``.  Null ids match
    null ids.  All columns of ``docs`` are returned unchanged.
    """
    own, id_, value = (free_name(docs, n) for n in ("row_hash", "stay_id", "stay_hash"))
    hashed = docs.withColumn(own, text_hash)
    chosen = stay.select(F.col("doc_id").alias(id_), F.col(key).alias(value)).distinct()
    return hashed.join(chosen, F.col("doc_id").eqNullSafe(F.col(id_)) & (F.col(own) == F.col(value))) \
        .dropDuplicates([id_, value]).select(*[F.col(f"`{c}`") for c in docs.columns])
