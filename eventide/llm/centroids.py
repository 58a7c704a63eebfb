"""Centroid clustering with a progressive nearest-centroid search.

Vectors become integers, and vectors and centroids go through an exact Walsh-Hadamard
transform.  It keeps distances up to a factor of 64 and gathers what neighbouring components
share in its first coefficients.  The search adds up squared coefficient differences from
coarse to fine.  A sum can only grow, so a centroid is dropped once its sum is strictly
above the whole distance to another centroid; those that are left are followed through all
64 coefficients.  All arithmetic is on integers, so equal distances are seen as equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Workspace
from eventide.sources.tables import read_table

SIZE = 64
#: Integers per unit of a vector component.
SCALE = 64
#: Coefficients that have been compared after each step of the search.
STEPS = (4, 16, SIZE)
#: Largest integer component whose squared distances are exact in 64 bits after the transform.
LARGEST = (1 << 24) - 1


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of integer rows of 64; twice gives 64 times the rows."""
    out = rows.astype(np.int64)
    width = 1
    while width < SIZE:
        pairs = out.reshape(-1, SIZE // (2 * width), 2, width)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, SIZE)
        width *= 2
    return out


#: Coefficients by the number of sign changes in their pattern: coarse ones first.
COARSE_FIRST = np.argsort((np.diff(hadamard(np.eye(SIZE, dtype=np.int64)), axis=1) != 0).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid and squared distance of each row; of equally near ones the first.

    Both arguments hold transformed rows with the coarse coefficients first.
    """
    n, k = len(vectors), len(centroids)
    sums = np.zeros((n, k), np.int64)
    open_ = np.ones((n, k), bool)
    done = 0
    for end in STEPS:
        row, at = np.nonzero(open_)
        sums[row, at] += ((vectors[row, done:end] - centroids[at, done:end]) ** 2).sum(axis=1)
        done = end
        if end < SIZE:
            # The most promising centroid's whole distance bounds the smallest one.
            best = np.where(open_, sums, np.iinfo(np.int64).max).argmin(axis=1)
            bound = ((vectors - centroids[best]) ** 2).sum(axis=1)
            open_ &= sums <= bound[:, None]
    sums = np.where(open_, sums, np.iinfo(np.int64).max)
    best = sums.argmin(axis=1)
    return best, sums[np.arange(n), best] // SIZE


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the transformed integer vector ``parts`` of each row that can be compared.

    Rows are left out whose ``embedding`` isn't 64 finite components, or has one too large
    for exact 64-bit distances (beyond 262,143).
    """
    usable = F.expr(f"size(embedding) = {SIZE} AND forall(embedding, x -> coalesce("
                    f"floor(cast(x AS double) * {SCALE}) BETWEEN {-LARGEST} AND {LARGEST} AND NOT isnan(x), false))")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            whole = np.floor(values * SCALE).astype(np.int64).reshape(-1, SIZE)
            parts = hadamard(whole)[:, COARSE_FIRST]
            offsets = np.arange(0, parts.size + 1, SIZE, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.ListArray.from_arrays(offsets, parts.ravel())], ["vec_id", "parts"])

    return embeddings.where(usable).select(F.col("vec_id").cast("long"), "embedding") \
        .mapInArrow(run, "vec_id long, parts array<long>")


def components_of(parts: np.ndarray) -> np.ndarray:
    """Integer vectors (or sums of them) from their transformed rows."""
    plain = np.empty_like(parts)
    plain[:, COARSE_FIRST] = parts
    return hadamard(plain) // SIZE


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def first_centroids(vectors: DataFrame, k: int, seed: int = 1) -> np.ndarray:
    """The ``k`` vectors with the smallest hash of seed and id, fewer if there are fewer rows."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.select("parts", order.alias("h")).orderBy("h", "parts").limit(k).collect()
    return components_of(np.array([r["parts"] for r in chosen], np.int64).reshape(-1, SIZE))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of the vectors nearest to it; idle ones stay."""
    known = hadamard(centroids)[:, COARSE_FIRST]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(known.shape, np.int64), np.zeros(len(known), np.int64)
        for batch in batches:
            parts = _rows(batch["parts"])
            best, _ = nearest(parts, known)
            np.add.at(sums, best, parts)
            counts += np.bincount(best, minlength=len(known))
        used = np.flatnonzero(counts)
        names = np.repeat(used, SIZE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.int64()), pa.array(np.tile(np.arange(SIZE), len(used)), pa.int64()),
             pa.array(sums[used].ravel(), pa.int64()), pa.array(counts[names], pa.int64())],
            ["cluster", "part", "total", "n"])

    # One row per centroid, coefficient and task is summed; what arrives here has a fixed size.
    summed = vectors.select("parts").mapInArrow(run, "cluster long, part long, total long, n long") \
        .groupBy("cluster", "part").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    out = centroids.copy()
    sums, counts = np.zeros(known.shape, np.int64), np.zeros(len(known), np.int64)
    for r in summed:
        sums[r["cluster"], r["part"]] = r["total"]
        counts[r["cluster"]] = r["n"]
    used = np.flatnonzero(counts)
    out[used] = components_of(sums)[used] // counts[used, None]
    return out


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, number of the nearest centroid and squared distance to it."""
    known = hadamard(centroids)[:, COARSE_FIRST]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest(_rows(batch["parts"]), known)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(best, pa.int32()), pa.array(distance, pa.int64())],
                ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def clustered(embeddings: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Clusters of ``embeddings(vec_id, embedding)``, one row for each vector that can be compared.

    Components count in whole 64ths.  Returns ``vec_id``, ``cluster``, squared ``distance``
    to its centroid, ``cluster_inertia`` and ``inertia`` (distances summed over the cluster
    and over all) and ``centroid_sha256`` of the centroid's comma-joined components.
    Repeated rows count each; rows without an id take part; other columns are ignored; a
    table without usable vectors gives no rows.
    """
    spark = embeddings.sparkSession
    work = Workspace(spark, "clusters")
    vectors = work.store(integer_vectors(embeddings))
    centroids = first_centroids(vectors, k, seed)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(vectors, centroids)
        found = work.store(assigned(vectors, centroids))
    else:
        found = vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance")
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # at most k rows
    totals = spark.createDataFrame([(c, names[c], s, sum(sums.values())) for c, s in sums.items()],
                                   "cluster int, centroid_sha256 string, cluster_inertia long, inertia long")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters after 3 rounds."""
    return clustered(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
