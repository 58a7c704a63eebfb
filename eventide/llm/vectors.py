"""Near-duplicate vectors by an exact metric range join.

On unit vectors, a cosine of at least ``t`` is a distance of at most ``r = sqrt(2 - 2t)``.
Pivots cut space into cells, each vector living in that of its nearest pivot.  By the
triangle inequality, a vector can only have a partner in another cell if it lies within
``r`` of the plane between the two pivots; it is replicated into just those cells.  Cells
are joined independently, large ones in tiles, and no pair within ``r`` is missed.

How much the pivots save depends on the data: in clustered vectors few are replicated, in
many dimensions without clusters most are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Workspace, components, forest, in_tiles
from eventide.sources.tables import read_table

#: Vectors sampled as pivots; the only ones that reach the driver.
PIVOTS = 16
#: Vectors of a cell that one task compares with each other.
TILE_ROWS = 2048
_SLACK = 1e-9  # for rounding, on the side of more candidates


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and small ones in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, radius: float) -> Iterator[pa.RecordBatch]:
    """Each vector in its home cell and in the lower-numbered cells within reach."""
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2) + 1e-300
    for batch in batches:
        size = batch["size"].to_numpy()
        cell, row, home = [], [], []
        for dims in np.unique(size):
            at = np.flatnonzero(size == dims)
            if dims != pivots.shape[1]:  # rare lengths share one cell
                cell.append(np.zeros(len(at), np.int64))
                row.append(at)
                home.append(np.ones(len(at), bool))
                continue
            near = unit_rows(batch["vector"].take(pa.array(at))) @ pivots.T
            own = near.argmax(axis=1)
            to_plane = (near[np.arange(len(at)), own][:, None] - near) / apart[own]
            reach = (to_plane <= radius + _SLACK) & (np.arange(len(pivots)) < own[:, None])
            reach[np.arange(len(at)), own] = True
            i, c = np.nonzero(reach)
            cell.append(c)
            row.append(at[i])
            home.append(c == own[i])
        if cell:
            rows = batch.take(pa.array(np.concatenate(row)))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(np.concatenate(cell)), pa.array(np.concatenate(home))],
                [*batch.schema.names, "cell", "home"])


def _tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """``a, b, links``: copies linked to ``a``, and a link that keeps the tile's connectivity."""
    tile = tile.combine_chunks()
    vector = tile["vector"].combine_chunks()
    unit = unit_rows(vector if isinstance(vector, pa.Array) else vector.chunk(0))
    side, home, copies, node = (tile[c].to_numpy() for c in ("side", "home", "copies", "node"))
    left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() else (np.arange(len(side)),) * 2
    close = (unit[left] @ unit[right].T >= threshold) & (home[left][:, None] | home[right])
    if not side.any():
        np.fill_diagonal(close, False)
    links = np.zeros(len(side), np.int64)
    links[left] += close @ copies[right]
    if side.any():
        links[right] += copies[left] @ close
    i, j = np.nonzero(close)
    root = forest(len(side), left[i], right[j])
    linked = np.flatnonzero(links)
    return pa.table({"a": node[linked], "b": node[root[linked]], "links": links[linked]})


def near_vectors(vectors: DataFrame, threshold: float = 0.98, pivots: int = PIVOTS) -> DataFrame:
    """Links and groups of all rows of ``vectors(vec_id, embedding, label)``.

    Two vectors of equal, non-null label are linked when their cosine, in double
    precision, is at least ``threshold`` (which must be above 0).  One row per row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable by links, itself included) and ``kept``
    (``vec_id = component_id``).

    Vectors that are null, empty, zero or hold null or non-finite components, and rows
    without a label, link with nothing.  Vectors of different lengths are never linked.
    Repeated rows count as links of each other.  Rows without an id can link, but never
    name a component unless it has no other.  Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Adding zero turns -0.0 into 0.0.
    rows = vectors.select(F.col("vec_id").cast("long"), "label", usable.alias("usable"),
                          F.when(usable, F.transform("embedding", lambda x: x + F.lit(0).cast("float"))).alias("vector")) \
        .withColumn("node", F.xxhash64("label", "vector"))
    distinct = work.store(rows.where("usable").groupBy("label", "vector", "node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")).withColumn("size", F.size("vector")))
    chosen = distinct.select("node", "vector", "size").orderBy("node").limit(pivots).toArrow()
    size = max(chosen["size"].to_pylist(), default=0)
    centres = unit_rows(chosen.filter(pc.equal(chosen["size"], size))["vector"].combine_chunks()) \
        if size else np.zeros((0, 0))
    radius = float(np.sqrt(2 - 2 * threshold))
    columns = distinct.select("label", "size", "node", "copies", "vector")
    kinds = dict(columns.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in columns.columns) + ", cell long, home boolean"
    tiled = in_tiles(columns.mapInArrow(lambda b: _cells(b, centres, radius), schema),
                     ["label", "size", "cell"], "node", TILE_ROWS)
    found = work.store(tiled.groupBy("label", "size", "cell", "tile").applyInArrow(
        lambda tile: _tile_links(tile, threshold), "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = components(found, work).withColumnRenamed("node", "member")
    nodes = distinct.select("node", "first_id", "copies").join(counts, "node", "left") \
        .join(roots, F.col("node") == F.col("member"), "left").withColumn("root", F.coalesce("root", "node"))
    firsts = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    answer = nodes.join(firsts, "root").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where("usable").select("vec_id", "node").join(answer, "node").select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of equal label with a cosine of at least 0.98, over the whole table."""
    return near_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
