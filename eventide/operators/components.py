"""Connected components: who is linked to whom, directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected components of ``links(a, b)`` as rows ``node, root``.

    ``root`` is the smallest node of the component; roots themselves and nodes
    without links have no row.  Both columns are non-null, of one type with an order.
    ``store`` writes a table and returns it as read back, which cuts lineage.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the node's smallest neighbour, then every smaller one is.  Each
    step is a minimum per node (combined before its shuffle) and a join, so a
    node with very many links is never gathered in one group, and the number of
    links never grows.  Each step is stored, so that none is planned or run twice.
    """
    edges = store(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        low = both.groupBy("e.a").agg(F.min("e.b").alias("low")).select(
            F.col("a").alias("b"), F.least("a", "low").alias("low"))
        # In every link a > b, so b's larger neighbours are the a of its links.
        larger = store(edges.join(low, "b").select("a", F.col("low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        edges = store(smaller)
        row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if (now := tuple(row)) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
