"""Merkle manifest of a dataset: one hash that vouches for every row.

Each row is a leaf.  The leaves of a group (here a language) are ordered and hashed in runs
of eight until one hash is left, the group's root; the groups' roots make the dataset's root
in the same way.  Two copies of a dataset are equal when their roots are, and a single row
can be proven to belong to it with the few hashes beside its way up.

The tree grows in SQL.  A block is an aligned stretch of 512 nodes; it keeps each of its
levels as one string of hexadecimal digests.  A parent is the hash of a fixed-width
substring, and the siblings of a node are the parts of that substring to its left and right.
A block ends in one digest, which is a node of the next tier, so tiers recurse until every
group has its root.  No task ever holds more than a block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Workspace, ascii_lower
from eventide.sources.tables import read_table

#: Nodes that are hashed into one parent, and levels that a block holds above its nodes.
FANOUT = 8
DEPTH = 3
BLOCK = FANOUT ** DEPTH
#: Hexadecimal digits of a digest, and of a run of siblings.
DIGITS = 64
RUN = DIGITS * FANOUT
#: Sibling digests to the left and right of the way up, lowest level first.
WAY = "array<struct<left: string, right: string>>"


class Tree(NamedTuple):
    nodes: DataFrame  # grp, pos and the columns of the input, with `way` up to the group's root
    roots: DataFrame  # grp, root


def field(value: Column) -> Column:
    """A value as its length in bytes, a colon and the value; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Hash of a row: no two different rows have the same input."""
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def with_positions(work: Workspace, nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, counted from 0 within ``grp`` in the given order, and ``total``, the group's nodes.

    Rows are dealt by ranges of the order, so a large group spreads over many tasks, and
    numbered within each task; one row per group and task then says where its count begins.
    """
    ranked = work.store(nodes.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
                        .withColumn("id", F.monotonically_increasing_id()))
    parts = ranked.groupBy("grp", F.shiftright("id", 33).alias("part")).agg(
        F.min("id").alias("first"), F.count("*").alias("n"))
    starts = parts.selectExpr(
        "grp AS of", "part", "first",
        "coalesce(sum(n) OVER (PARTITION BY grp ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
        " AS start", "sum(n) OVER (PARTITION BY grp) AS total")
    return ranked.join(starts, (F.col("grp") == F.col("of")) & (F.shiftright("id", 33) == F.col("part"))) \
        .withColumn("pos", F.col("id") - F.col("first") + F.col("start")).drop("id", "of", "part", "first", "start")


def _parents(level: str) -> Column:
    """The next level of a block: the digest of every run of siblings, as one string."""
    return F.expr(f"array_join(transform(sequence(0, (length({level}) - 1) div {RUN}), "
                  f"run -> sha2(substring({level}, cast(run * {RUN} + 1 AS int), {RUN}), 256)), '')")


def _beside(level: int) -> str:
    """The siblings of the block's node ``at`` on a level, or null if the level has no parents."""
    node = f"(at div {FANOUT ** level})"
    run = f"substring(l{level}, cast({node} div {FANOUT} * {RUN} + 1 AS int), {RUN})"
    place = f"cast({node} % {FANOUT} * {DIGITS} AS int)"
    return f"if(l{level + 1} IS NULL, NULL, struct(substring({run}, 1, {place}) AS left, " \
           f"substring({run}, {place} + {DIGITS + 1}, {RUN}) AS right))"


def grow(work: Workspace, nodes: DataFrame) -> Tree:
    """The trees over ``nodes(grp, pos, total, digest, ...)``, one for each ``grp``."""
    rest = [c for c in nodes.columns if c not in ("grp", "pos", "total")]
    blocks = nodes.groupBy("grp", "total", F.expr(f"pos div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", *rest))).alias("nodes"))
    blocks = blocks.withColumn("l0", F.expr("array_join(transform(nodes, n -> n.digest), '')"))
    for level in range(DEPTH):  # a level has parents until the whole group has one node left
        blocks = blocks.withColumn(f"l{level + 1}", F.when(F.col("total") > FANOUT ** level, _parents(f"l{level}")))
    blocks = work.store(blocks)
    tops = blocks.select("grp", F.col("block").alias("pos"), F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"),
                         F.coalesce(*[f"l{level}" for level in range(DEPTH, -1, -1)]).alias("digest"))
    if tops.where("total > 1").isEmpty():
        roots = tops.select("grp", F.col("digest").alias("root"))
        above = tops.select("grp", F.col("pos").alias("block"), F.expr(f"cast(array() AS {WAY})").alias("above"))
    else:
        upper = grow(work, tops)
        roots = upper.roots
        above = upper.nodes.select("grp", F.col("pos").alias("block"), F.col("way").alias("above"))
    segments = ", ".join(_beside(level) for level in range(DEPTH))
    found = blocks.join(above, ["grp", "block"]).selectExpr("*", "posexplode(nodes) AS (at, node)").selectExpr(
        "grp", "node.*", f"concat(filter(array({segments}), s -> s IS NOT NULL), above) AS way")
    return Tree(found, roots)


def folded(digest: Column, way: Column) -> Column:
    """The root that a digest leads to with the siblings on its way."""
    return F.aggregate(way, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def manifest(leaves: DataFrame, group: Column, order: list[str]) -> DataFrame:
    """Add to ``leaves(leaf, ...)`` the hashes that prove each of them.

    ``subroot`` is the root of the leaf's ``group``, ``root`` that of the dataset and ``way``
    the siblings from the leaf to the root.  Groups are ordered by their bytes, null first;
    leaves by ``order`` (nulls first) and then by their digest, so repeated rows each have a
    place and the row order of the input doesn't matter.  An empty table gives no rows.
    """
    work = Workspace(leaves.sparkSession, "manifest")
    # A null group sorts before an empty one.
    named = leaves.withColumn("grp", F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")))
    tree = grow(work, with_positions(work, named.withColumnRenamed("leaf", "digest"), [*order, "digest"]))
    groups = tree.roots.select(F.lit("").alias("grp"), F.col("grp").alias("name"), F.col("root").alias("digest"))
    top = grow(work, with_positions(work, groups, ["name"]))
    ends = top.nodes.join(top.roots, "grp").select(
        F.col("name").alias("grp"), F.col("digest").alias("subroot"), "root", F.col("way").alias("last"))
    return tree.nodes.join(ends, "grp").withColumn("way", F.concat("way", "last")) \
        .withColumnRenamed("digest", "leaf").drop("grp", "pos", "last")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by language, and a drill: is a changed row noticed?

    In a third of the documents (by a checksum of the id) the letters A-Z of the text are
    lower-cased after the manifest was made.  ``folded_root`` is what the row as found then
    leads to, and ``verified`` whether that is still the dataset's root.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    first = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = (F.crc32(F.col("doc_id").cast("string")) % 3 == 0) & F.col("text").rlike("[A-Z]")
    leaves = Workspace(spark, "leaves").store(docs.select(
        "doc_id", "lang", row_digest(*first, F.col("text")).alias("leaf"),
        F.when(changed, row_digest(*first, ascii_lower(F.col("text")))).alias("found")))
    proven = manifest(leaves, F.col("lang"), ["doc_id"])
    beside = F.array_join(F.transform("way", lambda s: F.concat(s["left"], s["right"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        folded(F.coalesce("found", "leaf"), F.col("way")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
