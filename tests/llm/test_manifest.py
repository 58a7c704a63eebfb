"""The Merkle manifest against a plain tree built row by row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import manifest


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of ``nodes`` and the siblings on each node's way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            first = i // 8 * 8
            way.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 8])))
        at = [i // 8 for i in at]
        nodes = [_hash("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def _expected(rows: list[tuple]) -> list[tuple]:
    """(leaf, subroot, root, way) of each (id, group, leaf)."""
    groups: dict = {}
    for i, group, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append(leaf)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree(groups[g]) for g in names]
    root, top = _tree([t[0] for t in trees])
    return sorted((leaf, sub, root, way + last) for g, (sub, ways), last in zip(names, trees, top)
                  for leaf, way in zip(groups[g], ways))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9, "": 1}, {"b": 513, "é": 65, "B": 2},
                                   {f"g{i}": 1 for i in range(10)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1009, g, _hash(f"{g}:{i}")) for g, n in sizes.items() for i in range(n)]
    rows += [(3, "a", _hash("again")), (3, "a", _hash("again")), (None, "a", _hash("no id"))]
    leaves = spark.createDataFrame(rows, "id long, lang string, leaf string").repartition(5)
    found = manifest.manifest(leaves, F.col("lang"), ["id"]).collect()
    got = sorted((r.leaf, r.subroot, r.root, [(s.left, s.right) for s in r.way]) for r in found)
    assert got == _expected(rows)


def test_row_digest_tells_null_from_text_and_counts_bytes(spark):
    df = spark.createDataFrame([(None, "é"), (5, None), (5, "")], "a long, b string")
    got = [r[0] for r in df.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [_hash("-2:é"), _hash("1:5-"), _hash("1:50:")]


def test_changed_documents_are_noticed(spark, odd_docs, tmp_path):
    docs = odd_docs.selectExpr("doc_id", "text", "lang", "source", "cast(length(text) as long) AS n_chars", "1 AS grp")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert len(rows) == 10 and len({r.root for r in rows}) == 1
    capitals = {r.doc_id for r in docs.where("text rlike '[A-Z]' AND crc32(cast(doc_id AS string)) % 3 = 0").collect()}
    assert {r.doc_id for r in rows if not r.verified} == capitals


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.selectExpr("*", "0L AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    assert manifest.document_manifest(spark, str(tmp_path)).count() == 0
