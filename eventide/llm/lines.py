"""Lines repeated across documents, found with levelled sorted runs of line hashes.

Documents arrive in batches, later ids first.  Each batch is reduced to one record per
line hash (documents that hold it, largest id) and merge-anti-joined with the runs
written before: lines already known from enough documents are settled and need no
further record.  What is left becomes a new sorted run.  When a level has ``fanout``
runs, they are compacted into one run of the next level.

A line's key is the line stripped of white space with A-Z lower-cased, hashed to 128 bits.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Workspace
from eventide.sources.tables import read_table

_SPACE = b" \t\n\x0b\x0c\r"
_HASH = ["h1", "h2"]
#: Stands for a null document id, below every real one.
_NO_ID = -(1 << 63)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line's key, or None if the key has fewer than ``min_chars`` code points."""
    key = line.strip(_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc, h1, h2`` for each distinct line key of at least ``min_chars`` in every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                lines = set((text.as_py() or "").encode("utf-8", "replace").split(b"\n"))
                keys = {line_key(line, min_chars) for line in lines} - {None}
                found += [(doc, *struct.unpack("<qq", key)) for key in keys]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "h1", "h2"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), "text") \
        .mapInArrow(run, "doc long, h1 long, h2 long")


class LineRuns:
    """Sorted runs ``h1, h2, docs, top_doc`` on levels, in a shared folder."""

    def __init__(self, work: Workspace, min_docs: int, fanout: int = 2):
        self.work, self.min_docs, self.fanout = work, min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def _write(self, records: DataFrame) -> DataFrame:
        return self.work.store(records.sortWithinPartitions(*_HASH))

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy(*_HASH).agg(F.sum("docs").alias("docs"), F.max("top_doc").alias("top_doc"))

    def settled(self) -> DataFrame | None:
        """Lines known from at least ``min_docs`` documents, with the largest id."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("docs") >= self.min_docs) if runs else None

    def add(self, batch: DataFrame) -> None:
        """Add the lines ``doc, h1, h2`` of a batch whose ids are below all added before."""
        records = batch.distinct().groupBy(*_HASH).agg(
            F.count("*").alias("docs"), F.max("doc").alias("top_doc"))
        known = self.settled()
        if known is not None:
            records = records.join(known.select(*_HASH), _HASH, "left_anti")
        self._place(self._write(records), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self._write(self._merged(self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                        batches: int = 4) -> DataFrame:
    """Texts of ``docs(doc_id, text)`` without lines that other documents repeat.

    A line whose key has at least ``min_chars`` code points and stands in at least
    ``min_docs`` documents is dropped everywhere but in the document with the largest
    ``doc_id`` that holds it.  Returns one row per row: ``doc_id``, ``n_lines`` (before),
    ``n_dropped``, ``kept_text`` and ``kept_sha256``.

    Null and empty texts are one empty line.  Rows with the same ``doc_id`` are one
    document; rows without an id are one document below all others.  Other columns of
    ``docs`` are ignored.
    """
    work = Workspace(docs.sparkSession, "lines")
    shares = [k / batches for k in range(1, batches)]
    hashes = line_hashes(docs, min_chars)
    if shares:
        cuts = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 1000)).first()[0] or []
        hashes = hashes.withColumn("batch", sum(((F.col("doc") > c).cast("int") for c in cuts), F.lit(0)))
    else:
        hashes = hashes.withColumn("batch", F.lit(0))
    hashes = work.store(hashes, "batch")
    runs = LineRuns(work, min_docs)
    for batch in reversed(range(batches)):
        runs.add(hashes.where(F.col("batch") == batch).select("doc", *_HASH))
    dropped = hashes.join(runs.settled(), _HASH).where("doc <> top_doc") \
        .groupBy("doc").agg(F.collect_set(F.struct(*_HASH)).alias("drop")) \
        .withColumnRenamed("doc", "drop_doc")  # at most the distinct lines of one document

    def rebuild(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_:
            rows = []
            for text, drop in zip(batch["text"], batch["drop"]):
                lines = (text.as_py() or "").encode("utf-8", "replace").split(b"\n")
                gone = {struct.pack("<qq", d["h1"], d["h2"]) for d in drop.as_py() or ()}
                kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
                text = b"\n".join(kept)
                rows.append((len(lines), len(lines) - len(kept), text, hashlib.sha256(text).hexdigest()))
            n, gone_n, texts, digests = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(gone_n, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_text", "kept_sha256"])

    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    return docs.select(F.col("doc_id").cast("long"), "text", own.alias("doc")) \
        .join(dropped, F.col("doc") == F.col("drop_doc"), "left").select("doc_id", "text", "drop") \
        .mapInArrow(rebuild, "doc_id long, n_lines long, n_dropped long, kept_text string, kept_sha256 string")


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that documents repeat, dropped but for one document; digests of what is left."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("kept_text")
