"""Exact duplicates found by counting quotient filters and settled by comparing bytes.

Each partition counts its texts' 64-bit fingerprints in a counting quotient filter: the
upper bits (the quotient) choose a slot run, only the lower bits (the remainder) are
stored, sorted within their run, each with its count.  Filters are cut into slices of
neighbouring quotients; equal slices of all partitions are merged by their sorted
remainders, which loses nothing.  A fingerprint counted once can't have a duplicate.
Only texts whose fingerprint was counted more often are shuffled and compared in full.
Python workers see fingerprints only, so their memory doesn't depend on the texts' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Workspace, ascii_lower, keep_rows
from eventide.sources.tables import read_table

#: Bits of a fingerprint that name its slice, and that name its run within the slice.
SLICE_BITS = 10
RUN_BITS = 14
REMAINDER_BITS = 64 - SLICE_BITS - RUN_BITS
#: Fingerprints that a task counts before it passes on its slices.
FLUSH_ROWS = 4_000_000


class Slice(NamedTuple):
    """Neighbouring quotients of a counting quotient filter.

    ``runs`` holds the used quotients and ``lengths`` how many remainders each has;
    ``remainders`` and ``counts`` follow run by run, sorted within each.
    """

    runs: np.ndarray
    lengths: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> Slice:
        """From values (quotient and remainder) in any order, repeats allowed."""
        distinct, at = np.unique(values, return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, counts)
        runs, lengths = np.unique(distinct >> REMAINDER_BITS, return_counts=True)
        return cls(runs.astype("<u2"), lengths.astype("<u4"),
                   distinct & ((1 << REMAINDER_BITS) - 1), total)

    def values(self) -> np.ndarray:
        """Quotient and remainder of each entry, sorted."""
        return np.repeat(self.runs.astype(np.int64), self.lengths) << REMAINDER_BITS | self.remainders

    def pack(self) -> bytes:
        """Lengths of the parts, then the parts; remainders take only their own bytes."""
        small = self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :REMAINDER_BITS // 8]
        return np.array([len(self.runs), len(self.remainders)], "<u4").tobytes() \
            + self.runs.tobytes() + self.lengths.tobytes() + small.tobytes() + self.counts.astype("<u8").tobytes()

    @classmethod
    def unpack(cls, data: bytes) -> Slice:
        runs, n = (int(x) for x in np.frombuffer(data, "<u4", 2))
        at = [8, 8 + 2 * runs, 8 + 6 * runs, 8 + 6 * runs + REMAINDER_BITS // 8 * n]
        wide = np.zeros((n, 8), np.uint8)
        wide[:, :REMAINDER_BITS // 8] = np.frombuffer(data, np.uint8, at[3] - at[2], at[2]).reshape(n, -1)
        return cls(np.frombuffer(data, "<u2", runs, at[0]), np.frombuffer(data, "<u4", runs, at[1]),
                   wide.view("<i8").ravel(), np.frombuffer(data, "<i8", n, at[3]))

    @classmethod
    def merge(cls, slices: list[Slice]) -> Slice:
        """One slice with the counts of all."""
        return cls.of(np.concatenate([s.values() for s in slices]), np.concatenate([s.counts for s in slices]))


def normalised(text: Column) -> Column:
    """Text with only A-Z lower-cased; null counts as empty."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, fingerprint, text_sha256`` of every row.

    ``text_key`` is a hash of the text as it is; it tells rows with one id apart.  The
    other two are hashes of the normalised text.
    """
    norm = normalised(F.col("text"))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.xxhash64(norm).alias("fingerprint"), F.sha2(norm, 256).alias("text_sha256"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of one partition, a row for each used slice."""
    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        values = np.sort(np.concatenate(held).view(np.uint64))
        names = (values >> np.uint64(64 - SLICE_BITS)).astype(np.int64)
        inner = (values & np.uint64((1 << 64 - SLICE_BITS) - 1)).astype(np.int64)
        used, starts = np.unique(names, return_index=True)
        packed = [Slice.of(part, np.ones(len(part), np.int64)).pack() for part in np.split(inner, starts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed, pa.binary())], ["slice", "filter"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch["fingerprint"].to_numpy(zero_copy_only=False))
        rows += batch.num_rows
        if rows >= FLUSH_ROWS:
            yield flush(held)
            held, rows = [], 0
    if rows:
        yield flush(held)


def _repeated(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Fingerprints that the merged slice counted more than once."""
    merged = Slice.merge([Slice.unpack(x) for x in rows["filter"]])
    values = merged.values()[merged.counts > 1].astype(np.uint64) | np.uint64(int(key[0]) << 64 - SLICE_BITS)
    return pd.DataFrame({"repeated": values.view(np.int64)})


def repeated_fingerprints(keyed: DataFrame) -> DataFrame:
    """Each ``fingerprint`` that stands in more than one row, as ``repeated``."""
    return keyed.select("fingerprint").mapInArrow(_slices, "slice long, filter binary") \
        .groupBy("slice").applyInPandas(_repeated, "repeated long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal texts over all rows of ``docs(doc_id, text)``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  One
    row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the
    group), ``group_size``, ``kept``, ``text_sha256`` of the normalised text and
    ``text_key``, a hash of the text as it is.
    A row without an id stays only if no row of its group has one.  Exactly repeated
    rows each count towards ``group_size`` and get the same answer.  Other columns of
    ``docs`` are ignored.
    """
    work = Workspace(docs.sparkSession, "exact")
    keyed = work.store(keyed_texts(docs))
    repeated = work.store(repeated_fingerprints(keyed))
    # Texts are found again by the hash of what they are, so that only suspects are normalised twice.
    copied = work.store(keyed.join(repeated, F.col("fingerprint") == F.col("repeated"), "left_semi")
                        .select(F.col("text_key").alias("copied")).distinct())
    norm = normalised(F.col("text"))
    suspects = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text") \
        .join(copied, F.col("text_key") == F.col("copied"), "left_semi") \
        .select("doc_id", "text_key", F.sha2(norm, 256).alias("text_sha256"), norm.alias("norm"))
    # Grouping by the text itself compares bytes; copies are combined before the shuffle.
    same = suspects.groupBy("text_sha256", "norm").agg(
        F.max(F.struct("doc_id", "text_key")).alias("keep"), F.count("*").alias("group_size")) \
        .where("group_size > 1").select(F.col("text_sha256").alias("same"), "keep", "group_size")
    own = F.struct("doc_id", "text_key")
    return keyed.join(same, F.col("text_sha256") == F.col("same"), "left") \
        .withColumn("keep", F.coalesce("keep", own)).select(
            "doc_id", F.col("keep.doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            own.eqNullSafe(F.col("keep")).alias("kept"), "text_sha256", "text_key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts, its columns unchanged."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"), "text_key", F.xxhash64("text"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
