"""Near-duplicate texts by SimHash fingerprints, compared as vertical bit planes.

A text's fingerprint holds, for each of 64 bits, whether more than half of its word
shingles' hashes have that bit set.  Two texts are linked when their fingerprints
differ in at most ``radius`` bits.

Candidates: the 64 bits are cut into ``radius + 2`` blocks.  Differences touch at most
``radius`` blocks, so any linked pair agrees in two whole blocks and meets in the group
of those two blocks' values.  Within a group, rows are compared 64 at a time: bit
planes are stored vertically, a carry-save counter adds up the differing bits of 64
pairs at once, and a block is given up once all its pairs are past the radius.

Equal fingerprints are one node, and a group passes on only as many links as its
connectivity needs, so copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Workspace, components, forest, in_tiles, keep_rows
from eventide.sources.tables import read_table

BITS = 64
SEED = 42
#: Rows of a candidate group that one task compares with each other.
TILE_ROWS = 2048
#: 64-pair words in one pass of the comparison; bounds its memory.
PASS_WORDS = 1 << 20


def fingerprint(text: str | None, words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) \
        if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a very long text
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id, text_key, fingerprint`` of every row; ``text_key`` tells texts with one id apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], "<u8")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(prints.view("<i8"))],
                ["doc_id", "text_key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text") \
        .mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def close_rows(prints: np.ndarray, low: np.ndarray, high: np.ndarray,
               radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``i, j`` with ``low[i] <= j < high[i]`` whose fingerprints differ in <= radius bits."""
    n, full = len(prints), np.uint64(0xFFFFFFFFFFFFFFFF)
    bits = np.zeros((BITS, -(-n // 64) * 64), np.uint8)
    bits[:, :n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8),
                                axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    some = np.flatnonzero(low < high)
    first = low[some] // 64
    per_row = (high[some] - 1) // 64 - first + 1
    ends = np.cumsum(per_row)
    left, right, at = [], [], 0
    while at < len(some):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PASS_WORDS, "right")))
        count = per_row[at:upto]
        row = np.repeat(some[at:upto], count)
        word = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) \
            + np.repeat(first[at:upto], count)
        at = upto
        # Lanes outside of a row's range count as past the radius from the start.
        start = np.clip(low[row] - word * 64, 0, 63).astype(np.uint64)
        spare = np.clip(word * 64 + 64 - high[row], 0, 63).astype(np.uint64)
        past = ~((full << start) & (full >> spare))
        width = max(1, radius.bit_length())
        offset = (1 << width) - 1 - radius  # so that the counters overflow beyond the radius
        counters = [np.full(len(row), full if offset >> k & 1 else 0, np.uint64) for k in range(width)]
        for bit in range(BITS):
            own = np.where(prints[row] >> np.uint64(bit) & np.uint64(1), full, np.uint64(0))
            carry = planes[bit, word] ^ own
            for counter in counters:
                carry, counter[:] = counter & carry, counter ^ carry
            past |= carry
            if bit % 8 == 7:
                alive = past != full
                row, word, past = row[alive], word[alive], past[alive]
                counters = [c[alive] for c in counters]
                if not len(row):
                    break
        if len(row):
            hits = np.unpackbits((~past).astype("<u8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            pair, lane = np.nonzero(hits)
            left.append(row[pair])
            right.append(word[pair] * 64 + lane)
    none = np.zeros(0, np.int64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


def _group_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of sorted rows ``pair, blocks, tile, side, fingerprint``."""
    def links(rows: np.ndarray) -> pa.RecordBatch:
        keys, side, prints = rows[:3], rows[3], rows[4].view(np.uint64)
        new = np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], len(prints)]
        group = np.cumsum(new) - 1
        others = np.add.reduceat(side, starts)  # rows of side 1 stand last
        low = np.where(others[group] > 0, (ends - others)[group], np.arange(len(prints)) + 1)
        high = np.where(side == 1, 0, ends[group])
        i, j = close_rows(prints, low, high, radius)
        root = forest(len(prints), i, j)
        held = np.flatnonzero(root != np.arange(len(prints)))
        signed = rows[4]
        return pa.RecordBatch.from_arrays([pa.array(signed[held]), pa.array(signed[root[held]])], ["a", "b"])

    rest = np.zeros((5, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
        same = (rows[:3] == rows[:3, -1:]).all(axis=0)
        cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0  # the last group may go on
        if cut:
            yield links(rows[:, :cut])
        rest = rows[:, cut:]
    if rest.shape[1]:
        yield links(rest)


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    blocks = radius + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    value = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
             for a, b in zip(edges, edges[1:])]
    groups = [F.struct(F.lit(n).cast("long").alias("pair"),
                       (F.shiftleft(value[i], edges[j + 1] - edges[j]).bitwiseOR(value[j])).alias("blocks"))
              for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    keyed = prints.select("fingerprint", F.explode(F.array(*groups)).alias("g")).select("fingerprint", "g.*")
    tiled = in_tiles(keyed, ["pair", "blocks"], "fingerprint", TILE_ROWS)
    return tiled.select("pair", "blocks", "tile", F.col("side").cast("long").alias("side"), "fingerprint") \
        .repartition("pair", "blocks", "tile").sortWithinPartitions("pair", "blocks", "tile", "side") \
        .mapInArrow(lambda batches: _group_links(batches, radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Near-duplicate groups of all rows of ``docs(doc_id, text)``.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text),
    ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest ``doc_id``
    reachable over links, itself included) and ``kept``, true for the one text of each
    group that stays, which is that with the smallest ``doc_id``.

    Null, empty and blank texts have fingerprint zero and are linked like any other.
    Rows without an id come last in their group; a group without any id has a null
    ``component_id``.  Exactly repeated rows get the same answer.  Other columns of
    ``docs`` are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.store(fingerprints(docs, words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    nodes = work.store(prints.groupBy("fingerprint").agg(first))
    roots = components(fingerprint_links(nodes.select("fingerprint"), radius), work)
    labelled = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = labelled.groupBy("root").agg(F.min("first").alias("first"))
    groups = labelled.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first")
    return prints.join(groups, "fingerprint").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & (F.col("text_key") == F.col("first.text_key"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, its columns unchanged."""
    stay = near_duplicates(docs, words, radius).where("kept")
    return keep_rows(docs, stay, "text_key", F.xxhash64("text"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
