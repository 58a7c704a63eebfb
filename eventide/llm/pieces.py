"""SentencePiece encoding and decoding, with giant documents split by a max-plus scan.

Two pieces are compatible if encoding their joined text gives just these two.  A BPE
encoding is the only segmentation whose neighbours are all compatible, which makes
encoding a path problem that can be cut anywhere:

1. A giant text is cut into chunks.  The state at a boundary is the piece that crosses or
   ends at it.  Each chunk yields a transfer matrix over its boundary states: 0 where
   compatible pieces lead from one state to the other, minus infinity elsewhere.
2. The matrices of a document are multiplied in the max-plus semiring and its states read
   off backwards.
3. Knowing its two states, each chunk traces its own pieces independently.

Pieces never reach over the start of a word, so within a chunk only the words at its two
ends need the path search; those between are encoded by the library.  Token ids equal
those of the library for the whole text.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Workspace, free_name
from eventide.sources.tables import read_table

#: Characters of a chunk; longer texts are cut.
CHUNK_CHARS = 1 << 14
#: Pairs of pieces whose compatibility a worker remembers.
CACHED_PAIRS = 300_000
#: Words that are encoded in one call, and characters of short texts that are encoded together.
JOINED_WORDS = 1000
BATCH_CHARS = 2 << 20
#: Tokens that are decoded together; a text of more is decoded alone.
DECODED_TOKENS = 1 << 18
MODEL = "piece_bpe_32k.model"
_SPACE = "▁"  # how pieces write a space

State = tuple[int, int]  # where the piece at a boundary starts and ends, relative to it
CLEAN: State = (0, 0)  # no piece crosses, and none constrains what follows


class Pieces:
    """A BPE model file and what it says about texts."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = self.model.get_piece_size()
        self.ids = {self.model.id_to_piece(i).replace(_SPACE, " "): i for i in range(n) if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))}
        self.longest = max(map(len, self.ids))
        shown = [self._shown(i) for i in range(n)]
        self.bytes = np.frombuffer(b"".join(shown), np.uint8)
        self.offsets = np.cumsum([0, *map(len, shown)])
        self.line_break = self.model.encode("\n")[-1]
        self.pairs: dict[tuple[str, str], bool] = {}
        for piece in self.ids:
            if " " in piece.lstrip(" ") or len(piece) > 1 and any(c not in self.ids for c in piece):
                raise ValueError(f"this model has a piece over a word's start or of unknown characters: {piece!r}")

    def _shown(self, i: int) -> bytes:
        """What the piece ``i`` stands for in a decoded text."""
        if self.model.is_byte(i):
            return bytes([int(self.model.id_to_piece(i)[3:5], 16)])
        if self.model.is_control(i):
            return b""
        return self.model.id_to_piece(i).replace(_SPACE, " ").encode() if not self.model.is_unknown(i) else b" \xe2\x81\x87 "

    def decode(self, tokens: pa.ListArray) -> list[str | None]:
        """The texts of lists of ids, without the space that encoding puts before a text."""
        flat = tokens.flatten().to_numpy(zero_copy_only=False)
        count = (self.offsets[1:] - self.offsets[:-1])[flat]
        ends = np.append(0, np.cumsum(count))
        data = self.bytes[np.repeat(self.offsets[flat] - ends[:-1], count) + np.arange(ends[-1])].tobytes()
        at = ends[np.append(0, np.cumsum([len(x) if x.is_valid else 0 for x in tokens]))]
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") if x.is_valid else None
                for a, b, x in zip(at.tolist(), at[1:].tolist(), tokens)]

    def fragments(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts of texts without line breaks, one after the other, and where each starts.

        Joined by line breaks, which no piece contains, many take a single call.
        """
        ids = np.concatenate([np.zeros(0, np.int32)] + [
            np.array(self.model.encode("\n" + "\n".join(texts[at:at + JOINED_WORDS]))[1:], np.int32)
            for at in range(0, len(texts), JOINED_WORDS)])
        breaks = ids == self.line_break
        starts = np.flatnonzero(breaks) - np.arange(len(texts))
        return ids[~breaks], np.append(starts, len(ids) - len(texts))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of texts that start and end at cuts; each distinct word is encoded once."""
        data = [t.encode("utf-8", "replace") for t in texts]
        begins = np.cumsum([0, *map(len, data)])
        joined = b"".join(data)
        chars = np.frombuffer(joined, np.uint8)
        space, line = chars == 32, chars == 10
        new = space | line  # a word has its spaces before it, a line break stands alone
        new[1:] &= ~space[:-1] | line[1:]
        new[1:] |= line[:-1]
        new[begins[:-1][begins[:-1] < len(chars)]] = True
        at = np.append(np.flatnonzero(new), len(chars)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(joined)).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        breaks = distinct.index("\n") if "\n" in distinct else None
        ids, starts = self.fragments(["" if w == "\n" else w for w in distinct])
        if breaks is not None:
            ids = np.insert(ids, starts[breaks], self.line_break)
            starts[breaks + 1:] += 1
        used = words.indices.to_numpy()
        count = np.diff(starts)[used]
        ends = np.append(0, np.cumsum(count))
        flat = ids[np.repeat(starts[used] - ends[:-1], count) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(at, begins)].astype(np.int32)), pa.array(flat))

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay as they are when encoded together."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) > CACHED_PAIRS:
                self.pairs.clear()
            found = self.fragments([left + right])[0].tolist() == [self.ids[left], self.ids[right]]
            self.pairs[left, right] = found
        return found

    def is_cut(self, text: str, at: int) -> bool:
        """Whether no piece can reach over position ``at``."""
        if at <= 0 or at >= len(text):
            return True
        before, after = text[at - 1], text[at]
        return after == " " != before or before not in self.ids or after not in self.ids

    def states(self, text: str, at: int) -> list[State]:
        """All states that the boundary ``at`` could be in, in a fixed order."""
        if self.is_cut(text, at):
            return [CLEAN]
        return [(start - at, end - at) for start in range(max(0, at - self.longest), at)
                for end in range(at, min(len(text), start + self.longest) + 1) if text[start:end] in self.ids]

    def reach(self, text: str, origins: dict[State, int], end: int) -> tuple[dict[State, int], dict[State, State]]:
        """Pieces ``(start, end)`` reachable from ``origins`` by compatible neighbours.

        Each piece has the union of its origins' bit masks and its predecessor, which is
        unique for a single origin.  Pieces that end at ``end`` or later aren't continued.
        """
        masks, before = dict(origins), {}
        ending = defaultdict(list)
        for piece in origins:
            ending[piece[1]].append(piece)
        for at in range(min(ending), end):
            here = ending.pop(at, None)
            if not here:
                continue
            free = self.is_cut(text, at)
            for stop in range(at + 1, min(len(text), at + self.longest) + 1):
                if (new := text[at:stop]) in self.ids:
                    for piece in here:
                        if free or piece[0] == piece[1] or self.compatible(text[piece[0]:piece[1]], new):
                            if (at, stop) not in masks:
                                ending[stop].append((at, stop))
                            masks[at, stop] = masks.get((at, stop), 0) | masks[piece]
                            before[at, stop] = piece
                if self.is_cut(text, stop):
                    break
        return masks, before

    def cuts(self, text: str, start: int, end: int) -> tuple[int, int] | None:
        """The first and last cut in ``start..end``, or None without one."""
        first = next((p for p in range(start, end + 1) if self.is_cut(text, p)), None)
        return None if first is None else (first, next(p for p in range(end, start - 1, -1) if self.is_cut(text, p)))

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """Max-plus matrix from the states at ``start`` to those at ``end``."""
        ins, outs = self.states(text, start), self.states(text, end)
        pieces = {(start + a, start + b): 1 << k for k, (a, b) in enumerate(ins)}
        cuts = self.cuts(text, start, end)
        if cuts:  # everything passes through the first and the last cut
            masks, _ = self.reach(text, pieces, cuts[0])
            alive = 0
            for (_, stop), mask in masks.items():
                alive |= mask if stop == cuts[0] else 0
            pieces = {(cuts[1], cuts[1]): alive}
        masks, _ = self.reach(text, pieces, end)
        matrix = np.full((len(ins), len(outs)), -np.inf)
        for j, (a, b) in enumerate(outs):
            mask = alive if cuts and (a, b) == CLEAN else masks.get((end + a, end + b), 0)
            matrix[[k for k in range(len(ins)) if mask >> k & 1], j] = 0
        return matrix

    def trace(self, text: str, start: int, end: int, into: int, out: int) -> tuple[list[int], str, list[int]]:
        """The pieces that start in ``start..end``, given the numbers of its states.

        Returns the ids before the first cut, the text between cuts, which is still to be
        encoded, and the ids after the last cut.
        """
        def path(origin: State, goal: State) -> list[int]:
            _, before = self.reach(text, {origin: 1}, goal[1])
            found = []
            while goal != origin:
                found.append(self.ids[text[goal[0]:goal[1]]])
                goal = before[goal]
            return found[::-1]

        a, b = self.states(text, start)[into]
        origin = (start + a, start + b)
        a, b = self.states(text, end)[out]
        goal, cuts = (end + a, end + b), self.cuts(text, start, end)
        if not cuts:
            return path(origin, goal), "", []
        first, last = cuts
        head: list[int] = []
        if origin[1] < first:
            masks, _ = self.reach(text, {origin: 1}, first)
            head = path(origin, next(p for p in masks if p[1] == first))
        tail = [] if goal[0] == goal[1] else path((last, last), goal)
        return head, text[first:last], tail


@lru_cache(maxsize=2)
def load(model_file: str) -> Pieces:
    return Pieces(model_file)


def _through(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The max-plus product of two transfer matrices."""
    return (left[:, :, None] + right[None]).max(axis=1)


def scan(matrices: list[np.ndarray]) -> list[int]:
    """The state number at each boundary of a document, from its chunks' matrices."""
    prefix = [np.zeros((1, 1))]
    for matrix in matrices:
        prefix.append(_through(prefix[-1], matrix))
    states = [0]
    for before, matrix in zip(reversed(prefix[:-1]), reversed(matrices)):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def _giant_tokens(docs: DataFrame, model_file: str, chunk: int, work: Workspace) -> DataFrame:
    """``key, ids`` of each distinct text of ``docs(key, text)``, encoded in chunks."""
    margin = load(model_file).longest
    text = F.concat(F.lit(" "), F.replace(F.col("text"), F.lit(_SPACE), F.lit(" ")))
    cut = docs.dropDuplicates(["key"]).select("key", text.alias("text")).select(
        "key", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))).alias("no"))
    begin = F.greatest(F.col("no") * chunk - margin, F.lit(0))
    chunks = work.store(cut.select(
        "key", "no", (F.col("no") * chunk - begin).alias("start"),
        F.least(F.lit(chunk), F.length("text") - F.col("no") * chunk).alias("size"),
        F.substring("text", begin + 1, F.lit(chunk + 2 * margin)).alias("part")).repartition("key", "no"))

    def spans(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int]]:
        for part, start, size in zip(batch["part"], batch["start"].to_pylist(), batch["size"].to_pylist()):
            yield part.as_py(), start, start + size

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model_file)
        for batch in batches:
            found = [pieces.transfer(*span) for span in spans(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["no"], pa.array([len(m) for m in found], pa.int32()),
                 pa.array([m.ravel() for m in found], pa.list_(pa.float64()))], ["key", "no", "ins", "matrix"])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("no")
        states = scan([np.asarray(m).reshape(n, -1) for m, n in zip(rows["matrix"], rows["ins"])])
        return pd.DataFrame({"key": rows["key"], "no": rows["no"], "into": states[:-1], "out": states[1:]})

    def traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_CHARS // chunk):
                part = batch.slice(at, BATCH_CHARS // chunk)
                found = [pieces.trace(*span, into, out) for span, into, out in zip(
                    spans(part), part["into"].to_pylist(), part["out"].to_pylist())]
                inner = pieces.encode([text for _, text, _ in found])
                ids = [np.concatenate([head, x.values.to_numpy(), tail]).astype(np.int32)
                       for (head, _, tail), x in zip(found, inner)]
                yield pa.RecordBatch.from_arrays([part["key"], part["no"], pa.array(ids, pa.list_(pa.int32()))],
                                                 ["key", "no", "ids"])

    states = chunks.mapInArrow(transfers, "key string, no int, ins int, matrix array<double>") \
        .groupBy("key").applyInPandas(choose, "key string, no int, into int, out int")
    parts = chunks.join(states, ["key", "no"]).mapInArrow(traces, "key string, no int, ids array<int>")
    return parts.groupBy("key").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("no", "ids"))), lambda p: p["ids"])).alias("ids"))


def encode(docs: DataFrame, model_file: str, chunk: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with its column ``text`` replaced by ``token_ids``.

    ``model_file`` is a SentencePiece BPE model that every executor can read.  Null and
    empty texts have no tokens.  Texts of any length are encoded whole; those longer than
    ``chunk`` characters in parts by several tasks.  A ``token_ids`` column of ``docs``
    is replaced.
    """
    work = Workspace(docs.sparkSession, "pieces")
    others = [c for c in docs.columns if c.lower() not in ("text", "token_ids")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(0).alias("none")]).alias("row"), "text")
    giant = F.coalesce(F.length("text") >= chunk, F.lit(False))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load(model_file)
        for texts in batches:
            part, size = [], 0
            for text in texts:
                text = text.as_py()
                part.append(" " + text.replace(_SPACE, " ") if text else "")
                size += len(part[-1])
                if size > BATCH_CHARS:
                    yield pieces.encode(part)
                    part, size = [], 0
            yield pieces.encode(part)

    short = rows.where(~giant).select("row", F.arrow_udf(run, "array<int>")("text").alias("token_ids"))
    keyed = rows.where(giant).withColumn("key", F.sha2("text", 256))
    tokens = _giant_tokens(keyed.select("key", "text"), model_file, chunk, work)
    long = keyed.select("row", "key").join(tokens, "key").select("row", F.col("ids").alias("token_ids"))
    return short.unionByName(long).select(*[F.col(f"row.`{c}`") for c in others], "token_ids")


def _of_tokens(lists: pa.ListArray, limit: int) -> Iterator[pa.ListArray]:
    """Runs of ``lists`` that hold at most ``limit`` tokens together, or a single longer list."""
    ends, at = lists.offsets.to_numpy(), 0
    while at < len(lists):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield lists.slice(at, stop - at)
        at = stop


def decode(tokens: DataFrame, model_file: str) -> DataFrame:
    """``tokens`` with a column ``text`` decoded from ``token_ids``; null ids give a null text."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load(model_file)
        for ids in batches:
            for part in _of_tokens(ids, DECODED_TOKENS):
                yield pa.array(pieces.decode(part), pa.string())

    name = free_name(tokens.drop("text"), "text")
    return tokens.withColumn(name, F.arrow_udf(run, "string")("token_ids"))


def default_model() -> str:
    """The BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def checked_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``text`` replaced by ``token_ids`` and ``round_trip``.

    ``round_trip`` tells whether the tokens decode to the same text (null counts as empty);
    it is false only for texts that hold the character which the model uses for a space.
    Columns of ``docs`` with these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "token_ids", "round_trip")]
    own = free_name(docs, "text_key")
    coded = encode(docs.select(*kept, "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias(own)), model_file)
    return decode(coded, model_file).select(*kept, "token_ids", (F.xxhash64("text") == F.col(own)).alias("round_trip"))


def tokenized(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids, round_trip`` of every row of ``docs(doc_id, text)``."""
    return checked_tokens(docs.select("doc_id", "text"), model_file or default_model()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    return tokenized(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
