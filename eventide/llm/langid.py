"""Language identification by averaged hashed subword embeddings with a linear softmax.

A text is the average of the embeddings of its byte n-grams, hashed to a fixed number of
buckets; a linear layer and a softmax give a probability per language.  Embeddings and
layer are trained together by stochastic gradient descent on a bounded sample of labelled
texts.  A part of the sample is held back to calibrate the probabilities (temperature)
and to choose below which confidence a prediction is rejected.

Because averaging is linear, the trained embeddings and layer collapse into one table of
bucket scores, so a prediction is a sum of looked-up rows over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import free_name
from eventide.sources.tables import read_table

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 16
#: Lengths in bytes of the n-grams; a word's edge counts as a space.
GRAMS = (2, 3)
#: Labelled texts that the model is fitted on; bounds the driver's work and memory.
SAMPLE_ROWS = 2000
UNKNOWN = "und"
_WORDS = re.compile(r"[^\W\d_]+")
#: Every byte but a-z and those of non-ASCII letters becomes a space.
_TO_SPACE = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; numerals such as ² or ½ are none."""
    return any(any(map(str.isalpha, found.group())) for found in _WORDS.finditer(text))


class Model(NamedTuple):
    languages: list[str]
    table: np.ndarray  # a row of scores for each bucket
    bias: np.ndarray
    temperature: float
    reject_below: float


def gram_buckets(text: str) -> np.ndarray:
    """Bucket of every n-gram of the lower-cased text; digits and punctuation act as spaces."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_TO_SPACE) + b" ", np.uint8)
    data = data.astype(np.uint32)
    rolled, found = data, []
    for n in range(2, max(GRAMS) + 1):  # each n-gram's hash grows from the next shorter one
        rolled = rolled[:-1] * np.uint32(0x01000193) + data[n - 1:]
        if n in GRAMS:
            found.append((rolled * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)).astype(np.intp))
    return np.concatenate(found)


def scores(model: Model, text: str) -> np.ndarray:
    """Uncalibrated scores of a text for each language."""
    counts = np.bincount(gram_buckets(text), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return counts[used] @ model.table[used] / max(1, counts.sum()) + model.bias


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def gram_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text uses and the share of its n-grams in each."""
    used, counts = np.unique(gram_buckets(text), return_counts=True)
    return used, (counts / max(1, counts.sum())).astype(np.float32)


def train(shares: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 10,
          rate: float = 20.0, batch: int = 32, seed: int = 7) -> Model:
    """Fit a model on texts given as ``gram_shares``; every tenth is held back for calibration.

    Without any labelled text the model knows no language and rejects everything.
    """
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    order = rng.permutation(len(shares))
    held, fit = (order[::10], np.setdiff1d(order, order[::10])) if len(order) >= 50 else (order, order)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = epochs * -(-len(fit) // batch), 0
    for _ in range(epochs):
        fit = rng.permutation(fit)
        for at in range(0, len(fit), batch):
            part, lr = fit[at:at + batch], np.float32(rate * (1 - step / steps))
            step += 1
            grams = np.zeros((len(part), BUCKETS), np.float32)
            for row, i in enumerate(part):
                grams[row, shares[i][0]] = shares[i][1]
            text = grams @ embed
            error = softmax(text @ layer + bias)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            back = error @ layer.T
            layer -= lr * np.float32(0.1) * text.T @ error
            bias -= lr * np.float32(0.01) * error.sum(axis=0)
            embed -= lr * grams.T @ back
    table = embed @ layer
    raw = np.stack([w @ table[u] + bias for u, w in (shares[i] for i in held)])
    return Model(languages, table, bias, *calibrate(raw, target[held]))


def calibrate(raw: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """The temperature of least held-back loss, and the confidence to reject below.

    The limit is the lowest confidence at which predictions are right more often than
    wrong, so that texts of a known language pass even when they are short.
    """
    grid = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(raw / t)[np.arange(len(target)), target] + 1e-12).mean() for t in grid]
    temperature = float(grid[int(np.argmin(losses))])
    sure = softmax(raw / temperature)
    top, right = sure.max(axis=1), sure.argmax(axis=1) == target
    order = np.argsort(top)
    # Of the least confident predictions, reject the longest run that is mostly wrong.
    wrong = np.flatnonzero(np.cumsum(np.where(right[order], 1, -1)) < 0)
    return temperature, float(np.nextafter(top[order[wrong[-1]]], 2)) if len(wrong) else 0.0


def sample_shares(sample: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``gram_shares`` of each row of ``sample(used, share)``, as views of its own buffers."""
    return [(u.values.to_numpy(), w.values.to_numpy()) for u, w in zip(sample["used"], sample["share"])]


def fit_model(docs: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Model:
    """Train on at most ``rows`` labelled texts of ``docs(doc_id, text, lang)``.

    The sample is the same in every run: the rows with the smallest hash.  ``usable``
    restricts it.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if usable is not None:
        labelled = labelled.where(usable)
    hashed = labelled.select(F.xxhash64(F.lit(3), "doc_id", "text").alias("order"), "text", "lang")
    last = hashed.select("order").orderBy("order").limit(rows).agg(F.max("order")).first()[0]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_shares(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["order"], batch["lang"], pa.array([u for u, _ in found], pa.list_(pa.int32())),
                 pa.array([w for _, w in found], pa.list_(pa.float32()))], ["order", "lang", "used", "share"])

    # Only the n-gram counts of whole texts reach the driver, of bounded size each.
    sample = hashed.where(F.col("order") <= F.lit(last)).mapInArrow(
        features, "order long, lang string, used array<int>, share array<float>").toArrow() \
        .sort_by([("order", "ascending"), ("lang", "ascending")])[:rows]
    return train(sample_shares(sample), sample["lang"].to_pylist())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs`` from the whole ``text``.

    Null texts and texts without a letter are ``und`` with score 0 and rejected.  Other
    texts always get a known language; ``score`` is its calibrated probability, and
    ``rejected`` says that it is too low to rely on.  Columns of ``docs`` with these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            names, sure = [], []
            for text in texts:
                text = text.as_py()
                if not known.languages or not text or not has_letter(text):
                    names.append(UNKNOWN)
                    sure.append(0.0)
                else:
                    p = softmax(scores(known, text) / known.temperature)
                    names.append(known.languages[int(p.argmax())])
                    sure.append(float(p.max()))
            low = [n == UNKNOWN or s < known.reject_below for n, s in zip(names, sure)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64()),
                                              pa.array(low, pa.bool_())], ["lang_pred", "score", "rejected"])

    predict = F.arrow_udf(run, "lang_pred string, score double, rejected boolean")
    new = ["lang_pred", "score", "rejected"]
    found = free_name(docs, "found")
    return docs.drop(*new).withColumn(found, predict("text")) \
        .select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new],
                *[F.col(f"{found}.{c}").alias(c) for c in new])


def held_out() -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = fit_model(docs, ~held_out())
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
