"""Text quality by a sparse ensemble of rules over simple statistics.

Small decision trees are boosted on a bounded sample of labelled texts.  Every path from a
root to a node is a rule, a conjunction such as "few distinct words and no full stops".  A
logistic regression with a lasso penalty then weighs the rules and drops most of them.  What
is left is a readable model, which compiles into one Spark column: scoring is a plain
projection that any task can repeat.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import free_name
from eventide.sources.tables import read_table

#: Labelled texts that a model is fitted on; bounds the driver's work and memory.
SAMPLE_ROWS = 8000
TREES = 30
LEVELS = 3
#: Rows that a node needs on both sides of a split.
LEAST_ROWS = 10
#: Values of a statistic that are tried as thresholds.
THRESHOLDS = 32


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float


class Model(NamedTuple):
    """Weights of the rules that the lasso kept, and the score's log-odds without any."""

    bias: float
    rules: list[tuple[tuple[Condition, ...], float]]


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at, computed from a whole text; spaces and line feeds part words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.split(text, "\n")
    words = F.length(text) - F.length(F.replace(F.replace(text, F.lit(" ")), F.lit("\n"))) + 1

    def per_word(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / words

    return {
        "log_words": F.log(words),
        "word_length": F.length(text) / words,
        "capitals_per_word": per_word(r"\p{Lu}\p{Lu}"),
        "digits_per_word": per_word("[0-9]"),
        "symbols_per_word": per_word(r"[^\p{L}\p{N}\s.,;:!?'\"()-]++"),
        "calls_per_word": per_word("[!?]"),
        "stops_per_word": per_word(r"\.(?!\S)"),
        "signs_as_words": per_word(r"\s[^\p{L}\p{N}\s]++(?!\S)"),
        "repeats_per_word": per_word(r"\s(\S++)(?=\s\1(?!\S))"),
        "distinct_words": F.size(F.array_distinct(F.split(F.lower(text), " "))) / words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


def holds(rule: tuple[Condition, ...], values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), bool)
    for name, above, threshold in rule:
        out &= (values[name] > threshold) == above
    return out


def _split(values: dict[str, np.ndarray], cuts: dict[str, np.ndarray], rows: np.ndarray, slope: np.ndarray,
           curve: np.ndarray, names: list[str]) -> Condition | None:
    """The condition that lowers the loss of ``rows`` most, if any does."""
    best, found = 1e-6, None
    for name in names:
        code = np.searchsorted(cuts[name], values[name][rows])  # how many cuts lie below the value
        size = len(cuts[name]) + 1
        g, h, n = (np.bincount(code, w, size)[:-1].cumsum() for w in (slope[rows], curve[rows], np.ones(len(rows))))
        total_g, total_h = slope[rows].sum(), curve[rows].sum()
        gain = g ** 2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g ** 2 / (total_h + 1)
        gain[(n < LEAST_ROWS) | (len(rows) - n < LEAST_ROWS)] = 0
        if len(gain) and gain.max() > best:
            best, found = gain.max(), Condition(name, True, float(cuts[name][gain.argmax()]))
    return found


def tree_rules(values: dict[str, np.ndarray], labels: np.ndarray, seed: int = 7) -> list[tuple[Condition, ...]]:
    """The paths of boosted trees as rules; each tree sees half of the rows and statistics."""
    rng = np.random.default_rng(seed)
    cuts = {k: np.unique(np.quantile(v, np.linspace(0, 1, THRESHOLDS + 2)[1:-1], method="lower"))
            for k, v in values.items()}
    score, rules = np.zeros(len(labels)), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        names = [k for k, i in zip(values, rng.permutation(len(values))) if 2 * i <= len(values)]
        sample = np.flatnonzero(rng.random(len(labels)) < 0.5)
        paths: list[tuple[Condition, ...]] = [()]
        for _ in range(LEVELS):
            grown = []
            for path in paths:
                rows = sample[holds(path, {k: v[sample] for k, v in values.items()})]
                cut = _split(values, cuts, rows, slope, curve, names) if len(rows) else None
                if cut:
                    grown += [(*path, cut), (*path, cut._replace(above=False))]
                elif path:
                    score[holds(path, values)] += 0.3 * slope[rows].sum() / (curve[rows].sum() + 1)
            rules += grown
            paths = grown
        for path in paths:
            rows = holds(path, values)
            score[rows] += 0.3 * slope[rows].sum() / (curve[rows].sum() + 1)
    return rules


def lasso(x: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 300) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic regression with an L1 penalty, by accelerated proximal steps."""
    weights = ahead = np.zeros(x.shape[1] + 1)
    x = np.hstack([x, np.ones((len(x), 1))])
    vector = np.ones(x.shape[1])
    for _ in range(20):  # largest curvature, which sets the step
        vector = x.T @ (x @ vector)
        vector /= np.linalg.norm(vector)
    rate = 4 * len(x) / (1.05 * np.linalg.norm(x @ vector) ** 2)
    pace = 1.0
    for _ in range(steps):
        moved = ahead + rate * (x.T @ (labels - 1 / (1 + np.exp(-(x @ ahead))))) / len(x)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * penalty, 0)
        pace, before = (1 + math.sqrt(1 + 4 * pace ** 2)) / 2, pace
        ahead = moved + (before - 1) / pace * (moved - weights)
        weights = moved
    return float(weights[-1]), weights[:-1]


def train(values: dict[str, np.ndarray], labels: np.ndarray) -> Model:
    """Rules and weights for ``labels`` of 0 and 1; every fifth row is held back to set the penalty.

    Labels of one kind only give their smoothed share as every score.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    rules = tree_rules(values, labels) if 0 < labels.sum() < len(labels) else []
    if not rules:
        return Model(math.log(share / (1 - share)), [])
    active = np.stack([holds(r, values) for r in rules], axis=1)
    _, first = np.unique(active, axis=1, return_index=True)
    rules, x = [rules[i] for i in np.sort(first)], active[:, np.sort(first)].astype(np.float64)
    held = np.arange(len(labels)) % 5 == 0
    penalties, losses = np.geomspace(3e-2, 3e-4, 5), []
    for penalty in penalties:
        bias, weights = lasso(x[~held], labels[~held], penalty)
        odds = np.where(labels[held] == 1, 1, -1) * (x[held] @ weights + bias)
        losses.append(np.logaddexp(0, -odds))
    mean = np.mean(losses, axis=1)
    best = losses[mean.argmin()]
    # The sparsest model whose loss can't be told from the least one.
    fits = mean <= best.mean() + best.std() / math.sqrt(len(best))
    bias, weights = lasso(x, labels, penalties[fits.argmax()])
    return Model(bias, [(rules[i], float(weights[i])) for i in np.flatnonzero(np.abs(weights) > 1e-3)])


def fit_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Model:
    """Train on at most ``rows`` of ``labels(doc_id, quality)`` with the texts of ``docs(doc_id, text)``.

    The sample is the same in every run: the labels with the smallest hash.  ``usable``
    restricts it.  Labels other than 0 and 1, or without a document, teach nothing.
    """
    labelled = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        labelled = labelled.where(usable)
    chosen = labelled.select(F.col("doc_id").alias("of"), "quality", F.xxhash64(F.lit(3), "doc_id").alias("place")) \
        .orderBy("place", "quality").limit(rows)
    found = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))
    # Only numbers reach the driver, at most `rows` of them for each statistic.
    table = found.select("place", "quality", *[c.alias(k) for k, c in statistics(F.col("text")).items()]) \
        .toPandas().sort_values(["place", "quality"], kind="stable")
    names = list(table.columns[2:])
    return train({k: table[k].to_numpy(np.float64) for k in names}, table["quality"].to_numpy(np.float64))


def compiled(model: Model, values: dict[str, Column]) -> Column:
    """The model's score as a column over columns with the :func:`statistics`."""
    odds = F.lit(model.bias)
    for rule, weight in model.rules:
        test = F.lit(True)
        for name, above, threshold in rule:
            test = test & ((values[name] > threshold) if above else (values[name] <= threshold))
        odds = odds + F.when(test, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def scored(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the probability that its whole ``text`` is good; null counts as empty.

    An existing ``column`` is replaced; all others are returned unchanged.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != column.lower()]
    values = statistics(F.col("text"))
    names = {k: free_name(docs, k) for k in values}
    return docs.select("*", *[c.alias(names[k]) for k, c in values.items()]).select(
        *kept, compiled(model, {k: F.col(n) for k, n in names.items()}).alias(column))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels not held out; 0.3 or more passes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = fit_model(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality"]), ~held_out())
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= 0.3).cast("int").alias("predicted"))
