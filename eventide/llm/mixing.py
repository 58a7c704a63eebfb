"""Mixing sources to target weights with Pareto order sampling.

Each source has a target number of words.  Per word of a source, the mix wants
``target / source size`` copies: the whole part is certain for every document, and the
rest is drawn as one more copy of some documents.  Their inclusion probabilities are unequal:
long documents are less likely than short ones, so that no source lives on a few long texts,
and the expected words of all sum up to what is wanted.  Documents are ranked by their random
odds divided by their inclusion odds (Pareto order sampling) and taken from the front until
the next one doesn't fit, which gives samples of a fixed size in words.  What then still
lacks is made up by the documents that fit it best.

The cut is found from sums over slices of the rank order, so that no task ever holds or
sorts a whole source.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.common import WORD, Workspace, free_name
from eventide.sources.tables import read_table

#: Slices of a source's rank order; only one of them is sorted.
SLICES = 4096
#: Times that documents are taken by rank; after the first, those that fit into the gap left
#: before a long one.
ROUNDS = 3
#: Documents per source that are then added because they fit the last gap best.
FILLS = 3
#: Sizes that share an inclusion probability when it is balanced, per doubling of the size.
BANDS = 4


def word_count(text: str = "text") -> Column:
    """Words of a text, a null text having none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   most_copies: int = 3) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the sum of
    all sizes.  A target stops at ``most_copies`` times its source's size; what is over is
    shared again by weight until no target is above.  Sorted by limit per weight, the
    sources that stop are the first ones, so one running sum finds them.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = per_source.withColumn("weight", weight).withColumn(
        "most", F.col("source_size").cast("double") * most_copies)
    ranked = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, here_on = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(here_on)
    stops = limited.withColumn("level", level).withColumn("stops", F.col("most") <= F.col("weight") * F.col("level"))
    shared = F.max(F.when(~F.col("stops"), F.col("level"))).over(Window.partitionBy())
    # The first source that does not stop has the highest level of those, and sets it for all of them.
    return stops.withColumn("shared", shared).select(
        "source", "source_size",
        F.when(F.col("stops"), F.col("most")).otherwise(F.col("weight") * F.col("shared")).alias("target"))


def balanced_odds(bands: pd.DataFrame) -> float:
    """The factor for which a source's documents are expected to give the ``wanted`` words.

    ``bands`` has the ``words`` and the ``lean`` (relative inclusion odds) of documents of
    similar size, less than a hundred rows.
    """
    low, high = -60.0, 60.0
    for _ in range(60):
        factor = (low + high) / 2
        odds = np.exp(factor) * bands["lean"]
        low, high = (factor, high) if (bands["words"] * odds / (1 + odds)).sum() < bands["wanted"].iloc[0] else (low, factor)
    return float(np.exp(high))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3,
                chance: Column | None = None, seed: int = 11) -> DataFrame:
    """How many words the mix takes of every row of ``docs(doc_id, text, source)``.

    Returns one row per row: ``doc_id``, ``text_key`` (a hash of the text), ``size`` (words),
    ``source_size``, ``target`` (of the source), ``copies`` and ``taken = size * copies``.
    No row is taken more than ``most_copies`` times.  ``chance`` is an optional positive
    column of ``docs`` that scales a document's odds of a further copy, for example by
    quality; null counts as 1.

    Null texts have size 0; a null source is a source like any other.  Documents without
    words only get their source's certain copies.  The choice depends only on ``doc_id``,
    text and ``seed``, so reruns agree; exactly repeated rows share their luck.  A source
    misses its target only by what none of its documents can bring nearer.
    """
    work = Workspace(docs.sparkSession, "mixing")
    luck = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = work.store(docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("source").cast("string").alias("source"),
        word_count().alias("size"), (luck / (1 - luck)).alias("odds"),
        (F.lit(1.0) if chance is None else F.coalesce(chance.cast("double"), F.lit(1.0))).alias("chance")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = work.store(source_targets(rows, weights, most_copies)
                         .withColumn("whole", F.floor(ratio + 1e-12))
                         .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")))
    goals = targets.where("wanted >= 1").select(
        F.col("source").alias("goal"), "wanted", (most_copies - F.col("whole")).alias("left"))
    # Twice the length, 0.7 times the odds.
    lean = F.col("chance") / F.sqrt("size")
    open_ = rows.where("size > 0").withColumn("lean", lean).join(
        F.broadcast(goals), F.col("source").eqNullSafe(F.col("goal")))
    bands = open_.groupBy("source", "wanted", F.round(F.log2("lean") * BANDS).alias("band")).agg(
        F.sum("size").alias("words"), F.avg("lean").alias("lean"))
    factors = work.store(bands.groupBy("source").applyInPandas(
        lambda rows: pd.DataFrame({"of": rows["source"].iloc[:1], "factor": [balanced_odds(rows)]}), "of string, factor double"))
    # Random odds over inclusion odds.
    rank = F.col("odds") / (F.col("lean") * F.col("factor"))
    rest = open_.join(F.broadcast(factors), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "doc_id", "text_key", "size", "wanted", "left", rank.alias("rank"),
        F.floor(rank / (1 + rank) * SLICES).alias("slice"))
    chosen = []
    for turn in range(ROUNDS):
        dealt = work.store(_from_the_front(rest, work))
        chosen.append(dealt.where("inside").select(
            F.col("doc_id").alias("more_id"), F.col("text_key").alias("more_key"), F.lit(turn).alias("turn")))
        rest = dealt.withColumn("left", F.col("left") - F.col("inside").cast("int")).where("left > 0 AND size <= gap") \
            .withColumn("wanted", F.col("gap")).drop("inside", "gap")
    more = reduce(DataFrame.unionByName, chosen).distinct().groupBy("more_id", "more_key").agg(F.count("*").alias("more"))
    copies = F.col("whole") + F.coalesce("more", F.lit(0))
    taken = work.store(rows.join(F.broadcast(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
                       .join(more, F.col("doc_id").eqNullSafe(F.col("more_id")) & (F.col("text_key") == F.col("more_key")), "left")
                       .select("doc_id", "text_key", "source", "size", "source_size", "target", copies.alias("copies")))
    fills = _best_fits(taken, most_copies, work)
    copies = F.col("copies") + F.when(F.col("fill_key").isNotNull(), 1).otherwise(0)
    return taken.join(F.broadcast(fills), F.col("doc_id").eqNullSafe(F.col("fill_id")) & (F.col("text_key") == F.col("fill_key")), "left") \
        .select("doc_id", "text_key", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def _best_fits(taken: DataFrame, most_copies: int, work: Workspace) -> DataFrame:
    """Up to ``FILLS`` documents per source, each bringing its words nearest to the target.

    Returns ``fill_id`` and ``fill_key``.  A round is one minimum per source.
    """
    gaps = work.store(taken.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")))
    fits, rounds = None, []
    for n in range(1, FILLS + 1):
        free = taken.where((F.col("size") > 0) & (F.col("copies") < most_copies))
        if fits is not None:
            free = free.join(F.broadcast(fits), F.col("doc_id").eqNullSafe(F.col("fill_id")) & (F.col("text_key") == F.col("fill_key")), "left_anti")
        near = free.join(F.broadcast(gaps.select(F.col("source").alias("of"), "gap")), F.col("source").eqNullSafe(F.col("of"))) \
            .withColumn("off", F.abs(F.col("gap") - F.col("size"))).where(F.col("off") < F.col("gap"))
        best = work.store(near.groupBy("source").agg(F.min(F.struct("off", "text_key", "doc_id", "size", "gap")).alias("b")))
        if best.isEmpty():
            break
        rounds.append(best.select(F.col("b.doc_id").alias("fill_id"), F.col("b.text_key").alias("fill_key")))
        fits = reduce(DataFrame.unionByName, rounds)
        gaps = best.select("source", (F.col("b.gap") - F.col("b.size")).alias("gap"))
    return taken.select(F.col("doc_id").alias("fill_id"), F.col("text_key").alias("fill_key")).limit(0) if fits is None else fits


def _from_the_front(ranked: DataFrame, work: Workspace) -> DataFrame:
    """Take each source's documents by rank up to ``wanted`` words.

    Adds ``inside`` (taken) and ``gap`` (the words that then still lack, too few for the
    next document).  Sums per slice find the slice of the cut; only that one is sorted.
    """
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cuts = work.store(
        ranked.groupBy("source", "wanted", "slice").agg(F.sum("size").alias("words"))
        .withColumn("got", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("got <= wanted AND got + words > wanted")
        .select(F.col("source").alias("cut"), F.col("slice").alias("cut_slice"), "got"))
    upto = Window.partitionBy("source").orderBy("rank", "doc_id", "text_key")
    border = ranked.join(cuts, F.col("source").eqNullSafe(F.col("cut")) & (F.col("slice") == F.col("cut_slice"))) \
        .withColumn("sum", F.col("got") + F.sum("size").over(upto))
    ends = work.store(border.groupBy("cut", "cut_slice", "got", "wanted").agg(
        F.max(F.when(F.col("sum") <= F.col("wanted"), F.struct("sum", "rank"))).alias("last")).select(
        "cut", "cut_slice", F.coalesce("last.rank", F.lit(-1.0)).alias("last"),
        (F.col("wanted") - F.coalesce("last.sum", "got")).alias("gap")))
    inside = (F.col("slice") < F.col("cut_slice")) | (
        (F.col("slice") == F.col("cut_slice")) & (F.col("rank") <= F.col("last")))
    # A source without a cut is taken whole.
    return ranked.join(ends, F.col("source").eqNullSafe(F.col("cut")), "left").select(
        *[ranked[c] for c in ranked.columns], F.coalesce(inside, F.lit(True)).alias("inside"), "gap")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, kept or repeated, columns unchanged."""
    own, id_, key, copies = (free_name(docs, n) for n in ("row_hash", "mix_id", "mix_key", "mix_copies"))
    taken = mix_sources(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias(id_), F.col("text_key").alias(key), F.col("copies").alias(copies)).distinct()
    joined = docs.withColumn(own, F.xxhash64("text")).join(
        taken, F.col("doc_id").eqNullSafe(F.col(id_)) & (F.col(own) == F.col(key)))
    again = F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))
    return joined.withColumn(own, again).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of all documents, sources weighing 1, 2 and 3 in turn, at most 3 copies each."""
    return mix_sources(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
