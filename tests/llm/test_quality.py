"""The rule ensemble: held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import quality


def _texts(n: int) -> list[tuple[int, str, int]]:
    """Made-up texts: sentences are good; repeated, shouted or cut-up words are bad."""
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(rnd.randint(20, 60))]
        bad = i % 3 == 0
        if bad:
            words = [[words[0]] * len(words), [w.upper() + "!!" for w in words],
                     [x for w in words for x in (w, "|")]][i // 3 % 3]
        rows.append((i, " ".join(words) + ".", int(not bad)))
    return rows


def test_held_out_texts_are_judged_rightly(spark):
    rows = _texts(1200)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (7, None), (99999, 0)],
                                   "doc_id long, quality int")
    model = quality.fit_model(docs, labels, ~quality.held_out())
    judged = quality.scored(docs, model).join(labels, "doc_id").where(quality.held_out() & F.col("quality").isNotNull())
    right = judged.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert model.rules and right > 0.97


def test_compiled_score_equals_the_rules(spark):
    rows = _texts(90)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    values = docs.select(*[c.alias(k) for k, c in quality.statistics(F.col("text")).items()]).toPandas()
    rule = (quality.Condition("repeats_per_word", False, 0.5), quality.Condition("log_words", True, 3.0))
    model = quality.Model(-0.5, [(rule, 2.0), (rule[:1], -1.0)])
    arrays = {k: values[k].to_numpy(float) for k in values}
    odds = -0.5 + 2.0 * quality.holds(rule, arrays) - quality.holds(rule[:1], arrays)
    got = [r.score for r in quality.scored(docs, model).collect()]
    assert np.allclose(got, 1 / (1 + np.exp(-odds)))


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_model(odd_docs, labels)
    docs = odd_docs.withColumn("log_words", F.lit("x")).withColumn("Score", F.lit("old"))
    rows = quality.scored(docs, model).collect()
    assert len(rows) == 10 and all(r.score == 0.5 and r.log_words == "x" for r in rows)
    assert quality.scored(no_docs, model).count() == 0
    one_kind = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "doc_id long, quality int")
    model = quality.fit_model(odd_docs, one_kind)
    assert not model.rules and np.isclose(model.bias, np.log(4))
