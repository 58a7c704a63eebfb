"""The corpus pipeline's stages one after another on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest


@pytest.fixture(autouse=True)
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer models")


def _run(spark, docs):
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, "")
        seen[name] = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    return docs, list(seen.values())


def test_stages_keep_what_they_should(spark):
    # Made-up sentences in two languages, with an exact copy, a near copy and texts without letters.
    english = [f"the cat number {i} sat on the old mat and looked at the {w} moon" for i, w in
               enumerate("red blue green white black yellow".split())]
    german = [f"der Hund Nummer {i} lag auf dem alten Sofa und sah den {w} Mond" for i, w in
              enumerate("roten blauen hellen weissen runden gelben".split())]
    texts = [(t, "en") for t in english] + [(t, "de") for t in german]
    texts += [(english[0].upper(), "en"), ("123 456", None), (None, "en"), ("", None)]
    rows = [(i, t, lang, "s", len(t or ""), "x") for i, (t, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, text_key string")
    result, counts = _run(spark, docs)
    assert counts[:2] == [13, 12]
    assert all(r.round_trip and len(r.token_ids) and r.text_key == "x" for r in result.collect())


def test_empty_table(spark, no_docs):
    result, counts = _run(spark, no_docs)
    assert counts == [0] * 5 and "token_ids" in result.columns
