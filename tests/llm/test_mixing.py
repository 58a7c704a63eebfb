"""Source mixing: targets against plain arithmetic, words against targets, unequal odds."""

from __future__ import annotations

import random

from eventide.llm import mixing

DOCS = "doc_id long, text string, source string, taken int"


def _targets(sizes: dict) -> dict:
    """Share all words by weight 1, 2, 3 in turn; stop at 3 times a size; share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    stopped: dict = {}
    while True:
        free = [s for s in names if s not in stopped]
        rest = sum(sizes.values()) - sum(stopped.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return stopped | share
        stopped |= {s: 3 * sizes[s] for s in over}


def test_words_meet_the_targets(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(["w"] * rnd.choice([1, 2, 5, 9, 30, 400])), rnd.choice(["a", "b", "c", "d", "é", None]), 1)
            for i in range(900)]
    rows += [(1000, "one two", "small", 1), (1001, None, "a", 1), (1002, "", "empty", 1), (1003, " ".join(["w"] * 9000), "b", 1)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    source, sizes, taken = {r[0]: r[2] for r in rows}, {}, {}
    for r in got:
        assert r.size == len((next(x[1] for x in rows if x[0] == r.doc_id) or "").split())
        assert 0 <= r.taken <= 3 * r.size
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    want = _targets(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and abs(r.target - want[source[r.doc_id]]) < 1e-6
    # A gap of a few words may have no document that fits it.
    assert {s: abs(taken[s] - want[s]) for s in sizes if abs(taken[s] - want[s]) > 3} == {}
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_long_documents_are_less_likely(spark):
    rows = [(i, " ".join(["w"] * (1 if i % 2 else 16)), "a" if i < 4000 else "b", 1) for i in range(8000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS), weights=(1, 3)).collect()
    shares = {size: sum(r.copies for r in got if r.doc_id < 4000 and r.size == size) / 2000 for size in (1, 16)}
    # Half of the words are wanted; odds differ by the square root of the size.
    odds = {k: v / (1 - v) for k, v in shares.items()}
    assert 3 < odds[1] / odds[16] < 5.3


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
