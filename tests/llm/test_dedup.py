"""Exact, near and line deduplication against brute force on small tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from eventide.llm import exact, lines, simhash, vectors
from eventide.llm.common import Workspace, components, forest
from eventide.operators.components import connected_components


def test_components_follow_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components(
        spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}, 201: 200}


def test_components_read_stored_links_twice_at_most(spark):
    work, reads = Workspace(spark, "test"), []

    def store(df):
        reads.append(str(df._jdf.queryExecution().optimizedPlan()).count("Relation ["))
        return work.store(df)

    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert {r.root for r in connected_components(links, store).collect()} == {0}
    assert len(reads) > 2 and max(reads) <= 2


def test_counting_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 1 << 54, 500) for _ in range(3)]
    parts[1][:50] = parts[0][:50]
    merged = exact.Slice.merge([exact.Slice.unpack(exact.Slice.of(p, np.ones(len(p), int)).pack()) for p in parts])
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert merged.values().tolist() == values.tolist() and merged.counts.tolist() == counts.tolist()


def test_exact_duplicates(odd_docs, no_docs):
    rows = exact.exact_duplicates(odd_docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 10
    assert (by_id[1].keep_id, by_id[1].group_size, by_id[1].kept, by_id[2].kept) == (2, 2, False, True)
    assert by_id[3].keep_id == 4 and by_id[6].group_size == 2 and by_id[None].kept
    assert by_id[2].text_sha256 == hashlib.sha256(b"the same text here").hexdigest()
    kept = exact.drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 7
    assert exact.exact_duplicates(no_docs).count() == 0


def test_exact_duplicates_keep_texts_out_of_python_workers(odd_docs, capsys):
    exact.exact_duplicates(odd_docs).explain()
    exact.drop_exact_duplicates(odd_docs).explain()
    plans = capsys.readouterr().out
    assert "LeftSemi" in plans and "MapInArrow" not in plans and "Python" not in plans


def test_only_ascii_letters_are_folded(spark):
    # Made-up texts; the Kelvin sign and the dotted I have ASCII letters as their lower case.
    texts = ["5 K", "5 k", "5 \u212a", "\u0130 A", "i\u0307 a", "\u0130 a", "\u00c9A", "\u00e9a", "a\0B", "A\0b"]
    rows = exact.exact_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {0: 1, 1: 1, 2: 2, 3: 5, 4: 4, 5: 5, 6: 6, 7: 7, 8: 9, 9: 9}
    assert all(r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode().lower()).hexdigest() for r in rows)


@pytest.mark.parametrize("radius", [0, 2, 3, 5])
def test_bit_planes_equal_popcounts(radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = np.array([b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (1 << 64) - 1
                       for b in base for _ in range(10)], np.uint64)
    low, high = np.arange(200) + 1, np.full(200, 200)
    want = {(i, j) for i in range(200) for j in range(i + 1, 200) if int(prints[i] ^ prints[j]).bit_count() <= radius}
    assert set(zip(*map(np.ndarray.tolist, simhash.close_rows(prints, low, high, radius)))) == want


def test_all_close_fingerprints_are_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)  # so that groups are cut into tiles
    rng = random.Random(3)
    base = [rng.getrandbits(62) for _ in range(5)]
    prints = sorted({b ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for b in base for _ in range(60)})
    close = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = forest(len(prints), *map(np.array, zip(*close)))
    at = {p: i for i, p in enumerate(prints)}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all((int(r.a) ^ int(r.b)).bit_count() <= 64 for r in links)
    assert forest(len(prints), np.array([at[r.a] for r in links]), np.array([at[r.b] for r in links])).tolist() == want.tolist()


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    by_id = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert by_id[3].fingerprint == "0" * 16 and by_id[4].component_id == by_id[5].component_id == 3
    assert by_id[2].component_id == 1 and not by_id[2].kept
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 6").count() == 1
    assert simhash.near_duplicates(no_docs).count() == 0


def test_repeated_lines_stay_in_the_largest_id(spark, odd_docs, no_docs):
    line = "  This line stands in every document \t"
    docs = spark.createDataFrame([(i, f"own line {i}\n{line}\n{line.upper()}\nshort") for i in range(9)], "doc_id long, text string")
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert [rows[i].n_dropped for i in range(9)] == [2] * 8 + [0]
    assert rows[0].kept_text == "own line 0\nshort" and rows[8].n_lines == 4
    got = {r.doc_id: r for r in lines.drop_repeated_lines(odd_docs).collect()}
    assert got[3].n_lines == 1 and got[3].kept_sha256 == hashlib.sha256(b"").hexdigest() and got[5].kept_text == " \t\n "
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    data = np.concatenate([c + rng.normal(size=(40, 8)) * s for c, s in zip(centres, (0, .02, .05, .1, .2, 1))]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(data)]
    bad = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, rows[0][1], None), (904, [], 0),
           (905, [1.0, None], 0), (906, [1.0, 2.0], 0)]
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.arange(240)[:, None] % 2 == np.arange(240) % 2)
    np.fill_diagonal(close, False)
    root = forest(240, *np.nonzero(close))
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(frame).collect()}
    assert got == {**{i: (int(close[i].sum()), int(root[i])) for i in range(240)}, **{r[0]: (0, r[0]) for r in bad}}
    assert vectors.near_vectors(frame.limit(0)).count() == 0
