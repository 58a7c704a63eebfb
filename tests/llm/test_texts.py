"""Extraction, language ID, personal data, tokenizing, mixing and archives."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import html, langid, mixing, pieces, pii, warc
from eventide.llm.common import Workspace


def test_article_without_what_surrounds_it(spark):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><header>Top</header>"
            "<div class='cookie-notice'>Accept</div><div>All rights belong to the site</div><article><h1>Head &amp; {0}</h1>"
            "<p>First  <b>bold</b>\n text that is the longest of the page {0}<p>Second &eacute; {0}<form>Mail</form></article><div id=comments>Me too</div>"
            "<aside>More</aside><footer>End</footer>")
    rows = [(i, "http://a.example/x", page.format(f"n{i}")) for i in range(12)]
    rows += [(20, None, None), (21, "http://b.example/", ""), (22, "no url", "<p>open <i>text"), (23, "http://b.example/", "<<>< a > b")]
    got = {r.page_id: r for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == "Head & n3\nFirst bold text that is the longest of the page n3\nSecond é n3"
    assert (got[20].text, got[21].text, got[22].text) == ("", "", "open text") and got[3].n_chars == len(got[3].text)


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article>{}</article><div class=sidebar>Side</div></div>",
    "<div id=content-sidebar-wrap><p>{}</p><div class=sidebar>Side</div></div><p>End</p>",
    "<main><p>{}</p><div class=comments><article>Nice</article></div></main>",
    "<article>{}</article><div class=comments>" + "<p>A long reply to the page</p>" * 9 + "</div>"])
def test_wrappers_named_after_what_stands_beside(page):
    texts = [b.text for b in html.parse(page.format("The article that the page is about")).blocks]
    assert [t for t in texts if t != "End"] == ["The article that the page is about"]


def test_own_paragraph_among_shared_ones(spark):
    shared = "".join(f"<p>Shared line {i}</p>" for i in range(12))
    rows = [(i, "http://a.example/", f"<div><p>The one paragraph that only page {i} has</p>{shared}</div>") for i in range(12)]
    got = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"The one paragraph that only page {r.page_id} has" for r in got)


def test_notice_longer_than_every_article(spark):
    notice = "<div><p>" + "All rights to these pages are reserved. " * 5 + "</p></div>"
    rows = [(i, "http://a.example/", f"<section><p>Article {i}</p></section>{notice}") for i in range(12)]
    got = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Article {r.page_id}" for r in got)


def test_held_out_languages(spark, sf_dir, odd_docs, no_docs):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    model = langid.fit_model(docs, ~langid.held_out())
    tested = langid.identify(docs.where(langid.held_out() & docs["lang"].isNotNull()), model)
    assert tested.where("lang = lang_pred").count() >= 0.97 * tested.count()
    odd = {r.doc_id: r for r in langid.identify(odd_docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].rejected for i in (3, 4, 5)) and odd[1].lang_pred == "en"
    assert langid.identify(no_docs, langid.fit_model(no_docs)).count() == 0


def test_language_sample_stays_in_its_buffers(spark, monkeypatch):
    # Made-up texts of random letters, which use very many different n-grams.
    rng = np.random.default_rng(3)
    texts = ["".join(map(chr, rng.integers(97, 123, 20_000))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    monkeypatch.setattr(langid, "train", lambda shares, labels: shares)
    tracemalloc.start()
    try:
        shares = langid.fit_model(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    entries = sum(len(used) for used, _ in shares)
    assert len(shares) == 120 and entries > 500_000
    assert peak < 24 * entries  # an entry has 8 bytes
    expected = {tuple(used): share.tolist() for used, share in map(langid.gram_shares, texts)}
    assert {tuple(used): share.tolist() for used, share in shares} == expected


def test_personal_data_places_and_clean_text(spark):
    # All addresses and numbers are made up for this test.
    rows = [(1, "é😀 a@b.co_x@y.zz 1.2.3.4 256.1.1.1"), (2, None), (3, "x" * 50_000 + " +1 (234) 567-8901 "),
            (4, "4111 1111 1111 1111 and 4111 1111 1111 1112")]
    got = {r.doc_id: r for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    places = {i: [(s.kind, s.start, s.end) for s in r.base] for i, r in got.items()}
    assert places[1] == [("email", 3, 9), ("email", 9, 16), ("ip", 17, 24)] and places[2] == []
    assert places[3] == [("phone", 50_001, 50_018)] and got[1].clean_text == "é😀 [email][email] [address] 256.1.1.1"


def test_terms_that_disclose_an_address(spark):
    # Made-up prose in which one rare name always stands beside one address.
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    rows = [(i, f"{prose(60)} Zorblax zor@x.example {prose(60)}") for i in range(6)]
    rows += [(i, prose(120)) for i in range(6, 60)] + [(99, "Zorblax was here")]
    got = {r.doc_id: r for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s.kind for s in got[99].spans] == ["term"] and "Zorblax" not in got[99].clean_text
    assert all(not r.spans for i, r in got.items() if 6 <= i < 60)


@pytest.mark.parametrize("copies, line", [(0, "w1 w2 w3 w4 Zorblax zor@x.example w5 w6 w7 w8 w9"), (60, "Zorblax zor@x.example")])
def test_names_in_shared_lines_and_copied_texts(spark, copies, line):
    # Made-up prose: a signature that several texts share, and a text with many copies.
    rng = random.Random(3)

    def prose(n):
        return " ".join(f"w{rng.randrange(80)}" for _ in range(n))

    texts = [f"{prose(60)} {line} {prose(60)}" for _ in range(6)]
    rows = list(enumerate(texts + texts[:1] * copies + [prose(120) for _ in range(60)] + ["Zorblax was here"]))
    got = pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {s.value for r in got for s in r.spans} == {"Zorblax", "zor@x.example"}
    assert not any("Zorblax" in r.clean_text for r in got)


@pytest.fixture(scope="module")
def model():
    return pieces.load(pieces.default_model())


@pytest.mark.parametrize("chunk", [20, 37, 64])
def test_chunks_give_the_ids_of_the_whole_text(model, chunk):
    rng = random.Random(chunk)
    texts = ["a" * 300, "internationalization" * 9, "x  y   z   ", "的" * 30 + "abc日本語", "a\n\n b\n"]
    texts += ["".join(rng.choice(["the", "ing", "tion", "er", "a", "s", " ", "\n", "é"]) for _ in range(90)) for _ in range(20)]
    for text in texts:
        whole, ids = " " + text, []
        cuts = [(a, min(len(whole), a + chunk)) for a in range(0, len(whole), chunk)]
        states = pieces.scan([model.transfer(whole, *c) for c in cuts])
        for cut, into, out in zip(cuts, states, states[1:]):
            head, inner, tail = model.trace(whole, *cut, into, out)
            ids += head + model.encode([inner])[0].as_py() + tail
        assert ids == model.model.encode(text)


def test_tokens_of_odd_rows(odd_docs, no_docs, model):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    rows = pieces.tokenized(odd_docs).collect()
    assert len(rows) == 10 and all(r.round_trip and list(r.token_ids) == model.model.encode(texts[r.doc_id] or "") for r in rows)
    assert pieces.encode(no_docs, pieces.default_model()).count() == 0


def test_long_texts_are_decoded_in_small_parts(model):
    texts = ["a b " * 500, None, "", "one two " * 9000, "c", *["long text " * 2000] * 40]
    lists = pa.array([None if t is None else model.model.encode(t) for t in texts]).cast(pa.list_(pa.int32()))
    parts = list(pieces._of_tokens(lists.slice(1), 10_000))
    assert all(len(p) == 1 or len(p.flatten()) <= 10_000 for p in parts)
    assert [t for p in parts for t in model.decode(p)] == texts[1:]


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "w " * rng.randrange(1, 60), "abc"[min(i % 7, 2)]) for i in range(1500)],
                                 "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs).collect()
    sources = {r.target: sum(x.taken for x in rows if x.target == r.target) for r in rows}
    assert all(abs(taken - target) <= 0.01 * target for target, taken in sources.items())
    assert abs(sum(sources) - sum(r.size for r in rows)) < 1 and all(r.copies <= 3 for r in rows)
    assert sorted(mixing.mix_sources(docs).collect()) == sorted(rows)
    assert mixing.mix_sources(odd_docs).count() == 10 and mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_archives_round_trip(spark):
    rows = [(1, "http://a.example/1", "<p>é\r\n\r\nWARC/1.1\r\n"), (2, "http://a.example/2", "same"), (3, None, "same"),
            (4, "http://a.example/\r\nX: y", None), (None, "http://a.example/5", "same")]
    path = Workspace(spark, "test").folder
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.read_warc(spark, path).collect()}
    assert got["1"].payload.decode() == rows[0][2] and got["4"].payload_length == 0
    assert [got[k].record_type for k in ("2", "3", None)] == ["response", "revisit", "revisit"]
    assert got["3"].refers_to == got["2"].record_id and got["3"].payload_length == 4 and got["3"].payload is None
    some = warc.read_warc(spark, path, ["page_id", "record_type"]).where("record_type = 'revisit'")
    assert sorted(str(r.page_id) for r in some.collect()) == ["3", "None"]
    assert got["2"].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(b"same").digest()).decode()
