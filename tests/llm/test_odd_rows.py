"""Nulls, empty and very long texts, repeated rows, clashing columns and empty tables. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corvid.llm import language, mixing, neighbours, packing, pages, queries, sharding, simhash, token_files, toxicity, vector_duplicates
from corvid.llm.components import connected_components

LONG = "the cat sat on the mat and the dog lay by the door " * 3000
TEXTS = [None, "", " \n\t ", "12 34 !!", "the cat sat on the mat", "the cat sat on the mat", "der Hund liegt auf der Matte", LONG, "word", "你好 世界"]
SCHEMA = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de" if t and "der" in t else "en" if t else None, None if i % 3 else "web", "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language(docs, nothing):
    model = language.fit(docs)
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["und", "und", "und", "und", "en", "en", "de"]
    assert found[0].score == 0 and found[9].lang_pred in ("en", "de")
    assert language.identify(nothing, model).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.fit(nothing)).collect()} == {"und"}


def test_a_text_in_two_languages(spark):
    english, german = "the weather was fine and they walked along the river", "das Wetter war schlecht und sie blieben lange im Haus"
    model = language.fit(spark.createDataFrame([(english, "en"), (german, "de")], "text string, lang string"))
    (found,) = language.identify(spark.createDataFrame([(1, f"{english} {english} {german}")], "doc_id long, text string"), model).collect()
    assert found.languages == ["en", "de"] and 0.5 < found.score < 0.8


def test_toxicity(spark, docs, nothing):
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))], "doc_id long, toxic int")
    for model in (toxicity.fit(docs, labels), toxicity.fit(nothing, labels)):
        found = [r.score for r in toxicity.score(docs, model).collect()]
        assert len(found) == len(TEXTS) and all(0 <= s <= 1 for s in found)
        assert toxicity.score(nothing, model).count() == 0


def test_simhash(docs, nothing):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in (0, 1, 2, 4, 5)] == [0, 0, 0, 4, 4]
    assert found[0].fingerprint == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_near_pairs_match_comparing_all(spark):
    random = np.random.default_rng(5)
    base = random.integers(-(2**63), 2**63, 40, dtype=np.int64)
    flips = [np.int64(0), np.int64(1), np.int64(-(2**63)), np.int64(3), np.int64(5 << 40), np.int64(7)]
    prints = sorted({int(b ^ f) for b in base for f in flips} | {0, -1, 1, 3})
    rows = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    found = {tuple(sorted((r.a, r.b))) for r in simhash.near_pairs(rows, 2).collect()}
    expected = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:]) if i < j and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert found == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 240)}}


def test_sharding(docs, nothing):
    found = sharding.assign_shards(docs.withColumn("slot", F.lit("own")), "doc_id", 3).collect()
    assert sorted(np.bincount([r.shard for r in found])) == [3, 3, 4]
    assert sharding.assign_shards(nothing, "doc_id", 3).count() == 0


def test_packing_keeps_to_every_limit(spark, docs, nothing):
    random = np.random.default_rng(3)
    demands = np.stack([random.integers(1, 101, 500), np.ones(500, dtype=int), random.integers(0, 60, 500)], axis=1)
    limits = np.array([100, 4, 60])
    where = packing.fill_sequences(demands, limits)
    totals = np.stack([np.bincount(where, demands[:, d]) for d in range(3)], axis=1)
    assert (totals <= limits).all() and (where >= 0).all()
    assert len(totals) < 1.15 * max(np.ceil(demands.sum(axis=0) / limits))
    assert queries.pack_texts(docs).where("doc_id = 0").first().length == 1
    assert queries.pack_texts(nothing).count() == 0


def test_token_files_round_trip(spark, nothing, tmp_path):
    random = np.random.default_rng(1)
    ids = [np.minimum(random.zipf(1.3, n), 60_000).astype("<u4").tobytes() for n in (0, 1, 1023, 1024, 1025, 5000)]
    tokens = spark.createDataFrame(list(enumerate(map(bytearray, ids))), "doc_id long, ids binary")
    for name, table in (("some", tokens), ("none", tokens.limit(0)), ("one", tokens.where("doc_id = 1"))):
        token_files.write_token_files(table, f"{tmp_path}/{name}", 60_001)
        back = {r.doc_id: bytes(r.ids) for r in token_files.read_token_files(spark, f"{tmp_path}/{name}").collect()}
        assert back == {r.doc_id: bytes(r.ids) for r in table.collect()}


def test_code_lengths_are_complete_and_limited():
    counts = np.array([2**i for i in range(30)] + [0])
    lengths = token_files.code_lengths(counts, 12)
    assert lengths.max() == 12 and lengths[-1] == 0
    assert sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>One  two<br>three<p>Four</article>"
    html = f"<html><head><title>t</title></head><body><nav>menu</nav><div class='cookie-notice'>notice</div>{article}<div id=comments><p>first!</p></div><footer>f</footer>"
    rows = [(1, "http://a.b/1", html), (2, "http://a.b/2", html.replace("Four", "4 < 5")), (3, None, None), (4, "", "no markup"), (5, "http://a.b/3", "<script>x")]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nOne two three\nFour", 2: "A & B\nOne two three\n4 < 5", 3: "", 4: "no markup", 5: ""}


WRAPPED_PAGES = [
    "<body class='has-sidebar'>{}</body>",
    "<body class='page-{n} has-sidebar'><div id=page class='layout right-sidebar'>{}</div></body>",
    "<body><a href='#page'>Skip</a><div id=page class='layout right-sidebar'>{}</div></body>",
    "<body><form action='/'>{}</form></body>",
    "<body><div class='with-sidebar'><form action='/'>{}</form></div></body>",
]


def test_pages_in_wrappers_named_after_what_is_around_articles(spark):
    around = "<header>Site</header><nav>menu</nav>{}<div class=sidebar><p>more to read</div><div id=comments><p>first!</div><footer>f</footer>"
    rows, expected = [], {}
    for host, page in enumerate(WRAPPED_PAGES * 2):
        article = "<article><h1>Title</h1><p>{}</article>" if host < len(WRAPPED_PAGES) else "<div class=text><h1>Title</h1><p>{}</div>"
        for n in range(3):
            text = f"Text number {n}" + " with many words" * 20
            html = page.replace("{n}", str(n)).format(around.format(article.format(text)))
            expected[len(rows)] = f"Title\n{text}"
            rows.append((len(rows), f"http://host{host}/{n}", f"<html>{html}</html>"))
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.removeprefix("Skip\n") for r in found} == expected


VECTORS = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (3, [2.0, 0.01], "a"), (4, [0.0, 1.0], "a"), (5, [1.0, 0.0], "b"), (6, [0.0, 0.0], "a"), (7, None, "a"), (8, [1.0, None], "a"), (9, [float("nan"), 1.0], "a"), (20, [1.0, 0.0], None), (21, [1.0, 0.0, 0.0], "a")]


def test_vectors(spark):
    table = spark.createDataFrame(VECTORS, "vec_id long, embedding array<double>, label string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.near_duplicates(table).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False), **{i: (0, i, True) for i in (4, 5, 6, 7, 8, 9, 20, 21)}}
    near = neighbours.nearest(table, "vec_id in (1, 7)", k=3).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in near] == [(1, 1, 3), (1, 2, 2), (1, 3, 5)]
    assert neighbours.nearest(table.limit(0), "true").count() == 0
    assert vector_duplicates.near_duplicates(table.limit(0)).count() == 0


def test_crowds_of_near_vectors_that_link_to_each_other(spark, monkeypatch):
    # Without the audit, so that the search alone has to find the links between the crowds.
    monkeypatch.setattr(vector_duplicates, "AUDITED", 0)
    random = np.random.default_rng(4)
    middles = np.zeros((3, 16))
    middles[[0, 1, 2], 0] = 1
    middles[1, 1], middles[2, 2] = 0.18, 1
    vectors = np.repeat(middles, 40, axis=0) + random.normal(scale=0.004, size=(120, 16))
    table = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicates(table).collect()}
    assert found == {i: (n, 0 if i < 80 else 80) for i, n in enumerate(links)}


def test_mixing(docs, nothing):
    found = mixing.mix_texts(docs).collect()
    assert len(found) == len(TEXTS) and all(0 < r.probability <= 1 for r in found)
    assert mixing.mix_texts(nothing).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, nothing, sf001):
    for table in (docs, nothing):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, sf001)
            assert table.columns == docs.columns
        assert {r.score for r in table.collect()} <= {"own"}


def test_the_pipeline_drops_the_documents_predicted_toxic(spark, sf001):
    docs = queries.read_table(spark, sf001, "documents")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic_documents(spark, docs, sf001).select("doc_id").collect()}
    assert kept == {r.doc_id for r in queries.document_toxicity(spark, sf001).where("predicted = 0").collect()}
