"""Null and repeated ids in the stages of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_near_duplicates_keep_one_row_of_each_group(spark, sf0001):
    # Made-up documents: copies with other, equal and no ids, and one id with two texts.
    long = " ".join(f"word{i}" for i in range(400))
    rows = [
        (1, long, "en"), (2, long, "en"), (1, long, "en"), (None, long, "en"), (None, "alone without an id", "en"),
        (3, "one text of a repeated id", "en"), (3, "quite another text of that id", "fr"), (4, None, None), (5, "", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' AS _row")
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf0001)
    assert found.columns == docs.columns
    assert Counter(r.text or "" for r in found.collect()) == Counter({r[1] or "" for r in rows})


def test_mixing_draws_rows_without_an_id(spark, sf0001):
    rows = [(None if i % 2 else i, f"text {i} " * 5, "en", f"source{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.mix_sources(spark, docs, sf0001)
    assert found.columns == docs.columns
    assert found.where("doc_id IS NULL").count() in (0, 200) and 100 < found.where("doc_id IS NOT NULL").count() <= 200
