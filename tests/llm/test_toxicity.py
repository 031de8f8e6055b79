"""Toxicity on documents whose labels the model has not seen."""

from __future__ import annotations

from corvid.llm import queries


def test_precision_and_recall_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic").dropna().distinct()
    found = queries.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    toxic, predicted = found["toxic"] == 1, found["predicted"] == 1
    assert toxic.sum() >= 5
    caught = (toxic & predicted).sum()
    assert caught >= 0.85 * toxic.sum()
    assert caught >= 0.6 * predicted.sum()
