"""Mixing: every source, language and topic gets its share, however many there are."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from corvid.llm import mixing


@pytest.fixture(scope="module")
def many_sources(spark):
    """40,000 rows of 1,000 sources of very uneven sizes, one with a third of the rows."""
    row = F.col("id")
    source = F.when(row % 3 == 0, 0).otherwise((F.pow(F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000.0, 2) * 1000).cast("int"))
    rows = spark.range(40_000).select(
        row.alias("doc_id"), F.concat(F.lit("s"), source).alias("source"),
        F.when(row % 7 < 4, "en").when(row % 7 < 6, "de").alias("lang"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)).cast("int").alias("topic"), (20 + row % 50).alias("tokens"),
    )
    return rows


@pytest.mark.parametrize("share, power", [(0.4, 0.9), (0.8, 0.5)])
def test_every_value_reaches_its_target(many_sources, share, power):
    found = mixing.mix(many_sources, share, power).toPandas().fillna({"lang": "missing"})
    assert len(found) == 40_000 and found["source"].nunique() > 500
    found["expected"] = found["tokens"] * found["probability"]
    for dimension in ("source", "lang", "topic"):
        sums = found.groupby(dimension)[["tokens", "expected"]].sum()

        def wanted(scale):
            return (scale * sums["tokens"] ** power).clip(sums["tokens"] * share / 2, sums["tokens"] * (1 + share) / 2)

        low, high = 0.0, 1e9
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if wanted(middle).sum() < share * sums["tokens"].sum() else (low, middle)
        assert (sums["expected"] / wanted(low) - 1).abs().max() < 0.03


def test_the_sample_follows_the_probabilities(many_sources):
    found = mixing.mix(many_sources, 0.4, 0.9).agg(F.sum("probability"), F.sum(F.col("sampled").cast("int"))).first()
    assert found[1] == pytest.approx(found[0], rel=0.03)


def test_contradicting_targets_end_in_a_compromise(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2700, "a").otherwise("b").alias("source"), F.lit("en").alias("lang"), F.lit(10).alias("tokens"))
    rows = rows.withColumn("topic", F.when(F.col("source") == "b", 1).when(F.col("doc_id") < 50, 2).otherwise(0))
    found = mixing.mix(rows, 0.8, 0.3).groupBy("source", "topic").agg(F.max("probability").alias("p")).collect()
    assert len(found) == 3 and all(0.2 <= r.p <= 1 for r in found)


def test_a_source_called_none_is_not_a_missing_one(spark):
    rows = spark.createDataFrame([(i, "none" if i % 4 else None, "en", 0, 10) for i in range(400)], "doc_id long, source string, lang string, topic int, tokens long")
    found = {r.source: r.probability for r in mixing.mix(rows, 0.5, 0.5).select("source", "probability").distinct().collect()}
    assert found[None] > found["none"]


def test_topics_separate_vocabularies(spark):
    """Made-up texts of two vocabularies, one of them mostly copies."""
    farm, sea = "cow barn hay field tractor plough", "ship wave harbour anchor sail tide"
    texts = [(f"{farm} {farm.split()[i % 6]}" if i % 3 else sea) for i in range(300)]
    docs = spark.createDataFrame(pd.DataFrame({"text": texts}))
    words = mixing.with_words(docs)
    found = mixing.with_topics(words, mixing.fit_topics(words, topics=2)).toPandas()
    topics = found.groupby(found["text"].str.startswith("ship"))["topic"].unique()
    assert [len(t) for t in topics] == [1, 1] and topics[True][0] != topics[False][0]
