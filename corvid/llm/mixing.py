"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic. The weights of
the cells are raked until the expected tokens of the sample have the target
share for every source, language and topic, with no document more likely than
certain. Documents are then drawn by those probabilities. Cells and weights are
tables, so there may be any number of sources.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from corvid.llm.annotate import with_text_columns
from corvid.llm.storage import stored

TOPICS = 8
#: Different texts that the first topic centres come from, at most; the centres are then fitted to all documents.
FIRST_TEXTS = 4_000
#: Passes over all documents that fit the topic centres.
TOPIC_PASSES = 3
#: The lowest probability of a document, as a part of the overall share, so that no kind of text dies out.
LEAST_WEIGHT = 0.25
#: Raking ends when a sweep over all dimensions finds the tokens of every value within this part of those wanted.
TOLERANCE = 0.01
#: It also ends where targets contradict each other: when a sweep brings the farthest value closer by less than this part.
LEAST_PROGRESS = 0.02
MOST_SWEEPS = 25
_FEATURES = 256
_CACHED_WORDS = 400_000


def with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``words``, the damped frequencies of the text's hashed words in one byte each, and ``tokens``, their number."""

    def reader():
        places: dict[str, int] = {}

        def read(texts: list[str]) -> list[list]:
            split = [text.split() for text in texts]
            words = [w for text in split for w in text]
            if len(places) > _CACHED_WORDS:
                places.clear()
            for word in set(words).difference(places):
                places[word] = zlib.crc32(word.lower().encode("utf-8", "replace")) % _FEATURES
            lengths = [len(text) for text in split]
            place = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
            counts = np.bincount(np.repeat(np.arange(len(texts)), lengths) * _FEATURES + place, minlength=len(texts) * _FEATURES)
            rows = np.sqrt(counts.reshape(-1, _FEATURES))
            rows = np.round(rows * (255 / np.maximum(rows.max(axis=1, keepdims=True), 1))).astype(np.uint8)
            return [[row.tobytes() for row in rows], lengths]

        return read

    return with_text_columns(docs, [StructField("words", BinaryType()), StructField("tokens", LongType())], reader)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / (np.linalg.norm(rows, axis=1, keepdims=True) + 1e-12)


@dataclass
class TopicModel:
    """Clusters of word frequencies, relative to the usual ones."""

    usual: np.ndarray
    centres: np.ndarray

    def features(self, words: pd.Series) -> np.ndarray:
        rows = np.frombuffer(b"".join(words), np.uint8).reshape(-1, _FEATURES)
        return _unit(_unit(rows.astype(np.float64)) - self.usual)

    def nearest(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.centres.T).argmax(axis=1)


def _topic_sums(rows: DataFrame, model: TopicModel) -> np.ndarray:
    """The sum of the features of all ``rows`` (words), for each topic of ``model``."""
    shape = model.centres.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(shape)
        for batch in batches:
            if len(batch):
                features = model.features(batch["words"])
                sums += np.eye(shape[0])[model.nearest(features)].T @ features
        yield pd.DataFrame({"topic": range(shape[0]), "sums": list(sums)})

    parts = rows.select("words").mapInPandas(add, "topic int, sums array<double>")
    totals = parts.select("topic", F.posexplode("sums").alias("place", "part")).groupBy("topic", "place").agg(F.sum("part").alias("total"))
    sums = np.zeros(shape)
    for row in totals.collect():
        sums[row.topic, row.place] = row.total
    return sums


def fit_topics(docs: DataFrame, topics: int = TOPICS, first_texts: int = FIRST_TEXTS, seed: int = 3) -> TopicModel:
    """Cluster all ``docs`` (words, tokens) by their words (spherical k-means).

    Only the first centres come from a bounded number of different texts.
    """
    docs = docs.where("tokens > 0")
    model = TopicModel(np.zeros(_FEATURES), np.zeros((1, _FEATURES)))
    number = docs.count()
    if not number:
        return TopicModel(model.usual, np.zeros((topics, _FEATURES)))
    usual = _topic_sums(docs, model)[0] / number
    order = F.xxhash64("words")
    share = min(1.0, 2 * first_texts / number)
    some = docs.where(F.pmod(order, F.lit(1_000_000)) < int(1 + share * 1_000_000)).select("words").distinct()
    first = some.orderBy(order, "words").limit(first_texts).toPandas()
    random = np.random.default_rng(seed)
    model = TopicModel(usual, random.normal(size=(topics, _FEATURES)))
    if len(first):
        rows = model.features(first["words"])
        model.centres = rows[random.choice(len(rows), topics, replace=len(rows) < topics)]
        for _ in range(20):
            model.centres = _unit(np.eye(topics)[model.nearest(rows)].T @ rows)
    for _ in range(TOPIC_PASSES):
        model.centres = _unit(_topic_sums(docs, model))
    return model


def with_topics(docs: DataFrame, model: TopicModel) -> DataFrame:
    """``docs`` (words and other columns) with ``topic``, from 0, in place of ``words``."""
    kept = [c for c in docs.columns if c not in ("words", "topic")]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[kept].assign(topic=model.nearest(model.features(batch["words"])))

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInPandas(assign, f"{schema}, topic int")


def _key(dimension: str) -> Column:
    """The value of a dimension as text, empty for null."""
    return F.coalesce(F.concat(F.lit("="), F.col(dimension).cast("string")), F.lit(""))


def _with_targets(cells: DataFrame, dimension: str, sampled_share: float, power: float) -> DataFrame:
    """``cells`` with the tokens that the value of ``dimension`` should have in the sample.

    They grow with the value's present tokens to the ``power``, but stay
    attainable: between half of ``sampled_share`` and halfway from it to all of
    the value's tokens. Together they are ``sampled_share`` of all tokens.
    """
    values = stored(cells.groupBy(dimension).agg(F.sum("tokens").alias("present")), "mixed-values")
    present = F.col("present")
    low, high = sampled_share / 2, (1 + sampled_share) / 2

    def wanted(scale: float) -> Column:
        return F.least(F.greatest(F.pow(present, F.lit(power)) * scale, present * low), present * high)

    spread = F.pow(present, F.lit(1 - power))
    least, most, total = values.where("present > 0").agg(F.min(spread), F.max(spread), F.sum(present)).first()
    scale = 0.0
    if total:
        # The sum grows with the scale: look between its bounds, then within the step where it is reached.
        first, last = low * least, high * most
        for _ in range(2):
            scales = np.geomspace(first, last, 64)
            sums = np.array(values.agg(*[F.sum(wanted(float(x))) for x in scales]).first())
            step = int(np.clip(np.searchsorted(sums, sampled_share * total), 1, 63))
            first, last = scales[step - 1], scales[step]
        scale = float(np.interp(sampled_share * total, sums[step - 1 : step + 1], scales[step - 1 : step + 1]))
    return cells.join(values.select(dimension, wanted(scale).alias(f"{dimension}_wanted")), dimension)


def rake(cells: DataFrame, dimensions: list[str], sampled_share: float) -> DataFrame:
    """``cells`` with ``probability``, that of each of its documents.

    ``cells`` has ``tokens`` and, for each of ``dimensions``, its value and the
    tokens wanted for that value, ``<dimension>_wanted``. Weights are fitted
    dimension after dimension until the expected tokens of every value are
    those wanted, give or take TOLERANCE. Targets that can't all be met, such as
    those of a topic found in one source only, end in a compromise.
    """
    least = sampled_share * LEAST_WEIGHT
    weight = F.col("probability")
    cells = cells.withColumn("probability", F.lit(float(sampled_share)))
    before = float("inf")
    for _ in range(MOST_SWEEPS):
        cells = cells.withColumn("off", F.lit(0.0))
        for dimension in dimensions:
            now = cells.groupBy(dimension).agg(F.sum(F.col("tokens") * weight).alias("now"))
            factor = F.when(F.col("now") > 0, F.col(f"{dimension}_wanted") / F.col("now")).otherwise(1.0)
            fitted = F.least(F.greatest(weight * factor, F.lit(least)), F.lit(1.0))
            cells = cells.join(now, dimension).withColumn("off", F.greatest("off", F.abs(factor - 1)))
            cells = stored(cells.withColumn("probability", fitted).drop("now"), "raked-cells")
        off = cells.agg(F.max("off")).first()[0] or 0.0
        if off <= TOLERANCE or off > before * (1 - LEAST_PROGRESS):
            break
        before = off
    return cells


def mix(docs: DataFrame, sampled_share: float = 0.8, power: float = 0.7, dimensions: tuple[str, ...] = ("source", "lang", "topic"), seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, tokens and the dimensions) with ``probability`` and ``sampled``.

    Each dimension's target shares lie between its present ones (``power`` 1) and
    equal ones (0), as far as the value's tokens allow, so large sources give way
    to small ones. Every value has a target of its own, null included. Whether a document is drawn depends on its doc_id, its
    probability and the seed alone.
    """
    docs = docs.drop("probability", "sampled")
    keys = [f"_{dimension}" for dimension in dimensions]
    docs = docs.select("*", *[_key(d).alias(k) for d, k in zip(dimensions, keys)])
    cells = stored(docs.groupBy(*keys).agg(F.sum("tokens").cast("double").alias("tokens")), "cells")
    for key in keys:
        cells = _with_targets(cells, key, sampled_share, power)
    plan = rake(stored(cells, "cells"), keys, sampled_share).select(*keys, "probability")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return docs.join(plan, keys).drop(*keys).withColumn("sampled", drawn < F.col("probability"))


def mix_texts(docs: DataFrame, sampled_share: float = 0.8, power: float = 0.7) -> DataFrame:
    """``doc_id, source, lang, tokens, topic, probability, sampled`` of documents (doc_id, text, source, lang)."""
    words = stored(with_words(docs.select("doc_id", "text", "source", "lang")).drop("text"), "document-words")
    return mix(stored(with_topics(words, fit_topics(words)), "document-topics"), sampled_share, power)
