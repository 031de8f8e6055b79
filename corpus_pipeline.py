"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns those that go on, with the columns of ``documents``;
the last returns the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import language, mixing, queries, simhash, toxicity
from corvid.llm.storage import read_table, stored


def _filtered(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on the columns that ``operator`` adds.

    The columns of ``docs`` have other names meanwhile, so none is mistaken for an added one.
    """
    names = {c: "text" if c.lower() == "text" else f"_column{i}" for i, c in enumerate(docs.columns)}
    found = operator(docs.toDF(*names.values())).where(condition)
    return found.select(*[F.col(inner).alias(c) for c, inner in names.items()])


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null, empty and letterless texts."""
    model = queries.language_model(spark, sf_dir)
    return _filtered(docs, lambda d: language.identify(d, model), f"lang_pred != '{language.UNDETERMINED}'")


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that count as toxic."""
    model = queries.toxicity_model(spark, sf_dir)
    return _filtered(docs, lambda d: toxicity.score(d, model), f"score < {queries.TOXIC_SCORE}")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates.

    Rows are told apart by a number of their own, so null and repeated doc_ids
    are documents like any other, and of equal rows one stays.
    """
    names = {c: "text" if c.lower() == "text" else f"_column{i}" for i, c in enumerate(docs.columns)}
    rows = stored(docs.toDF(*names.values()).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*[F.col(inner).alias(c) for c, inner in names.items()])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target weights.

    Rows with one doc_id are drawn together, as are those without one.
    """
    drawn = mixing.mix_texts(docs).where("sampled").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens."""
    return queries.pack_texts(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written out before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
