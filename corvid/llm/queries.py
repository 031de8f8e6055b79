"""The operators of this package applied to whole stored tables.

Every function takes the session and a folder of tables and returns one
DataFrame; ``documents``, ``pages`` and ``embeddings`` are read in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import (
    alignment,
    language,
    mixing,
    neighbours,
    packing,
    pages,
    sharding,
    simhash,
    token_files,
    toxicity,
    vector_duplicates,
    warc,
)
from corvid.llm.storage import read_table, stored
from corvid.llm.tokens import encoder
from corvid.session import new_work_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the ids of all documents to token files and describe what the files hold.

    One row per document: doc_id, start (ids of all documents before it, in
    ascending doc_id order), n_tokens (with the end id) and ids_crc32.
    """
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    tokens = stored(token_files.token_table(read_table(spark, tables_dir, "documents"), tokenizer, end_id), "token-ids")
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(tokens, path, max(encoder(tokenizer).vocabulary, end_id + 1))
    return token_files.token_digests(token_files.read_token_files(spark, path))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens.

    One row per piece of a document: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, and the loss-bearing tokens of the piece.
    """
    return pack_texts(read_table(spark, tables_dir, "documents"), tokenizer)


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their places in sequences of at most 1024 tokens."""
    limits = packing.Limits(tokens=1024, segments=64, loss_tokens=1024)
    pieces = packing.document_pieces(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), 0, limits.tokens)
    return packing.pack(stored(pieces, "pieces"), limits).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents dealt to ``shards`` shards whose row counts differ by one at most.

    One row per document: doc_id, size (bytes of the text and 16 for its
    record), text_crc32, law ('rows': what the shards are balanced by), shard,
    slot, and grown_shard, which is null as shards are not a function of the
    key alone. A null text counts as no bytes.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    placed = sharding.assign_shards(stored(rows, "shard-keys"), "doc_id", shards)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, up to two differing bits.

    One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.
    """
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def fold(folds: int) -> Column:
    """The fold of a document, from 0: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside fold 0 of 5.

    One row per document: doc_id, held_out, lang_pred, score and the languages the text mixes.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = language.identify(docs, language_model(spark, tables_dir))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def language_model(spark: SparkSession, tables_dir: str) -> language.LanguageModel:
    return language.fit(read_table(spark, tables_dir, "documents").where(fold(5) != 0))


#: Documents that score this high count as toxic.
TOXIC_SCORE = 0.3


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 2 of 4.

    One row per document: doc_id, held_out, score and predicted (1 from a score of 0.3).
    """
    found = toxicity.score(read_table(spark, tables_dir, "documents").select("doc_id", "text"), toxicity_model(spark, tables_dir))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.fit(docs, labels.where(fold(4) != 2))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page: page_id, url, text and n_chars."""
    found = pages.extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every embedding whose vec_id is divisible by 20."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding to others of its label with a cosine of 0.98 or more, and their groups."""
    return vector_duplicates.near_duplicates(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their probability in a mixture that flattens sources, languages and topics.

    One row per document: doc_id, source, lang, topic, tokens, probability and
    sampled. About four fifths of all tokens are sampled.
    """
    found = mixing.mix_texts(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_a: str | None = None, tokenizer_b: str | None = None) -> DataFrame:
    """How the tokens of every document line up under a byte-level and a SentencePiece tokenizer.

    One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.
    """
    tokenizer_a, tokenizer_b = tokenizer_a or tokenizer_file("byte_bpe_50k.json"), tokenizer_b or tokenizer_file("piece_bpe_32k.model")
    return alignment.align(read_table(spark, tables_dir, "documents"), tokenizer_a, tokenizer_b)


def archived_pages(spark: SparkSession, tables_dir: str, segment_bytes: int = 65_536) -> DataFrame:
    """Write all web pages to archives, pages with one payload once, and describe what is read back.

    One row per page: page_id, payload_bytes, payload_digest, record_type and
    refers_to, the page that has the payload of a revisit.
    """
    path = new_work_dir(spark, "web-archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path, segment_bytes)
    found = warc.read_archives(spark, path, payloads=False).withColumn("page_id", F.split("record_id", ":")[2].try_cast("long"))
    found = stored(found, "archived-records")
    responses = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("response"), F.col("payload_bytes").alias("response_bytes")
    )
    return found.join(responses, "refers_to", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "response_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("response").alias("refers_to"),
    )
