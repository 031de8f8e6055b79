"""Compact token files: canonical Huffman codes of token ids, decodable block by block.

The ids of every document are coded with one code book, made from the counts
of all ids and limited in code length so that a table lookup decodes each id.
A document's ids are cut into blocks; the bit offset of every block is stored,
so blocks decode independently and in parallel.

A token file set is a folder holding two Parquet tables: ``codes`` (id,
bits), from which the canonical codes follow, and ``documents`` (part, doc_id,
n_tokens, block_bits, payload), whose parts hold ascending ranges of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.storage import stored
from corvid.llm.tokens import encoder
from corvid.session import default_parallelism

BLOCK_TOKENS = 1024
#: A decoding table has two to this power entries; it must hold a code for every id in use.
MAX_CODE_BITS = 18
_CODES = "id long, bits int"
_DOCUMENTS = "part int, doc_id long, n_tokens long, block_bits array<long>, payload binary"
#: Ids decoded together, to bound a task's memory.
_BATCH_TOKENS = 4_000_000


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Code lengths of least total size with none above ``max_bits`` (package-merge).

    Symbols that never occur get length 0; a single symbol gets length 1.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, merged = [], leaves
    is_leaf = np.ones(len(leaves), dtype=bool)
    for _ in range(max_bits):
        levels.append(is_leaf)
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        merged, is_leaf = both[rank], rank < len(leaves)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, order)``: the code of each symbol, and the symbols in code order."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    top = int(lengths.max(initial=1))
    starts = np.concatenate([[0], np.cumsum(1 << (top - lengths[order].astype(np.int64)))[:-1]]) if len(order) else []
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = np.asarray(starts, dtype=np.uint64) >> (top - lengths[order]).astype(np.uint64)
    return codes, order


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``(payload, block_bits)``: the coded bits and the bit offset of each block."""
    if not len(ids):
        return b"", np.zeros(0, dtype=np.int64)
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    # A code spans at most two 32-bit words; codes that share a word have disjoint bits, so sums join them.
    word = starts >> 5
    both = codes[ids] << (64 - bits - (starts & 31)).astype(np.uint64)
    size = int(ends[-1] + 31) // 32 + 1
    words = np.bincount(word, (both >> np.uint64(32)).astype(np.float64), size)
    words += np.bincount(word + 1, (both & np.uint64(0xFFFFFFFF)).astype(np.float64), size + 1)[:size]
    return words.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], starts[::BLOCK_TOKENS]


class Decoder:
    """Decodes many blocks at once, one table lookup per id."""

    def __init__(self, lengths: np.ndarray):
        _, order = canonical_codes(lengths)
        self.top = int(lengths.max(initial=1))
        self.symbols = np.repeat(order, 1 << (self.top - lengths[order].astype(np.int64))).astype(np.uint32)
        self.bits = lengths[self.symbols].astype(np.int64)

    def decode(self, payload: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of blocks that begin at bit ``starts`` of ``payload`` and hold ``counts`` ids, end to end."""
        data = np.concatenate([payload, np.zeros(8, dtype=np.uint8)]).astype(np.uint32)
        # The 32 bits from every byte on; a code of up to 18 bits lies within them whatever bit it starts at.
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        longest_first = np.argsort(-counts, kind="stable")
        at = starts[longest_first].copy()
        to = (np.cumsum(counts) - counts)[longest_first]
        out = np.empty(int(counts.sum()), dtype=np.uint32)
        live = np.searchsorted(-counts[longest_first], -np.arange(1, int(counts.max(initial=0)) + 1), side="right")
        for step, n in enumerate(live):
            here = at[:n]
            peek = (window[here >> 3] << (here & 7).astype(np.uint32)) >> np.uint32(32 - self.top)
            out[to[:n] + step] = self.symbols[peek]
            here += self.bits[peek]
        return out


def token_table(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id, ids``: the ids of each whole text and ``end_id``, as little-endian unsigned 32-bit integers.

    A null text counts as empty, so its document has the end id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer_path).encode_all
        for batch in batches:
            ids = [ids + end for ids in encode_all(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return columns.mapInArrow(encode, "doc_id long, ids binary")


def id_counts(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in all documents; one partial count per id and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary, dtype=np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_token_files(tokens: DataFrame, path: str, vocabulary: int) -> None:
    """Write ``doc_id, ids`` as a token file set, documents in ascending order of doc_id.

    What reaches the driver is bounded by the vocabulary and the number of
    parts. Documents are coded before they are shuffled to their part.
    """
    spark = tokens.sparkSession
    lengths = code_lengths(id_counts(tokens, vocabulary))
    codes, _ = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    rows = [(int(i), int(lengths[i])) for i in used]
    spark.createDataFrame(rows, _CODES).coalesce(1).write.parquet(f"{path}/codes")
    parts = default_parallelism(spark)
    bounds = tokens.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)
    bounds = np.array(sorted({int(b) for b in bounds}), dtype=np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            ids = [np.frombuffer(i, "<u4") for i in batch.column(1).to_pylist()]
            coded = [encode_ids(i, codes, lengths) for i in ids]
            columns = [
                pa.array(np.searchsorted(bounds, doc_ids, side="right").astype(np.int32)),
                batch.column(0),
                pa.array([len(i) for i in ids], pa.int64()),
                pa.array([c[1] for c in coded], pa.list_(pa.int64())),
                pa.array([c[0] for c in coded], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "n_tokens", "block_bits", "payload"])

    coded = tokens.select("doc_id", "ids").mapInArrow(encode, _DOCUMENTS)
    coded = coded.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("doc_id")
    coded.write.option("compression", "none").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``part, doc_id, ids`` of a token file set, ids as little-endian unsigned 32-bit integers."""
    book = spark.read.schema(_CODES).parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, dtype=np.uint8)
    lengths[book["id"].to_numpy(dtype=np.int64)] = book["bits"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            sizes = np.cumsum(batch.column(2).to_numpy()) // _BATCH_TOKENS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)]
            for first, last in zip(cuts, cuts[1:]):
                rows = batch.slice(first, last - first)
                ids = _decode_rows(decoder, rows)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), ids], ["part", "doc_id", "ids"])

    documents = spark.read.schema(_DOCUMENTS).parquet(f"{path}/documents")
    columns = documents.select("part", "doc_id", "n_tokens", "block_bits", "payload")
    return columns.mapInArrow(decode, "part int, doc_id long, ids binary")


def _decode_rows(decoder: Decoder, rows: pa.RecordBatch) -> pa.Array:
    n_tokens = rows.column(2).to_numpy()
    payloads = rows.column(4).to_pylist()
    sizes = np.array([len(p) for p in payloads], dtype=np.int64)
    blocks = -(-n_tokens // BLOCK_TOKENS)
    first_bit = np.repeat((np.cumsum(sizes) - sizes) * 8, blocks)
    starts = first_bit + rows.column(3).flatten().to_numpy()
    counts = np.full(int(blocks.sum()), BLOCK_TOKENS, dtype=np.int64)
    last = np.cumsum(blocks)[blocks > 0] - 1
    counts[last] = (n_tokens - (blocks - 1) * BLOCK_TOKENS)[blocks > 0]
    ids = decoder.decode(np.frombuffer(b"".join(payloads), np.uint8), starts, counts).astype("<u4").tobytes()
    ends = np.cumsum(n_tokens) * 4
    return pa.array([ids[e - 4 * n : e] for e, n in zip(ends.tolist(), n_tokens.tolist())], pa.binary())


def token_digests(files: DataFrame) -> DataFrame:
    """Per document of a token file set: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it: the running count
    within its part plus the totals of earlier parts.
    """
    rows = files.select(
        "part", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    rows = stored(rows, "token-digests")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    running = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id"))
    return (
        rows.withColumn("end", running)
        .join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("before") + F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
    )
