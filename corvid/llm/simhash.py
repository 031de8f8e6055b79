"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are compared by a grid range-join. Each of the 32 two-bit
segments of a fingerprint is replaced by its number of set bits; the Manhattan
distance of two such count vectors is never above the number of differing
bits. When it is at most two, one half of the segments is at most one apart, so
it is enough to look in the own cell and in the cells one step up in the grid of
either half. The pairs found are then compared exactly.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from corvid.llm.annotate import with_text_columns
from corvid.llm.components import connected_components
from corvid.llm.storage import stored

HASH_SEED = 42
#: Row b holds the bits of the byte value b, lowest first.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    Letters A-Z are lower-cased, words are split at ASCII white space, and a
    text with fewer words than a shingle counts as one shingle. A bit is set
    when more than half of the shingles' XXH64 hashes have it; a text without words
    gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    majority = (values @ _BITS_OF_BYTE).ravel() * 2 > n
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text, the fingerprint as a signed 64-bit integer."""

    def read(texts: list[str]) -> list[list]:
        return [[fingerprint(text, shingle_words) for text in texts]]

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = with_text_columns(columns, [StructField("fingerprint", LongType())], lambda: read)
    return found.select("doc_id", "fingerprint")


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, written as 00, 01 or 11.

    In this form the Manhattan distance of two count vectors is the number of
    bits in which they differ.
    """
    even = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(bits, 1)
    either = bits.bitwiseOR(high).bitwiseAND(even)
    both = bits.bitwiseAND(high).bitwiseAND(even)
    return either.bitwiseOR(F.shiftleft(both, 1))


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: the ids of all pairs in ``prints`` (id, fingerprint) that differ in 1 to ``max_bits`` bits.

    Fingerprints must be distinct. ``max_bits`` is two at most, the reach of
    the grid walk.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints are compared at a distance of up to two bits")
    rows = prints.withColumn("counts", segment_counts(F.col("fingerprint")))
    # The cell of each half of the segments; the second half's number is marked so that they never mix.
    half = F.lit(0xFFFFFFFF)
    cells = F.array(
        F.col("counts").bitwiseAND(half), F.shiftrightunsigned("counts", 32).bitwiseOR(F.lit(1 << 32))
    )
    rows = rows.select("id", "fingerprint", "counts", F.explode(cells).alias("home"))
    low, high = [1 << i for i in range(0, 32, 2)], [2 << i for i in range(0, 32, 2)]
    home = F.col("home")
    # One step up along a segment's axis turns 00 into 01, and 01 into 11.
    steps = [F.when(home.bitwiseAND(F.lit(x)) == 0, home.bitwiseOR(F.lit(x))).when(home.bitwiseAND(F.lit(y)) == 0, home.bitwiseOR(F.lit(y))) for x, y in zip(low, high)]
    reached = F.explode(F.array_compact(F.array(home, *steps)))
    walkers = rows.select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"), F.col("counts").alias("ca"), home.alias("from"), reached.alias("cell"))
    owners = rows.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"), F.col("counts").alias("cb"), home.alias("cell"))
    bound = F.bit_count(F.col("ca").bitwiseXOR(F.col("cb"))) <= max_bits
    exact = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    once = (F.col("from") != F.col("cell")) | (F.col("fa") < F.col("fb"))
    return walkers.join(owners, "cell").where(once & bound & exact).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked when their fingerprints differ in ``max_bits`` bits at
    most; component_id is the smallest doc_id that links lead to. Copies share a
    fingerprint and are compared once. Null and empty texts have fingerprint
    zero and are linked like any other.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    component = connected_components(near_pairs(first, max_bits)).withColumnRenamed("node", "id")
    found = first.join(component, "id", "left")
    found = found.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
