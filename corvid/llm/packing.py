"""Vector bin packing of examples into training sequences.

Every example takes room in three limits at once: tokens, segments and tokens
that bear loss. Sequences are filled one after another; the next example is
the one that fits and whose demands, each as a share of its limit, have the
largest dot product with the room that is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.tokens import encoder

#: Examples packed together in one task. Each group leaves a few sequences part-filled.
GROUP_EXAMPLES = 20_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


def fill_sequences(demands: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The sequence number of each row of ``demands`` (examples by limits).

    Examples with equal demands are interchangeable, so each step compares the
    distinct demands that are still unplaced. Ties go to the larger demand in
    the first limit. An example above a limit is an error.
    """
    if (demands > limits).any():
        raise ValueError("an example exceeds the limits of a sequence")
    kinds, kind_of, left = np.unique(demands, axis=0, return_inverse=True, return_counts=True)
    kinds, left = kinds[::-1], left[::-1].copy()
    kind_of = len(kinds) - 1 - kind_of.ravel()
    waiting = np.split(np.argsort(kind_of, kind="stable"), np.cumsum(left)[:-1])
    share = kinds / limits
    out = np.empty(len(demands), dtype=np.int64)
    number, room = 0, limits.copy()
    remaining = len(demands)
    while remaining:
        fits = np.flatnonzero((left > 0) & (kinds <= room).all(axis=1))
        if not len(fits):
            number, room = number + 1, limits.copy()
            continue
        best = fits[np.argmax(share[fits] @ (room / limits))]
        left[best] -= 1
        out[waiting[best][left[best]]] = number
        room = room - kinds[best]
        remaining -= 1
        if not len(kinds) == 1 and remaining and (left > 0).sum() * 2 < len(left):
            alive = left > 0
            kinds, share, left = kinds[alive], share[alive], left[alive]
            waiting = [w for w, a in zip(waiting, alive) if a]
    return out


def pack(examples: DataFrame, limits: Limits = Limits(), group_examples: int = GROUP_EXAMPLES) -> DataFrame:
    """``examples`` with ``sequence_id`` and ``offset``, the position of its first token there.

    ``examples`` has doc_id, start, length and loss_tokens, and any further
    columns. They are spread over groups by a hash of (doc_id, start), packed
    group by group, so that no task holds more than about twice
    ``group_examples`` rows however the sources are distributed. Rows are
    neither dropped nor cut; an empty table gives an empty result.
    """
    groups = examples.count() // group_examples + 1
    bounds = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
    schema = examples.drop("sequence_id", "offset", "_group").schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start"], ignore_index=True)
        demands = np.stack([rows["length"], np.ones(len(rows), dtype=np.int64), rows["loss_tokens"]], axis=1)
        rows["sequence_id"] = fill_sequences(demands.astype(np.int64), bounds) * groups + key[0]
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows[schema.names]

    spread = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return examples.drop("sequence_id", "offset").withColumn("_group", spread).groupBy("_group").applyInPandas(place, schema)


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int) -> DataFrame:
    """Whole documents cut into pieces of at most ``max_tokens`` ids.

    One row per piece: doc_id, start, length, loss_tokens, ids_crc32 and
    doc_tokens. Each document's ids end with ``end_id``, which bears no loss.
    Only the last piece is shorter than ``max_tokens``. A null text is empty.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "loss_tokens", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer_path).encode_all
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_all(batch.column(1).to_pylist())):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, max_tokens):
                    length = min(max_tokens, total - start)
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, length - (start + length == total), crc, total))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return columns.mapInArrow(cut, ", ".join(f"{n} long" for n in names))
