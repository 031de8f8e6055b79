"""How the tokens of two tokenizers line up on the same texts.

Both token sequences of a text cover the same bytes. A token of A and one of B
are linked where their byte ranges overlap, and the text is cut into groups
where tokens of both end. All texts of a batch are merged in lockstep: one
vector of positions in A and one in B advance together, a link per text and
step, and texts that are done leave the vectors.

How often two ids are linked is counted over the whole corpus. A batch sends
each of its distinct id pairs once, with a count, and gets the corpus-wide
count back, so no table of pairs has to fit into one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.storage import stored
from corvid.llm.tokens import PieceTable, byte_lengths, encoder

#: Tokens of A after which a long text is continued in a lane of its own, if a token of B ends there too.
LANE_TOKENS = 256
#: Characters of text aligned together; a longer text is aligned alone.
BATCH_CHARS = 1_000_000
#: Pieces that each tokenizer's table keeps in a worker process, which holds two tables and a batch's links.
CACHED_PIECES = 100_000
#: Stored batches, of some 2 MB each, that a task holds in memory at once.
ROW_GROUP_BATCHES = 8

_DIGEST = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_COLUMNS = [c.split() for c in _DIGEST.split(", ")]
_BATCH = (
    f"batch long, docs array<struct<{', '.join(f'{name}: {kind}' for name, kind in _COLUMNS)}>>, "
    "links binary, pairs array<long>, counts array<long>"
)


class SentencePieces(PieceTable):
    """Ids of a SentencePiece model that puts a space before every text.

    No token holds a space after another character, so texts are cut at single
    spaces. A piece whose tokens don't give back its text ends in the id
    ``unlike``.
    """

    no_cut, cut = re.compile(r" (?!\S)|(?<!\S) "), re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, path: str):
        super().__init__(CACHED_PIECES)
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.unlike = self._model.get_piece_size()
        names = [self._model.id_to_piece(i) for i in range(self.unlike)]
        self._bytes = [
            bytes([int(n[3:5], 16)]) if self._model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        #: Bytes that each id stands for; more than any text has for ``unlike``.
        self.lengths = np.array([*map(len, self._bytes), 1 << 40])

    def _piece_ids(self, before: str, pieces: list[str]) -> Iterable[Sequence[int]]:
        for piece, ids in zip(pieces, self._model.encode(pieces, num_threads=1)):
            if piece and b"".join([self._bytes[i] for i in ids]) != b" " + piece.encode():
                ids.append(self.unlike)
            yield ids


@lru_cache(maxsize=2)
def _sentence_pieces(path: str) -> SentencePieces:
    return SentencePieces(path)


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(a, b, cut)``: all pairs of overlapping tokens, and whether both tokens end together.

    ``ends_a`` and ``ends_b`` hold the byte offsets at which tokens end, over all
    texts in a row; text ``i`` begins with tokens ``starts_a[i]`` and
    ``starts_b[i]``, and every text has tokens. Pairs come in order of position.
    """
    if not len(starts_a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    # Long texts go on in further lanes from offsets where both tokens end.
    more = np.arange(LANE_TOKENS, len(ends_a), LANE_TOKENS)
    there = np.searchsorted(ends_b, ends_a[more - 1])
    both = ends_b[there] == ends_a[more - 1]
    a, first = np.unique(np.concatenate([starts_a, more[both]]), return_index=True)
    b = np.concatenate([starts_b, there[both] + 1])[first]
    stop = np.append(a[1:], len(ends_a))

    found_a, found_b, found_cut = [], [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        found_a.append(a)
        found_b.append(b)
        found_cut.append(end_a == end_b)
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    a, b, cut = map(np.concatenate, (found_a, found_b, found_cut))
    # A pair's place: the tokens passed before it, less one for each time both passed at once.
    cuts_before = np.zeros(len(ends_a) + 1, dtype=np.int64)
    cuts_before[a[cut] + 1] = 1
    place = a + b - np.cumsum(cuts_before)[a]
    order = np.empty(len(a), dtype=np.int64)
    order[place] = np.arange(len(a))
    return a[order], b[order], cut[order]


def _written(size: int, within: str, last: str) -> np.ndarray:
    """Ids in decimal with the mark that follows them, as 8 bytes each: first ``size`` ids inside a group, then at its end."""
    return np.array([f"{i}{mark}" for mark in (within, last) for i in range(size)], dtype="S8").view(np.uint64)


class Aligner:
    """Aligns batches of texts under a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        self._a, self._b = encoder(path_a, True, CACHED_PIECES), _sentence_pieces(path_b)
        self._lengths_a = byte_lengths(path_a)
        self._text_a = _written(len(self._lengths_a), ",", "|")
        self._text_b = _written(len(self._b.lengths), ",", ";")

    def align(self, doc_ids: list[int | None], texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """``(documents, links, pairs, counts)`` of one batch.

        ``links`` gives for every link, text after text, the place of its id pair
        in ``pairs``; a pair is A's id times 2**32 plus B's id.
        """
        texts = [t or "" for t in texts]
        ids_a = self._a.encode_all([" " + t if t else "" for t in texts])
        ids_b = self._b.encode_all(texts)
        size = np.array([len(t.encode()) + 1 if t else 0 for t in texts], dtype=np.int64)
        alike = [
            n > 0 and self._lengths_a[np.frombuffer(a, "<u4")].sum() == n == self._b.lengths[np.frombuffer(b, "<u4")].sum()
            for a, b, n in zip(ids_a, ids_b, size.tolist())
        ]
        used = np.flatnonzero(alike)
        a = np.frombuffer(b"".join([ids_a[i] for i in used]), "<u4").astype(np.int64)
        b = np.frombuffer(b"".join([ids_b[i] for i in used]), "<u4").astype(np.int64)
        n_a, n_b = (np.array([len(ids[i]) // 4 for i in used], dtype=np.int64) for ids in (ids_a, ids_b))
        starts_a, starts_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        at_a, at_b, cut = merge_in_lockstep(np.cumsum(self._lengths_a[a]), np.cumsum(self._b.lengths[b]), starts_a, starts_b)

        last_a, last_b = at_a[cut], at_b[cut]
        n_groups = np.diff(np.searchsorted(last_a, np.append(starts_a, len(a))))
        n_links = np.diff(np.searchsorted(at_a, np.append(starts_a, len(a))))
        digests = self._digests(a, b, last_a, last_b, n_a + n_b)
        none = (0, 0, 0, 0, "")
        found = dict(zip(used.tolist(), zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), digests)))
        pairs = pa.array((a[at_a] << 32) | b[at_b]).dictionary_encode()
        links = pairs.indices.to_numpy()
        documents = [(doc_id, *found.get(i, none)) for i, doc_id in enumerate(doc_ids)]
        return documents, links, pairs.dictionary.to_numpy(), np.bincount(links, minlength=len(pairs.dictionary))

    def _digests(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """SHA-256 of the written groups of each text: ids of A, a bar, ids of B, with a semicolon between groups."""
        in_a, in_b = (np.diff(last, prepend=-1) for last in (last_a, last_b))
        written = np.empty(len(a) + len(b), dtype=np.uint64)
        ends_a, ends_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
        ends_a[last_a], ends_b[last_b] = True, True
        # The ids of A come after B's of earlier groups, those of B after A's of their own group too.
        written[np.arange(len(a)) + np.repeat(last_b + 1 - in_b, in_a)] = self._text_a[a + ends_a * (len(self._text_a) // 2)]
        written[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = self._text_b[b + ends_b * (len(self._text_b) // 2)]
        letters = written.view(np.uint8)
        shown = letters != 0
        text = letters[shown].tobytes()
        width = shown.reshape(-1, 8).sum(axis=1)
        upto = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        return [hashlib.sha256(text[first : last - 1]).hexdigest() for first, last in zip(upto, upto[1:])]


def align(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of each text of ``docs`` (doc_id, text) line up under two tokenizers.

    ``path_a`` names a byte-level tokenizer file, which reads a space and the
    text; ``path_b`` a SentencePiece model, which adds that space itself. One row
    per document: doc_id; n_a and n_b, the tokens; n_groups; n_links; n_best, the
    links whose id pair is linked as often in the corpus as any pair of that id
    of B; count_sum, the corpus-wide counts of the links' pairs added up; and
    groups_sha256. Texts that are null or empty, or that the tokens don't give
    back byte for byte, have no tokens: zeros and an empty digest. Repeated rows
    are counted, and returned, each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(path_a, path_b), TaskContext.get().partitionId() << 32
        for rows in batches:
            doc_ids, texts = rows.column(0).to_pylist(), rows.column(1).to_pylist()
            first, size = 0, 0
            for last, text in enumerate(texts, 1):
                size += len(text or "")
                if size > BATCH_CHARS or last == len(texts):
                    documents, links, pairs, counts = aligner.align(doc_ids[first:last], texts[first:last])
                    listed = [dict(zip([name for name, _ in _COLUMNS], d)) for d in documents]
                    values = [[number], [listed], [links.astype("<u4").tobytes()], [pairs], [counts]]
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema.names)
                    first, size, number = last, 0, number + 1

    digest = pa.struct([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in _COLUMNS])
    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [("batch", pa.int64()), ("docs", pa.list_(digest)), ("links", pa.binary()), ("pairs", longs), ("counts", longs)]
    )
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    found = stored(columns.mapInArrow(run, _BATCH), "aligned-batches", ROW_GROUP_BATCHES)

    linked = found.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    # An id of B is paired with at most all ids of A, so no window outgrows the vocabulary.
    highest = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    weights = linked.agg(F.sum("p.counts").alias("n")).select("pair", "n", (F.col("n") == highest).alias("best"))
    used = found.select("batch", F.posexplode("pairs").alias("at", "pair")).join(weights, "pair")
    returned = used.groupBy("batch").agg(F.collect_list(F.struct("at", "n", "best")).alias("weights"))
    both = found.select("batch", "docs", "links").join(returned, "batch", "left").select("docs", "links", "weights")
    return both.mapInArrow(_add_up, f"{_DIGEST}, n_best long, count_sum long").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with the weights of their links added up."""
    for rows in batches:
        for at in range(len(rows)):
            docs = pa.RecordBatch.from_struct_array(rows.column(0).slice(at, 1).flatten())
            links = np.frombuffer(rows.column(1)[at].as_py(), "<u4")
            weights = rows.column(2).slice(at, 1).flatten()
            place = weights.field("at").to_numpy()
            upto = np.concatenate([[0], np.cumsum(docs.column("n_links").to_numpy())])
            sums = []
            for name in ("best", "n"):
                value = np.zeros(len(place), dtype=np.int64)
                value[place] = weights.field(name).to_numpy(zero_copy_only=False)
                sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(value[links])])[upto])))
            yield pa.RecordBatch.from_arrays([*docs.columns, *sums], [*docs.schema.names, "n_best", "count_sum"])
