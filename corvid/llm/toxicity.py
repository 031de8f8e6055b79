"""Toxicity of whole texts: a recurrent network reads all overlapping windows of words.

Each word enters the network by what its spelling says about the label: the
evidence of the word itself, of its best prefix and of its best run of four
characters. A text scores as high as its highest window, so a short toxic
passage shows in a text of any length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from corvid.llm.annotate import with_text_columns
from corvid.llm.language import letters, within_words
from corvid.llm.recurrent import GatedAttention

WINDOW_WORDS = 48
STRIDE_WORDS = 32
#: Labelled documents that a model is fitted on, at most (about), of each class; chosen by a hash of doc_id.
TRAINING_TOXIC, TRAINING_CLEAN = 1_000, 2_000
BUCKETS = 1 << 20
_PREFIXES = range(3, 9)
_FOLDS = 4
_CACHED_WORDS = 400_000
_PRIME = np.uint64(0x100000001B3)


def _mix(hashes: np.ndarray, salt: int) -> np.ndarray:
    mixed = (hashes + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int64)


@dataclass
class Spelling:
    """Buckets of the word, the prefixes and the four-character runs of many words."""

    word: np.ndarray
    prefixes: np.ndarray
    runs: np.ndarray
    run_starts: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> "Spelling":
        codes, at, run_starts = within_words(words, 4)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        starts = np.cumsum(sizes) - sizes
        whole = np.fromiter(map(hash_of, words), np.uint64, len(words))
        prefix, prefixes = np.zeros(len(words), dtype=np.uint64), []
        for length in range(_PREFIXES.stop):
            # Short words end in their closing space, which repeats.
            prefix = (prefix ^ codes[np.minimum(starts + length, starts + sizes - 1)]) * _PRIME
            if length in _PREFIXES:
                prefixes.append(_mix(prefix, length))
        runs = codes[at]
        for ahead in range(1, 4):
            runs = runs * _PRIME + codes[at + ahead]
        return cls(_mix(whole, 1), np.stack(prefixes, axis=1), _mix(runs, 2), run_starts)

    def evidence(self, table: np.ndarray) -> np.ndarray:
        """Rows of three inputs per word, from a table of evidence by bucket."""
        runs = np.maximum.reduceat(table[self.runs], self.run_starts)
        return np.stack([table[self.word], table[self.prefixes].max(axis=1), runs], axis=1).astype(np.float32)

    def counts(self, weights: np.ndarray) -> np.ndarray:
        """Sums of the words' ``weights`` by bucket."""
        total = np.bincount(self.word, weights, BUCKETS)
        for column in self.prefixes.T:
            total += np.bincount(column, weights, BUCKETS)
        sizes = np.diff(np.append(self.run_starts, len(self.runs)))
        return total + np.bincount(self.runs, np.repeat(weights, sizes), BUCKETS)


def hash_of(word: str) -> int:
    """A 64-bit hash of a word that is the same in every process."""
    data = word.encode("utf-8", "replace")
    return (int.from_bytes(data[:8], "little") * 0x9E3779B97F4A7C15 ^ int.from_bytes(data[8:16], "little") * 0xC2B2AE3D27D4EB4F ^ sum(data[16:]) * 0x165667B19E3779F9 ^ len(data)) & 0xFFFFFFFFFFFFFFFF


def evidence_table(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """How surely each bucket's share is larger in toxic documents: its log-odds over their standard error.

    The arguments count, for either class, the documents of every word in a bucket.
    """
    n_toxic, n_clean = toxic.sum(), clean.sum()
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    surely = odds / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return np.where(toxic + clean > 0, surely, 0).astype(np.float32) / 3


def window_starts(words: int) -> np.ndarray:
    """Starts of the overlapping windows that cover all of a text; one window for a short text."""
    return np.arange(max(1, -(-(words - WINDOW_WORDS) // STRIDE_WORDS) + 1)) * STRIDE_WORDS


def _windows(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(x, mask)`` of windows that begin at ``starts`` of the rows ``inputs`` and stop before ``ends``."""
    at = starts + np.arange(WINDOW_WORDS)[:, None]
    mask = (at < ends).astype(np.float32)
    x = np.take(inputs, np.minimum(at, max(0, len(inputs) - 1)), axis=0) if len(inputs) else np.zeros((*at.shape, 3), np.float32)
    return np.ascontiguousarray((x * mask[:, :, None]).transpose(0, 2, 1)), mask


@dataclass
class ToxicityModel:
    table: np.ndarray
    network: GatedAttention
    _rows: dict[str, int] = field(default_factory=dict)
    _inputs: np.ndarray = field(default_factory=lambda: np.zeros((0, 3), np.float32))

    def __getstate__(self) -> dict:
        return {"table": self.table, "network": self.network, "_rows": {}, "_inputs": np.zeros((0, 3), np.float32)}

    def _word_inputs(self, pieces: list[str]) -> np.ndarray:
        try:
            rows = np.fromiter(map(self._rows.__getitem__, pieces), np.int64, len(pieces))
        except KeyError:
            if len(self._rows) > _CACHED_WORDS:
                self._rows.clear()
                self._inputs = self._inputs[:0]
            new = [p for p in set(pieces) if p not in self._rows]
            self._rows.update(zip(new, range(len(self._inputs), len(self._inputs) + len(new))))
            self._inputs = np.concatenate([self._inputs, Spelling.of([letters(p) for p in new]).evidence(self.table)])
            rows = np.fromiter(map(self._rows.__getitem__, pieces), np.int64, len(pieces))
        return self._inputs[rows]

    def scores(self, texts: list[list[str]]) -> np.ndarray:
        """The score of each text, given as its pieces: the highest of its windows."""
        inputs = self._word_inputs([p for pieces in texts for p in pieces])
        sizes = np.array([len(p) for p in texts], dtype=np.int64)
        firsts = np.cumsum(sizes) - sizes
        starts = [window_starts(n) for n in sizes.tolist()]
        counts = [len(s) for s in starts]
        begin = np.concatenate(starts) + np.repeat(firsts, counts)
        end = np.repeat(firsts + sizes, counts)
        found = [self.network.score(*_windows(inputs, begin[i : i + 4096], end[i : i + 4096])) for i in range(0, len(begin), 4096)]
        return np.maximum.reduceat(np.concatenate(found), np.cumsum(counts) - counts).astype(float)


def fit(docs: DataFrame, labels: DataFrame, max_toxic: int = TRAINING_TOXIC, max_clean: int = TRAINING_CLEAN) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) mark. Nulls are ignored.

    Of larger tables a bounded number of rows of either class is used, chosen
    by a hash of doc_id. Evidence for a document's own training window comes
    from the other documents only. Without documents of both classes every
    text scores 0.5 or near it.
    """
    labels = labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    keep = {kind: int(1_000_000 * min(1.0, most / max(1, sizes.get(kind, 0)))) for kind, most in ((True, max_toxic), (False, max_clean))}
    share = F.when(F.col("toxic"), F.lit(keep[True])).otherwise(F.lit(keep[False]))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < share)
    # The chosen labels are few by their bounds, so the texts stay where they are.
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.select("text", "toxic").toPandas().sort_values("text", ignore_index=True)
    texts, toxic = [t.split() for t in sample["text"]], sample["toxic"].to_numpy(dtype=bool)
    del sample
    network = GatedAttention(3)
    row_of = {p: i for i, p in enumerate(sorted({p for pieces in texts for p in pieces}))}
    if not row_of or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), network)
    spelling = Spelling.of([letters(p) for p in row_of])
    fold = np.arange(len(texts)) % _FOLDS
    counts = {}
    for kind in (True, False):
        for part in range(_FOLDS):
            seen = np.zeros(len(row_of))
            for i in np.flatnonzero((toxic == kind) & (fold == part)):
                seen[[row_of[p] for p in set(texts[i])]] += 1
            counts[kind, part] = spelling.counts(seen)
    windows = []
    for part in range(_FOLDS):
        others = [p for p in range(_FOLDS) if p != part]
        table = evidence_table(*(sum(counts[kind, p] for p in others) for kind in (True, False)))
        evidence = spelling.evidence(table)
        for i in np.flatnonzero(fold == part):
            inputs = evidence[[row_of[p] for p in texts[i]]]
            starts = window_starts(len(inputs))
            windows.append((*_windows(inputs, starts, np.full(len(starts), len(inputs))), float(toxic[i])))
    # At first the window with the strongest words stands for a text, then the one that the network scores highest.
    for strength in (lambda x, mask: x.sum(axis=1).max(axis=0), network.score):
        chosen = [int(strength(x, mask).argmax()) for x, mask, _ in windows]
        x = np.stack([x[:, :, best] for (x, _, _), best in zip(windows, chosen)], axis=2)
        mask = np.stack([mask[:, best] for (_, mask, _), best in zip(windows, chosen)], axis=1)
        network.train(x, mask, np.array([label for _, _, label in windows], dtype=np.float32))
    total = [sum(counts[kind, p] for p in range(_FOLDS)) for kind in (True, False)]
    return ToxicityModel(evidence_table(*total), network)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` of every whole text, from 0 to 1; null and empty texts score as a window without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str]) -> list[list]:
        return [shared.value.scores([text.split() for text in texts])]

    return with_text_columns(docs, [StructField("score", DoubleType())], lambda: predict)
