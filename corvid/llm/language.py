"""Languages of whole texts as mixtures, from character n-gram likelihoods.

A model holds the log-probability of hashed letter trigrams in each language.
A document is a mixture of languages: expectation-maximisation over its words
estimates the share of each, and the set of languages is the one whose
likelihood, less a penalty for every further language, is best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from corvid.llm.annotate import with_text_columns

UNDETERMINED = "und"
#: Trigrams are counted in this many buckets, which bounds the model at any corpus size.
BUCKETS = 1 << 16
#: Labelled documents that a model is fitted on, at most (about); chosen by a hash of their text.
TRAINING_DOCUMENTS = 20_000
#: Languages below this share of a text are not considered as parts of a mixture.
SMALLEST_SHARE = 0.03
_ITERATIONS = 6
_CACHED_WORDS = 400_000
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def within_words(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, at, starts)`` of words, each with a space on either side.

    ``codes`` are their characters; ``at`` are the places where runs of
    ``length`` characters begin that stay within a word, and ``starts`` says
    where each word's first lies in ``at``. Every word has one run at least.
    """
    codes = np.frombuffer(("".join(f" {w} " for w in words) + " " * length).encode("utf-32-le", "replace"), "<u4")
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    runs = np.maximum(sizes - length + 1, 1)
    starts = np.cumsum(runs) - runs
    return codes.astype(np.uint64), np.arange(runs.sum()) + np.repeat(np.cumsum(sizes) - sizes - starts, runs), starts


def _trigram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams of words, and where each word's begin."""
    codes, at, starts = within_words(words, 3)
    mixed = codes[at] * np.uint64(0x9E3779B1) + codes[at + 1] * np.uint64(0x85EBCA77) + codes[at + 2] * np.uint64(0xC2B2AE3D)
    return ((mixed >> np.uint64(7)) % np.uint64(BUCKETS)).astype(np.int64), starts


def letters(piece: str) -> str:
    """The lower-case letters of a piece of text; other characters between letters become one space."""
    return _NOT_LETTERS.sub(" ", piece.lower()).strip()


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets (rows) in each language (columns)."""

    languages: list[str]
    log_probability: np.ndarray
    _rows: dict[str, int] = field(default_factory=dict)
    _likelihood: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "log_probability": self.log_probability, "_rows": {}, "_likelihood": None}

    def word_rows(self, pieces: list[str]) -> np.ndarray:
        """The row of each piece in the table of word likelihoods; row 0 stands for pieces without a letter."""
        try:
            return np.fromiter(map(self._rows.__getitem__, pieces), np.int64, len(pieces))
        except KeyError:
            self._learn(pieces)
            return np.fromiter(map(self._rows.__getitem__, pieces), np.int64, len(pieces))

    def _learn(self, pieces: list[str]) -> None:
        if self._likelihood is None or len(self._rows) > _CACHED_WORDS:
            self._rows.clear()
            self._likelihood = np.zeros((1, len(self.languages)), dtype=np.float32)
        new, words = [], []
        for piece in set(pieces):
            if piece not in self._rows:
                word = letters(piece)
                if word:
                    new.append(piece)
                    words.append(word)
                else:
                    self._rows[piece] = 0
        if not new:
            return
        buckets, starts = _trigram_buckets(words)
        total = np.add.reduceat(self.log_probability[buckets], starts)
        first = len(self._likelihood)
        self._rows.update(zip(new, range(first, first + len(new))))
        self._likelihood = np.concatenate([self._likelihood, total.astype(np.float32)])

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """The share of each language (columns) in each text, given as its pieces; zeros for texts without letters."""
        out = np.zeros((len(texts), len(self.languages)))
        if self._likelihood is None:
            self._learn([])
        rows = self.word_rows([p for pieces in texts for p in pieces])
        text_of = np.repeat(np.arange(len(texts)), [len(p) for p in texts])[rows > 0]
        log_likelihood = self._likelihood[rows[rows > 0]]
        filled, starts = np.unique(text_of, return_index=True)
        if not len(filled):
            return out
        sizes = np.diff(np.append(starts, len(text_of)))
        everything = np.ones((len(filled), len(self.languages)), dtype=bool)
        found, _ = _mixtures(log_likelihood, starts, sizes, everything)
        mixed = np.flatnonzero((found >= SMALLEST_SHARE).sum(axis=1) > 1)
        single = np.zeros_like(found)
        single[np.arange(len(found)), found.argmax(axis=1)] = 1
        if len(mixed):
            words = np.concatenate([np.arange(starts[m], starts[m] + sizes[m]) for m in mixed])
            single[mixed] = _best_sets(log_likelihood[words], sizes[mixed], found[mixed])
        out[filled] = single
        return out


def _mixtures(log_likelihood: np.ndarray, starts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(shares, log_likelihood)`` of each text's best mixture of its allowed languages."""
    best = log_likelihood.max(axis=1, keepdims=True)
    likelihood = np.exp(log_likelihood - best)
    shares = (allowed / allowed.sum(axis=1, keepdims=True)).astype(np.float32)
    for _ in range(_ITERATIONS):
        parts = likelihood * np.repeat(shares, sizes, axis=0) + np.float32(1e-30)
        total = parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts / total, starts) / sizes[:, None]
        shares = np.where(allowed, shares, 0).astype(np.float32)
    total = (likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1) + np.float32(1e-30)
    return shares, np.add.reduceat(np.log(total) + best[:, 0], starts, dtype=np.float64)


def _best_sets(log_likelihood: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shares under the language set with the best penalised likelihood; sets grow in order of share."""
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, out = np.full(len(sizes), -np.inf), np.zeros(shares.shape)
    for size in range(1, shares.shape[1] + 1):
        found, score = _mixtures(log_likelihood, starts, sizes, order < size)
        score = score - (size - 1) * np.log(sizes + 1.0)
        better = score > best
        best[better], out[better] = score[better], found[better]
    return out


def fit(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model to ``labelled`` (text, lang). Rows without a text or a language are ignored.

    Of larger tables about ``max_documents`` rows are used, chosen by a hash of
    the text. Counts are combined in Spark; the driver gets at most one per bucket and language.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, max_documents / max(1, labelled.where("lang is not null").count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if words := letters(text).split():
                    buckets, _ = _trigram_buckets(words)
                    totals[lang] = totals.get(lang, 0) + np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            columns = [pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    column = counts["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=np.int64)
    np.add.at(table, (counts["bucket"].to_numpy(dtype=np.int64), column), counts["n"].to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages`` of every whole text.

    lang_pred is the language with the largest share and score is that share;
    ``languages`` lists all that the text is a mixture of, largest share first.
    A null text or one without a letter is 'und' with score 0, as is every text
    when the model was fitted on nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str]) -> list[list]:
        model = shared.value
        if not model.languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        return [*zip(*_describe(model, model.shares([text.split() for text in texts])))]

    fields = [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("languages", ArrayType(StringType())),
    ]
    return with_text_columns(docs, fields, lambda: predict)


def _describe(model: LanguageModel, shares: np.ndarray) -> list[tuple[str, float, list[str]]]:
    rows = []
    for share, order in zip(shares, np.argsort(-shares, axis=1, kind="stable")):
        found = [model.languages[i] for i in order if share[i] > 0]
        rows.append((found[0], min(1.0, float(share[order[0]])), found) if found else (UNDETERMINED, 0.0, []))
    return rows
