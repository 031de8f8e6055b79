"""Token ids of whole texts from a public tokenizer file.

The byte-level tokenizers read here never form a token across a space that
precedes a visible character, so texts are cut there. The distinct pieces of a
batch are split into words and the marks after them. These are looked up in a
table that the worker process keeps, and only those not seen before go through
the tokenizer. The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Spark runs a process per core already; the library's own threads would only contend.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Pieces that a worker process keeps before it starts afresh, about 200 bytes each.
CACHED_PIECES = 500_000
#: Longer pieces are encoded each time, so that the table's memory stays bounded.
CACHED_PIECE_CHARS = 64
#: Characters of text encoded together; a longer text is encoded alone.
BATCH_CHARS = 4_000_000

_SPACES = re.compile(r" (?!\S)")
_BEFORE_WORD = re.compile(r" (?=\S)")
#: White space other than single line breaks between visible characters.
_OTHER_BREAKS = r"\A\n|\n\n|\n\z|[\t\x0B-\r\x1C-\x1F\x{85}\p{Z}]"
#: Marks that never join a word before them in one token.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Latin letters, in lower case too; words of them are encoded directly.
_LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c.lower().isalpha())

#: Gives the ids of each of some pieces, which follow the text named first.
Encode = Callable[[str, list[str]], Iterable[Sequence[int]]]


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


_BYTE_CHARACTERS = _byte_characters()
_SPACE = chr(_BYTE_CHARACTERS[0x20])
#: Bytes of letters beyond ASCII that other characters stand for, each with its character.
_HIDDEN = [(chr(b), chr(c)) for b, c in _BYTE_CHARACTERS.items() if b >= 0x80 and b != c]


class PieceTable:
    """Encodes texts to little-endian unsigned 32-bit ids, each distinct piece once.

    Subclasses say where texts may be cut and encode the pieces.
    """

    #: Matches in texts that hold a space where no cut may be, and the cuts of such texts.
    no_cut, cut = _SPACES, _BEFORE_WORD

    def __init__(self, cached_pieces: int = CACHED_PIECES) -> None:
        self._cached_pieces = cached_pieces
        self._forget()

    def _forget(self) -> None:
        # The ids of all known pieces lie end to end; a table gives each piece its place among them.
        self._at_start: dict[str, int] = {}
        self._after_space: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        found, first, size = [], 0, 0
        for last, text in enumerate(texts, 1):
            size += len(text or "")
            if size > BATCH_CHARS or last == len(texts):
                found += self._encode([t or "" for t in texts[first:last]])
                first, size = last, 0
        return found

    def _encode(self, texts: list[str]) -> list[bytes]:
        if max(len(self._ends), len(self._ids) // CACHED_PIECE_CHARS) > self._cached_pieces:
            self._forget()
        # A space before another one, or at the end, is no place to cut.
        spaced = np.array([bool(self.no_cut.search(t)) for t in texts])
        order = np.argsort(spaced, kind="stable")
        kind = pa.list_(pa.large_string())
        even = pc.split_pattern(pa.array([texts[i] for i in order[: len(texts) - spaced.sum()]], pa.large_string()), " ")
        odd = pa.array([self.cut.split(texts[i]) for i in np.flatnonzero(spaced)], kind)
        rows = pa.concat_arrays([even.cast(kind), odd])

        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).to_numpy())])
        pieces = rows.flatten()
        is_first = np.zeros(len(pieces), dtype=bool)
        is_first[starts[:-1]] = True
        number = np.empty(len(pieces), dtype=np.int64)
        parts, counts, numbered = [], [], 0
        for known, before, chosen in ((self._at_start, "", is_first), (self._after_space, " ", ~is_first)):
            distinct = pieces.filter(pa.array(chosen)).dictionary_encode()
            number[chosen] = distinct.indices.to_numpy() + numbered
            numbered += len(distinct.dictionary)
            for found, all_found in zip(self._parts(known, before, distinct.dictionary), (parts, counts)):
                all_found.append(found)

        # The ids of the distinct pieces first, then those of the texts.
        ids, ends = _joined(np.frombuffer(self._ids, np.uint32), np.frombuffer(self._ends, np.int64), np.concatenate(parts))
        ids, ends = _joined(ids, ends[np.concatenate([[0], np.cumsum(np.concatenate(counts))])], number)
        data = ids.astype("<u4", copy=False).tobytes()
        cuts = ends[starts] * 4
        found = [b""] * len(texts)
        for i, first, last in zip(order.tolist(), cuts.tolist(), cuts[1:].tolist()):
            found[i] = data[first:last]
        return found

    def _parts(self, known: dict[str, int], before: str, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(places, counts)``: the places of the parts of all ``pieces``, end to end, and how many each piece has."""
        return self._places(known, before, pieces, self._piece_ids), np.ones(len(pieces), dtype=np.int64)

    def _piece_ids(self, before: str, pieces: list[str]) -> Iterable[Sequence[int]]:
        """The ids of each of the ``pieces``, which follow ``before``."""
        raise NotImplementedError

    def _places(self, known: dict[str, int], before: str, pieces: pa.Array, encode: Encode) -> np.ndarray:
        """The place of each piece's ids; ``encode`` gives those of pieces that are not ``known``."""
        distinct = pieces.dictionary_encode()
        # Several times faster than ``to_pylist``.
        names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = np.fromiter(map(known.get, names, repeat(-1)), np.int64, len(names))
        is_new = places < 0
        if is_new.any():
            new = [*compress(names, is_new.tolist())]
            added = range(len(self._ends) - 1, len(self._ends) - 1 + len(new))
            ids, ends = self._ids, self._ends
            for found in encode(before, new):
                ids.extend(found)
                ends.append(len(ids))
            places[is_new] = added
            known.update(zip(new, added))
            for piece in [p for p in new if len(p) > CACHED_PIECE_CHARS]:
                del known[piece]
        return places[distinct.indices.to_numpy()]


def _joined(ids: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` that are ``chosen`` by number, end to end; ``ends`` begins with 0, as do the new ends."""
    sizes = np.diff(ends)[chosen]
    upto = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.repeat(ends[chosen] - upto[:-1], sizes) + np.arange(upto[-1])], upto


class PieceEncoder(PieceTable):
    """Ids of a byte-level tokenizer file.

    With ``plain`` the strings of special tokens inside texts are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False, cached_pieces: int = CACHED_PIECES):
        super().__init__(cached_pieces)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        self._model = self._tokenizer.model
        normalizer = self._tokenizer.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._keeps_space = len(self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0]) == 2
        self.vocabulary = self._tokenizer.get_vocab_size()

    def _parts(self, known: dict[str, int], before: str, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lines, piece = _split_lines(pieces)
        is_first = np.diff(piece, prepend=-1) != 0
        # Most lines are a word, which the tokenizer takes as one run of letters, and any marks after it.
        tails = pc.utf8_ltrim(lines, _LETTERS)
        is_word = pc.and_(pc.not_equal(tails, lines), pc.equal(pc.ascii_ltrim(tails, _MARKS), ""))
        is_word = _mask(pc.and_(is_word, pc.less_equal(pc.binary_length(lines), CACHED_PIECE_CHARS)))
        words = pc.ascii_rtrim(lines, _MARKS)
        if self._lowers:
            words = pc.utf8_lower(words)

        # Up to three parts a line: the break before it, the word or whole line, and the marks.
        places = np.full((len(lines), 3), -1)
        for column, table, space, chosen, texts, encode in (
            (0, self._at_start, "", ~is_first, pa.repeat(pa.scalar("\n", pa.large_string()), len(lines)), self._piece_ids),
            (1, known, before, is_first & is_word, words, self._word_ids),
            (1, known, before, is_first & ~is_word, lines, self._piece_ids),
            (1, self._at_start, "", ~is_first & is_word, words, self._word_ids),
            (1, self._at_start, "", ~is_first & ~is_word, lines, self._piece_ids),
            (2, self._at_start, "", is_word & _mask(pc.not_equal(tails, "")), tails, self._piece_ids),
        ):
            if chosen.any():
                places[chosen, column] = self._places(table, space, texts.filter(pa.array(chosen)), encode)
        is_part = places >= 0
        counts = np.bincount(piece, is_part.sum(axis=1), len(pieces)).astype(np.int64)
        in_order = np.argsort(piece, kind="stable")
        return places[in_order][is_part[in_order]], counts

    def _piece_ids(self, before: str, pieces: list[str]) -> Iterable[Sequence[int]]:
        for piece in pieces:
            yield self._tokenizer.encode(before + piece, add_special_tokens=False).ids if before or piece else []

    def _word_ids(self, before: str, words: list[str]) -> Iterable[Sequence[int]]:
        text = " ".join(words)
        if not text.isascii():
            text = text.encode().decode("latin-1")
            for hidden, shown in _HIDDEN:
                text = text.replace(hidden, shown)
        if before and self._keeps_space:
            text = _SPACE + text.replace(" ", " " + _SPACE)
        tokenize = self._model.tokenize
        return ([t.id for t in tokenize(word)] for word in text.split(" "))


def _mask(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _split_lines(pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``(lines, piece)``: the lines of ``pieces``, and the number of the piece that each belongs to.

    A single line break between visible characters is a token, or nothing, of
    its own; pieces with other white space stay whole. Lines of a piece follow
    one another.
    """
    has_lines = _mask(pc.match_substring(pieces, "\n"))
    at = np.flatnonzero(has_lines)
    at = at[~_mask(pc.match_substring_regex(pieces.filter(pa.array(has_lines)), _OTHER_BREAKS))]
    if not len(at):
        return pieces, np.arange(len(pieces))
    is_whole = np.ones(len(pieces), dtype=bool)
    is_whole[at] = False
    rows = pc.split_pattern(pieces.take(pa.array(at)), "\n")
    lines = pa.concat_arrays([pieces.filter(pa.array(is_whole)), rows.flatten()])
    return lines, np.concatenate([np.flatnonzero(is_whole), np.repeat(at, pc.list_value_length(rows).to_numpy())])


@lru_cache(maxsize=4)
def encoder(path: str, plain: bool = False, cached_pieces: int = CACHED_PIECES) -> PieceEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    return PieceEncoder(path, plain, cached_pieces)


def byte_lengths(path: str) -> np.ndarray:
    """How many bytes of text each id of a byte-level tokenizer file stands for."""
    vocabulary = Tokenizer.from_file(path).get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    lengths[[*vocabulary.values()]] = [*map(len, vocabulary)]
    return lengths
