"""Ids of odd texts against those of the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corvid.llm.queries import tokenizer_file
from corvid.llm.tokens import PieceEncoder

#: Made-up parts of texts that tokenizers cut in unusual ways.
PARTS = [
    "a", "B", "é", "İ", "ı", "ſ", "ß", "Ǆ", "̇", "'", "s", "'S", " ", "  ", "\n", "\t", "<|endoftext|>", "<|startoftext|>",
    "1", "12", ".", "!", "—", "中", "ﬁ", "Å", "ŉ", " ", " ", "\x1c", "\x85", "ª", "can't", "Σ", "ς", "-", "_",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_ids_equal_those_of_the_tokenizer(name, plain):
    draw = random.Random(7)
    texts = ["", None, "İstanbul", *("".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(20_000)), "x" * 5_000]
    encoder = PieceEncoder(tokenizer_file(name), plain)
    found = encoder.encode_all(texts[:9_000]) + encoder.encode_all(texts[9_000:])
    wanted = encoder._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [w.ids for w in wanted]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_with_marks_and_line_breaks(name):
    # Made-up words of Latin letters, some longer than the pieces that are kept, with marks and lines between them.
    draw = random.Random(11)
    ends = ["", "", ",", ".", "...", "!?", ".\nThen", "\n", ",\nyes.\nNo", "x" * 70 + ".", "." * 70, "'s", "'ll,", "İ,", "'"]
    words = ["".join(draw.choices("abeiorstÉéßñöØŁł", k=draw.randint(1, 9))) + draw.choice(ends) for _ in range(20_000)]
    texts = [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)]
    encoder = PieceEncoder(tokenizer_file(name), cached_pieces=5_000)
    found = [ids for i in range(0, len(texts), 100) for ids in encoder.encode_all(texts[i : i + 100])]
    wanted = encoder._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [w.ids for w in wanted]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_kept_once_whatever_marks_and_lines_follow(name):
    encoder = PieceEncoder(tokenizer_file(name))
    text = "so river river, river. (river) river!? river\nbank river;\nbank. river..."
    assert np.frombuffer(encoder.encode_all([text])[0], "<u4").tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(encoder._after_space) == ["(river)", "river"]
