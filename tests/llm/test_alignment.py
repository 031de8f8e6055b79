"""Token alignment against a plain reading of every text, one token pair at a time."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corvid.llm import alignment
from corvid.llm.queries import tokenizer_file
from corvid.llm.storage import stored
from corvid.llm.tokens import _byte_characters

PATH_A, PATH_B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def _spans(tokens):
    at, spans = 0, []
    for number, text in tokens:
        spans.append((number, at, at + len(text)))
        at += len(text)
    return spans


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(PATH_A)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=PATH_B)


def plain_alignment(tokenizers, texts):
    """The expected columns of each text, from all pairs of tokens of its words."""
    a, b = tokenizers
    byte_of = {chr(c): byte for byte, c in _byte_characters().items()}  # the others stand for themselves
    rows, linked = [], []
    for text in texts:
        encoded = a.encode(" " + text, add_special_tokens=False) if text else None
        in_a = [(i, bytes(byte_of.get(c, ord(c)) for c in t)) for i, t in zip(encoded.ids, encoded.tokens)] if text else []
        in_b = [
            (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in (b.encode(text) if text else [])
        ]
        if not text or any(b"".join(t for _, t in tokens) != (" " + text).encode() for tokens in (in_a, in_b)):
            rows.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        spans_a, spans_b = _spans(in_a), _spans(in_b)
        cuts = sorted({e for *_, e in spans_a} & {e for *_, e in spans_b})
        groups, links = [], []
        members = [([], []) for _ in cuts]
        for side, spans in enumerate((spans_a, spans_b)):
            for span in spans:
                members[bisect_left(cuts, span[2])][side].append(span)
        for group_a, group_b in members:
            groups.append("|".join(",".join(str(s[0]) for s in group) for group in (group_a, group_b)))
            links += [(x[0], y[0]) for x in group_a for y in group_b if x[1] < y[2] and y[1] < x[2]]
        rows.append((len(in_a), len(in_b), len(cuts), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        linked.append(links)
    counts = Counter(pair for links in linked for pair in links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [
        (*row[:4], sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), row[4])
        for row, links in zip(rows, linked)
    ]


def test_alignment_equals_a_plain_reading(spark, sf0001, tokenizers):
    odd = [
        None, "", " ", "  ", "a", " a", "a ", "a  b", "x\n y", "▁", "x▁y", "<|endoftext|> <s> <0x41>", "İstanbul’da 中文 🙂",
        "\x00", "tab\there", "don't  stop", "a" * 3_000, "1234567 " * 700,
    ]
    stored = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts = odd + stored + odd
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    found = alignment.align(docs, PATH_A, PATH_B).toPandas().sort_values("doc_id")
    wanted = plain_alignment(tokenizers, texts)
    assert [*found.drop(columns="doc_id").itertuples(index=False, name=None)] == wanted


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, PATH_A, PATH_B).count() == 0


def test_piece_tables_stay_small_over_many_batches():
    aligner = alignment.Aligner(PATH_A, PATH_B)
    size = 60_000
    for batch in range(3):
        # Words made up for the test, none of them twice.
        aligner.align([batch], [" ".join(f"w{batch * size + i}" for i in range(size))])
    for table in (aligner._a, aligner._b):
        assert len(table._at_start) + len(table._after_space) < 2.5 * size


def test_wide_rows_are_stored_in_small_row_groups(spark):
    rows = spark.range(0, 40, 1, 1).select(F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 2_000_000)).alias("links"))
    (file,) = stored(rows, "wide-rows", alignment.ROW_GROUP_BATCHES).inputFiles()
    found = pq.ParquetFile(file.removeprefix("file:")).metadata
    assert found.num_rows == 40
    assert max(found.row_group(i).total_byte_size for i in range(found.num_row_groups)) < 20_000_000
