"""Whole-table properties of the document queries, checked independently of the operators."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from corvid.llm import queries


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").toPandas().sort_values("doc_id", ignore_index=True)


def _ids(name, texts, end):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(name))
    encoded = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*e.ids, end], dtype="<u4") for e in encoded]


def test_token_files_return_the_ids_of_every_text(spark, sf001, docs):
    found = queries.document_token_files(spark, sf001).toPandas().sort_values("doc_id", ignore_index=True)
    ids = _ids("word_bpe_49k.json", docs["text"], 1)
    assert found["doc_id"].tolist() == docs["doc_id"].tolist()
    assert found["n_tokens"].tolist() == [len(i) for i in ids]
    assert found["start"].tolist() == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert found["ids_crc32"].tolist() == [zlib.crc32(i.tobytes()) for i in ids]


def test_packing_places_every_id_once_with_little_padding(spark, sf001, docs):
    found = queries.packed_documents(spark, sf001).toPandas()
    ids = dict(zip(docs["doc_id"], _ids("byte_bpe_50k.json", docs["text"], 0)))
    for doc_id, pieces in found.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert pieces["start"].tolist() == np.cumsum([0, *pieces["length"]])[:-1].tolist()
        assert pieces["length"].sum() == len(ids[doc_id]) == pieces["doc_tokens"].iloc[0]
        for start, length, crc in zip(pieces["start"], pieces["length"], pieces["ids_crc32"]):
            assert crc == zlib.crc32(ids[doc_id][start : start + length].tobytes())
    assert set(found["doc_id"]) == set(ids)
    for _, sequence in found.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == np.cumsum([0, *sequence["length"]])[:-1].tolist()
    used = found.groupby("sequence_id")["length"].sum()
    assert used.max() <= 1024
    assert used.sum() / (len(used) * 1024) > 0.98


def test_shards_hold_equal_counts_and_gapless_slots(spark, sf001, docs):
    found = queries.sharded_documents(spark, sf001).toPandas()
    assert sorted(found["doc_id"]) == docs["doc_id"].tolist()
    sizes = found.groupby("shard").size()
    assert len(sizes) == 40 and sizes.max() - sizes.min() <= 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    text = docs.set_index("doc_id")["text"].fillna("")
    for row in found.itertuples():
        data = text[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data))


def _plain_simhash(text: str) -> int:
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_comparing_all_pairs(spark, sf001, docs):
    found = queries.simhash_components(spark, sf001).toPandas().set_index("doc_id")
    prints = np.array([_plain_simhash(t) for t in docs["text"]], dtype=np.uint64)
    assert found.loc[docs["doc_id"], "fingerprint"].tolist() == [f"{p:016x}" for p in prints]
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    label = docs["doc_id"].to_numpy().copy()
    while True:
        lowest = np.where(near, label, label.max()).min(axis=1)
        if (lowest == label).all():
            break
        label = lowest
    assert found.loc[docs["doc_id"], "component_id"].tolist() == label.tolist()


def test_languages_of_held_out_documents(spark, sf001, docs):
    found = queries.document_languages(spark, sf001).toPandas().merge(docs, on="doc_id")
    assert len(found) == len(docs)
    assert (found["held_out"] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in found["doc_id"]]).all()
    held_out = found[found["held_out"] & found["lang"].notna()]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97
    assert found["score"].between(0, 1).all()
