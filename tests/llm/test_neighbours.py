"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np

from corvid.llm import neighbours, queries


def test_recall_against_all_rows(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    table = table[[e is not None and np.isfinite(np.array(e, float)).all() and np.any(e) for e in table["embedding"]]]
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    found = queries.nearest_embeddings(spark, sf001).toPandas()
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        scores = vectors @ vectors[ids == query][0]
        scores[ids == query] = -np.inf
        best = set(ids[np.lexsort((ids, -scores))[:20]])
        mine = found[found["query_id"] == query].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, len(best) + 1))
        assert np.allclose(mine["score"], [scores[ids == v][0] for v in mine["vec_id"]])
        hits, total = hits + len(best & set(mine["vec_id"])), total + len(best)
    assert hits / total >= 0.9


def test_repeated_rows_count_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id = 0", k=3)
    assert [(r["rank"], r.vec_id) for r in found.orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3)]
