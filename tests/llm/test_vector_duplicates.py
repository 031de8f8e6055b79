"""Near-duplicate vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from corvid.llm import vector_duplicates


def test_links_against_all_pairs(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").toPandas()
    table = table[[e is not None and np.isfinite(np.array(e, float)).all() and np.any(e) for e in table["embedding"]]]
    table = table.dropna(subset="label").drop_duplicates("vec_id")
    # The table has few near vectors, so the test adds some around every fifth one, at cosines of about 0.97 to 1.
    random = np.random.default_rng(6)
    near = table[table["vec_id"] % 5 == 0]
    near = near.loc[near.index.repeat(random.integers(1, 12, len(near)))]
    vectors = np.stack(near["embedding"]).astype(float)
    noise = random.normal(size=vectors.shape)
    noise *= np.linalg.norm(vectors, axis=1, keepdims=True) / np.linalg.norm(noise, axis=1, keepdims=True)
    near = near.assign(embedding=list(vectors + noise * random.uniform(0.02, 0.25, (len(near), 1))), vec_id=1_000_000 + np.arange(len(near)))
    table = pd.concat([table, near])
    rows = [(int(v), [float(x) for x in e], str(label)) for v, e, label in zip(table["vec_id"], table["embedding"], table["label"])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = vector_duplicates.near_duplicates(vectors, threshold=0.98).toPandas().set_index("vec_id")
    assert sorted(found.index) == sorted(table["vec_id"])
    listed = expected = joined = 0
    for _, some in table.groupby("label"):
        unit = np.stack([np.array(e, float) for e in some["embedding"]])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        linked = unit @ unit.T >= 0.98
        np.fill_diagonal(linked, False)
        mine = found.loc[some["vec_id"]]
        assert (mine["n_links"].to_numpy() <= linked.sum(axis=1)).all()
        component = mine["component_id"].to_numpy()
        listed, expected = listed + mine["n_links"].sum(), expected + linked.sum()
        joined += (linked & (component[:, None] == component)).sum()
    assert expected > 1000
    assert min(listed, joined) >= 0.99 * expected
