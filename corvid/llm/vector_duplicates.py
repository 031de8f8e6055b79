"""Near-duplicate vectors by NN-descent.

A neighbour graph starts from groups of vectors on the same side of random planes
and is refined by comparing the neighbours of every vector with each other.
The pairs that reach the threshold exactly are the links. Vectors that links
connect never count against the length of each other's neighbour lists: they are
searched again for neighbours outside their component, until the nearest of those
lie below the threshold, so a crowd of duplicates hides no link to another crowd.
An audit compares a bounded sample with all rows, and the search goes on while it
finds a link that is missing. The components are then compared in full, which gives
every vector's number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.components import connected_components
from corvid.llm.storage import stored
from corvid.llm.vectors import by_length, matrix, usable_vectors

#: Neighbours below the threshold that are kept per vector, and those a local comparison takes in;
#: as many again from the vector's own component.
NEIGHBOURS, JOINED = 6, 10
#: Random groupings that start the graph, the planes' most, and the vectors per group aimed at.
GROUPINGS, MOST_PLANES, GROUP = 6, 32, 256
DESCENTS = 2
AUDITED = 200
#: Vectors compared with each other in one task.
BLOCK = 2_048
#: How far a similarity of rounded vectors may lie below the true one.
_ROUNDING = 0.02

#: ``apart``: the two are in different components.
_PAIRS = "a long, b long, similarity float, apart boolean"


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = matrix(vectors)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, column)`` of the ``k`` largest finite entries of every row (the last axis)."""
    k = min(k, similarity.shape[-1])
    top = np.argpartition(similarity, -k, axis=-1)[..., -k:]
    return top, np.take_along_axis(similarity, top, axis=-1)


def _sketches(rows: DataFrame, dimensions: int, planes: int, seed: int) -> DataFrame:
    """``id, label, component, sketch, sides``: the unit vector in one byte per component, and its side of each grouping's planes."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        normals = np.random.default_rng(seed).normal(size=(dimensions, GROUPINGS * planes))
        for batch in batches:
            if len(batch):
                unit = _unit(batch["embedding"])
                sides = (unit @ normals > 0).reshape(len(unit), GROUPINGS, planes) @ (1 << np.arange(planes, dtype=np.int64))
                scale = 127 / np.abs(unit).max(axis=1, keepdims=True)
                rounded = np.round(unit * scale).astype(np.int8)
                yield batch[["id", "label", "component"]].assign(sketch=[r.tobytes() for r in rounded], sides=list(sides))

    return rows.mapInPandas(sketch, "id long, label string, component long, sketch binary, sides array<long>")


def _read_sketches(sketches: list[bytes], dimensions: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(sketches), np.int8).reshape(-1, dimensions).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _first_graph(sketches: DataFrame, dimensions: int) -> DataFrame:
    """Each vector's nearest outside and inside its component, in its group of every grouping; crowded groups are split at random."""
    placed = sketches.select("id", "label", "component", "sketch", F.posexplode("sides").alias("grouping", "side"))
    by = ["label", "grouping", "side"]
    blocks = placed.groupBy(*by).agg(F.ceil(F.count("*") / (4 * GROUP)).alias("blocks"))
    placed = placed.join(blocks, by).withColumn("block", F.pmod(F.xxhash64("id", "grouping"), "blocks"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, rows = group["id"].to_numpy(), _read_sketches(group["sketch"].to_list(), dimensions)
        similarity = rows @ rows.T
        np.fill_diagonal(similarity, -2)
        component = group["component"].to_numpy()
        together, parts = component[:, None] == component, []
        for apart in (True, False):
            other, value = _best(np.where(together != apart, similarity, -2), NEIGHBOURS)
            parts.append(pd.DataFrame({"a": np.repeat(ids, other.shape[1]), "b": ids[other.ravel()], "similarity": value.ravel(), "apart": apart}))
        found = pd.concat(parts)
        return found[found["similarity"] > -2]

    return placed.select(*by, "block", "id", "component", "sketch").groupBy(*by, "block").applyInPandas(compare, _PAIRS)


def _shortlist(pairs: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs: all between components that may reach ``threshold``, and each vector's nearest of the others."""
    pairs = pairs.groupBy("a", "b", "apart").agg(F.max("similarity").alias("similarity"))
    near = F.col("apart") & (F.col("similarity") >= threshold - _ROUNDING)
    place = F.row_number().over(Window.partitionBy("a", "apart", near).orderBy(F.desc("similarity"), "b"))
    return pairs.withColumn("place", place).where(near | (F.col("place") <= NEIGHBOURS)).select("a", "b", "similarity", "apart")


def _descend(graph: DataFrame, sketches: DataFrame, dimensions: int) -> DataFrame:
    """Pairs between components among the neighbours of every vector, in either direction of the graph."""
    both = graph.union(graph.select("b", "a", "similarity", "apart")).distinct()
    nearest = F.row_number().over(Window.partitionBy("a", "apart").orderBy(F.desc("similarity"), "b"))
    both = both.withColumn("place", nearest).where(F.col("place") <= JOINED).select("a", F.col("b").alias("id"))
    around = both.join(sketches.select("id", "component", "sketch"), "id").groupBy("a").agg(F.collect_list(F.struct("id", "component", "sketch")).alias("near"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby(batch["near"].map(len)):
                if size < 2:
                    continue
                ids = np.array([n["id"] for near in some["near"] for n in near], dtype=np.int64).reshape(-1, size)
                rows = _read_sketches([n["sketch"] for near in some["near"] for n in near], dimensions).reshape(-1, size, dimensions)
                similarity = rows @ rows.transpose(0, 2, 1)
                component = np.array([n["component"] for near in some["near"] for n in near], dtype=np.int64).reshape(-1, size)
                similarity[component[:, :, None] == component[:, None]] = -2
                other, value = _best(similarity, 2)
                partner = np.take_along_axis(np.broadcast_to(ids[:, None], similarity.shape), other, axis=2)
                found = pd.DataFrame({"a": np.repeat(ids.ravel(), other.shape[2]), "b": partner.ravel(), "similarity": value.ravel(), "apart": True})
                yield found[found["similarity"] > -2]

    return around.mapInPandas(compare, _PAIRS)


def _search(rows: DataFrame, threshold: float, seed: int) -> DataFrame:
    """``a, b``: the links found between different components of ``rows`` (id, label, embedding, component)."""
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0]
    if not largest:
        return rows.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    dimensions = rows.select(F.size("embedding")).first()[0]
    planes = min(MOST_PLANES, max(0, int(largest // GROUP)).bit_length())
    sketches = stored(_sketches(rows, dimensions, planes, seed), "vector-sketches")
    graph = stored(_shortlist(_first_graph(sketches, dimensions), threshold), "neighbour-graph")
    for _ in range(DESCENTS):
        graph = stored(_shortlist(graph.union(_descend(graph, sketches, dimensions)), threshold), "neighbour-graph")
    return _true_links(graph, rows, threshold)


def _crowded(rows: DataFrame) -> DataFrame:
    """The vectors of ``rows`` with two others or more in their component, whose lists these may have filled."""
    return rows.join(rows.groupBy("component").count().where("count > 2"), "component", "left_semi")


def _true_links(pairs: DataFrame, rows: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose cosine, in double precision, is ``threshold`` or more."""
    left = rows.select(F.col("id").alias("a"), F.col("embedding").alias("va"))
    right = rows.select(F.col("id").alias("b"), F.col("embedding").alias("vb"))
    pairs = pairs.where(F.col("apart") & (F.col("similarity") >= threshold - _ROUNDING)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.loc[(_unit(batch["va"]) * _unit(batch["vb"])).sum(axis=1) >= threshold, ["a", "b"]]

    return pairs.join(left, "a").join(right, "b").select("a", "b", "va", "vb").mapInPandas(verify, "a long, b long")


def _missing_links(rows: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Links of a bounded sample of ``rows`` (id, label, embedding, component) to other components."""
    share = AUDITED / max(1, rows.count())
    probes = rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < int(1 + share * 1_000_000)).limit(2 * AUDITED).toPandas()
    if probes.empty:
        return rows.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    unit, ids, labels, parts = _unit(probes["embedding"]), *(probes[c].to_numpy() for c in ("id", "label", "component"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = unit @ _unit(batch["embedding"]).T >= threshold
                near &= (labels[:, None] == batch["label"].to_numpy()) & (parts[:, None] != batch["component"].to_numpy())
                probe, row = np.nonzero(near)
                yield pd.DataFrame({"a": ids[probe], "b": batch["id"].to_numpy()[row]})

    return rows.mapInPandas(compare, "a long, b long")


def _link_counts(rows: DataFrame, threshold: float) -> DataFrame:
    """``id, links``: for ``rows`` (id, component, copies, embedding), the other vectors of the component at ``threshold``.

    Small components share a task; large ones are compared block by block.
    """
    sizes = rows.groupBy("component").agg(F.count("*").alias("size"))
    bins = rows.count() // BLOCK + 1
    rows = rows.join(sizes.where("size > 1"), "component")
    small = F.col("size") <= BLOCK
    blocks = F.when(small, 1).otherwise(F.ceil(F.col("size") / BLOCK)).cast("int")
    rows = rows.select(
        "id", "component", "copies", "embedding", blocks.alias("blocks"),
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(-1 - F.col("component")).alias("bin"),
    ).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    left = rows.select("id", "component", "embedding", "bin", "own", other)
    right = rows.select("id", "component", "copies", "embedding", "bin", F.col("own").alias("other"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("own"))
    right = right.toDF(*right.columns)

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"id": np.zeros(0, np.int64), "links": np.zeros(0, np.int64)})]
        others = dict(iter(right.groupby("component")))
        for component, some in left.groupby("component"):
            if component in others:
                near = others[component]
                linked = _unit(some["embedding"]) @ _unit(near["embedding"]).T >= threshold
                linked &= some["id"].to_numpy()[:, None] != near["id"].to_numpy()
                parts.append(pd.DataFrame({"id": some["id"], "links": linked @ near["copies"].to_numpy()}))
        return pd.concat(parts)

    by = ["bin", "own", "other"]
    counted = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def _with_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    component = connected_components(links).withColumnRenamed("node", "id")
    placed = rows.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return stored(placed, "vector-components")


def _linked(usable: DataFrame, threshold: float) -> DataFrame:
    """``near_duplicates`` of rows (vec_id, embedding, label) with labels and vectors of one length."""
    rows = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    placed = searched = rows.withColumn("component", F.col("id"))
    links = None
    # Every round but the last joins components, so the search ends.
    for search in count():
        found = stored(_search(searched, threshold, search), "vector-links")
        complete = found.isEmpty()
        if complete:
            found = stored(_missing_links(placed, threshold, search), "missing-links")
            if found.isEmpty():
                break
        links = found if links is None else links.union(found)
        placed = _with_components(rows, links)
        searched = placed if complete else _crowded(placed)
    counted = placed.join(_link_counts(placed, threshold), "id", "left")
    counted = counted.select("label", "embedding", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = usable.join(counted, ["label", "embedding"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicates(table: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is ``threshold``
    or more. Copies are compared once and count as links of each other. Vectors
    of different lengths do not link, and those without a direction or a label link
    with nothing. One row of each component is kept, the one with the smallest vec_id.
    """
    table = table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    usable = stored(usable_vectors(table.where("label is not null")), "labelled-vectors")
    nothing = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    compared = by_length(usable)
    if not compared:
        return nothing
    linked = reduce(DataFrame.union, [_linked(some, threshold) for some in compared])
    ids = reduce(DataFrame.union, [some.select("vec_id") for some in compared])
    return linked.union(nothing.join(ids, "vec_id", "left_anti"))
