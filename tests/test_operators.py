"""Operators against brute-force answers on small rows built here."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from corvid.operators import merge, profile, stats
from corvid.operators.cleaning import CategoryImputer, MeanImputer
from corvid.operators.joins import lookup_join
from corvid.sources.versions import latest_version
from corvid.operators.ranking import rows_at_max, top_k, with_positions


def test_histogram_dense_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 10]] + [(None,)], "x double")
    rows = stats.histogram_dense(df, "x", 5).collect()
    assert [r["count"] for r in rows] == [2, 2, 0, 0, 1]
    assert rows[0]["bin_start"] == 0.0 and rows[-1]["bin_end"] == 10.0
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert [tuple(r) for r in stats.histogram_dense(const, "x", 30).collect()] == [(0, 4.0, 4.0, 2)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert stats.histogram_dense(empty, "x", 30).collect() == []


def test_histogram_dense_matches_rdd_histogram(spark):
    rnd = random.Random(3)
    vals = [rnd.gauss(0, 30) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    ours = [r["count"] for r in stats.histogram_dense(df, "x", 30).collect()]
    _, counts = spark.sparkContext.parallelize(vals, 4).histogram(30)
    assert ours == counts


def test_histogram_sparse_puts_maximum_in_own_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 0, 5, 20]], "x double")
    rows = [tuple(r) for r in stats.histogram_sparse(df, "x", 20).collect()]
    assert rows == [(0, 0.0, 1.0, 2), (5, 5.0, 6.0, 1), (20, 20.0, 21.0, 1)]
    const = spark.createDataFrame([(7.0,)], "x double")
    assert [tuple(r) for r in stats.histogram_sparse(const, "x", 20).collect()] == [(0, 7.0, 7.0, 1)]


def test_pair_stats_nulls_and_constants(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (None, 7.0, 5.0), (4.0, 8.5, 5.0)], "y double, x double, c double"
    )
    rows = {r["column"]: r for r in stats.cov_corr_with_target(df, "y", ["x", "c", "y"]).collect()}
    xs, ys = [2.0, 4.0, 8.5], [1.0, 2.0, 4.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    cov = sum((a - mx) * (b - my) for a, b in zip(xs, ys)) / 2
    assert math.isclose(rows["x"]["covariance"], cov)
    assert rows["c"]["correlation"] is None and rows["c"]["covariance"] == 0.0
    assert math.isclose(rows["y"]["correlation"], 1.0)


def test_pairwise_correlation_flags(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i + 1, float(i % 2), 3.0) for i in range(10)], "a double, b double, c double, k double")
    rows = {(r.col_a, r.col_b): r for r in stats.pairwise_correlation(df, ["a", "b", "c", "k"]).collect()}
    assert len(rows) == 6
    assert rows[("a", "b")].flagged and math.isclose(rows[("a", "b")].correlation, 1.0)
    assert rows[("a", "k")].correlation is None and rows[("a", "k")].flagged is False


def test_profiles(spark):
    df = spark.createDataFrame(
        [("BNA", 1, None, float("nan"), None), ("", 1, None, 1.0, "x"), ("ok", 1, None, 2.0, None), ("None", None, None, None, None)],
        "t string, i int, z string, d double, s string",
    )
    missing = {r["column"]: r["missing"] for r in profile.missing_profile(df).collect()}
    assert missing == {"t": 3, "i": 1, "z": 4, "d": 2, "s": 3}
    exact = {r["column"]: r["missing"] for r in profile.missing_profile(df, match="exact").collect()}
    assert exact["t"] == 2
    distinct = {r["column"]: r["distinct_values"] for r in profile.distinct_counts(df).collect()}
    assert distinct == {"t": 4, "i": 2, "z": 1, "d": 4, "s": 2}
    const = {r["column"]: r["constant"] for r in profile.constant_columns(df).collect()}
    assert const == {"t": False, "i": False, "z": True, "d": False, "s": False}
    triage = {r["column"]: (r["nulls"], r["verdict"], r["remaining_rows"]) for r in profile.null_triage(df).collect()}
    assert triage["z"] == (4, "drop", 3) and triage["s"] == (3, "drop", 3)
    assert triage["i"] == (1, "filter", 3) and triage["t"] == (0, "keep", 3)


def test_imputers(spark):
    df = spark.createDataFrame(
        [(-3, -1.0, "a"), (-4, float("nan"), "b"), (None, None, "b"), (-4, 2.0, None), (None, None, "a")],
        "i int, d double, s string",
    )
    m = MeanImputer(["i", "d"]).fit(df)
    assert m.values == {"i": -3, "d": 0.5}
    out = m.transform(df).collect()
    assert [r.i for r in out] == [-3, -4, -3, -4, -3]
    assert math.isnan(out[1].d) and out[2].d == 0.5
    c = CategoryImputer(["s"], "rarest").fit(df)
    assert c.values == {"s": "a"}
    assert CategoryImputer(["s"], "most_frequent").fit(df).values == {"s": "a"}
    allnull = spark.createDataFrame([(None,)], "s string")
    assert CategoryImputer(["s"]).fit(allnull).values == {"s": None}


def test_with_positions_matches_sorted_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, 1, 2, 3, 4]), rnd.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v int, g string")
    out = with_positions(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], rank_by=["v"], num_partitions=6).collect()
    expect = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [r.id for r in sorted(out, key=lambda r: r.position)] == [r[0] for r in expect]
    first_pos = {}
    for pos, r in enumerate(expect, start=1):
        first_pos.setdefault(r[1], pos)
    assert all(r["rank"] == first_pos[r.v] for r in out)


def test_top_k_and_rows_at_max(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(20)], "id long, v long")
    top = top_k(df, [F.col("v").desc(), F.col("id").asc()], 3).collect()
    assert [(r.id, r["rank"]) for r in top] == [(4, 1), (9, 2), (14, 3)]
    assert sorted(r.id for r in rows_at_max(df, "v").collect()) == [4, 9, 14, 19]


def test_lookup_join_keeps_every_row(spark):
    people = spark.createDataFrame([(1, "AB"), (2, "ab"), (3, None), (4, "ZZ"), (5, "AB")], "id long, country string")
    codes = spark.createDataFrame([("AB", "+1"), ("CD", "+2")], "country string, prefix string")
    out = {r.id: r.prefix for r in lookup_join(people, codes, "country", "prefix").collect()}
    assert out == {1: "+1", 2: None, 3: None, 4: None, 5: "+1"}


def test_latest_per_key_laws(spark, tmp_path):
    rows = [(1, "f1", "a"), (1, "f2", "b"), (2, "f1", "c"), (2, "f1", "c"), (3, "f3", "d"), (1, "f3", "e")]
    df = spark.createDataFrame(rows, "k long, file string, v string")
    all_at_once = sorted(tuple(r) for r in merge.latest_per_key(df, "k", "file").collect())
    assert all_at_once == [(1, "f3", "e"), (2, "f1", "c"), (3, "f3", "d")]
    table = str(tmp_path / "t")
    for f in ["f1", "f2", "f3"]:
        merge.upsert(spark, table, df.where(F.col("file") == f), "k", "file")
    assert sorted(tuple(r) for r in merge.read_current(spark, table).collect()) == all_at_once
    version = latest_version(spark, table)
    again = merge.upsert(spark, table, df.where(F.col("file") == "f2"), "k", "file")
    assert sorted(tuple(r) for r in again.collect()) == all_at_once
    assert latest_version(spark, table) == version  # nothing new was written


def test_word_count_brute_force(spark):
    # Made-up lines with tabs, doubled spaces, case and punctuation.
    lines = ["the cat  The cat,", "", "\tto be or not to be ", "TO to"]
    from corvid.plans.books import word_counts

    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.word: r["count"] for r in word_counts(df).collect()}
    want = Counter(t for v in lines for t in v.split(" ") if t != "")
    assert got == dict(want)


def test_ranks_with_a_tie_spanning_partitions(spark):
    # One value holds most rows, so its tie group crosses several range partitions.
    rows = [(i, 7 if i % 10 else i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v long")
    out = with_positions(df, [F.col("v").desc(), F.col("id").asc()], rank_by=["v"], num_partitions=8).collect()
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    first_pos = {}
    for pos, r in enumerate(expect, start=1):
        first_pos.setdefault(r[1], pos)
    assert sorted(r.position for r in out) == list(range(1, 2001))
    assert all(r["rank"] == first_pos[r.v] for r in out)
    assert len({r.v for r in out if r["rank"] == 1}) == 1


def test_union_all_and_flat_map(spark):
    from corvid.operators.sets import flat_map, union_all

    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([("2", "y"), ("NA", "z"), ("2", "y")], "id string, v string")
    rows = sorted((r.id, r.v) for r in union_all([a, b]).collect())
    assert rows == [("1", "x"), ("2", "y"), ("2", "y"), ("NA", "z")]
    assert union_all([a, b]).count() == 4

    def split_words(pdf):
        # Made-up expansion: one output row per word, none for an empty line.
        out = [(i, w) for i, line in zip(pdf.id, pdf.v) for w in line.split()]
        import pandas as pd

        return pd.DataFrame(out, columns=["id", "word"])

    lines = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "id long, v string")
    got = sorted(tuple(r) for r in flat_map(lines, split_words, "id long, word string").collect())
    assert got == [(1, "a"), (1, "b"), (3, "c")]


def test_positions_without_rank(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.choice(["x", "y", None]), rnd.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    order = [F.col("g").asc_nulls_first(), F.col("v").desc(), F.col("id").asc()]
    out = with_positions(df, order, num_partitions=7).collect()
    expect = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", -r[2], r[0]))
    assert [r.id for r in sorted(out, key=lambda r: r.position)] == [r[0] for r in expect]
    assert sorted(r.position for r in out) == list(range(1, 5001))


def test_table_preparer_constant_and_sparse_columns(spark):
    from corvid.operators.preparation import TablePreparer

    nan = float("nan")
    rows = [
        (i, float(i % 7), None, 5.0, nan, (5 if i % 2 else None), ["a", "b", "b", "NA"][i % 4], "k")
        for i in range(40)
    ]
    df = spark.createDataFrame(
        rows, "id long, y double, all_null int, const double, all_nan double, half int, t string, one string"
    )
    prepared = TablePreparer(target="y", keys=["id"], missing_threshold=0.2).fit(df)
    assert set(prepared.dropped_constant) == {"all_null", "const", "all_nan", "one"}
    assert prepared.dropped_sparse == ["t", "half"] or set(prepared.dropped_sparse) == {"t", "half"}
    assert prepared.kept == ["id", "y"]
    assert prepared.width == 0


def test_null_tokens_and_key_sampling(spark):
    from corvid.operators.cleaning import null_tokens
    from corvid.operators.sampling import sample_by_key

    df = spark.createDataFrame([("NA", "BNA"), ("None", "x"), (None, "NULL")], "a string, b string")
    got = [tuple(r) for r in null_tokens(df, ["a", "b"]).collect()]
    assert got == [(None, "BNA"), (None, "x"), (None, None)]
    ids = spark.range(20000).withColumn("k", F.col("id") % 500)
    kept = sample_by_key(ids, "k", 0.2, seed=3)
    keys = {r.k for r in kept.select("k").distinct().collect()}
    assert kept.count() == 40 * len(keys) and 50 < len(keys) < 150
    assert sorted(r.id for r in sample_by_key(ids.repartition(9), "k", 0.2, seed=3).collect()) == sorted(r.id for r in kept.collect())


def test_union_by_name_and_duplicate_lookup_keys(spark):
    from corvid.operators.sets import union_all

    a = spark.createDataFrame([(1, "x")], "id long, v string")
    b = spark.createDataFrame([("y", 2, 3.0)], "v string, id long, extra double")
    rows = sorted((r.id, r.v, r.extra) for r in union_all([a, b], by_name=True).collect())
    assert rows == [(1, "x", None), (2, "y", 3.0)]
    people = spark.createDataFrame([(1, "AB"), (2, "AB")], "id long, country string")
    # A lookup that repeats a key still yields one row per person, with the smallest value.
    codes = spark.createDataFrame([("AB", "+9"), ("AB", "+1")], "country string, prefix string")
    out = sorted((r.id, r.prefix) for r in lookup_join(people, codes, "country", "prefix").collect())
    assert out == [(1, "+1"), (2, "+1")]


def test_latest_per_key_merges_only_keys_with_several_rows(spark):
    rows = [(1, "a", "x"), (1, "b", "y"), (1, "b", "y"), (2, "a", "z"), (3, None, "u"), (4, None, "v"), (4, "a", "w"), (None, "a", "m"), (None, "b", "n")]
    latest = merge.latest_per_key(spark.createDataFrame(rows, "k int, f string, v string"), "k", "f")
    # A key without any order value has no latest row: all its columns are null.
    want = [(1, "b", "y"), (2, "a", "z"), (None, None, None), (4, "a", "w"), (None, "b", "n")]
    assert Counter(map(tuple, latest.collect())) == Counter(want)
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("max_by") < plan.index("Join LeftSemi")
