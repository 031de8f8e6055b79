"""Features and models against closed forms, NumPy and MLlib's own evaluators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from corvid.operators import models
from corvid.operators.features import (
    FeatureEncoder,
    as_array,
    assemble,
    category_index_table,
    l1_normalizer,
    one_hot_index_table,
)
from corvid.plans import delay_model, points


def test_ols_matches_numpy(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/points.parquet").toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf.x1, pdf.x2])
    beta, *_ = np.linalg.lstsq(X, pdf.y.to_numpy(), rcond=None)
    row = points.linreg_points_fit(spark, sf001).first()
    assert math.isclose(row.intercept, beta[0], rel_tol=1e-6, abs_tol=1e-8)
    assert math.isclose(row.coef_x1, beta[1], rel_tol=1e-6)
    assert math.isclose(row.coef_x2, beta[2], rel_tol=1e-6)
    resid = pdf.y.to_numpy() - X @ beta
    assert math.isclose(row.train_rmse, float(np.sqrt(np.mean(resid ** 2))), rel_tol=1e-6)
    res = points.linreg_residuals(spark, sf001).agg(F.sum("residual"), F.count("*")).first()
    assert abs(res[0]) < 1e-6 * res[1]


def test_regression_metrics_match_evaluator(spark, sf001):
    model, train = points.fit_points(spark, sf001)
    scored = model.transform(train)
    ours = models.regression_metrics(scored, "y").first()
    for metric in ["rmse", "mse", "mae", "r2"]:
        theirs = RegressionEvaluator(labelCol="y", metricName=metric).evaluate(scored)
        assert math.isclose(ours[metric], theirs, rel_tol=1e-9, abs_tol=1e-12)


def test_single_feature_closed_form_matches_mllib(spark, sf001):
    from corvid.plans.flights import cast_flight_table

    flights = cast_flight_table(spark, sf001).where(F.col("ArrDelay").isNotNull() & F.col("DepDelay").isNotNull())
    closed = delay_model.single_feature_fit(flights, "ArrDelay", "DepDelay", 0.3, 0.8).first()
    data = assemble(["DepDelay"]).transform(flights)
    fit = models.linear_regression("ArrDelay", "features", 100, 0.3, 0.8).setTol(1e-12).fit(data)
    assert math.isclose(fit.coefficients[0], closed.coefficient, rel_tol=1e-6)
    assert math.isclose(fit.intercept, closed.intercept, rel_tol=1e-6)


def test_kmeans_centres_are_a_fixed_point(spark, sf001):
    centres = sorted(points.kmeans_points_centers(spark, sf001).collect(), key=lambda r: r.cluster)
    assert centres[0].center_x1 < centres[1].center_x1
    pdf = spark.read.parquet(f"{sf001}/points.parquet").toPandas()
    c = np.array([[r.center_x1, r.center_x2] for r in centres])
    d = ((pdf[["x1", "x2"]].to_numpy()[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    for k in range(2):
        mean = pdf[["x1", "x2"]].to_numpy()[nearest == k].mean(axis=0)
        assert np.allclose(mean, c[k], rtol=1e-6)
        assert int((nearest == k).sum()) == centres[k]["size"]
    assigned = {r.point_id: r.cluster for r in points.kmeans_assign(spark, sf001).collect()}
    assert all(assigned[pid] == k for pid, k in zip(pdf.point_id, nearest))


def test_cluster_test_assign_is_repeatable_and_normalized(spark, sf001):
    a = points.cluster_test_assign(spark, sf001).collect()
    b = points.cluster_test_assign(spark, sf001).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = spark.read.parquet(f"{sf001}/points.parquet").count()
    assert 0.2 * n < len(a) < 0.4 * n
    assert all(math.isclose(sum(abs(v) for v in r.norm_features), 1.0) for r in a)


def test_normalize_l1_zero_vector(spark):
    df = assemble(["a", "b"]).transform(spark.createDataFrame([(0.0, 0.0), (1.0, -3.0)], "a double, b double"))
    out = [r[0] for r in l1_normalizer().transform(df).select(as_array("norm_features")).collect()]
    assert out == [[0.0, 0.0], [0.25, -0.75]]


def test_string_index_and_one_hot(spark):
    df = spark.createDataFrame([(v,) for v in "bbaacd" + "e"], "c string")
    table = {r["c"]: (r["frequency"], r["index"]) for r in category_index_table(df, "c").collect()}
    assert table == {"a": (2, 0), "b": (2, 1), "c": (1, 2), "d": (1, 3), "e": (1, 4)}
    enc = FeatureEncoder([], ["c"]).fit(df.union(spark.createDataFrame([("",)], "c string")))
    assert enc.width == 5
    single = spark.createDataFrame([("x",)], "c string")
    encoded = {r["c"]: r["encoded"] for r in one_hot_index_table(category_index_table(df, "c")).collect()}
    assert encoded["a"] == [1.0, 0.0, 0.0, 0.0] and encoded["e"] == [0.0, 0.0, 0.0, 0.0]
    with pytest.raises(ValueError):
        one_hot_index_table(category_index_table(single, "c"))


def test_assemble_rejects_null(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    with pytest.raises(Exception):
        assemble(["a", "b"]).transform(df).collect()


def test_delay_model_job_laws(spark, sf001):
    m = delay_model.delay_model_job(spark, sf001).first()
    rows = spark.read.parquet(f"{sf001}/flights.parquet").count()
    assert math.isclose(m.mse, m.rmse ** 2, rel_tol=1e-9)
    assert m.n_train + m.n_test == rows
    assert m.r2 > 0.8 and 0 < m.iterations <= 10 and m.n_features > 10


def test_cv_job_laws(spark, sf001):
    m = delay_model.flight_delay_cv_job(spark, sf001).first()
    assert m.reg_param in (0.01, 0.1, 0.5) and m.elastic_net_param in (0.0, 0.5, 1.0)
    assert math.isclose(m.mse, m.rmse ** 2, rel_tol=1e-9) and m.r2 > 0.8


def test_prepared_labels_equal_string_indexer(spark, sf001):
    """Category labels derived from the value counts equal a StringIndexer fitted on the cleaned rows."""
    from corvid.operators.features import string_indexer
    from corvid.plans.flight_prep import flight_preparer
    from corvid.plans.flights import cast_flight_table

    df = cast_flight_table(spark, sf001)
    prepared = flight_preparer().fit(df)
    clean = prepared.clean(df)
    assert clean.where(F.col("Origin").isNull() | F.col("ArrDelay").isNull()).count() == 0
    reference = string_indexer(prepared.category_features).fit(clean)
    ours = [list(m.labels) for m in prepared.encoder.indexer]
    assert ours == [list(x) for x in reference.labelsArray]
    assert prepared.width == len(prepared.numeric_features) + sum(len(x) - 1 for x in ours)
    assert set(prepared.dropped_sparse) >= {"TailNum", "CancellationCode"}


def test_delay_job_reports_input_rows_and_side_outputs(spark, sf0001, tmp_path):
    from corvid.plans.flights import raw_flights

    flights = raw_flights(spark, sf0001)
    out = str(tmp_path / "job")
    result = delay_model.run_delay_model_job(spark, flights, out)
    m = result.metrics.first()
    assert result.input_rows == flights.count() == m.n_train + m.n_test
    assert result.histogram.count() == 30
    assert result.cov_corr.count() == 14
    assert spark.read.json(result.summary_dir).count() > 0
    assert {r.column for r in result.correlation_report().collect()} >= {"DepDelay"}


def test_delay_job_options(spark, sf0001, tmp_path):
    from corvid.plans.flights import cast_flights, raw_flights

    flights = raw_flights(spark, sf0001)
    labelled = cast_flights(flights).where(F.col("ArrDelay").isNotNull()).count()
    res = delay_model.run_delay_model_job(
        spark, flights, str(tmp_path / "j"), drop_unlabelled=True, fit_on_training_rows=True
    )
    m = res.metrics.first()
    assert m.n_train + m.n_test == labelled
    assert math.isclose(m.mse, m.rmse ** 2, rel_tol=1e-9)


def test_cluster_on_normalized_vectors(spark, sf001):
    rows = points.cluster_test_assign(spark, sf001, cluster_normalized=True).collect()
    assert rows and {r.cluster for r in rows} <= {0, 1}


def test_grid_search_equals_a_fit_per_fold_and_setting(spark):
    """The errors solved from moments are those of MLlib's own cross-validation."""
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    from corvid.operators import models

    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 4)) * [1, 50, 0.01, 0] + [5, 2000, 0, 7]
    y = 3 * x[:, 0] + 0.02 * x[:, 1] + rng.normal(size=600)
    rows = [(*map(float, v), float(t), i % 3) for i, (v, t) in enumerate(zip(x, y))]
    train = assemble(["a", "b", "c", "d"]).transform(spark.createDataFrame(rows, "a double, b double, c double, d double, y double, fold int"))
    regs, nets = (0.01, 0.5), (0.0, 0.5, 1.0)
    found = models.grid_search_cv(train, "y", "fold", regs, nets)
    lr = models.linear_regression("y")
    grid = ParamGridBuilder().addGrid(lr.regParam, regs).addGrid(lr.elasticNetParam, nets).build()
    wanted = CrossValidator(
        estimator=lr, estimatorParamMaps=grid, evaluator=RegressionEvaluator(labelCol="y"), numFolds=3, foldCol="fold"
    ).fit(train)
    assert np.allclose(found.avg_metrics, wanted.avgMetrics, rtol=1e-5)
    assert np.allclose(found.model.coefficients.toArray(), wanted.bestModel.coefficients.toArray(), rtol=1e-4)
