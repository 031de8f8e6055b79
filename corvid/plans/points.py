"""Regression and clustering over numeric ``points`` (x1, x2, y)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.hashing import key_uniform
from corvid.operators import models
from corvid.operators.features import as_array, assemble, l1_normalizer
from corvid.sources.tables import read_table


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "points")


def with_features(df: DataFrame) -> DataFrame:
    return assemble(["x1", "x2"]).transform(df)


def assemble_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_features(points(spark, tables_dir)).select("point_id", as_array("features").alias("features"))


def normalize_l1(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = l1_normalizer().transform(with_features(points(spark, tables_dir)))
    return df.select("point_id", as_array("norm_features").alias("norm_features"))


def fit_points(spark: SparkSession, tables_dir: str):
    """Ordinary least squares of y on x1 and x2 with an intercept (normal equations, one pass)."""
    train = with_features(points(spark, tables_dir))
    return models.linear_regression("y", "features", max_iter=100).fit(train), train


def linreg_points_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = fit_points(spark, tables_dir)
    s = models.training_summary(model)
    c = model.coefficients
    return spark.createDataFrame(
        [(float(c[0]), float(c[1]), float(model.intercept), s["train_rmse"], s["train_r2"])],
        "coef_x1 double, coef_x2 double, intercept double, train_rmse double, train_r2 double",
    )


def linreg_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, train = fit_points(spark, tables_dir)
    return model.transform(train).select(
        "point_id", "prediction", (F.col("y") - F.col("prediction")).alias("residual")
    )


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, train = fit_points(spark, tables_dir)
    return models.regression_metrics(model.transform(train), "y")


def kmeans_points(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 1):
    df = with_features(points(spark, tables_dir))
    return models.fit_kmeans(df, k, seed), df


def kmeans_points_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two clusters; each centre reported as the mean of its assigned points."""
    clustering, df = kmeans_points(spark, tables_dir)
    return clustering.assign(df).groupBy("cluster").agg(
        F.avg("x1").alias("center_x1"), F.avg("x2").alias("center_x2"), F.count(F.lit(1)).alias("size")
    )


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    clustering, df = kmeans_points(spark, tables_dir)
    return clustering.assign(df).select("point_id", "cluster")


def cluster_test_assign(
    spark: SparkSession, tables_dir: str, seed: int = 7, test_fraction: float = 0.3, cluster_normalized: bool = False
) -> DataFrame:
    """Fit two clusters on about 70% of the points (split by point_id) and label
    the rest, with their L1-normalized features.

    Clusters are fitted on the raw coordinates; ``cluster_normalized`` fits and
    assigns on the normalized vectors instead.
    """
    df = l1_normalizer().transform(with_features(points(spark, tables_dir)))
    u = key_uniform(F.col("point_id"), seed)
    train, test = df.where(u >= test_fraction), df.where(u < test_fraction)
    features = "norm_features" if cluster_normalized else "features"
    clustering = models.fit_kmeans(train, 2, seed, features=features)
    scored = clustering.assign(test)
    return scored.select("point_id", "cluster", as_array("norm_features").alias("norm_features"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
ASSEMBLE_VECTOR_SQL = "SELECT point_id, [x1, x2] AS features FROM points"

NORMALIZE_L1_SQL = """
SELECT point_id, CASE WHEN abs(x1) + abs(x2) = 0 THEN [x1, x2]
                      ELSE [x1 / (abs(x1) + abs(x2)), x2 / (abs(x1) + abs(x2))] END AS norm_features
FROM points
"""

# Ordinary least squares of y on x1 and x2 from population covariances (2 x 2 normal equations).
_OLS = """
WITH s AS (SELECT avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
                  var_pop(x1) AS v1, var_pop(x2) AS v2, covar_pop(x1, x2) AS c12,
                  covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y FROM points),
b AS (SELECT (v2 * c1y - c12 * c2y) / (v1 * v2 - c12 * c12) AS b1,
             (v1 * c2y - c12 * c1y) / (v1 * v2 - c12 * c12) AS b2, m1, m2, my FROM s),
fit AS (SELECT b1, b2, my - b1 * m1 - b2 * m2 AS b0 FROM b),
scored AS (SELECT p.point_id, p.y, fit.b0 + fit.b1 * p.x1 + fit.b2 * p.x2 AS prediction FROM points p, fit)
"""

LINREG_POINTS_FIT_SQL = _OLS + """
SELECT b1 AS coef_x1, b2 AS coef_x2, b0 AS intercept,
       (SELECT sqrt(avg((y - prediction) * (y - prediction))) FROM scored) AS train_rmse,
       1 - (SELECT sum((y - prediction) * (y - prediction)) FROM scored) / (SELECT var_pop(y) * count(*) FROM points) AS train_r2
FROM fit
"""

LINREG_RESIDUALS_SQL = _OLS + "SELECT point_id, prediction, y - prediction AS residual FROM scored"

REGRESSION_METRICS_SQL = _OLS + """
SELECT sqrt(avg((y - prediction) * (y - prediction))) AS rmse, avg((y - prediction) * (y - prediction)) AS mse,
       avg(abs(y - prediction)) AS mae,
       1 - sum((y - prediction) * (y - prediction)) / (SELECT var_pop(y) * count(*) FROM points) AS r2
FROM scored
"""
