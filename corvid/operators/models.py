"""Regression, its metrics, cross-validated grid search, and k-means clustering."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.functions.hashing import key_uniform


#: Features that the normal equations are solved for; wider vectors take an iterative solver.
MOST_NORMAL_FEATURES = 4096


def solver_for(width: int) -> str:
    """The solver for feature vectors of ``width`` entries."""
    return "normal" if width <= MOST_NORMAL_FEATURES else "l-bfgs"


def linear_regression(
    label: str,
    features: str = "features",
    max_iter: int = 100,
    reg_param: float = 0.0,
    elastic_net_param: float = 0.0,
    solver: str = "normal",
) -> LinearRegression:
    """Least squares with an elastic-net penalty.

    The normal equations are aggregated in one pass over the data, so the cost
    in Spark jobs does not grow with ``max_iter``; the penalized solve runs on
    the small aggregated system. They take up to 4096 features. For wider
    vectors name the solver ``l-bfgs``, which makes one pass per iteration.
    """
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net_param,
        solver=solver,
    )


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """``rmse, mse, mae, r2`` of scored rows in one aggregation.

    r2 = 1 - residual sum of squares / total sum of squares about the label mean.
    """
    r = F.col(label) - F.col(prediction)
    one = scored.agg(
        F.avg(r * r).alias("mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.sum(r * r).alias("_ssr"),
        (F.var_pop(label) * F.count(F.col(label))).alias("_sst"),
    )
    return one.select(
        F.sqrt("mse").alias("rmse"),
        "mse",
        "mae",
        (F.lit(1.0) - F.col("_ssr") / F.col("_sst")).alias("r2"),
    )


def training_summary(model: LinearRegressionModel) -> dict:
    s = model.summary
    return {
        "train_rmse": float(s.rootMeanSquaredError),
        "train_r2": float(s.r2),
        "iterations": int(s.totalIterations),
    }


@dataclass
class GridSearchResult:
    model: LinearRegressionModel
    reg_param: float
    elastic_net_param: float
    cv_rmse: float
    avg_metrics: list[float]


def fold_column(key: Column | str, seed: int, folds: int) -> Column:
    """Fold number in [0, folds) from a hash of the row key: repeatable under any partitioning."""
    return F.floor(key_uniform(key, seed) * folds).cast("int")


def moment_matrices(df: DataFrame, group: str, label: str, features: str, shift: np.ndarray) -> dict[int, np.ndarray]:
    """Per value of ``group``, the sums of all products of (1, features, label), each less its ``shift``.

    Every task multiplies its rows batch by batch and shuffles one matrix per
    group, so the data are read once however many columns there are.
    """
    width = len(shift) + 1

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            groups = batch.column(0).to_numpy()
            values = np.ones((len(groups), width))
            values[:, 1:-1] = batch.column(1).flatten().to_numpy().reshape(len(groups), width - 2)
            values[:, -1] = batch.column(2).to_numpy()
            values[:, 1:] -= shift
            for g in np.unique(groups).tolist():
                rows = values[groups == g]
                sums[g] = sums.get(g, 0.0) + rows.T @ rows
        columns = [pa.array([*sums], pa.int32()), pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["group", "sums"])

    rows = df.select(F.col(group).cast("int"), vector_to_array(features), F.col(label).cast("double"))
    parts = rows.mapInArrow(multiply, "group int, sums array<double>").select("group", F.posexplode("sums").alias("place", "value"))
    found: dict[int, np.ndarray] = {}
    for r in parts.groupBy("group", "place").agg(F.sum("value").alias("value")).collect():
        found.setdefault(r["group"], np.zeros(width * width))[r["place"]] = r["value"]
    return {g: m.reshape(width, width) for g, m in found.items()}


def solve_elastic_net(moments: np.ndarray, reg_param: float, elastic_net_param: float) -> np.ndarray:
    """``c`` so that ``c @ (1, features, label)`` is the residual of the elastic-net fit to rows with these moments.

    Coordinate descent on features and label of unit variance, as the penalty of
    :func:`linear_regression` is defined on them. Constant features get no weight.
    """
    mean = moments[0] / moments[0, 0]
    covariance = moments / moments[0, 0] - np.outer(mean, mean)
    deviation = np.sqrt(np.maximum(np.diag(covariance), 0.0))
    sx, sy = deviation[1:-1], deviation[-1]
    weights = np.zeros(len(sx))
    used = np.flatnonzero(sx > 1e-12 * np.sqrt(np.diag(moments)[1:-1] / moments[0, 0]))
    if sy > 0 and len(used):
        among = covariance[1:-1, 1:-1][np.ix_(used, used)] / np.outer(sx[used], sx[used])
        with_label = covariance[1:-1, -1][used] / (sx[used] * sy)
        l1, l2 = reg_param * elastic_net_param / sy, reg_param * (1 - elastic_net_param) / sy
        b = np.zeros(len(used))
        for _ in range(100_000):
            before = b.copy()
            for j in range(len(b)):
                rest = with_label[j] - among[j] @ b + b[j]
                b[j] = np.sign(rest) * max(abs(rest) - l1, 0.0) / (1.0 + l2)
            if np.abs(b - before).max() < 1e-10:
                break
        weights[used] = b * sy / sx[used]
    return np.array([weights @ mean[1:-1] - mean[-1], *-weights, 1.0])


def grid_search_cv(
    train: DataFrame,
    label: str,
    fold_col: str,
    reg_params: Sequence[float],
    elastic_net_params: Sequence[float],
    features: str = "features",
) -> GridSearchResult:
    """K-fold cross-validation over regParam x elasticNetParam, lowest mean RMSE wins.

    One pass over ``train`` sums the moments of each fold. Every fit of the grid is
    solved from the moments of the other folds, and its error on the fold follows from
    the fold's own, so the passes don't grow with the grid. regParam varies
    slowest, and on equal RMSE the earlier grid point wins. The best setting is
    refitted on all of ``train``. Folds come from ``fold_col`` so they do not
    depend on partitioning; an empty fold is left out of the mean.
    """
    mean = train.agg(Summarizer.mean(F.col(features)).alias("x"), F.avg(label).alias("y")).first()
    by_fold = moment_matrices(train, fold_col, label, features, np.array([*mean["x"].toArray(), mean["y"]]))
    if len(by_fold) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    grid = [(r, e) for r in reg_params for e in elastic_net_params]
    total = sum(by_fold.values())
    metrics = []
    for reg_param, elastic_net_param in grid:
        errors = []
        for held_out in by_fold.values():
            c = solve_elastic_net(total - held_out, reg_param, elastic_net_param)
            errors.append(np.sqrt(max(c @ held_out @ c, 0.0) / held_out[0, 0]))
        metrics.append(float(np.mean(errors)))
    best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
    reg_param, elastic_net_param = map(float, grid[best])
    model = linear_regression(label, features, reg_param=reg_param, elastic_net_param=elastic_net_param).fit(train)
    return GridSearchResult(model, reg_param, elastic_net_param, metrics[best], metrics)


@dataclass
class Clustering:
    """A fitted k-means model whose clusters are renumbered by their centre's first coordinate."""

    model: KMeansModel
    order: list[int]  # order[old_cluster] = new cluster number

    def label(self, prediction: str = "prediction") -> Column:
        return F.element_at(F.array(*[F.lit(i) for i in self.order]), F.col(prediction) + 1).cast("int")

    def assign(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        return self.model.transform(df).withColumn(name, self.label()).drop("prediction")


def fit_kmeans(df: DataFrame, k: int, seed: int, features: str = "features", max_iter: int = 50, tol: float = 1e-9) -> Clustering:
    """k-means (k-means|| initialisation, Euclidean distance), renumbered by centre x1 ascending."""
    model = KMeans(k=k, seed=seed, featuresCol=features, maxIter=max_iter, tol=tol).fit(df)
    centers = model.clusterCenters()
    by_x1 = sorted(range(len(centers)), key=lambda i: (float(centers[i][0]), i))
    order = [0] * len(centers)
    for new, old in enumerate(by_x1):
        order[old] = new
    return Clustering(model, order)
