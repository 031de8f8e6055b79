"""The flight-delay model: the whole job, its cross-validated variant, the
closed-form single-feature fit, the carrier encoders and the sample export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corvid.functions.casts import cast_columns
from corvid.functions.hashing import key_uniform
from corvid.operators import models, profile, stats
from corvid.operators.cleaning import numeric_columns
from corvid.operators.features import assemble, category_index_table, one_hot_index_table
from corvid.operators.preparation import PreparedTable
from corvid.operators.sampling import sample_about
from corvid.operators.scoring import StoredModel, store_model
from corvid.plans.flight_prep import flight_preparer
from corvid.plans.flights import (
    FLIGHT_NUMERIC_COLUMNS,
    TARGET,
    cast_flights,
    export_monthly_summary,
    raw_flights,
)
from corvid.session import new_work_dir
from corvid.sources.flights import FLIGHT_DROP_LIST, load_flight_deliveries, load_flight_files, with_flight_id
from corvid.sources.sinks import write_csv

# Casts of the delay job: these columns are read as int or double before preparation.
DELAY_JOB_CASTS = {
    "FlightNum": "int",
    "Distance": "int",
    "Cancelled": "int",
    "DepTime": "double",
    "CRSElapsedTime": "double",
    "ArrDelay": "double",
    "DepDelay": "double",
    "CRSDepTime": "double",
    "CRSArrTime": "double",
}


@dataclass
class DelayJobResult:
    metrics: DataFrame
    input_rows: int
    summary_dir: str
    histogram: DataFrame
    cov_corr: DataFrame
    prepared: PreparedTable
    typed: DataFrame
    model: LinearRegressionModel

    def coefficients(self) -> DataFrame:
        """``feature, category, coefficient`` of the fitted model, the intercept first.

        A numeric column has one row without a category; a text column has one
        row per category except its last, whose rows the intercept stands for.
        """
        values = [float(c) for c in self.model.coefficients.toArray()]
        rows = [("(intercept)", None, float(self.model.intercept))]
        rows += [(name, category, c) for (name, category), c in zip(self.prepared.encoder.feature_names(), values)]
        return self.metrics.sparkSession.createDataFrame(rows, "feature string, category string, coefficient double")

    def predict(self, flights: DataFrame) -> DataFrame:
        """``flights``, typed as in the job, prepared and with a ``prediction`` of the arrival delay.

        The flight's own arrival delay is not needed. Categories that the fit did
        not see are an error unless the job was run with ``fit_on_training_rows``.
        """
        unlabelled = flights.withColumn(TARGET, F.lit(None).cast("double"))
        return self.model.transform(self.prepared.transform(unlabelled)).drop(TARGET)

    def correlation_report(self) -> DataFrame:
        """Correlation of each numeric feature with the target on the cleaned
        rows, with the 0.05 filter's decision (reported, not applied)."""
        return self.prepared.correlation_report(self.typed)


def run_delay_model_job(
    spark: SparkSession,
    flights: DataFrame,
    output_dir: str,
    seed: int = 8,
    test_fraction: float = 0.3,
    max_iter: int = 10,
    reg_param: float = 0.3,
    elastic_net_param: float = 0.8,
    cache_input: bool = True,
    drop_unlabelled: bool = False,
    fit_on_training_rows: bool = False,
) -> DelayJobResult:
    """Cast, summarize, prepare, split, fit and evaluate the arrival-delay model.

    Writes the monthly summary as JSON partitioned by Year under
    ``output_dir/monthly_summary`` (failing if it exists) and the 30-bin
    histogram and the covariance/correlation report as Parquet beside it.
    The split is by a hash of flight_id, so it is repeatable under any
    partitioning. By default the preparation statistics are fitted on all rows
    and rows without an arrival delay get the imputed mean as their label;
    ``drop_unlabelled`` removes those rows before preparation, and
    ``fit_on_training_rows`` fits the preparation on the training rows only.
    """
    # With ``cache_input`` the cast columns are kept for the passes below, in memory
    # as far as it goes and on disk beyond; without it every pass reads and casts
    # its columns again. The assembled features are always kept for the model passes.
    # The input row count is observed while the monthly summary is computed,
    # so reporting it costs no extra pass.
    seen = Observation("delay_job_input")
    # Only the columns some step reads: the drop list goes, except the numeric
    # columns that the covariance report still covers.
    used = [c for c in flights.columns if c not in FLIGHT_DROP_LIST or c in FLIGHT_NUMERIC_COLUMNS]
    typed = cast_columns(flights.select(*used), DELAY_JOB_CASTS).observe(seen, F.count(F.lit(1)).alias("rows"))
    if cache_input:
        typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary_dir = f"{output_dir}/monthly_summary"
        export_monthly_summary(spark, typed, summary_dir)
        histogram = stats.histogram_dense(typed, TARGET, 30)
        histogram.write.mode("errorifexists").parquet(f"{output_dir}/arr_delay_histogram")
        cov_corr = stats.cov_corr_with_target(
            typed, TARGET, [c for c in FLIGHT_NUMERIC_COLUMNS if c in typed.columns]
        )
        cov_corr.write.mode("errorifexists").parquet(f"{output_dir}/target_cov_corr")

        modelled = typed.where(F.col(TARGET).isNotNull()) if drop_unlabelled else typed
        is_test = key_uniform(F.col("flight_id"), seed) < test_fraction
        preparer = flight_preparer("keep" if fit_on_training_rows else "error")
        prepared = preparer.fit(modelled.where(~is_test) if fit_on_training_rows else modelled)
        features = prepared.transform(modelled).select("flight_id", TARGET, "features")
        split = features.withColumn("_test", is_test)
        split = split.persist(StorageLevel.MEMORY_AND_DISK)
        train = split.where(~F.col("_test"))
        test = split.where(F.col("_test"))
        solver = models.solver_for(prepared.width)
        lr = models.linear_regression(TARGET, "features", max_iter, reg_param, elastic_net_param, solver)
        model = lr.fit(train)
        summary = models.training_summary(model)
        counts = split.agg(
            F.count_if(~F.col("_test")).alias("n_train"), F.count_if(F.col("_test")).alias("n_test")
        ).first()
        scored = model.transform(test)
        m = models.regression_metrics(scored, TARGET).first()
        split.unpersist()
        row = (
            float(m["rmse"]), float(m["mse"]), float(m["mae"]), float(m["r2"]),
            summary["train_rmse"], summary["train_r2"], summary["iterations"], prepared.width,
            int(counts["n_train"]), int(counts["n_test"]),
        )
        metrics = spark.createDataFrame(
            [row],
            "rmse double, mse double, mae double, r2 double, train_rmse double, train_r2 double, "
            "iterations int, n_features int, n_train bigint, n_test bigint",
        )
        return DelayJobResult(
            metrics=metrics,
            input_rows=int(seen.get["rows"]),
            summary_dir=summary_dir,
            histogram=spark.read.parquet(f"{output_dir}/arr_delay_histogram"),
            cov_corr=spark.read.parquet(f"{output_dir}/target_cov_corr"),
            prepared=prepared,
            typed=typed,
            model=model,
        )
    finally:
        if cache_input:
            typed.unpersist()


def delay_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flight job over the delivered flight table; returns the metrics row.

    The cast columns that the job uses are kept in executor memory and on disk for its passes.
    """
    return run_delay_model_job(spark, raw_flights(spark, tables_dir), new_work_dir(spark, "delay_model")).metrics


def delay_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted delay model as a table: the intercept and one coefficient per feature."""
    flights = raw_flights(spark, tables_dir)
    return run_delay_model_job(spark, flights, new_work_dir(spark, "delay_model")).coefficients()


def store_delay_model(
    flights: DataFrame, path: str, max_iter: int = 10, reg_param: float = 0.3, elastic_net_param: float = 0.8
) -> StoredModel:
    """Fit preparation and model of the delay job on all of ``flights`` and store both together in the new folder ``path``."""
    used = [c for c in flights.columns if c not in FLIGHT_DROP_LIST]
    typed = cast_columns(flights.select(*used), DELAY_JOB_CASTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prepared = flight_preparer().fit(typed)
        solver = models.solver_for(prepared.width)
        lr = models.linear_regression(TARGET, "features", max_iter, reg_param, elastic_net_param, solver)
        model = lr.fit(prepared.transform(typed).select(TARGET, "features"))
    finally:
        typed.unpersist()
    return store_model(prepared, model, flights.sparkSession, path)


def delay_model_score_new_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays of the latest year's flights, predicted by a model stored from the years before.

    One row per record: flight_id, source_file, arr_delay (null if unknown),
    prediction and residual. A table with a single year is an error.
    """
    flights = raw_flights(spark, tables_dir)
    first, latest = flights.agg(F.min("Year"), F.max("Year")).first()
    if first == latest:
        raise ValueError("flights of at least two years are needed")
    path = new_work_dir(spark, "stored-delay-model")
    store_delay_model(flights.where(F.col("Year") < latest), path)
    model = StoredModel.load(spark, path)
    scored = model.predict(cast_columns(flights.where(F.col("Year") == latest), DELAY_JOB_CASTS))
    return scored.select(
        "flight_id", "source_file", F.col(TARGET).alias("arr_delay"), "prediction", (F.col(TARGET) - F.col("prediction")).alias("residual")
    )


def delay_model_job_from_files(spark: SparkSession, delivery_dir: str, output_dir: str) -> DelayJobResult:
    """The whole job over a folder of bzip2 CSV deliveries with the 29 flight columns."""
    return run_delay_model_job(spark, with_flight_id(load_flight_deliveries(spark, delivery_dir)), output_dir)


def run_cv_job(
    spark: SparkSession,
    flights: DataFrame,
    seed: int = 8,
    test_fraction: float = 0.3,
    folds: int = 5,
    reg_params=(0.01, 0.1, 0.5),
    elastic_net_params=(0.0, 0.5, 1.0),
) -> DataFrame:
    """Complete rows, numeric features only, k-fold grid search, refit, test metrics.

    Drops the drop list and columns more than half NULL, then every row with a
    NULL left, then columns whose distinct count is 1 or the row count.
    """
    typed = cast_flights(flights).drop(*FLIGHT_DROP_LIST)
    triage = profile.null_triage(typed).where(F.col("verdict") == "drop").select("column").collect()
    typed = typed.drop(*[r[0] for r in triage])
    # Only NULL makes a row incomplete (dropna would also drop NaN).
    cond = F.lit(True)
    for c in typed.columns:
        cond = cond & F.col(c).isNotNull()
    complete = typed.where(cond).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ident = profile.identifier_columns(complete).where("dropped").select("column").collect()
        dropped = {r[0] for r in ident}
        features = [c for c in numeric_columns(complete) if c not in dropped and c not in (TARGET, "flight_id")]
        assembled = assemble(features).transform(complete.select("flight_id", TARGET, *features))
        u = key_uniform(F.col("flight_id"), seed)
        train = assembled.where(u >= test_fraction).withColumn(
            "fold", models.fold_column(F.col("flight_id"), seed + 1, folds)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        test = assembled.where(u < test_fraction)
        result = models.grid_search_cv(train, TARGET, "fold", reg_params, elastic_net_params)
        m = models.regression_metrics(result.model.transform(test), TARGET).first()
        train.unpersist()
        return spark.createDataFrame(
            [(result.reg_param, result.elastic_net_param, result.cv_rmse,
              float(m["rmse"]), float(m["mse"]), float(m["mae"]), float(m["r2"]))],
            "reg_param double, elastic_net_param double, cv_rmse double, rmse double, mse double, mae double, r2 double",
        )
    finally:
        complete.unpersist()


def flight_delay_cv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_cv_job(spark, raw_flights(spark, tables_dir))


def single_feature_fit(df: DataFrame, y: str, x: str, reg_param: float, elastic_net_param: float) -> DataFrame:
    """Elastic-net regression of ``y`` on one feature ``x`` in closed form, in one aggregation.

    With c the population covariance and sx, sy the population deviations:
    coefficient = sign(c) * max(|c| / sx - l*a, 0) / (sx * (1 + l*(1 - a) / sy)),
    intercept = mean(y) - coefficient * mean(x). This equals MLlib's
    standardized elastic-net solution for a single feature.
    """
    pairs = df.select(F.col(y).alias("y"), F.col(x).alias("x")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    one = pairs.agg(
        F.covar_pop("x", "y").alias("c"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.count(F.lit(1)).alias("n"),
    )
    l, a = F.lit(reg_param), F.lit(elastic_net_param)
    coef = (
        F.signum("c") * F.greatest(F.abs("c") / F.col("sx") - l * a, F.lit(0.0))
        / (F.col("sx") * (F.lit(1.0) + l * (F.lit(1.0) - a) / F.col("sy")))
    )
    return one.select(coef.alias("coefficient"), "my", "mx", "n").select(
        "coefficient", (F.col("my") - F.col("coefficient") * F.col("mx")).alias("intercept"), "n"
    )


def delay_single_feature_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    flights = cast_flights(raw_flights(spark, tables_dir))
    return single_feature_fit(flights, TARGET, "DepDelay", 0.3, 0.8)


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes numbered from 0 by falling frequency, ties alphabetical."""
    return category_index_table(raw_flights(spark, tables_dir), "UniqueCarrier")


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot vectors of the carrier indexes, width categories - 1, the last all zeros."""
    idx = string_index(spark, tables_dir)
    return one_hot_index_table(idx).select("UniqueCarrier", "index", "encoded")


def flight_sample_export(spark: SparkSession, tables_dir: str, target_rows: int = 10000, seed: int = 42) -> DataFrame:
    """A seeded sample of about ``target_rows`` records written as bzip2 CSV with a
    header, returned as read back through the flight-file loader."""
    flights = raw_flights(spark, tables_dir)
    sample = sample_about(flights, target_rows, seed)
    out = new_work_dir(spark, "flight_sample")
    write_csv(sample, out, mode="errorifexists", compression="bzip2")
    return load_flight_files(spark, out, fmt="csv")


# Reference SQL (DuckDB dialect): the closed-form single-feature elastic-net fit.
SINGLE_FEATURE_FIT_SQL = """
WITH p AS (
  SELECT CASE WHEN regexp_full_match(trim(ArrDelay), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(ArrDelay) AS DOUBLE) END AS y,
         CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(DepDelay) AS DOUBLE) END AS x
  FROM flights),
s AS (SELECT covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy, avg(x) AS mx, avg(y) AS my, count(*) AS n
      FROM p WHERE x IS NOT NULL AND y IS NOT NULL),
k AS (SELECT sign(c) * greatest(abs(c) / sx - 0.3 * 0.8, 0.0) / (sx * (1 + 0.3 * (1 - 0.8) / sy)) AS coefficient, mx, my, n FROM s)
SELECT coefficient, my - coefficient * mx AS intercept, n FROM k
"""

STRING_INDEX_SQL = """
SELECT UniqueCarrier, frequency,
       CAST(row_number() OVER (ORDER BY frequency DESC, UniqueCarrier) - 1 AS INTEGER) AS "index"
FROM (SELECT UniqueCarrier, count(*) AS frequency FROM flights GROUP BY UniqueCarrier) c
"""

ONE_HOT_SQL = f"""
WITH i AS ({STRING_INDEX_SQL}), k AS (SELECT count(*) AS n FROM i)
SELECT UniqueCarrier, "index",
       list_transform(range(CAST((SELECT n FROM k) - 1 AS BIGINT)),
                      lambda j: CASE WHEN j = "index" THEN 1.0 ELSE 0.0 END) AS encoded
FROM i
"""
