"""Scoring with a stored delay model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corvid.functions.casts import cast_columns
from corvid.operators import models
from corvid.operators.scoring import StoredModel
from corvid.plans import delay_model
from corvid.plans.flights import raw_flights
from corvid.sources.flights import FLIGHT_DROP_LIST


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "stored")
    delay_model.store_delay_model(raw_flights(spark, sf001).where("Year < 2008"), path)
    return StoredModel.load(spark, path)


def test_latest_year_is_scored_by_the_laws(spark, sf001):
    flights = raw_flights(spark, sf001).where("Year = 2008")
    found = delay_model.delay_model_score_new_flights(spark, sf001).persist()
    assert found.count() == flights.count() and found.where("prediction IS NULL").isEmpty()
    copies = found.groupBy("flight_id", "source_file").agg(F.count_distinct("prediction").alias("n"))
    assert copies.where("n > 1").isEmpty()
    assert models.regression_metrics(found.where("arr_delay IS NOT NULL"), "arr_delay").first().r2 > 0.8


def test_stored_model_predicts_like_the_fitted_one(spark, sf001, stored):
    """On training rows the table gives the predictions of the pipeline that it was written from."""
    flights = raw_flights(spark, sf001).where("Year < 2008")
    typed = cast_columns(flights.drop(*FLIGHT_DROP_LIST), delay_model.DELAY_JOB_CASTS).persist()
    prepared = delay_model.flight_preparer().fit(typed)
    fitted = models.linear_regression("ArrDelay", "features", 10, 0.3, 0.8).fit(prepared.transform(typed))
    wanted = fitted.transform(prepared.transform(typed)).groupBy("flight_id", "source_file").agg(F.first("prediction").alias("wanted"))
    found = stored.predict(typed).groupBy("flight_id", "source_file").agg(F.first("prediction").alias("found"))
    both = found.join(wanted, ["flight_id", "source_file"])
    assert both.count() == found.count() and both.where("abs(found - wanted) > 1e-6").isEmpty()


def test_unseen_and_missing_values(spark, sf001, stored):
    row = cast_columns(raw_flights(spark, sf001).where("Year = 2008 AND Cancelled = 0").limit(1), delay_model.DELAY_JOB_CASTS)
    weights = {(r.feature, r.category): r.coefficient for r in stored.coefficients().collect()}
    assert ("(intercept)", None) in weights
    known = row.first().Origin
    there, unseen = (stored.predict(row.withColumn("Origin", F.lit(o))).first().prediction for o in (known, "a new airport"))
    assert there - unseen == pytest.approx(weights.get(("Origin", known), 0.0))
    nothing = row.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in row.schema])
    assert stored.predict(nothing).first().prediction is not None


def test_one_year_alone_is_an_error(spark, sf001, tmp_path):
    raw_flights(spark, sf001).where("Year = 2008").limit(50).write.parquet(str(tmp_path / "flights.parquet"))
    with pytest.raises(ValueError):
        delay_model.delay_model_score_new_flights(spark, str(tmp_path))
