"""A fitted linear model and its preparation, stored as one table and applied by joins.

The table has a row for the intercept, one per column of the model with the
value that stands for a missing one, and one per category with its
coefficient. Scoring reads numbers from their columns and looks categories up,
so new rows need neither the objects of the fit nor the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.preparation import PreparedTable

_TERMS = "kind string, column string, category string, fill_number double, fill_text string, coefficient double"


@dataclass(frozen=True)
class StoredModel:
    """``terms`` are the rows of the table: kind (intercept, number, text or category), column, category, fills, coefficient."""

    terms: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredModel:
        return cls(spark.read.schema(_TERMS).parquet(path))

    def coefficients(self) -> DataFrame:
        """``feature, category, coefficient``, the intercept as a feature of that name."""
        named = self.terms.where("kind != 'text'")
        return named.select(F.coalesce("column", F.lit("(intercept)")).alias("feature"), "category", "coefficient")

    def predict(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """``rows`` with the model's prediction.

        ``rows`` need the model's columns in the types of the fit. A missing value
        gets the fill value of the training rows, and a category that they did not
        hold adds nothing, so a prediction is never null.
        """
        # One row per column of the model.
        columns = self.terms.where("kind != 'category'").orderBy("kind", "column").collect()
        found, parts = rows, []
        for i, term in enumerate(columns):
            if term.kind == "intercept":
                parts.append(F.lit(term.coefficient))
            elif term.kind == "number":
                known = F.when(~F.isnan(F.col(term.column).cast("double")), F.col(term.column).cast("double"))
                parts.append(F.coalesce(known, F.lit(term.fill_number)) * term.coefficient)
            else:
                name = f"_category{i}"
                weights = self.terms.where((F.col("kind") == "category") & (F.col("column") == term.column)).select(
                    F.col("category").alias(name), F.col("coefficient").alias(f"{name}_weight")
                )
                found = found.join(weights, F.coalesce(rows[term.column], F.lit(term.fill_text)) == F.col(name), "left")
                parts.append(F.coalesce(f"{name}_weight", F.lit(0.0)))
        return found.select(*[rows[c] for c in rows.columns if c != output], sum(parts[1:], parts[0]).alias(output))


def store_model(prepared: PreparedTable, model: LinearRegressionModel, spark: SparkSession, path: str) -> StoredModel:
    """Write ``model``, fitted on the features of ``prepared``, with its fill values to the new folder ``path``."""
    fills = {**prepared.means.values, **prepared.fills.values}
    rows = [("intercept", None, None, None, None, float(model.intercept))]
    for (column, category), weight in zip(prepared.encoder.feature_names(), model.coefficients.toArray().tolist()):
        number = None if category is not None else float(fills[column])
        rows.append(("number" if category is None else "category", column, category, number, None, weight))
    rows += [("text", column, None, None, fills[column], None) for column in prepared.category_features]
    spark.createDataFrame(rows, _TERMS).coalesce(1).write.parquet(path)
    return StoredModel.load(spark, path)
