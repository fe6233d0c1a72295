"""Weights of a fitted linear model, keyed by feature name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sitegauge.stores.tables import StoredTable

_SCHEMA = "intercept double, slopes map<string, double>"


@dataclass(frozen=True)
class LinearWeights:
    """Scores rows with a column expression, which supports streaming and needs no ML vectors."""

    intercept: float
    slopes: Mapping[str, float]

    @classmethod
    def of(
        cls,
        model: LinearRegressionModel | LogisticRegressionModel,
        feature_names: Iterable[str],
    ) -> LinearWeights:
        """Extract the weights of a Spark ML model. `feature_names` must be in training order."""
        return cls(
            model.intercept,
            dict(zip(feature_names, model.coefficients.toArray().tolist())),
        )

    def applied_to(self, features: Mapping[str, Column]) -> Column:
        """Return the weighted sum of `features` plus the intercept."""
        terms = (features[name] * slope for name, slope in sorted(self.slopes.items()))
        return sum(terms, F.lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights as a single-row table."""
        weights_df = spark.createDataFrame(
            [(self.intercept, dict(self.slopes))], _SCHEMA
        )
        StoredTable(spark, path, _SCHEMA).replace(weights_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearWeights:
        """Load the weights most recently saved at `path`."""
        row = StoredTable(spark, path, _SCHEMA).read().first()
        if row is None:
            raise FileNotFoundError(f"No model has been saved at {path}.")
        return cls(*row)
