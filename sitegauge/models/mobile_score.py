"""Predict a page's mobile performance score from its desktop audit."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.analytics.pages import mean_for_mode
from sitegauge.metrics import DESKTOP, MOBILE
from sitegauge.models.linear import LinearWeights
from sitegauge.operators.reports import filter_known_pages

# Typical desktop value of each display metric, in its display unit.
_TYPICAL_VALUES = {
    "first_contentful_paint": 1.0,
    "largest_contentful_paint": 1.5,
    "interactive": 2.0,
    "speed_index": 1.5,
    "total_blocking_time": 200.0,
    "cumulative_layout_shift": 0.1,
}


def build_desktop_profiles(results: DataFrame) -> DataFrame:
    """Return mean desktop metrics and a nullable `mobile_score` per scan and page.

    Pages without a `desktop_score` are dropped.
    """
    return (
        filter_known_pages(results)
        .groupBy("scan_id", "requested_url")
        .agg(
            mean_for_mode("performance_score", DESKTOP).alias("desktop_score"),
            mean_for_mode("performance_score", MOBILE).alias("mobile_score"),
            *(mean_for_mode(name, DESKTOP).alias(name) for name in _TYPICAL_VALUES),
        )
        .filter(F.col("desktop_score").isNotNull())
    )


class MobileScoreModel:
    """Ridge regression on the difference between the mobile and desktop scores."""

    def __init__(self, weights: LinearWeights):
        self.weights = weights

    @classmethod
    def fit(cls, profiles: DataFrame) -> MobileScoreModel:
        """Train on the rows from `build_desktop_profiles` that have a mobile score.

        If there are none, the model predicts a difference of zero.
        """
        training_df = profiles.filter(F.col("mobile_score").isNotNull()).select(
            array_to_vector(F.array(*_build_features().values())).alias("features"),
            (F.col("mobile_score") - F.col("desktop_score")).alias("label"),
        )
        if training_df.isEmpty():
            return cls(LinearWeights(0.0, {}))
        model = LinearRegression(solver="normal", regParam=1e-4).fit(training_df)
        return cls(LinearWeights.of(model, _build_features()))

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Add `predicted_score` in [0, 1], using only desktop metrics."""
        score = F.col("desktop_score") + self.weights.applied_to(_build_features())
        clamped = F.greatest(F.lit(0.0), F.least(score, F.lit(1.0)))
        return profiles.withColumn("predicted_score", F.round(clamped, 6))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that later scans can be scored without retraining."""
        self.weights.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MobileScoreModel:
        """Load the model most recently saved at `path`."""
        return cls(LinearWeights.load(spark, path))


def _build_features() -> dict[str, Column]:
    score = F.greatest(F.lit(0.0), F.least("desktop_score", F.lit(1.0)))
    # Desktop scores are concentrated just below 1, where mobile scores still vary widely.
    features = {
        "score": score,
        "score_squared": score**2,
        "headroom": F.log(1.01 - score),
    }
    for name, typical in _TYPICAL_VALUES.items():
        # Scale to [0, 1] to limit the influence of a misparsed outlier on the fit.
        scaled = F.coalesce(F.col(name) / (F.col(name) + typical), F.lit(0.0))
        features[name] = scaled
        features[f"{name}_missing"] = F.col(name).isNull().cast("double")
    return features
