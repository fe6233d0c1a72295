"""Estimate the effect of each loading metric on the performance score."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegauge.metrics import DISPLAY_METRICS

TERMS = ("intercept", *DISPLAY_METRICS)
_SCHEMA = (
    "mode string, term string, coefficient double, results bigint, r_squared double"
)

# Metrics are treated as collinear if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-11


def fit_score_factors(results: DataFrame) -> DataFrame:
    """Fit an OLS regression of the performance score on log-transformed display metrics per mode.

    A single aggregation computes the means and covariances for all modes, from which the normal
    equations are solved. A mode yields no rows if its fit is not unique or its score is constant.
    """
    variables = [*DISPLAY_METRICS, "performance_score"]
    pairs = combinations_with_replacement(variables, 2)
    moments = (
        results.dropna(subset=variables)
        .withColumns({name: F.log1p(name) for name in DISPLAY_METRICS})
        .groupBy("mode")
        .agg(
            F.count("*").alias("results"),
            F.array(*map(F.avg, variables)).alias("means"),
            F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("covariances"),
            F.least(*(F.max(name) - F.min(name) for name in variables)).alias(
                "least_range"
            ),
        )
        .where(F.col("least_range") > 0)
    )

    def solve_normal_equations(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for stats in (row for batch in batches for row in batch.itertuples()):
            covariance = np.zeros((len(variables), len(variables)))
            upper_indices = np.triu_indices_from(covariance)
            covariance[upper_indices] = covariance.T[upper_indices] = stats.covariances
            stddevs = np.sqrt(covariance.diagonal())
            correlation = covariance / np.outer(stddevs, stddevs)
            feature_corr = correlation[:-1, :-1]
            target_corr = correlation[:-1, -1]
            if np.linalg.eigvalsh(feature_corr)[0] < _MIN_EIGENVALUE:
                continue
            standardized_slopes = np.linalg.solve(feature_corr, target_corr)
            slopes = standardized_slopes * stddevs[-1] / stddevs[:-1]
            yield pd.DataFrame(
                {
                    "mode": stats.mode,
                    "term": TERMS,
                    "coefficient": [
                        stats.means[-1] - slopes @ stats.means[:-1],
                        *slopes,
                    ],
                    "results": stats.results,
                    "r_squared": standardized_slopes @ target_corr,
                }
            )

    return moments.mapInPandas(solve_normal_equations, _SCHEMA)
