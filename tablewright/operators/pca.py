"""Principal component analysis (PCA) on standardized columns.

Spark computes the correlation matrix; only that small matrix is decomposed on the driver.
Rows with a missing value in any feature are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, try_divide

from tablewright.frames import create_small_df
from tablewright.functions.columns import all_finite, double_sql, quote
from tablewright.functions.moments import PairMoments
from tablewright.operators.correlation import matrix_moments

# Floating-point tolerance for comparing variance ratios and weights.
TOLERANCE = 1e-12


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Orient an eigenvector so that its largest-magnitude weight (the first, if tied) is positive."""
    magnitudes = np.abs(vector)
    return vector * np.sign(
        vector[np.argmax(magnitudes >= magnitudes.max() - TOLERANCE)]
    )


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """A fitted PCA model holding all components in descending order of variance.

    The first ``n_kept`` are retained for projection. There are no components if every feature is constant.
    """

    features: Sequence[str]
    means: np.ndarray
    stds: np.ndarray
    variance_ratios: np.ndarray
    weights: np.ndarray
    n_kept: int

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], variance_target: float = 0.95
    ) -> PrincipalComponents:
        """Fit PCA, retaining the fewest components whose cumulative variance ratio reaches ``variance_target``."""
        if not 0 < variance_target <= 1:
            raise ValueError(
                f"variance_target must be above 0 and at most 1, not {variance_target}"
            )
        n_features = len(features)
        moments = PairMoments.stored()
        moments_df = matrix_moments(df.where(all_finite(features)), features)
        correlations = np.zeros((n_features, n_features))
        means = np.zeros(n_features)
        stds = np.zeros(n_features)
        stats_df = moments_df.select(
            "a", "b", moments.r, moments.mean_x, try_divide(moments.sxx, moments.n_rows)
        )
        for a, b, r, mean, variance in stats_df.collect():
            if r is not None:
                correlations[a, b], means[a], stds[a] = r, mean, variance**0.5
        if not stds.any():
            return cls(features, means, stds, np.empty(0), np.empty((0, n_features)), 0)

        eigenvalues, eigenvectors = np.linalg.eigh(correlations)
        variances = np.clip(eigenvalues[::-1], 0, None)
        ratios = variances / variances.sum()
        n_kept = int(np.argmax(np.cumsum(ratios) >= variance_target - TOLERANCE)) + 1
        return cls(
            features,
            means,
            stds,
            ratios,
            np.array([_normalize_sign(v) for v in eigenvectors.T[::-1]]),
            n_kept,
        )

    @property
    def names(self) -> list[str]:
        """The names of all components: ``PC1``, ``PC2``, and so on."""
        return [f"PC{number}" for number in range(1, len(self.variance_ratios) + 1)]

    @property
    def kept(self) -> list[str]:
        """The names of the retained components."""
        return self.names[: self.n_kept]

    def project(self, df: DataFrame) -> DataFrame:
        """Return the complete rows of ``df`` with a score column for each retained component."""
        scores = {}
        for name, weights in zip(self.kept, self.weights):
            terms = [
                f"({quote(feature)} - {double_sql(mean)}) * {double_sql(weight / std)}"
                for feature, mean, std, weight in zip(
                    self.features, self.means, self.stds, weights
                )
                if std
            ]
            scores[name] = expr(" + ".join(terms))
        return df.where(all_finite(self.features)).withColumns(scores)

    def variance(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance ratio, cumulative ratio and whether it is retained."""
        component_ratios = zip(
            self.names, self.variance_ratios, np.cumsum(self.variance_ratios)
        )
        return create_small_df(
            spark,
            [
                (name, ratio, cumulative, name in self.kept)
                for name, ratio, cumulative in component_ratios
            ],
            "component string, variance_ratio double, cumulative_ratio double, kept boolean",
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the weight of each feature in each retained component."""
        rows = [
            (name, feature, weight)
            for name, weights in zip(self.kept, self.weights)
            for feature, weight in zip(self.features, weights)
        ]
        return create_small_df(
            spark, rows, "component string, feature string, weight double"
        )
