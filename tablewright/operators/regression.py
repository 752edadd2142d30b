"""Multiple linear regression by ordinary least squares.

Spark computes the correlation matrix; only the resulting small linear system is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.frames import create_small_df
from tablewright.functions.columns import all_finite
from tablewright.functions.distributions import slope_p_value
from tablewright.functions.moments import PairMoments
from tablewright.operators.correlation import matrix_moments

# A correlation matrix with an eigenvalue at or below this threshold is numerically singular.
MIN_EIGENVALUE = 1e-12


def fit_standardized_regression(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Regress the standardized ``target`` on the standardized ``features``, with an intercept, using complete rows.

    Returns ``feature_no``, ``feature``, its ``coefficient``, ``std_err`` and two-sided ``p_value``, and
    the model's ``r_squared``. The statistics are null if a column is constant, or if the columns,
    including the target, are linearly dependent.
    """
    columns = [*features, target]
    moments = PairMoments.stored()
    correlations = np.zeros((len(columns), len(columns)))
    dof = 0
    corr_df = matrix_moments(df.where(all_finite(columns)), columns).select(
        "a", "b", moments.r, moments.n_rows
    )
    for a, b, r, n_rows in corr_df.collect():
        correlations[a, b], dof = r or 0, n_rows - len(columns)

    feature_stats = [(None, None, None)] * len(features)
    if dof > 0 and np.linalg.eigvalsh(correlations)[0] > MIN_EIGENVALUE:
        inverse_corr = np.linalg.inv(correlations[:-1, :-1])
        target_corr = correlations[:-1, -1]
        coefficients = inverse_corr @ target_corr
        r_squared = coefficients @ target_corr
        std_errors = np.sqrt((1 - r_squared) * inverse_corr.diagonal() / dof)
        feature_stats = [
            (coefficient, std_err, r_squared)
            for coefficient, std_err in zip(coefficients, std_errors)
        ]
    model_df = create_small_df(
        df.sparkSession,
        [
            (i, feature, *stats)
            for i, (feature, stats) in enumerate(zip(features, feature_stats))
        ],
        "feature_no int, feature string, coefficient double, std_err double, r_squared double",
    )
    unexplained_ratio = dof / (dof + F.pow(col("coefficient") / col("std_err"), 2))
    return model_df.withColumn("p_value", slope_p_value(unexplained_ratio, lit(dof)))
