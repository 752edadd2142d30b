"""Tail probabilities of test statistics.

Spark SQL has no incomplete gamma or beta function, so these call Apache Commons Math, which ships
with Spark. Spark accepts such calls in ``select`` and ``where`` but not inside ``agg``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, when


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    doubles = [arg.cast("double") for arg in args]
    return reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *doubles
    ).cast("double")


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-square p-value, or null if ``dof`` is not positive."""
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
    )
    return when((dof > 0) & statistic.isNotNull(), p_value)


def slope_p_value(unexplained: Column, dof: Column) -> Column:
    """Return a regression slope's two-sided t-test p-value from ``1 - r^2``, or null if ``dof`` is not positive."""
    p_value = _call_special_function(
        "Beta", "regularizedBeta", unexplained, dof / 2, lit(0.5)
    )
    return when((dof > 0) & unexplained.isNotNull(), p_value)
