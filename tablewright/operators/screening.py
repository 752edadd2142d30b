"""Feature selection by Pearson correlation with a target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, row_number, var_pop

from tablewright.functions.columns import cols, lookup_name
from tablewright.functions.moments import PairMoments
from tablewright.operators.correlation import unpivot_pairs

# Correlations equal to this many decimal places are treated as ties, so summation order cannot affect ranks.
TIE_DECIMALS = 9

ROLES = ("feature", "target")


def _mean_filled_moments() -> PairMoments:
    """Compute the moments of ``x`` and ``y`` as if missing values were imputed with their column means.

    An imputed value equals the mean, so it contributes nothing to any centred sum. Only the cross-product
    sum needs a correction, to recentre it from the complete-row means to the column means.
    """
    x, y = col("x"), col("y")
    complete = PairMoments.aggregate(x, y)
    correction = (
        complete.n_rows * (complete.mean_x - avg(x)) * (complete.mean_y - avg(y))
    )
    return PairMoments(
        n_rows=count("*"),
        mean_x=avg(x),
        mean_y=avg(y),
        sxx=var_pop(x) * count(x),
        syy=var_pop(y) * count(y),
        sxy=coalesce(complete.sxy + correction, lit(0.0)),
        min_x=F.min(x),
        max_x=F.max(x),
        min_y=F.min(y),
        max_y=F.max(y),
    )


def compute_target_moments(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    *,
    by: Sequence[str] = (),
    fill: bool = False,
) -> DataFrame:
    """Compute ``PairMoments`` columns for each group and ``feature`` (x) against the ``target`` (y) in one pass.

    Each feature uses the rows where neither it nor the target is missing. With ``fill``, all rows are
    used, as if missing values were imputed with their column's group mean.
    """
    moments = (
        _mean_filled_moments() if fill else PairMoments.aggregate(col("x"), col("y"))
    )
    pairs = [(feature, target) for feature in features]
    moments_df = (
        unpivot_pairs(df, pairs, by)
        .groupBy(*cols(by), "pair_no")
        .agg(*moments.columns())
    )
    if fill and not by:
        # Don't count the placeholder row that ensures every feature appears in the output.
        moments_df = moments_df.withColumn("n_rows", col("n_rows") - 1)
    return moments_df.withColumns(
        {role: lookup_name(names, "pair_no") for role, names in zip(ROLES, zip(*pairs))}
    )


def rank_features(
    moments_df: DataFrame, keep: int, *, by: Sequence[str] = ()
) -> DataFrame:
    """Rank features by descending absolute correlation, breaking ties by feature order.

    Adds ``r``, ``rank_no`` and ``selected``, which is true for the top ``keep`` features with a non-null ``r``.
    """
    abs_corr = F.round(F.abs("r"), TIE_DECIMALS)
    # Each window partition has only one row per feature, regardless of table size.
    window = Window.partitionBy(*cols(by), "target").orderBy(
        abs_corr.desc_nulls_last(), "pair_no"
    )
    return (
        moments_df.withColumn("r", PairMoments.stored().r)
        .withColumn("rank_no", row_number().over(window))
        .withColumn("selected", (col("rank_no") <= keep) & col("r").isNotNull())
    )
