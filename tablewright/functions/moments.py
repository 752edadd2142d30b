"""Bivariate moments, and the correlation and linear regression statistics derived from them."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from tablewright.functions.distributions import slope_p_value

# An unexplained variance fraction below this is rounding error, so the fit is treated as perfect.
PERFECT_FIT_TOLERANCE = 1e-14


@dataclass(frozen=True, eq=False)
class PairMoments:
    """Count, means, centred sums of squares and products, and ranges over rows where both x and y are non-null.

    Constant columns are detected from the min and max, which are exact, unlike a sum of squares.
    """

    n_rows: Column
    mean_x: Column
    mean_y: Column
    sxx: Column
    syy: Column
    sxy: Column
    min_x: Column
    max_x: Column
    min_y: Column
    max_y: Column

    @classmethod
    def aggregate(cls, x: Column, y: Column) -> PairMoments:
        """Build aggregate expressions that skip rows where either value is null."""
        paired_x = when(y.isNotNull(), x)
        paired_y = when(x.isNotNull(), y)
        return cls(
            n_rows=regr_count(y, x),
            mean_x=avg(paired_x),
            mean_y=avg(paired_y),
            sxx=regr_sxx(y, x),
            syy=regr_syy(y, x),
            sxy=regr_sxy(y, x),
            min_x=F.min(paired_x),
            max_x=F.max(paired_x),
            min_y=F.min(paired_y),
            max_y=F.max(paired_y),
        )

    @classmethod
    def stored(cls) -> PairMoments:
        """Reference precomputed moments in columns named after the fields."""
        return cls(*(col(field.name) for field in fields(cls)))

    def columns(self) -> list[Column]:
        """Return each moment aliased to its field name, for ``agg`` or ``select``."""
        return [getattr(self, field.name).alias(field.name) for field in fields(self)]

    def swapped(self) -> PairMoments:
        """Return the moments with x and y swapped."""
        return PairMoments(
            n_rows=self.n_rows,
            mean_x=self.mean_y,
            mean_y=self.mean_x,
            sxx=self.syy,
            syy=self.sxx,
            sxy=self.sxy,
            min_x=self.min_y,
            max_x=self.max_y,
            min_y=self.min_x,
            max_y=self.max_x,
        )

    @cached_property
    def x_varies(self) -> Column:
        return self.max_x > self.min_x

    @cached_property
    def y_varies(self) -> Column:
        return self.max_y > self.min_y

    @cached_property
    def r(self) -> Column:
        """The Pearson correlation coefficient, or null if either column is constant."""
        denominator = sqrt(self.sxx) * sqrt(self.syy)
        clamped_r = greatest(lit(-1.0), least(lit(1.0), self.sxy / denominator))
        return when(self.x_varies & self.y_varies & (denominator > 0), clamped_r)

    @cached_property
    def slope(self) -> Column:
        """The least-squares regression slope of y on x, or null if x is constant."""
        return when(
            self.x_varies,
            when(self.y_varies, try_divide(self.sxy, self.sxx)).otherwise(0.0),
        )

    @cached_property
    def intercept(self) -> Column:
        return self.mean_y - self.slope * self.mean_x

    @cached_property
    def unexplained(self) -> Column:
        """The fraction of y's variance not explained by the regression, ``1 - r^2``."""
        fraction = 1 - F.pow(self.r, 2)
        return when(fraction < PERFECT_FIT_TOLERANCE, 0.0).otherwise(fraction)

    @cached_property
    def std_err(self) -> Column:
        """The standard error of the slope, or null with fewer than three rows."""
        dof = self.n_rows - 2
        return when(
            dof > 0, sqrt(try_divide(self.unexplained * self.syy, self.sxx * dof))
        )

    @cached_property
    def p_value(self) -> Column:
        """The two-sided p-value for a zero-slope null hypothesis. Use it on stored moments, not inside ``agg``."""
        return slope_p_value(self.unexplained, self.n_rows - 2)
