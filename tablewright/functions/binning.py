"""Equal-width binning: ``[start, start + width)`` bins anchored at zero, or a fixed bin count over a known range."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import floor, least, lit, pmod, when

from tablewright.functions.numbers import WIDE_INTEGER, int_div

BIGINT_MAX = 2**63 - 1


def bin_start(value: Column, width: float) -> Column:
    """Round ``value`` down to a multiple of ``width``, preserving its type."""
    if width <= 0:
        raise ValueError(f"a bin width must be positive, not {width}")
    remainder = value % width
    return value - remainder - when(remainder < 0, width).otherwise(0)


def bin_number(value: Column, width: int) -> Column:
    """Return the bin index of an integer ``value`` using floor division, so -1 falls in bin -1."""
    return int_div(value - pmod(value, lit(width)), width)


def round_to_bin_edge(value: Column, width: float) -> Column:
    """Round ``value`` to the nearest bin edge, rounding ties up."""
    start = bin_start(value, width)
    return when((value - start) * 2 < width, start).otherwise(start + width)


def equal_width_bin_index(
    value: Column, low: float, high: float, n_bins: int
) -> Column:
    """Return the 0-based bin index of ``value`` among ``n_bins`` equal-width bins from ``low`` to ``high``.

    Bins include their lower edge, and the last bin also includes its upper edge. Integers are binned
    without rounding error. If ``low == high``, every value falls in bin 0.
    """
    if low == high:
        return lit(0)
    if not isinstance(low, int):
        bin_index = floor((value - low) * n_bins / (high - low))
    elif (high - low) * n_bins <= BIGINT_MAX:
        bin_index = int_div((value.cast("long") - low) * n_bins, high - low)
    else:
        bin_index = int_div(
            (value.cast(WIDE_INTEGER) - low) * n_bins, lit(Decimal(high - low))
        )
    return least(bin_index, lit(n_bins - 1)).cast("int")
