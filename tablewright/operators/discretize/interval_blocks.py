"""Blocks of adjacent intervals for ChiMerge, with a cached test result for each internal boundary."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from tablewright.session import register_pickle_by_value_module

register_pickle_by_value_module(__name__)

BISECTION_STEPS = 60


class SparseClassCounts(NamedTuple):
    """A sparse contingency table of intervals by class.

    Interval ``owners[i]`` has ``counts[i]`` rows of class ``classes[i]``. Zero counts are not stored.
    """

    owners: np.ndarray
    classes: np.ndarray
    counts: np.ndarray

    def where(self, indexer: np.ndarray) -> SparseClassCounts:
        return SparseClassCounts(*(values[indexer] for values in self))

    def plus(self, other: SparseClassCounts) -> SparseClassCounts:
        return SparseClassCounts(*map(np.concatenate, zip(self, other)))

    def added_up(self) -> tuple[SparseClassCounts, np.ndarray]:
        """Sum counts by interval and class, returning the totals and the output index of each input cell."""
        order = np.lexsort([self.classes, self.owners])
        interval_ids, classes, counts = self.where(order)
        is_first = np.ones(len(order), bool)
        inverse = np.empty(len(order), np.intp)
        is_first[1:] = (interval_ids[1:] != interval_ids[:-1]) | (
            classes[1:] != classes[:-1]
        )
        inverse[order] = np.cumsum(is_first) - 1
        return (
            SparseClassCounts(
                interval_ids[is_first],
                classes[is_first],
                np.add.reduceat(counts, np.flatnonzero(is_first)),
            ),
            inverse,
        )


def _chi_square_sf(statistic: float, dof: int) -> float:
    """Compute the chi-square survival function, which is a finite sum for integer degrees of freedom."""
    half = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    log_factorials = math.lgamma(dof % 2 / 2 + 1) + np.cumsum(
        np.log(np.maximum(powers, 1))
    )
    return (
        dof % 2 * math.erfc(math.sqrt(half))
        + np.exp(powers * math.log(half) - half - log_factorials).sum()
    )


@dataclass
class AdjacentIntervalTest:
    """Chi-square test of independence between interval and class.

    The p-value exceeds ``significance`` exactly when the statistic is below the critical value.
    """

    significance: float
    _critical: dict[int, float] = field(default_factory=lambda: {0: 0.0})

    def passes(
        self, lower: SparseClassCounts, upper: SparseClassCounts, n_boundaries: int
    ) -> np.ndarray:
        """Return whether the two intervals at each boundary can merge; always false with fewer than two classes.

        For intervals of A and B rows, a class with counts a and b contributes ``(aB - bA)^2 / (AB (a + b))``.
        """
        n_lower, n_upper = (
            np.bincount(side.owners, side.counts, n_boundaries)
            for side in (lower, upper)
        )
        pooled, inverse = lower.plus(upper).added_up()
        signed_terms = np.concatenate(
            [
                lower.counts * n_upper[lower.owners],
                -upper.counts * n_lower[upper.owners],
            ]
        )
        deviations = np.bincount(
            pooled.owners,
            np.square(np.bincount(inverse, signed_terms)) / pooled.counts,
            n_boundaries,
        )
        dofs, dof_index = np.unique(
            np.maximum(np.bincount(pooled.owners, minlength=n_boundaries) - 1, 0),
            return_inverse=True,
        )
        return (
            deviations
            < np.array([self._critical_value(dof) for dof in dofs.tolist()])[dof_index]
            * n_lower
            * n_upper
        )

    def _critical_value(self, dof: int) -> float:
        if dof not in self._critical:
            low, high = 0.0, float(dof)
            while _chi_square_sf(high, dof) > self.significance:
                high *= 2
            for _ in range(BISECTION_STEPS):
                middle = (low + high) / 2
                low, high = (
                    (middle, high)
                    if _chi_square_sf(middle, dof) > self.significance
                    else (low, middle)
                )
            self._critical[dof] = high
        return self._critical[dof]


class SweepContext(NamedTuple):
    """The cross-block state that a block needs for one sweep.

    ``parity`` is the number of intervals in preceding blocks, modulo 2. ``guest`` holds the class counts
    of the previous block's last interval if it merges into this block's first. ``gives_last`` is true
    if this block's last interval merges into the next block.
    """

    parity: int
    guest: SparseClassCounts | None
    gives_last: bool


class IntervalBlock(NamedTuple):
    """Each interval's last rank and value, whether it can merge with the next (``alike``), and its class counts."""

    cut_ranks: np.ndarray
    cut_values: np.ndarray
    alike: np.ndarray
    cells: SparseClassCounts

    @classmethod
    def of_rows(
        cls,
        ranks: np.ndarray,
        values: np.ndarray,
        classes: np.ndarray,
        size: int,
        test: AdjacentIntervalTest,
    ) -> IntervalBlock:
        """Build a block of initial intervals, each with ``size`` consecutive ranks."""
        order = np.argsort(ranks)
        last_indices = order[size - 1 :: size]
        cells, _ = SparseClassCounts(
            np.arange(len(order)) // size, classes[order], np.ones(len(order), np.int64)
        ).added_up()
        untested = cls(
            ranks[last_indices],
            values[last_indices],
            np.zeros(len(last_indices), bool),
            cells,
        )
        return untested.retested(np.ones(len(last_indices), bool), test)

    def retested(
        self, is_changed: np.ndarray, test: AdjacentIntervalTest
    ) -> IntervalBlock:
        """Retest the boundaries of changed intervals, keeping the cached results for the rest."""
        is_stale = np.append(is_changed[:-1] | is_changed[1:], False)
        lower = self.cells.where(is_stale[self.cells.owners])
        upper = self.cells.where(is_stale[self.cells.owners - 1])
        can_merge = test.passes(
            lower, upper._replace(owners=upper.owners - 1), len(is_stale)
        )
        return self._replace(
            alike=np.append(np.where(is_stale, can_merge, self.alike)[:-1], False)
        )

    def swept(
        self, context: SweepContext, test: AdjacentIntervalTest
    ) -> IntervalBlock | None:
        """Return the block after one sweep, or None if its only interval merged into the next block."""
        merges_with_next = self.alike & (
            np.arange(len(self.alike)) % 2 == context.parity
        )
        keep_mask = ~np.append(merges_with_next[:-1], context.gives_last)
        new_ids = np.cumsum(keep_mask) - keep_mask
        n_remaining = np.count_nonzero(keep_mask)
        if not n_remaining:
            return None
        cells = self.cells._replace(owners=new_ids[self.cells.owners])
        is_changed = np.zeros(n_remaining, bool)
        cells, is_changed[new_ids[merges_with_next]] = (
            cells.where(cells.owners < n_remaining),
            True,
        )
        if context.guest:
            cells, is_changed[0] = cells.plus(context.guest), True
        is_changed_cell = is_changed[cells.owners]
        cells = cells.where(~is_changed_cell).plus(
            cells.where(is_changed_cell).added_up()[0]
        )
        return IntervalBlock(
            self.cut_ranks[keep_mask],
            self.cut_values[keep_mask],
            self.alike[keep_mask],
            cells,
        ).retested(is_changed, test)
