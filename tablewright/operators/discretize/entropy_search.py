"""Search for entropy cuts within a single task, using prefix sums known only at some ranks.

A position is the number of ranks from the start of the column, so the cut at rank i is at position i + 1.
Knots are the ends of runs of equal values. Interpolated prefix sums are exact between the knots of adjacent
runs. Between other knots they are only estimates, and a cut that depends on an estimate is speculative.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablewright.session import register_pickle_by_value_module

register_pickle_by_value_module(__name__)

# Costs this close to the minimum count as ties, so summation order cannot change which cut is chosen.
COST_TOLERANCE = 1e-9
BOUND_MARGIN = 1e-13
PROBE_FRACTIONS = np.linspace(0, 1, 32, endpoint=False)
# Up to this segment size, evaluating every rank is faster than branch and bound.
DIRECT_RANKS = 2**16


class Cut(NamedTuple):
    """A segment's cut and its cost. ``guesses`` lists the end knots of the gaps where the search used estimates."""

    rank: int
    cost: float
    guesses: np.ndarray


class _SideStats(NamedTuple):
    """Statistics for one side of each candidate split: row count, log of the sum, and weighted mean of ``ln x``."""

    n_rows: np.ndarray
    log_sum: np.ndarray
    mean_log: np.ndarray

    @property
    def entropy(self) -> np.ndarray:
        return np.fmax(self.log_sum - self.mean_log, 0)

    def pull(
        self, min_values: np.ndarray, max_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bound ``n_rows`` times the marginal entropy of adding one value, between adjacent positions.

        For a value v this is ``v / mean * (1 + mean_log - ln v)``, and both means increase with position.
        """
        inverse_mean = self.n_rows * np.exp(-self.log_sum)
        weights = min_values * inverse_mean[1:], max_values * inverse_mean[:-1]
        low = 1 + self.mean_log[:-1] - np.log(max_values)
        high = 1 + self.mean_log[1:] - np.log(min_values)
        return np.minimum(weights[0] * low, weights[1] * low), np.maximum(
            weights[0] * high, weights[1] * high
        )


@dataclass(frozen=True)
class Knots:
    """Knots in ascending order, each with its position, prefix sums of x and ``x ln x``, run value and run number."""

    places: np.ndarray
    sums: np.ndarray
    logs: np.ndarray
    values: np.ndarray
    run_nos: np.ndarray

    def best_cut(self, low: int, high: int) -> Cut:
        """Find the minimum-cost cut by branch and bound, refining only spans not ruled out by their lower bound."""
        start, stop = low, high + 1
        positions = np.unique([start + 2.0, stop - 1.0])
        while True:
            costs, bounds = self._costs_and_bounds(start, stop, positions)
            min_cost = costs.min()
            best = int(np.argmax(costs <= min_cost + COST_TOLERANCE))
            may_tie_earlier = (bounds <= min_cost + COST_TOLERANCE + BOUND_MARGIN) & (
                np.arange(len(bounds)) < best
            )
            spans = np.flatnonzero(
                (np.diff(positions) > 1)
                & (may_tie_earlier | (bounds < min_cost - BOUND_MARGIN))
            )
            if not len(spans):
                evaluated = np.append(positions, [start, stop])
                return Cut(
                    int(positions[best]) - 1,
                    costs[best],
                    self.knot_after(evaluated[self._is_guess(evaluated)]),
                )
            positions = np.union1d(
                positions,
                self._probes(positions[spans, None], positions[spans + 1, None]),
            )

    def knot_after(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the first knot at or after each position."""
        return np.searchsorted(self.places, np.asarray(positions, float))

    def _ends_one_run(self, knots: np.ndarray) -> np.ndarray:
        return self.run_nos[knots] - self.run_nos[knots - 1] == 1

    def _is_guess(self, positions: np.ndarray) -> np.ndarray:
        knots = self.knot_after(positions)
        return (self.places[knots] != positions) & ~self._ends_one_run(knots)

    def _probes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return evenly spaced positions inside each span, choosing among its knots if it has any."""
        first = self.knot_after(starts + 1)
        end = self.knot_after(stops)
        knot_positions = self.places[
            first + ((end - first) * PROBE_FRACTIONS).astype(np.intp)
        ]
        return np.where(
            first < end,
            knot_positions,
            starts + 1 + np.floor((stops - starts - 1) * PROBE_FRACTIONS),
        )

    def _value_ranges(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max values between adjacent positions, treating an estimated gap as a single run."""
        first = self.knot_after(positions[:-1] + 1)
        last = self.knot_after(positions[1:])
        is_estimated = self._is_guess(positions)
        in_gap = (first == last) & (is_estimated[:-1] | is_estimated[1:])
        means = (self.sums[last] - self.sums[last - 1]) / (
            self.places[last] - self.places[last - 1]
        )
        min_values = self.values[first - ~self._ends_one_run(first)]
        return np.where(in_gap, means, min_values), np.where(
            in_gap, means, self.values[last]
        )

    def _costs_and_bounds(
        self, start: int, stop: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost at each position and a lower bound on the cost between adjacent positions.

        The endpoint bound always holds: the right side's entropy only decreases, and both terms of the left
        side's only increase. The slope bound is much tighter where the cost is flat.
        """
        all_positions = np.concatenate([[start], positions, [stop]])
        totals = [
            all_positions,
            np.interp(all_positions, self.places, self.sums),
            np.interp(all_positions, self.places, self.logs),
        ]
        sides = [total[1:-1] - total[0] for total in totals], [
            total[-1] - total[1:-1] for total in totals
        ]
        with np.errstate(all="ignore"):
            left, right = (
                _SideStats(n_rows, np.log(sums), logs / sums)
                for n_rows, sums, logs in sides
            )
            costs = left.n_rows * left.entropy + right.n_rows * right.entropy
            min_left_entropy = left.log_sum[:-1] - left.mean_log[1:]
            max_left_entropy = left.log_sum[1:] - left.mean_log[:-1]
            endpoint_bound = (
                left.n_rows[:-1] * np.fmax(min_left_entropy, 0)
                + right.n_rows[1:] * right.entropy[1:]
            )

            values = self._value_ranges(positions)
            widths = np.diff(positions)
            (min_gain, max_gain), (min_loss, max_loss) = left.pull(*values), right.pull(
                *values
            )
            min_slope = np.minimum(
                min_left_entropy - right.entropy[:-1] + min_gain - max_loss, 0
            )
            max_slope = np.maximum(
                max_left_entropy - right.entropy[1:] + max_gain - min_loss, 0
            )
            slope_bound = np.fmax(
                costs[:-1] + min_slope * widths, costs[1:] - max_slope * widths
            )
        return costs / (stop - start), np.fmax(endpoint_bound, slope_bound) / (
            stop - start
        )


def _prefix_entropies(weights: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Return the entropy of every prefix."""
    sums = np.cumsum(weights)
    sums[sums == 0] = 1
    return np.log(sums) - np.cumsum(logs) / sums


def _find_min_cost_rank(weights: np.ndarray, logs: np.ndarray) -> tuple[int, float]:
    size = len(weights)
    n_left = np.arange(2, len(weights))
    left = _prefix_entropies(weights, logs)[1:-1]
    right = _prefix_entropies(weights[::-1], logs[::-1])[-3::-1]
    costs = (left * n_left + right * (size - n_left)) / size
    best = int(np.argmax(costs <= costs.min() + COST_TOLERANCE))
    return best + 1, costs[best]


def find_cuts_in_memory(
    values: np.ndarray, threshold: float, max_depth: float
) -> list[int]:
    """Return the indices of all cuts in a short segment, given its full array of sorted values."""
    weights = values.astype(float)
    logs = weights * np.log(np.where(weights > 0, weights, 1))
    positions = np.arange(len(values) + 1.0)
    knots = Knots(
        positions,
        *(
            np.append(0, field)
            for field in (np.cumsum(weights), np.cumsum(logs), weights)
        ),
        positions,
    )
    cuts = []
    pending = [(0, len(values) - 1, max_depth)]
    while pending:
        low, high, remaining_depth = pending.pop()
        if high - low < 2 or remaining_depth < 1:
            continue
        if high - low < DIRECT_RANKS:
            offset, cost = _find_min_cost_rank(
                weights[low : high + 1], logs[low : high + 1]
            )
            rank = low + offset
        else:
            rank, cost, _ = knots.best_cut(low, high)
        cuts.append(rank)
        if cost >= threshold:
            pending += [
                (low, rank, remaining_depth - 1),
                (rank, high, remaining_depth - 1),
            ]
    return cuts
