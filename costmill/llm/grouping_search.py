"""One island of a grouping genetic algorithm for bin packing (Falkenauer, "A Hybrid Grouping Genetic Algorithm", 1996).

Each gene is a whole bin, so offspring inherit groups of items that pack well together.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

# Maximum number of bins injected per crossover, and the number of underfilled bins emptied by mutation.
INJECTED_BINS = 12
DISSOLVED_BINS = 6
# Maximum perturbation of the longest-first order for initial packings, as a fraction of item length.
ORDER_NOISE = 0.15


@dataclass(frozen=True)
class Packing:
    """A candidate solution: each item's bin index (numbered consecutively) and each bin's load."""

    bins: np.ndarray
    loads: np.ndarray

    @property
    def cost(self) -> tuple[int, int]:
        """Sort key that prefers fewer bins, then uneven loads, which make the emptiest bin easier to eliminate."""
        return len(self.loads), -int(self.loads @ self.loads)


class Island:
    """A population of packings of the same items."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = _lower_bound(self.lengths, capacity)

    def packing(self, bins: np.ndarray) -> Packing:
        return Packing(bins, np.bincount(bins, self.lengths).astype(np.int64))

    def founders(self, population_size: int) -> list[Packing]:
        """Build the initial population: best-fit decreasing, plus randomized variants unless it meets the lower bound."""
        unassigned = np.full(len(self.lengths), -1)
        baseline = self.best_fit(unassigned, noise=0)
        if len(baseline.loads) <= self.fewest_bins:
            return [baseline]
        return [
            baseline,
            *(
                self.best_fit(unassigned, ORDER_NOISE)
                for _ in range(population_size - 1)
            ),
        ]

    def evolve(
        self, population: list[Packing], population_size: int, num_offspring: int
    ) -> list[Packing]:
        """Run steady-state evolution and return the best ``population_size`` packings with distinct costs, best first."""
        packings_by_cost = {packing.cost: packing for packing in population}
        for _ in range(num_offspring):
            best_costs = sorted(packings_by_cost)[:population_size]
            if best_costs[0][0] <= self.fewest_bins:
                break
            rank_a, rank_b, donor_rank = self.random.integers(len(best_costs), size=3)
            child = self.crossover(
                packings_by_cost[best_costs[min(rank_a, rank_b)]],
                packings_by_cost[best_costs[donor_rank]],
            )
            packings_by_cost = {cost: packings_by_cost[cost] for cost in best_costs} | {
                child.cost: child
            }
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def crossover(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject well-filled donor bins, empty the receiver bins that held their items, and repack the displaced items."""
        well_filled = np.flatnonzero(donor.loads >= donor.loads.mean())
        is_selected = np.zeros(len(donor.loads), bool)
        is_selected[
            self.random.choice(well_filled, self.random.integers(1, INJECTED_BINS + 1))
        ] = True
        is_injected = is_selected[donor.bins]

        is_emptied = np.zeros(len(receiver.loads), bool)
        is_emptied[receiver.bins[is_injected]] = True
        # Mutation: bins with more unused capacity are more likely to be emptied as well.
        waste_scores = (self.capacity - receiver.loads) * self.random.random(
            len(is_emptied)
        )
        is_emptied[np.argsort(-waste_scores, kind="stable")[:DISSOLVED_BINS]] = True

        bins = np.where(is_emptied[receiver.bins], -1, receiver.bins)
        bins[is_injected] = donor.bins[is_injected] + len(is_emptied)
        return self.best_fit(bins, ORDER_NOISE * self.random.integers(2))

    def best_fit(self, bins: np.ndarray, noise: float) -> Packing:
        """Place each unassigned item (bin -1) in the fullest bin that fits it, in longest-first order perturbed by ``noise``."""
        bins, is_assigned = bins.astype(np.int32), bins >= 0
        loads = np.bincount(bins[is_assigned], self.lengths[is_assigned]).astype(
            np.int64
        )
        bins[is_assigned] = (np.cumsum(loads > 0) - 1)[bins[is_assigned]]
        free_space = self.capacity - loads[loads > 0]

        unassigned = np.flatnonzero(~is_assigned)
        priority = self.lengths[unassigned] * self.random.uniform(
            1 - noise, 1 + noise, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-priority, kind="stable")]
        min_length = int(self.lengths[unassigned].min(initial=self.capacity))
        usable_bins = np.flatnonzero(free_space >= min_length)
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(free_space)
        assignments = []
        for length in self.lengths[unassigned].tolist():
            best_index = bisect_left(open_bins, (length, 0))
            if best_index < len(open_bins):
                remaining, bin_id = open_bins.pop(best_index)
            else:
                remaining = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if remaining - length >= min_length:
                insort(open_bins, (remaining - length, bin_id))
            assignments.append(bin_id)
        bins[unassigned] = assignments
        return self.packing(bins)


def _lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of bins.

    For each length threshold, an item too long to share a bin with an item of that length counts as a full bin.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.append(0, np.cumsum(sorted_lengths))
    thresholds = np.append(0, sorted_lengths[2 * sorted_lengths <= capacity])
    starts = np.searchsorted(sorted_lengths, thresholds)
    stops = np.searchsorted(sorted_lengths, capacity - thresholds, side="right")
    volume_bounds = (
        len(sorted_lengths)
        - stops
        - (prefix_sums[starts] - prefix_sums[stops]) // capacity
    )
    return int(
        max(volume_bounds.max(), np.count_nonzero(2 * sorted_lengths > capacity))
    )
