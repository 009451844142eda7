"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), run on a single island.

Items are indexed in descending order of size. A packing maps each item to a bin, with bins numbered
consecutively from 0. Each gene is a whole bin, so offspring inherit well-filled bins intact.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

POPULATION_SIZE = 6

# Maximum number of randomly chosen bins inserted per crossover and emptied per mutation.
INJECTED_BINS = 8
DISSOLVED_BINS = 24

_UNPLACED = -1
_BIN_BITS = 32


class Island:
    """Evolves a population of packings for one list of item sizes."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self._sizes, self._capacity = sizes, capacity
        self._random = np.random.default_rng(seed)

    def founders(self) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing with increasing sort noise."""
        empty = np.full(len(self._sizes), _UNPLACED)
        return [
            self._best_fit(empty, noise)
            for noise in np.linspace(0, 0.25, POPULATION_SIZE)
        ]

    def evolve(
        self, population: list[np.ndarray], num_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to ``num_offspring`` children and return the fittest packings, best first."""
        packings_by_cost = {self._cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            costs = sorted(packings_by_cost)[:POPULATION_SIZE]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            if self.is_optimal(packings_by_cost[costs[0]]):
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(costs), size=3)
            receiver = packings_by_cost[costs[min(rank_a, rank_b)]]
            child = self.mutated(
                self.crossover(receiver, packings_by_cost[costs[donor_rank]])
            )
            packings_by_cost[self._cost(child)] = child
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:POPULATION_SIZE]
        ]

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check if the bin count meets the lower bound from total size or items over half a bin."""
        volume_bound = -(-self._sizes.sum() // self._capacity)
        return packing.max() + 1 == max(
            volume_bound, (2 * self._sizes > self._capacity).sum()
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Insert well-filled donor bins, remove overlapping bins, and repack displaced items."""
        loads = self._loads(donor)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        is_inserted = np.isin(donor, self._some(well_filled_bins, INJECTED_BINS))
        child = np.where(np.isin(receiver, receiver[is_inserted]), _UNPLACED, receiver)
        child[is_inserted] = receiver.max() + 1 + donor[is_inserted]
        return self._best_fit(child)

    def mutated(self, packing: np.ndarray) -> np.ndarray:
        """Empty the least-loaded bin and a random sample of non-full bins, then repack."""
        loads = self._loads(packing)
        sampled_bins = self._some(
            np.flatnonzero(loads < self._capacity), DISSOLVED_BINS
        )
        is_removed = np.isin(packing, [loads.argmin(), *sampled_bins])
        return self._best_fit(np.where(is_removed, _UNPLACED, packing), noise=0.1)

    def _best_fit(self, packing: np.ndarray, noise: float = 0) -> np.ndarray:
        """Pack unplaced items using best-fit decreasing, with the order perturbed by ``noise``."""
        is_placed = packing != _UNPLACED
        packing = packing.copy()
        packing[is_placed] = (np.cumsum(np.bincount(packing[is_placed]) > 0) - 1)[
            packing[is_placed]
        ]
        free_space = self._capacity - np.bincount(
            packing[is_placed], self._sizes[is_placed]
        ).astype(np.int64)
        unplaced = np.flatnonzero(~is_placed)
        noisy_sizes = self._sizes[unplaced] * self._random.lognormal(
            0, noise, len(unplaced)
        )
        unplaced = unplaced[np.argsort(-noisy_sizes, kind="stable")]
        # Encode each bin as (free space, index) in one integer so binary search finds the best fit.
        bins = np.sort(
            (free_space << _BIN_BITS | np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        num_bins, assigned_bins = len(free_space), []
        for size_key in (self._sizes[unplaced] << _BIN_BITS).tolist():
            if (best_index := bisect_left(bins, size_key)) < len(bins):
                assigned_bins.append(bins.pop(best_index))
            else:
                assigned_bins.append(self._capacity << _BIN_BITS | num_bins)
                num_bins += 1
            insort(bins, assigned_bins[-1] - size_key)
        packing[unplaced] = np.array(assigned_bins, np.int64) % (1 << _BIN_BITS)
        return packing

    def _cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Rank by bin count, then prefer uneven loads, which are closer to eliminating a bin."""
        loads = self._loads(packing)
        return len(loads), -float(loads @ loads)

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._sizes)

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self._random.permutation(bins)[: self._random.integers(1, max_count + 1)]
