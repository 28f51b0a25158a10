"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin id, numbered consecutively from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_UNPLACED = -1

# Maximum bins injected per crossover, or underfilled bins emptied per mutation.
# A mutation also empties up to this many bins chosen uniformly at random.
_CHANGED_BINS = 8


class Island:
    """Evolves packings for a list of item lengths. Results are deterministic given the same seed and parents."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self.lengths, self.capacity = lengths, capacity
        self.random = np.random.default_rng(seed)
        self.fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which rewards concentrating free space in few bins."""
        fill_ratios = self.loads(packing) / self.capacity
        return len(fill_ratios) - float(fill_ratios @ fill_ratios) / len(fill_ratios)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Create the initial population: one best-fit decreasing packing, and the rest filled one bin at a time."""
        empty_packing = np.full(len(self.lengths), _UNPLACED)
        return [
            self.best_fit(empty_packing),
            *(self._fill_new_bins(empty_packing) for _ in range(population_size - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_iterations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the best `population_size` packings in ascending order of cost.

        Stops after `num_iterations`, or earlier if a packing reaches the lower bound on the bin count.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_iterations):
            costs = sorted(by_cost)[:population_size]
            by_cost = {cost: by_cost[cost] for cost in costs}
            if costs[0] < self.fewest_bins:
                break
            first_rank, second_rank, donor_rank = self.random.integers(
                len(costs), size=3
            )
            offspring = self.crossover(
                by_cost[costs[min(first_rank, second_rank)]], by_cost[costs[donor_rank]]
            )
            for child in (offspring, self.mutate(offspring)):
                by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove overlapping receiver bins, and reinsert displaced items by best fit.

        Donor bins are sampled from those containing items that are in emptier bins in the receiver.
        """
        gains = self.loads(donor)[donor] - self.loads(receiver)[receiver]
        is_injected = self._in_bins(donor, donor[self._draw(gains)])
        child = np.where(
            self._in_bins(receiver, receiver[is_injected]), _UNPLACED, receiver
        )
        child[is_injected] = donor[is_injected] + len(receiver)
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few underfilled bins and a few random bins, then repack their items."""
        free_space = self.capacity - self.loads(packing)
        bins_to_empty = np.concatenate(
            [
                self._draw(free_space),
                self.random.integers(len(free_space), size=_CHANGED_BINS),
            ]
        )
        return self._fill_new_bins(
            np.where(self._in_bins(packing, bins_to_empty), _UNPLACED, packing)
        )

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the tightest-fitting bin, opening a new bin if none fits."""
        packing = self._renumbered(packing)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        unplaced = unplaced[np.argsort(-self.lengths[unplaced], kind="stable")]
        free_space = self.capacity - self.loads(packing)
        usable_bins = np.flatnonzero(
            free_space >= self.lengths[unplaced].min(initial=self.capacity)
        )
        gaps = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(free_space)
        for item, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            index = bisect_left(gaps, (length, 0))
            gap, bin_id = (
                gaps.pop(index) if index < len(gaps) else (self.capacity, num_bins)
            )
            packing[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            if gap > length:
                insort(gaps, (gap - length, bin_id))
        return packing

    def _fill_new_bins(self, packing: np.ndarray) -> np.ndarray:
        """Pack the unplaced items into new bins, one bin at a time.

        Each bin takes the longest remaining item, then one or two that fill it exactly, falling back to best fit.
        """
        packing = self._renumbered(packing)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        items_by_length = defaultdict(list)
        for item, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            items_by_length[length].append(item)
        # Bit n of `length_mask` is set if an item of length n is unplaced. `reversed_mask` uses bit capacity - n,
        # so shifting it aligns each length with the complementary length that would fill the bin.
        length_mask = sum(1 << length for length in items_by_length)
        reversed_mask = sum(1 << (self.capacity - length) for length in items_by_length)
        bin_id, free_space = int(packing.max()), 0
        for max_fraction in self.random.uniform(0.5, 0.7, len(unplaced)).tolist():
            fit_mask = length_mask & ((2 << free_space) - 1)
            if not fit_mask:
                bin_id = bin_id + 1
                free_space = self.capacity
                fit_mask = length_mask
            elif not fit_mask >> free_space:
                # Prefer pairs of similar length to save the short items for small gaps.
                pair_mask = fit_mask & (reversed_mask >> (self.capacity - free_space))
                fit_mask = (
                    pair_mask & ((2 << int(free_space * max_fraction)) - 1) or fit_mask
                )
            length = fit_mask.bit_length() - 1
            packing[items_by_length[length].pop()], free_space = (
                bin_id,
                free_space - length,
            )
            if not items_by_length[length]:
                length_mask = length_mask ^ (1 << length)
                reversed_mask = reversed_mask ^ (1 << (self.capacity - length))
        return packing

    def _draw(self, weights: np.ndarray) -> np.ndarray:
        """Sample up to `_CHANGED_BINS` positive-weight indices with replacement, in proportion to their weights."""
        indices = np.flatnonzero(weights > 0)
        if not len(indices):
            return indices
        cumulative_weights = np.cumsum(weights[indices])
        samples = self.random.integers(
            cumulative_weights[-1], size=self.random.integers(_CHANGED_BINS) + 1
        )
        return indices[np.searchsorted(cumulative_weights, samples, side="right")]

    @staticmethod
    def _in_bins(packing: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
        is_selected = np.zeros(len(packing), bool)
        is_selected[bin_ids] = True
        return is_selected[packing]

    @staticmethod
    def _renumbered(packing: np.ndarray) -> np.ndarray:
        is_used = np.bincount(packing + 1) > 0
        is_used[0] = False
        return (np.cumsum(is_used) - 1)[packing + 1]
