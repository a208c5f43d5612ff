"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. Crossover injects well-filled bins from one parent into the other. Existing
bins that contain a duplicated item are removed, and their remaining items are reinserted by best fit.
A packing is stored as the bin index of each item, with no gaps in the indices.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np

from lacuna.llm.batches import sizes_to_offsets

# Maximum number of bins injected per crossover and removed per mutation.
_INJECTED_BINS, _DISSOLVED_BINS = 6, 4

# Maximum number of sizes tried during seeding when searching for a pair that fills a bin exactly.
_PAIR_ATTEMPTS = 24


class Island:
    """A population of packings of the same items, sorted fittest first."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self._sizes = sizes
        self._capacity = capacity
        self._random = rng
        self._ranked: list[tuple[tuple[int, int], np.ndarray]] = []

    @property
    def packings(self) -> list[np.ndarray]:
        return [packing for _, packing in self._ranked]

    def is_optimal(self) -> bool:
        """Return whether the fittest packing reaches the lower bound on the bin count."""
        return self.packings[0].max() < bin_count_lower_bound(
            self._sizes, self._capacity
        )

    def admit(self, packing: np.ndarray) -> None:
        """Add a packing unless one of equal fitness exists. Rank by fewest bins, then by highest load variance."""
        loads = self._fills(packing)
        cost = len(loads), -int(loads @ loads)
        if all(cost != other_cost for other_cost, _ in self._ranked):
            insort(self._ranked, (cost, packing), key=lambda member: member[0])

    def seed(self, population_size: int) -> None:
        """Initialize the population with one best-fit decreasing packing and randomized tight packings.

        This guarantees that the result is never worse than best-fit decreasing.
        """
        self.admit(self._best_fit(np.full(len(self._sizes), -1)))
        for _ in range(population_size - 1):
            self.admit(self._tight_packing())

    def evolve(self, n_offspring: int, population_size: int) -> None:
        """Generate offspring one at a time, evicting the least fit packings (steady-state replacement)."""
        for _ in range(n_offspring):
            # Select each parent by binary tournament.
            receiver_idx, donor_idx = self._random.integers(
                len(self._ranked), size=(2, 2)
            ).min(axis=1)
            child = self.crossover(
                self._ranked[receiver_idx][1], self._ranked[donor_idx][1]
            )
            self.admit(self._best_fit(self._mutate(child)))
            del self._ranked[population_size:]
        del self._ranked[population_size:]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Return the receiver with some whole donor bins injected. Displaced items are unassigned (bin -1).

        Donor bins are sampled by how much fuller they are than the receiver bins that hold the same items.
        """
        receiver_loads = self._fills(receiver)
        donor_loads = self._fills(donor)
        gains = np.bincount(donor, donor_loads[donor] - receiver_loads[receiver])
        is_injected = self._draw(
            gains * (donor_loads >= donor_loads.mean()), _INJECTED_BINS
        )[donor]
        has_duplicate = (
            np.bincount(receiver[is_injected], minlength=len(receiver_loads)) > 0
        )
        return np.where(
            is_injected,
            len(receiver_loads) + donor,
            np.where(has_duplicate[receiver], -1, receiver),
        )

    def _mutate(self, partial_packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few bins, sampled in proportion to their free space."""
        loads = self._fills(partial_packing)
        is_removed = self._draw((self._capacity - loads) * (loads > 0), _DISSOLVED_BINS)
        return np.where(is_removed[partial_packing], -1, partial_packing)

    def _best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Place unassigned items by best-fit decreasing, opening new bins as needed."""
        packing = partial_packing.copy()
        loads = self._fills(partial_packing)
        unassigned = np.flatnonzero(partial_packing < 0)
        unassigned = unassigned[np.argsort(-self._sizes[unassigned], kind="stable")]
        min_size = self._sizes[unassigned].min(initial=self._capacity)
        usable_bins = np.flatnonzero((loads > 0) & (loads + min_size <= self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[usable_bins]).tolist(), usable_bins.tolist())
        )
        n_bins = len(loads)
        for item, size in zip(unassigned.tolist(), self._sizes[unassigned].tolist()):
            best_idx = bisect_left(open_bins, (size, 0))
            if best_idx < len(open_bins):
                free_space, target_bin = open_bins.pop(best_idx)
            else:
                free_space = self._capacity
                target_bin = n_bins
                n_bins = n_bins + 1
            packing[item] = target_bin
            if free_space - size >= min_size:
                insort(open_bins, (free_space - size, target_bin))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _tight_packing(self) -> np.ndarray:
        """Start each bin with the largest remaining item and fill it exactly with one or two items if possible."""
        items_by_size = defaultdict(list)
        for item, size in enumerate(self._sizes.tolist()):
            items_by_size[size].append(item)
        sizes = sorted(items_by_size)
        packing = np.empty(len(self._sizes), np.int64)
        current_bin = -1
        free_space = 0
        random_values = iter(self._random.random(len(packing)).tolist())
        while sizes:
            if free_space < sizes[0]:
                current_bin = current_bin + 1
                free_space = self._capacity
                size = sizes[-1]
            else:
                size = _choose_next_size(
                    sizes, free_space, items_by_size, next(random_values)
                )
            packing[items_by_size[size].pop()] = current_bin
            free_space -= size
            if not items_by_size[size]:
                del items_by_size[size], sizes[bisect_left(sizes, size)]
        return packing

    def _fills(self, partial_packing: np.ndarray) -> np.ndarray:
        return np.bincount(partial_packing + 1, self._sizes)[1:].astype(np.int64)

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` bins, sampled in proportion to their positive weights."""
        cum_weights = np.cumsum(weights.clip(min=0))
        sampled = np.searchsorted(
            cum_weights,
            self._random.random(self._random.integers(1, max_bins + 1))
            * cum_weights[-1],
            "right",
        )
        return np.bincount(sampled, minlength=len(weights))[: len(weights)] > 0


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990).

    For each size threshold, items below it are ignored, and items that leave less free space than the
    threshold count as a full bin.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    items_below = sizes_to_offsets(counts)
    volume_below = sizes_to_offsets(counts * np.arange(capacity + 1))
    lower_cutoffs = np.arange(capacity // 2 + 1)
    upper_cutoffs = capacity - lower_cutoffs + 1
    volumes = (
        volume_below[upper_cutoffs]
        - volume_below[lower_cutoffs]
        + (len(sizes) - items_below[upper_cutoffs]) * capacity
    )
    return int(
        max(-(-volumes.max() // capacity), np.count_nonzero(2 * sizes > capacity))
    )


def _choose_next_size(
    sizes: list[int],
    free_space: int,
    items_by_size: dict[int, list[int]],
    random_value: float,
) -> int:
    """Choose an exact fit, else a random size from a pair that fits exactly, else the largest size that fits."""
    n_fitting = bisect_right(sizes, free_space)
    first_over_half = bisect_right(sizes, free_space // 2)
    if free_space not in items_by_size:
        end = bisect_right(sizes, free_space - sizes[0])
        start = first_over_half + int(
            random_value * random_value * (end - first_over_half)
        )
        for size in sizes[start : min(start + _PAIR_ATTEMPTS, end)]:
            if free_space - size in items_by_size:
                return size
    return sizes[n_fitting - 1]
