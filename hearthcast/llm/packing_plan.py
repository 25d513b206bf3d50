"""Plan how to pack pieces into sequences, using only a histogram of piece lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin packing can be solved within
1 + epsilon in linear time" (1981). Sequences with the same layout are handled as one run, so running time
and plan size depend on the sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# A piece is large if no more than this many of its length fit in a sequence.
LARGE_PER_SEQUENCE = 3
NUM_SIZE_GROUPS = 256

_TOLERANCE = 1e-7
_PRICING_ROUNDS = 200


class Placement(NamedTuple):
    """An assignment of pieces of one ``length`` to ``n_sequences`` consecutive sequences from ``first_sequence``.

    Every sequence receives ``each`` pieces, starting at token ``offset``.
    """

    length: int
    first_sequence: int
    n_sequences: int
    each: int
    offset: int


def group_lengths_by_size(counts: np.ndarray, n_groups: int) -> dict[int, list[int]]:
    """Map each size to the large lengths that round up to it, ascending. ``counts[n]`` pieces have length n.

    Pieces are split by descending length into ``n_groups`` groups of equal count and rounded up to the
    group maximum. A length that spans a group boundary becomes a size itself. Pieces that fill a whole
    sequence need no planning and are excluded.
    """
    capacity = len(counts) - 1
    large_lengths = [
        length
        for length in range(capacity - 1, capacity // (LARGE_PER_SEQUENCE + 1), -1)
        if counts[length]
    ]
    pieces_per_group = max(1, -(-int(counts[large_lengths].sum()) // n_groups))
    lengths_by_size, n_seen = defaultdict(list), 0
    for length in large_lengths:
        if -n_seen % pieces_per_group < counts[length]:
            size = length
        lengths_by_size[size].insert(0, length)
        n_seen += int(counts[length])
    return dict(lengths_by_size)


def _best_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve a knapsack for the highest-value configuration containing each size. The last size is 0, an empty slot."""
    residuals = np.arange(capacity + 1)[:, None] - sizes
    best_values, choices = np.zeros(capacity + 1), []
    for _ in range(LARGE_PER_SEQUENCE - 1):
        candidate_values = np.where(
            residuals >= 0, best_values[residuals] + dual_prices, -np.inf
        )
        best_values = candidate_values.max(axis=1)
        choices.append(candidate_values.argmax(axis=1))
    slots = [np.arange(len(sizes))]
    free_space = capacity - sizes
    for choice in reversed(choices):
        slots.append(choice[free_space])
        free_space = free_space - sizes[slots[-1]]
    return np.sort(np.column_stack(slots), axis=1)


def solve_configuration_lp(
    demands: dict[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Return the (sizes, fractional sequence count) configurations that meet ``demands`` in the fewest sequences.

    The linear program is solved by the revised simplex method with column generation.
    """
    n = len(demands)
    sizes = np.array([*demands, 0])
    demand_counts = np.array(list(demands.values()), float)
    basis = np.full((n, LARGE_PER_SEQUENCE), n)
    basis[:, 0] = np.arange(n)
    basis_inv, column_pool = np.eye(n, n + 1), basis.copy()
    # Perturb the demands slightly, since equal values would cause degenerate pivots that stall the solver.
    solution = demand_counts * (1 + 1e-9 * np.random.default_rng(0).random(n))
    for _ in range(_PRICING_ROUNDS):
        dual_prices = basis_inv.sum(axis=0)
        new_columns = _best_configurations(sizes, dual_prices, capacity)
        if dual_prices[new_columns].sum(axis=1).max() <= 1 + _TOLERANCE:
            break
        column_pool = np.unique(np.concatenate([column_pool, new_columns]), axis=0)
        for _ in range(n):
            column_values = basis_inv.sum(axis=0)[column_pool].sum(axis=1)
            if column_values.max() <= 1 + _TOLERANCE:
                break
            entering = column_pool[column_values.argmax()]
            direction = basis_inv[:, entering].sum(axis=1)
            ratios = np.divide(
                solution, direction, np.full(n, np.inf), where=direction > _TOLERANCE
            )
            leaving = ratios.argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            solution -= direction * ratios[leaving]
            basis_inv[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                ratios[leaving],
                entering,
            )
    return [
        (sizes[slots[slots < n]].tolist(), count)
        for slots, count in zip(basis, (basis_inv[:, :n] @ demand_counts).tolist())
    ]


class _SequenceAllocator:
    """Tracks allocated sequences as runs of consecutive IDs, indexed by remaining capacity."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.unplaced = counts.tolist()
        self.placements: list[Placement] = []
        self._opened = 0
        self._rooms: list[int] = []
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _open(self, n_sequences: int) -> int:
        self._opened += n_sequences
        return self._opened - n_sequences

    def _place(
        self,
        length: int,
        first_sequence: int,
        n_sequences: int,
        per_sequence: int,
        free_space: int,
    ) -> int:
        self.placements.append(
            Placement(
                length,
                first_sequence,
                n_sequences,
                per_sequence,
                self.capacity - free_space,
            )
        )
        self.unplaced[length] -= n_sequences * per_sequence
        return free_space - per_sequence * length

    def _shelve(self, first_sequence: int, n_sequences: int, free_space: int) -> None:
        if n_sequences and free_space:
            if not self._runs[free_space]:
                insort(self._rooms, free_space)
            self._runs[free_space].append((first_sequence, n_sequences))

    def substitute(self, slots: list[list[int]], n_sequences: int) -> None:
        """Allocate sequences for one configuration, filling each slot with the longest unplaced piece of its group."""
        while n_sequences:
            selected = Counter()
            for lengths in slots:
                selected.update(
                    [
                        length
                        for length in lengths
                        if self.unplaced[length] > selected[length]
                    ][-1:]
                )
            if not selected:
                return
            run_size = min(
                n_sequences,
                *(self.unplaced[length] // count for length, count in selected.items()),
            )
            first_sequence = self._open(run_size)
            free_space = self.capacity
            for length, count in selected.items():
                free_space = self._place(
                    length, first_sequence, run_size, count, free_space
                )
            self._shelve(first_sequence, run_size, free_space)
            n_sequences -= run_size

    def best_fit(self, length: int) -> None:
        """Place each piece of ``length`` where it leaves the least free space, opening a new sequence if needed."""
        while n_unplaced := self.unplaced[length]:
            index = bisect_left(self._rooms, length)
            free_space = (
                self._rooms[index] if index < len(self._rooms) else self.capacity
            )
            # A sequence that receives a piece remains the best fit until it runs out of space.
            per_sequence = min(free_space // length, n_unplaced)
            if free_space == self.capacity:
                first_sequence = self._open(n_unplaced // per_sequence)
                n_sequences = n_unplaced // per_sequence
            else:
                first_sequence, n_sequences = self._runs[free_space].pop()
                if not self._runs[free_space]:
                    del self._rooms[index]
            n_used = min(n_sequences, n_unplaced // per_sequence)
            self._shelve(
                first_sequence,
                n_used,
                self._place(length, first_sequence, n_used, per_sequence, free_space),
            )
            self._shelve(first_sequence + n_used, n_sequences - n_used, free_space)


def plan_packing(
    counts: np.ndarray, n_groups: int = NUM_SIZE_GROUPS
) -> list[Placement]:
    """Return placements for all pieces, where ``counts[n]`` is the number of pieces of length n.

    ``counts[0]`` must be 0, and the last index is the sequence capacity. Fractional configuration counts
    are rounded down; the few large pieces left over are placed by best fit along with the small ones.
    """
    allocator = _SequenceAllocator(counts)
    lengths_by_size = group_lengths_by_size(counts, n_groups)
    demands = {
        size: int(counts[lengths].sum()) for size, lengths in lengths_by_size.items()
    }
    for sizes, n_sequences in solve_configuration_lp(demands, allocator.capacity):
        allocator.substitute(
            [lengths_by_size[size] for size in sizes], max(0, int(n_sequences + 1e-6))
        )
    for length in range(allocator.capacity, 0, -1):
        allocator.best_fit(length)
    return allocator.placements
