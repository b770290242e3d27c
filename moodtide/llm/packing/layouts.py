"""Plan sequence layouts from a length histogram by linear grouping (de la Vega and Lueker, 1981).

1. Sort the large pieces by length, split them into groups of equal cardinality and round each
   length up to its group's maximum.
2. Solve for the optimal mix of configurations over the few resulting sizes.
3. Replace the rounded sizes with actual lengths.
4. Pack the small pieces, and any large ones left over from rounding the solution down, with
   best-fit decreasing. Also repack the most underfilled sequences if that lowers the total.

Sequences with the same layout are processed in bulk, so time and memory depend on the capacity
rather than the number of pieces, and a single plan scales to any corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

from moodtide.llm.packing.configurations import optimize_configurations

# Ordered piece lengths within one sequence.
Layout = tuple[int, ...]


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int = 128,
    small_fraction: float = 0.125,
) -> Counter[Layout]:
    """Return sequence counts per layout that pack exactly the pieces in the length `histogram`.

    Pieces up to `small_fraction` of the capacity count as small. Full-length pieces need no
    planning.
    """
    remaining = Counter(histogram)
    large_pieces = {
        n: count
        for n, count in histogram.items()
        if small_fraction * capacity < n < capacity
    }
    layouts: Counter[Layout] = Counter()
    if large_pieces:
        sizes, demands = linear_groups(large_pieces, n_groups)
        configurations, solution = optimize_configurations(sizes, demands, capacity)
        slots = [
            sorted(np.repeat(sizes, row).tolist(), reverse=True)
            for row in configurations
        ]
        for slot_sizes, n_sequences in sorted(zip(slots, solution), reverse=True):
            layouts.update(
                dict(
                    _fill_configuration(
                        slot_sizes, int(n_sequences + 1e-6), remaining, capacity
                    )
                )
            )
    slack_limits = [capacity >> shift for shift in range(capacity.bit_length() + 1)]
    return min(
        (
            _repack_underfilled(layouts, +remaining, capacity, limit)
            for limit in slack_limits
        ),
        key=Counter.total,
    )


def linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up within groups of equal cardinality and return distinct sizes and counts.

    No rounding is applied if there are at most `n_groups` distinct lengths.
    """
    lengths = sorted(histogram, reverse=True)
    counts = np.array([histogram[length] for length in lengths])
    if len(lengths) <= n_groups:
        return np.array(lengths), counts
    cum_counts = np.cumsum(counts)
    total = int(cum_counts[-1])
    group_size = -(-total // n_groups)
    rounded: Counter[int] = Counter()
    for start in range(0, total, group_size):
        rounded[lengths[np.searchsorted(cum_counts, start, "right")]] += min(
            group_size, total - start
        )
    return np.array(list(rounded)), np.array(list(rounded.values()))


def _fill_configuration(
    slot_sizes: list[int], n_sequences: int, remaining: Counter[int], capacity: int
) -> Iterator[tuple[Layout, int]]:
    """Fill one configuration's sequences with actual lengths, removing them from `remaining`.

    Each slot gets the longest piece that fits its size plus the slack accumulated so far. This
    fills most sequences exactly and leaves shorter pieces for later slots.
    """
    while n_sequences:
        assigned: Counter[int] = Counter()
        slack = capacity - sum(slot_sizes)
        for slot_size in slot_sizes:
            slack += slot_size
            if length := next(
                (n for n in range(slack, 0, -1) if remaining[n] > assigned[n]), 0
            ):
                assigned[length] += 1
                slack -= length
        if not assigned:
            return
        repeats = min(
            n_sequences, *(remaining[n] // count for n, count in assigned.items())
        )
        remaining.subtract(
            {length: count * repeats for length, count in assigned.items()}
        )
        n_sequences -= repeats
        yield tuple(assigned.elements()), repeats


def _repack_underfilled(
    layouts: Counter[Layout], pieces: Counter[int], capacity: int, max_slack: int
) -> Counter[Layout]:
    """Unpack sequences with over `max_slack` unused tokens and repack them along with `pieces`."""
    retained_layouts = layouts.copy()
    pieces = pieces.copy()
    for layout, count in layouts.items():
        if capacity - sum(layout) > max_slack:
            del retained_layouts[layout]
            for length in layout:
                pieces[length] += count
    return _best_fit_decreasing(retained_layouts, pieces, capacity)


def _best_fit_decreasing(
    layouts: Counter[Layout], pieces: Counter[int], capacity: int
) -> Counter[Layout]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one."""
    by_slack: list[Counter[Layout]] = [Counter() for _ in range(capacity + 1)]
    for layout, count in layouts.items():
        by_slack[capacity - sum(layout)][layout] += count
    by_slack[capacity][()] = pieces.total()
    for length, n_remaining in sorted(pieces.items(), reverse=True):
        while n_remaining:
            slack = next(
                slack for slack in range(length, capacity + 1) if by_slack[slack]
            )
            layout, count = by_slack[slack].popitem()
            # The chosen sequence remains the best fit until no more pieces of this length fit.
            per_sequence = min(slack // length, n_remaining)
            n_filled = min(count, n_remaining // per_sequence)
            by_slack[slack - per_sequence * length][
                layout + (length,) * per_sequence
            ] += n_filled
            if count > n_filled:
                by_slack[slack][layout] = count - n_filled
            n_remaining -= per_sequence * n_filled
    return Counter(
        {layout: n for bucket in by_slack[:capacity] for layout, n in bucket.items()}
    )
