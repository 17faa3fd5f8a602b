"""Minimum bin slack packing over a histogram of item lengths.

Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999), with
the longest item placed first as in Fleszar and Hindi (2002). Time and memory depend only on the
capacity, because each packing pattern is reused until too few items remain for it.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """Item counts by length for one window, and the number of windows that use this pattern."""

    copies: Mapping[int, int]
    windows: int


def plan_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that pack exactly `counts[length]` items of each length in 1..capacity."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    remaining = {length: counts[length] for length in sorted(counts, reverse=True)}
    while remaining := {length: count for length, count in remaining.items() if count}:
        longest = next(iter(remaining))
        copies = find_min_slack_subset(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        copies[longest] += 1
        num_windows = min(
            remaining[length] // per_window for length, per_window in copies.items()
        )
        for length, per_window in copies.items():
            remaining[length] -= per_window * num_windows
        yield PackingPattern(dict(sorted(copies.items(), reverse=True)), num_windows)


def find_min_slack_subset(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths with the largest sum that does not exceed `capacity`.

    Solves bounded subset sum with a bitset, where bit `s` is set if sum `s` is reachable. Lengths
    are tried in input order and later ones are used as little as possible, so passing the longest
    first reserves short items for filling gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in counts.items():
        if reachable >> capacity:
            break
        if usable := min(count, capacity // length):
            steps.append((length, reachable))
            # Binary splitting: groups of 1, 2, 4, ... items plus a remainder cover every count.
            group_size = 1
            while usable:
                reachable |= (
                    reachable << min(group_size, usable) * length & capacity_mask
                )
                usable = max(usable - group_size, 0)
                group_size = 2 * group_size

    subset = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            subset[length] += 1
            total -= length
    return subset
