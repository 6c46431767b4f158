"""Packing lengths into bins by the configuration linear program, on the histogram of lengths.

A configuration is a set of lengths that fit one bin.  The program asks how
often to use each so that every piece is covered by the fewest bins.
Multiplicative weights solve it: each length has a price, a knapsack dynamic
program finds the configurations that are worth most at these prices, and the
lengths that they cover get cheaper.  The solution is then rounded down to
whole bins, and the pieces this leaves are packed best-fit, longest first.  All steps work on counts, so their cost
depends on the number of lengths and not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

#: More rounds come closer to the fewest bins; these take a few seconds for 1024 lengths.
ROUNDS = 300
#: How fast the price of a covered length falls.
STEP = 0.02
#: Configurations worth this much less than the best are used in the same round.
NEARLY = 0.002

#: Lengths in one bin with how often each occurs, and the number of such bins.
Layout = list[tuple[tuple[tuple[int, int], ...], int]]


def pack_lengths(counts: dict[int, int], capacity: int, rounds: int = ROUNDS) -> Layout:
    """Bins for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    left = {n: k for n, k in counts.items() if k > 0}
    layout: Layout = []
    if capacity in left:
        layout.append((((capacity, 1),), left.pop(capacity)))
    for configuration, fraction in sorted(_solve(left, capacity, rounds).items()):
        bins = min(int(fraction), *(left[n] // k for n, k in configuration))
        if bins:
            layout.append((configuration, bins))
            for n, k in configuration:
                left[n] -= k * bins
    return layout + _best_fit(left, capacity)


def _solve(counts: dict[int, int], capacity: int, rounds: int) -> dict[tuple, float]:
    """How often to use each configuration, in fractions of bins."""
    if not counts:
        return {}
    lengths = np.array(sorted(counts))
    wanted = np.array([counts[n] for n in lengths], float)
    position = {n: i for i, n in enumerate(lengths.tolist())}
    covered, price = np.zeros(len(lengths)), lengths / capacity
    use: Counter = Counter()
    for _ in range(rounds):
        worth, last = _knapsack(lengths, price, capacity)
        # The best configuration that holds each length; those nearly as good as the best of all are used in this round.
        value = price + worth[capacity - lengths]
        added = np.zeros(len(lengths))
        for i in np.flatnonzero(value >= value.max() * (1 - NEARLY)):
            held, room = [int(lengths[i])], capacity - int(lengths[i])
            while last[room] >= 0:
                held.append(int(lengths[last[room]]))
                room -= held[-1]
            configuration = tuple(sorted(Counter(held).items()))
            bins = min(wanted[position[n]] / k for n, k in configuration) / 16
            use[configuration] += bins
            for n, k in configuration:
                added[position[n]] += k * bins
        covered += added
        price = price * np.exp(-STEP * added / wanted)
        price /= price.max()
    # Scaled so that no length is covered more than it is wanted.
    share = wanted / np.maximum(covered, 1e-9)
    return {c: x * min(share[position[n]] for n, _ in c) for c, x in use.items()}


def _knapsack(lengths: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest total price within each room, and the position of the length taken last, or -1 for none."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        value = price[: fitting[room]] + worth[room - lengths[: fitting[room]]]
        best = int(value.argmax())
        worth[room], last[room] = value[best], best
    return worth, last


def _best_fit(counts: dict[int, int], capacity: int) -> Layout:
    """Best-fit decreasing: each piece goes where it leaves the least room; equal bins are handled together."""
    rooms: list[int] = []
    open_bins: dict[int, list[tuple[tuple, int]]] = {}

    def put(room: int, held: tuple, bins: int) -> None:
        if room not in open_bins:
            insort(rooms, room)
        open_bins.setdefault(room, []).append((held, bins))

    for length in sorted((n for n, k in counts.items() if k), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                held, bins = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
            else:
                room, held, bins = capacity, (), left
            each = min(room // length, left)
            used = min(bins, left // each)
            put(room - each * length, (*held, (length, each)), used)
            if bins > used and held:
                put(room, held, bins - used)
            left -= each * used
    return [group for groups in open_bins.values() for group in groups]
