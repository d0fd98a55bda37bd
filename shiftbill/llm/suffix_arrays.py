"""Suffix arrays and longest previous factors (LPF) for a single task's in-memory byte buffer.

The earlier suffix with the longest common prefix is the nearest earlier one on either side in suffix array order
(Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications", 2008).
"""

from itertools import pairwise

import numpy as np

from shiftbill.llm.arrays import changes, uint64_windows


def argsort_unsigned(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned ``keys``, using a faster packed sort when key and index fit in 64 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys)
    packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & ((1 << index_bits) - 1)).view(np.int64)


def _prefix_ranks(data: np.ndarray, depth: int) -> dict[int, np.ndarray]:
    """Map selected prefix lengths up to ``depth`` to sort keys for the substring of that length at each position.

    Uses prefix doubling, but each pass packs as many ranks into a key as fit alongside an index, often three instead
    of two. The last rank overlaps the previous one so that bytes beyond ``depth`` are ignored.
    """
    key_bits = 64 - len(data).bit_length()
    length = min(depth, key_bits // 8)
    ranks = {length: uint64_windows(data).byteswap() >> (64 - 8 * length)}
    while length < depth:
        order = argsort_unsigned(ranks[length])
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(changes(ranks[length][order]), dtype=np.uint64)
        keys, bits = rank.copy(), int(rank.max(initial=1)).bit_length()
        steps = [
            min(step, depth - length)
            for step in range(length, depth, length)[: max(key_bits // bits - 1, 1)]
        ]
        for step in steps:
            keys <<= bits
            keys[:-step] |= rank[step:]
        length += steps[-1]
        ranks[length] = keys
    return ranks


def _common_prefix_lengths(
    ranks: dict[int, np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each suffix pair's common prefix length in decreasing strides, capped at the longest ranked length."""
    depth, *strides = reversed(ranks)
    lcp = np.full(len(left), depth)
    unequal = np.flatnonzero(ranks[depth][left] != ranks[depth][right])
    pos = left[unequal]
    delta = (right - left)[unequal]
    for stride in strides:
        rank = ranks[stride]
        active = np.flatnonzero(rank[pos] == rank[pos + delta])
        while active.size:
            pos[active] = next_pos = pos[active] + stride
            active = active[rank[next_pos] == rank[next_pos + delta[active]]]
    # The ranks for the shortest length are the raw bytes, so matching leading bytes can be counted directly.
    width = min(ranks)
    diff_bits = ranks[width][pos] ^ ranks[width][pos + delta]
    lcp[unequal] = (
        pos - left[unequal] + sum(diff_bits < 1 << 8 * byte for byte in range(1, width))
    )
    return lcp


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's nearest preceding smaller value, or -1. ``values`` must be non-negative."""
    minima = np.full((max(len(values).bit_length(), 1), len(values) + 1), -1)
    minima[0, 1:] = values
    for level, (prev_row, next_row) in enumerate(pairwise(minima)):
        np.minimum(
            prev_row[1 << level :],
            prev_row[: -(1 << level)],
            out=next_row[1 << level :],
        )
    nearest = np.arange(len(values))
    unresolved = np.flatnonzero(minima[0, :-1] >= values)
    pos = unresolved.copy()
    targets = values[unresolved]
    for level in reversed(range(len(minima))):
        pos -= (minima[level].take(pos) >= targets) * (1 << level)
    nearest[unresolved] = pos
    return nearest - 1


def longest_previous_factors(
    data: np.ndarray, suffixes: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with any suffix at an earlier position, capped at ``depth``.

    ``suffixes`` are offsets into ``data`` with at least ``depth`` bytes remaining, and ``positions`` are their
    positions in the corpus. Suffixes may share an offset, so identical text only needs to appear in ``data`` once.
    """
    ranks = _prefix_ranks(data, depth)
    order = argsort_unsigned(ranks[depth][suffixes])
    factors = np.zeros(len(suffixes), np.int64)
    for scan_order in (order, order[::-1]):
        nearest = previous_smaller(positions[scan_order])
        candidates = np.flatnonzero((nearest >= 0) & (factors[scan_order] < depth))
        later = scan_order[candidates]
        earlier = scan_order[nearest[candidates]]
        factors[later] = np.maximum(
            factors[later],
            _common_prefix_lengths(ranks, suffixes[later], suffixes[earlier]),
        )
    return factors
