"""Vectorized NumPy helpers shared by the operators' executor-side code."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes."""
    return mix64(left) + right


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, span: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` positions by doubling. Each input value covers ``span`` positions."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def ngram_hashes(token_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive token hashes."""
    return sliding_reduce(token_hashes, length, chain)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair ``(i, offset)`` with ``0 <= offset < counts[i]``, as two parallel arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and inclusive end index of each run, given a mask of run starts."""
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.append(run_starts, len(is_run_start))[1:] - 1


def first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element of ``values``."""
    sort_order = np.argsort(values)
    first_indices = np.empty(len(values), np.int64)
    run_starts, run_ends = run_bounds(changes(values[sort_order]))
    first_indices[sort_order] = np.repeat(
        np.minimum.reduceat(sort_order, run_starts), run_ends - run_starts + 1
    )
    return first_indices


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split items into consecutive slices, each totalling less than ``budget`` excluding its last item."""
    starts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // budget))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]
