"""Compute MinHash signatures for all passages of a text without hashing each passage separately.

Uses the compact windows of Peng et al., "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree over the token hashes, every passage that lies within a
node's subtree and contains the node has that node's hash as its MinHash. A text of ``n`` tokens has about
``2 * n / width`` nodes whose subtrees span at least ``width`` tokens.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from shiftbill.llm.arrays import chain

# Fibonacci hashing: this odd 32-bit golden ratio multiplier spreads positions evenly and is invertible.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


class PassageGroups(NamedTuple):
    """Sorted intervals of passages. Those starting between ``firsts`` and ``lasts`` (inclusive) share a signature."""

    firsts: np.ndarray
    lasts: np.ndarray
    signatures: np.ndarray


def compact_windows(
    hashes: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the start, centre and exclusive end of each subtree of at least ``width`` tokens, sorted by centre.

    Each text has its own tree, covering the tokens in ``[text_starts, text_ends)``. All trees are built together,
    one level at a time. Ties between equal hashes are broken by a hash of the token's offset within its text, which
    keeps the tree shallow for repetitive text.
    """
    base_offsets = np.repeat(
        text_starts, np.diff(text_starts, append=max(len(hashes), text_starts[-1]))
    )[: len(hashes)]
    tie_breakers = (np.arange(len(hashes)) - base_offsets).astype(
        np.uint32
    ) * _HASH_MULTIPLIER
    priorities = np.append(hashes >> 32 << 32 | tie_breakers, np.uint64(0))
    subtrees = np.column_stack([text_starts, text_ends, text_starts])
    windows = [np.empty((0, 3), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        left, right, base_offset = subtrees.T
        min_priority = np.minimum.reduceat(
            priorities[: right[-1] + 1], subtrees[:, :2].ravel()
        )[::2]
        centre = base_offset + min_priority.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        windows.append(np.column_stack([left, centre, right]))
        subtrees = np.column_stack(
            [left, centre, base_offset, centre + 1, right, base_offset]
        ).reshape(-1, 3)
    windows = np.concatenate(windows)
    return windows[np.argsort(windows[:, 1])].T


def group_passages(
    hashes: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, width: int
) -> PassageGroups:
    """Group all passages of ``width`` tokens by compact window and return each group with its MinHash."""
    left, centre, right = compact_windows(hashes, text_starts, text_ends, width)
    return PassageGroups(
        np.maximum(left, centre - width + 1),
        np.minimum(centre, right - width),
        hashes[centre],
    )


def interval_join(left: PassageGroups, right: PassageGroups) -> PassageGroups:
    """Intersect two groupings of the same passages into intervals whose passages share both signatures."""
    starts = np.sort(np.concatenate([left.firsts, right.firsts]))
    starts = starts[np.diff(starts, prepend=-1) > 0]
    i, j = (np.searchsorted(side.firsts, starts, "right") - 1 for side in (left, right))
    return PassageGroups(
        starts,
        np.minimum(left.lasts[i], right.lasts[j]),
        chain(left.signatures[i], right.signatures[j]),
    )


def intersect_groups(groupings: Sequence[PassageGroups]) -> PassageGroups:
    """Intersect one grouping per hash function into groups of passages that share every MinHash value."""
    return reduce(interval_join, groupings)
