"""Vectorized comparison of text segments (queries) with their candidate sources.

Query row ``i`` is compared only with source row ``i``. Source word ``j`` precedes query word ``k`` if
``j < k + source_offsets[i]``. Ranges are arrays of shape ``(3, n)`` holding row indices, starts and ends.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shiftbill.llm.arrays import (
    changes,
    expand_counts,
    first_occurrences,
    ngram_hashes,
    run_bounds,
)
from shiftbill.llm.texts import flatten_bytes, split_words

# Fixed-point scale for scores, so that a row's result does not depend on rounding error from earlier rows.
_CREDIT_UNIT = 1 << 20


class SimilarityConfig(NamedTuple):
    """Thresholds and MinHash LSH settings for near-duplicate passage detection.

    Attributes:
        min_words: Minimum length of a passage to remove.
        shingle_words: Number of words per shingle.
        similarity: Minimum Jaccard similarity of two passages' shingles. At 1, their order must also match.
        bands, band_hashes: Two passages are compared if all ``band_hashes`` MinHash values match in any of the
            ``bands``. The defaults give 98% recall at the minimum length and similarity, and higher recall otherwise.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    band_hashes: int = 2

    @property
    def min_shingles(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def max_shingles(self) -> int:
        """Maximum number of shingles in a passage that is similar to a minimum-length passage."""
        return int(self.min_shingles / self.similarity)

    @property
    def min_shared(self) -> int:
        """Minimum number of shingles shared by two similar passages."""
        return next(
            count
            for count in range(self.min_shingles + 1)
            if count / self.min_shingles >= self.similarity
        )


class Grams(NamedTuple):
    """Word n-grams, stored as parallel arrays of row indices, word offsets within the row, and hashes."""

    rows: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    def keys(self) -> np.ndarray:
        """Return hashes salted with the row index, so that n-grams match only within a row."""
        return self.hashes + self.rows.view(np.uint64)

    def take(self, indexer: np.ndarray) -> "Grams":
        """Select n-grams by index array or boolean mask."""
        return Grams(*(column[indexer] for column in self))


class HashedSegments(NamedTuple):
    """Word hashes for a batch of segments. Row ``i`` is ``words[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray

    def grams(self, length: int) -> Grams:
        """Return all n-grams of ``length`` words that do not cross a segment boundary."""
        rows, starts = expand_counts(np.maximum(np.diff(self.bounds) - length + 1, 0))
        return Grams(
            rows, starts, ngram_hashes(self.words, length)[self.bounds[rows] + starts]
        )

    def around(
        self, rows: np.ndarray, starts: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the word hashes at ``offsets`` from ``starts`` for each of ``rows``, or 0 where out of bounds."""
        positions = (self.bounds[rows] + starts)[:, None] + offsets
        in_bounds = (positions >= self.bounds[rows, None]) & (
            positions < self.bounds[rows + 1, None]
        )
        return self.words[positions * in_bounds] * in_bounds


def hash_words(texts: pa.Array) -> HashedSegments:
    """Split each text into words and hash them."""
    words = split_words(*flatten_bytes(texts))
    return HashedSegments(words.hashes(), words.bounds)


def split_exact_duplicates(
    query_grams: Grams, source_grams: Grams, source_offsets: np.ndarray
) -> tuple[Grams, Grams]:
    """Split ``query_grams`` into those with an earlier exact match, in the source or the same segment, and the rest."""
    earlier_keys = source_grams.keys()[
        source_grams.starts < source_offsets[source_grams.rows]
    ]
    first_seen = first_occurrences(np.concatenate([earlier_keys, query_grams.keys()]))
    is_duplicate = (first_seen < np.arange(len(first_seen)))[len(earlier_keys) :]
    return query_grams.take(is_duplicate), query_grams.take(~is_duplicate)


def _find_shared_shingles(
    query_grams: Grams, source_grams: Grams, source_offsets: np.ndarray
) -> np.ndarray:
    """Return the row, query position and first source position of each shingle seen earlier in the source, in order."""
    n_query = len(query_grams.rows)
    match_idx = first_occurrences(
        np.concatenate([query_grams.keys(), source_grams.keys()])
    )[n_query:]
    matched = np.flatnonzero(match_idx < n_query)
    limits = query_grams.starts + source_offsets[query_grams.rows]
    source_pos = limits.copy()
    np.minimum.at(source_pos, match_idx[matched], source_grams.starts[matched])
    return np.stack([query_grams.rows, query_grams.starts, source_pos]).compress(
        source_pos < limits, axis=1
    )


def _find_aligned_runs(shared: np.ndarray, threshold: float) -> np.ndarray:
    """Return the first and last index of each maximal aligned run of shared shingles that meets ``threshold``.

    Using the distance traversed in the source as ``b`` in ``m / (a + b - m)`` makes the Jaccard test additive along
    the text, so a cumulative score decides it. The penalty at a row boundary exceeds what both rows can score.
    """
    rows, query_pos, source_pos = shared
    scores = (
        1
        + threshold
        - threshold
        * (np.diff(query_pos, prepend=0) + np.abs(np.diff(source_pos, prepend=0)))
    )
    first_idx, last_idx = run_bounds(changes(rows))
    scores[first_idx] = -np.diff(first_idx + last_idx, prepend=0)
    cumulative_score = np.cumsum(np.ceil(scores * _CREDIT_UNIT).astype(np.int64))
    suffix_max = np.maximum.accumulate(cumulative_score[::-1])[::-1]
    run_ends = (
        np.searchsorted(
            -suffix_max,
            int((1 - threshold) * _CREDIT_UNIT) + 1 - cumulative_score,
            "right",
        )
        - 1
    )
    return np.stack([np.arange(len(rows)), run_ends]).compress(
        changes(run_ends), axis=1
    )


def _find_reordered_runs(
    shared: np.ndarray, threshold: float, max_step: int
) -> np.ndarray:
    """Return the first and last index of each run of nearby shared shingles that meets ``threshold`` in any order."""
    rows, query_pos, source_pos = shared
    first_idx, last_idx = run_bounds(
        changes(rows) | (np.diff(query_pos, prepend=0) > max_step)
    )
    n_shared = last_idx - first_idx + 1
    total_sizes = (
        query_pos[last_idx]
        - query_pos[first_idx]
        + np.maximum.reduceat(source_pos, first_idx)
        - np.minimum.reduceat(source_pos, first_idx)
        + 2
    )
    return np.stack([first_idx, last_idx])[
        :, n_shared / (total_sizes - n_shared) >= threshold
    ]


def find_similar_runs(
    shared: np.ndarray, shingle_words: int, threshold: float
) -> np.ndarray:
    """Return the first and last index of each similar run in ``shared`` (rows, query positions, source positions)."""
    runs = [_find_aligned_runs(shared, threshold)]
    if threshold < 1:
        runs.append(_find_reordered_runs(shared, threshold, 2 * shingle_words))
    return np.hstack(runs)


def _distance_to_equal_word(
    query_words: np.ndarray, source_words: np.ndarray
) -> np.ndarray:
    """Return the offset of each query word's first match in the same row of ``source_words``, or infinity if none."""
    is_match = (query_words[:, :, None] == source_words[:, None, :]) & (
        query_words != 0
    )[:, :, None]
    return np.where(is_match.any(axis=2), is_match.argmax(axis=2), np.inf)


def _extend_past_edits(
    queries: HashedSegments,
    sources: HashedSegments,
    shared: np.ndarray,
    runs: np.ndarray,
    likeness: SimilarityConfig,
) -> np.ndarray:
    """Extend short ``runs`` past an edit, returning the ranges that reach the minimum length and remain similar.

    Less than a full shingle may follow an edit, so an extended range starts and ends on a word that matches the source.
    """
    rows, query_pos, source_pos = shared
    sizes = query_pos[runs[1]] - query_pos[runs[0]] + 1
    is_extendable = (sizes < likeness.min_shingles) & (sizes >= likeness.min_shared)
    (first_idx, last_idx), sizes = runs[:, is_extendable], sizes[is_extendable, None]
    rows, last_word_offset = rows[first_idx], likeness.shingle_words - 1
    steps = np.arange(likeness.max_shingles - likeness.min_shingles + 1)
    left_dist, right_dist = (
        _distance_to_equal_word(
            queries.around(rows, query_pos[idx] + word_offset, offsets),
            sources.around(rows, source_pos[idx] + word_offset, offsets),
        )
        for idx, word_offset, offsets in (
            (first_idx, 0, -steps),
            (last_idx, last_word_offset, steps),
        )
    )
    left, right = np.divmod(np.arange(len(steps) ** 2), len(steps))
    cumulative_dist = np.cumsum(np.abs(np.diff(source_pos, prepend=0)))
    n_shared = (last_idx - first_idx + 1)[:, None]
    query_sizes = sizes + left + right
    source_sizes = (
        (cumulative_dist[last_idx] - cumulative_dist[first_idx] + 1)[:, None]
        + left_dist[:, left]
        + right_dist[:, right]
    )
    is_valid = (query_sizes >= likeness.min_shingles) & (
        n_shared / (query_sizes + source_sizes - n_shared) >= likeness.similarity
    )
    # Choose the extension best aligned with the source, breaking ties in favor of the longest.
    drift = np.abs(left_dist[:, left] - left) + np.abs(right_dist[:, right] - right)
    best_idx = np.where(is_valid, 2 * len(steps) * drift - left - right, np.inf).argmin(
        axis=1
    )
    return np.stack(
        [
            rows,
            query_pos[first_idx] - left[best_idx],
            query_pos[last_idx] + last_word_offset + 1 + right[best_idx],
        ]
    )[:, is_valid.any(axis=1)]


def find_similar_ranges(
    queries: HashedSegments,
    sources: HashedSegments,
    source_offsets: np.ndarray,
    shingle_words: int,
    threshold: float,
    min_words: int = 1,
) -> np.ndarray:
    """Find the ranges of ``queries`` whose similarity to an earlier passage in their source is at least ``threshold``.

    Each range has at least ``min_words`` words. It starts and ends on a shared shingle, or extends past an edit if it
    would otherwise be too short. With ``m`` shared shingles out of ``a`` in the query and ``b`` in the source,
    its Jaccard similarity is at least ``m / (a + b - m)``, with equality unless a shingle repeats.
    """
    rows, query_pos, _ = shared = _find_shared_shingles(
        queries.grams(shingle_words), sources.grams(shingle_words), source_offsets
    )
    first_idx, last_idx = runs = find_similar_runs(shared, shingle_words, threshold)
    ranges = np.stack(
        [rows[first_idx], query_pos[first_idx], query_pos[last_idx] + shingle_words]
    )
    likeness = SimilarityConfig(max(min_words, shingle_words), shingle_words, threshold)
    extended_ranges = _extend_past_edits(queries, sources, shared, runs, likeness)
    return np.hstack([ranges[:, ranges[2] - ranges[1] >= min_words], extended_ranges])


def coalesce_ranges(ranges: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges within each row and return them in sorted order."""
    starts, ends = np.sort(ranges[0] << 32 | ranges[1:])
    first_idx, last_idx = run_bounds(starts > np.append(-1, ends)[:-1])
    return np.stack(
        [*np.divmod(starts[first_idx], 1 << 32), ends[last_idx] % (1 << 32)]
    )
