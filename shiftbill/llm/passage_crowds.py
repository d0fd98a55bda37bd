"""Select sources for high-frequency anchors without linking every pair of occurrences.

1. Prune each occurrence's context to the ranges that would match a best-case source. The words not yet removed from
   those ranges are an upper bound on what can still be removed through this anchor.
2. Drop a source if it is dominated: an earlier source has all its remaining shingles at the same positions.
3. Compare each query occurrence (``seekers``) with the remaining sources, in descending order of shingle count, until
   all its words are covered or the sources are exhausted. Link it only to sources that cover a new word, so it never
   has more links than words.

Each context is a matrix row centered on the anchor, with 0 for shingles that cannot match.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftbill.functions.sql import columns
from shiftbill.llm.arrays import changes, expand_counts, ngram_hashes
from shiftbill.llm.passage_pairs import (
    SimilarityConfig,
    coalesce_ranges,
    find_similar_runs,
)

CONTEXT_SCHEMA = (
    "anchor bigint, holders bigint, offered boolean, doc_id bigint, at bigint, "
    "seeking boolean, shingles binary, wanted binary"
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "at", "source_id", "source_at"), pa.int64())
)
# Approximate shard size when salting an anchor's occurrences.
_OCCURRENCES_PER_SHARD = 4096
_SEEKERS_AT_ONCE, _SOURCES_AT_ONCE = 128, 16


def min_source_steps(word_hashes: np.ndarray, likeness: SimilarityConfig) -> np.ndarray:
    """Return the minimum distance a source advances across an edit to reach the shingle at each position.

    This is the shingle length, unless the two shingles overlap in the source, which requires repeated words.
    """
    repeat_lengths = np.zeros(len(word_hashes), np.int16)
    for length in range(1, likeness.shingle_words + 1):
        ngrams = ngram_hashes(word_hashes, length)
        order = np.argsort(ngrams, kind="stable")
        repeat_lengths[
            order[
                ~changes(ngrams[order])
                & (np.diff(order, prepend=0) <= likeness.max_shingles)
            ]
        ] = length
    # The source may also skip a shingle to align with a longer repeat.
    for _ in range(likeness.shingle_words - 1):
        repeat_lengths[:-1] = np.maximum(repeat_lengths[:-1], repeat_lengths[1:] - 1)
    return likeness.shingle_words - repeat_lengths


def _coverage_mask(ranges: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    rows, starts, ends = coalesce_ranges(ranges)
    range_idx, offsets = expand_counts(ends - starts)
    covered = np.zeros(shape, bool)
    covered[rows[range_idx], starts[range_idx] + offsets] = True
    return covered


def _removable_word_mask(
    shared: np.ndarray, runs: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Return the word ranges of the ``runs`` that are long enough to remove."""
    (rows, positions, _), (first_idx, last_idx) = shared, runs
    ranges = np.stack(
        [
            rows[first_idx],
            positions[first_idx],
            positions[last_idx] + likeness.shingle_words,
        ]
    )
    return ranges[:, ranges[2] - ranges[1] >= likeness.min_words]


def match_upper_bounds(
    shingles: np.ndarray, min_steps: np.ndarray, likeness: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``shingles`` that could be in a similar range with their anchor, and a mask of removable words."""
    n_rows, width = shingles.shape
    rows, positions = np.nonzero(shingles)
    shared = np.stack(
        [
            rows,
            positions,
            np.cumsum(
                np.clip(np.diff(positions, prepend=0), 0, min_steps[rows, positions])
            ),
        ]
    )
    runs = find_similar_runs(shared, likeness.shingle_words, likeness.similarity)
    anchors_before = np.append(
        0, np.cumsum(shingles[rows, positions] == shingles[rows, width // 2])
    )
    first_idx, last_idx = runs = runs[
        :, anchors_before[runs[1] + 1] > anchors_before[runs[0]]
    ]
    usable_mask = _coverage_mask(
        np.stack([rows[first_idx], positions[first_idx], positions[last_idx] + 1]),
        shingles.shape,
    )
    return shingles * usable_mask, _coverage_mask(
        _removable_word_mask(shared, runs, likeness),
        (n_rows, width + likeness.shingle_words - 1),
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize the rows of ``matrix`` into a binary column."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _unpack_matrix(packed_rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(bytearray().join(packed_rows.to_pylist()), dtype).reshape(
        len(packed_rows), -1
    )


def _drop_dominated_sources(sources: pa.Table) -> pa.Table:
    """Drop each source whose shingles all appear at the same positions in a single earlier source."""
    sources = sources.sort_by(
        [(name, "ascending") for name in ("doc_id", "at", "shingles")]
    )
    retained_rows = []
    source_bitsets = defaultdict(int)
    for row, shingles in enumerate(_unpack_matrix(sources["shingles"], np.uint64)):
        positions = np.flatnonzero(shingles)
        positional_keys = (shingles[positions] + positions.view(np.uint64)).tolist()
        if not reduce(and_, map(source_bitsets.__getitem__, positional_keys)):
            source_bit = 1 << len(retained_rows)
            for key in positional_keys:
                source_bitsets[key] |= source_bit
            retained_rows.append(row)
    return sources.take(retained_rows)


def _first_positions(shingles: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the first position per row of each shingle in the sorted ``vocabulary``, or the row width if absent."""
    rows, positions = np.nonzero(shingles)
    vocab_ids = np.searchsorted(vocabulary, shingles[rows, positions]) % len(vocabulary)
    in_vocab = vocabulary[vocab_ids] == shingles[rows, positions]
    first_positions = np.full((len(shingles), len(vocabulary)), shingles.shape[1])
    np.minimum.at(
        first_positions, (rows[in_vocab], vocab_ids[in_vocab]), positions[in_vocab]
    )
    return first_positions


def _find_covering_pairs(
    seekers: pa.Table,
    sources: pa.Table,
    source_shingles: np.ndarray,
    likeness: SimilarityConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and source row indices where the source is the first to cover one of the query's ``wanted`` words."""
    width = source_shingles.shape[1]
    uncovered = _unpack_matrix(seekers["wanted"], bool)
    vocabulary, query_vocab_ids = np.unique(
        _unpack_matrix(seekers["shingles"], np.uint64), return_inverse=True
    )
    doc_id, anchor_pos, source_id, source_anchor_pos = (
        table[name].to_numpy()
        for table in (seekers, sources)
        for name in ("doc_id", "at")
    )
    for offset in range(0, len(sources), _SOURCES_AT_ONCE):
        source_slice = slice(offset, offset + _SOURCES_AT_ONCE)
        has_uncovered = uncovered.any(axis=1)
        if not has_uncovered.any():
            return
        query_idx, local_source_idx = np.nonzero(
            has_uncovered[:, None] & (source_id[source_slice] <= doc_id[:, None])
        )
        source_idx = offset + local_source_idx
        source_pos = _first_positions(source_shingles[source_slice], vocabulary)[
            local_source_idx[:, None], query_vocab_ids[query_idx]
        ]
        source_offsets = np.where(
            doc_id[query_idx] == source_id[source_idx],
            anchor_pos[query_idx] - source_anchor_pos[source_idx],
            width,
        )
        pair_idx, query_pos = np.nonzero(source_pos < width)
        shared = np.stack([pair_idx, query_pos, source_pos[pair_idx, query_pos]])
        shared = shared.compress(
            shared[2] < query_pos + source_offsets[pair_idx], axis=1
        )
        ranges = _removable_word_mask(
            shared,
            find_similar_runs(shared, likeness.shingle_words, likeness.similarity),
            likeness,
        )
        pair_idx, word_idx = np.nonzero(
            _coverage_mask(ranges, (len(query_idx), uncovered.shape[1]))
            & uncovered[query_idx]
        )
        uncovered[query_idx[pair_idx], word_idx] = False
        covering_pairs = np.unique(
            pair_idx[
                np.unique(
                    query_idx[pair_idx] * uncovered.shape[1] + word_idx,
                    return_index=True,
                )[1]
            ]
        )
        yield query_idx[covering_pairs], source_idx[covering_pairs]


def _match_sources(
    likeness: SimilarityConfig, seekers: pa.Table, sources: pa.Table
) -> pa.Table:
    matches = [_MATCH_SCHEMA.empty_table()]
    if len(seekers) and len(sources):
        source_shingles = _unpack_matrix(sources["shingles"], np.uint64)
        order = np.lexsort(
            (
                sources["at"].to_numpy(),
                sources["doc_id"].to_numpy(),
                -np.count_nonzero(source_shingles, axis=1),
            )
        )
        sources = sources.select(["doc_id", "at"]).take(order)
        source_shingles = source_shingles[order]
        for offset in range(0, len(seekers), _SEEKERS_AT_ONCE):
            query_batch = seekers.slice(offset, _SEEKERS_AT_ONCE)
            for query_idx, source_idx in _find_covering_pairs(
                query_batch, sources, source_shingles, likeness
            ):
                match_columns = [
                    *query_batch.select(["doc_id", "at"]).take(query_idx).columns,
                    *sources.take(source_idx).columns,
                ]
                matches.append(pa.table(match_columns, schema=_MATCH_SCHEMA))
    return pa.concat_tables(matches).combine_chunks()


def select_sources(contexts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Link each anchor occurrence (``doc_id``, ``at``) to the sources (``source_id``, ``source_at``) that add coverage.

    Args:
        contexts: One row per anchor occurrence that is a source (``offered``) or a query (``seeking``). ``shingles``
            and ``wanted`` hold the packed output of ``match_upper_bounds``; ``holders`` is the anchor's frequency.
    """
    sharded = contexts.withColumns(
        columns(shares=f"holders DIV {_OCCURRENCES_PER_SHARD} + 1")
    ).withColumns(columns(share="pmod(xxhash64(doc_id, at), shares)"))
    sources = sharded.filter("offered").select(
        "anchor", "share", "shares", "doc_id", "at", "shingles"
    )
    for group_keys in (["anchor", "share"], ["anchor"]):
        sources = sources.groupBy(group_keys).applyInArrow(
            _drop_dominated_sources, sources.schema
        )
    replicated_sources = sources.withColumns(
        columns(share="explode(sequence(0L, shares - 1))")
    )
    return (
        sharded.filter("seeking")
        .groupBy("anchor", "share")
        .cogroup(replicated_sources.groupBy("anchor", "share"))
        .applyInArrow(
            partial(_match_sources, likeness),
            ", ".join(f"{name} bigint" for name in _MATCH_SCHEMA.names),
        )
    )
