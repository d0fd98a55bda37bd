"""Candidate generation for near-duplicate passages by prefix filtering, robust to frequent lines and templates.

Two similar passages differ in few shingles, so their rarest common shingle is among the few rarest of each. These
are a passage's anchors. A match through an anchor assumes that no rarer shingle is shared. Occurrences whose contexts
differ only in rarer shingles are therefore equivalent sources and are deduplicated to the earliest. A frequent line
has one source per variant rather than one per copy. For hot anchors with many variants, as in a large cluster of
near-duplicates, ``passage_crowds`` selects the sources that remove words from a passage.

A passage with an edit near its end may reach the minimum length only through words outside any shared shingle. It is
anchored by its first word, its last word and its core, an n-gram of as many words as it must share with a source.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shiftbill.frames import join_summary, materialize_as_table, union_all
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.llm.arrays import chain, changes, expand_counts, first_occurrences, mix64
from shiftbill.llm.passage_crowds import (
    CONTEXT_SCHEMA,
    match_upper_bounds,
    select_sources,
    min_source_steps,
    pack_matrix,
)
from shiftbill.llm.passage_pairs import SimilarityConfig, hash_words
from shiftbill.llm.repeats import find_duplicate_key_rows
from shiftbill.llm.texts import split_batches, unnest

# Bytes of text per search batch. Each word needs a matrix row as wide as its context window.
_SEARCH_BATCH_BYTES = 1 << 16
_ANCHOR_SCHEMA = (
    "anchor bigint, variant bigint, doc_id bigint, at bigint, seeking boolean"
)
# An anchor with more sources than this is hot. Up to the threshold, linking them all is cheaper than pruning them.
_HOT_ANCHOR_THRESHOLD = 16


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows, starts, hashes = hash_words(batch["text"]).grams(shingle_words)
        yield pa.record_batch(
            {
                "region": batch["region"].take(rows),
                "at": starts,
                "shingle": hashes.view(np.int64),
            }
        )


def _extract_shingles(regions: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    return regions.select("region", "text").mapInArrow(
        partial(_emit_shingles, shingle_words=likeness.shingle_words),
        "region bigint, at bigint, shingle bigint",
    )


def _with_shingle_counts(
    regions: DataFrame, repeated_shingles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add the ``counts`` of each region's repeated shingles, dropping regions that have none."""
    counts = (
        _extract_shingles(regions, likeness)
        .join(repeated_shingles.hint("shuffle_hash"), "shingle")
        .groupBy("region")
        .agg(*alias_exprs(counts="collect_list(struct(at, count))"))
    )
    return regions.join(counts.hint("merge"), "region")


class _RegionLayout(NamedTuple):
    """A batch of regions concatenated at offsets ``lows``, padded so that no context window spans two regions.

    A position minus its region's ``shifts`` is a word offset in the document. The other arrays are indexed by position.
    """

    lows: np.ndarray
    shifts: np.ndarray
    words: np.ndarray
    shingles: np.ndarray
    ranks: np.ndarray
    kept: np.ndarray

    def shareable(self, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per anchor of the shingles at ``offsets`` from it, masking rarer shingles with 0."""
        context_positions = positions[:, None] + offsets
        return self.shingles[context_positions] * (
            self.ranks[context_positions] >= self.ranks[positions, None]
        )


def _build_layout(
    batch: pa.RecordBatch, likeness: SimilarityConfig, radius: int
) -> _RegionLayout:
    regions = hash_words(batch["text"])
    padding = radius + likeness.min_words
    region_starts = regions.bounds[:-1] + padding * np.arange(1, len(batch) + 1)
    size = regions.bounds[-1] + padding * (len(batch) + 1)
    shifts = region_starts - batch["origin"].to_numpy()
    (words, shingles), ranks, keep_mask = (
        np.zeros((2, size), np.uint64),
        np.zeros(size, np.int32),
        np.ones(size, bool),
    )

    rows, starts = expand_counts(np.diff(regions.bounds))
    words[region_starts[rows] + starts] = regions.words
    ngrams = regions.grams(likeness.shingle_words)
    shingles[region_starts[ngrams.rows] + ngrams.starts] = ngrams.hashes
    rows, starts, counts = unnest(batch["counts"], "at", "count")
    repeated_positions = region_starts[rows] + starts
    order = repeated_positions[np.lexsort((shingles[repeated_positions], counts))]
    ranks[order] = np.cumsum(changes(shingles[order]))
    rows, starts, ends = unnest(batch["removed"], "start", "end")
    starts, ends = np.minimum(
        shifts[rows] + [starts, ends], (region_starts + np.diff(regions.bounds))[rows]
    )
    span_indices, span_offsets = expand_counts(ends - starts)
    keep_mask[starts[span_indices] + span_offsets] = False
    return _RegionLayout(region_starts, shifts, words, shingles, ranks, keep_mask)


def _select_rarest_anchors(
    ranks: np.ndarray, keep_mask: np.ndarray, likeness: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return all anchor positions, and whether a match through each could remove a word still in ``keep_mask``.

    ``ranks`` orders the shingles by ascending frequency, and is 0 where there is no shingle or it occurs only once.
    """
    window_size = likeness.min_shingles
    max_unshared = min(likeness.max_shingles - window_size, window_size - 1)
    unique_cumsum, keep_cumsum = (
        np.append(0, np.cumsum(mask)) for mask in (ranks == 0, keep_mask)
    )
    starts = np.flatnonzero(
        unique_cumsum[window_size:] - unique_cumsum[:-window_size] <= max_unshared
    )
    windows = sliding_window_view(ranks, window_size)[starts]
    positions = (
        starts[:, None]
        + np.argsort(windows, axis=1, kind="stable")[:, : max_unshared + 1]
    )
    shareable = windows[:, None, :] >= ranks[positions][:, :, None]
    match_starts = starts[:, None] + shareable.argmax(axis=2)
    match_ends = (
        starts[:, None] + likeness.min_words - shareable[:, :, ::-1].argmax(axis=2)
    )
    is_anchor, is_probe = np.zeros((2, len(ranks)), bool)
    is_anchor[positions] = True
    is_probe[positions[keep_cumsum[match_ends] > keep_cumsum[match_starts]]] = True
    positions = np.flatnonzero(is_anchor & (ranks > 0))
    return positions, is_probe[positions]


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    radius = likeness.max_shingles
    offsets = np.arange(-radius, radius + 1)
    hash_weights = mix64(offsets.view(np.uint64)) | np.uint64(1)
    for batch in split_batches(batches, _SEARCH_BATCH_BYTES):
        layout = _build_layout(batch, likeness, radius)
        positions, is_probe = _select_rarest_anchors(
            layout.ranks, layout.kept, likeness
        )
        rows = np.searchsorted(layout.lows, positions, "right") - 1
        yield pa.record_batch(
            {
                "anchor": layout.shingles[positions].view(np.int64),
                "variant": (layout.shareable(positions, offsets) @ hash_weights).view(
                    np.int64
                ),
                "doc_id": batch["doc_id"].take(rows),
                "at": positions - layout.shifts[rows],
                "seeking": is_probe,
                "region": batch["region"].take(rows),
            }
        )


def _emit_contexts(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    # One position represents its whole block, and a passage can extend another block length beyond it.
    radius = 2 * likeness.max_shingles
    offsets = np.arange(-radius, radius + 1)
    word_offsets = np.arange(-radius, radius + likeness.shingle_words)
    for batch in split_batches(batches, _SEARCH_BATCH_BYTES // 8):
        layout = _build_layout(batch, likeness, radius)
        rows, doc_positions, occurrence_counts, is_source = unnest(
            batch["crowded"], "at", "holders", "offered"
        )
        positions = doc_positions + layout.shifts[rows]
        steps = min_source_steps(layout.words, likeness)[positions[:, None] + offsets]
        shingles, removable = match_upper_bounds(
            layout.shareable(positions, offsets), steps, likeness
        )
        target_mask = removable & layout.kept[positions[:, None] + word_offsets]
        is_probe = target_mask.any(axis=1)
        yield pa.record_batch(
            {
                "anchor": layout.shingles[positions].view(np.int64),
                "holders": occurrence_counts,
                "offered": is_source,
                "doc_id": batch["doc_id"].take(rows),
                "at": doc_positions,
                "seeking": is_probe,
                "shingles": pack_matrix(shingles),
                "wanted": pack_matrix(target_mask),
            }
        ).filter(is_source | is_probe)


def _emit_cores(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        regions = hash_words(batch["text"])
        origins = batch["origin"].to_numpy()
        rows, starts, ends = unnest(batch["removed"], "start", "end")
        starts, ends = np.minimum(
            regions.bounds[rows] - origins[rows] + [starts, ends],
            regions.bounds[rows + 1],
        )
        span_indices, span_offsets = expand_counts(
            np.maximum(ends - starts - length + 1, 0)
        )
        keep_mask = np.ones(len(regions.words), bool)
        keep_mask[starts[span_indices] + span_offsets] = False
        rows, starts, hashes = regions.grams(length)
        yield pa.record_batch(
            {
                "core": hashes.view(np.int64),
                "region": batch["region"].take(rows),
                "doc_id": batch["doc_id"].take(rows),
                "at": starts + origins[rows],
                "kept": keep_mask[regions.bounds[rows] + starts],
            }
        )


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    return first_occurrences(values) == np.arange(len(values))


def _emit_core_anchors(
    batches: Iterator[pa.RecordBatch], length: int, likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    missing_words = likeness.min_words - length
    n_extensions = likeness.max_shingles - likeness.min_shingles + 1
    left, right = np.divmod(np.arange(n_extensions**2), n_extensions)
    has_valid_length = (left + right >= missing_words) & (
        np.maximum(left, right) <= missing_words
    )
    boundary_offsets = np.unique([-left, length - 1 + right])
    hash_weights = mix64(boundary_offsets.view(np.uint64)) | np.uint64(1)
    for batch in split_batches(batches, _SEARCH_BATCH_BYTES):
        regions = hash_words(batch["text"])
        rows, _, positions, _ = core_columns = unnest(
            batch["cores"], "core", "at", "seeking"
        )
        order = np.lexsort((positions, batch["doc_id"].to_numpy()[rows]))
        rows, cores, positions, is_probe = (column[order] for column in core_columns)
        starts = positions - batch["origin"].to_numpy()[rows]
        is_needed = is_probe | _is_first_occurrence(
            chain(
                cores.view(np.uint64),
                regions.around(rows, starts, boundary_offsets) @ hash_weights,
            )
        )
        rows, cores, positions, is_probe, starts = (
            column[is_needed] for column in (rows, cores, positions, is_probe, starts)
        )
        first_words, last_words = (
            regions.around(rows, starts, offsets)
            for offsets in (-left, length - 1 + right)
        )
        core_indices, variants = np.nonzero((first_words != 0) & (last_words != 0))
        keys = chain(
            chain(
                cores.view(np.uint64)[core_indices], first_words[core_indices, variants]
            ),
            last_words[core_indices, variants],
        )
        # Repetitive text yields many duplicate keys. Probe each once per position; only the earliest is a source.
        probe_mask = is_probe[core_indices] & has_valid_length[variants]
        probe_mask[np.flatnonzero(probe_mask)] = _is_first_occurrence(
            chain(keys[probe_mask], core_indices[probe_mask].astype(np.uint64))
        )
        source_mask = _is_first_occurrence(chain(keys, variants.astype(np.uint64)))
        yield pa.record_batch(
            {
                "anchor": keys.view(np.int64),
                "variant": variants,
                "doc_id": batch["doc_id"].take(rows[core_indices]),
                "at": positions[core_indices],
                "seeking": probe_mask,
            }
        ).filter(probe_mask | source_mask)


def _find_core_anchors(regions: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return anchors for the occurrences of each core that has a later duplicate with words not yet removed."""
    length = likeness.min_shared + likeness.shingle_words - 1
    fields = {
        "core": np.int64,
        "region": np.int64,
        "doc_id": np.int64,
        "at": np.int32,
        "kept": np.int8,
    }
    cores = find_duplicate_key_rows(
        regions, partial(_emit_cores, length=length), fields, "core"
    ).withColumns(columns(kept="kept = 1"))
    probed_cores = (
        cores.groupBy("core")
        .agg(
            *alias_exprs(
                earliest="min(struct(doc_id, at))",
                last_kept="max(if(kept, struct(doc_id, at), NULL))",
            )
        )
        .filter("last_kept > earliest")
        .drop("last_kept")
    )
    cores_by_region = (
        cores.join(
            materialize_as_table(probed_cores, "sought-cores").hint("shuffle_hash"),
            "core",
        )
        .groupBy("region")
        .agg(
            *alias_exprs(
                cores="collect_list(struct(core, at, kept AND struct(doc_id, at) > earliest AS seeking))"
            )
        )
    )
    emit_core_anchors = partial(_emit_core_anchors, length=length, likeness=likeness)
    return regions.join(cores_by_region.hint("merge"), "region").mapInArrow(
        emit_core_anchors, _ANCHOR_SCHEMA
    )


def _aggregate_by_block(
    occurrences: DataFrame, likeness: SimilarityConfig, **aggregates: str
) -> DataFrame:
    """Return each anchor's ``first`` and ``last`` position per block, as repetitive text can have it at every word."""
    return (
        occurrences.withColumns(columns(block=f"at DIV {likeness.max_shingles}"))
        .groupBy("anchor", "doc_id", "region", "block")
        .agg(*alias_exprs(first="min(at)", last="max(at)", **aggregates))
    )


def _link_hot_anchors(
    regions: DataFrame,
    repeated_shingles: DataFrame,
    occurrences: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Link hot anchor ``occurrences`` to enough candidate sources (``offered``) to cover every removable word."""
    hot_anchors_by_region = (
        _aggregate_by_block(
            occurrences, likeness, holders="max(holders)", offered="bool_or(offered)"
        )
        .groupBy("region")
        .agg(
            *alias_exprs(crowded="collect_list(struct(first AS at, holders, offered))")
        )
    )
    hot_regions = materialize_as_table(
        regions.join(hot_anchors_by_region.hint("shuffle_hash"), "region"),
        "crowded-regions",
    )
    contexts = _with_shingle_counts(
        hot_regions, repeated_shingles, likeness
    ).mapInArrow(partial(_emit_contexts, likeness=likeness), CONTEXT_SCHEMA)
    radius = likeness.max_shingles
    return select_sources(
        materialize_as_table(contexts, "surroundings"), likeness
    ).selectExpr(
        *("doc_id", f"at - {radius} AS first", f"at + {radius} AS last"),
        *(
            "source_id",
            f"source_at - {radius} AS source_first",
            f"source_at + {radius} AS source_last",
        ),
    )


def find_anchor_links(regions: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair word ranges ``[start, end)`` of ``doc_id`` with earlier ranges of a ``source_id`` that they may duplicate.

    Args:
        regions: The ``text`` of ``doc_id`` starting at word offset ``origin``, and its already ``removed`` spans.
            Removed spans can serve as sources but need no source of their own.
    """
    regions = regions.selectExpr("*", "xxhash64(doc_id, origin, text) AS region")
    repeated_shingles = materialize_as_table(
        _extract_shingles(regions, likeness)
        .groupBy("shingle")
        .count()
        .filter("count > 1"),
        "shingle-counts",
    )
    shingle_anchors = _with_shingle_counts(
        regions, repeated_shingles, likeness
    ).mapInArrow(
        partial(_emit_anchors, likeness=likeness), f"{_ANCHOR_SCHEMA}, region bigint"
    )
    anchors = materialize_as_table(
        union_all([shingle_anchors, _find_core_anchors(regions, likeness)]), "anchors"
    )
    probes = materialize_as_table(
        _aggregate_by_block(anchors.filter("seeking"), likeness).drop(
            "region", "block"
        ),
        "seekers",
    )
    variants = (
        join_summary(
            anchors,
            probes.select("anchor").distinct().hint("shuffle_hash"),
            ["anchor"],
            "semi",
        )
        .groupBy("anchor", "variant")
        .agg(*alias_exprs(source="min(struct(doc_id, at, region))", holders="count(*)"))
        .select("anchor", "source.*", "holders")
    )
    sources = materialize_as_table(
        _aggregate_by_block(variants, likeness, holders="sum(holders)"),
        "anchor-sources",
    )
    # A core has a bounded number of variants. Its anchors have a null region and are never counted as hot.
    anchor_counts = sources.groupBy("anchor").agg(
        *alias_exprs(sources="count(region)", holders="sum(holders)")
    )
    hot_anchors = materialize_as_table(
        anchor_counts.filter(f"sources > {_HOT_ANCHOR_THRESHOLD}").drop("sources"),
        "crowded-anchors",
    )
    non_hot_sources = sources.join(hot_anchors, "anchor", "anti").selectExpr(
        "anchor", "doc_id AS source_id", "first AS source_first", "last AS source_last"
    )
    links = probes.join(non_hot_sources, "anchor").filter(
        "source_id < doc_id OR source_id = doc_id AND source_first < last"
    )
    if not hot_anchors.isEmpty():
        occurrences = anchors.selectExpr(
            "anchor", "doc_id", "region", "at", "false AS offered"
        ).union(
            sources.selectExpr(
                "anchor", "doc_id", "region", "first AS at", "true AS offered"
            )
        )
        links = union_all(
            [
                links,
                _link_hot_anchors(
                    regions,
                    repeated_shingles,
                    occurrences.join(hot_anchors, "anchor"),
                    likeness,
                ),
            ]
        )
    return links.selectExpr(
        "doc_id",
        f"first - {likeness.min_shingles - 1} AS start",
        f"last + {likeness.min_words} AS end",
        "source_id",
        f"source_first - {likeness.min_shingles - 1} AS source_start",
        f"source_last + {likeness.min_words} AS source_end",
    )
