"""Exact substring deduplication using longest-previous-factor arrays.

The corpus's suffix array does not fit on one machine, so suffixes are bucketed by their *anchor* (minimizer): the
minimum hash of the short substrings in their first ``length`` bytes. Suffixes that share those bytes share an anchor,
so a per-bucket suffix array is enough to find previous factors of that length. Hashes are only used for partitioning;
duplicates are confirmed by comparing bytes.

Adjacent suffixes usually share an anchor and are shuffled together as one *segment*. Anchors are counted first, so
only segments whose anchor occurs more than once are extracted from their texts and shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftbill.frames import materialize_as_table
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.llm.arrays import (
    chain,
    changes,
    uint64_windows,
    expand_counts,
    slice_by_budget,
    run_bounds,
    mix64,
    sliding_reduce,
)
from shiftbill.llm.repeats import RANGE_SCHEMA, SPANS_TYPE, merge_ranges, with_spans
from shiftbill.llm.suffix_arrays import longest_previous_factors
from shiftbill.llm.texts import (
    slice_bytes,
    flatten_bytes,
    split_batches,
    unnest,
    select_texts,
)

_ANCHOR_BYTES = 32
_SEGMENT_SUFFIXES = 1024
# Batch sizes that keep memory use independent of text length and bucket size.
_HASH_BATCH_BYTES = 1 << 16
_SORT_BATCH_BYTES = 60_000
_PREDEDUP_BATCH_BYTES = 1 << 20


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every full ``length``-byte window of ``data``."""
    word_bytes = min(length, 8)
    hashes = sliding_reduce(
        uint64_windows(data) << (64 - 8 * word_bytes), length, chain, word_bytes
    )
    return mix64(hashes[: max(len(data) - length + 1, 0)])


def _find_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = min(_ANCHOR_BYTES, (length + 1) // 2)
    for batch in filter(len, batches):
        (data, bounds), doc_ids = (
            flatten_bytes(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        split_points = np.union1d(bounds, bounds - length + 1)
        for base in range(0, len(data) - length + 1, _HASH_BATCH_BYTES):
            hashes = _string_hashes(
                data[base : base + _HASH_BATCH_BYTES + length - 1], anchor_bytes
            )
            anchors = sliding_reduce(hashes, length - anchor_bytes + 1, np.minimum)
            is_start = changes(anchors)
            is_start[::_SEGMENT_SUFFIXES] = True
            is_start[
                split_points[
                    slice(*np.searchsorted(split_points, [base, base + len(anchors)]))
                ]
                - base
            ] = True
            # If an anchor persists after its position leaves the window, the segment may contain its own duplicate.
            # Split it once so that the anchor is counted more than once and is not filtered out.
            recurring = (
                np.flatnonzero(
                    (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_start[1:]
                )
                + 1
            )
            is_start[
                recurring[changes(np.searchsorted(np.flatnonzero(is_start), recurring))]
            ] = True
            firsts, lasts = run_bounds(is_start)
            rows = np.searchsorted(bounds, base + firsts, "right") - 1
            segments = {
                "anchor": anchors[firsts].view(np.int64),
                "doc_id": doc_ids[rows],
                "start": base + firsts - bounds[rows],
                "suffixes": lasts - firsts + 1,
            }
            yield pa.record_batch(segments).filter(
                base + lasts + length <= bounds[rows + 1]
            )


def _deduplicate_segments(
    segments: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return the duplicate ranges in ``segments``, plus the segment index and offset of each non-duplicate suffix.

    Only the earliest of identical segments is added to the suffix array; the others are duplicates in their entirety.
    """
    encoded = segments["text"].dictionary_encode()
    (data, bounds), text_ids = (
        flatten_bytes(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    doc_ids = segments["doc_id"].to_numpy()
    starts = segments["start"].to_numpy()
    sizes = np.diff(bounds)[text_ids]
    segment_positions = np.unique(doc_ids, return_inverse=True)[1] << 32 | starts
    earliest = np.full(len(bounds), segment_positions.max())
    np.minimum.at(earliest, text_ids, segment_positions)
    is_copy = segment_positions > earliest[text_ids]

    rows, offsets = expand_counts(np.where(is_copy, 0, sizes - length + 1))
    positions = segment_positions[rows] + offsets
    is_dup = (
        longest_previous_factors(
            data, bounds[text_ids][rows] + offsets, positions, length
        )
        >= length
    )
    dup_idx = np.flatnonzero(is_dup)
    firsts, lasts = (
        dup_idx[bound]
        for bound in run_bounds(changes(positions[dup_idx] - np.arange(len(dup_idx))))
    )

    dup_doc_ids = np.append(doc_ids[is_copy], doc_ids[rows[firsts]])
    dup_starts = np.append(starts[is_copy], starts[rows[firsts]] + offsets[firsts])
    dup_ends = dup_starts + np.append(
        sizes[is_copy], positions[lasts] - positions[firsts] + length
    )
    return (
        pa.record_batch({"doc_id": dup_doc_ids, "start": dup_starts, "end": dup_ends}),
        rows[~is_dup],
        offsets[~is_dup],
    )


def _build_segment_batch(
    buckets: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, texts: pa.Array
) -> pa.RecordBatch:
    null_ends = pa.nulls(len(texts), pa.int64())
    return pa.record_batch(
        {
            "bucket": buckets,
            "doc_id": doc_ids,
            "start": starts,
            "end": null_ends,
            "text": texts,
        }
    )


def _redistribute_hot_segments(
    segments: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate hot segments locally, then bucket each remaining suffix by a hash of its first ``length`` bytes."""
    ranges, rows, offsets = _deduplicate_segments(segments, length)
    resolved_ranges = ranges.add_column(0, "bucket", ranges["doc_id"])
    yield resolved_ranges.append_column("text", pa.nulls(len(ranges), pa.binary()))
    data, bounds = flatten_bytes(segments["text"])
    hashes = _string_hashes(data, length).view(np.int64)
    for chunk in slice_by_budget(np.full(len(rows), length), _PREDEDUP_BATCH_BYTES):
        row = rows[chunk]
        pos = bounds[rows[chunk]] + offsets[chunk]
        starts = segments["start"].to_numpy()[row] + offsets[chunk]
        yield _build_segment_batch(
            hashes[pos],
            segments["doc_id"].to_numpy()[row],
            starts,
            slice_bytes(data, pos, pos + length),
        )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 * _PREDEDUP_BATCH_BYTES):
        (data, bounds), doc_ids = (
            flatten_bytes(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        rows, anchors, starts, n_suffixes, hot_flags = unnest(
            batch["segments"], "anchor", "start", "suffixes", "crowded"
        )
        data_starts = bounds[rows] + starts
        data_ends = data_starts + n_suffixes + length - 1
        for is_hot in (False, True):
            selected = np.flatnonzero(
                (hot_flags == is_hot) & (data_ends <= bounds[rows + 1])
            )
            selected = selected[np.argsort(anchors[selected])]
            for chunk in slice_by_budget(
                (data_ends - data_starts)[selected], _PREDEDUP_BATCH_BYTES
            ):
                idx = selected[chunk]
                segments = _build_segment_batch(
                    anchors[idx],
                    doc_ids[rows[idx]],
                    starts[idx],
                    slice_bytes(data, data_starts[idx], data_ends[idx]),
                )
                yield from (
                    _redistribute_hot_segments(segments, length)
                    if is_hot
                    else [segments]
                )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate ranges in segments sorted by bucket and position.

    When a bucket spans batches, its first occurrences are carried over to the next batch.
    """
    carryover = []
    for batch in split_batches(batches, _SORT_BATCH_BYTES):
        if batch["text"].null_count:
            yield batch.filter(batch["text"].is_null()).select(
                ["doc_id", "start", "end"]
            )
            batch = batch.filter(batch["text"].is_valid())
        if len(batch):
            segments = pa.concat_batches([*carryover, batch])
            ranges, first_occurrences, _ = _deduplicate_segments(segments, length)
            buckets = segments["bucket"].to_numpy()
            carryover = [
                segments.take(
                    np.unique(
                        first_occurrences[buckets[first_occurrences] == buckets[-1]]
                    )
                )
            ]
            yield ranges


def find_repeated_ranges(
    docs: DataFrame, length: int = 100, bucket_segments: int = 2000
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` byte ranges covering only later occurrences of ``length``-byte substrings.

    To avoid skew, a hot anchor (over ``bucket_segments`` segments) is not sent to a single task. Each task first
    deduplicates its own segments, then the remaining suffixes are redistributed individually. The result is the same.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = select_texts(docs, "binary").filter("doc_id IS NOT NULL")
    segments = texts.mapInArrow(
        partial(_find_segments, length=length),
        "anchor bigint, doc_id bigint, start bigint, suffixes bigint",
    )
    counts = segments.groupBy("anchor").count().filter("count > 1")
    shared_anchors = materialize_as_table(
        counts.selectExpr("anchor", f"count > {bucket_segments} AS crowded"),
        "shared-anchors",
    )
    candidate_segments = (
        segments.join(shared_anchors, "anchor")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            *alias_exprs(
                segments="collect_set(struct(anchor, start, suffixes, crowded))"
            )
        )
    )
    return (
        texts.join(
            materialize_as_table(candidate_segments, "shared-segments"), "doc_id"
        )
        .mapInArrow(
            partial(_extract_segments, length=length),
            f"bucket bigint, {RANGE_SCHEMA}, text binary",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", "start")
        .mapInArrow(partial(_find_repeats, length=length), RANGE_SCHEMA)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        deduped_texts = []
        for text, spans in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
        ):
            gaps = zip(
                [0, *(span["end"] for span in spans)],
                [*(span["start"] for span in spans), None],
                strict=True,
            )
            deduped_texts.append(b"".join(text[start:end] for start, end in gaps))
        yield batch.drop_columns("text").append_column(
            "kept", pa.array(deduped_texts, pa.binary())
        )


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, bucket_segments: int = 2000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also starts earlier in the corpus.

    Substrings never span documents. They are matched on the original input and may overlap their earlier occurrence.

    A null text is returned empty. Texts shorter than ``length`` are returned unchanged, as are rows with a null
    ``doc_id``, which are excluded from matching. Rows that share a ``doc_id`` have the same byte ranges removed.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Returns:
        For each row: ``doc_id``, the input size ``n_bytes``, the removed byte ``spans``, their total length
        ``n_removed``, and the remaining bytes ``kept``. ``text`` is ``kept`` decoded, with U+FFFD for split characters.
    """
    return (
        with_spans(
            select_texts(docs, "binary"),
            merge_ranges(find_repeated_ranges(docs, length, bucket_segments)),
        )
        .selectExpr(
            "doc_id", "bigint(length(text)) AS n_bytes", "spans", "n_removed", "text"
        )
        .mapInArrow(
            _remove_spans,
            f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, n_removed bigint, kept binary",
        )
        .withColumns(columns(text="make_valid_utf8(string(kept))"))
    )
