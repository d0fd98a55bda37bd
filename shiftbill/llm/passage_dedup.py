"""Remove near-duplicate passages using MinHash over compact windows.

1. For each hash function, group a text's passages by MinHash value using a Cartesian tree. Interval joins across the
   hash functions of a band produce groups that share a full signature.
2. Link each group only to the earliest group with the same signature. Merge adjacent links into one candidate pair:
   a document segment and a source segment.
3. Extract both segments from their texts and compare them shingle by shingle.
4. Two later occurrences of a signature may be identical yet differ from the earliest one. To catch these, check the
   candidate passages that have no exact match in their source for exact duplicates among themselves.
5. Two later occurrences may also be near-duplicates. Wherever words remain, pair the same passages by their rarest
   shingles and compare them as in step 3. For high-frequency anchors, pair only sources that cover additional words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftbill.frames import materialize_as_table, union_all
from shiftbill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    columns,
    alias_exprs,
    over,
)
from shiftbill.llm.arrays import (
    changes,
    ngram_hashes,
    slice_by_budget,
    run_bounds,
    mix64,
)
from shiftbill.llm.compact_windows import intersect_groups, group_passages
from shiftbill.llm.passage_anchors import find_anchor_links
from shiftbill.llm.passage_pairs import (
    SimilarityConfig,
    hash_words,
    coalesce_ranges,
    find_similar_ranges,
    split_exact_duplicates,
)
from shiftbill.llm.repeats import (
    RANGE_SCHEMA,
    SPANS_TYPE,
    find_duplicate_key_rows,
    find_later_occurrences,
    merge_ranges,
    with_spans,
)
from shiftbill.llm.texts import (
    flatten_bytes,
    nest,
    split_batches,
    split_words,
    unnest,
    select_texts,
)

# Bytes of candidates verified per batch, small enough for the arrays to fit in the CPU cache.
_VERIFY_BATCH_BYTES = 1 << 17
_PASSAGE_HASH_BATCH_SIZE = 1 << 16


def _emit_signatures(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    window_size = likeness.min_shingles
    seeds = mix64(np.arange(likeness.bands * likeness.band_hashes, dtype=np.uint64))
    for batch in split_batches(batches):
        words = split_words(*flatten_bytes(batch["text"]))
        shingles = ngram_hashes(words.hashes(), likeness.shingle_words)
        doc_starts, doc_ends = (
            words.bounds[:-1],
            words.bounds[1:] - likeness.shingle_words + 1,
        )
        for band_seeds in seeds.reshape(likeness.bands, -1):
            groups = intersect_groups(
                [
                    group_passages(
                        mix64(shingles ^ seed), doc_starts, doc_ends, window_size
                    )
                    for seed in band_seeds
                ]
            )
            rows = np.searchsorted(words.bounds, groups.firsts, "right") - 1
            # A repetitive segment has one signature throughout. Collapse it into two groups: the first and the rest.
            is_run_start = changes(groups.signatures) | changes(rows)
            first_idx, last_idx = run_bounds(is_run_start | np.roll(is_run_start, 1))
            yield pa.record_batch(
                {
                    "signature": groups.signatures[first_idx].view(np.int64),
                    "doc_id": batch["doc_id"].to_numpy()[rows[first_idx]],
                    "start": groups.firsts[first_idx] - doc_starts[rows[first_idx]],
                    "n_words": groups.lasts[last_idx]
                    - groups.firsts[first_idx]
                    + likeness.min_words,
                }
            )


def find_candidates(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Find word ranges ``[start, end)`` of ``doc_id`` sharing signatures with an earlier segment in ``source_id``."""
    dtypes = {
        "signature": np.int64,
        "doc_id": np.int64,
        "start": np.int32,
        "n_words": np.int32,
    }
    groups = find_duplicate_key_rows(
        texts, partial(_emit_signatures, likeness=likeness), dtypes, "signature"
    )
    links = find_later_occurrences(
        groups, "signature", ["doc_id", "start", "n_words"]
    ).selectExpr(
        "doc_id",
        "start",
        "start + n_words AS end",
        "earliest.doc_id AS source_id",
        "earliest.start AS source_start",
        "earliest.start + earliest.n_words AS source_end",
    )
    return _merge_adjacent_links(links, likeness)


def _merge_adjacent_links(links: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Merge each run of links that are adjacent in both the document and its source into one candidate."""
    partition_cols = ["doc_id", "source_id", "diagonal"]
    order_by = "start, end, source_start, source_end"
    prev_max_end = f"max(end) {over(partition_cols, order_by, PRECEDING_ROWS_FRAME)}"
    return (
        links.repartition("doc_id")
        .withColumns(
            columns(
                diagonal=f"floor((start - source_start) / {4 * likeness.min_words} + 0.5D)"
            )
        )
        .withColumns(
            columns(
                opens=f"coalesce(start > {prev_max_end} + {likeness.min_words}, true)"
            )
        )
        .withColumns(
            columns(
                stretch=f"count_if(opens) {over(partition_cols, order_by, CUMULATIVE_FRAME)}"
            )
        )
        .groupBy(*partition_cols, "stretch")
        .agg(
            *alias_exprs(
                start="min(start)",
                end="max(end)",
                source_start="min(source_start)",
                source_end="max(source_end)",
            )
        )
        .drop("diagonal", "stretch")
    )


def _with_texts(candidates: DataFrame, texts: DataFrame, padding: int) -> DataFrame:
    """Add both segments as ``text`` and ``source_text``, with ``padding`` extra words on each side.

    ``origin`` is the word offset of the padded text. Each segment is extracted once, however many candidates use it.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, starts, ends = unnest(batch["stretches"], "start", "end")
            origins = np.maximum(starts - padding, 0)
            segment_texts = split_words(*flatten_bytes(batch["text"])).passages(
                rows, origins, ends + padding
            )
            doc_ids = batch["doc_id"].take(rows)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "end": ends,
                    "origin": origins,
                    "text": segment_texts,
                }
            )

    query_keys = ["doc_id", "start", "end"]
    source_keys = ["source_id", "source_start", "source_end"]
    ranges_by_doc = (
        candidates.select(query_keys)
        .union(candidates.select(source_keys))
        .distinct()
        .groupBy("doc_id")
        .agg(*alias_exprs(stretches="collect_list(struct(start, end))"))
    )
    extracted = texts.join(ranges_by_doc, "doc_id").mapInArrow(
        extract_segments, f"{RANGE_SCHEMA}, origin bigint, text binary"
    )
    segments = materialize_as_table(extracted.distinct(), "stretches")
    return candidates.join(
        segments.toDF(*source_keys, "source_origin", "source_text"), source_keys
    ).join(segments, query_keys)


def _verify_batches(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's duplicate ranges and the hashes of its passages with no exact match in the source."""
    window_size = likeness.min_words
    for batch in split_batches(batches, _VERIFY_BATCH_BYTES):
        queries = hash_words(batch["text"])
        sources = hash_words(batch["source_text"])
        doc_id, source_id, start, end, origin, source_origin = (
            batch[name].to_numpy()
            for name in (
                "doc_id",
                "source_id",
                "start",
                "end",
                "origin",
                "source_origin",
            )
        )
        source_offsets = np.where(
            doc_id == source_id, origin - source_origin, np.diff(sources.bounds)
        )
        duplicates, unmatched = split_exact_duplicates(
            queries.grams(window_size), sources.grams(window_size), source_offsets
        )
        similar_ranges = find_similar_ranges(
            queries,
            sources,
            source_offsets,
            likeness.shingle_words,
            likeness.similarity,
            window_size,
        )
        exact_ranges = np.stack(
            [duplicates.rows, duplicates.starts, duplicates.starts + window_size]
        )
        rows, starts, ends = coalesce_ranges(np.hstack([exact_ranges, similar_ranges]))
        unmatched = unmatched._replace(starts=unmatched.starts + origin[unmatched.rows])
        unmatched = unmatched.take(
            (unmatched.starts >= start[unmatched.rows])
            & (unmatched.starts + window_size <= end[unmatched.rows])
        )
        yield pa.record_batch(
            {
                "doc_id": doc_id,
                "source_id": source_id,
                "starts": nest(rows, starts + origin[rows], len(batch)),
                "ends": nest(rows, ends + origin[rows], len(batch)),
                "other_starts": nest(unmatched.rows, unmatched.starts, len(batch)),
                "other_hashes": nest(
                    unmatched.rows, unmatched.hashes.view(np.int64), len(batch)
                ),
            }
        )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    array_fields = ", ".join(
        f"{name} array<bigint>"
        for name in ("starts", "ends", "other_starts", "other_hashes")
    )
    return _with_texts(
        materialize_as_table(candidates, "passage-candidates"),
        texts,
        likeness.min_words,
    ).mapInArrow(
        partial(_verify_batches, likeness=likeness),
        f"doc_id bigint, source_id bigint, {array_fields}",
    )


def _explode_verified_ranges(verified: DataFrame) -> DataFrame:
    return verified.selectExpr(
        "doc_id", "source_id", "inline(arrays_zip(starts, ends)) AS (start, end)"
    )


def _emit_passage_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["other_starts"].value_lengths().to_numpy()
        for rows in slice_by_budget(counts, _PASSAGE_HASH_BATCH_SIZE):
            yield pa.record_batch(
                {
                    "wording": batch["other_hashes"][rows].flatten(),
                    "doc_id": np.repeat(batch["doc_id"][rows].to_numpy(), counts[rows]),
                    "start": batch["other_starts"][rows].flatten(),
                }
            )


def _unmatched_regions(
    verified: DataFrame,
    duplicate_ranges: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return the ``text`` around passages with no exact source match, its word ``origin`` and its ``removed`` spans."""

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, starts, ends = unnest(batch["spans"], "start", "end")
            text = split_words(*flatten_bytes(batch["text"])).passages(
                rows, starts, ends
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "origin": starts,
                    "end": ends,
                    "text": text,
                }
            )

    padding = likeness.max_shingles - likeness.min_shingles
    run_starts = (
        "filter(other_starts, (at, i) -> NOT get(other_starts, i - 1) <=> at - 1)"
    )
    run_ends = (
        "filter(other_starts, (at, i) -> NOT get(other_starts, i + 1) <=> at + 1)"
    )
    unmatched = verified.selectExpr(
        "doc_id", f"inline(arrays_zip({run_starts}, {run_ends})) AS (low, high)"
    ).selectExpr(
        "doc_id",
        f"greatest(low - {padding}, 0) AS start",
        f"high + {likeness.min_words + padding} AS end",
    )
    regions = texts.join(
        merge_ranges(unmatched).hint("shuffle_hash"), "doc_id"
    ).mapInArrow(
        extract_regions, "doc_id bigint, origin bigint, end bigint, text binary"
    )
    overlapping_spans = f"filter(coalesce(spans, cast(array() AS {SPANS_TYPE})), span -> span.start < end AND span.end > origin)"
    clipped_span = "named_struct('start', greatest(span.start, origin), 'end', least(span.end, end))"
    return (
        regions.distinct()
        .join(merge_ranges(duplicate_ranges).hint("shuffle_hash"), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "origin",
            "text",
            f"transform({overlapping_spans}, span -> {clipped_span}) AS removed",
        )
    )


def find_repeated_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find word ranges ``[start, end)`` of ``doc_id`` that duplicate earlier text, matched via ``source_id``.

    Ranges may overlap. Every word in a range belongs to a verified passage. All exact duplicates that do not overlap
    their earlier copy are found. A near-duplicate is found if it shares a signature with the passage it duplicates,
    regardless of how many earlier passages also have that signature.
    """
    if not (
        1 <= likeness.shingle_words <= likeness.min_words
        and 0 < likeness.similarity <= 1
    ):
        raise ValueError(
            "a passage must hold a shingle, and the similarity must lie above 0 and up to 1"
        )
    texts = select_texts(docs, "binary").filter("doc_id IS NOT NULL")
    verified = materialize_as_table(
        _verify_candidates(find_candidates(texts, likeness), texts, likeness),
        "passage-findings",
    )
    dtypes = {"wording": np.int64, "doc_id": np.int64, "start": np.int32}
    duplicate_hashes = find_duplicate_key_rows(
        verified.select("doc_id", "other_starts", "other_hashes"),
        _emit_passage_hashes,
        dtypes,
        "wording",
    )
    missed_duplicates = find_later_occurrences(
        duplicate_hashes, "wording", ["doc_id", "start"]
    ).selectExpr(
        "doc_id",
        "earliest.doc_id AS source_id",
        "start",
        f"start + {likeness.min_words} AS end",
    )
    duplicate_ranges = materialize_as_table(
        union_all([_explode_verified_ranges(verified), missed_duplicates]), "passages"
    )
    regions = materialize_as_table(
        _unmatched_regions(verified, duplicate_ranges, texts, likeness),
        "unmatched-regions",
    )
    candidates = _merge_adjacent_links(find_anchor_links(regions, likeness), likeness)
    return union_all(
        [
            duplicate_ranges,
            _explode_verified_ranges(_verify_candidates(candidates, texts, likeness)),
        ]
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, bounds = flatten_bytes(batch["text"])
        words = split_words(data, bounds)
        cleaned_texts = []
        for row, spans in enumerate(batch["spans"].to_pylist()):
            word_offsets = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]], bounds[row + 1]
            )
            span_offsets = [
                word_offsets[min(word_idx, len(word_offsets) - 1)]
                for span in spans
                for word_idx in span.values()
            ]
            retained_ranges = list(
                pairwise([bounds[row], *span_offsets, bounds[row + 1]])
            )[::2]
            cleaned_texts.append(
                b"".join(data[start:end] for start, end in retained_ranges)
            )
        batch_with_counts = batch.drop_columns("text").append_column(
            "n_words", pa.array(words.counts())
        )
        yield batch_with_counts.append_column(
            "text", pa.array(cleaned_texts, pa.binary())
        )


def remove_repeated_passages(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove the ranges from ``find_repeated_passages`` and their trailing whitespace, keeping the earliest copy.

    Null text is returned as an empty string. Texts shorter than a passage are returned unchanged, as are rows with a
    null ``doc_id``, which are excluded from matching. Rows that share a ``doc_id`` have the same spans removed.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Returns:
        One row per input row: ``doc_id``, the removed word ``spans``, their total length ``n_removed``, the
        ``source_ids`` of the matching documents, the input word count ``n_words``, and the remaining ``text``.
    """
    merged = merge_ranges(
        find_repeated_passages(docs, likeness),
        source_ids="sort_array(collect_set(source_id))",
    )
    schema = f"doc_id bigint, spans {SPANS_TYPE}, n_removed bigint, source_ids array<bigint>, n_words bigint, text binary"
    return (
        with_spans(select_texts(docs, "binary"), merged)
        .selectExpr(
            "doc_id",
            "spans",
            "n_removed",
            "coalesce(source_ids, array()) AS source_ids",
            "text",
        )
        .mapInArrow(_remove_spans, schema)
        .withColumns(columns(text="string(text)"))
    )
