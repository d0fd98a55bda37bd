"""Near-duplicate document detection using SimHash and multi-index hashing.

The search follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Two fingerprints
within Hamming distance ``d`` differ by at most ``d // 2`` bits in one of their two segments. Each fingerprint is
indexed by both segments and probes the Hamming balls of that radius around them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from shiftbill.frames import join_summary, materialize_as_table, union_all
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.llm.arrays import changes, expand_counts, slice_by_budget, run_bounds
from shiftbill.llm.texts import split_batches, select_texts
from shiftbill.operators.components import connected_components

HASH_SEED = 42
_SEGMENT_BITS = (32, 16, 8, 4)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint``: the bits set in more than half of the shingle hashes.

    A shingle is ``shingle_words`` ASCII-lowercased words, joined by spaces and hashed with XXH64. Duplicate shingles
    count each time. A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            packed = b"".join(
                _fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
            )

    return select_texts(docs, "binary").mapInArrow(
        compute_fingerprints, "doc_id bigint, fingerprint bigint"
    )


def _generate_probes(members: DataFrame, bits: int, radius: int) -> DataFrame:
    """Generate probes within ``radius`` of each member's two ``bits``-bit segments, starting at ``low_bit``.

    Each ``bucket`` has its own hash table. For any pair of segments, only the larger probes for the smaller.
    """
    masks = (
        sum(1 << bit for bit in flipped)
        for n in range(radius + 1)
        for flipped in combinations(range(bits), n)
    )
    return (
        members.withColumns(columns(side="explode(array(0, 1))"))
        .withColumns(
            columns(
                segment=f"shiftrightunsigned(fingerprint, low_bit + side * {bits}) & {(1 << bits) - 1}L"
            )
        )
        .withColumns(
            columns(flips=f"explode(array({', '.join(f'{mask}L' for mask in masks)}))")
        )
        .filter("(segment ^ flips) <= segment")
        .selectExpr(
            "xxhash64(bucket, side, segment ^ flips) AS bucket",
            f"low_bit + (1 - side) * {bits} AS low_bit",
            "flips = 0 AS entry",
            "fingerprint",
        )
    )


def _table_matches(members: DataFrame, bits: int, radius: int) -> DataFrame:
    """Return the slots that hold an ``entry`` and at least one other fingerprint, as new buckets with a ``size``."""
    occupied = _generate_probes(members, bits, 0).select("bucket").distinct()
    hits = materialize_as_table(
        join_summary(
            _generate_probes(members, bits, radius), occupied, ["bucket"], "semi"
        ),
        "table-matches",
    )
    return join_summary(
        hits,
        hits.groupBy("bucket").agg(*alias_exprs(size="count(*)")).filter("size > 1"),
        ["bucket"],
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = int(np.flatnonzero(changes(batch["bucket"].to_numpy()))[-1])
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from pending


def _reduce_to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to at most one per fingerprint while preserving the connected components."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"fingerprint": nodes[children], "linked": nodes[parents[children]]}
    )


def _verify_distances(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the full Hamming distance from each row to the preceding index entries in its bucket."""
    for batch in _rebatch_by_bucket(batches):
        hashes = batch["fingerprint"].to_numpy()
        firsts, lasts = run_bounds(changes(batch["bucket"].to_numpy()))
        bucket, offset = expand_counts(lasts - firsts + 1)
        n_entries = np.add.reduceat(
            batch["entry"].to_numpy(zero_copy_only=False), firsts, dtype=np.int64
        )
        n_candidates = np.minimum(offset, n_entries[bucket])
        for chunk in slice_by_budget(n_candidates, 1 << 20):
            row, entry = expand_counts(n_candidates[chunk])
            left = hashes[chunk][row]
            right = hashes[firsts[bucket[chunk]][row] + entry]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield _reduce_to_star_edges(left[is_match], right[is_match])


def find_near_duplicate_edges(
    fingerprint_df: DataFrame, max_distance: int = 3, max_bucket_rows: int = 1024
) -> DataFrame:
    """Return ``fingerprint``, ``linked`` edges with the same connectivity as all pairs within ``max_distance`` bits.

    ``fingerprint_df`` must hold distinct fingerprints. Buckets larger than ``max_bucket_rows`` skip pairwise comparison
    and are searched recursively on the segment their fingerprints do not share, with no loss of recall. The recursion
    stops at four bits, where bucket size is bounded by the number of possible fingerprints rather than by corpus size.
    """
    members = fingerprint_df.selectExpr("0L AS bucket", "0 AS low_bit", "fingerprint")
    buckets = []
    for bits in _SEGMENT_BITS:
        matches = materialize_as_table(
            _table_matches(members, bits, max_distance // 2), "fingerprint-buckets"
        )
        needs_split = f"size > {max_bucket_rows} AND {bits} > {_SEGMENT_BITS[-1]}"
        buckets.append(
            matches.filter(f"NOT ({needs_split})").select(
                "bucket", "entry", "fingerprint"
            )
        )
        members = matches.filter(needs_split)
        if members.isEmpty():
            break
    return (
        union_all(buckets)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "entry", ascending=False)
        .mapInArrow(
            partial(_verify_distances, max_distance=max_distance),
            "fingerprint bigint, linked bigint",
        )
    )


def group_fingerprints(
    fingerprint_df: DataFrame, max_distance: int = 3, max_bucket_rows: int = 1024
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in the connected component. Fingerprints are deduplicated first."""
    distinct = materialize_as_table(
        fingerprint_df.groupBy("fingerprint").agg(*alias_exprs(first_id="min(doc_id)")),
        "distinct-fingerprints",
    )
    edges = find_near_duplicate_edges(distinct, max_distance, max_bucket_rows)
    components = connected_components(edges, "fingerprint", "linked").withColumnRenamed(
        "node", "fingerprint"
    )
    members = distinct.join(components, "fingerprint", "left").withColumns(
        columns(component="coalesce(component, fingerprint)")
    )
    component_ids = members.groupBy("component").agg(
        *alias_exprs(component_id="min(first_id)")
    )
    labeled_members = join_summary(members, component_ids, ["component"])
    return fingerprint_df.join(labeled_members, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Null, empty and blank texts have fingerprint 0 and are clustered normally. Rows are fingerprinted independently,
    even if ``doc_id`` is duplicated or null. A cluster with only null ids has a null ``component_id``.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Returns:
        For each row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    return group_fingerprints(
        materialize_as_table(fingerprints(docs, shingle_words), "fingerprints"),
        max_distance,
    )
