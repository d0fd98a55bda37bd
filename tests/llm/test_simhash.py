import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shiftbill.llm.simhash import (
    group_fingerprints,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpus import frame, make_edge_case_rows, read_sample_rows, words_of


def reference_simhash(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Label each (doc_id, fingerprint) pair with the smallest ID in its connected component."""
    values = np.array([value for _, value in fingerprints], np.uint64)
    component_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        frontier = [value]
        while frontier:
            if (current := frontier.pop()) not in component_ids:
                component_ids[current] = doc_id
                frontier += values[
                    np.bitwise_count(values ^ np.uint64(current)) <= max_distance
                ].tolist()
    return [(doc_id, value, component_ids.get(value)) for doc_id, value in fingerprints]


def to_unsigned_rows(rows):
    return sorted(
        ((doc_id, value % 2**64, component) for doc_id, value, component in rows),
        key=repr,
    )


def create_fingerprint_df(spark, values):
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    return spark.createDataFrame(
        list(enumerate(signed)), "doc_id bigint, fingerprint bigint"
    )


def test_sample_documents_and_edge_cases_match_brute_force(spark, small_dir):
    short_texts = ["Two words", "two\nWORDS", "Étwo words", "étwo words", "a b c d"]
    rows = [
        *read_sample_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(short_texts, 500),
    ]
    rows += [*make_edge_case_rows(), (None, "alone")]
    expected = brute_force_components(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows], 3
    )
    assert to_unsigned_rows(
        find_near_duplicates(frame(spark, rows)).collect()
    ) == to_unsigned_rows(expected)


@pytest.mark.parametrize(("max_distance", "bucket_rows"), [(3, 1024), (3, 2), (4, 20)])
def test_components_match_brute_force_for_chains_and_skewed_buckets(
    spark, as_on_a_cluster, configure, max_distance, bucket_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng, values = random.Random(bucket_rows), []
    for bits in (range(64), range(64), range(32), range(32, 64), range(52, 64)):
        values.append(rng.getrandbits(64))
        for _ in range(60):
            values.append(
                values[-1]
                ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6)))
            )
    actual = group_fingerprints(
        create_fingerprint_df(spark, values), max_distance, bucket_rows
    ).collect()
    assert to_unsigned_rows(actual) == to_unsigned_rows(
        brute_force_components(list(enumerate(values)), max_distance)
    )


def test_dense_component_produces_sparse_edges(spark):
    assert (
        find_near_duplicate_edges(
            create_fingerprint_df(spark, list(range(512)))
        ).count()
        < 4 * 512
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(frame(spark, [])).collect() == []
