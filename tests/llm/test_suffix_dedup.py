import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shiftbill.llm.suffix_arrays import (
    longest_previous_factors,
    previous_smaller,
    argsort_unsigned,
)
from shiftbill.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    generate_words,
    read_sample_rows,
    positions_to_spans,
)


def brute_force_dedup(rows, length):
    seen, removed = set(), {None: set()}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        data, removed[doc_id] = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[doc_id].update(range(start, start + length))
            seen.add(data[start : start + length])
    for doc_id, text in rows:
        data = (text or "").encode()
        retained_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed[doc_id]
        )
        yield doc_id, len(data), len(removed[doc_id]), positions_to_spans(
            removed[doc_id]
        ), retained_bytes


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_repeated_strings(frame(spark, rows), length, **options).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.spans)),
            bytes(row.kept),
        )
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, length), key=repr)


@given(st.lists(st.integers(0, 2**64 - 1), max_size=40), st.integers(0, 63))
def test_argsort_unsigned_sorts_keys_of_any_bit_width(values, unused_bits):
    keys = np.array(values, np.uint64) >> unused_bits
    order = argsort_unsigned(keys)
    assert sorted(order.tolist()) == list(range(len(keys)))
    assert keys[order].tolist() == sorted(keys.tolist())


@given(st.lists(st.integers(0, 9), max_size=40))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


@given(
    st.lists(st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 20]), max_size=20),
    st.integers(1, 70),
    st.randoms(),
)
def test_longest_previous_factors_match_brute_force(parts, depth, rng):
    data = b"".join(parts) + b"a" * depth
    prefixes = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    positions = [rng.randrange(50) for _ in prefixes]
    expected = [
        max(
            (
                len(commonprefix([prefix, prefixes[j]]))
                for j, other_pos in enumerate(positions)
                if other_pos < pos
            ),
            default=0,
        )
        for prefix, pos in zip(prefixes, positions, strict=True)
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8),
        np.arange(len(prefixes)),
        np.array(positions),
        depth,
    )
    assert actual.tolist() == expected


def test_sample_documents_and_edge_cases_match_brute_force(spark, small_dir):
    passage = " ".join(generate_words("edge", 30)).encode("ascii", "ignore").decode()
    boundary_texts = [
        passage[:100],
        f"<{passage[:99]}>",
        f"<{passage[:100]}>",
        passage[:50],
        passage[50:100],
        "q" * 100,
    ]
    periodic_texts = ["y" * 101, "abc" * 34 + "a", "x" + "éa" * 400, passage[:60] * 3]
    rows = [
        *read_sample_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(boundary_texts + periodic_texts, 500),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize(
    ("length", "bucket_segments"), [(1, 2000), (12, 2000), (12, 3), (21, 1)]
)
def test_repetitive_text_matches_brute_force_for_any_bucket_size(
    spark, as_on_a_cluster, configure, length, bucket_segments
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("aaaabé", k=rng.randint(0, 120)))) for i in range(60)
    ]
    assert_matches_brute_force(
        spark, rows + rows[:5], length, bucket_segments=bucket_segments
    )


def test_only_smallest_id_retains_duplicate_text_even_if_its_row_is_repeated(spark):
    text = " ".join(generate_words("copied", 80))
    rows = [(doc_id, text) for doc_id in (7, -3, 2**40, -3, 0)]
    result = remove_repeated_strings(frame(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in result) == [
        (-3, text),
        (-3, text),
        (0, ""),
        (7, ""),
        (2**40, ""),
    ]


def test_removes_same_byte_ranges_from_texts_sharing_an_id(spark):
    rows = [(1, "abcdefgh"), (2, "--abcdefgh"), (2, "xyz")]
    result = remove_repeated_strings(frame(spark, rows), 5).collect()
    assert sorted(row.text for row in result) == ["--", "abcdefgh", "xy"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(frame(spark, [])).collect() == []
