import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shiftbill.llm.decontamination import (
    closest_match,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.llm.corpus import frame, make_edge_case_rows, generate_words

ITEM_COLUMNS = ("item_id", "text")


def edit_distance_last_row(pattern, text, match_substring=True):
    row = [0 if match_substring else j for j in range(len(text) + 1)]
    for token in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != text_token), prev_row[j + 1] + 1, row[j] + 1
                )
            )
    return row


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_vector_edit_distance_matches_dynamic_programming(pattern, text):
    row = edit_distance_last_row(pattern, text)
    assert closest_match(pattern, text) == (min(row), row.index(min(row)))


@pytest.mark.parametrize(
    ("error_percent", "block_bytes"), [(0, 10_000), (20, 250), (45, 10_000)]
)
def test_finds_all_matches_within_edit_distance_threshold(
    spark, error_percent, block_bytes
):
    rng = random.Random(error_percent)
    docs = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(60)]
    items = [rng.choices("abcd", k=rng.randint(1, 16)) for _ in range(25)]
    expected = {}
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            row = edit_distance_last_row(item, doc)
            if min(row) <= len(item) * error_percent // 100:
                expected[doc_id, item_id] = (min(row), row.index(min(row)))
    texts, benchmark = (
        list(enumerate(map(" ".join, token_lists))) for token_lists in (docs, items)
    )
    matches = find_benchmark_matches(
        frame(spark, texts),
        frame(spark, benchmark, ITEM_COLUMNS),
        error_percent,
        block_bytes,
    ).collect()
    assert sorted(
        ((row.doc_id, row.item_id), (row.distance, row.end)) for row in matches
    ) == sorted(expected.items())
    for row in matches:
        assert (
            edit_distance_last_row(
                items[row.item_id], docs[row.doc_id][row.start : row.end], False
            )[-1]
            == row.distance
        )


def test_flags_reworded_leaks_but_not_edge_case_rows(spark):
    item = generate_words("item", 20)
    contaminated_texts = [
        " ".join([*generate_words("filler", 30_000), *item]),
        "“" + "”,\n".join(item).upper(),
        " ".join([*item[:3], "other", *item[4:9], *item[10:15], "more", *item[15:]]),
    ]
    clean_texts = [" ".join(item[:15]), " ".join(item[15:]), " ".join(reversed(item))]
    rows = [*enumerate(contaminated_texts + clean_texts), *make_edge_case_rows()]
    benchmark = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (None, " ".join(item)),
        (8, None),
        (9, ""),
        (10, "?!"),
    ]
    flags = flag_contaminated(
        frame(spark, rows), frame(spark, benchmark, ITEM_COLUMNS)
    ).collect()
    assert len(flags) == len(rows)
    actual = {
        row.doc_id: (row.n_items, row.closest.distance, row.closest.start)
        for row in flags
        if row.contaminated
    }
    assert actual == {0: (2, 0, 30_000), 1: (2, 0, 0), 2: (2, 3, 0)}


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            frame(spark, []), frame(spark, [(1, "a b")], ITEM_COLUMNS)
        ).collect()
        == []
    )
    assert flag_contaminated(
        frame(spark, [(1, "a b")]), frame(spark, [], ITEM_COLUMNS)
    ).collect() == [(1, False, 0, None)]
