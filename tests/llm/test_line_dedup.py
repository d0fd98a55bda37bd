import random

import pytest

from shiftbill.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import frame, make_edge_case_rows, positions_to_spans, words_of


def expected_removed_lines(rows, width):
    seen, removed = set(), {None: set()}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        non_blank_lines = [
            (i, line)
            for i, line in enumerate((text or "").split("\n"))
            if words_of(line)
        ]
        removed[doc_id] = set()
        for i in range(len(non_blank_lines) - width + 1):
            line_indices, window = zip(*non_blank_lines[i : i + width], strict=True)
            if window in seen:
                removed[doc_id].update(range(line_indices[0], line_indices[-1] + 1))
            seen.add(window)
    return removed


def test_removes_duplicate_windows_and_keeps_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\nb\n\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "r\nr\nr\nr\nr"),
        (5, "a\nb\nc\nd"),
    ]
    actual = {
        row.doc_id: row.text
        for row in remove_repeated_lines(frame(spark, rows)).collect()
    }
    assert actual == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb\nz\nc\nd", 4: "r", 5: ""}


@pytest.mark.parametrize("width", [1, 3])
def test_random_and_edge_case_rows_match_brute_force(spark, as_on_a_cluster, width):
    rng = random.Random(width)
    lines = ["a", "b", "c", "é", "a ", "", " "]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for i in range(80)]
    rows += [
        *make_edge_case_rows(),
        (99, "\n".join(str(rng.randrange(40)) for _ in range(30_000))),
    ]
    removed = expected_removed_lines(rows, width)
    expected = []
    for doc_id, text in rows:
        doc_lines = text.split("\n") if text else []
        deduplicated_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed[doc_id]
        )
        expected.append(
            (
                doc_id,
                deduplicated_text,
                len(doc_lines),
                len(removed[doc_id]),
                positions_to_spans(removed[doc_id]),
            )
        )
    result = remove_repeated_lines(frame(spark, rows), width).collect()
    actual = [
        (row.doc_id, row.text, row.n_lines, row.n_removed, list(map(tuple, row.spans)))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(frame(spark, [])).collect() == []
