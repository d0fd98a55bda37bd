import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shiftbill.llm.arrays import mix64
from shiftbill.llm.compact_windows import (
    compact_windows,
    intersect_groups,
    group_passages,
)
from shiftbill.llm.passage_anchors import find_anchor_links
from shiftbill.llm.passage_dedup import SimilarityConfig, remove_repeated_passages
from shiftbill.llm.passage_pairs import (
    HashedSegments,
    hash_words,
    coalesce_ranges,
    find_similar_ranges,
)
from shiftbill.llm.repeats import SPANS_TYPE, find_duplicate_key_rows
from tests.llm.corpus import frame, make_edge_case_rows, generate_words, words_of


def jaccard(left, right, shingle_words):
    a, b = (
        set(zip(*(words[i:] for i in range(shingle_words)), strict=False))
        for words in (left, right)
    )
    return len(a & b) / len(a | b)


def surround_with_filler(seed, passage):
    return " ".join(
        [
            *generate_words(f"before {seed}", 70),
            *passage,
            *generate_words(f"after {seed}", 70),
        ]
    )


def changed(passage, *positions):
    return ["CHANGED" if i in positions else word for i, word in enumerate(passage)]


def stretches(*texts):
    words = np.array([word for text in texts for word in text], np.uint64)
    return HashedSegments(mix64(words), np.cumsum([0, *map(len, texts)]))


def apply_random_edits(source, rng):
    return [
        token
        for word in source
        for token in rng.choices([[word], [], [99], [word, 98]], [25, 1, 1, 1])[0]
    ]


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_groups_cover_each_passage_once_and_signatures_match_minhashes(texts, width):
    tokens = np.array([token for text in texts for token in text], np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    hash_arrays = [mix64(tokens + np.uint64(seed)) for seed in (0, 100)]
    for left, centre, right in compact_windows(
        hash_arrays[0], bounds[:-1], bounds[1:], width
    ).T:
        assert (
            right - left >= width
            and hash_arrays[0][centre] == hash_arrays[0][left:right].min()
        )

    groups = intersect_groups(
        [
            group_passages(hashes, bounds[:-1], bounds[1:], width)
            for hashes in hash_arrays
        ]
    )
    actual = [
        (pos, signature)
        for first, last, signature in zip(*groups, strict=True)
        for pos in range(first, last + 1)
    ]
    starts = [
        pos
        for low, high in zip(bounds, bounds[1:], strict=False)
        for pos in range(low, high - width + 1)
    ]
    assert [pos for pos, _ in actual] == starts
    pairs = {
        (signature, tuple(hashes[pos : pos + width].min() for hashes in hash_arrays))
        for pos, signature in actual
    }
    assert len(pairs) == len(dict(pairs)) == len({minhashes for _, minhashes in pairs})


@given(st.randoms())
def test_every_verified_range_is_similar_to_a_source_passage(rng):
    source = [rng.randrange(30) for _ in range(45)]
    words = apply_random_edits(source, rng)
    ranges = find_similar_ranges(
        stretches(words), stretches(source), np.array([99]), 2, 0.8
    )
    for _, start, end in ranges.T:
        passages = (
            source[low:high] for high in range(len(source) + 1) for low in range(high)
        )
        assert any(jaccard(words[start:end], passage, 2) >= 0.8 for passage in passages)


@pytest.mark.parametrize("similarity", [0.3, 0.8, 1.0])
def test_pair_verification_is_independent_of_batching(similarity):
    rng = random.Random(5)
    sources = [
        [rng.randrange(30) for _ in range(rng.choice([0, 1, 5, 80]))] for _ in range(60)
    ]
    texts = [apply_random_edits(source, rng) for source in sources]
    offsets = np.array(rng.choices([-3, 1, 99], k=60))
    batch_ranges = coalesce_ranges(
        find_similar_ranges(
            stretches(*texts), stretches(*sources), offsets, 2, similarity
        )
    )
    assert batch_ranges.size
    for row, (text, source) in enumerate(zip(texts, sources, strict=True)):
        pair_ranges = coalesce_ranges(
            find_similar_ranges(
                stretches(text), stretches(source), offsets[[row]], 2, similarity
            )
        )
        assert (
            batch_ranges[1:, batch_ranges[0] == row].tolist()
            == pair_ranges[1:].tolist()
        )


@pytest.mark.parametrize("length", range(50, 55))
@pytest.mark.parametrize(("left_out", "put_in"), [(1, 1), (0, 1), (1, 0), (0, 2)])
def test_short_passage_is_verified_for_any_edit_position(length, left_out, put_in):
    source = list(range(length + left_out - put_in))
    for pos in range(1, len(source) - left_out):
        words = [*source[:pos], *[99] * put_in, *source[pos + left_out :]]
        doc_segments = stretches([100, 101, *words, 102])
        source_segments = stretches([200, *source, 201, 202])
        ((_, start, end),) = coalesce_ranges(
            find_similar_ranges(
                doc_segments, source_segments, np.array([99]), 5, 0.8, 50
            )
        ).T
        assert 2 <= start <= end - 50 and end <= length + 2


def test_edits_at_both_ends_reduce_similarity():
    source = list(range(52))
    words = [99 if pos in (2, 49) else pos for pos in source]
    assert jaccard(words, source, 5) < 0.8
    for _, start, end in find_similar_ranges(
        stretches(words), stretches(source), np.array([99]), 5, 0.8, 50
    ).T:
        assert jaccard(words[start:end], source[start:end], 5) >= 0.8


@pytest.fixture(scope="module")
def planted(spark):
    passage = generate_words("passage", 120)
    line = generate_words("line", 44)
    short_passage = generate_words("brief", 52)
    prefixed_passage = generate_words("framed", 52)
    # The edits in these copies are synthetic.
    cases = {
        "original": passage,
        "copy": passage,
        "near copy": changed(passage, 40, 80),
        "words put in and left out": [
            *passage[:40],
            "more",
            *passage[40:80],
            *passage[81:],
        ],
        "fifty words": passage[30:80],
        "halves swapped": [*passage[35:70], *passage[:35]],
        "too short": passage[35:84],
        "too different": changed(passage, *range(5, 120, 12)),
        "twice in one text": [
            *generate_words("own", 60),
            "and",
            *generate_words("own", 60),
        ],
        "decoy": line,
        "behind the decoy": [*line, *generate_words("tail", 6)],
        "copy behind the decoy": [*line, *generate_words("tail", 6)],
        "brief": short_passage,
        "fourth word changed": changed(short_passage, 3),
        **{f"only the core {i}": prefixed_passage[4:] for i in range(20)},
        "behind its core": prefixed_passage,
        "fourth word changed behind its core": changed(prefixed_passage, 3),
    }
    rows = [
        (i, surround_with_filler(name, words))
        for i, (name, words) in enumerate(cases.items())
    ]
    for pair in range(100):
        min_length_passage = generate_words(f"pair {pair}", 50)
        rows.append((100 + pair, surround_with_filler(pair, min_length_passage)))
        rows.append(
            (
                200 + pair,
                surround_with_filler(-1 - pair, changed(min_length_passage, 25)),
            )
        )
    rows += [(300, "la " * 5000), *make_edge_case_rows()]
    result = remove_repeated_passages(frame(spark, rows)).collect()
    assert len(result) == len(rows)
    by_id = {row.doc_id: row for row in result}
    return (
        by_id
        | {name: by_id[i] for i, name in enumerate(cases)}
        | {"rows": rows, "result": result}
    )


@pytest.mark.parametrize(
    ("case", "spans"),
    [
        ("original", []),
        ("copy", [(70, 190)]),
        ("near copy", [(70, 190)]),
        ("words put in and left out", [(70, 190)]),
        ("fifty words", [(70, 120)]),
        ("halves swapped", [(70, 140)]),
        ("too short", []),
        ("too different", []),
        ("twice in one text", [(131, 191)]),
        ("behind the decoy", []),
        ("copy behind the decoy", [(70, 120)]),
        ("fourth word changed", [(70, 122)]),
        ("only the core 19", []),
        ("behind its core", []),
        ("fourth word changed behind its core", [(70, 122)]),
    ],
)
def test_injected_passages_produce_expected_spans(planted, case, spans):
    assert list(map(tuple, planted[case].spans)) == spans


def test_removes_duplicate_passage_and_records_its_source(planted):
    duplicate = planted["copy"]
    assert (
        duplicate.text,
        duplicate.source_ids,
        duplicate.n_words,
        duplicate.n_removed,
    ) == (surround_with_filler("copy", []), [0], 260, 120)


def test_recall_at_minimum_length_and_similarity(planted):
    assert sum(planted[200 + pair].n_removed == 50 for pair in range(100)) >= 95
    assert not any(planted[100 + pair].n_removed for pair in range(100))


def test_finds_near_duplicates_despite_twenty_earlier_partial_matches(
    spark, as_on_a_cluster
):
    # The lines and the edits in their copies are synthetic.
    rows = []
    for case in range(100):
        line = generate_words(f"line {case}", 44)
        original = [*line, *generate_words(f"tail {case}", 6)]
        near_duplicate = (
            changed(original, 25)
            if case % 4
            else [*original[:25], "more", *original[25:]]
        )
        passages = enumerate([*[line] * 20, original, near_duplicate], 100 * case)
        rows += [
            (doc_id, surround_with_filler(doc_id, words)) for doc_id, words in passages
        ]
    modified_rows = (
        remove_repeated_passages(frame(spark, rows)).filter("n_removed > 0").collect()
    )
    assert len(modified_rows) >= 98
    for row in modified_rows:
        case, index_in_case = divmod(row.doc_id, 100)
        assert (index_in_case, row.source_ids) == (21, [row.doc_id - 1])
        assert list(map(tuple, row.spans)) == [(70, 120 if case % 4 else 121)]


def test_documents_sharing_a_template_link_only_to_the_first(spark):
    head, body, tail = (generate_words(part, 20) for part in ("head", "body", "tail"))
    rows = [
        (i, surround_with_filler(i, [*head, f"a{i}", *body, f"b{i}", *tail]))
        for i in range(99)
    ]
    regions = frame(spark, rows).selectExpr(
        "doc_id",
        "0L AS origin",
        "binary(text) AS text",
        f"cast(array() AS {SPANS_TYPE}) AS removed",
    )
    pairs = (
        find_anchor_links(regions, SimilarityConfig())
        .select("doc_id", "source_id")
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, pairs)) == [(i, 0) for i in range(1, 99)]


def make_full_text_regions(spark, texts):
    return frame(spark, list(enumerate(texts))).selectExpr(
        "doc_id",
        "0L AS origin",
        "binary(text) AS text",
        f"cast(array() AS {SPANS_TYPE}) AS removed",
    )


def test_near_duplicate_cluster_has_sparse_links_with_all_pairs_coverage(spark):
    def find_matched_positions(doc_id, source_ids):
        doc_texts = pa.array([texts[doc_id]] * len(source_ids))
        source_texts = pa.array([texts[i] for i in source_ids])
        ranges = find_similar_ranges(
            hash_words(doc_texts),
            hash_words(source_texts),
            np.full(len(doc_texts), 999),
            5,
            0.8,
        )
        return {
            pos
            for _, start, end in ranges.T
            if end - start >= 50
            for pos in range(start, end)
        }

    # The edits in these copies and the repeated-word texts are synthetic.
    rng, texts = random.Random(7), []
    for doc_id in range(300):
        words = generate_words("crowd", 90)
        for pos in sorted(rng.sample(range(90), 3), reverse=True):
            words[pos : pos + 1] = rng.choice(
                [[], ["the"], [f"own{doc_id}"], [words[pos], "and"], [words[pos]] * 2]
            )
        texts.append(" ".join(words))
    texts += [surround_with_filler(i, ["la"] * 47 + ["di"] * 47) for i in range(2)]
    links = (
        find_anchor_links(make_full_text_regions(spark, texts), SimilarityConfig())
        .groupBy("doc_id", "source_id")
        .count()
        .collect()
    )
    assert len(links) < math.comb(len(texts), 2) / 5
    assert (
        sum(link["count"] for link in links if link.doc_id >= 300) < 4 * 47
    ), "under one link per stuttered word"
    sources_by_doc = {doc_id: [0] for doc_id in range(1, len(texts))}
    for doc_id, source_id, _ in links:
        if source_id < doc_id:
            sources_by_doc[doc_id].append(source_id)
    missed = {
        i: find_matched_positions(i, range(i)) - find_matched_positions(i, sources)
        for i, sources in sources_by_doc.items()
    }
    assert {
        doc_id: positions for doc_id, positions in missed.items() if positions
    } == {}


def test_finds_duplicate_keys_within_and_across_partitions(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id IN (1, 2, 899) THEN -2 WHEN id IN (4, 500) THEN -3 ELSE id END"
    df = spark.range(0, 900, numPartitions=3).selectExpr(f"{key_expr} AS key", "id")
    duplicates = find_duplicate_key_rows(
        df, iter, {"key": np.int64, "id": np.int32}, "key"
    )
    assert sorted(duplicates.collect()) == sorted(df.filter("key < 0").collect())


def test_edge_case_rows_are_unchanged_unless_they_contain_duplicates(planted):
    assert 4900 < planted[300].n_removed < 5000
    assert (planted[2**63 - 1].text, planted[2**63 - 1].source_ids) == ("", [-(2**63)])
    expected = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()[:-1]]
    actual = [
        (row.doc_id, row.text)
        for row in planted["result"]
        if row.doc_id in dict(expected)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_finds_all_exact_duplicates_with_small_vocabulary(spark, as_on_a_cluster):
    rng = random.Random(3)
    config = SimilarityConfig(min_words=9, shingle_words=2, similarity=1.0, bands=1)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 90)))) for i in range(80)]
    result = remove_repeated_passages(frame(spark, rows), config).collect()
    removed = {
        (row.doc_id, pos)
        for row in result
        for span in row.spans
        for pos in range(*span)
    }
    first_seen = {}
    non_overlapping = set()
    repeated = set()
    for doc_id, text in rows:
        words = words_of(text)
        for start in range(len(words) - 8):
            first = first_seen.setdefault(
                tuple(words[start : start + 9]), (doc_id, start)
            )
            covered = {(doc_id, pos) for pos in range(start, start + 9)}
            repeated |= covered if first < (doc_id, start) else set()
            non_overlapping |= covered if first <= (doc_id, start - 9) else set()
    assert non_overlapping and non_overlapping <= removed <= repeated


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []
