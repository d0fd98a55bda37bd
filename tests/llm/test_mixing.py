import random
from collections import Counter, defaultdict

import pytest

from shiftbill.llm.mixing import (
    cyclic_weights,
    with_piece_text,
    mix_sources,
    schedule_blocks,
)
from tests.llm.corpus import frame, make_edge_case_rows, generate_words, words_of

DOCUMENT_COLUMNS = ("doc_id", "text", "source")
BLOCK_WORDS = 64


def compute_redistributed_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                3 * sizes[source]
                if source in capped
                else remaining * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    counts = {
        "B": 2,
        "a": 150,
        "b": 200,
        "é": 25,
        "😀": 300,
        "\uffff": 8,
        "": 30,
        None: 20,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    generated_rows = [
        (i, "  ".join(generate_words(i, rng.randint(0, 200))), source)
        for i, source in enumerate(sources)
    ]
    return [
        *generated_rows,
        (900, None, "silent"),
        *((*row, "a") for row in make_edge_case_rows()),
    ]


@pytest.fixture(scope="module")
def mixed(spark, rows):
    docs = frame(spark, rows, DOCUMENT_COLUMNS)
    mix = mix_sources(docs, cyclic_weights(docs), block_words=BLOCK_WORDS)
    return (
        mix.documents.collect(),
        with_piece_text(docs, mix.pieces).orderBy("slot", "slot_offset").collect(),
    )


def test_sources_meet_targets_and_documents_are_sampled_at_most_three_times(
    rows, mixed
):
    documents = mixed[0]
    sizes = Counter()
    sampled_words = Counter()
    expected = {
        (doc_id, source, len(words_of(text)))
        for doc_id, text, source in rows
        if doc_id is not None
    }
    assert Counter((row.doc_id, row.source, row.size) for row in documents) == Counter(
        expected
    )
    for row in documents:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert (
        2
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 1
    )
    for row in documents:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        full_epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size


def test_slots_are_full_single_source_blocks_with_expected_words(rows, mixed):
    documents, pieces = mixed
    words_by_id = {doc_id: words_of(text) for doc_id, text, _ in rows}
    slots = defaultdict(list)
    sampled_words = Counter()
    for piece in pieces:
        assert (
            words_of(piece.text)
            == words_by_id[piece.doc_id][
                piece.first_word : piece.first_word + piece.n_words
            ]
        )
        assert piece.slot_offset == sum(
            previous.n_words for previous in slots[piece.slot]
        )
        slots[piece.slot].append(piece)
        sampled_words[piece.doc_id] += piece.n_words
    assert list(slots) == list(range(len(slots)))
    assert all(len({piece.source for piece in slot}) == 1 for slot in slots.values())
    partial_block_counts = Counter(
        slot[0].source
        for slot in slots.values()
        if sum(piece.n_words for piece in slot) != BLOCK_WORDS
    )
    assert max(partial_block_counts.values()) == 1
    assert sampled_words == {row.doc_id: row.taken for row in documents if row.taken}


def test_mix_is_independent_of_row_order(spark, as_on_a_cluster, rows, mixed):
    docs = frame(spark, rows[::-1], DOCUMENT_COLUMNS)
    rerun_rows = mix_sources(
        docs, cyclic_weights(docs), block_words=BLOCK_WORDS
    ).documents.collect()
    assert sorted(rerun_rows) == sorted(mixed[0])


def test_schedule_follows_van_der_corput_sequence_and_stays_balanced(spark):
    block_counts = {"a": 700, "b": 1, "c": 290, None: 45}
    block_sources = [
        source for source, count in block_counts.items() for _ in range(count)
    ]
    points = (int(f"{i:011b}"[::-1], 2) for i in range(2048))
    sources = spark.createDataFrame(
        list(block_counts.items()), "source string, n_blocks bigint"
    )
    slots = schedule_blocks(sources).orderBy("slot").collect()
    assert [row.source for row in slots] == [
        block_sources[point] for point in points if point < len(block_sources)
    ]
    seen = Counter()
    for slot_index, row in enumerate(slots):
        assert (row.slot, row.rank) == (slot_index, seen[row.source])
        assert (
            abs(seen[row.source] - slot_index * row.n_blocks / len(block_sources)) < 4
        )
        seen[row.source] += 1


def test_source_without_positive_weight_is_excluded_even_when_others_are_capped(spark):
    docs = frame(
        spark,
        [(1, "a b", "small"), (2, "c " * 50, "unlisted"), (3, "d e", "negative")],
        DOCUMENT_COLUMNS,
    )
    weight_rows = [("small", 0.25), ("negative", -1.0), ("absent", 9.0)]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    assert dict(
        mix_sources(docs, weights).documents.select("doc_id", "taken").collect()
    ) == {1: 6, 2: 0, 3: 0}


def test_empty_input_returns_no_rows(spark):
    docs = frame(spark, [], DOCUMENT_COLUMNS)
    assert mix_sources(docs, cyclic_weights(docs)).documents.collect() == []
