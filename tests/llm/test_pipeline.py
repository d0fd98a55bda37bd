import pytest

import corpus_pipeline
from shiftbill.frames import materialize_as_table
from tests.llm.corpus import frame, make_edge_case_rows, generate_words, words_of

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
BENCHMARK_TEXT = " ".join(generate_words("item", 25))
FOOTER = "\nabout us\nterms of use\ncontact"


def text(seed, count=60):
    return " ".join(generate_words(seed, count))


# Synthetic documents: IDs 0-99 are clean, 100-139 are low quality, and each of the rest exercises one stage.
TEXTS = {
    **{i: text(i) for i in range(100)},
    **{i: text(i).upper().replace(" ", "!! ") for i in range(100, 140)},
    200: text(200) + FOOTER,
    201: text(201) + FOOTER,
    202: text(200) + FOOTER,
    300: text(300, 3000),
    301: text(300, 3000) + " more",
    400: f"{text(400)} {BENCHMARK_TEXT}",
}


def write_tables(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, (None, "a", "b")[len(text or "") % 3], len(text or ""))
        for doc_id, text in texts
    ]
    frame(spark, rows, DOCUMENT_COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, labels, ("doc_id", "quality")).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(spark, benchmark_items, ("item_id", "text")).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows followed by the output rows of each pipeline stage."""
    labels = [(i, int(i < 100)) for i in range(130)]
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*TEXTS.items(), *make_edge_case_rows()],
        labels,
        [(1, BENCHMARK_TEXT)],
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize_as_table(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return [result.collect() for result in results]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (1, {None, *range(100, 140)}),
        (2, {202}),
        (3, {301, 1001, 1002, 2**63 - 1}),
        (4, {400}),
    ],
)
def test_each_stage_drops_only_expected_documents(stages, stage, dropped):
    assert {row.doc_id for row in stages[stage - 1]} - {
        row.doc_id for row in stages[stage]
    } == dropped


def test_removes_duplicate_lines_and_preserves_other_data(stages):
    retained_by_id = {row.doc_id: row for row in stages[4]}
    assert (retained_by_id[201].text, retained_by_id[201].n_chars) == (
        text(201),
        len(text(201)),
    )
    assert {row for row in stages[4] if row.doc_id not in (201, 1000)} <= set(stages[0])
    assert sum(row.doc_id == 1006 for row in stages[4]) == 2


def test_mix_is_built_from_retained_documents(stages):
    words_by_id = {row.doc_id: words_of(row.text) for row in stages[4]}
    for piece in stages[5]:
        assert (
            words_of(piece.text)
            == words_by_id[piece.doc_id][
                piece.first_word : piece.first_word + piece.n_words
            ]
        )
    assert sum(piece.n_words for piece in stages[5]) == pytest.approx(
        sum(map(len, words_by_id.values())), abs=2
    )


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
