import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shiftbill.llm.classifier import (
    FtrlOptimizer,
    TrainingConfig,
    classify,
    score,
    train,
)
from shiftbill.llm.queries import quality_scores
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    generate_words,
    read_sample_rows,
)

LABEL_COLUMNS = ("doc_id", "quality")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_ftrl_optimizer_matches_published_update_rule():
    rng = random.Random(1)
    config = TrainingConfig(hash_bits=4, alpha=0.3, beta=1.0, l1=0.8, l2=0.5)
    optimizer = FtrlOptimizer(config)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.8
            else -(z[i] - math.copysign(0.8, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.5)
        )

    for _ in range(60):
        features, label = {
            i: rng.random() for i in rng.sample(range(16), 4)
        }, rng.randrange(2)
        optimizer.learn(
            np.array(list(features)), np.array(list(features.values())), label
        )
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * value for i, value in features.items())
                )
            )
            - label
        )
        for i, value in features.items():
            gradient = error * value
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.3 * compute_weight(i)
            n[i] += gradient**2
    assert optimizer.weights().tolist() == pytest.approx(
        [compute_weight(i) for i in range(16)]
    )
    assert 0 < np.count_nonzero(optimizer.weights()) < 16


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, medium_dir).collect()}
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores.values())
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    held_out = [
        pair
        for pair in read_sample_rows(medium_dir, "labels", *LABEL_COLUMNS)
        if is_held_out(pair[0])
    ]
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [
                    scores[doc_id].predicted == label
                    for doc_id, quality in held_out
                    if quality == label
                ]
            )
            >= min_recall
        )


def test_learns_word_order_regardless_of_held_out_labels_and_row_order(spark):
    rows = [
        (
            i,
            " ".join(
                [*generate_words(i, 2), *(("not", "bad") if i % 2 else ("bad", "not"))]
            ),
        )
        for i in range(300)
    ]
    labels = [(i, i % 2) for i in range(300)]
    corrupted_labels = [
        (i, 1 - label if is_held_out(i) else label) for i, label in labels
    ]
    baseline = sorted(
        classify(frame(spark, rows), frame(spark, labels, LABEL_COLUMNS)).collect()
    )
    assert baseline == sorted(
        classify(
            frame(spark, rows[::-1]), frame(spark, corrupted_labels, LABEL_COLUMNS)
        ).collect()
    )
    assert all(row.predicted == row.doc_id % 2 for row in baseline)


def test_training_respects_max_examples(spark):
    docs_df = frame(spark, [(i, f"w{i}x") for i in range(50)])
    labels_df = frame(spark, [(i, i % 2) for i in range(99)], LABEL_COLUMNS)
    model = train(docs_df, labels_df, TrainingConfig(max_examples=7, l1=0.0))
    assert np.count_nonzero(model.weights) == 7 + len(["intercept", "shape"])


def test_edge_case_scores_depend_only_on_text(spark):
    rows = make_edge_case_rows()
    labels = [
        (1000, 0),
        (1004, 1),
        (1004, 1),
        (1005, None),
        (1006, 1),
        (1006, 0),
        (None, 1),
        (5, 1),
    ]
    result = classify(frame(spark, rows), frame(spark, labels, LABEL_COLUMNS)).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows) and all(0 < row.score < 1 for row in result)
    assert (
        scores[1000] == scores[1001] == scores[1002]
        and scores[2**63 - 1] == scores[-(2**63)]
    )


def test_empty_tables(spark):
    model = train(frame(spark, []), frame(spark, [], LABEL_COLUMNS))
    assert score(frame(spark, [(1, "any text")]), model).collect() == [(1, 0.5, 1)]
    assert score(frame(spark, []), model).collect() == []
