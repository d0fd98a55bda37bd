import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from shiftbill.llm.quality_rules import (
    Rule,
    apply_rules,
    binomial_cdf,
    calibrate,
    evaluate_quality_rules,
    text_signals,
)
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    generate_words,
    read_sample_rows,
    words_of,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang")
LABEL_COLUMNS = ("doc_id", "quality")


def expected_base_signals(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def test_base_rules_match_brute_force_without_labels(spark, small_dir):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\t", "<😀>\n", "\n"], k=rng.randint(0, 50)))
        for _ in range(100)
    ]
    rows = [
        *read_sample_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(repetitive_texts, 500),
        *make_edge_case_rows(),
    ]
    result = evaluate_quality_rules(
        frame(spark, [(*row, None) for row in rows], DOCUMENT_COLUMNS),
        frame(spark, [], LABEL_COLUMNS),
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = [(doc_id, *expected_base_signals(text)) for doc_id, text in rows]
    assert Counter(map(tuple, result.select(*columns).collect())) == Counter(expected)


def test_binomial_cdf_is_accurate_when_first_term_underflows(spark):
    def compute_exact_cdf(events, trials):
        term, total = 19**trials, 0
        for i in range(events + 1):
            total = total + term
            term = term * (trials - i) // (19 * (i + 1))
        return float(Fraction(total, 20**trials))

    cases = [(0, 0), (0, 60), (3, 200), (7, 7), (900, 20_000), (4200, 84_000)]
    counts = spark.createDataFrame(cases, "events bigint, trials bigint")
    actual = [
        row[0]
        for row in counts.selectExpr(binomial_cdf("events", "trials", 0.05)).collect()
    ]
    assert actual == pytest.approx(
        [compute_exact_cdf(*case) for case in cases], rel=1e-7
    )


def test_cutoffs_are_calibrated_from_labels_per_stratum(spark):
    def make_text(doc_id, symbol="", convert_case=str):
        return convert_case(
            " ".join(word + symbol for word in generate_words(doc_id, 30))
        )

    rows = []
    labels = [(1, 1), (2, None), (None, 1)]
    expected = {}
    # Symbols indicate low quality, except in "code". "rare" has too few labels to validate any cutoff.
    for stratum, n_good, symbol in (
        ("en", 200, ""),
        (None, 200, ""),
        ("code", 200, "#"),
        ("rare", 20, ""),
    ):
        for quality, text_args in [(1, (symbol,))] * n_good + [
            (0, ("#",)),
            (0, ("", str.upper)),
        ] * 5:
            rows.append((len(rows), make_text(len(rows), *text_args), stratum))
            labels.append((rows[-1][0], quality))
            expected[rows[-1][0]] = (
                quality == 1
                or stratum == "rare"
                or (stratum == "code" and text_args == ("#",))
            )
    result = evaluate_quality_rules(
        frame(spark, rows, DOCUMENT_COLUMNS), frame(spark, labels, LABEL_COLUMNS)
    )
    assert dict(result.select("doc_id", "kept").collect()) == expected


def test_population_false_rejection_rate_is_within_bound_in_every_stratum(spark):
    # Good documents score uniformly on [0, 1), so a cutoff c rejects a fraction 1 - c. Bad ones push the cutoff lower.
    rule = Rule("noise", "noise", 1.0, 0.8)
    n_strata = 40
    samples = spark.range(0, 3000 * n_strata, numPartitions=2).selectExpr(
        "id AS doc_id",
        f"id % {n_strata} AS stratum",
        f"int(id >= 1500 * {n_strata}) AS quality",
        "rand(1) AS draw",
    )
    signals = samples.selectExpr(
        "doc_id",
        "stratum",
        "20 AS n_words",
        "0 AS n_repeat_words",
        "if(quality = 1, draw, 0.7 + 0.3 * draw) AS noise",
    )
    calibration = calibrate(signals, samples, [rule], max_false_rejection=0.1)
    calibration_rows = calibration.collect()
    assert len(calibration_rows) == n_strata
    assert all(
        0.9 <= row.cutoffs["noise"] < 0.96 and row.p_value <= 0.05 / n_strata
        for row in calibration_rows
    )
    n_rejected = apply_rules(signals, calibration, [rule]).filter("NOT kept").count()
    assert math.isclose(
        n_rejected,
        sum(row.good_rejected + row.bad_rejected for row in calibration_rows),
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    docs = frame(spark, [], DOCUMENT_COLUMNS)
    assert (
        evaluate_quality_rules(docs, frame(spark, [(1, 1)], LABEL_COLUMNS)).collect()
        == []
    )
    text_signals(frame(spark, [(1, "a", "en")], DOCUMENT_COLUMNS)).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("regexp_extract_all(text") <= 3
        and "Python" not in plan
        and "Arrow" not in plan
    )
