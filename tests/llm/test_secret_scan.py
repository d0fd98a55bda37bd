import hashlib
import math
import random
import re
import string
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from shiftbill.llm.queries import secret_findings
from shiftbill.llm.secret_scan import ALLOW_LIST, high_entropy_ranges, scan_secrets
from tests.llm.corpus import (
    frame,
    make_edge_case_rows,
    read_sample_rows,
    positions_to_spans,
)


def make_fake_key(seed, alphabet, length):
    """Generate a fake key from random characters. No credential in these tests is real."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def collect_scan_results(spark, texts, **options):
    return (
        scan_secrets(frame(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )


@given(
    st.text("0123456789ab", max_size=60),
    st.integers(1, 12),
    st.sampled_from([0.7, 1.9, 2.7]),
)
def test_incremental_entropy_matches_brute_force(text, window_size, min_bits):
    def entropy(window):
        return -sum(
            count / window_size * math.log2(count / window_size)
            for count in Counter(window).values()
        )

    high_entropy_starts = (
        start
        for start in range(len(text) - window_size + 1)
        if entropy(text[start : start + window_size]) >= min_bits
    )
    assert high_entropy_ranges(text, window_size, min_bits) == positions_to_spans(
        {start + i for start in high_entropy_starts for i in range(window_size)}
    )


def test_known_patterns_are_located_by_code_point_offset_and_masked(spark):
    texts = [
        f'😀 API_key": "{"a" * 32}" end',
        "token=short, passwd : long-enough",
        f"AKIA{'Q' * 12} AKIA{'Q' * 11}",
    ]
    texts += ["f" * 31, "ſecret=long-enough", "token=token=abc"]
    rows = collect_scan_results(spark, texts)
    assert [list(map(tuple, row.spans)) for row in rows] == [
        [("assign", 2, 45), ("hex", 13, 45)],
        [("assign", 13, 33)],
        [("access", 0, 16)],
        [],
        [],
        [("assign", 0, 15)],
    ]
    assert rows[0].text == '😀 API_key": "[SECRET]" end'


def test_assignment_span_includes_name_but_only_value_is_masked(spark, tmp_path):
    # These credentials are fake.
    text = f"é Token = '{'a' * 32}' password=1234567 secret:AKIA{'Q' * 12}"
    frame(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = secret_findings(spark, str(tmp_path)).collect()
    expected_spans = "assign:2:43,hex:11:43,assign:62:85,access:69:85"
    assert tuple(row) == (
        1,
        2,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert (
        collect_scan_results(spark, [text])[0].text
        == "é Token = '[SECRET]' password=1234567 secret:[SECRET]"
    )


def test_entropy_detects_keys_without_a_known_pattern(spark):
    alphabets = (
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    )
    keys = [
        make_fake_key(seed, alphabet, 40)
        for alphabet in alphabets
        for seed in range(50)
    ]
    rows = collect_scan_results(spark, [f"use {key} here" for key in keys])
    assert sum(bool(row.spans) for row in rows) >= 147
    assert all(4 <= span.start and span.end <= 44 for row in rows for span in row.spans)


def test_allow_list_suppresses_entropy_findings_but_not_known_patterns(spark):
    key = make_fake_key(1, string.ascii_letters + string.digits, 40)
    non_secrets = [
        "docs/getting-started/quick_brown_fox_jumps/2024",
        "AbstractQuickBrownFoxJumpsFactory",
        f"EXAMPLE{key}",
    ]
    rows = collect_scan_results(
        spark,
        [*non_secrets, f"pub_{key}", f"token=pub_{key}", key],
        allow_list=[*ALLOW_LIST, "pub_.*"],
    )
    assert [[span.kind for span in row.spans] for row in rows] == [
        [],
        [],
        [],
        [],
        ["assign"],
        ["entropy_mixed"],
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = [
        (row.doc_id, row.text, row.spans)
        for row in scan_secrets(frame(spark, make_edge_case_rows())).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, text or "", []) for doc_id, text in make_edge_case_rows()), key=repr
    )
    assert collect_scan_results(spark, []) == []


def test_sample_document_digests_match_regex_reference(spark, medium_dir):
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    findings = {row.doc_id: row for row in secret_findings(spark, medium_dir).collect()}
    assert any(row.n_assign for row in findings.values())
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        spans = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                patterns.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        expected_spans = [span for *_, span in sorted(spans)]
        assert (
            findings[doc_id].base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(findings[doc_id][1:4]) == [
            sum(span.startswith(kind) for span in expected_spans) for kind in patterns
        ]
        assert set(expected_spans) <= set(findings[doc_id].spans.split(","))
