"""Secret detection using known patterns and sliding-window Shannon entropy."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shiftbill.llm.texts import split_batches, select_texts


class Finding(NamedTuple):
    """A detected span. The secret value runs from ``secret_start`` to ``end`` and excludes any preceding key name."""

    kind: str
    start: int
    end: int
    secret_start: int


class CharacterClass(NamedTuple):
    """A regex character class (without brackets), with a window size and an entropy threshold in bits per character."""

    kind: str
    characters: str
    window: int
    min_bits: float


# Maps each kind of secret to (regex ending in a group that captures the secret, minimum secret length).
KNOWN_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Each threshold is slightly below the mean entropy of a window of random characters from that class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.1),
    CharacterClass("entropy_upper", "A-Z0-9", 20, 3.6),
    CharacterClass("entropy_mixed", r"A-Za-z0-9+/_\-", 24, 4.0),
)

# High-entropy false positives: UUIDs, placeholders, alphabets, and identifiers or paths made of words or numbers.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(?:example|placeholder|changeme).*",
    r"(?i).*(?:abcdefghij|0123456789).*",
    r"[-_/]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[a-z]|[A-Z]++|[0-9]++)(?:[-_/]++|\Z))++",
)


def high_entropy_ranges(
    text: str, window: int, min_bits: float
) -> list[tuple[int, int]]:
    """Return the ranges of ``text`` covered by windows with at least ``min_bits`` of entropy per character.

    The entropy is ``log2(window) - sum(n * log2(n)) / window`` over the character counts ``n``, so sliding the window
    updates two terms of the sum. The terms are fixed-point integers to avoid floating-point drift on long inputs.
    """
    scale = 1 << 32
    terms = [
        0,
        *(
            math.floor(scale * count * math.log2(count))
            for count in range(1, window + 1)
        ),
    ]
    max_total = scale * window * (math.log2(window) - min_bits)
    counts, total, ranges = Counter(), 0, []
    for end, new_char in enumerate(text, 1):
        start = end - window
        for char, delta in (
            ((text[start - 1], -1), (new_char, 1)) if start > 0 else ((new_char, 1),)
        ):
            total += terms[counts[char] + delta] - terms[counts[char]]
            counts[char] += delta
        if start >= 0 and total <= max_total:
            ranges.append(
                (ranges.pop()[0] if ranges and start <= ranges[-1][1] else start, end)
            )
    return ranges


class _SecretScanner:
    def __init__(self, classes: Sequence[CharacterClass], allow_list: Sequence[str]):
        self.forms = [
            (kind, re.compile(pattern), min_length)
            for kind, (pattern, min_length) in KNOWN_PATTERNS.items()
        ]
        self.classes = [
            (spec, re.compile(f"[{spec.characters}]{{{spec.window},}}"))
            for spec in classes
        ]
        self.allowed = [re.compile(pattern) for pattern in allow_list]
        any_class = f"[{''.join(spec.characters for spec in classes)}]"
        self.candidates = re.compile(
            f"(?<!{any_class}){any_class}{{{min(spec.window for spec in classes)},}}"
        )

    def known(self, text: str) -> Iterator[Finding]:
        for kind, pattern, min_length in self.forms:
            for match in pattern.finditer(text):
                if len(match[1]) >= min_length:
                    yield Finding(kind, *match.span(), match.start(1))

    def random_looking(self, text: str) -> Iterator[Finding]:
        candidates = [
            match.span()
            for match in self.candidates.finditer(text)
            if not any(pattern.fullmatch(match[0]) for pattern in self.allowed)
        ]
        for (kind, _, window, min_bits), pattern in self.classes:
            for run in (
                run
                for candidate in candidates
                for run in pattern.finditer(text, *candidate)
            ):
                for start, end in high_entropy_ranges(run[0], window, min_bits):
                    yield Finding(
                        kind,
                        run.start() + start,
                        run.start() + end,
                        run.start() + start,
                    )

    def findings(self, text: str) -> list[Finding]:
        return sorted(
            [*self.known(text), *self.random_looking(text)], key=attrgetter("start")
        )


def _redact(text: str, findings: Sequence[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Detect and redact the secrets in each text, without a shuffle.

    A candidate is a maximal run of characters from any of the ``classes``. Unless it fully matches an ``allow_list``
    pattern, each class's runs within it are checked for high entropy. ``KNOWN_PATTERNS`` matches are always reported.

    Rows are scanned independently, regardless of ``doc_id``. A null or empty text has no spans and is returned empty.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Returns:
        For each row: ``doc_id``, ``spans`` of ``kind``, ``start`` and ``end``, and ``text`` with each secret replaced
        by ``mask``. A known pattern's span covers the whole match, but the key name in an assignment is not masked.
        Spans use zero-based, end-exclusive code point offsets and may overlap. They are sorted by start, with ties
        ordered by known pattern and then by character class.
    """
    scanner = _SecretScanner(classes, allow_list)
    span_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = [
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            ]
            batch_findings = [scanner.findings(text) for text in texts]
            spans = [
                [(span.kind, span.start, span.end) for span in findings]
                for findings in batch_findings
            ]
            masked = [
                _redact(text, findings, mask)
                for text, findings in zip(texts, batch_findings, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, span_type),
                    "text": masked,
                }
            )

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>, text string"
    return select_texts(docs, "binary").mapInArrow(scan_batches, schema)
