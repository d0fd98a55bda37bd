"""Queries that run each operator with default parameters on a full table and return one summary row per input row."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import join_summary, materialize_as_table
from shiftbill.functions.sql import text_array
from shiftbill.llm.classifier import classify
from shiftbill.llm.decontamination import flag_contaminated
from shiftbill.llm.line_dedup import remove_repeated_lines
from shiftbill.llm.mixing import cyclic_weights, mix_sources
from shiftbill.llm.passage_dedup import remove_repeated_passages
from shiftbill.llm.quality_rules import evaluate_quality_rules
from shiftbill.llm.secret_scan import KNOWN_PATTERNS, scan_secrets
from shiftbill.llm.simhash import find_near_duplicates
from shiftbill.llm.suffix_dedup import remove_repeated_strings
from shiftbill.llm.warc import read_index, read_records, write_archive
from shiftbill.session import new_scratch_path
from shiftbill.sources.tables import table_path

_N_SPANS = "bigint(size(spans)) AS n_spans"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate passages of 50+ words and return per-document counts and a hash of the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        _N_SPANS,
        "source_ids",
        "sha2(text, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, cyclic_weights(docs))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def string_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates of 100+ bytes and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_removed", _N_SPANS, "sha2(kept, 256) AS kept_sha256"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of known-pattern matches, plus all spans as ``kind:start:end``."""
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    known_spans = f"filter(spans, span -> array_contains({text_array(KNOWN_PATTERNS)}, span.kind))"
    return scan_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in KNOWN_PATTERNS
        ),
        f"sha2({spans_template.format(known_spans)}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result.

    The thresholds reject at most 5% of the good documents in each language.
    """
    results = evaluate_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line sequences and return per-document counts and a hash of the remaining text."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_removed", _N_SPANS, "sha2(text, 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster at a maximum Hamming distance of 3."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and summarize the records read back. Revisits report the payload of the original response."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = materialize_as_table(
        read_records(read_index(spark, archive_dir), archive_dir).selectExpr(
            "page_id",
            "record_type",
            "coalesce(refers_to, record_id) AS response",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
        ),
        "archived-records",
    )
    responses = (
        records.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    pages = records.select("page_id", "record_type", "response")
    return join_summary(pages, responses.distinct(), ["response"], "left").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', original, NULL) AS refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good, from a model trained without the held-out labels."""
    return classify(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited.

    ``closest`` is the best match as ``item_id:start:end:distance``.
    """
    flags = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    closest = (
        "concat_ws(':', closest.item_id, closest.start, closest.end, closest.distance)"
    )
    return flags.selectExpr(
        "doc_id",
        "contaminated",
        "n_items",
        f"if(contaminated, {closest}, NULL) AS closest",
    )
