"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. Every stage except the
last preserves its input columns, including any extra ones.

Filtering is done per ``doc_id``. Rows with a null ``doc_id`` are dropped by the first stage that sees them, and
rows with the same ``doc_id`` are kept or dropped together. Null text is treated as empty, text is never truncated,
ties are broken by the smallest ``doc_id``, and empty input produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import materialize_as_table
from shiftbill.functions.sql import quoted
from shiftbill.llm.classifier import classify
from shiftbill.llm.decontamination import find_benchmark_matches
from shiftbill.llm.line_dedup import remove_repeated_lines
from shiftbill.llm.mixing import cyclic_weights, with_piece_text, mix_sources
from shiftbill.llm.queries import read_table
from shiftbill.llm.simhash import find_near_duplicates
from shiftbill.llm.texts import WORD_PATTERN


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids = materialize_as_table(rejected_df.select("doc_id"), "rejected-ids")
    return (
        docs.filter("doc_id IS NOT NULL")
        .join(rejected_ids, "doc_id", "anti")
        .select(*map(quoted, docs.columns))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop documents predicted to be low quality."""
    return _exclude_rejected(
        docs,
        classify(docs, read_table(spark, sf_dir, "labels")).filter("predicted = 0"),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans (keeping the first), update ``n_chars``, and drop documents that lose all words."""
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    column_exprs = {name: f"carried.{quoted(name)}" for name in passthrough_cols}
    column_exprs |= {
        "doc_id": "doc_id",
        "text": "text",
        "n_chars": "if(n_removed > 0, length(text), carried.n_chars)",
    }
    return (
        remove_repeated_lines(docs.filter("doc_id IS NOT NULL"), carry=passthrough_cols)
        .filter(f"n_removed = 0 OR text RLIKE {WORD_PATTERN}")
        .selectExpr(
            *(f"{column_exprs[name]} AS {quoted(name)}" for name in docs.columns)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the smallest ``doc_id`` in each SimHash cluster."""
    return _exclude_rejected(
        docs,
        find_near_duplicates(docs, shingle_words=3, max_distance=3).filter(
            "doc_id != component_id"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _exclude_rejected(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 and return document pieces keyed by ``slot`` and ``slot_offset``."""
    return with_piece_text(docs, mix_sources(docs, cyclic_weights(docs)).pieces)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    return docs
