"""Mixing sources to target weights on a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The van der Corput
sequence, mapped through the sources' cumulative weights, assigns a source to each slot of the mix, so that every
contiguous range of slots approximates the target proportions. A source's n-th slot gets its n-th shuffled block.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shiftbill.frames import materialize_as_table
from shiftbill.functions.sql import columns, alias_exprs, over
from shiftbill.llm.texts import (
    WORD_PATTERN,
    flatten_bytes,
    split_batches,
    split_words,
    unnest,
    select_texts,
)
from shiftbill.operators.ordered import aggregate_preceding_rows
from shiftbill.session import get_cpu_partition_count

# Null-safe join key, so that documents with a null source form a source of their own.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"
# A prime larger than any block count, so that modular multiplication by it permutes the block indices.
_PRIME = 2**61 - 1
_CELLS_PER_BIN = 256


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    Attributes:
        documents: Per document: ``doc_id``, ``source``, its ``size`` in words, its source's ``source_size`` and
            ``target``, the number of words ``taken`` including repeats, and the ``first_slot`` it appears in.
        pieces: Per document slice: ``n_words`` words of ``doc_id`` starting at ``first_word``, placed at word
            ``slot_offset`` of output block ``slot``, in the given ``epoch`` of its ``source``. Indices are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame


def _sum_preceding_sources(
    sources: DataFrame, value_expr: str, output_col: str
) -> DataFrame:
    """Add an exclusive prefix sum over sources in code point order, nulls last. They may not fit in one task."""
    with_keys = sources.withColumns(columns(everything="0", nameless="source IS NULL"))
    prefix_sums = aggregate_preceding_rows(
        with_keys, ["everything"], ["nameless", "source"], "sum", value_expr, output_col
    )
    return prefix_sums.drop("everything", "nameless")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    indexed_sources = _sum_preceding_sources(
        docs.select("source").distinct(), "1", "number"
    )
    weight_literals = ", ".join(f"{weight}D" for weight in cycle)
    return indexed_sources.selectExpr(
        "source", f"array({weight_literals})[int(number % {len(cycle)})] AS weight"
    )


def compute_source_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add each source's ``target`` word count, allocating ``fraction`` times the total word count by ``weight``.

    Targets are capped at ``max_epochs`` times the ``source_size``. The excess is redistributed among the other
    sources by weight until none exceeds its cap. If all are capped, the mix is smaller than requested.
    """
    cap = f"source_size * {max_epochs}D"
    words_per_weight = 0.0
    while True:
        is_capped = f"{cap} <= weight * {words_per_weight}D"
        remaining_words = f"sum(source_size) * {fraction}D - sum(if({is_capped}, source_size, 0)) * {max_epochs}D"
        # Decimal sums are independent of row order, which keeps the targets deterministic.
        uncapped_weight = (
            f"double(sum(if({is_capped}, 0, cast(weight AS decimal(28, 14)))))"
        )
        next_words_per_weight = sources.selectExpr(
            f"try_divide({remaining_words}, {uncapped_weight})"
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumns(
                columns(target=f"least({cap}, weight * {words_per_weight}D)")
            )
        words_per_weight = next_words_per_weight


def _count_earlier_points_below(bound: str, bits: int) -> str:
    """Build SQL counting the van der Corput points before ``point`` that are below ``bound`` (units of ``2 ** -bits``).

    Each set bit of a point corresponds to an evenly spaced lattice of earlier points: those with the same lower
    bits and this bit unset. Counting by lattice ranks the slots without a sort, regardless of source size.
    """
    lattice_counts = (
        f"bit_get(point, {bit}) * shiftright({bound} - point % {1 << bit}L + {(2 << bit) - 1}L, {bit + 1})"
        for bit in range(bits)
    )
    return f"({' + '.join(lattice_counts)})"


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Return ``n_blocks`` rows per source, each with its ``slot`` in the mix and its ``rank`` within the source.

    Each source is assigned a contiguous range of cells, one per block. The first ``2 ** bits`` points hit every cell
    once, and points beyond the last range are filtered out, so each source gets exactly ``n_blocks`` slots.
    """
    spark = sources.sparkSession
    total_blocks = sources.selectExpr("coalesce(sum(n_blocks), 0)").first()[0]
    bits = max(total_blocks - 1, 1).bit_length()
    bit_reversed_id = " + ".join(
        f"bit_get(id, {bit}) * {1 << (bits - 1 - bit)}L" for bit in range(bits)
    )
    points = (
        spark.range(0, 1 << bits, numPartitions=get_cpu_partition_count(spark))
        .selectExpr(f"{bit_reversed_id} AS point")
        .filter(f"point < {total_blocks}")
        .withColumns(columns(bin=f"point DIV {_CELLS_PER_BIN}"))
    )
    source_ranges = (
        _sum_preceding_sources(sources.filter("n_blocks > 0"), "n_blocks", "low")
        .withColumns(columns(high="low + n_blocks"))
        .withColumns(
            columns(
                bin=f"explode(sequence(low DIV {_CELLS_PER_BIN}, (high - 1) DIV {_CELLS_PER_BIN}))"
            )
        )
    )
    return (
        points.join(source_ranges, "bin")
        .filter("point >= low AND point < high")
        .selectExpr(
            *sources.columns,
            f"{_count_earlier_points_below(f'{total_blocks}L', bits)} AS slot",
            f"{_count_earlier_points_below('high', bits)} - {_count_earlier_points_below('low', bits)} AS rank",
        )
    )


def _split_into_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's ``quota`` of words into blocks, reshuffling the documents for every epoch."""
    doc_epochs = (
        doc_sizes.filter("size > 0")
        .join(sources.filter("quota > 0"), "source_key")
        .withColumns(columns(epoch="explode(sequence(0, (quota - 1) DIV source_size))"))
        .selectExpr(
            "source_key",
            "doc_id",
            "size",
            "quota",
            "epoch",
            f"xxhash64(doc_id, epoch, {seed}) AS draw",
        )
    )
    start = f"greatest(block * {block_words}, low)"
    end = f"least((block + 1) * {block_words}, high)"
    return (
        aggregate_preceding_rows(
            doc_epochs,
            ["source_key"],
            ["epoch", "draw", "doc_id"],
            "sum",
            "size",
            "low",
        )
        .filter("low < quota")
        .withColumns(columns(high="least(low + size, quota)"))
        .withColumns(
            columns(
                block=f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words}))"
            )
        )
        .select(
            "source_key",
            "block",
            "doc_id",
            "epoch",
            *alias_exprs(
                slot_offset=f"{start} % {block_words}",
                first_word=f"{start} - low",
                n_words=f"{end} - {start}",
            ),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus size using each ``source``'s ``weight``, without shuffling text.

    Each source contributes its target (see ``compute_source_targets``) rounded to a whole word, so its last block
    and last document may be partial. A document is repeated only after a full epoch over its source.

    A null source is treated like any other. Sources without a positive weight contribute nothing. Null and empty
    texts have size 0. Rows with a null ``doc_id`` cannot be scheduled and are dropped. The rest are deduplicated by
    ``doc_id``, keeping the longest. The mix is deterministic for a given ``seed``.
    Input texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if fraction < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share cannot be negative, and max_epochs and block_words must be at least 1"
        )
    doc_sizes = materialize_as_table(
        docs.filter("doc_id IS NOT NULL")
        .selectExpr(
            "bigint(doc_id) AS doc_id",
            "source",
            f"bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0)) AS size",
        )
        .groupBy("doc_id")
        .agg(*alias_exprs(longest="max(struct(size, source))"))
        .select("doc_id", "longest.*")
        .selectExpr("*", _SOURCE_KEY),
        "document-sizes",
    )
    source_weights = (
        weights.selectExpr(_SOURCE_KEY, "weight")
        .groupBy("source_key")
        .agg(*alias_exprs(weight="max(weight)"))
    )
    weighted_sources = materialize_as_table(
        doc_sizes.groupBy("source_key", "source")
        .agg(*alias_exprs(source_size="sum(size)"))
        .join(source_weights, "source_key", "left")
        .withColumns(columns(weight="greatest(double(weight), 0D)")),
        "source-sizes",
    )
    sources = (
        compute_source_targets(weighted_sources, fraction, max_epochs)
        .withColumns(columns(quota="bigint(round(target))"))
        .withColumns(columns(n_blocks=f"(quota + {block_words - 1}) DIV {block_words}"))
    )
    permuted_rank = f"pmod(cast(rank AS decimal(17, 0)) * {_PRIME}BD + xxhash64(source_key, {seed}), n_blocks)"
    slots = schedule_blocks(sources).selectExpr(
        "source_key", f"bigint({permuted_rank}) AS block", "slot", "source"
    )
    pieces = slots.join(
        _split_into_blocks(doc_sizes, sources, block_words, seed),
        ["source_key", "block"],
    ).drop("source_key", "block")
    doc_usage = pieces.groupBy("doc_id").agg(
        *alias_exprs(taken="sum(n_words)", first_slot="min(slot)")
    )
    documents = (
        doc_sizes.join(sources.drop("source"), "source_key")
        .join(doc_usage, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "first_slot",
        )
    )
    return MixPlan(documents, pieces)


def with_piece_text(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add each piece's ``text``, preserving whitespace. Sort by ``slot`` and ``slot_offset`` to get the mix order."""

    def extract_piece_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, starts, counts = unnest(batch["pieces"], "first_word", "n_words")
            texts = split_words(*flatten_bytes(batch["text"])).passages(
                rows, starts, starts + counts
            )
            yield pa.RecordBatch.from_struct_array(
                batch["pieces"].flatten()
            ).append_column("text", texts)

    pieces_by_doc = pieces.groupBy("doc_id").agg(
        *alias_exprs(pieces=f"collect_list(struct({', '.join(pieces.columns)}))")
    )
    longest_first = over(
        ["doc_id"],
        f"if(copies > 1, regexp_count(string(text), {WORD_PATTERN}), 0) DESC, text",
    )
    return (
        select_texts(docs, "binary")
        .join(pieces_by_doc, "doc_id")
        .withColumns(columns(copies="count(*) OVER (PARTITION BY doc_id)"))
        .withColumns(columns(copy=f"row_number() {longest_first}"))
        .filter("copy = 1")
        .select("text", "pieces")
        .mapInArrow(
            extract_piece_texts,
            ", ".join(
                f"{name} {dtype}"
                for name, dtype in [*pieces.dtypes, ("text", "binary")]
            ),
        )
        .withColumns(columns(text="string(text)"))
    )
