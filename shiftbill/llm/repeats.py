"""Helpers for finding duplicate occurrences and merging the ranges they cover."""

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftbill.frames import materialize_as_table
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.llm.arrays import changes, run_bounds, mix64
from shiftbill.llm.texts import slice_bytes
from shiftbill.session import get_cpu_partition_count

RANGE_SCHEMA = "doc_id bigint, start bigint, end bigint"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_PACK_BATCH_ROWS = 1 << 18
_BUCKETS_PER_TASK = 16

Batches = Iterator[pa.RecordBatch]


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= _PACK_BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sort_and_flag_duplicates(records: np.ndarray, key: str) -> np.ndarray:
    """Sort ``records`` by ``key`` and flag every record whose key is duplicated."""
    records = records.take(np.argsort(records[key]))
    matches_previous = ~changes(records[key])
    records["has_company"] |= matches_previous | np.roll(matches_previous, -1)
    return records


def find_duplicate_key_rows(
    texts: DataFrame,
    emit: Callable[[Batches], Batches],
    fields: dict[str, type],
    key: str,
) -> DataFrame:
    """Map ``texts`` to rows of integer ``fields`` with ``emit`` and return those whose ``key`` is duplicated.

    Use this as a prefilter for ``find_later_occurrences`` when most keys are unique. The rows are tiny, so they are
    packed by hash bucket for the shuffle. To limit skew, only one row per key in each batch goes to that key's bucket;
    the rest are salted across buckets.
    """
    record_dtype = np.dtype([*fields.items(), ("has_company", bool)])
    n_buckets = _BUCKETS_PER_TASK * get_cpu_partition_count(texts.sparkSession)

    def pack_by_bucket(batches: Batches) -> Batches:
        for rows in _buffer_batches(emit(batches)):
            records = np.zeros(len(rows), record_dtype)
            for name in fields:
                records[name] = rows[name].to_numpy()
            records = _sort_and_flag_duplicates(records, key)
            shuffle_keys = np.where(
                changes(records[key]), records[key], records[key] ^ zlib.crc32(records)
            )
            buckets = (mix64(shuffle_keys.view(np.uint64)) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            firsts, lasts = run_bounds(changes(buckets[order]))
            packed = slice_bytes(
                records.take(order),
                firsts * record_dtype.itemsize,
                (lasts + 1) * record_dtype.itemsize,
            )
            yield pa.record_batch(
                {"bucket": buckets[order[firsts]].astype(np.int64), "records": packed}
            )

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        records = _sort_and_flag_duplicates(
            np.frombuffer(b"".join(bucket["records"].to_pylist()), record_dtype), key
        )
        return pa.table(
            {
                name: records[name][records["has_company"]].astype(np.int64)
                for name in fields
            }
        )

    # Sort first so that a retried task assigns its rows to the same buckets.
    buckets = texts.sortWithinPartitions(texts.columns).mapInArrow(
        pack_by_bucket, "bucket bigint, records binary"
    )
    schema = ", ".join(f"{name} bigint" for name in fields)
    return materialize_as_table(
        buckets.groupBy("bucket").applyInArrow(select_duplicates, schema),
        "accompanied-rows",
    )


def find_later_occurrences(
    df: DataFrame, key: str, position_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose ``key`` also occurs at an earlier position, with the key's first position as ``earliest``.

    Partial aggregation reduces a hot key to one row per task before the shuffle, and Spark splits it in the skew join.
    """
    position = f"struct({', '.join(position_cols)})"
    duplicate_keys = (
        df.groupBy(key)
        .agg(*alias_exprs(earliest=f"min({position})", occurrences="count(*)"))
        .filter("occurrences > 1")
        .drop("occurrences")
    )
    return df.join(materialize_as_table(duplicate_keys, "repeated-keys"), key).filter(
        f"{position} > earliest"
    )


def merge_ranges(ranges: DataFrame, **aggregates: str) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` ranges into sorted ``spans``.

    Starts and ends are sorted independently; a span ends wherever the next start exceeds the current end.
    """
    span_starts = (
        "filter(_starts, (start, i) -> coalesce(start > get(_ends, i - 1), true))"
    )
    span_ends = "filter(_ends, (stop, i) -> coalesce(stop < get(_starts, i + 1), true))"
    spans = f"zip_with({span_starts}, {span_ends}, (start, stop) -> named_struct('start', start, 'end', stop))"
    return (
        ranges.groupBy("doc_id")
        .agg(
            *alias_exprs(
                _starts="sort_array(collect_list(start))",
                _ends="sort_array(collect_list(end))",
                **aggregates,
            )
        )
        .selectExpr("doc_id", f"cast({spans} AS {SPANS_TYPE}) AS spans", *aggregates)
    )


def with_spans(texts: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Add ``spans`` (possibly empty) and their total length, ``n_removed``, to every text.

    Spans are never broadcast: they grow with the corpus and compress too well for file size to bound their memory use.
    A shuffle hash join avoids sorting the texts.
    """
    return (
        texts.join(
            materialize_as_table(merged_spans, "spans").hint("shuffle_hash"),
            "doc_id",
            "left",
        )
        .withColumns(columns(spans=f"coalesce(spans, cast(array() AS {SPANS_TYPE}))"))
        .withColumns(
            columns(
                n_removed="aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            )
        )
    )
