"""Helpers for reading streaming inputs, starting checkpointed queries and replaying tables as streams."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shiftbill.plans.books import Books
from shiftbill.schemas import INPUT_SCHEMAS, to_ddl
from shiftbill.session import new_scratch_path, get_cpu_partition_count
from shiftbill.sources.tables import table_path

Trigger = Mapping[str, Any]
StreamJob = Callable[[Books, str], list[StreamingQuery]]

# Process all available data, then stop. To keep a job running, use e.g. {"processingTime": "1 minute"}.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# State is never evicted, so store it on disk instead of the heap. Existing session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, input_path: str, name: str, bytes_per_batch: int = 16 << 30
) -> DataFrame:
    """Stream Parquet files from ``input_path`` using the declared schema of the input ``name``.

    Each micro-batch contains whole files totaling at most ``bytes_per_batch``, or a single larger file.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name])).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # Spark can only stream a single file through a glob, so write the last path component as a glob pattern.
    parent, separator, basename = input_path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming settings. Queries copy the session config at startup, so it is safe to restore."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    spark.conf.set("spark.sql.shuffle.partitions", get_cpu_partition_count(spark))
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    output_dir: str,
    name: str,
    trigger: Trigger,
) -> StreamingQuery:
    with _stream_settings(stream_df.sparkSession):
        return (
            writer.option("checkpointLocation", f"{output_dir}/progress/{name}")
            .trigger(**trigger)
            .start()
        )


def start_append_query(
    stream_df: DataFrame, output_dir: str, name: str, trigger: Trigger
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``name``."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/{name}"
    )
    return _start_query(stream_df, writer, output_dir, name, trigger)


def start_update_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows. A restart may redeliver the last batch."""
    return _start_query(
        stream_df,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        name,
        trigger,
    )


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit the first row for each key, retaining keys in state indefinitely.

    A streaming ``dropDuplicates`` shuffles every row, so all duplicates of a record would go to one task.
    Deduplicating each Arrow batch before the shuffle sends that task only one copy in several thousand.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.Table.from_batches(
                [batch.select(key_cols)]
            ).append_column("_place", [np.arange(len(batch))])
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_place", "min")])
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def await_all_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def replay(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    *input_names: str,
    **streams: DataFrame,
) -> str:
    """Run a streaming job to completion over bounded inputs and return its new output directory.

    Each table in ``input_names`` is streamed directly from ``data_dir`` unless ``streams`` overrides it.
    """
    books = Books(spark, data_dir)
    output_dir = new_scratch_path(spark, "replay")
    default_streams = {
        name: read_stream(spark, table_path(data_dir, name), name)
        for name in books.tables(*input_names)
    }
    await_all_queries(job(books.using(**default_streams | streams), output_dir))
    return output_dir
