"""Parquet tables that are updated incrementally in batches.

Each write goes to a new ``batch=<n>/attempt=<k>`` directory and is committed only once Spark writes its
``_SUCCESS`` marker. Rewriting a batch creates a new attempt that supersedes the previous one. As a result, a job
can stop at any point and safely retry its last batch, write cost scales with the number of changed rows, and
no files are ever deleted. Each table supports only one writer at a time.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbill.frames import broadcast_if_small
from shiftbill.functions.sql import columns
from shiftbill.schemas import to_ddl
from shiftbill.sources.paths import glob

_ATTEMPT_PATH_PATTERN = re.compile(r".*/batch=(\d+)/attempt=(\d+)")


def _list_attempts(
    spark: SparkSession, path: str, pattern: str
) -> list[tuple[int, int]]:
    matches = (
        _ATTEMPT_PATH_PATTERN.match(attempt_path)
        for attempt_path in glob(spark, path, pattern)
    )
    return sorted((int(match[1]), int(match[2])) for match in matches)


def list_committed_batches(
    spark: SparkSession, path: str, among: Iterable[int] | None = None
) -> dict[int, str]:
    """Map each batch ID to its latest committed attempt's directory, listing only the IDs in ``among`` if given."""
    patterns = ",".join(
        f"batch={batch}/attempt=*" for batch in (["*"] if among is None else among)
    )
    attempts = (
        _list_attempts(spark, path, f"{{{patterns}}}/_SUCCESS") if patterns else []
    )
    return {
        batch: f"{path}/batch={batch}/attempt={attempt}" for batch, attempt in attempts
    }


def next_batch(spark: SparkSession, path: str) -> int:
    """Return the last committed batch ID plus one, or 0 for a new table."""
    return max(list_committed_batches(spark, path), default=-1) + 1


def write_batch(
    rows: DataFrame,
    path: str,
    batch: int | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``rows`` as the given batch (the next one by default) and return the output directory."""
    spark = rows.sparkSession
    batch = next_batch(spark, path) if batch is None else batch
    attempt = (
        max(
            (
                number
                for _, number in _list_attempts(spark, path, f"batch={batch}/attempt=*")
            ),
            default=0,
        )
        + 1
    )
    attempt_dir = f"{path}/batch={batch}/attempt={attempt}"
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(attempt_dir, partitionBy=list(partition_by))
    return attempt_dir


def write_run_output(rows: DataFrame, path: str) -> DataFrame:
    """Append a run's results or quarantined rows as a new batch and return the written rows."""
    return rows.sparkSession.read.schema(rows.schema).parquet(write_batch(rows, path))


def read_latest_run(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest batch written by ``write_run_output``."""
    batches = list_committed_batches(spark, path)
    if not batches:
        raise FileNotFoundError(f"no run has finished writing {path}")
    return spark.read.parquet(batches[max(batches)])


def collect_partition_values(rows: DataFrame, partition_column: str) -> list[str]:
    """Collect the distinct partition values as strings. These are weeks or layouts, so cardinality stays low."""
    return sorted(
        value
        for (value,) in rows.selectExpr(f"string({partition_column})")
        .distinct()
        .collect()
    )


class AppendTable:
    """An append-only table with exactly-once batch writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def next_batch(self) -> int:
        """Return the next batch ID."""
        return next_batch(self.spark, self.path)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Select the table's columns from ``rows`` and append them as one batch."""
        rebalanced_df = rows.selectExpr(*self.schema).hint(
            "rebalance", *self.partition_by
        )
        write_batch(rebalanced_df, self.path, batch, self.partition_by)

    def history(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the batches from ``since`` (inclusive) to ``before`` (exclusive), with a ``batch`` column."""
        schema = {**self.schema, "batch": "bigint"}
        committed = list_committed_batches(
            self.spark, self.path, None if before is None else range(since, before)
        )
        batch_dirs = [
            batch_dir for batch, batch_dir in committed.items() if batch >= since
        ]
        if not batch_dirs:
            null_columns = ", ".join(
                f"cast(NULL AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*batch_dirs).selectExpr(*schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        return self.history(before).drop("batch")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of inserts, updates and deletes.

    Batches store only changes, and reads return the latest version of each key. Partition columns must be part
    of the key, and filtering on them prunes all other partitions. A full snapshot is written before every
    ``snapshot_every``-th batch, so reads and file listings only go back to the most recent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Mapping[str, str],
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = 100,
    ) -> None:
        self.schema = schema
        self.key = key
        self.snapshot_every = snapshot_every
        self.changes = AppendTable(
            spark, f"{path}/changes", {**schema, "deleted": "boolean"}, partition_by
        )
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema, partition_by)

    def next_batch(self) -> int:
        """Return the next batch ID. IDs are contiguous, so it can be found by binary search."""
        upper_bound = 1
        while self._has_batch(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda batch: not self._has_batch(batch),
        )

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda versions: versions,
    ) -> DataFrame:
        """Read the table's current state, or its state before the given batch.

        ``narrow`` filters rows before the shuffle. If it keeps a version of a key, it must keep all later versions.
        """
        before = self.next_batch() if before is None else before
        snapshot_ids = range(
            before - before % self.snapshot_every, 0, -self.snapshot_every
        )
        since = next(
            (
                i
                for i in snapshot_ids
                if list_committed_batches(
                    self._snapshots.spark, self._snapshots.path, [i]
                )
            ),
            0,
        )
        versions = self.changes.history(before, since)
        if since:
            snapshot = self._snapshots.history(since + 1, since)
            versions = versions.unionByName(
                snapshot.withColumns(columns(batch="batch - 1", deleted="false"))
            )
        return (
            narrow(versions)
            .withColumns(
                columns(_latest=f"max(batch) OVER (PARTITION BY {', '.join(self.key)})")
            )
            .filter("batch = _latest AND NOT deleted")
            .selectExpr(*self.schema)
        )

    def matching(
        self, rows: DataFrame, on: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Semi-join the table with ``rows`` using ``on``, a subset of the key columns.

        Only the partitions present in ``rows`` are read. If ``rows`` is small, unmatched rows are not shuffled.
        """
        keys = broadcast_if_small(rows.select(*on))
        matched_df = self.read(
            before, lambda versions: versions.join(keys, list(on), "semi")
        )
        for column in self.changes.partition_by:
            matched_df = matched_df.filter(
                F.col(column).isin(collect_partition_values(rows, column))
            )
        return matched_df

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        self._apply(rows.withColumns(columns(deleted="false")), batch)

    def merge(
        self, old_df: DataFrame, new_df: DataFrame, batch: int | None = None
    ) -> None:
        """Replace ``old_df``, a subset of the table's rows, with ``new_df``, writing only the differences."""
        key_expr = f"struct({', '.join(self.key)}) AS key"
        row_expr = f"struct({', '.join(self.schema)})"
        changes = (
            old_df.selectExpr(key_expr, f"{row_expr} AS old")
            .join(new_df.selectExpr(key_expr, f"{row_expr} AS new"), "key", "full")
            .filter("NOT old <=> new")
            .selectExpr("coalesce(new, old) AS row", "new IS NULL AS deleted")
        )
        self._apply(changes.selectExpr("row.*", "deleted"), batch)

    def _has_batch(self, batch: int) -> bool:
        return bool(
            list_committed_batches(self.changes.spark, self.changes.path, [batch])
        )

    def _apply(self, changes: DataFrame, batch: int | None) -> None:
        batch = self.next_batch() if batch is None else batch
        if batch and not self._has_batch(batch - 1):
            raise ValueError(f"batch {batch} would leave a gap in {self.changes.path}")
        if batch and batch % self.snapshot_every == 0:
            self._snapshots.append(self.read(before=batch), batch)
        self.changes.append(changes, batch)
