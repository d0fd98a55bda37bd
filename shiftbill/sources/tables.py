"""Read schema-validated inputs and write tables partitioned by week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftbill.functions.sql import columns, quoted
from shiftbill.schemas import enforce_schema
from shiftbill.sources.paths import glob

# Salt buckets: Spark cannot split one task's shuffle output for a key, and a whole input file may be a single week.
_SPLITS_PER_WEEK = 8


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, a Parquet file or directory named ``<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` and validate its columns and types."""
    return enforce_schema(spark.read.parquet(table_path(folder, name)), name)


def _files_by_partition(
    scope_df: DataFrame, path: str, partition_by: Sequence[str]
) -> dict[str, list[str]]:
    spark = scope_df.sparkSession
    if not glob(spark, path, f"{partition_by[0]}=*"):
        return {}
    path_segments = ", ".join(
        f"concat('{column}=', {column})" for column in partition_by
    )
    partitions = (
        scope_df.dropna(subset=list(partition_by))
        .selectExpr(f"concat_ws('/', {path_segments})")
        .distinct()
        .collect()
    )
    return {
        f"{path}/{name}": glob(spark, f"{path}/{name}", "part-*")
        for (name,) in partitions
    }


def _rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Salt and rebalance rows to Spark's advisory partition size, regardless of week or uncompressed input size."""
    salt_expr = (
        f"pmod(xxhash64({', '.join(map(quoted, df.columns))}), {_SPLITS_PER_WEEK})"
    )
    return (
        df.withColumns(columns(_share=salt_expr))
        .hint("rebalance", *partition_by, "_share")
        .drop("_share")
    )


def overwrite_week_partitions(
    df: DataFrame,
    path: str,
    scope_df: DataFrame,
    partition_by: Sequence[str] = ("week_start",),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite this run's partitions (``scope_df``) with ``df``, preserve all others, and return the full table.

    Spark stages the new files and commits them only after every task succeeds. Dynamic partition overwrite skips
    partitions that receive no rows, such as a week corrected to zero, so those are explicitly rewritten as empty.

    Each task sorts everything it writes, so rows are rebalanced first. If ``order_by`` is set, ``df`` is expected
    to be range-partitioned in that order, as it is after row numbering, and its partitioning is preserved.
    """
    spark = df.sparkSession
    existing_files = _files_by_partition(scope_df, path, partition_by)
    partitioned_df = df if order_by else _rebalance_partitions(df, partition_by)
    (
        partitioned_df.sortWithinPartitions(*partition_by, *order_by)
        .write.partitionBy(*partition_by)
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite")
    )
    for partition_path, files in existing_files.items():
        if files and files == glob(spark, partition_path, "part-*"):
            df.drop(*partition_by).limit(0).write.parquet(
                partition_path, mode="overwrite"
            )
    return (
        spark.read.schema(df.schema).parquet(path).selectExpr(*map(quoted, df.columns))
    )
