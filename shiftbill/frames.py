"""Generic DataFrame helpers for unions, materialization and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from shiftbill.session import new_scratch_path, setting, get_shared_dir


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result is reused and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a compressed Parquet table and read it back, so that Spark knows its size.

    Use this instead of ``materialize`` for the large stages of a long job. Shuffle files are not needed once the
    table is written, so Spark is configured to clean them up immediately. Peak shuffle disk usage is then that of
    the largest stage rather than the sum of all stages.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, max_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    """Materialize a join input and hint a broadcast join if it fits in ``max_bytes``, otherwise a sort-merge join.

    Spark cannot predict that an aggregate of a large table will be small, and would start shuffling the other side.
    """
    rows = materialize(rows)
    size_bytes = rows.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return rows.hint("broadcast" if size_bytes <= max_bytes else "merge")


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to an aggregate grouped by that key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. The rebalance
    hint forces that shuffle; without it, Spark would reuse the aggregate's partitioning.
    """
    return rows.join(summary.hint("rebalance"), list(key), how)
