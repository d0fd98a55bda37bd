"""Identify typical weekly work patterns by k-means clustering on the hours worked each day of the week."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbill.errors import NotConvergedError
from shiftbill.frames import materialize
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.operators.records import WORKER_WEEK_KEY
from shiftbill.plans.books import Books
from shiftbill.policy import DAY_COLUMNS
from shiftbill.session import new_scratch_path, get_cpu_partition_count
from shiftbill.sources.batches import write_batch


def _with_feature_vector(df: DataFrame) -> DataFrame:
    hours_array = F.expr(f"array({', '.join(f'double({day})' for day in DAY_COLUMNS)})")
    return df.withColumn("point", array_to_vector(hours_array))


def assign_patterns(
    weekly_hours: DataFrame,
    num_clusters: int = 8,
    seed: int = 7,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit k-means and assign each worker-week the ``pattern_no`` of its nearest centroid.

    Raises:
        NotConvergedError: If training reaches ``max_iterations``.
    """
    worker_weeks = materialize(weekly_hours.selectExpr(*WORKER_WEEK_KEY, *DAY_COLUMNS))
    if worker_weeks.isEmpty():
        return worker_weeks.withColumns(columns(pattern_no="cast(NULL AS int)"))
    # Seeded initialization depends on partitioning and row order, so repartition and sort for reproducibility.
    train_df = (
        worker_weeks.groupBy(*DAY_COLUMNS)
        .agg(*alias_exprs(weight="double(count(*))"))
        .repartition(get_cpu_partition_count(weekly_hours.sparkSession), *DAY_COLUMNS)
        .sortWithinPartitions(*DAY_COLUMNS)
    )
    col_params = {
        "featuresCol": "point",
        "weightCol": "weight",
        "predictionCol": "pattern_no",
    }
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=max_iterations, tol=0.02, **col_params
    ).fit(_with_feature_vector(train_df))
    if model.summary.numIter >= max_iterations:
        raise NotConvergedError(
            f"the work patterns have not settled after {max_iterations} iterations"
        )
    return model.transform(_with_feature_vector(worker_weeks)).drop("point")


def describe_patterns(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid (mean hours for each day of the week)."""
    centroid_exprs = {day: f"double(avg({day}))" for day in DAY_COLUMNS}
    return assignments.groupBy("pattern_no").agg(
        *alias_exprs(worker_weeks="count(*)", **centroid_exprs)
    )


def discover_patterns(
    books: Books, output_dir: str, num_clusters: int = 8
) -> DataFrame:
    """Assign every West worker-week to a cluster and write this run's cluster summary to ``work_patterns``."""
    assignments = assign_patterns(books.hours("west"), num_clusters)
    write_batch(describe_patterns(assignments), f"{output_dir}/work_patterns")
    return assignments


def work_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster West worker-weeks into eight work patterns and return the assignments."""
    return discover_patterns(
        Books(spark, data_dir), new_scratch_path(spark, "work-patterns")
    )
