"""Cleaned clock records and the daily and weekly hours tables."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.operators import hours
from shiftbill.operators.records import WORKER_KEY
from shiftbill.plans.bills.ledger import BY_TYPE_AND_WEEK
from shiftbill.plans.books import BILL_TYPES, Books
from shiftbill.session import run_concurrently, new_scratch_path
from shiftbill.sources.batches import write_run_output
from shiftbill.sources.tables import overwrite_week_partitions


def quarantine_dropped_records(books: Books, output_dir: str) -> DataFrame:
    """Write this run's ``west_dropped_records`` and return them."""
    return write_run_output(books.dropped_records, f"{output_dir}/west_dropped_records")


def west_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clock records excluded from West bills, each with its rejection reason."""
    return quarantine_dropped_records(
        Books(spark, data_dir), new_scratch_path(spark, "dropped-records")
    )


def publish_clean_records(books: Books, output_dir: str) -> DataFrame:
    """Write ``west_clean_records`` partitioned by week, quarantine dropped records, and return the clean table."""
    return run_concurrently(
        books.spark,
        lambda: overwrite_week_partitions(
            books.records, f"{output_dir}/west_clean_records", books.weeks("west")
        ),
        lambda: quarantine_dropped_records(books, output_dir),
    )[0]


def west_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete clock records with their date, week, building and lowercased names."""
    return publish_clean_records(
        Books(spark, data_dir), new_scratch_path(spark, "clean-records")
    )


def west_daily_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's daily hours, streak day and regular/overtime split, before the weekly limit applies."""
    return hours.daily_overtime(Books(spark, data_dir).records).selectExpr(
        "week_start",
        "work_date",
        *WORKER_KEY,
        "day_hours",
        "streak_day",
        "reg_hours",
        "ot_hours",
    )


def west_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per worker and week, with seven day columns and total, regular and overtime hours."""
    return Books(spark, data_dir).hours("west")


def west_file_period_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours with each attendance file as one pay period, to reproduce bills generated per file."""
    return hours.compute_hours_per_file(
        Books(spark, data_dir).records
    ).withColumnRenamed("weekly_total", "period_total")


def publish_combined_hours(books: Books, output_dir: str) -> DataFrame:
    """Write ``weekly_hours`` partitioned by bill type and week, and return it."""
    hours_df = books.combined_hours().hint("rebalance", *BY_TYPE_AND_WEEK)
    return overwrite_week_partitions(
        hours_df,
        f"{output_dir}/weekly_hours",
        books.weeks(*BILL_TYPES),
        BY_TYPE_AND_WEEK,
    )


def combined_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpriced weekly hours of all three sources, each split by its own overtime rule."""
    return publish_combined_hours(
        Books(spark, data_dir), new_scratch_path(spark, "weekly-hours")
    )
