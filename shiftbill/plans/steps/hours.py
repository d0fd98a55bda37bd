"""Steps from clock records to weekly hours, at daily grain. The final totals match the weekly hours sheet."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.operators import hours
from shiftbill.plans.books import Books


def split_weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each East timesheet row into regular and overtime hours at the weekly limit."""
    split_hours = hours.split_weekly_overtime(
        Books(spark, data_dir).table("east_timesheets")
    )
    return split_hours.selectExpr("source_row", *hours.HOUR_TOTALS)


def daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hours per worker and date."""
    return hours.daily_hours(Books(spark, data_dir).records)


def pivot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hours to one row per worker and week, with a column per day."""
    return hours.pivot_days(Books(spark, data_dir).records).drop(*hours.DAY_MILLIONTHS)


def consecutive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each worker's days within their streak of consecutive days worked."""
    return hours.consecutive_days(daily_hours(spark, data_dir))


def split_daily_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each worker's days into regular and overtime hours at the daily limit, before the seventh-day rule."""
    return hours.split_daily_overtime(daily_hours(spark, data_dir))


def seventh_day_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seventh-day rule to each worker's daily regular and overtime hours."""
    return hours.seventh_day_overtime(
        hours.split_daily_overtime(consecutive_days(spark, data_dir))
    )


def weekly_split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum total, regular and overtime hours per worker and week, before applying the weekly limit."""
    return hours.period_totals(seventh_day_overtime(spark, data_dir))


def weekly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's weekly total, including days with negative hours."""
    return weekly_split_totals(spark, data_dir).drop("reg_hours", "ot_hours")


def drop_zero_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable weekly totals, dropping only those that are exactly 0."""
    return hours.drop_zero_weeks(weekly_total(spark, data_dir))


def cap_weekly_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each worker's regular hours at the weekly limit and move the excess to overtime."""
    return hours.cap_weekly_regular(weekly_split_totals(spark, data_dir))
