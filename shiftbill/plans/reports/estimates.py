"""Approximate aggregations using sketches: each task shuffles a bounded-size summary instead of its rows."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.functions.sql import alias_exprs
from shiftbill.plans.books import Books

# Exact up to 2^14 workers, with about 0.8% relative error above that, regardless of row order.
_HEADCOUNT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# The count error is at most 3.5 / _BADGES_TRACKED of the site's record count.
_BADGES_TRACKED = 4000


def estimate_headcount(combined_hours: DataFrame) -> DataFrame:
    """Estimate distinct workers per building and week, then merge the sketches for the higher grouping levels."""
    group_cols = ("bill_type", "building", "week_start")
    sketch_expr = (
        f"theta_sketch_agg(xxhash64(employee_no, name_key), {_HEADCOUNT_PRECISION})"
    )
    return (
        combined_hours.filter(
            "weekly_total > 0 AND building IS NOT NULL AND name_key IS NOT NULL"
        )
        .groupBy(*group_cols)
        .agg(*alias_exprs(hours_rows="count(*)", workers=sketch_expr))
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            *alias_exprs(
                level="CASE grouping_id() WHEN 0 THEN 'week' WHEN 1 THEN 'building' ELSE 'bill_type' END",
                hours_rows="sum(hours_rows)",
                approx_workers=f"theta_sketch_estimate(theta_union_agg(workers, {_HEADCOUNT_PRECISION}))",
            )
        )
        .selectExpr("level", *group_cols, "hours_rows", "approx_workers")
    )


def approx_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct worker counts per building and week, per building and per bill type."""
    return estimate_headcount(Books(spark, data_dir).combined_hours())


def estimate_hours_quantiles(combined_hours: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of weekly hours per bill type and agency."""
    return (
        combined_hours.filter("weekly_total IS NOT NULL")
        .groupBy("bill_type", "agency")
        .agg(
            *alias_exprs(
                hours_rows="count(*)",
                cuts=f"percentile_approx(weekly_total, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
                max_hours="max(weekly_total)",
            )
        )
        .selectExpr(
            "bill_type",
            "agency",
            "hours_rows",
            "cuts[0] AS p50",
            "cuts[1] AS p90",
            "cuts[2] AS p99",
            "max_hours",
        )
    )


def approx_weekly_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of weekly hours for each agency's workers."""
    return estimate_hours_quantiles(Books(spark, data_dir).combined_hours())


def estimate_busiest_badges(attendance: DataFrame) -> DataFrame:
    """Return every badge with at least 1% of a site's records, and none with under 0.5%.

    The threshold is the midpoint of the two, leaving a margin larger than the frequent-items sketch's error bound.
    """
    return (
        attendance.filter("warehouse_no IS NOT NULL AND employee_no IS NOT NULL")
        .groupBy("warehouse_no")
        .agg(
            *alias_exprs(
                site_records="count(*)",
                busiest=f"approx_top_k(employee_no, 200, {_BADGES_TRACKED})",
            )
        )
        .selectExpr(
            "warehouse_no",
            "site_records",
            "inline(busiest) AS (employee_no, approx_records)",
        )
        .filter("approx_records >= 0.0075 * site_records")
        .selectExpr("warehouse_no", "employee_no", "site_records", "approx_records")
    )


def approx_busiest_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badges with an unusually high share of a site's clock records, which may indicate sharing or misuse."""
    return estimate_busiest_badges(Books(spark, data_dir).table("west_attendance"))
