"""Workforce reports: hourly staffing, cohort retention and badge identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbill.frames import join_summary, materialize
from shiftbill.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_to_timestamp,
)
from shiftbill.functions.names import name_key, name_key_from_parts
from shiftbill.functions.sql import PRECEDING_ROWS_FRAME, columns, alias_exprs, over
from shiftbill.operators.components import connected_components
from shiftbill.operators.records import PERSON_KEY, get_valid_clock_intervals
from shiftbill.plans.books import Books

SHARED_BADGE = "US000000000"


def _overlapping_periods_expr(period_seconds: int) -> str:
    """Build SQL that explodes the interval from ``start`` to ``stop`` into the start of each period it overlaps."""
    return f"explode(sequence(start - start % {period_seconds}, stop - 1, {period_seconds}))"


def staffing_by_hour(records: DataFrame) -> DataFrame:
    """Compute headcount and seconds clocked per building and clock hour, counting overlapping records once.

    Intervals are split at midnight and merged when they start in the same second, so each partition of the window
    that trims overlaps has at most one row per second of the day. Only the trimmed intervals are exploded into
    hours, after the shuffle.
    """
    person_day_cols = ("building", *PERSON_KEY, "day")
    return (
        get_valid_clock_intervals(records, SECONDS_PER_DAY)
        .withColumns(columns(day=_overlapping_periods_expr(SECONDS_PER_DAY)))
        .withColumns(
            columns(
                start="greatest(start, day)",
                stop=f"least(stop, day + {SECONDS_PER_DAY})",
            )
        )
        .groupBy(*person_day_cols, "start")
        .agg(*alias_exprs(stop="max(stop)"))
        .withColumns(
            columns(
                covered=f"coalesce(max(stop) {over(person_day_cols, 'start', PRECEDING_ROWS_FRAME)}, day)"
            )
        )
        .filter("stop > covered")
        .withColumns(columns(start="greatest(start, covered)"))
        .withColumns(columns(hour=_overlapping_periods_expr(SECONDS_PER_HOUR)))
        .groupBy("building", "hour")
        .agg(
            *alias_exprs(
                # If an earlier interval extends into this hour, the person has already been counted.
                people="count_if(covered <= hour)",
                person_seconds=f"sum(least(stop, hour + {SECONDS_PER_HOUR}) - greatest(start, hour))",
            )
        )
        .selectExpr(
            "building",
            f"{seconds_to_timestamp('hour')} AS hour_start",
            "people",
            "person_seconds",
        )
    )


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-site headcount and time clocked per building and clock hour."""
    return staffing_by_hour(Books(spark, data_dir).records)


def retention_by_cohort(combined_hours: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of workers who started with an agency in the same week."""
    return (
        combined_hours.filter(
            "weekly_total > 0 AND agency IS NOT NULL AND name_key IS NOT NULL"
        )
        .groupBy("agency", "bill_type", *PERSON_KEY)
        # collect_set deduplicates, so its size is bounded by the number of weeks, not the worker's row count.
        .agg(
            *alias_exprs(cohort_week="min(week_start)", weeks="collect_set(week_start)")
        )
        .selectExpr("agency", "cohort_week", "explode(weeks) AS week_start")
        .groupBy("agency", "cohort_week", "week_start")
        .agg(*alias_exprs(active_workers="count(*)"))
        .withColumns(
            columns(
                cohort_size="max(active_workers) OVER (PARTITION BY agency, cohort_week)"
            )
        )
        .selectExpr(
            *("agency", "cohort_week", "week_start", "cohort_size", "active_workers"),
            "active_workers / cohort_size AS retention",
        )
    )


def agency_worker_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention over time for each agency's weekly cohorts of new workers."""
    return retention_by_cohort(Books(spark, data_dir).combined_hours())


def cluster_badges(
    attendance: DataFrame, rates: DataFrame, shared_badge: str = SHARED_BADGE
) -> DataFrame:
    """Cluster badges that are transitively linked by shared names, using the minimum badge as the cluster ID.

    Each badge is linked only to the minimum badge for its name, which avoids pairwise edges for common names.
    """
    badge_names = materialize(
        attendance.selectExpr(
            "employee_no",
            f"{name_key_from_parts('first_name', 'last_name')} AS name_key",
        )
        .union(rates.selectExpr("employee_no", f"{name_key('full_name')} AS name_key"))
        .filter(F.col("employee_no") != shared_badge)
        .distinct()
    )
    anchors = (
        badge_names.filter("name_key != ''")
        .groupBy("name_key")
        .agg(*alias_exprs(anchor="min(employee_no)"))
    )
    edges = join_summary(badge_names, anchors, ["name_key"], "left")
    components = connected_components(edges, "employee_no", "anchor").withColumnRenamed(
        "node", "employee_no"
    )
    badges = materialize(
        edges.groupBy("employee_no")
        .agg(*alias_exprs(names_anchored="count_if(employee_no = anchor)"))
        .join(components, "employee_no", "left")
        .selectExpr(
            "employee_no",
            "coalesce(component, employee_no) AS cluster_id",
            "names_anchored",
        )
    )
    cluster_sizes = badges.groupBy("cluster_id").agg(
        *alias_exprs(badges="count(*)", name_keys="sum(names_anchored)")
    )
    return join_summary(badges, cluster_sizes, ["cluster_id"]).selectExpr(
        "employee_no", "cluster_id", "badges", "name_keys"
    )


def worker_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster badge numbers that probably belong to the same rehired person."""
    return cluster_badges(
        *Books(spark, data_dir).tables("west_attendance", "west_rates").values()
    )
