"""Audits of the clock records and other raw billing inputs."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, clock_seconds
from shiftbill.functions.numbers import (
    from_millionths,
    to_millionths,
    total_hours,
    total_money,
)
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.operators import hours, records
from shiftbill.operators.cards import SUMMED_PAYABLE
from shiftbill.operators.ordered import aggregate_preceding_rows
from shiftbill.operators.pricing import join_summed_rates
from shiftbill.operators.records import PERSON_KEY, WORKER_WEEK_KEY
from shiftbill.operators.unreadable import COLUMN_PARSERS, find_unparseable_values
from shiftbill.plans.books import Books
from shiftbill.schemas import INGESTION_FIELDS, RECORD_FIELDS


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every unparseable date or number that would fail a strict billing run."""
    return find_unparseable_values(Books(spark, data_dir).tables(*COLUMN_PARSERS))


def reconcile_hours(books: Books) -> DataFrame:
    """Reconcile recorded hours with priced hours by week; undated hours are grouped under a null week.

    Recorded hours are either dropped or kept. Duplicate rate card rows fan the kept hours out into reported
    hours, which break down into priced, unpriced and negative-day hours.
    """
    attendance, warehouse_codes, rates = books.inputs("west").values()
    enriched = records.lowercase_names(
        records.enrich_attendance_records(attendance, warehouse_codes, books.policy)
    )
    flagged = enriched.withColumns(columns(kept=records.IS_COMPLETE))
    total_including_undated = f"sum({to_millionths('worked_hours')})"
    pivoted = hours.pivot_days(
        flagged,
        books.policy,
        (*WORKER_WEEK_KEY, "kept"),
        recorded=total_including_undated,
    )
    recorded_hours = from_millionths("recorded")
    bill_measures = {
        "kept_hours": "weekly_total",
        "multiplied_hours": "(lines - 1) * weekly_total",
        "reported_hours": "lines * weekly_total",
        "negative_day_hours": "lines * (weekly_total - reg_hours - ot_hours)",
        "priced_hours": "priced_rows * (reg_hours + ot_hours)",
        "unpriced_hours": "(lines - priced_rows) * (reg_hours + ot_hours)",
    }
    measures = {
        "recorded_hours": recorded_hours,
        "dropped_hours": f"if(kept, NULL, {recorded_hours})",
    }
    measures |= {
        name: f"if(kept AND weekly_total != 0, {expr}, NULL)"
        for name, expr in bill_measures.items()
    }
    return (
        join_summed_rates(hours.split_pivoted_weeks(pivoted, books.policy), rates)
        .groupBy("week_start")
        .agg(
            *alias_exprs(**{name: total_hours(expr) for name, expr in measures.items()})
        )
    )


def west_hours_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly reconciliation of all recorded West hours."""
    return reconcile_hours(Books(spark, data_dir))


def compute_duplicate_cost(books: Books) -> DataFrame:
    """Compute the difference between the bill with duplicates and the deduplicated bill, by week and agency.

    Duplicates are counted in a single pass, and both bills are then computed together from those counts.
    """
    attendance, warehouse_codes, rates = books.inputs("west").values()
    record_counts = (
        # Remarks can be long and are only needed to distinguish records, so group by their hash instead.
        attendance.withColumns(columns(remarks="sha2(remarks, 256)"))
        .groupBy(*RECORD_FIELDS)
        .agg(
            *alias_exprs(
                copies="count(*)",
                **{
                    name: f"cast(NULL AS {dtype})"
                    for name, dtype in INGESTION_FIELDS.items()
                },
            )
        )
    )
    scenarios = (
        records.clean_records(record_counts, warehouse_codes, books.policy, "copies")
        .withColumns(columns(repeats="explode(array(true, false))"))
        .withColumns(
            columns(
                worked_hours="if(repeats AND copies > 1, worked_hours * copies, worked_hours)"
            )
        )
    )
    pivoted = hours.pivot_days(scenarios, books.policy, (*WORKER_WEEK_KEY, "repeats"))
    weekly_hours = hours.drop_zero_weeks(
        hours.split_pivoted_weeks(pivoted, books.policy)
    )

    def signed_expr(expr: str) -> str:
        return f"if(repeats, {expr}, -({expr}))"

    return (
        join_summed_rates(weekly_hours, rates)
        .groupBy("week_start", "agency")
        .agg(
            *alias_exprs(
                extra_hours=total_hours(signed_expr("lines * weekly_total")),
                extra_ot_hours=total_hours(signed_expr("lines * ot_hours")),
                extra_payable=total_money(signed_expr(SUMMED_PAYABLE)),
            )
        )
        .filter("extra_hours != 0 OR extra_ot_hours != 0 OR extra_payable != 0")
    )


def repeated_record_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours, overtime and cost that duplicate clock records add to each agency's bill."""
    return compute_duplicate_cost(Books(spark, data_dir))


def find_clock_mismatches(
    attendance: DataFrame, tolerance_seconds: int = 900
) -> DataFrame:
    """Return records whose clock times are invalid or disagree with their hours. Manual entries are skipped."""
    finding_expr = f"""CASE
        WHEN clock_seconds IS NULL THEN 'missing_punch'
        WHEN clock_seconds < 0 THEN 'reversed'
        WHEN clock_seconds > {SECONDS_PER_DAY} THEN 'too_long'
        WHEN worked_hours IS NULL THEN 'no_hours'
        WHEN abs(worked_hours * {SECONDS_PER_HOUR} - clock_seconds) > {tolerance_seconds:d} THEN 'hours_differ' END"""
    return (
        attendance.filter("check_in IS NOT NULL OR check_out IS NOT NULL")
        .withColumns(
            columns(
                clock_seconds=f"{clock_seconds('check_out')} - {clock_seconds('check_in')}"
            )
        )
        .selectExpr(
            "source_row",
            "employee_no",
            f"{finding_expr} AS finding",
            "worked_hours",
            "clock_seconds",
        )
        .filter("finding IS NOT NULL")
    )


def clock_time_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records whose billed hours do not match their check-in and check-out times."""
    return find_clock_mismatches(Books(spark, data_dir).table("west_attendance"))


def find_overlaps(cleaned_records: DataFrame) -> DataFrame:
    """Return records that start before an earlier record for the same person has ended.

    Each record is compared only with the preceding record that ends last, found with a running maximum.
    """
    intervals = records.get_valid_clock_intervals(cleaned_records).selectExpr(
        "source_row", *PERSON_KEY, "building", "start", "stop"
    )
    latest_end = "struct(stop, ~source_row AS lowest_row_first, building)"
    return (
        aggregate_preceding_rows(
            intervals, PERSON_KEY, ["start", "source_row"], "max", latest_end, "other"
        )
        .filter("start < other.stop")
        .selectExpr(
            *("source_row", *PERSON_KEY, "building"),
            "~other.lowest_row_first AS other_row",
            "other.building AS other_building",
            "least(stop, other.stop) - start AS overlap_seconds",
        )
    )


def overlapping_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clock records that overlap an earlier record for the same person, at any building."""
    return find_overlaps(Books(spark, data_dir).records)
