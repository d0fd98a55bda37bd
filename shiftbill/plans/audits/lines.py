"""Audits of the priced lines. Each takes a published ledger or ``Books.line_sums``."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.functions.numbers import total_hours, total_money
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.operators.cards import blanks_only
from shiftbill.operators.ledger import later_matches, with_line_counts
from shiftbill.operators.records import PERSON_KEY
from shiftbill.operators.report import LAYOUTS
from shiftbill.plans.books import TIMESHEET_BILLS, Books

_UNPRICED_REASON = """CASE
    WHEN name_key IS NULL THEN 'no_name'
    WHEN rate_row IS NULL THEN 'no_rate_row'
    WHEN weekly_total IS NULL THEN 'no_hours'
    ELSE 'blank_rate' END"""


def find_unpriced(lines: DataFrame) -> DataFrame:
    """Aggregate lines with a null billed amount by bill type, worker, building and reason."""
    return (
        with_line_counts(lines)
        .filter("billed IS NULL")
        .groupBy(
            "bill_type",
            "building",
            "employee_no",
            "name_key",
            *alias_exprs(reason=_UNPRICED_REASON),
        )
        .agg(
            *alias_exprs(
                lines="sum(lines)",
                hours=total_hours("weekly_total"),
                first_week="min(week_start)",
                last_week="max(week_start)",
            )
        )
    )


def unpriced_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workers whose hours appear on a bill without an amount, along with the reason."""
    return find_unpriced(
        Books(spark, data_dir).line_sums(
            "week_start", "building", *PERSON_KEY, narrow=blanks_only
        )
    )


def find_double_billing(lines: DataFrame) -> DataFrame:
    """Aggregate duplicate lines (all but the first match of each hours row) by bill type, week and agency."""
    return (
        with_line_counts(lines)
        .filter("match_no > 1")
        .groupBy("bill_type", "week_start", "agency")
        .agg(
            *alias_exprs(
                affected_rows="sum(if(match_no = 2, lines, 0))",
                extra_lines="sum(lines)",
                extra_hours=total_hours("weekly_total"),
                extra_billed=total_money("billed"),
            )
        )
    )


def double_billed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours and amounts billed more than once because multiple rate card rows match one worker."""
    extra_lines = Books(spark, data_dir).line_sums(
        "week_start", "agency", "match_no", narrow=later_matches
    )
    return find_double_billing(extra_lines)


def find_lines_outside_total(lines: DataFrame) -> DataFrame:
    """Aggregate lines excluded from subtotals and totals because they have no recipient, by bill type and week."""
    recipient_cases = " ".join(
        f"WHEN '{bill_type}' THEN {layout.recipient}"
        for bill_type, layout in LAYOUTS.items()
    )
    return (
        with_line_counts(lines)
        .withColumns(columns(outside=f"CASE bill_type {recipient_cases} END IS NULL"))
        .groupBy("bill_type", "week_start")
        .agg(
            *alias_exprs(
                outside_lines="sum(if(outside, lines, 0))",
                outside_hours=total_hours("if(outside, weekly_total, NULL)"),
                outside_billed=total_money("if(outside, billed, NULL)"),
                reported_billed=total_money("if(outside, NULL, billed)"),
                listed_billed=total_money("billed"),
            )
        )
    )


def lines_outside_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours and amounts that the timesheet bills list but exclude from their totals."""
    lines = Books(spark, data_dir).line_sums(
        "week_start", "agency", "building", bill_types=TIMESHEET_BILLS
    )
    return find_lines_outside_total(lines)
