"""Steps that read and normalise the inputs, plus the bill export step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import union_all
from shiftbill.functions import names
from shiftbill.operators import cards, records
from shiftbill.plans.books import BILL_TYPES, Books
from shiftbill.plans.workbooks.billing import export_by_week
from shiftbill.session import new_scratch_path
from shiftbill.sources.intake import (
    EXTRA_CELLS,
    Intake,
    get_table_layouts,
    filter_relevant_uploads,
)
from shiftbill.sources.tables import read_input


def _read_intake_rows(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    layouts = [layout for table in tables for layout in get_table_layouts(table)]
    intake = Intake(
        filter_relevant_uploads(read_input(spark, data_dir, "workbooks"), layouts),
        layouts,
    )
    return union_all(map(intake.rows, tables)).drop(EXTRA_CELLS)


def scan_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clock records and timesheets from all accepted workbooks, without writing landing tables."""
    return _read_intake_rows(spark, data_dir, "timesheets", "attendance").fillna(
        {"layout": "west_attendance"}
    )


def scan_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rates from all accepted workbooks, without writing landing tables."""
    return _read_intake_rows(spark, data_dir, "rates")


def export_report(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("agency",)
) -> DataFrame:
    """Export the full East bill as one workbook per week and value of ``by``, and return the manifest."""
    return export_by_week(
        Books(spark, data_dir).bill("east"),
        "east",
        new_scratch_path(spark, "export"),
        by,
    )


def select_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the clock record columns used for billing."""
    return records.select_attendance(read_input(spark, data_dir, "west_attendance"))


def parse_work_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's check time with its derived work date and billing week."""
    dated_records = records.with_work_date(
        read_input(spark, data_dir, "west_attendance")
    )
    return dated_records.selectExpr(
        "source_row", "check_date", "work_date", "week_start"
    )


def lowercase_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each record's names, as displayed on the West bill."""
    lowercased_records = records.lowercase_names(
        read_input(spark, data_dir, "west_attendance")
    )
    return lowercased_records.selectExpr("source_row", "last_name", "first_name")


def map_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's site code to its building, or to null if the code is unknown."""
    mapped_records = records.map_building(
        *Books(spark, data_dir).tables("west_attendance", "warehouse_codes").values()
    )
    return mapped_records.selectExpr("source_row", "warehouse_no", "building")


def drop_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records that have a work date and a complete worker key, without normalising their names."""
    enriched_records = records.enrich_attendance_records(
        *Books(spark, data_dir).tables("west_attendance", "warehouse_codes").values()
    )
    return records.drop_incomplete_records(enriched_records).selectExpr(
        "source_row", "work_date", *records.WORKER_KEY
    )


def name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each East timesheet row's full name with its join key."""
    timesheets = read_input(spark, data_dir, "east_timesheets")
    return timesheets.selectExpr(
        "source_row", "full_name", f"{names.name_key('full_name')} AS name_key"
    )


def name_key_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Rounded timesheet row's first and last name with their join key."""
    key_expr = names.name_key_from_parts("first_name", "last_name")
    timesheets = read_input(spark, data_dir, "rounded_timesheets")
    return timesheets.selectExpr(
        "source_row", "first_name", "last_name", f"{key_expr} AS name_key"
    )


def cast_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed markup for every row of the three rate cards."""
    return union_all(
        cards.parse_rate_text(
            read_input(spark, data_dir, f"{bill_type}_rates")
        ).selectExpr(
            f"'{bill_type}' AS bill_type",
            "source_row",
            "markup_rate_text",
            "markup_rate",
        )
        for bill_type in BILL_TYPES
    )


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed pay rate for every row of the Rounded rate card."""
    rates = cards.parse_rate_text(read_input(spark, data_dir, "rounded_rates"))
    return rates.selectExpr("source_row", "pay_rate_text", "pay_rate")
