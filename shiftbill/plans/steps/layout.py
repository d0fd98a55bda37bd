"""Steps from priced lines to a finished bill."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.operators import report
from shiftbill.operators.report import EAST_LAYOUT, ROUNDED_LAYOUT, BillLayout
from shiftbill.plans.books import Books


def _select_layout_columns(
    df: DataFrame, layout: BillLayout, *leading_cols: str
) -> DataFrame:
    """Select the columns that determine a row's position in its bill, followed by the measures."""
    return df.selectExpr(
        "week_start",
        *leading_cols,
        "row_type",
        "building",
        "agency",
        *layout.ties,
        *layout.measures
    )


def drop_helper_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the East lines without their join keys and the rates that a bill does not display."""
    return report.drop_helper_columns(Books(spark, data_dir).lines("east"), EAST_LAYOUT)


def lead_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the East lines with helper columns dropped and identity columns moved to the front."""
    return report.move_columns_to_front(
        drop_helper_columns(spark, data_dir), report.IDENTITY_COLUMNS
    )


def agency_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the East lines by week and agency."""
    return report.filter_subtotal_rows(
        report.sum_by_recipient(Books(spark, data_dir).lines("east"), EAST_LAYOUT)
    )


def building_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Rounded lines by week and building."""
    return report.filter_subtotal_rows(
        report.sum_by_recipient(Books(spark, data_dir).lines("rounded"), ROUNDED_LAYOUT)
    )


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's East grand total. It sums the subtotals, so lines without an agency are excluded."""
    return report.compute_grand_total(
        report.sum_by_recipient(Books(spark, data_dir).lines("east"), EAST_LAYOUT),
        EAST_LAYOUT,
    )


def append_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append subtotal rows to the East lines."""
    lines = Books(spark, data_dir).lines("east")
    return _select_layout_columns(
        report.append_subtotals(
            lines,
            report.filter_subtotal_rows(report.sum_by_recipient(lines, EAST_LAYOUT)),
        ),
        EAST_LAYOUT,
    )


def append_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append subtotal and grand total rows to the East lines."""
    return _select_layout_columns(
        report.with_subtotals_and_total(
            Books(spark, data_dir).lines("east"), EAST_LAYOUT
        ),
        EAST_LAYOUT,
    )


def subtotal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the East rows to subtotals, by row type rather than by label."""
    return report.filter_subtotal_rows(append_total(spark, data_dir)).drop(
        *EAST_LAYOUT.ties
    )


def _select_numbered_rows(lines: DataFrame, layout: BillLayout) -> DataFrame:
    bill_rows = _select_layout_columns(
        report.with_subtotals_and_total(lines, layout), layout, "department"
    )
    return _select_layout_columns(
        report.add_line_numbers(bill_rows, layout), layout, "line_no", "department"
    )


def sort_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each East row's line number in its weekly bill, along with its sort keys."""
    return _select_numbered_rows(Books(spark, data_dir).lines("east"), EAST_LAYOUT)


def sort_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Rounded row's line number in its weekly bill, along with its sort keys."""
    return _select_numbered_rows(
        Books(spark, data_dir).lines("rounded"), ROUNDED_LAYOUT
    )
