"""End-to-end billing from uploaded workbooks, and export of bills as one workbook per recipient."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import union_all
from shiftbill.functions.numbers import total_hours, total_money
from shiftbill.functions.sql import text
from shiftbill.operators import cards, pricing, records, report
from shiftbill.operators.hours import weekly_hours
from shiftbill.operators.unreadable import raise_on_unparseable_values
from shiftbill.plans.books import BILL_TYPES, Books
from shiftbill.session import run_concurrently, new_scratch_path
from shiftbill.sources.batches import write_batch
from shiftbill.sources.export import (
    RenderedSheets,
    file_stem,
    publish_sheets,
    render_sheets,
)
from shiftbill.sources.headers import BILL_HEADERS, BILL_UPLOADS, SHEET_LAYOUTS
from shiftbill.sources.intake import (
    EXTRA_CELLS,
    Intake,
    with_source_row,
    filter_relevant_uploads,
)
from shiftbill.sources.paths import to_absolute_path


def export_by_week(
    bill: DataFrame,
    bill_type: str,
    output_dir: str,
    by: Sequence[str] = (),
    weeks: DataFrame | None = None,
) -> DataFrame:
    """Write each week of a finished bill to ``<bill_type>/<week>.xlsx``, and return the manifest.

    Each workbook is written by a single task and is limited to about a million rows. Use ``by`` to partition larger
    weeks into ``<bill_type>/<week>-<values>.xlsx``. Existing workbooks for the bill's weeks, and for any additional
    ``weeks``, are removed unless they are rewritten.
    """
    dir_literal = text(
        f"{to_absolute_path(bill.sparkSession, output_dir)}/{bill_type}/"
    )
    file_name_parts = ", ".join(
        [
            "string(week_start)",
            *(f"coalesce({file_stem(f'string({name})')}, 'none')" for name in by),
        ]
    )
    path_expr = f"concat({dir_literal}, concat_ws('-', {file_name_parts}), '.xlsx')"
    weeks_to_replace = union_all(
        df.select("week_start") for df in (bill, weeks) if df is not None
    )
    manifest, rows = render_sheets(
        bill, ["week_start", *by], path_expr, BILL_HEADERS[bill_type]
    )
    publish_sheets(
        RenderedSheets(manifest.drop(*by), rows),
        f"{output_dir}/{bill_type}_manifest",
        weeks_to_replace,
    )
    return manifest


def bill_workbooks(
    books: Books, bill_type: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Bill the accepted uploads in the ``workbooks`` input, write one workbook per week, and return the bill.

    Writes ``<bill_type>/<week>.xlsx`` under ``output_dir``, along with the run's ``<bill_type>_refused_uploads``,
    ``<bill_type>_unreadable_cells`` and, for West, ``west_dropped_rows``. With ``strict``, an unparseable date or
    number fails the run before anything is written. To bill a directory of files, supply ``books`` with the result
    of ``read_folder``.
    """
    spark, policy = books.spark, books.policy
    inputs = books.tables(
        "workbooks", *(["warehouse_codes"] if bill_type == "west" else [])
    )
    intake = Intake(
        filter_relevant_uploads(inputs["workbooks"], BILL_UPLOADS[bill_type]),
        BILL_UPLOADS[bill_type],
    )
    error_tables = {
        "refused_uploads": intake.refused_uploads(),
        "unreadable_cells": intake.unreadable_cells(),
    }
    if strict:
        raise_on_unparseable_values(
            error_tables["unreadable_cells"].filter("reason != 'error_cell'")
        )

    if bill_type == "west":
        attendance = intake.rows("attendance", with_cells=True)
        raw_date_expr = f"cells[{text(SHEET_LAYOUTS['west_attendance'].required['work_date'])}].text"
        enriched_records = records.map_building(
            records.with_week(attendance, policy), inputs["warehouse_codes"]
        )
        error_tables["dropped_rows"] = records.find_incomplete_records(
            enriched_records, raw_date_expr
        )
        hours = weekly_hours(
            records.lowercase_names(records.drop_incomplete_records(enriched_records)),
            policy,
        )
        layout, weeks = report.build_west_layout(policy), enriched_records
    else:
        hours = pricing.TIMESHEET_HOURS[bill_type](
            with_source_row(intake.rows("timesheets")), policy
        )
        layout = report.LAYOUTS[bill_type].showing([EXTRA_CELLS])
        weeks = intake.verdicts.filter(
            f"fault IS NULL AND layout = '{BILL_UPLOADS[bill_type][0]}'"
        )
    rate_card = cards.PREPARE_CARD[bill_type](
        with_source_row(intake.rows("rates")), policy
    )

    def build_and_export_bill() -> DataFrame:
        bill = report.assemble_bill(books.price(bill_type, hours, rate_card), layout)
        export_by_week(bill, bill_type, output_dir, weeks=weeks)
        return bill.drop(EXTRA_CELLS)

    error_writers = (
        partial(write_batch, df, f"{output_dir}/{bill_type}_{name}")
        for name, df in error_tables.items()
    )
    return run_concurrently(spark, build_and_export_bill, *error_writers)[0]


def west_bill_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the West bill for the uploaded attendance and rate workbooks, and write one workbook per week."""
    return bill_workbooks(
        Books(spark, data_dir), "west", new_scratch_path(spark, "west-workbooks")
    )


def east_bill_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the East bill for the uploaded timesheet and rate workbooks, and write one workbook per week."""
    return bill_workbooks(
        Books(spark, data_dir), "east", new_scratch_path(spark, "east-workbooks")
    )


def rounded_bill_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Rounded bill for the uploaded timesheet and pay workbooks, and write one workbook per week."""
    return bill_workbooks(
        Books(spark, data_dir), "rounded", new_scratch_path(spark, "rounded-workbooks")
    )


def _render_recipient_sheets(
    bill: DataFrame, bill_type: str, output_dir: str
) -> RenderedSheets:
    layout = report.LAYOUTS[bill_type]
    dir_literal = text(
        f"{to_absolute_path(bill.sparkSession, output_dir)}/{bill_type}/"
    )
    manifest, rows = render_sheets(
        bill.filter("row_type != 'total'"),
        ["week_start", layout.recipient],
        f"concat({dir_literal}, week_start, '/', coalesce('bill-' || {file_stem(layout.recipient)}, 'unassigned'), '.xlsx')",
        BILL_HEADERS[bill_type],
        hours=total_hours("if(row_type = 'detail', weekly_total, NULL)"),
        billed=total_money(f"if(row_type = 'detail', {layout.amount}, NULL)"),
    )
    manifest_with_bill_type = manifest.selectExpr(f"'{bill_type}' AS bill_type", "*")
    return RenderedSheets(
        manifest_with_bill_type.withColumnRenamed(layout.recipient, "recipient"), rows
    )


def export_by_recipient(
    bills: Mapping[str, DataFrame], output_dir: str, weeks: DataFrame | None = None
) -> DataFrame:
    """Write one workbook of lines and their subtotal per recipient and week, and return the manifest.

    ``bills`` maps bill types to finished bills, either newly computed or read from their published tables. Lines
    without a recipient go to a separate workbook. Existing workbooks for the bills' weeks, and for any additional
    ``weeks`` per ``bill_type``, are replaced or removed. The manifest is stored in ``<output_dir>/manifest``.
    """
    spark = next(iter(bills.values())).sparkSession
    rendered_bills = run_concurrently(
        spark,
        *(
            partial(_render_recipient_sheets, bill, bill_type, output_dir)
            for bill_type, bill in bills.items()
        ),
    )
    sheets = RenderedSheets(*map(union_all, zip(*rendered_bills, strict=True)))
    weeks_to_replace = union_all(
        df.select("bill_type", "week_start")
        for df in (sheets.manifest, weeks)
        if df is not None
    )
    return publish_sheets(sheets, f"{output_dir}/manifest", weeks_to_replace)


def export_bills(books: Books, output_dir: str) -> DataFrame:
    """Build all three bills and export them by recipient."""
    books.inputs(*BILL_TYPES)
    bills = run_concurrently(
        books.spark, *(partial(books.bill, bill_type) for bill_type in BILL_TYPES)
    )
    return export_by_recipient(
        dict(zip(BILL_TYPES, bills, strict=True)), output_dir, books.weeks(*BILL_TYPES)
    )


def export_bill_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each weekly bill as one workbook per agency or building, and return the manifest."""
    return export_bills(Books(spark, data_dir), new_scratch_path(spark, "export"))
