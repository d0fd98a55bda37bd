"""Generate a bill workbook from an hours workbook and a rate card, treating each file as one pay period.

The same plan handles two named files or millions of uploads. Each bill is keyed by a ``pair`` of an hours upload
and its rate card upload, which serves as the period key in the standard billing logic.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiftbill.errors import RejectedUploadError, SheetTooLargeError
from shiftbill.frames import broadcast_if_small, join_summary, materialize, union_all
from shiftbill.functions.numbers import as_hours, as_money
from shiftbill.functions.sql import columns, alias_exprs, text, text_array
from shiftbill.operators import cards, pricing, records, report
from shiftbill.operators.hours import compute_hours_per_file
from shiftbill.operators.pricing import CARD_ID
from shiftbill.operators.report import IDENTITY_COLUMNS
from shiftbill.operators.unreadable import raise_on_unparseable_values
from shiftbill.plans.books import TIMESHEET_BILLS, Books
from shiftbill.session import run_concurrently, new_scratch_path
from shiftbill.sources import xlsx
from shiftbill.sources.batches import write_batch
from shiftbill.sources.export import (
    SPREAD_COLUMN,
    RenderedSheets,
    file_stem,
    publish_sheets,
    render_sheets,
)
from shiftbill.sources.headers import BILL_HEADERS, BILL_UPLOADS, SHEET_LAYOUTS
from shiftbill.sources.intake import Intake, with_source_row, filter_relevant_uploads
from shiftbill.sources.paths import to_absolute_path
from shiftbill.sources.uploads import read_files

UPLOAD_PAIR_EXPR = f"struct(upload_id, {CARD_ID})"

_TIMESHEET_MEASURES = (
    *(
        "weekly_total",
        "reg_hours",
        "ot_hours",
        "updated_pay_rate",
        "updated_ot_rate",
        "pay_rate",
        "ot_rate",
    ),
    *("markup_rate", "bill_rate", "bill_ot_rate", "salary", "bonus"),
)


def pair_uploads(hours_uploads: DataFrame, rate_uploads: DataFrame) -> DataFrame:
    """Match each hours upload to the latest rate card with the same bill type and folder.

    Returns:
        ``bill_type``, ``file_name``, ``upload_id`` and ``rate_upload_id``, which is null if no rate card matches.
    """

    def with_join_keys(uploads: DataFrame, index: int) -> DataFrame:
        cases = " ".join(
            f"WHEN '{layouts[index]}' THEN '{bill_type}'"
            for bill_type, layouts in BILL_UPLOADS.items()
        )
        join_keys = columns(
            bill_type=f"CASE layout {cases} END",
            folder="regexp_extract(file_name, '(?s)^(.*)/')",
        )
        return uploads.withColumns(join_keys).filter("bill_type IS NOT NULL")

    latest_id = alias_exprs(
        **{CARD_ID: "max(struct(received_at, upload_id)).upload_id"}
    )
    latest_cards = (
        with_join_keys(rate_uploads, 1).groupBy("bill_type", "folder").agg(*latest_id)
    )
    pairs = join_summary(
        with_join_keys(hours_uploads, 0), latest_cards, ["bill_type", "folder"], "left"
    )
    return pairs.select("bill_type", "file_name", "upload_id", CARD_ID)


def _west_hours(
    books: Books, intake: Intake, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return hours per worker and upload, including a ``by_date`` map, and each upload's ``work_dates``."""
    rows = intake.rows("attendance", accepted_only=False).join(
        pairs, "upload_id", "semi"
    )
    valid_df = records.drop_incomplete_records(
        records.map_building(materialize(rows), books.table("warehouse_codes"))
    )
    normalized_df = records.lowercase_names(valid_df).withColumnRenamed(
        "upload_id", "source_file"
    )
    by_date = "map_from_entries(collect_list(struct(work_date, day_hours)))"
    hours = compute_hours_per_file(normalized_df, books.policy, by_date=by_date)
    dates = valid_df.groupBy("upload_id").agg(
        *alias_exprs(work_dates="sort_array(collect_set(work_date))")
    )
    return hours.withColumnRenamed("source_file", "upload_id"), dates


def bill_upload_pairs(
    books: Books, intake: Intake, pairs: DataFrame, bill_type: str
) -> DataFrame:
    """Build a bill for each of the distinct ``pairs`` of ``bill_type``, with the pair's columns on every row.

    West bills include the upload's ``work_dates`` and each line's corresponding ``day_hours``. Timesheet bills
    include the sheet's ``headers`` and each line's ``cells``; those not used for billing are also returned as
    ``extra_headers`` and ``extra_cells``.
    """
    pairs = broadcast_if_small(
        pairs.filter(f"bill_type = '{bill_type}'").withColumns(
            columns(pair=UPLOAD_PAIR_EXPR)
        )
    )
    hours_layout, rates_layout = BILL_UPLOADS[bill_type]
    if bill_type == "west":
        (hours, sheet_columns), passthrough_col = (
            _west_hours(books, intake, pairs),
            "by_date",
        )
        hours_or_zero = f"(day, listed, hours) -> {as_hours('coalesce(hours, 0)')}"
        daily_hours = f"map_values(map_zip_with(map_from_arrays(work_dates, work_dates), by_date, {hours_or_zero}))"
        exprs = {"day_hours": f"if(row_type = 'detail', {daily_hours}, NULL)"}
    else:
        rows = intake.rows("timesheets", accepted_only=False, with_cells=True).filter(
            f"layout = '{hours_layout}'"
        )
        hours = pricing.TIMESHEET_HOURS[bill_type](
            with_source_row(rows).drop("file_name"), books.policy
        )
        sheet_columns = intake.headers
        passthrough_col = "cells"
        layout = SHEET_LAYOUTS[hours_layout]
        billing_headers = text_array(
            {*layout.required.values(), layout.known["agency"]}
        )
        extra_headers = f"filter(headers, heading -> NOT array_contains({billing_headers}, heading.header))"
        cell_value = f"if(cells[heading.key].kind = '{xlsx.ERROR}', NULL, cells[heading.key].text)"
        exprs = {
            "extra_headers": f"{extra_headers}.header",
            "extra_cells": f"if(row_type = 'detail', transform({extra_headers}, heading -> {cell_value}), NULL)",
        }
    rates = with_source_row(
        intake.rows("rates", accepted_only=False).filter(f"layout = '{rates_layout}'")
    )
    card = cards.PREPARE_CARD[bill_type](rates, books.policy).withColumns(
        columns(**{CARD_ID: "rate_row.upload_id"})
    )
    lines = books.price(bill_type, hours.join(pairs, "upload_id"), card)
    bill = report.assemble_bill(
        lines,
        replace(report.LAYOUTS[bill_type], period="pair", between=(passthrough_col,)),
    )
    return bill.join(
        broadcast_if_small(sheet_columns.join(pairs, "upload_id")), "pair"
    ).withColumns(columns(**exprs))


def _select_sheet_columns(bill: DataFrame, bill_type: str) -> DataFrame:
    """Select the output sheet's columns: one per date for West, or a timesheet's source columns in order."""
    layout = report.LAYOUTS[bill_type]
    cell_template = "named_struct('header', {}, 'text', {}, 'kind', {})"
    if bill_type == "west":
        day_cell = cell_template.format(
            "string(day)", "string(hours)", text(xlsx.NUMBER)
        )
        cells_expr = f"zip_with(work_dates, coalesce(day_hours, array()), (day, hours) -> {day_cell})"
        leading, trailing = layout.leading, layout.trailing
    else:
        known_headers, leading = SHEET_LAYOUTS[BILL_UPLOADS[bill_type][0]].known, ()
        if bill_type == "east":
            leading = IDENTITY_COLUMNS
            identity_keys = text_array(
                known_headers[col]
                for col in (*leading, "full_name")
                if col in known_headers
            )
            headers_expr = (
                f"filter(headers, own -> NOT array_contains({identity_keys}, own.key))"
            )
        else:
            # Append the subtotal label column if the source sheet does not have it.
            label = text(known_headers[layout.label_column])
            headers_expr = f"array_union(headers, array(named_struct('header', {label}, 'key', {label})))"
        override_cases = " ".join(
            f"WHEN {text(known_headers[col])} THEN {cell_template.format('own.header', f'string({col})', text(kind))}"
            for col, kind in {
                "building": xlsx.TEXT,
                "agency": xlsx.TEXT,
                "weekly_total": xlsx.NUMBER,
            }.items()
        )
        source_cell = cell_template.format(
            "own.header", "cells[own.key].text", "cells[own.key].kind"
        )
        cells_expr = f"transform({headers_expr}, own -> CASE own.key {override_cases} ELSE {source_cell} END)"
        trailing = [col for col in layout.trailing if col != "weekly_total"]
    return bill.selectExpr(
        "file_name", "line_no", *leading, f"{cells_expr} AS {SPREAD_COLUMN}", *trailing
    )


def _render_within_limits(
    bill: DataFrame, bill_type: str, path: str
) -> tuple[RenderedSheets, SheetTooLargeError | None]:
    """Render the sheets that fit the .xlsx size limits, and also return the error if any sheet exceeds them."""
    rows = _select_sheet_columns(bill, bill_type)
    try:
        return render_sheets(rows, ["file_name"], path, BILL_HEADERS[bill_type]), None
    except SheetTooLargeError as error:
        num_columns = f"size({SPREAD_COLUMN}) + {len(rows.drop('file_name', 'line_no', SPREAD_COLUMN).columns)}"
        oversized = rows.filter(
            f"line_no = {xlsx.MAX_ROWS} OR line_no = 1 AND {num_columns} > {xlsx.MAX_COLUMNS}"
        )
        within_limits = rows.join(oversized.select("file_name"), "file_name", "anti")
        return (
            render_sheets(within_limits, ["file_name"], path, BILL_HEADERS[bill_type]),
            error,
        )


def _quarantine_invalid_input(intake: Intake, audit_dir: str, strict: bool) -> None:
    quarantine_dfs = {
        "refused_uploads": intake.refused_uploads(),
        "unreadable_cells": intake.unreadable_cells(),
    }
    if strict:
        raise_on_unparseable_values(
            quarantine_dfs["unreadable_cells"].filter("reason != 'error_cell'")
        )
    writes = (
        partial(write_batch, df, f"{audit_dir}/{name}")
        for name, df in quarantine_dfs.items()
    )
    run_concurrently(intake.uploads.sparkSession, *writes)


def _publish_file_bills(
    books: Books, intake: Intake, bill_types: Sequence[str], path: str, audit_dir: str
) -> DataFrame:
    """Bill the accepted uploads and write each bill to ``path``, a SQL expression over its ``file_name``."""
    accepted = intake.verdicts.filter("status = 'accepted'")

    def build_and_render(
        bill_type: str,
    ) -> tuple[DataFrame, RenderedSheets, SheetTooLargeError | None]:
        bill = bill_upload_pairs(
            books, intake, pair_uploads(accepted, accepted), bill_type
        )
        return bill, *_render_within_limits(bill, bill_type, path)

    results = run_concurrently(
        books.spark, *(partial(build_and_render, bill_type) for bill_type in bill_types)
    )
    bills, sheets, errors = zip(*results, strict=True)
    all_sheets = RenderedSheets(*map(union_all, zip(*sheets, strict=True)))
    publish_sheets(all_sheets, f"{audit_dir}/manifest", accepted.select("file_name"))
    for error in filter(None, errors):
        raise error
    return union_all(bills).withColumns(columns(path=path))


def bill_files(
    books: Books, bill_types: Sequence[str], output_dir: str, strict: bool = False
) -> DataFrame:
    """Write a separate bill workbook for each accepted hours upload, using the latest rate card in its folder.

    Workbooks are written to a subdirectory of ``output_dir`` named after the bill types, alongside the run's
    ``manifest``, ``refused_uploads`` and ``unreadable_cells``. A re-uploaded file keeps the same workbook
    name. In ``strict`` mode, nothing is written if a date or number cannot be parsed.

    Raises:
        SheetTooLargeError: If a bill exceeds the sheet size limits. All other bills are written first.
    """
    layouts = [layout for bill_type in bill_types for layout in BILL_UPLOADS[bill_type]]
    books.tables("workbooks", *(["warehouse_codes"] if "west" in bill_types else []))
    intake = Intake(filter_relevant_uploads(books.table("workbooks"), layouts), layouts)
    bills_dir = (
        f"{to_absolute_path(books.spark, output_dir)}/{'_'.join(bill_types)}_file_bills"
    )
    _quarantine_invalid_input(intake, bills_dir, strict)
    path = f"concat({text(bills_dir)}, '/bill-', {file_stem('file_name')}, '.xlsx')"
    return _publish_file_bills(books, intake, bill_types, path, bills_dir)


def bill_two_files(
    books: Books,
    bill_type: str,
    hours_file: str,
    rates_file: str,
    output_file: str,
    strict: bool = False,
) -> DataFrame:
    """Generate a bill from one hours workbook and one rate card workbook, which can have any file names.

    Audit output is written to ``<output_file>.notes``. No workbook is written if there are no bill lines.

    Raises:
        RejectedUploadError: If either file is missing, corrupt or has invalid headers.
    """
    files = dict(zip(BILL_UPLOADS[bill_type], (hours_file, rates_file), strict=True))
    intake = Intake(read_files(books.spark, files), files)
    output_file = to_absolute_path(books.spark, output_file)
    _quarantine_invalid_input(intake, f"{output_file}.notes", strict)
    rejected = intake.verdicts.filter("fault IS NOT NULL").first()
    if rejected is not None:
        raise RejectedUploadError(
            f"{files[rejected.layout]}: {rejected.status} {rejected.bad_header or ''}".rstrip()
        )
    return _publish_file_bills(
        books, intake, [bill_type], text(output_file), f"{output_file}.notes"
    )


def attendance_file_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a West bill and workbook per attendance file, with the file as the period and one column per date."""
    bills = bill_files(
        Books(spark, data_dir), ["west"], new_scratch_path(spark, "file-bills")
    )
    return bills.select(
        *(
            "upload_id",
            "line_no",
            "file_name",
            CARD_ID,
            "row_type",
            *report.WEST_LAYOUT.leading,
        ),
        *("work_dates", "day_hours", *report.WEST_LAYOUT.trailing, "path"),
    ).withColumnRenamed("weekly_total", "period_total")


def timesheet_file_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an East or Rounded bill and workbook per timesheet file, keeping extra columns in source order."""
    bills = bill_files(
        Books(spark, data_dir), TIMESHEET_BILLS, new_scratch_path(spark, "file-bills")
    )
    return bills.selectExpr(
        *(
            "upload_id",
            "line_no",
            "file_name",
            "bill_type",
            CARD_ID,
            "row_type",
            *IDENTITY_COLUMNS,
        ),
        *("extra_headers", "extra_cells", *_TIMESHEET_MEASURES),
        *(f"coalesce(payable, {as_money('bill')}) AS billed", "path"),
    )
