"""Test billing with one pay period per file, and reissuing bills after re-uploads. All rows are synthetic."""

from datetime import date, timedelta

import pytest

from shiftbill.cli import main
from shiftbill.errors import SheetTooLargeError
from shiftbill.frames import union_all
from shiftbill.plans.books import Books
from shiftbill.plans.workbooks.file_bills import (
    attendance_file_bills,
    bill_files,
    timesheet_file_bills,
)
from shiftbill.plans.workbooks.resent import issued_bills, reissue
from shiftbill.sources.xlsx import MAX_COLUMNS
from tests.support.sheets import read_table, build_upload, build_workbook
from tests.support.tables import MONDAY, assert_same_rows, values


def make_attendance_row(day_offset, hours, badge="E1", code="W1"):
    return (
        code,
        "Day",
        badge,
        "Acme",
        "Lee",
        "Ann",
        hours,
        str(MONDAY + timedelta(day_offset)),
    )


def west_card(bill_rate, **fields):
    return build_upload(
        "west_rates",
        ("E1", "Ann Lee", "Yard", "Picker", 20, 20, 0.3, bill_rate, 39, 0, 0),
        **fields
    )


def build_rounded_timesheet_upload(file_name, *totals):
    rows = [(building, "Lee", "Ann", total) for building, total in totals]
    return build_upload("rounded_timesheets", *rows, file_name=file_name)


def build_rounded_rate_card_upload(file_name, pay_rate):
    return build_upload(
        "rounded_rates", ("Ann Lee", "Yard", "Picker", pay_rate, 0), file_name=file_name
    )


def test_attendance_file_is_billed_as_one_period_using_latest_rate_card_in_folder(
    spark, inputs
):
    # Seven consecutive dates in the file's calendar trigger seventh-day overtime, even across two weeks.
    days = (0, 1, 2, 7, 8, 9, 10)
    records = [
        *(make_attendance_row(day, 8) for day in days),
        make_attendance_row(12, 0, badge="idle"),
        make_attendance_row(13, 8, code="unknown"),
    ]
    uploads = [
        build_upload("west_attendance", *records, file_name="a/hours.xlsx"),
        build_upload(
            "west_attendance", make_attendance_row(0, 9), file_name="a/below/hours.xlsx"
        ),
        west_card(99, file_name="a/old rates.xlsx"),
        west_card(26, file_name="a/rates.xlsx"),
        west_card(99, file_name="rates.xlsx"),
    ]
    details = (
        attendance_file_bills(spark, inputs(workbooks=uploads))
        .filter("line_no = 1")
        .orderBy("upload_id")
        .collect()
    )
    assert [
        (row.rate_upload_id, row.period_total, row.ot_hours, row.payable)
        for row in details
    ] == [
        (4, 56, 16, 40 * 26 + 16 * 39),
        (None, 9, 1, None),
    ]
    dates = [MONDAY + timedelta(day) for day in (*days, 12)]
    assert (details[0].work_dates, details[0].day_hours) == (dates, [8] * 7 + [0])
    header, line, subtotal, _ = read_table(details[0].path)
    assert header[7:17] == ("GROUP Name", *map(str, dates), "Weekly Total")
    assert (line[8:17], subtotal[8:17]) == ((*[8] * 7, 0, 56), (*[None] * 8, 56))


def test_timesheet_bill_preserves_source_columns_and_order(spark, inputs):
    headers = [
        "Zone",
        "Weekly Total",
        "Note",
        "Worker's First Name",
        "Building",
        "Note",
        "Worker's Last Name",
        "Shift",
    ]
    row = [7, 42, "a", "Ann", "TX1", "b", "Lee", '<c t="e"><v>#N/A</v></c>']
    east_row = ("NJ1", "Acme", "Lee", "Ann", "Ann Lee", 8, None, "late")
    uploads = [
        {**build_upload("rounded_timesheets"), "content": build_workbook(headers, row)},
        build_rounded_rate_card_upload("card.xlsx", 10),
        build_upload("east_timesheets", east_row, extra_headers=["Zone", "Remarks"]),
    ]
    bills_df = (
        timesheet_file_bills(spark, inputs(workbooks=uploads))
        .filter("line_no < 3")
        .orderBy("upload_id", "line_no")
    )
    rows = bills_df.collect()
    assert [(row.extra_headers, row.extra_cells, row.billed) for row in rows] == [
        (["Zone", "Note", "Note", "Shift"], ["7", "a", "b", None], 430),
        (["Zone", "Note", "Note", "Shift"], None, 430),
        (["Zone", "Remarks"], [None, "late"], None),
        (["Zone", "Remarks"], None, 0),
    ]
    header, line, subtotal, _ = read_table(rows[0].path)
    assert (header[:10], line[:7]) == ((*headers, "Agency", "Reg"), tuple(row[:7]))
    assert subtotal[:10] == (
        None,
        42,
        None,
        None,
        "TX1",
        None,
        None,
        None,
        "Subtotal",
        40,
    )
    assert read_table(rows[2].path)[0][5:10] == (
        "Position",
        "Weekly Total",
        "Zone",
        "Remarks",
        "Reg Hrs",
    )


def test_bill_exceeding_column_limit_raises_after_other_bills_are_written(
    books, tmp_path
):
    wide_upload = build_upload(
        "west_attendance",
        *(make_attendance_row(day, 1) for day in range(MAX_COLUMNS)),
        file_name="wide.xlsx"
    )
    with pytest.raises(SheetTooLargeError, match="bill-wide-xlsx.* columns"):
        bill_files(
            books(
                workbooks=[
                    wide_upload,
                    build_upload("west_attendance", make_attendance_row(0, 8)),
                ]
            ),
            ["west"],
            str(tmp_path),
        )
    assert [len(read_table(file)) for file in tmp_path.rglob("*.xlsx")] == [4]


def test_bill_file_command_builds_workbook_from_arbitrarily_named_inputs(
    spark, tmp_path, capsys
):
    hours_path, rates_path, bill_path = (
        tmp_path / name for name in ("attendance.xlsx", "pay_rate.xlsx", "bill.xlsx")
    )
    hours_path.write_bytes(
        build_upload("west_attendance", make_attendance_row(0, 9))["content"]
    )
    rates_path.write_bytes(west_card(26)["content"])

    assert (
        main(
            [
                "bill-file",
                "west",
                str(rates_path),
                str(rates_path),
                str(bill_path),
                "--site",
                "W1",
                "CA1",
            ],
            spark,
        )
        == 1
    )
    assert (
        "pay_rate.xlsx: missing_header" in capsys.readouterr().err
        and not bill_path.exists()
    )

    assert (
        main(
            [
                "bill-file",
                "west",
                str(hours_path),
                str(rates_path),
                str(bill_path),
                "--site",
                "W1",
                "CA1",
            ],
            spark,
        )
        == 0
    )
    header, *rows = read_table(bill_path)
    assert date.fromisoformat(header[8]) == MONDAY
    assert [(row[0], row[-1]) for row in rows] == [
        ("CA1", 247),
        ("Subtotal", 247),
        ("Total", 247),
    ]


def test_reissue_splits_hours_and_rate_effects_and_is_idempotent(
    spark, books, tmp_path
):
    initial_uploads = [
        build_rounded_timesheet_upload("a/1.xlsx", ("TX1", 10), ("TX2", 5)),
        build_rounded_rate_card_upload("a/card.xlsx", 10),
        build_rounded_timesheet_upload("b/emptied.xlsx", ("TX1", 8)),
        build_rounded_timesheet_upload("b/untouched.xlsx", ("TX1", 8)),
        build_rounded_rate_card_upload("b/card.xlsx", 20),
    ]
    reuploads = [
        build_rounded_timesheet_upload("a/1.xlsx", ("TX1", 12), ("TX2", 5)),
        build_rounded_rate_card_upload("a/card.xlsx", 11),
        build_rounded_timesheet_upload("b/emptied.xlsx"),
        {**build_rounded_timesheet_upload("b/untouched.xlsx"), "content": b"damaged"},
    ]
    table = issued_bills(spark, str(tmp_path))
    for _ in range(2):
        adjustments_df = reissue(
            books(workbooks=initial_uploads + reuploads), str(tmp_path)
        )
        assert sorted(values(adjustments_df, *adjustments_df.columns[1:])) == [
            ("a/1.xlsx", "TX1", 2, 100, 132, 20, 12),
            ("a/1.xlsx", "TX2", 0, 50, 55, 0, 5),
            ("b/emptied.xlsx", "TX1", -8, 160, 0, -160, 0),
        ]
        totals_df = table.read().filter("row_type = 'total'")
        assert sorted(values(totals_df, "file_name", "billed")) == [
            ("a/1.xlsx", 187),
            ("b/untouched.xlsx", 160),
        ]
    assert set(values(table.changes.history(since=1), "file_name", "batch")) == {
        ("a/1.xlsx", 1),
        ("b/emptied.xlsx", 1),
    }


def test_reissued_sample_bills_match_final_bills(spark, medium_dir, tmp_path):
    adjustments = reissue(Books(spark, medium_dir), str(tmp_path)).collect()
    assert adjustments
    assert all(
        row.hours_effect + row.rate_effect == row.final_billed - row.first_billed
        for row in adjustments
    )

    west_df = attendance_file_bills(spark, medium_dir)
    assert all(
        sum(row.day_hours) == row.period_total
        for row in west_df.filter("row_type = 'detail'").collect()
    )
    west_df = west_df.withColumnsRenamed(
        {"payable": "billed", "period_total": "weekly_total"}
    )
    issued_df = issued_bills(spark, str(tmp_path)).read().drop("bill_type")
    final_df = union_all([west_df, timesheet_file_bills(spark, medium_dir)]).select(
        *issued_df.columns
    )
    assert_same_rows(
        *(df.selectExpr("to_json(struct(*))") for df in (issued_df, final_df))
    )
