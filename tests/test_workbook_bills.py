"""Test billing from workbooks and exporting bills to workbooks, verifying the output cell by cell."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from shiftbill import OvertimePolicy
from shiftbill.errors import SheetTooLargeError, UnparseableValueError
from shiftbill.operators.report import LAYOUTS
from shiftbill.plans.books import Books
from shiftbill.plans.steps.reading import export_report
from shiftbill.plans.workbooks.billing import (
    bill_workbooks,
    export_bill_workbooks,
    export_bills,
    export_by_week,
)
from shiftbill.sources.batches import read_latest_run
from shiftbill.sources.export import WITHDRAWN_MESSAGE, render_sheets, write_workbooks
from shiftbill.sources.xlsx import MAX_ROWS, read_first_sheet
from tests.support.sheets import read_table, build_upload
from tests.support.tables import MONDAY, query_reference_result, values, week


def to_cell_values(row):
    """Replace empty strings with None, since they are exported as empty cells."""
    return tuple(None if value == "" else value for value in row)


def create_numbered_lines_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        f"DATE'{MONDAY}' AS week_start", "id + 1 AS line_no", "id AS amount"
    )


def test_exports_one_workbook_per_week(spark, awkward_dir):
    rows = query_reference_result(
        awkward_dir, "east_weekly_bill", "SELECT * FROM result ORDER BY line_no"
    )
    manifest = export_report(spark, awkward_dir, by=()).collect()
    exported = {entry.week_start: read_table(entry.path)[1:] for entry in manifest}
    assert exported == {
        monday: [to_cell_values(row[3:]) for row in rows if row[0] == monday]
        for monday, *_ in rows
    }


def test_week_can_be_split_into_multiple_workbooks(spark, awkward_dir):
    rows = query_reference_result(
        awkward_dir,
        "east_weekly_bill",
        "SELECT week_start, agency, * FROM result ORDER BY line_no",
    )
    exported = {
        entry[:2]: read_table(entry.path)[1:]
        for entry in export_report(spark, awkward_dir).collect()
    }
    assert exported == {
        group[:2]: [to_cell_values(row[5:]) for row in rows if row[:2] == group[:2]]
        for group in rows
    }


def test_rerun_withdraws_only_its_own_superseded_workbooks(spark, books, tmp_path):
    first_manifest_df = export_bills(
        books(east_timesheets=[{}, {"week_start": MONDAY + timedelta(7)}]),
        str(tmp_path),
    )
    superseded_path, other_week_path = values(
        first_manifest_df.orderBy("week_start"), "path"
    )
    unmanaged_path = tmp_path / "east" / str(MONDAY) / "bill-by-hand.xlsx"
    unmanaged_path.write_bytes(b"not ours")

    (current_path,) = values(
        export_bills(books(east_timesheets=[{"agency": "Bolt"}]), str(tmp_path)), "path"
    )
    assert read_table(superseded_path) == [(WITHDRAWN_MESSAGE,)]
    assert (
        len(read_table(current_path)),
        len(read_table(other_week_path)),
        unmanaged_path.read_bytes(),
    ) == (3, 3, b"not ours")
    assert values(read_latest_run(spark, f"{tmp_path}/manifest"), "path") == [
        current_path
    ]


def test_west_day_columns_use_dates_as_headers(spark, inputs, tmp_path):
    west_books = Books(
        spark, inputs(west_attendance=week(9)), OvertimePolicy(first_weekday=7)
    )
    (entry,) = export_by_week(west_books.bill("west"), "west", str(tmp_path)).collect()
    header, line, *_ = read_table(entry.path)
    assert header == (
        *(
            "Building",
            "Department",
            "Agency",
            "Workers' Last Name",
            "Workers' First Name",
            "Position",
            "USID #",
            "GROUP Name",
        ),
        *(str(MONDAY + timedelta(offset)) for offset in range(-1, 6)),
        *(
            "Weekly Total",
            "Reg Hrs",
            "OT Hrs",
            "Updated Base Pay Rate",
            "OT Rate",
            "Markup Rate",
        ),
        *("Salary", "Bonus", "Payable Salary after markup"),
    )
    assert line[header.index(str(MONDAY))] == 9


def test_extra_timesheet_columns_are_exported_only_for_their_week(books, tmp_path):
    next_monday = MONDAY + timedelta(7)
    uploads = [
        build_upload(
            "rounded_timesheets",
            ("TX1", "Lee", "Ann", 42.5, 12, "=A1"),
            extra_headers=["Locker", "Badge", "Unused"],
        ),
        build_upload(
            "rounded_timesheets",
            ("TX1", "Lee", "Ann", 8),
            file_name="next.xlsx",
            week_start=next_monday,
        ),
        build_upload("rounded_rates", ("Ann Lee", "Yard", "Picker", "$17.50", 0.27)),
    ]
    bill_workbooks(books(workbooks=uploads), "rounded", str(tmp_path), strict=True)

    header, line, subtotal, total = read_table(tmp_path / "rounded" / f"{MONDAY}.xlsx")
    assert (header[7:11], line[7:11]) == (
        ("Locker", "Badge", "Unused", "Reg"),
        (12, "=A1", None, 40),
    )
    assert [(row[1], float(row[-1])) for row in (subtotal, total)] == [
        ("Subtotal", 972.55),
        ("Total", 972.55),
    ]
    assert "Locker" not in read_table(tmp_path / "rounded" / f"{next_monday}.xlsx")[0]


def test_unparseable_cells_are_reported_or_raise_in_strict_mode(spark, books, tmp_path):
    record = ("W1", "Day", 701, "Acme", "Lee", "Ann", 8)
    west_books = books(
        workbooks=[
            build_upload("west_attendance", (*record, "2024-01-08"), (*record, "soon")),
            build_upload(
                "west_rates",
                ("701", "Ann Lee", "Yard", "Picker", 20, 20, 0.3, 26, 39, 0, 0),
            ),
            {**build_upload("west_rates"), "content": b""},
        ]
    )
    with pytest.raises(UnparseableValueError, match="soon"):
        bill_workbooks(west_books, "west", str(tmp_path), strict=True)
    assert not os.listdir(tmp_path)

    assert (
        values(bill_workbooks(west_books, "west", str(tmp_path)), "payable")
        == [208] * 3
    )
    assert values(
        read_latest_run(spark, f"{tmp_path}/west_unreadable_cells"), "raw_text"
    ) == ["soon"]
    assert values(
        read_latest_run(spark, f"{tmp_path}/west_refused_uploads"), "status"
    ) == ["unreadable"]
    assert values(
        read_latest_run(spark, f"{tmp_path}/west_dropped_rows"), "sheet_row", "reason"
    ) == [(3, "unreadable_date")]


def test_sheet_one_row_over_limit_raises_error_with_file_name(spark, tmp_path):
    with pytest.raises(
        SheetTooLargeError, match=f"{MONDAY}.xlsx would have 1,048,577 rows"
    ):
        export_by_week(create_numbered_lines_df(spark, MAX_ROWS), "east", str(tmp_path))
    assert not os.listdir(tmp_path)


def test_large_sheet_contains_all_rows_in_order(spark, tmp_path):
    num_rows = 60_000
    export_by_week(
        create_numbered_lines_df(spark, num_rows).repartition(5), "east", str(tmp_path)
    )
    sheet = read_first_sheet((tmp_path / "east" / f"{MONDAY}.xlsx").read_bytes())
    assert [cells[1][0] for _, cells in sheet] == ["amount", *map(str, range(num_rows))]


def test_rerun_overwrites_workbook_atomically(spark, tmp_path):
    export_by_week(create_numbered_lines_df(spark, 5), "east", str(tmp_path))
    (entry,) = export_by_week(
        create_numbered_lines_df(spark, 2), "east", f"file://{tmp_path}"
    ).collect()

    sheet_rows_df = render_sheets(
        create_numbered_lines_df(spark, 4), [], f"'{entry.path}'", {}
    ).rows
    # Add an extra cell to the last row so the task fails partway through writing the file.
    with pytest.raises(Exception, match="ValueError"):
        write_workbooks(
            sheet_rows_df.selectExpr(
                "path", "line_no", "if(line_no = 4, repeat(cells, 2), cells) AS cells"
            )
        )
    assert os.listdir(tmp_path / "east") == [f"{MONDAY}.xlsx"]
    assert read_table(entry.path) == [("amount",), (0,), (1,)]
