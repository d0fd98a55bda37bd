"""Test workbook ingestion. All corrupt files used here are synthetic."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from shiftbill.plans.steps.reading import scan_attendance, scan_rates
from shiftbill.plans.workbooks import loading
from shiftbill.sources.batches import AppendTable, read_latest_run
from shiftbill.sources.headers import SHEET_LAYOUTS
from shiftbill.sources.intake import Intake, get_table_layouts
from shiftbill.sources.landing import LandingZone
from shiftbill.sources.uploads import read_folder
from tests.support.sheets import (
    get_accepted_rows,
    build_corrupt_lzma_workbook,
    judge_uploads,
    row_xml,
    build_upload,
    build_workbook,
    build_workbook_from_xml,
)
from tests.support.tables import MONDAY, assert_same_rows, values

RATE_HEADERS = list(SHEET_LAYOUTS["rounded_rates"].required.values())
TIMESHEET_ROW = ("TX1", "Lee", "Ann", 40)


@pytest.fixture(scope="module")
def judged(medium_dir):
    return judge_uploads(pq.read_table(f"{medium_dir}/workbooks.parquet").to_pylist())


def test_sample_upload_validation_matches_reference(spark, medium_dir, judged):
    validation_df = loading.workbook_intake_check(spark, medium_dir)
    assert_same_rows(
        validation_df,
        [[upload[column] for column in validation_df.columns] for upload in judged],
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (loading.load_attendance_workbooks, ["attendance"]),
        (loading.load_timesheet_workbooks, ["timesheets"]),
        (loading.load_rate_workbooks, ["rates"]),
        (scan_attendance, ["attendance", "timesheets"]),
        (scan_rates, ["rates"]),
    ],
)
def test_sample_upload_rows_match_reference(spark, medium_dir, judged, query, tables):
    loaded_df = query(spark, medium_dir)
    expected = get_accepted_rows(
        judged, *(layout for table in tables for layout in get_table_layouts(table))
    )
    expected = [
        {**row, "week_start": None} if row["layout"] == "west_attendance" else row
        for row in expected
    ]
    assert_same_rows(
        loaded_df,
        [[row.get(column) for column in loaded_df.columns] for row in expected],
    )


def test_each_upload_gets_first_applicable_status(spark, books, tmp_path):
    valid_upload = build_upload(
        "rounded_timesheets", TIMESHEET_ROW, (), ('<c t="e"><v>#N/A</v></c>',)
    )
    large_sheet_xml = row_xml(RATE_HEADERS) + row_xml(["Ann Lee"]) * 2000
    cases = [
        ({**valid_upload, "layout": "payroll"}, "unknown_layout", None, None),
        ({**valid_upload, "content": b""}, "unreadable", None, None),
        (
            {**valid_upload, "content": valid_upload["content"][:-30]},
            "unreadable",
            None,
            None,
        ),
        (
            {**valid_upload, "content": b"Building,Weekly Total"},
            "unreadable",
            None,
            None,
        ),
        (
            {
                **build_upload("rounded_rates"),
                "content": build_workbook_from_xml(large_sheet_xml + "<row>"),
            },
            "unreadable",
            None,
            None,
        ),
        (
            build_upload("rounded_rates", ['<c t="s"><v>5</v></c>']),
            "unreadable",
            None,
            None,
        ),
        (
            {
                **valid_upload,
                "content": build_workbook(
                    ["Building", "weekly total", "Position"], TIMESHEET_ROW
                ),
            },
            "missing_header",
            "Weekly Total",
            1,
        ),
        (
            {**valid_upload, "content": build_workbook()},
            "missing_header",
            "Building",
            0,
        ),
        (
            build_upload(
                "rounded_timesheets",
                extra_headers=["Position", "Pay Rate"],
                week_start=None,
            ),
            "column_clash",
            "Pay Rate",
            0,
        ),
        (
            {**valid_upload, "week_start": None, "received_at": datetime(2030, 1, 1)},
            "no_week",
            None,
            2,
        ),
        (valid_upload, "superseded", None, 2),
        (valid_upload, "accepted", None, 2),
        ({**valid_upload, "received_at": datetime(2020, 1, 1)}, "superseded", None, 2),
        (
            {**valid_upload, "file_name": valid_upload["file_name"].upper()},
            "accepted",
            None,
            2,
        ),
    ]
    uploads_df = books(workbooks=[case[0] for case in cases]).table("workbooks")
    validation_df = loading.validate_uploads(uploads_df, str(tmp_path)).orderBy(
        "upload_id"
    )
    assert values(validation_df, "status", "bad_header", "data_rows") == [
        case[1:] for case in cases
    ]
    assert sorted(
        values(read_latest_run(spark, f"{tmp_path}/refused_uploads"), "upload_id")
    ) == list(range(1, 11))
    assert Intake(uploads_df).rows("rates").isEmpty()


def test_cells_parse_consistently_across_storage_types(books):
    headers = [
        "checkDate",
        "allTime",
        "employeeNo",
        "lastName",
        "allTime",
        "firstName",
        "warehouseNo",
        "groupName",
        "companyShortName",
    ]
    rich_text_xml = '<si><r><t xml:space="preserve">Van </t></r><r><t>Lee</t></r><rPh><t>reading</t></rPh></si>'
    sheet_xml = (
        row_xml(headers)
        + row_xml([45299.99, "7.1234565", 701, '<c t="s"><v>0</v></c>', 99])
        + row_xml(
            [
                "1/8/2024 6:01",
                "<c><f>2*4</f><v>8</v></c>",
                "<c><v>7.01E2</v></c>",
                '<c t="str"><f>A1</f><v> Lee </v></c>',
            ]
        )
        + '<row r="9"><c r="B9"><v>5E-7</v></c><c r="D9" t="e"><v>#REF!</v></c></row>'
        + row_xml(["45299", "8 h", "0701", ""])
        + row_xml([None, 1000000, 7.5, "A_x000D_B"])
    )
    intake = Intake(
        books(
            workbooks=[
                {
                    **build_upload("west_attendance"),
                    "content": build_workbook_from_xml(sheet_xml, rich_text_xml),
                }
            ]
        ).table("workbooks")
    )
    attendance_df = intake.rows("attendance").orderBy("sheet_row")
    assert values(
        attendance_df,
        "sheet_row",
        "work_date",
        "worked_hours",
        "employee_no",
        "last_name",
    ) == [
        (2, MONDAY, 7.123457, "701", "Van Lee"),
        (3, MONDAY, 8, "701", " Lee "),
        (9, None, 0.000001, None, None),
        (10, None, None, "0701", None),
        (11, None, None, "7.5", "A\rB"),
    ]
    assert sorted(
        values(intake.unreadable_cells(), "sheet_row", "header", "raw_text", "reason")
    ) == [
        (9, "lastName", "#REF!", "error_cell"),
        (10, "allTime", "8 h", "unreadable_number"),
        (10, "checkDate", "45299", "unreadable_date"),
        (11, "allTime", "1000000", "unreadable_number"),
    ]


def test_only_rounded_rate_card_accepts_currency_formatted_pay(books):
    rate_cards = [
        build_upload(
            "rounded_rates", ("Ann Lee", "Yard", "Picker", "$1,017.50", "$0.2")
        ),
        build_upload(
            "west_rates", ("E1", "Ann Lee", "Yard", "Picker", "$17.50", 18, 0.2)
        ),
    ]
    rates_df = (
        Intake(books(workbooks=rate_cards).table("workbooks"))
        .rows("rates")
        .orderBy("upload_id")
    )
    assert values(rates_df, "pay_rate", "markup_rate") == [(1017.5, None), (None, 0.2)]


def test_newer_upload_replaces_file_atomically(spark, books, tmp_path, monkeypatch):
    landing = LandingZone(spark, str(tmp_path), ["timesheets"])

    def load(*uploads):
        landing.load(books(workbooks=list(uploads)).table("workbooks"))

    def read_loaded_rows():
        return values(
            landing.read("timesheets"), "upload_id", "extra_cells['Locker'].text"
        )

    def fail_on_validation_append(table, df, batch_id):
        if "fault" in table.schema:
            raise InterruptedError
        original_append(table, df, batch_id)

    first_upload = build_upload(
        "rounded_timesheets", TIMESHEET_ROW, TIMESHEET_ROW, upload_id=5
    )
    newer_upload = build_upload(
        "rounded_timesheets",
        (*TIMESHEET_ROW, 12),
        extra_headers=["Locker"],
        upload_id=6,
        week_start=date(2024, 1, 1),
    )
    load(first_upload)
    original_append = AppendTable.append
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", fail_on_validation_append)
        load(newer_upload)
    assert read_loaded_rows() == [(5, None), (5, None)]

    load(
        first_upload,
        newer_upload,
        {**first_upload, "upload_id": 7, "content": b"damaged"},
    )
    load(newer_upload, {**first_upload, "upload_id": 4})
    assert read_loaded_rows() == [(6, "12")]
    assert values(landing.refused_uploads.read(), "upload_id", "status") == [
        (7, "unreadable")
    ]

    load(
        build_upload("rounded_rates", upload_id=8, file_name=first_upload["file_name"])
    )
    assert read_loaded_rows() == []


def test_read_folder_loads_files_as_uploads(spark, tmp_path):
    workbook_path = tmp_path / "rounded_timesheets" / "site 1" / "hours 2024-01-08.XLSX"
    workbook_path.parent.mkdir(parents=True)
    workbook_path.write_bytes(
        build_upload("rounded_timesheets", TIMESHEET_ROW)["content"]
    )
    (tmp_path / "notes.txt").write_text("not a workbook")
    os.utime(workbook_path, (86_400.5, 86_400.5))

    uploads_df = read_folder(spark, str(tmp_path))
    assert values(uploads_df, "layout", "week_start", "received_at") == [
        ("rounded_timesheets", MONDAY, datetime(1970, 1, 2, 0, 0, 0, 500_000))
    ]
    assert values(
        Intake(uploads_df).rows("timesheets"), "building", "weekly_total"
    ) == [("TX1", 40)]


def test_every_file_in_folder_gets_validation_status(spark, tmp_path):
    valid_content = build_upload("rounded_timesheets", TIMESHEET_ROW)["content"]
    for name, content in {
        "a": valid_content,
        ".old/_b": valid_content,
        "c": b"",
        "d": build_corrupt_lzma_workbook(),
    }.items():
        file = tmp_path / "in" / f"{name} 2024-01-08.xlsx"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    (tmp_path / "in" / "nothing here").mkdir()

    validation_df = loading.validate_uploads(
        read_folder(spark, f"{tmp_path}/in", "rounded_timesheets"), f"{tmp_path}/out"
    )
    assert values(validation_df.orderBy("file_name"), "status") == [
        "accepted",
        "accepted",
        "unreadable",
        "unreadable",
    ]
    assert read_latest_run(spark, f"{tmp_path}/out/refused_uploads").count() == 2
