"""Tests that the CLI dispatches to jobs and passes their options through."""

import pyarrow.parquet as pq

from shiftbill.cli import main
from shiftbill.streaming.attendance import distinct_records
from tests.support.sheets import read_table, build_upload
from tests.support.tables import MONDAY, build_arrow_table, values


def test_bill_with_options(spark, inputs, tmp_path):
    input_dir = inputs(east_timesheets=[{"building": "PA1"}], east_rates=[{}])
    assert (
        main(
            [
                "bill",
                "east",
                input_dir,
                str(tmp_path),
                "--building",
                "NJ1",
                "--weekly-limit",
                "37.5",
            ],
            spark,
        )
        == 0
    )
    assert (
        values(spark.read.parquet(f"{tmp_path}/east_bill"), "ot_hours", "payable")
        == [(2.5, 1072.5)] * 3
    )


def test_legacy_floats_flag_reproduces_floating_point_bill(spark, inputs, tmp_path):
    input_dir = inputs(
        rounded_timesheets=[{}],
        rounded_rates=[{"pay_rate_text": "10.50", "markup_rate_text": "0.13"}],
    )
    assert (
        main(["bill", "rounded", input_dir, str(tmp_path), "--legacy-floats"], spark)
        == 0
    )
    assert (
        values(spark.read.parquet(f"{tmp_path}/rounded_bill"), "bill") == [474.40] * 3
    )


def test_validation_error_is_reported_without_traceback(
    spark, inputs, tmp_path, capsys
):
    input_dir = inputs(east_rates=[{"markup_rate_text": "25%"}])
    assert main(["bill", "east", input_dir, str(tmp_path), "--strict"], spark) == 1
    assert "25%" in capsys.readouterr().err


def test_bill_workbooks_from_folder(spark, tmp_path):
    workbook_dir = tmp_path / "files"
    workbook_dir.mkdir()
    (workbook_dir / f"rounded_timesheets {MONDAY}.xlsx").write_bytes(
        build_upload("rounded_timesheets", ("TX1", "Lee", "Ann", 40))["content"]
    )
    (workbook_dir / "rounded_rates.xlsx").write_bytes(
        build_upload("rounded_rates", ("Ann Lee", "Yard", "Picker", 10.5, 0.13))[
            "content"
        ]
    )
    assert (
        main(
            [
                "bill-workbooks",
                "rounded",
                str(tmp_path),
                str(tmp_path),
                "--folder",
                str(workbook_dir),
            ],
            spark,
        )
        == 0
    )
    assert float(read_table(tmp_path / "rounded" / f"{MONDAY}.xlsx")[-1][-1]) == 474.80


def test_stream_deduplicates_available_records(spark, tmp_path):
    source_dir = tmp_path / "west_attendance.parquet"
    source_dir.mkdir()
    pq.write_table(
        build_arrow_table("west_attendance", [{}, {}]), source_dir / "delivery.parquet"
    )
    assert main(["stream", "deduplication", str(tmp_path), str(tmp_path)], spark) == 0
    assert distinct_records(spark, str(tmp_path)).count() == 1


def test_list_and_run_query(spark, inputs, tmp_path, capsys):
    assert main(["list"]) == 0
    assert (
        "duplicate_rate_keys: Workers listed more than once" in capsys.readouterr().out
    )
    assert (
        main(
            [
                "query",
                "duplicate_rate_keys",
                inputs(west_rates=[{}, {}]),
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/duplicate_rate_keys"), "rate_rows"
    ) == [2]
