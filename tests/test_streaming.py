"""Test that streaming jobs produce correct tables despite out-of-order data or a crash in any batch."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shiftbill.plans.books import Books
from shiftbill.sources.intake import EXTRA_CELLS, TABLE_SCHEMAS, get_table_layouts
from shiftbill.sources.landing import LandingZone
from shiftbill.streaming import alerts, attendance, billing, uploads
from shiftbill.streaming.runtime import read_stream, replay, await_all_queries
from tests.support.sheets import (
    get_accepted_rows,
    build_corrupt_lzma_workbook,
    judge_uploads,
    build_upload,
)
from tests.support.tables import (
    MONDAY,
    build_arrow_table,
    assert_matches_reference_sql,
    assert_same_rows,
    values,
    week,
)


class StreamingJobHarness:
    """Feeds batches of rows to a streaming job, restarting the job for each batch."""

    def __init__(self, job, books, folder):
        self.job = job
        self.books = books
        self.folder = folder
        self.deliveries = 0

    def deliver(self, **tables):
        self.deliveries += 1
        streams = {}
        for name, table in tables.items():
            input_dir = self.folder / "inbox" / name
            input_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                build_arrow_table(name, table) if isinstance(table, list) else table,
                input_dir / f"{self.deliveries}.parquet",
            )
            streams[name] = read_stream(self.books.spark, str(input_dir), name)
        await_all_queries(self.job(self.books.using(**streams), str(self.folder)))

    def forget_last_commit(self):
        """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
        for commit in self.folder.glob(f"progress/*/commits/*{self.deliveries - 1}*"):
            commit.unlink()


def deliver_out_of_order_with_crash(spark, job, data_dir, folder, *table_names):
    """Deliver the second half of each input before the first, simulating a crash before the final batch."""
    harness = StreamingJobHarness(job, Books(spark, data_dir), folder)
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names}
    harness.deliver(
        **{name: table.slice(len(table) // 2) for name, table in tables.items()}
    )
    harness.deliver(
        **{
            name: table.slice(10, len(table) // 2 - 10)
            for name, table in tables.items()
        }
    )
    harness.forget_last_commit()
    harness.deliver(**{name: table.slice(0, 10) for name, table in tables.items()})
    return str(folder)


@pytest.mark.parametrize(
    ("name", "job", "table"),
    [
        (
            "stream_daily_hours",
            attendance.start_daily_hours,
            attendance.daily_hours_table,
        ),
        ("stream_work_shifts", attendance.start_work_shifts, attendance.shifts_table),
        ("stream_overtime_alerts", alerts.start_overtime_alerts, alerts.alerts_table),
    ],
)
def test_output_tables_are_correct_after_crash_recovery(
    spark, awkward_dir, tmp_path, name, job, table
):
    output_dir = deliver_out_of_order_with_crash(
        spark, job, awkward_dir, tmp_path, "west_attendance"
    )
    assert_matches_reference_sql(table(spark, output_dir).read(), awkward_dir, name)


def test_agency_bill_and_quarantine_are_correct_after_crash_recovery(
    spark, awkward_dir, tmp_path
):
    output_dir = deliver_out_of_order_with_crash(
        spark, billing.start_agency_bill, awkward_dir, tmp_path, "west_attendance"
    )
    assert_matches_reference_sql(
        billing.agency_bill_table(spark, output_dir).read(),
        awkward_dir,
        "stream_west_agency_bill",
    )
    assert_matches_reference_sql(
        spark.read.parquet(f"{output_dir}/dropped_arrivals"),
        awkward_dir,
        "west_dropped_records",
    )


def test_deduplication_emits_each_record_exactly_once_despite_crash(
    spark, awkward_dir, tmp_path
):
    output_dir = deliver_out_of_order_with_crash(
        spark, attendance.start_deduplication, awkward_dir, tmp_path, "west_attendance"
    )
    assert_matches_reference_sql(
        attendance.distinct_records(spark, output_dir),
        awkward_dir,
        "stream_attendance_dedup",
    )


def test_streamed_uploads_match_batch_load_after_crash_recovery(
    spark, medium_dir, tmp_path
):
    landing = LandingZone(
        spark,
        deliver_out_of_order_with_crash(
            spark, uploads.start_workbook_intake, medium_dir, tmp_path, "workbooks"
        ),
    )
    reference_uploads = judge_uploads(
        pq.read_table(f"{medium_dir}/workbooks.parquet").to_pylist()
    )
    for table in TABLE_SCHEMAS:
        loaded_df = landing.read(table).drop(EXTRA_CELLS)
        expected = get_accepted_rows(reference_uploads, *get_table_layouts(table))
        assert_same_rows(
            loaded_df,
            [[row.get(column) for column in loaded_df.columns] for row in expected],
        )
    rejected = [
        (upload["upload_id"], upload["status"])
        for upload in reference_uploads
        if upload["status"] not in ("accepted", "superseded")
    ]
    assert_same_rows(
        landing.refused_uploads.read().select("upload_id", "status"), rejected
    )


def test_file_summary_uses_accepted_upload(spark, medium_dir):
    reference_uploads = judge_uploads(
        pq.read_table(f"{medium_dir}/workbooks.parquet").to_pylist()
    )
    expected = []
    for file_name in {upload["file_name"] for upload in reference_uploads}:
        file_uploads = [
            upload for upload in reference_uploads if upload["file_name"] == file_name
        ]
        num_rejected = sum(
            upload["status"] not in ("accepted", "superseded")
            for upload in file_uploads
        )
        accepted = [
            (upload["upload_id"], upload["layout"], upload["data_rows"])
            for upload in file_uploads
            if upload["status"] == "accepted"
        ]
        expected.append(
            (
                file_name,
                len(file_uploads),
                num_rejected,
                *(accepted[0] if accepted else (None, None, 0)),
            )
        )
    assert_same_rows(uploads.stream_workbook_intake(spark, medium_dir), expected)


def test_batches_are_bounded_by_bytes(spark, books, tmp_path):
    source = books(west_attendance=week(1, 2, 3, 4))
    source.table("west_attendance").write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/inbox"
    )
    max_batch_bytes = 2 * max(
        file.stat().st_size for file in tmp_path.glob("inbox/*.parquet")
    )
    stream_df = read_stream(
        spark, f"{tmp_path}/inbox", "west_attendance", max_batch_bytes
    )

    output_dir = replay(
        attendance.start_daily_hours, spark, source.data_dir, west_attendance=stream_df
    )
    table = attendance.daily_hours_table(spark, output_dir)
    assert (table.next_batch(), sorted(values(table.read(), "hours"))) == (
        2,
        [1, 2, 3, 4],
    )


def test_corrupt_upload_does_not_stop_stream(spark, inputs):
    workbooks = [
        build_upload("west_rates"),
        {**build_upload("east_rates"), "content": build_corrupt_lzma_workbook()},
    ]
    summary_df = uploads.stream_workbook_intake(
        spark, inputs(workbooks=workbooks)
    ).orderBy("file_name")
    assert values(summary_df, "faulty_uploads", "upload_id") == [(1, None), (0, 1)]


def test_alert_is_raised_updated_and_retracted(spark, books, tmp_path):
    harness = StreamingJobHarness(alerts.start_overtime_alerts, books(), tmp_path)
    table = alerts.alerts_table(spark, str(tmp_path))
    for records, expected in (
        (week(7, 7, 7, 7, 7, 7), [(5, "weekly", 2)]),
        (week(2), [(0, "daily", 4)]),
        (week(-2, -2), []),
    ):
        harness.deliver(west_attendance=records)
        assert (
            values(
                table.read(), "datediff(first_ot_date, week_start)", "cause", "ot_hours"
            )
            == expected
        )


def test_agency_week_is_deleted_when_no_lines_remain(spark, books, tmp_path):
    harness = StreamingJobHarness(
        billing.start_agency_bill, books(west_rates=[{}]), tmp_path
    )
    for records, expected in ((week(8), [(MONDAY, 208)]), (week(None, -8), [])):
        harness.deliver(west_attendance=records)
        assert (
            values(
                billing.agency_bill_table(spark, str(tmp_path)).read(),
                "week_start",
                "payable",
            )
            == expected
        )


def test_late_record_merges_two_shifts(spark, books, tmp_path):
    def make_attendance_row(start_hour, end_hour):
        return {
            "check_in": datetime(2024, 1, 8, start_hour),
            "check_out": datetime(2024, 1, 8, end_hour),
        }

    harness = StreamingJobHarness(attendance.start_work_shifts, books(), tmp_path)
    table = attendance.shifts_table(spark, str(tmp_path))
    for records, expected in (
        (
            [make_attendance_row(6, 9), make_attendance_row(10, 14)],
            [(6, 9, 1), (10, 14, 1)],
        ),
        ([make_attendance_row(9, 10)], [(6, 14, 3)]),
    ):
        harness.deliver(west_attendance=records)
        assert (
            sorted(
                values(table.read(), "hour(shift_start)", "hour(shift_end)", "records")
            )
            == expected
        )
