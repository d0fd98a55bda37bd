"""Validate uploaded workbooks and load them into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.session import new_scratch_path
from shiftbill.sources.batches import write_batch
from shiftbill.sources.intake import (
    EXTRA_CELLS,
    Intake,
    get_table_layouts,
    filter_relevant_uploads,
)
from shiftbill.sources.landing import LandingZone
from shiftbill.sources.tables import read_input


def validate_uploads(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Return each upload's validation status and quarantine invalid uploads in this run's ``refused_uploads``."""
    intake = Intake(uploads, layouts=())
    write_batch(intake.refused_uploads(), f"{output_dir}/refused_uploads")
    return intake.verdicts.selectExpr(
        "upload_id", "file_name", "layout", "status", "bad_header", "data_rows"
    )


def workbook_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload as invalid, superseded by a newer upload of the same file, or accepted."""
    return validate_uploads(
        read_input(spark, data_dir, "workbooks"), new_scratch_path(spark, "intake")
    )


def _load_landing_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    landing = LandingZone(spark, new_scratch_path(spark, "landing"), [table_name])
    landing.load(
        filter_relevant_uploads(
            read_input(spark, data_dir, "workbooks"), get_table_layouts(table_name)
        )
    )
    return landing.read(table_name)


def load_attendance_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clock records from all accepted attendance workbooks into one typed table."""
    return _load_landing_table(spark, data_dir, "attendance")


def load_timesheet_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the known columns from all accepted timesheet workbooks (both layouts) into one typed table."""
    return _load_landing_table(spark, data_dir, "timesheets").drop(EXTRA_CELLS)


def load_rate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all accepted rate card workbooks (all three layouts) into one typed table."""
    return _load_landing_table(spark, data_dir, "rates")
