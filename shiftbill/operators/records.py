"""Clean and validate raw attendance records for billing."""

from pyspark.sql import DataFrame

from shiftbill.functions import dates
from shiftbill.functions.names import remove_spaces
from shiftbill.functions.sql import all_not_null, columns
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy

# Overtime limits apply to each worker key, so someone in two buildings has two sets of limits.
WORKER_KEY = (
    "employee_no",
    "agency",
    "building",
    "group_name",
    "last_name",
    "first_name",
)
WORKER_WEEK_KEY = ("week_start", *WORKER_KEY)
# Day labourers share an employee number, so the name is also needed to identify a person.
PERSON_KEY = ("employee_no", "name_key")

CLEAN_COLUMNS = (
    *("source_row", "source_file", "received_at", "week_start", "work_date"),
    *WORKER_KEY,
    *("name_key", "worked_hours", "check_in", "check_out"),
)
DROPPED_COLUMNS = (
    *("source_row", "source_file", "reason"),
    *("warehouse_no", "employee_no", "check_date", "worked_hours"),
)

IS_COMPLETE = all_not_null(("work_date", *WORKER_KEY))


def select_attendance(attendance: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the attendance columns needed for billing, plus ``extra_columns``."""
    return attendance.selectExpr(
        *(
            "source_row",
            "source_file",
            "received_at",
            "warehouse_no",
            "group_name",
            "employee_no",
            "agency",
        ),
        *(
            "last_name",
            "first_name",
            "worked_hours",
            "check_date",
            "check_in",
            "check_out",
        ),
        *extra_columns,
    )


def with_week(
    records: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``week_start`` of each ``work_date``."""
    return records.withColumns(
        columns(week_start=dates.week_start("work_date", policy.first_weekday))
    )


def with_work_date(
    attendance: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``work_date`` and its ``week_start``. A record is never split at midnight."""
    # Without the explode, Spark would inline the expression into every downstream date filter and re-parse the text.
    work_date_expr = f"explode(array({dates.work_date('check_date')}))"
    return with_week(attendance.withColumns(columns(work_date=work_date_expr)), policy)


def map_building(records: DataFrame, warehouse_codes: DataFrame) -> DataFrame:
    """Look up each record's ``building`` by warehouse code; null for an unknown code."""
    return records.join(
        warehouse_codes.selectExpr("warehouse_no", "building"), "warehouse_no", "left"
    )


def lowercase_names(records: DataFrame) -> DataFrame:
    """Lowercase first and last names so that a worker's records are grouped case-insensitively."""
    return records.withColumns(
        columns(last_name="lower(last_name)", first_name="lower(first_name)")
    )


def with_name_key(records: DataFrame) -> DataFrame:
    """Add ``name_key``. Names must already be lowercase."""
    return records.withColumns(
        columns(name_key=remove_spaces("concat(first_name, last_name)"))
    )


def drop_incomplete_records(records: DataFrame) -> DataFrame:
    """Drop records with a null date or worker key column. Empty strings do not count as missing."""
    return records.filter(IS_COMPLETE)


def find_incomplete_records(
    records: DataFrame, raw_date_column: str = "check_date"
) -> DataFrame:
    """Return incomplete records with the first applicable ``reason``; ``raw_date_column`` is the unparsed date."""
    reason = f"""CASE
        WHEN {raw_date_column} IS NULL THEN 'no_date'
        WHEN work_date IS NULL THEN 'unreadable_date'
        WHEN warehouse_no IS NULL THEN 'no_warehouse'
        WHEN building IS NULL THEN 'unmapped_warehouse'
        WHEN employee_no IS NULL THEN 'no_employee'
        WHEN agency IS NULL THEN 'no_agency'
        WHEN group_name IS NULL THEN 'no_group'
        ELSE 'no_name' END"""
    return records.filter(f"NOT ({IS_COMPLETE})").withColumns(columns(reason=reason))


def enrich_attendance_records(
    attendance: DataFrame,
    warehouse_codes: DataFrame,
    policy: OvertimePolicy = STANDARD_POLICY,
    *extra_columns: str,
) -> DataFrame:
    """Add the work date, week and building to all records, including incomplete ones."""
    return map_building(
        with_work_date(select_attendance(attendance, *extra_columns), policy),
        warehouse_codes,
    )


def clean_records(
    attendance: DataFrame,
    warehouse_codes: DataFrame,
    policy: OvertimePolicy = STANDARD_POLICY,
    *extra_columns: str,
) -> DataFrame:
    """Return normalised, billable records. Duplicates and null, zero or negative hours are kept."""
    complete_records = drop_incomplete_records(
        enrich_attendance_records(attendance, warehouse_codes, policy, *extra_columns)
    )
    return with_name_key(lowercase_names(complete_records)).selectExpr(
        *CLEAN_COLUMNS, *extra_columns
    )


def dropped_records(attendance: DataFrame, warehouse_codes: DataFrame) -> DataFrame:
    """Return the records rejected by ``clean_records``, each with the first applicable reason."""
    return find_incomplete_records(
        enrich_attendance_records(attendance, warehouse_codes)
    ).selectExpr(*DROPPED_COLUMNS)


def get_valid_clock_intervals(
    records: DataFrame, max_duration_seconds: int | None = None
) -> DataFrame:
    """Return records that clock out after clocking in, adding ``start`` and ``stop`` in whole seconds."""
    intervals = records.withColumns(
        columns(
            start=dates.clock_seconds("check_in"), stop=dates.clock_seconds("check_out")
        )
    ).filter("stop > start")
    return (
        intervals
        if max_duration_seconds is None
        else intervals.filter(f"stop - start <= {max_duration_seconds}")
    )
