"""Input table schemas and the validation applied to every input before processing."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from shiftbill.errors import SchemaError
from shiftbill.functions.numbers import RATE, RECORDED_HOURS
from shiftbill.functions.sql import columns


def fields_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to ``data_type``."""
    return dict.fromkeys(names, data_type)


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


INGESTION_FIELDS = {
    "source_row": "bigint",
    "source_file": "string",
    "received_at": "timestamp_ntz",
}
_JOB_FIELDS = fields_of_type("string", "full_name", "department", "job_position")
_PAY_FIELDS = fields_of_type(RATE, "pay_rate", "updated_pay_rate")
_AGREED_RATE_FIELDS = {
    "markup_rate_text": "string",
    **fields_of_type(RATE, "bill_rate", "bill_ot_rate", "bonus_rate", "bonus_ot_rate"),
}
_TIMESHEET_WORKER_FIELDS = {
    "week_start": "date",
    **fields_of_type("string", "building", "agency", "last_name", "first_name"),
}
_TIMESHEET_HOURS_FIELDS = {
    "weekly_total": RECORDED_HOURS,
    **fields_of_type("string", "shift_name", "remarks"),
}

# Clock records that match on all of these fields are duplicates, regardless of ingestion metadata.
RECORD_FIELDS = {
    **fields_of_type(
        "string",
        "warehouse_no",
        "group_name",
        "employee_no",
        "agency",
        "last_name",
        "first_name",
    ),
    "worked_hours": RECORDED_HOURS,
    "check_date": "string",
    **fields_of_type("timestamp_ntz", "check_in", "check_out"),
    "remarks": "string",
}
WEST_RATE_FIELDS = {
    "employee_no": "string",
    **_JOB_FIELDS,
    **_PAY_FIELDS,
    **_AGREED_RATE_FIELDS,
}

INPUT_SCHEMAS: dict[str, dict[str, str]] = {
    "west_attendance": {**INGESTION_FIELDS, **RECORD_FIELDS},
    "warehouse_codes": fields_of_type("string", "warehouse_no", "building"),
    "west_rates": {"source_row": "bigint", **WEST_RATE_FIELDS},
    "rate_updates": {
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
        "change_type": "string",
        "effective_date": "date",
        **WEST_RATE_FIELDS,
    },
    "east_timesheets": {
        **INGESTION_FIELDS,
        **_TIMESHEET_WORKER_FIELDS,
        "full_name": "string",
        **_TIMESHEET_HOURS_FIELDS,
    },
    "east_rates": {
        "source_row": "bigint",
        "building": "string",
        **_JOB_FIELDS,
        **_PAY_FIELDS,
        "updated_ot_rate": RATE,
        **_AGREED_RATE_FIELDS,
    },
    "rounded_timesheets": {
        **INGESTION_FIELDS,
        **_TIMESHEET_WORKER_FIELDS,
        **_TIMESHEET_HOURS_FIELDS,
    },
    "rounded_rates": {
        "source_row": "bigint",
        **_JOB_FIELDS,
        **fields_of_type("string", "pay_rate_text", "markup_rate_text"),
    },
    "workbooks": {
        "upload_id": "bigint",
        **fields_of_type("string", "file_name", "layout"),
        "week_start": "date",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
    "west_double_time_rates": {
        "source_row": "bigint",
        "employee_no": "string",
        **fields_of_type(RATE, "bill_dt_rate", "bonus_dt_rate"),
    },
    "site_terms": {
        "term_id": "bigint",
        "site": "string",
        **fields_of_type("date", "first_day", "last_day"),
    },
    "paper_timesheets": {
        "source_row": "bigint",
        "week_start": "date",
        **fields_of_type("string", "building", "agency", "full_name"),
        "weekly_total": RECORDED_HOURS,
    },
}

OPTIONAL_COLUMNS = {
    "west_attendance": {"check_in", "check_out", "remarks"},
    "east_timesheets": {"shift_name", "remarks"},
    "rounded_timesheets": {"agency", "shift_name", "remarks"},
}

# Source types that are cast to the declared type instead of rejected, keyed by declared type and by column name.
_COMPATIBLE_TYPES_BY_TYPE = {
    "bigint": (IntegralType,),
    "timestamp_ntz": (TimestampType,),
    RATE: (NumericType,),
}
_COMPATIBLE_TYPES_BY_COLUMN = {
    "employee_no": (IntegralType,),
    "check_date": (DateType, TimestampNTZType),
    "pay_rate_text": (DecimalType, IntegralType),
    "markup_rate_text": (DecimalType, IntegralType),
}


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the input schema for ``table_name`` and cast its columns to the declared types.

    Missing optional columns are added as nulls, and unknown columns pass through unchanged.

    Raises:
        SchemaError: If required columns are missing or types are incompatible. Lists every such column.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for column, expected in INPUT_SCHEMAS[table_name].items():
        compatible = (
            NullType,
            *_COMPATIBLE_TYPES_BY_TYPE.get(expected, ()),
            *_COMPATIBLE_TYPES_BY_COLUMN.get(column, ()),
        )
        if column not in actual_types:
            if column in OPTIONAL_COLUMNS.get(table_name, ()):
                casts[column] = f"cast(NULL AS {expected})"
            else:
                errors.append(f"column {column} is missing")
        elif actual_types[column].simpleString() != expected:
            if isinstance(actual_types[column], compatible):
                casts[column] = f"cast({column} AS {expected})"
            else:
                errors.append(
                    f"column {column} is {actual_types[column].simpleString()}, not {expected}"
                )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.withColumns(columns(**casts)) if casts else df


def check_column_collisions(
    timesheets: DataFrame, added_columns: Iterable[str]
) -> None:
    """Raise ``SchemaError`` if the timesheets already contain a column that billing adds."""
    reserved = set(added_columns)
    collisions = [column for column in timesheets.columns if column.lower() in reserved]
    if collisions:
        raise SchemaError(
            f"the timesheets already have columns that the bill adds: {', '.join(collisions)}"
        )
