"""Input table builders with defaults, so tests specify only the relevant fields. All names are fictional."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shiftbill import crosscheck
from shiftbill.schemas import INPUT_SCHEMAS

MONDAY = date(2024, 1, 8)
ON_TIME_RECEIVED_AT = datetime(2024, 1, 15, 9)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,6)": pa.decimal128(12, 6),
    "binary": pa.binary(),
}
_DEFAULTS = {
    "source_file": "sheet.xlsx",
    "received_at": ON_TIME_RECEIVED_AT,
    "week_start": MONDAY,
    "warehouse_no": "W1",
    "building": "NJ1",
    "group_name": "Day",
    "employee_no": "E1",
    "agency": "Acme",
    "last_name": "Lee",
    "first_name": "Ann",
    "full_name": "Ann Lee",
    "worked_hours": 8,
    "weekly_total": 40,
    "check_date": MONDAY.isoformat(),
    "department": "Inbound",
    "job_position": "Picker",
    "pay_rate": 20,
    "pay_rate_text": "$20.00",
    "updated_pay_rate": 21,
    "updated_ot_rate": 31.5,
    "markup_rate_text": "0.3",
    "bill_rate": 26,
    "bill_ot_rate": 39,
    "bonus_rate": 0,
    "bonus_ot_rate": 0,
    "change_type": "upsert",
    "effective_date": MONDAY,
}
_WAREHOUSE_CODES = [
    {"warehouse_no": f"W{number}", "building": f"CA{number}"} for number in (1, 2, 3)
]


def build_arrow_table(table_name, rows):
    """Build an Arrow table from ``rows``, filling in defaults. Omitted IDs default to the 1-based row number."""
    schema = INPUT_SCHEMAS[table_name]

    def resolve_value(row, row_number, column):
        value = row.get(
            column, row_number if schema[column] == "bigint" else _DEFAULTS.get(column)
        )
        return (
            Decimal(str(value))
            if value is not None and schema[column].startswith("decimal")
            else value
        )

    return pa.table(
        {
            column: pa.array(
                [
                    resolve_value(row, row_number, column)
                    for row_number, row in enumerate(rows, 1)
                ],
                _ARROW_TYPES[data_type],
            )
            for column, data_type in schema.items()
        }
    )


def write_inputs(folder, **rows):
    rows.setdefault("warehouse_codes", _WAREHOUSE_CODES)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def week(*days, start=MONDAY, **overrides):
    """Build daily attendance records from ``start``. Each day is an hours value, a tuple of them, or None to skip."""
    return [
        {
            "check_date": (start + timedelta(offset)).isoformat(),
            "worked_hours": hours,
            **overrides,
        }
        for offset, day in enumerate(days)
        if day is not None
        for hours in (day if isinstance(day, tuple) else (day,))
    ]


def values(df, *columns):
    """Collect rows as tuples, or scalars for a single column. Decimals become floats to match test literals."""
    rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in df.selectExpr(*columns).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(rows):
    """Convert rows to a multiset. Decimals stay exact; floats are rounded to 11 significant digits."""
    if hasattr(rows, "toArrow"):
        rows = zip(
            *(column.to_pylist() for column in rows.toArrow().columns), strict=True
        )
    return Counter(
        tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with the input tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
        )
    return connection


def query_reference_result(folder, sql_name, query="SELECT * FROM result"):
    """Run ``query`` with the reference SQL file ``sql_name`` available as the ``result`` CTE."""
    with connect_duckdb(folder) as connection:
        return connection.sql(
            f"WITH result AS ({crosscheck.build_statement(sql_name)}) {query}"
        ).fetchall()


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}\nmissing: {list(expected - actual)[:3]}"


def assert_matches_reference_sql(df, folder, sql_name):
    with connect_duckdb(folder) as connection:
        expected = connection.sql(crosscheck.build_statement(sql_name))
        assert df.columns == list(
            expected.columns
        ), f"{df.columns} are not {expected.columns}"
        assert_same_rows(df, expected.fetchall())
