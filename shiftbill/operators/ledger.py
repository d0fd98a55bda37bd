"""Combine the hours and priced lines of the three bill types into tables with common schemas."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from shiftbill.frames import union_all
from shiftbill.functions.numbers import HOURS, MONEY, as_money
from shiftbill.functions.sql import columns
from shiftbill.operators.cards import MATCH_KEYS
from shiftbill.operators.hours import HOUR_TOTALS
from shiftbill.operators.ordered import number_by_position
from shiftbill.operators.records import WORKER_KEY
from shiftbill.schemas import fields_of_type

_HOURS_ROW_SCHEMA = {
    "bill_type": "string",
    "week_start": "date",
    "sheet_row": "bigint",
    **fields_of_type("string", *WORKER_KEY),
}
_PRICING_SCHEMA = {
    "rate_row": "bigint",
    **fields_of_type("string", "name_key", "department", "job_position"),
    **fields_of_type(HOURS, *HOUR_TOTALS),
    **fields_of_type(MONEY, "salary", "bonus", "billed"),
}

PRICED_LINE_SCHEMA = {**_HOURS_ROW_SCHEMA, **_PRICING_SCHEMA}
COMBINED_HOURS_COLUMNS = (*_HOURS_ROW_SCHEMA, "name_key", *HOUR_TOTALS)
LEDGER_COLUMNS = (*_HOURS_ROW_SCHEMA, "match_no", *_PRICING_SCHEMA)
LINE_SUM_COLUMNS = ("rate_row", "card_rows", "lines", *HOUR_TOTALS, "salary", "billed")

NULL_STRING = "cast(NULL AS string)"
_TIMESHEET_COLUMN_MAPPING = {
    "sheet_row": "source_row",
    "employee_no": NULL_STRING,
    "group_name": NULL_STRING,
}
_COLUMN_MAPPINGS = {
    "west": {"sheet_row": "cast(NULL AS bigint)", "billed": "payable"},
    "east": {**_TIMESHEET_COLUMN_MAPPING, "billed": "payable"},
    "rounded": {
        **_TIMESHEET_COLUMN_MAPPING,
        "billed": as_money("bill"),
        "bonus": f"cast(NULL AS {MONEY})",
    },
}


def union_bill_types(
    dfs_by_bill_type: Mapping[str, DataFrame], output_columns: Collection[str]
) -> DataFrame:
    """Union the hours or lines of several bill types after mapping them to common column names."""

    def align_columns(bill_type: str, df: DataFrame) -> DataFrame:
        source_exprs = {
            "bill_type": f"'{bill_type}'",
            "match_no": "coalesce(match_no, 1)",
            **_COLUMN_MAPPINGS[bill_type],
        }
        return df.selectExpr(
            *(
                f"{source_exprs[name]} AS {name}" if name in source_exprs else name
                for name in output_columns
            )
        )

    return union_all(
        align_columns(bill_type, df) for bill_type, df in dfs_by_bill_type.items()
    )


def with_line_counts(lines: DataFrame) -> DataFrame:
    """Add counts of 1 to unaggregated lines, such as a published ledger's, so reports can treat them as aggregates."""
    return (
        lines
        if "lines" in lines.columns
        else lines.selectExpr("*", "1L AS card_rows", "1L AS lines")
    )


def number_matches(card: DataFrame, bill_type: str) -> DataFrame:
    """Add ``match_no``, the row number of each rate card row within its join key.

    Numbering the rate card avoids shuffling the priced lines, which are far larger.
    """
    return number_by_position(card, MATCH_KEYS[bill_type], "rate_row", "match_no")


def first_matches(card: DataFrame, bill_type: str) -> DataFrame:
    """Deduplicate the rate card, keeping the first row per join key with its ``match_no``."""
    return number_matches(card, bill_type).filter("match_no = 1")


def later_matches(card: DataFrame, bill_type: str) -> DataFrame:
    """Return all but the first rate card row per join key, with ``match_no`` capped at 3."""
    duplicates = number_matches(card, bill_type).filter("match_no > 1")
    return duplicates.withColumns(columns(match_no="least(match_no, 3)"))
