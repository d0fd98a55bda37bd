"""Detect date and number strings that cannot be parsed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shiftbill.errors import UnparseableValueError
from shiftbill.frames import union_all
from shiftbill.functions import dates, numbers

COLUMN_PARSERS = {
    "west_attendance": {"check_date": dates.work_date},
    "west_rates": {"markup_rate_text": numbers.markup},
    "east_rates": {"markup_rate_text": numbers.markup},
    "rounded_rates": {
        "markup_rate_text": numbers.markup,
        "pay_rate_text": numbers.currency,
    },
}


def find_unparseable_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per non-null input value that parses to null, whether or not a bill uses it."""
    return union_all(
        df.filter(f"{column} IS NOT NULL AND {parse(column)} IS NULL").selectExpr(
            f"'{table_name}' AS table_name",
            "source_row",
            f"'{column}' AS column_name",
            f"{column} AS raw_text",
        )
        for table_name, df in tables.items()
        for column, parse in COLUMN_PARSERS.get(table_name, {}).items()
    )


def raise_on_unparseable_values(parse_failures: DataFrame) -> None:
    """Raise ``UnparseableValueError`` describing one of the parse failures, if there are any."""
    failure = parse_failures.first()
    if failure is not None:
        details = ", ".join(
            f"{name}={value!r}" for name, value in failure.asDict().items()
        )
        raise UnparseableValueError(
            f"a strict run stops at an unreadable value: {details}"
        )
