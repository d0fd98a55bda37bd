"""The West bill with each attendance file treated as one pay period."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shiftbill.operators.hours import compute_hours_per_file
from shiftbill.operators.pricing import west_lines
from shiftbill.operators.report import WEST_LAYOUT, assemble_bill
from shiftbill.plans.books import Books

_LAYOUT = replace(WEST_LAYOUT, period="source_file", between=())


def bill_per_file(books: Books) -> DataFrame:
    """Build one bill per ``source_file``. The weekly limit applies once per file, however many weeks it spans."""
    lines = west_lines(
        compute_hours_per_file(books.records, books.policy), books.card("west")
    )
    return assemble_bill(lines, _LAYOUT).withColumnRenamed(
        "weekly_total", "period_total"
    )


def west_file_period_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy per-file West bills for reconciliation against bills already sent."""
    return bill_per_file(Books(spark, data_dir))
