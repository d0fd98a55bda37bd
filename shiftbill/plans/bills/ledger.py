"""Ledger table combining the priced lines of all three bills."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.plans.books import BILL_TYPES, Books
from shiftbill.session import new_scratch_path
from shiftbill.sources.tables import overwrite_week_partitions

BY_TYPE_AND_WEEK = ("bill_type", "week_start")


def publish_ledger(books: Books, output_dir: str) -> DataFrame:
    """Write and return ``ledger``, partitioned by bill type and week, overwriting only the weeks in ``books``."""
    lines = books.ledger().hint("rebalance", *BY_TYPE_AND_WEEK)
    return overwrite_week_partitions(
        lines, f"{output_dir}/ledger", books.weeks(*BILL_TYPES), BY_TYPE_AND_WEEK
    )


def billing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every billed line with lineage to its source hours row and rate card row."""
    return publish_ledger(Books(spark, data_dir), new_scratch_path(spark, "ledger"))
