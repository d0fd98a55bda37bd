"""Build and publish the three weekly bills from their input tables."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.operators.report import assemble_bill
from shiftbill.operators.unreadable import (
    find_unparseable_values,
    raise_on_unparseable_values,
)
from shiftbill.plans.books import Books
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy
from shiftbill.session import run_concurrently, new_scratch_path
from shiftbill.sources.batches import write_run_output, write_batch
from shiftbill.sources.tables import overwrite_week_partitions


def bill_path(output_dir: str, bill_type: str) -> str:
    """Return the path of a published bill table."""
    return f"{output_dir}/{bill_type}_bill"


def write_bill(
    bill: DataFrame, output_dir: str, bill_type: str, weeks: DataFrame
) -> DataFrame:
    """Overwrite the published table's partitions for ``weeks`` with ``bill`` and return the table."""
    return overwrite_week_partitions(
        bill, bill_path(output_dir, bill_type), weeks, order_by=["line_no"]
    )


def publish_bill(
    books: Books, bill_type: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Bill every week in ``books`` and return the published table.

    Writes ``<bill_type>_bill`` under ``output_dir``, overwriting the week partitions present in the input.
    Also writes the run's ``<bill_type>_unreadable_values`` and, for West, ``west_dropped_records``.
    Records with an unparseable date are dropped and unparseable numbers become null. In ``strict`` mode,
    any unparseable value raises an error before anything is written.
    """
    inputs = books.inputs(bill_type)
    lines = books.lines(bill_type)
    layout = books.layout(bill_type)
    if strict:
        raise_on_unparseable_values(find_unparseable_values(inputs))

    def write_quarantine_tables() -> None:
        tables_to_check = dict(inputs)
        if bill_type == "west":
            # The dropped records contain every unparseable date, so checking only those avoids a full scan.
            tables_to_check["west_attendance"] = write_run_output(
                books.dropped_records, f"{output_dir}/west_dropped_records"
            )
        write_batch(
            find_unparseable_values(tables_to_check),
            f"{output_dir}/{bill_type}_unreadable_values",
        )

    def publish() -> DataFrame:
        return write_bill(
            assemble_bill(lines, layout), output_dir, bill_type, books.weeks(bill_type)
        )

    return run_concurrently(books.spark, publish, write_quarantine_tables)[0]


def run_bill(
    spark: SparkSession,
    bill_type: str,
    input_dir: str,
    output_dir: str,
    policy: OvertimePolicy = STANDARD_POLICY,
    east_building: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run ``publish_bill`` on the inputs in ``input_dir``, writing to ``output_dir``."""
    return publish_bill(
        Books(spark, input_dir, policy, east_building), bill_type, output_dir, strict
    )


def west_weekly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill clock records under the daily overtime rules, with day columns and agency subtotals."""
    return run_bill(spark, "west", data_dir, new_scratch_path(spark, "west-bill"))


def east_weekly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill each building's timesheets at that building's rates, with agency subtotals."""
    return run_bill(spark, "east", data_dir, new_scratch_path(spark, "east-bill"))


def east_building_bill(
    spark: SparkSession, data_dir: str, building: str = "NJ1"
) -> DataFrame:
    """Bill all timesheets at one building's rates, regardless of where the hours were worked."""
    return run_bill(
        spark,
        "east",
        data_dir,
        new_scratch_path(spark, "east-bill"),
        east_building=building,
    )


def rounded_weekly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill timesheets at marked-up rates rounded to whole cents, with building subtotals."""
    return run_bill(spark, "rounded", data_dir, new_scratch_path(spark, "rounded-bill"))
