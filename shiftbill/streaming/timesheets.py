"""Price East and Rounded timesheet rows as they arrive. The rate cards are static inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftbill.frames import materialize
from shiftbill.functions.numbers import HOURS, MONEY, total
from shiftbill.functions.sql import alias_exprs
from shiftbill.operators.ledger import PRICED_LINE_SCHEMA, union_bill_types
from shiftbill.plans.books import TIMESHEET_BILLS, Books
from shiftbill.schemas import fields_of_type
from shiftbill.session import run_concurrently
from shiftbill.sources.batches import AppendTable, KeyedTable
from shiftbill.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay,
    start_update_query,
)

_BUILDING_WEEK_FIELDS = {
    "bill_type": "string",
    "week_start": "date",
    "building": "string",
}
_TOTALS_FIELDS = {
    **fields_of_type("bigint", "lines", "unpriced_lines"),
    **fields_of_type(HOURS, "hours", "ot_hours"),
    "billed": MONEY,
}


def lines_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of priced lines written by ``start_timesheet_billing``."""
    return AppendTable(spark, f"{output_dir}/timesheet_lines", PRICED_LINE_SCHEMA)


def building_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of running totals maintained by ``start_timesheet_billing``."""
    return KeyedTable(
        spark,
        f"{output_dir}/building_totals",
        {**_BUILDING_WEEK_FIELDS, **_TOTALS_FIELDS},
        tuple(_BUILDING_WEEK_FIELDS),
    )


def _update_running_totals(
    table: KeyedTable, lines_df: DataFrame, batch_id: int
) -> None:
    """Add the lines to the running totals, starting from the pre-batch totals so that retries are idempotent."""
    increments_df = lines_df.selectExpr(
        *table.key,
        "1L AS lines",
        "int(billed IS NULL) AS unpriced_lines",
        "weekly_total AS hours",
        "ot_hours",
        "billed",
        "true AS fresh",
    )
    agg_exprs = alias_exprs(
        **{name: total(name, data_type) for name, data_type in _TOTALS_FIELDS.items()},
        touched="any(fresh)",
    )
    combined_df = increments_df.unionByName(
        table.read(before=batch_id), allowMissingColumns=True
    )
    table.upsert(
        combined_df.groupBy(*table.key).agg(*agg_exprs).filter("touched"), batch_id
    )


def start_timesheet_billing(
    books: Books, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Append each micro-batch's priced lines and add them to the building totals.

    The rate card join runs as a batch job so that Spark can split partitions skewed by a frequent name.
    """
    spark = books.spark
    rate_cards = {bill_type: books.card(bill_type) for bill_type in TIMESHEET_BILLS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours_df = batch_df.withColumnRenamed("sheet_row", "source_row")
        priced_dfs = {
            bill_type: books.price(
                bill_type, hours_df.filter(f"bill_type = '{bill_type}'"), card_df
            )
            for bill_type, card_df in rate_cards.items()
        }
        lines_df = materialize(union_bill_types(priced_dfs, PRICED_LINE_SCHEMA))
        run_concurrently(
            spark,
            lambda: lines_table(spark, output_dir).append(lines_df, batch_id),
            lambda: _update_running_totals(
                building_totals_table(spark, output_dir), lines_df, batch_id
            ),
        )

    return [
        start_update_query(
            books.combined_hours(TIMESHEET_BILLS),
            process_batch,
            output_dir,
            "timesheet_billing",
            trigger,
        )
    ]


def stream_timesheet_billing(
    spark: SparkSession, data_dir: str, **streams: DataFrame
) -> DataFrame:
    """Replay and price all timesheet rows, and return each building's weekly totals."""
    output_dir = replay(
        start_timesheet_billing,
        spark,
        data_dir,
        "east_timesheets",
        "rounded_timesheets",
        **streams,
    )
    return building_totals_table(spark, output_dir).read()
