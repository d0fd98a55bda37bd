"""Rebill West weeks affected by late-arriving clock records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbill.frames import materialize
from shiftbill.functions.dates import is_late
from shiftbill.functions.numbers import (
    HOURS,
    MONEY,
    OVERTIME_RATE,
    RATE,
    RATIO,
    as_hours,
    total_money,
)
from shiftbill.functions.sql import alias_exprs
from shiftbill.operators.hours import (
    HOUR_TOTALS,
    drop_zero_weeks,
    pivot_days,
    split_pivoted_weeks,
    weekly_hours,
)
from shiftbill.operators.pricing import west_lines
from shiftbill.operators.records import WORKER_KEY, WORKER_WEEK_KEY
from shiftbill.plans.books import Books
from shiftbill.policy import DAY_COLUMNS
from shiftbill.schemas import fields_of_type
from shiftbill.session import run_concurrently, new_scratch_path
from shiftbill.sources.batches import AppendTable, KeyedTable, collect_partition_values

_IS_LATE = is_late("received_at", "week_start")
_HOURS_COLUMNS = (*WORKER_WEEK_KEY, *DAY_COLUMNS, *HOUR_TOTALS)
_HOUR_CHANGES = dict(
    zip(("hours_change", "reg_change", "ot_change"), HOUR_TOTALS, strict=True)
)

_WORKER_WEEK_SCHEMA = {"week_start": "date", **fields_of_type("string", *WORKER_KEY)}
_LINE_SCHEMA = {
    **_WORKER_WEEK_SCHEMA,
    "rate_row": "bigint",
    **fields_of_type("string", "department", "job_position"),
    **fields_of_type(HOURS, *DAY_COLUMNS, *HOUR_TOTALS),
    "updated_pay_rate": RATE,
    "updated_ot_rate": OVERTIME_RATE,
    "markup_rate": RATIO,
    **fields_of_type(MONEY, "salary", "bonus", "payable"),
}
_ADJUSTMENT_SCHEMA = {
    **_WORKER_WEEK_SCHEMA,
    "change_type": "string",
    **fields_of_type(HOURS, *_HOUR_CHANGES),
    "payable_change": MONEY,
}


def billed_lines_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of currently billed West lines."""
    return KeyedTable(
        spark,
        f"{output_dir}/west_lines",
        _LINE_SCHEMA,
        (*WORKER_WEEK_KEY, "rate_row"),
        ["week_start"],
    )


def _adjustments_table(spark: SparkSession, output_dir: str) -> AppendTable:
    return AppendTable(spark, f"{output_dir}/west_adjustments", _ADJUSTMENT_SCHEMA)


def read_adjustments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the adjustments from all committed merges."""
    return _adjustments_table(spark, output_dir).read(
        before=billed_lines_table(spark, output_dir).next_batch()
    )


def compare_lines(original: DataFrame, revised: DataFrame) -> DataFrame:
    """Return one adjustment per worker-week with changed hours, counting hours once across rate card matches."""
    compare_cols = (*WORKER_WEEK_KEY, *HOUR_TOTALS, "payable")
    combined = original.selectExpr(*compare_cols, "false AS final").union(
        revised.selectExpr(*compare_cols, "true AS final")
    )
    hour_changes = {
        change_col: as_hours(
            f"coalesce(max(if(final, {hours_col}, NULL)), 0) - coalesce(max(if(final, NULL, {hours_col})), 0)"
        )
        for change_col, hours_col in _HOUR_CHANGES.items()
    }
    return (
        combined.groupBy(*WORKER_WEEK_KEY)
        .agg(
            *alias_exprs(
                change_type="CASE WHEN every(final) THEN 'added' WHEN any(final) THEN 'changed' ELSE 'removed' END",
                **hour_changes,
                payable_change=total_money("if(final, payable, -payable)"),
            )
        )
        .filter(" OR ".join(f"{change_col} != 0" for change_col in _HOUR_CHANGES))
    )


def publish_initial_bill(books: Books, output_dir: str) -> None:
    """Bill weeks that have never been written to the table, using only on-time records."""
    lines_table = billed_lines_table(books.spark, output_dir)
    adjustments = _adjustments_table(books.spark, output_dir)
    batch_id = lines_table.next_batch()
    if adjustments.next_batch() > batch_id:
        # Clear adjustments left under this batch ID by an interrupted merge, or this commit would expose them.
        adjustments.append(adjustments.read().limit(0), batch_id)
    is_new_week = ~F.col("week_start").isin(
        collect_partition_values(lines_table.changes.read(), "week_start")
    )
    on_time_hours = weekly_hours(
        books.records.filter(is_new_week).filter(f"NOT {_IS_LATE}"), books.policy
    )
    lines_table.upsert(west_lines(on_time_hours, books.card("west")), batch_id)


def merge_late_records(books: Books, output_dir: str) -> None:
    """Rebill every worker-week whose hours differ from those billed; ``books`` must contain all its records.

    This covers both late records and on-time records that arrived after a previous run.

    Adjustments are written first and become visible only once the lines are committed, so a run interrupted
    between the two writes can be retried. The merge is idempotent.
    """
    spark = books.spark
    lines_table = billed_lines_table(spark, output_dir)
    adjustments = _adjustments_table(spark, output_dir)
    batch_id = lines_table.next_batch()

    worked_hours = materialize(
        split_pivoted_weeks(
            pivot_days(books.records, books.policy), books.policy
        ).select(*_HOURS_COLUMNS)
    )
    existing_lines = lines_table.read().filter(
        F.col("week_start").isin(collect_partition_values(worked_hours, "week_start"))
    )
    changed_hours = materialize(
        worked_hours.join(existing_lines, list(_HOURS_COLUMNS), "anti")
    )
    revised_hours = drop_zero_weeks(changed_hours)
    billed_lines, revised_lines = run_concurrently(
        spark,
        lambda: materialize(lines_table.matching(changed_hours, WORKER_WEEK_KEY)),
        lambda: materialize(
            west_lines(revised_hours, books.card("west")).selectExpr(*_LINE_SCHEMA)
        ),
    )
    adjustments.append(compare_lines(billed_lines, revised_lines), batch_id)
    lines_table.merge(billed_lines, revised_lines, batch_id)


def rebill(books: Books, output_dir: str) -> DataFrame:
    """Publish the initial bill for new weeks, merge late records, and return all adjustments to date."""
    books.inputs("west")
    publish_initial_bill(books, output_dir)
    merge_late_records(books, output_dir)
    return read_adjustments(books.spark, output_dir)


def late_record_rebill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing adjustments caused by late-arriving records, per worker-week."""
    return rebill(Books(spark, data_dir), new_scratch_path(spark, "rebill"))
