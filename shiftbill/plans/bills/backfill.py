"""Resumable backfill of weekly bills.

A week is committed only once it is recorded in ``finished_weeks``, which is written after the week's rows. Each
run skips committed weeks and overwrites the rest, so partial output from an interrupted run is replaced.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbill.frames import union_all
from shiftbill.functions.numbers import total_hours, total_money
from shiftbill.functions.sql import alias_exprs, text_array
from shiftbill.operators.report import LAYOUTS, assemble_bill
from shiftbill.plans.bills.weekly import bill_path, write_bill
from shiftbill.plans.books import BILL_TYPES, Books
from shiftbill.schemas import to_ddl
from shiftbill.session import run_concurrently, new_scratch_path
from shiftbill.sources.batches import (
    AppendTable,
    list_committed_batches,
    next_batch,
    write_batch,
)
from shiftbill.sources.paths import glob


def finished_weeks(spark: SparkSession, output_dir: str, bill_type: str) -> AppendTable:
    """Return the commit log of a bill's published weeks and the run that published each."""
    return AppendTable(
        spark,
        f"{output_dir}/finished_weeks/{bill_type}",
        {"week_start": "date", "run_no": "int"},
    )


def _get_run_number(
    spark: SparkSession, output_dir: str, previous_runs: Sequence[int]
) -> int:
    """Return this run's number. The first run always consumes a number; later runs do so only if they publish."""
    marker_path = f"{output_dir}/first_run"
    if previous_runs or next_batch(spark, marker_path):
        return 1 + max(previous_runs, default=1)
    write_batch(spark.sql("SELECT current_timestamp() AS started_at"), marker_path)
    return 1


def _stage_pending_hours(
    books: Books, output_dir: str, bill_type: str, committed_weeks: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Stage pending hours by week and return them with the pending weeks. Restarts reuse them until inputs change."""
    spark, hours = books.spark, books.hours(bill_type)
    staging_path = (
        f"{output_dir}/landed_hours/{bill_type}-{books.hours_version(bill_type)}"
    )
    pending_hours = hours.filter(~F.col("week_start").isin(committed_weeks)).hint(
        "rebalance", "week_start"
    )
    batch_dir = list_committed_batches(spark, staging_path).get(0)
    if batch_dir is None:
        if committed_weeks and pending_hours.isEmpty():
            return pending_hours, []
        batch_dir = write_batch(
            pending_hours, staging_path, partition_by=["week_start"]
        )
    staged_weeks = {
        partition.rpartition("=")[2]
        for partition in glob(spark, batch_dir, "week_start=*")
    }
    return spark.read.schema(hours.schema).parquet(batch_dir), sorted(
        staged_weeks.difference(committed_weeks)
    )


def backfill(
    books: Books,
    output_dir: str,
    bill_types: Sequence[str] = BILL_TYPES,
    first_week: date = date.min,
    last_week: date = date.max,
    weeks_per_step: int = 13,
) -> None:
    """Publish all unpublished weeks that start between ``first_week`` and ``last_week``, inclusive.

    The input is read once and staged in ``landed_hours``. Each step then reads, prices, writes and commits
    ``weeks_per_step`` staged weeks, which bounds the work lost to an interruption.
    """
    spark = books.spark
    books.inputs(*bill_types)
    commit_logs = {
        bill_type: finished_weeks(spark, output_dir, bill_type)
        for bill_type in BILL_TYPES
    }
    commits_df = union_all(
        log.read().selectExpr(f"'{name}' AS bill_type", "*")
        for name, log in commit_logs.items()
    )
    commits = commits_df.selectExpr(
        "bill_type", "string(week_start) AS week", "run_no"
    ).collect()
    run_no = _get_run_number(spark, output_dir, [commit.run_no for commit in commits])

    def publish(bill_type: str) -> None:
        committed_weeks = [
            commit.week for commit in commits if commit.bill_type == bill_type
        ]
        hours, pending_weeks = _stage_pending_hours(
            books, output_dir, bill_type, committed_weeks
        )
        weeks = [
            week
            for week in pending_weeks
            if first_week.isoformat() <= week <= last_week.isoformat()
        ]
        for week_batch in batched(weeks, weeks_per_step):
            log_entries = spark.sql(
                f"SELECT date(col) AS week_start, {run_no} AS run_no FROM explode({text_array(week_batch)})"
            )
            lines = books.price(
                bill_type,
                hours.filter(F.col("week_start").isin(*week_batch)),
                books.card(bill_type),
            )
            write_bill(
                assemble_bill(lines, books.layout(bill_type)),
                output_dir,
                bill_type,
                log_entries,
            )
            commit_logs[bill_type].append(log_entries)

    run_concurrently(spark, *(partial(publish, bill_type) for bill_type in bill_types))


def read_published_bill(
    spark: SparkSession, output_dir: str, bill_type: str, schema: str | None = None
) -> DataFrame:
    """Read a bill's committed weeks with their ``run_no``. Weeks that are still being written are excluded."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    committed_weeks = finished_weeks(spark, output_dir, bill_type).read()
    return reader.parquet(bill_path(output_dir, bill_type)).join(
        committed_weeks, "week_start"
    )


def summarise_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one summary row per bill type and week, aggregated from the published rows."""

    def summarise_bill(bill_type: str) -> DataFrame:
        layout = LAYOUTS[bill_type]
        schema = to_ddl({"week_start": "date", "row_type": "string", **layout.measures})
        if finished_weeks(spark, output_dir, bill_type).next_batch():
            published = read_published_bill(spark, output_dir, bill_type, schema)
        else:
            published = spark.createDataFrame([], f"{schema}, run_no int")
        return published.groupBy(
            *alias_exprs(bill_type=f"'{bill_type}'"), "week_start"
        ).agg(
            *alias_exprs(
                detail_rows="count_if(row_type = 'detail')",
                subtotal_rows="count_if(row_type = 'subtotal')",
                hours=total_hours("if(row_type = 'total', weekly_total, NULL)"),
                billed=total_money(f"if(row_type = 'total', {layout.amount}, NULL)"),
                run_no="max(run_no)",
            )
        )

    return union_all(map(summarise_bill, BILL_TYPES))


def billing_backfill_with_restart(
    spark: SparkSession, data_dir: str, pause_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Publish all bills in two runs, the first of which stops at ``pause_before``, and summarise them."""
    books = Books(spark, data_dir)
    output_dir = new_scratch_path(spark, "backfill")
    backfill(books, output_dir, last_week=pause_before - timedelta(days=1))
    backfill(books, output_dir)
    return summarise_published(spark, output_dir)
