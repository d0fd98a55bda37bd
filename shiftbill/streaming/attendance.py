"""Streaming jobs on clock records that need no rates: deduplication, daily hours and shift sessionization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftbill.frames import broadcast_if_small, materialize
from shiftbill.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    clock_seconds,
    seconds_to_timestamp,
    is_late,
)
from shiftbill.functions.numbers import (
    HOURS,
    from_millionths,
    to_millionths,
    total_hours,
)
from shiftbill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    columns,
    alias_exprs,
    over,
)
from shiftbill.operators.records import PERSON_KEY, get_valid_clock_intervals
from shiftbill.plans.books import Books
from shiftbill.schemas import RECORD_FIELDS, to_ddl, fields_of_type
from shiftbill.sources.batches import KeyedTable
from shiftbill.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    deduplicate_stream,
    replay,
    start_append_query,
    start_update_query,
)

_DAILY_TOTALS_SCHEMA = {
    "building": "string",
    "work_date": "date",
    **fields_of_type("bigint", "records", "people"),
    "hours": HOURS,
    "late_records": "bigint",
    "late_hours": HOURS,
    "last_received_at": "timestamp_ntz",
}
_SHIFT_SCHEMA = {
    **fields_of_type("string", *PERSON_KEY),
    **fields_of_type("timestamp_ntz", "shift_start", "shift_end"),
    "records": "bigint",
    "hours": HOURS,
}


def distinct_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated records written by ``start_deduplication``."""
    return spark.read.schema(to_ddl(RECORD_FIELDS)).parquet(
        f"{output_dir}/distinct_records"
    )


def start_deduplication(
    books: Books, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Append each distinct clock record once. State holds only a digest of each record, not its remarks."""
    digest_expr = f"unhex(sha2(to_json(array({', '.join(f'string({field})' for field in RECORD_FIELDS)})), 256))"
    records_df = books.table("west_attendance").selectExpr(
        *RECORD_FIELDS, f"{digest_expr} AS digest"
    )
    return [
        start_append_query(
            deduplicate_stream(records_df, ["digest"]).drop("digest"),
            output_dir,
            "distinct_records",
            trigger,
        )
    ]


def stream_attendance_dedup(
    spark: SparkSession, data_dir: str, **streams: DataFrame
) -> DataFrame:
    """Replay all clock records and return them deduplicated, regardless of how often or how late they were resent."""
    output_dir = replay(
        start_deduplication, spark, data_dir, "west_attendance", **streams
    )
    return distinct_records(spark, output_dir)


def daily_hours_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_daily_hours``."""
    return KeyedTable(
        spark,
        f"{output_dir}/daily_hours",
        _DAILY_TOTALS_SCHEMA,
        ("building", "work_date"),
    )


def start_daily_hours(
    books: Books, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Upsert each building's daily totals as they change.

    A person's first record of the day counts as one arrival, which gives an exact headcount without storing
    a set of people in any state row.
    """
    day_key = ("building", "work_date")
    hours_df = books.records.selectExpr(
        *day_key,
        "received_at",
        f"{to_millionths('worked_hours')} AS millionths",
        f"{is_late('received_at', 'week_start')} AS late",
        "false AS arrival",
    )
    arrivals_df = deduplicate_stream(
        books.records.selectExpr(*day_key, *PERSON_KEY), (*day_key, *PERSON_KEY)
    )
    daily_totals_df = (
        hours_df.unionByName(
            arrivals_df.selectExpr(*day_key, "true AS arrival"),
            allowMissingColumns=True,
        )
        .groupBy(*day_key)
        .agg(
            *alias_exprs(
                records="count_if(NOT arrival)",
                people="count_if(arrival)",
                hours=from_millionths("sum(millionths)"),
                late_records="count_if(late)",
                late_hours=from_millionths("sum(if(late, millionths, 0))"),
                last_received_at="max(received_at)",
            )
        )
    )
    return [
        start_update_query(
            daily_totals_df,
            daily_hours_table(books.spark, output_dir).upsert,
            output_dir,
            "daily_hours",
            trigger,
        )
    ]


def stream_daily_hours(
    spark: SparkSession, data_dir: str, **streams: DataFrame
) -> DataFrame:
    """Replay all clock records and return each building's daily hours, headcount and late-record totals."""
    output_dir = replay(
        start_daily_hours, spark, data_dir, "west_attendance", **streams
    )
    return daily_hours_table(spark, output_dir).read()


def shifts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_work_shifts``."""
    return KeyedTable(
        spark, f"{output_dir}/work_shifts", _SHIFT_SCHEMA, (*PERSON_KEY, "shift_start")
    )


def _aggregate_intervals(intervals_df: DataFrame, group_expr: str) -> DataFrame:
    agg_exprs = alias_exprs(
        start="min(start)",
        stop="max(stop)",
        records="sum(records)",
        hours=total_hours("hours"),
    )
    return (
        intervals_df.withColumns(columns(_group=group_expr))
        .groupBy(*PERSON_KEY, "_group")
        .agg(*agg_exprs)
        .drop("_group")
    )


def sessionize_shifts(intervals_df: DataFrame, break_seconds: int) -> DataFrame:
    """Merge each person's intervals into one shift wherever the gap is less than ``break_seconds``."""
    order_by = "start, stop"
    is_new_shift = f"coalesce(start - max(stop) {over(PERSON_KEY, order_by, PRECEDING_ROWS_FRAME)} >= {break_seconds}, true)"
    shifts_df = _aggregate_intervals(
        intervals_df.withColumns(columns(opens=is_new_shift)),
        f"count_if(opens) {over(PERSON_KEY, order_by, CUMULATIVE_FRAME)}",
    )
    return shifts_df.withColumns(
        columns(
            shift_start=seconds_to_timestamp("start"),
            shift_end=seconds_to_timestamp("stop"),
        )
    )


def _find_mergeable_shifts(
    table: KeyedTable, intervals_df: DataFrame, batch_id: int, break_seconds: int
) -> DataFrame:
    """Return pre-batch shifts that overlap, or are less than a break from, the range of a person's new intervals."""
    lower_bound = intervals_df.selectExpr(
        f"coalesce(min(start) - {break_seconds}, 0)"
    ).first()[0]
    bounds_df = intervals_df.groupBy(*PERSON_KEY).agg(
        *alias_exprs(
            reach_from=f"min(start) - {break_seconds}",
            reach_to=f"max(stop) + {break_seconds}",
        )
    )
    overlaps_bounds = f"shift_end > {seconds_to_timestamp('reach_from')} AND shift_start < {seconds_to_timestamp('reach_to')}"

    def filter_candidate_shifts(versions_df: DataFrame) -> DataFrame:
        # The first filter enables file skipping. The join drops other people's shifts before the shuffle.
        recent_df = versions_df.filter(
            f"shift_end > {seconds_to_timestamp(str(lower_bound))}"
        )
        return recent_df.join(broadcast_if_small(bounds_df), list(PERSON_KEY)).filter(
            overlaps_bounds
        )

    seconds_cols = columns(
        start=clock_seconds("shift_start"), stop=clock_seconds("shift_end")
    )
    return table.read(batch_id, filter_candidate_shifts).withColumns(seconds_cols)


def start_work_shifts(
    books: Books,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    break_seconds: int = SECONDS_PER_HOUR,
) -> list[StreamingQuery]:
    """Merge each micro-batch of records into adjacent shifts. A late record can merge two existing shifts."""
    table = shifts_table(books.spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Records that start less than a break apart belong to the same shift, so pre-aggregating them leaves
        # only a few rows per person per day for the window function, regardless of the record count.
        new_df = materialize(
            _aggregate_intervals(batch_df, f"start DIV {break_seconds:d}")
        )
        existing_df = materialize(
            _find_mergeable_shifts(table, new_df, batch_id, break_seconds)
        )
        table.merge(
            existing_df,
            sessionize_shifts(
                existing_df.selectExpr(*new_df.columns).union(new_df), break_seconds
            ),
            batch_id,
        )

    intervals_df = get_valid_clock_intervals(books.records, SECONDS_PER_DAY).selectExpr(
        *PERSON_KEY, "start", "stop", "1L AS records", "worked_hours AS hours"
    )
    return [
        start_update_query(
            intervals_df, process_batch, output_dir, "work_shifts", trigger
        )
    ]


def stream_work_shifts(
    spark: SparkSession, data_dir: str, **streams: DataFrame
) -> DataFrame:
    """Replay all clock records and return them sessionized into shifts, which can span meal breaks and midnight."""
    output_dir = replay(
        start_work_shifts, spark, data_dir, "west_attendance", **streams
    )
    return shifts_table(spark, output_dir).read()
