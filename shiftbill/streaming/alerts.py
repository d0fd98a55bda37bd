"""Create, update and retract overtime alerts as clock records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftbill.frames import materialize
from shiftbill.functions.numbers import HOURS, to_millionths
from shiftbill.functions.overtime import with_streaks, clamp_daily_hours
from shiftbill.functions.sql import columns
from shiftbill.operators import hours
from shiftbill.operators.records import WORKER_KEY, WORKER_WEEK_KEY
from shiftbill.plans.books import Books
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy
from shiftbill.schemas import fields_of_type
from shiftbill.sources.batches import KeyedTable
from shiftbill.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay,
    start_update_query,
)

_ALERT_SCHEMA = {
    "week_start": "date",
    **fields_of_type("string", *WORKER_KEY),
    "first_ot_date": "date",
    "cause": "string",
    "ot_hours": HOURS,
}


def find_alerts(
    weeks_df: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the first overtime date and the rule that triggered it for each pivoted week with overtime."""
    daily_limit = to_millionths(policy.daily_limit)
    weekly_limit = to_millionths(policy.weekly_limit)
    when_clauses, regular_hours_exprs = [], []
    for offset, (day, streak) in enumerate(
        with_streaks(hours.DAY_MILLIONTHS, policy.streak_day)
    ):
        regular_hours_exprs.append(clamp_daily_hours(day, daily_limit))
        causes = {
            "seventh_day": streak,
            "daily": f"{day} > {daily_limit}",
            "weekly": f"{' + '.join(regular_hours_exprs)} > {weekly_limit}",
        }
        when_clauses += (
            f"WHEN {condition} THEN struct({offset} AS day, '{cause}' AS cause)"
            for cause, condition in causes.items()
        )
    return (
        hours.drop_zero_weeks(hours.split_pivoted_weeks(weeks_df, policy))
        .filter("ot_hours > 0")
        .withColumns(columns(began=f"CASE {' '.join(when_clauses)} END"))
        .selectExpr(
            *WORKER_WEEK_KEY,
            "date_add(week_start, began.day) AS first_ot_date",
            "began.cause",
            "ot_hours",
        )
    )


def alerts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the active alerts table. Its ``changes`` show which batch created, updated or retracted each alert."""
    return KeyedTable(
        spark,
        f"{output_dir}/overtime_alerts",
        _ALERT_SCHEMA,
        WORKER_WEEK_KEY,
        ["week_start"],
    )


def start_overtime_alerts(
    books: Books, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Re-evaluate a worker-week whenever a record changes it. State holds seven daily totals per worker-week."""
    table = alerts_table(books.spark, output_dir)

    def process_batch(changed_weeks_df: DataFrame, batch_id: int) -> None:
        weeks_df = materialize(changed_weeks_df)
        table.merge(
            table.matching(weeks_df, WORKER_WEEK_KEY, before=batch_id),
            find_alerts(weeks_df, books.policy),
            batch_id,
        )

    return [
        start_update_query(
            hours.pivot_days(books.records, books.policy),
            process_batch,
            output_dir,
            "overtime_alerts",
            trigger,
        )
    ]


def stream_overtime_alerts(
    spark: SparkSession, data_dir: str, **streams: DataFrame
) -> DataFrame:
    """Replay all clock records and corrections, and return the workers in overtime with the date and cause."""
    output_dir = replay(
        start_overtime_alerts, spark, data_dir, "west_attendance", **streams
    )
    return alerts_table(spark, output_dir).read()
