"""Aggregate hours and split them into regular hours and overtime.

The daily rules have two implementations. A pay week has seven days, so ``weekly_hours`` pivots them into seven
columns and needs a single aggregation. Periods of arbitrary length keep one row per day and find consecutive
worked days with a window. Both partially aggregate records before the shuffle, so a worker with many records
causes no skew, and a window partition holds at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shiftbill.frames import broadcast_if_small
from shiftbill.functions.numbers import (
    as_hours,
    from_millionths,
    to_millionths,
    total_hours,
)
from shiftbill.functions.overtime import (
    hours_above,
    cap_hours,
    with_streaks,
    clamp_daily_hours,
)
from shiftbill.functions.sql import CUMULATIVE_FRAME, columns, alias_exprs, over
from shiftbill.operators.records import WORKER_KEY, WORKER_WEEK_KEY, with_name_key
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy

HOUR_TOTALS = ("weekly_total", "reg_hours", "ot_hours")
# One column per day of the pay week, in order, holding integer millionths of an hour.
DAY_MILLIONTHS = tuple(f"day_{offset}" for offset in range(7))


def split_weekly_overtime(
    weeks: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Apply the timesheet rule: split ``weekly_total`` into regular hours and overtime at the weekly limit."""
    regular_hours = cap_hours("weekly_total", policy.weekly_limit)
    return weeks.withColumns(
        columns(
            weekly_total=as_hours("weekly_total"),
            reg_hours=as_hours(regular_hours),
            ot_hours=as_hours(f"weekly_total - {regular_hours}"),
        )
    )


def cap_weekly_regular(
    weeks: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Move regular hours above the weekly limit to overtime. Daily overtime does not count towards the limit."""
    return weeks.withColumns(
        columns(
            reg_hours=as_hours(cap_hours("reg_hours", policy.weekly_limit)),
            ot_hours=as_hours(
                f"ot_hours + {hours_above('reg_hours', policy.weekly_limit)}"
            ),
        )
    )


def drop_zero_weeks(weeks: DataFrame) -> DataFrame:
    """Drop weeks that total exactly 0. Negative totals are credits and are kept."""
    return weeks.filter("weekly_total != 0")


def daily_hours(records: DataFrame, key: Sequence[str] = WORKER_WEEK_KEY) -> DataFrame:
    """Compute ``day_hours`` per key and ``work_date``. Duplicate records are summed and null hours count as 0."""
    day_hours = from_millionths(f"sum({to_millionths('worked_hours')})")
    return records.groupBy(*key, "work_date").agg(*alias_exprs(day_hours=day_hours))


def consecutive_days(
    days: DataFrame,
    key: Sequence[str] = WORKER_WEEK_KEY,
    day_no: str = "unix_date(work_date)",
) -> DataFrame:
    """Add ``streak_day``: the day's position in a streak of consecutive worked days, or 0 if not worked.

    ``day_no`` is a SQL expression for the calendar day index; days are consecutive if it differs by 1.
    """
    worked_day_no = f"CASE WHEN day_hours > 0 THEN {day_no} END"
    continues_streak = f"lag({worked_day_no}) {over(key, 'work_date')} <=> {day_no} - 1"
    streak_start = f"max(CASE WHEN NOT _continues THEN {day_no} END) {over(key, 'work_date', CUMULATIVE_FRAME)}"
    return (
        days.withColumns(columns(_continues=continues_streak))
        .withColumns(
            columns(
                streak_day=f"CASE WHEN day_hours > 0 THEN {day_no} - {streak_start} + 1 ELSE 0 END"
            )
        )
        .drop("_continues")
    )


def split_daily_overtime(
    days: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Split each day into regular hours and overtime at the daily limit. A day not worked has neither."""
    return days.withColumns(
        columns(
            reg_hours=as_hours(clamp_daily_hours("day_hours", policy.daily_limit)),
            ot_hours=as_hours(hours_above("day_hours", policy.daily_limit)),
        )
    )


def seventh_day_overtime(
    days: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Treat all hours as overtime once a streak of worked days reaches ``policy.streak_day``."""
    streak_reached = f"streak_day >= {policy.streak_day}"
    return days.withColumns(
        columns(
            reg_hours=f"if({streak_reached}, 0, reg_hours)",
            ot_hours=f"if({streak_reached}, day_hours, ot_hours)",
        )
    )


def daily_overtime(
    records: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute streaks and overtime per worker and day, before the weekly limit. Streaks reset each week."""
    return seventh_day_overtime(
        split_daily_overtime(consecutive_days(daily_hours(records)), policy), policy
    )


def period_totals(
    days: DataFrame, key: Sequence[str] = WORKER_WEEK_KEY, **more: str
) -> DataFrame:
    """Sum daily hours per key, with extra aggregates from ``more``. Negative days reduce only ``weekly_total``."""
    return days.groupBy(*key).agg(
        *alias_exprs(
            weekly_total=total_hours("day_hours"),
            reg_hours=total_hours("reg_hours"),
            ot_hours=total_hours("ot_hours"),
            **more,
        )
    )


def pivot_days(
    records: DataFrame,
    policy: OvertimePolicy = STANDARD_POLICY,
    key: Sequence[str] = WORKER_WEEK_KEY,
    **more: str,
) -> DataFrame:
    """Pivot hours to one row per key and one column per day, with extra aggregates from ``more``.

    ``key`` must include ``week_start``. Daily hours are returned both as decimals and as ``DAY_MILLIONTHS``;
    Spark prunes the decimal columns when they are unused.
    """
    sum_exprs = {
        day: f"sum(if(_day = {offset}, _millionths, 0))"
        for offset, day in enumerate(DAY_MILLIONTHS)
    }
    decimal_exprs = dict(
        zip(policy.day_columns, map(from_millionths, DAY_MILLIONTHS), strict=True)
    )
    helper_columns = columns(
        _day="datediff(work_date, week_start)",
        _millionths=f"coalesce({to_millionths('worked_hours')}, 0)",
    )
    return (
        records.withColumns(helper_columns)
        .groupBy(*key)
        .agg(*alias_exprs(**sum_exprs, **more))
        .withColumns(columns(**decimal_exprs))
    )


def split_pivoted_weeks(
    weeks: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Apply the daily, seventh-day and weekly rules to the ``DAY_MILLIONTHS`` of pivoted weeks.

    Adds the ``HOUR_TOTALS`` columns, plus ``daily_ot`` and ``seventh_day_ot`` for the overtime from those two rules.
    """
    days = with_streaks(DAY_MILLIONTHS, policy.streak_day)
    daily_limit = to_millionths(policy.daily_limit)
    weekly_limit = to_millionths(policy.weekly_limit)
    daily_regular_sum = " + ".join(
        f"if({streak}, 0, {clamp_daily_hours(day, daily_limit)})"
        for day, streak in days
    )
    weekly_regular = f"least({daily_regular_sum}, {weekly_limit})"
    total_exprs = {
        "weekly_total": " + ".join(DAY_MILLIONTHS),
        "reg_hours": weekly_regular,
        "ot_hours": f"{' + '.join(f'greatest({day}, 0)' for day in DAY_MILLIONTHS)} - {weekly_regular}",
        "daily_ot": " + ".join(
            f"if({streak}, 0, {hours_above(day, daily_limit)})" for day, streak in days
        ),
        "seventh_day_ot": " + ".join(f"if({streak}, {day}, 0)" for day, streak in days),
    }
    return weeks.withColumns(
        columns(
            **{
                name: from_millionths(expression)
                for name, expression in total_exprs.items()
            }
        )
    )


def weekly_hours(
    records: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Build the weekly hours sheet: daily, total, regular and overtime hours per worker key and week."""
    weeks = with_name_key(
        drop_zero_weeks(split_pivoted_weeks(pivot_days(records, policy), policy))
    )
    return weeks.selectExpr(
        *WORKER_WEEK_KEY, "name_key", *policy.day_columns, *HOUR_TOTALS
    )


def compute_hours_per_file(
    records: DataFrame, policy: OvertimePolicy = STANDARD_POLICY, **more: str
) -> DataFrame:
    """Apply the overtime rules to each ``source_file`` as one period, however many weeks it spans.

    A file's calendar contains only the dates present in that file, so missing dates do not break a streak.
    ``more`` holds extra aggregates over each worker's daily rows.
    """
    key = ("source_file", *WORKER_KEY)
    calendar = (
        records.selectExpr("source_file", "work_date")
        .distinct()
        .withColumns(
            columns(day_no=f"row_number() {over(['source_file'], 'work_date')}")
        )
    )
    return (
        daily_hours(records, key)
        .join(broadcast_if_small(calendar), ["source_file", "work_date"])
        .transform(consecutive_days, key, "day_no")
        .transform(split_daily_overtime, policy)
        .transform(seventh_day_overtime, policy)
        .transform(period_totals, key, **more)
        .transform(drop_zero_weeks)
        .transform(cap_weekly_regular, policy)
    )
