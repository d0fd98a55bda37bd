"""Overtime analysis: breakdowns by cause, missed overtime, and comparisons with alternative rules."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.functions.dates import week_start
from shiftbill.functions.numbers import (
    as_hours,
    money_difference,
    total_hours,
    total_money,
)
from shiftbill.functions.overtime import hours_above
from shiftbill.functions.sql import columns, alias_exprs, over
from shiftbill.operators import hours
from shiftbill.operators.cards import SUMMED_PAYABLE
from shiftbill.operators.pricing import join_summed_rates
from shiftbill.operators.records import PERSON_KEY, WORKER_KEY, with_name_key
from shiftbill.plans.books import TIMESHEET_BILLS, Books
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy


def compute_overtime_by_rule(
    records: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Sum the overtime from each of the three rules per week and building, without double counting."""
    worker_weeks = hours.drop_zero_weeks(
        hours.split_pivoted_weeks(hours.pivot_days(records, policy), policy)
    )
    return worker_weeks.groupBy("week_start", "building").agg(
        *alias_exprs(
            worker_weeks="count(*)",
            with_overtime="count_if(ot_hours > 0)",
            daily_ot=total_hours("daily_ot"),
            seventh_day_ot=total_hours("seventh_day_ot"),
            weekly_ot=total_hours("ot_hours - daily_ot - seventh_day_ot"),
            ot_hours=total_hours("ot_hours"),
        )
    )


def overtime_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each building's West overtime into daily, seventh-day and weekly overtime."""
    return compute_overtime_by_rule(Books(spark, data_dir).records)


def compare_overtime_rules(
    weekly_hours: DataFrame, rates: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Price West hours under the daily rules and under the weekly limit alone, per week and building."""
    daily_rule_df = join_summed_rates(weekly_hours, rates).withColumns(
        columns(daily_rule_ot="ot_hours", daily_rule_payable=SUMMED_PAYABLE)
    )
    return (
        hours.split_weekly_overtime(daily_rule_df, policy)
        .groupBy("week_start", "building")
        .agg(
            *alias_exprs(
                lines="sum(lines)",
                daily_rule_ot=total_hours("lines * daily_rule_ot"),
                weekly_rule_ot=total_hours("lines * ot_hours"),
                daily_rule_payable=total_money("daily_rule_payable"),
                weekly_rule_payable=total_money(SUMMED_PAYABLE),
            )
        )
        .withColumns(
            columns(
                extra_cost=money_difference("daily_rule_payable", "weekly_rule_payable")
            )
        )
    )


def overtime_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extra cost of the daily overtime rules compared with a weekly limit alone."""
    books = Books(spark, data_dir)
    return compare_overtime_rules(books.hours("west"), books.table("west_rates"))


def compare_week_starts(
    records: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each building's hours and overtime for every possible pay week start day.

    Any seven-day window falls within two adjacent weeks. Records are therefore aggregated once, weeks are
    paired into fortnights, and all seven windows are derived from each fortnight without another shuffle.
    """
    day_columns = hours.DAY_MILLIONTHS
    fortnight_aggs = {
        f"{day}_{half}": f"sum(if(half = {half}, {day}, 0))"
        for half in (0, 1)
        for day in day_columns
    }

    def shifted_week_expr(offset: int) -> str:
        column_pairs = zip(
            list(fortnight_aggs)[offset : offset + 7], day_columns, strict=True
        )
        first_day = (policy.first_weekday - 1 + offset) % 7 + 1
        return f"struct({first_day} AS first_day, {', '.join(f'{value} AS {day}' for value, day in column_pairs)})"

    shifted_weeks = (
        hours.pivot_days(records, policy)
        .withColumns(columns(half="explode(array(0, 1))"))
        .groupBy(
            *WORKER_KEY, *alias_exprs(fortnight_start="date_sub(week_start, 7 * half)")
        )
        .agg(*alias_exprs(**fortnight_aggs))
        .selectExpr(
            "building", f"inline(array({', '.join(map(shifted_week_expr, range(7)))}))"
        )
    )
    return (
        hours.drop_zero_weeks(hours.split_pivoted_weeks(shifted_weeks, policy))
        .groupBy("first_day", "building")
        .agg(
            *alias_exprs(
                worker_weeks="count(*)",
                hours=total_hours("weekly_total"),
                reg_hours=total_hours("reg_hours"),
                ot_hours=total_hours("ot_hours"),
            )
        )
    )


def pay_week_start_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare West overtime across pay week start days, from 1 (Monday) to 7 (Sunday)."""
    return compare_week_starts(Books(spark, data_dir).records)


def compare_merged_worker_overtime(
    records: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Compare billed overtime with overtime on merged hours for people with multiple worker keys in a week."""
    billed_ot_expr = "if(weekly_total = 0, 0, ot_hours)"
    merged_weeks = (
        with_name_key(
            hours.split_pivoted_weeks(hours.pivot_days(records, policy), policy)
        )
        .groupBy("week_start", *PERSON_KEY)
        .agg(
            *alias_exprs(
                worker_keys="count(*)",
                split_ot_hours=total_hours(billed_ot_expr),
                **{day: f"sum({day})" for day in hours.DAY_MILLIONTHS},
            )
        )
        .filter("worker_keys > 1")
    )
    return hours.split_pivoted_weeks(merged_weeks, policy).selectExpr(
        *("week_start", *PERSON_KEY, "worker_keys", "weekly_total", "split_ot_hours"),
        f"{billed_ot_expr} AS pooled_ot_hours",
        f"{as_hours(f'{billed_ot_expr} - split_ot_hours')} AS missed_ot_hours",
    )


def split_worker_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overtime missed when a person's week is split across buildings, groups, agencies or name spellings."""
    return compare_merged_worker_overtime(Books(spark, data_dir).records)


def compare_merged_timesheet_overtime(
    timesheet_hours: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Count duplicates and compute overtime on merged hours for names with multiple timesheet rows in a week."""
    name_week_key = ("bill_type", "week_start", "name_key")
    merged_ot_expr = hours_above("total_hours", policy.weekly_limit)
    return (
        timesheet_hours.filter("name_key IS NOT NULL")
        .groupBy(*name_week_key, "building", "agency", "weekly_total")
        .agg(
            *alias_exprs(
                copies="count(*)",
                hours=total_hours("weekly_total"),
                ot_hours=total_hours("ot_hours"),
            )
        )
        .groupBy(*name_week_key)
        .agg(
            *alias_exprs(
                sheet_rows="sum(copies)",
                buildings="count(DISTINCT building)",
                repeated_rows="sum(copies - 1)",
                total_hours=total_hours("hours"),
                split_ot_hours=total_hours("ot_hours"),
            )
        )
        .filter("sheet_rows > 1")
        .withColumns(
            columns(
                pooled_ot_hours=as_hours(merged_ot_expr),
                missed_ot_hours=as_hours(f"{merged_ot_expr} - split_ot_hours"),
            )
        )
    )


def split_timesheet_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names with multiple timesheet rows in a week, which indicates duplicates or missed overtime."""
    return compare_merged_timesheet_overtime(
        Books(spark, data_dir).combined_hours(TIMESHEET_BILLS)
    )


def find_long_streaks(
    records: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Find each person's streaks of at least ``policy.streak_day`` worked days and count the full pay weeks in each."""
    first_full_week = week_start("date_add(min(work_date), 6)", policy.first_weekday)
    return (
        hours.daily_hours(records, PERSON_KEY)
        .filter("day_hours > 0")
        .withColumns(
            columns(
                run=f"unix_date(work_date) - row_number() {over(PERSON_KEY, 'work_date')}"
            )
        )
        .groupBy(*PERSON_KEY, "run")
        .agg(
            *alias_exprs(
                first_date="min(work_date)",
                last_date="max(work_date)",
                streak_days="cast(count(*) AS int)",
                hours=total_hours("day_hours"),
                full_weeks=f"cast((datediff(max(work_date), {first_full_week}) + 1) DIV 7 AS int)",
            )
        )
        .filter(f"streak_days >= {policy.streak_day}")
        .drop("run")
    )


def long_work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of seven or more worked days, including those the bill misses because they span pay weeks."""
    return find_long_streaks(Books(spark, data_dir).records)


def rank_overtime(combined_hours: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` workers by overtime in each building and week.

    Spark applies the limit in every task before the shuffle, so large buildings do not cause skew.
    """
    partition_key = ("bill_type", "week_start", "building")
    return (
        combined_hours.filter("building IS NOT NULL AND name_key IS NOT NULL")
        .groupBy(*partition_key, *PERSON_KEY)
        .agg(
            *alias_exprs(
                ot_hours=total_hours("ot_hours"), hours=total_hours("weekly_total")
            )
        )
        .filter("ot_hours > 0")
        .withColumns(
            columns(
                rank_no=f"row_number() {over(partition_key, 'ot_hours DESC, employee_no, name_key')}"
            )
        )
        .filter(f"rank_no <= {top_n:d}")
        .selectExpr(*partition_key, "rank_no", *PERSON_KEY, "ot_hours", "hours")
    )


def top_overtime_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten workers with the most overtime in each building and week."""
    return rank_overtime(Books(spark, data_dir).combined_hours())
