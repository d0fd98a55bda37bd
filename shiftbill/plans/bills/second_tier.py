"""The West bill with a double-time tier in addition to time and a half.

The second tier covers hours above 12 on any day and hours above the daily limit on a seventh consecutive day.
These are already overtime, so regular and total hours match the standard bill; only the price changes.
"""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import join_summary
from shiftbill.functions.money import overtime_rate, price_hours
from shiftbill.functions.numbers import HOURS, MONEY, as_hours, as_money
from shiftbill.functions.overtime import hours_above, with_streaks
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.operators.pricing import join_rates_by_id
from shiftbill.operators.report import BillLayout, assemble_bill, build_west_layout
from shiftbill.plans.bills.weekly import write_bill
from shiftbill.plans.books import Books
from shiftbill.policy import OvertimePolicy, parse_decimal_setting
from shiftbill.session import new_scratch_path

_DOUBLE_TIME_RATE_COLUMNS = {"bill_rate": "bill_dt_rate", "bonus_rate": "bonus_dt_rate"}


def split_second_tier(
    hours: DataFrame, policy: OvertimePolicy, after_hours: Decimal
) -> DataFrame:
    """Move second-tier overtime from ``ot_hours`` into ``double_hours``."""
    if after_hours < policy.daily_limit:
        raise ValueError(
            f"the second tier cannot start below the daily limit: {after_hours}"
        )
    days = with_streaks(policy.day_columns, policy.streak_day)
    double_hours_expr = " + ".join(
        hours_above(day, f"if({streak}, {policy.daily_limit}, {after_hours})")
        for day, streak in days
    )
    return hours.withColumns(
        columns(double_hours=as_hours(double_hours_expr))
    ).withColumns(columns(ot_hours=as_hours("ot_hours - double_hours")))


def join_double_time_rates(lines: DataFrame, contract_rates: DataFrame) -> DataFrame:
    """Left join contracted double-time rates on ``employee_no``, keeping the last source row per employee."""
    latest_rate_exprs = {
        rate: f"max_by({rate}, source_row)"
        for rate in _DOUBLE_TIME_RATE_COLUMNS.values()
    }
    return join_summary(
        lines,
        contract_rates.groupBy("employee_no").agg(*alias_exprs(**latest_rate_exprs)),
        ["employee_no"],
        "left",
    )


def price_second_tier(lines: DataFrame, factor: Decimal) -> DataFrame:
    """Price regular, overtime and double-time hours; ``double_time_extra`` is the premium included in ``payable``.

    Double time is billed at the contracted rates. The pay rate, and any rate without a contracted value, is
    ``factor`` times the regular rate, but never less than the corresponding overtime rate.
    """

    def double_time_rate(rate: str, ot_rate: str) -> str:
        default_rate = f"greatest({overtime_rate(rate, factor)}, {ot_rate})"
        return (
            f"coalesce({_DOUBLE_TIME_RATE_COLUMNS[rate]}, {default_rate})"
            if rate in _DOUBLE_TIME_RATE_COLUMNS
            else default_rate
        )

    def amount_expr(rate: str, ot_rate: str) -> str:
        return f"({price_hours(rate, ot_rate)} + double_hours * {double_time_rate(rate, ot_rate)})"

    bill_rates = ("bill_rate", "bill_ot_rate")
    bonus_rates = ("bonus_rate", "bonus_ot_rate")
    premium = f"double_hours * (({double_time_rate(*bill_rates)} - bill_ot_rate) + ({double_time_rate(*bonus_rates)} - bonus_ot_rate))"
    return lines.withColumns(
        columns(
            salary=as_money(amount_expr("pay_rate", "ot_rate")),
            bonus=as_money(amount_expr(*bonus_rates)),
            payable=as_money(
                f"{amount_expr(*bill_rates)} + {amount_expr(*bonus_rates)}"
            ),
        )
    ).withColumns(
        columns(
            double_time_extra=as_money(
                f"CASE WHEN payable IS NOT NULL THEN {premium} END"
            )
        )
    )


def build_second_tier_layout(policy: OvertimePolicy) -> BillLayout:
    """Extend the West layout with ``double_hours`` after ``ot_hours`` and ``double_time_extra`` at the end."""
    layout = build_west_layout(policy)
    insert_at = layout.trailing.index("ot_hours") + 1
    return replace(
        layout,
        measures={**layout.measures, "double_hours": HOURS, "double_time_extra": MONEY},
        trailing=(
            *layout.trailing[:insert_at],
            "double_hours",
            *layout.trailing[insert_at:],
            "double_time_extra",
        ),
    )


def publish_second_tier_bill(
    books: Books,
    output_dir: str,
    after_hours: Decimal = Decimal(12),
    factor: Decimal = Decimal(2),
) -> DataFrame:
    """Write and return ``west_second_tier_bill``, partitioned by week, overwriting the weeks in ``books``."""
    books.inputs("west")
    hours = split_second_tier(
        books.hours("west"),
        books.policy,
        parse_decimal_setting("after_hours", after_hours, 6),
    )
    contract_rates = books.optional("west_double_time_rates")
    hours_with_rates = join_double_time_rates(
        join_rates_by_id(hours, books.card("west")), contract_rates
    )
    lines = price_second_tier(
        hours_with_rates, parse_decimal_setting("factor", factor, 1)
    )
    bill = assemble_bill(lines, build_second_tier_layout(books.policy))
    return write_bill(bill, output_dir, "west_second_tier", books.weeks("west"))


def west_second_tier_overtime_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the West bill with double time above 12 hours a day and above 8 on a seventh consecutive day."""
    return publish_second_tier_bill(
        Books(spark, data_dir), new_scratch_path(spark, "second-tier-bill")
    )
