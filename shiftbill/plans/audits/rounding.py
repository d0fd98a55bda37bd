"""Audits of how rounding to cents affects the Rounded bill."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.functions.money import price_hours
from shiftbill.functions.numbers import (
    CENTS,
    money_difference,
    multiply_by_count,
    total,
    total_money,
)
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.operators.cards import preaggregate_card
from shiftbill.operators.pricing import price_rounded_hours, with_float_bill
from shiftbill.plans.books import Books


def rounded_legacy_float_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy floating-point amount with the exact amount for each priced Rounded line."""
    return with_float_bill(
        Books(spark, data_dir).lines("rounded").filter("bill IS NOT NULL")
    ).selectExpr(
        "source_row AS sheet_row",
        *(
            "rate_row",
            "week_start",
            "legacy_rate",
            "legacy_ot_rate",
            "legacy_bill",
            "bill",
        ),
        f"cast(bill - legacy_bill AS {CENTS}) AS difference",
    )


def measure_rounding_drift(hours: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compute the unrounded amount and the drift from rounding rates and lines, by week and building."""
    # Cast to a narrower decimal so that the product keeps its full scale and is rounded only once.
    marked_up_salary = "round(cast(salary AS decimal(26,13)) * (1BD + markup_rate), 6)"
    unrounded_total = total_money(
        multiply_by_count(marked_up_salary, "lines", places=6)
    )
    rounded_rate_total = total_money(
        multiply_by_count(price_hours("bill_rate", "bill_ot_rate"), "lines", places=8)
    )
    billed_total = total(multiply_by_count("bill", "lines", places=2), CENTS)
    # Each line is rounded individually, so only rows with identical hours can be pre-aggregated.
    grouped_hours = hours.groupBy(
        "week_start", "building", "name_key", "reg_hours", "ot_hours"
    ).count()
    return (
        price_rounded_hours(grouped_hours, preaggregate_card(rate_card, "rounded"))
        .filter("bill IS NOT NULL")
        .withColumns(columns(lines="count * card_rows"))
        .groupBy("week_start", "building")
        .agg(
            *alias_exprs(
                lines="sum(lines)",
                before_cents=unrounded_total,
                rate_drift=money_difference(rounded_rate_total, unrounded_total),
                line_drift=money_difference(billed_total, rounded_rate_total),
                billed=billed_total,
            )
        )
    )


def rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much rounding rates and lines to cents changes each building's bill."""
    books = Books(spark, data_dir)
    return measure_rounding_drift(books.hours("rounded"), books.card("rounded"))
