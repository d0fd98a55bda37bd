"""Steps from weekly hours and a rate card to priced lines."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.operators import cards, pricing
from shiftbill.operators.records import WORKER_WEEK_KEY
from shiftbill.plans.books import Books

_TIMESHEET_LINE_COLUMNS = ("source_row", "rate_row", "reg_hours", "ot_hours")


def select_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the West rate card columns needed for the join with hours."""
    return Books(spark, data_dir).card("west")


def rates_for_building(
    spark: SparkSession, data_dir: str, building: str = "NJ1"
) -> DataFrame:
    """Filter the East rate card to one building."""
    return cards.rates_for_building(
        Books(spark, data_dir).table("east_rates"), building
    )


def overtime_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and updated pay rates on the West rate card, each with its overtime rate."""
    rate_card = Books(spark, data_dir).card("west")
    return rate_card.selectExpr(
        "rate_row", "pay_rate", "ot_rate", "updated_pay_rate", "updated_ot_rate"
    )


def marked_up_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay rates on the Rounded rate card before and after markup."""
    rate_card = Books(spark, data_dir).card("rounded")
    return rate_card.selectExpr(
        "rate_row", "pay_rate", "ot_rate", "markup_rate", "bill_rate", "bill_ot_rate"
    )


def join_rates_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join West weekly hours to the rate card on badge number."""
    books = Books(spark, data_dir)
    joined = pricing.join_rates_by_id(books.hours("west"), books.card("west"))
    return joined.selectExpr(
        *WORKER_WEEK_KEY,
        "reg_hours",
        "ot_hours",
        "rate_row",
        "pay_rate",
        *cards.AGREED_RATES
    )


def join_rates_by_building_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join East timesheet rows to the rate card on building and name key."""
    books = Books(spark, data_dir)
    joined = pricing.join_rates_by_building_name(
        books.hours("east"), books.card("east")
    )
    return joined.selectExpr(
        *_TIMESHEET_LINE_COLUMNS,
        "building",
        "name_key",
        "pay_rate",
        "ot_rate",
        *cards.AGREED_RATES
    )


def join_rates_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Rounded timesheet rows to the rate card on name key."""
    books = Books(spark, data_dir)
    joined = pricing.join_rates_by_name(books.hours("rounded"), books.card("rounded"))
    return joined.selectExpr(
        *_TIMESHEET_LINE_COLUMNS, "name_key", "bill_rate", "bill_ot_rate"
    )


def salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each East line's pay before markup, with the hours and rates used to compute it."""
    lines = pricing.with_salary(join_rates_by_building_name(spark, data_dir))
    return lines.selectExpr(*_TIMESHEET_LINE_COLUMNS, "pay_rate", "ot_rate", "salary")


def bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each East line's bonus, with the hours and rates used to compute it."""
    lines = pricing.with_bonus(join_rates_by_building_name(spark, data_dir))
    return lines.selectExpr(
        *_TIMESHEET_LINE_COLUMNS, "bonus_rate", "bonus_ot_rate", "bonus"
    )


def payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each East line's amount payable, with the hours and rates used to compute it."""
    lines = pricing.with_payable(join_rates_by_building_name(spark, data_dir))
    return lines.selectExpr(*_TIMESHEET_LINE_COLUMNS, *cards.AGREED_RATES, "payable")


def rounded_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Rounded line's amount to the cent, with the hours and rates used to compute it."""
    return pricing.with_rounded_bill(join_rates_by_name(spark, data_dir)).drop(
        "name_key"
    )
