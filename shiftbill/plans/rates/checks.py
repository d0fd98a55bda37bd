"""Data quality checks to run on rate cards before they are used for pricing."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import join_summary, union_all
from shiftbill.functions.names import name_key
from shiftbill.functions.sql import all_not_null, alias_exprs
from shiftbill.operators.cards import MATCH_KEYS
from shiftbill.operators.ledger import NULL_STRING
from shiftbill.operators.ordered import aggregate_preceding_rows
from shiftbill.plans.books import BILL_TYPES, Books
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy, parse_decimal_setting

_HALF_A_CENT = "0.005"


def _get_rate_cards(books: Books, *bill_types: str) -> dict[str, DataFrame]:
    books.tables(*(f"{bill_type}_rates" for bill_type in bill_types))
    return {bill_type: books.card(bill_type) for bill_type in bill_types}


def _key_columns(bill_type: str, *names: str) -> list[str]:
    """Return select expressions for ``names``, using null for columns outside the bill type's join key."""
    return [
        name if name in MATCH_KEYS[bill_type] else f"{NULL_STRING} AS {name}"
        for name in names
    ]


def rounded_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Rounded rate card with its currency and markup text converted to billed rates in whole cents."""
    return (
        Books(spark, data_dir)
        .card("rounded")
        .withColumnRenamed("rate_row", "source_row")
    )


def find_duplicate_keys(cards: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate join keys in each rate card, with the range of their pay rates."""
    key_columns = ("employee_no", "building", "name_key")
    keyed_rates = union_all(
        card.filter(all_not_null(MATCH_KEYS[bill_type])).selectExpr(
            f"'{bill_type}' AS bill_type",
            *_key_columns(bill_type, *key_columns),
            "rate_row",
            "pay_rate",
        )
        for bill_type, card in cards.items()
    )
    return (
        keyed_rates.groupBy("bill_type", *key_columns)
        .agg(
            *alias_exprs(
                rate_rows="count(*)",
                first_row="min(rate_row)",
                last_row="max(rate_row)",
                distinct_pay_rates="count(DISTINCT pay_rate)",
                min_pay_rate="min(pay_rate)",
                max_pay_rate="max(pay_rate)",
            )
        )
        .filter("rate_rows > 1")
    )


def duplicate_rate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers listed more than once on a card, whose lines a bill would multiply."""
    return find_duplicate_keys(_get_rate_cards(Books(spark, data_dir), *BILL_TYPES))


def check_markups(
    cards: Mapping[str, DataFrame], policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Find stated rates that differ by more than half a cent from those derived from the card's pay and markup."""
    expected_exprs = {
        "bill_rate": "pay_rate * (1 + markup_rate)",
        "bill_ot_rate": "ot_rate * (1 + markup_rate)",
        "updated_ot_rate": f"updated_pay_rate * {policy.factor}",
    }
    check_structs = ", ".join(
        f"struct('{name}' AS column_name, {name} AS stated, {expected} AS expected)"
        for name, expected in expected_exprs.items()
    )
    comparisons = union_all(
        card.selectExpr(
            f"'{bill_type}' AS bill_type", "rate_row", f"inline(array({check_structs}))"
        )
        for bill_type, card in cards.items()
    )
    return comparisons.filter(f"abs(stated - expected) > {_HALF_A_CENT}").selectExpr(
        *("bill_type", "rate_row", "column_name"),
        "cast(stated AS decimal(12,6)) AS stated",
        "cast(expected AS decimal(18,6)) AS expected",
    )


def rate_card_markup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billed rates on the West and East cards that are inconsistent with the card's pay and markup."""
    return check_markups(_get_rate_cards(Books(spark, data_dir), "west", "east"))


def find_pay_outliers(
    cards: Mapping[str, DataFrame], factor: Decimal = Decimal(2)
) -> DataFrame:
    """Find card rows with pay above ``median * factor`` or below ``median / factor`` for their card and position.

    The median is exact. It is computed from a cumulative count over the distinct pay rates, so no single task
    has to hold all rows for a position.
    """
    factor = parse_decimal_setting("factor", factor, 6)
    pay_rates = union_all(
        card.filter("pay_rate IS NOT NULL").selectExpr(
            f"struct('{bill_type}' AS bill_type, job_position) AS job",
            "rate_row",
            "pay_rate",
        )
        for bill_type, card in cards.items()
    )
    counts = pay_rates.groupBy("job", "pay_rate").agg(*alias_exprs(alike="count(*)"))
    cumulative_counts = aggregate_preceding_rows(
        counts, ["job"], ["pay_rate"], "sum", "alike", "lower"
    )
    medians = (
        join_summary(
            cumulative_counts,
            pay_rates.groupBy("job").agg(*alias_exprs(peers="count(*)")),
            ["job"],
        )
        .filter("2 * lower <= peers AND 2 * (lower + alike) >= peers")
        .groupBy("job", "peers")
        .agg(
            *alias_exprs(
                median_pay="cast((min(pay_rate) + max(pay_rate)) * 0.5 AS decimal(14,7))"
            )
        )
    )
    return (
        join_summary(pay_rates, medians, ["job"])
        .filter(f"pay_rate > median_pay * {factor} OR pay_rate * {factor} < median_pay")
        .selectExpr(
            "job.bill_type",
            "rate_row",
            "job.job_position",
            "pay_rate",
            "median_pay",
            "peers",
        )
    )


def pay_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly pay rates that are outliers for their position, e.g. due to a misplaced decimal point."""
    return find_pay_outliers(_get_rate_cards(Books(spark, data_dir), *BILL_TYPES))


def find_unused_rows(rates: DataFrame, hours: DataFrame, bill_type: str) -> DataFrame:
    """Find raw rate card rows that match no hours. Rows with a null in the join key get the reason ``no_key``."""
    join_key = list(MATCH_KEYS[bill_type])
    return (
        rates.selectExpr("*", f"{name_key('full_name')} AS name_key")
        .transform(
            join_summary, hours.selectExpr(*join_key).distinct(), join_key, "anti"
        )
        .selectExpr(
            f"'{bill_type}' AS bill_type",
            "source_row AS rate_row",
            *_key_columns(bill_type, "employee_no", "building"),
            "full_name",
            f"if({all_not_null(join_key)}, 'no_hours', 'no_key') AS reason",
        )
    )


def unused_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rate card rows that match no hours in any week."""
    books = Books(spark, data_dir)
    inputs = books.inputs(*BILL_TYPES)
    return union_all(
        find_unused_rows(inputs[f"{bill}_rates"], books.hours(bill), bill)
        for bill in BILL_TYPES
    )
