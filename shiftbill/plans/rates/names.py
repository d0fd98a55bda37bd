"""Suggest matches for timesheet names that are missing from the rate card."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import materialize, union_all
from shiftbill.functions.numbers import total_hours
from shiftbill.functions.sql import alias_exprs
from shiftbill.operators.cards import MATCH_KEYS
from shiftbill.operators.similar import find_similar_keys
from shiftbill.plans.books import TIMESHEET_BILLS, Books

# Name lookups are scoped to a site: one building on the East card, or the entire Rounded card.
SITE_KEY = ["bill_type", "site"]
SITE_NAME_KEY = [*SITE_KEY, "name_key"]


def site_name_key_exprs(bill_type: str) -> list[str]:
    """Return expressions that select ``SITE_NAME_KEY`` from a bill's timesheet or rate card rows."""
    site_expr = "building" if "building" in MATCH_KEYS[bill_type] else "''"
    return [f"'{bill_type}' AS bill_type", f"{site_expr} AS site", "name_key"]


def site_building_expr(site_expr: str) -> str:
    """Return an expression for a site's building, which is null for bill types other than East."""
    return f"CASE WHEN bill_type = 'east' THEN {site_expr} END"


def suggest_names(books: Books, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` closest rate card names within edit distance 2 of each unmatched timesheet name."""
    books.inputs(*TIMESHEET_BILLS)
    timesheet_names = [
        books.hours(bill).selectExpr(*site_name_key_exprs(bill))
        for bill in TIMESHEET_BILLS
    ]
    card_names = [
        books.card(bill).selectExpr(*site_name_key_exprs(bill), "rate_row")
        for bill in TIMESHEET_BILLS
    ]
    keys = materialize(
        union_all(timesheet_names + card_names)
        .filter("site IS NOT NULL AND name_key != ''")
        .groupBy(*SITE_NAME_KEY)
        .agg(*alias_exprs(rate_row="min(rate_row)"))
    )
    candidates = keys.filter("rate_row IS NOT NULL").withColumnRenamed(
        "name_key", "candidate_key"
    )
    return (
        find_similar_keys(keys.filter("rate_row IS NULL"), candidates, SITE_KEY, top_n)
        .join(candidates, [*SITE_KEY, "candidate_key"])
        .selectExpr(
            *("bill_type", f"{site_building_expr('site')} AS building", "name_key"),
            *("candidate_no", "candidate_key", "distance", "rate_row"),
        )
    )


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three closest rate card names for each unmatched timesheet name."""
    return suggest_names(Books(spark, data_dir))


def find_rates_in_other_buildings(hours: DataFrame, card: DataFrame) -> DataFrame:
    """For East names with no rate in their own building, find the other buildings whose cards list them."""
    card_names = (
        card.filter("building IS NOT NULL AND name_key IS NOT NULL")
        .groupBy("building", "name_key")
        .agg(*alias_exprs(rate_row="min(rate_row)"))
    )
    return (
        hours.groupBy("building", "name_key")
        .agg(*alias_exprs(sheet_rows="count(*)", hours=total_hours("weekly_total")))
        .join(card_names, ["building", "name_key"], "anti")
        .join(card_names.withColumnRenamed("building", "rate_building"), "name_key")
        .selectExpr(
            "building", "name_key", "rate_building", "sheet_rows", "hours", "rate_row"
        )
    )


def east_rates_elsewhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report East workers who have no rate in their building but are listed on another building's card."""
    books = Books(spark, data_dir)
    return find_rates_in_other_buildings(books.hours("east"), books.card("east"))
