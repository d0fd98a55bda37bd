"""Test the scalar SQL expressions against explicit inputs and expected outputs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shiftbill import OvertimePolicy
from shiftbill.functions import dates, money, names, numbers
from shiftbill.functions.sql import text


def assert_expression_results(spark, expression, cases, data_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.selectExpr("value", expression).collect()) == cases


def test_work_date_parses_only_iso_and_month_first_dates(spark):
    valid = [
        "2024-01-08",
        " 2024-01-08 ",
        "2024-01-08T23:59",
        "2024-01-08 x\ny",
        "1/8/2024",
        "01/08/2024 6:01",
        "1/8/2024T",
    ]
    invalid = [
        *(
            "2024-1-8",
            "2024-02-30",
            "2023-02-29",
            "13/1/2024",
            "1/8/24",
            "001/8/2024",
            "2024-01-08x",
            "2024-01-08\n",
        ),
        *(
            "\t2024-01-08",
            "0000-01-01",
            "1/1/0000",
            "20240108",
            "45299",
            "٢٠٢٤-01-08",
            "",
            None,
        ),
    ]
    cases = {
        **dict.fromkeys(valid, date(2024, 1, 8)),
        "2/29/2024": date(2024, 2, 29),
        **dict.fromkeys(invalid),
    }
    assert_expression_results(spark, dates.work_date("value"), cases)


def test_serial_to_date_truncates_fractional_days(spark):
    cases = {
        "45299": date(2024, 1, 8),
        "45299.999": date(2024, 1, 8),
        "0": date(1899, 12, 30),
        "9" * 30: None,
    }
    assert_expression_results(spark, dates.serial_to_date("value"), cases)


@pytest.mark.parametrize(("first_weekday", "start"), [(1, 8), (3, 10), (4, 4), (7, 7)])
def test_week_starts_on_configured_weekday(spark, first_weekday, start):
    assert_expression_results(
        spark,
        dates.week_start("value", first_weekday),
        {date(2024, 1, 10): date(2024, 1, start)},
        "date",
    )


def test_clock_times_ignore_daylight_saving_and_truncate_fractional_seconds(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 999_999),
        datetime(2023, 11, 5, 1, 30),
        datetime(1969, 12, 31, 1, 2, 3, 5),
    ]
    cases = {ts: ts.replace(microsecond=0) for ts in timestamps}
    assert_expression_results(
        spark,
        dates.seconds_to_timestamp(dates.clock_seconds("value")),
        cases,
        "timestamp_ntz",
    )


def test_markup_parses_plain_decimals_and_rounds_to_six_places(spark):
    valid = {
        "0.25": "0.25",
        " +.5 ": "0.5",
        "1.": "1",
        "0.1234565": "0.123457",
        "-0.0000005": "-0.000001",
    }
    invalid = [
        "25%",
        "0,28",
        "1e-1",
        "NaN",
        ".",
        "1.2.3",
        "- 1",
        "0.25\t",
        "999.9999995",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        numbers.markup("value"),
        {k: Decimal(v) for k, v in valid.items()} | dict.fromkeys(invalid),
    )


def test_currency_accepts_dollar_signs_and_commas(spark):
    cases = {
        "$1,234.50": Decimal("1234.5"),
        "$ 16.00 ": 16,
        "17.5": Decimal("17.5"),
        "17.50/hr": None,
        "$": None,
    }
    assert_expression_results(spark, numbers.currency("value"), cases)


def test_name_key_lowercases_and_removes_only_ascii_spaces(spark):
    cases = {
        "Mary Ann  LEE": "maryannlee",
        "O'Neil-Smith": "o'neil-smith",
        "JOSÉ\xa0Ruiz\t": "josé\xa0ruiz\t",
        None: None,
    }
    assert_expression_results(spark, names.name_key("value"), cases)
    assert_expression_results(
        spark,
        names.name_key_from_parts("'Li'", "value"),
        {"Van Wu": "livanwu", None: None},
    )


def test_to_cents_rounds_half_away_from_zero(spark):
    cases = {
        Decimal("212.625"): Decimal("212.63"),
        Decimal("-212.625"): Decimal("-212.63"),
    }
    assert_expression_results(spark, money.to_cents("value"), cases, "decimal(10,3)")


def test_money_difference_preserves_decimal_scale(spark):
    smallest_amount = Decimal("1e-13")
    assert_expression_results(
        spark,
        numbers.money_difference("value", "-value"),
        {smallest_amount: 2 * smallest_amount},
        numbers.MONEY,
    )


def test_text_literal_escapes_quotes_and_backslashes(spark):
    assert spark.sql(f"SELECT {text("Workers' \\n")}").first()[0] == "Workers' \\n"


@pytest.mark.parametrize(
    "rule",
    [{"first_weekday": 0}, {"daily_limit": -1}, {"factor": 1.25}, {"streak_day": 0}],
)
def test_overtime_policy_rejects_invalid_rules(rule):
    with pytest.raises(ValueError, match=next(iter(rule))):
        OvertimePolicy(**rule)
