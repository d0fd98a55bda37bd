"""Join hours to rates and price the resulting lines.

All joins are left joins: unmatched hours get null rates and amounts, and null keys never match. Rate cards grow
with the workforce, so they have no broadcast hint. Spark broadcasts them automatically when small enough, and
otherwise shuffles both sides and splits partitions skewed by a hot key such as a shared employee number.
"""

from pyspark.sql import DataFrame

from shiftbill.frames import join_summary
from shiftbill.functions.money import apply_markup, price_hours, to_cents
from shiftbill.functions.names import name_key, name_key_from_parts
from shiftbill.functions.numbers import as_hours, as_money, multiply_by_count
from shiftbill.functions.overtime import cap_hours
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.operators.cards import (
    CARD_COLUMNS,
    MATCH_KEYS,
    rates_for_building,
    sum_rates_by_key,
)
from shiftbill.operators.hours import HOUR_TOTALS, split_weekly_overtime
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy
from shiftbill.schemas import check_column_collisions

CARD_ID = "rate_upload_id"

_COMMON_ADDED_COLUMNS = (
    "line_no",
    "row_type",
    "name_key",
    "rate_row",
    "match_no",
    "reg_hours",
    "ot_hours",
)

_BONUS = price_hours("bonus_rate", "bonus_ot_rate")


def east_hours(
    timesheets: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the name key and overtime split to East timesheets. The weekly limit applies per row."""
    check_column_collisions(
        timesheets,
        (*_COMMON_ADDED_COLUMNS, *CARD_COLUMNS["east"], "salary", "bonus", "payable"),
    )
    return split_weekly_overtime(
        timesheets.withColumns(columns(name_key=name_key("full_name"))), policy
    )


def rounded_hours(
    timesheets: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the name key and overtime split to Rounded timesheets."""
    check_column_collisions(
        timesheets, (*_COMMON_ADDED_COLUMNS, *CARD_COLUMNS["rounded"], "salary", "bill")
    )
    keyed_timesheets = timesheets.withColumns(
        columns(name_key=name_key_from_parts("first_name", "last_name"))
    )
    return split_weekly_overtime(keyed_timesheets, policy)


def _join_rates(hours: DataFrame, card: DataFrame, *join_keys: str) -> DataFrame:
    """Left join hours to rates. If ``card`` holds several rate cards identified by ``CARD_ID``, join on that too."""
    return hours.join(
        card, [*join_keys, *(name for name in card.columns if name == CARD_ID)], "left"
    )


def join_rates_by_id(hours: DataFrame, card: DataFrame) -> DataFrame:
    """Join rates on employee number, regardless of building."""
    return _join_rates(hours, card, "employee_no")


def join_rates_by_name(hours: DataFrame, card: DataFrame) -> DataFrame:
    """Join rates on name key, regardless of building."""
    return _join_rates(hours, card, "name_key")


def join_rates_by_building_name(
    hours: DataFrame, card: DataFrame, building: str | None = None
) -> DataFrame:
    """Join rates on name key and building. If ``building`` is given, use its rates for all rows."""
    if building is None:
        return _join_rates(hours, card, "name_key", "building")
    return join_rates_by_name(
        hours, rates_for_building(card, building).drop("building")
    )


def join_summed_rates(hours: DataFrame, rates: DataFrame) -> DataFrame:
    """Join rates summed per employee number, and add ``lines``, the number of West bill lines for each row."""
    joined = join_summary(
        hours, sum_rates_by_key(rates, "employee_no"), ["employee_no"], "left"
    )
    return joined.withColumns(
        columns(lines="coalesce(card_rows, 1)", priced_rows="coalesce(priced_rows, 0)")
    )


def with_salary(lines: DataFrame) -> DataFrame:
    """Add ``salary``: the pay before markup, at the original rate rather than the updated one."""
    return lines.withColumns(
        columns(salary=as_money(price_hours("pay_rate", "ot_rate")))
    )


def with_bonus(lines: DataFrame) -> DataFrame:
    """Add ``bonus``: the hourly bonus, at rates that include the markup."""
    return lines.withColumns(columns(bonus=as_money(_BONUS)))


def with_payable(lines: DataFrame) -> DataFrame:
    """Add ``payable``: the hours priced at the agreed rates plus the bonus, or null if any rate is null."""
    return lines.withColumns(
        columns(
            payable=as_money(f"{price_hours('bill_rate', 'bill_ot_rate')} + {_BONUS}")
        )
    )


def with_rounded_bill(lines: DataFrame) -> DataFrame:
    """Add ``bill``: the hours priced at the marked-up rates, rounded to cents once per line."""
    return lines.withColumns(
        columns(bill=to_cents(price_hours("bill_rate", "bill_ot_rate")))
    )


def with_float_bill(
    lines: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``legacy_`` columns with the rates and bill computed in binary floating point.

    In floating point, 10.50 * 1.13 is just below 11.865 and rounds down. The order of operations matters.
    """
    pay = "double(pay_rate)"
    markup = "double(markup_rate)"
    hours = "double(weekly_total)"
    regular_hours = cap_hours(hours, f"double({policy.weekly_limit})")
    rate_columns = columns(
        legacy_rate=apply_markup(pay, markup),
        legacy_ot_rate=apply_markup(f"{pay} * double({policy.factor})", markup),
    )
    bill = price_hours(
        "double(legacy_rate)",
        "double(legacy_ot_rate)",
        regular_hours,
        f"{hours} - {regular_hours}",
    )
    return lines.withColumns(rate_columns).withColumns(
        columns(legacy_bill=to_cents(bill))
    )


def apply_float_billing(
    lines: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Replace the exact rates and bill on Rounded lines with the values from ``with_float_bill``."""
    legacy_mapping = {
        "bill_rate": "legacy_rate",
        "bill_ot_rate": "legacy_ot_rate",
        "bill": "legacy_bill",
    }
    return (
        with_float_bill(lines, policy)
        .withColumns(columns(**legacy_mapping))
        .drop(*legacy_mapping.values())
    )


def west_lines(hours: DataFrame, card: DataFrame) -> DataFrame:
    """Price weekly hours, producing one line per rate card row with the same employee number."""
    return with_payable(with_bonus(with_salary(join_rates_by_id(hours, card))))


def east_lines(
    hours: DataFrame, card: DataFrame, building: str | None = None
) -> DataFrame:
    """Price East hours, producing one line per matching rate card row."""
    return with_payable(
        with_bonus(with_salary(join_rates_by_building_name(hours, card, building)))
    )


def price_rounded_hours(hours: DataFrame, card: DataFrame) -> DataFrame:
    """Price Rounded hours, producing one line per rate card row with the same name key."""
    return with_rounded_bill(with_salary(join_rates_by_name(hours, card)))


def preaggregate_hours(hours: DataFrame, bill_type: str, *extra_keys: str) -> DataFrame:
    """Pre-aggregate hours by join key, like ``preaggregate_card``; ``hours_rows`` is the row count of each group.

    Amounts are linear in hours of the same sign, except for per-line rounding on the Rounded bill. Its rates are
    whole cents, so whole hours need no rounding and it is enough to also group by the fractional hours.
    """
    fraction_exprs = (
        {"reg_part": "reg_hours % 1", "ot_part": "ot_hours % 1"}
        if bill_type == "rounded"
        else {}
    )
    group_keys = (
        *dict.fromkeys((*MATCH_KEYS[bill_type], *extra_keys)),
        *alias_exprs(_sign="sign(reg_hours + ot_hours)", **fraction_exprs),
    )
    sum_exprs = {column: as_hours(f"sum({column})") for column in HOUR_TOTALS}
    return hours.groupBy(*group_keys).agg(
        *alias_exprs(hours_rows="count(*)", **sum_exprs)
    )


def weight_preaggregated_lines(lines: DataFrame, bill_type: str) -> DataFrame:
    """Weight rows priced from pre-aggregated hours and rates so each measure totals the ``lines`` they represent.

    Also adds ``ot_billed``, the cost of the overtime hours at the bill rates.
    """
    # Unmatched hours rows still count as one line each.
    card_rows = "coalesce(card_rows, 1)"
    total_exprs = {
        column: as_hours(multiply_by_count(column, card_rows, places=6))
        for column in HOUR_TOTALS
    }
    if bill_type == "rounded":
        fractional_amount = price_hours(
            "bill_rate", "bill_ot_rate", "reg_part", "ot_part"
        )
        rounding_adjustment = multiply_by_count(
            f"({to_cents(fractional_amount)} - {fractional_amount})",
            "hours_rows",
            places=8,
        )
        total_exprs["salary"] = multiply_by_count("salary", card_rows, places=13)
        total_exprs["bill"] = multiply_by_count(
            to_cents(
                f"{price_hours('bill_rate', 'bill_ot_rate')} + {rounding_adjustment}"
            ),
            card_rows,
            places=2,
        )
        total_exprs["ot_billed"] = as_money(
            multiply_by_count("ot_hours * bill_ot_rate", card_rows, places=8)
        )
    else:
        total_exprs["ot_billed"] = as_money("ot_hours * (bill_ot_rate + bonus_ot_rate)")
    return lines.withColumns(
        columns(card_rows=card_rows, lines=f"{card_rows} * hours_rows", **total_exprs)
    )


TIMESHEET_HOURS = {"east": east_hours, "rounded": rounded_hours}
