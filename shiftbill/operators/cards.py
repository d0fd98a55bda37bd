"""Prepare rate cards for the join with hours.

A rate card should list each worker once, but uniqueness is not enforced and this module does not deduplicate:
a worker listed twice is billed twice, and the audits report those duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbill.functions import money, numbers
from shiftbill.functions.names import name_key
from shiftbill.functions.sql import all_not_null, columns, alias_exprs
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy

AGREED_RATES = ("bill_rate", "bill_ot_rate", "bonus_rate", "bonus_ot_rate")

MATCH_KEYS = {
    "west": ("employee_no",),
    "east": ("building", "name_key"),
    "rounded": ("name_key",),
}

_SHARED_COLUMNS = ("department", "job_position", "pay_rate", "ot_rate", "markup_rate")
CARD_COLUMNS = {
    "west": (*_SHARED_COLUMNS, "updated_pay_rate", "updated_ot_rate", *AGREED_RATES),
    "east": (*_SHARED_COLUMNS, "updated_pay_rate", "updated_ot_rate", *AGREED_RATES),
    "rounded": (*_SHARED_COLUMNS, "bill_rate", "bill_ot_rate"),
}


def select_rates(rates: DataFrame, bill_type: str) -> DataFrame:
    """Select ``rate_row``, the join keys and the rate card columns used by ``bill_type``."""
    return rates.selectExpr(
        "source_row AS rate_row", *MATCH_KEYS[bill_type], *CARD_COLUMNS[bill_type]
    )


def rates_for_building(rates: DataFrame, building: str) -> DataFrame:
    """Filter rates to one building. The match is case- and whitespace-sensitive."""
    return rates.filter(F.col("building") == building)


def with_marked_up_rates(rates: DataFrame) -> DataFrame:
    """Add the bill rates, rounded to cents. The overtime rate is derived from the unrounded overtime pay."""
    return rates.withColumns(
        columns(
            bill_rate=money.apply_markup("pay_rate", "markup_rate"),
            bill_ot_rate=money.apply_markup("ot_rate", "markup_rate"),
        )
    )


def parse_rate_text(rates: DataFrame) -> DataFrame:
    """Parse ``markup_rate`` and, if supplied as currency text, ``pay_rate``. Unparseable values become null."""
    pay_exprs = (
        {"pay_rate": numbers.currency("pay_rate_text")}
        if "pay_rate_text" in rates.columns
        else {}
    )
    return rates.withColumns(
        columns(markup_rate=numbers.markup("markup_rate_text"), **pay_exprs)
    )


def _with_overtime_rate(
    rates: DataFrame, policy: OvertimePolicy, **extra_exprs: str
) -> DataFrame:
    return rates.withColumns(
        columns(ot_rate=money.overtime_rate("pay_rate", policy.factor), **extra_exprs)
    )


def west_card(rates: DataFrame, policy: OvertimePolicy = STANDARD_POLICY) -> DataFrame:
    """Prepare the West rate card, keyed by employee number, deriving ``updated_ot_rate`` from the updated pay."""
    updated_ot_rate = money.overtime_rate("updated_pay_rate", policy.factor)
    return select_rates(
        _with_overtime_rate(rates, policy, updated_ot_rate=updated_ot_rate), "west"
    )


def east_card(rates: DataFrame, policy: OvertimePolicy = STANDARD_POLICY) -> DataFrame:
    """Prepare the East rate card, keyed by building and name."""
    return select_rates(
        _with_overtime_rate(rates, policy, name_key=name_key("full_name")), "east"
    )


def rounded_card(
    rates: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Prepare the Rounded rate card, keyed by name, with marked-up rates rounded to cents."""
    card = _with_overtime_rate(rates, policy, name_key=name_key("full_name"))
    return select_rates(with_marked_up_rates(card), "rounded")


PREPARE_CARD = {"west": west_card, "east": east_card, "rounded": rounded_card}


def preaggregate_card(card: DataFrame, bill_type: str, *extra_keys: str) -> DataFrame:
    """Pre-aggregate a rate card for jobs that only need totals; ``card_rows`` is the row count of each group.

    This avoids a join explosion when a key has many rows in both the rate card and the timesheets.
    Unrounded amounts are linear in the rates, so rates are summed across rows with the same null pattern.
    Rounded amounts are not, so the Rounded card only groups rows with identical rates. ``extra_keys`` are
    additional grouping columns.
    """
    group_keys = (*MATCH_KEYS[bill_type], *extra_keys)
    common_aggs = alias_exprs(card_rows="count(*)", rate_row="min(rate_row)")
    if bill_type == "rounded":
        return card.groupBy(
            *group_keys,
            "pay_rate",
            "ot_rate",
            "markup_rate",
            "bill_rate",
            "bill_ot_rate",
        ).agg(*common_aggs)
    rate_columns = ("pay_rate", "updated_pay_rate", *AGREED_RATES)
    # Also group pay increases and decreases separately, since they could cancel out in a sum.
    rate_pattern = f"array({', '.join(f'int({rate} IS NULL)' for rate in rate_columns)}, int(sign(updated_pay_rate - pay_rate)))"
    sum_exprs = {rate: f"cast(sum({rate}) AS decimal(16,6))" for rate in rate_columns}
    ot_rate = "cast(sum(ot_rate) AS decimal(17,7))"
    return (
        card.groupBy(*group_keys, *alias_exprs(_kind=rate_pattern))
        .agg(*common_aggs, *alias_exprs(**sum_exprs, ot_rate=ot_rate))
        .drop("_kind")
    )


def blanks_only(card: DataFrame, bill_type: str) -> DataFrame:
    """Replace every non-null rate with 0, for jobs that only check which lines have a null amount."""
    rate_columns = [
        column for column in CARD_COLUMNS[bill_type] if column.endswith("_rate")
    ]
    return card.withColumns(
        columns(**{rate: f"if({rate} IS NULL, {rate}, 0BD)" for rate in rate_columns})
    )


def sum_rates_by_key(card: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a rate card to exactly one row per key, for jobs that only need the payable amount.

    Pricing hours at ``payable_rate`` and ``payable_ot_rate`` gives the same total as pricing them on each of the
    key's rows. Rows missing an agreed rate add nothing; ``card_rows`` includes them and ``priced_rows`` does not.
    """
    has_all_rates = all_not_null(AGREED_RATES)
    sum_type = "decimal(18,6)"
    return card.groupBy(*keys).agg(
        *alias_exprs(
            card_rows="count(*)",
            priced_rows=f"count_if({has_all_rates})",
            payable_rate=numbers.total(
                f"if({has_all_rates}, bill_rate + bonus_rate, 0)", sum_type
            ),
            payable_ot_rate=numbers.total(
                f"if({has_all_rates}, bill_ot_rate + bonus_ot_rate, 0)", sum_type
            ),
        )
    )


SUMMED_PAYABLE = money.price_hours("payable_rate", "payable_ot_rate")
