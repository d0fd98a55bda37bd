"""Test that reports on pre-aggregated rate cards match line-level reports for any combination of null rates."""

from itertools import product

import pytest

from shiftbill.frames import materialize
from shiftbill.operators.cards import AGREED_RATES
from shiftbill.operators.ledger import PRICED_LINE_SCHEMA, union_bill_types
from shiftbill.plans.audits import lines
from shiftbill.plans.books import Books
from shiftbill.plans.reports import costs
from tests.support.tables import assert_same_rows, week, write_inputs


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Return Books with one worker whose rate card rows cover every combination of null rates at two pay levels."""
    rate_options = {
        "pay_rate": (None, 20, 22),
        "updated_pay_rate": (None, 21, 22),
        **dict.fromkeys(AGREED_RATES, (None, 1.000001)),
    }
    rates = [
        dict(zip(rate_options, combination, strict=True))
        for combination in product(*rate_options.values())
    ] * 2
    totals = (42.333333, 45.333333, 2.333333, 7.5, 8.5, 8.5, 41.5, -7.5, -0.5, 0, None)
    timesheets = [
        {"weekly_total": total, "agency": agency}
        for total in totals
        for agency in ("Acme", None)
    ]
    pay_markup_combinations = product(
        ("10.50", "10.505", "x"), ("0.13", "0.2", None), range(3)
    )
    data_dir = write_inputs(
        tmp_path_factory.mktemp("crowded"),
        west_attendance=[*week(9.000001, -1), *week(8, employee_no="unlisted")],
        west_rates=rates,
        east_timesheets=timesheets,
        east_rates=rates[::-1],
        rounded_timesheets=timesheets,
        rounded_rates=[
            {"pay_rate_text": pay, "markup_rate_text": markup}
            for pay, markup, _ in pay_markup_combinations
        ],
    )
    return Books(spark, data_dir)


@pytest.fixture(scope="module")
def ledger(crowded):
    return materialize(crowded.ledger())


@pytest.mark.parametrize(
    ("query", "report"),
    [
        (lines.unpriced_hours, lines.find_unpriced),
        (lines.double_billed_amounts, lines.find_double_billing),
        (costs.agency_weekly_payable, costs.payable_by_agency),
        (costs.building_cost_rollup, costs.roll_up_costs),
        (costs.monthly_accrual, costs.accrue_by_month),
        (costs.worker_year_to_date, costs.accumulate_by_year),
        (
            lines.lines_outside_total,
            lambda df: lines.find_lines_outside_total(df.filter("bill_type != 'west'")),
        ),
    ],
)
def test_preaggregated_report_matches_ledger_report(
    spark, crowded, ledger, query, report
):
    assert_same_rows(query(spark, crowded.data_dir), report(ledger))


def test_updated_rate_cost_matches_line_level_cost(crowded):
    bill_types = ("west", "east")
    lines_df = union_bill_types(
        {bill_type: crowded.lines(bill_type) for bill_type in bill_types},
        (*PRICED_LINE_SCHEMA, "updated_pay_rate"),
    )
    assert_same_rows(
        costs.updated_rate_cost(crowded.spark, crowded.data_dir),
        costs.cost_at_updated_pay(lines_df),
    )
