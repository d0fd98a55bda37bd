"""Test the overtime rules with hand-calculated examples and property-based tests."""

from datetime import timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shiftbill import OvertimePolicy
from shiftbill.operators import hours
from shiftbill.plans.books import Books
from tests.support.tables import MONDAY, assert_same_rows, values, week

# Each case holds the daily hours from Monday and the expected (weekly total, regular hours, overtime hours).
WEEK_CASES = {
    "on both limits": ((8, 8, 8, 8, 8), (40, 40, 0)),
    "long days in a short week": ((10, 10, 10), (30, 24, 6)),
    "six full days": ((8, 8, 8, 8, 8, 8), (48, 40, 8)),
    "seven short days": ((4, 4, 4, 4, 4, 4, 4), (28, 24, 4)),
    "all three rules": ((10, 10, 10, 10, 10, 10, 10), (70, 40, 30)),
    "a day of no hours ends the streak": ((4, 4, 4, 0, 4, 4, 4), (24, 24, 0)),
    "a day without a record ends the streak": ((4, 4, 4, None, 4, 4, 4), (24, 24, 0)),
    "one very long day": ((13.5,), (13.5, 8, 5.5)),
    "no hour is overtime twice": ((9, 9, 9, 9, 9), (45, 40, 5)),
    "records add up before the split": (((5, 4.5, None),), (9.5, 8, 1.5)),
    "a negative day lowers only the total": ((8, -2, 8), (14, 16, 0)),
    "a credit stays": ((-3,), (-3, 0, 0)),
    "a week taken back is dropped": ((8, -8), None),
}


def test_weekly_hours_match_hand_calculated_totals(books):
    west_books = books(
        west_attendance=[
            row
            for name, (days, _) in WEEK_CASES.items()
            for row in week(*days, employee_no=name)
        ]
    )
    actual = {
        name: tuple(totals)
        for name, *totals in values(
            west_books.hours("west"), "employee_no", *hours.HOUR_TOTALS
        )
    }
    assert actual == {
        name: totals for name, (_, totals) in WEEK_CASES.items() if totals
    }


def test_overtime_limits_apply_per_building_and_week(books):
    records = [
        *week(6),
        *week(6, warehouse_no="W2"),
        *week(4, 4, 4, 4, 4, 4, start=MONDAY - timedelta(6)),
    ]
    assert values(books(west_attendance=records).hours("west"), "ot_hours") == [0, 0, 0]


def test_timesheet_hours_are_split_at_weekly_limit(books):
    east_books = books(
        east_timesheets=[{"weekly_total": total} for total in (40, 42.5, 0, -8, None)]
    )
    actual = values(
        east_books.hours("east").orderBy("source_row"), "reg_hours", "ot_hours"
    )
    assert actual == [(40, 0), (40, 2.5), (0, 0), (-8, 0), (None, None)]


def test_hours_per_file_uses_one_period_and_skips_dates_without_records(books):
    records = [
        *week(2, 2, 2, None, 2, 2, 2, 2, 2, source_file="gap.xlsx"),
        *week(2, 2, 2, None, 2, 2, 2, 2, 2, source_file="no gap.xlsx"),
        *week(None, None, None, 0, source_file="no gap.xlsx", employee_no="E2"),
        *week(8, 8, 8, 8, 8, 0, 0, 8, 8, source_file="two weeks.xlsx"),
    ]
    periods_df = hours.compute_hours_per_file(
        books(west_attendance=records).records
    ).orderBy("source_file")
    assert values(periods_df, "weekly_total", "reg_hours", "ot_hours") == [
        (16, 12, 4),
        (16, 16, 0),
        (56, 40, 16),
    ]


_DAILY_HOURS = st.one_of(
    st.none(), st.decimals(0, 16, places=2), st.decimals(1, 12, places=6)
)
_POLICIES = st.builds(
    OvertimePolicy,
    daily_limit=st.sampled_from([8, Decimal("7.5"), 10]),
    weekly_limit=st.sampled_from([40, Decimal("37.25")]),
    streak_day=st.integers(1, 8),
    first_weekday=st.integers(1, 7),
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(_DAILY_HOURS, min_size=14, max_size=14), min_size=15, max_size=15
    ),
    _POLICIES,
)
def test_overtime_invariants_hold_for_any_policy(
    spark, inputs, hours_by_worker, policy
):
    records = [
        row
        for i, days in enumerate(hours_by_worker)
        for row in week(*days, employee_no=f"E{i}")
    ]
    west_books = Books(spark, inputs(west_attendance=records), policy)
    weekly_rows = west_books.hours("west").collect()
    for row in weekly_rows:
        assert row.week_start.isoweekday() == policy.first_weekday
        assert (
            row.reg_hours + row.ot_hours
            == row.weekly_total
            == sum(row[day] for day in policy.day_columns)
        )
        assert row.reg_hours <= policy.weekly_limit

    daily_rollup_df = hours.period_totals(
        hours.daily_overtime(west_books.records.repartition(3), policy)
    )
    daily_rollup_df = hours.cap_weekly_regular(
        hours.drop_zero_weeks(daily_rollup_df), policy
    )
    assert_same_rows(
        daily_rollup_df,
        [[row[column] for column in daily_rollup_df.columns] for row in weekly_rows],
    )
