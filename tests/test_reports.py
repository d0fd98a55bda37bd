"""Test each report against hand-calculated results on small inputs, and check its invariants."""

from datetime import date, datetime, timedelta

import pytest

from shiftbill import catalog
from tests.support.tables import MONDAY, assert_same_rows, values, week

NEXT_MONDAY = MONDAY + timedelta(7)


@pytest.fixture
def report(spark, inputs):
    """Run a query on the given rows and return the selected result columns, sorted."""

    def run_query(name, columns, **tables):
        return values(
            catalog.queries()[name](spark, inputs(**tables)).orderBy(*columns.split()),
            *columns.split()
        )

    return run_query


@pytest.fixture
def awkward(spark, awkward_dir):
    return lambda name: catalog.queries()[name](spark, awkward_dir)


def at(hour):
    return datetime(2024, 1, 8) + timedelta(hours=hour)


def make_attendance_row(start_hour, end_hour, **fields):
    return {"check_in": at(start_hour), "check_out": at(end_hour), **fields}


def test_hourly_staffing_counts_overlaps_once_and_spans_midnight(report):
    records = [
        make_attendance_row(22.5, 24),
        make_attendance_row(23, 24.25),
        make_attendance_row(23.75, 24, employee_no="E2"),
        make_attendance_row(1, 26),
    ]
    assert report(
        "hourly_staffing", "hour_start people person_seconds", west_attendance=records
    ) == [
        (at(22), 1, 1800),
        (at(23), 2, 3600 + 900),
        (at(24), 1, 900),
    ]


def test_overlap_is_measured_against_latest_preceding_check_out(report):
    records = [
        make_attendance_row(6, 14),
        make_attendance_row(7, 8),
        make_attendance_row(13, 16, warehouse_no="W2"),
        make_attendance_row(16, 18),
    ]
    records.append(make_attendance_row(6, 14, last_name="Shares the badge"))
    assert report(
        "overlapping_shifts",
        "source_row other_row building overlap_seconds",
        west_attendance=records,
    ) == [
        (2, 1, "CA1", 3600),
        (3, 1, "CA2", 3600),
    ]


def test_week_spanning_two_months_is_prorated_by_day(report):
    # 10 hours at 26 is 260.00, and 3/7 of that is 111.43. The second week falls entirely in February.
    timesheets = [
        {"week_start": monday, "weekly_total": 10}
        for monday in (date(2024, 1, 29), date(2024, 2, 5))
    ]
    assert report(
        "monthly_accrual",
        "month_start weeks accrued",
        east_timesheets=timesheets,
        east_rates=[{}],
    ) == [
        (date(2024, 1, 1), 1, 111.43),
        (date(2024, 2, 1), 2, 408.57),
    ]


def test_pay_outliers_are_above_twice_or_below_half_the_median(report):
    rates = [{"pay_rate": pay} for pay in (9.99, 10, 19, 21, 40, 40.01, None)] + [
        {"pay_rate": 99, "job_position": "X"}
    ]
    assert report(
        "pay_rate_outliers", "rate_row median_pay peers", west_rates=rates
    ) == [(1, 20, 6), (6, 20, 6)]


def test_streak_spans_weeks_and_buildings_until_zero_hour_day(report):
    records = [
        *week(None, None, None, 8, 8, 8, 8),
        *week(*[1] * 8, (5, -5), 8, start=NEXT_MONDAY, warehouse_no="W2"),
    ]
    assert report(
        "long_work_streaks",
        "first_date streak_days hours full_weeks",
        west_attendance=records,
    ) == [(MONDAY + timedelta(3), 12, 40, 1)]


def test_midweek_rate_increase_takes_effect_next_week(report):
    assert report(
        "effective_rate_rebill",
        "week_start card_payable adjustment rows_without_rate",
        west_attendance=[
            *week(8, 8),
            *week(8, start=NEXT_MONDAY),
            *week(8, employee_no="unlisted"),
        ],
        west_rates=[{}],
        rate_updates=[{"effective_date": MONDAY + timedelta(1), "bill_rate": 30}],
    ) == [(MONDAY, 416, 0, 1), (NEXT_MONDAY, 208, 32, 0)]


def test_duplicate_record_cost_includes_resulting_overtime(report):
    records = [
        *week(6),
        *week(6, source_file="again.xlsx"),
        *week(None, 5),
        *week(None, 5, remarks="not a copy"),
    ]
    columns = "extra_hours extra_ot_hours extra_payable"
    assert report(
        "repeated_record_cost", columns, west_attendance=records, west_rates=[{}]
    ) == [(6, 4, 2 * 26 + 4 * 39)]


def test_six_workdays_incur_overtime_only_within_one_pay_week(report):
    actual = report(
        "pay_week_start_comparison",
        "first_day worker_weeks ot_hours",
        west_attendance=week(*[8] * 6),
    )
    assert actual == [
        (1, 1, 8),
        (2, 2, 0),
        (3, 2, 0),
        (4, 2, 0),
        (5, 2, 0),
        (6, 2, 0),
        (7, 1, 8),
    ]


def test_overtime_has_three_causes_and_costs_more_under_daily_rule(report):
    columns = "daily_ot seventh_day_ot weekly_ot"
    assert report(
        "overtime_by_cause", columns, west_attendance=week(10, 8, 8, 8, 8, 3, 9)
    ) == [(2, 9, 3)]
    columns = "daily_rule_ot weekly_rule_ot extra_cost"
    assert report(
        "overtime_policy_comparison",
        columns,
        west_attendance=week(12, 12),
        west_rates=[{}],
    ) == [(8, 0, 104)]


def test_worker_split_across_keys_misses_overtime(report):
    records = [*week(6), *week(5, warehouse_no="W2"), *week(7, last_name="Other")]
    assert report(
        "split_worker_overtime", "worker_keys missed_ot_hours", west_attendance=records
    ) == [(2, 3)]
    timesheets = [
        {"weekly_total": 42},
        {"weekly_total": 5, "building": "PA1", "full_name": "ANNLEE"},
    ]
    columns = "buildings split_ot_hours missed_ot_hours"
    assert report("split_timesheet_weeks", columns, east_timesheets=timesheets) == [
        (2, 2, 5)
    ]


def test_clock_mismatches_are_flagged_beyond_15_minute_tolerance(report):
    records = [
        make_attendance_row(0, 8.25),
        make_attendance_row(0, 8.26),
        make_attendance_row(8, 7),
        make_attendance_row(0, 25),
        {"check_in": at(1)},
        {},
    ]
    assert report(
        "clock_time_mismatches", "source_row finding", west_attendance=records
    ) == [
        (2, "hours_differ"),
        (3, "reversed"),
        (4, "too_long"),
        (5, "missing_punch"),
    ]


def test_cohort_retention_includes_returning_workers(report):
    timesheets = [{}, {"full_name": "Bo"}, {"week_start": MONDAY + timedelta(14)}]
    columns = "week_start cohort_size retention"
    assert report("agency_worker_retention", columns, east_timesheets=timesheets) == [
        (MONDAY, 2, 1),
        (MONDAY + timedelta(14), 2, 0.5),
    ]


def test_agency_name_fuzzy_matches_only_much_more_frequent_names(report):
    raw_agencies = ["?", "Acme Stafing", "Blot", "Bolt", "Colt", "acme-staffing"]
    assert report(
        "paper_agency_matches",
        "agency meant_agency edits",
        paper_timesheets=[
            {"agency": agency} for agency in (*raw_agencies, None, "Colt")
        ],
        east_timesheets=[{"agency": "Acme Staffing"}, {"agency": "Bolt"}] * 10,
    ) == [
        ("?", None, None),
        ("Acme Stafing", "Acme Staffing", 1),
        ("Blot", "Bolt", 2),
        ("Bolt", "Bolt", 0),
        ("Colt", "Colt", 0),
        ("acme-staffing", "Acme Staffing", 0),
    ]


def test_bill_change_is_attributed_to_joiners_leavers_and_retained_worker_hours(report):
    totals = [
        ("Ann", MONDAY, 38),
        ("Ann", NEXT_MONDAY, 43),
        ("Bo", MONDAY, 10),
        ("Cy", NEXT_MONDAY, 1),
    ]
    assert report(
        "bill_change_by_cause",
        "week_start joined_workers joined_billed left_workers left_billed regular_change overtime_change",
        east_timesheets=[
            {"full_name": name, "week_start": day, "weekly_total": total}
            for name, day, total in totals
        ],
        east_rates=[
            {"full_name": name, "bonus_ot_rate": 1} for name in ("Ann", "Bo", "Cy")
        ],
    ) == [
        (MONDAY, 2, 48 * 26, 0, 0, 0, 0),
        (NEXT_MONDAY, 1, 26, 1, 260, 2 * 26, 3 * 40),
    ]


@pytest.mark.parametrize(
    ("name", "law"),
    [
        ("hourly_staffing", "person_seconds BETWEEN people AND 3600 * people"),
        ("overlapping_shifts", "overlap_seconds > 0 AND other_row != source_row"),
        ("pay_rate_outliers", "pay_rate NOT BETWEEN median_pay / 2 AND median_pay * 2"),
        (
            "effective_rate_rebill",
            "abs(card_payable + adjustment - effective_payable) < 1e-9",
        ),
        ("overtime_by_cause", "daily_ot + seventh_day_ot + weekly_ot = ot_hours"),
        ("overtime_policy_comparison", "daily_rule_ot >= weekly_rule_ot"),
        (
            "agency_worker_retention",
            "if(week_start = cohort_week, retention = 1, retention <= 1)",
        ),
        (
            "pay_week_start_comparison",
            "hours = min(hours) OVER (PARTITION BY building)",
        ),
        (
            "rounding_drift",
            "billed = before_cents + rate_drift + line_drift AND abs(line_drift) <= 0.005 * lines",
        ),
        ("west_hours_reconciliation", "recorded_hours = dropped_hours + kept_hours"),
        (
            "west_hours_reconciliation",
            "reported_hours = priced_hours + unpriced_hours + negative_day_hours",
        ),
        (
            "long_work_streaks",
            "first_date - 1 > lag(last_date, 1, DATE'1900-01-01') "
            "OVER (PARTITION BY employee_no, name_key ORDER BY first_date)",
        ),
        (
            "bill_change_by_cause",
            "abs(previous_billed + joined_billed - left_billed + regular_change + overtime_change - billed) < 1e-9",
        ),
    ],
)
def test_report_invariant_holds_for_every_row(awkward, name, law):
    assert set(values(awkward(name), law)) == {True}


def test_accruals_reconcile_with_rounded_weekly_totals(awkward):
    weekly_df = (
        awkward("billing_ledger")
        .groupBy("bill_type", "agency", "week_start")
        .sum("billed")
    )
    total_df = weekly_df.selectExpr("sum(round(`sum(billed)`, 2))")
    assert_same_rows(awkward("monthly_accrual").selectExpr("sum(accrued)"), total_df)


def test_no_adjustments_without_duplicates_or_rate_updates(report):
    tables = {"west_attendance": week(9, 8), "west_rates": [{}, {}]}
    assert report("repeated_record_cost", "extra_hours", **tables) == []
    assert report("effective_rate_rebill", "adjustment", **tables) == [0]
