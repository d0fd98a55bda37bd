"""End-to-end tests for bill contents and the jobs that publish them."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shiftbill import OvertimePolicy
from shiftbill.errors import SchemaError, UnparseableValueError
from shiftbill.operators.pricing import with_float_bill
from shiftbill.plans.bills.ledger import publish_ledger
from shiftbill.plans.bills.second_tier import publish_second_tier_bill
from shiftbill.plans.bills.weekly import publish_bill, run_bill
from shiftbill.plans.books import Books
from shiftbill.sources.batches import read_latest_run
from tests.support.tables import MONDAY, values, week

NEXT_MONDAY = MONDAY + timedelta(7)


def test_west_bill_end_to_end(spark, books, tmp_path):
    outbound_rate = {
        "department": "Outbound",
        "pay_rate": 16,
        "bill_rate": 20,
        "bill_ot_rate": 30,
    }
    west_books = books(
        west_attendance=[
            *week(
                4, 4, 4, 4, 4, 4, 4, employee_no="E3", agency="Bolt", warehouse_no="W2"
            ),
            *week(8, 8, 8, 8, 8, employee_no="E2"),
            *week(10, 10, 10, 10, 10, 10, 10, employee_no="E1"),
            *week(8, employee_no="E4", agency="Bolt", warehouse_no="W9"),
            {"check_date": "pending"},
        ],
        west_rates=[
            {"employee_no": "E1", "bonus_rate": 1.3, "bonus_ot_rate": 1.95},
            {"employee_no": "E3", **outbound_rate},
            {"employee_no": "E4", **outbound_rate, "markup_rate_text": "25%"},
        ],
    )
    bill_df = publish_bill(west_books, "west", str(tmp_path)).orderBy("line_no")

    columns = (
        "building",
        "agency",
        "employee_no",
        "weekly_total",
        "reg_hours",
        "ot_hours",
        "salary",
        "bonus",
        "payable",
    )
    assert values(bill_df, "line_no", *columns) == [
        (1, "CA1", "Acme", "E1", 70, 40, 30, 1700, 110.5, 2320.5),
        (2, "CA1", "Acme", "E2", 40, 40, 0, None, None, None),
        (3, "Subtotal", "Acme", None, 110, 80, 30, 1700, 110.5, 2320.5),
        (4, "CA2", "Bolt", "E3", 28, 24, 4, 480, 0, 600),
        (5, "Subtotal", "Bolt", None, 28, 24, 4, 480, 0, 600),
        (6, "Total", None, None, 138, 104, 34, 2180, 110.5, 2920.5),
    ]
    dropped_df, unparseable_df = (
        read_latest_run(spark, f"{tmp_path}/west_{name}")
        for name in ("dropped_records", "unreadable_values")
    )
    assert sorted(values(dropped_df, "reason")) == [
        "unmapped_warehouse",
        "unreadable_date",
    ]
    assert sorted(values(unparseable_df, "raw_text")) == ["25%", "pending"]


def test_west_bill_applies_custom_overtime_policy(spark, inputs, tmp_path):
    input_dir = inputs(
        west_attendance=week(11, 1, 1, 1, 1, 1, 2, start=MONDAY - timedelta(1)),
        west_rates=[{}],
    )
    bill_df = run_bill(
        spark,
        "west",
        input_dir,
        str(tmp_path),
        OvertimePolicy(daily_limit=10, factor=2, first_weekday=7),
    )
    assert bill_df.columns.index("sun_hours") < bill_df.columns.index("mon_hours")
    line = values(
        bill_df.filter("line_no = 1"),
        "week_start",
        "sun_hours",
        "sat_hours",
        "reg_hours",
        "ot_hours",
        "salary",
    )
    assert line == [(MONDAY - timedelta(1), 11, 2, 15, 3, 420)]


def test_rounded_lines_with_decimal_and_float_arithmetic(books):
    cases = [
        ("$17.50", "0.27", 42.5),
        ("10.50", "0.13", 40),
        ("$1,000.00", "0.25", 0.5),
        ("16.20", "0.25", 10.5),
    ]
    rounded_books = books(
        rounded_timesheets=[
            {"last_name": pay, "weekly_total": hours} for pay, _, hours in cases
        ],
        rounded_rates=[
            {
                "full_name": f"Ann {pay}",
                "pay_rate_text": pay,
                "markup_rate_text": markup,
            }
            for pay, markup, _ in cases
        ],
    )
    lines_df = with_float_bill(rounded_books.lines("rounded")).orderBy("source_row")
    assert values(
        lines_df,
        "bill_rate",
        "bill_ot_rate",
        "salary",
        "bill",
        "legacy_ot_rate",
        "legacy_bill",
    ) == [
        (22.23, 33.34, 765.625, 972.55, 33.34, 972.55),
        (11.87, 17.80, 420, 474.80, 17.80, 474.40),
        (1250, 1875, 500, 625, 1875, 625),
        (20.25, 30.38, 170.1, 212.63, 30.37, 212.63),
    ]


def test_east_bill_fans_out_on_duplicate_keys_and_excludes_null_agency_from_totals(
    books,
):
    east_books = books(
        east_timesheets=[
            {"agency": None},
            {"building": "Subtotal", "full_name": None},
            {},
        ],
        east_rates=[
            {},
            {"full_name": "ANNLEE", "bonus_ot_rate": None},
            {"full_name": None, "building": "Subtotal"},
        ],
    )
    assert values(
        east_books.bill("east").orderBy("line_no"),
        "row_type",
        "agency",
        "weekly_total",
        "payable",
    ) == [
        ("detail", "Acme", 40, 1040),
        ("detail", "Acme", 40, None),
        ("detail", "Acme", 40, None),
        ("subtotal", "Acme", 120, 1040),
        ("detail", None, 40, 1040),
        ("detail", None, 40, None),
        ("total", None, 120, 1040),
    ]


def test_building_override_applies_its_rates_to_all_timesheets(spark, inputs):
    input_dir = inputs(
        east_timesheets=[{"building": "NJ1"}, {"building": "PA1"}, {"building": None}],
        east_rates=[{"building": "NJ1"}, {"building": "PA1", "bill_rate": 30}],
    )
    for building, expected in {
        None: [1040, 1200, None],
        "PA1": [1200] * 3,
        "pa1": [None] * 3,
    }.items():
        lines_df = Books(spark, input_dir, east_building=building).lines("east")
        assert values(lines_df.orderBy("source_row"), "payable") == expected


def test_double_time_applies_above_daily_and_seventh_day_thresholds(books, tmp_path):
    west_books = books(
        west_attendance=week(14, 4, 4, 4, 4, 4, 9),
        west_rates=[{"bonus_rate": 1, "bonus_ot_rate": 2.5}],
    )
    bill_df = publish_second_tier_bill(west_books, str(tmp_path))
    measures = (
        "reg_hours",
        "ot_hours",
        "double_hours",
        "salary",
        "bonus",
        "payable",
        "double_time_extra",
    )
    assert (
        values(bill_df, *measures)
        == [(28, 12, 3, 1040, 65.5, 28 * 26 + 12 * 39 + 3 * 52 + 65.5, 3 * 13)] * 3
    )


def test_last_agreed_double_time_rate_overrides_derived_rate(books, tmp_path):
    agreed_rates = [{"bill_dt_rate": 99}, {"bill_dt_rate": 45}]
    west_books = books(
        west_attendance=week(14), west_rates=[{}], west_double_time_rates=agreed_rates
    )
    assert (
        values(publish_second_tier_bill(west_books, str(tmp_path)), "payable")
        == [8 * 26 + 4 * 39 + 2 * 45] * 3
    )


def test_rerun_overwrites_only_affected_week_partitions(books, tmp_path):
    initial_books = books(east_timesheets=[{}, {}, {"week_start": NEXT_MONDAY}])
    corrected_books = books(east_timesheets=[{"weekly_total": 7}])
    for publish in (
        lambda input_books: publish_bill(input_books, "east", str(tmp_path)).filter(
            "row_type = 'detail'"
        ),
        lambda input_books: publish_ledger(input_books, str(tmp_path)),
    ):
        publish(initial_books)
        assert sorted(
            values(publish(corrected_books), "week_start", "weekly_total")
        ) == [(MONDAY, 7), (NEXT_MONDAY, 40)]


@pytest.mark.parametrize(
    ("bill_type", "rows"),
    [
        ("west", {"west_attendance": [{"check_date": "nonsense"}]}),
        ("east", {"east_rates": [{"markup_rate_text": "nonsense"}]}),
        ("rounded", {"rounded_rates": [{"pay_rate_text": "nonsense"}]}),
    ],
)
def test_strict_mode_fails_on_unparseable_value_and_writes_nothing(
    books, tmp_path, bill_type, rows
):
    with pytest.raises(UnparseableValueError, match="nonsense"):
        publish_bill(books(**rows), bill_type, str(tmp_path), strict=True)
    assert not os.listdir(tmp_path)


@pytest.mark.parametrize("bill_type", ["east", "rounded"])
def test_extra_timesheet_columns_pass_through_unless_they_collide_with_bill_columns(
    books, tmp_path, bill_type
):
    table_name = f"{bill_type}_timesheets"
    base_books = books(**{table_name: [{}]})

    with pytest.raises(SchemaError, match="Department"):
        publish_bill(
            base_books.using(
                **{
                    table_name: base_books.table(table_name).withColumn(
                        "Department", F.lit("x")
                    )
                }
            ),
            bill_type,
            str(tmp_path),
        )
    assert not os.listdir(tmp_path)

    extended_books = base_books.using(
        **{
            table_name: base_books.table(table_name)
            .withColumn("Cost centre no.", F.lit(7))
            .drop("remarks")
        }
    )
    bill_df = publish_bill(
        extended_books, bill_type, str(tmp_path), strict=True
    ).orderBy("line_no")
    assert values(bill_df, "`Cost centre no.`") == [7, None, None]


def test_schema_validation_fails_fast_on_missing_columns_and_type_mismatches(books):
    base_books = books(west_rates=[{}])
    rates_df = base_books.table("west_rates")
    with pytest.raises(SchemaError, match="department is missing.*pay_rate is string"):
        base_books.using(
            west_rates=rates_df.drop("department").withColumn("pay_rate", F.lit("20"))
        )

    coerced_books = base_books.using(
        west_rates=rates_df.withColumns(
            {"pay_rate": F.lit(17.5), "employee_no": F.lit(701)}
        )
    )
    assert coerced_books.table("west_rates").dtypes == rates_df.dtypes
