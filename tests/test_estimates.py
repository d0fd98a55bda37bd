"""Test that sketches stay within their error bounds, including on groups too large for exact results."""

import pytest

from shiftbill.plans.reports import estimates
from tests.support.tables import to_multiset, connect_duckdb, query_reference_result

DATA_DIR_FIXTURES = ["awkward_dir", "medium_dir"]


def test_large_group_headcounts_are_within_tolerance_and_ignore_duplicates(spark):
    hours_df = spark.range(240_000).selectExpr(
        *(
            "'west' AS bill_type",
            "string(id % 2) AS building",
            "date_from_unix_date(int(id % 3)) AS week_start",
        ),
        *("'shared' AS employee_no", "string(id) AS name_key", "8 AS weekly_total"),
    )
    headcounts = estimates.estimate_headcount(hours_df).drop("hours_rows").collect()
    exact_counts = {"week": 40_000, "building": 120_000, "bill_type": 240_000}
    assert [
        row.approx_workers / exact_counts[row.level] for row in headcounts
    ] == pytest.approx([1] * 9, rel=0.05)
    assert to_multiset(
        estimates.estimate_headcount(hours_df.union(hours_df).repartition(7)).drop(
            "hours_rows"
        )
    ) == to_multiset(headcounts)


def check_busiest_badges(busiest_badges, exact_counts):
    busiest_badges = {
        (row.warehouse_no, row.employee_no): row for row in busiest_badges.collect()
    }
    for site, badge, badge_records, site_records in exact_counts:
        row = busiest_badges.pop((site, badge), None)
        assert (
            badge_records < 0.01 * site_records
            if row is None
            else badge_records >= 0.005 * site_records
        )
        if row is not None:
            assert row.site_records == site_records
            assert abs(row.approx_records - badge_records) <= 0.005 * site_records
    assert not busiest_badges


_BADGE_COUNTS_SQL = """SELECT warehouse_no, employee_no, count(*), sum(count(*)) OVER (PARTITION BY warehouse_no)
                   FROM {records} WHERE warehouse_no IS NOT NULL AND employee_no IS NOT NULL GROUP BY 1, 2"""


def test_busiest_badges_are_within_tolerance_on_sample_data(spark, medium_dir):
    with connect_duckdb(medium_dir) as connection:
        exact_counts = connection.sql(
            _BADGE_COUNTS_SQL.format(records="west_attendance")
        ).fetchall()
    check_busiest_badges(
        estimates.approx_busiest_badges(spark, medium_dir), exact_counts
    )


def test_busiest_badges_are_within_tolerance_beyond_sketch_capacity(spark):
    badge_expr = """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'less'
                    WHEN id % 3 = 2 THEN 'hot' ELSE string(id) END"""
    records_df = spark.range(100_000).selectExpr(
        "'W1' AS warehouse_no", f"{badge_expr} AS employee_no"
    )
    check_busiest_badges(
        estimates.estimate_busiest_badges(records_df),
        spark.sql(_BADGE_COUNTS_SQL, records=records_df).collect(),
    )
