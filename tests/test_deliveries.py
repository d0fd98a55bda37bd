"""Tests for detecting missing weekly timesheets and re-uploaded workbooks."""

from datetime import timedelta

from shiftbill.plans.workbooks.deliveries import (
    missing_sheet_weeks,
    owed_sheet_weeks,
    workbook_revisions,
)
from shiftbill.sources.headers import SHEET_LAYOUTS
from tests.support.sheets import build_upload, build_workbook
from tests.support.tables import MONDAY, assert_same_rows


def test_reports_weeks_without_accepted_sheet_with_reason(spark, inputs):
    def build_site_upload(site, week, **overrides):
        return build_upload(
            "east_timesheets",
            file_name=f"{site}/{week}.xlsx",
            week_start=get_week_start(week),
            **overrides,
        )

    def get_week_start(week):
        return MONDAY + timedelta(weeks=week)

    uploads = [
        *(
            build_site_upload("east/a", 0),
            build_site_upload("east/a", 3, content=b""),
            build_site_upload("east/a", 4),
            build_site_upload("east/a", 4, content=b""),
        ),
        *(
            build_site_upload("east/b", 1),
            build_site_upload("east/b", 2),
            build_upload("east_rates", file_name="east/b/rates.xlsx"),
        ),
        build_upload(
            "east_timesheets", file_name="east/b/undated.xlsx", week_start=None
        ),
    ]
    expected = [
        ("east/a", get_week_start(week), reason)
        for week, reason in {1: "never_sent", 2: "never_sent", 3: "unreadable"}.items()
    ]
    assert_same_rows(missing_sheet_weeks(spark, inputs(workbooks=uploads)), expected)


def test_distinguishes_corrections_from_duplicate_uploads(spark, inputs):
    ann_row = ("TX1", "Lee", "Ann", 40)
    bo_row = ("TX1", "Wu", "Bo", 8)
    corrected_row = ("TX1", "Wu", "Bo", 18)
    headers = list(SHEET_LAYOUTS["rounded_timesheets"].required.values())
    reordered_workbook = build_workbook(
        *(row[::-1] for row in (headers, ("TX1", "Wu", "Bo", "18"), ann_row))
    )
    uploads = [
        build_upload("rounded_timesheets", ann_row, ann_row, bo_row),
        build_upload("rounded_timesheets", content=reordered_workbook),
        build_upload("rounded_timesheets"),
        build_upload("rounded_timesheets", ann_row, corrected_row),
        build_upload("rounded_timesheets", content=b""),
        build_upload("rounded_timesheets", ann_row, file_name="sent once.xlsx"),
    ]
    revisions_df = workbook_revisions(spark, inputs(workbooks=uploads)).drop(
        "file_name"
    )
    assert_same_rows(revisions_df, [(1, 4, 1, 2, 1), (2, 4, 2, 0, 0), (3, 4, 0, 0, 2)])


def test_expects_sheet_for_each_week_site_was_open(spark, inputs):
    def to_date(offset):
        return None if offset is None else MONDAY + timedelta(offset)

    terms = [
        ("a", 6, 7),
        ("a", 7, 8),
        ("a", 21, None),
        ("silent", 20, 99),
        ("swapped", 3, 1),
        (None, 0, 9),
    ]
    uploads = [
        build_upload(
            "rounded_timesheets", file_name="a/1.xlsx", week_start=to_date(21)
        ),
        {
            **build_upload(
                "rounded_timesheets", file_name="a/2.xlsx", week_start=to_date(0)
            ),
            "content": b"",
        },
    ]
    site_terms = [
        {"site": site, "first_day": to_date(start), "last_day": to_date(end)}
        for site, start, end in terms
    ]
    never_sent = [("a", 7), ("silent", 14), ("silent", 21)]
    assert_same_rows(
        owed_sheet_weeks(spark, inputs(workbooks=uploads, site_terms=site_terms)),
        [
            ("a", to_date(0), "unreadable"),
            *((site, to_date(offset), "never_sent") for site, offset in never_sent),
        ],
    )
