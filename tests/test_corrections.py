"""Tests for jobs that update published data, including recovery from partial failures."""

from datetime import date, datetime, timedelta

import pytest

from shiftbill.plans.bills import backfill, late_records, ledger, weekly
from shiftbill.plans.books import Books
from shiftbill.plans.rates import changes
from shiftbill.sources.batches import AppendTable, KeyedTable, read_latest_run
from tests.support.tables import (
    MONDAY,
    assert_matches_reference_sql,
    assert_same_rows,
    to_multiset,
    query_reference_result,
    values,
    week,
)

LATE_RECEIVED_AT = datetime(2024, 1, 16)
MONDAYS = [MONDAY + timedelta(weeks=offset) for offset in range(3)]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def test_backfill_retries_interrupted_week_and_skips_completed_weeks(
    spark, books, tmp_path, monkeypatch
):
    def build_books(weekly_total):
        return books(
            east_timesheets=[
                {"week_start": monday, "weekly_total": weekly_total}
                for monday in MONDAYS
            ]
        )

    def get_published_summary():
        return sorted(
            values(
                backfill.summarise_published(spark, str(tmp_path)),
                "week_start",
                "detail_rows",
                "hours",
                "run_no",
            )
        )

    def crash_after_first_batch(table, rows):
        if table.next_batch():
            raise SimulatedCrash
        original_append(table, rows)

    original_append = AppendTable.append
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AppendTable, "append", crash_after_first_batch)
        backfill.backfill(build_books(10), str(tmp_path), ["east"], weeks_per_step=1)
    assert (tmp_path / "east_bill" / f"week_start={MONDAYS[1]}").exists()
    assert get_published_summary() == [(MONDAY, 1, 10, 1)]

    backfill.backfill(build_books(20), str(tmp_path), ["east"])
    assert get_published_summary() == [
        (MONDAY, 1, 10, 1),
        (MONDAYS[1], 1, 20, 2),
        (MONDAYS[2], 1, 20, 2),
    ]

    files_before = sorted(tmp_path.rglob("*"))
    backfill.backfill(build_books(30), str(tmp_path), ["east"])
    assert sorted(tmp_path.rglob("*")) == files_before


def test_late_records_add_change_and_remove_lines(spark, books, tmp_path):
    west_books = books(
        west_attendance=[
            *week(8, employee_no="added", received_at=LATE_RECEIVED_AT),
            *(
                *week(8, employee_no="changed"),
                *week(2, employee_no="changed", received_at=LATE_RECEIVED_AT),
            ),
            *(
                *week(8, employee_no="removed"),
                *week(-8, employee_no="removed", received_at=LATE_RECEIVED_AT),
            ),
            *(
                *week(8, employee_no="moved"),
                *week(-8, 8, employee_no="moved", received_at=LATE_RECEIVED_AT),
            ),
            *week(
                8,
                employee_no="just in time",
                received_at=LATE_RECEIVED_AT - timedelta(microseconds=1),
            ),
        ],
        west_rates=[
            {"employee_no": "changed"},
            {"employee_no": "changed"},
            {"employee_no": "removed"},
        ],
    )
    adjustments_df = late_records.rebill(west_books, str(tmp_path)).orderBy(
        "employee_no"
    )
    assert values(
        adjustments_df,
        "employee_no",
        "change_type",
        "hours_change",
        "ot_change",
        "payable_change",
    ) == [
        ("added", "added", 8, 0, 0),
        ("changed", "changed", 2, 2, 2 * 2 * 39),
        ("removed", "removed", -8, 0, -8 * 26),
    ]
    moved_df = (
        late_records.billed_lines_table(spark, str(tmp_path))
        .read()
        .filter("employee_no = 'moved'")
    )
    assert values(moved_df, "mon_hours", "tue_hours") == [(0, 8)]


def test_incremental_run_bills_new_weeks_before_adjusting_them(spark, books, tmp_path):
    for monday in MONDAYS[:2]:
        records = [
            *week(8, start=monday),
            *week(1, start=monday, received_at=LATE_RECEIVED_AT + timedelta(30)),
        ]
        adjustments_df = late_records.rebill(
            books(west_attendance=records), str(tmp_path)
        )
    assert sorted(values(adjustments_df, "week_start", "hours_change")) == [
        (MONDAYS[0], 1),
        (MONDAYS[1], 1),
    ]
    assert values(
        late_records.billed_lines_table(spark, str(tmp_path)).read(), "weekly_total"
    ) == [9, 9]


def test_rebill_recovers_from_failed_merge_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    west_books = Books(spark, awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "merge", crash)
        late_records.rebill(west_books, str(tmp_path))
    for _ in range(2):
        assert_matches_reference_sql(
            late_records.rebill(west_books, str(tmp_path)),
            awkward_dir,
            "late_record_rebill",
        )
    lines_df = late_records.billed_lines_table(spark, str(tmp_path)).read()
    assert_same_rows(
        lines_df,
        query_reference_result(
            awkward_dir,
            "west_lines",
            f"SELECT {', '.join(lines_df.columns)} FROM result",
        ),
    )


def test_rate_updates_handle_out_of_order_batches_and_duplicates(
    spark, awkward_dir, tmp_path
):
    full_books = Books(spark, awkward_dir)
    for batch_filter, as_of_date in (
        ("update_id >= 40", date(2024, 6, 1)),
        ("update_id < 60", date(2024, 3, 17)),
    ):
        batch_books = full_books.using(
            rate_updates=full_books.table("rate_updates").filter(batch_filter)
        )
        rate_card_df = changes.update_card(batch_books, str(tmp_path), as_of_date)
        history_df = changes.update_history(batch_books, str(tmp_path))
    assert_matches_reference_sql(rate_card_df, awkward_dir, "rate_card_upsert")
    assert_matches_reference_sql(history_df, awkward_dir, "rate_history")
    assert to_multiset(
        changes.update_card(full_books, str(tmp_path), date(2024, 3, 17))
    ) == to_multiset(rate_card_df)


def test_backdated_update_closes_previous_version(spark, books, tmp_path):
    changes.update_history(
        books(west_rates=[{}], rate_updates=[{"effective_date": MONDAYS[2]}]),
        str(tmp_path),
    )
    backdated_updates = [
        {"update_id": 2, "effective_date": MONDAYS[1]},
        *[{"update_id": 3, "effective_date": None}] * 2,
    ]
    history_df = changes.update_history(
        books(west_rates=[{}], rate_updates=backdated_updates), str(tmp_path)
    )
    assert values(history_df.orderBy("valid_from"), "valid_from", "valid_to") == [
        (None, MONDAYS[1]),
        (MONDAYS[1], MONDAYS[2]),
        (MONDAYS[2], None),
    ]
    assert values(
        read_latest_run(spark, f"{tmp_path}/unusable_rate_updates"),
        "update_id",
        "reason",
    ) == [(3, "no_effective_date")]


def test_midweek_run_does_not_lose_later_records_for_same_week(spark, books, tmp_path):
    def run_rebill(*records):
        adjustments_df = late_records.rebill(
            books(west_attendance=records), str(tmp_path)
        )
        lines_df = late_records.billed_lines_table(spark, str(tmp_path)).read()
        return sorted(values(adjustments_df, "employee_no", "hours_change")), sorted(
            values(lines_df, "weekly_total")
        )

    assert run_rebill(*week(8)) == ([], [8])
    for _ in range(2):
        assert run_rebill(*week(8, 8, 8, 8, 8), *week(None, 8, employee_no="E2")) == (
            [("E1", 32), ("E2", 8)],
            [8, 40],
        )


@pytest.mark.parametrize(
    "publish",
    [
        ledger.publish_ledger,
        lambda books, output_dir: weekly.publish_bill(books, "west", output_dir),
    ],
)
def test_fully_reversed_week_is_deleted_and_other_weeks_are_preserved(
    books, tmp_path, publish
):
    publish(
        books(west_attendance=[*week(8), *week(8, start=MONDAYS[1])]), str(tmp_path)
    )
    published_df = publish(books(west_attendance=week((8, -8))), str(tmp_path))
    assert set(values(published_df, "week_start")) == {MONDAYS[1]}


def test_backfill_restart_reuses_landed_hours_and_counts_empty_first_run(
    spark, books, tmp_path
):
    west_books = books(
        west_attendance=[
            record for monday in MONDAYS[:2] for record in week(8, start=monday)
        ]
    )
    backfill.backfill(
        west_books, str(tmp_path), ["west"], last_week=MONDAY - timedelta(1)
    )
    landed_files = sorted((tmp_path / "landed_hours").rglob("*.parquet"))

    backfill.backfill(west_books, str(tmp_path), ["west"], weeks_per_step=1)
    assert (
        len(landed_files) == 2
        and sorted((tmp_path / "landed_hours").rglob("*.parquet")) == landed_files
    )
    assert values(
        backfill.summarise_published(spark, str(tmp_path)), "hours", "run_no"
    ) == [(8, 2), (8, 2)]
