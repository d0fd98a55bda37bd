"""Test that query plans scale: few shuffles, pruned scans, and skewed keys split across tasks."""

import re

import pyarrow.parquet as pq
import pytest

from shiftbill.frames import broadcast_if_small, materialize
from shiftbill.operators.pricing import join_summed_rates
from shiftbill.operators.report import EAST_LAYOUT, with_subtotals_and_total
from shiftbill.plans.books import Books
from shiftbill.plans.hours.overtime import top_overtime_workers
from shiftbill.plans.reports.costs import payable_by_agency
from shiftbill.session import get_shared_dir
from shiftbill.sources.batches import KeyedTable
from shiftbill.sources.tables import overwrite_week_partitions
from tests.support.tables import values


def get_executed_plan(df, capsys):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_west_lines_use_one_pruned_scan_and_one_shuffle_of_partial_sums(
    spark, small_dir, capsys
):
    plan = get_executed_plan(Books(spark, small_dir).lines("west"), capsys)
    (scan,) = re.findall(r"FileScan .*west_attendance.*", plan)
    assert "IsNotNull(employee_no)" in scan and not re.search(
        "remarks|check_in|source_file", scan
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum" in plan
    assert not re.search("Python|Arrow|Window", plan)


def test_building_filter_is_pushed_down_to_rate_card_scan(spark, small_dir, capsys):
    assert "EqualTo(building,NJ1)" in get_executed_plan(
        Books(spark, small_dir, east_building="NJ1").lines("east"), capsys
    )


def test_subtotals_and_totals_share_one_pass(spark, small_dir, capsys):
    plan = get_executed_plan(
        with_subtotals_and_total(Books(spark, small_dir).lines("east"), EAST_LAYOUT),
        capsys,
    )
    assert len(re.findall(r"FileScan .*east_timesheets", plan)) == 2


def test_top_workers_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(top_overtime_workers(spark, small_dir), capsys),
    )


def test_shared_badge_triggers_skew_join_when_rate_card_is_not_broadcast(
    books, configure, as_on_a_cluster, capsys
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    badges = ["shared" if worker % 3 == 0 else f"E{worker}" for worker in range(15_000)]
    west_books = books(
        west_attendance=[
            {"employee_no": badge, "last_name": str(worker)}
            for worker, badge in enumerate(badges)
        ],
        west_rates=[{"employee_no": badge} for badge in set(badges)],
    )
    for joined_df in (
        west_books.lines("west"),
        join_summed_rates(west_books.hours("west"), west_books.table("west_rates")),
    ):
        assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df, capsys)


def test_reports_avoid_join_explosion_when_name_is_skewed_on_both_sides(books):
    num_rows = 30_000
    skewed_books = books(
        east_timesheets=[{"weekly_total": 20 + i % 20} for i in range(num_rows)],
        east_rates=[
            {"bill_rate": rate, "department": str(rate)} for rate in range(num_rows)
        ],
        rounded_timesheets=[
            {"agency": "Bolt", "weekly_total": 20 + i % 20} for i in range(num_rows)
        ],
        rounded_rates=[
            {"pay_rate_text": str(10 * rate), "department": str(rate)}
            for rate in range(num_rows)
        ],
    )
    assert skewed_books.line_sums("building", "department").count() == 2 * num_rows
    sums_df = skewed_books.line_sums("week_start", "agency")
    assert sums_df.count() == 2 * num_rows
    assert values(
        payable_by_agency(sums_df).orderBy("agency"), "lines", "hours", "billed"
    ) == [
        (num_rows**2, 29.5 * num_rows**2, 29.5 * num_rows * sum(range(num_rows))),
        (num_rows**2, 29.5 * num_rows**2, 29.5 * num_rows * 13 * sum(range(num_rows))),
    ]


def test_keyed_table_prunes_week_partitions_not_in_batch(spark, tmp_path, capsys):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"week_start": "date", "id": "bigint"},
        ["week_start"],
        ["week_start"],
    )
    weeks_df = spark.range(3).selectExpr(
        "DATE'2024-01-01' + 7 * int(id) AS week_start", "id"
    )
    table.upsert(weeks_df)
    plan = get_executed_plan(
        table.matching(weeks_df.filter("id = 1"), ["week_start"]), capsys
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2024-01-08", plan)
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "BroadcastHashJoin"
    ), "other keys must not be shuffled"


def test_partitioned_write_splits_large_input_files_and_weeks_across_tasks(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    input_df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "id", "DATE'2024-01-01' AS week_start"
    )
    written_df = overwrite_week_partitions(input_df, str(tmp_path / "table"), input_df)
    assert (
        written_df.columns == input_df.columns
        and sorted(written_df.collect()) == input_df.collect()
    )
    assert (
        max(pq.read_metadata(part).num_rows for part in tmp_path.glob("table/*/part-*"))
        < 10_000
    )


def test_derived_dataframe_is_broadcast_only_within_size_threshold(spark, capsys):
    for max_bytes, expected_join in (
        (10_000, "BroadcastHashJoin"),
        (100, "SortMergeJoin"),
    ):
        assert expected_join in get_executed_plan(
            spark.range(1000).join(
                broadcast_if_small(spark.range(100), max_bytes), "id"
            ),
            capsys,
        )


def test_materialize_checkpoints_to_shared_dir(spark):
    materialize(spark.range(3))
    assert (
        get_shared_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
