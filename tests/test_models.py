"""Test that the models outperform naive baselines on held-out data without data leakage."""

import math
import random
from datetime import date, datetime, time, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftbill.errors import NotConvergedError
from shiftbill.models import (
    hours_forecast,
    name_linkage,
    overtime_risk,
    rate_estimate,
    suspicious_weeks,
    work_patterns,
)
from shiftbill.models.logistic import count_cases, fit_logistic
from shiftbill.plans.books import Books
from shiftbill.policy import DAY_COLUMNS
from shiftbill.sources.batches import read_latest_run
from tests.support.tables import (
    MONDAY,
    assert_same_rows,
    to_multiset,
    query_reference_result,
    values,
)


@pytest.fixture(scope="module")
def sample(spark, medium_dir):
    return Books(spark, medium_dir)


def test_forecast_beats_daily_mean_without_future_leakage(spark, medium_dir, sample):
    origin = date(2024, 3, 4)
    rows = hours_forecast.building_hours_forecast(spark, medium_dir).collect()

    def sum_absolute_errors(column):
        return sum(abs(row[column] - float(row.actual_hours)) for row in rows)

    assert all(0 <= row.forecast_hours < math.inf for row in rows)
    assert sum_absolute_errors("forecast_hours") <= 0.8 * sum_absolute_errors(
        "baseline_hours"
    )

    expected_sql = f"""SELECT building, day::DATE,
                       sum(worked_hours) FILTER (work_date < '{origin}')
                           / (DATE '{origin}' - (SELECT min(work_date) FROM result)),
                       coalesce(sum(worked_hours) FILTER (work_date = day), 0)
                FROM result, range(DATE '{origin}', DATE '{origin}' + 14, INTERVAL 1 DAY) AS days(day) GROUP BY 1, 2"""
    assert_same_rows(
        [(*row[:2], *row[3:]) for row in rows],
        query_reference_result(medium_dir, "west_clean_records", expected_sql),
    )

    history_only_forecast_df = hours_forecast.forecast_hours(
        sample.records.filter(f"work_date < '{origin}'").repartition(3), origin
    )
    assert sorted(row[:3] for row in history_only_forecast_df.collect()) == sorted(
        row[:3] for row in rows
    )


def test_overtime_risk_beats_base_rate_using_only_data_through_wednesday(
    spark, medium_dir, sample, tmp_path
):
    origin = date(2024, 2, 19)
    rows = overtime_risk.overtime_week_risk(spark, medium_dir).collect()

    def sum_squared_errors(column):
        return sum((row[column] - row.went_over) ** 2 for row in rows)

    assert all(0 <= row.risk <= 1 for row in rows)
    assert sum_squared_errors("risk") <= 0.85 * sum_squared_errors("base_rate")

    expected_sql = f"""SELECT * EXCLUDE (went_over), avg(went_over::INT) FILTER (week_start < '{origin}') OVER (), went_over
                FROM (SELECT * EXCLUDE (work_date, day_hours), sum(day_hours) > 40 AS went_over FROM result
                      GROUP BY ALL HAVING bool_or(day_hours > 0 AND isodow(work_date) <= 3))
                QUALIFY week_start >= '{origin}'"""
    assert_same_rows(
        [(*row[:7], *row[8:]) for row in rows],
        query_reference_result(medium_dir, "daily_hours", expected_sql),
    )

    midweek_cases_df = overtime_risk.build_risk_cases(
        sample.records.filter(f"work_date <= '{origin + timedelta(2)}'")
    )
    model = overtime_risk.train_risk_model(
        midweek_cases_df, origin, f"{tmp_path}/overtime_risk_model"
    )
    midweek_scores_df = overtime_risk.score_risk(midweek_cases_df, origin, model)
    assert sorted(row[:9] for row in midweek_scores_df.collect()) == sorted(
        row[:9] for row in rows if row.week_start == origin
    )

    saved_model_scores_df = overtime_risk.predict_overtime(
        sample, str(tmp_path), origin + timedelta(7)
    )
    assert sorted(saved_model_scores_df.collect()) == sorted(
        row for row in rows if row.week_start > origin
    )


def test_rate_estimates_beat_median_without_target_leakage(spark, medium_dir, sample):
    rows = rate_estimate.missing_rate_estimate(spark, medium_dir).collect()
    labeled = [
        (float(row.card_rate), row.estimated_rate)
        for row in rows
        if row.card_rate is not None
    ]
    median_rate = median(rate for rate, _ in labeled)
    assert all(0 < row.estimated_rate < math.inf for row in rows)
    assert median(abs(rate - estimate) for rate, estimate in labeled) <= 0.7 * median(
        abs(rate - median_rate) for rate, _ in labeled
    )

    expected_sql = """SELECT employee_no, agency, building, group_name,
                       (SELECT arg_min(bill_rate, source_row) FROM west_rates WHERE employee_no = result.employee_no)
                FROM result
                QUALIFY 1 = row_number() OVER (PARTITION BY employee_no ORDER BY work_date DESC, source_row DESC)"""
    assert_same_rows(
        [row[:5] for row in rows],
        query_reference_result(medium_dir, "west_clean_records", expected_sql),
    )

    held_out = min(row for row in rows if row.card_rate is not None)
    leave_one_out_df = rate_estimate.estimate_rates(
        sample.records,
        sample.table("west_rates").filter(F.col("employee_no") != held_out.employee_no),
    )
    assert values(
        leave_one_out_df.filter(F.col("employee_no") == held_out.employee_no),
        "estimated_rate",
    ) == [held_out.estimated_rate]


def test_rate_estimate_is_null_only_when_no_other_positive_rate_exists(books):
    west_books = books(
        west_attendance=[{"employee_no": f"E{i}"} for i in range(40)],
        west_rates=[
            {"employee_no": "E1"},
            {"employee_no": "E2", "bill_rate": 0},
            {"employee_no": "E3", "bill_rate": -5},
        ],
    )
    estimates = dict(
        values(
            rate_estimate.estimate_rates(
                west_books.records, west_books.table("west_rates")
            ),
            "employee_no",
            "estimated_rate",
        )
    )
    assert estimates.pop("E1") is None
    assert list(estimates.values()) == pytest.approx([26] * 39, rel=0.001)

    unmatched_books = books(
        west_attendance=[{}], west_rates=[{"employee_no": "never came"}]
    )
    estimate = values(
        rate_estimate.estimate_rates(
            unmatched_books.records, unmatched_books.table("west_rates")
        ),
        "estimated_rate",
    )
    assert estimate == pytest.approx([26], rel=0.001)


def test_work_pattern_clusters_are_compact_converged_and_deterministic(
    spark, medium_dir, sample, tmp_path, configure
):
    rows = work_patterns.discover_patterns(sample, str(tmp_path)).collect()
    expected_sql = (
        "SELECT * EXCLUDE (name_key, weekly_total, reg_hours, ot_hours) FROM result"
    )
    assert_same_rows(
        [row[:-1] for row in rows],
        query_reference_result(medium_dir, "west_weekly_hours", expected_sql),
    )

    points = np.array([[row[day] for day in DAY_COLUMNS] for row in rows], float)
    labels = np.array([row.pattern_no for row in rows])
    saved_patterns = np.array(
        values(
            read_latest_run(spark, f"{tmp_path}/work_patterns").orderBy("pattern_no"),
            "worker_weeks",
            *DAY_COLUMNS,
        )
    )
    centroids = np.array(
        [points[labels == pattern].mean(axis=0) for pattern in range(8)]
    )
    assert np.allclose(
        saved_patterns, np.column_stack([np.bincount(labels), centroids])
    )

    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert to_multiset(
        work_patterns.work_pattern_clusters(spark, medium_dir)
    ) == to_multiset(rows)


def test_injected_anomalies_rank_highest_with_expected_signal(spark, inputs):
    rng = random.Random(2)
    last_monday = MONDAY + timedelta(weeks=5)

    def make_record(worker, day):
        hours = rng.choice([7.5, 8, 8.5])
        check_in = datetime.combine(day, time(6))
        return {
            "employee_no": f"E{worker}",
            "check_date": str(day),
            "worked_hours": hours,
            "check_in": check_in,
            "check_out": check_in + timedelta(hours=hours),
        }

    # Inject synthetic attendance fraud into the last week.
    anomaly_injectors = {
        "E1": lambda row: [{**row, "check_out": row["check_out"] - timedelta(hours=2)}],
        "E2": lambda row: [{**row, "check_in": None, "check_out": None}],
        "E3": lambda row: [{**row, "worked_hours": row["worked_hours"] / 2}] * 2,
    }
    normal_records = [
        make_record(worker, MONDAY + timedelta(day))
        for worker in range(30)
        for day in range(42)
        if day % 7 < 5
    ]
    records = [
        output_row
        for row in normal_records
        for output_row in (
            anomaly_injectors[row["employee_no"]](row)
            if row["employee_no"] in anomaly_injectors
            and row["check_date"] >= str(last_monday)
            else [row]
        )
    ]
    scores = suspicious_weeks.suspicious_attendance_scores(
        spark, inputs(west_attendance=records)
    ).collect()

    assert sorted((row.week_start, row.rank_no) for row in scores) == [
        (MONDAY + timedelta(weeks=week), rank)
        for week in range(6)
        for rank in range(1, 31)
    ]
    flagged = {
        (row.week_start, row.employee_no, row.main_signal, row.rank_no <= 3)
        for row in scores
        if row.score > 3
    }
    assert flagged == {
        (last_monday, "E1", "beyond_clock", True),
        (last_monday, "E2", "unclocked", True),
        (last_monday, "E3", "repeated", True),
    }


def test_name_linkage_matches_held_out_names_despite_spelling_variations(
    spark, medium_dir, sample
):
    unique_matches_sql = """SELECT name_key, min(rate_row), min(full_name) FROM result GROUP BY ALL
                   HAVING count(DISTINCT rate_row) = 1 AND count(rate_row) = count(*) ORDER BY 1"""
    held_out = query_reference_result(medium_dir, "east_lines", unique_matches_sql)[::3]
    # Generate synthetic misspellings of the sample names.
    perturbations = [
        lambda words: f"{' '.join(words[1:])}, {words[0]}",
        lambda words: f"{' '.join(words)} Jr.",
        lambda words: " ".join([*words[1:], words[0]]) + " III",
        lambda words: "\xa0".join([words[0][:-1], *words[1:]]),
        lambda words: " ".join(words) + "e",
    ]
    misspelled_names = {
        key: perturbations[i % len(perturbations)](name.split())
        for i, (key, _, name) in enumerate(held_out)
    }
    ground_truth = {misspelled_names[key]: rate_row for key, rate_row, _ in held_out}
    # Also remove the rate card row of every fourth held-out name; these names should remain unlinked.
    removed_rate_rows = [rate_row for _, rate_row, _ in held_out[::4]]

    misspelled_name_col = F.create_map(
        *(F.lit(part) for pair in misspelled_names.items() for part in pair)
    )[F.expr("replace(lower(full_name), ' ', '')")]
    perturbed_books = sample.using(
        east_timesheets=sample.table("east_timesheets").withColumn(
            "full_name", F.coalesce(misspelled_name_col, "full_name")
        ),
        east_rates=sample.table("east_rates").filter(
            ~F.col("source_row").isin(removed_rate_rows)
        ),
    )
    links = [
        row
        for row in name_linkage.link_names(perturbed_books).collect()
        if row.sheet_name in ground_truth
    ]
    true_positive_flags = [
        row.linked and row.rate_row == ground_truth[row.sheet_name]
        for row in links
        if ground_truth[row.sheet_name] not in removed_rate_rows
    ]
    false_positive_flags = [
        row.linked for row in links if ground_truth[row.sheet_name] in removed_rate_rows
    ]
    assert len(true_positive_flags) > 50 and sum(true_positive_flags) >= 0.95 * len(
        true_positive_flags
    )
    assert len(false_positive_flags) > 15 and sum(false_positive_flags) <= 0.1 * len(
        false_positive_flags
    )


def test_agency_markup_disambiguates_identical_names(spark, inputs):
    rng = random.Random(4)
    markups = {"Acme": "0.2", "Bolt": "0.4"}
    stems = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(60)]
    workers = [
        (stem + suffix, agency)
        for stem in stems
        for suffix, agency in zip("xy", markups, strict=True)
    ]
    data_dir = inputs(
        rounded_timesheets=[
            {"last_name": name, "agency": agency}
            for name, agency in [
                *workers,
                ("Twinn", "Acme"),
                ("Twinn", "Bolt"),
                ("Nobody", "Bolt"),
            ]
        ],
        rounded_rates=[
            {"full_name": f"Ann {name}", "markup_rate_text": markups[agency]}
            for name, agency in [("Twin", "Acme"), ("Twin", "Bolt"), *workers]
        ],
    )
    links_df = name_linkage.learned_name_linkage(spark, data_dir).orderBy(
        "name_key", "agency"
    )
    assert values(links_df, "name_key", "rate_row", "candidates", "linked") == [
        ("annnobody", None, 0, False),
        ("anntwinn", 1, 2, True),
        ("anntwinn", 2, 2, True),
    ]


def test_name_linkage_prunes_candidates_for_dense_names(spark, inputs):
    # The generated names are all within edit distance 2 of each other.
    # The last timesheet name is one edit from rate card row 8.
    card_names = [chr(0x4E00 + i) + chr(0x6000 + i) for i in range(300)]
    unmatched_names = [chr(0x7000 + i) + chr(0x8000 + i) for i in range(300)]
    data_dir = inputs(
        rounded_timesheets=[
            {"last_name": name}
            for name in (*card_names, *unmatched_names, card_names[7] + "z")
        ],
        rounded_rates=[{"full_name": f"Ann {name}"} for name in card_names],
    )
    links = name_linkage.link_names(Books(spark, data_dir), max_examples=100).collect()
    assert len(links) == 301 and max(row.candidates for row in links) < 5
    assert [row.rate_row for row in links if row.name_key.endswith("z")] == [8]
    assert not any(row.linked for row in links if not row.name_key.endswith("z"))


def test_fit_raises_when_not_converged(sample):
    weekly_hours_df = sample.hours("west")
    with pytest.raises(NotConvergedError):
        work_patterns.assign_patterns(weekly_hours_df, max_iterations=2)
    with pytest.raises(NotConvergedError):
        fit_logistic(
            count_cases(weekly_hours_df, ["agency", "building"], "ot_hours > 0"),
            max_iterations=2,
        )
