"""Rank worker-weeks by attendance anomaly score for review before payment.

Each signal is measured in minutes, with higher values indicating more pay with less supporting evidence. One-sided
z-scores compare it with two baselines: the worker's own history, and peers in the same building, work group and
week. The signal's score is the mean of the two, so a team-wide busy week or a worker's usual pattern counts half
as much as a value that is anomalous against both baselines.
"""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import join_summary, materialize
from shiftbill.functions.dates import SECONDS_PER_DAY, clock_seconds
from shiftbill.functions.numbers import total_hours
from shiftbill.functions.sql import PRECEDING_ROWS_FRAME, columns, alias_exprs, over
from shiftbill.operators.ordered import number_within_groups
from shiftbill.operators.records import WORKER_KEY, WORKER_WEEK_KEY
from shiftbill.operators.report import move_columns_to_front
from shiftbill.plans.books import Books

# Minimum standard deviation for each signal, in minutes. Without this floor, a 15-minute change
# would be an extreme outlier for a worker whose history has zero variance.
SIGNALS = {
    "long_week": 240,
    "long_day": 60,
    "beyond_clock": 30,
    "unclocked": 240,
    "repeated": 120,
}
_MIN_COMPARISONS = 3
_TEAM_KEY = ("week_start", "building", "group_name")


def compute_clocking_signals(records: DataFrame) -> DataFrame:
    """Compute hours and anomaly signals per worker-week. Duplicate records are counted, then evaluated once."""
    duration = f"{clock_seconds('check_out')} - {clock_seconds('check_in')}"
    daily_sums = ", ".join(
        f"sum(if(weekday(work_date) = {day}, copies * minutes, 0))" for day in range(7)
    )
    return (
        records.groupBy(
            *WORKER_WEEK_KEY, "work_date", "check_in", "check_out", "worked_hours"
        )
        .agg(*alias_exprs(copies="count(*)"))
        .withColumns(
            columns(
                minutes="coalesce(cast(worked_hours * 60 AS bigint), 0)",
                clocked=f"CASE WHEN {duration} BETWEEN 0 AND {SECONDS_PER_DAY} THEN ({duration}) DIV 60 END",
            )
        )
        .groupBy(*WORKER_WEEK_KEY)
        .agg(
            *alias_exprs(
                hours=total_hours("copies * worked_hours"),
                long_week="sum(copies * minutes)",
                long_day=f"greatest({daily_sums})",
                beyond_clock="sum(greatest(minutes - clocked, 0))",
                unclocked="sum(if(clocked IS NULL, greatest(minutes, 0), 0))",
                repeated="sum((copies - 1) * greatest(minutes, 0))",
            )
        )
    )


def _square(signal: str) -> str:
    """Build SQL that squares ``signal`` in exact decimal arithmetic, so sums do not depend on row order."""
    return f"cast({signal} AS decimal(18,0)) * cast({signal} AS decimal(18,0))"


def _excess_z_score(signal: str, count: str, total: str, sum_squares: str) -> str:
    """Build SQL for the z-score against ``count`` other values, floored at zero, or null if there are too few."""
    mean = f"(double({total}) / ({count}))"
    stddev = f"sqrt(greatest(double({sum_squares}) / ({count}) - pow({mean}, 2), {SIGNALS[signal] ** 2}))"
    return f"CASE WHEN {count} >= {_MIN_COMPARISONS} THEN greatest(({signal} - {mean}) / {stddev}, 0) END"


def _with_history_z_scores(signals: DataFrame) -> DataFrame:
    window = over(WORKER_KEY, "week_start", PRECEDING_ROWS_FRAME)
    z_scores = {
        f"own_{signal}": _excess_z_score(
            signal,
            f"count(*) {window}",
            f"sum({signal}) {window}",
            f"sum(pow({signal}, 2)) {window}",
        )
        for signal in SIGNALS
    }
    return signals.withColumns(columns(**z_scores))


def _team_sums(signals: DataFrame) -> DataFrame:
    sums = {f"team_{signal}": f"sum({signal})" for signal in SIGNALS}
    sum_squares = {
        f"team_squares_{signal}": f"sum({_square(signal)})" for signal in SIGNALS
    }
    return signals.groupBy(*_TEAM_KEY).agg(
        *alias_exprs(peers="count(*) - 1", **sums, **sum_squares)
    )


def _with_peer_z_scores(signals: DataFrame, team_sums: DataFrame) -> DataFrame:
    """Add leave-one-out z-scores against the worker's team, so an outlier cannot inflate its own baseline."""
    z_scores = {
        f"peer_{name}": _excess_z_score(
            name,
            "peers",
            f"team_{name} - {name}",
            f"team_squares_{name} - {_square(name)}",
        )
        for name in SIGNALS
    }
    return join_summary(signals, team_sums, _TEAM_KEY).withColumns(columns(**z_scores))


def _signal_norm(prefix: str) -> str:
    """Build SQL for the Euclidean norm of the z-score columns with the given prefix."""
    return f"round(sqrt({' + '.join(f'pow({prefix}_{signal}, 2)' for signal in SIGNALS)}), 6)"


def score_weeks(signals: DataFrame) -> DataFrame:
    """Score each worker-week and rank it within its week. ``main_signal`` is the largest contributor to the score."""
    joint_scores = {
        f"joint_{name}": f"coalesce((own_{name} + peer_{name}) / 2, own_{name}, peer_{name}, 0)"
        for name in SIGNALS
    }
    signal_structs = ", ".join(
        f"struct(joint_{signal} AS excess, '{signal}' AS signal)" for signal in SIGNALS
    )
    scored = (
        _with_peer_z_scores(_with_history_z_scores(signals), _team_sums(signals))
        .withColumns(columns(**joint_scores))
        .withColumns(columns(score=_signal_norm("joint")))
        .selectExpr(
            *(*WORKER_WEEK_KEY, "hours", "score"),
            f"{_signal_norm('own')} AS against_own_past",
            f"{_signal_norm('peer')} AS against_peers",
            f"CASE WHEN score > 0 THEN greatest({signal_structs}).signal END AS main_signal",
            *(f"{signal} AS {signal}_minutes" for signal in SIGNALS),
        )
    )
    return move_columns_to_front(
        number_within_groups(scored, "week_start", ["-score", *WORKER_KEY], "rank_no"),
        ["week_start", "rank_no"],
    )


def suspicious_attendance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank West workers each week by attendance anomaly score, relative to their own history and their peers."""
    return score_weeks(
        materialize(compute_clocking_signals(Books(spark, data_dir).records))
    )
