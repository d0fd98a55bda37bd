"""Predict which workers will exceed the weekly hours limit, as of the third day of the week."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import materialize
from shiftbill.functions.sql import columns, over
from shiftbill.models.logistic import count_cases, fit_logistic, with_probability
from shiftbill.operators.hours import pivot_days
from shiftbill.operators.records import WORKER_KEY, WORKER_WEEK_KEY
from shiftbill.plans.books import Books
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy
from shiftbill.session import new_scratch_path
from shiftbill.sources.paths import glob


def _bin_hours(hours_expr: str, bin_width: int, max_hours: int) -> str:
    return f"CASE WHEN {hours_expr} IS NULL THEN -1 ELSE least(greatest({hours_expr}, 0), {max_hours}) DIV {bin_width} END"


def build_risk_cases(
    records: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Build features and labels for worker-weeks with hours in their first three days.

    To avoid leakage, features use only those three days and the worker's previous four recorded weeks.
    """
    early_days = policy.day_columns[:3]
    late_days = policy.day_columns[3:]
    history_window = over(
        WORKER_KEY, "week_start", "ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING"
    )
    return (
        pivot_days(records, policy)
        .withColumns(columns(early=" + ".join(early_days), late=" + ".join(late_days)))
        .withColumns(columns(went_over=f"early + late > {policy.weekly_limit}"))
        .withColumns(
            columns(
                usual_late=f"avg(double(late)) {history_window}",
                times_over=f"concat(count_if(went_over) {history_window}, ' of ', count(*) {history_window})",
            )
        )
        .filter(" OR ".join(f"{day} > 0" for day in early_days))
        .selectExpr(
            *WORKER_WEEK_KEY,
            "went_over",
            "times_over",
            f"concat({', '.join(f'int({day} > 0)' for day in early_days)}) AS days_worked",
            f"{_bin_hours('early', 2, 42)} AS hours_so_far",
            f"{_bin_hours('floor(early + usual_late)', 2, 60)} AS hours_expected",
        )
    )


_FEATURES = ("times_over", "days_worked", "hours_so_far", "hours_expected")


def train_risk_model(
    features_df: DataFrame, cutoff_date: date, model_path: str
) -> PipelineModel:
    """Train on the weeks before ``cutoff_date`` and save the model with its base rate to a new directory."""
    train_df = count_cases(
        features_df.filter(f"week_start < DATE'{cutoff_date.isoformat()}'"),
        _FEATURES,
        "went_over",
    )
    base_rate = (
        train_df.filter("weight >= 1")
        .selectExpr("coalesce(sum(label * weight) / sum(weight), 0)")
        .first()[0]
    )
    base_rate_stage = SQLTransformer(
        statement=f"SELECT *, {base_rate!r}D AS base_rate FROM __THIS__"
    )
    model = PipelineModel([*fit_logistic(train_df).stages, base_rate_stage])
    model.save(model_path)
    return model


def score_risk(
    features_df: DataFrame, cutoff_date: date, model: PipelineModel
) -> DataFrame:
    """Predict the overtime risk of each worker-week starting on or after ``cutoff_date``."""
    scored = with_probability(
        features_df.filter(f"week_start >= DATE'{cutoff_date.isoformat()}'"),
        model,
        "risk",
    )
    return scored.selectExpr(*WORKER_WEEK_KEY, "risk", "base_rate", "went_over")


def predict_overtime(books: Books, output_dir: str, cutoff_date: date) -> DataFrame:
    """Score the weeks from ``origin`` on with ``overtime_risk_model``, which is trained first if there is none."""
    model_path = f"{output_dir}/overtime_risk_model"
    features_df = build_risk_cases(books.records, books.policy)
    if glob(books.spark, model_path, "metadata"):
        return score_risk(features_df, cutoff_date, PipelineModel.load(model_path))
    features_df = materialize(features_df)
    return score_risk(
        features_df, cutoff_date, train_risk_model(features_df, cutoff_date, model_path)
    )


def overtime_week_risk(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 2, 19)
) -> DataFrame:
    """Predict each West worker's probability of exceeding 40 hours for the week, as of Wednesday night."""
    return predict_overtime(
        Books(spark, data_dir), new_scratch_path(spark, "overtime-risk"), cutoff_date
    )
