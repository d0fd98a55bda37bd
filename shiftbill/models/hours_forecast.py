"""Forecast daily hours for each West building.

A forecast is the building's weekly level multiplied by the weekday's share of its hours. The level is an
exponentially weighted mean of past weeks, with the decay factor selected by backtesting on the days just
before the forecast origin.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import materialize
from shiftbill.functions.numbers import as_hours
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.operators.hours import daily_hours
from shiftbill.plans.books import Books

# Candidate decay factors (a week's weight relative to the following week).
# The first is the default when there is too little history to backtest.
_DECAYS = (0.5, 0.1, 0.3, 0.7, 0.9)


def _forecast(
    daily_df: DataFrame, origin: date, horizon_days: int, decays: Sequence[float]
) -> DataFrame:
    """Compute ``forecast_hours`` from ``origin`` onward for each decay factor, using only earlier dates."""
    origin_sql = f"DATE'{origin.isoformat()}'"
    weekday_sums = ", ".join(
        f"sum(if(weekday(work_date) = {day}, greatest(day_hours, 0), 0))"
        for day in range(7)
    )
    return (
        daily_df.filter(f"work_date < {origin_sql}")
        .withColumns(
            columns(
                decay=f"explode(array({', '.join(f'{decay}D' for decay in decays)}))"
            )
        )
        .withColumns(columns(age=f"(datediff({origin_sql}, work_date) - 1) DIV 7"))
        .groupBy("building", "decay")
        .agg(
            *alias_exprs(
                # Use decimal weights so the sum does not depend on row order.
                weighted="double(sum(day_hours * cast(pow(decay, age) AS decimal(10,9))))",
                weight="(1 - pow(decay, max(age) + 1)) / (1 - decay)",
                weekday_hours=f"array({weekday_sums})",
                all_hours="double(sum(greatest(day_hours, 0)))",
                past_hours="double(sum(day_hours))",
            )
        )
        .withColumns(columns(ahead=f"explode(sequence(0, {horizon_days - 1}))"))
        .withColumns(columns(work_date=f"date_add({origin_sql}, ahead)"))
        .withColumns(
            columns(
                share="try_divide(double(weekday_hours[weekday(work_date)]), all_hours)"
            )
        )
        .join(daily_df, ["building", "work_date"], "left")
        .selectExpr(
            *("building", "work_date", "decay", "past_hours"),
            "greatest(weighted / weight * share, 0D) AS forecast_hours",
            f"{as_hours('coalesce(day_hours, 0)')} AS actual_hours",
        )
    )


def forecast_hours(
    records: DataFrame, origin: date, horizon_days: int = 14
) -> DataFrame:
    """Return each building's daily forecast with a historical mean baseline and actual hours where available."""
    daily_df = materialize(daily_hours(records, ["building"]))
    best_fit = (
        _forecast(daily_df, origin - timedelta(horizon_days), horizon_days, _DECAYS)
        .groupBy("decay")
        .agg(
            *alias_exprs(
                error="sum(cast(abs(forecast_hours - actual_hours) AS decimal(28,6)))"
            )
        )
        .orderBy("error", "decay")
        .first()
    )
    first_date = daily_df.selectExpr("min(work_date)").first()[0] or origin
    return _forecast(
        daily_df, origin, horizon_days, [best_fit.decay if best_fit else _DECAYS[0]]
    ).selectExpr(
        *("building", "work_date", "forecast_hours"),
        f"past_hours / {max((origin - first_date).days, 1)} AS baseline_hours",
        "actual_hours",
    )


def building_hours_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2024, 3, 4)
) -> DataFrame:
    """Forecast each West building's daily hours for the two weeks from ``origin`` to support labour planning."""
    return forecast_hours(Books(spark, data_dir).records, origin)
