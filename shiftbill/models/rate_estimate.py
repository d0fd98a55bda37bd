"""Estimate bill rates for West workers missing from the rate card.

A bill rate is modelled as the product of job pay, a site factor and agency markup. The log rate is therefore fitted
as a sum of work group, agency and building effects using Tukey's median polish, which is robust to outliers such as
misplaced decimal points. Employees are hashed into folds, and each receives an out-of-fold estimate.
"""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import materialize
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.plans.books import Books

_FACTORS = ("group_name", "agency", "building")
_FOLDS = 10
_SWEEPS = 2
# Quantize log rates to this step size to bound the number of distinct values in each median aggregation.
_LOG_STEP = 0.001


def _first_card_rates(rates: DataFrame) -> DataFrame:
    """Return each employee's first bill rate on the rate card and, if the rate is positive, its quantized log."""
    return (
        rates.filter("employee_no IS NOT NULL AND bill_rate IS NOT NULL")
        .groupBy("employee_no")
        .agg(*alias_exprs(card_rate="min_by(bill_rate, source_row)"))
        .withColumns(
            columns(log_rate=f"cast(round(ln(card_rate) / {_LOG_STEP}) AS bigint)")
        )
    )


def _latest_placements(records: DataFrame) -> DataFrame:
    """Return each employee's latest placement (work group, agency and building) and assigned fold."""
    latest_expr = (
        f"max_by(struct({', '.join(_FACTORS)}), struct(work_date, source_row))"
    )
    return (
        records.groupBy("employee_no")
        .agg(*alias_exprs(placement=latest_expr))
        .selectExpr(
            "employee_no",
            "placement.*",
            f"cast(pmod(xxhash64(employee_no), {_FOLDS}) AS int) AS fold",
        )
    )


def _fit_placements(employees: DataFrame) -> DataFrame:
    """Aggregate employees by placement, then fit each placement's log rate once per held-out fold."""
    train_log_rate = "if(fold = held_out, NULL, log_rate)"
    placements = (
        employees.withColumns(columns(held_out=f"explode(sequence(0, {_FOLDS - 1}))"))
        .groupBy("held_out", *_FACTORS)
        .agg(
            *alias_exprs(
                observed=f"median({train_log_rate})", badges=f"count({train_log_rate})"
            )
        )
        .withColumns(
            columns(
                fit="percentile(observed, 0.5, badges) OVER (PARTITION BY held_out)"
            )
        )
    )
    for factor in _FACTORS * _SWEEPS:
        effect = f"percentile(observed - fit, 0.5, badges) OVER (PARTITION BY held_out, {factor})"
        placements = placements.withColumns(columns(fit=f"fit + coalesce({effect}, 0)"))
    return placements.selectExpr("held_out AS fold", *_FACTORS, "fit")


def estimate_rates(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate each employee's rate without their own rate card rows, so known rates can be used for validation."""
    card_rates = _first_card_rates(rates)
    employees = materialize(
        _latest_placements(records).join(card_rates, "employee_no", "left")
    )
    log_sum, rate_count = card_rates.selectExpr(
        "coalesce(sum(log_rate), 0)", "count(log_rate)"
    ).first()
    # Fallback for very small rate cards, where every known rate may be in the held-out fold.
    leave_one_out_mean = f"try_divide({log_sum} - coalesce(log_rate, 0), {rate_count} - int(log_rate IS NOT NULL))"
    return employees.join(_fit_placements(employees), ["fold", *_FACTORS]).selectExpr(
        *("employee_no", "agency", "building", "group_name", "card_rate"),
        f"exp(coalesce(fit, {leave_one_out_mean}) * {_LOG_STEP}) AS estimated_rate",
    )


def missing_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an hourly bill rate for every West employee so that unpriced hours can be accrued."""
    books = Books(spark, data_dir)
    return estimate_rates(books.records, books.table("west_rates"))
