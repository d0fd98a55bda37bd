"""Cost reports, each computed from a published ledger or the output of ``Books.line_sums``."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.functions.money import price_hours, to_cents
from shiftbill.functions.numbers import (
    CENTS,
    as_hours,
    money_difference,
    total,
    total_hours,
    total_money,
)
from shiftbill.functions.sql import CUMULATIVE_FRAME, columns, alias_exprs, over
from shiftbill.operators.ledger import first_matches, with_line_counts
from shiftbill.operators.records import PERSON_KEY
from shiftbill.plans.books import Books
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy


def payable_by_agency(lines: DataFrame) -> DataFrame:
    """Aggregate weekly totals per agency, with the previous week's amount, a rolling four-week sum and weekly share."""

    def billed_window_expr(from_days_ago: int, to_days_ago: int) -> str:
        frame = f"RANGE BETWEEN {from_days_ago} PRECEDING AND {to_days_ago} PRECEDING"
        return f"sum(billed) {over(['agency'], 'unix_date(week_start)', frame)}"

    return (
        with_line_counts(lines)
        .filter("agency IS NOT NULL")
        .groupBy("week_start", "agency")
        .agg(
            *alias_exprs(
                lines="sum(lines)",
                unpriced_lines="sum(if(billed IS NULL, lines, 0))",
                hours=total_hours("weekly_total"),
                ot_hours=total_hours("ot_hours"),
                salary=total_money("salary"),
                billed=total_money("billed"),
            )
        )
        .withColumns(
            columns(
                previous_billed=billed_window_expr(7, 7),
                four_week_billed=billed_window_expr(21, 0),
                week_share="try_divide(double(billed), double(sum(billed) OVER (PARTITION BY week_start)))",
            )
        )
    )


def agency_weekly_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly amount payable to each agency across all three bill types, with its trend and share."""
    return payable_by_agency(Books(spark, data_dir).line_sums("week_start", "agency"))


def roll_up_costs(lines: DataFrame) -> DataFrame:
    """Roll up cost and margin of priced lines at four levels; ``level`` distinguishes null keys from subtotals."""
    sum_exprs = {
        "paid_hours": total_hours("paid_hours"),
        "salary": total_money("salary"),
        "billed": total_money("billed"),
    }
    group_cols = ("bill_type", "building", "department")
    level_expr = """CASE grouping_id() WHEN 0 THEN 'department' WHEN 1 THEN 'building' WHEN 3 THEN 'bill_type'
               ELSE 'company' END"""
    return (
        with_line_counts(lines)
        .filter("salary IS NOT NULL AND billed IS NOT NULL")
        .withColumns(columns(paid_hours="reg_hours + ot_hours"))
        .groupBy(*group_cols)
        .agg(*alias_exprs(lines="sum(lines)", **sum_exprs))
        .rollup(*group_cols)
        .agg(*alias_exprs(level=level_expr, lines="sum(lines)", **sum_exprs))
        .selectExpr(
            *("level", *group_cols, "lines", *sum_exprs),
            f"{money_difference('billed', 'salary')} AS margin",
            "try_divide(double(billed), double(paid_hours)) AS cost_per_hour",
        )
    )


def building_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labour cost and agency margin by department, building, bill type and company."""
    return roll_up_costs(Books(spark, data_dir).line_sums("building", "department"))


def accrue_by_month(lines: DataFrame) -> DataFrame:
    """Prorate each agency's weekly amount across months by day count. The later month gets the rounding remainder."""
    monthly_shares_expr = """inline(slice(array(
        struct(trunc(week_start, 'month') AS month_start, first_share AS share),
        struct(trunc(date_add(week_start, 6), 'month') AS month_start, amount - first_share AS share)
    ), 1, if(first_days = 7, 1, 2)))"""
    return (
        lines.groupBy("bill_type", "agency", "week_start")
        .agg(*alias_exprs(amount=to_cents(total_money("billed"))))
        .withColumns(
            columns(
                first_days="least(datediff(last_day(week_start), week_start) + 1, 7)"
            )
        )
        .withColumns(columns(first_share=to_cents("amount * first_days / 7")))
        .selectExpr("bill_type", "agency", monthly_shares_expr)
        .groupBy("bill_type", "agency", "month_start")
        .agg(*alias_exprs(weeks="count(*)", accrued=total("share", CENTS)))
    )


def monthly_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the weekly bills to calendar months for accounting, preserving totals to the cent."""
    return accrue_by_month(Books(spark, data_dir).line_sums("week_start", "agency"))


def accumulate_by_year(lines: DataFrame) -> DataFrame:
    """Compute weekly and year-to-date totals per worker. A week belongs to the year of its last day."""
    worker_cols = ("bill_type", *PERSON_KEY)
    ytd_window = over([*worker_cols, "pay_year"], "week_start", CUMULATIVE_FRAME)
    return (
        lines.filter("match_no = 1 AND name_key IS NOT NULL")
        .groupBy(*worker_cols, "week_start")
        .agg(
            *alias_exprs(
                pay_year="year(date_add(week_start, 6))",
                hours=total_hours("weekly_total"),
                ot_hours=total_hours("ot_hours"),
                salary=total_money("salary"),
            )
        )
        .withColumns(
            columns(
                ytd_hours=as_hours(f"sum(hours) {ytd_window}"),
                ytd_ot_hours=as_hours(f"sum(ot_hours) {ytd_window}"),
                ytd_salary=f"sum(salary) {ytd_window}",
            )
        )
    )


def worker_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's weekly and year-to-date hours, overtime and pay, using their first rate card match."""
    return accumulate_by_year(
        Books(spark, data_dir).line_sums(
            "week_start", *PERSON_KEY, "match_no", narrow=first_matches
        )
    )


def cost_at_updated_pay(
    lines: DataFrame, policy: OvertimePolicy = STANDARD_POLICY
) -> DataFrame:
    """Compare salaries as billed and at ``updated_pay_rate``, by department. ``lines`` must include that column."""
    # A pre-aggregated row sums the rates of its rate card rows, so apply that rate to the hours of a single card row.
    hours_per_card_row = (
        as_hours(f"{hours_col} / card_rows") for hours_col in ("reg_hours", "ot_hours")
    )
    updated_salary = price_hours(
        "updated_pay_rate",
        f"cast(updated_pay_rate * {policy.factor} AS decimal(17,7))",
        *hours_per_card_row,
    )
    return (
        with_line_counts(lines)
        .filter("salary IS NOT NULL AND updated_pay_rate IS NOT NULL")
        .withColumns(columns(updated_salary=updated_salary))
        .groupBy("bill_type", "agency", "department")
        .agg(
            *alias_exprs(
                lines="sum(lines)",
                changed_lines="sum(if(salary != updated_salary, lines, 0))",
                salary=total_money("salary"),
                updated_salary=total_money("updated_salary"),
            )
        )
        .withColumns(columns(increase=money_difference("updated_salary", "salary")))
    )


def updated_rate_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate salaries at the updated base pay, which the bills display but never use for pricing."""
    books = Books(spark, data_dir)
    lines = books.line_sums(
        "agency", "department", bill_types=("west", "east"), extra=["updated_pay_rate"]
    )
    return cost_at_updated_pay(lines)


def decompose_weekly_cost_changes(lines: DataFrame) -> DataFrame:
    """Break down each agency's week-over-week cost change into joiners, leavers and retained workers.

    ``lines`` must include ``ot_billed``. Each line is exploded into its own week and the next, so that a single
    aggregation can compare a worker's current and previous weeks.
    """
    agency_week_cols = ("bill_type", "agency", "week_start")
    worker_changes = (
        lines.filter("agency IS NOT NULL AND billed IS NOT NULL")
        .withColumns(columns(now="explode(array(true, false))"))
        .withColumns(columns(week_start="if(now, week_start, week_start + 7)"))
        .groupBy(*agency_week_cols, *PERSON_KEY)
        .agg(
            *alias_exprs(
                came="every(now)",
                went="NOT any(now)",
                earlier=total_money("if(now, NULL, billed)"),
                later=total_money("if(now, billed, NULL)"),
                overtime=total_money("if(now, ot_billed, -ot_billed)"),
            )
        )
    )
    regular_change_expr = money_difference(
        f"({money_difference('later', 'earlier')})", "overtime"
    )
    return (
        worker_changes.groupBy(*agency_week_cols)
        .agg(
            *alias_exprs(
                previous_billed=total_money("earlier"),
                billed=total_money("later"),
                joined_workers="count_if(came)",
                left_workers="count_if(went)",
                joined_billed=total_money("if(came, later, NULL)"),
                left_billed=total_money("if(went, earlier, NULL)"),
                regular_change=total_money(
                    f"if(came OR went, NULL, {regular_change_expr})"
                ),
                overtime_change=total_money("if(came OR went, NULL, overtime)"),
            )
        )
        .withColumns(
            columns(
                beyond_input="week_start + 7 > max(week_start) OVER (PARTITION BY bill_type)"
            )
        )
        .filter("NOT beyond_input")
        .drop("beyond_input")
    )


def bill_change_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each agency's week-over-week bill change to joiners, leavers, regular cost and overtime cost."""
    return decompose_weekly_cost_changes(
        Books(spark, data_dir).line_sums(
            "week_start", "agency", *PERSON_KEY, extra=["ot_billed"]
        )
    )
