"""Apply a change feed to the West rate card.

Each batch is appended to a log of all updates received, and the card and its history are derived from that
log. The result is therefore independent of arrival order and batching. Future-dated updates apply on their
effective date, and backdated updates correct the adjacent versions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbill.frames import join_summary
from shiftbill.functions.numbers import money_difference, total_hours, total_money
from shiftbill.functions.sql import columns, alias_exprs, over
from shiftbill.operators.cards import SUMMED_PAYABLE, sum_rates_by_key
from shiftbill.operators.pricing import join_summed_rates
from shiftbill.plans.books import Books
from shiftbill.schemas import INPUT_SCHEMAS, WEST_RATE_FIELDS, fields_of_type
from shiftbill.session import run_concurrently, new_scratch_path
from shiftbill.sources.batches import AppendTable, KeyedTable

_ORIGIN_FIELDS = {"origin": "string", "origin_id": "bigint"}
_CARD_SCHEMA = {**_ORIGIN_FIELDS, **WEST_RATE_FIELDS}
_HISTORY_SCHEMA = {
    **_ORIGIN_FIELDS,
    "employee_no": "string",
    **fields_of_type("date", "valid_from", "valid_to"),
    **WEST_RATE_FIELDS,
}

_REJECTION_REASON_EXPR = """CASE
    WHEN employee_no IS NULL THEN 'no_employee'
    WHEN effective_date IS NULL THEN 'no_effective_date'
    WHEN change_type IS NULL OR change_type NOT IN ('upsert', 'delete') THEN 'unknown_change_type' END"""


def _select_card_rows(rates: DataFrame) -> DataFrame:
    return rates.selectExpr(
        "'card' AS origin", "source_row AS origin_id", *WEST_RATE_FIELDS
    )


def _get_latest_valid_updates(updates: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate valid updates, keeping the latest per key by effective date, arrival time, then update ID."""
    update_columns = ", ".join(INPUT_SCHEMAS["rate_updates"])
    return (
        updates.filter(f"{_REJECTION_REASON_EXPR} IS NULL")
        .groupBy(*key_columns)
        .agg(
            *alias_exprs(
                winner=f"max_by(struct({update_columns}), struct(effective_date, received_at, update_id))"
            )
        )
        .selectExpr("'update' AS origin", "winner.update_id AS origin_id", "winner.*")
    )


def get_rate_card_as_of(rates: DataFrame, updates: DataFrame, as_of: date) -> DataFrame:
    """Return the rate card as of a date. A worker's latest update replaces or deletes all of their card rows."""
    latest_updates = _get_latest_valid_updates(
        updates.filter(f"effective_date <= DATE'{as_of.isoformat()}'"), "employee_no"
    )
    unchanged_rows = join_summary(
        _select_card_rows(rates), latest_updates, ["employee_no"], "anti"
    )
    return unchanged_rows.selectExpr(*_CARD_SCHEMA).union(
        latest_updates.filter("change_type = 'upsert'").selectExpr(*_CARD_SCHEMA)
    )


def build_rate_history(rates: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each worker's SCD Type 2 rate history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A null bound is open-ended. A delete closes a version without opening a new one.
    """
    latest_updates = _get_latest_valid_updates(updates, "employee_no", "effective_date")
    first_change = latest_updates.groupBy("employee_no").agg(
        *alias_exprs(valid_to="min(effective_date)")
    )
    initial_versions = (
        _select_card_rows(rates)
        .filter("employee_no IS NOT NULL")
        .transform(join_summary, first_change, ["employee_no"], "left")
        .withColumns(columns(valid_from="cast(NULL AS date)"))
    )
    next_change_expr = f"lead(effective_date) {over(['employee_no'], 'effective_date')}"
    updated_versions = latest_updates.withColumns(
        columns(valid_from="effective_date", valid_to=next_change_expr)
    )
    return initial_versions.selectExpr(*_HISTORY_SCHEMA).union(
        updated_versions.filter("change_type = 'upsert'").selectExpr(*_HISTORY_SCHEMA)
    )


def append_rate_updates(feed: DataFrame, output_dir: str) -> DataFrame:
    """Add a delivery's new updates to ``rate_updates`` or ``unusable_rate_updates``; return the former."""
    spark = feed.sparkSession
    schema = INPUT_SCHEMAS["rate_updates"]
    valid_table = AppendTable(spark, f"{output_dir}/rate_updates", schema)
    rejected_table = AppendTable(
        spark, f"{output_dir}/unusable_rate_updates", {**schema, "reason": "string"}
    )
    classified_updates = feed.selectExpr(
        *schema, f"{_REJECTION_REASON_EXPR} AS reason"
    ).distinct()

    def append_new(table: AppendTable, condition: str) -> None:
        table.append(
            classified_updates.filter(condition).join(table.read(), "update_id", "anti")
        )

    run_concurrently(
        spark,
        lambda: append_new(valid_table, "reason IS NULL"),
        lambda: append_new(rejected_table, "reason IS NOT NULL"),
    )
    return valid_table.read()


def update_card(books: Books, output_dir: str, as_of: date) -> DataFrame:
    """Merge updates effective by ``as_of`` into ``west_card`` and return it. The input card seeds the table."""
    spark = books.spark
    rates, feed = books.tables("west_rates", "rate_updates").values()
    card = KeyedTable(
        spark, f"{output_dir}/west_card", _CARD_SCHEMA, tuple(_ORIGIN_FIELDS)
    )

    def initialize_card() -> None:
        if card.next_batch() == 0:
            card.upsert(_select_card_rows(rates))

    updates, _ = run_concurrently(
        spark, lambda: append_rate_updates(feed, output_dir), initialize_card
    )
    card.merge(card.read(), get_rate_card_as_of(rates, updates, as_of))
    return card.read()


def rate_card_upsert(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 17)
) -> DataFrame:
    """Return the West rate card after applying all upserts and deletes effective by ``as_of``."""
    return update_card(
        Books(spark, data_dir), new_scratch_path(spark, "rate-card"), as_of
    )


def update_history(books: Books, output_dir: str) -> DataFrame:
    """Merge a batch of updates into the ``west_rate_history`` table and return it."""
    rates, feed = books.tables("west_rates", "rate_updates").values()
    history = KeyedTable(
        books.spark,
        f"{output_dir}/west_rate_history",
        _HISTORY_SCHEMA,
        tuple(_ORIGIN_FIELDS),
    )
    history.merge(
        history.read(), build_rate_history(rates, append_rate_updates(feed, output_dir))
    )
    return history.read()


def rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each worker's West rates with its validity period."""
    return update_history(
        Books(spark, data_dir), new_scratch_path(spark, "rate-history")
    )


def reprice_at_effective_rates(
    weekly_hours: DataFrame, rates: DataFrame, rate_versions: DataFrame
) -> DataFrame:
    """Price hours at both the card rates and the rates effective at the week's start, per week and agency.

    Hours are pre-aggregated per employee number and rates per version, so shared numbers cause no join fan-out.
    """
    employee_weeks = weekly_hours.groupBy("week_start", "agency", "employee_no").agg(
        *alias_exprs(
            hours_rows="count(*)",
            reg_hours=total_hours("reg_hours"),
            ot_hours=total_hours("ot_hours"),
        )
    )
    card_priced_df = join_summed_rates(employee_weeks, rates).selectExpr(
        *employee_weeks.columns, f"{SUMMED_PAYABLE} AS card_payable"
    )
    rate_periods = sum_rates_by_key(
        rate_versions.withColumnRenamed("employee_no", "badge"),
        "badge",
        "valid_from",
        "valid_to",
    )
    join_condition = """employee_no = badge AND (valid_from IS NULL OR valid_from <= week_start)
                                      AND (valid_to IS NULL OR valid_to > week_start)"""
    return (
        card_priced_df.join(rate_periods, F.expr(join_condition), "left")
        .groupBy("week_start", "agency")
        .agg(
            *alias_exprs(
                card_payable=total_money("card_payable"),
                effective_payable=total_money(SUMMED_PAYABLE),
                adjustment=money_difference(
                    total_money(SUMMED_PAYABLE), total_money("card_payable")
                ),
                rows_without_rate="sum(if(badge IS NULL, hours_rows, 0))",
            )
        )
    )


def effective_rate_rebill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agency's billing adjustment after repricing West hours at each week's effective rates."""
    books = Books(spark, data_dir)
    rates, updates = books.tables("west_rates", "rate_updates").values()
    return reprice_at_effective_rates(
        books.hours("west"), rates, build_rate_history(rates, updates)
    )
