"""Update the West bill incrementally as clock records arrive. The rate card and site codes are static inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftbill.frames import materialize, union_all
from shiftbill.functions.numbers import HOURS, total
from shiftbill.functions.sql import alias_exprs
from shiftbill.operators import hours
from shiftbill.operators.cards import preaggregate_card
from shiftbill.operators.hours import HOUR_TOTALS
from shiftbill.operators.pricing import weight_preaggregated_lines, west_lines
from shiftbill.operators.records import WORKER_KEY, WORKER_WEEK_KEY
from shiftbill.operators.report import WEST_LAYOUT
from shiftbill.plans.books import Books
from shiftbill.schemas import fields_of_type
from shiftbill.session import run_concurrently
from shiftbill.sources.batches import KeyedTable
from shiftbill.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay,
    start_append_query,
    start_update_query,
)

_AGENCY_WEEK_KEY = ("week_start", "agency")
_AGENCY_BILL_SCHEMA = {
    "week_start": "date",
    "agency": "string",
    "lines": "bigint",
    **WEST_LAYOUT.measures,
}
_WORKER_HOURS_SCHEMA = {
    "week_start": "date",
    **fields_of_type("string", *WORKER_KEY),
    **fields_of_type(HOURS, *HOUR_TOTALS),
}


def agency_bill_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_agency_bill``."""
    return KeyedTable(
        spark, f"{output_dir}/west_agency_bill", _AGENCY_BILL_SCHEMA, _AGENCY_WEEK_KEY
    )


def start_agency_bill(
    books: Books, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Update each agency's West subtotals incrementally and append dropped records to ``dropped_arrivals``.

    State holds seven daily totals per worker-week. Each micro-batch prices the old and new versions of only the
    worker-weeks it changed, applies the delta to their agency-weeks, and deletes agency-weeks with no lines left.
    """
    worker_weeks_table = KeyedTable(
        books.spark,
        f"{output_dir}/west_worker_weeks",
        _WORKER_HOURS_SCHEMA,
        WORKER_WEEK_KEY,
        ["week_start"],
    )
    bill_table = agency_bill_table(books.spark, output_dir)
    rate_card_df = preaggregate_card(books.card("west"), "west")
    measures = {"lines": "bigint", **WEST_LAYOUT.measures}
    signed_sums = {
        name: total(f"if(withdrawn, -{name}, {name})", data_type)
        for name, data_type in measures.items()
    }

    def process_batch(changed_weeks_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(
            hours.split_pivoted_weeks(changed_weeks_df, books.policy).selectExpr(
                *_WORKER_HOURS_SCHEMA
            )
        )
        old_df, existing_subtotals_df, _ = run_concurrently(
            new_df.sparkSession,
            lambda: worker_weeks_table.matching(
                new_df, WORKER_WEEK_KEY, before=batch_id
            ).selectExpr("*", "true AS withdrawn"),
            lambda: bill_table.matching(
                new_df.select(*_AGENCY_WEEK_KEY).distinct(),
                _AGENCY_WEEK_KEY,
                before=batch_id,
            ),
            lambda: worker_weeks_table.upsert(new_df, batch_id),
        )
        weeks_df = hours.drop_zero_weeks(union_all([old_df, new_df])).selectExpr(
            "*", "1L AS hours_rows"
        )
        changes_df = weight_preaggregated_lines(
            west_lines(weeks_df, rate_card_df), "west"
        )
        subtotals_df = (
            union_all([existing_subtotals_df, changes_df])
            .groupBy(*_AGENCY_WEEK_KEY)
            .agg(*alias_exprs(**signed_sums))
        )
        bill_table.merge(
            existing_subtotals_df, subtotals_df.filter("lines > 0"), batch_id
        )

    return [
        start_update_query(
            hours.pivot_days(books.records, books.policy),
            process_batch,
            output_dir,
            "west_agency_bill",
            trigger,
        ),
        start_append_query(
            books.dropped_records, output_dir, "dropped_arrivals", trigger
        ),
    ]


def stream_west_agency_bill(
    spark: SparkSession, data_dir: str, **streams: DataFrame
) -> DataFrame:
    """Replay all clock records, including late ones, and return each agency's weekly West bill."""
    output_dir = replay(
        start_agency_bill, spark, data_dir, "west_attendance", **streams
    )
    return agency_bill_table(spark, output_dir).read()
