"""Reissue bills for re-uploaded files and compute the resulting adjustments per recipient."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import materialize, union_all
from shiftbill.functions.numbers import (
    CENT_RATE,
    HOURS,
    MONEY,
    OVERTIME_RATE,
    RATE,
    RATIO,
    as_money,
    money_difference,
    total_hours,
    total_money,
)
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.operators.hours import HOUR_TOTALS
from shiftbill.operators.pricing import CARD_ID
from shiftbill.operators.report import LAYOUTS, WEST_LAYOUT
from shiftbill.plans.books import BILL_TYPES, Books
from shiftbill.plans.workbooks.file_bills import (
    UPLOAD_PAIR_EXPR,
    bill_upload_pairs,
    pair_uploads,
)
from shiftbill.schemas import fields_of_type
from shiftbill.session import run_concurrently, new_scratch_path
from shiftbill.sources.batches import KeyedTable
from shiftbill.sources.intake import Intake

_BILL_KEY_FIELDS = {
    **fields_of_type("string", "bill_type", "file_name"),
    **fields_of_type("bigint", "upload_id", CARD_ID),
}
_LINE_SCHEMA = {
    **_BILL_KEY_FIELDS,
    "line_no": "bigint",
    **fields_of_type("string", "row_type", *WEST_LAYOUT.leading),
    "work_dates": "array<date>",
    "day_hours": f"array<{HOURS}>",
    **fields_of_type("array<string>", "extra_headers", "extra_cells"),
    **fields_of_type(HOURS, *HOUR_TOTALS),
    **fields_of_type(RATE, "pay_rate", "updated_pay_rate"),
    **fields_of_type(OVERTIME_RATE, "ot_rate", "updated_ot_rate"),
    "markup_rate": RATIO,
    **fields_of_type(CENT_RATE, "bill_rate", "bill_ot_rate"),
    **fields_of_type(MONEY, "salary", "bonus", "billed"),
}
_RECIPIENT_FIELDS = fields_of_type("string", "bill_type", "file_name", "recipient")
_ADJUSTMENT_SCHEMA = {
    **_RECIPIENT_FIELDS,
    "hours_change": HOURS,
    **fields_of_type(
        MONEY, "first_billed", "final_billed", "hours_effect", "rate_effect"
    ),
}


def issued_bills(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that holds the current bill lines for each file."""
    return KeyedTable(
        spark, f"{output_dir}/issued_bills", _LINE_SCHEMA, ("file_name", "line_no")
    )


def _get_earliest_valid_uploads(upload_statuses: DataFrame) -> DataFrame:
    earliest = alias_exprs(earliest="min(struct(received_at, upload_id, layout))")
    return (
        upload_statuses.filter("fault IS NULL")
        .groupBy("file_name")
        .agg(*earliest)
        .select("file_name", "earliest.*")
    )


def _get_bill_versions(upload_statuses: DataFrame) -> DataFrame:
    """Return hours and rate card pairs, each flagged as one or more of ``first``, ``middle`` and ``final``.

    The middle version prices the final hours at the first rates, separating the hours effect from the rate effect.
    """
    earliest = _get_earliest_valid_uploads(upload_statuses)
    latest = upload_statuses.filter("status = 'accepted'")
    versions = {
        "first": (earliest, earliest),
        "middle": (latest, earliest),
        "final": (latest, latest),
    }
    return (
        union_all(
            pair_uploads(*uploads).selectExpr("*", f"'{name}' AS role")
            for name, uploads in versions.items()
        )
        .groupBy(*_BILL_KEY_FIELDS)
        .agg(
            *alias_exprs(
                **{name: f"any(role = '{name}')" for name in versions},
                pair=UPLOAD_PAIR_EXPR,
            )
        )
    )


def compare_versions(lines: DataFrame) -> DataFrame:
    """Return first and final amounts, with hours and rate effects, for recipients whose hours or amount changed."""
    recipient_cases = " ".join(
        f"WHEN '{bill_type}' THEN {layout.recipient}"
        for bill_type, layout in LAYOUTS.items()
    )
    first, middle, final = (
        total_money(f"if({version}, billed, NULL)")
        for version in ("first", "middle", "final")
    )
    return (
        lines.filter("row_type = 'subtotal'")
        .groupBy(
            "bill_type",
            "file_name",
            *alias_exprs(recipient=f"CASE bill_type {recipient_cases} END"),
        )
        .agg(
            *alias_exprs(
                hours_change=total_hours("(int(final) - int(first)) * weekly_total"),
                first_billed=first,
                final_billed=final,
                hours_effect=money_difference(middle, first),
                rate_effect=money_difference(final, middle),
            )
        )
        .filter("hours_change != 0 OR first_billed != final_billed")
    )


def reissue(books: Books, output_dir: str) -> DataFrame:
    """Update ``issued_bills`` from all uploads to date and return ``bill_adjustments`` relative to the first bills.

    The initial run seeds the table with each file's first bill. After that, a bill is replaced in full only if its
    hours or rate card upload is no longer the accepted one. Each write is one atomic batch, so the job is
    idempotent and safe to rerun after an interruption.
    """
    spark = books.spark
    table = issued_bills(books.spark, output_dir)
    intake = Intake(books.tables("workbooks", "warehouse_codes")["workbooks"])
    versions = materialize(_get_bill_versions(intake.verdicts))
    unchanged = versions.filter("first AND final").join(
        table.read().selectExpr(f"{UPLOAD_PAIR_EXPR} AS pair"), "pair", "semi"
    )
    pairs_to_bill = materialize(versions.join(unchanged.select("pair"), "pair", "anti"))

    def build_bills(bill_type: str) -> DataFrame:
        amount = columns(billed=as_money(LAYOUTS[bill_type].amount))
        return bill_upload_pairs(books, intake, pairs_to_bill, bill_type).withColumns(
            amount
        )

    bills = union_all(
        run_concurrently(
            spark, *(partial(build_bills, bill_type) for bill_type in BILL_TYPES)
        )
    )
    lines = materialize(bills.select(*_LINE_SCHEMA, "pair", "first", "middle", "final"))
    if not table.next_batch():
        table.upsert(lines.filter("first"))

    existing_lines = table.read().withColumns(columns(pair=UPLOAD_PAIR_EXPR))
    stale_lines = existing_lines.join(intake.verdicts, "file_name", "semi").join(
        versions.filter("final"), "pair", "anti"
    )
    adjustments = KeyedTable(
        spark,
        f"{output_dir}/bill_adjustments",
        _ADJUSTMENT_SCHEMA,
        tuple(_RECIPIENT_FIELDS),
    )
    run_concurrently(
        spark,
        lambda: table.merge(
            stale_lines, lines.filter("final").join(existing_lines, "pair", "anti")
        ),
        lambda: adjustments.merge(
            adjustments.matching(intake.verdicts, ["file_name"]),
            compare_versions(lines),
        ),
    )
    return adjustments.read()


def resent_workbook_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits and debits caused by re-uploaded files, split into hours and rate corrections."""
    return reissue(Books(spark, data_dir), new_scratch_path(spark, "reissue"))
