"""Command-line interface: ``python -m shiftbill <command> INPUT_DIR OUTPUT_DIR``."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from shiftbill import catalog
from shiftbill.errors import BillingError
from shiftbill.plans.bills import backfill, late_records, ledger, second_tier, weekly
from shiftbill.plans.books import BILL_TYPES, Books
from shiftbill.plans.hours import sheets
from shiftbill.plans.rates import changes
from shiftbill.plans.workbooks import file_bills, resent
from shiftbill.plans.workbooks.billing import bill_workbooks, export_bills
from shiftbill.policy import OvertimePolicy
from shiftbill.session import build_session
from shiftbill.sources.landing import LandingZone
from shiftbill.sources.tables import table_path
from shiftbill.sources.uploads import read_folder
from shiftbill.streaming import (
    alerts,
    attendance,
    billing,
    runtime,
    timesheets,
    uploads,
)

# Maps each streaming job to its start function and streaming inputs; all other inputs are static.
STREAMS = {
    "agency-bill": (billing.start_agency_bill, ["west_attendance"]),
    "timesheet-billing": (
        timesheets.start_timesheet_billing,
        ["east_timesheets", "rounded_timesheets"],
    ),
    "workbook-intake": (uploads.start_workbook_intake, ["workbooks"]),
    "deduplication": (attendance.start_deduplication, ["west_attendance"]),
    "daily-hours": (attendance.start_daily_hours, ["west_attendance"]),
    "work-shifts": (attendance.start_work_shifts, ["west_attendance"]),
    "overtime-alerts": (alerts.start_overtime_alerts, ["west_attendance"]),
}

_INPUT_DIR_HELP = "the folder with the input tables, each called <name>.parquet"


def _run_stream(books: Books, args: Namespace) -> None:
    start_job, source_names = STREAMS[args.job]
    streams = {
        name: runtime.read_stream(books.spark, table_path(args.input_dir, name), name)
        for name in source_names
    }
    trigger = (
        {"processingTime": args.every} if args.every else runtime.AVAILABLE_NOW_TRIGGER
    )
    runtime.await_all_queries(
        start_job(books.using(**streams), args.output_dir, trigger)
    )


def _run_query(books: Books, args: Namespace) -> None:
    catalog.queries()[args.query](books.spark, args.input_dir).write.parquet(
        f"{args.output_dir}/{args.query}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shiftbill", description="Weekly labour billing on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str,
        description: str,
        handler: Callable[[Books, Namespace], object],
        with_policy_options: bool = True,
        path_args: Sequence[str] = ("input_dir", "output_dir"),
        **choice_args: Sequence[str],
    ) -> Callable[..., object]:
        """Register a subcommand and return its ``add_argument`` method."""
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for arg_name, choices in choice_args.items():
            subparser.add_argument(
                arg_name,
                choices=choices,
                metavar=arg_name if len(choices) > 9 else None,
            )
        for path_arg in path_args:
            subparser.add_argument(
                path_arg, help=_INPUT_DIR_HELP if path_arg == "input_dir" else None
            )
        for field in fields(OvertimePolicy) if with_policy_options else ():
            subparser.add_argument(
                f"--{field.name.replace('_', '-')}",
                type=field.type,
                help=f"default: {field.default}",
            )
        return subparser.add_argument

    add_bill_option = add_command(
        "bill",
        "publish one bill as a table by week",
        lambda books, args: weekly.publish_bill(
            books, args.bill_type, args.output_dir, args.strict
        ),
        bill_type=BILL_TYPES,
    )
    add_bill_workbooks_option = add_command(
        "bill-workbooks",
        "bill uploaded workbooks and write a workbook per week",
        lambda books, args: bill_workbooks(
            books, args.bill_type, args.output_dir, args.strict
        ),
        bill_type=BILL_TYPES,
    )
    add_load_workbooks_option = add_command(
        "load-workbooks",
        "load uploaded workbooks into typed tables",
        lambda books, args: LandingZone(books.spark, args.output_dir).load(
            books.table("workbooks")
        ),
        with_policy_options=False,
    )
    add_bill_files_option = add_command(
        "bill-files",
        "bill each uploaded file of hours as one period and write its workbook",
        lambda books, args: file_bills.bill_files(
            books, [args.bill_type], args.output_dir, args.strict
        ),
        bill_type=BILL_TYPES,
    )
    add_bill_file_option = add_command(
        "bill-file",
        "turn one workbook of hours and one of rates into one bill workbook",
        lambda books, args: file_bills.bill_two_files(
            books,
            args.bill_type,
            args.hours_file,
            args.rates_file,
            args.output_file,
            args.strict,
        ),
        path_args=("hours_file", "rates_file", "output_file"),
        bill_type=BILL_TYPES,
    )
    add_bill_file_option(
        "--site",
        nargs=2,
        action="append",
        metavar=("CODE", "BUILDING"),
        help="a West site code; repeat it",
    )
    add_bill_file_option(
        "--tables",
        dest="input_dir",
        help="take the site codes from warehouse_codes.parquet in this folder",
    )
    for add_option in (
        add_bill_option,
        add_bill_workbooks_option,
        add_bill_files_option,
        add_bill_file_option,
    ):
        add_option("--building", help="price all East hours at this building's rates")
        add_option(
            "--legacy-floats",
            action="store_true",
            help="price Rounded hours in binary floating point",
        )
        add_option(
            "--strict",
            action="store_true",
            help="write nothing if a date or number is unreadable",
        )
    for add_option in (
        add_bill_workbooks_option,
        add_bill_files_option,
        add_load_workbooks_option,
    ):
        add_option("--folder", help="take the uploads from this folder of .xlsx files")

    add_option = add_command(
        "second-tier-bill",
        "publish the West bill with double time",
        lambda books, args: second_tier.publish_second_tier_bill(
            books, args.output_dir, args.after, args.second_factor
        ),
    )
    add_option(
        "--after",
        type=Decimal,
        default=12,
        help="daily hours after which the second tier starts",
    )
    add_option("--second-factor", type=Decimal, default=2)

    add_option = add_command(
        "backfill",
        "publish the weeks that are not published yet",
        lambda books, args: backfill.backfill(
            books, args.output_dir, args.bills, args.first_week, args.last_week
        ),
    )
    add_option("--bills", nargs="+", choices=BILL_TYPES, default=BILL_TYPES)
    add_option("--first-week", type=date.fromisoformat, default=date.min)
    add_option("--last-week", type=date.fromisoformat, default=date.max)

    add_option = add_command(
        "update-card",
        "apply the rate updates to the West card",
        lambda books, args: changes.update_card(books, args.output_dir, args.on),
        with_policy_options=False,
    )
    add_option(
        "--on",
        type=date.fromisoformat,
        default=date.today(),
        help="the date to bring the card to",
    )

    for name, description, job in (
        (
            "export",
            "write each recipient's share of every bill as a workbook",
            export_bills,
        ),
        ("ledger", "publish the priced lines of all bills", ledger.publish_ledger),
        (
            "hours",
            "publish the weekly hours of all sources",
            sheets.publish_combined_hours,
        ),
        (
            "clean-records",
            "publish the clock records that can be billed",
            sheets.publish_clean_records,
        ),
        (
            "rebill",
            "merge late clock records into the billed West lines",
            late_records.rebill,
        ),
        ("reissue", "reissue the bills of files that were sent again", resent.reissue),
        (
            "rate-history",
            "keep every version of the West rates",
            changes.update_history,
        ),
    ):
        add_command(
            name,
            description,
            lambda books, args, job=job: job(books, args.output_dir),
            name != "rate-history",
        )

    add_option = add_command(
        "stream",
        "keep tables current as files arrive in the input folders",
        _run_stream,
        job=list(STREAMS),
    )
    add_option(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )
    add_command(
        "query",
        "write a ready-made query's result to a new folder",
        _run_query,
        False,
        query=list(catalog.queries()),
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the job raises a ``BillingError``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "bill-file"
        and args.bill_type == "west"
        and not (args.site or args.input_dir)
    ):
        parser.error("a West bill needs its site codes, from --site or --tables")
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    options = {name: value for name, value in vars(args).items() if value is not None}
    policy = OvertimePolicy(
        **{
            field.name: options[field.name]
            for field in fields(OvertimePolicy)
            if field.name in options
        }
    )
    spark = spark or build_session()
    table_overrides = (
        {"workbooks": read_folder(spark, options["folder"])}
        if "folder" in options
        else {}
    )
    if "site" in options:
        table_overrides["warehouse_codes"] = spark.createDataFrame(
            options["site"], "warehouse_no string, building string"
        )
    books = Books(
        spark,
        args.input_dir,
        policy,
        options.get("building"),
        options.get("legacy_floats", False),
        **table_overrides,
    )
    try:
        args.run(books, args)
    except BillingError as error:
        print(f"shiftbill: {error}", file=sys.stderr)
        return 1
    return 0
