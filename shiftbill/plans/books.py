"""Input tables for a run and the derived DataFrames shared by most jobs."""

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import broadcast_if_small, union_all
from shiftbill.functions.sql import columns
from shiftbill.operators import cards, hours, ledger, pricing, records, report
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy
from shiftbill.schemas import INPUT_SCHEMAS, enforce_schema, to_ddl
from shiftbill.session import run_concurrently
from shiftbill.sources.paths import glob, get_path_fingerprint
from shiftbill.sources.tables import read_input, table_path

BILL_TYPES = ("west", "east", "rounded")
TIMESHEET_BILLS = ("east", "rounded")

_HOURS_INPUTS = {
    "west": ("west_attendance", "warehouse_codes"),
    "east": ("east_timesheets",),
    "rounded": ("rounded_timesheets",),
}


class Books:
    """Lazily loaded, schema-validated input tables and the billing rules that apply to them.

    Args:
        spark: The Spark session.
        data_dir: The directory containing the inputs, each named ``<name>.parquet``.
        policy: The overtime rules.
        east_building: Price all East hours from this building's rate card instead of each building's own.
        legacy_floats: Price Rounded hours in binary floating point to reproduce legacy bills.
        tables: Input DataFrames by name. These override the tables in ``data_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        policy: OvertimePolicy = STANDARD_POLICY,
        east_building: str | None = None,
        legacy_floats: bool = False,
        **tables: DataFrame,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.policy = policy
        self.east_building = east_building
        self.legacy_floats = legacy_floats
        self._tables = {
            name: enforce_schema(table, name) for name, table in tables.items()
        }
        self._given = set(tables)

    def using(self, **tables: DataFrame) -> "Books":
        """Return a copy with the given input tables replaced."""
        tables = {**self._tables, **tables}
        return Books(
            self.spark,
            self.data_dir,
            self.policy,
            self.east_building,
            self.legacy_floats,
            **tables,
        )

    def table(self, name: str) -> DataFrame:
        """Return a validated input table, loading it on first use."""
        if name not in self._tables:
            if self.data_dir is None:
                raise ValueError(
                    f"{name} was not given, and there is no folder to read it from"
                )
            self._tables[name] = read_input(self.spark, self.data_dir, name)
        return self._tables[name]

    def optional(self, name: str) -> DataFrame:
        """Return a validated input table, or an empty DataFrame if it is missing."""
        if name in self._tables or (
            self.data_dir and glob(self.spark, self.data_dir, f"{name}.parquet")
        ):
            return self.table(name)
        return self.spark.createDataFrame([], to_ddl(INPUT_SCHEMAS[name]))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return validated input tables by name, listing their files concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.table, name) for name in names if name not in self._tables),
        )
        return {name: self._tables[name] for name in names}

    def inputs(self, *bill_types: str) -> dict[str, DataFrame]:
        """Return all input tables for the given bill types, validating them up front."""
        return self.tables(
            *(
                name
                for bill in bill_types
                for name in (*_HOURS_INPUTS[bill], f"{bill}_rates")
            )
        )

    @cached_property
    def records(self) -> DataFrame:
        """The West clock records that can be billed."""
        return records.clean_records(
            *self.tables(*_HOURS_INPUTS["west"]).values(), self.policy
        )

    @cached_property
    def dropped_records(self) -> DataFrame:
        """The West clock records that cannot be billed, with the rejection reason."""
        return records.dropped_records(*self.tables(*_HOURS_INPUTS["west"]).values())

    def weeks(self, *bill_types: str) -> DataFrame:
        """Return ``bill_type`` and ``week_start`` for every input hours row, including unbilled rows."""

        def read_with_week_start(bill_type: str) -> DataFrame:
            df = self.table(_HOURS_INPUTS[bill_type][0])
            return (
                records.with_work_date(df, self.policy) if bill_type == "west" else df
            )

        return union_all(
            read_with_week_start(bill).selectExpr(
                f"'{bill}' AS bill_type", "week_start"
            )
            for bill in bill_types
        )

    def hours_version(self, bill_type: str) -> str:
        """Return a version ID that is stable while a bill's hours input files and the policy are unchanged.

        DataFrame inputs cannot be fingerprinted, so they produce a new ID on every call.
        """
        if self._given.intersection(_HOURS_INPUTS[bill_type]):
            return uuid.uuid4().hex
        fingerprints = [
            get_path_fingerprint(self.spark, table_path(self.data_dir, name))
            for name in _HOURS_INPUTS[bill_type]
        ]
        return uuid.uuid5(uuid.NAMESPACE_URL, repr((fingerprints, self.policy))).hex

    def hours(self, bill_type: str) -> DataFrame:
        """Return weekly hours, split into regular and overtime by the bill type's rule."""
        if bill_type == "west":
            return hours.weekly_hours(self.records, self.policy)
        return pricing.TIMESHEET_HOURS[bill_type](
            self.table(f"{bill_type}_timesheets"), self.policy
        )

    def card(self, bill_type: str) -> DataFrame:
        """Return a bill's rate card, parsed and prepared for joining."""
        return cards.PREPARE_CARD[bill_type](
            cards.parse_rate_text(self.table(f"{bill_type}_rates")), self.policy
        )

    def price(
        self, bill_type: str, weekly_hours: DataFrame, card: DataFrame
    ) -> DataFrame:
        """Price the given hours against a rate card using the bill type's pricing rules."""
        if bill_type == "west":
            return pricing.west_lines(weekly_hours, card)
        if bill_type == "east":
            return pricing.east_lines(weekly_hours, card, self.east_building)
        lines = pricing.price_rounded_hours(weekly_hours, card)
        return (
            pricing.apply_float_billing(lines, self.policy)
            if self.legacy_floats
            else lines
        )

    def lines(self, bill_type: str) -> DataFrame:
        """Return a bill's priced lines."""
        return self.price(bill_type, self.hours(bill_type), self.card(bill_type))

    def layout(self, bill_type: str) -> report.BillLayout:
        """Return a bill's layout. Timesheet columns outside the input schema are passed through."""
        if bill_type == "west":
            return report.build_west_layout(self.policy)
        name = f"{bill_type}_timesheets"
        extra_columns = [
            column
            for column in self.table(name).columns
            if column not in INPUT_SCHEMAS[name]
        ]
        return report.LAYOUTS[bill_type].showing(extra_columns)

    def bill(self, bill_type: str) -> DataFrame:
        """Assemble the bill for every week in the input."""
        return report.assemble_bill(self.lines(bill_type), self.layout(bill_type))

    def combined_hours(self, bill_types: Sequence[str] = BILL_TYPES) -> DataFrame:
        """Union the unpriced weekly hours of the given bill types."""
        self.tables(*(name for bill in bill_types for name in _HOURS_INPUTS[bill]))
        return ledger.union_bill_types(
            {bill: self.hours(bill) for bill in bill_types},
            ledger.COMBINED_HOURS_COLUMNS,
        )

    def ledger(self) -> DataFrame:
        """Union the lines of all bills, with ``match_no`` numbering the rate card matches of each hours row."""
        self.inputs(*BILL_TYPES)

        def build_lines(bill_type: str) -> DataFrame:
            # Numbering self-joins the rate card, after which Spark can no longer estimate its size.
            card = broadcast_if_small(
                ledger.number_matches(self.card(bill_type), bill_type)
            )
            return self.price(bill_type, self.hours(bill_type), card)

        priced_lines = run_concurrently(
            self.spark, *(partial(build_lines, bill) for bill in BILL_TYPES)
        )
        return ledger.union_bill_types(
            dict(zip(BILL_TYPES, priced_lines, strict=True)), ledger.LEDGER_COLUMNS
        )

    def line_sums(
        self,
        *group_by: str,
        bill_types: Sequence[str] = BILL_TYPES,
        extra: Sequence[str] = (),
        narrow: Callable[[DataFrame, str], DataFrame] = lambda card, bill_type: card,
    ) -> DataFrame:
        """Return the ledger as partial sums of ``lines``, for reports that aggregate it further.

        A join key may have many hours rows and many rate rows. To limit fan-out, the rate card is aggregated
        before the join. The hours are too, wherever the number of card rows per key remains unbounded.

        Args:
            group_by: The ledger columns that the report groups by, in addition to ``bill_type``.
            bill_types: The bill types to include.
            extra: Additional columns to keep: ``ot_billed``, or a rate, which is summed over the ``card_rows``.
            narrow: A transform that restricts each rate card to what the report needs.
        """
        self.inputs(*bill_types)
        card_columns = [
            column for column in group_by if column in ("department", "match_no")
        ]
        hours_columns = [column for column in group_by if column not in card_columns]

        def compute_partial_sums(bill_type: str) -> DataFrame:
            card = cards.preaggregate_card(
                narrow(self.card(bill_type), bill_type), bill_type, *card_columns
            )
            weekly_hours = (
                self.hours(bill_type)
                .drop("card_rows")
                .withColumns(columns(hours_rows="1L"))
            )
            if bill_type == "rounded" or "department" in group_by:
                weekly_hours = pricing.preaggregate_hours(
                    weekly_hours,
                    bill_type,
                    *(name for name in hours_columns if name in weekly_hours.columns),
                )
            return pricing.weight_preaggregated_lines(
                self.price(bill_type, weekly_hours, card), bill_type
            )

        output_columns = ("bill_type", *group_by, *ledger.LINE_SUM_COLUMNS, *extra)
        return ledger.union_bill_types(
            {bill: compute_partial_sums(bill) for bill in bill_types}, output_columns
        )
