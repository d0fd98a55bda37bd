"""Assemble a bill from priced lines: subtotals, grand total, row order and column order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shiftbill.frames import materialize
from shiftbill.functions.numbers import CENTS, HOURS, MONEY, total
from shiftbill.functions.sql import columns, alias_exprs, quoted
from shiftbill.operators.hours import HOUR_TOTALS
from shiftbill.operators.ordered import number_within_groups
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy
from shiftbill.schemas import fields_of_type

ROW_COLUMNS = ("line_no", "row_type")


@dataclass(frozen=True)
class BillLayout:
    """Grouping, sorting and column layout for one bill type.

    Attributes:
        recipient: The grouping column for subtotals.
        label_column: The column that holds the ``Subtotal`` or ``Total`` label on summary rows.
        measures: The columns to sum, mapped to their data types.
        amount: The measure that is invoiced.
        ties: The tie-breaker columns for sorting lines within a recipient and department.
        leading: The columns that come first.
        trailing: The columns that come last.
        between: The middle columns: the days of the week, or passthrough columns from a timesheet.
        period: The column that identifies the billing period.
    """

    recipient: str
    label_column: str
    measures: Mapping[str, str]
    amount: str
    ties: tuple[str, ...]
    leading: tuple[str, ...]
    trailing: tuple[str, ...]
    between: tuple[str, ...] = ()
    period: str = "week_start"

    def showing(self, middle_columns: Sequence[str]) -> "BillLayout":
        """Return a copy of this layout with the given middle columns."""
        return replace(self, between=tuple(middle_columns))

    @property
    def shown(self) -> tuple[str, ...]:
        """The columns displayed on the bill, in order."""
        return (*self.leading, *self.between, *self.trailing)


IDENTITY_COLUMNS = (
    "building",
    "department",
    "agency",
    "last_name",
    "first_name",
    "job_position",
)
_AMOUNT_COLUMNS = ("salary", "bonus", "payable")

EAST_LAYOUT = BillLayout(
    recipient="agency",
    label_column="building",
    measures={
        **fields_of_type(HOURS, *HOUR_TOTALS),
        **fields_of_type(MONEY, *_AMOUNT_COLUMNS),
    },
    amount="payable",
    ties=("source_row", "rate_row"),
    leading=(*IDENTITY_COLUMNS, "shift_name", "remarks"),
    trailing=(
        *HOUR_TOTALS,
        "updated_pay_rate",
        "updated_ot_rate",
        "markup_rate",
        *_AMOUNT_COLUMNS,
    ),
)
WEST_LAYOUT = replace(
    EAST_LAYOUT,
    ties=(
        "employee_no",
        "building",
        "group_name",
        "last_name",
        "first_name",
        "rate_row",
    ),
    leading=(*IDENTITY_COLUMNS, "employee_no", "group_name"),
    between=STANDARD_POLICY.day_columns,
)
ROUNDED_LAYOUT = BillLayout(
    recipient="building",
    label_column="agency",
    measures={**fields_of_type(HOURS, *HOUR_TOTALS), "salary": MONEY, "bill": CENTS},
    amount="bill",
    ties=("source_row", "rate_row"),
    leading=(
        "building",
        "agency",
        "last_name",
        "first_name",
        "weekly_total",
        "shift_name",
        "remarks",
    ),
    trailing=(
        *(
            "reg_hours",
            "ot_hours",
            "department",
            "job_position",
            "pay_rate",
            "ot_rate",
            "markup_rate",
        ),
        *("bill_rate", "bill_ot_rate", "salary", "bill"),
    ),
)
LAYOUTS = {"west": WEST_LAYOUT, "east": EAST_LAYOUT, "rounded": ROUNDED_LAYOUT}


def build_west_layout(policy: OvertimePolicy) -> BillLayout:
    """Return the West layout with its day columns in pay week order."""
    return WEST_LAYOUT.showing(policy.day_columns)


def sum_by_recipient(lines: DataFrame, layout: BillLayout) -> DataFrame:
    """Sum the measures per period and recipient, treating nulls as 0.

    Lines with a null recipient are excluded from subtotals; their sum has the ``row_type`` ``unassigned``.
    """
    return lines.groupBy(layout.period, layout.recipient).agg(
        *alias_exprs(
            # Deriving row_type from an aggregate lets the subtotals and grand total share one pass over the lines.
            row_type=f"if(count({layout.recipient}) > 0, 'subtotal', 'unassigned')",
            **{layout.label_column: "'Subtotal'"},
            **{
                measure: total(measure, data_type)
                for measure, data_type in layout.measures.items()
            },
        )
    )


def filter_subtotal_rows(df: DataFrame) -> DataFrame:
    """Filter to subtotal rows by ``row_type``, so timesheet rows labelled ``Subtotal`` are not included."""
    return df.filter("row_type = 'subtotal'")


def compute_grand_total(recipient_totals: DataFrame, layout: BillLayout) -> DataFrame:
    """Return one row per period with the sum of its subtotals, or 0 if it has none."""
    total_exprs = {
        measure: total(f"CASE WHEN row_type = 'subtotal' THEN {measure} END", data_type)
        for measure, data_type in layout.measures.items()
    }
    labels = columns(row_type="'total'", **{layout.label_column: "'Total'"})
    return (
        recipient_totals.groupBy(layout.period)
        .agg(*alias_exprs(**total_exprs))
        .withColumns(labels)
    )


def append_subtotals(lines: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Mark the lines as ``detail`` rows and union them with the subtotals, filling missing columns with null."""
    return lines.withColumns(columns(row_type="'detail'")).unionByName(
        subtotals, allowMissingColumns=True
    )


def append_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Union ``df`` with the totals, filling missing columns with null."""
    return df.unionByName(totals, allowMissingColumns=True)


def with_subtotals_and_total(lines: DataFrame, layout: BillLayout) -> DataFrame:
    """Return the bill's detail, subtotal and total rows, unordered."""
    recipient_totals = sum_by_recipient(lines, layout)
    return append_total(
        append_subtotals(lines, filter_subtotal_rows(recipient_totals)),
        compute_grand_total(recipient_totals, layout),
    )


def add_line_numbers(df: DataFrame, layout: BillLayout) -> DataFrame:
    """Add ``line_no``, ordered by recipient and department, with each subtotal after its lines and the total last."""
    order_by = (
        "row_type = 'total'",
        layout.recipient,
        "row_type = 'subtotal'",
        "department",
        *layout.ties,
    )
    return number_within_groups(df, layout.period, order_by, "line_no")


def drop_helper_columns(
    df: DataFrame, layout: BillLayout, *extra_columns: str
) -> DataFrame:
    """Drop the join keys and rates that the bill does not display, except those in ``extra_columns``."""
    output_columns = {layout.period, *ROW_COLUMNS, *layout.shown, *extra_columns}
    return df.selectExpr(
        *(quoted(column) for column in df.columns if column in output_columns)
    )


def move_columns_to_front(df: DataFrame, leading_columns: Sequence[str]) -> DataFrame:
    """Move ``leading_columns`` to the front, preserving the order of the remaining columns."""
    remaining_columns = [
        column for column in df.columns if column not in leading_columns
    ]
    return df.selectExpr(*map(quoted, (*leading_columns, *remaining_columns)))


def assemble_bill(lines: DataFrame, layout: BillLayout) -> DataFrame:
    """Build the final bill for every period in ``lines``. ``line_no`` defines the row order within a period."""
    # Materialise so pricing runs once: the subtotals, the range-partition sampling and the sort all read the lines.
    priced_lines = materialize(drop_helper_columns(lines, layout, *layout.ties))
    numbered_rows = drop_helper_columns(
        add_line_numbers(with_subtotals_and_total(priced_lines, layout), layout), layout
    )
    return move_columns_to_front(
        numbered_rows, (layout.period, *ROW_COLUMNS, *layout.shown)
    )
