"""Validate and deduplicate uploads, and parse their cells into typed rows."""

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame

from shiftbill.frames import broadcast_if_small, join_summary, materialize, union_all
from shiftbill.functions import dates, numbers
from shiftbill.functions.numbers import RATE, RATIO, RECORDED_HOURS
from shiftbill.functions.sql import columns, alias_exprs, text, text_array
from shiftbill.operators.cards import AGREED_RATES
from shiftbill.schemas import fields_of_type
from shiftbill.sources.headers import SHEET_LAYOUTS, SheetLayout
from shiftbill.sources.uploads import (
    CELL_MAP_TYPE,
    UPLOAD_METADATA_FIELDS,
    unpack_sheets,
)
from shiftbill.sources.xlsx import ERROR, NUMBER

UPLOAD_KEY = ["upload_id", "file_name"]
EXTRA_CELLS = "extra_cells"
VALIDATION_RESULT_SCHEMA = {
    **UPLOAD_METADATA_FIELDS,
    "fault": "string",
    "bad_header": "string",
    "data_rows": "bigint",
}
REJECTED_UPLOAD_SCHEMA = {
    **UPLOAD_METADATA_FIELDS,
    "status": "string",
    "bad_header": "string",
    "content": "binary",
}

_ROW_METADATA_FIELDS = {
    "upload_id": "bigint",
    "sheet_row": "int",
    "file_name": "string",
}
_PARSED_FIELDS = {
    "attendance": {
        **fields_of_type(
            "string",
            "warehouse_no",
            "group_name",
            "employee_no",
            "agency",
            "last_name",
            "first_name",
        ),
        "worked_hours": RECORDED_HOURS,
        "work_date": "date",
    },
    "timesheets": {
        **fields_of_type(
            "string", "building", "agency", "last_name", "first_name", "full_name"
        ),
        "weekly_total": RECORDED_HOURS,
        **fields_of_type("string", "shift_name", "remarks"),
    },
    "rates": {
        **fields_of_type(
            "string",
            "employee_no",
            "building",
            "full_name",
            "department",
            "job_position",
        ),
        **fields_of_type(RATE, "pay_rate", "updated_pay_rate", "updated_ot_rate"),
        "markup_rate": RATIO,
        **fields_of_type(RATE, *AGREED_RATES),
    },
}
TABLE_SCHEMAS = {
    "attendance": {**_ROW_METADATA_FIELDS, **_PARSED_FIELDS["attendance"]},
    "timesheets": {
        **_ROW_METADATA_FIELDS,
        "layout": "string",
        "week_start": "date",
        **_PARSED_FIELDS["timesheets"],
        EXTRA_CELLS: CELL_MAP_TYPE,
    },
    "rates": {**_ROW_METADATA_FIELDS, "layout": "string", **_PARSED_FIELDS["rates"]},
}
UNPARSEABLE_CELL_SCHEMA = {
    **_ROW_METADATA_FIELDS,
    **fields_of_type("string", "header", "raw_text", "reason"),
}


def get_table_layouts(table: str) -> list[str]:
    """Return the names of the layouts that load into ``table``."""
    return [name for name, layout in SHEET_LAYOUTS.items() if layout.table == table]


def _layout_filter_expr(layouts: Collection[str]) -> str:
    return f"layout IN ({', '.join(map(text, layouts))})"


def _layout_case_expr(build_expr: Callable[[SheetLayout], str | None]) -> str:
    when_clauses = (
        f"WHEN {text(name)} THEN {build_expr(layout)}"
        for name, layout in SHEET_LAYOUTS.items()
        if build_expr(layout)
    )
    return f"CASE layout {' '.join(when_clauses)} END"


def _header_expr(column: str) -> str:
    return _layout_case_expr(
        lambda layout: text(layout.known[column]) if column in layout.known else None
    )


def _cell_expr(column: str) -> str:
    return f"try_element_at(cells, {_header_expr(column)})"


def _value(column: str, data_type: str) -> str:
    """Build SQL that parses the cell struct in ``column`` as ``data_type``."""
    text_expr = f"if({column}.kind = '{ERROR}', NULL, {column}.text)"
    if data_type == "string":
        return text_expr
    if data_type == "date":
        return f"if({column}.kind = '{NUMBER}', {dates.serial_to_date(text_expr)}, {dates.work_date(text_expr)})"
    number_expr = numbers.parse_plain_number(text_expr, data_type)
    return (
        f"if(layout = 'rounded_rates', {numbers.currency(text_expr)}, {number_expr})"
        if column == "pay_rate"
        else number_expr
    )


def with_validation_errors(summaries_df: DataFrame) -> DataFrame:
    """Validate each upload independently, setting ``fault`` to its first error, or null if it is valid."""
    required_headers_expr = _layout_case_expr(
        lambda layout: text_array(layout.required.values())
    )
    forbidden_headers_expr = _layout_case_expr(
        lambda layout: text_array(layout.forbidden)
    )
    is_known_layout = _layout_filter_expr(SHEET_LAYOUTS)
    error_expr = f"""CASE
        WHEN layout IS NULL OR NOT {is_known_layout} THEN 'unknown_layout'
        WHEN headers IS NULL THEN 'unreadable'
        WHEN missing IS NOT NULL THEN 'missing_header'
        WHEN clashing IS NOT NULL THEN 'column_clash'
        WHEN {_layout_filter_expr(get_table_layouts("timesheets"))} AND week_start IS NULL THEN 'no_week' END"""
    header_checks_df = summaries_df.withColumns(
        columns(
            missing=f"array_min(array_except({required_headers_expr}, headers.header))",
            clashing=f"array_min(array_intersect({forbidden_headers_expr}, headers.header))",
        )
    )
    return header_checks_df.selectExpr(
        *UPLOAD_METADATA_FIELDS,
        f"{error_expr} AS fault",
        "coalesce(missing, clashing) AS bad_header",
        f"if({is_known_layout}, data_rows, NULL) AS data_rows",
    )


def with_status(validation_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Add ``status``: the upload's validation error, ``accepted`` or ``superseded``.

    A valid upload is accepted if it is the latest valid upload of its file in ``candidates_df``.
    """
    sort_key = "struct(received_at, upload_id)"
    latest_df = (
        candidates_df.filter("fault IS NULL")
        .groupBy("file_name")
        .agg(*alias_exprs(newest=f"max({sort_key})"))
    )
    status_expr = (
        "coalesce(fault, if(upload_id = newest.upload_id, 'accepted', 'superseded'))"
    )
    return join_summary(validation_df, latest_df, ["file_name"], "left").selectExpr(
        *VALIDATION_RESULT_SCHEMA, f"{status_expr} AS status"
    )


def filter_relevant_uploads(uploads: DataFrame, layouts: Collection[str]) -> DataFrame:
    """Filter out uploads with a known layout outside ``layouts``, unless they could supersede a retained upload."""
    other_layouts_expr = text_array(
        layout for layout in SHEET_LAYOUTS if layout not in layouts
    )
    is_other_layout = f"array_contains({other_layouts_expr}, layout) IS TRUE"
    relevant_df = uploads.filter(f"NOT ({is_other_layout})")
    conflict_flags_df = uploads.groupBy("file_name").agg(
        *alias_exprs(
            contested=f"any({is_other_layout}) AND NOT every({is_other_layout})"
        )
    )
    if conflict_flags_df.filter("contested").isEmpty():
        return relevant_df
    flagged_df = uploads.join(
        broadcast_if_small(conflict_flags_df.filter("contested")), "file_name", "left"
    )
    return flagged_df.filter(f"contested OR NOT ({is_other_layout})").select(
        *uploads.columns
    )


def with_source_row(df: DataFrame) -> DataFrame:
    """Add ``source_row``, the sort key for bills: upload ID, then sheet row number."""
    return df.withColumns(columns(source_row="struct(upload_id, sheet_row)"))


class Intake:
    """A batch of uploads, parsed once and validated.

    Args:
        uploads: Uploads matching the ``workbooks`` input schema.
        layouts: Layouts to extract rows for. Uploads with other layouts are only validated.
        earlier: Validation results of previously loaded uploads, which may supersede these.
    """

    def __init__(
        self,
        uploads: DataFrame,
        layouts: Collection[str] = tuple(SHEET_LAYOUTS),
        earlier: DataFrame | None = None,
    ) -> None:
        self.uploads = uploads
        self.layouts = tuple(layouts)
        self._sheets = materialize(unpack_sheets(uploads, self.layouts))
        validation_df = with_validation_errors(self._sheets.filter("sheet_row IS NULL"))
        self.verdicts = materialize(
            with_status(
                validation_df,
                (
                    validation_df
                    if earlier is None
                    else validation_df.unionByName(earlier)
                ),
            )
        )

    @cached_property
    def _accepted_rows(self) -> DataFrame:
        accepted_df = broadcast_if_small(
            self.verdicts.filter("status = 'accepted'").selectExpr(*UPLOAD_KEY)
        )
        return self._sheets.filter("sheet_row IS NOT NULL").join(
            accepted_df, UPLOAD_KEY, "semi"
        )

    def _cells(self, table: str, accepted_only: bool = True) -> DataFrame:
        rows_df = (
            self._accepted_rows
            if accepted_only
            else self._sheets.filter("sheet_row IS NOT NULL")
        )
        cell_columns = columns(
            **{column: _cell_expr(column) for column in _PARSED_FIELDS[table]}
        )
        return rows_df.filter(
            _layout_filter_expr(get_table_layouts(table))
        ).withColumns(cell_columns)

    @property
    def headers(self) -> DataFrame:
        """Each upload's ``headers`` in column order, each with its ``key`` in the ``cells`` map."""
        return self._sheets.filter("sheet_row IS NULL").select("upload_id", "headers")

    @property
    def tables(self) -> list[str]:
        """The target tables of the selected layouts."""
        return list(
            dict.fromkeys(SHEET_LAYOUTS[layout].table for layout in self.layouts)
        )

    def rows(
        self, table: str, accepted_only: bool = True, with_cells: bool = False
    ) -> DataFrame:
        """Return typed rows from accepted uploads. Timesheets keep unrecognized columns in ``extra_cells``.

        Args:
            table: ``attendance``, ``timesheets`` or ``rates``.
            accepted_only: If False, return rows from all uploads and leave filtering to the caller.
            with_cells: If True, also include each row's raw ``cells`` map.
        """
        value_exprs = {
            column: _value(column, data_type)
            for column, data_type in _PARSED_FIELDS[table].items()
        }
        known_headers_expr = _layout_case_expr(
            lambda layout: text_array(layout.known.values())
        )
        value_exprs[EXTRA_CELLS] = (
            f"map_filter(cells, (header, cell) -> NOT array_contains({known_headers_expr}, header))"
        )
        return self._cells(table, accepted_only).selectExpr(
            *(
                f"{value_exprs.get(name, name)} AS {name}"
                for name in TABLE_SCHEMAS[table]
            ),
            *(["cells"] if with_cells else []),
        )

    def unreadable_cells(self) -> DataFrame:
        """Return non-empty cells that parse to null in the known columns of accepted uploads."""

        def build_parse_check(column: str, data_type: str) -> str:
            expected_type = "date" if data_type == "date" else "number"
            return f"""struct(
                {_header_expr(column)} AS header,
                {column}.text AS raw_text,
                CASE WHEN {column}.kind = '{ERROR}' THEN 'error_cell'
                     WHEN {_value(column, data_type)} IS NULL THEN 'unreadable_{expected_type}' END AS reason)"""

        parse_checks_df = union_all(
            self._cells(table).selectExpr(
                *_ROW_METADATA_FIELDS,
                f"inline(array({', '.join(build_parse_check(*field) for field in _PARSED_FIELDS[table].items())}))",
            )
            for table in self.tables
        )
        return parse_checks_df.filter("raw_text IS NOT NULL AND reason IS NOT NULL")

    def row_digests(self) -> DataFrame:
        """Return a hash of each data row in every upload, ignoring column order and cell storage type."""
        cell_texts_expr = "transform_values(map_filter(cells, (header, cell) -> cell IS NOT NULL), (header, cell) -> cell.text)"
        digest_expr = (
            f"unhex(sha2(to_json(array_sort(map_entries({cell_texts_expr}))), 256))"
        )
        return self._sheets.filter("sheet_row IS NOT NULL").selectExpr(
            *UPLOAD_KEY, f"{digest_expr} AS digest"
        )

    def refused_uploads(self) -> DataFrame:
        """Return rejected uploads with their status and raw content for troubleshooting."""
        rejected_df = self.verdicts.filter("fault IS NOT NULL").selectExpr(
            *UPLOAD_KEY, "status", "bad_header"
        )
        return self.uploads.join(
            broadcast_if_small(rejected_df), UPLOAD_KEY
        ).selectExpr(*REJECTED_UPLOAD_SCHEMA)
