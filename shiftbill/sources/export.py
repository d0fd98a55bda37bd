"""Export bills as Excel workbooks. Spark renders and sorts the rows, and each task streams its own files."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from shiftbill.errors import SheetTooLargeError
from shiftbill.frames import join_summary, materialize
from shiftbill.functions.sql import columns, alias_exprs, quoted, text
from shiftbill.operators.report import ROW_COLUMNS
from shiftbill.policy import DAY_COLUMNS
from shiftbill.session import get_cpu_partition_count
from shiftbill.sources import xlsx
from shiftbill.sources.batches import AppendTable, write_batch
from shiftbill.sources.files import replacing
from shiftbill.sources.intake import EXTRA_CELLS

# Optional bill column: an array of (``header``, ``text``, ``kind``) structs, each expanded into a sheet column.
SPREAD_COLUMN = "_spread"
WITHDRAWN_MESSAGE = "Withdrawn: a later run has no such bill."

_EMPTY_CELL = "'<c/>'"


def _text_cell(value_expr: str) -> str:
    """Build SQL for an inline string cell, which is never evaluated as a formula even if it starts with ``=``."""
    escaped_expr = f"replace(replace(replace(string({value_expr}), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    cell_expr = f"""concat('<c t="inlineStr"><is><t xml:space="preserve">', {escaped_expr}, '</t></is></c>')"""
    return f"coalesce({cell_expr}, {_EMPTY_CELL})"


def _number_cell(value_expr: str) -> str:
    return (
        f"coalesce(concat('<c><v>', string({value_expr}), '</v></c>'), {_EMPTY_CELL})"
    )


def _typed_cell(cell_expr: str) -> str:
    return f"if({cell_expr}.kind = '{xlsx.NUMBER}', {_number_cell(f'{cell_expr}.text')}, {_text_cell(f'{cell_expr}.text')})"


def _map_extra_headers(cell_expr: str) -> str:
    return f"concat_ws('', transform(_extra_headers, header -> {cell_expr}))"


def _header_cells(column: str, headers: Mapping[str, str]) -> str:
    if column == EXTRA_CELLS:
        return _map_extra_headers(_text_cell("header"))
    if column == SPREAD_COLUMN:
        return f"concat_ws('', transform(_spread_headers, header -> {_text_cell('header')}))"
    if column in DAY_COLUMNS:
        return _text_cell(
            f"date_add(week_start, pmod({DAY_COLUMNS.index(column)} - weekday(week_start), 7))"
        )
    return _text_cell(text(headers.get(column, column)))


def _data_cells(column: StructField) -> str:
    value_expr = quoted(column.name)
    if column.name == EXTRA_CELLS:
        return _map_extra_headers(_typed_cell(f"try_element_at({EXTRA_CELLS}, header)"))
    if column.name == SPREAD_COLUMN:
        return (
            f"concat_ws('', transform({SPREAD_COLUMN}, cell -> {_typed_cell('cell')}))"
        )
    if isinstance(column.dataType, FloatType | DoubleType):
        return f"if(abs({value_expr}) < double('inf'), {_number_cell(value_expr)}, {_text_cell(value_expr)})"
    return (
        _number_cell(value_expr)
        if isinstance(column.dataType, NumericType)
        else _text_cell(value_expr)
    )


def _check_sheet_limit(
    sheets_df: DataFrame, size_expr: str, dimension: str, limit: int
) -> None:
    oversized = (
        sheets_df.selectExpr("path", f"{size_expr} AS size")
        .filter(f"size > {limit}")
        .first()
    )
    if oversized is not None:
        raise SheetTooLargeError(
            f"{oversized.path} would have {oversized.size:,} {dimension}; a sheet holds {limit:,}"
        )


class RenderedSheets(NamedTuple):
    """Rendered sheet rows and their manifest, ready to be written."""

    manifest: DataFrame
    rows: DataFrame


def render_sheets(
    bill_df: DataFrame,
    group_by: Sequence[str],
    path_expr: str,
    headers: Mapping[str, str],
    **agg_exprs: str,
) -> RenderedSheets:
    """Split a bill into one sheet per ``group_by`` key and render the cells as XML.

    The ``extra_cells`` map expands to one column per distinct header on a sheet, in the column order of the
    uploaded sheets. All rows of a sheet must have the same headers in ``SPREAD_COLUMN``.

    Args:
        bill_df: A computed bill, or a subset of its rows.
        group_by: Columns that identify a workbook. ``week_start`` and ``file_name`` keys are omitted from the sheet.
        path_expr: SQL expression over those columns that gives each workbook's output path.
        headers: Display headers by column name. Unmapped columns default to their name.
        agg_exprs: Aggregates to include in the manifest alongside ``data_rows`` and ``path``.

    Raises:
        SheetTooLargeError: If a sheet exceeds the row or column limit. Raised before anything is written. The
            limit also bounds how much data one sheet can send to a task.
    """
    hidden_columns = (
        "week_start",
        *ROW_COLUMNS,
        *(column for column in group_by if column == "file_name"),
    )
    visible_fields = [
        field for field in bill_df.schema if field.name not in hidden_columns
    ]
    spread_aggs = (
        {"_spread_headers": f"first({SPREAD_COLUMN}.header)"}
        if SPREAD_COLUMN in bill_df.columns
        else {}
    )
    manifest_df = materialize(
        bill_df.groupBy(*group_by).agg(
            *alias_exprs(
                data_rows="count(*)", **agg_exprs, **spread_aggs, path=path_expr
            )
        )
    )
    if spread_aggs:
        _check_sheet_limit(
            manifest_df,
            f"size(_spread_headers) + {len(visible_fields) - 1}",
            "columns",
            xlsx.MAX_COLUMNS,
        )
    _check_sheet_limit(manifest_df, "data_rows + 1", "rows", xlsx.MAX_ROWS)

    sheets_df, rows_df = (
        df.withColumns(columns(_path=path_expr)) for df in (manifest_df, bill_df)
    )
    if EXTRA_CELLS in bill_df.columns:
        extra_headers_df = materialize(
            rows_df.selectExpr(
                "_path AS path",
                f"posexplode(map_keys({EXTRA_CELLS})) AS (place, header)",
            )
            .groupBy("path", "header")
            .agg(*alias_exprs(place="max(place)"))
        )
        _check_sheet_limit(
            extra_headers_df.groupBy("path").count(),
            f"count + {len(visible_fields) - 1}",
            "columns",
            xlsx.MAX_COLUMNS,
        )
        sorted_headers_expr = "sort_array(collect_list(struct(place, header))).header"
        sorted_headers_df = extra_headers_df.groupBy(*alias_exprs(_path="path")).agg(
            *alias_exprs(_extra_headers=sorted_headers_expr)
        )
        sheets_df, rows_df = (
            join_summary(df, sorted_headers_df, ["_path"], "left")
            for df in (sheets_df, rows_df)
        )
    header_cells = ", ".join(
        _header_cells(field.name, headers) for field in visible_fields
    )
    header_rows_df = sheets_df.selectExpr(
        "path", "0L AS line_no", f"concat({header_cells}) AS cells"
    )
    data_rows_df = rows_df.selectExpr(
        "_path", "line_no", f"concat({', '.join(map(_data_cells, visible_fields))})"
    )
    return RenderedSheets(
        manifest_df.drop(*spread_aggs), header_rows_df.union(data_rows_df)
    )


def write_workbooks(rows_df: DataFrame) -> int:
    """Write each rendered sheet to its workbook atomically and return the number of workbooks written."""
    write_workbook = xlsx.write_workbook

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for path, sheet_rows in groupby(sorted_rows, itemgetter(0)):
            with replacing(path) as stream:
                write_workbook(stream, map(itemgetter(1), sheet_rows))
            yield pa.record_batch({"path": [path]})

    return (
        rows_df.repartition(get_cpu_partition_count(rows_df.sparkSession), "path")
        .sortWithinPartitions("path", "line_no")
        .drop("line_no")
        .mapInArrow(write_partition, "path string")
        .count()
    )


def publish_sheets(
    sheets: RenderedSheets, manifest_path: str, scope_df: DataFrame
) -> DataFrame:
    """Write the workbooks and their manifest, which ``read_latest_run`` reads, and return the manifest.

    ``scope_df`` defines this run's scope using a subset of the manifest columns, such as the week. An in-scope
    workbook listed in an earlier manifest but not in this one is overwritten with ``WITHDRAWN_MESSAGE``. This
    retracts superseded bills without deleting any files or touching unrelated ones.
    """
    manifest_table = AppendTable(
        scope_df.sparkSession, manifest_path, dict(sheets.manifest.dtypes)
    )
    rows_df = sheets.rows
    batch_id = manifest_table.next_batch()
    if batch_id:
        previous_df = manifest_table.read().join(
            scope_df.distinct(), scope_df.columns, "semi"
        )
        superseded_df = previous_df.select("path").subtract(
            sheets.manifest.select("path")
        )
        rows_df = rows_df.union(
            superseded_df.selectExpr("path", "0L", _text_cell(text(WITHDRAWN_MESSAGE)))
        )
    # Write the manifest first so the next run can find this run's files even if it is interrupted.
    write_batch(sheets.manifest, manifest_path, batch_id)
    write_workbooks(rows_df)
    return sheets.manifest


def file_stem(name_expr: str) -> str:
    """Build SQL for a slug plus a hash, so names differing only in case, spaces or accents do not collide."""
    return f"concat(left(regexp_replace({name_expr}, '[^A-Za-z0-9]+', '-'), 40), '-', left(sha2({name_expr}, 256), 24))"
