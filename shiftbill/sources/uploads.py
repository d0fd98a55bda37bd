"""Read uploaded workbooks and parse the first sheet of each into rows of cells."""

import sys
from collections.abc import Collection, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import materialize, union_all
from shiftbill.functions.sql import text
from shiftbill.schemas import INPUT_SCHEMAS, to_ddl
from shiftbill.session import get_cpu_partition_count
from shiftbill.sources import xlsx
from shiftbill.sources.files import resolve_filesystem, open_file
from shiftbill.sources.headers import SHEET_LAYOUTS
from shiftbill.sources.paths import to_absolute_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPLOAD_METADATA_FIELDS = {
    name: data_type
    for name, data_type in INPUT_SCHEMAS["workbooks"].items()
    if name != "content"
}
CELL_MAP_TYPE = "map<string,struct<text:string,kind:string>>"

_ROWS_PER_BATCH = 5000


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (folder for batch in batches for folder in batch["path"].to_pylist()):
        filesystem, resolved_path = resolve_filesystem(folder)
        entries = [
            {
                "path": f"{folder}/{entry.base_name}",
                "is_folder": entry.type == fs.FileType.Directory,
                "length": entry.size or 0,
                "modified_ms": (entry.mtime_ns or 0) // 1_000_000,
            }
            for entry in filesystem.get_file_info(fs.FileSelector(resolved_path))
        ]
        yield from pa.Table.from_pylist(entries).to_batches(_ROWS_PER_BATCH)


def _with_content(files_df: DataFrame) -> DataFrame:
    """Replace each upload's ``path`` with its ``content``. Missing or inaccessible files are treated as empty."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                try:
                    with open_file(path) as file:
                        content = file.read()
                except (FileNotFoundError, PermissionError):
                    content = b""
                yield batch.slice(row_index, 1).drop_columns("path").append_column(
                    "content", pa.array([content])
                )

    return files_df.select(*UPLOAD_METADATA_FIELDS, "path").mapInArrow(
        read_partition, to_ddl(INPUT_SCHEMAS["workbooks"])
    )


def read_folder(
    spark: SparkSession, folder: str, layout: str | None = None
) -> DataFrame:
    """Recursively read every .xlsx file under ``folder`` as an upload.

    Unless ``layout`` is given, it is inferred from the last layout name in each path, as in
    ``east_timesheets/NJ1 2024-01-08.xlsx``. ``week_start`` is the last date in the path, and ``received_at`` is
    the file's modification time. ``upload_id`` is stable as long as the file is unchanged.

    Directories are listed breadth-first on the executors. Spark's built-in file source skips empty files and
    names starting with ``_`` or ``.``, which would leave those sites unbilled.
    """
    num_partitions = get_cpu_partition_count(spark)
    listing_dfs = []
    folders_df = spark.sql(f"SELECT {text(to_absolute_path(spark, folder))} AS path")
    while not folders_df.isEmpty():
        paths_df = folders_df.repartition(num_partitions, "path").select("path")
        schema = "path string, is_folder boolean, length bigint, modified_ms bigint"
        listing_dfs.append(materialize(paths_df.mapInArrow(_list_folders, schema)))
        folders_df = listing_dfs[-1].filter("is_folder")
    inferred_layout_expr = f"regexp_extract(path, '.*({'|'.join(SHEET_LAYOUTS)})')"
    return _with_content(
        union_all(listing_dfs)
        .filter("NOT is_folder AND endswith(lower(path), '.xlsx')")
        .repartition(num_partitions, "path")
        .selectExpr(
            "xxhash64(path, modified_ms, length) AS upload_id",
            "path AS file_name",
            f"{inferred_layout_expr if layout is None else text(layout)} AS layout",
            "try_cast(regexp_extract(path, '.*([0-9]{4}-[0-9]{2}-[0-9]{2})') AS date) AS week_start",
            "TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, modified_ms * 0.001) AS received_at",
            "path",
        )
    )


def read_files(spark: SparkSession, paths_by_layout: Mapping[str, str]) -> DataFrame:
    """Read one arbitrarily named file per layout, as uploads from a single folder with a placeholder week."""
    values_sql = ", ".join(
        f"({upload_id}L, {text(layout)}, {text(to_absolute_path(spark, path))})"
        for upload_id, (layout, path) in enumerate(paths_by_layout.items(), 1)
    )
    return _with_content(
        spark.sql(f"VALUES {values_sql} AS files(upload_id, layout, path)").selectExpr(
            "*",
            "concat(layout, ': ', substring_index(path, '/', -1)) AS file_name",
            "DATE'1970-01-01' AS week_start",
            "TIMESTAMP_NTZ'1970-01-01' AS received_at",
        )
    )


def _cell_keys(
    column_numbers: Collection[int],
    headers: Mapping[int, str],
    first_column_by_header: Mapping[str, int],
) -> dict[int, str]:
    """Map each column to a unique key: its header for the first occurrence, otherwise ``Column <number>``."""
    keys = {}
    for column in sorted(column_numbers):
        fallback_key = f"Column {column}"
        while fallback_key in first_column_by_header:
            fallback_key += "'"
        keys[column] = (
            headers[column]
            if first_column_by_header.get(headers.get(column)) == column
            else fallback_key
        )
    return keys


def unpack_sheets(
    uploads_df: DataFrame, selected_layouts: Collection[str]
) -> DataFrame:
    """Repartition uploads by ``upload_id`` and parse the first sheet of each on the executors.

    Every upload produces one summary row with a null ``sheet_row``. Its ``headers`` are in column order, each with
    its ``key`` in the ``cells`` map; ``headers`` and ``data_rows`` are null if the file is corrupt. Uploads in
    ``selected_layouts`` also produce their data rows, each with a ``cells`` map in column order.
    """
    read_first_sheet = xlsx.read_first_sheet
    cell_type = pa.struct([("text", pa.string()), ("kind", pa.string())])
    header_type = pa.struct([("header", pa.string()), ("key", pa.string())])
    added_fields = {
        "sheet_row": ("int", pa.int32()),
        "cells": (CELL_MAP_TYPE, pa.map_(pa.string(), cell_type)),
        "headers": ("array<struct<header:string,key:string>>", pa.list_(header_type)),
        "data_rows": ("bigint", pa.int64()),
    }

    def parse_workbook(content: bytes, include_rows: bool) -> Iterator[tuple]:
        headers, first_column_by_header, header_keys, row_count = {}, {}, {}, 0
        try:
            for row_number, cells in read_first_sheet(content):
                if row_number == 1:
                    headers = {
                        column: header for column, (header, _) in sorted(cells.items())
                    }
                    first_column_by_header = {
                        header: column for column, header in reversed(headers.items())
                    }
                    header_keys = _cell_keys(headers, headers, first_column_by_header)
                    continue
                row_count += 1
                if include_rows:
                    row_keys = (
                        header_keys
                        if cells.keys() <= header_keys.keys()
                        else _cell_keys(
                            headers | cells, headers, first_column_by_header
                        )
                    )
                    yield row_number, [
                        (key, cells.get(column)) for column, key in row_keys.items()
                    ], None, None
        except MemoryError:
            raise
        except Exception:
            # Each decoder raises its own exception types, and one corrupt file must not block the others.
            yield None, None, None, None
        else:
            yield None, None, [
                (headers[column], key) for column, key in header_keys.items()
            ], row_count

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (upload_index, *row)
                for upload_index, (content, layout) in enumerate(
                    zip(batch["content"], batch["layout"], strict=True)
                )
                for row in parse_workbook(
                    content.as_py() or b"", layout.as_py() in selected_layouts
                )
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                upload_indices, *parsed_columns = zip(*chunk, strict=True)
                output_batch = batch.drop_columns("content").take(
                    pa.array(upload_indices)
                )
                for (name, (_, arrow_type)), values in zip(
                    added_fields.items(), parsed_columns, strict=True
                ):
                    output_batch = output_batch.append_column(
                        name, pa.array(values, arrow_type)
                    )
                yield output_batch

    schema = to_ddl(
        {
            **UPLOAD_METADATA_FIELDS,
            **{name: data_type for name, (data_type, _) in added_fields.items()},
        }
    )
    partitioned_df = uploads_df.selectExpr(
        *UPLOAD_METADATA_FIELDS, "content"
    ).repartition(get_cpu_partition_count(uploads_df.sparkSession), "upload_id")
    return partitioned_df.mapInArrow(parse_partition, schema)
