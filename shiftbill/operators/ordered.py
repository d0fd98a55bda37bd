"""Row numbers and running aggregates for groups that are too large for one task.

A plain window sends a whole group to one task, and a single week can hold a large share of a bill's rows. These
operators split the sort order into ranges, process each separately, and combine it with aggregates of earlier ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbill.frames import broadcast_if_small, materialize
from shiftbill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    columns,
    alias_exprs,
    over,
)

_COMBINE = {
    "sum": lambda prefix_agg, local_agg: f"coalesce({prefix_agg}, 0) + coalesce({local_agg}, 0)",
    "max": lambda prefix_agg, local_agg: f"greatest({prefix_agg}, {local_agg})",
}


def number_within_groups(
    df: DataFrame, group_column: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add 1-based row numbers within each non-null group, sorted by ``order_by`` ascending with nulls last.

    This takes one range shuffle. The result is materialised because the partition boundaries are sampled and
    must stay the same between counting the rows and numbering them.
    """
    sort_columns = [
        F.expr(expression).asc_nulls_last() for expression in (group_column, *order_by)
    ]
    partitioned = materialize(
        df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            columns(
                _slice="spark_partition_id()", _position="monotonically_increasing_id()"
            )
        )
    )
    preceding_count = f"coalesce(sum(_rows) {over([group_column], '_slice', PRECEDING_ROWS_FRAME)}, 0)"
    offsets = (
        partitioned.groupBy(group_column, "_slice")
        .agg(*alias_exprs(_rows="count(*)", _first="min(_position)"))
        .selectExpr(
            group_column, "_slice", f"{preceding_count} - _first + 1 AS _offset"
        )
    )
    # There is one offset per partition plus one per group. Dates have low cardinality, so broadcasting is safe for them.
    is_date_group = dict(df.dtypes)[group_column] == "date"
    return (
        partitioned.join(
            F.broadcast(offsets) if is_date_group else broadcast_if_small(offsets),
            [group_column, "_slice"],
            "left",
        )
        .withColumns(columns(**{output_column: "_position + _offset"}))
        .drop("_slice", "_position", "_offset")
    )


def number_by_position(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    output_column: str,
    block_size: int = 100_000,
) -> DataFrame:
    """Add 1-based row numbers per key, ordered by the unique integer ``position_column``. Null keys are dropped.

    Blocks of consecutive positions have a known maximum size, so no sampling or materialisation is needed.
    """
    block_keys = [*keys, "_block"]
    with_blocks = df.withColumns(columns(_block=f"{position_column} DIV {block_size}"))
    offsets = (
        with_blocks.groupBy(*block_keys)
        .agg(*alias_exprs(_rows="count(*)"))
        .selectExpr(
            *block_keys,
            f"coalesce(sum(_rows) {over(keys, '_block', PRECEDING_ROWS_FRAME)}, 0) AS _offset",
        )
    )
    return (
        with_blocks.join(offsets, block_keys)
        .withColumns(
            columns(
                **{
                    output_column: f"cast(_offset + row_number() {over(block_keys, position_column)} AS int)"
                }
            )
        )
        .drop("_block", "_offset")
    )


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    value_expr: str,
    output_column: str,
) -> DataFrame:
    """Add the ``sum`` or ``max`` of ``value_expr`` over each key's preceding rows; 0 or null respectively if none.

    The ``order_by`` columns must uniquely identify rows within a key. Null keys are grouped like any other value.
    """
    key_struct = f"struct({', '.join(keys)})"
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            columns(_slice="spark_partition_id()")
        )
    )
    # Only a partition's last key can continue into the next, so at most one row per partition is broadcast.
    prefix_aggs = (
        partitioned.groupBy("_slice", *keys)
        .agg(*alias_exprs(_value=f"{agg_func}({value_expr})"))
        .selectExpr(
            f"{key_struct} AS _key",
            f"lead(_slice) {over(keys, '_slice')} AS _next_slice",
            f"{agg_func}(_value) {over(keys, '_slice', CUMULATIVE_FRAME)} AS _carried",
        )
        .filter("_next_slice IS NOT NULL")
    )
    local_agg = f"{agg_func}({value_expr}) {over([*keys, '_slice'], ', '.join(order_by), PRECEDING_ROWS_FRAME)}"
    return (
        partitioned.withColumns(columns(_local=local_agg))
        .join(
            F.broadcast(prefix_aggs),
            F.expr(f"_slice = _next_slice AND {key_struct} = _key"),
            "left",
        )
        .withColumns(
            columns(**{output_column: _COMBINE[agg_func]("_carried", "_local")})
        )
        .drop("_slice", "_local", "_key", "_next_slice", "_carried")
    )
