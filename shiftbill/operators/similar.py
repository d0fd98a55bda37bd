"""Exact edit-distance similarity join (distance <= 2) that avoids a cross join.

Two keys within two edits become equal after deleting at most two characters from each, so short keys are matched
with an equi-join on their deletion variants. A key of n characters has about n^2/2 variants, so long keys are
split into a fixed number of segments instead: two edits affect at most two segments, and the remaining ones must
appear in the other key at nearly the same offset. In both cases, every candidate pair is verified.

In dense data, many candidate keys differ only at the same two positions. They all match through the same edits,
so a caller that needs only the top matches can prune them before pairs are generated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shiftbill.frames import join_summary, materialize, union_all
from shiftbill.functions.sql import columns, alias_exprs, over
from shiftbill.session import get_cpu_partition_count

MAX_DISTANCE = 2
_NUM_SEGMENTS = 24
_SMALL_BLOCK_MAX_KEYS = 8

# Takes candidate rows and expressions that group keys differing at the same positions; returns the rows to keep.
CandidateFilter = Callable[[DataFrame, Sequence[str]], DataFrame]


def _deletion_variant_expr(key_col: str) -> str:
    """Build SQL that deletes the characters at ``_first`` and ``_second``; positions past the end are ignored."""
    middle = f"substr({key_col}, _first + 1, _second - _first - 1)"
    return (
        f"concat(left({key_col}, _first - 1), {middle}, substr({key_col}, _second + 1))"
    )


def _deletion_signatures(
    keys: DataFrame, key_col: str, scope: Sequence[str]
) -> DataFrame:
    """Hash every variant of each key with up to two characters deleted, together with the scope columns."""
    return (
        keys.withColumns(columns(_first=f"explode(sequence(1, length({key_col}) + 1))"))
        .withColumns(
            columns(
                _second=f"explode(sequence(_first + 1, greatest(_first, length({key_col})) + 1))"
            )
        )
        .withColumns(
            columns(
                _signature=f"xxhash64({', '.join([*scope, _deletion_variant_expr(key_col)])})"
            )
        )
    )


def _segment_signatures(keys: DataFrame, key_col: str) -> DataFrame:
    """Hash each key with every pair of segments omitted, using the segment boundaries for ``_length`` characters.

    The text between the two segments is read at an offset of ``_shift`` characters. ``_left_out`` holds the text
    of the omitted segments.
    """

    def offset(segment: str) -> str:
        return f"cast(({segment}) * cast(_length AS bigint) DIV {_NUM_SEGMENTS} AS int)"

    signature = f"""xxhash64(
        _length, _first, _second,
        left({key_col}, {offset("_first")}),
        substr({key_col}, {offset("_first + 1")} + _shift + 1, {offset("_second")} - {offset("_first + 1")}),
        right({key_col}, _length - {offset("_second + 1")}))"""
    first_length = f"{offset('_first + 1')} - {offset('_first')} + _shift"
    second_length = f"{offset('_second + 1')} - {offset('_second')} + length({key_col}) - _length - _shift"
    omitted_text = f"""concat(
        substr({key_col}, {offset("_first")} + 1, {first_length}),
        substr({key_col}, {offset("_second")} + _shift + 1, {second_length}))"""
    return (
        keys.withColumns(columns(_first=f"explode(sequence(0, {_NUM_SEGMENTS - 2}))"))
        .withColumns(
            columns(_second=f"explode(sequence(_first + 1, {_NUM_SEGMENTS - 1}))")
        )
        .withColumns(columns(_signature=signature, _left_out=omitted_text))
    )


def _join_on_signature(
    index: DataFrame, probes: DataFrame, scope: Sequence[str], how: str = "inner"
) -> DataFrame:
    # Spark estimates an exploded table's size from its input, so without the hint it might broadcast a large one.
    return index.join(
        probes.selectExpr("_signature", *scope, "name_key").hint("merge"),
        ["_signature", *scope],
        how,
    )


def _find_matching_signatures(
    candidates: DataFrame, key_col: str, probes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the deletion signatures of ``candidates`` that also occur in ``probes``.

    Matches are rare, so the lookup uses only hashes, once per distinct key. Full rows are joined back for matches.
    """
    candidates = candidates.withColumns(
        columns(_key_hash=f"xxhash64({', '.join([*scope, key_col])})")
    )
    keys = (
        candidates.select("_key_hash", *scope, key_col)
        .repartition(get_cpu_partition_count(candidates.sparkSession), "_key_hash")
        .distinct()
    )
    matched_signatures = (
        _deletion_signatures(keys, key_col, scope)
        .join(probes.select("_signature").hint("merge"), "_signature", "semi")
        .groupBy("_key_hash")
        .agg(*alias_exprs(_sought="collect_set(_signature)"))
    )
    matched_rows = join_summary(
        candidates, matched_signatures.hint("merge"), ["_key_hash"]
    )
    return (
        _deletion_signatures(matched_rows, key_col, scope)
        .filter("array_contains(_sought, _signature)")
        .drop("_sought")
    )


def _join_on_deletion_variants(
    queries: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    prune: CandidateFilter,
    query_col: str,
    candidate_col: str,
) -> DataFrame:
    probes = _deletion_signatures(queries, query_col, scope)
    group_exprs = (
        "_signature",
        *scope,
        _deletion_variant_expr(candidate_col),
        f"length({candidate_col})",
        "_first",
        "_second",
    )
    # Pruning and the join share this single shuffle.
    index = _find_matching_signatures(
        candidates, candidate_col, probes, scope
    ).repartition("_signature", *scope)
    return _join_on_signature(prune(index, group_exprs), probes, scope)


def _find_short_key_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    prune: CandidateFilter,
) -> DataFrame:
    queries = queries.filter(f"length(name_key) <= {_NUM_SEGMENTS + MAX_DISTANCE}")
    candidates = candidates.filter(f"length(candidate_key) <= {_NUM_SEGMENTS}")
    return _join_on_deletion_variants(
        queries, candidates, scope, prune, "name_key", "candidate_key"
    )


def _find_long_key_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    prune: CandidateFilter,
) -> list[DataFrame]:
    """Pair long keys by segment signature. In large blocks, match and prune the omitted segments like short keys."""
    # Each of the two edits changes its segment's length by -1, 0 or +1.
    alignments = (
        queries.filter(f"length(name_key) > {_NUM_SEGMENTS - MAX_DISTANCE}")
        .withColumns(columns(_shift="explode(array(-1, 0, 1))"))
        .withColumns(columns(_second_shift="explode(array(-1, 0, 1))"))
        .withColumns(columns(_length="length(name_key) - _shift - _second_shift"))
        .filter(f"_length > {_NUM_SEGMENTS}")
    )
    long_candidates = candidates.withColumns(
        columns(_length="length(candidate_key)", _shift="0")
    ).filter(f"_length > {_NUM_SEGMENTS}")
    probes = _segment_signatures(alignments, "name_key")
    index = _segment_signatures(long_candidates, "candidate_key")
    matched = materialize(
        _join_on_signature(
            index.select("_signature", "_left_out", *candidates.columns),
            probes,
            scope,
            "semi",
        )
    )
    large_blocks = (
        matched.groupBy("_signature").count().filter(f"count > {_SMALL_BLOCK_MAX_KEYS}")
    )
    if large_blocks.isEmpty():
        return [_join_on_signature(matched, probes, scope)]
    large_block_dfs = (
        join_summary(df, large_blocks, ["_signature"], "semi").withColumnRenamed(
            "_signature", "_rest"
        )
        for df in (probes, matched)
    )
    return [
        _join_on_signature(
            join_summary(matched, large_blocks, ["_signature"], "anti"), probes, scope
        ),
        _join_on_deletion_variants(
            *large_block_dfs, [*scope, "_rest"], prune, "_left_out", "_left_out"
        ),
    ]


def find_fuzzy_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    prune: CandidateFilter,
) -> DataFrame:
    """Pair each query ``name_key`` with the ``candidates`` rows within a ``distance`` of 2 that ``prune`` keeps.

    Pruning is applied separately to each variant through which a row matches; the row is returned if any is kept.
    """
    num_partitions = get_cpu_partition_count(queries.sparkSession)
    queries = (
        queries.selectExpr(*scope, "name_key")
        .distinct()
        .repartition(num_partitions, "name_key")
    )
    candidates = candidates.distinct().repartition(num_partitions, "candidate_key")
    pair_dfs = [
        _find_short_key_pairs(queries, candidates, scope, prune),
        *_find_long_key_pairs(queries, candidates, scope, prune),
    ]
    return (
        union_all(pairs.select("name_key", *candidates.columns) for pairs in pair_dfs)
        .distinct()
        .withColumns(
            columns(distance=f"levenshtein(name_key, candidate_key, {MAX_DISTANCE})")
        )
        .filter("distance >= 0")
    )


def find_similar_keys(
    queries: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    top_k: int | None = None,
) -> DataFrame:
    """Pair each query key with the candidate keys in the same scope that are at most two edits away.

    Args:
        queries: The ``scope`` columns and ``name_key``.
        candidates: The ``scope`` columns and ``candidate_key``.
        scope: Columns that must match exactly; nulls never match.
        top_k: Maximum number of candidates per key, ranked by distance and then by code point order.

    Returns:
        The ``scope`` columns, ``name_key``, ``candidate_key``, ``distance`` and ``candidate_no``.
    """

    def keep_top_k(
        df: DataFrame, partition_by: Sequence[str], order_by: str = "candidate_key"
    ) -> DataFrame:
        ranked = df.withColumns(
            columns(candidate_no=f"row_number() {over(partition_by, order_by)}")
        )
        return ranked if top_k is None else ranked.filter(f"candidate_no <= {top_k:d}")

    # Pruning is safe: a key outside its group's ``top_k`` can qualify only with fewer edits, via another variant.
    pairs = find_fuzzy_pairs(
        queries, candidates.select(*scope, "candidate_key"), scope, keep_top_k
    )
    return keep_top_k(
        pairs.select(*scope, "name_key", "candidate_key", "distance"),
        [*scope, "name_key"],
        "distance, candidate_key",
    )
