"""Test the skew-resistant operators against naive reference implementations."""

import random
import re
from functools import cache
from itertools import product

import pytest

from shiftbill.functions.sql import over
from shiftbill.operators.components import connected_components
from shiftbill.operators.ordered import (
    number_by_position,
    number_within_groups,
    aggregate_preceding_rows,
)
from shiftbill.operators.similar import find_fuzzy_pairs, find_similar_keys
from shiftbill.plans.rates.names import unmatched_name_suggestions
from tests.support.tables import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which one hot key holds two thirds of the rows and spans many range partitions."""
    configure({"spark.sql.shuffle.partitions": "13"})
    return spark.range(0, 3000, numPartitions=3).selectExpr(
        "id - 1000 AS id",
        "if(id % 3 > 0, 5, nullif(id % 11, 0)) AS key",
        "nullif(pmod(hash(id), 500), 7) AS value",
        "date_add(DATE'2024-01-01', 7 * int(coalesce(key, 0))) AS week_start",
    )


def test_number_within_groups_matches_row_number(skewed):
    expected_df = skewed.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY week_start ORDER BY value NULLS LAST, id)",
    )
    assert_same_rows(
        number_within_groups(skewed, "week_start", ["value", "id"], "place").select(
            "id", "place"
        ),
        expected_df,
    )


def test_number_by_position_matches_row_number(skewed):
    expected_df = skewed.filter("key IS NOT NULL").selectExpr(
        "id", "row_number() OVER (PARTITION BY key ORDER BY id)"
    )
    assert_same_rows(
        number_by_position(skewed, ["key"], "id", "place", block_size=64).select(
            "id", "place"
        ),
        expected_df,
    )


@pytest.mark.parametrize(("aggregate", "of_nothing"), [("sum", 0), ("max", "NULL")])
def test_aggregate_preceding_rows_matches_window_aggregate(
    skewed, aggregate, of_nothing
):
    window = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = skewed.selectExpr(
        "id", f"coalesce({aggregate}(value) {window}, {of_nothing})"
    )
    assert_same_rows(
        aggregate_preceding_rows(
            skewed, ["key"], ["id"], aggregate, "value", "run"
        ).select("id", "run"),
        expected_df,
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:200]
    star = nodes[200:500]
    other_nodes = nodes[500:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
    ]
    edges += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(120)]

    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b"),
        expected,
    )


@cache
def within(left, right, edits):
    """Return whether the Levenshtein distance between two strings is at most `edits`."""
    if abs(len(left) - len(right)) > edits:
        return False
    first_mismatch = next(
        (pos for pos, (a, b) in enumerate(zip(left, right, strict=False)) if a != b),
        None,
    )
    if first_mismatch is None:
        return True
    suffix_pairs = (
        (left[first_mismatch + skip_left :], right[first_mismatch + skip_right :])
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )
    return edits > 0 and any(within(*pair, edits - 1) for pair in suffix_pairs)


def brute_force_nearest(key, candidate_keys, top_k):
    matches = sorted(
        (min(d for d in range(3) if within(key, candidate, d)), candidate)
        for candidate in candidate_keys
        if within(key, candidate, 2)
    )
    return [
        (candidate, distance, rank)
        for rank, (distance, candidate) in enumerate(matches[:top_k], 1)
    ]


@pytest.mark.parametrize("best", [3, None])
def test_find_similar_keys_matches_brute_force(spark, best):
    rng = random.Random(5)

    def apply_random_edits(key, edits):
        for _ in range(edits):
            pos = rng.choice(
                [0, len(key), rng.randrange(len(key) + 1), rng.randrange(len(key) + 1)]
            )
            key = (
                key[:pos]
                + rng.choice(["", "a", "é", "\U0001f477"])
                + key[pos + rng.randrange(2) :]
            )
        return key

    dense_keys = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab\U0001f477", repeat=length)
    ]
    stems = [
        "".join(rng.choices("abc", k=length))
        for length in (*range(20, 30), 47, 48, 49, 150)
    ]
    candidate_keys = {
        *dense_keys[::2],
        *(
            apply_random_edits(stem, rng.randrange(3))
            for stem in stems
            for _ in range(6)
        ),
    }
    query_keys = {
        *dense_keys[1::2],
        *(
            apply_random_edits(stem, rng.randrange(4))
            for stem in stems
            for _ in range(6)
        ),
    }

    matches_df = find_similar_keys(
        spark.createDataFrame(
            [("here", key) for key in query_keys], "site string, name_key string"
        ),
        spark.createDataFrame(
            [*(("here", key) for key in candidate_keys), ("there", "b")],
            "site string, candidate_key string",
        ),
        ["site"],
        best,
    )
    assert_same_rows(
        matches_df,
        [
            ("here", key, *match)
            for key in query_keys
            for match in brute_force_nearest(key, candidate_keys, best)
        ],
    )


@pytest.mark.parametrize("stem", ["a", "abcdefghijklmnopqrstuvwxyz"])
def test_dense_candidates_are_pruned_before_fuzzy_join(spark, stem):
    def keep_top_three(index_df, partition_cols):
        return index_df.selectExpr(
            "*", f"row_number() {over(partition_cols, 'candidate_key')} AS place"
        ).filter("place <= 3")

    candidate_keys, query_keys = (
        [stem + chr(base + i) + chr(base + 500 + i) for i in range(200)]
        for base in (0x4E00, 0x6000)
    )
    query_keys[0] = candidate_keys[150][:-1] + "x"
    dfs = [
        spark.createDataFrame(
            [("here", key) for key in keys], f"site string, {key_col} string"
        )
        for key_col, keys in (
            ("name_key", query_keys),
            ("candidate_key", candidate_keys),
        )
    ]
    assert find_fuzzy_pairs(*dfs, ["site"], keep_top_three).count() == 3 * 200 + 1
    matches_df = find_similar_keys(
        dfs[0].filter(dfs[0].name_key.isin(query_keys[:5])), dfs[1], ["site"], 3
    )
    assert_same_rows(
        matches_df,
        [
            ("here", key, *match)
            for key in query_keys[:5]
            for match in brute_force_nearest(key, candidate_keys, 3)
        ],
    )


def test_signature_lookup_does_not_shuffle_source_columns(spark, capsys):
    query_df = spark.createDataFrame(
        [("here", "marta")], "site string, name_key string"
    )
    rows = [
        ("here", "martha", "a"),
        ("here", "martha", "b"),
        (None, "martha", "c"),
        ("here", "bo", "d"),
    ]
    candidates_df = spark.createDataFrame(
        rows, "site string, candidate_key string, note string"
    )
    pairs_df = find_fuzzy_pairs(
        query_df, candidates_df, ["site"], lambda index_df, partition_cols: index_df
    )
    pairs_df.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput .*?: (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    lookup_inputs = [
        columns
        for columns, partitioning in exchanges
        if re.match(r"hashpartitioning\(_signature#\w+, \d+\)", partitioning)
    ]
    assert lookup_inputs and not any(
        re.search("note|candidate_key|site", columns) for columns in lookup_inputs
    )
    assert_same_rows(pairs_df.select("note", "distance"), [("a", 1), ("b", 1)])
