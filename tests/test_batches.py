"""Tests for append and keyed tables that are updated incrementally in batches."""

import pytest

from shiftbill.schemas import to_ddl
from shiftbill.sources import batches
from shiftbill.sources.batches import AppendTable, KeyedTable

SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def rows(spark):
    return lambda data: spark.createDataFrame(list(data.items()), to_ddl(SCHEMA))


def test_append_table_reads_each_batch_once_and_ignores_incomplete_batches(
    spark, rows, tmp_path
):
    table = AppendTable(spark, str(tmp_path / "with space"), SCHEMA)
    assert table.read().collect() == []

    table.append(rows({"a": 1}))
    table.append(rows({"b": 1}), batch=1)
    table.append(rows({"b": 2}), batch=1)
    with pytest.raises(Exception, match="halfway"):
        table.append(
            rows({"c": 1}).selectExpr("key", "int(raise_error('halfway')) AS value")
        )
    table.append(rows({"d": 1}))
    next((tmp_path / "with space").glob("batch=2/*/_SUCCESS")).unlink()

    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
    assert table.next_batch() == 2


def test_keyed_table_supports_time_travel_and_reads_from_latest_snapshot(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    states = [
        {"a": 1, "b": 1, None: 1},
        {"a": 1, "b": None, None: 2},
        {"a": 1, "c": 3},
        {"a": 1, "b": 4},
    ]
    for state in states:
        table.merge(table.read(), rows(state))

    assert [
        dict(table.read(before=batch + 1).collect()) for batch in range(4)
    ] == states
    assert table.changes.read().filter("key = 'a'").count() == 1
    assert not [
        file
        for file in table.read().inputFiles()
        if "batch=0" in file or "batch=1" in file
    ]


def test_keyed_table_lists_only_batches_since_latest_snapshot(
    spark, rows, tmp_path, monkeypatch
):
    for batch_dir in (
        "snapshots/batch=500",
        *(f"changes/batch={batch}" for batch in range(503)),
    ):
        (tmp_path / batch_dir / "attempt=1").mkdir(parents=True)
        (tmp_path / batch_dir / "attempt=1" / "_SUCCESS").touch()
    listed_paths, original_glob = [], batches.glob
    monkeypatch.setattr(
        batches,
        "glob",
        lambda *args: listed_paths.extend(original_glob(*args)) or original_glob(*args),
    )

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().collect() == []
    assert len(listed_paths) < 25 and table.next_batch() == 503
    with pytest.raises(ValueError, match="gap"):
        table.upsert(rows({"a": 1}), batch=504)
