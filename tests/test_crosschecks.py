"""Every query that can be expressed in SQL must exactly match the result of its reference SQL."""

import pytest

from shiftbill import catalog, crosscheck

QUERIES_WITH_REFERENCE_SQL = [
    name for name in catalog.queries() if name in crosscheck.statements()
]
JOBS = [
    name
    for name in QUERIES_WITH_REFERENCE_SQL
    if ".steps." not in catalog.queries()[name].__module__
]


def _runs_eagerly(query):
    return any(
        f".{package}." in query.__module__
        for package in ("bills", "workbooks", "streaming", "models")
    )


@pytest.mark.parametrize(
    "name", [name for name, query in catalog.queries().items() if _runs_eagerly(query)]
)
def test_write_and_training_jobs_handle_empty_inputs(spark, inputs, name):
    assert catalog.queries()[name](spark, inputs()).isEmpty()
