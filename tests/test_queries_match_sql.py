"""Check each query's results against its DuckDB reference SQL, where available."""

from __future__ import annotations

import importlib
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from millwatch.plans import get_named_queries
from tests.build import tiny_limits
from tests.compare import assert_matches_sql

# These columns contain wall-clock timestamps and are covered by the detector tests instead.
CLOCK_COLUMNS = ("processed_at", "alert_json")


def get_reference_sql(query) -> str | None:
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES = {
    name: (query, get_reference_sql(query))
    for name, query in get_named_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["capture_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected comparisons concurrently on one dataset. The edge-case dataset uses large-input code paths."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name: str) -> None:
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, data_dir).drop(*CLOCK_COLUMNS), sql, data_dir)

    with (
        tiny_limits() if request.param == "awkward_dir" else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, name) for name in QUERIES if name in selected
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
