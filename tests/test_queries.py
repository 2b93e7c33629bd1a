"""Check each built-in query against its SQL definition on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoptrail.queries.catalog import discover_queries
from shoptrail.queries.definitions import load_definition, has_definition
from tests.support import assert_matches_sql, rows
from tests.watching import watched

QUERIES = discover_queries()
FOLDERS = ("sample_dir", "awkward_dir", "idle_dir")
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
# The output column names and types that consumers of each query depend on.
COLUMNS = Path(__file__).with_name("result_columns.txt").read_text().splitlines()


def check(spark, name: str, data_dir: str) -> None:
    with watched(spark) as tracker:
        result = QUERIES[name](spark, data_dir)
    plans = tracker.plans() + result._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plans]
    expected_schema = [line for line in COLUMNS if line.startswith(f"{name}:")]
    assert expected_schema in (
        [],
        [f"{name}: {', '.join(map(' '.join, result.dtypes))}"],
    )
    if has_definition(name):
        assert_matches_sql(result, data_dir, load_definition(name))
    else:
        rows(result)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected checks, run concurrently because query planning dominates."""
    tests = (item for item in request.session.items if "outcomes" in item.fixturenames)
    selected_cases = (test.callspec.params for test in tests)
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                check, spark, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_tracker_captures_write_plans(spark, awkward_dir):
    for name in ("top_categories_job", "stream_gap_sessions"):
        with watched(spark) as tracker:
            QUERIES[name](spark, awkward_dir)
        assert "WriteFiles" in tracker.plans() and "HashAggregate" in tracker.plans()
