"""Test that each query matches its reference SQL, where one exists."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from roadrisk.plain_sql import has_plain_sql
from tests.support import assert_same_rows, collect_rows, run_reference_sql

PACKAGES = (
    "dashboard",
    "models",
    "places",
    "plans",
    "quality",
    "register",
    "reports",
    "search",
    "streaming",
)
QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in vars(
        importlib.import_module(f"roadrisk.{package}.queries")
    ).items()
    if has_plain_sql(name)
}


def is_ordered(name: str) -> bool:
    has_sorted_output = name.endswith(
        ("_report", "_series", "_preview", "_page")
    ) or name.startswith(("top_", "hour_"))
    return has_sorted_output and not name.startswith("stream_")


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield a future of (actual, expected) rows per selected case. Cases run concurrently as planning time dominates."""

    def run_case(name: str, data_dir: str):
        return collect_rows(
            QUERIES[name](spark.newSession(), data_dir)
        ), run_reference_sql(data_dir, name)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_case, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name, tables):
    assert_same_rows(*outcomes[name, tables].result(), ordered=is_ordered(name))
