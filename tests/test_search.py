"""Tests for search argument validation and pagination, including deep pages with many tied timestamps."""

import pytest

from roadrisk.dataset import Dataset
from roadrisk.search import batch, single
from roadrisk.search.single import Search, page
from roadrisk.sources.scratch import checkpoint
from tests.support import assert_same_rows, collect_rows, run_reference_sql


@pytest.fixture(scope="module")
def accidents(spark, awkward):
    return checkpoint(Dataset(spark, awkward, with_ids=True).accidents)


@pytest.mark.parametrize(
    "arguments",
    [
        {"month": 0},
        {"month": 13},
        {"hour": -1},
        {"hour": 24},
        {"severity": "a1"},
        {"hour": "1"},
    ],
)
def test_invalid_search_criteria_are_rejected(arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        Search(**arguments)


@pytest.mark.parametrize("arguments", [{"limit": 0}, {"limit": 1001}, {"offset": -1}])
def test_out_of_range_limit_or_offset_is_rejected(accidents, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        page(accidents, Search(), **arguments)


def test_shallow_and_deep_pages_have_no_gaps_or_overlaps(
    accidents, awkward, monkeypatch
):
    def time_sort_key(row):
        return [
            (row[name] is not None, row[name])
            for name in ("date", "hour", "minute", "accident_id")
        ]

    monkeypatch.setattr(single, "SHALLOW_PAGE_END", 600)
    matches = sorted(
        (
            row
            for row in run_reference_sql(awkward, "searchable_accidents")
            if row["severity"] == "A2"
        ),
        key=time_sort_key,
    )
    pages = [
        page(accidents, Search(severity="A2"), 300, offset)
        for offset in range(0, len(matches), 300)
    ]
    assert len(pages) > 2 and {result.total for result in pages} == {len(matches)}
    expected = [
        {**row, "match_no": match_no} for match_no, row in enumerate(matches, 1)
    ]
    assert_same_rows(
        [row for result in pages for row in collect_rows(result.items)],
        expected,
        ordered=True,
    )


@pytest.mark.parametrize("offset", [1500, 10**12])
def test_page_past_the_end_still_returns_total_limit_and_offset(accidents, offset):
    result = page(accidents, Search(hour=0), limit=5, offset=offset)
    assert result[:3] == (accidents.where("hour = 0").count(), 5, offset)
    assert result.items.collect() == []


def test_splitting_skewed_dates_does_not_change_results(spark, accidents, awkward):
    result_df = batch.run_search_requests(
        accidents, Dataset(spark, awkward).source("search_requests"), sortable=1
    )
    assert_same_rows(
        collect_rows(result_df), run_reference_sql(awkward, "answer_search_requests")
    )
