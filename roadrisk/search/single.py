"""Filtering and pagination for a single search request."""

from dataclasses import asdict, astuple, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadrisk.functions.classes import is_one_of
from roadrisk.search import rules
from roadrisk.search.batch import run_search_requests
from roadrisk.sources.literals import create_literal_df
from roadrisk.sources.scratch import ObservedCheckpoint, measure

RESULT_COLUMNS = (
    "accident_id",
    "date",
    "hour",
    "minute",
    "district",
    "location",
    "severity",
    "deaths_24h",
    "deaths_2_30d",
    "injuries",
    "weather_code",
    "cause_code",
    "first_vehicle_code",
    "lon",
    "lat",
)

# Maximum offset + limit served by a top-k query, in which every task sends its local top k rows to a single task.
SHALLOW_PAGE_END = 2_000

_REQUEST_SCHEMA = "request_id int, month int, district string, severity string, hour int, page_limit int, page_offset bigint"


@dataclass(frozen=True)
class Search:
    """Exact-match filters on accidents. None disables a filter; hour 0 is a valid filter value."""

    month: int | None = None
    district: str | None = None
    severity: str | None = None
    hour: int | None = None

    def __post_init__(self):
        rules.validate_arguments(**asdict(self))

    def apply(self, accidents: DataFrame) -> DataFrame:
        for name, value in asdict(self).items():
            if value is not None:
                accidents = accidents.where(is_one_of(name, [value], accidents.columns))
        return accidents


class Page(NamedTuple):
    """One page of ``items``. ``total`` counts all matches, even when the page is empty."""

    total: int
    limit: int
    offset: int
    items: DataFrame


def find_accidents(accidents: DataFrame, criteria: Search) -> DataFrame:
    """Return all accidents that match ``criteria``."""
    return criteria.apply(accidents).selectExpr(*RESULT_COLUMNS)


def page(
    accidents: DataFrame,
    criteria: Search,
    limit: int = rules.DEFAULT_LIMIT,
    offset: int = 0,
    without_ids: DataFrame | None = None,
) -> Page:
    """Return up to ``limit`` matches after the first ``offset`` in chronological order, each with its ``match_no``.

    If IDs are expensive to derive, pass the same accidents ``without_ids`` to compute the total count more cheaply.
    """
    rules.validate_arguments(page_limit=limit, page_offset=offset)
    matches = find_accidents(accidents, criteria)
    if offset + limit <= SHALLOW_PAGE_END:
        items = _get_shallow_page(matches, limit, offset)
    else:
        match_numbers = _get_deep_page_match_numbers(accidents, criteria, limit, offset)
        items = matches.join(match_numbers.for_join(), "accident_id").orderBy(
            "match_no"
        )
    return Page(
        criteria.apply(accidents if without_ids is None else without_ids).count(),
        limit,
        offset,
        items,
    )


def _get_shallow_page(matches: DataFrame, limit: int, offset: int) -> DataFrame:
    return (
        matches.orderBy(*rules.TIME_ORDER)
        .limit(offset + limit)
        .selectExpr(
            "*",
            f"bigint(row_number() OVER (ORDER BY {', '.join(rules.TIME_ORDER)})) AS match_no",
        )
        .where(f"match_no > {offset:d}")
    )


def _get_deep_page_match_numbers(
    accidents: DataFrame, criteria: Search, limit: int, offset: int
) -> ObservedCheckpoint:
    request = create_literal_df(
        accidents.sparkSession,
        [(0, *astuple(criteria), limit, offset)],
        _REQUEST_SCHEMA,
    )
    return measure(
        run_search_requests(criteria.apply(accidents), request).select(
            "accident_id", "match_no"
        )
    )
