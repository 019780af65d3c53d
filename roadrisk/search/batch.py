"""Batch execution of paginated search requests.

Sorting each request's matches would send all accidents to a single task for an unfiltered request. Instead, matches are
counted per date to find which dates a page overlaps and how many matches precede them. Only those dates are rescanned.
If one is still too large, it is split further, by time of day and then by ID range, until each slice is small enough
to sort. The cost is therefore independent of the page offset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadrisk.operators.ranking import count_by
from roadrisk.search.rules import CRITERIA, DEFAULT_LIMIT, IS_VALID, TIME_ORDER
from roadrisk.sources.scratch import ObservedCheckpoint, measure

# Slice keys in sort order, coarsest first. IDs are unique, so a slice at the last level has at most 2^16 accidents.
_SLICE_KEY_LEVELS = (["hour", "minute"], ["wide_id_range"], ["id_range"])
_ID_RANGE_EXPRS = (
    "shiftright(accident_id, 32) AS wide_id_range",
    "shiftright(accident_id, 16) AS id_range",
)
MAX_SORT_ROWS = 2**16

_CRITERIA_COLUMNS = [f"wanted_{name}" for name in CRITERIA]
_REQUEST_COLUMNS = ["request_id", *_CRITERIA_COLUMNS, "page_start", "page_end"]


def run_search_requests(
    accidents: DataFrame, requests: DataFrame, sortable: int = MAX_SORT_ROWS
) -> DataFrame:
    """Return one row per match on each request's page, with the request's ``total`` and the match's ``match_no``.

    An empty page or invalid request yields a single row with ``match_no`` 0. Invalid requests have a null ``total``.
    """
    flagged_requests = requests.selectExpr("*", f"{IS_VALID} AS is_valid")
    valid_requests = flagged_requests.where("is_valid").selectExpr(
        "request_id",
        *(f"{name} AS wanted_{name}" for name in CRITERIA),
        "coalesce(page_offset, 0L) AS page_start",
        f"coalesce(page_offset, 0L) + coalesce(page_limit, {DEFAULT_LIMIT}) AS page_end",
    )
    accidents = accidents.selectExpr(
        *dict.fromkeys([*CRITERIA, *TIME_ORDER]), *_ID_RANGE_EXPRS
    )

    slice_keys = ["date"]
    page_dates = _find_page_dates(accidents, valid_requests)
    slices = page_dates
    for child_keys in _SLICE_KEY_LEVELS:
        if (slices.figures["largest"] or 0) <= sortable:
            break
        counts = count_by(
            _find_matches_in_slices(accidents, slices, slice_keys),
            *_REQUEST_COLUMNS,
            "skipped",
            *slice_keys,
            *child_keys,
            into="matches",
        )
        slices = measure(
            _with_slice_offsets(counts, slice_keys, child_keys).where("on_page"),
            largest="max(matches)",
        )
        slice_keys = [*slice_keys, *child_keys]

    slice_window = f"PARTITION BY request_id, {', '.join(slice_keys)} ORDER BY {', '.join(TIME_ORDER)}"
    page_items = (
        _find_matches_in_slices(accidents, slices, slice_keys)
        .selectExpr("*", f"skipped + row_number() OVER ({slice_window}) AS match_no")
        .where("match_no > page_start AND match_no <= page_end")
        .select("request_id", "match_no", "accident_id")
    )
    return (
        flagged_requests.join(
            page_dates.rows.where("skipped = 0").select("request_id", "total"),
            "request_id",
            "left",
        )
        .join(page_items, "request_id", "left")
        .selectExpr(
            "request_id",
            "is_valid",
            "IF(is_valid, coalesce(total, 0), NULL) AS total",
            "coalesce(match_no, 0) AS match_no",
            "accident_id",
        )
    )


def _find_page_dates(accidents: DataFrame, requests: DataFrame) -> ObservedCheckpoint:
    """Find the dates each page overlaps, plus each request's first date so that an empty page still has a total.

    To allow an equi-join on optional criteria, the daily counts are replicated for each combination of criteria used by
    the requests (at most 16), with the unused criteria set to null.
    """
    criteria_mask_expr = " + ".join(
        f"IF(wanted_{name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(CRITERIA)
    )
    requests_with_mask = requests.selectExpr("*", f"{criteria_mask_expr} AS shape")
    replicated_counts = (
        count_by(accidents, *CRITERIA, "date", into="matches")
        .withColumn(
            "shapes", requests_with_mask.selectExpr("collect_set(shape)").scalar()
        )
        .selectExpr("*", "explode(shapes) AS offered_shape")
    )
    join_conditions = (
        f"wanted_{name} <=> IF(bit_get(offered_shape, {bit}) = 1, {name}, NULL)"
        for bit, name in enumerate(CRITERIA)
    )
    daily_counts = (
        replicated_counts.join(
            requests_with_mask,
            expr(" AND ".join(["shape = offered_shape", *join_conditions])),
        )
        .groupBy(*_REQUEST_COLUMNS, "date")
        .agg(expr("sum(matches) AS matches"))
        .selectExpr(
            "*", "0L AS skipped", "sum(matches) OVER (PARTITION BY request_id) AS total"
        )
    )
    return measure(
        _with_slice_offsets(daily_counts, [], ["date"]).where("on_page OR skipped = 0"),
        largest="max(IF(on_page, matches, 0))",
    )


def _with_slice_offsets(
    counts: DataFrame, parent_keys: Sequence[str], child_keys: Sequence[str]
) -> DataFrame:
    """Advance ``skipped`` from the parent slice's offset to each child's, and flag slices that overlap the page."""
    parent_window = f"PARTITION BY {', '.join(['request_id', *parent_keys])} ORDER BY {', '.join(child_keys)} ROWS UNBOUNDED PRECEDING"
    with_offsets = counts.withColumn(
        "skipped", expr(f"skipped + sum(matches) OVER ({parent_window}) - matches")
    )
    return with_offsets.selectExpr(
        "*", "skipped < page_end AND skipped + matches > page_start AS on_page"
    )


def _find_matches_in_slices(
    accidents: DataFrame, slices: ObservedCheckpoint, slice_keys: Sequence[str]
) -> DataFrame:
    """Return each request's matches within the slices that overlap its page."""
    page_slices = slices.rows.where("on_page").selectExpr(
        *_REQUEST_COLUMNS, "skipped", *(f"{key} AS slice_{key}" for key in slice_keys)
    )
    join_conditions = [f"{key} <=> slice_{key}" for key in slice_keys]
    join_conditions += [
        f"(wanted_{name} IS NULL OR wanted_{name} = {name})" for name in CRITERIA
    ]
    return accidents.join(
        slices.for_join(page_slices), expr(" AND ".join(join_conditions))
    )
