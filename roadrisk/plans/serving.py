"""Serve a session of requests from the stored outputs of an analysis, without modifying them."""

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadrisk.dashboard import views
from roadrisk.plans import exports
from roadrisk.plans.analysis import Analysis
from roadrisk.reports.standard import summary_totals
from roadrisk.search.batch import run_search_requests
from roadrisk.search.single import RESULT_COLUMNS
from roadrisk.session import run_concurrently
from roadrisk.sources.scratch import measure

log = logging.getLogger(__name__)

_FOREST_PLOT_COLUMNS = ("plot_no", "odds_ratio", "arm_plus", "arm_minus", "p_value")


class SessionResults(NamedTuple):
    """The dashboard's views by name and ``filter_id``, each search's total and page by ``request_id``, the overall
    totals, and the forest-plot data, which is None if no model results are stored."""

    dashboards: dict[str, DataFrame]
    search_totals: DataFrame
    search_pages: DataFrame
    summary: DataFrame
    risk_factors: DataFrame | None

    def values(self) -> DataFrame:
        """Unpivot all results into a single long-format DataFrame."""
        summary_specs = [(f"'{name}'", "''", name) for name in self.summary.columns]
        parts = [
            (
                "dashboard",
                views.combine_view_values(self.dashboards, "filter_id AS request_id"),
            ),
            (
                "search",
                views.unpivot_view(
                    self.search_totals, "total", [("''", "''", "total")], "request_id"
                ),
            ),
            (
                "search",
                views.unpivot_view(
                    self.search_pages,
                    "page",
                    [("accident_id", "''", "match_no")],
                    "request_id",
                ),
            ),
            (
                "overview",
                views.unpivot_view(self.summary, "summary_totals", summary_specs, "0L"),
            ),
        ]
        if self.risk_factors is not None:
            plot_specs = [("term", f"'{name}'", name) for name in _FOREST_PLOT_COLUMNS]
            parts.append(
                (
                    "overview",
                    views.unpivot_view(
                        self.risk_factors, "risk_factor_table", plot_specs, "0L"
                    ),
                )
            )
        return reduce(
            DataFrame.union,
            (df.selectExpr(f"'{kind}' AS request_kind", "*") for kind, df in parts),
        )


def serve_session(
    analysis: Analysis, saved_filters: DataFrame, search_requests: DataFrame
) -> SessionResults:
    """Refresh the dashboard for every saved filter and run every search. An invalid search gets a null total."""
    tables = analysis.warehouse.open()
    jobs = [
        partial(views.refresh_saved, tables, saved_filters),
        lambda: measure(run_search_requests(tables.accidents, search_requests)),
    ]
    dashboards, matches = run_concurrently(analysis.spark, jobs)
    matched_accidents = tables.accidents.join(matches.for_join(), "accident_id")
    pages = matched_accidents.selectExpr("request_id", "match_no", *RESULT_COLUMNS)
    totals = matches.rows.select("request_id", "is_valid", "total").distinct()
    try:
        risk_factors = exports.read_risk_factors(analysis.exports["models"])
    except FileNotFoundError:
        log.warning(
            "There are no model results in %s; run the models step for the risk factors",
            analysis.folder.path,
        )
        risk_factors = None
    return SessionResults(
        dashboards, totals, pages, summary_totals(tables.accidents), risk_factors
    )
