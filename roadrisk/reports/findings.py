"""The study's main findings in one table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from roadrisk.functions.lookups import lookup
from roadrisk.functions.measures import build_aggregates, percentage
from roadrisk.models import frame, independence, severity
from roadrisk.operators.ranking import top_k, with_share
from roadrisk.reports import standard
from roadrisk.sources.scratch import checkpoint

# Predictors whose odds ratios are reported, mapped to their finding names.
ODDS_FINDINGS = {
    "group_heavy": "heavy_vehicle_odds",
    "period_predawn": "predawn_odds",
    "speed_tens": "speed_limit_odds",
}


def compute_headline_findings(
    first_parties: DataFrame, parties: DataFrame
) -> DataFrame:
    """Return one row per ``finding``, with the ``subject`` and ``amount`` published by the reports and models.

    ``first_parties`` holds accidents with their first party's attributes. Findings with no source row are omitted.
    """
    risk_cells = checkpoint(
        frame.aggregate_risk_cells(frame.model_frame(first_parties))
    )
    model = severity.fit_severity(risk_cells)

    hours, districts, causes, months = _aggregate_by_keys(
        first_parties, ("hour", "district", "cause_code", "month")
    )
    peak_hour = top_k(
        hours.where("hour BETWEEN 0 AND 23"), 1, "accidents", tie="hour", rank="place"
    )
    top_districts = top_k(districts, 5, "accidents", tie="district", rank="place")
    top_districts_share = top_districts.selectExpr(
        "max(cumulative_pct) AS share"
    ).where("share IS NOT NULL")
    top_cause = top_k(
        causes.where("cause_code IS NOT NULL"),
        1,
        "accidents",
        tie="cause_code",
        rank="place",
    )
    pair_counts = standard.count_cause_vehicle_pairs(parties)
    top_vehicle = standard.get_top_vehicles_per_cause(
        pair_counts, top_cause.select("cause_code"), "vehicle_code", 1
    )
    peak_rain_month = months.orderBy(desc("rain_accidents"), "month").limit(1)
    peak_rain_month = peak_rain_month.withColumn(
        "rain_pct", percentage("rain_accidents", "accidents")
    )
    rain_test = independence.chi_square_tests(risk_cells).where(
        f"test = '{independence.TESTS['is_rain']}'"
    )
    finding_by_term = {
        term.name: ODDS_FINDINGS[term.column]
        for term in model.terms
        if term.column in ODDS_FINDINGS
    }
    odds = severity.odds_ratios(risk_cells.sparkSession, model).withColumn(
        "finding", lookup("term", finding_by_term)
    )

    findings = [
        _select_finding("peak_hour", peak_hour, "hour", "share_pct"),
        _select_finding("top_five_districts", top_districts_share, "NULL", "share"),
        _select_finding("top_cause", top_cause, "cause_code", "share_pct"),
        _select_finding("top_cause_vehicle", top_vehicle, "vehicle_code", "share_pct"),
        _select_finding("peak_rain_month", peak_rain_month, "month", "rain_pct"),
        _select_finding("rain_p_value", rain_test, "NULL", "p_value"),
    ]
    if not model.absent_baselines:
        findings.append(
            odds.where("finding IS NOT NULL").selectExpr(
                "finding", "string(NULL)", "odds_ratio"
            )
        )
    return reduce(DataFrame.union, findings)


def _aggregate_by_keys(accidents: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame per grouping key with total accidents, rain accidents and shares, using a single scan."""
    grouping_flags = {f"by_{key}": f"grouping({key}) = 0" for key in keys}
    agg_exprs = build_aggregates(
        accidents="count(1)", rain_accidents="sum(is_rain)", **grouping_flags
    )
    counts = checkpoint(
        accidents.groupingSets([[key] for key in keys], *keys).agg(*agg_exprs)
    )
    return [
        with_share(
            counts.where(f"by_{key}"), "accidents", f"accidents DESC, {key} NULLS LAST"
        )
        for key in keys
    ]


def _select_finding(
    name: str, df: DataFrame, subject_expr: str, amount_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS finding",
        f"string({subject_expr}) AS subject",
        f"{amount_expr} AS amount",
    )
