"""Entry points that run each report on a folder of source tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadrisk import codes
from roadrisk.dataset import Dataset
from roadrisk.reports import (
    catalog,
    fault,
    findings,
    involvement,
    reconciliation,
    standard,
    trends,
)


def summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall accident, severity class and casualty totals."""
    return standard.summary_totals(Dataset(spark, data_dir).accidents)


def reconcile_published_totals(
    spark: SparkSession, data_dir: str, tolerance_pct: float = 0.0
) -> DataFrame:
    """Reconcile yearly accident, severity class and casualty totals against the authority's annual reports."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.reconcile(
        dataset.accidents, dataset.source("published_totals"), tolerance_pct
    )


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents, 24-hour deaths and injuries by month."""
    return standard.monthly_report(Dataset(spark, data_dir).accidents)


def rain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count and share of accidents in rain."""
    return standard.rain_report(Dataset(spark, data_dir).accidents)


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by period of the day."""
    return standard.period_report(Dataset(spark, data_dir).accidents)


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents by recorded hour."""
    return standard.hourly_report(Dataset(spark, data_dir).accidents)


def district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by accident count."""
    return standard.district_report(Dataset(spark, data_dir).accidents)


def cause_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen most frequent first-party causes."""
    dataset = Dataset(spark, data_dir)
    return standard.cause_report(dataset.accidents, dataset.cause_codes)


def vehicle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parties by vehicle code."""
    dataset = Dataset(spark, data_dir)
    return standard.vehicle_report(dataset.parties, dataset.vehicle_codes)


def cause_vehicle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent vehicle codes for each of the top five causes."""
    return standard.cause_vehicle_report(*Dataset(spark, data_dir).tables)


def gender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parties by gender code."""
    return standard.gender_report(Dataset(spark, data_dir).parties)


def age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parties by age band."""
    return standard.age_report(Dataset(spark, data_dir).parties)


def yearly_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's accident count, rank and change by year."""
    return trends.compute_yearly_district_trend(Dataset(spark, data_dir).accidents)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a district's daily accident count relative to the same weekday in preceding weeks."""
    return trends.detect_anomalous_days(Dataset(spark, data_dir).accidents)


def fault_ratios(
    spark: SparkSession,
    data_dir: str,
    blameless_causes: Sequence[int] = codes.UNKNOWN_CAUSE_CODES,
) -> DataFrame:
    """Compute exposure-adjusted fault ratios by vehicle group and age band."""
    return fault.compute_fault_ratios(
        Dataset(spark, data_dir, with_ids=True).parties, blameless_causes
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quartiles of the people involved, by vehicle category and gender."""
    return involvement.approx_age_quantiles(Dataset(spark, data_dir).parties)


def collision_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident count and percentage of fatal accidents for each pair of road user categories."""
    return involvement.count_collision_pairs(
        Dataset(spark, data_dir, with_ids=True).cleaned
    )


def cause_vehicle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find causes and vehicle categories that frequently co-occur in an accident."""
    return involvement.mine_cause_vehicle_patterns(
        Dataset(spark, data_dir, with_ids=True).cleaned
    )


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the main findings of the reports, statistical tests and regression into one table."""
    dataset = Dataset(spark, data_dir)
    return findings.compute_headline_findings(dataset.first_parties, dataset.parties)


def named_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every report by name and parse its JSON records as a client would, returning one row per field."""
    tables = Dataset(spark, data_dir).tables
    report_dfs = (
        catalog.build_json_records(tables, name).selectExpr(f"'{name}' AS report", "*")
        for name in catalog.REPORTS
    )
    return (
        reduce(DataFrame.union, report_dfs)
        .selectExpr(
            "*",
            "explode(CAST(parse_json(record) AS map<string, variant>)) AS (field_name, value)",
        )
        .selectExpr(
            "report",
            "record_no",
            "field_name",
            "IF(schema_of_variant(value) = 'STRING', string(value), NULL) AS text_value",
            "IF(schema_of_variant(value) = 'STRING', NULL, double(value)) AS number_value",
        )
    )
