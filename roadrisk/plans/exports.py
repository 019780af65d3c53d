"""Writers and readers for the result files exported to users and dashboards."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from roadrisk.dashboard import filters, views
from roadrisk.models import frame, independence, severity
from roadrisk.register.tables import Tables
from roadrisk.reports import standard
from roadrisk.reports.catalog import REPORTS, find_report
from roadrisk.schema import Field
from roadrisk.session import run_concurrently
from roadrisk.sources.files import Folder
from roadrisk.sources.scratch import checkpoint
from roadrisk.sources.spreadsheets import ExportSpec

RAIN_CHART_SPEC = ExportSpec(
    "rain_chart",
    *REPORTS["weather"].sheet.fields,
    Field("is_peak", "boolean", "雨天事故最多"),
)

# Published file names and column headers of the model results.
MODEL_EXPORT_SPECS = {
    "chi_square_tests": ExportSpec(
        "卡方檢定結果",
        Field("test", "string", "檢定"),
        Field("chi2", "double", "卡方值"),
        Field("dof", "int", "自由度"),
        Field("p_value", "double", "p值"),
        Field("cramers_v", "double", "Cramér's V"),
        Field("significant", "string", "顯著(α=0.05)"),
    ),
    "odds_ratios": ExportSpec(
        "邏輯迴歸_勝算比",
        Field("term", "string", "變項"),
        Field("coefficient", "double", "係數"),
        Field("odds_ratio", "double", "勝算比(OR)"),
        Field("ci_low", "double", "OR 95%CI下界"),
        Field("ci_high", "double", "OR 95%CI上界"),
        Field("p_value", "double", "p值"),
    ),
    "model_summary": ExportSpec(
        "邏輯迴歸_模型摘要",
        *(
            Field(name, data_type, name)
            for name, data_type in severity.SUMMARY_COLUMNS.items()
        ),
        Field("baselines", "string", "baselines"),
        Field("caveat", "string", "caveat"),
    ),
}
YES, NO = "是", "否"
RARE_EVENT_CAVEAT = (
    "Fatal accidents are rare. Read the odds ratios as the direction and relative strength of each risk factor, "
    "not as a forecast for a single accident."
)


class ModelResults(NamedTuple):
    chi_square_tests: DataFrame
    odds_ratios: DataFrame
    model_summary: DataFrame


def export_report(tables: Tables, name: str, folder: Folder) -> None:
    """Write one of the ten reports with its published file name and headers."""
    report = find_report(name)
    report.sheet.write(report.compute(tables), folder)


def export_reports(tables: Tables, folder: Folder) -> None:
    """Write all ten reports, overwriting any previous exports."""
    run_concurrently(
        folder.spark, (partial(export_report, tables, name, folder) for name in REPORTS)
    )


def export_rain_chart(accidents: DataFrame, folder: Folder) -> None:
    """Write monthly counts of all accidents and rainy-weather accidents, with the peak month flagged."""
    RAIN_CHART_SPEC.write(standard.rain_chart(accidents), folder)


def export_detail(
    labelled_df: DataFrame, accident_filter: filters.AccidentFilter, folder: Folder
) -> None:
    """Write every labelled accident that matches the filter, in stored order and without a row limit."""
    views.DETAIL.write_parts(
        views.get_detail_rows(accident_filter.apply(labelled_df)), folder
    )


def export_model_results(
    accidents: DataFrame, parties: DataFrame, folder: Folder
) -> None:
    """Run the independence tests and the regression from one scan of the fact tables, and write the three results."""
    cells = checkpoint(
        frame.aggregate_risk_cells(
            frame.model_frame(frame.join_first_parties(accidents, parties))
        )
    )
    model = severity.fit_severity(cells).require_baselines()
    note_cols = {
        "baselines": lit(
            "; ".join(factor.baseline for factor in frame.SEVERITY_FACTORS)
        ),
        "caveat": lit(RARE_EVENT_CAVEAT),
    }
    results = ModelResults(
        independence.chi_square_tests(cells).withColumn(
            "significant", expr(f"IF(significant, '{YES}', '{NO}')")
        ),
        severity.odds_ratios(folder.spark, model),
        severity.model_summary(cells, model).withColumns(note_cols),
    )
    write_jobs = (
        partial(MODEL_EXPORT_SPECS[name].write, df, folder)
        for name, df in results._asdict().items()
    )
    run_concurrently(folder.spark, write_jobs)


def read_model_results(folder: Folder) -> ModelResults:
    """Read the exported model results, so that a dashboard can display them without refitting."""
    tests_df, odds_df, summary_df = (
        MODEL_EXPORT_SPECS[name].read(folder) for name in ModelResults._fields
    )
    return ModelResults(
        tests_df.withColumn("significant", expr(f"significant = '{YES}'")),
        odds_df,
        summary_df,
    )


def read_risk_factors(folder: Folder) -> DataFrame:
    """Build forest plot data from the exported odds ratios."""
    return severity.risk_factor_table(MODEL_EXPORT_SPECS["odds_ratios"].read(folder))
