"""End-to-end jobs that run on a folder of source tables. Each returns its output, read back from storage."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadrisk.dashboard import views
from roadrisk.dashboard.filters import AccidentFilter
from roadrisk.dashboard.queries import FOCUS_AREA, labelled_accidents
from roadrisk.dataset import Dataset
from roadrisk.models.severity import MissingBaselineError
from roadrisk.plans import exports, serving
from roadrisk.plans.analysis import Analysis, AnalysisStopped
from roadrisk.register.loads import Load
from roadrisk.register.warehouse import Warehouse
from roadrisk.reports.catalog import REPORTS
from roadrisk.sources.files import Folder
from roadrisk.sources.scratch import new_scratch_path
from roadrisk.sources.spreadsheets import BYTE_ORDER_MARK


def run_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every analysis step on the published files and return metrics for the 18 outputs."""
    analysis = Analysis(spark, new_scratch_path(spark, "analysis"))
    analysis.run(**_load_analysis_inputs(spark, data_dir))
    return analysis.outputs().drop("last_run")


def resume_analysis(
    spark: SparkSession, data_dir: str, reports_before_stop: int = 3
) -> DataFrame:
    """Stop an analysis between two reports, resume from the stored tables, and show which run wrote each output."""
    analysis = Analysis(spark, new_scratch_path(spark, "analysis"))
    remaining_reports = list(REPORTS)[reports_before_stop:]
    with suppress(AnalysisStopped):
        analysis.run(
            **_load_analysis_inputs(spark, data_dir),
            should_stop=lambda output: output in remaining_reports,
        )
    analysis.run("stats,charts,models")
    return analysis.outputs()


def serve_stored_analysis(
    spark: SparkSession, data_dir: str, analysis_folder: str | None = None
) -> DataFrame:
    """Serve the saved filters, search requests and overview from the outputs stored in ``analysis_folder``.

    If no folder is given, first write the register's tables and, if the model can be fitted, its results.
    """
    dataset = Dataset(spark, data_dir)
    analysis = Analysis(spark, analysis_folder or new_scratch_path(spark, "analysis"))
    if analysis_folder is None:
        dimensions = {
            "cause_codes": dataset.cause_codes,
            "vehicle_codes": dataset.vehicle_codes,
        }
        analysis.warehouse.replace(Load.of_register(dataset.records), **dimensions)
        with suppress(MissingBaselineError):
            analysis.run("models")
    return serving.serve_session(
        analysis, dataset.source("saved_filters"), dataset.source("search_requests")
    ).values()


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, export the ten reports, and return the first and last cell of each exported record."""
    dataset = Dataset(spark, data_dir)
    folder = _create_export_folder(spark)
    warehouse = _build_warehouse(
        dataset, cause_codes=dataset.cause_codes, vehicle_codes=dataset.vehicle_codes
    )
    exports.export_reports(warehouse.open(), folder)

    def read_report_lines(name: str) -> DataFrame:
        sheet = REPORTS[name].sheet
        return sheet.read_cells(folder).selectExpr(
            f"'{name}' AS report",
            f"'{sheet.name}' AS export_name",
            f"concat_ws(',', {', '.join(sheet.columns)}) AS line",
            "record_no",
            f"{sheet.columns[0]} AS first_cell",
            f"{'accidents' if 'accidents' in sheet.columns else 'parties'} AS counted",
            f"{sheet.columns[-1]} AS last_cell",
        )

    return (
        reduce(DataFrame.union, map(read_report_lines, REPORTS))
        .selectExpr(
            "*", "first(line) OVER (PARTITION BY report ORDER BY record_no) AS header"
        )
        .where("record_no > 0")
        .selectExpr(
            "report",
            "export_name",
            f"ltrim('{BYTE_ORDER_MARK}', header) AS header",
            "record_no",
            "first_cell",
            "bigint(counted) AS counted",
            "double(last_cell) AS last_number",
        )
    )


def peak_rain_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rain chart data and return the month flagged as having the most accidents in rain."""
    folder = _create_export_folder(spark)
    exports.export_rain_chart(Dataset(spark, data_dir).accidents, folder)
    return exports.RAIN_CHART_SPEC.read(folder).where("is_peak").drop("is_peak")


def export_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, export the tests, odds ratios and fit summary, and return every exported numeric value."""
    warehouse = _build_warehouse(Dataset(spark, data_dir))
    folder = _create_export_folder(spark)
    exports.export_model_results(
        warehouse.table("accidents"), warehouse.table("parties"), folder
    )
    results = exports.read_model_results(folder)

    def unpivot_measures(name: str, item_expr: str) -> DataFrame:
        df = getattr(results, name)
        measures = [
            f"'{column}', double({column})"
            for column, dtype in df.dtypes
            if dtype != "string"
        ]
        stack_expr = (
            f"stack({len(measures)}, {', '.join(measures)}) AS (measure, amount)"
        )
        return df.selectExpr(
            f"'{name}' AS output_name", f"{item_expr} AS item", stack_expr
        )

    item_exprs = {
        "chi_square_tests": "test",
        "odds_ratios": "term",
        "model_summary": "'fit'",
    }
    return reduce(
        DataFrame.union, (unpivot_measures(*output) for output in item_exprs.items())
    )


def export_detail(
    spark: SparkSession, data_dir: str, accident_filter: AccidentFilter = FOCUS_AREA
) -> DataFrame:
    """Export every accident that matches the filter, with its labels."""
    folder = _create_export_folder(spark)
    exports.export_detail(labelled_accidents(spark, data_dir), accident_filter, folder)
    return views.DETAIL.read(folder)


def _load_analysis_inputs(spark: SparkSession, data_dir: str) -> dict:
    dataset = Dataset(spark, data_dir)
    return {
        "raw_files": dataset.raw_files,
        "cause_codes": dataset.cause_codes,
        "vehicle_codes": dataset.vehicle_codes,
    }


def _build_warehouse(dataset: Dataset, **dimensions: DataFrame) -> Warehouse:
    warehouse = Warehouse(dataset.spark, new_scratch_path(dataset.spark, "tables"))
    warehouse.replace(Load.of_register(dataset.records), **dimensions)
    return warehouse


def _create_export_folder(spark: SparkSession) -> Folder:
    return Folder(spark, new_scratch_path(spark, "exports"))
