"""Entry points that run the statistical tests and regressions on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.dataset import Dataset
from roadrisk.models import (
    districts,
    frame,
    frequency,
    independence,
    severity,
    validation,
)
from roadrisk.plans import exports
from roadrisk.sources.files import Folder
from roadrisk.sources.scratch import checkpoint, new_scratch_path


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model frame, with one row per accident."""
    return frame.model_frame(
        Dataset(spark, data_dir, with_ids=True).first_parties, keep=["accident_id"]
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fatality model's complete cases, with scaled and indicator predictors."""
    return frame.design_matrix(model_frame(spark, data_dir))


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fatal and non-fatal accidents by rain, time period and vehicle group."""
    return independence.contingency_tables(
        frame.aggregate_risk_cells(
            _load_model_frame(spark, data_dir), list(independence.TESTS)
        )
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a fatal outcome is independent of rain, time period and vehicle group."""
    return independence.chi_square_tests(
        frame.aggregate_risk_cells(
            _load_model_frame(spark, data_dir), list(independence.TESTS)
        )
    )


def fatality_model(spark: SparkSession, data_dir: str) -> severity.FatalityModel:
    """Fit the fatality model on the full dataset."""
    return severity.fit_severity(
        frame.aggregate_risk_cells(_load_model_frame(spark, data_dir))
    ).require_baselines()


def severity_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fatality model's coefficients and standard errors."""
    return fatality_model(spark, data_dir).coefficients(spark)


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ratio, confidence interval and p-value of each risk factor."""
    return severity.odds_ratios(spark, fatality_model(spark, data_dir))


def risk_factor_table(
    spark: SparkSession, data_dir: str, models_folder: str | None = None
) -> DataFrame:
    """Read the odds ratios in ``models_folder`` as forest-plot data, exporting them first if no folder is given."""
    folder = Folder(spark, models_folder or new_scratch_path(spark, "models"))
    if models_folder is None:
        exports.MODEL_EXPORT_SPECS["odds_ratios"].write(
            odds_ratios(spark, data_dir), folder
        )
    return exports.read_risk_factors(folder)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fatality model's event rate, fitted row count, log-likelihoods and pseudo R-squared."""
    cells = checkpoint(frame.aggregate_risk_cells(_load_model_frame(spark, data_dir)))
    return severity.model_summary(cells, severity.fit_severity(cells))


def rare_event_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fatality odds for all twelve vehicle categories, including those with very few deaths."""
    model = severity.fit_rare_events(
        frame.aggregate_risk_cells(
            _load_model_frame(spark, data_dir),
            [*frame.FEATURE_COLUMNS, "vehicle_category"],
        )
    )
    return model.coefficients(spark).selectExpr(
        "term", "coefficient", "exp(coefficient) AS odds_ratio", "std_error"
    )


def district_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a reduced fatality model for each district."""
    return districts.district_logits(_load_model_frame(spark, data_dir, "district"))


def fatality_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fatality model's ranking and calibration with leave-one-year-out cross-validation."""
    return validation.validate_by_year(_load_model_frame(spark, data_dir, "year"))


def rain_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain on the daily accident count."""
    return frequency.rain_frequency_model(Dataset(spark, data_dir).accidents)


def _load_model_frame(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return frame.model_frame(Dataset(spark, data_dir).first_parties, keep)
