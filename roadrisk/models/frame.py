"""The model frame (one row of features per accident) and the predictors derived from it."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadrisk import codes
from roadrisk.functions.classes import IS_FIRST_PARTY, IS_KNOWN_PERSON, vehicle_group
from roadrisk.functions.dates import weekend_flag
from roadrisk.functions.measures import build_aggregates

FRAME_COLUMNS = (
    "is_fatal",
    "is_rain",
    "time_period",
    "weekday",
    "speed_limit",
    "age",
    "gender_code",
    "vehicle_category",
    "vehicle_group",
    "is_weekend",
)
FEATURE_COLUMNS = (
    "is_rain",
    "is_weekend",
    "time_period",
    "speed_limit",
    "age",
    "gender_code",
    "vehicle_group",
)


class Predictor(NamedTuple):
    """A design matrix column, its published name, and its SQL expression over the model frame."""

    column: str
    term: str
    expression: str


class Factor(NamedTuple):
    """A dummy-encoded categorical feature, with one indicator per non-baseline level."""

    baseline: str
    indicators: tuple[Predictor, ...]


def _build_factor(
    feature: str, prefix: str, baseline: str, levels: dict[str, str]
) -> Factor:
    indicators = (
        Predictor(name, prefix + level, f"IF({feature} = '{level}', 1, 0)")
        for name, level in levels.items()
    )
    return Factor(baseline, tuple(indicators))


# Predictors and their published term names.
INTERCEPT = Predictor("intercept", "const", "1")
NUMERIC_PREDICTORS = (
    INTERCEPT,
    Predictor("is_rain", "雨天", "is_rain"),
    Predictor("is_weekend", "週末", "is_weekend"),
    Predictor("age_tens", "年齡(每+10歲)", "age / 10D"),
    Predictor("is_male", "男性", f"IF(gender_code = {codes.MALE}, 1, 0)"),
    Predictor("speed_tens", "速限(每+10km/h)", "speed_limit / 10D"),
)
PERIOD = _build_factor(
    "time_period",
    "時段_",
    codes.AFTERNOON,
    {
        "period_morning": codes.MORNING,
        "period_night": codes.NIGHT,
        "period_predawn": codes.PREDAWN,
    },
)
VEHICLE_GROUP = _build_factor(
    "vehicle_group",
    "車種_",
    codes.PASSENGER_CAR,
    {
        "group_other": "其他",
        "group_heavy": "大型車",
        "group_light_truck": "小貨車",
        "group_slow": "慢車",
        "group_motorcycle": "機車",
    },
)
VEHICLE_CATEGORY = _build_factor(
    "vehicle_category",
    "車種_",
    codes.PASSENGER_CAR,
    {
        f"category_{index}": level
        for index, level in enumerate(codes.ALL_CATEGORIES)
        if level != codes.PASSENGER_CAR
    },
)
SEVERITY_FACTORS = (PERIOD, VEHICLE_GROUP)


def build_predictors(factors: Sequence[Factor]) -> tuple[Predictor, ...]:
    """Return the intercept and numeric predictors, followed by the indicators of ``factors``."""
    return (
        *NUMERIC_PREDICTORS,
        *(indicator for factor in factors for indicator in factor.indicators),
    )


def join_first_parties(accidents: DataFrame, parties: DataFrame) -> DataFrame:
    """Join each stored accident to the age, gender and vehicle category of its first party."""
    first_parties = parties.where(IS_FIRST_PARTY).select(
        "accident_id", "age", "gender_code", "vehicle_category"
    )
    return accidents.join(first_parties, "accident_id")


def model_frame(first_parties: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per accident with the ``keep`` columns, followed by the outcome and features."""
    derived = first_parties.withColumns(
        {"vehicle_group": vehicle_group(), "is_weekend": weekend_flag()}
    )
    return derived.selectExpr(*keep, *FRAME_COLUMNS)


def aggregate_risk_cells(
    model_df: DataFrame, group_cols: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Count total (``accidents``) and ``fatal`` accidents for each feature combination, or risk cell.

    These counts are sufficient for the tests and regressions, and the number of cells plateaus as the data grows.
    """
    return model_df.groupBy(*group_cols).agg(
        *build_aggregates(accidents="count(1)", fatal="sum(is_fatal)")
    )


def complete_cases(df: DataFrame) -> DataFrame:
    """Filter to accidents or cells whose first party is an identified person and whose predictors are all non-null."""
    not_null_checks = (
        f"{feature} IS NOT NULL" for feature in ("age", "speed_limit", "vehicle_group")
    )
    return df.where(" AND ".join([IS_KNOWN_PERSON, *not_null_checks]))


def predictor_columns(predictors: Sequence[Predictor]) -> list[str]:
    return [f"{predictor.expression} AS {predictor.column}" for predictor in predictors]


def design_matrix(model_df: DataFrame) -> DataFrame:
    """Build the fatality model's design matrix from the complete cases. Unobserved levels yield all-zero columns."""
    predictors = predictor_columns(build_predictors(SEVERITY_FACTORS))
    return complete_cases(model_df).selectExpr("accident_id", "is_fatal", *predictors)
