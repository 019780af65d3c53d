"""Model the effect of rain on accident frequency, as opposed to severity."""

from pyspark.sql import DataFrame

from roadrisk.functions.dates import weekend_flag
from roadrisk.functions.measures import build_aggregates
from roadrisk.operators import glm, likelihood
from roadrisk.sources.literals import create_literal_df

TERMS = ("const", "rainy", "weekend")


def rain_frequency_model(accidents: DataFrame) -> DataFrame:
    """Fit a Poisson regression of daily accident counts on rain and weekends, and report the rate ratios.

    Each day with accidents is one observation, and counts as rainy if at least half of them happened in rain.
    Estimates are null if they are not identifiable from the observed rain and weekend combinations.
    """
    counts_by_day_type = (
        accidents.where("date IS NOT NULL")
        .groupBy("date")
        .agg(
            *build_aggregates(
                accidents="count(1)", rainy="IF(2 * sum(is_rain) >= count(1), 1, 0)"
            )
        )
        .groupBy("rainy", weekend_flag("weekday(date)").alias("weekend"))
        .agg(
            *build_aggregates(
                model="'daily'", const="1", trials="count(1)", events="sum(accidents)"
            )
        )
    )
    fit = glm.fit_models(counts_by_day_type, TERMS, likelihood.POISSON).get(
        "daily", glm.Fit.of_nothing(len(TERMS))
    )
    rows = [
        (term, fit.trials, *term_stats)
        for term, term_stats in zip(TERMS, fit.numbers())
    ]
    schema = "term string, days bigint, coefficient double, std_error double"
    estimates = create_literal_df(accidents.sparkSession, rows, schema)
    return estimates.selectExpr(
        "term", "days", "coefficient", "exp(coefficient) AS rate_ratio", "std_error"
    )
