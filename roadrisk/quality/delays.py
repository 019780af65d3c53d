"""Filing delays between an accident and its arrival in the feed, which show how incomplete recent live metrics are."""

from pyspark.sql import DataFrame

from roadrisk.functions.classes import IS_FIRST_PARTY
from roadrisk.functions.dates import gregorian_date, utc_time
from roadrisk.functions.measures import build_aggregates, percentage

DEADLINE_SECONDS = {"hour": 3600, "day": 86_400, "week": 7 * 86_400}


def compute_filing_delays(feed: DataFrame) -> DataFrame:
    """Compute each district's percentage of accidents first sent within an hour, day and week, and its longest delay.

    These metrics cover only ``timed_accidents``: those with a valid event time no later than ``sent_at``.
    """
    delays = (
        feed.where(IS_FIRST_PARTY)
        .withColumn("date", gregorian_date())
        .withColumn("happened_at", utc_time())
        .selectExpr(
            "feed_pos",
            "district",
            "unix_seconds(sent_at) - unix_seconds(happened_at) AS seconds",
        )
        .distinct()
    )
    timed_count_expr = "count_if(seconds >= 0)"
    percentage_columns = (
        percentage(
            f"count_if(seconds BETWEEN 0 AND {deadline})", timed_count_expr
        ).alias(f"within_{name}_pct")
        for name, deadline in DEADLINE_SECONDS.items()
    )
    return delays.groupBy("district").agg(
        *build_aggregates(accidents="count(1)", timed_accidents=timed_count_expr),
        *percentage_columns,
        *build_aggregates(
            longest_delay_hours="max(IF(seconds >= 0, seconds, NULL)) / 3600"
        ),
    )
