"""At-fault accident involvement relative to traffic exposure.

The register has no mileage, so this uses quasi-induced exposure (Stamatiadis and Deacon, 1997): in two-party accidents
with one party at fault and the other not, the not-at-fault parties are treated as a sample of all road users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadrisk import codes
from roadrisk.functions.classes import age_band_start
from roadrisk.functions.lookups import lookup
from roadrisk.functions.measures import build_aggregates, rounded_ratio

_FAULT_CONDITIONS = {"at_fault": "NOT is_blameless", "blameless": "is_blameless"}

# Encode group names as integers so the per-accident aggregation uses fixed-size buffers.
_VEHICLE_GROUP_BY_ID = dict(enumerate(codes.VEHICLE_GROUPS))
_GROUP_ID_BY_CATEGORY = {
    category: group_id
    for group_id, group in _VEHICLE_GROUP_BY_ID.items()
    for category in codes.VEHICLE_GROUPS[group]
}


def compute_fault_ratios(
    parties: DataFrame, blameless_causes: Sequence[int] = codes.UNKNOWN_CAUSE_CODES
) -> DataFrame:
    """Count at-fault and not-at-fault parties by vehicle group and age band. A ``fault_ratio`` of 1 is average.

    ``blameless_causes`` lists the cause codes that mark a party as not at fault.
    """
    party_attributes = parties.where("accident_id > 0").withColumns(
        {
            "is_blameless": col("cause_code_individual").isin(*blameless_causes),
            "vehicle": lookup("vehicle_category", _GROUP_ID_BY_CATEGORY),
            "band": age_band_start(),
        }
    )
    agg_exprs = {
        f"{role}_{attribute}": f"max(IF({condition}, {attribute}, NULL))"
        for role, condition in _FAULT_CONDITIONS.items()
        for attribute in ("vehicle", "band")
    }
    stack_args = ", ".join(
        f"'{role}', {role}_vehicle, {role}_band" for role in _FAULT_CONDITIONS
    )
    return (
        party_attributes.groupBy("accident_id")
        .agg(
            *build_aggregates(
                is_clear="count(1) = 2 AND any(is_blameless) AND any(NOT is_blameless)",
                **agg_exprs,
            )
        )
        .where("is_clear")
        .selectExpr(f"stack(2, {stack_args}) AS (side, vehicle, band)")
        .groupBy(
            lookup("vehicle", _VEHICLE_GROUP_BY_ID).alias("vehicle_group"),
            lookup("band", codes.AGE_BANDS).alias("age_band"),
        )
        .agg(
            *build_aggregates(
                **{role: f"count_if(side = '{role}')" for role in _FAULT_CONDITIONS}
            )
        )
        .withColumn("fault_ratio", rounded_ratio("at_fault", "blameless"))
    )
