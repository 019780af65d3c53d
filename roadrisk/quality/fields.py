"""Profile fields for nulls, out-of-range values and unknown codes."""

from pyspark.sql import DataFrame

from roadrisk import codes
from roadrisk.functions.measures import build_aggregates
from roadrisk.schema import PARTY_FIELD_NAMES


def _sql_in_clause(code_labels: dict[int, str]) -> str:
    return f"IN ({', '.join(map(str, code_labels))})"


# SQL predicates for valid values. Fields with a lookup table are checked against it; the rest are not validated.
VALIDITY_RULES = {
    "party_seq": ">= 1",
    "month": "BETWEEN 1 AND 12",
    "day": "BETWEEN 1 AND 31",
    "hour": "BETWEEN 0 AND 23",
    "minute": "BETWEEN 0 AND 59",
    "district": "!= ''",
    "location": "!= ''",
    "severity_code": _sql_in_clause(codes.SEVERITY_CLASSES),
    "weather_code": _sql_in_clause(codes.WEATHER_LABELS),
    "speed_limit": f"<= {codes.MAX_SPEED_LIMIT}",
    "lon": "BETWEEN -180 AND 180",
    "lat": "BETWEEN -90 AND 90",
    "gender_code": _sql_in_clause(codes.GENDER_LABELS),
    "age": ">= 0",
}


def profile_field_quality(
    records: DataFrame, cause_codes: DataFrame, vehicle_codes: DataFrame
) -> DataFrame:
    """Count null and suspect values per recorded year and raw field in a single scan."""
    suspect_conditions = {
        name: f"NOT ({name} {rule})" for name, rule in VALIDITY_RULES.items()
    }
    lookups = {
        "vehicle_code": vehicle_codes,
        "cause_code_individual": cause_codes,
        "cause_code_main": cause_codes,
    }
    for name, lookup_df in lookups.items():
        records = records.join(
            lookup_df.selectExpr(f"code AS {name}", f"true AS {name}_listed"),
            name,
            "left",
        )
        suspect_conditions[name] = f"{name} IS NOT NULL AND {name}_listed IS NULL"

    fields = [name for name in PARTY_FIELD_NAMES if name != "roc_year"]
    count_structs = ", ".join(
        f"struct('{name}' AS field_name, count(1) AS records, count(1) - count({name}) AS null_values, "
        f"count_if({suspect_conditions.get(name, 'false')}) AS suspect_values)"
        for name in fields
    )
    yearly_counts = records.groupBy("roc_year").agg(
        *build_aggregates(fields=f"array({count_structs})")
    )
    return yearly_counts.selectExpr("roc_year", "inline(fields)")
