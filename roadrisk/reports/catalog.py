"""Registry of the ten reports, with their export file names and column headers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadrisk.functions.lookups import literal
from roadrisk.operators.ranking import with_record_numbers
from roadrisk.register.tables import Tables
from roadrisk.reports import standard
from roadrisk.schema import Field
from roadrisk.sources.spreadsheets import ExportSpec


class Report(NamedTuple):
    """A report's compute function and export specification."""

    compute: Callable[[Tables], DataFrame]
    sheet: ExportSpec


# Columns that several reports publish under the same header.
MONTH = Field("month", "int", "發生月")
ACCIDENTS = Field("accidents", "bigint", "事故件數")
DEATHS = Field("deaths", "bigint", "死亡人數")
INJURIES = Field("injuries", "bigint", "受傷人數")
PARTIES = Field("parties", "bigint", "人數")
SHARE_PCT = Field("share_pct", "double", "佔比(%)")
CUMULATIVE_PCT = Field("cumulative_pct", "double", "累積佔比(%)")
CAUSE_FIELDS = (
    Field("cause_code", "bigint", "肇因碼"),
    Field("cause_label", "string", "肇因描述"),
)
VEHICLE_FIELDS = (
    Field("vehicle_code", "string", "車種代碼"),
    Field("vehicle_label", "string", "車種名稱"),
)

# Included in the exported file for readability, but omitted from the JSON records.
GENDER_LABEL = Field("gender_label", "string", "性別")

REPORTS = {
    "monthly": Report(
        lambda tables: standard.monthly_report(tables.accidents),
        ExportSpec(
            "月份統計",
            MONTH,
            ACCIDENTS,
            DEATHS,
            INJURIES,
            Field("casualties", "bigint", "傷亡總計"),
            Field("casualties_per_accident", "double", "平均傷亡/件"),
        ),
    ),
    "time-periods": Report(
        lambda tables: standard.period_report(tables.accidents),
        ExportSpec(
            "時段統計", Field("time_period", "string", "時段"), ACCIDENTS, SHARE_PCT
        ),
    ),
    "hourly": Report(
        lambda tables: standard.hourly_report(tables.accidents),
        ExportSpec("每小時統計", Field("hour", "int", "發生時"), ACCIDENTS, SHARE_PCT),
    ),
    "districts": Report(
        lambda tables: standard.district_report(tables.accidents),
        ExportSpec(
            "行政區統計",
            Field("district", "string", "行政區"),
            ACCIDENTS,
            DEATHS,
            INJURIES,
            SHARE_PCT,
            CUMULATIVE_PCT,
        ),
    ),
    "causes": Report(
        lambda tables: standard.cause_report(tables.accidents, tables.cause_codes),
        ExportSpec("肇因統計", *CAUSE_FIELDS, ACCIDENTS, SHARE_PCT, CUMULATIVE_PCT),
    ),
    "vehicles": Report(
        lambda tables: standard.vehicle_report(tables.parties, tables.vehicle_codes),
        ExportSpec(
            "車種統計",
            *VEHICLE_FIELDS,
            Field("parties", "bigint", "涉入件數"),
            SHARE_PCT,
        ),
    ),
    "cause-vehicle-cross": Report(
        lambda tables: standard.cause_vehicle_report(*tables),
        ExportSpec(
            "肇因車種交叉統計",
            *CAUSE_FIELDS,
            Field("vehicle_rank", "int", "排名"),
            *VEHICLE_FIELDS,
            Field("parties", "bigint", "涉入人次"),
            Field("share_pct", "double", "佔該肇因比例(%)"),
        ),
    ),
    "gender": Report(
        lambda tables: standard.gender_report(tables.parties),
        ExportSpec(
            "性別統計",
            Field("gender_code", "int", "性別代碼"),
            GENDER_LABEL,
            PARTIES,
            SHARE_PCT,
        ),
    ),
    "age": Report(
        lambda tables: standard.age_report(tables.parties),
        ExportSpec(
            "年齡統計", Field("age_band", "string", "年齡組"), PARTIES, SHARE_PCT
        ),
    ),
    "weather": Report(
        lambda tables: standard.rain_report(tables.accidents),
        ExportSpec(
            "天氣月份統計",
            MONTH,
            ACCIDENTS,
            Field("rain_accidents", "bigint", "雨天事故件數"),
            Field("rain_pct", "double", "雨天佔比(%)"),
        ),
    ),
}


def find_report(name: str) -> Report:
    """Look up a report by exact name, or raise a ``ValueError`` listing the valid names."""
    if name not in REPORTS:
        raise ValueError(
            f"Unknown report {name!r}; the reports are {', '.join(REPORTS)}"
        )
    return REPORTS[name]


def build_json_records(tables: Tables, name: str) -> DataFrame:
    """Serialize a report to one JSON ``record`` per ``record_no``, using export headers as keys and keeping nulls."""
    report = find_report(name)
    json_fields = (field for field in report.sheet.fields if field != GENDER_LABEL)
    struct_args = ", ".join(
        f"{literal(field.header)}, {field.name}" for field in json_fields
    )
    return with_record_numbers(report.compute(tables)).selectExpr(
        "record_no",
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false')) AS record",
    )
