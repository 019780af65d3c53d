"""Schemas for party records and the source tables.

A party is one person, vehicle or object in an accident. Records have no accident key: an accident is a sequence of
consecutive records starting at party 1, and that first record provides the accident-level attributes.
"""

from typing import NamedTuple


class Field(NamedTuple):
    """A column's name, Spark type and CSV header."""

    name: str
    type: str
    header: str


# The fields of a party record, with their headers in the published CSV files.
PARTY_FIELDS = (
    Field("party_seq", "int", "當事人序號"),
    Field("roc_year", "int", "發生年度"),
    Field("month", "int", "發生月"),
    Field("day", "int", "發生日"),
    Field("hour", "int", "發生時-Hours"),
    Field("minute", "int", "發生分"),
    Field("district", "string", "區序"),
    Field("location", "string", "肇事地點"),
    Field("severity_code", "int", "處理別-編號"),
    Field("deaths_24h", "int", "死亡人數"),
    Field("deaths_2_30d", "int", "2-30日死亡人數"),
    Field("injuries", "int", "受傷人數"),
    Field("weather_code", "int", "天候"),
    Field("speed_limit", "int", "速限-速度限制"),
    Field("lon", "double", "座標-X"),
    Field("lat", "double", "座標-Y"),
    Field("vehicle_code", "string", "車種"),
    Field("gender_code", "int", "性別"),
    Field("age", "int", "年齡"),
    Field("injury_code", "int", "受傷程度"),
    Field("cause_code_individual", "bigint", "肇因碼-個別"),
    Field("cause_code_main", "bigint", "肇因碼-主要"),
    Field("drinking_code", "int", "飲酒情形"),
    Field("license_code", "int", "駕駛資格情形"),
    Field("hit_and_run_code", "int", "個人肇逃否"),
)
PARTY_FIELD_NAMES = tuple(field.name for field in PARTY_FIELDS)
PARTY_RECORD_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in PARTY_FIELDS)

SOURCE_SCHEMAS = {
    "party_rows": f"row_pos bigint, {PARTY_RECORD_SCHEMA}",
    "party_feed": f"feed_pos bigint, delivery_id bigint, sent_at timestamp, {PARTY_RECORD_SCHEMA}",
    "party_revisions": f"revision_id bigint, row_pos bigint, revised_at timestamp, is_deleted boolean, {PARTY_RECORD_SCHEMA}",
    "csv_lines": "line_id bigint, file_name string, line_bytes binary",
    "cause_labels": "code bigint, label string",
    "vehicle_labels": "code string, label string",
    "published_totals": "figure_id bigint, year int, item string, amount bigint",
    "saved_filters": (
        "filter_id bigint, month_from int, month_to int, districts array<string>, periods array<string>, "
        "severities array<string>, vehicle_categories array<string>"
    ),
    "search_requests": (
        "request_id bigint, month int, district string, severity string, hour int, page_limit int, page_offset int"
    ),
}
