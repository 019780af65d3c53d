"""Tests for reports on hand-checked rows and for reports that have no SQL equivalent."""

from collections import Counter, defaultdict

import pytest

from roadrisk.dataset import Dataset
from roadrisk.functions.measures import rounded_ratio
from roadrisk.models import queries as models
from roadrisk.reports import catalog, queries
from roadrisk.reports.reconciliation import reconcile
from roadrisk.sources.literals import create_literal_df
from tests import brute_force
from tests.made_up import record, register, write_dataset
from tests.published import REPORT_FILES
from tests.support import assert_same_rows, collect_rows, run_reference_sql

# Synthetic edge cases that distinguish the report logic from plausible alternatives. The first row has no accident.
EDGE_COLUMNS = (
    "party_seq",
    "month",
    "district",
    "severity_code",
    "deaths_24h",
    "deaths_2_30d",
    "injuries",
    "vehicle_code",
    "gender_code",
    "age",
    "cause_code_individual",
)
EDGE_ROWS = [
    (2, 1, "D03", 2, 0, 0, 1, "C03", 1, 17, 108),
    (1, 1, "D03", 1, 1, 0, 0, "A11", 1, 18, 9),
    (2, 1, "D03", 1, 1, 0, 0, "C03", 2, 30, 9),
    (3, 1, "D03", 1, 1, 0, 0, None, 3, -1, 9),
    (1, 2, "D03", 2, 0, 1, 1, "B03", 2, 31, 9),
    (2, 2, "D03", 2, 0, 1, 1, "H01", 1, 45, 44),
    (1, 10, "D05", 2, 0, 0, 2, "B09", 1, 46, 108),
    (2, 10, "D05", 2, 0, 0, 2, "C03", 2, 60, 108),
    (1, 10, "D05", 1, 1, None, 0, "Z99", None, 61, 3),
    (1, 12, None, 3, 0, 0, 1, "C", 6, 0, None),
]
EDGE_RESULTS = {
    "summary_totals": [(5, 2, 2, 2, 1, 4)],
    "monthly_report": [
        (1, 1, 1, 0, 1, 1.0),
        (2, 1, 0, 1, 1, 1.0),
        (10, 2, 1, 2, 3, 1.5),
        (12, 1, 0, 1, 1, 1.0),
    ],
    "district_report": [
        ("D03", 2, 1, 1, 40, 40),
        ("D05", 2, 1, 2, 40, 80),
        (None, 1, 0, 1, 20, 100),
    ],
    "cause_report": [(9, 2, 40, 40), (3, 1, 20, 60), (108, 1, 20, 80)],
    "vehicle_report": [
        ("C03", 3, 33.33),
        *((code, 1, 11.11) for code in ("A11", "B03", "B09", "C", "H01", "Z99")),
    ],
    "gender_report": [(1, 4, 40), (2, 3, 30), (3, 1, 10), (6, 1, 10)],
    "age_report": [
        ("未滿18歲", 2, 20),
        ("18-30歲", 2, 20),
        ("31-45歲", 2, 20),
        ("46-60歲", 2, 20),
        ("60歲以上", 1, 10),
    ],
    "cause_vehicle_report": [
        *((9, rank, code, 1, 25) for rank, code in enumerate(("A11", "B03", "C03"), 1)),
        *((3, 1, "Z99", 1, 100), (108, 1, "C03", 2, 66.67), (108, 2, "B09", 1, 33.33)),
    ],
}


@pytest.fixture(scope="module")
def edge(tmp_path_factory) -> str:
    records = (record(**dict(zip(EDGE_COLUMNS, row))) for row in EDGE_ROWS)
    return write_dataset(tmp_path_factory.mktemp("edge"), party_rows=register(*records))


@pytest.mark.parametrize("name", EDGE_RESULTS)
def test_reports_match_hand_checked_results(spark, edge, name):
    report_df = getattr(queries, name)(spark, edge).drop(
        "cause_label", "vehicle_label", "gender_label"
    )
    assert report_df.collect() == EDGE_RESULTS[name]


def test_ratios_round_half_up_without_floating_point_error(spark):
    expected = {
        (1, 8): 0.13,
        (23, 40): 0.58,
        (201, 200): 1.01,
        (107, 40): 2.68,
        (-1, 8): -0.13,
        (2**62, 2**61): 2,
        (1, 0): None,
    }
    ratios_df = create_literal_df(spark, expected, "a bigint, b bigint").select(
        "a", "b", rounded_ratio("a", "b")
    )
    assert {(a, b): ratio for a, b, ratio in ratios_df.collect()} == expected


def test_json_records_use_report_headers_as_field_names(spark, data_dir):
    expected = [
        {"report": name, "record_no": record_no, "field_name": field_name}
        | {"text_value": value if isinstance(value, str) else None}
        | {"number_value": float(value) if isinstance(value, int | float) else None}
        for name, (query_name, _, header) in REPORT_FILES.items()
        for record_no, row in enumerate(run_reference_sql(data_dir, query_name), 1)
        for field_name, value in zip(header.split(","), row.values(), strict=True)
        if field_name != "性別"
    ]
    assert_same_rows(collect_rows(queries.named_report(spark, data_dir)), expected)


def test_unknown_report_error_lists_valid_names():
    with pytest.raises(ValueError, match=", ".join(REPORT_FILES)):
        catalog.find_report("Monthly")


def test_headline_findings_match_source_reports_and_models(spark, data_dir):
    hourly_rows = [
        row
        for row in run_reference_sql(data_dir, "hourly_report")
        if row["hour"] in range(24)
    ]
    peak_hour = max(hourly_rows, key=lambda row: row["accidents"])
    top_cause, top_vehicle, peak_month = (
        run_reference_sql(data_dir, name)[0]
        for name in ("cause_report", "cause_vehicle_report", "peak_rain_month")
    )
    odds_ratios = {
        row.term: row.odds_ratio
        for row in models.odds_ratios(spark, data_dir).collect()
    }
    assert {
        row.finding: row[1:]
        for row in queries.headline_findings(spark, data_dir).collect()
    } == {
        "peak_hour": (str(peak_hour["hour"]), peak_hour["share_pct"]),
        "top_five_districts": (
            None,
            run_reference_sql(data_dir, "district_report")[4]["cumulative_pct"],
        ),
        "top_cause": (str(top_cause["cause_code"]), top_cause["share_pct"]),
        "top_cause_vehicle": (top_vehicle["vehicle_code"], top_vehicle["share_pct"]),
        "peak_rain_month": (str(peak_month["month"]), peak_month["rain_pct"]),
        "rain_p_value": (
            None,
            models.chi_square_tests(spark, data_dir).first().p_value,
        ),
        "heavy_vehicle_odds": (None, odds_ratios["車種_大型車"]),
        "predawn_odds": (None, odds_ratios["時段_清晨 (00:00-05:59)"]),
        "speed_limit_odds": (None, odds_ratios["速限(每+10km/h)"]),
    }


def test_findings_without_source_data_are_omitted(spark, empty):
    assert queries.headline_findings(spark, empty).collect() == [
        ("rain_p_value", None, 1.0)
    ]


def test_age_quartiles_are_within_rank_error_bound(spark, data_dir):
    parties = [
        row
        for row in run_reference_sql(data_dir, "parties_table")
        if row["gender_code"] in (1, 2) and row["age"] is not None
    ]
    groups = brute_force.group_rows(parties, "vehicle_category", "gender_code")
    actual = queries.approx_age_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for category, gender, count, *quartiles in actual:
        ages = sorted(row["age"] for row in groups[category, gender])
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in [
                age
                for rank, age in enumerate(ages, 1)
                if abs(rank - probability * count) <= 0.01 * count + 1
            ]


def compute_expected_patterns(data_dir: str) -> list[tuple]:
    """Compute frequent itemsets by intersecting the sets of accident IDs for each item."""
    is_fatal_by_id = {
        row["accident_id"]: row["is_fatal"]
        for row in run_reference_sql(data_dir, "accidents_table")
    }
    ids_by_item = defaultdict(set)
    for row in run_reference_sql(data_dir, "parties_table"):
        for item_type, value in (
            ("cause", row["cause_code_individual"]),
            ("vehicle", row["vehicle_category"]),
        ):
            if value is not None:
                ids_by_item[f"{item_type}={value}"].add(row["accident_id"])

    def extend_itemset(itemset: list[str], accident_ids: set[int]):
        for item in ids_by_item:
            shared_ids = accident_ids & ids_by_item[item]
            if (
                [item] > itemset[-1:]
                and len(shared_ids) >= 10
                and 200 * len(shared_ids) >= len(is_fatal_by_id)
            ):
                yield "|".join([*itemset, item]), len(itemset) + 1, len(
                    shared_ids
                ), sum(map(is_fatal_by_id.get, shared_ids))
                yield from extend_itemset([*itemset, item], shared_ids)

    return sorted(extend_itemset([], set(is_fatal_by_id)))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_patterns_match_reference_frequent_itemsets(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert sorted(
        queries.cause_vehicle_patterns(spark, data_dir).collect()
    ) == compute_expected_patterns(data_dir)


def test_patterns_support_more_items_than_fit_in_one_bitmask_word(spark, tmp_path):
    records = [
        record(party_seq=seq, cause_code_individual=cause + seq)
        for cause in range(130)
        for seq in (1, 2)
    ] * 10
    data_dir = write_dataset(tmp_path, party_rows=register(*records))
    assert sorted(
        queries.cause_vehicle_patterns(spark, data_dir).collect()
    ) == compute_expected_patterns(data_dir)


def test_reconciliation_classifies_every_item(spark, edge):
    published_rows = [
        (2024, "total_accidents", 5),
        (2024, "injuries", 5),
        (2024, "deaths_24h", 0),
        (2023, "injuries", 7),
    ]
    published_df = create_literal_df(
        spark, published_rows, "year int, item string, amount int"
    )
    actual = {
        row[:2]: row[2:]
        for row in reconcile(
            Dataset(spark, edge).accidents, published_df, tolerance_pct=20
        ).collect()
    }
    assert actual[2024, "total_accidents"] == (5, 5, 0, 0, "equal")
    assert actual[2024, "injuries"] == (4, 5, -1, -20, "within_tolerance")
    assert actual[2024, "deaths_24h"] == (2, 0, 2, None, "differs")
    assert actual[2024, "a1_accidents"] == (2, None, None, None, "not_published")
    assert actual[2023, "injuries"] == (None, 7, None, None, "not_in_register")
