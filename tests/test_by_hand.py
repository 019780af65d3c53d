"""Query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from roadrisk.dashboard import queries as dashboard
from roadrisk.places import queries as places
from roadrisk.quality import queries as quality
from roadrisk.register import queries as registers
from roadrisk.reports import queries as reports
from roadrisk.streaming import queries as streaming
from tests.made_up import (
    NAN,
    record,
    register,
    make_revision_row,
    make_feed_row,
    write_dataset,
)
from tests.support import collect_rows

LABELS = {
    "cause_labels": [{"code": 9, "label": "turning"}, {"code": 3, "label": "speeding"}],
    "vehicle_labels": [
        {"code": code, "label": label}
        for code, label in {"B01": "car", "B03": "car", "C03": "moped"}.items()
    ],
}


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query, records=(), *args, **tables) -> list[tuple]:
        data_dir = write_dataset(
            tmp_path_factory.mktemp("by_hand"),
            party_rows=register(*records),
            **LABELS,
            **tables
        )
        return sorted(
            (
                tuple(row.values())
                for row in collect_rows(query(spark, data_dir, *args))
            ),
            key=repr,
        )

    return run_query


def make_record_on_date(day: date, **overrides):
    return record(roc_year=day.year - 1911, month=day.month, day=day.day, **overrides)


def test_anomaly_detection_ignores_outlier_year_and_flags_spike_once(run):
    start = date(2024, 1, 1)
    baseline = [
        make_record_on_date(start + timedelta(offset), district="D")
        for offset in range(120)
    ] * 20
    baseline.append(make_record_on_date(date(2014, 1, 1), district="D"))
    assert run(reports.unusual_days, baseline) == []
    spike = [make_record_on_date(date(2024, 4, 1), district="D", weather_code=6)] * 20
    assert run(reports.unusual_days, baseline + spike) == [
        ("D", date(2024, 4, 1), 40, 20, 20, 4)
    ]


def test_fault_ratios_count_only_unambiguous_two_party_accidents(run):
    def make_accident(*parties):
        return [
            record(party_seq=seq, vehicle_code=code, cause_code_individual=cause)
            for seq, (code, cause) in enumerate(parties, 1)
        ]

    eligible = (
        make_accident(("B03", 9), ("C03", 7)) * 3
        + make_accident(("B03", 7), ("C03", 9)) * 2
    )
    excluded = (
        make_accident(("B03", 9), ("C03", 9))
        + make_accident(("B03", 9), ("C03", 7), ("C03", 7))
        + make_accident(("B03", 9))
    )
    assert run(reports.fault_ratios, eligible + excluded, [7]) == [
        ("小客車", "31-45歲", 3, 2, 1.5),
        ("機車", "31-45歲", 2, 3, 0.67),
    ]


def test_district_trend_compares_with_previous_calendar_year(run):
    years = {"A": [110, 110, 111, 111, 111, 113], "B": [111] * 3}
    records = [
        record(district=name, roc_year=year, deaths_24h=int(year == 113))
        for name in years
        for year in years[name]
    ]
    assert run(reports.yearly_district_trend, records) == [
        (2021, "A", 2, 0, 1, 0, None),
        (2022, "A", 3, 0, 1, 2, 50),
        (2022, "B", 3, 0, 2, 0, None),
        (2024, "A", 1, 1, 1, 0, None),
    ]


def test_filing_delay_percentages_exclude_invalid_timestamps(run):
    times = [(31, 23), (31, 22), (25, 0), (24, 0), (31, None)]
    feed = [
        make_feed_row(n, district="D", month=12, day=day, hour=hour, minute=0)
        for n, (day, hour) in enumerate(times)
    ]
    future_dated_row = make_feed_row(9, district="D", roc_year=114)
    assert run(
        quality.filing_delays, party_feed=[*feed, feed[0], future_dated_row]
    ) == [("D", 6, 4, 25, 50, 75, 192)]


def test_collision_pairs_count_accident_once_per_other_party_type(run):
    other_parties = [
        record(party_seq=2, vehicle_code=code) for code in ("C03", "C01", "F01", None)
    ]
    records = [
        other_parties[0],
        record(deaths_24h=1),
        *other_parties,
        record(),
        other_parties[0],
        record(),
        other_parties[3],
    ]
    assert run(reports.collision_pairs, records) == [
        ("小客車", "慢車", 1, 1, 100),
        ("小客車", "機車", 2, 1, 50),
        ("小客車", None, 1, 0, 0),
    ]


def test_site_history_uses_365_day_lookback_excluding_same_day(run):
    day = date(2024, 3, 5)
    offsets_and_deaths = [(0, 1), (0, 0), (365, 1), (366, 0)]
    records = [
        make_record_on_date(day - timedelta(offset), location="X", deaths_24h=deaths)
        for offset, deaths in offsets_and_deaths
    ]
    assert run(
        places.fatal_site_history,
        [*records, make_record_on_date(day, location="Y", deaths_24h=1)],
    ) == [
        (1, day, "X", 1, 1, 365),
        (3, day - timedelta(365), "X", 1, 0, 1),
        (5, day, "Y", 0, 0, None),
    ]


def test_density_surface_sums_weights_of_neighbouring_accidents(run):
    records = [
        record(lon=0.0005, lat=-0.0005),
        record(lon=0.001, lat=-0.001),
        record(lon=NAN),
        record(month=13),
    ]
    cells = {row[:2]: row[2:] for row in run(places.density_surface, records)}
    assert len(cells) == 6 * 5
    weights = dict(enumerate((1, 5, 10, 10, 5, 1), -2))
    assert [cells[x, -1] for x in weights] == [
        (int(x in (0, 1)), 6 * weights[x] / 256) for x in weights
    ]
    assert cells[3, 1] == (0, 1 / 256)


def test_field_profile_distinguishes_nulls_from_suspect_values(run):
    invalid_records = [
        record(hour=24, age=None, district=""),
        record(hour=None, vehicle_code="b03", lon=NAN),
    ]
    records = [*invalid_records, record(speed_limit=110)]
    profile = run(quality.field_quality_profile, records)
    assert len(profile) == 24 and {
        (year, count) for year, _, count, _, _ in profile
    } == {(113, 3)}
    assert {
        name: (nulls, suspect)
        for _, name, _, nulls, suspect in profile
        if nulls or suspect
    } == {
        "hour": (1, 1),
        "age": (1, 0),
        "district": (0, 1),
        "vehicle_code": (0, 1),
        "lon": (0, 1),
    }


def test_audit_reports_orphans_sequence_gaps_and_mismatched_records(run):
    valid_run = [record(), record(party_seq=2)]
    run_with_gap = [record(), record(party_seq=3)]
    records = [
        record(party_seq=2),
        *valid_run,
        *run_with_gap,
        record(),
        record(party_seq=2, minute=None),
    ]
    assert run(quality.accident_run_audit, records) == [
        (0, 1, 1, True, True, 0),
        (2, 4, 2, False, True, 0),
        (3, 6, 2, False, False, 1),
    ]


def test_duplicate_accidents_require_same_parties_in_same_order(run):
    first = record(lon=NAN)
    child = record(party_seq=2, age=9)
    senior = record(party_seq=2, age=90)
    records = [
        first,
        child,
        senior,
        first,
        senior,
        child,
        first,
        child,
        *[first, child, senior] * 2,
    ]
    assert run(quality.duplicate_accidents, records) == [(4, 1, 3, 3), (5, 1, 3, 3)]


RANKING_RECORDS = [
    record(party_seq=2, vehicle_code="C03"),
    record(district="B"),
    record(party_seq=2, vehicle_code="B01"),
    record(party_seq=3, vehicle_code="C03"),
    record(party_seq=4, vehicle_code="Z99"),
    record(district="A", vehicle_code="C03", cause_code_individual=3),
    record(district=None, vehicle_code="A11", cause_code_individual=77),
    record(party_seq=2, cause_code_individual=77),
    record(district="A", month=None),
    record(party_seq=2),
]


def test_rankings_group_by_label_and_exclude_orphans_and_null_months(run):
    assert run(dashboard.top_vehicles, RANKING_RECORDS) == [
        (1, "car", 3),
        (2, "moped", 2),
    ]
    assert run(dashboard.top_cause_vehicles, RANKING_RECORDS) == [
        (1, 3, "speeding", "moped", 1, 100),
        (2, 9, "turning", "car", 2, 50),
        (2, 9, "turning", "moped", 1, 25),
    ]


def test_filter_options_use_first_parties_with_known_vehicle_codes(run):
    assert run(dashboard.filter_options, RANKING_RECORDS) == [
        ("district", "A", 1),
        ("district", "B", 2),
        ("vehicle_category", "小客車", 1),
        ("vehicle_category", "機車", 2),
    ]


def test_revisions_restate_totals_across_months(run):
    revisions = [
        make_revision_row(1, 1, month=4, deaths_2_30d=1),
        make_revision_row(2, 2, is_deleted=True),
        make_revision_row(3, 9, month=4, injuries=5),
    ]
    assert run(
        registers.restated_months,
        [record(), record(), record(month=5)],
        party_revisions=revisions,
    ) == [
        (2024, 3, 2, 0, 0, 0, 2, 0, True),
        (2024, 4, 0, 2, 0, 1, 0, 6, True),
        (2024, 5, 1, 1, 0, 0, 1, 1, False),
    ]


def test_accident_is_counted_once_in_each_of_three_sliding_windows(run):
    feed = [
        make_feed_row(1, hour=2, district="D"),
        make_feed_row(1, hour=2, district="D"),
        make_feed_row(2, hour=4, district="D", weather_code=6),
    ]
    expected_counts = [(1, 0, 1), (1, 0, 1), (2, 1, 2), (1, 1, 1), (1, 1, 1)]
    assert run(
        streaming.stream_district_windows,
        party_feed=[*feed, make_feed_row(3, party_seq=2), make_feed_row(4, hour=24)],
    ) == [
        (datetime(2024, 3, 5, hour, tzinfo=UTC), "D", *counts)
        for hour, counts in enumerate(expected_counts)
    ]


def test_coordinate_repair_uses_first_applicable_strategy(run):
    valid_coords = [(-2.0, 4.0), (-1.0, 3.0), (-1.0, 1.0), (5.0, 2.0)]
    records = [
        *(record(location="B1 Gate", lon=lon, lat=lat) for lon, lat in valid_coords),
        record(location="B1 Gate", lon=25.0, lat=121.0),
        record(location="ｂ１　gate", lon=0.0, lat=3.0),
        record(location="elsewhere", lon=NAN),
        record(location=" ", lon=180.0, lat=-90.0),
        record(location=" ", lon=None),
    ]
    assert run(places.repair_coordinates, records) == [
        *(
            (accident_id, *point, "recorded", None)
            for accident_id, point in enumerate(valid_coords, 1)
        ),
        (5, 121, 25, "swapped", None),
        (6, -1, 2, "site", 4),
        (7, None, None, "none", None),
        (8, 180, -90, "recorded", None),
        (9, None, None, "none", None),
    ]
