"""Tests for reading the published CSV files. The malformed lines are synthetic."""

import math
from codecs import BOM_UTF8
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from roadrisk.register import queries
from roadrisk.register.publication import Publication, with_global_record_numbers
from roadrisk.schema import PARTY_FIELD_NAMES
from roadrisk.session import settings
from roadrisk.sources.csv_batches import merge_multiline_records, parse_lines
from roadrisk.sources.party_csv import (
    RejectedRecordsError,
    validate_files,
    compute_split_totals,
    with_accident_ids,
)
from tests import brute_force
from tests.made_up import (
    HEADERS,
    INT_MAX,
    format_csv_line,
    make_source_df,
    record,
    register,
    write_csv,
)
from tests.support import assert_same_rows, collect_rows, read_source_rows

CSV_FRAGMENTS = [
    b",",
    b",",
    b'"',
    b'""',
    b"1",
    b"0",
    b".",
    b" ",
    b"-",
    b"+",
    b"\\",
    b"x",
    b"\xff",
    b"\xa4",
    "許".encode("cp950"),
]


def test_accepted_and_rejected_records_match_reference(spark, data_dir):
    accepted, rejected = brute_force.validate_archive(
        read_source_rows(data_dir, "csv_lines")
    )
    assert_same_rows(collect_rows(queries.read_party_csv(spark, data_dir)), accepted)
    assert_same_rows(
        collect_rows(queries.validate_party_csv(spark, data_dir)), rejected
    )


@hypothesis_settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(CSV_FRAGMENTS), min_size=1, max_size=12).map(b"".join),
        min_size=1,
        max_size=20,
    )
)
def test_batch_parsing_matches_line_by_line_parsing(lines):
    header = format_csv_line(
        HEADERS, ["location", "district", "lon", "age", *PARTY_FIELD_NAMES]
    )
    parsed = pa.table(
        parse_lines(pa.array(lines), pa.array([header] * len(lines)))
    ).to_pylist()
    assert [row.pop("reason") or row for row in parsed] == [
        brute_force.validate_line(header, line) for line in lines
    ]


@pytest.mark.parametrize("split_bytes", [700, 4096, 2**27])
def test_record_order_and_ids_are_independent_of_split_size(
    spark, tmp_path, split_bytes, any_join
):
    records = [
        record(age=age, party_seq=1 if age % 11 == 3 else 2) for age in range(150)
    ]
    write_csv(tmp_path / "b.csv", record(month=2, day=30), *records[100:])
    write_csv(tmp_path / "a +%41.csv", b"", *records[:100], b"")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxBytesPerBatch": "1000",
    }
    with settings(spark, split_conf):
        validated = validate_files(spark, str(tmp_path))
        actual = collect_rows(
            with_accident_ids(
                validated.accepted, compute_split_totals(validated.rows)
            ).orderBy("age")
        )
    assert [row["record_no"] for row in actual] == [*range(1, 101), *range(2, 52)]
    assert [row["accident_id"] for row in actual] == list(
        accumulate(row["party_seq"] == 1 for row in records)
    )
    assert actual[0]["file_name"] == "a +%41.csv"


def test_parser_rejects_exactly_the_invalid_dates():
    years = [-1911, -1910, -11, 89, 112, 113, 8088, 8089, INT_MAX, -INT_MAX, None]
    dates = product(
        years, [0, 1, 2, 4, 12, 13, INT_MAX, None], [0, 1, 28, 29, 30, 31, 32, None]
    )
    lines = [format_csv_line(record(roc_year=y, month=m, day=d)) for y, m, d in dates]
    header = format_csv_line(HEADERS)
    reasons = parse_lines(pa.array(lines), pa.array([header] * len(lines)))[
        "reason"
    ].to_pylist()
    assert reasons == [
        "date" if brute_force.validate_line(header, line) == "date" else None
        for line in lines
    ]


def test_single_file_read_preserves_characters_lost_by_other_big5_variants(
    spark, tmp_path
):
    write_csv(tmp_path / "one.csv", record(location="許功蓋碁の①"))
    assert (
        validate_files(spark, str(tmp_path / "one.csv"), strict=True)
        .accepted.first()
        .location
        == "許功蓋碁の①"
    )


def test_rejected_records_keep_raw_bytes_and_raise_in_strict_mode(spark, tmp_path):
    write_csv(tmp_path / "one.csv", record(), b"\xff\xff", record(month=2, day=30))
    rejected_df = validate_files(spark, str(tmp_path)).rejected.orderBy("record_no")
    assert tuple(rejected_df.first()) == ("one.csv", 2, "encoding", b"\xff\xff")
    with pytest.raises(
        RejectedRecordsError, match="1 for date, starting at record 3 of one.csv"
    ):
        validate_files(spark, str(tmp_path), strict=True)


def test_duplicate_file_names_are_rejected(spark, tmp_path):
    for year in ("2023", "2024"):
        write_csv(tmp_path / year / "parties.csv", record())
    with pytest.raises(ValueError, match="Two raw files are called parties.csv"):
        validate_files(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["", "absent"])
def test_missing_input_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="No raw party files"):
        validate_files(spark, str(tmp_path / name))


def test_bom_handling_is_independent_of_part_file_boundaries(spark, tmp_path):
    header = format_csv_line(HEADERS)
    valid_line = format_csv_line(record())
    lines = [header, BOM_UTF8 + valid_line, valid_line, BOM_UTF8, b"", valid_line]
    files = {
        f"{split_index}.csv": (lines[:split_index], lines[split_index:])
        for split_index in range(1, 6)
    }
    files["marked.csv"] = ([BOM_UTF8 + header], lines)
    for name, parts in files.items():
        (tmp_path / f"file_name={name}").mkdir()
        for part_index, (part, line_ending) in enumerate(zip(parts, (b"\r\n", b""))):
            (tmp_path / f"file_name={name}" / f"part-{part_index}").write_bytes(
                b"\r\n".join(part) + line_ending
            )
    (tmp_path / "plain[1].csv").write_bytes(
        BOM_UTF8 + header + b"\n" + valid_line + b"\n"
    )
    files["plain[1].csv"] = ([BOM_UTF8 + header, valid_line], [])

    archive = [
        {"file_name": name, "line_id": line_id, "line_bytes": line}
        for name, (first_part, second_part) in files.items()
        for line_id, line in enumerate(first_part + second_part)
    ]
    accepted, rejected = brute_force.validate_archive(archive)
    validated = validate_files(spark, list(map(str, tmp_path.iterdir())))
    assert_same_rows(collect_rows(validated.rejected.drop("line_bytes")), rejected)
    assert_same_rows(collect_rows(validated.accepted.select(*accepted[0])), accepted)


def test_bare_cr_line_endings_are_rejected(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(
        format_csv_line(HEADERS) + b"\r" + format_csv_line(record())
    )
    with pytest.raises(ValueError, match="bare CR"):
        validate_files(spark, str(tmp_path))


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(st.text('a,"\r\n', max_size=30))
def test_lines_inside_a_quoted_field_merge_into_one_record(text):
    expected = []
    for line in text.split("\n"):
        in_quotes = expected and brute_force.split_line(expected[-1]) is None
        expected.append(f"{expected.pop()}\n{line}" if in_quotes else line)
    lines = pa.array(text.replace("a", "許").encode("cp950").split(b"\n"))
    _, records = merge_multiline_records(lines, np.zeros(len(lines), bool))
    assert [
        record_bytes.decode("cp950").replace("許", "a")
        for record_bytes in records.to_pylist()
    ] == expected


def test_csv_round_trip_preserves_all_representable_values(spark, data_dir):
    def to_published_value(value):
        if isinstance(value, str):
            return (
                "".join(
                    c if c.encode("cp950", "replace").decode("cp950") == c else "?"
                    for c in value
                )
                or None
            )
        return None if isinstance(value, float) and not math.isfinite(value) else value

    def has_valid_date(row) -> bool:
        line = format_csv_line(
            {name: row[name] for name in ("roc_year", "month", "day")}
        )
        return brute_force.validate_line(format_csv_line(HEADERS), line) != "date"

    records = sorted(
        read_source_rows(data_dir, "party_rows"), key=lambda row: row["row_pos"]
    )
    expected = [
        {"record_no": record_no}
        | {name: to_published_value(row[name]) for name in PARTY_FIELD_NAMES}
        for record_no, row in enumerate(records, 1)
        if has_valid_date(row)
    ]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with settings(spark, small_batch_conf):
        assert_same_rows(
            collect_rows(queries.republish_party_csv(spark, data_dir)),
            expected,
            tolerance=0,
        )


def test_publishing_overwrites_previous_output_and_preserves_extreme_floats(
    spark, tmp_path
):
    publication = Publication(spark, str(tmp_path))
    for points in ([], [(1e-300, -1.7e308), (5e-324, 1e22)]):
        records = register(
            *(record(lon=lon, lat=lat, location='"\n\n•\r') for lon, lat in points)
        )
        publication.write(make_source_df(spark, "party_rows", records))
        loaded_df = (
            with_global_record_numbers(publication.load())
            .orderBy("record_no")
            .select("lon", "lat", "location")
        )
        assert loaded_df.collect() == [(*point, '"\n\n?\r') for point in points]
