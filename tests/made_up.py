"""Build source tables for the tests. All records, locations and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadrisk import codes
from roadrisk.register.code_lists import CAUSE_LABELS, VEHICLE_LABELS
from roadrisk.schema import PARTY_FIELD_NAMES, PARTY_FIELDS, SOURCE_SCHEMAS
from tests.support import Row

INT_MAX = 2**31 - 1
NAN, INF = float("nan"), float("inf")
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
HEADERS = {field.name: field.header for field in PARTY_FIELDS}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# Each field maps to (typical values, edge cases). The first typical value is the default in record().
_SCENE_VALUE_CHOICES = {
    "roc_year": ([113, 112, 110], [-1911, 8089, INT_MAX, -400]),
    "month": ([3, 2, 4, 10, 11], [0, 13, 14, -5]),
    "day": ([5, 1, 2, 3, 28, 29, 30], [0, 31, 32]),
    "hour": ([14, 0, 5, 6, 11, 12, 17, 18, 23], [-1, 24, INT_MAX]),
    "minute": ([30, 0, 1, 59], [60, -1]),
    "district": (
        ["03雲汀區", "03雲汀區", "01青岫區", "02霽川區"],
        ["", "03雲汀區 ", "０３雲汀區", "𠀀區", 'a,"b"', "#1", "1\n2"],
    ),
    "location": (
        ["許功蓋路口", "碁街1號", "碁街 １號", "B1 Gate", "ｂ１　gate", "環道"],
        [
            "",
            " ",
            " padded ",
            'say "hi", twice',
            "back\\slash\\",
            "one\r\ntwo",
            "lone\rreturn",
            "É\tⅫ",
            "𠀀",
            "長" * 3000,
        ],
    ),
    "severity_code": ([2, 2, 1], [3]),
    "deaths_24h": ([0, 0, 0, 0, 1], [-1, INT_MAX]),
    "deaths_2_30d": ([0, 0, 0, 0, 0, 0, 2], [-3, INT_MAX]),
    "injuries": ([1, 0, 2, 3], [-7, INT_MAX]),
    "weather_code": ([8, 6, 6, 7], [0, 10]),
    "speed_limit": ([50, 30, 40, 70, 110], [0, 111, 502, -10]),
    "lon": (
        [121.52, 121.521, 121.5225, 121.529999, 121.53],
        [0.0, -0.0, -0.01, -0.010001, 181.0, NAN, INF],
    ),
    "lat": ([25.05, 25.051, 25.052, 25.06], [0.0, -25.0499, 121.5, NAN, -INF]),
}
_PARTY_VALUE_CHOICES = {
    "vehicle_code": (
        ["B03", "B03", "B01", "C03", "C03", "B12", "A02", "A11", "F01", "H01"],
        [
            "",
            "C",
            "c03",
            " C03",
            "Ｃ03",
            "B09",
            "Z99",
            "A21",
            "A31",
            "A41",
            "D03",
            "E01",
            "G06",
            "𠀀",
        ],
    ),
    "gender_code": ([1, 2], [0, 3, 4, 5, 6]),
    "age": ([40, 0, 17, 18, 30, 31, 45, 46, 60, 61], [-1, 124]),
    "injury_code": ([2, 3], [5]),
    "cause_code_individual": (
        [9, 108, 108, 44, 24, 124, 3, 16],
        [2**40, -4, *range(70, 82)],
    ),
    "cause_code_main": ([9, 108], [26]),
    "drinking_code": ([1, 2], [11]),
    "license_code": ([1], [9]),
    "hit_and_run_code": ([1], [2]),
}


def record(**values) -> Row:
    """Build a default first-party record, overriding fields with ``values``."""
    return {
        "party_seq": 1,
        **{
            name: typical[0]
            for name, (typical, _) in (
                _SCENE_VALUE_CHOICES | _PARTY_VALUE_CHOICES
            ).items()
        },
        **values,
    }


def register(*records: Row) -> list[Row]:
    return [
        {"row_pos": position, **fields} for position, fields in enumerate(records, 1)
    ]


def make_feed_row(feed_pos: int, delivery_id: int = 1, **values) -> Row:
    return {
        "feed_pos": feed_pos,
        "delivery_id": delivery_id,
        "sent_at": NEW_YEAR,
        **record(**values),
    }


def make_revision_row(
    revision_id: int, row_pos: int, days: int = 0, is_deleted: bool = False, **values
) -> Row:
    metadata = {
        "revision_id": revision_id,
        "revised_at": NEW_YEAR + timedelta(days),
        "is_deleted": is_deleted,
    }
    return {"row_pos": row_pos, **metadata, **record(**values)}


def format_csv_line(values: Row, columns=PARTY_FIELD_NAMES) -> bytes:
    texts = ("" if values.get(name) is None else str(values[name]) for name in columns)
    return ",".join(
        '"' + text.replace('"', '""') + '"' if "," in text else text for text in texts
    ).encode("cp950")


def write_csv(path: Path, *lines: bytes | Row) -> None:
    """Write a source CSV file with the standard header; ``lines`` are records or raw bytes."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        b"".join(
            (line if isinstance(line, bytes) else format_csv_line(line)) + b"\r\n"
            for line in (HEADERS, *lines)
        )
    )


def make_arrow_table(name: str, rows: list[Row]) -> pa.Table:
    columns = (column.split() for column in SOURCE_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def make_source_df(spark: SparkSession, name: str, rows: list[Row]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_dataset(folder: Path, **tables: list[Row]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables use default rows if defined, else are empty."""
    tables.setdefault(
        "cause_labels",
        [{"code": code, "label": label} for code, label in CAUSE_LABELS.items()],
    )
    labels_with_duplicate = {**VEHICLE_LABELS, "B01": VEHICLE_LABELS["B03"]}
    tables.setdefault(
        "vehicle_labels",
        [
            {"code": code, "label": label}
            for code, label in labels_with_duplicate.items()
        ],
    )
    tables.setdefault("published_totals", _make_published_totals())
    tables.setdefault("saved_filters", _make_saved_filters())
    tables.setdefault("search_requests", _make_search_requests())
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Row]]:
    """Generate randomly ordered tables with nulls, extreme values, duplicates and position gaps."""
    rng = random.Random(seed)
    records = _generate_edge_case_records(rng, accidents=1200)
    party_rows = [
        {"row_pos": position, **fields}
        for position, fields in zip(_generate_positions(rng, len(records)), records)
    ]
    tables = {
        "party_rows": party_rows,
        "party_feed": _generate_edge_case_feed(rng),
        "party_revisions": _generate_edge_case_revisions(
            rng, [row["row_pos"] for row in party_rows]
        ),
        "csv_lines": _generate_edge_case_files(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _sample_values(rng: random.Random, choices: dict) -> Row:
    return {
        name: rng.choice(rng.choices([typical, edge_cases, [None]], [88, 8, 4])[0])
        for name, (typical, edge_cases) in choices.items()
    }


def _generate_edge_case_records(rng: random.Random, accidents: int) -> list[Row]:
    party_groups = []
    for _ in range(accidents):
        scene, n_parties = (
            _sample_values(rng, _SCENE_VALUE_CHOICES),
            rng.choices([1, 2, 3, 6, 150], [30, 50, 15, 4.8, 0.2])[0],
        )
        party_seqs = [
            seq if rng.random() < 0.97 else rng.choice([None, 0, 1, 2, 9])
            for seq in range(1, n_parties + 1)
        ]
        party_groups.append(
            [
                {"party_seq": seq, **scene, **_sample_values(rng, _PARTY_VALUE_CHOICES)}
                for seq in party_seqs
            ]
        )
        if rng.random() < 0.08:
            first, *others = rng.choice(party_groups[:25])
            party_groups.append(
                [first, *(others if rng.random() < 0.7 else reversed(others))]
            )
    return [
        record(party_seq=2),
        *(fields for group in party_groups for fields in group),
    ]


def _generate_positions(rng: random.Random, count: int) -> list[int]:
    positions = [-(2**63), -1000]
    while len(positions) < count - 1:
        positions.append(
            positions[-1] + rng.choices([1, 2, 64, 2**17, 2**45], [90, 6, 2, 1, 1])[0]
        )
    return [*positions, 2**63 - 1]


def _generate_edge_case_feed(rng: random.Random) -> list[Row]:
    records = _generate_edge_case_records(rng, accidents=900)
    feed = []
    delivery_id = -5
    for position, fields in zip(_generate_positions(rng, len(records)), records):
        delivery_id += rng.random() < 0.1
        metadata = {
            "delivery_id": 10**12 if rng.random() < 0.3 else delivery_id,
            "sent_at": NEW_YEAR + timedelta(rng.random()),
        }
        feed.append({"feed_pos": position, **metadata, **fields})
    return feed + rng.choices(feed, k=200)


def _generate_edge_case_revisions(
    rng: random.Random, positions: list[int]
) -> list[Row]:
    targets = [
        *rng.sample(positions, 120),
        positions[0],
        positions[-1],
        *range(-2000, -1970),
    ]
    revisions = [
        make_revision_row(
            revision_id,
            rng.choice(targets),
            days=rng.randrange(4),
            is_deleted=rng.random() < 0.3,
            **fields,
        )
        for revision_id, fields in enumerate(
            _generate_edge_case_records(rng, accidents=200)
        )
    ]
    return revisions + rng.choices(revisions, k=40)


def _generate_edge_case_files(rng: random.Random) -> list[Row]:
    def generate_lines(accidents: int, columns=PARTY_FIELD_NAMES) -> list[bytes]:
        def is_writable(value) -> bool:
            return not set(str(value)) & set("\r\n𠀀ÉⅫ")

        records = [
            fields
            for fields in _generate_edge_case_records(rng, accidents)
            if all(map(is_writable, fields.values()))
        ]
        return [
            format_csv_line({**HEADERS, "note": "附註"}, columns),
            *(format_csv_line(fields, columns) for fields in records),
        ]

    valid_line = format_csv_line(record())
    numeric_edge_cases = [
        "108.0",
        "050",
        " 7 ",
        "+3",
        "-0",
        "108.5",
        "1e2",
        "7.",
        ".5",
        " ",
        "七",
        "１",
        str(INT_MAX + 1),
        "9" * 5000,
    ]
    malformed_lines = [
        *(
            format_csv_line(record(**{name: text}))
            for name in ("age", "lon", "cause_code_main")
            for text in numeric_edge_cases
        ),
        *(
            format_csv_line(record(location="?")).replace(b"?", text)
            for text in (b'a"b', b'"a"b', b'""', b'"open', b"\xff\xff", b"\xa4")
        ),
        *(
            valid_line[:10],
            valid_line + b",",
            b"",
            b" ",
            b",",
            b"," * 24,
            format_csv_line(HEADERS),
        ),
    ]
    files = {
        "a 1+1%20.csv": [b"", *generate_lines(300), *malformed_lines],
        "a.csv": generate_lines(200, ["note", *reversed(PARTY_FIELD_NAMES), "age"]),
        "a=b:c.csv": generate_lines(3, PARTY_FIELD_NAMES[1:]),
        "_B.csv": generate_lines(100),
        "bad header.csv": [b"\xff\xff," + format_csv_line(HEADERS), valid_line],
        "header only.csv": [format_csv_line(HEADERS)],
        "blank.csv": [b""],
        "事故.csv": generate_lines(200),
    }
    indexed_lines = enumerate(
        (name, line) for name, content in files.items() for line in content
    )
    return [
        {"line_id": 3 * index - 50, "file_name": name, "line_bytes": line}
        for index, (name, line) in indexed_lines
    ]


def _make_published_totals() -> list[Row]:
    rows = [
        (2024, "total_accidents", 300),
        (2024, " Total_Accidents", -7),
        (2024, "injuries", None),
        (2024, None, 1),
        (None, "injuries", 2),
        (1999, "injuries", 3),
        (2023, "deaths_24h", 0),
        (2023, "near_misses", 4),
    ]
    return [
        dict(zip(("figure_id", "year", "item", "amount"), (figure_id, *row)))
        for figure_id, row in enumerate(rows)
    ]


def _make_saved_filters() -> list[Row]:
    filters = [
        {},
        {"month_from": 10, "month_to": 3, "districts": []},
        {"month_from": 13},
        {"month_from": -INT_MAX, "month_to": INT_MAX},
        {"month_from": 14, "month_to": 20},
        {"month_to": 0, "severities": ["A1", "A1"]},
        {"districts": [None]},
        {
            "districts": ["", "03雲汀區", None],
            "periods": [codes.NIGHT],
            "vehicle_categories": ["機車", "其他車"],
        },
    ]
    return [
        {"filter_id": filter_id, **criteria}
        for filter_id, criteria in enumerate(filters)
    ]


def _make_search_requests() -> list[Row]:
    requests = [
        {},
        {"hour": 0, "page_limit": 1000},
        {"district": "", "page_limit": 1},
        {"district": "03雲汀區", "page_offset": 77, "page_limit": 300},
        {"month": 3, "district": "01青岫區", "severity": "A2", "hour": 14},
        {"severity": "A1", "page_offset": INT_MAX, "page_limit": 1000},
        {"district": "nowhere"},
        {"month": 13},
        {"hour": 24},
        {"severity": "a1"},
        {"page_limit": 0},
        {"page_limit": 1001},
        {"page_offset": -1},
    ]
    return [
        {"request_id": request_id, **params}
        for request_id, params in enumerate(requests)
    ]
