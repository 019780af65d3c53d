"""Tests for the exports and the end-to-end analysis pipeline, verified against their output files."""

import csv
import json
from pathlib import Path

import pytest

from roadrisk import cli
from roadrisk.dashboard import queries as dashboard
from roadrisk.dashboard.filters import AccidentFilter
from roadrisk.dashboard.queries import labelled_accidents
from roadrisk.dashboard.views import DETAIL
from roadrisk.dataset import Dataset
from roadrisk.models import queries as models
from roadrisk.plans import exports, queries, serving
from roadrisk.plans.analysis import Analysis, parse_steps
from roadrisk.register.queries import build_tables
from roadrisk.register.warehouse import TablesNotBuiltError
from roadrisk.search import queries as search
from roadrisk.session import settings
from roadrisk.sources.files import Folder
from roadrisk.sources.party_csv import RejectedRecordsError
from roadrisk.streaming.queries import stream_ingest_csv
from tests import brute_force
from tests.made_up import record, write_csv, write_dataset
from tests.published import DETAIL_HEADER, MODEL_FILES, REPORT_FILES
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_source_rows,
    run_reference_sql,
)


def build_register_dataset(data_dir: str, output_dir: Path) -> tuple[str, list]:
    """Write a dataset from the archive's valid records and return its path along with those records."""
    valid_records, _ = brute_force.validate_archive(
        read_source_rows(data_dir, "csv_lines")
    )
    labels = {
        name: read_source_rows(data_dir, name)
        for name in ("cause_labels", "vehicle_labels")
    }
    party_rows = [
        {**row, "row_pos": position} for position, row in enumerate(valid_records)
    ]
    return write_dataset(output_dir, party_rows=party_rows, **labels), valid_records


def read_exported_csv(path: Path, header: str) -> list[list[str]]:
    assert path.read_bytes().startswith(f"{header}\n".encode("utf-8-sig"))
    with path.open(encoding="utf-8-sig", newline="") as csv_file:
        return list(csv.reader(csv_file))[1:]


def to_strings(values) -> list[str]:
    return ["" if value is None else str(value) for value in values]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def command(spark, capsys, *args) -> object:
    options = cli.build_parser().parse_args(map(str, args))
    options.command(Analysis(spark, options.folder), options)
    return json.loads(capsys.readouterr().out or "null")


@pytest.fixture(scope="module")
def loaded(sample, tmp_path_factory) -> str:
    return build_register_dataset(sample, tmp_path_factory.mktemp("loaded"))[0]


@pytest.fixture(scope="module")
def finished(spark, sample, tmp_path_factory) -> Path:
    """Run the full analysis on the sample files and return the output directory."""
    output_dir = tmp_path_factory.mktemp("analysis")
    dataset = Dataset(spark, sample)
    Analysis(spark, str(output_dir)).run(
        " models,db , stats,charts,db,",
        dataset.raw_files,
        dataset.cause_codes,
        dataset.vehicle_codes,
    )
    return output_dir


def test_batch_and_streaming_tables_match_valid_records(spark, data_dir, tmp_path):
    register_dir, valid_records = build_register_dataset(data_dir, tmp_path)
    records = run_reference_sql(register_dir, "clean_parties")
    parties = brute_force.group_rows(records, "accident_id")
    labels = {
        row["accident_id"]: row
        for row in run_reference_sql(register_dir, "labelled_accidents")
    }
    accidents = [
        {**row, "party_count": len(parties[row["accident_id"]])}
        | {
            name: labels[row["accident_id"]][name]
            for name in ("cause_label", "vehicle_label")
        }
        for row in run_reference_sql(register_dir, "accidents_table")
    ]
    assert_same_rows(collect_rows(build_tables(spark, data_dir)), accidents)

    columns = [
        "file_name",
        "record_no",
        *run_reference_sql(register_dir, "parties_table")[0],
    ]
    expected = [
        {name: (valid_records[row["row_pos"]] | row)[name] for name in columns}
        for row in records
    ]
    assert_same_rows(collect_rows(stream_ingest_csv(spark, data_dir)), expected)


def test_full_and_resumed_runs_produce_same_outputs(spark, sample, loaded):
    def get_row_count_and_total(query_name: str) -> tuple[int, int]:
        rows = run_reference_sql(loaded, query_name)
        return len(rows), sum(row.get("accidents", row.get("parties")) for row in rows)

    expected = [
        *(
            ("db", name, len(run_reference_sql(loaded, f"{name}_table")), None)
            for name in ("accidents", "parties")
        ),
        *(
            (
                "db",
                f"{kind}_codes",
                len(read_source_rows(sample, f"{kind}_labels")),
                None,
            )
            for kind in ("cause", "vehicle")
        ),
        *(
            ("stats", name, *get_row_count_and_total(query_name))
            for name, (query_name, _, _) in REPORT_FILES.items()
        ),
        ("charts", "rain_chart", *get_row_count_and_total("rain_report")),
        ("models", "chi_square_tests", 3, None),
        ("models", "odds_ratios", models.odds_ratios(spark, loaded).count(), None),
        (
            "models",
            "model_summary",
            1,
            len(run_reference_sql(loaded, "accidents_table")),
        ),
    ]
    assert queries.run_analysis(spark, sample).collect() == expected
    assert queries.resume_analysis(spark, sample).collect() == [
        (*row, 1 if row[0] == "db" else 2) for row in expected
    ]


def test_report_files_are_standard_csv(finished, loaded):
    assert {path.stem for path in (finished / "stats").glob("[!.]*")} == {
        name for _, name, _ in REPORT_FILES.values()
    }
    for query_name, name, header in REPORT_FILES.values():
        expected = [
            to_strings(row.values()) for row in run_reference_sql(loaded, query_name)
        ]
        assert read_exported_csv(finished / "stats" / f"{name}.csv", header) == expected


def test_model_files_include_headers_baselines_and_caveat(finished):
    chi_square_rows, _ = (
        read_exported_csv(finished / "models" / f"{name}.csv", header)
        for name, header in MODEL_FILES.items()
    )
    assert all(row[-1] in ("是", "否") for row in chi_square_rows)
    summary = (finished / "models" / "邏輯迴歸_模型摘要.csv").read_text(
        encoding="utf-8"
    )
    assert all(phrase in summary for phrase in ("下午", "小客車", "rare"))


def test_downstream_step_overwrites_outputs_without_modifying_tables(spark, finished):
    table_mtimes = get_file_mtimes(finished / "db")
    report_mtimes = get_file_mtimes(finished / "stats")
    Analysis(spark, str(finished)).run("stats")
    assert get_file_mtimes(finished / "db") == table_mtimes
    new_mtimes = get_file_mtimes(finished / "stats")
    assert new_mtimes.keys() == report_mtimes.keys() and all(
        new_mtimes[path] > report_mtimes[path] for path in report_mtimes
    )


def test_failed_strict_build_preserves_existing_tables(spark, finished, tmp_path):
    write_csv(tmp_path / "one.csv", record(), record(age="many"))
    mtimes_before = get_file_mtimes(finished)
    with pytest.raises(RejectedRecordsError):
        Analysis(spark, str(finished)).run(raw_files=str(tmp_path), strict=True)
    assert get_file_mtimes(finished) == mtimes_before


@pytest.mark.parametrize(
    ("steps", "error", "message"),
    [
        ("db,plots", ValueError, "plots"),
        ("db", FileNotFoundError, "raw party files"),
        ("stats", TablesNotBuiltError, "db step"),
    ],
)
def test_invalid_run_raises_descriptive_error_and_writes_nothing(
    spark, tmp_path, steps, error, message
):
    with pytest.raises(error, match=message):
        Analysis(spark, str(tmp_path)).run(steps)
    assert get_file_mtimes(tmp_path) == {}


def test_parse_steps_deduplicates_and_uses_pipeline_order():
    assert parse_steps(" models,db , stats,db,") == ["db", "stats", "models"]


def test_report_export_round_trip_preserves_row_order(spark, data_dir):
    expected = [
        (
            name,
            file_name,
            header,
            row_number,
            to_strings(row.values())[0] or None,
            row.get("accidents", row.get("parties")),
        )
        + (list(row.values())[-1],)
        for name, (query_name, file_name, header) in REPORT_FILES.items()
        for row_number, row in enumerate(run_reference_sql(data_dir, query_name), 1)
    ]
    assert sorted(queries.export_reports(spark, data_dir).collect()) == sorted(expected)


def test_empty_register_exports_header_only_reports(spark, empty):
    assert queries.export_reports(spark, empty).collect() == []


def test_exported_model_results_match_computed_results(spark, sample):
    expected = [
        {
            "output_name": name,
            "item": row.get("test", row.get("term", "fit")),
            "measure": measure,
            "amount": float(amount),
        }
        for name in exports.MODEL_EXPORT_SPECS
        for row in collect_rows(getattr(models, name)(spark, sample))
        for measure, amount in row.items()
        if measure not in ("test", "term")
    ]
    assert_same_rows(
        collect_rows(queries.export_model_results(spark, sample)),
        expected,
        tolerance=1e-10,
    )


def test_missing_model_results_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="卡方檢定結果"):
        exports.read_model_results(Folder(spark, str(tmp_path)))


def test_detail_export_preserves_order_and_special_characters_across_part_files(
    spark, awkward, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exports.export_detail(
            labelled_accidents(spark, awkward), AccidentFilter(), folder
        )
    accidents = sorted(
        run_reference_sql(awkward, "labelled_accidents"),
        key=lambda row: row["accident_id"],
    )
    expected = [
        {name: None if row[name] == "" else row[name] for name in DETAIL.columns}
        for row in accidents
        if row["month"] in range(1, 13)
    ]
    part_files = sorted((tmp_path / DETAIL.file_name(folder)).glob("part-*"))
    assert len(part_files) > 1
    assert [
        row
        for part_file in part_files
        for row in read_exported_csv(part_file, DETAIL_HEADER)
    ] == [to_strings(row.values()) for row in expected]
    assert_same_rows(collect_rows(DETAIL.read(folder)), expected)


def test_cli_queries_stored_tables(spark, capsys, finished, loaded, tmp_path):
    assert [command(spark, capsys, "summary", finished)] == run_reference_sql(
        loaded, "summary_totals"
    )
    age_report = command(spark, capsys, "report", finished, "age")
    assert [list(row.values()) for row in age_report] == [
        list(row.values()) for row in run_reference_sql(loaded, "age_report")
    ]
    page = command(
        spark, capsys, "search", finished, "--severity", "A2", "--hour", 0, "--limit", 2
    )
    assert (page["total"], page["limit"], len(page["items"])) == (
        len(run_reference_sql(loaded, "search_accidents")),
        2,
        2,
    )
    command(spark, capsys, "detail", finished, "--to", tmp_path, "--severities", "A1")
    assert DETAIL.read(Folder(spark, str(tmp_path))).select(
        "severity"
    ).distinct().collect() == [("A1",)]


def test_cli_reconcile_detects_mismatch_in_published_totals(
    spark, capsys, finished, loaded, tmp_path
):
    reference_rows = run_reference_sql(loaded, "reconcile_published_totals")
    totals = [
        row for row in reference_rows if row["year"] and row["computed"] is not None
    ]
    lines = [f"{row['item']},{row['year']},{row['computed']}" for row in totals]
    (tmp_path / "totals.csv").write_text(
        "\n".join(["item,year,amount", *lines, "INJURIES,2019,3"])
    )
    reconciliation = command(
        spark, capsys, "reconcile", finished, "--published", tmp_path / "totals.csv"
    )
    mismatches = [
        row for row in reconciliation if row["year"] and row["status"] != "equal"
    ]
    assert [(row["year"], row["item"], row["difference"]) for row in mismatches] == [
        (2019, "injuries", -3)
    ]


def test_risk_factors_require_only_stored_odds_ratios(spark, capsys, finished, loaded):
    stored = collect_rows(
        models.risk_factor_table(spark, "no source tables", str(finished / "models"))
    )
    assert (
        stored
        == command(spark, capsys, "risks", finished)
        == collect_rows(models.risk_factor_table(spark, loaded))
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.top_cause_vehicles,
        dashboard.filter_accidents,
        search.accident_page,
        models.model_frame,
    ],
)
def test_warehouse_queries_match_reference_sql(spark, finished, loaded, query):
    warehouse = Analysis(spark, str(finished)).warehouse
    assert_same_rows(
        collect_rows(query(spark, warehouse)), run_reference_sql(loaded, query.__name__)
    )


def test_session_responses_match_individual_requests(spark, awkward):
    responses = brute_force.group_rows(
        collect_rows(queries.serve_stored_analysis(spark, awkward)),
        "request_kind",
        "request_id",
    )

    def get_response_rows(*request_key) -> list[tuple]:
        return sorted(tuple(row.values())[2:] for row in responses[request_key])

    night_filter = AccidentFilter(
        1, 12, ["", "03雲汀區"], ["夜晚 (18:00-23:59)"], None, ["機車", "其他車"]
    )
    for filter_id, accident_filter in {
        1: AccidentFilter(10, 3),
        6: AccidentFilter(districts=["nowhere"]),
        7: night_filter,
    }.items():
        assert get_response_rows("dashboard", filter_id) == sorted(
            dashboard.dashboard_views(spark, awkward, accident_filter).collect()
        )
    for request_id, rows in brute_force.group_rows(
        run_reference_sql(awkward, "answer_search_requests"), "request_id"
    ).items():
        page = [
            ("page", str(row["accident_id"]), "", row["match_no"])
            for row in rows
            if row["match_no"]
        ]
        assert get_response_rows("search", request_id) == [
            *sorted(page),
            ("total", "", "", rows[0]["total"]),
        ]
    totals = [
        ("summary_totals", name, "", total)
        for name, total in run_reference_sql(awkward, "summary_totals")[0].items()
    ]
    risk_factors = [
        ("risk_factor_table", row["term"], name, amount)
        for row in collect_rows(models.risk_factor_table(spark, awkward))
        for name, amount in row.items()
        if name not in ("term", "label")
    ]
    assert get_response_rows("overview", 0) == sorted(totals + risk_factors)


def test_session_is_read_only_and_requires_tables_but_not_model(
    spark, empty, tmp_path, caplog
):
    dataset = Dataset(spark, empty)
    analysis = Analysis(spark, str(tmp_path))
    requests = dataset.source("saved_filters"), dataset.source("search_requests")
    with pytest.raises(TablesNotBuiltError, match="db step"):
        serving.serve_session(analysis, *requests)
    write_csv(tmp_path / "raw" / "one.csv", record())
    analysis.run("db", str(tmp_path / "raw"))
    mtimes_before = get_file_mtimes(tmp_path)
    responses = serving.serve_session(analysis, *requests)
    assert responses.risk_factors is None and "no model results" in caplog.text
    assert responses.search_pages.first().location == record()["location"]
    assert get_file_mtimes(tmp_path) == mtimes_before
