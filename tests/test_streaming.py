"""Tests for late, duplicate and out-of-order data, and crashes between a batch's writes and its commit."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit, sequence

from roadrisk.dataset import Dataset
from roadrisk.register.loads import Load
from roadrisk.register.revisions import StoredRegister
from roadrisk.register.warehouse import Warehouse
from roadrisk.sources.party_csv import validate_files
from roadrisk.sources.upsert_table import UpsertTable
from roadrisk.streaming.alerts import FatalAlertsJob
from roadrisk.streaming.assembly import AssembleAccidentsJob
from roadrisk.streaming.bursts import LocationBurstsJob
from roadrisk.streaming.ingest import IngestCsvJob
from roadrisk.streaming.revisions import ApplyRevisionsJob
from roadrisk.streaming.totals import DistrictWindowsJob, MonthlyReportJob
from tests.made_up import (
    make_arrow_table,
    format_csv_line,
    make_source_df,
    record,
    register,
    make_revision_row,
    make_feed_row,
    write_csv,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    count_rows_read,
    read_source_rows,
    run_reference_sql,
    inject_failure,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def write_landing_file(landing: Path, rows, table: str = "party_feed") -> Path:
    path = landing / f"{len(list(landing.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    return path


def run_batches_with_crash(job_factory, landing: Path, rows, table: str = "party_feed"):
    """Run three batches, each with a new job instance, and return the result rows. The second crashes after its first write."""
    for batch_index in range(3):
        write_landing_file(landing, rows[batch_index::3], table)
        if batch_index == 1:
            with inject_failure(
                UpsertTable, "write_changes", after=True
            ), pytest.raises(StreamingQueryException, match="Stop"):
                job_factory().catch_up(str(landing))
        else:
            job_factory().catch_up(str(landing))
    return collect_rows(job_factory().result())


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (MonthlyReportJob, "stream_monthly_report"),
        (DistrictWindowsJob, "stream_district_windows"),
        (LocationBurstsJob, "stream_location_bursts"),
        (AssembleAccidentsJob, "stream_assemble_accidents"),
    ],
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward, landing, folder, job, statement
):
    result = run_batches_with_crash(
        lambda: job(spark, folder), landing, read_source_rows(awkward, "party_feed")
    )
    assert_same_rows(result, run_reference_sql(awkward, statement))


def test_totals_and_register_are_consistent_after_crash_between_writes(
    spark, awkward, landing, folder
):
    stored_register = StoredRegister(spark, f"{folder}/register")
    stored_register.create(Dataset(spark, awkward).records)
    revisions = read_source_rows(awkward, "party_revisions")
    totals = run_batches_with_crash(
        lambda: ApplyRevisionsJob(spark, folder, stored_register),
        landing,
        revisions,
        "party_revisions",
    )
    assert_same_rows(totals, run_reference_sql(awkward, "stream_apply_revisions"))
    assert_same_rows(
        collect_rows(stored_register.records()),
        run_reference_sql(awkward, "upsert_revisions"),
    )


def test_alerts_exactly_once_despite_duplicates_lost_commits_and_old_files(
    spark, empty, landing, folder
):
    dataset = Dataset(spark, empty)
    job = FatalAlertsJob(spark, folder, dataset.cause_codes, dataset.vehicle_codes)
    write_landing_file(landing, [make_feed_row(1, deaths_24h=1), make_feed_row(2)])
    job.catch_up(str(landing))
    for commit_file in (Path(folder) / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    backdated_file = write_landing_file(
        landing, [make_feed_row(1, deaths_24h=1), make_feed_row(3, deaths_24h=1)]
    )
    os.utime(backdated_file, (0, backdated_file.stat().st_mtime - 365 * 86400))
    job.catch_up(str(landing))
    assert sorted(row.feed_pos for row in job.result().collect()) == [1, 3]


def test_late_accidents_extend_and_merge_bursts(spark, landing, folder):
    job = LocationBurstsJob(spark, folder)
    job.chains.compact_every = 2

    def ingest_and_get_bursts(*times):
        write_landing_file(
            landing,
            [
                make_feed_row(len(list(landing.iterdir())) * 10 + n, hour=h, minute=m)
                for n, (h, m) in enumerate(times)
            ],
        )
        job.catch_up(str(landing))
        return sorted(
            (f"{row['first_at']:%H:%M}", f"{row['last_at']:%H:%M}", row["accidents"])
            for row in collect_rows(job.result())
        )

    assert ingest_and_get_bursts((1, 0), (2, 0), (4, 0), (4, 0), (5, 1)) == [
        ("01:00", "02:00", 2),
        ("04:00", "04:00", 2),
    ]
    assert ingest_and_get_bursts((3, 0)) == [("01:00", "04:00", 5)]
    assert ingest_and_get_bursts((0, 0), (4, 0), (4, 1)) == [("00:00", "05:01", 9)]
    assert collect_rows(job.result())[0]["first_at"] == datetime(2024, 3, 5, tzinfo=UTC)


def test_late_first_party_links_orphan_records_and_splits_accident(
    spark, landing, folder
):
    job = AssembleAccidentsJob(spark, folder)

    def ingest_and_get_accidents(*rows):
        write_landing_file(landing, list(rows))
        job.catch_up(str(landing))
        return sorted(
            job.result().select("feed_pos", "party_count", "last_feed_pos").collect()
        )

    initial_rows = (
        make_feed_row(2, party_seq=2),
        make_feed_row(3),
        make_feed_row(4, party_seq=2),
        make_feed_row(6, party_seq=2),
        make_feed_row(7, delivery_id=2, party_seq=2),
    )
    assert ingest_and_get_accidents(*initial_rows) == [(3, 3, 6)]
    assert ingest_and_get_accidents(
        make_feed_row(1), make_feed_row(5), make_feed_row(3)
    ) == [(1, 2, 2), (3, 2, 4), (5, 2, 6)]


def test_ingestion_resumes_from_batch_build_and_recovers_from_crash_after_append(
    spark, landing, folder
):
    warehouse = Warehouse(spark, f"{folder}/tables")
    job = IngestCsvJob(spark, folder, warehouse)
    # The undecodable lines are synthetic.
    write_csv(landing / "a.csv", record(), b"\xff\xff")
    warehouse.replace(Load.of_files(validate_files(spark, str(landing))))
    write_csv(landing / "b.csv", record(party_seq=2), b"\xff\xff", record())
    with inject_failure(Warehouse, "append", after=True), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.catch_up(str(landing))
    write_csv(landing / "c.csv", record(party_seq=2))
    job.catch_up(str(landing))

    assert sorted(row[:3] for row in job.result().collect()) == [
        ("a.csv", 1, 1),
        ("b.csv", 1, 1),
        ("b.csv", 3, 2),
        ("c.csv", 1, 2),
    ]
    quarantined = sorted(row[:3] for row in warehouse.table("quarantine").collect())
    assert quarantined == [("a.csv", 2, "encoding"), ("b.csv", 2, "encoding")]


def test_running_job_writes_report_after_each_batch(spark, landing, folder):
    job = MonthlyReportJob(spark, folder)
    query = job.start(str(landing), every="100 milliseconds", state_partitions=1)
    try:
        for position in (1, 2):
            write_landing_file(Path(folder), [make_feed_row(position)]).rename(
                landing / f"{position}.parquet"
            )
            query.processAllAvailable()
            assert job.result().first().accidents == position
    finally:
        query.stop()


@pytest.mark.parametrize(
    "cap",
    [
        {"maxFilesPerTrigger": "1"},
        {"maxFilesPerTrigger": "2"},
        {"maxBytesPerTrigger": "900"},
    ],
)
def test_rate_limited_ingestion_of_multipart_files_with_equal_mtimes_matches_batch_build(
    spark, landing, folder, cap
):
    streaming_warehouse = Warehouse(spark, f"{folder}/streamed")
    batch_warehouse = Warehouse(spark, f"{folder}/built")
    for names in ("cab", "d"):
        for name in names:
            # The undecodable line is synthetic.
            write_csv(
                landing / f"file_name={name}.csv" / "part-0",
                record(party_seq=2),
                record(),
            )
            (landing / f"file_name={name}.csv" / "part-1").write_bytes(
                b"\xff\xff\r\n" + format_csv_line(record())
            )
        for path in landing.rglob("part-*"):
            os.utime(path, (1e9, 1e9))
        IngestCsvJob(spark, folder, streaming_warehouse).catch_up(str(landing), **cap)

    batch_warehouse.build(str(landing))
    for table in ("accidents", "parties", "quarantine"):
        assert_same_rows(
            collect_rows(streaming_warehouse.table(table)),
            collect_rows(batch_warehouse.table(table)),
        )
    assert [table.count() for table in streaming_warehouse.open()] == [8, 12, 119, 51]


def test_state_partitions_default_to_session_shuffle_partitions(spark, landing, folder):
    write_landing_file(landing, [make_feed_row(1)])
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    MonthlyReportJob(session, folder).catch_up(str(landing))
    assert sorted(
        path.name for path in Path(folder).glob("checkpoint/state/0/[0-9]")
    ) == ["0", "1", "2"]


def revisions_at_both_ends(spark, folder: str, size: int):
    job = ApplyRevisionsJob(spark, folder, StoredRegister(spark, f"{folder}/register"))
    positions = explode(sequence(lit(1).cast("bigint"), lit(size)))
    job.register.create(
        make_source_df(spark, "party_rows", register(record())).withColumn(
            "row_pos", positions
        )
    )
    job.merge_batch(
        make_source_df(spark, "party_revisions", [make_revision_row(1, 0)]).withColumn(
            "row_pos", positions
        ),
        0,
    )
    return lambda: job.merge_batch(
        make_source_df(
            spark,
            "party_revisions",
            [make_revision_row(2, 1), make_revision_row(3, size)],
        ),
        1,
    )


def parties_at_both_ends(spark, folder: str, size: int):
    job = AssembleAccidentsJob(spark, folder)
    column_exprs = (
        "date'2024-03-05' AS date",
        "'a' AS district",
        "0 AS is_fatal",
        "1 AS party_seq",
        "'B03' AS vehicle_code",
    )
    job.records.write_changes(
        spark.range(size).selectExpr(
            "2 * id AS feed_pos", "id AS delivery_id", *column_exprs
        ),
        0,
    )
    late_df = spark.range(0, size, size - 1).selectExpr(
        "2 * id + 1 AS feed_pos", "id AS delivery_id", *column_exprs
    )
    return lambda: job.merge_batch(late_df, 1)


def accidents_at_both_ends(spark, folder: str, size: int):
    job = LocationBurstsJob(spark, folder)
    column_exprs = (
        "string(id % 100) AS location",
        "timestamp_seconds(60 * id) AS at",
        "1 AS injuries",
    )
    job.merge_batch(spark.range(size).selectExpr(*column_exprs), 0)
    return lambda: job.merge_batch(
        spark.range(0, size, size - 1).selectExpr(*column_exprs), 1
    )


@pytest.mark.parametrize(
    "batch", [revisions_at_both_ends, parties_at_both_ends, accidents_at_both_ends]
)
def test_rows_read_per_batch_do_not_scale_with_history_size(spark, folder, batch):
    rows_read_small, rows_read_large = (
        count_rows_read(spark, batch(spark, f"{folder}/{size}", size))
        for size in (2**14, 10 * 2**14)
    )
    assert 0 < rows_read_large < 1.5 * rows_read_small
