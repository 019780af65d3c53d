"""Tests for the warehouse, the stored register and their tables, including idempotency and failure recovery."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from unittest.mock import Mock

import pytest

from roadrisk.dataset import Dataset
from roadrisk.functions.measures import build_aggregates
from roadrisk.register import code_lists
from roadrisk.register.history import RegisterHistory
from roadrisk.register.loads import Load
from roadrisk.register.propagation import propagate_revisions
from roadrisk.register.revisions import StoredRegister
from roadrisk.register.warehouse import (
    OutOfOrderLoadError,
    TablesNotBuiltError,
    Warehouse,
)
from roadrisk.session import settings
from roadrisk.sources import key_blocks, scratch
from roadrisk.sources.files import Folder
from roadrisk.sources.literals import create_literal_df
from roadrisk.sources.upsert_table import UpsertTable
from tests.made_up import (
    NEW_YEAR,
    make_source_df,
    record,
    register,
    make_revision_row,
    make_feed_row,
)
from tests.support import (
    Stop,
    assert_same_rows,
    collect_rows,
    count_rows_read,
    read_source_rows,
    run_reference_sql,
    inject_failure,
)

FEED = [
    make_feed_row(10, party_seq=2),
    make_feed_row(11),
    make_feed_row(11),
    make_feed_row(12, party_seq=2),
    make_feed_row(20, party_seq=3),
    make_feed_row(21),
]
STORED_PARTIES = [(0, 1), (1, 2), (1, 10), (2, 11), (2, 12), (2, 20), (3, 21)]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    store = Warehouse(spark, str(tmp_path))
    store.replace(
        Load.of_register(
            make_source_df(spark, "party_rows", register(record(party_seq=2), record()))
        )
    )
    return store


def make_feed_load(spark, rows) -> Load:
    return Load.of_feed(make_source_df(spark, "party_feed", rows))


def read_stored_keys(warehouse: Warehouse, table_name: str = "parties") -> list[tuple]:
    return sorted(
        warehouse.table(table_name).select("accident_id", "source_pos").collect()
    )


def test_overlapping_empty_and_repeated_loads_store_each_record_once(spark, warehouse):
    for rows in (FEED[:4], [], FEED[1:], FEED):
        warehouse.append(make_feed_load(spark, rows))
    assert read_stored_keys(warehouse) == STORED_PARTIES
    assert read_stored_keys(warehouse, "accidents") == [(1, 2), (2, 11), (3, 21)]


def test_load_that_fails_before_commit_is_not_visible_and_can_be_retried(
    spark, warehouse
):
    with inject_failure(Folder, "write_json"), pytest.raises(Stop):
        warehouse.append(make_feed_load(spark, FEED))
    assert read_stored_keys(warehouse) == STORED_PARTIES[:2]
    assert len(warehouse.superseded_folders()) == 2
    warehouse.append(make_feed_load(spark, FEED))
    assert read_stored_keys(warehouse) == STORED_PARTIES


def test_out_of_order_record_raises_and_leaves_warehouse_unchanged(spark, warehouse):
    warehouse.append(make_feed_load(spark, FEED))
    with pytest.raises(OutOfOrderLoadError, match="Record 15 of party_feed"):
        warehouse.append(make_feed_load(spark, [make_feed_row(15), make_feed_row(30)]))
    assert read_stored_keys(warehouse) == STORED_PARTIES


def test_rebuild_overwrites_all_data_and_tables_are_queryable_as_views(
    spark, warehouse
):
    dimensions = {
        "cause_codes": code_lists.official_causes(spark),
        "vehicle_codes": code_lists.official_vehicles(spark),
    }
    warehouse.replace(make_feed_load(spark, FEED[1:3]), **dimensions)
    warehouse.open().create_views()
    query = "SELECT accident_id, category FROM accidents JOIN vehicle_codes ON code = first_vehicle_code"
    assert spark.sql(query).collect() == [(1, "小客車")]
    assert [table.count() for table in warehouse.open()] == [1, 1, 119, 51]


def test_reading_uninitialized_tables_raises(spark, tmp_path):
    with pytest.raises(TablesNotBuiltError, match="run the db step"):
        Warehouse(spark, str(tmp_path)).open()
    with pytest.raises(FileNotFoundError, match="no register"):
        StoredRegister(spark, str(tmp_path)).records()


def test_applying_revisions_is_idempotent_and_independent_of_batching(
    spark, awkward, tmp_path
):
    stored_register = StoredRegister(spark, str(tmp_path))
    stored_register.table.compact_every = 3
    stored_register.create(
        make_source_df(spark, "party_rows", read_source_rows(awkward, "party_rows"))
    )
    revisions = read_source_rows(awkward, "party_revisions")
    for start in (2, 0, 1, 0):
        stored_register.apply(
            make_source_df(spark, "party_revisions", revisions[start::3])
        )
    superseded = [
        folder.removeprefix(f"{tmp_path}/")
        for folder in stored_register.table.superseded_folders()
    ]
    assert superseded == [f"version={version}/span=1" for version in (1, 2, 3)]
    assert_same_rows(
        collect_rows(stored_register.records()),
        run_reference_sql(awkward, "upsert_revisions"),
    )


def test_only_a_newer_revision_restores_a_deleted_record(spark, tmp_path):
    stored_register = StoredRegister(spark, str(tmp_path))
    stored_register.create(make_source_df(spark, "party_rows", register(record())))
    steps = [
        (make_revision_row(5, 1, days=2, is_deleted=True), []),
        (make_revision_row(9, 1, days=1), []),
        (make_revision_row(6, 1, days=2), [(6,)]),
    ]
    for revision, expected in steps:
        stored_register.apply(make_source_df(spark, "party_revisions", [revision]))
        assert stored_register.records().select("revision_id").collect() == expected


def test_upsert_table_ignores_uncommitted_versions_and_matches_null_keys(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), "key int, value string", ["key"])
    assert table.read().collect() == []
    table.write_snapshot(
        create_literal_df(spark, [(None, "old"), (1, "old")], table.schema), 0
    )
    for version, row in enumerate([(None, "new"), (2, "new"), (1, "unfinished")], 1):
        table.write_changes(create_literal_df(spark, [row], table.schema), version)
    (tmp_path / "version=3" / "span=1" / "_SUCCESS").unlink()
    assert (
        dict(table.read().collect()) == {None: "new", 1: "old", 2: "new"}
        and table.read().count() == 3
    )
    assert dict(table.read(as_of=1).collect()) == {None: "new", 1: "old"}


def test_compaction_reduces_files_read_and_preserves_rows_with_replayed_batches(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_every=2
    )
    for version in (0, 1, 2, 2, 3, 4, 4, 5):
        table.write_changes(
            create_literal_df(
                spark, [(-1, version), (version, 0)], table.schema
            ).coalesce(1),
            version,
        )
    for version, file_count in {1: 2, 2: 2, 3: 3, 4: 2, 5: 3}.items():
        assert sorted(table.read(version).collect()) == [
            (-1, version),
            *((key, 0) for key in range(version + 1)),
        ]
        assert len(table.read(version).inputFiles()) == file_count


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir(spark):
    paths = [scratch.new_scratch_path(spark, "test") for _ in range(2)]
    assert len(set(paths)) == 2
    assert all(path.startswith(scratch.get_shared_root(spark)) for path in paths)
    assert spark.conf.get("spark.checkpoint.dir", None) in (
        None,
        scratch.get_shared_root(spark),
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_unconfigured_session(master: str) -> Mock:
        mock_attrs = {
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
        return Mock(**mock_attrs, **{"sparkContext.master": master})

    local_session = make_unconfigured_session("local[2]")
    checkpoint_dir = scratch.get_shared_root(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_unconfigured_session("yarn"))


def test_scoped_settings_are_restored_after_a_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.files.minPartitionNum": "3",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(Stop), settings(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
        raise Stop
    assert spark.conf.getAll == original_conf


def test_file_layout_enables_data_skipping_without_broadcasts(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_ROW_LIMIT", 0)
    store = Warehouse(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.replace(Load.of_register(Dataset(spark, sample).records))
    october_df = store.table("accidents").where("month = 10")
    assert count_rows_read(spark, october_df.collect) == october_df.count() > 0
    by_file = (
        store.table("parties")
        .selectExpr("input_file_name() AS file", "accident_id")
        .groupBy("file")
    )
    id_ranges = sorted(
        row[1:]
        for row in by_file.agg(
            *build_aggregates(low="min(accident_id)", high="max(accident_id)")
        ).collect()
    )
    assert len(id_ranges) > 1 and all(
        previous[1] <= current[0] for previous, current in pairwise(id_ranges)
    )


def test_small_loads_keep_file_count_bounded_and_compaction_preserves_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("roadrisk.register.warehouse.MAX_FOLDERS", 2)
    for row in FEED:
        warehouse.append(make_feed_load(spark, [row]))
        assert len(warehouse.table("parties").inputFiles()) <= 2
    with inject_failure(Folder, "write_json"), pytest.raises(Stop):
        warehouse.compact()
    assert read_stored_keys(warehouse) == STORED_PARTIES
    warehouse.compact()
    assert read_stored_keys(warehouse) == STORED_PARTIES
    assert [
        len(warehouse.table(name).inputFiles()) for name in ("accidents", "parties")
    ] == [1, 1]


def test_large_changes_are_compacted_into_a_new_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roadrisk.sources.upsert_table.FOLD_BYTES", 0)
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key int, value int",
        ["key"],
        2,
        key_blocks.KeyRangePartitioner("key", 4),
    )
    table.write_snapshot(create_literal_df(spark, [(1, 0), (-50, 0)], table.schema), 0)
    for version in (1, 2, 2):
        table.write_changes(
            create_literal_df(spark, [(version, version)], table.schema), version
        )
    assert sorted(table.read().collect()) == [(-50, 0), (1, 1), (2, 2)]
    assert all("version=2/span=0" in path for path in table.read().inputFiles())


@pytest.fixture
def blocked(spark, tmp_path) -> UpsertTable:
    """Create an upsert table with 30 key-range partitions of 16 keys each and every value set to 0."""
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key bigint, value int",
        ["key"],
        2,
        key_blocks.KeyRangePartitioner("key", 4),
    )
    table.write_snapshot(spark.range(-16, 464).selectExpr("id AS key", "0 AS value"), 0)
    return table


def test_hot_partition_is_compacted_separately_and_all_versions_are_preserved(
    spark, blocked, monkeypatch
):
    monkeypatch.setattr("roadrisk.sources.upsert_table.FOLD_BYTES", 0)
    monkeypatch.setattr("roadrisk.sources.upsert_table.FOLD_SHARE", 0.5)
    batches = {
        1: [1, -1],
        2: [2],
        3: [None, 1],
        4: [-2, 999],
        5: [2, 20],
        6: [3],
        7: [3, -1],
    }
    expected = {0: dict.fromkeys(range(-16, 464), 0)}
    for version in (1, 2, 2, 3, 4, 5, 6, 7):
        changes = dict.fromkeys(batches[version], version)
        blocked.write_changes(
            create_literal_df(spark, changes.items(), blocked.schema), version
        )
        expected[version] = expected[version - 1] | changes

    assert blocked.folder.glob("version=*/span=0") == ["version=0/span=0"]
    assert blocked.folder.glob("version=2/span=-1/block=*") == [
        f"version=2/span=-1/block={n}" for n in (-1, 0)
    ]
    for version, rows in expected.items():
        assert Counter(map(tuple, blocked.read(version).collect())) == Counter(
            rows.items()
        )
    superseded = blocked.superseded_folders()
    assert [folder for folder in superseded if "span=-1" in folder] == [
        blocked.folder / "version=2/span=-1"
    ]
    assert not any(
        f"{folder}/" in path
        for folder in superseded
        for path in blocked.read().inputFiles()
    )


def test_key_lookup_prunes_partitions(spark, blocked):
    blocked.write_changes(
        create_literal_df(spark, [(1, 1), (100, 1)], blocked.schema), 1
    )
    pruned_df = blocked.read(
        near=create_literal_df(spark, [(1,), (400,), (9999,), (None,)], "key bigint")
    )
    assert {path.split("/")[-2] for path in pruned_df.inputFiles()} == {
        "block=0",
        "block=25",
    }
    assert sorted(pruned_df.where("key IN (1, 400)").collect()) == [(1, 1), (400, 0)]
    assert blocked.read(near=create_literal_df(spark, [], "key bigint")).collect() == []


def test_upsert_that_changes_partition_leaves_no_stale_row(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key int, value int",
        ["key"],
        blocks=key_blocks.KeyRangePartitioner("value", 4),
    )
    table.write_snapshot(create_literal_df(spark, [(1, 0), (2, 0)], table.schema), 0)
    table.write_changes(create_literal_df(spark, [(1, 50)], table.schema), 1)
    for lookup_df in (None, create_literal_df(spark, [(0,), (50,)], "value int")):
        assert sorted(table.read(near=lookup_df).collect()) == [(1, 50), (2, 0)]


def test_covering_ranges_include_every_key_and_exclude_the_largest_gaps(spark):
    keys = [-(2**63), *range(0, 5000 * 3000, 3000), 2**40, 2**63 - 1]
    ranges = key_blocks.compute_covering_ranges(
        create_literal_df(spark, zip(keys), "key bigint"), "key"
    )
    assert len(ranges) <= key_blocks.MAX_RANGES
    assert all(any(low <= key <= high for low, high in ranges) for key in keys)
    assert sum(high - low for low, high in ranges) <= 5000 * 3000


def test_history_is_independent_of_batching_and_supports_point_in_time_reads(
    spark, awkward, tmp_path
):
    history = RegisterHistory(spark, str(tmp_path))
    history.create(Dataset(spark, awkward).records)
    revisions = read_source_rows(awkward, "party_revisions")
    for start in (1, 0, 1):
        history.add(make_source_df(spark, "party_revisions", revisions[start::2]))
    assert_same_rows(
        collect_rows(history.versions()), run_reference_sql(awkward, "register_history")
    )
    assert_same_rows(
        collect_rows(history.records_at(NEW_YEAR + timedelta(3))),
        run_reference_sql(awkward, "upsert_revisions"),
    )
    original_df = history.records_at(NEW_YEAR - timedelta(microseconds=1)).drop(
        "revision_id"
    )
    assert_same_rows(collect_rows(original_df), read_source_rows(awkward, "party_rows"))


def test_revisions_propagate_with_a_stable_id_mapping_across_failures_and_retries(
    spark, tmp_path
):
    records_df = make_source_df(
        spark,
        "party_rows",
        register(*(record(party_seq=seq) for seq in (1, 2, 3, 1, 1, 2, 1, 1))),
    )
    revisions = [
        make_revision_row(1, 2),
        make_revision_row(2, 5, is_deleted=True),
        make_revision_row(3, 7),
        make_revision_row(4, 8, age=None),
    ]
    stored_register = StoredRegister(spark, f"{tmp_path}/register")
    store = Warehouse(spark, f"{tmp_path}/tables")
    stored_register.create(records_df)
    store.replace(
        Load.of_register(records_df), cause_codes=code_lists.official_causes(spark)
    )
    for fail_after_write in (False, True):
        stored_register.apply(make_source_df(spark, "party_revisions", revisions))
        with inject_failure(Folder, "write_json", fail_after_write), pytest.raises(
            Stop
        ):
            propagate_revisions(stored_register, store)
    assert sorted(propagate_revisions(stored_register, store).collect()) == [
        (1, 1, 1, 3, 1, "revised"),
        (2, None, 2, None, 2, "added"),
        (4, 2, 3, 1, 2, "revised"),
        (5, 3, None, 2, None, "removed"),
        (7, 4, 4, 1, 1, "same"),
        (8, 5, 5, 1, 1, "revised"),
    ]
    assert read_stored_keys(store) == [
        (1, 1),
        (2, 2),
        (2, 3),
        (3, 4),
        (3, 6),
        (4, 7),
        (5, 8),
    ]
    assert store.table("cause_codes").count() == 119


def test_restate_raises_instead_of_dropping_records_missing_from_register(
    spark, warehouse
):
    warehouse.append(make_feed_load(spark, FEED))
    with pytest.raises(ValueError, match="party_feed"):
        warehouse.restate(make_source_df(spark, "party_rows", []), register_version=1)
