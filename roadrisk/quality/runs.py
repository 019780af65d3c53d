"""Integrity checks for the runs of consecutive records from which accidents are reconstructed.

A missing first party can make a run arbitrarily long, so runs are only aggregated, never collected or sorted.
"""

from pyspark.sql import DataFrame

from roadrisk.functions.classes import IS_FIRST_PARTY
from roadrisk.functions.measures import build_aggregates
from roadrisk.operators.bitmaps import with_run_numbers
from roadrisk.schema import PARTY_FIELD_NAMES
from roadrisk.sources.scratch import checkpoint, measure

# Fields that should be identical across all records of an accident.
SCENE_FIELDS = ("roc_year", "month", "day", "hour", "minute", "district", "location")

_FINGERPRINT_COLUMNS = ("fingerprint_0", "fingerprint_1")


def audit_accident_runs(records: DataFrame) -> DataFrame:
    """Return the runs that are orphaned, are not numbered consecutively from 1, or have inconsistent scene fields."""
    scenes = (
        _with_accident_positions(records)
        .groupBy("accident_id", *SCENE_FIELDS)
        .agg(
            *build_aggregates(
                records="count(1)",
                first_row_pos="min(row_pos)",
                misnumbered="any(NOT party_seq <=> place)",
            )
        )
    )
    runs = scenes.groupBy("accident_id").agg(
        *build_aggregates(
            first_row_pos="min(first_row_pos)",
            party_count="sum(records)",
            is_orphan="accident_id = 0",
            broken_sequence="any(misnumbered)",
            differing_rows="sum(records) - min_by(records, first_row_pos)",
        )
    )
    return runs.where("is_orphan OR broken_sequence OR differing_rows > 0")


def find_duplicate_accidents(records: DataFrame) -> DataFrame:
    """Return the accidents whose records duplicate those of an earlier accident, field by field and in the same order.

    Accidents are compared by party count and a 128-bit fingerprint of all fields and positions within the run; among a
    trillion accidents the chance of any collision is about 10^-15. Duplicates are grouped, never compared pairwise.
    """
    # Spark's hash skips nulls, so also hash a bitmask of the null fields.
    null_mask = " + ".join(
        f"IF({name} IS NULL, {1 << bit}, 0)"
        for bit, name in enumerate(PARTY_FIELD_NAMES)
    )
    fields = ", ".join(PARTY_FIELD_NAMES)
    hash_exprs = (
        f"xxhash64({seed}, nulls, {fields}) AS {column}"
        for seed, column in enumerate(_FINGERPRINT_COLUMNS)
    )
    fingerprint_exprs = {
        column: f"bit_xor(xxhash64({column}, place))" for column in _FINGERPRINT_COLUMNS
    }
    hashed_df = records.selectExpr("*", f"{null_mask} AS nulls").selectExpr(
        "row_pos", "party_seq", *hash_exprs
    )
    accidents = checkpoint(
        _with_accident_positions(hashed_df)
        .where("accident_id > 0")
        .groupBy("accident_id")
        .agg(*build_aggregates(party_count="count(1)", **fingerprint_exprs))
    )
    keys = ["party_count", *_FINGERPRINT_COLUMNS]
    groups = accidents.groupBy(*keys).agg(
        *build_aggregates(original_id="min(accident_id)", filings="count(1)")
    )
    duplicates = accidents.join(
        measure(groups.where("filings > 1")).for_join(), keys
    ).where("accident_id > original_id")
    return duplicates.select("accident_id", "original_id", "filings", "party_count")


def _with_accident_positions(records: DataFrame) -> DataFrame:
    return with_run_numbers(
        records, "row_pos", opens=IS_FIRST_PARTY, run="accident_id", place="place"
    )
