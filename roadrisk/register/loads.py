"""Batches of party records to load into the warehouse."""

from abc import ABC, abstractmethod
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from roadrisk.functions.classes import IS_FIRST_PARTY
from roadrisk.register.cleaning import assign_accident_id
from roadrisk.schema import PARTY_FIELD_NAMES
from roadrisk.session import run_concurrently
from roadrisk.sources.party_csv import (
    ValidatedRecords,
    compute_split_totals,
    with_accident_ids,
)
from roadrisk.sources.scratch import checkpoint

REGISTER_CHANNEL = "party_rows"


class SourcePosition(NamedTuple):
    """A record's location in its source: a file name and record number, or a table name and row position."""

    source: str
    source_pos: int

    def has_passed(self) -> Column:
        """Return a predicate matching records strictly after this position."""
        source = col("source")
        return (source > self.source) | (
            (source == self.source) & (col("source_pos") > self.source_pos)
        )

    def is_reached(self) -> Column:
        """Return a predicate matching records at or after this position."""
        return self.has_passed() | (
            (col("source") == self.source) & (col("source_pos") == self.source_pos)
        )


class LoadRange(NamedTuple):
    """A load's first and last source positions, and the number of accidents that start in it."""

    first: SourcePosition
    last: SourcePosition
    accidents: int


class Load(ABC):
    """A batch of party records. Their ``SourcePosition`` columns are stored and increase across a channel's loads."""

    def __init__(self, channel: str, rows: DataFrame):
        self.channel = channel
        self.rows = rows

    @staticmethod
    def of_files(validated: ValidatedRecords) -> "Load":
        return _FileLoad(
            "files",
            validated.rows.selectExpr(
                "*", "file_name AS source", "record_no AS source_pos"
            ),
        )

    @staticmethod
    def of_register(party_rows: DataFrame) -> "Load":
        return _TableLoad.of(REGISTER_CHANNEL, party_rows, "row_pos")

    @staticmethod
    def of_feed(feed: DataFrame) -> "Load":
        """Create a load from the feed, deduplicating records because delivery is at-least-once."""
        records = checkpoint(feed.selectExpr("feed_pos", *PARTY_FIELD_NAMES).distinct())
        return _TableLoad.of("party_feed", records, "feed_pos")

    def where(self, condition: Column) -> "Load":
        return type(self)(self.channel, self.rows.where(condition))

    @property
    def quarantine(self) -> DataFrame | None:
        """The malformed records to quarantine, or None if this load type cannot have any."""
        return None

    @abstractmethod
    def numbered(self) -> tuple[DataFrame, LoadRange | None]:
        """Return the valid records with an ``accident_id`` relative to the start of the load, and the range of the
        whole load, which is None if the load is empty."""


class _FileLoad(Load):
    @property
    def quarantine(self) -> DataFrame:
        return ValidatedRecords(self.rows).rejected.toDF(
            *SourcePosition._fields, "reason", "line_bytes"
        )

    def numbered(self) -> tuple[DataFrame, LoadRange | None]:
        splits = compute_split_totals(self.rows)
        return with_accident_ids(
            ValidatedRecords(self.rows).accepted, splits
        ), _build_load_range(**splits.figures)


class _TableLoad(Load):
    @classmethod
    def of(cls, name: str, records: DataFrame, position: str) -> Load:
        return cls(
            name,
            records.selectExpr(
                f"'{name}' AS source", f"{position} AS source_pos", *PARTY_FIELD_NAMES
            ),
        )

    def numbered(self) -> tuple[DataFrame, LoadRange | None]:
        stats_df = self.rows.selectExpr(
            "min(source_pos)", "max(source_pos)", f"count_if({IS_FIRST_PARTY})"
        )
        jobs = [partial(assign_accident_id, self.rows, "source_pos"), stats_df.first]
        records, (min_pos, max_pos, accident_count) = run_concurrently(
            self.rows.sparkSession, jobs
        )
        return records, (
            None
            if min_pos is None
            else _build_load_range(
                (self.channel, min_pos), (self.channel, max_pos), accident_count
            )
        )


def _build_load_range(
    first: tuple | None, last: tuple | None, accidents: int | None
) -> LoadRange | None:
    return first and LoadRange(SourcePosition(*first), SourcePosition(*last), accidents)
