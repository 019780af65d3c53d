"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

from roadrisk.functions.measures import build_aggregates
from roadrisk.sources.files import Folder

# At this row count, a lookup table with a few narrow columns takes tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without, and uses its SQL warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path on shared storage."""
    return f"{get_shared_root(spark).rstrip('/')}/roadrisk/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a temporary folder on shared storage, and delete the folder on exit."""
    root = Folder(spark, get_shared_root(spark))
    with root.staging() as name:
        yield root / name


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


class ObservedCheckpoint(NamedTuple):
    """A checkpointed DataFrame, with its row count and any other metrics observed during the write."""

    rows: DataFrame
    size: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_ROW_LIMIT

    def for_join(self, derived: DataFrame | None = None) -> DataFrame:
        """Return ``rows``, or a DataFrame derived from it row for row, with the cheapest join hint for its row count.

        Small tables are broadcast. Larger ones use a shuffle hash join, which avoids sorting the other side, or a
        sort-merge join if a partition might not fit in memory. Adaptive query execution handles skew on a shuffled side.
        """
        df = self.rows if derived is None else derived
        if self.is_small:
            return broadcast(df)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.hint(
            "shuffle_hash"
            if self.size <= num_partitions * BROADCAST_ROW_LIMIT
            else "merge"
        )


def measure(df: DataFrame, **metric_exprs: str) -> ObservedCheckpoint:
    """Checkpoint ``df``, computing its row count and the ``metric_exprs`` aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, *build_aggregates(size="count(1)", **metric_exprs))
    )
    metrics = observation.get
    return ObservedCheckpoint(checkpointed_df, metrics.pop("size"), metrics)
