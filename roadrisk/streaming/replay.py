"""Replay archived input through a streaming job, for backfills or testing on historical data.

The archive is delivered in two batches, the earlier half first. The job runs after each and stops in between, so
the second run resumes from its checkpoint as it would after an outage.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadrisk.session import run_concurrently
from roadrisk.sources.files import Folder
from roadrisk.sources.party_csv import restore_files
from roadrisk.sources.scratch import new_scratch_path
from roadrisk.streaming.job import StreamJob


def replay_rows(
    job: StreamJob, archive_df: DataFrame, arrival_time: str, **options
) -> DataFrame:
    """Replay a table in two batches, split at the approximate median ``arrival_time``, and return the job's result.

    ``options`` are passed to ``StreamJob.start``.
    """
    staging = Folder(job.spark, new_scratch_path(job.spark, "replay"))
    median = archive_df.selectExpr(
        f"coalesce(approx_percentile(unix_micros({arrival_time}), 0.5, 100), 0)"
    ).first()[0]
    is_later = expr(f"coalesce({arrival_time} > timestamp_micros({median}), true)")
    batches = {
        "earlier": archive_df.where(~is_later),
        "later": archive_df.where(is_later),
    }
    run_concurrently(
        job.spark,
        (partial(df.write.parquet, staging / name) for name, df in batches.items()),
    )
    return _deliver_files(job, staging, list(batches), **options)


def replay_files(job: StreamJob, archived_lines_df: DataFrame) -> DataFrame:
    """Restore complete files from archived raw lines, replay them in name order, and return the job's result."""
    staging = Folder(job.spark, new_scratch_path(job.spark, "replay"))
    return _deliver_files(job, staging, restore_files(archived_lines_df, staging))


def _deliver_files(
    job: StreamJob, staging: Folder, names: Sequence[str], **options
) -> DataFrame:
    landing = Folder(job.spark, new_scratch_path(job.spark, "landing"))
    landing.create()
    midpoint = len(names) // 2
    for batch in (names[:midpoint], names[midpoint:]):
        for name in batch:
            staging.move(name, landing / name)
        job.catch_up(landing.path, **options)
    return job.result()
