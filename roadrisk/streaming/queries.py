"""Queries that replay source tables through the streaming jobs. Each returns its result after the last micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.dataset import Dataset
from roadrisk.models.queries import fatality_model
from roadrisk.register.revisions import StoredRegister
from roadrisk.register.warehouse import Warehouse
from roadrisk.sources.files import Folder
from roadrisk.sources.scratch import new_scratch_path
from roadrisk.streaming.alerts import FatalAlertsJob, FatalityScoresJob
from roadrisk.streaming.assembly import AssembleAccidentsJob
from roadrisk.streaming.bursts import LocationBurstsJob
from roadrisk.streaming.ingest import IngestCsvJob
from roadrisk.streaming.job import StreamJob
from roadrisk.streaming.replay import replay_files, replay_rows
from roadrisk.streaming.revisions import ApplyRevisionsJob
from roadrisk.streaming.totals import DistrictWindowsJob, MonthlyReportJob


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the published CSV files incrementally and return the stored party records."""
    job = IngestCsvJob(
        spark, _new_job_path(spark), Warehouse(spark, new_scratch_path(spark, "tables"))
    )
    return replay_files(job, Dataset(spark, data_dir).source("csv_lines"))


def stream_assemble_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble accidents from out-of-order and duplicated feed records."""
    return _replay_feed(AssembleAccidentsJob(spark, _new_job_path(spark)), data_dir)


def stream_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into monthly totals of accidents, casualties and accidents in rain."""
    return _replay_feed(MonthlyReportJob(spark, _new_job_path(spark)), data_dir)


def stream_district_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's accidents by district over three-hour sliding windows."""
    return _replay_feed(DistrictWindowsJob(spark, _new_job_path(spark)), data_dir)


def stream_location_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of accidents at the same location, each within an hour of the previous one."""
    return _replay_feed(LocationBurstsJob(spark, _new_job_path(spark)), data_dir)


def stream_fatal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled alert for each fatal accident in the feed."""
    data = Dataset(spark, data_dir)
    return _replay_feed(
        FatalAlertsJob(
            spark, _new_job_path(spark), data.cause_codes, data.vehicle_codes
        ),
        data_dir,
    )


def stream_fatality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's accidents for fatality risk using a saved model trained on the register."""
    model_folder = Folder(spark, new_scratch_path(spark, "model"))
    fatality_model(spark, data_dir).save(model_folder)
    return _replay_feed(
        FatalityScoresJob(spark, _new_job_path(spark), model_folder), data_dir
    )


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all revisions to the register and return its district totals."""
    data = Dataset(spark, data_dir)
    register = StoredRegister(spark, new_scratch_path(spark, "register"))
    register.create(data.records)
    job = ApplyRevisionsJob(spark, _new_job_path(spark), register)
    return replay_rows(job, data.source("party_revisions"), arrival_time="revised_at")


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the archived feed. The input is bounded, so cap state partitions at max(input partitions, cores)."""
    spark = job.spark
    feed_df = Dataset(job.spark, data_dir).source("party_feed")
    max_partitions = max(
        feed_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    state_partitions = min(
        max_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return replay_rows(
        job, feed_df, arrival_time="sent_at", state_partitions=state_partitions
    )


def _new_job_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
