"""Run the streaming jobs on a data folder. Each streams a table until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fundsight.schemas import SHARD_SCHEMA, UPDATE_SCHEMA
from fundsight.sources.dataset import table_path
from fundsight.sources.scratch import new_scratch_path
from fundsight.streaming import backers, figures, tables
from fundsight.streaming.stream import StreamingJob, read_stream


def stream_ingest_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the shard stream and return the first record seen for each campaign."""
    shards_df = read_stream(
        spark, table_path(data_dir, "campaign_shards"), SHARD_SCHEMA
    )
    return tables.ingest_shards(shards_df, new_scratch_path(spark, "stream")).catch_up()


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one staging row for each distinct update of a finished campaign."""
    return _run_on_updates(tables.stage_updates, spark, data_dir)


def stream_latest_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each campaign."""
    return _run_on_updates(tables.latest_campaigns, spark, data_dir)


def stream_funded_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per live campaign that reached its funding goal in any crawl."""
    return _run_on_updates(tables.funded_alerts, spark, data_dir)


def stream_category_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success metrics and pledged totals per category, with superseded campaign records retracted."""
    return _run_on_updates(figures.category_success, spark, data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, late rows and rows that would fail the staging checks, per crawl date."""
    return _run_on_updates(figures.quality_monitor, spark, data_dir)


def stream_live_campaigns_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live campaigns per category over sliding seven-day windows, accepting crawls up to three days late."""
    return _run_on_updates(figures.live_campaigns, spark, data_dir)


def stream_daily_backers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net new backers per day and category."""
    return _run_on_updates(backers.daily_backers, spark, data_dir)


def _run_on_updates(
    build_job: Callable[[DataFrame, str], StreamingJob],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    updates_df = read_stream(
        spark, table_path(data_dir, "campaign_updates"), UPDATE_SCHEMA
    )
    return build_job(updates_df, new_scratch_path(spark, "stream")).catch_up()
