"""Run incremental jobs on a data directory. Jobs work on a scratch copy and leave the source tables unchanged."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundsight.incremental import history, raw_changes
from fundsight.incremental.diff import diff
from fundsight.incremental.monthly import split_by_arrival_month, update_monthly_mart
from fundsight.plans.load import load_scratch_copy
from fundsight.plans.marts import MONTHLY_MART
from fundsight.schemas import RAW_COLUMNS
from fundsight.sources.dataset import read_dump, read_raw, read_updates
from fundsight.sources.scratch import new_scratch_path
from fundsight.sources.warehouse import Warehouse

_MONTH_STARTS = tuple(date(2023, month, 1) for month in range(1, 5))


def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after upserting the latest crawl of each campaign."""
    table = load_scratch_copy(spark, data_dir)
    raw_changes.upsert(table, read_updates(spark, data_dir))
    return table.read(with_versions=True).select(*RAW_COLUMNS, "last_update_id")


def raw_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after appending new campaigns from the dump. Existing rows are unchanged."""
    table = load_scratch_copy(spark, data_dir)
    raw_changes.append_new(table, read_dump(spark, data_dir))
    return table.rows()


def raw_month_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 1, 1),
    last_month: date = date(2021, 6, 1),
) -> DataFrame:
    """Return the raw table after backfilling a range of launch months from the dump."""
    table = load_scratch_copy(spark, data_dir)
    raw_changes.backfill(table, read_dump(spark, data_dir), first_month, last_month)
    return table.rows()


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns that a full refresh from the dump would add, remove or change."""
    return diff(read_raw(spark, data_dir), read_dump(spark, data_dir))


def mart_monthly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mart after applying crawl updates, one batch per arrival month."""
    raw = read_raw(spark, data_dir)
    batches = split_by_arrival_month(read_updates(spark, data_dir))
    mart = update_monthly_mart(
        Warehouse.scratch(spark), new_scratch_path(spark, "monthly_state"), raw, batches
    )
    return MONTHLY_MART.in_order(mart)


def campaign_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity periods of each campaign's state and staff-pick flag."""
    return Warehouse.scratch(spark).write(
        history.HISTORY_TABLE, history.state_history(read_updates(spark, data_dir))
    )


def category_success_as_of(
    spark: SparkSession, data_dir: str, days: Collection[date] = _MONTH_STARTS
) -> DataFrame:
    """Return point-in-time category metrics for the given days, to explain later restatements."""
    return history.category_success_as_of(
        read_raw(spark, data_dir), read_updates(spark, data_dir), days
    )
