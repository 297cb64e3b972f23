"""Daily batch jobs that read from a data directory and write any output to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundsight.plans import marts, quality
from fundsight.plans.load import load_scratch_copy, get_partition_stats
from fundsight.plans.refresh import RAW_TABLE
from fundsight.plans.staging import publish_view, read_staged
from fundsight.schemas import RAW_SCHEMA
from fundsight.sources.dataset import table_path
from fundsight.sources.warehouse import Warehouse


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows into a month-partitioned, clustered table and return its contents."""
    return load_scratch_copy(spark, data_dir).read()


def load_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table and return the row count and date range of each monthly partition."""
    return get_partition_stats(load_scratch_copy(spark, data_dir))


def raw_launched_between(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 3, 15),
    last_day: date = date(2020, 2, 14),
) -> DataFrame:
    """Return raw campaigns launched in a date range, reading only the overlapping monthly partitions."""
    return load_scratch_copy(spark, data_dir).launched_between(first_day, last_day)


def raw_category_country_lookup(
    spark: SparkSession,
    data_dir: str,
    category: str = "games/board games",
    country: str = "GB",
) -> DataFrame:
    """Return raw campaigns for one category and country, the access pattern the table is clustered for."""
    return load_scratch_copy(spark, data_dir).lookup(category, country)


def stg_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view: finished campaigns with cleaned keys, amounts, dates and flags."""
    warehouse = Warehouse.scratch(spark)
    warehouse.register(RAW_TABLE, RAW_SCHEMA, table_path(data_dir, "raw_campaigns"))
    return publish_view(warehouse, RAW_TABLE)


def mart_success_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success, funding, backer and staff-pick metrics per category, sorted by descending campaign count."""
    return _publish_scratch_mart(marts.CATEGORY_MART, spark, data_dir)


def mart_campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success, funding and backer metrics and the top category per country with at least ten campaigns."""
    return _publish_scratch_mart(marts.COUNTRY_MART, spark, data_dir)


def mart_duration_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success and funding metrics for the seven campaign duration bands."""
    return _publish_scratch_mart(marts.DURATION_MART, spark, data_dir)


def mart_goal_size_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success and funding metrics for the seven goal size bands."""
    return _publish_scratch_mart(marts.GOAL_MART, spark, data_dir)


def mart_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return launch, success and funding metrics per launch month."""
    return _publish_scratch_mart(marts.MONTHLY_MART, spark, data_dir)


def mart_staff_pick_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staff picks with non-picks per main category, sorted by descending success rate lift."""
    return _publish_scratch_mart(marts.STAFF_PICK_MART, spark, data_dir)


def check_staging(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the staging quality checks and return the violation count for each."""
    return quality.check_staged(read_staged(spark, data_dir), strict=strict)


def check_marts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Publish the marts that have quality checks and return each check's violation count on the stored tables."""
    warehouse = Warehouse.scratch(spark)
    marts.publish_marts(warehouse, read_staged(spark, data_dir), quality.CHECKED_MARTS)
    return quality.check_stored_marts(warehouse, strict=strict)


def _publish_scratch_mart(
    mart: marts.Mart, spark: SparkSession, data_dir: str
) -> DataFrame:
    return mart.in_order(
        Warehouse.scratch(spark).write(
            mart.name, mart.build(read_staged(spark, data_dir))
        )
    )
