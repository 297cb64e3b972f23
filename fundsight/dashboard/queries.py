"""Dashboard queries over a data directory. The marts they depend on are computed on demand."""

from pyspark.sql import DataFrame, SparkSession

from fundsight.dashboard import drilldowns, tiles, trends
from fundsight.plans.marts import CATEGORY_MART, COUNTRY_MART, GOAL_MART, MONTHLY_MART
from fundsight.plans.staging import read_staged
from fundsight.sources.warehouse import Warehouse


def tile_category_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: success rate per main category."""
    return tiles.category_success(CATEGORY_MART.build(read_staged(spark, data_dir)))


def tile_country_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter chart data: mean pledged versus mean goal per country."""
    return tiles.country_funding(COUNTRY_MART.build(read_staged(spark, data_dir)))


def tile_duration_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data: success rate by campaign duration in days."""
    return tiles.duration_success(read_staged(spark, data_dir))


def tile_duration_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration chart data segmented by main category and by country."""
    return tiles.duration_segments(read_staged(spark, data_dir))


def tile_goal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histogram data: campaign count and success rate for all seven goal bands."""
    return tiles.goal_histogram(GOAL_MART.build(read_staged(spark, data_dir)))


def tile_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly time series of launches, success rate and mean pledged."""
    return tiles.monthly_series(MONTHLY_MART.build(read_staged(spark, data_dir)))


def monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in launches and success rate for each month."""
    return trends.year_over_year(MONTHLY_MART.build(read_staged(spark, data_dir)))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute launches, success rate and a growth-adjusted volume index per calendar month."""
    return trends.seasonality(MONTHLY_MART.build(read_staged(spark, data_dir)))


def monthly_rolling_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month volume and success rate per category, with the cumulative amount pledged."""
    return trends.rolling_success(read_staged(spark, data_dir))


def success_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's change in success rate into category mix and rate effects."""
    return trends.mix_shift(read_staged(spark, data_dir))


def country_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent main categories per country."""
    return drilldowns.top_categories(read_staged(spark, data_dir))


def top_funded_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-funded campaigns per category and launch year."""
    return drilldowns.top_funded(read_staged(spark, data_dir))


def success_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five-dimension cube of success and funding metrics used by the dashboard's filters."""
    return Warehouse.scratch(spark).write(
        drilldowns.CUBE_TABLE, drilldowns.success_cube(read_staged(spark, data_dir))
    )
