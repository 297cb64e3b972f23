"""The six data marts that feed the dashboard.

Each mart is derived from measures aggregated at its grain. Building one mart or all six takes a single scan of
staging, with partial aggregation before the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions import bands
from fundsight.functions.columns import column_with_comment
from fundsight.operators.tallies import (
    METRICS,
    get_metric_columns,
    roll_up,
    aggregate_measures,
    aggregate_by_grains,
)
from fundsight.plans.staging import STAGED_COLUMNS, with_bands
from fundsight.session import run_concurrently
from fundsight.sources.warehouse import Warehouse

# Countries with fewer campaigns are too noisy to show.
MIN_COUNTRY_CAMPAIGNS = 10

_OUTCOME_METRICS = ("total_campaigns", "successful_campaigns", "success_rate_pct")
MONTHLY_METRICS = (
    *_OUTCOME_METRICS,
    "total_pledged_usd",
    "avg_pledged_usd",
    "avg_goal_usd",
    "avg_backers",
    "staff_pick_count",
)

# Every mart's grain is a subset of one of these two, each of which has only thousands of key combinations.
_SHARED_GRAINS = (
    ("main_category", "sub_category", "country_code", "country_name", "is_staff_pick"),
    ("launch_year", "launch_month", "goal_bucket", "duration_bucket"),
)


def success_by_category(tallies: DataFrame) -> DataFrame:
    """Compute success, funding, backer and staff-pick metrics per main category and sub-category."""
    return tallies.select(
        *_staged_key_columns("main_category", "sub_category"),
        *get_metric_columns(
            "total_campaigns",
            "successful_campaigns",
            "failed_campaigns",
            "success_rate_pct",
            "avg_pledged_usd",
            "avg_goal_usd",
            "avg_funding_ratio",
            "total_pledged_usd",
            "staff_pick_count",
            "staff_pick_rate_pct",
            "avg_backers",
            "total_backers",
            "avg_duration_days",
            "staff_pick_success_rate_pct",
            "non_staff_pick_success_rate_pct",
        ),
    )


def campaign_summary(tallies: DataFrame) -> DataFrame:
    """Compute success, funding and backer metrics and the top category for each country with enough campaigns.

    A country code with two names produces two rows, both showing the most frequent category for that code. Ties
    are broken by category name. The top category is derived from the aggregated measures to avoid a second scan.
    """
    keys = ("country_code", "country_name")
    country_window = Window.partitionBy("country_code").orderBy(
        F.desc("in_code"), F.asc_nulls_last("main_category")
    )
    category_count = F.sum("campaigns").over(
        Window.partitionBy("country_code", "main_category")
    )
    top_category_df = tallies.withColumn("in_code", category_count).withColumn(
        "leader", F.first("main_category").over(country_window)
    )
    return (
        roll_up(top_category_df, [*keys, "leader"])
        .filter(f"campaigns >= {MIN_COUNTRY_CAMPAIGNS}")
        .select(
            *_staged_key_columns(*keys),
            *get_metric_columns(
                *_OUTCOME_METRICS,
                "avg_goal_usd",
                "avg_pledged_usd",
                "total_pledged_usd",
                "avg_pledged_minus_goal_usd",
                "avg_funding_ratio",
                "avg_backers",
                "total_backers",
                "staff_pick_count",
            ),
            column_with_comment(
                "IF(country_code IS NULL, NULL, leader)",
                "top_category",
                "The most frequent category",
            ),
        )
    )


def duration_analysis(tallies: DataFrame) -> DataFrame:
    """Compute success and funding metrics per duration band, excluding implausible durations."""
    return tallies.filter("duration_bucket IS NOT NULL").select(
        *_band_key_columns("duration_bucket", "campaign length", bands.DURATION_BANDS),
        *get_metric_columns(
            *_OUTCOME_METRICS,
            "avg_goal_usd",
            "avg_pledged_usd",
            "avg_backers",
            "avg_funding_ratio",
        ),
    )


def goal_size_analysis(tallies: DataFrame) -> DataFrame:
    """Compute success and funding metrics per USD goal band, excluding null goals."""
    return tallies.filter("goal_rows > 0").select(
        *_band_key_columns("goal_bucket", "goal size", bands.GOAL_BANDS),
        *get_metric_columns(
            *_OUTCOME_METRICS,
            "avg_goal_usd",
            "avg_pledged_usd",
            "avg_backers",
            "avg_duration_days",
            "staff_pick_count",
        ),
    )


def monthly_trends(tallies: DataFrame) -> DataFrame:
    """Compute launch, success and funding metrics per UTC launch month."""
    dated_df = tallies.filter("launch_year IS NOT NULL")
    return dated_df.select(
        *_staged_key_columns("launch_year", "launch_month"),
        column_with_comment(
            "make_date(int(launch_year), int(launch_month), 1)",
            "month_start",
            "The month's first day",
        ),
        *get_metric_columns(*MONTHLY_METRICS),
    ).withColumnRenamed("staff_pick_count", "staff_picks")


def staff_pick_impact(tallies: DataFrame) -> DataFrame:
    """Pivot staff-pick and non-pick metrics per main category and compute the lift between the two segments.

    An empty segment has all-null metrics. Lift is computed from rounded metrics so it matches the displayed values.
    """
    metric_names = (
        "total_campaigns",
        "success_rate_pct",
        "avg_funding_ratio",
        "avg_backers",
        "avg_pledged_usd",
    )
    segments = {"staff_pick": "is_staff_pick", "non_pick": "NOT is_staff_pick"}
    pivot_columns = [
        column_with_comment(
            f"max(IF({condition}, {metric}, NULL))",
            f"{segment}_{metric.removeprefix('total_')}",
            f"{METRICS[metric].description}, for {segment.replace('_', ' ')}s",
        )
        for segment, condition in segments.items()
        for metric in metric_names
    ]
    return (
        tallies.select(
            "main_category", "is_staff_pick", *get_metric_columns(*metric_names)
        )
        .groupBy("main_category")
        .agg(*pivot_columns)
        .select(
            "*",
            column_with_comment(
                "round(staff_pick_success_rate_pct - non_pick_success_rate_pct, 2)",
                "success_rate_lift_pct",
                "The picks' lead in success, in percentage points",
            ),
            column_with_comment(
                "round(staff_pick_avg_backers - non_pick_avg_backers, 1)",
                "backer_lift",
                "The picks' lead in mean backers",
            ),
        )
    )


@dataclass(frozen=True)
class Mart:
    """A mart definition: table name, grain, transformation and sort order.

    ``order`` lists the display sort columns, with a ``-`` prefix for descending. Parquet tables do not preserve row
    order, so sorting happens on read. ``counted`` is a SQL expression for the number of campaigns a row represents.
    """

    name: str
    grain: tuple[str, ...]
    from_tallies: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]
    counted: str = "total_campaigns"

    def build(self, staged_df: DataFrame) -> DataFrame:
        return self.from_tallies(aggregate_measures(with_bands(staged_df), self.grain))

    def in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(
            *(
                F.desc_nulls_last(key[1:]) if key[0] == "-" else key
                for key in self.order
            )
        )


CATEGORY_MART = Mart(
    "mart_success_by_category",
    grain=("main_category", "sub_category"),
    from_tallies=success_by_category,
    order=("-total_campaigns", "main_category", "sub_category"),
)
COUNTRY_MART = Mart(
    "mart_campaign_summary",
    grain=("country_code", "country_name", "main_category"),
    from_tallies=campaign_summary,
    order=("country_code", "country_name"),
)
DURATION_MART = Mart(
    "mart_duration_analysis",
    grain=("duration_bucket",),
    from_tallies=duration_analysis,
    order=("duration_bucket",),
)
GOAL_MART = Mart(
    "mart_goal_size_analysis",
    grain=("goal_bucket",),
    from_tallies=goal_size_analysis,
    order=("goal_bucket",),
)
MONTHLY_MART = Mart(
    "mart_monthly_trends",
    grain=("launch_year", "launch_month"),
    from_tallies=monthly_trends,
    order=("launch_year", "launch_month"),
)
STAFF_PICK_MART = Mart(
    "mart_staff_pick_impact",
    grain=("main_category", "is_staff_pick"),
    from_tallies=staff_pick_impact,
    order=("-success_rate_lift_pct", "main_category"),
    counted="coalesce(staff_pick_campaigns, 0) + coalesce(non_pick_campaigns, 0)",
)
MARTS = {
    mart.name: mart
    for mart in (
        CATEGORY_MART,
        COUNTRY_MART,
        DURATION_MART,
        GOAL_MART,
        MONTHLY_MART,
        STAFF_PICK_MART,
    )
}


def make_mart_builder(
    staged_df: DataFrame, names: Sequence[str]
) -> Callable[[str], DataFrame]:
    """Return a function that builds any of the named marts. Multiple marts share one eager scan of staging."""
    if len(names) == 1:
        return lambda name: MARTS[name].build(staged_df)
    shared_aggregates = aggregate_by_grains(with_bands(staged_df), _SHARED_GRAINS)

    def build_mart(name: str) -> DataFrame:
        mart = MARTS[name]
        fine_grained_df = next(
            df for df in shared_aggregates if set(mart.grain) <= set(df.columns)
        )
        return mart.from_tallies(roll_up(fine_grained_df, mart.grain))

    return build_mart


def publish_marts(
    warehouse: Warehouse, staged_df: DataFrame, names: Sequence[str] = tuple(MARTS)
) -> None:
    """Build the named marts (all by default) and overwrite their tables."""
    build_mart = make_mart_builder(staged_df, names)
    run_concurrently(
        warehouse.spark, lambda name: warehouse.write(name, build_mart(name)), names
    )


def _staged_key_columns(*names: str) -> list[Column]:
    return [
        column_with_comment(name, name, STAGED_COLUMNS[name].description)
        for name in names
    ]


def _band_key_columns(
    name: str, description: str, all_bands: tuple[bands.Band, ...]
) -> list[Column]:
    return [
        column_with_comment(
            name, name, f"The band of {description}, as a key that sorts in band order"
        ),
        column_with_comment(
            bands.band_label(name, all_bands),
            f"{name}_label",
            "The band as the dashboard shows it",
        ),
    ]
