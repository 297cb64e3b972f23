"""Drill-downs for mart rows: top categories, top campaigns, and a cube for arbitrary slices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.numbers import magnitude_bucket, percentage
from fundsight.functions.text import concat_matching_names
from fundsight.operators.joins import Lookup
from fundsight.operators.outcomes import SUCCESS_RATE, count_outcomes
from fundsight.operators.ranks import top_values
from fundsight.operators.tallies import (
    ROLLUP_AGGREGATES,
    get_metric_columns,
    aggregate_measures,
)
from fundsight.plans.staging import with_bands
from fundsight.sources.scratch import checkpoint

CUBE_TABLE = "success_cube"
CUBE_DIMENSIONS = (
    "main_category",
    "country_code",
    "goal_bucket",
    "duration_bucket",
    "is_staff_pick",
)


def top_categories(staged_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return each country's most frequent main categories with their share and success rate. Ties share a rank."""
    country_window = Window.partitionBy("country_code")
    return (
        count_outcomes(staged_df, ["country_code", "main_category"])
        .withColumn("in_country", F.sum("total_campaigns").over(country_window))
        .withColumn(
            "category_rank",
            F.rank().over(country_window.orderBy(F.desc("total_campaigns"))),
        )
        .filter(f"category_rank <= {limit}")
        .selectExpr(
            "country_code",
            "main_category",
            "bigint(category_rank) AS category_rank",
            "total_campaigns AS campaigns",
            f"{percentage('total_campaigns', 'in_country')} AS share_pct",
            SUCCESS_RATE,
        )
    )


def top_funded(staged_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-funded campaigns per main category and launch year, with their share of the total pledged.

    Ties share a rank. A histogram of pledged amounts gives each group a threshold, so campaigns below it are
    neither sorted nor shuffled. Ranks are computed per amount, so a large tie does not skew a single task.
    """
    keys = ["main_category", "launch_year"]
    funded_df = staged_df.filter("pledged_usd > 0")
    candidates_df = checkpoint(
        Lookup(_compute_top_n_thresholds(funded_df, keys, limit), keys)
        .join_to(
            staged_df.select(
                *keys, "campaign_id", "campaign_name", "pledged_usd", "is_successful"
            )
        )
        .filter("pledged_usd >= threshold")
    )
    return (
        Lookup(
            top_values(candidates_df, keys, "pledged_usd", limit),
            [*keys, "pledged_usd"],
        )
        .join_to(candidates_df)
        .selectExpr(
            *keys,
            "rank AS pledged_rank",
            "campaign_id",
            "campaign_name",
            "pledged_usd",
            "is_successful",
            f"{percentage('pledged_usd', 'in_group')} AS share_pct",
        )
    )


def success_cube(staged_df: DataFrame) -> DataFrame:
    """Aggregate success and funding metrics for every grouping set of the five dimensions.

    grouped_by names the grouping set, which distinguishes subtotals from true nulls. The cube expands its input
    32-fold, so campaigns are pre-aggregated to the cube's finest grain first.
    """
    grouping_set = concat_matching_names(
        {name: f"grouping({name}) = 0" for name in CUBE_DIMENSIONS}
    )
    return (
        aggregate_measures(with_bands(staged_df), CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(*to_aliased_columns(subset=grouping_set, **ROLLUP_AGGREGATES))
        .select(
            *to_aliased_columns(grouped_by="IF(subset = '', 'all', subset)"),
            *CUBE_DIMENSIONS,
            *get_metric_columns("total_campaigns", "successful_campaigns"),
            *to_aliased_columns(success_rate_pct=percentage("successes", "campaigns")),
            *get_metric_columns("total_pledged_usd"),
        )
    )


def _compute_top_n_thresholds(
    funded_df: DataFrame, keys: list[str], limit: int
) -> DataFrame:
    """Compute each group's total pledged and a threshold that keeps its top ``limit`` campaigns and few others."""
    histogram_df = funded_df.groupBy(
        *keys, *to_aliased_columns(bucket=magnitude_bucket("pledged_usd", width=0.5))
    ).agg(
        *to_aliased_columns(
            n="count(*)", low="min(pledged_usd)", dollars="sum(pledged_usd)"
        )
    )
    count_above = F.sum("n").over(
        Window.partitionBy(*keys).orderBy(F.desc("bucket"))
    ) - F.col("n")
    aggregates = to_aliased_columns(
        threshold=f"min(low) FILTER (WHERE above < {limit})", in_group="sum(dollars)"
    )
    return histogram_df.withColumn("above", count_above).groupBy(*keys).agg(*aggregates)
