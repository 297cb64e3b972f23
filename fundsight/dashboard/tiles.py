"""Dashboard tiles, one function per chart. Each reads a mart if one has the required grain, or staging otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.bands import GOAL_BANDS, is_plausible_duration
from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.epochs import month_no, month_start
from fundsight.functions.numbers import rounded_percentage
from fundsight.operators.outcomes import (
    OUTCOME_COLUMNS,
    ROUNDED_SUCCESS_RATE,
    roll_up_outcomes,
    count_outcomes,
)
from fundsight.plans.staging import with_bands
from fundsight.sources.literals import literal_table


def category_success(category_mart_df: DataFrame) -> DataFrame:
    """Return success rates per main category, highest first. Uses counts because sub-category rates are not additive."""
    rates_df = roll_up_outcomes(category_mart_df, ["main_category"]).selectExpr(
        "*", ROUNDED_SUCCESS_RATE
    )
    return rates_df.orderBy(F.desc("success_rate_pct"), "main_category")


def country_funding(country_mart_df: DataFrame) -> DataFrame:
    """Return mean pledged and mean goal per country, flagging where mean pledged is at least the mean goal."""
    return country_mart_df.selectExpr(
        "country_code",
        "country_name",
        "total_campaigns",
        "avg_goal_usd",
        "avg_pledged_usd",
        "success_rate_pct",
        "avg_funding_ratio",
        "avg_pledged_usd >= avg_goal_usd AS above_equal_line",
    )


def duration_success(staged_df: DataFrame) -> DataFrame:
    """Compute the success rate by campaign duration in days, excluding implausible durations."""
    counts_df = count_outcomes(
        staged_df.filter(is_plausible_duration()), ["campaign_duration_days"]
    )
    return counts_df.selectExpr("*", ROUNDED_SUCCESS_RATE)


def duration_segments(staged_df: DataFrame) -> DataFrame:
    """Compute the success rate per duration band, segmented separately by main category and by country."""
    segment_cols = ["main_category", "country_code"]
    counts_df = count_outcomes(
        with_bands(staged_df.filter(is_plausible_duration())),
        [*segment_cols, "duration_bucket"],
    )
    segments_df = counts_df.unpivot(
        ["duration_bucket", *OUTCOME_COLUMNS], segment_cols, "segment_by", "segment"
    )
    return roll_up_outcomes(
        segments_df, ["segment_by", "segment", "duration_bucket"]
    ).selectExpr("*", ROUNDED_SUCCESS_RATE)


def goal_histogram(goal_mart_df: DataFrame) -> DataFrame:
    """Return the campaign count, share and success rate for all seven goal bands, including empty ones."""
    all_bands_df = literal_table(
        goal_mart_df.sparkSession,
        [(band.key, band.label, 0) for band in GOAL_BANDS],
        "goal_bucket string, goal_bucket_label string, total_campaigns bigint",
    )
    return (
        goal_mart_df.unionByName(all_bands_df, allowMissingColumns=True)
        .groupBy("goal_bucket", "goal_bucket_label")
        .agg(
            *to_aliased_columns(
                total_campaigns="sum(total_campaigns)",
                success_rate_pct="max(success_rate_pct)",
            )
        )
        .withColumn("in_all_bands", F.sum("total_campaigns").over(Window.partitionBy()))
        .selectExpr(
            *all_bands_df.columns,
            f"{rounded_percentage('total_campaigns', 'in_all_bands')} AS share_pct",
            "success_rate_pct",
        )
        .orderBy("goal_bucket")
    )


def monthly_series(monthly_mart_df: DataFrame) -> DataFrame:
    """Return monthly launches, success rate and mean pledged, filling gaps with a row for each missing month.

    The window is unpartitioned, but the valid epoch range limits the mart to about 7,000 rows.
    """
    next_month = F.lead("own_month").over(Window.orderBy("own_month"))
    return (
        monthly_mart_df.withColumn("own_month", F.expr(month_no("month_start")))
        .withColumn("gap_end", F.coalesce(next_month - 1, "own_month"))
        .withColumn("axis_month", F.explode(F.sequence("own_month", "gap_end")))
        .select(
            *to_aliased_columns(
                month_start=month_start("axis_month"),
                total_campaigns="IF(axis_month = own_month, total_campaigns, 0)",
                success_rate_pct="IF(axis_month = own_month, success_rate_pct, NULL)",
                avg_pledged_usd="IF(axis_month = own_month, avg_pledged_usd, NULL)",
            )
        )
        .orderBy("month_start")
    )
