"""Launch and success trends. All windows run over monthly or yearly aggregates, not individual campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions import amounts
from fundsight.functions.columns import explode_records, to_aliased_columns
from fundsight.functions.epochs import month_no, month_start
from fundsight.functions.numbers import percentage, rounded_percentage
from fundsight.operators.outcomes import SUCCESS_RATE, roll_up_outcomes, count_outcomes
from fundsight.operators.tallies import aggregate_measures

MONTHS_PER_YEAR = 12


def year_over_year(monthly_mart_df: DataFrame) -> DataFrame:
    """Compare each month with the same month a year earlier. Prior values are null if that month is missing."""
    prior_year_window = (
        Window.partitionBy("launch_month").orderBy("launch_year").rangeBetween(-1, -1)
    )
    return monthly_mart_df.select(
        "launch_year",
        "launch_month",
        "total_campaigns",
        "success_rate_pct",
        F.max("total_campaigns").over(prior_year_window).alias("prior_campaigns"),
        F.max("success_rate_pct")
        .over(prior_year_window)
        .alias("prior_success_rate_pct"),
    ).select(
        "*",
        *to_aliased_columns(
            campaigns_change_pct=rounded_percentage(
                "(total_campaigns - prior_campaigns)", "prior_campaigns"
            ),
            success_rate_change="round(success_rate_pct - prior_success_rate_pct, 2)",
        ),
    )


def seasonality(monthly_mart_df: DataFrame) -> DataFrame:
    """Compute launches and success rate per calendar month.

    volume_index is 1 for an average month. It is normalized within each year so that annual growth is not
    mistaken for seasonality, and only uses years with launches in all twelve months.
    """
    year_window = Window.partitionBy("launch_year")
    volume_index = (
        MONTHS_PER_YEAR
        * F.col("total_campaigns")
        / F.sum("total_campaigns").over(year_window)
    )
    indexed_df = monthly_mart_df.withColumn(
        "index", F.when(F.count("*").over(year_window) == MONTHS_PER_YEAR, volume_index)
    )
    months_df = roll_up_outcomes(
        indexed_df,
        ["launch_month"],
        full_years="count(index)",
        volume_index="avg(index)",
    )
    return months_df.selectExpr(
        "launch_month", "total_campaigns", SUCCESS_RATE, "full_years", "volume_index"
    )


def rolling_success(staged_df: DataFrame, months: int = MONTHS_PER_YEAR) -> DataFrame:
    """Compute rolling launch counts and success rates, plus cumulative pledged, per main category and month."""
    cumulative_window = Window.partitionBy("main_category").orderBy("month_no")
    trailing_window = cumulative_window.rangeBetween(1 - months, 0)
    monthly_df = aggregate_measures(
        staged_df,
        ["main_category", *to_aliased_columns(month_no=month_no("launched_date"))],
    )
    return (
        monthly_df.filter("month_no IS NOT NULL")
        .withColumns(
            {
                "trailing_campaigns": F.sum("campaigns").over(trailing_window),
                "trailing_successes": F.sum("successes").over(trailing_window),
                "dollars": F.sum("pledged_whole").over(cumulative_window),
                "cents": F.sum("pledged_fraction").over(cumulative_window),
            }
        )
        .selectExpr(
            "main_category",
            f"{month_start('month_no')} AS month_start",
            "campaigns AS month_campaigns",
            "trailing_campaigns",
            "trailing_successes",
            f"{percentage('trailing_successes', 'trailing_campaigns')} AS trailing_success_rate_pct",
            f"coalesce({amounts.total_from_parts('dollars', 'cents')}, 0) AS cumulative_pledged_usd",
        )
    )


def mix_shift(staged_df: DataFrame) -> DataFrame:
    """Decompose the success rate change between consecutive launch years by main category, in percentage points.

    mix_effect comes from the change in the category's share of launches, and rate_effect from the change in its
    success rate. Across all categories, the two sum to the change in the overall rate (Kitagawa, 1955). A category
    that is absent in one of the two years has only a mix effect.
    """
    counts_df = count_outcomes(
        staged_df.filter("launch_year IS NOT NULL"), ["launch_year", "main_category"]
    )
    current_exprs = {
        "share": "year_share",
        "rate": percentage("successful_campaigns", "total_campaigns"),
    }
    prior_exprs = {f"prior_{name}": sql for name, sql in current_exprs.items()}
    both_years_expr = explode_records(
        [
            {
                "year": "launch_year",
                **current_exprs,
                **dict.fromkeys(prior_exprs, "NULL"),
            },
            {
                "year": "launch_year + 1",
                **dict.fromkeys(current_exprs, "NULL"),
                **prior_exprs,
            },
        ]
    )
    launch_year_window = Window.partitionBy("launch_year")
    comparison_window = Window.partitionBy("year")
    return (
        counts_df.withColumn(
            "year_share",
            F.col("total_campaigns")
            / F.sum("total_campaigns").over(launch_year_window),
        )
        .selectExpr("main_category", both_years_expr)
        .groupBy("year", "main_category")
        .agg(
            *to_aliased_columns(
                **{name: f"max({name})" for name in current_exprs | prior_exprs}
            )
        )
        .withColumn(
            "comparable",
            (F.count("share").over(comparison_window) > 0)
            & (F.count("prior_share").over(comparison_window) > 0),
        )
        .filter("comparable")
        .fillna(0, ["share", "prior_share"])
        .selectExpr(
            "year AS launch_year",
            "main_category",
            "100 * (share - prior_share) AS share_change",
            "(share - prior_share) * coalesce((rate + prior_rate) / 2, rate, prior_rate) AS mix_effect",
            "coalesce(rate - prior_rate, 0) * (share + prior_share) / 2 AS rate_effect",
        )
    )
