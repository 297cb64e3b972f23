"""Audits of staged rows for staging and source data issues that distort mart metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.bands import goal_band
from fundsight.functions.columns import explode_records, to_aliased_columns
from fundsight.functions.text import strip

CONSISTENCY_CHECKS = {
    "successful_below_goal": "is_successful AND pledged_local < goal_local",
    "failed_at_goal": "NOT is_successful AND is_overfunded",
    "money_without_backers": "pledged_local > 0 AND backers_count = 0",
    "backers_without_money": "backers_count > 0 AND pledged_local = 0",
    "created_after_launch": "created_at_ts > launched_at_ts",
}


def fx_conversion(staged_df: DataFrame) -> DataFrame:
    """Compare the mean staged goal with the mean goal under the source's FX convention, per currency.

    fx_rate is USD per unit of local currency, but staging divides by it. band_changes counts the campaigns
    that would move to a different goal mart band if staging multiplied instead.
    """
    is_comparable = "goal_usd IS NOT NULL AND fx_rate > 0"
    return (
        staged_df.selectExpr(
            "currency_code",
            f"IF({is_comparable}, goal_usd, NULL) AS divided",
            f"IF({is_comparable}, goal_local * fx_rate, NULL) AS product",
        )
        .groupBy("currency_code")
        .agg(
            *to_aliased_columns(
                campaigns="count(*)",
                comparable_campaigns="count(divided)",
                avg_goal_divided="avg(divided)",
                avg_goal_multiplied="avg(product)",
                band_changes=f"count_if({goal_band('divided')} != {goal_band('product')})",
            )
        )
    )


def outcome_consistency(staged_df: DataFrame) -> DataFrame:
    """Count campaigns failing each, and any, of the ``CONSISTENCY_CHECKS`` per launch year. Nulls are not failures."""
    return staged_df.groupBy("launch_year").agg(
        *to_aliased_columns(
            campaigns="count(*)",
            **{
                name: f"count_if({condition})"
                for name, condition in CONSISTENCY_CHECKS.items()
            },
            contradictory_campaigns=f"count_if({' OR '.join(CONSISTENCY_CHECKS.values())})",
        )
    )


def key_spellings(staged_df: DataFrame) -> DataFrame:
    """Find spelling variants that split a category or country across mart rows, and flag the most common."""
    spellings_expr = explode_records(
        [
            {
                "field": "'main_category'",
                "entity": strip("main_category"),
                "spelling": "main_category",
            },
            {
                "field": "'country_name'",
                "entity": "country_code",
                "spelling": "country_name",
            },
        ]
    )
    entity_window = Window.partitionBy("field", "entity")
    return (
        staged_df.groupBy("main_category", "country_code", "country_name")
        .count()
        .selectExpr(spellings_expr, "count")
        .filter("entity IS NOT NULL")
        .groupBy("field", "entity", "spelling")
        .agg(*to_aliased_columns(campaigns="sum(count)"))
        .withColumn(
            "is_most_common",
            F.col("campaigns") == F.max("campaigns").over(entity_window),
        )
        .withColumn("spellings", F.count("*").over(entity_window))
        .filter("spellings > 1")
        .drop("spellings")
    )
