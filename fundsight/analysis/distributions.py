"""Exact goal and pledge distributions per category, computed without sorting a whole category in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.columns import explode_records, to_aliased_columns
from fundsight.functions.numbers import percentage
from fundsight.functions.text import quoted
from fundsight.operators.outcomes import SUCCESS_RATE, count_outcomes
from fundsight.operators.quantiles import (
    quantile_positions,
    quantile,
    count_rows_between,
    value_at,
    compute_value_spans,
)
from fundsight.operators.ranks import value_counts, with_positions
from fundsight.operators.totals import with_total_group

ROBUST_MEASURES = ("goal_usd", "pledged_usd", "funding_ratio")


def goal_quantiles(staged: DataFrame) -> DataFrame:
    """Compute exact quartiles of the USD goal, per main category and overall."""
    keys = ["is_total", "main_category"]
    probabilities = {"goal_q1": 0.25, "goal_median": 0.5, "goal_q3": 0.75}
    positions = [
        position
        for probability in probabilities.values()
        for position in quantile_positions(probability)
    ]
    return (
        compute_value_spans(
            with_total_group(staged.select("main_category", "goal_usd")),
            keys,
            "goal_usd",
            positions,
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                campaigns="sum(n)",
                **{
                    name: quantile(probability)
                    for name, probability in probabilities.items()
                },
            )
        )
    )


def goal_deciles(staged: DataFrame) -> DataFrame:
    """Compute success rates by exact goal decile per main category. Tied goals take the decile of their lowest rank."""
    decile_starts = [f"(({decile} * n_total + 9) div 10)" for decile in range(1, 10)]
    return (
        compute_value_spans(
            staged,
            ["main_category"],
            "goal_usd",
            decile_starts,
            successes="count_if(is_successful)",
        )
        .groupBy(
            "main_category",
            *to_aliased_columns(decile="1 + (10 * n_before) div n_total"),
        )
        .agg(
            *to_aliased_columns(
                min_goal_usd="min(low)",
                max_goal_usd="max(high)",
                total_campaigns="sum(n)",
                successful_campaigns="sum(successes)",
            )
        )
        .selectExpr("*", SUCCESS_RATE)
    )


def robust_means(staged: DataFrame) -> DataFrame:
    """Compute the mean, median and winsorized mean (1% per tail) for each main category and measure."""
    keys = ["main_category", "measure"]
    measures = explode_records(
        {"measure": quoted(name), "amount": name} for name in ROBUST_MEASURES
    )
    lower_pos = "((n_total - 1) div 100)"
    upper_pos = "((99 * n_total - 1) div 100)"
    winsorized_sum = (
        f"sum(mean * {count_rows_between(lower_pos, upper_pos)}) "
        f"+ {value_at(lower_pos)} * max({lower_pos}) + {value_at(upper_pos)} * max(n_total - {upper_pos})"
    )
    positions = [lower_pos, upper_pos, *quantile_positions(0.5)]
    return (
        compute_value_spans(
            staged.selectExpr("main_category", measures),
            keys,
            "amount",
            positions,
            mean="avg(amount)",
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                campaigns="sum(n)",
                low_limit=value_at(lower_pos),
                high_limit=value_at(upper_pos),
                median=quantile(0.5),
                plain_mean="sum(mean * n) / sum(n)",
                clipped_mean=f"({winsorized_sum}) / sum(n)",
            )
        )
    )


def pledge_concentration(staged: DataFrame) -> DataFrame:
    """Compute each main category's pledge Gini coefficient, top 1% share, and fewest campaigns raising half the total.

    The pairwise Gini sum reduces to a sum over values, each weighted by the row count below it minus the count above.
    Amounts are summed in integer cents so that the 50% threshold comparison is exact. A category only falls back to
    floating point if one of its pledges cannot be represented as a decimal.
    """
    counts = (
        value_counts(
            staged.filter("pledged_usd >= 0"), ["main_category"], "pledged_usd"
        )
        .withColumn(
            "unit_cents", F.expr("try_cast(rint(value * 100) AS DECIMAL(24, 0))")
        )
        .selectExpr("*", "unit_cents * n AS cents", "value * n AS dollars")
    )
    is_exact = "count(cents) = count(*)"
    twice_shortfall = "(2 * (cents_before + cents) - cents_total)"
    exact_rows_needed = f"IF({twice_shortfall} > 0, least(n, ({twice_shortfall} - 1) div (2 * unit_cents) + 1), 0)"
    approx_rows_needed = "greatest(0, least(n, ceil(try_divide(dollars_before + dollars - dollars_total / 2, value))))"
    top_percent_rows = count_rows_between("(99 * n_total) div 100", "n_total")
    return (
        with_positions(counts, ["main_category"], ["cents", "dollars"])
        .groupBy("main_category")
        .agg(
            *to_aliased_columns(
                campaigns="sum(n)",
                total_pledged_usd=f"IF({is_exact}, double(sum(cents)) / 100, sum(dollars))",
                gini="try_divide(sum(dollars * (2 * n_before + n - n_total)), sum(n) * sum(dollars))",
                top_percent_share_pct=percentage(
                    f"sum(value * {top_percent_rows})", "sum(dollars)"
                ),
                campaigns_for_half=f"nullif(IF({is_exact}, sum({exact_rows_needed}), sum(IF(value > 0, {approx_rows_needed}, 0))), 0)",
            )
        )
    )


def funding_ratio_steps(
    staged: DataFrame, bucket_width_pct: int = 10, max_bucket_pct: int = 200
) -> DataFrame:
    """Count campaigns per main category and funding ratio bucket, with the percentage in that bucket or higher."""
    basis_points = (
        f"bigint(rint(least(greatest(funding_ratio * 1e4, 0), {100 * max_bucket_pct})))"
    )
    bucket = to_aliased_columns(
        funded_from_pct=f"{basis_points} div {100 * bucket_width_pct} * {bucket_width_pct}"
    )
    category_window = Window.partitionBy("main_category")
    count_at_or_above = F.sum("campaigns").over(
        category_window.orderBy(F.desc("funded_from_pct"))
    )
    return (
        count_outcomes(
            staged.filter("funding_ratio IS NOT NULL"), ["main_category", *bucket]
        )
        .withColumnRenamed("total_campaigns", "campaigns")
        .withColumn(
            "reached_pct",
            100 * count_at_or_above / F.sum("campaigns").over(category_window),
        )
    )
