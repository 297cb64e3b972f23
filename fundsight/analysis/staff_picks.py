"""Estimate staff pick lift, adjusting for selection bias: staff tend to pick campaigns that would succeed anyway."""

from pyspark.sql import DataFrame

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.numbers import percentage
from fundsight.operators.bootstrap import compute_bootstrap_sums
from fundsight.operators.raking import rake
from fundsight.operators.tallies import aggregate_measures
from fundsight.operators.totals import with_total_group
from fundsight.plans.staging import with_bands

RAKED_MARGINS = ("country_code", "duration_bucket", "goal_bucket", "main_category")

# Minimum number of both picks and non-picks for a meaningful bootstrap estimate.
MIN_BOOTSTRAP_ROWS = 30

_GROUP_COUNT_COLUMNS = ("picks", "pick_successes", "non_picks", "non_pick_successes")
_GROUP_SUM_EXPRS = {name: f"sum({name})" for name in _GROUP_COUNT_COLUMNS}
_LIFT = (
    "(try_divide(pick_successes, picks) - try_divide(non_pick_successes, non_picks))"
)


def adjusted_lift(staged: DataFrame) -> DataFrame:
    """Compute each main category's success rate lift, its z-score, and the lift stratified by goal and duration."""
    pooled_rate = "((pick_successes + non_pick_successes) / (picks + non_picks))"
    standard_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (try_divide(1, picks) + try_divide(1, non_picks)))"
    return (
        _count_by_staff_pick(
            staged, ("main_category", "goal_bucket", "duration_bucket")
        )
        .groupBy("main_category")
        .agg(
            *to_aliased_columns(
                **_GROUP_SUM_EXPRS,
                matched_picks="sum(IF(non_picks > 0, picks, 0))",
                lifts=f"sum(picks * {_LIFT})",
            )
        )
        .selectExpr(
            "main_category",
            "picks",
            "non_picks",
            f"100 * {_LIFT} AS raw_lift_pct",
            f"try_divide({_LIFT}, {standard_error}) AS z_score",
            "matched_picks",
            f"{percentage('lifts', 'matched_picks')} AS adjusted_lift_pct",
        )
    )


def raked_success(staged: DataFrame, sweeps: int = 20) -> DataFrame:
    """Compare pick and non-pick success rates per main category, raking non-picks to the picks' marginal totals.

    Campaigns that match on all margins always have the same weight, so raking runs on aggregated cells.
    """
    cells = _count_by_staff_pick(staged, RAKED_MARGINS).selectExpr(
        "*", "double(non_picks) AS weight"
    )
    return (
        rake(cells, RAKED_MARGINS, weight="weight", target="picks", sweeps=sweeps)
        .groupBy("main_category")
        .agg(
            *to_aliased_columns(
                picks="sum(picks)",
                non_picks="sum(non_picks)",
                weight_sum="sum(weight)",
                pick_rate_pct=percentage("sum(pick_successes)", "sum(picks)"),
                weighted_rate_pct=percentage(
                    "sum(weight * try_divide(non_pick_successes, non_picks))",
                    "sum(weight)",
                ),
            )
        )
    )


def bootstrap_lift(
    staged: DataFrame, n_resamples: int = 500, seed: int = 0
) -> DataFrame:
    """Compute the lift in mean pledged USD per main category and overall, with bootstrap standard error and 95% CI."""
    keys = ["is_total", "main_category"]
    bootstrap_keys = ["main_category", "is_staff_pick"]
    valid = staged.filter("pledged_usd IS NOT NULL AND is_staff_pick IS NOT NULL")
    resampled_lift = "IF(resample_no > 0, lift, NULL)"
    return (
        with_total_group(
            compute_bootstrap_sums(
                valid, bootstrap_keys, "pledged_usd", n_resamples, seed
            )
        )
        .groupBy(*keys, "resample_no")
        .agg(
            *to_aliased_columns(
                picks="sum(IF(is_staff_pick, n, 0))",
                non_picks="sum(IF(is_staff_pick, 0, n))",
                pick_dollars="sum(IF(is_staff_pick, total, 0))",
                other_dollars="sum(IF(is_staff_pick, 0, total))",
            )
        )
        .selectExpr(
            "*",
            "try_divide(pick_dollars, picks) - try_divide(other_dollars, non_picks) AS lift",
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                picks="min_by(picks, resample_no)",
                non_picks="min_by(non_picks, resample_no)",
                pledged_lift="min_by(lift, resample_no)",
                lift_error=f"stddev({resampled_lift})",
                lift_low=f"percentile({resampled_lift}, 0.025)",
                lift_high=f"percentile({resampled_lift}, 0.975)",
            )
        )
        .filter(f"least(picks, non_picks) >= {MIN_BOOTSTRAP_ROWS}")
    )


def _count_by_staff_pick(staged: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return aggregate_measures(
        with_bands(staged.filter("is_staff_pick IS NOT NULL")), keys
    ).select(*keys, *_GROUP_COUNT_COLUMNS)
