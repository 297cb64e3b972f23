"""Additive measures and the mart metrics derived from them.

Staged rows are first aggregated into measures: counts and exact sums per group. Measures are additive, so they can
be rolled up to a coarser grain, or corrected by subtracting rows, without rescanning the input. Rates and
means are derived in a second step. Catalyst prunes unused measures along with their input columns.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from fundsight.functions import amounts
from fundsight.functions.columns import column_with_comment, to_aliased_columns
from fundsight.functions.numbers import rounded_percentage, rounded_ratio
from fundsight.sources.scratch import checkpoint

# Sum the high and low 32 bits of backer counts separately so a few extreme values cannot cause an overflow.
_BACKERS_UNIT = 2**32
_BACKERS = f"(CAST(backers_high AS DECIMAL(20, 0)) * {_BACKERS_UNIT} + backers_low)"


def _amount_measures(
    prefix: str, amount_expr: str, scale: int = amounts.MONEY_PLACES
) -> dict[str, str]:
    return {
        f"{prefix}_rows": _indicator(f"{amount_expr} IS NOT NULL"),
        f"{prefix}_whole": amounts.whole_part(amount_expr),
        f"{prefix}_fraction": amounts.fractional_part(amount_expr, scale),
    }


def _indicator(condition: str) -> str:
    return f"IF({condition}, 1L, 0L)"


def _mean(prefix: str, scale: int = amounts.MONEY_PLACES) -> str:
    return amounts.mean(
        f"{prefix}_whole", f"{prefix}_fraction", f"{prefix}_rows", scale
    )


# Per-row expression for each measure. A row with a null staff-pick flag counts as neither a pick nor a non-pick.
MEASURES = {
    "campaigns": "1L",
    "successes": _indicator("is_successful"),
    "picks": _indicator("is_staff_pick"),
    "pick_successes": _indicator("is_staff_pick AND is_successful"),
    "non_picks": _indicator("NOT is_staff_pick"),
    "non_pick_successes": _indicator("NOT is_staff_pick AND is_successful"),
    "backers_rows": _indicator("backers_count IS NOT NULL"),
    "backers_high": f"backers_count div {_BACKERS_UNIT}",
    "backers_low": f"backers_count % {_BACKERS_UNIT}",
    "days_rows": _indicator("campaign_duration_days IS NOT NULL"),
    "days_sum": "campaign_duration_days",
    **_amount_measures("goal", "goal_usd"),
    **_amount_measures("pledged", "pledged_usd"),
    **_amount_measures("surplus", "(pledged_usd - goal_usd)"),
    **_amount_measures("ratio", "funding_ratio", amounts.RATIO_PLACES),
}

# SQL aggregates for computing measures from staged rows, and for rolling up already aggregated measures.
MEASURE_AGGREGATES = {name: f"sum({expr})" for name, expr in MEASURES.items()}
ROLLUP_AGGREGATES = {name: f"sum({name})" for name in MEASURES}


class Metric(NamedTuple):
    """A reported metric: a SQL expression over the aggregated measures, and its description."""

    sql: str
    description: str


METRICS = {
    "total_campaigns": Metric("campaigns", "Finished campaigns in the group"),
    "successful_campaigns": Metric("successes", "Campaigns that were funded"),
    "failed_campaigns": Metric(
        "campaigns - successes", "Campaigns that were not funded"
    ),
    "success_rate_pct": Metric(
        rounded_percentage("successes", "campaigns"),
        "Funded campaigns per hundred finished ones",
    ),
    "avg_goal_usd": Metric(_mean("goal"), "Mean goal in dollars"),
    "avg_pledged_usd": Metric(_mean("pledged"), "Mean pledged dollars, funded or not"),
    "total_pledged_usd": Metric(
        f"IF(pledged_rows > 0, {amounts.total_from_parts('pledged_whole', 'pledged_fraction')}, NULL)",
        "Dollars pledged in all, funded or not",
    ),
    "avg_pledged_minus_goal_usd": Metric(
        _mean("surplus"), "Mean of pledged less goal, over the campaigns that have both"
    ),
    "avg_funding_ratio": Metric(
        _mean("ratio", amounts.RATIO_PLACES), "Mean of pledged over goal"
    ),
    "avg_backers": Metric(
        f"IF(abs({_BACKERS}) < 1e19BD, {rounded_ratio(_BACKERS, 'backers_rows', 1)}, {_BACKERS} / backers_rows)",
        "Mean number of backers",
    ),
    "total_backers": Metric(
        f"IF(backers_rows > 0, try_cast({_BACKERS} AS BIGINT), NULL)", "Backers in all"
    ),
    "avg_duration_days": Metric(
        rounded_ratio("days_sum", "days_rows", 1), "Mean length in calendar days"
    ),
    "staff_pick_count": Metric("picks", "Campaigns picked by the site's staff"),
    "staff_pick_rate_pct": Metric(
        rounded_percentage("picks", "campaigns"), "Picks per hundred campaigns"
    ),
    "staff_pick_success_rate_pct": Metric(
        rounded_percentage("pick_successes", "picks"), "Success rate among the picks"
    ),
    "non_staff_pick_success_rate_pct": Metric(
        rounded_percentage("non_pick_successes", "non_picks"),
        "Success rate among those not picked",
    ),
}


def aggregate_measures(staged_df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Group staged rows by ``keys`` and compute all measures. Null keys form their own groups."""
    return staged_df.groupBy(*keys).agg(*to_aliased_columns(**MEASURE_AGGREGATES))


def aggregate_by_grains(
    staged_df: DataFrame, grains: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Eagerly compute the measures at each grain in a single scan. The grains must not share columns."""
    keys = [key for grain in grains for key in grain]
    grain_flags = {
        f"_in_{index}": f"grouping({grain[0]}) = 0"
        for index, grain in enumerate(grains)
    }
    measures_df = checkpoint(
        staged_df.groupingSets(grains, *keys).agg(
            *to_aliased_columns(**grain_flags, **MEASURE_AGGREGATES)
        )
    )
    return [
        measures_df.filter(flag).selectExpr(*grain, *MEASURE_AGGREGATES)
        for flag, grain in zip(grain_flags, grains, strict=True)
    ]


def roll_up(measures_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the measures present in ``measures_df`` to a coarser grain."""
    agg_exprs = {
        name: ROLLUP_AGGREGATES[name]
        for name in measures_df.columns
        if name in ROLLUP_AGGREGATES
    }
    return measures_df.groupBy(*keys).agg(*to_aliased_columns(**agg_exprs))


def get_required_measures(metric_names: Sequence[str]) -> dict[str, str]:
    """Return only the ``MEASURES`` these metrics need, for materialized aggregates that Catalyst cannot prune."""
    required_names = {
        "campaigns",
        *(
            token
            for name in metric_names
            for token in re.findall(r"\w+", METRICS[name].sql)
        ),
    }
    return {name: expr for name, expr in MEASURES.items() if name in required_names}


def get_metric_columns(*names: str) -> list[Column]:
    """Return the named metrics as columns over the aggregated measures, with descriptions as column comments."""
    return [
        column_with_comment(METRICS[name].sql, name, METRICS[name].description)
        for name in names
    ]
