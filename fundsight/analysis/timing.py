"""Launch timing analysis: hour of the week, concurrent campaigns, and recent category success rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.bands import is_plausible_duration
from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.epochs import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    periods_since_epoch,
)
from fundsight.functions.numbers import percentage
from fundsight.operators.intervals import with_active_interval_totals
from fundsight.operators.outcomes import (
    OUTCOME_COLUMNS,
    SUCCESS_RATE,
    roll_up_outcomes,
    count_outcomes,
)

_LAUNCH = "unix_seconds(launched_at_ts)"
_DEADLINE = "unix_seconds(deadline_ts)"


def launch_slots(staged_df: DataFrame) -> DataFrame:
    """Compare success with the rate expected from the category mix, by UTC launch weekday (1 = Monday) and hour."""
    slot_exprs = {
        "launch_weekday": "weekday(launched_date) + 1L",
        "launch_hour": f"pmod({periods_since_epoch('launched_at_ts', SECONDS_PER_HOUR)}, 24)",
    }
    category_window = Window.partitionBy("main_category")
    baseline_rate = F.sum("successful_campaigns").over(category_window) / F.sum(
        "total_campaigns"
    ).over(category_window)
    counts_df = count_outcomes(
        staged_df.filter("launched_at_ts IS NOT NULL"),
        [*to_aliased_columns(**slot_exprs), "main_category"],
    )
    expected_rate = percentage(
        "sum(total_campaigns * usual_rate)", "sum(total_campaigns)"
    )
    slots_df = roll_up_outcomes(
        counts_df.withColumn("usual_rate", baseline_rate),
        list(slot_exprs),
        expected_rate_pct=expected_rate,
    )
    return slots_df.selectExpr(
        *slot_exprs, *OUTCOME_COLUMNS, SUCCESS_RATE, "expected_rate_pct"
    )


def competition(staged_df: DataFrame) -> DataFrame:
    """For each campaign, count earlier campaigns in its main category that were still running at its launch."""
    return with_active_interval_totals(
        _select_campaign_periods(staged_df, "main_category"),
        ["main_category"],
        moment=_LAUNCH,
        start=f"{_LAUNCH} + 1",
        end=_DEADLINE,
        amounts={"running_rivals": "1"},
    ).drop("deadline_ts")


def track_record(staged_df: DataFrame, days: int = 365) -> DataFrame:
    """For each campaign, aggregate outcomes of same-category campaigns that ended up to ``days`` days before its launch."""
    prior_counts_df = with_active_interval_totals(
        _select_campaign_periods(staged_df, "category_slug"),
        ["category_slug"],
        moment=_LAUNCH,
        start=f"{_DEADLINE} + 1",
        end=f"{_DEADLINE} + {days * SECONDS_PER_DAY + 1}",
        amounts={"prior_campaigns": "1", "prior_successes": "int(is_successful)"},
    )
    prior_rate = percentage("prior_successes", "prior_campaigns")
    return prior_counts_df.drop("deadline_ts").withColumn(
        "prior_success_rate_pct", F.expr(prior_rate)
    )


def _select_campaign_periods(staged_df: DataFrame, category_col: str) -> DataFrame:
    plausible_df = staged_df.filter(is_plausible_duration())
    return plausible_df.select(
        "campaign_id", category_col, "launched_at_ts", "deadline_ts", "is_successful"
    )
