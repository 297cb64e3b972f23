"""Freshness audit for outcomes missing from the raw table because a campaign was last crawled while still live."""

from datetime import date

from pyspark.sql import DataFrame

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.epochs import epoch_to_utc_date
from fundsight.functions.numbers import percentage
from fundsight.plans.staging import IS_LIVE, IS_STAGED
from fundsight.schemas import SUCCESSFUL


def audit_overdue_outcomes(raw_df: DataFrame, today: date) -> DataFrame:
    """Count campaigns still marked live past their deadline and compute success rate bounds per launch month.

    Staging silently drops these campaigns. The month's success rate would fall to lowest_rate_pct if all of
    them had failed, and rise to highest_rate_pct if all had succeeded. Months with none overdue are omitted.
    """
    is_overdue = f"({IS_LIVE} AND {epoch_to_utc_date('deadline')} < DATE '{today}')"
    ended_count = "(finished_campaigns + overdue_campaigns)"
    return (
        raw_df.filter(f"{IS_STAGED} OR {IS_LIVE}")
        .groupBy(
            *to_aliased_columns(
                month_start=f"trunc({epoch_to_utc_date('launched_at')}, 'month')"
            )
        )
        .agg(
            *to_aliased_columns(
                finished_campaigns=f"count_if({IS_STAGED})",
                overdue_campaigns=f"count_if({is_overdue})",
                successes=f"count_if(state = {SUCCESSFUL})",
            )
        )
        .filter("overdue_campaigns > 0")
        .selectExpr(
            "* EXCEPT (successes)",
            f"{percentage('successes', 'finished_campaigns')} AS success_rate_pct",
            f"{percentage('successes', ended_count)} AS lowest_rate_pct",
            f"{percentage('(successes + overdue_campaigns)', ended_count)} AS highest_rate_pct",
        )
    )
