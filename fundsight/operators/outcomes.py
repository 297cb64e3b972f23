"""Total and successful campaign counts, the basis of most reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.numbers import percentage, rounded_percentage

OUTCOME_COLUMNS = ("total_campaigns", "successful_campaigns")

# Select expressions over the counts. The dashboard rounds to two decimal places; analyses keep full precision.
SUCCESS_RATE = (
    f"{percentage('successful_campaigns', 'total_campaigns')} AS success_rate_pct"
)
ROUNDED_SUCCESS_RATE = f"{rounded_percentage('successful_campaigns', 'total_campaigns')} AS success_rate_pct"


def count_outcomes(
    staged_df: DataFrame, keys: Sequence[str | Column], **extra_aggs: str
) -> DataFrame:
    """Group staged rows by ``keys`` and compute ``OUTCOME_COLUMNS`` plus any SQL aggregates in ``extra_aggs``."""
    agg_columns = to_aliased_columns(
        total_campaigns="count(*)",
        successful_campaigns="count_if(is_successful)",
        **extra_aggs,
    )
    return staged_df.groupBy(*keys).agg(*agg_columns)


def roll_up_outcomes(
    counts_df: DataFrame, keys: Sequence[str | Column], **extra_aggs: str
) -> DataFrame:
    """Roll up ``OUTCOME_COLUMNS`` to a coarser grain and compute any SQL aggregates in ``extra_aggs``."""
    return counts_df.groupBy(*keys).agg(
        *to_aliased_columns(
            **{name: f"sum({name})" for name in OUTCOME_COLUMNS}, **extra_aggs
        )
    )
