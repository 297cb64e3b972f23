"""Association between campaign success and the words in a title or blurb."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsight.operators.joins import Lookup
from fundsight.operators.outcomes import OUTCOME_COLUMNS, SUCCESS_RATE, count_outcomes
from fundsight.plans.staging import with_bands

MIN_CAMPAIGNS = 30

_PEER_GROUP_KEYS = ("main_category", "goal_bucket")
_WORD_PATTERN = r"[\p{L}\p{M}]+"


def word_effects(staged_df: DataFrame, min_campaigns: int = MIN_CAMPAIGNS) -> DataFrame:
    """Compare actual and expected success rates for each word used by at least ``min_campaigns`` campaigns.

    The expected rate controls for category and goal band; otherwise a word like "dice" would only show that
    games do well. z_score is the difference in standard errors.
    """
    banded_df = with_bands(staged_df)
    baseline_df = count_outcomes(banded_df, _PEER_GROUP_KEYS).selectExpr(
        *_PEER_GROUP_KEYS, "successful_campaigns / total_campaigns AS usual"
    )
    text = F.lower(F.concat_ws(" ", "campaign_name", "campaign_blurb"))
    word = F.explode(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    ).alias("word")
    words_df = (
        Lookup(baseline_df, _PEER_GROUP_KEYS)
        .join_to(banded_df)
        .select("is_successful", "usual", word)
    )
    return (
        count_outcomes(
            words_df,
            ["word"],
            expected="sum(usual)",
            variance="sum(usual * (1 - usual))",
        )
        .filter(f"total_campaigns >= {min_campaigns}")
        .selectExpr(
            "word",
            *OUTCOME_COLUMNS,
            SUCCESS_RATE,
            "100 * expected / total_campaigns AS expected_rate_pct",
            "try_divide(successful_campaigns - expected, sqrt(variance)) AS z_score",
        )
    )
