"""Measure how strongly category, goal, country, staff pick and duration are associated with success."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.columns import explode_records, to_aliased_columns
from fundsight.functions.numbers import percentage
from fundsight.functions.text import quoted
from fundsight.operators.outcomes import (
    OUTCOME_COLUMNS,
    roll_up_outcomes,
    count_outcomes,
)
from fundsight.operators.ranks import with_centred_ranks
from fundsight.plans.staging import with_bands

FACTORS = (
    "main_category",
    "goal_bucket",
    "country_code",
    "is_staff_pick",
    "duration_bucket",
)
CORRELATION_COLUMNS = (
    "goal_usd",
    "campaign_duration_days",
    "is_staff_pick",
    "backers_count",
    "pledged_usd",
    "is_successful",
)

# Standard normal critical value for a 95% confidence interval.
Z_95 = 1.96

# Factors whose mutual information differs by no more than this share a rank.
_TIE_TOLERANCE_BITS = 1e-9


def count_by_factor_combination(staged: DataFrame, *extra_keys: str) -> DataFrame:
    """Count outcomes per observed combination of factor levels. Levels are strings, and null is its own level."""
    counts = count_outcomes(with_bands(staged), [*FACTORS, *extra_keys])
    return counts.withColumn("is_staff_pick", F.col("is_staff_pick").cast("string"))


def count_by_factor_level(counts: DataFrame) -> DataFrame:
    """Roll up outcome counts by ``factor`` and ``level``."""
    return roll_up_outcomes(
        counts.unpivot(list(OUTCOME_COLUMNS), list(FACTORS), "factor", "level"),
        ["factor", "level"],
    )


def factor_ranking(staged: DataFrame) -> DataFrame:
    """Rank factors by mutual information with success, and report Pearson's chi-square for each."""
    factor_window = Window.partitionBy("factor")
    outcomes = explode_records(
        [
            {
                "observed": "successful_campaigns",
                "expected": "total_campaigns * overall",
            },
            {
                "observed": "total_campaigns - successful_campaigns",
                "expected": "total_campaigns * (1 - overall)",
            },
        ]
    )
    return (
        count_by_factor_level(count_by_factor_combination(staged))
        .withColumn(
            "overall",
            F.sum("successful_campaigns").over(factor_window)
            / F.sum("total_campaigns").over(factor_window),
        )
        .selectExpr("factor", outcomes)
        .groupBy("factor")
        .agg(
            *to_aliased_columns(
                levels="count(*) div 2",
                information_bits="sum(observed * log2(try_divide(observed, expected))) / sum(observed)",
                chi_square="sum(try_divide(pow(observed - expected, 2), expected))",
            )
        )
        .withColumn(
            "all_five", F.collect_list("information_bits").over(Window.partitionBy())
        )
        .selectExpr(
            "* EXCEPT (all_five)",
            f"1L + size(filter(all_five, bits -> bits - information_bits > {_TIE_TOLERANCE_BITS})) AS factor_rank",
        )
    )


def rate_intervals(staged: DataFrame, z: float = Z_95) -> DataFrame:
    """Compute Wilson intervals for success by category, country and goal bucket, and compare with the overall rate."""
    keys = ["main_category", "country_code", "goal_bucket"]
    counts = count_outcomes(with_bands(staged.filter("goal_usd IS NOT NULL")), keys)
    overall_rate = counts.selectExpr(
        percentage("sum(successful_campaigns)", "sum(total_campaigns)")
    ).scalar()
    lower, upper = wilson_interval("successful_campaigns", "total_campaigns", z)
    comparison = F.when(F.col("low_pct") > overall_rate, "above").when(
        F.col("high_pct") < overall_rate, "below"
    )
    return counts.select(
        "*", *to_aliased_columns(low_pct=lower, high_pct=upper)
    ).withColumn("verdict", comparison.otherwise("unclear"))


def wilson_interval(successes: str, trials: str, z: float = Z_95) -> tuple[str, str]:
    """Build SQL for the Wilson score bounds in percent. A bound is exactly 0 with no successes, 100 with no failures."""
    centre = f"({successes} + {z * z / 2}D)"
    margin = f"{z}D * sqrt({successes} * (1 - {successes} / {trials}) + {z * z / 4}D)"
    scale = f"100 / ({trials} + {z * z}D)"
    return (
        f"IF({successes} = 0, 0, ({centre} - {margin}) * {scale})",
        f"IF({successes} = {trials}, 100, ({centre} + {margin}) * {scale})",
    )


def rank_correlations(staged: DataFrame) -> DataFrame:
    """Compute pairwise Spearman correlations of ``CORRELATION_COLUMNS``, excluding rows missing any of them.

    Boolean columns need no ranking: their ranks are a linear transform of 0 and 1, which leaves correlation unchanged.
    """
    complete_rows = staged.select(*CORRELATION_COLUMNS).dropna()
    boolean_columns = [
        name for name, type_name in complete_rows.dtypes if type_name == "boolean"
    ]
    ranked = with_centred_ranks(
        complete_rows,
        [name for name in CORRELATION_COLUMNS if name not in boolean_columns],
    )
    covariances = {
        f"{first}_{second}": f"avg(double({first}) * double({second})) - avg(double({first})) * avg(double({second}))"
        for first, second in combinations_with_replacement(CORRELATION_COLUMNS, 2)
    }
    pairs = explode_records(
        {
            "first_variable": quoted(first),
            "second_variable": quoted(second),
            "campaigns": "ranked_rows",
            "rank_correlation": f"try_divide({first}_{second}, sqrt({first}_{first} * {second}_{second}))",
        }
        for first, second in combinations(CORRELATION_COLUMNS, 2)
    )
    return ranked.agg(
        *to_aliased_columns(ranked_rows="count(*)", **covariances)
    ).selectExpr(pairs)
