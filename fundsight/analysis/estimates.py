"""Low-cost estimates for the daily run and for exploration, using mergeable sketches and stratified sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.numbers import percentage
from fundsight.operators.copies import replicate_rows
from fundsight.operators.joins import Lookup
from fundsight.operators.sampling import stratified_sample
from fundsight.plans.staging import IS_STAGED, MAIN_CATEGORY, clean
from fundsight.schemas import RAW_COLUMNS
from fundsight.sources import files
from fundsight.sources.scratch import temporary_tables

PLEDGE_SKETCH_TABLE = "monthly_pledge_sketches"
SAMPLE_TABLE = "campaign_sample"

# Limits the relative rank error to 0.1%.
_QUANTILE_ACCURACY = 1000

# 2**15 registers: 32 KB at most per shard, for a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15

# About 20 KB per month, for a rank error near 0.35%.
_KLL_SIZE = 800

_SHARD_SKETCH_SCHEMA = "shard_no bigint, row_count bigint, ids binary"


def approximate_goal_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate quantiles of the USD goal per main category and country in a single pass."""
    percentiles = (25, 50, 75, 95)
    estimates = F.percentile_approx(
        "goal_usd", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        staged.groupBy("main_category", "country_code")
        .agg(F.count("goal_usd").alias("campaigns"), estimates.alias("estimates"))
        .filter("campaigns > 0")
        .selectExpr(
            "*",
            *(
                f"estimates[{index}] AS goal_p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
        .drop("estimates")
    )


def sketch_new_shards(shards: DataFrame, sketch_dir: str) -> DataFrame:
    """Append an HLL sketch of each new shard's ids to ``sketch_dir``, and return all stored sketches.

    Shards that already have a sketch are filtered out at the scan, so ``shards`` may or may not include them.
    """
    reader = shards.sparkSession.read.schema(_SHARD_SKETCH_SCHEMA)
    existing_rows = (
        reader.parquet(sketch_dir).select("shard_no").collect()
        if files.exists(shards.sparkSession, sketch_dir)
        else []
    )
    processed_shards = [row.shard_no for row in existing_rows]
    new_shards = shards.filter(~F.col("shard_no").isin(processed_shards)).groupBy(
        "shard_no"
    )
    sketches = new_shards.agg(
        *to_aliased_columns(
            row_count="count(*)", ids=f"hll_sketch_agg(id, {_HLL_LOG_REGISTERS})"
        )
    )
    files.append_parquet(sketches, sketch_dir)
    return reader.parquet(sketch_dir)


def estimate_distinct_campaigns(shard_sketches: DataFrame) -> DataFrame:
    """Estimate per-shard and cumulative distinct id counts. The unpartitioned window holds only one row per shard."""
    cumulative_window = Window.orderBy("shard_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return shard_sketches.select(
        "shard_no",
        "row_count",
        F.hll_sketch_estimate("ids").alias("shard_campaigns"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(cumulative_window)).alias(
            "cumulative_campaigns"
        ),
    )


def monthly_pledge_sketches(staged: DataFrame) -> DataFrame:
    """Build one KLL sketch of pledged USD per launch month."""
    valid = staged.filter("launched_at_ts IS NOT NULL AND pledged_usd IS NOT NULL")
    return valid.groupBy("launch_year", "launch_month").agg(
        *to_aliased_columns(
            campaigns="count(*)",
            sketch=f"kll_sketch_agg_double(pledged_usd, {_KLL_SIZE})",
        )
    )


def estimate_pledge_quantiles(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate the median and 90th percentile of pledged USD per year. The all-time row has a null year."""
    return (
        monthly_sketches.rollup("launch_year")
        .agg(
            *to_aliased_columns(
                months="count(*)",
                campaigns="sum(campaigns)",
                merged=f"kll_merge_agg_double(sketch, {_KLL_SIZE})",
            )
        )
        .selectExpr(
            "launch_year",
            "months",
            "campaigns",
            "kll_sketch_get_quantile_double(merged, 0.5D) AS pledged_p50",
            "kll_sketch_get_quantile_double(merged, 0.9D) AS pledged_p90",
        )
    )


def draw_stratified_sample(
    raw: DataFrame,
    downsample_factor: int = 10,
    min_sample_size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample staged rows uniformly within each main category, adding an inverse-probability ``weight``.

    A row's sampling key hashes the seed, its content and its index among identical rows. Duplicates are therefore
    sampled individually, and the result does not depend on file layout, row order or the cluster.
    """
    null_flags = ", ".join(f"{name} IS NULL" for name in RAW_COLUMNS)
    content_hash = f"xxhash64({', '.join(RAW_COLUMNS)}, {null_flags}) AS content"
    finished = raw.filter(IS_STAGED).selectExpr(*RAW_COLUMNS, content_hash)
    keys = ["id", "content"]
    sample_size = f"greatest((group_rows + {downsample_factor - 1}) div {downsample_factor}, {min_sample_size})"
    with temporary_tables(raw.sparkSession) as materialize:
        population = replicate_rows(
            materialize(
                finished.groupBy(
                    *keys, *to_aliased_columns(stratum=MAIN_CATEGORY)
                ).count()
            ),
            "count",
        )
        hashed = population.selectExpr(
            "*", f"xxhash64({seed}L, content, copy_no) AS draw"
        )
        sampled_keys = stratified_sample(hashed, ["stratum"], "draw", sample_size)
        sample_lookup = Lookup(
            sampled_keys.groupBy(*keys, "group_rows", "sample_rows").count(), keys
        )
    sample = replicate_rows(sample_lookup.join_to(finished).distinct(), "count")
    return clean(
        sample, "group_rows AS category_campaigns", "group_rows / sample_rows AS weight"
    )


def estimate_success_rates(sample: DataFrame) -> DataFrame:
    """Estimate each main category's success rate from the output of ``draw_stratified_sample``."""
    return sample.groupBy("main_category").agg(
        *to_aliased_columns(
            total_campaigns="max(category_campaigns)",
            sampled_campaigns="count(*)",
            weight="max(weight)",
            estimated_rate_pct=percentage("count_if(is_successful)", "count(*)"),
        )
    )
