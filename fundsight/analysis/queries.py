"""Entry points that run the analyses on a data directory. Any tables they write go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from fundsight.analysis import (
    comparables,
    distributions,
    estimates,
    factors,
    staff_picks,
    timing,
    wording,
)
from fundsight.plans.staging import read_staged
from fundsight.sources.dataset import read_raw, read_table, read_updates
from fundsight.sources.scratch import new_scratch_path
from fundsight.sources.warehouse import Warehouse


def success_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank category, goal, country, staff pick and duration by mutual information with success."""
    return factors.factor_ranking(read_staged(spark, data_dir))


def success_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates with confidence intervals, so that high rates in small groups are not overinterpreted."""
    return factors.rate_intervals(read_staged(spark, data_dir))


def factor_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between goal, duration, staff pick, backers, pledged amount and success."""
    return factors.rank_correlations(read_staged(spark, data_dir))


def goal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the USD goal, overall and per main category."""
    return distributions.goal_quantiles(read_staged(spark, data_dir))


def goal_decile_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates by goal decile within each category."""
    return distributions.goal_deciles(read_staged(spark, data_dir))


def category_robust_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare medians and winsorized means with plain means to show the effect of outliers."""
    return distributions.robust_means(read_staged(spark, data_dir))


def pledge_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's pledges are among its top campaigns."""
    return distributions.pledge_concentration(read_staged(spark, data_dir))


def funding_ratio_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's funding ratio histogram in 10% buckets."""
    return distributions.funding_ratio_steps(read_staged(spark, data_dir))


def launch_timing_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare success rates by launch weekday and hour with the rates expected from the category mix."""
    return timing.launch_slots(read_staged(spark, data_dir))


def launch_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each campaign, count the others in its category that were live when it launched."""
    return timing.competition(read_staged(spark, data_dir))


def category_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each campaign, compute its category's success rate over the year before its launch."""
    return timing.track_record(read_staged(spark, data_dir))


def staff_pick_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the staff pick lift for significance, and adjust it for goal and duration."""
    return staff_picks.adjusted_lift(read_staged(spark, data_dir))


def staff_pick_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-pick success rate, reweighted to the staff picks' mix of country, duration, goal and category."""
    return staff_picks.raked_success(read_staged(spark, data_dir))


def staff_pick_lift_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the uncertainty of the staff pick lift in pledged USD, which is dominated by a few outliers."""
    return staff_picks.bootstrap_lift(read_staged(spark, data_dir))


def goal_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate goal quantiles for every category and country."""
    return estimates.approximate_goal_quantiles(read_staged(spark, data_dir))


def distinct_campaigns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-shard and cumulative distinct campaign counts."""
    shards = read_table(spark, data_dir, "campaign_shards")
    return estimates.estimate_distinct_campaigns(
        estimates.sketch_new_shards(shards, new_scratch_path(spark, "shard_sketches"))
    )


def pledged_quantile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and all-time pledge quantiles using only the stored monthly sketches."""
    sketches = estimates.monthly_pledge_sketches(read_staged(spark, data_dir))
    return estimates.estimate_pledge_quantiles(
        Warehouse.scratch(spark).write(estimates.PLEDGE_SKETCH_TABLE, sketches)
    )


def success_sample_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's success rate from a stored stratified sample."""
    sample = estimates.draw_stratified_sample(read_raw(spark, data_dir))
    return estimates.estimate_success_rates(
        Warehouse.scratch(spark).write(estimates.SAMPLE_TABLE, sample)
    )


def pitch_word_effects(
    spark: SparkSession, data_dir: str, min_campaigns: int = wording.MIN_CAMPAIGNS
) -> DataFrame:
    """Find title and pitch words associated with higher or lower success, controlling for category and goal."""
    return wording.word_effects(read_staged(spark, data_dir), min_campaigns)


def comparable_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live campaign's ten nearest earlier campaigns in its market by goal and duration, with outcomes."""
    return comparables.comparable_campaigns(read_raw(spark, data_dir))
