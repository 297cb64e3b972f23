"""Dashboard tiles, audits, analyses and models built from a refreshed warehouse and saved as tables of the same name.

Tiles read from a materialized mart when one has the required grain, which avoids scanning the campaigns.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from fundsight.analysis import (
    comparables,
    distributions,
    estimates,
    factors,
    staff_picks,
    timing,
    wording,
)
from fundsight.audits import (
    dumps,
    freshness,
    profile,
    quarantine,
    reconciliation,
    staged,
)
from fundsight.dashboard import drilldowns, tiles, trends
from fundsight.models import odds, pledges, recommendation, rules, segments, success
from fundsight.plans import load, marts
from fundsight.plans.refresh import raw_table, read_staging_view
from fundsight.schemas import SHARD_LIST_SCHEMA
from fundsight.session import run_concurrently
from fundsight.sources.literals import literal_table
from fundsight.sources.shards import Shard, conform_dump, read_shards_by_schema
from fundsight.sources.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _make_staging_report(transform: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda warehouse: transform(read_staging_view(warehouse))


def _make_mart_report(
    mart: marts.Mart, transform: Callable[[DataFrame], DataFrame]
) -> Report:
    return lambda warehouse: transform(warehouse.read(mart.name))


def _overdue_outcomes(warehouse: Warehouse) -> DataFrame:
    return freshness.audit_overdue_outcomes(
        raw_table(warehouse).rows(), datetime.now(UTC).date()
    )


def _pledge_quantiles(warehouse: Warehouse) -> DataFrame:
    sketches_df = estimates.monthly_pledge_sketches(read_staging_view(warehouse))
    return estimates.estimate_pledge_quantiles(
        warehouse.write(estimates.PLEDGE_SKETCH_TABLE, sketches_df)
    )


def _sample_estimate(warehouse: Warehouse) -> DataFrame:
    sample_df = estimates.draw_stratified_sample(raw_table(warehouse).rows())
    return estimates.estimate_success_rates(
        warehouse.write(estimates.SAMPLE_TABLE, sample_df)
    )


# Reports that return a DataFrame for publish() to write.
_COMPUTED_REPORTS: dict[str, Report] = {
    "tile_category_success": _make_mart_report(
        marts.CATEGORY_MART, tiles.category_success
    ),
    "tile_country_funding": _make_mart_report(
        marts.COUNTRY_MART, tiles.country_funding
    ),
    "tile_duration_success": _make_staging_report(tiles.duration_success),
    "tile_duration_segments": _make_staging_report(tiles.duration_segments),
    "tile_goal_histogram": _make_mart_report(marts.GOAL_MART, tiles.goal_histogram),
    "tile_monthly_series": _make_mart_report(marts.MONTHLY_MART, tiles.monthly_series),
    "monthly_yoy": _make_mart_report(marts.MONTHLY_MART, trends.year_over_year),
    "monthly_seasonality": _make_mart_report(marts.MONTHLY_MART, trends.seasonality),
    "monthly_rolling_success": _make_staging_report(trends.rolling_success),
    "success_mix_shift": _make_staging_report(trends.mix_shift),
    "country_top_categories": _make_staging_report(drilldowns.top_categories),
    "top_funded_campaigns": _make_staging_report(drilldowns.top_funded),
    "success_cube": _make_staging_report(drilldowns.success_cube),
    "load_partition_counts": lambda warehouse: load.get_partition_stats(
        raw_table(warehouse)
    ),
    "raw_column_profile": lambda warehouse: profile.profile_columns(
        raw_table(warehouse).rows()
    ),
    "mart_reconciliation": lambda warehouse: reconciliation.reconcile(
        warehouse, read_staging_view(warehouse)
    ),
    "fx_conversion_audit": _make_staging_report(staged.fx_conversion),
    "outcome_consistency_audit": _make_staging_report(staged.outcome_consistency),
    "key_spelling_audit": _make_staging_report(staged.key_spellings),
    "overdue_outcome_audit": _overdue_outcomes,
    "success_factor_ranking": _make_staging_report(factors.factor_ranking),
    "success_rate_intervals": _make_staging_report(factors.rate_intervals),
    "factor_rank_correlation": _make_staging_report(factors.rank_correlations),
    "goal_quantiles": _make_staging_report(distributions.goal_quantiles),
    "goal_decile_success": _make_staging_report(distributions.goal_deciles),
    "category_robust_means": _make_staging_report(distributions.robust_means),
    "pledge_concentration": _make_staging_report(distributions.pledge_concentration),
    "funding_ratio_distribution": _make_staging_report(
        distributions.funding_ratio_steps
    ),
    "launch_timing_success": _make_staging_report(timing.launch_slots),
    "launch_competition": _make_staging_report(timing.competition),
    "category_track_record": _make_staging_report(timing.track_record),
    "comparable_campaigns": lambda warehouse: comparables.comparable_campaigns(
        raw_table(warehouse).rows()
    ),
    "pitch_word_effects": _make_staging_report(wording.word_effects),
    "staff_pick_adjusted_lift": _make_staging_report(staff_picks.adjusted_lift),
    "staff_pick_raking": _make_staging_report(staff_picks.raked_success),
    "staff_pick_lift_bootstrap": _make_staging_report(staff_picks.bootstrap_lift),
    "goal_quantiles_approx": _make_staging_report(estimates.approximate_goal_quantiles),
    "pledged_quantile_rollup": _pledge_quantiles,
    "success_sample_estimate": _sample_estimate,
    "success_odds_model": lambda warehouse: odds.odds_ratios(
        read_staging_view(warehouse), warehouse
    ),
    "success_factor_importance": _make_staging_report(odds.factor_importance),
    "success_rules": _make_staging_report(rules.learn_rules),
}

# Reports that write their own table, along with side outputs such as a model and its evaluation metrics.
_SELF_PERSISTING_REPORTS: dict[str, Report] = {
    quarantine.QUARANTINE_TABLE: lambda warehouse: quarantine.quarantine(
        warehouse, raw_table(warehouse).rows()
    ),
    success.HOLDOUT_TABLE: lambda warehouse: success.predict_later(
        warehouse, read_staging_view(warehouse)
    ),
    success.LIVE_TABLE: lambda warehouse: success.score_live(
        warehouse, raw_table(warehouse).rows()
    ),
    success.BACKTEST_TABLE: lambda warehouse: success.backtest(
        warehouse, read_staging_view(warehouse)
    ),
    pledges.TABLE: lambda warehouse: pledges.predict_later(
        warehouse, read_staging_view(warehouse)
    ),
    recommendation.TABLE: lambda warehouse: recommendation.publish(
        warehouse, read_staging_view(warehouse)
    ),
    segments.TABLE: lambda warehouse: segments.publish(
        warehouse, read_staging_view(warehouse)
    ),
}

REPORTS = (*_COMPUTED_REPORTS, *_SELF_PERSISTING_REPORTS)


def audit_dump(warehouse: Warehouse, shards: Sequence[Shard]) -> None:
    """Overwrite the audit tables that report what ingesting these shards would skip, convert and drop."""
    spark = warehouse.spark
    shards_by_schema = read_shards_by_schema(spark, shards)
    dump_df = conform_dump(shards_by_schema.values())
    audits = {
        "ingest_shard_report": dumps.build_shard_report(
            dump_df, literal_table(spark, shards, SHARD_LIST_SCHEMA)
        ),
        "ingest_column_coverage": dumps.audit_column_coverage(shards_by_schema),
        "ingest_duplicate_audit": dumps.audit_duplicates(dump_df),
    }
    run_concurrently(spark, lambda name: warehouse.write(name, audits[name]), audits)


def publish(warehouse: Warehouse, names: Collection[str]) -> None:
    """Build the named reports and overwrite their tables. Unknown names are rejected before any job runs."""
    unknown = sorted(set(names) - set(REPORTS))
    if unknown:
        raise ValueError(
            f"unknown reports {', '.join(unknown)}; choose from {', '.join(REPORTS)}"
        )

    def write_report(name: str) -> DataFrame:
        if name in _SELF_PERSISTING_REPORTS:
            return _SELF_PERSISTING_REPORTS[name](warehouse)
        return warehouse.write(name, _COMPUTED_REPORTS[name](warehouse))

    read_staging_view(warehouse)
    run_concurrently(warehouse.spark, write_report, set(names))
