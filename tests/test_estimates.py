"""Check that each estimate matches the exact result within its error tolerance."""

import math

import numpy as np
import pytest

from fundsight import crosscheck
from fundsight.analysis import estimates, queries
from fundsight.analysis.staff_picks import MIN_BOOTSTRAP_ROWS
from fundsight.sources.dataset import read_raw, read_table
from tests.compare import assert_same_rows, group_last_column, fetch_sql_rows
from tests.rows import campaign, write_data_folder


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def staged_rows(data_dir: str, *columns: str, where: str = "true") -> list:
    staging_sql = crosscheck.statement("stg_campaigns")
    return fetch_sql_rows(
        f"SELECT {', '.join(columns)} FROM ({staging_sql}) WHERE {where}", data_dir
    )


def assert_near_in_rank(
    estimate: float, values: list[float], quantile: float, error: float
) -> None:
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - error) * len(values) - 1
    )


def test_approximate_goal_quantiles(spark, data_dir):
    goals = group_last_column(
        staged_rows(
            data_dir,
            "main_category",
            "country_code",
            "goal_usd",
            where="goal_usd IS NOT NULL",
        )
    )
    result = queries.goal_quantiles_approx(spark, data_dir).collect()
    assert {row[:2]: row.campaigns for row in result} == {
        key: len(values) for key, values in goals.items()
    }
    for row in result:
        for percentile in (25, 50, 75, 95):
            assert_near_in_rank(
                row[f"goal_p{percentile}"], goals[row[:2]], percentile / 100, error=0.01
            )


def test_pledge_quantiles_from_monthly_sketches(spark, data_dir):
    not_null_filter = "launch_year IS NOT NULL AND pledged_usd IS NOT NULL"
    rows = staged_rows(
        data_dir, "launch_year", "launch_month", "pledged_usd", where=not_null_filter
    )
    result = queries.pledged_quantile_rollup(spark, data_dir).collect()
    assert {row.launch_year for row in result} == {None, *(year for year, _, _ in rows)}
    for row in result:
        group_rows = [
            source_row
            for source_row in rows
            if row.launch_year in (None, source_row[0])
        ]
        assert (row.months, row.campaigns) == (
            len(group_last_column(group_rows)),
            len(group_rows),
        )
        for percentile in (50, 90):
            assert_near_in_rank(
                row[f"pledged_p{percentile}"],
                [source_row[2] for source_row in group_rows],
                percentile / 100,
                error=0.02,
            )


def test_per_shard_and_cumulative_distinct_campaign_counts(spark, data_dir):
    ids_by_shard = group_last_column(
        fetch_sql_rows("SELECT shard_no, id FROM campaign_shards", data_dir)
    )
    seen_ids = set()
    result = sorted(queries.distinct_campaigns_approx(spark, data_dir).collect())
    for row, ((shard_no,), ids) in zip(
        result, sorted(ids_by_shard.items()), strict=True
    ):
        seen_ids.update(ids)
        assert row[:2] == (shard_no, len(ids))
        assert row[2:] == pytest.approx(
            (len(set(ids) - {None}), len(seen_ids - {None})), rel=0.05, abs=2
        )


def test_incremental_shard_sketches_match_full_recompute(spark, tmp_path, awkward_data):
    shards_df = read_table(spark, awkward_data, "campaign_shards")
    estimates.sketch_new_shards(
        shards_df.filter("shard_no <= 2"), str(tmp_path / "sketches")
    )
    sketches_df = estimates.sketch_new_shards(
        shards_df.filter("shard_no >= 2"), str(tmp_path / "sketches")
    )
    full_recompute_df = queries.distinct_campaigns_approx(spark, awkward_data)
    assert_same_rows(
        estimates.estimate_distinct_campaigns(sketches_df).collect(),
        full_recompute_df.collect(),
    )


def test_stratified_sample_has_exact_size_and_estimates_success_rate(spark, data_dir):
    outcomes = group_last_column(
        staged_rows(data_dir, "main_category", "is_successful")
    )
    result = queries.success_sample_estimate(spark, data_dir).collect()
    assert len(result) == len(outcomes)
    for category, total, sampled, weight, rate in result:
        stratum = outcomes[category,]
        sample_size = min(max(math.ceil(len(stratum) / 10), 100), len(stratum))
        assert (total, sampled, weight) == (
            len(stratum),
            sample_size,
            len(stratum) / sample_size,
        )
        assert rate == pytest.approx(
            100 * np.mean(stratum),
            abs=1e-9 if sample_size == total else 225 / math.sqrt(sample_size),
        )


def test_duplicates_are_sampled_independently_and_seeded_sample_is_reproducible(
    spark, tmp_path
):
    raw_df = read_raw(
        spark,
        write_data_folder(
            tmp_path, raw_campaigns=[campaign(id % 40) for id in range(2000)]
        ),
    )
    sample, same_seed_sample, other_seed_sample = (
        sorted(
            estimates.draw_stratified_sample(raw_df, seed=seed)
            .select("campaign_id")
            .collect()
        )
        for seed in (1, 1, 2)
    )
    assert len(sample) == 200
    assert sample == same_seed_sample != other_seed_sample
    assert len(set(sample)) > 30

    raw_df.repartition(7).write.parquet(str(tmp_path / "reloaded"))
    reloaded_sample_df = estimates.draw_stratified_sample(
        spark.read.parquet(str(tmp_path / "reloaded")), seed=1
    )
    assert sorted(reloaded_sample_df.select("campaign_id").collect()) == sample


def test_bootstrap_matches_analytic_standard_error(spark, data_dir):
    not_null_filter = "pledged_usd IS NOT NULL AND is_staff_pick IS NOT NULL"
    rows = staged_rows(
        data_dir, "main_category", "is_staff_pick", "pledged_usd", where=not_null_filter
    )
    pledges_by_group = group_last_column(
        [(False, *row) for row in rows] + [(True, None, *row[1:]) for row in rows]
    )
    eligible_keys = {
        key[:2]
        for key in list(pledges_by_group)
        if min(len(pledges_by_group[*key[:2], flag]) for flag in (0, 1))
        >= MIN_BOOTSTRAP_ROWS
    }
    result = queries.staff_pick_lift_bootstrap(spark, data_dir).collect()
    assert {row[:2] for row in result} == eligible_keys
    for row in result:
        picks = pledges_by_group[*row[:2], True]
        non_picks = pledges_by_group[*row[:2], False]
        standard_error = math.sqrt(
            np.var(picks) / len(picks) + np.var(non_picks) / len(non_picks)
        )
        assert (row.picks, row.non_picks) == (len(picks), len(non_picks))
        assert row.pledged_lift == pytest.approx(np.mean(picks) - np.mean(non_picks))
        assert row.lift_error == pytest.approx(standard_error, rel=0.25)
        assert (
            0.7 * standard_error
            <= row.pledged_lift - row.lift_low
            <= 3.5 * standard_error
        )
        assert (
            0.7 * standard_error
            <= row.lift_high - row.pledged_lift
            <= 3.5 * standard_error
        )
