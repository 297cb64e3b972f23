"""Test operators against plain Python implementations, covering both the default and large-data code paths."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from fundsight import crosscheck
from fundsight.analysis import comparables, nearest
from fundsight.analysis import queries as analysis
from fundsight.audits.queries import staging_quarantine
from fundsight.dashboard.queries import top_funded_campaigns
from fundsight.functions.columns import to_aliased_columns
from fundsight.incremental import queries as incremental
from fundsight.operators import copies, intervals, joins, raking, sampling
from fundsight.operators.quantiles import (
    quantile_positions,
    quantile,
    compute_value_spans,
)
from fundsight.operators.skew import build_hot_key_predicate
from fundsight.plans.staging import read_staged, with_bands
from fundsight.sources.literals import literal_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import campaign, write_data_folder

_rng = random.Random(0)
_KEYS = ["hot", "hot", "hot", "cold", None]
SERIES = [(_rng.choice(_KEYS), time, _rng.choice([1, 1, 1, 2])) for time in range(400)]


@pytest.fixture
def series(spark):
    return literal_table(
        spark, SERIES, "key string, time bigint, value bigint"
    ).repartition(5)


def groups() -> dict:
    grouped = defaultdict(list)
    for key, time, value in SERIES:
        grouped[key].append((time, value))
    return grouped


def test_quantiles_are_exact_across_signs_and_magnitudes(spark):
    values = [_rng.choice([-1, 1]) * _rng.lognormvariate(0, 9) for _ in range(700)] + [
        0.0,
        -0.0,
        5.0,
    ] * 100
    values += [_rng.uniform(7, 7.1) for _ in range(1000)]
    probs = [0, 0.013, 0.25, 0.5, 0.7, 0.9, 1]
    df = literal_table(spark, [(value,) for value in values], "x double")
    spans_df = compute_value_spans(
        df,
        [],
        "x",
        [position for prob in probs for position in quantile_positions(prob)],
    )
    actual_df = spans_df.agg(
        *to_aliased_columns(**{f"q{i}": quantile(prob) for i, prob in enumerate(probs)})
    )
    assert list(actual_df.first()) == pytest.approx(
        np.quantile(values, probs), rel=1e-12
    )


@pytest.mark.parametrize(
    "numbers",
    ["xxhash64(time)", "shiftright(xxhash64(time), 22)"],
    ids=["spread", "crowded"],
)
def test_stratified_sample_selects_smallest_hashes_per_stratum(
    series, monkeypatch, numbers
):
    monkeypatch.setattr(sampling, "MAX_SORTED_DRAWS", 5)
    df = series.selectExpr("key", f"{numbers} AS draw")
    hashes_by_key = defaultdict(list)
    for key, row_hash in df.collect():
        hashes_by_key[key].append(row_hash)
    expected = [
        (key, row_hash)
        for key, hashes in hashes_by_key.items()
        for row_hash in sorted(hashes)[: max(len(hashes) // 2, 90)]
    ]
    sample_df = sampling.stratified_sample(
        df, ["key"], "draw", "greatest(group_rows div 2, 90)"
    )
    assert_same_rows(sample_df.select("key", "draw").collect(), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, series, how):
    lookup_df = literal_table(
        spark, [("hot", 1), (None, 2), ("unused", 3)], "key string, found int"
    )
    expected_df = joins.null_safe_join(series, lookup_df, ["key"], how)
    assert_same_rows(
        joins.salted_join(series, lookup_df, ["key"], how).collect(),
        expected_df.collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = joins.salted_join(
        skewed_df, spark.range(30_000).selectExpr("id AS key"), ["key"]
    )
    rows_per_partition = Counter(
        partition_id
        for key, partition_id in joined_df.selectExpr(
            "key", "spark_partition_id()"
        ).collect()
        if key == 0
    )
    assert sum(rows_per_partition.values()) == 10_000
    assert len(rows_per_partition) >= 4


@pytest.mark.parametrize(
    "query",
    [
        top_funded_campaigns,
        staging_quarantine,
        analysis.factor_rank_correlation,
        analysis.launch_competition,
        analysis.category_track_record,
        incremental.raw_upsert,
        incremental.raw_append_new,
        incremental.mart_monthly_incremental,
        incremental.category_success_as_of,
    ],
)
def test_results_match_reference_sql_with_small_data_optimizations_disabled(
    spark, awkward_data, monkeypatch, configure, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(intervals, "CROWDED_DAY_ENTRIES", 1)
    assert_matches_sql(
        query(spark, awkward_data), crosscheck.statement(query.__name__), awkward_data
    )


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark, configure):
    df = spark.range(100_000).selectExpr("IF(id % 2000 = 0, -1, id) AS key")
    for partitions, expected_count in (("8", 0), ("20000", 50)):
        configure("spark.sql.shuffle.partitions", partitions)
        assert df.filter(build_hot_key_predicate(df, ["key"])).count() == expected_count


def test_replicated_rows_are_numbered_consecutively_across_chunks(spark):
    replicated_df = copies.replicate_rows(
        literal_table(spark, [("a", 1), ("b", 250_001)], "key string, n bigint"), "n"
    )
    stats_df = replicated_df.groupBy("key").agg(
        *to_aliased_columns(
            rows="count(*)", numbers="count(DISTINCT copy_no)", last="max(copy_no)"
        )
    )
    assert sorted(stats_df.collect()) == [
        ("a", 1, 1, 0),
        ("b", 250_001, 250_001, 250_000),
    ]


def test_comparable_campaign_search_is_exact_across_all_levels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(comparables, "SMALL_CELL_ROWS", 0)
    rng = random.Random(1)
    rows = [
        campaign(
            rng.choice([7, rng.randrange(500)]),
            date(2020, 1, 1) + timedelta(days=rng.choice([0, 50, rng.randrange(900)])),
            rng.choice([30, 30, rng.randint(1, 60)]),
            goal=rng.choice(
                [
                    500.0,
                    1000.0,
                    2000.0,
                    1000 + rng.randrange(50) / 100,
                    10 ** rng.uniform(1, 6),
                ]
            ),
            state=rng.choice([0, 0, 1, 1, 2]),
            usd_pledged=rng.choice([None, 1.0, 2.0]),
        )
        for _ in range(2500)
    ]
    data_dir = write_data_folder(tmp_path, raw_campaigns=rows)
    actual_df = analysis.comparable_campaigns(spark, data_dir)
    assert_matches_sql(
        actual_df, crosscheck.statement("comparable_campaigns"), data_dir
    )


def write_skewed_market(output_dir, size: int) -> str:
    """Write a single-market dataset skewed on id, goal, duration and launch date, with a few outlier goals."""
    rng = random.Random(size)
    rows = [
        campaign(
            rng.choice([7, i, i]),
            date(2015, 1, 1)
            + timedelta(
                days=rng.choice([900, rng.randrange(3000), rng.randrange(3000)])
            ),
            rng.choice([30, 30, rng.randint(1, 120)]),
            goal=rng.choice(
                [500.0, 1000.0, 10 ** rng.uniform(2, 4)] if i % 100 else [0.01, 1e15]
            ),
            state=rng.choice([0, 0, 1, 1, 2]),
            usd_pledged=rng.choice([None, 1.0, 2.0]),
        )
        for i in range(size)
    ]
    return write_data_folder(output_dir, raw_campaigns=rows + rows[:20] * 15)


def test_comparable_campaign_joins_avoid_row_explosion_on_skewed_market(
    spark, tmp_path, monkeypatch
):
    original_join_to = joins.Lookup.join_to
    row_counts = []

    def join_and_record_count(*args):
        joined_df = original_join_to(*args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(joins.Lookup, "join_to", join_and_record_count)
    analysis.comparable_campaigns(spark, write_skewed_market(tmp_path, 6000))
    assert max(row_counts) <= 6000


@pytest.mark.parametrize(
    ("cell_rows", "targets_per_search"), [(100_000, 100_000), (1000, 100), (60, 10)]
)
def test_comparable_campaigns_are_independent_of_cell_and_batch_size(
    spark, tmp_path, monkeypatch, cell_rows, targets_per_search
):
    monkeypatch.setattr(comparables, "SMALL_CELL_ROWS", cell_rows)
    monkeypatch.setattr(comparables, "TARGETS_PER_SEARCH", targets_per_search)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100 * cell_rows)
    data_dir = write_skewed_market(tmp_path, 6000)
    actual_df = analysis.comparable_campaigns(spark, data_dir)
    assert_matches_sql(
        actual_df, crosscheck.statement("comparable_campaigns"), data_dir
    )


@pytest.mark.parametrize("size", [1, 12, 1500])
def test_search_cell_matches_brute_force_even_when_distances_overflow(
    monkeypatch, size
):
    monkeypatch.setattr(nearest, "_MAX_PAIRS", 200)
    rng = random.Random(size)

    def generate_campaign() -> tuple:
        goal = rng.choice([0.01, 500.0, 1000.0, 1e308, rng.uniform(900, 1100)])
        return (
            rng.choice([7, rng.randrange(99)]),
            goal,
            rng.choice([30, rng.randint(1, 120)]),
            rng.randrange(300),
        )

    def to_arrow_table(rows: list[tuple], column_names: str) -> pa.Table:
        return pa.table(list(map(list, zip(*rows))), names=column_names.split())

    rows = [
        (
            *generate_campaign(),
            rng.random() < 0.5,
            rng.choice([None, 1.0, 2.0]) if i else 1.0,
        )
        for i in range(size)
    ]
    targets = [
        (target_no, *generate_campaign(), rng.choice([1.0, 2.0, np.inf, np.inf]))
        for target_no in range(200)
    ]
    expected = []
    for (
        target_no,
        target_id,
        target_goal,
        target_days,
        launch_day,
        max_distance,
    ) in targets:
        candidates = [
            (
                max(goal / target_goal, target_goal / goal)
                * max(days / target_days, target_days / days),
                end_day,
                match_id,
                *outcome,
            )
            for match_id, goal, days, end_day, *outcome in rows
            if end_day < launch_day and match_id != target_id
        ]
        candidates.sort(
            key=lambda candidate: (
                candidate[0],
                -candidate[1],
                candidate[2],
                not candidate[3],
                -(candidate[4] or 0),
            )
        )
        expected += [
            (target_no, rank, *candidate)
            for rank, candidate in enumerate(candidates[:10], 1)
            if candidate[0] <= max_distance
        ]
    actual = nearest.search_cell(
        to_arrow_table(
            targets, "target_no campaign_id own_goal own_days launched reach"
        ),
        to_arrow_table(
            rows, "match_id goal days ended match_successful match_pledged_usd"
        ),
        10,
    )
    assert Counter(zip(*actual.to_pydict().values())) == Counter(expected)


def test_cell_level_raking_matches_row_level_raking(spark, awkward_data):
    margins = ["country_code", "duration_bucket", "goal_bucket", "main_category"]
    rows = (
        with_bands(read_staged(spark, awkward_data))
        .select(*margins, "is_staff_pick", "is_successful")
        .collect()
    )
    staff_picks, non_picks = (
        [row for row in rows if row.is_staff_pick is flag] for flag in (True, False)
    )
    weights = [1.0] * len(non_picks)
    for margin in margins * 20:
        target_totals, current_totals = (
            Counter(row[margin] for row in staff_picks),
            Counter(),
        )
        for row, weight in zip(non_picks, weights):
            current_totals[row[margin]] += weight
        scale_factors = {
            level: target_totals[level] / total if total else 1
            for level, total in current_totals.items()
        }
        weights = [
            weight * scale_factors[row[margin]]
            for row, weight in zip(non_picks, weights)
        ]

    expected = []
    for category in {row.main_category for row in staff_picks + non_picks}:
        pick_outcomes = [
            row.is_successful for row in staff_picks if row.main_category == category
        ]
        weighted_outcomes = [
            (weight, row.is_successful)
            for row, weight in zip(non_picks, weights)
            if row.main_category == category
        ]
        total_weight = float(sum(weight for weight, _ in weighted_outcomes))
        success_weight = sum(weight * success for weight, success in weighted_outcomes)
        rates = (
            100 * sum(pick_outcomes) / len(pick_outcomes) if pick_outcomes else None,
            100 * success_weight / total_weight if total_weight else None,
        )
        expected.append(
            (category, len(pick_outcomes), len(weighted_outcomes), total_weight, *rates)
        )
    assert_same_rows(
        analysis.staff_pick_raking(spark, awkward_data).collect(), expected
    )


@pytest.mark.parametrize(
    ("inlined_levels", "broadcast_limit"), [(128, 2**20), (2, 2**20), (0, 0)]
)
def test_raking_matches_target_margins_with_inlined_or_joined_factors(
    spark, monkeypatch, inlined_levels, broadcast_limit
):
    monkeypatch.setattr(raking, "INLINED_LEVELS", inlined_levels)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    sizes = {None: 1, "": 2, "=": 3, 'kid\'s "${x}"\\\n😀': 4}
    rows = [
        (level, side, 1.0, size * side)
        for level, size in sizes.items()
        for side in (1, 3)
    ]
    cells_df = literal_table(
        spark, rows, "level string, side int, weight double, wanted bigint"
    )
    raked_df = raking.rake(
        cells_df, ["level", "side"], weight="weight", target="wanted", sweeps=2
    )
    assert_same_rows(
        raked_df.collect(),
        [(level, side, float(target), target) for level, side, _, target in rows],
    )
