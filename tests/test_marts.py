import pytest

from fundsight import crosscheck
from fundsight.dashboard import queries as dashboard
from fundsight.plans import marts, queries
from fundsight.plans.staging import read_staged
from fundsight.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.rows import campaign, make_staged_df


@pytest.mark.parametrize("partitions", [1, 13])
def test_shared_scan_marts_are_exact_regardless_of_partitioning(
    spark, warehouse, awkward_data, partitions
):
    marts.publish_marts(
        warehouse, read_staged(spark, awkward_data).repartition(partitions)
    )
    for name in marts.MARTS:
        assert_matches_sql(
            warehouse.read(name), crosscheck.statement(name), awkward_data, tolerance=0
        )


def test_publish_overwrites_mart_and_preserves_column_comments(spark, warehouse):
    for category in ("art", "games"):
        marts.publish_marts(
            warehouse,
            make_staged_df(spark, [campaign(category=category)]),
            [marts.CATEGORY_MART.name],
        )
    stored_df = Warehouse(spark, warehouse.root).read(marts.CATEGORY_MART.name)
    assert [row.main_category for row in stored_df.collect()] == ["games"]
    assert all(field.metadata["comment"] for field in stored_df.schema)


def test_mean_rounds_half_away_from_zero(spark):
    rows = [
        campaign(usd_pledged=1.0, goal=-1.0),
        campaign(usd_pledged=1.01, goal=-1.01),
    ]
    result = marts.CATEGORY_MART.build(make_staged_df(spark, rows)).first()
    assert (result.avg_pledged_usd, result.avg_goal_usd) == (1.01, -1.01)


def test_extreme_amounts_do_not_overflow(spark):
    result = marts.CATEGORY_MART.build(
        make_staged_df(spark, [campaign(goal=1e200, usd_pledged=1e30)] * 2)
    ).first()
    assert (result.avg_goal_usd, result.total_pledged_usd) == (1e200, 2e30)


def test_country_mart_requires_ten_campaigns_per_name_and_ranks_categories_per_country_code(
    spark,
):
    rows = [campaign(category="art")] * 6 + [campaign(category="games")] * 4
    rows += [campaign(category="games", country_displayable_name="USA")] * 9 + [
        campaign(country=None)
    ] * 10
    mart_df = marts.COUNTRY_MART.build(make_staged_df(spark, rows)).select(
        "country_code", "total_campaigns", "top_category"
    )
    assert set(mart_df.collect()) == {("US", 10, "games"), (None, 10, None)}


def test_mean_surplus_excludes_campaigns_with_null_amounts(spark):
    result = marts.COUNTRY_MART.build(
        make_staged_df(spark, [campaign(), campaign(fx_rate=None, usd_pledged=0.0)] * 5)
    ).first()
    assert (
        result.avg_pledged_usd,
        result.avg_goal_usd,
        result.avg_pledged_minus_goal_usd,
    ) == (750, 1000, 500)


def test_staff_pick_counts_exclude_null_flags_and_are_null_for_empty_groups(spark):
    rows = [
        campaign(category="picked", staff_pick=True),
        campaign(category="unknown", staff_pick=None),
    ]
    mart_df = marts.STAFF_PICK_MART.build(make_staged_df(spark, rows))
    actual_df = mart_df.select(
        "main_category",
        "staff_pick_campaigns",
        "non_pick_campaigns",
        "success_rate_lift_pct",
    )
    assert sorted(actual_df.collect()) == [
        ("picked", 1, None, None),
        ("unknown", None, None, None),
    ]


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (queries.mart_success_by_category, "total_campaigns", True),
        (queries.mart_duration_analysis, "duration_bucket", False),
        (queries.mart_goal_size_analysis, "goal_bucket", False),
        (queries.mart_monthly_trends, "month_start", False),
        (queries.mart_staff_pick_impact, "success_rate_lift_pct", True),
        (dashboard.tile_category_success, "success_rate_pct", True),
        (dashboard.tile_goal_histogram, "goal_bucket", False),
        (dashboard.tile_monthly_series, "month_start", False),
    ],
)
def test_results_are_sorted_in_display_order_with_nulls_last(
    spark, typical_data, query, column, descending
):
    values = [row[column] for row in query(spark, typical_data).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == sorted_non_null + [None] * (len(values) - len(sorted_non_null))


def test_extreme_backer_counts_do_not_overflow(spark):
    staged_df = make_staged_df(
        spark, [campaign(i, backers_count=2**63 - 1) for i in range(20)]
    )
    assert marts.DURATION_MART.build(staged_df).first().avg_backers == 2**63
    assert marts.CATEGORY_MART.build(staged_df).select(
        "avg_backers", "total_backers"
    ).first() == (2**63, None)
