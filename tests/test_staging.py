from datetime import date

import pytest

from fundsight.plans.queries import stg_campaigns
from fundsight.plans.staging import STAGED_COLUMNS
from tests.rows import INF, NAN, campaign, make_staged_df

MIDNIGHT_EPOCH = 1609459200


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        (
            {},
            {
                "goal_usd": 1000,
                "funding_ratio": 1.5,
                "avg_pledge_usd_per_backer": 50,
                "campaign_duration_days": 30,
            },
        ),
        (
            {"category": "a/b/c"},
            {"main_category": "a", "sub_category": "b", "category_slug": "a/b/c"},
        ),
        ({"category": "Art/"}, {"main_category": "art", "sub_category": ""}),
        ({"category": "\u3000ÄRT\t"}, {"main_category": "ärt", "sub_category": None}),
        (
            {"category": " Art/ Oil "},
            {
                "main_category": " art",
                "sub_category": " oil ",
                "category_slug": "art/ oil",
            },
        ),
        (
            {"category": None, "country": " us\n"},
            {"main_category": None, "country_code": "US"},
        ),
        ({"goal": 0.0}, {"goal_usd": 0, "funding_ratio": None, "is_overfunded": False}),
        (
            {"goal": 3.0, "pledged": 1.0},
            {"funding_ratio": 0.3333, "is_overfunded": False},
        ),
        ({"pledged": 1000.0}, {"is_overfunded": True}),
        (
            {"pledged": 999.999},
            {"pledged_local": 1000, "funding_ratio": 1, "is_overfunded": False},
        ),
        (
            {"pledged": NAN},
            {"pledged_local": None, "funding_ratio": None, "is_overfunded": False},
        ),
        ({"fx_rate": 1.25}, {"goal_usd": 800}),
        ({"fx_rate": 0.0000004}, {"fx_rate": 0, "goal_usd": 2.5e9}),
        ({"fx_rate": INF}, {"fx_rate": None, "goal_usd": None}),
        (
            {"usd_pledged": 1.005, "backers_count": 0},
            {"pledged_usd": 1.01, "avg_pledge_usd_per_backer": None},
        ),
        (
            {"launched_at": MIDNIGHT_EPOCH - 1, "deadline": MIDNIGHT_EPOCH},
            {
                "launched_date": date(2020, 12, 31),
                "launch_year": 2020,
                "campaign_duration_days": 1,
            },
        ),
        (
            {"launched_at": 2**63 - 1},
            {
                "launched_at_ts": None,
                "launch_month": None,
                "campaign_duration_days": None,
            },
        ),
    ],
)
def test_staged_values(spark, changes, expected):
    assert (
        make_staged_df(spark, [campaign(**changes)]).select(*expected).first().asDict()
        == expected
    )


def test_stages_only_finished_campaigns_with_non_null_id_and_keeps_duplicates(spark):
    included_rows = [campaign(1), campaign(1), campaign(2, state=0)]
    excluded_rows = [campaign(None), campaign(3, state=2), campaign(4, state=None)]
    assert sorted(
        row.campaign_id
        for row in make_staged_df(spark, included_rows + excluded_rows).collect()
    ) == [1, 1, 2]


def test_staging_view_has_column_comments(spark, empty_data):
    descriptions = {
        field.name: field.metadata["comment"]
        for field in stg_campaigns(spark, empty_data).schema
    }
    assert descriptions == {
        name: column.description for name, column in STAGED_COLUMNS.items()
    }
