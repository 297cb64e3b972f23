"""Test the analyses on small inputs whose expected results can be computed by hand."""

from datetime import date

import pytest

from fundsight.analysis import distributions, timing, wording
from fundsight.audits.freshness import audit_overdue_outcomes
from fundsight.dashboard.drilldowns import top_funded
from fundsight.dashboard.trends import mix_shift
from tests.rows import campaign, make_df, make_staged_df, update


@pytest.mark.parametrize(
    ("pledges", "gini", "for_half"),
    [
        ([0.1, 0.2, 0.3], 2 / 9, 1),
        ([5.0] * 4, 0, 2),
        ([0.0, 0.0], None, None),
        ([0.0, 1.0, 1e40, 1e40, 1e40], 0.4, 2),
    ],
)
def test_pledge_concentration(spark, pledges, gini, for_half):
    row = distributions.pledge_concentration(
        make_staged_df(spark, [campaign(usd_pledged=value) for value in pledges])
    ).first()
    expected = (sum(pledges), gini, for_half)
    assert (row.total_pledged_usd, row.gini, row.campaigns_for_half) == pytest.approx(
        expected
    )


def test_deciles_separate_goals_one_cent_apart(spark):
    staged_df = make_staged_df(
        spark, [campaign(goal=1000 + cents / 100) for cents in range(25)]
    )
    assert [
        row.total_campaigns
        for row in sorted(distributions.goal_deciles(staged_df).collect())
    ] == [3, 2] * 5


def test_top_funded_includes_ties_at_limit(spark):
    staged_df = make_staged_df(
        spark,
        [campaign(usd_pledged=value) for value in (900.0, 100.0, 100.0, 100.0, 99.99)],
    )
    assert sorted(
        row.pledged_rank for row in top_funded(staged_df, limit=2).collect()
    ) == [1, 2, 2, 2]


def test_competition_counts_only_campaigns_already_running_at_launch(spark):
    rows = [
        campaign(1, days=10),
        campaign(2, days=11),
        campaign(3, date(2021, 1, 11)),
        campaign(4, category="music"),
    ]
    competition_df = timing.competition(make_staged_df(spark, rows)).select(
        "campaign_id", "running_rivals"
    )
    assert dict(competition_df.collect()) == {1: 0, 2: 0, 3: 1, 4: 0}


def test_mix_and_rate_effects_sum_to_success_rate_change(spark):
    def make_campaigns(year: int, category: str, *states: int) -> list[dict]:
        return [
            campaign(on=date(year, 1, 1), category=category, state=state)
            for state in states
        ]

    rows = (
        make_campaigns(2020, "art", 1, 0)
        + make_campaigns(2020, "food", 0, 0)
        + make_campaigns(2021, "art", 1, 1, 1, 0)
    )
    rows += make_campaigns(2021, "games", 1) + make_campaigns(2018, "art", 1)
    shifts = mix_shift(make_staged_df(spark, rows)).collect()
    assert {row.launch_year for row in shifts} == {2021}
    assert sum(row.mix_effect + row.rate_effect for row in shifts) == pytest.approx(
        80 - 25
    )


def test_overdue_campaigns_widen_monthly_success_rate_bounds(spark):
    rows = [
        campaign(1),
        campaign(2, state=0),
        *[campaign(3, state=2)] * 2,
        campaign(4, days=90, state=2),
    ]
    assert audit_overdue_outcomes(make_df(spark, rows), date(2021, 3, 1)).collect() == [
        (date(2021, 1, 1), 2, 2, 50, 25, 75)
    ]


def test_word_effects_counts_words_once_per_campaign_without_truncating_long_blurbs(
    spark,
):
    rows = [
        campaign(name="Déjà", blurb="déjà " * 20_000 + "finished!"),
        campaign(name=None, blurb="DÉJÀ", state=0),
    ]
    effects_df = wording.word_effects(make_staged_df(spark, rows), min_campaigns=1)
    assert sorted(effects_df.collect()) == [
        ("déjà", 2, 1, 50, 50, 0),
        ("finished", 1, 1, 100, 50, 1),
    ]
