"""Test models against an exact solution where one exists, and otherwise by their accuracy on a holdout set."""

import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest

from fundsight import crosscheck
from fundsight.analysis.factors import FACTORS
from fundsight.models import queries, success
from fundsight.models.rules import learn_rules
from fundsight.plans.staging import read_staged
from tests.compare import assert_same_rows, group_last_column, fetch_sql_rows
from tests.rows import campaign, make_staged_df, write_data_folder

CAMPAIGNS_SQL = f"({crosscheck.statement('banded_campaigns')})"
TRAINING_FILTER = "launched_date < '2021-01-01' AND deadline_date < '2021-01-01'"
HOLDOUT_FILTER = "launched_date >= '2021-01-01'"


@pytest.fixture(params=["typical_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def campaigns(data_dir: str, columns: str, where: str = "true") -> list[tuple]:
    return fetch_sql_rows(
        f"SELECT {columns} FROM {CAMPAIGNS_SQL} WHERE {where}", data_dir
    )


def roc_auc(labels, scores) -> float:
    labels = np.array(labels, bool)
    scores = np.array(scores)
    return float(np.mean(np.sign(scores[labels, None] - scores[~labels]) + 1) / 2)


def log_loss(labels, probs) -> float:
    return -float(np.mean(np.log(np.where(labels, probs, 1 - np.array(probs)))))


def build_design_matrix(rows: list[tuple], levels: list[tuple]) -> np.ndarray:
    return np.array(
        [
            [1, *(row[FACTORS.index(factor)] == level for factor, level in levels)]
            for row in rows
        ],
        float,
    )


def fetch_factor_rows(
    data_dir: str, where: str = "true"
) -> tuple[list[tuple], list[tuple], np.ndarray]:
    """Return each campaign's factor levels, the distinct (factor, level) pairs, and the labels."""
    rows = campaigns(
        data_dir,
        f"{', '.join(f'{name}::VARCHAR' for name in FACTORS)}, state_raw",
        where,
    )
    return (
        rows,
        list({pair for row in rows for pair in zip(FACTORS, row)}),
        np.array([row[-1] for row in rows]),
    )


def test_success_model_meets_holdout_thresholds_and_stores_metrics(
    spark, warehouse, typical_data
):
    scores = success.predict_later(
        warehouse, read_staged(spark, typical_data)
    ).collect()
    holdout_rows = campaigns(
        typical_data, "campaign_id, launched_date, is_successful", HOLDOUT_FILTER
    )
    assert_same_rows([row[:3] for row in scores], holdout_rows)
    _, _, labels, probs = zip(*scores)
    ((base_rate,),) = campaigns(typical_data, "avg(state_raw)", TRAINING_FILTER)
    assert roc_auc(labels, probs) >= 0.70
    assert log_loss(labels, probs) <= 0.93 * log_loss(labels, base_rate)
    report = warehouse.read(f"{success.HOLDOUT_TABLE}_quality").first()
    assert (report.roc_auc, report.log_loss) == pytest.approx(
        (roc_auc(labels, probs), log_loss(labels, probs))
    )


def test_live_campaign_scores_predict_final_outcomes(spark, large_data):
    labels_sql = "SELECT id, arg_max(state, (crawled_at, update_id)) FROM campaign_updates WHERE state IN (0, 1) GROUP BY id"
    labels = dict(fetch_sql_rows(labels_sql, large_data))
    scores = queries.live_campaign_scores(spark, large_data).collect()
    live_ids = fetch_sql_rows(
        "SELECT id FROM raw_campaigns WHERE state = 2 AND id IS NOT NULL", large_data
    )
    assert_same_rows([row[:1] for row in scores], live_ids)
    labeled_scores = [
        (labels[row.campaign_id], row.success_probability)
        for row in scores
        if row.campaign_id in labels
    ]
    assert len(labeled_scores) >= 400
    assert roc_auc(*zip(*labeled_scores)) >= 0.66


def test_backtest_meets_auc_threshold_in_every_year(spark, typical_data):
    scores = queries.success_backtest(spark, typical_data).collect()
    folds = group_last_column(
        (row.launch_year, row.training_rows, row[3:]) for row in scores
    )
    assert sorted(year for year, _ in folds) == list(success.BACKTEST_YEARS)
    assert roc_auc(*zip(*(row[3:] for row in scores))) >= 0.70
    for (year, training_rows), labeled_scores in folds.items():
        counts_sql = f"count_if(launch_year < {year} AND year(deadline_date) < {year}), count_if(launch_year = {year})"
        assert [(training_rows, len(labeled_scores))] == campaigns(
            typical_data, counts_sql
        )
        assert roc_auc(*zip(*labeled_scores)) >= 0.65


@pytest.mark.parametrize(("train", "score"), [(success.train, success.score)])
def test_model_learns_rare_levels_at_high_cardinality_and_ignores_crawl_fx_rate(
    spark, train, score
):
    common_rows = [
        campaign(category=f"c{n}", state=k % 2, usd_pledged=100.0)
        for n in range(5100)
        for k in range(6)
    ]
    positive, negative = (
        {"category": name, "state": state, "usd_pledged": 1e6 * state}
        for name, state in (("g", 1), ("b", 0))
    )
    model = train(
        make_staged_df(
            spark, [*common_rows, *[campaign(**positive), campaign(**negative)] * 5]
        )
    )
    test_df = make_staged_df(
        spark,
        [
            campaign(1, **positive),
            campaign(2, **positive, fx_rate=100.0),
            campaign(3),
            campaign(4, **negative),
        ],
    )
    positive_score, changed_fx_score, unseen_score, negative_score = (
        row[1] for row in sorted(score(model, test_df, "campaign_id").collect())
    )
    assert (
        positive_score == changed_fx_score > 1.1 * unseen_score > 1.2 * negative_score
    )


def test_each_campaign_matches_exactly_one_rule_in_both_engines(spark, data_dir):
    rules = sorted(queries.success_rules(spark, data_dir).collect())
    match_count_sql = " + ".join(
        f"CAST(({rule.rule_text}) IS TRUE AS INT)" for rule in rules
    )
    assert (
        campaigns(data_dir, f"DISTINCT {match_count_sql}")
        == read_staged(spark, data_dir).selectExpr(match_count_sql).distinct().collect()
    )
    assert campaigns(data_dir, f"DISTINCT {match_count_sql}") == [(1,)]
    for rule in rules:
        assert [rule[2:]] == campaigns(
            data_dir, "count(*), sum(state_raw)", rule.rule_text
        )
    totals, successes = np.array([rule[2:] for rule in rules]).T
    assert 1 < len(rules) <= 16
    assert totals.min() >= totals.sum() / 100
    assert all(np.diff(successes / totals) <= 0)


def test_rules_reduce_gini_impurity(spark, typical_data):
    totals, successes = np.array(
        [rule[2:] for rule in queries.success_rules(spark, typical_data).collect()]
    ).T
    assert sum(successes * (1 - successes / totals)) <= 0.9 * successes.sum() * (
        1 - successes.sum() / totals.sum()
    )


def test_rules_handle_special_characters_and_rare_levels_in_both_engines(
    spark, tmp_path
):
    funded_categories = ["kid's", "a\\b${c}", *(f"tiny {i}" for i in range(300))]
    rows = [campaign(category=name) for name in funded_categories for _ in range(3)]
    rows += [
        campaign(category=name, state=0)
        for name in ("men's", "tab\tbed", None)
        for _ in range(300)
    ]
    data_dir = write_data_folder(tmp_path, raw_campaigns=rows)
    rules = sorted(queries.success_rules(spark, data_dir).collect())
    assert [rule[2:] for rule in rules] == [(906, 906), (900, 0)]
    for rule in rules:
        assert [rule[2:]] == campaigns(
            data_dir, "count(*), sum(state_raw)", rule.rule_text
        )
        assert (
            read_staged(spark, data_dir).where(rule.rule_text).count()
            == rule.total_campaigns
        )


def test_identical_features_produce_single_rule(spark):
    staged_df = make_staged_df(
        spark, [campaign(1, staff_pick=None), campaign(2, staff_pick=None, state=0)]
    )
    (rule,) = learn_rules(staged_df).collect()
    assert staged_df.where(rule.rule_text).count() == rule.total_campaigns == 2
