"""Test the physical plan properties that determine job cost at scale."""

import re

import pytest

from fundsight.plans.ingest import merge_dump
from fundsight.plans.marts import MARTS, MONTHLY_MART
from fundsight.plans.queries import raw_category_country_lookup, raw_launched_between
from fundsight.plans.staging import read_staged
from fundsight.session import configure_codegen_limit
from fundsight.sources.dataset import read_dump
from fundsight.sources.scratch import new_scratch_path


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("mart", MARTS.values(), ids=MARTS)
def test_mart_uses_single_scan_with_filter_pushdown_and_partial_aggregation(
    spark, typical_data, plan_of, mart
):
    plan = plan_of(mart.build(read_staged(spark, typical_data)))
    assert plan.count("ReadSchema") == 1
    assert re.search(r"PushedFilters: .*IsNotNull\(id\), In\(state, \[0,1\]\)", plan)
    assert "partial_sum" in plan
    assert not re.search("Join|Python|blurb", plan)


def test_mart_prunes_unused_columns(spark, typical_data, plan_of):
    plan = plan_of(
        MONTHLY_MART.build(read_staged(spark, typical_data)).select(
            "month_start", "success_rate_pct"
        )
    )
    assert "ReadSchema: struct<id:bigint,state:bigint,launched_at:bigint>" in plan


def test_campaigns_are_partially_deduplicated_before_shuffle(
    spark, typical_data, plan_of
):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(merge_dump(read_dump(spark, typical_data))),
    )


def test_date_range_query_prunes_month_partitions(spark, awkward_data):
    input_files = raw_launched_between(spark, awkward_data).inputFiles()
    assert {re.search(r"launched_month=(.*)/", path)[1] for path in input_files} == {
        "2019-03-01",
        "2020-02-01",
    }


def test_lookup_pushes_down_clustering_key_filters(spark, awkward_data, plan_of):
    plan = plan_of(raw_category_country_lookup(spark, awkward_data))
    assert "EqualTo(category,games/board games), EqualTo(country,GB)" in plan


def test_codegen_limit_is_set_only_when_not_already_configured(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(config_key, "20000")
    for session in (default_session, tuned_session):
        configure_codegen_limit(session)
    assert (
        default_session.conf.get(config_key),
        tuned_session.conf.get(config_key),
    ) == ("8000", "20000")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "test")
    assert scratch_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path != new_scratch_path(spark, "test")
