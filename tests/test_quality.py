import pytest

from fundsight.audits.quarantine import CLEAN_TABLE, quarantine
from fundsight.audits.queries import ingest_shard_report
from fundsight.audits.reconciliation import reconcile
from fundsight.operators.checks import QualityError
from fundsight.plans.marts import GOAL_MART, publish_marts
from fundsight.plans.quality import CHECKED_MARTS, check_staged, check_stored_marts
from fundsight.schemas import RAW_COLUMNS, SchemaError
from fundsight.sources.dataset import read_raw
from tests.rows import campaign, make_df, make_staged_df

INVALID_ROWS = [
    *[campaign(1)] * 3,
    campaign(2, days=0, category=None),
    campaign(3, days=121, country=""),
]


def collect_failures(report_df) -> dict:
    return {
        (row.column_name, row.check_name): row.violations
        for row in report_df.collect()
        if not row.passed
    }


def test_reports_violation_count_for_each_failed_check(spark):
    assert collect_failures(check_staged(make_staged_df(spark, INVALID_ROWS))) == {
        ("campaign_id", "unique"): 2,
        ("main_category", "not_null"): 1,
        ("campaign_duration_days", "min"): 1,
        ("campaign_duration_days", "max"): 1,
    }


def test_strict_mode_lists_all_failed_checks_and_accepts_valid_rows(spark):
    with pytest.raises(QualityError, match="max.*min.*unique.*not_null"):
        check_staged(make_staged_df(spark, INVALID_ROWS), strict=True)
    assert (
        check_staged(
            make_staged_df(spark, [campaign(deadline=None)]), strict=True
        ).count()
        == 7
    )


def test_wrong_column_type_raises_schema_error(spark):
    staged_df = make_staged_df(spark, [campaign()])
    with pytest.raises(SchemaError, match="campaign_id should be bigint"):
        check_staged(
            staged_df.withColumn("campaign_id", staged_df.campaign_id.cast("string"))
        )


def test_country_with_two_names_fails_mart_uniqueness_check(spark, warehouse):
    publish_marts(
        warehouse,
        make_staged_df(
            spark, [campaign(), campaign(country_displayable_name="USA")] * 10
        ),
        CHECKED_MARTS,
    )
    assert collect_failures(check_stored_marts(warehouse)) == {
        ("country_code", "unique"): 1
    }
    with pytest.raises(QualityError):
        check_stored_marts(warehouse, strict=True)


def test_quarantine_preserves_total_row_count_and_clean_rows_pass_checks(
    spark, warehouse, awkward_data
):
    quarantine(warehouse, make_df(spark, [*INVALID_ROWS, campaign(9)]))
    raw_df = read_raw(spark, awkward_data)
    quarantined_df = quarantine(warehouse, raw_df)
    clean_df = warehouse.read(CLEAN_TABLE)
    assert quarantined_df.columns == [*RAW_COLUMNS, "dropped", "reasons"]
    assert 0 < clean_df.count() == raw_df.count() - quarantined_df.count()
    assert collect_failures(check_staged(clean_df)) == {}


def test_reconciliation_detects_stale_mart(spark, warehouse):
    current_df = make_staged_df(spark, INVALID_ROWS)
    publish_marts(warehouse, current_df)
    publish_marts(warehouse, make_staged_df(spark, INVALID_ROWS[1:]), [GOAL_MART.name])
    assert [
        row.mart
        for row in reconcile(warehouse, current_df).collect()
        if not row.balanced
    ] == [GOAL_MART.name]


def test_shard_report_logs_warning_for_each_missing_shard(spark, awkward_data, caplog):
    ingest_shard_report(spark, awkward_data)
    assert caplog.messages == [
        "shard 3 is missing: dump-3.parquet",
        "shard 6 is missing: dump-6.parquet",
    ]
