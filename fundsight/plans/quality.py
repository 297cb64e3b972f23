"""Data quality expectations and reports for staging and the marts."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from fundsight.functions.bands import MAX_DURATION_DAYS, MIN_DURATION_DAYS
from fundsight.operators.checks import (
    Check,
    at_least,
    at_most,
    raise_on_failures,
    not_null,
    run_checks,
    unique,
)
from fundsight.plans.marts import (
    CATEGORY_MART,
    COUNTRY_MART,
    GOAL_MART,
    MARTS,
    MONTHLY_MART,
)
from fundsight.plans.staging import STAGING_VIEW
from fundsight.sources.scratch import checkpoint
from fundsight.sources.warehouse import Warehouse


class Expectations(NamedTuple):
    types: dict[str, str]
    checks: list[Check]


EXPECTATIONS = {
    STAGING_VIEW: Expectations(
        {
            "campaign_id": "bigint",
            "is_successful": "boolean",
            "main_category": "string",
            "country_code": "string",
            "funding_ratio": "double",
            "campaign_duration_days": "bigint",
        },
        [
            unique("campaign_id"),
            not_null("campaign_id"),
            not_null("is_successful"),
            not_null("main_category"),
            not_null("country_code"),
            at_least("campaign_duration_days", MIN_DURATION_DAYS),
            at_most("campaign_duration_days", MAX_DURATION_DAYS),
        ],
    ),
    CATEGORY_MART.name: Expectations(
        {
            "main_category": "string",
            "total_campaigns": "bigint",
            "success_rate_pct": "double",
            "avg_pledged_usd": "double",
        },
        [not_null("main_category"), not_null("total_campaigns")],
    ),
    COUNTRY_MART.name: Expectations(
        {
            "country_code": "string",
            "total_campaigns": "bigint",
            "avg_goal_usd": "double",
            "avg_pledged_usd": "double",
        },
        [unique("country_code"), not_null("country_code"), not_null("total_campaigns")],
    ),
    GOAL_MART.name: Expectations(
        {"goal_bucket": "string", "total_campaigns": "bigint"},
        [not_null("goal_bucket"), not_null("total_campaigns")],
    ),
    MONTHLY_MART.name: Expectations(
        {"launch_year": "bigint", "launch_month": "bigint"},
        [not_null("launch_year"), not_null("launch_month")],
    ),
}
CHECKED_MARTS = tuple(name for name in MARTS if name in EXPECTATIONS)


def check_asset(asset: str, df: DataFrame) -> DataFrame:
    """Run the asset's declared checks on ``df`` and return the report."""
    return run_checks(df, asset, *EXPECTATIONS[asset])


def check_staged(staged_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the quality report for staging. With ``strict``, raise on any violation after running all checks."""
    return _combine_reports([check_asset(STAGING_VIEW, staged_df)], strict)


def check_stored_marts(warehouse: Warehouse, *, strict: bool = False) -> DataFrame:
    """Return the quality report for the stored marts. With ``strict``, raise on any violation."""
    return _combine_reports(
        (check_asset(name, warehouse.read(name)) for name in CHECKED_MARTS), strict
    )


def _combine_reports(reports: Iterable[DataFrame], strict: bool) -> DataFrame:
    report_df = reduce(DataFrame.unionByName, reports)
    if strict:
        report_df = checkpoint(report_df)
        raise_on_failures(report_df)
    return report_df
