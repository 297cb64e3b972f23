"""Staging layer: finished campaigns with normalized keys, rounded amounts, UTC dates and flags.

The logic is defined as SQL strings so that the DataFrame transform, streaming jobs and published view can share it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fundsight.functions.amounts import MONEY_PLACES, RATIO_PLACES
from fundsight.functions.bands import duration_band, goal_band
from fundsight.functions.epochs import epoch_to_timestamp, epoch_to_utc_date
from fundsight.functions.numbers import INFINITY, safe_divide, round_half_away
from fundsight.functions.text import strip
from fundsight.schemas import FAILED, LIVE, SUCCESSFUL
from fundsight.session import configure_codegen_limit
from fundsight.sources.dataset import read_raw
from fundsight.sources.warehouse import Warehouse

STAGING_VIEW = "stg_campaigns"

# SQL expressions over the source columns, for jobs that process rows before staging.
IS_FINISHED = f"(state IN ({FAILED}, {SUCCESSFUL}))"
IS_STAGED = f"(id IS NOT NULL AND {IS_FINISHED})"
IS_LIVE = f"(id IS NOT NULL AND state = {LIVE})"
HAS_REACHED_GOAL = f"(goal > 0 AND pledged >= goal AND pledged < {INFINITY})"
RAW_DURATION_DAYS = (
    f"datediff({epoch_to_utc_date('deadline')}, {epoch_to_utc_date('launched_at')})"
)

# Segments of a slash-separated category are not trimmed; key_spelling_audit reports the resulting key variants.
_NORMALIZED_CATEGORY = f"lower({strip('category')})"
MAIN_CATEGORY = f"IF(contains(category, '/'), lower(substring_index(category, '/', 1)), {_NORMALIZED_CATEGORY})"

_RATE_PLACES = 6


class StagedColumn(NamedTuple):
    sql: str
    description: str


# Common subexpressions, reused within or across columns. Ratios are computed from unrounded values.
# The goal is divided by fx_rate to match previously published figures; fx_conversion_audit shows the impact.
_INTERMEDIATE_COLUMNS = {
    "_goal_usd": safe_divide("goal", "fx_rate"),
    "_funding_ratio": safe_divide("pledged", "goal"),
    "_per_backer": safe_divide("usd_pledged", "backers_count"),
    "_launch_day": epoch_to_utc_date("launched_at"),
    "_deadline_day": epoch_to_utc_date("deadline"),
}

STAGED_COLUMNS = {
    "campaign_id": StagedColumn(
        "id", "The site's id of the campaign; expected once per campaign"
    ),
    "campaign_slug": StagedColumn("slug", "The title as it appears in the address"),
    "campaign_name": StagedColumn("name", "The title"),
    "campaign_blurb": StagedColumn("blurb", "The short pitch"),
    "category_slug": StagedColumn(
        _NORMALIZED_CATEGORY, "The whole category, trimmed and in lower case"
    ),
    "main_category": StagedColumn(
        MAIN_CATEGORY, "The category up to its first slash, such as games"
    ),
    "sub_category": StagedColumn(
        "IF(contains(category, '/'), lower(substring_index(substring_index(category, '/', 2), '/', -1)), NULL)",
        "The category's second piece; null if it has no slash",
    ),
    "country_code": StagedColumn(
        f"upper({strip('country')})", "Two letters for the country, in upper case"
    ),
    "country_name": StagedColumn(
        "country_displayable_name", "The country's name as crawled"
    ),
    "content_language": StagedColumn("language", "The language of the title and pitch"),
    "state_raw": StagedColumn("state", "The state's code: 0 failed, 1 successful"),
    "is_successful": StagedColumn(
        f"state = {SUCCESSFUL}", "Whether the campaign ended funded"
    ),
    "currency_code": StagedColumn("currency", "The currency of the local amounts"),
    "goal_local": StagedColumn(
        round_half_away("goal", MONEY_PLACES), "The goal in the campaign's currency"
    ),
    "pledged_local": StagedColumn(
        round_half_away("pledged", MONEY_PLACES),
        "Money pledged in the campaign's currency",
    ),
    "pledged_usd": StagedColumn(
        round_half_away("usd_pledged", MONEY_PLACES),
        "Money pledged in dollars, at the rate of the launch",
    ),
    "pledged_usd_converted": StagedColumn(
        "double(converted_pledged_amount)",
        "Money pledged in whole dollars, at the rate of the crawl",
    ),
    "goal_usd": StagedColumn(
        round_half_away("_goal_usd", MONEY_PLACES),
        "The goal over fx_rate; null without a positive rate",
    ),
    "funding_ratio": StagedColumn(
        round_half_away("_funding_ratio", RATIO_PLACES),
        "Money pledged per unit of goal; 1 is fully funded",
    ),
    "is_overfunded": StagedColumn(
        f"{HAS_REACHED_GOAL} IS TRUE", "Whether the pledges reached a positive goal"
    ),
    "backers_count": StagedColumn("backers_count", "The number of backers"),
    "avg_pledge_usd_per_backer": StagedColumn(
        round_half_away("_per_backer", MONEY_PLACES),
        "Dollars pledged per backer; null without backers",
    ),
    "fx_rate": StagedColumn(
        round_half_away("fx_rate", _RATE_PLACES), "The exchange rate at the crawl"
    ),
    "static_usd_rate": StagedColumn(
        round_half_away("static_usd_rate", _RATE_PLACES),
        "The exchange rate at the launch",
    ),
    "launched_at_ts": StagedColumn(
        epoch_to_timestamp("launched_at"), "When the campaign was launched"
    ),
    "launched_date": StagedColumn("_launch_day", "The UTC date of the launch"),
    "launch_year": StagedColumn(
        "bigint(year(_launch_day))", "The UTC year of the launch"
    ),
    "launch_month": StagedColumn(
        "bigint(month(_launch_day))", "The UTC month of the launch, 1 to 12"
    ),
    "deadline_ts": StagedColumn(
        epoch_to_timestamp("deadline"), "When the campaign ended"
    ),
    "deadline_date": StagedColumn("_deadline_day", "The UTC date of the deadline"),
    "campaign_duration_days": StagedColumn(
        "bigint(datediff(_deadline_day, _launch_day))",
        "UTC calendar days from the launch to the deadline",
    ),
    "created_at_ts": StagedColumn(
        epoch_to_timestamp("created_at"), "When the draft was created"
    ),
    "is_staff_pick": StagedColumn(
        "staff_pick", "Whether the site's staff picked it; null if unknown"
    ),
    "is_spotlight": StagedColumn(
        "spotlight", "Whether it was showcased, which happens after success"
    ),
}

_INTERMEDIATE_SQL = [f"{sql} AS {name}" for name, sql in _INTERMEDIATE_COLUMNS.items()]
_STAGED_SQL = [f"{column.sql} AS {name}" for name, column in STAGED_COLUMNS.items()]


def clean(df: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Select ``passthrough_exprs`` (column names or SQL) and then the staged columns, without filtering by state."""
    configure_codegen_limit(df.sparkSession)
    return df.selectExpr("*", *_INTERMEDIATE_SQL).selectExpr(
        *passthrough_exprs, *_STAGED_SQL
    )


def stage_campaigns(df: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Apply ``clean`` to finished campaigns with a non-null id. Does not deduplicate."""
    return clean(df.filter(IS_STAGED), *passthrough_exprs)


def with_bands(staged_df: DataFrame) -> DataFrame:
    """Add goal_bucket (null for an unknown goal) and duration_bucket (null for an implausible duration)."""
    return staged_df.selectExpr(
        "*", f"{goal_band()} AS goal_bucket", f"{duration_band()} AS duration_bucket"
    )


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table from ``data_dir`` and apply the staging transform."""
    return stage_campaigns(read_raw(spark, data_dir))


def publish_view(warehouse: Warehouse, raw_table: str) -> DataFrame:
    """Publish staging as a view over a registered table, so that it reflects every reload."""
    configure_codegen_limit(warehouse.spark)
    finished_sql = f"SELECT *, {', '.join(_INTERMEDIATE_SQL)} FROM {warehouse.catalog_name(raw_table)} WHERE {IS_STAGED}"
    descriptions = {name: column.description for name, column in STAGED_COLUMNS.items()}
    return warehouse.create_view(
        STAGING_VIEW,
        f"SELECT {', '.join(_STAGED_SQL)} FROM ({finished_sql})",
        descriptions,
    )
