"""Rebuild the history that a full refresh overwrites, using the crawl log."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.epochs import timestamp_to_utc_date
from fundsight.operators.dedup import get_latest_crawls
from fundsight.operators.joins import Lookup
from fundsight.operators.ordered import collapse_runs
from fundsight.operators.outcomes import SUCCESS_RATE, roll_up_outcomes, count_outcomes
from fundsight.operators.skew import time_bucket
from fundsight.plans.staging import stage_campaigns

HISTORY_TABLE = "campaign_state_history"
AS_OF_TABLE = "category_success_as_of"
TRACKED_COLUMNS = ("state", "staff_pick")


def state_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each campaign's state and staff-pick flag, without gaps or overlaps.

    Ties on crawl time are resolved by the highest update_id. Frequently crawled campaigns are bucketed by
    minute to spread their history across tasks.
    """
    valid_updates = updates.filter("id IS NOT NULL")
    observations = valid_updates.groupBy("id", "crawled_at").agg(
        *to_aliased_columns(
            **{name: f"max_by({name}, update_id)" for name in TRACKED_COLUMNS}
        )
    )
    bucket = time_bucket(valid_updates, "id", "crawled_at")
    return collapse_runs(
        observations, ["id"], "crawled_at", bucket, TRACKED_COLUMNS
    ).selectExpr(
        "id",
        "run_no AS version_no",
        *TRACKED_COLUMNS,
        "starts AS valid_from",
        "ends AS valid_to",
        "length AS observations",
    )


def category_success_as_of(
    raw: DataFrame, updates: DataFrame, days: Collection[date]
) -> DataFrame:
    """Compute success rates per main category as of the start of each UTC day, using updates received by then.

    The raw table is scanned once regardless of the number of days. A raw row is valid until its campaign's first
    update arrives, so raw rows are pre-aggregated by that arrival date and then exploded over the requested days.
    """
    as_of_date = F.explode(F.lit(sorted(set(days))).cast("array<date>"))
    arrivals = updates.filter("id IS NOT NULL").withColumn(
        "arrived_on", F.expr(timestamp_to_utc_date("arrived_at"))
    )

    first_arrivals = arrivals.groupBy(*to_aliased_columns(campaign_id="id")).agg(
        *to_aliased_columns(replaced_on="min(arrived_on)")
    )
    baseline_df = Lookup(first_arrivals, ["campaign_id"]).join_to(
        stage_campaigns(raw), "left"
    )
    raw_counts = (
        count_outcomes(baseline_df, ["main_category", "replaced_on"])
        .withColumn("known_on", as_of_date)
        .filter("replaced_on IS NULL OR known_on <= replaced_on")
        .drop("replaced_on")
    )

    updates_as_of = arrivals.withColumn("known_on", as_of_date).filter(
        "arrived_on < known_on"
    )
    keys = ["known_on", "main_category"]
    update_counts = count_outcomes(
        stage_campaigns(get_latest_crawls(updates_as_of, "known_on"), "known_on"), keys
    )
    return roll_up_outcomes(raw_counts.unionByName(update_counts), keys).selectExpr(
        "*", SUCCESS_RATE
    )
