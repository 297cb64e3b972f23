"""Compute net new backers per day and category from the cumulative backer counts in crawls."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.epochs import timestamp_to_utc_date
from fundsight.operators.dedup import CRAWL_ORDER, deduplicate
from fundsight.operators.joins import Lookup
from fundsight.operators.ordered import with_previous
from fundsight.operators.skew import time_bucket
from fundsight.plans.staging import clean
from fundsight.sources import files
from fundsight.sources.scratch import temporary_tables
from fundsight.sources.versioned import VersionedTable
from fundsight.streaming.stream import StreamingJob, foreach_batch, track_latest_changes

_DAY_KEYS = ("crawl_date", "main_category")
_DAYS_SCHEMA = "crawl_date date, main_category string, steps bigint, campaigns bigint, net_backers bigint"
_READING_COLUMNS = ("id", *CRAWL_ORDER, *_DAY_KEYS, "backers_count")
_PREVIOUS_COUNT_COLUMN = "previous_backers_count"


def daily_backers(updates: DataFrame, output_dir: str) -> StreamingJob:
    """Maintain daily totals per category of steps (pairs of consecutive readings), campaigns and net new backers.

    Each campaign's latest reading is kept in keyed state, so readings for later days need no history lookup. A late
    reading is inserted in crawl order and changes the next reading's delta. To support this, readings are also stored
    with their previous count, sorted by day: a batch looks back only to its oldest late reading and corrects those days.
    """
    spark = updates.sparkSession
    valid_df = clean(
        updates.filter("id IS NOT NULL AND backers_count IS NOT NULL"),
        "id",
        *CRAWL_ORDER,
    )
    incoming_df = valid_df.selectExpr(
        "*", f"{timestamp_to_utc_date('crawled_at')} AS crawl_date"
    ).select(*_READING_COLUMNS)
    prior_state_df = track_latest_changes(
        incoming_df, ["crawl_date", "backers_count"]
    ).selectExpr(
        "id", "before.crawl_date AS last_day", "before.backers_count AS last_backers"
    )
    schema = incoming_df.selectExpr(
        "*", f"backers_count AS {_PREVIOUS_COUNT_COLUMN}", "0L AS batch"
    ).schema
    readings = VersionedTable(
        spark, files.join(output_dir, "readings"), schema, _deduplicate_and_sort_by_day
    )
    daily_totals = VersionedTable.of_sums(
        spark,
        files.join(output_dir, "table"),
        StructType.fromDDL(_DAYS_SCHEMA),
        _DAY_KEYS,
    )

    def write_batch(events_df: DataFrame, batch: int) -> None:
        with temporary_tables(spark) as materialize:
            events_df = materialize(events_df)
            affected_df, baselines = _load_reading_history(
                events_df, readings.before(batch), materialize
            )
            new_df = events_df.filter("backers_count IS NOT NULL").select(
                *_READING_COLUMNS
            )
            updated_df = _with_previous_count(
                materialize(
                    new_df.unionByName(affected_df.select(*_READING_COLUMNS)).distinct()
                ),
                baselines,
            )
            committed_df = readings.commit(
                batch, updated_df.selectExpr("*", f"{batch}L AS batch")
            ).filter(f"batch = {batch}")
            signed_df = committed_df.unionByName(affected_df).selectExpr(
                "*", f"IF(batch = {batch}, 1, -1) AS sign"
            )
            daily_totals.commit(batch, _aggregate_daily_deltas(signed_df))

    return StreamingJob(
        [
            foreach_batch(
                incoming_df.unionByName(prior_state_df, allowMissingColumns=True),
                output_dir,
                write_batch,
            )
        ],
        daily_totals.read,
    )


def _load_reading_history(
    events_df: DataFrame,
    history_df: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, Lookup]:
    """For each known campaign in a batch, load its history from its earliest new day on, and the preceding count."""
    known_df = materialize(
        events_df.groupBy("id")
        .agg(
            *to_aliased_columns(
                first_new_day="min(crawl_date)",
                last_day="max(last_day)",
                baseline="max(last_backers)",
            )
        )
        .filter("baseline IS NOT NULL")
    )
    overlapping_df = known_df.filter("first_new_day <= last_day").select(
        "id", "first_new_day"
    )
    baselines_df = known_df.filter("first_new_day > last_day").select("id", "baseline")
    lookback_start = overlapping_df.agg(F.min("first_new_day")).first()[0]
    if lookback_start is None:
        return history_df.limit(0), Lookup(baselines_df, ["id"])
    recent_df = Lookup(overlapping_df, ["id"]).join_to(
        history_df.filter(F.col("crawl_date") >= lookback_start)
    )
    affected_df = materialize(
        _deduplicate_readings(
            recent_df.filter("crawl_date >= first_new_day").drop("first_new_day")
        )
    )
    earliest_df = affected_df.groupBy("id").agg(
        F.min_by(_PREVIOUS_COUNT_COLUMN, F.struct(*CRAWL_ORDER)).alias("baseline")
    )
    return affected_df, Lookup(baselines_df.unionByName(earliest_df), ["id"])


def _with_previous_count(readings: DataFrame, baselines: Lookup) -> DataFrame:
    """Add the previous backer count to deduplicated readings, falling back to the campaign's baseline."""
    lagged_df = with_previous(
        readings,
        ["id"],
        CRAWL_ORDER,
        time_bucket(readings, "id", "crawled_at"),
        "backers_count",
    )
    return baselines.join_to(lagged_df, "left").selectExpr(
        *_READING_COLUMNS,
        f"coalesce({_PREVIOUS_COUNT_COLUMN}, baseline) AS {_PREVIOUS_COUNT_COLUMN}",
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return deduplicate(readings, ["id", *CRAWL_ORDER], [F.desc("batch")])


def _deduplicate_and_sort_by_day(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and cluster them by date, so that Parquet statistics let lookbacks skip older files."""
    return (
        _deduplicate_readings(readings)
        .hint("rebalance", "crawl_date")
        .sortWithinPartitions("crawl_date")
    )


def _aggregate_daily_deltas(signed_df: DataFrame) -> DataFrame:
    """Compute the changes to the daily totals, adding readings with sign 1 and retracting those with sign -1."""
    return (
        signed_df.filter(f"{_PREVIOUS_COUNT_COLUMN} IS NOT NULL")
        .groupBy(*_DAY_KEYS, "id", "sign")
        .agg(
            *to_aliased_columns(
                steps="count(*)", gain=f"sum(backers_count - {_PREVIOUS_COUNT_COLUMN})"
            )
        )
        .groupBy(*_DAY_KEYS)
        .agg(
            *to_aliased_columns(
                steps="sum(sign * steps)",
                campaigns="sum(sign)",
                net_backers="sum(sign * gain)",
            )
        )
    )
