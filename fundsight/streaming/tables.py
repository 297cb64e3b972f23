"""Streaming jobs that maintain campaign and crawl tables. Each stores its data and state in its own directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.epochs import timestamp_to_utc_date
from fundsight.incremental.raw_changes import append_new
from fundsight.operators.dedup import CRAWL_ORDER, deduplicate, deduplicate_unseen
from fundsight.operators.joins import Lookup
from fundsight.plans.staging import HAS_REACHED_GOAL, IS_LIVE, IS_STAGED, clean
from fundsight.sources import files
from fundsight.sources.raw_table import RawTable
from fundsight.sources.shards import conform_to_source_schema
from fundsight.sources.versioned import VersionedTable
from fundsight.streaming.stream import StreamingJob, foreach_batch, deduplicate_stream

LATEST_COLUMNS = (
    "category",
    "country",
    "state",
    "goal",
    "pledged",
    "backers_count",
    "staff_pick",
)

_CRAWL_MONTH = f"trunc({timestamp_to_utc_date('crawled_at')}, 'month')"


def ingest_shards(shards: DataFrame, job_dir: str) -> StreamingJob:
    """Append the first occurrence of each campaign in the shards to a month-partitioned raw table.

    Shards must arrive as complete files in ascending order. Files without shard_no and row_no are ordered by
    file name and row index. Rows are deduplicated against the target table, so no streaming state accumulates
    and batch replays are idempotent.
    """
    table = RawTable(
        shards.sparkSession, files.join(job_dir, "table")
    ).create_if_missing()
    conformed = conform_to_source_schema(
        shards,
        "struct(shard_no, IF(shard_no IS NULL, _metadata.file_name, NULL) AS file_name) AS shard_no",
        "coalesce(row_no, _metadata.row_index) AS row_no",
        "0 AS list_position",
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        append_new(table, batch, keep_null_id=True)

    return StreamingJob([foreach_batch(conformed, job_dir, write_batch)], table.rows)


def stage_updates(updates: DataFrame, job_dir: str) -> StreamingJob:
    """Append updates for finished campaigns to a staging table, deduplicating redeliveries.

    An update can be redelivered at any time, so seen ids could never be evicted from streaming state. However,
    a redelivery keeps its crawl time, so each batch is only checked against stored rows crawled at or after
    the batch's earliest crawl.
    """
    path = files.join(job_dir, "table")

    def to_staging(df: DataFrame) -> DataFrame:
        return clean(df, "update_id", "crawled_at").selectExpr(
            "*", f"{_CRAWL_MONTH} AS crawl_month"
        )

    def read_staging() -> DataFrame:
        existing_paths = [path] if files.exists(updates.sparkSession, path) else []
        return updates.sparkSession.read.schema(to_staging(updates).schema).parquet(
            *existing_paths
        )

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        if not files.exists(updates.sparkSession, path):
            return deduplicate(batch, ["update_id"], ["crawled_at"])
        min_month, min_micros = batch.selectExpr(
            f"min({_CRAWL_MONTH})", "unix_micros(min(crawled_at))"
        ).first()
        recent = read_staging().filter(
            (F.col("crawl_month") >= min_month)
            & (F.col("crawled_at") >= _micros_to_timestamp(min_micros))
        )
        existing = Lookup.of_keys(batch, "update_id").join_to(recent, "left_semi")
        return deduplicate_unseen(batch, ["update_id"], [], existing)

    def write_batch(batch: DataFrame, _: int) -> None:
        files.append_parquet(
            to_staging(deduplicate_batch(batch)), path, ["crawl_month"]
        )

    return StreamingJob(
        [foreach_batch(updates.filter(IS_STAGED), job_dir, write_batch)],
        lambda: read_staging().drop("crawl_month"),
    )


def latest_campaigns(updates: DataFrame, job_dir: str) -> StreamingJob:
    """Maintain one row per campaign with its latest crawl and first crawl time. Late data is never dropped.

    The merge is order-independent, so each batch writes only its own campaigns and never reads the table.
    """
    crawls = conform_to_source_schema(
        updates.filter("id IS NOT NULL"), *CRAWL_ORDER
    ).selectExpr(
        "id",
        "update_id",
        "crawled_at",
        "crawled_at AS first_crawled_at",
        *LATEST_COLUMNS,
    )
    latest_expr = f"max(struct({', '.join([*CRAWL_ORDER, *LATEST_COLUMNS])}))"

    def merge_crawls(df: DataFrame) -> DataFrame:
        merged = df.groupBy("id").agg(
            *to_aliased_columns(
                latest=latest_expr, first_crawled_at="min(first_crawled_at)"
            )
        )
        return merged.selectExpr("*", "latest.*").selectExpr(*crawls.columns)

    table = VersionedTable(
        updates.sparkSession, files.join(job_dir, "table"), crawls.schema, merge_crawls
    )
    return StreamingJob(
        [
            foreach_batch(
                crawls, job_dir, lambda df, batch_id: table.commit(batch_id, df)
            )
        ],
        table.read,
    )


def funded_alerts(updates: DataFrame, job_dir: str) -> StreamingJob:
    """Emit one alert per live campaign, for the earliest-arriving update that shows it has reached its goal.

    State is stored on disk, with one small row per alerted campaign. A replayed batch overwrites its own alerts.
    """
    funded = updates.filter(f"{IS_LIVE} AND {HAS_REACHED_GOAL}")
    first_funded = deduplicate_stream(
        funded,
        ["id"],
        alert="min(struct(arrived_at, update_id, crawled_at, goal, pledged))",
    )
    alerts = first_funded.select("id", "alert.*").select(
        "id", "update_id", "crawled_at", "arrived_at", "goal", "pledged"
    )
    table = VersionedTable(
        updates.sparkSession,
        files.join(job_dir, "table"),
        alerts.schema,
        lambda df: df.hint("rebalance"),
    )
    return StreamingJob(
        [
            foreach_batch(
                alerts, job_dir, lambda df, batch_id: table.commit(batch_id, df)
            )
        ],
        table.read,
    )


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))
