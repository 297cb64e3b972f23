"""Streaming jobs that maintain small aggregate tables. Each micro-batch adds its deltas to the stored totals."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsight.functions.bands import is_plausible_duration
from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.epochs import timestamp_to_utc_date
from fundsight.incremental.running_tallies import Contributions
from fundsight.operators.dedup import CRAWL_ORDER
from fundsight.operators.outcomes import OUTCOME_COLUMNS, SUCCESS_RATE
from fundsight.operators.tallies import get_metric_columns, roll_up
from fundsight.plans.staging import IS_LIVE, RAW_DURATION_DAYS, clean
from fundsight.sources import files
from fundsight.sources.scratch import checkpoint_with_metrics
from fundsight.sources.versioned import VersionedTable
from fundsight.sources.versions import TableVersions
from fundsight.streaming.stream import (
    StreamingJob,
    arrived_after,
    foreach_batch,
    deduplicate_stream,
    track_latest_changes,
)

log = logging.getLogger(__name__)

TOO_LATE_TABLE = "too_late"
OUT_OF_ORDER_TABLE = "out_of_order"

_DELIVERY_COLUMNS = ("update_id", "id", "crawled_at", "arrived_at")

# SQL predicates for the data quality issues that the monitor counts over deduplicated updates.
QUALITY_ISSUE_PREDICATES = {
    "late_updates": arrived_after(hours=24),
    "null_ids": "id IS NULL",
    "null_categories": "category IS NULL",
    "null_countries": "country IS NULL",
    "bad_durations": f"NOT {is_plausible_duration(RAW_DURATION_DAYS)}",
}


def category_success(updates: DataFrame, output_dir: str) -> StreamingJob:
    """Maintain success metrics and pledged totals per main category, using each campaign's latest crawl.

    Each campaign's contribution is kept in keyed state and retracted when a newer crawl supersedes it.
    """
    metrics = (*OUTCOME_COLUMNS, "total_pledged_usd")
    contributions = Contributions(["main_category"], metrics)
    crawls_df = contributions.of(updates.filter("id IS NOT NULL"), "id", *CRAWL_ORDER)
    changes_df = track_latest_changes(crawls_df, contributions.columns)
    unpivoted_df = changes_df.selectExpr(
        "stack(2, true, after, false, before) AS (is_new, side)"
    )
    deltas_df = contributions.signed(
        unpivoted_df.filter("side IS NOT NULL").select("is_new", "side.*"), "is_new"
    )
    table = contributions.table(updates.sparkSession, files.join(output_dir, "table"))

    def read_metrics() -> DataFrame:
        categories_df = roll_up(table.read(), ["main_category"]).select(
            "main_category", *get_metric_columns(*metrics)
        )
        return categories_df.selectExpr(
            "main_category", *OUTCOME_COLUMNS, SUCCESS_RATE, "total_pledged_usd"
        )

    return StreamingJob(
        [
            foreach_batch(
                deltas_df, output_dir, lambda df, batch: table.commit(batch, df)
            )
        ],
        read_metrics,
    )


def quality_monitor(updates: DataFrame, output_dir: str) -> StreamingJob:
    """Count deliveries, distinct updates and matches for each of ``QUALITY_ISSUE_PREDICATES`` per crawl date.

    Duplicates are detected however late they arrive, so the state store keeps one small row per update on disk.
    """
    deliveries_df = updates.select(
        "update_id",
        *to_aliased_columns(
            crawl_date=timestamp_to_utc_date("crawled_at"), **QUALITY_ISSUE_PREDICATES
        ),
    )
    distinct_df = deduplicate_stream(deliveries_df, deliveries_df.columns)
    events_df = distinct_df.unionByName(
        deliveries_df.select("crawl_date"), allowMissingColumns=True
    )
    aggregates = {
        "deliveries": "count_if(update_id IS NULL)",
        "updates": "count(update_id)",
        **{name: f"count_if({name})" for name in QUALITY_ISSUE_PREDICATES},
    }
    return _build_aggregate_stream(events_df, output_dir, ["crawl_date"], aggregates)


def live_campaigns(
    updates: DataFrame, output_dir: str, window_days: int = 7, max_delay_hours: int = 72
) -> StreamingJob:
    """Count live campaigns, and the staff picks among them, per main category over windows that slide daily.

    Updates must be read in arrival order. Those delayed by more than ``max_delay_hours`` go to a side table instead
    of being counted, so no counted update falls behind the watermark, which evicts the state of closed windows.
    If a file does arrive out of order, its updates that may have missed a closed window go to a second side table.
    """
    is_too_late = arrived_after(max_delay_hours)
    delay = f"{max_delay_hours} hours"
    role_expr = (
        "explode(IF(is_staff_pick, array('live', 'pick'), array('live'))) AS role"
    )
    is_counted = f"{IS_LIVE} AND NOT {is_too_late}"
    live_df = clean(updates.filter(is_counted), "crawled_at")
    roles_df = live_df.selectExpr(
        "crawled_at", "main_category", "campaign_id", role_expr
    ).withWatermark("crawled_at", delay)

    # Spark uses the minimum watermark across inputs. This branch emits no rows, but prevents a future-dated
    # crawl from closing windows early.
    arrivals_df = updates.selectExpr("arrived_at AS crawled_at").withWatermark(
        "crawled_at", delay
    )
    watermarked_df = roles_df.unionByName(
        arrivals_df.filter("crawled_at IS NULL"), allowMissingColumns=True
    )

    window = F.window("crawled_at", f"{window_days} days", "1 day")
    distinct_df = deduplicate_stream(
        watermarked_df, [window, "main_category", "campaign_id", "role"]
    )
    events_df = distinct_df.selectExpr(
        f"{timestamp_to_utc_date('window.start')} AS period_start",
        "main_category",
        "role",
    )
    deliveries_df = updates.selectExpr(
        *_DELIVERY_COLUMNS, f"{is_counted} AS is_counted"
    )
    out_of_order = TableVersions(
        updates.sparkSession, files.join(output_dir, OUT_OF_ORDER_TABLE)
    )
    counts_job = _build_aggregate_stream(
        events_df.unionByName(deliveries_df, allowMissingColumns=True),
        output_dir,
        ["period_start", "main_category"],
        {
            "live_campaigns": "count_if(role = 'live')",
            "staff_picks": "count_if(role = 'pick')",
        },
        partial(_divert_out_of_order_deliveries, out_of_order, max_delay_hours),
    )
    late_writer = updates.filter(is_too_late).writeStream.format("parquet")
    late_writer.option("path", files.join(output_dir, TOO_LATE_TABLE))
    late_writer.option(
        "checkpointLocation", files.join(output_dir, f"{TOO_LATE_TABLE}_checkpoint")
    )
    return StreamingJob([*counts_job.writers, late_writer], counts_job.read)


def _divert_out_of_order_deliveries(
    out_of_order: TableVersions, max_delay_hours: int, events_df: DataFrame, batch: int
) -> DataFrame:
    """Write deliveries that may be behind earlier batches' watermark to a side table, and return the events to count."""
    manifest = (
        out_of_order.note(batch) if batch else {"folders": [], "horizon": -(2**63)}
    )
    is_out_of_order = f"is_counted AND unix_micros(crawled_at) < {manifest['horizon']}"
    watermark_expr = f"greatest(unix_micros(max(arrived_at)) - {max_delay_hours * 3_600_000_000}, {manifest['horizon']})"
    events_df, metrics = checkpoint_with_metrics(
        events_df, behind=f"count_if({is_out_of_order})", horizon=watermark_expr
    )
    if out_of_order.latest() <= batch:
        out_of_order_df = events_df.filter(is_out_of_order).select(*_DELIVERY_COLUMNS)
        if metrics["behind"]:
            log.warning(
                "%d updates came out of order, and are stored in %s",
                metrics["behind"],
                out_of_order.path,
            )
            with out_of_order.new_folder() as (folder, path):
                files.write_parquet(out_of_order_df, path)
            manifest["folders"].append(folder)
        out_of_order.publish(
            manifest["folders"],
            horizon=metrics["horizon"],
            schema=out_of_order_df.schema.jsonValue(),
        )
    return events_df.filter("role IS NOT NULL")


def _build_aggregate_stream(
    events_df: DataFrame,
    output_dir: str,
    keys: list[str],
    aggregates: dict[str, str],
    preprocess: Callable[[DataFrame, int], DataFrame] = lambda df, _: df,
) -> StreamingJob:
    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*to_aliased_columns(**aggregates))

    def write_batch(df: DataFrame, batch: int) -> None:
        table.commit(batch, aggregate_by_key(preprocess(df, batch)))

    table = VersionedTable.of_sums(
        events_df.sparkSession,
        files.join(output_dir, "table"),
        aggregate_by_key(events_df).schema,
        keys,
    )
    return StreamingJob([foreach_batch(events_df, output_dir, write_batch)], table.read)
