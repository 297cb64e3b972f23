"""Test that streaming results match batch results regardless of micro-batch boundaries or interruptions."""

import os
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest

from fundsight import crosscheck
from fundsight.schemas import SHARD_SCHEMA, UPDATE_SCHEMA
from fundsight.sources import files
from fundsight.sources.versions import TableVersions
from fundsight.streaming import backers, figures, tables
from fundsight.streaming.stream import read_stream
from tests.compare import assert_matches_sql
from tests.rows import (
    SCHEMAS,
    SOURCE_ARROW_SCHEMA,
    make_edge_case_tables,
    campaign,
    get_file_mtimes,
    update,
    write_parquet,
)
from tests.stops import stopped_at


class Feed:
    """Test harness that writes input files and runs a streaming job with one file per micro-batch."""

    def __init__(self, spark, base_dir: Path, job, table: str = "campaign_updates"):
        self.spark = spark
        self.job = job
        self.table = table
        self.input = base_dir / "input"
        self.state = base_dir / "state"
        self.arrived = 0

    def deliver(self, *batches: list[dict]) -> "Feed":
        for rows in batches:
            self.arrived += 1
            path = write_parquet(
                self.input / f"{self.arrived}.parquet", rows, SCHEMAS[self.table]
            )
            os.utime(path, (1_700_000_000 + self.arrived,) * 2)
        return self

    def stream(self):
        schema = UPDATE_SCHEMA if self.table == "campaign_updates" else SHARD_SCHEMA
        return self.job(
            read_stream(self.spark, str(self.input), schema, files_per_batch=1),
            str(self.state),
        )

    def catch_up(self):
        return self.stream().catch_up()

    def forget_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between a batch's writes and its commit."""
        for commits_dir in self.state.glob("*checkpoint/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            for path in (
                latest_commit,
                latest_commit.with_name(f".{latest_commit.name}.crc"),
            ):
                path.unlink(missing_ok=True)

    def survive(self, batches: list[list[dict]], write_func_name: str):
        """Process four batches, injecting a failure during the second and replaying the third."""
        first, second, third, fourth = batches
        self.deliver(first).catch_up()
        with stopped_at(files, write_func_name, after=True):
            self.deliver(second).catch_up()
        self.deliver(third).catch_up()
        self.forget_last_commit()
        return self.deliver(fourth).catch_up()


@pytest.mark.parametrize(
    ("statement", "job", "write"),
    [
        ("stream_staging", tables.stage_updates, "append_parquet"),
        ("stream_latest_campaigns", tables.latest_campaigns, "write_parquet"),
        ("stream_funded_alerts", tables.funded_alerts, "write_parquet"),
        ("stream_category_success", figures.category_success, "write_parquet"),
        ("stream_quality_monitor", figures.quality_monitor, "write_parquet"),
        ("stream_live_campaigns_weekly", figures.live_campaigns, "write_parquet"),
        ("stream_daily_backers", backers.daily_backers, "write_parquet"),
    ],
)
def test_update_stream_matches_reference_sql_after_failure_and_replay(
    spark, tmp_path, awkward_data, statement, job, write
):
    updates = sorted(
        make_edge_case_tables()["campaign_updates"],
        key=lambda row: (row["arrived_at"], row["update_id"]),
    )
    update_groups = [
        list(rows) for _, rows in groupby(updates, key=lambda row: row["update_id"])
    ]
    originals = [rows[0] for rows in update_groups]
    duplicates = [row for rows in update_groups for row in rows[1:]]
    batches = [
        originals[:150],
        originals[150:300],
        originals[300:450],
        originals[450:] + duplicates,
    ]
    result_df = Feed(spark, tmp_path, job).survive(batches, write)
    assert_matches_sql(result_df, crosscheck.statement(statement), awkward_data)


def test_unnumbered_shards_are_deduplicated_in_file_name_and_row_order(spark, tmp_path):
    for file_stem, names in (("b", ["third"] * 50), ("a", ["first", "second"])):
        write_parquet(
            tmp_path / "in" / f"{file_stem}.parquet",
            [campaign(name=name) for name in names],
            SOURCE_ARROW_SCHEMA,
        )
    stream = tables.ingest_shards(
        read_stream(spark, str(tmp_path / "in"), SHARD_SCHEMA), str(tmp_path / "state")
    )
    assert [row.name for row in stream.catch_up().collect()] == ["first"]


def test_category_change_retracts_campaign_from_previous_category(spark, tmp_path):
    feed = Feed(spark, tmp_path, figures.category_success)
    assert feed.deliver([update(1, category="art")]).catch_up().collect() == [
        ("art", 1, 1, 100, 1500)
    ]
    category_update = update(2, hour=2, category="games", state=0, usd_pledged=None)
    assert feed.deliver(
        [category_update], [], [update(3, hour=1)]
    ).catch_up().collect() == [("games", 1, 0, 0, None)]


def test_late_reading_corrects_backer_delta_of_next_reading(spark, tmp_path):
    feed = Feed(spark, tmp_path, backers.daily_backers)
    feed.deliver(
        [update(1, backers_count=10), update(3, hour=48, backers_count=40)],
        [],
        [update(2, hour=24)],
    )
    deltas_df = feed.catch_up().select("crawl_date", "net_backers")
    assert sorted(deltas_df.collect()) == [
        (date(2023, 3, 2), 20),
        (date(2023, 3, 3), 10),
    ]


def test_too_late_updates_are_quarantined_and_future_crawl_does_not_close_windows(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path, figures.live_campaigns)
    feed.deliver(
        [update(1, 1, hour=5000, late_hours=-5000, state=2)], [update(2, 2, state=2)]
    )
    feed.deliver(
        [update(3, 3, late_hours=72, state=2), update(4, 4, late_hours=73, state=2)]
    )
    assert (
        feed.catch_up().filter("period_start = '2023-03-01'").first().live_campaigns
        == 2
    )
    assert [
        row.id
        for row in spark.read.parquet(
            str(feed.state / figures.TOO_LATE_TABLE)
        ).collect()
    ] == [4]


def test_late_updates_from_out_of_order_file_are_quarantined(spark, tmp_path):
    feed = Feed(spark, tmp_path, figures.live_campaigns)
    feed.deliver(
        [update(1, 1, hour=500, state=2)],
        [update(2, 2, state=2), update(3, 3, hour=499, state=2)],
    ).catch_up()
    assert [
        row.id
        for row in TableVersions(spark, str(feed.state / figures.OUT_OF_ORDER_TABLE))
        .read()
        .collect()
    ] == [2]


def test_in_order_batch_does_not_read_or_rewrite_history(spark, tmp_path):
    feed = Feed(spark, tmp_path, backers.daily_backers)
    feed.deliver([update(i, i, backers_count=i) for i in range(50)]).catch_up()
    for path in (feed.state / "readings").rglob("*.parquet"):
        path.write_text("deliberately corrupt, so that reading the history would fail")
    mtimes_before = get_file_mtimes(feed.state / "readings")
    deltas_df = feed.deliver([update(99, 7, hour=24, backers_count=10)]).catch_up()
    assert deltas_df.select("steps", "net_backers").collect() == [(1, 3)]
    assert mtimes_before.items() < get_file_mtimes(feed.state / "readings").items()


def test_running_stream_processes_new_files_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path, tables.funded_alerts).deliver([update(1, 1, state=2)])
    stream = feed.stream()
    (query,) = stream.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        feed.deliver([update(2, 1, state=2), update(3, 2, state=2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert any(
        name.startswith("rocksdb")
        for name in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert sorted(stream.read().select("id", "update_id").collect()) == [(1, 1), (2, 3)]
