import re
from datetime import date

import pytest

from fundsight import crosscheck
from fundsight.incremental.monthly import update_monthly_mart
from fundsight.incremental.raw_changes import append_new, backfill, compact, upsert
from fundsight.operators import joins
from fundsight.schemas import UPDATE_SCHEMA
from fundsight.sources import files, versioned
from fundsight.sources.dataset import read_raw, read_updates
from fundsight.sources.raw_table import RawTable, month_of
from fundsight.sources.versioned import VersionedTable
from tests.compare import assert_matches_sql
from tests.rows import (
    SCHEMAS,
    campaign,
    dump,
    get_file_mtimes,
    make_df,
    update,
    write_parquet,
)
from tests.stops import stopped_at

JANUARY, FEBRUARY, MARCH, APRIL = (date(2021, month, 1) for month in range(1, 5))


@pytest.fixture
def table(spark, tmp_path) -> RawTable:
    table = RawTable(spark, str(tmp_path / "raw"))
    table.replace(
        make_df(
            spark,
            [
                campaign(1, JANUARY),
                campaign(1, JANUARY),
                campaign(2, FEBRUARY),
                campaign(3, MARCH),
            ],
        )
    )
    return table


def collect_id_months(table) -> list[tuple]:
    return sorted(table.read().select("id", "launched_month").collect())


def get_month_file_mtimes(table, month) -> dict:
    """Return the modification time of each active file in a month partition, keyed by path."""
    partition_dirs = tuple(
        folder for folder in table.folders() if month_of(folder) == month
    )
    return {
        path: mtime
        for path, mtime in get_file_mtimes(table.path).items()
        if path.startswith(partition_dirs)
    }


def test_upsert_moves_campaign_without_rewriting_other_partitions(spark, table):
    mtimes_before = get_month_file_mtimes(table, MARCH)
    upsert(
        table,
        make_df(
            spark,
            [update(1, 1, on=FEBRUARY), update(2, 4, on=APRIL), update(3, None)],
            UPDATE_SCHEMA,
        ),
    )
    assert collect_id_months(table) == [
        (1, FEBRUARY),
        (2, FEBRUARY),
        (3, MARCH),
        (4, APRIL),
    ]
    assert get_month_file_mtimes(table, MARCH) == mtimes_before


def test_upsert_skips_duplicate_and_stale_updates(spark, table):
    latest_update = update(1, hour=5, name="newest")
    upsert(table, make_df(spark, [latest_update], UPDATE_SCHEMA))
    mtimes_before = get_file_mtimes(table.path)
    for row in (latest_update, update(9, hour=4)):
        upsert(table, make_df(spark, [row], UPDATE_SCHEMA))
    assert get_file_mtimes(table.path) == mtimes_before


def test_interrupted_upsert_leaves_table_unchanged_and_retry_writes_no_duplicates(
    spark, table
):
    updates_df = make_df(spark, [update(1, 1, on=FEBRUARY)], UPDATE_SCHEMA)
    rows_before = collect_id_months(table)
    with stopped_at(files, "write_parquet", after=True):
        upsert(table, updates_df)
    assert collect_id_months(table) == rows_before
    upsert(table, updates_df)
    assert collect_id_months(table) == [(1, FEBRUARY), (2, FEBRUARY), (3, MARCH)]
    assert (
        spark.read.option("recursiveFileLookup", "true").parquet(table.path).count()
        == len(rows_before) + 2
    )


def test_append_inserts_new_campaigns_once_without_rewriting_files(spark, table):
    mtimes_before = get_file_mtimes(table.path)
    dump_df = dump(
        spark,
        [campaign(1, APRIL), campaign(4, MARCH), campaign(4, APRIL), campaign(None)],
    )
    assert append_new(table, dump_df) == (1, 2)
    assert append_new(table, dump_df) == (0, 3)
    assert collect_id_months(table) == [
        (1, JANUARY),
        (1, JANUARY),
        (2, FEBRUARY),
        (3, MARCH),
        (4, MARCH),
    ]
    assert mtimes_before.items() < get_file_mtimes(table.path).items()


def test_append_does_not_commit_task_output_from_interrupted_run(
    spark, table, tmp_path
):
    task_dir = tmp_path / "raw" / "_temporary" / "0" / "task_202101010000_0001_m_000000"
    write_parquet(
        task_dir / f"launched_month={APRIL}" / "part-0.parquet",
        [campaign(4, APRIL)],
        SCHEMAS["raw_campaigns"],
    )
    append_new(table, dump(spark, [campaign(4, APRIL)]))
    assert collect_id_months(table).count((4, APRIL)) == 1


def test_compaction_merges_small_files_only_in_fragmented_partitions(spark, table):
    for campaign_id in range(4, 8):
        append_new(table, dump(spark, [campaign(campaign_id, MARCH)]))
    rows_before = collect_id_months(table)
    mtimes_before = get_month_file_mtimes(table, FEBRUARY)
    assert compact(table).filter("compacted").collect() == [(MARCH, 5, 1, True)]
    assert compact(table).filter("compacted").isEmpty()
    assert (
        collect_id_months(table),
        len(get_month_file_mtimes(table, MARCH)),
        get_month_file_mtimes(table, FEBRUARY),
    ) == (rows_before, 1, mtimes_before)


def test_backfill_overwrites_only_requested_partitions_and_clears_those_without_source_rows(
    spark, table
):
    mtimes_before = get_month_file_mtimes(table, MARCH)
    dump_df = dump(
        spark, [campaign(5, APRIL), campaign(5, JANUARY), campaign(3, FEBRUARY)]
    )
    for _ in range(2):
        backfill(table, dump_df, JANUARY, FEBRUARY)
        assert collect_id_months(table) == [(3, FEBRUARY), (3, MARCH)]
    assert get_month_file_mtimes(table, MARCH) == mtimes_before


def test_monthly_mart_handles_out_of_order_replayed_and_interrupted_batches(
    spark, warehouse, tmp_path, awkward_data
):
    raw_df = read_raw(spark, awkward_data)
    state_path = str(tmp_path / "state")
    first_df, second_df, third_df = (
        read_updates(spark, awkward_data).filter(f"update_id % 3 = {i}")
        for i in range(3)
    )
    update_monthly_mart(warehouse, state_path, raw_df, [first_df])
    with stopped_at(
        VersionedTable, "commit", lambda table, *_: table.path.endswith("tallies")
    ):
        update_monthly_mart(warehouse, state_path, raw_df, [second_df])
    mart_df = update_monthly_mart(
        warehouse, state_path, raw_df, [third_df, second_df, first_df]
    )
    assert_matches_sql(
        mart_df,
        crosscheck.statement("mart_monthly_incremental"),
        awkward_data,
        tolerance=0,
    )


def test_monthly_mart_handles_updates_already_upserted_into_raw_table(
    spark, warehouse, table
):
    state_path = warehouse.path("state")
    updates_df = make_df(spark, [update(1, 1, on=FEBRUARY)], UPDATE_SCHEMA)
    update_monthly_mart(warehouse, state_path, table.rows(), [])
    upsert(table, updates_df)
    mart_df = update_monthly_mart(warehouse, state_path, table.rows(), [updates_df])
    assert sorted(mart_df.select("month_start", "total_campaigns").collect()) == [
        (FEBRUARY, 2),
        (MARCH, 1),
    ]


def test_monthly_mart_loses_no_precision_after_extreme_amount_is_corrected(
    spark, warehouse, tmp_path
):
    raw_df = make_df(spark, [campaign(1, goal=1e30), campaign(2, goal=1000.01)])
    batches = [
        make_df(spark, [row], UPDATE_SCHEMA)
        for row in (update(1, 1, goal=1e25), update(2, 1, 1, goal=3.0))
    ]
    assert (
        update_monthly_mart(warehouse, str(tmp_path / "state"), raw_df, batches)
        .first()
        .avg_goal_usd
        == 501.51
    )


def test_versioned_table_handles_compaction_replays_and_interrupted_commits(
    spark, tmp_path
):
    table = VersionedTable(
        spark,
        str(tmp_path),
        spark.range(0).schema,
        lambda df: df.distinct(),
        compact_every=2,
    )
    for batch_id in range(7):
        table.commit(batch_id, spark.range(100, 101))
        table.commit(batch_id, spark.range(batch_id, batch_id + 2))
        assert sorted(row.id for row in table.read().collect()) == list(
            range(batch_id + 2)
        )
    with stopped_at(files, "write_parquet", after=True):
        table.commit(7, spark.range(100, 101))
    assert table.read().count() == 8
    with pytest.raises(ValueError, match="cannot take batch 9"):
        table.commit(9, spark.range(1))


@pytest.mark.parametrize(("grace_seconds", "folders_left"), [(3600, 5), (0, 2)])
def test_superseded_aggregates_are_deleted_only_after_reader_grace_period(
    spark, tmp_path, monkeypatch, grace_seconds, folders_left
):
    monkeypatch.setattr(versioned, "READERS_GRACE_SECONDS", grace_seconds)
    delta_df = spark.range(1).selectExpr("id", "1L AS n")
    table = VersionedTable.of_sums(spark, str(tmp_path), delta_df.schema, ["id"])
    snapshots = []
    for batch_id in range(5):
        table.commit(batch_id, delta_df)
        snapshots.append(table.read())
    assert [df.first().n for df in snapshots[-folders_left:]] == [1, 2, 3, 4, 5][
        -folders_left:
    ]
    assert len(list(tmp_path.glob("write_id=*"))) == folders_left


def test_large_batch_does_not_shuffle_or_rewrite_snapshot(
    spark, tmp_path, monkeypatch, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    table = VersionedTable(
        spark, str(tmp_path), spark.range(0).schema, lambda df: df.distinct(), 2, "id"
    )
    table.start_from(spark.range(10_000))
    for batch_id in range(1, 5):
        assert (
            table.commit(batch_id, spark.range(-batch_id, 1 - batch_id)).count()
            <= batch_id
        )
    matched_df = table.matching(joins.Lookup(spark.range(-2, 2), ["id"]), 5)
    matched_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Bucketed: true") == 2
    assert not re.search(r"Exchange.*\n(.*Filter.*\n)?.*FileScan.*Bucketed: true", plan)
    assert sorted(row.id for row in matched_df.collect()) == [-2, -1, 0, 1]
