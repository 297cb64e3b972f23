import pytest

from fundsight import crosscheck
from fundsight.operators.checks import QualityError
from fundsight.plans.marts import COUNTRY_MART, MARTS, MONTHLY_MART
from fundsight.plans.refresh import (
    MERGED_FILE,
    RAW_TABLE,
    quality_report,
    refresh,
    restore,
    select_assets,
    summarize,
)
from fundsight.plans.staging import STAGING_VIEW
from fundsight.sources import files
from fundsight.sources.dataset import SHARD_TABLES
from fundsight.sources.files import IncompleteTableError
from fundsight.sources.shards import Shard
from fundsight.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.rows import (
    SCHEMAS,
    SOURCE_ARROW_SCHEMA,
    make_edge_case_tables,
    campaign,
    get_file_mtimes,
    write_parquet,
)
from tests.stops import stopped_at

SUMMARIZED_ASSETS = (RAW_TABLE, STAGING_VIEW, *MARTS)


def write_dump(output_dir, row_count: int, **overrides) -> list[Shard]:
    rows = [campaign(campaign_id, **overrides) for campaign_id in range(row_count)]
    return [
        Shard(1, write_parquet(output_dir / "dump.parquet", rows, SOURCE_ARROW_SCHEMA))
    ]


def get_campaign_counts(warehouse) -> dict[str, int]:
    return dict(summarize(warehouse).select("asset", "campaigns").collect())


def match_asset_write(asset: str):
    return lambda df, path, *_: f"warehouse/{asset}/" in path


def test_full_refresh_matches_reference_sql(warehouse, tmp_path, awkward_data):
    tables, shards = make_edge_case_tables(), []
    for shard_no in (entry["shard_no"] for entry in tables["shard_list"]):
        for name in SHARD_TABLES:
            rows = [row for row in tables[name] if row["shard_no"] == shard_no]
            shards.append(
                Shard(
                    shard_no,
                    write_parquet(
                        tmp_path / f"{name}-{shard_no}.parquet", rows, SCHEMAS[name]
                    ),
                )
            )
    refresh(warehouse, shards)
    assert_matches_sql(
        summarize(warehouse), crosscheck.statement("refresh_summary"), awkward_data
    )


@pytest.mark.parametrize(
    ("asset", "after"),
    [(MERGED_FILE, True), (RAW_TABLE, False), (MONTHLY_MART.name, False)],
)
def test_interrupted_refresh_resumes_on_restart(
    spark, warehouse, tmp_path, asset, after
):
    refresh(warehouse, write_dump(tmp_path, 11))
    shards = write_dump(tmp_path, 12)
    with stopped_at(files, "write_parquet", match_asset_write(asset), after=after):
        refresh(warehouse, shards)
    merged_mtimes = get_file_mtimes(warehouse.path(MERGED_FILE))
    restarted_warehouse = Warehouse(spark, warehouse.root)
    refresh(restarted_warehouse, shards)
    assert get_campaign_counts(restarted_warehouse) == dict.fromkeys(
        SUMMARIZED_ASSETS, 12
    )
    assert (get_file_mtimes(warehouse.path(MERGED_FILE)) == merged_mtimes) == (
        asset != MERGED_FILE
    )


def test_interrupted_refresh_does_not_resume_after_shards_change(warehouse, tmp_path):
    with stopped_at(files, "write_parquet", match_asset_write(RAW_TABLE)):
        refresh(warehouse, write_dump(tmp_path, 11))
    assert not any(
        files.exists(warehouse.spark, warehouse.path(mart)) for mart in MARTS
    )
    refresh(warehouse, write_dump(tmp_path, 12))
    assert get_campaign_counts(warehouse) == dict.fromkeys(SUMMARIZED_ASSETS, 12)


@pytest.mark.parametrize("database", [None, "served"])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, database):
    warehouse = Warehouse(spark, str(tmp_path), database)
    failing_df = spark.range(9).selectExpr("1 div (id - 8) AS id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.write("numbers", failing_df)
    with pytest.raises(IncompleteTableError):
        warehouse.read("numbers")

    first_version_df = warehouse.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.write("numbers", failing_df)
    assert (
        warehouse.read("numbers").count()
        == spark.table(warehouse.catalog_name("numbers")).count()
        == 3
    )

    for df in (spark.range(4), spark.range(5).selectExpr("id", "1 AS added")):
        warehouse.write("numbers", df)
        assert (
            sorted(spark.table(warehouse.catalog_name("numbers")).collect())
            == df.collect()
        )
    assert first_version_df.count() == warehouse.read("numbers", version=1).count() == 3
    assert len(warehouse.versions("numbers").unused_paths(versions_kept=1)) >= 2


def test_sql_readers_see_last_committed_tables_after_failed_refresh(spark, tmp_path):
    def get_visible_counts() -> list[int]:
        mart_count = spark.table(f"live.{COUNTRY_MART.name}").first().total_campaigns
        return [
            *(
                spark.table(f"live.{name}").count()
                for name in (RAW_TABLE, STAGING_VIEW)
            ),
            mart_count,
        ]

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "live")
    refresh(warehouse, write_dump(tmp_path, 11))
    shards = write_dump(tmp_path, 12, launched_at=None)
    for asset, expected in (
        (RAW_TABLE, [11, 11, 11]),
        (COUNTRY_MART.name, [12, 12, 11]),
    ):
        with stopped_at(files, "write_parquet", match_asset_write(asset), after=True):
            refresh(warehouse, shards)
        assert get_visible_counts() == expected


def test_restore_rolls_back_and_forward_and_rejects_unknown_version(
    warehouse, tmp_path
):
    for row_count in (11, 12):
        refresh(warehouse, write_dump(tmp_path, row_count), [MERGED_FILE])
    mtimes_before = get_file_mtimes(warehouse.root)
    with pytest.raises(ValueError, match="has no version 3"):
        restore(warehouse, 3)
    assert get_file_mtimes(warehouse.root) == mtimes_before
    for version, row_count in ((1, 11), (2, 12)):
        restore(warehouse, version)
        assert get_campaign_counts(warehouse) == dict.fromkeys(
            SUMMARIZED_ASSETS, row_count
        )


def test_selective_refresh_skips_upstream_and_downstream_assets(warehouse, tmp_path):
    refresh(warehouse, write_dump(tmp_path, 11))
    mtimes_before = get_file_mtimes(warehouse.path(MONTHLY_MART.name))
    refresh(warehouse, write_dump(tmp_path, 12), ["ingestion"])
    refresh(warehouse, select=[COUNTRY_MART.name])
    refreshed_counts = dict.fromkeys((RAW_TABLE, STAGING_VIEW, COUNTRY_MART.name), 12)
    assert (
        get_campaign_counts(warehouse)
        == dict.fromkeys(SUMMARIZED_ASSETS, 11) | refreshed_counts
    )
    assert get_file_mtimes(warehouse.path(MONTHLY_MART.name)) == mtimes_before


def test_asset_selection_uses_dependency_order_and_rejects_unknown_names(warehouse):
    assert select_assets([COUNTRY_MART.name, "ingestion", RAW_TABLE]) == [
        MERGED_FILE,
        RAW_TABLE,
        COUNTRY_MART.name,
    ]
    with pytest.raises(ValueError, match="unknown names mart_of_nothing"):
        refresh(warehouse, select=["marts", "mart_of_nothing"])
    with pytest.raises(IncompleteTableError):
        refresh(warehouse, select=["marts"])


def test_strict_refresh_fails_at_staging_and_saves_quality_report(warehouse, tmp_path):
    with pytest.raises(QualityError):
        refresh(warehouse, write_dump(tmp_path, 3, days=0), strict=True)
    assert [
        (row.check_name, row.violations)
        for row in quality_report(warehouse).filter("NOT passed").collect()
    ] == [("min", 3)]
    assert get_campaign_counts(warehouse) == {RAW_TABLE: 3, STAGING_VIEW: 3}


def test_catalog_tables_reflect_each_refresh(spark, tmp_path):
    for row_count in (11, 12):
        refresh(
            Warehouse(spark, str(tmp_path / "warehouse"), "refreshed"),
            write_dump(tmp_path, row_count),
        )
        assert spark.table("refreshed.stg_campaigns").count() == row_count
        assert (
            spark.table("refreshed.mart_campaign_summary").first().total_campaigns
            == row_count
        )
    for name in (STAGING_VIEW, COUNTRY_MART.name):
        assert all(
            column.description
            for column in spark.catalog.listColumns(f"refreshed.{name}")
        )


def test_write_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        Warehouse(spark, str(tmp_path), "default").write("precious", spark.range(1))
    assert spark.table("default.precious").count() == 3
