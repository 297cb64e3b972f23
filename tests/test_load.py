from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundsight.incremental.raw_changes import append_new, upsert
from fundsight.plans.load import load, get_partition_stats
from fundsight.schemas import SchemaError
from fundsight.sources import raw_table
from fundsight.sources.dataset import read_dump, read_updates, table_path
from fundsight.sources.files import IncompleteTableError
from tests.rows import SCHEMAS, campaign, write_parquet

RAW_ARROW_SCHEMA = SCHEMAS["raw_campaigns"]
QUARTER_ROWS = [campaign(month, date(2021, month, 15)) for month in (1, 2, 3)]


def load_rows(spark, base_dir, rows, schema=RAW_ARROW_SCHEMA):
    return load(
        spark,
        write_parquet(base_dir / "merged.parquet", rows, schema),
        str(base_dir / "raw"),
    )


def test_load_replaces_entire_table_even_with_dynamic_partition_overwrite(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    load_rows(spark, tmp_path, QUARTER_ROWS)
    table = load_rows(spark, tmp_path, [campaign(9, launched_date=None)])
    assert table.read().select("id", "launched_month").collect() == [(9, None)]


@pytest.mark.parametrize(
    "schema",
    [
        RAW_ARROW_SCHEMA.remove(1),
        RAW_ARROW_SCHEMA.append(pa.field("extra", pa.int8())),
        RAW_ARROW_SCHEMA.set(0, pa.field("id", pa.float64())),
    ],
)
def test_schema_mismatch_raises_before_modifying_table(spark, tmp_path, schema):
    table = load_rows(spark, tmp_path, QUARTER_ROWS)
    with pytest.raises(SchemaError):
        load_rows(spark, tmp_path, [campaign()], schema)
    assert table.read().count() == len(QUARTER_ROWS)


@pytest.mark.parametrize(("source", "target"), [("", "raw"), ("merged", "")])
def test_source_and_target_are_required(spark, source, target):
    with pytest.raises(ValueError, match="is required"):
        load(spark, source, target)


@pytest.mark.parametrize(
    ("change", "read_input"),
    [(None, None), (upsert, read_updates), (append_new, read_dump)],
)
def test_files_are_partitioned_by_month_and_sorted_by_category_and_country(
    spark, tmp_path, awkward_data, change, read_input
):
    table = load(spark, table_path(awkward_data, "raw_campaigns"), str(tmp_path))
    if change:
        change(table, read_input(spark, awkward_data))
    rows_by_file = [
        pq.ParquetFile(path).read().to_pylist()
        for path in tmp_path.glob("*/launched_month=*/*.parquet")
    ]
    assert rows_by_file
    for rows in rows_by_file:
        sort_keys = [
            [(row[name] is not None, row[name]) for name in ("category", "country")]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert len({str(row["launched_date"])[:7] for row in rows}) == 1


def test_date_range_query_does_not_read_other_partitions(spark, tmp_path):
    table = load_rows(spark, tmp_path, QUARTER_ROWS)

    # Corrupt the out-of-range partitions so the query fails if it reads them.
    first_file, second_file = tmp_path.glob(
        "raw/*/launched_month=2021-0[13]-01/*.parquet"
    )
    for path in (first_file, second_file):
        path.write_text("this is not Parquet")
    assert [
        row.id
        for row in table.launched_between(
            date(2021, 2, 15), date(2021, 2, 28)
        ).collect()
    ] == [2]


def test_large_partition_is_split_into_files_even_within_one_clustering_key(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(raw_table, "ROWS_PER_FILE", 50)
    table = load_rows(
        spark,
        tmp_path,
        [campaign(i, country="US" if i % 4 else "GB") for i in range(400)],
    )
    assert sorted(row.id for row in table.read().collect()) == list(range(400))
    assert table.data_files().count() >= 4


def test_reading_nonexistent_table_path_raises(spark, tmp_path):
    with pytest.raises(IncompleteTableError):
        raw_table.RawTable(spark, str(tmp_path / "mistyped")).read()


def test_logs_when_partition_count_exceeds_limit(spark, tmp_path, caplog):
    get_partition_stats(load_rows(spark, tmp_path, QUARTER_ROWS), limit=2)
    assert "3 partitions, more than 2" in caplog.text
