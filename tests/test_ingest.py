import logging
from datetime import date

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from fundsight import crosscheck
from fundsight.plans.ingest import ingest, merge_dump
from fundsight.sources.dataset import read_dump
from fundsight.sources.shards import Shard, list_shards
from fundsight.sources.versions import TableVersions
from tests.compare import assert_matches_sql
from tests.rows import NAN, SCHEMAS, SOURCE_ARROW_SCHEMA, campaign, write_parquet


def names(merged_df) -> dict:
    return dict(merged_df.select("id", "name").collect())


@pytest.mark.parametrize("data", ["typical_data", "awkward_data"])
def test_merge_dump_matches_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        merge_dump(read_dump(spark, data_dir)),
        crosscheck.statement("merged_campaigns"),
        data_dir,
    )


def test_deduplication_keeps_first_record_by_shard_then_row_order(
    spark, tmp_path, caplog
):
    source_dir = tmp_path / "dump"
    first_shard_rows = [
        campaign(1, name="first"),
        campaign(1, name="second"),
        campaign(None, name="first without id"),
    ]
    write_parquet(source_dir / "z.parquet", first_shard_rows, SOURCE_ARROW_SCHEMA)
    write_parquet(
        source_dir / "a.parquet",
        [campaign(1, name="third"), campaign(None), campaign(2, name="only")],
        SOURCE_ARROW_SCHEMA,
    )
    manifest = [
        {"shard_no": shard_no, "file_name": f"{name}.parquet"}
        for shard_no, name in [(3, "a"), (1, "z"), (2, "m")]
    ]
    shards = list_shards(
        spark,
        str(source_dir),
        write_parquet(tmp_path / "list.parquet", manifest, SCHEMAS["shard_list"]),
    )
    with caplog.at_level(logging.INFO, "fundsight"):
        merged_df = ingest(spark, shards, str(tmp_path / "merged"))
    assert names(merged_df) == {1: "first", 2: "only", None: "first without id"}
    for message in (
        "shard 2 is missing",
        "shard 1 has 3 rows",
        "shard 3 has 3 rows",
        "read 6 rows",
        "kept 3 rows",
    ):
        assert message in caplog.text


@pytest.mark.parametrize("sizes", [[1], range(1, 26), [0, 0]])
def test_logs_exact_row_count_per_shard_including_duplicates(
    spark, tmp_path, caplog, sizes
):
    shards = [
        Shard(
            shard_no,
            write_parquet(
                tmp_path / f"{shard_no}.parquet",
                [campaign(1)] * row_count,
                SOURCE_ARROW_SCHEMA,
            ),
        )
        for shard_no, row_count in enumerate(sizes)
    ]
    with caplog.at_level(logging.INFO, "fundsight"):
        ingest(spark, shards, str(tmp_path / "merged"))
    shard_messages = [
        f"shard {shard_no} has {row_count} rows"
        for shard_no, row_count in enumerate(sizes)
        if row_count
    ]
    assert caplog.messages[:-1] == [*shard_messages, f"read {sum(sizes)} rows in total"]


def test_supports_directory_shards_and_special_characters_in_paths(spark, tmp_path):
    source_dir = tmp_path / "dump 100% [é]"
    write_parquet(
        source_dir / "1" / "part-0.parquet",
        [campaign(2, name="other"), campaign(1, name="first")],
        SOURCE_ARROW_SCHEMA,
    )
    write_parquet(
        source_dir / "1" / "part-1.parquet",
        [campaign(1, name="second")],
        SOURCE_ARROW_SCHEMA,
    )
    write_parquet(
        source_dir / "2 {new}.parquet",
        [campaign(1, name="third"), campaign(3, name="last")],
        SOURCE_ARROW_SCHEMA,
    )
    merged_df = ingest(
        spark, list_shards(spark, str(source_dir)), str(tmp_path / "merged")
    )
    assert names(merged_df) == {1: "first", 2: "other", 3: "last"}


def test_schema_drift_is_resolved_by_matching_column_names_and_casting(spark, tmp_path):
    drifted_schema = pa.schema(
        {
            "extra": pa.bool_(),
            "launched_at": pa.float64(),
            "goal": pa.int32(),
            "id": pa.string(),
        }
    )
    row = {"id": "2", "goal": 7, "launched_at": 86399.5, "extra": True}
    shards = [
        Shard(
            1,
            write_parquet(
                tmp_path / "1.parquet",
                [campaign(1, goal=NAN, launched_at=2**62)],
                SOURCE_ARROW_SCHEMA,
            ),
        ),
        Shard(2, write_parquet(tmp_path / "2.parquet", [row], drifted_schema)),
    ]
    merged_df = ingest(spark, shards, str(tmp_path / "merged")).select(
        "id", "goal", "launched_date", "country"
    )
    assert sorted(merged_df.collect()) == [
        (1, None, None, "US"),
        (2, 7.0, date(1970, 1, 2), None),
    ]


def test_unreadable_dump_raises_and_preserves_previous_output(spark, tmp_path):
    target_path = str(tmp_path / "merged")
    valid_shard = Shard(
        1, write_parquet(tmp_path / "1.parquet", [campaign()], SOURCE_ARROW_SCHEMA)
    )
    ingest(spark, [valid_shard], target_path)

    # Simulate a corrupt Parquet file.
    (tmp_path / "2.parquet").write_text("this is not Parquet")
    with pytest.raises(Py4JJavaError, match="CANNOT_READ_FILE_FOOTER"):
        ingest(spark, [valid_shard, Shard(2, str(tmp_path / "2.parquet"))], target_path)
    with pytest.raises(FileNotFoundError):
        ingest(spark, [Shard(1, str(tmp_path / "absent.parquet"))], target_path)
    assert TableVersions(spark, target_path).read().count() == 1
