"""Ingestion: merge the shards of a dump into one dataset with a single row per campaign."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from fundsight.functions.columns import to_aliased_columns
from fundsight.operators.dedup import deduplicate
from fundsight.schemas import RAW_SCHEMA
from fundsight.sources.shards import READING_ORDER, Shard, to_raw_schema, read_shards
from fundsight.sources.versions import TableVersions

log = logging.getLogger(__name__)

# Maximum number of counters that Spark allows in an approx_top_k sketch.
_MAX_COUNTERS = 1_000_000


def merge_dump(dump_df: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the first record in read order regardless of state, and convert to the raw schema."""
    return to_raw_schema(deduplicate(dump_df, ["id"], READING_ORDER))


def ingest(spark: SparkSession, shards: Sequence[Shard], target_path: str) -> DataFrame:
    """Publish the merged shards as the next version of the table at ``target_path`` and return the written rows.

    Earlier versions are retained, so a bad dump can be rolled back. An unreadable dump leaves the table unchanged.
    The shards are scanned once, and row counts for logging are observed during that scan. A shard that is re-read
    after an executor failure is double-counted in the log.
    """
    if not target_path:
        raise ValueError("the folder for the merged rows is required")
    input_obs = Observation()
    output_obs = Observation()
    # With one counter per shard, the sketch's counts are exact.
    num_counters = min(len(shards), _MAX_COUNTERS)
    count_columns = to_aliased_columns(
        rows="count(*)",
        by_shard=f"approx_top_k(shard_no, {num_counters}, {num_counters})",
    )
    dump_df = read_shards(spark, shards).observe(input_obs, *count_columns)
    version_path = TableVersions(spark, target_path).replace(
        merge_dump(dump_df).observe(output_obs, *to_aliased_columns(rows="count(*)"))
    )

    # Spark prunes empty stages from the plan, along with their observed metrics.
    input_metrics = (
        input_obs.get if output_obs.get["rows"] else {"rows": 0, "by_shard": []}
    )
    for shard_no, row_count in sorted(input_metrics["by_shard"]):
        log.info("shard %d has %d rows", shard_no, row_count)
    log.info("read %d rows in total", input_metrics["rows"])
    log.info(
        "kept %d rows after deduplication in %s", output_obs.get["rows"], target_path
    )
    return spark.read.schema(RAW_SCHEMA).parquet(version_path)
