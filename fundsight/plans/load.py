"""Loading: overwrite the raw table with the merged rows and verify the result."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fundsight.functions.columns import to_aliased_columns
from fundsight.schemas import RAW_COLUMNS, RAW_SCHEMA, require_schema
from fundsight.sources.dataset import table_path
from fundsight.sources.raw_table import MONTH_COLUMN, RawTable, month_of
from fundsight.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Hosted warehouses reject tables with more partitions. Here, exceeding the limit suggests invalid dates.
PARTITION_LIMIT = 4000


def load(spark: SparkSession, source_path: str, target_path: str) -> RawTable:
    """Overwrite the raw table at ``target_path`` with the unmodified Parquet rows from ``source_path``.

    Input that does not exactly match the raw schema is rejected before the table is modified.
    """
    if not source_path:
        raise ValueError("the path of the merged rows is required")
    table = RawTable(spark, target_path)
    load_rows(table, spark.read.parquet(source_path), source_path)
    return table


def load_rows(table: RawTable, merged_df: DataFrame, source_name: str) -> None:
    """Validate the schema of ``merged_df`` and overwrite the table. ``source_name`` labels the input in errors."""
    require_schema(merged_df, RAW_SCHEMA, source_name)
    log.info(
        "loaded %d rows into %s",
        table.replace(merged_df.select(*RAW_COLUMNS)),
        table.path,
    )


def load_scratch_copy(spark: SparkSession, data_dir: str) -> RawTable:
    """Load the raw rows from ``data_dir`` into a new table in the cluster's shared scratch directory."""
    return load(
        spark,
        table_path(data_dir, "raw_campaigns"),
        new_scratch_path(spark, "raw_table"),
    )


def get_partition_stats(table: RawTable, limit: int = PARTITION_LIMIT) -> DataFrame:
    """Return each month's row count, date range and distinct clustering key count. Warn above ``limit`` partitions."""
    num_partitions = len(set(map(month_of, table.folders())))
    if num_partitions > limit:
        log.warning(
            "%s has %d partitions, more than %d", table.path, num_partitions, limit
        )
    return (
        table.read()
        .groupBy(MONTH_COLUMN)
        .agg(
            *to_aliased_columns(
                row_count="count(*)",
                first_date="min(launched_date)",
                last_date="max(launched_date)",
                cluster_keys="count(DISTINCT struct(category, country))",
            )
        )
    )
