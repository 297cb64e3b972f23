"""Readers for the data directory used by the ``queries`` modules, which holds one Parquet table per name.

- raw_campaigns: the most recently loaded raw table.
- campaign_updates: updates from re-crawling individual campaigns.
- campaign_shards, drifted_shards: an archived dump, one table per schema, each row with shard_no and row_no.
- shard_list: the shard_no and file_name of the shards that make up the dump.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsight.schemas import RAW_SCHEMA, SHARD_LIST_SCHEMA, UPDATE_SCHEMA
from fundsight.sources import files
from fundsight.sources.shards import conform_dump

SHARD_TABLES = ("campaign_shards", "drifted_shards")


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "raw_campaigns"))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(UPDATE_SCHEMA).parquet(
        table_path(data_dir, "campaign_updates")
    )


def read_shard_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SHARD_LIST_SCHEMA).parquet(
        table_path(data_dir, "shard_list")
    )


def read_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived rows of the shards in shard_list, matching the output of ``shards.read_shards``."""
    shard_numbers = [row.shard_no for row in read_shard_list(spark, data_dir).collect()]
    tables = (
        read_table(spark, data_dir, name).withColumn("list_position", F.lit(position))
        for position, name in enumerate(SHARD_TABLES)
    )
    return conform_dump(tables).filter(F.col("shard_no").isin(shard_numbers))
