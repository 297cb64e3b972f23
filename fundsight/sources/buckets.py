"""Read and write bucketed Parquet directories, so that joins on the bucket key shuffle only the other side.

Spark keeps bucketing metadata only in the catalog, so each call creates a temporary external table and then drops it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundsight.functions.text import quoted
from fundsight.sources import files


def write(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new directory with one file per bucket."""
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = (
            df.repartition(num_buckets, key)
            .write.format("parquet")
            .bucketBy(num_buckets, key)
        )
        writer.saveAsTable(table_name, path=files.qualify_path(df.sparkSession, path))


def read(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    with _temporary_table_name(spark) as table_name:
        layout_ddl = f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {quoted(files.qualify_path(spark, path))}"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {layout_ddl}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"fundsight_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
