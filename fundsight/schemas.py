"""Input schemas and DataFrame schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw table. Every column is nullable; launched_at, deadline and created_at are epoch seconds.
RAW_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("blurb", StringType()),
        StructField("category", StringType()),
        StructField("country", StringType()),
        StructField("country_displayable_name", StringType()),
        StructField("state", LongType()),
        StructField("goal", DoubleType()),
        StructField("pledged", DoubleType()),
        StructField("usd_pledged", DoubleType()),
        StructField("converted_pledged_amount", LongType()),
        StructField("currency", StringType()),
        StructField("backers_count", LongType()),
        StructField("launched_at", LongType()),
        StructField("launched_date", DateType()),
        StructField("deadline", LongType()),
        StructField("created_at", LongType()),
        StructField("staff_pick", BooleanType()),
        StructField("spotlight", BooleanType()),
        StructField("fx_rate", DoubleType()),
        StructField("static_usd_rate", DoubleType()),
        StructField("ratio", DoubleType()),
        StructField("language", StringType()),
        StructField("slug", StringType()),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

# Crawler output: the raw columns except launched_date, which is derived during ingestion.
SOURCE_SCHEMA = StructType(
    [field for field in RAW_SCHEMA if field.name != "launched_date"]
)

# A dump row, with its source shard and its position within that shard.
SHARD_SCHEMA = StructType(
    [
        *SOURCE_SCHEMA,
        StructField("shard_no", LongType()),
        StructField("row_no", LongType()),
    ]
)

# The shards that make up a dump, in read order.
SHARD_LIST_SCHEMA = StructType(
    [StructField("shard_no", LongType()), StructField("file_name", StringType())]
)

# An update from re-crawling one campaign. Redelivered updates are exact duplicates, including update_id.
UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("crawled_at", TimestampType()),
        StructField("arrived_at", TimestampType()),
        *SOURCE_SCHEMA,
    ]
)

# Codes used in the state column.
FAILED, SUCCESSFUL, LIVE = 0, 1, 2


class SchemaError(ValueError):
    """Raised when a DataFrame has a missing column, a type mismatch or an unexpected column."""


def require_types(
    df: DataFrame, expected_types: Mapping[str, str], dataset_name: str
) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type. Reads no data."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {type_name} but is {actual_types.get(name, 'absent')}"
        for name, type_name in expected_types.items()
        if actual_types.get(name) != type_name
    ]
    if mismatches:
        raise SchemaError(
            f"{dataset_name} does not fit its schema: {'; '.join(mismatches)}"
        )


def require_schema(df: DataFrame, schema: StructType, dataset_name: str) -> None:
    """Raise ``SchemaError`` unless the column names and types match the schema exactly, ignoring order."""
    require_types(
        df,
        {field.name: field.dataType.simpleString() for field in schema},
        dataset_name,
    )
    extra_columns = [name for name in df.columns if name not in schema.names]
    if extra_columns:
        raise SchemaError(
            f"{dataset_name} has undeclared columns: {', '.join(extra_columns)}"
        )
