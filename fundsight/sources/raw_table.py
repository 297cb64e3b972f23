"""The raw table: Parquet partitioned by launch month and clustered by category and country."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fundsight.functions.columns import to_aliased_columns
from fundsight.operators.joins import Lookup
from fundsight.schemas import RAW_COLUMNS, RAW_SCHEMA
from fundsight.sources import files
from fundsight.sources.versions import WRITE_ID, TableVersions

MONTH_COLUMN = "launched_month"
CLUSTER_COLUMNS = ("category", "country")
STORED_SCHEMA = StructType([*RAW_SCHEMA, StructField(MONTH_COLUMN, DateType())])

# Upserted rows record the crawl they came from; batch-loaded rows have neither column.
VERSION_FIELDS = (
    StructField("last_crawled_at", TimestampType()),
    StructField("last_update_id", LongType()),
)

# A month is represented by its first day; None is the partition for rows with a null launch date.
Month = date | None

# Target row count per file (on the order of 100 MB). Larger months are split into multiple files.
ROWS_PER_FILE = 2_000_000

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class RawTable:
    """A versioned raw table stored at a path. Concurrent writers are not supported.

    Each write stores its month partitions in a new directory and publishes them together with the unchanged ones.
    Rows are therefore written once, in their final layout, and every change is atomic for readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("the raw table's path is required")
        self.spark = spark
        self.path = path
        self.versions = TableVersions(spark, path)

    def create_if_missing(self) -> "RawTable":
        """Publish an empty table if no version exists. Reading an unpublished table raises an error."""
        if not self.versions.latest():
            self.versions.publish([])
        return self

    def folders(self) -> list[str]:
        """Return the current partition directories, relative to the table path. There is one per write and month."""
        return self.versions.note()["folders"]

    def read(self, *, with_versions: bool = False) -> DataFrame:
        """Read all rows with launched_month, adding the last-crawl columns if ``with_versions`` is set."""
        return self._read(self.folders(), VERSION_FIELDS if with_versions else ())

    def rows(self) -> DataFrame:
        """Read all rows, selecting only the raw schema columns."""
        return self.read().select(*RAW_COLUMNS)

    def launched_between(self, first_day: date, last_day: date) -> DataFrame:
        """Read the rows launched in an inclusive date range. Other months are pruned before file listing."""
        first_month = first_day.replace(day=1)
        overlapping = [
            name
            for name in self.folders()
            if (month := month_of(name)) and first_month <= month <= last_day
        ]
        return (
            self._read(overlapping)
            .filter(F.col("launched_date").between(first_day, last_day))
            .drop(MONTH_COLUMN)
        )

    def lookup(self, category: str, country: str) -> DataFrame:
        """Read the rows for a raw category and country. Clustering enables data skipping via Parquet statistics."""
        predicate = (F.col("category") == category) & (F.col("country") == country)
        return self.read().filter(predicate).select(*RAW_COLUMNS)

    def data_files(self) -> DataFrame:
        """Return the path, length and launched_month of each data file without opening it."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        month = F.regexp_extract("path", f"{MONTH_COLUMN}=([^/]*)/[^/]*$", 1).try_cast(
            "date"
        )
        return reader.load(self.versions.paths(self.folders())).select(
            "path", "length", month.alias(MONTH_COLUMN)
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return self.publish(_repartition_by_month(rows), [])

    def append(self, rows: DataFrame) -> int:
        """Append rows without rewriting existing files and return the number of rows written.

        New files overlap existing key ranges anyway, so they are split by size, which evaluates the input only once.
        """
        return self.publish(
            with_month(rows).hint("rebalance", MONTH_COLUMN), self.folders()
        )

    def replace_months(
        self,
        rows: DataFrame,
        months: Collection[Month],
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the given month partitions with ``rows``, which may be derived from this table.

        ``retained_df`` holds additional rows that still have their original file layout and need no reclustering.
        """
        output_df = (
            _repartition_by_month(rows)
            if retained_df is None
            else retained_df.unionByName(_repartition_by_month(rows))
        )
        replaced_months = set(months)
        self.publish(
            output_df,
            [
                folder
                for folder in self.folders()
                if month_of(folder) not in replaced_months
            ],
        )

    def publish(
        self, partitioned_df: DataFrame, retained_folders: Sequence[str]
    ) -> int:
        """Write ``partitioned_df``, publish it with ``retained_folders`` and return the number of rows written.

        The input must include launched_month and is not repartitioned.
        """
        observation = Observation()
        metrics = to_aliased_columns(
            rows="count(*)",
            months=f"collect_set(coalesce(string({MONTH_COLUMN}), '{NULL_PARTITION}'))",
        )
        sorted_df = partitioned_df.observe(observation, *metrics).sortWithinPartitions(
            MONTH_COLUMN, *CLUSTER_COLUMNS
        )
        with self.versions.new_folder() as (folder, path):
            files.write_parquet(sorted_df, path, [MONTH_COLUMN])
        self.versions.publish(
            [
                *retained_folders,
                *(
                    f"{folder}/{MONTH_COLUMN}={month}"
                    for month in observation.get["months"]
                ),
            ]
        )
        return observation.get["rows"]

    def _read(
        self, folders: Sequence[str], extra_fields: Sequence[StructField] = ()
    ) -> DataFrame:
        schema = StructType(
            [
                *RAW_SCHEMA,
                *extra_fields,
                StructField(WRITE_ID, StringType()),
                STORED_SCHEMA[MONTH_COLUMN],
            ]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self.versions.paths(folders)).drop(WRITE_ID)


def month_of(folder: str) -> Month:
    partition_value = folder.rpartition("=")[2]
    return (
        None
        if partition_value == NULL_PARTITION
        else date.fromisoformat(partition_value)
    )


def in_months(months: Collection[Month]) -> Column:
    """Build a predicate on launched_month that enables partition pruning."""
    predicate = F.col(MONTH_COLUMN).isin(
        [month for month in months if month is not None]
    )
    return predicate | F.col(MONTH_COLUMN).isNull() if None in months else predicate


def with_month(rows: DataFrame) -> DataFrame:
    """Add the partition column, derived from the stored launched_date rather than launched_at."""
    return rows.withColumn(MONTH_COLUMN, F.trunc("launched_date", "month"))


def _repartition_by_month(rows: DataFrame) -> DataFrame:
    """Repartition by month, splitting large months into slices that each cover a narrow range of clustering keys.

    Slice boundaries come from cumulative row counts, which scan only the key columns. A cluster that spans several
    slices is salted by id and input partition, so that even a single skewed cluster of identical rows is split.
    """
    with_month_df = with_month(rows)
    keys = [MONTH_COLUMN, *CLUSTER_COLUMNS]
    month_window = Window.partitionBy(MONTH_COLUMN)
    cumulative_count = F.sum("_rows").over(month_window.orderBy(*CLUSTER_COLUMNS))
    cluster_counts_df = (
        with_month_df.groupBy(*keys)
        .agg(*to_aliased_columns(_rows="count(*)"))
        .withColumn("_end", cumulative_count)
    )
    overflow_clusters = Lookup(
        cluster_counts_df.filter(F.col("_end") > ROWS_PER_FILE), keys
    )
    if not overflow_clusters.count:
        return with_month_df.repartition(MONTH_COLUMN)
    offset_expr = (
        "coalesce(_end - 1 - pmod(xxhash64(id, spark_partition_id()), _rows), 0)"
    )
    sliced_df = overflow_clusters.join_to(with_month_df, "left").selectExpr(
        "*", f"{offset_expr} div {ROWS_PER_FILE} AS _slice"
    )
    return sliced_df.repartition(MONTH_COLUMN, "_slice").select(*with_month_df.columns)
