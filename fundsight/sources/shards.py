"""Read the shards of a crawl dump, handling schema drift between them."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from fundsight.functions.epochs import epoch_to_utc_date
from fundsight.functions.numbers import to_bigint, nan_to_null
from fundsight.schemas import RAW_COLUMNS, SOURCE_SCHEMA
from fundsight.session import run_concurrently
from fundsight.sources import files
from fundsight.sources.literals import literal_table

log = logging.getLogger(__name__)

# Sort key for the rows of a dump. list_position breaks ties between files that share a shard_no.
READING_ORDER = ("shard_no", "row_no", "list_position")

_MAX_ROWS_PER_FILE = 2**40


class Shard(NamedTuple):
    """A Parquet file, or a folder of files sharing one schema, with its sequence number in the read order."""

    number: int
    path: str


def list_shards(
    spark: SparkSession, source_dir: str, manifest_path: str | None = None
) -> list[Shard]:
    """List the shards to read from ``source_dir``.

    ``manifest_path`` points to a Parquet table of shard_no and file_name. Without a manifest, every data entry
    in the folder is a shard, ordered by name.
    """
    if manifest_path is None:
        return [
            Shard(number, entry.path)
            for number, entry in enumerate(
                files.list_data_entries(spark, source_dir), 1
            )
        ]
    manifest_rows = (
        spark.read.parquet(manifest_path).select("shard_no", "file_name").collect()
    )
    return sorted(
        Shard(number, files.join(source_dir, name)) for number, name in manifest_rows
    )


def read_shards(spark: SparkSession, shards: Sequence[Shard]) -> DataFrame:
    """Read the shards into one DataFrame with the source schema plus the ``READING_ORDER`` columns."""
    return conform_dump(read_shards_by_schema(spark, shards).values())


def read_shards_by_schema(
    spark: SparkSession, shards: Sequence[Shard]
) -> dict[str, DataFrame]:
    """Return one DataFrame per schema, with the ``READING_ORDER`` columns, keyed by a representative shard path.

    Missing shards are skipped with a warning. Raises if a shard is unreadable or if none exist.
    Shards that share a schema are read in one scan, so the plan stays small regardless of the shard count.
    """
    existing_shards = []
    for shard, exists in zip(shards, _check_shards_exist(spark, shards), strict=True):
        if exists:
            existing_shards.append(shard)
        else:
            log.warning(
                "shard %d is missing and is skipped: %s", shard.number, shard.path
            )
    if not existing_shards:
        raise FileNotFoundError(f"none of the {len(shards)} listed shards exists")

    reader = spark.read.option("ignoreCorruptFiles", "false").option(
        "ignoreMissingFiles", "false"
    )
    shard_dfs = run_concurrently(
        spark,
        lambda shard: reader.parquet(files.glob_escaped(shard.path)),
        existing_shards,
    )
    paths_by_schema = defaultdict(set)
    files_by_schema = defaultdict(list)
    for position, (shard, df) in enumerate(
        zip(existing_shards, shard_dfs, strict=True)
    ):
        paths_by_schema[df.schema].add(shard.path)
        for file_no, uri in enumerate(sorted(df.inputFiles())):
            files_by_schema[df.schema].append(
                (uri.replace(":///", ":/", 1), shard.number, position, file_no)
            )

    return {
        min(paths): _place(
            reader.schema(schema).parquet(*map(files.glob_escaped, paths)),
            files_by_schema[schema],
        )
        for schema, paths in paths_by_schema.items()
    }


def conform_dump(dfs: Iterable[DataFrame]) -> DataFrame:
    """Conform each DataFrame to the source schema and union them, keeping the ``READING_ORDER`` columns."""
    return reduce(
        DataFrame.unionByName,
        (conform_to_source_schema(df, *READING_ORDER) for df in dfs),
    )


def conform_to_source_schema(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast the source columns to their declared types and append ``extra_columns`` (names or SQL expressions).

    Columns are matched by name: missing ones become null and unexpected ones are dropped. Strings are unchanged.
    NaN becomes null, because Spark treats it as greater than any other number.
    """
    actual_types = dict(df.dtypes)
    exprs = (
        f"{_conform_column(field, actual_types.get(field.name))} AS {field.name}"
        for field in SOURCE_SCHEMA
    )
    return df.selectExpr(*exprs, *extra_columns)


def to_raw_schema(conformed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project conformed rows to the raw schema, which adds the UTC launch date."""
    launched_date = f"{epoch_to_utc_date('launched_at')} AS launched_date"
    return conformed_df.selectExpr(
        *(launched_date if name == "launched_date" else name for name in RAW_COLUMNS),
        *extra_columns,
    )


def _check_shards_exist(spark: SparkSession, shards: Sequence[Shard]) -> list[bool]:
    """Return whether each shard exists, listing each parent folder only once."""
    split_paths = [shard.path.rstrip("/").rpartition("/") for shard in shards]
    folders = {folder + slash for folder, slash, _ in split_paths}
    names = {
        folder: {entry.name for entry in files.matching(spark, folder or ".", "*")}
        for folder in folders
    }
    return [name in names[folder + slash] for folder, slash, name in split_paths]


def _conform_column(field: StructField, actual_type: str | None) -> str:
    target_type = field.dataType.simpleString()
    if actual_type is None:
        return f"CAST(NULL AS {target_type})"
    is_floating = actual_type in ("float", "double")
    if target_type == "bigint" and (is_floating or actual_type.startswith("decimal")):
        return to_bigint(field.name)
    expr = (
        field.name
        if actual_type == target_type
        else f"try_cast({field.name} AS {target_type})"
    )
    return nan_to_null(expr) if target_type == "double" else expr


def _place(df: DataFrame, file_positions: list[tuple[str, int, int, int]]) -> DataFrame:
    """Select the source columns of a file scan and add ``READING_ORDER``. row_no defaults to the position on disk.

    The file listing is safe to broadcast, because every scan already has to hold it in memory.
    """
    listing_df = literal_table(
        df.sparkSession,
        file_positions,
        "_file string, shard_no bigint, list_position int, _file_no bigint",
    )
    row_no = (
        "bigint(row_no)"
        if "row_no" in df.columns
        else f"_file_no * {_MAX_ROWS_PER_FILE} + _row_index"
    )
    indexed_df = df.drop("shard_no").selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row_index"
    )
    return indexed_df.join(F.broadcast(listing_df), "_file", "left").selectExpr(
        *(name for name in SOURCE_SCHEMA.names if name in df.columns),
        "coalesce(shard_no, raise_error('no listed shard holds the file ' || _file)) AS shard_no",
        f"{row_no} AS row_no",
        "list_position",
    )
