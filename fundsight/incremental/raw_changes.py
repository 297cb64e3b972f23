"""Incremental writes to the raw table. Each job is atomic and idempotent."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.epochs import epoch_to_utc_date
from fundsight.operators.dedup import deduplicate, deduplicate_unseen, get_latest_crawls
from fundsight.operators.joins import Lookup
from fundsight.sources.literals import literal_table
from fundsight.sources.raw_table import (
    MONTH_COLUMN,
    Month,
    RawTable,
    in_months,
    with_month,
)
from fundsight.sources.scratch import temporary_tables
from fundsight.sources.shards import (
    READING_ORDER,
    to_raw_schema,
    conform_to_source_schema,
)

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 32 * 1024 * 1024
MAX_SMALL_FILES = 4

_VERSION = "struct(last_crawled_at, last_update_id)"
_COMPACTION_SCHEMA = f"{MONTH_COLUMN} date, small_files_before bigint, small_files_after bigint, compacted boolean"


class AppendResult(NamedTuple):
    """Counts of a dump's campaigns that were added, or skipped because they already existed or had a null id."""

    added: int
    skipped: int


def upsert(table: RawTable, updates: DataFrame) -> None:
    """Upsert each campaign's latest crawl, replacing all its existing rows. Only affected months are rewritten.

    Merged rows store their crawl version, so duplicate or stale crawls are ignored, even in later calls.
    """
    existing_df = table.read(with_versions=True)
    existing_versions = (
        Lookup.of_keys(updates.filter("id IS NOT NULL"), "id")
        .join_to(existing_df, "left_semi")
        .groupBy("id")
        .agg(
            *to_aliased_columns(
                held_version=f"max({_VERSION})",
                held_months=f"collect_set(struct({MONTH_COLUMN}))",
            )
        )
    )
    latest_crawls = conform_to_source_schema(
        get_latest_crawls(updates), "crawled_at", "update_id"
    )
    with temporary_tables(table.spark) as materialize:
        upserts = materialize(
            with_month(
                to_raw_schema(
                    latest_crawls,
                    "crawled_at AS last_crawled_at",
                    "update_id AS last_update_id",
                )
            )
            .join(existing_versions, "id", "left")
            .filter(f"held_version IS NULL OR {_VERSION} > held_version")
        )
        months_df = upserts.selectExpr(
            f"inline(array_append(coalesce(held_months, array()), struct({MONTH_COLUMN})))"
        )
        months = [month for (month,) in months_df.distinct().collect()]
        if not months:
            log.info("no crawl is newer than what %s holds", table.path)
            return
        upsert_ids = Lookup(upserts.select("id"), ["id"])
        table.replace_months(
            upserts.select(*existing_df.columns),
            months,
            _exclude_ids(existing_df.filter(in_months(months)), upsert_ids),
        )
    log.info(
        "merged %d campaigns into %d months of %s",
        upsert_ids.count,
        len(months),
        table.path,
    )


def append_new(
    table: RawTable, dump: DataFrame, *, keep_null_id: bool = False
) -> AppendResult:
    """Append the first occurrence of each campaign not already in the table. Existing rows are not rewritten.

    With ``keep_null_id``, rows with a null id are treated as a single campaign, as in a full ingestion.
    """
    dump_ids = Lookup.of_keys(dump, "id")
    existing_df = dump_ids.join_to(table.read(), "left_semi")
    incoming_df = dump if keep_null_id else dump.filter("id IS NOT NULL")
    added = table.append(
        to_raw_schema(
            deduplicate_unseen(incoming_df, ["id"], READING_ORDER, existing_df)
        )
    )
    log.info(
        "added %d rows to %s and skipped %d", added, table.path, dump_ids.count - added
    )
    return AppendResult(added, dump_ids.count - added)


def backfill(
    table: RawTable, dump: DataFrame, first_month: date, last_month: date
) -> None:
    """Overwrite an inclusive range of launch months with deduplicated rows from the dump.

    A row outside the range may still be its campaign's first occurrence, so it is included in deduplication.
    Only its id and ordering columns are selected, which avoids reading and shuffling the rest.
    """
    months = _months_between(first_month, last_month)
    if not months:
        raise ValueError(f"the range from {first_month} to {last_month} holds no month")
    in_range = (
        F.expr(f"trunc({epoch_to_utc_date('launched_at')}, 'month')")
        .between(months[0], months[-1])
        .eqNullSafe(True)
    )
    in_range_df = dump.filter(in_range).withColumn("_is_wanted", F.lit(True))
    out_of_range_df = dump.filter(~in_range).select("id", *READING_ORDER)
    deduped_df = deduplicate(
        in_range_df.unionByName(out_of_range_df, allowMissingColumns=True),
        ["id"],
        READING_ORDER,
    )
    table.replace_months(to_raw_schema(deduped_df.filter("_is_wanted")), months)
    log.info("replaced %d months of %s", len(months), table.path)


def count_small_files(
    table: RawTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> dict[Month, int]:
    """Count the small files in each month partition."""
    return dict(
        table.data_files()
        .groupBy(MONTH_COLUMN)
        .agg(F.count_if(F.col("length") < small_file_bytes))
        .collect()
    )


def compact(
    table: RawTable,
    max_small_files: int = MAX_SMALL_FILES,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Compact and recluster months with more than ``max_small_files`` small files, without changing any rows.

    Returns one row per month with its small-file counts before and after, and whether it was compacted.
    """
    counts_before = counts_after = count_small_files(table, small_file_bytes)
    months = {
        month for month, count in counts_before.items() if count > max_small_files
    }
    if months:
        table.replace_months(
            table.read(with_versions=True).filter(in_months(months)), months
        )
        counts_after = count_small_files(table, small_file_bytes)
    log.info("compacted %d months of %s", len(months), table.path)
    report_rows = (
        (month, count, counts_after[month], month in months)
        for month, count in counts_before.items()
    )
    return literal_table(table.spark, report_rows, _COMPACTION_SCHEMA)


def _exclude_ids(existing_df: DataFrame, ids: Lookup) -> DataFrame:
    """Remove rows with the given ids, keeping rows from the same file in the same partition.

    A shuffle join would lose that clustering. Large id sets are instead mapped to their files by scanning only the
    id column, then co-partitioned with each file's rows as tombstones. This also limits skew: a task receives at
    most a few files' worth of rows for a hot id.
    """
    if ids.is_small:
        return ids.join_to(existing_df, "left_anti")
    with_file_hash = existing_df.withColumn("_file", F.xxhash64("_metadata.file_path"))
    tombstones = ids.join_to(
        with_file_hash.select("id", "_file"), "left_semi"
    ).withColumn("_is_removal", F.lit(True))
    return (
        with_file_hash.unionByName(tombstones, allowMissingColumns=True)
        .repartition("_file")
        .withColumn(
            "_removals", F.count("_is_removal").over(Window.partitionBy("id", "_file"))
        )
        .filter("_removals = 0")
        .select(*existing_df.columns)
    )


def _months_between(first_month: date, last_month: date) -> list[date]:
    start, end = (day.year * 12 + day.month - 1 for day in (first_month, last_month))
    return [
        date(month_index // 12, month_index % 12 + 1, 1)
        for month_index in range(start, end + 1)
    ]
