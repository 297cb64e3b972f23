"""Audits of a crawled dump for issues masked by permissive ingestion and keep-first deduplication."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from fundsight.functions.columns import explode_records, to_aliased_columns
from fundsight.functions.numbers import nan_to_null
from fundsight.functions.text import quoted
from fundsight.plans.staging import IS_FINISHED
from fundsight.schemas import SOURCE_SCHEMA
from fundsight.sources.scratch import checkpoint_with_metrics

log = logging.getLogger(__name__)

# Two records for the same campaign conflict if they differ in any of these columns.
VERSION_COLUMNS = ("state", "goal", "pledged", "backers_count")


def build_shard_report(dump_df: DataFrame, shard_list_df: DataFrame) -> DataFrame:
    """Count the rows read and kept for each listed shard, and log a warning for each missing shard.

    Deduplication keeps each id's row from its lowest-numbered shard, so the audit only reads id and shard_no.
    """
    read_counts_df = dump_df.groupBy("shard_no").agg(
        *to_aliased_columns(rows_read="count(*)", null_id_rows="count_if(id IS NULL)")
    )
    first_shards_df = dump_df.groupBy("id").agg(
        *to_aliased_columns(shard_no="min(shard_no)")
    )
    kept_counts_df = first_shards_df.groupBy("shard_no").agg(
        *to_aliased_columns(rows_kept="count(*)")
    )
    report_df, metrics = checkpoint_with_metrics(
        shard_list_df.join(read_counts_df, "shard_no", "left")
        .join(kept_counts_df, "shard_no", "left")
        .selectExpr(
            "shard_no",
            "file_name",
            "IF(rows_read IS NULL, 'missing', 'read') AS status",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("rows_read", "null_id_rows", "rows_kept")
            ),
        ),
        missing="collect_set(IF(status = 'missing', 'shard ' || shard_no || ' is missing: ' || file_name, NULL))",
    )
    for message in sorted(metrics["missing"]):
        log.warning(message)
    return report_df


def audit_column_coverage(shard_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the schema status (absent, retyped or ok) and null count per table, shard and source column."""
    return reduce(
        DataFrame.unionByName,
        (_compute_table_coverage(name, df) for name, df in shard_tables.items()),
    )


def audit_duplicates(dump_df: DataFrame) -> DataFrame:
    """Report record counts, conflicting versions and lost outcomes for each duplicate id in a conformed dump.

    An outcome is lost if the first record is unfinished and a later one is finished, so it never reaches staging.
    Counts use two-stage aggregation to spread heavily skewed ids across tasks.
    """
    non_null_id_df = dump_df.filter("id IS NOT NULL")
    per_shard_df = non_null_id_df.groupBy("id", "shard_no").agg(
        *to_aliased_columns(
            copies="count(*)",
            first_state="min_by(state, row_no)",
            last_state="max_by(state, row_no)",
            finished=f"bool_or({IS_FINISHED})",
        )
    )
    per_id_df = per_shard_df.groupBy("id").agg(
        *to_aliased_columns(
            copies="sum(copies)",
            shards="count(*)",
            state="min_by(first_state, shard_no)",
            last_state="max_by(last_state, shard_no)",
            finished="bool_or(finished)",
        )
    )
    version_counts_df = (
        non_null_id_df.select("id", *VERSION_COLUMNS)
        .distinct()
        .groupBy("id")
        .agg(*to_aliased_columns(versions="count(*)"))
    )
    return (
        per_id_df.filter("copies > 1")
        .join(version_counts_df, "id")
        .selectExpr(
            "id",
            "copies",
            "shards",
            "versions",
            "state AS first_state",
            "last_state",
            f"finished IS TRUE AND {IS_FINISHED} IS NOT TRUE AS outcome_lost",
        )
    )


def _compute_table_coverage(table_name: str, df: DataFrame) -> DataFrame:
    actual_types = dict(df.dtypes)

    def count_non_null(name: str) -> str:
        if name not in actual_types:
            return "0"
        return f"count({nan_to_null(name) if actual_types[name] in ('float', 'double') else name})"

    def build_coverage_record(field: StructField) -> dict[str, str]:
        status_by_type = {None: "absent", field.dataType.simpleString(): "ok"}
        return {
            "column_name": quoted(field.name),
            "status": quoted(
                status_by_type.get(actual_types.get(field.name), "retyped")
            ),
            "row_count": "shard_rows",
            "null_rows": f"shard_rows - filled_{field.name}",
        }

    count_exprs = {
        f"filled_{name}": count_non_null(name) for name in SOURCE_SCHEMA.names
    }
    per_shard_df = df.groupBy("shard_no").agg(
        *to_aliased_columns(shard_rows="count(*)", **count_exprs)
    )
    return per_shard_df.selectExpr(
        f"{quoted(table_name)} AS source_table",
        "shard_no",
        explode_records(map(build_coverage_record, SOURCE_SCHEMA)),
    )
