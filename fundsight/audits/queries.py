"""Audit queries over a data directory. Any output tables are written to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundsight.audits import dumps, staged
from fundsight.audits.freshness import audit_overdue_outcomes
from fundsight.audits.profile import profile_columns
from fundsight.audits.quarantine import quarantine
from fundsight.audits.reconciliation import reconcile
from fundsight.plans.marts import publish_marts
from fundsight.plans.staging import read_staged
from fundsight.sources.dataset import (
    SHARD_TABLES,
    read_dump,
    read_raw,
    read_shard_list,
    read_table,
)
from fundsight.sources.shards import conform_to_source_schema
from fundsight.sources.warehouse import Warehouse


def ingest_shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed shard was found, with its row counts before and after deduplication."""
    return dumps.build_shard_report(
        read_dump(spark, data_dir), read_shard_list(spark, data_dir)
    )


def ingest_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing source columns, type mismatches and null counts for each shard."""
    return dumps.audit_column_coverage(
        {name: read_table(spark, data_dir, name) for name in SHARD_TABLES}
    )


def ingest_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicting records and outcomes discarded by keep-first deduplication."""
    return dumps.audit_duplicates(
        conform_to_source_schema(
            read_table(spark, data_dir, "campaign_shards"), "shard_no", "row_no"
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, exact distinct count, numeric range and max string length."""
    return profile_columns(read_raw(spark, data_dir))


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row that staging drops or that fails a staging check, with the reasons."""
    quarantined_df = quarantine(Warehouse.scratch(spark), read_raw(spark, data_dir))
    return quarantined_df.select(
        "id", "state", "category", "country", "dropped", "reasons"
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored mart counts every staged campaign not excluded by its filter."""
    warehouse = Warehouse.scratch(spark)
    staged_df = read_staged(spark, data_dir)
    publish_marts(warehouse, staged_df)
    return reconcile(warehouse, staged_df)


def fx_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much dividing by the exchange rate distorts goals in each currency."""
    return staged.fx_conversion(read_staged(spark, data_dir))


def outcome_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaigns with inconsistent outcomes, amounts, backer counts or dates per launch year."""
    return staged.outcome_consistency(read_staged(spark, data_dir))


def key_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a category or country across multiple mart rows."""
    return staged.key_spellings(read_staged(spark, data_dir))


def overdue_outcome_audit(
    spark: SparkSession, data_dir: str, today: date = date(2023, 1, 1)
) -> DataFrame:
    """Count campaigns still marked live past their deadline and compute success rate bounds per launch month."""
    return audit_overdue_outcomes(read_raw(spark, data_dir), today)
