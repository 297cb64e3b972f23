"""Split raw rows into clean rows that pass all staging checks and quarantined rows with failure reasons."""

from pyspark.sql import DataFrame

from fundsight.functions.bands import MAX_DURATION_DAYS, MIN_DURATION_DAYS
from fundsight.functions.text import concat_matching_names
from fundsight.operators.joins import Lookup
from fundsight.plans.staging import (
    IS_FINISHED,
    IS_STAGED,
    RAW_DURATION_DAYS,
    stage_campaigns,
)
from fundsight.schemas import RAW_COLUMNS
from fundsight.session import run_concurrently
from fundsight.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_campaigns"
CLEAN_TABLE = "clean_campaigns"

# Conditions under which staging drops a row.
_DROP_RULES = {"null_id": "id IS NULL", "not_final": f"{IS_FINISHED} IS NOT TRUE"}

# Row-level data quality checks for staged rows. Each condition matches a violation.
_QUALITY_RULES = {
    "null_category": "category IS NULL",
    "null_country": "country IS NULL",
    f"duration_below_{MIN_DURATION_DAYS}": f"{RAW_DURATION_DAYS} < {MIN_DURATION_DAYS}",
    f"duration_above_{MAX_DURATION_DAYS}": f"{RAW_DURATION_DAYS} > {MAX_DURATION_DAYS}",
}


def split(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the quarantined raw rows, with ``dropped`` and ``reasons`` columns, and the clean staged rows.

    All staged rows with a duplicate id are quarantined, since there is no way to tell which is correct.
    """
    duplicate_id_lookup = Lookup(
        raw_df.filter(IS_STAGED).groupBy("id").count().filter("count > 1"), ["id"]
    )
    failed_checks = concat_matching_names(
        {"repeated_id": "count > 1", **_QUALITY_RULES}
    )
    annotated_df = duplicate_id_lookup.join_to(raw_df, "left").selectExpr(
        *RAW_COLUMNS,
        f"{IS_STAGED} IS NOT TRUE AS dropped",
        f"IF({IS_STAGED}, {failed_checks}, {concat_matching_names(_DROP_RULES)}) AS reasons",
    )
    valid_df = raw_df.filter(
        f"{IS_STAGED} AND ({' OR '.join(_QUALITY_RULES.values())}) IS NOT TRUE"
    )
    return annotated_df.filter("reasons != ''"), stage_campaigns(
        duplicate_id_lookup.join_to(valid_df, "left_anti")
    )


def quarantine(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite the quarantine and clean tables, and return the stored quarantine table."""
    tables = dict(zip((QUARANTINE_TABLE, CLEAN_TABLE), split(raw_df), strict=True))
    return run_concurrently(
        warehouse.spark, lambda name: warehouse.write(name, tables[name]), tables
    )[0]
