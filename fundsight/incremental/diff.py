"""Preview the changes that a full refresh would make to the raw table."""

from pyspark.sql import DataFrame

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.text import concat_matching_names
from fundsight.sources.shards import READING_ORDER, conform_to_source_schema

DIFF_TABLE = "refresh_diff"
COMPARED_COLUMNS = (
    "state",
    "goal",
    "pledged",
    "backers_count",
    "staff_pick",
    "category",
    "country",
)


def diff(raw: DataFrame, dump: DataFrame) -> DataFrame:
    """Return one row per id that replacing the raw table with the dump would add, remove or change.

    A column is changed if any raw row for the id differs from the id's first occurrence in the dump. Aggregating
    the union of both sides avoids a join and lets skewed ids be partially aggregated before the shuffle.
    """
    compared_sql = ", ".join(COMPARED_COLUMNS)
    old_df = conform_to_source_schema(raw).selectExpr("id", *COMPARED_COLUMNS)
    new_df = dump.selectExpr(
        "id", f"struct({', '.join(READING_ORDER)}, {compared_sql}) AS sighting"
    )
    old_aggs = {
        f"{agg_func}_{name}": f"{agg_func}({name})"
        for name in COMPARED_COLUMNS
        for agg_func in ("min", "max", "count")
    }
    is_unchanged = (
        "new.{0} <=> min_{0} AND new.{0} <=> max_{0} AND count_{0} IN (0, old_rows)"
    )
    changed_columns = concat_matching_names(
        {name: f"NOT ({is_unchanged.format(name)})" for name in COMPARED_COLUMNS}
    )
    change_type = "CASE WHEN old_rows = 0 THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *to_aliased_columns(
                old_rows="count_if(sighting IS NULL)", new="min(sighting)", **old_aggs
            )
        )
        .select(
            "id",
            *to_aliased_columns(
                change=change_type,
                changed_columns=f"IF({change_type} = 'changed', {changed_columns}, NULL)",
            ),
            "old_rows",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
