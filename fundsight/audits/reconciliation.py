"""Row count reconciliation between staged campaigns and the stored marts."""

from functools import reduce

from pyspark.sql import DataFrame

from fundsight.functions.bands import is_plausible_duration
from fundsight.functions.columns import explode_records, to_aliased_columns
from fundsight.functions.text import quoted
from fundsight.plans import marts
from fundsight.sources.warehouse import Warehouse

# Counts of the staged rows that each mart filters out, aggregated per country code and name.
# The filters are duplicated on purpose: reusing the marts' code would reproduce their bugs.
_EXCLUDED_COUNT_EXPRS = {
    marts.CATEGORY_MART.name: "0L",
    marts.COUNTRY_MART.name: f"IF(count(*) < {marts.MIN_COUNTRY_CAMPAIGNS}, count(*), 0)",
    marts.DURATION_MART.name: f"count_if({is_plausible_duration()} IS NOT TRUE)",
    marts.GOAL_MART.name: "count_if(goal_usd IS NULL)",
    marts.MONTHLY_MART.name: "count_if(launch_year IS NULL)",
    marts.STAFF_PICK_MART.name: "count_if(is_staff_pick IS NULL)",
}


def reconcile(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Return the staged, counted and excluded row totals for each mart, and whether they reconcile."""
    expected_df = (
        staged_df.groupBy("country_code", "country_name")
        .agg(*to_aliased_columns(campaigns="count(*)", **_EXCLUDED_COUNT_EXPRS))
        .selectExpr(
            explode_records(
                {
                    "mart": quoted(name),
                    "staged_rows": "campaigns",
                    "excluded_rows": name,
                }
                for name in marts.MARTS
            ),
            "0L AS counted_rows",
        )
    )
    actual_dfs = (
        warehouse.read(mart.name).select(
            *to_aliased_columns(
                mart=quoted(mart.name), staged_rows="0L", excluded_rows="0L"
            ),
            *to_aliased_columns(counted_rows=f"coalesce(sum({mart.counted}), 0)"),
        )
        for mart in marts.MARTS.values()
    )
    return (
        reduce(DataFrame.unionByName, actual_dfs, expected_df)
        .groupBy("mart")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"sum({name})"
                    for name in ("staged_rows", "counted_rows", "excluded_rows")
                }
            )
        )
        .selectExpr("*", "counted_rows + excluded_rows = staged_rows AS balanced")
    )
