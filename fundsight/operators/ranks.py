"""Exact ranks without sorting an entire group in one task.

Rows are first counted per distinct value, then a running total gives the number of rows below each value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.numbers import magnitude_bucket
from fundsight.operators.joins import Lookup
from fundsight.operators.ordered import with_running_totals
from fundsight.session import run_concurrently
from fundsight.sources.scratch import checkpoint_as_parquet


def value_counts(
    df: DataFrame, keys: Sequence[str], value_expr: str, **extra_aggs: str
) -> DataFrame:
    """Return one row per group and non-null value, with columns ``value``, ``n`` and any ``extra_aggs``."""
    non_null_df = df.filter(f"{value_expr} IS NOT NULL")
    return non_null_df.groupBy(*keys, *to_aliased_columns(value=value_expr)).agg(
        *to_aliased_columns(n="count(*)", **extra_aggs)
    )


def with_positions(
    counts_df: DataFrame, keys: Sequence[str], extra_sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_before`` (rows with a lower value) and ``n_total`` (rows in the group) to ``value_counts`` output.

    The same running and group totals are computed for ``extra_sum_cols``.
    """
    return with_running_totals(
        counts_df, keys, ["value"], magnitude_bucket("value"), ["n", *extra_sum_cols]
    )


def with_centred_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each numeric column with its global rank, scaled to lie between -1 and 1 with mean 0.

    Ties get their average rank. Rows with a null in any of the columns must be removed first.
    """
    ranked_df = df.withColumns(
        {column: F.col(column).cast("double") for column in columns}
    )
    unpivoted_df = ranked_df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (column_no, value)"
    )
    positions_df = with_positions(
        value_counts(unpivoted_df, ["column_no"], "value"), ["column_no"]
    )
    ranks_df = checkpoint_as_parquet(
        positions_df.selectExpr(
            "column_no", "value", "(2 * n_before + n) / n_total - 1 AS _rank"
        )
    )

    def build_rank_lookup(column: str) -> Lookup:
        column_ranks_df = ranks_df.filter(f"column_no = {columns.index(column)}")
        return Lookup(
            column_ranks_df.selectExpr(f"value AS {column}", "_rank"), [column]
        )

    for lookup in sorted(
        run_concurrently(df.sparkSession, build_rank_lookup, columns),
        key=lambda lookup: lookup.size,
    ):
        ranked_df = (
            lookup.join_to(ranked_df)
            .withColumn(lookup.keys[0], F.col("_rank"))
            .drop("_rank")
        )
    return ranked_df


def top_values(
    df: DataFrame, keys: Sequence[str], value_col: str, limit: int
) -> DataFrame:
    """Return each group's distinct values whose ``rank`` (1 + rows with a greater value) is at most ``limit``.

    Uses ``row_number`` so Spark can apply the limit before the shuffle even to tied rows, which ``rank`` would keep.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(value_col))
    )
    top_df = df.select(*keys, value_col, row_number.alias("position")).filter(
        f"position <= {limit}"
    )
    return top_df.groupBy(*keys, value_col).agg(
        F.min("position").cast("bigint").alias("rank")
    )
