"""Exact order statistics in two scans, without shuffling the input rows.

Spark's ``percentile`` holds all values of a group in one task's memory. Here the first scan builds a fine-grained
histogram to locate the bucket containing each target position, and the second counts values in only those buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.numbers import magnitude_bucket
from fundsight.operators.joins import Lookup
from fundsight.sources.scratch import checkpoint


def compute_value_spans(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Split each group's non-null values into ascending spans; a span at a target position has one distinct value.

    Each span has ``low`` and ``high`` bounds, row counts for itself (``n``), lower spans (``n_before``) and its group
    (``n_total``), and any SQL ``extra_aggs``. ``positions`` are zero-based SQL expressions over ``n_total``.
    """
    bucketed_df = df.filter(f"{value_col} IS NOT NULL").withColumn(
        "_bucket", F.expr(magnitude_bucket(value_col))
    )
    agg_columns = to_aliased_columns(
        low=f"min({value_col})", high=f"max({value_col})", n="count(*)", **extra_aggs
    )
    group_window = Window.partitionBy(*keys)
    histogram_df = checkpoint(
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(*agg_columns)
        .withColumn(
            "n_before", F.sum("n").over(group_window.orderBy("_bucket")) - F.col("n")
        )
        .withColumn("n_total", F.sum("n").over(group_window))
    )
    needs_split = f"low < high AND ({' OR '.join(map(_contains_position, positions))})"
    target_buckets_df = histogram_df.filter(needs_split).select(
        *keys, "_bucket", "n_before", "n_total"
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("low")
    value_counts_df = (
        Lookup(target_buckets_df, [*keys, "_bucket"])
        .join_to(bucketed_df)
        .groupBy(*target_buckets_df.columns, value_col)
        .agg(*agg_columns)
        .withColumn(
            "n_before", F.col("n_before") + F.sum("n").over(bucket_window) - F.col("n")
        )
    )
    return (
        histogram_df.filter(f"NOT ({needs_split})")
        .unionByName(value_counts_df.drop(value_col))
        .drop("_bucket")
    )


def value_at(position: str) -> str:
    """Return a SQL aggregate over spans for the value at ``position``, which must be one of their target positions."""
    return f"max(CASE WHEN {_contains_position(position)} THEN low END)"


def quantile_positions(probability: float) -> list[str]:
    """Return SQL expressions for the two positions that bound a quantile."""
    return [f"{round_func}({_place(probability)})" for round_func in ("floor", "ceil")]


def quantile(probability: float) -> str:
    """Return a SQL aggregate over spans for an exact quantile, linearly interpolated between ``quantile_positions``."""
    lower, upper = map(value_at, quantile_positions(probability))
    return f"({lower} + max({_place(probability)} % 1) * ({upper} - {lower}))"


def count_rows_between(start: str, end: str) -> str:
    """Return a SQL expression counting a span's rows from position ``start`` (inclusive) to ``end`` (exclusive)."""
    return f"greatest(0, least(n_before + n, {end}) - greatest(n_before, {start}))"


def _place(probability: float) -> str:
    return f"({probability}D * (n_total - 1))"


def _contains_position(position: str) -> str:
    return f"(n_before <= {position} AND {position} < n_before + n)"
