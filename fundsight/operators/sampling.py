"""Exact-size stratified sampling without shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.operators.joins import Lookup

# Maximum number of random values per group to sort in a single task.
MAX_SORTED_DRAWS = 1_000_000

# Each pass counts the random values in 4096 equal-width subranges of the remaining range.
_BITS_PER_PASS = 12


def stratified_sample(
    rows: DataFrame, keys: Sequence[str], random_col: str, size: str
) -> DataFrame:
    """Return the rows with the smallest ``random_col`` values per group, adding ``group_rows`` and ``sample_rows``.

    ``random_col`` must hold a random 64-bit integer that is stable across reads. ``size`` is a SQL expression over
    ``group_rows``. Histogram passes over just the key and random columns find each group's cutoff, so the full rows
    are only filtered. Groups of up to four billion rows need two passes; larger ones need three.
    """
    group_window = Window.partitionBy(*keys)
    size_cols = ("group_rows", "sample_rows")
    candidates_df = rows.select(*keys, random_col)
    for pass_no, shift in enumerate(range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS)):
        candidates_df = candidates_df.withColumn(
            "_range", F.shiftright(random_col, shift)
        )
        histogram_df = candidates_df.groupBy(
            *(name for name in candidates_df.columns if name != random_col)
        ).count()
        if pass_no == 0:
            histogram_df = (
                histogram_df.withColumn("group_rows", F.sum("count").over(group_window))
                .withColumn("sample_rows", F.expr(f"bigint(least({size}, group_rows))"))
                .withColumn("_needed", F.col("sample_rows"))
            )
        cutoff_ranges = _find_cutoff_ranges(histogram_df, keys)
        candidates_df = cutoff_ranges.join_to(
            candidates_df.select(*keys, random_col, "_range")
        ).drop("count")
        if cutoff_ranges.rows.filter(f"count > {MAX_SORTED_DRAWS}").isEmpty():
            break
    cutoffs_df = (
        candidates_df.withColumn(
            "_position", F.row_number().over(group_window.orderBy(random_col))
        )
        .filter("_position = _needed")
        .selectExpr(*keys, *size_cols, f"{random_col} AS _cutoff")
    )
    return (
        Lookup(cutoffs_df, keys)
        .join_to(rows)
        .filter(f"{random_col} <= _cutoff")
        .drop("_cutoff")
    )


def _find_cutoff_ranges(histogram_df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Find the range containing each group's cutoff. ``_needed`` is the number of rows to take from that range."""
    count_before = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("count")
    cutoff_ranges_df = histogram_df.withColumn(
        "_needed", F.col("_needed") - count_before
    ).filter("_needed BETWEEN 1 AND count")
    return Lookup(cutoff_ranges_df, [*keys, "_range"])
