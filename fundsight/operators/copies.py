"""Expand rows with a count column into individual rows."""

from pyspark.sql import DataFrame

_CHUNK_ROWS = 100_000


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a zero-based ``copy_no``.

    Counts must be positive. Rows with very large counts are split into chunks and repartitioned to avoid skew.
    """
    small_df = df.filter(f"{count_col} <= {_CHUNK_ROWS}").selectExpr(
        "*", "0L AS _first"
    )
    large_df = df.filter(f"{count_col} > {_CHUNK_ROWS}")
    chunks = large_df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {_CHUNK_ROWS})) AS _first"
    ).repartition("_first")
    copy_no_expr = f"explode(sequence(_first, least(_first + {_CHUNK_ROWS}, {count_col}) - 1)) AS copy_no"
    return small_df.unionByName(chunks).selectExpr(
        f"* EXCEPT ({count_col}, _first)", copy_no_expr
    )
