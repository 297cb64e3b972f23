"""Column profiling with exact distinct counts."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame

from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.numbers import INFINITY, nan_to_null
from fundsight.sources.literals import literal_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null (including NaN) and distinct counts, finite min/max and max string length.

    One ``count(DISTINCT ...)`` per column would replicate every full row once per column. Instead, columns of
    the same type are unpivoted into narrow (column, value) pairs and pre-aggregated before the shuffle.
    """
    stack_args_by_type = defaultdict(list)
    for column_no, (name, type_name) in enumerate(df.dtypes):
        unpivot_type, value_expr = _get_unpivot_type_and_value(name, type_name)
        stack_args_by_type[unpivot_type].append(f"{column_no}, {value_expr}")
    stats_df = reduce(
        DataFrame.unionByName,
        (
            _compute_column_stats(df, unpivot_type, stack_args)
            for unpivot_type, stack_args in stack_args_by_type.items()
        ),
    )
    columns_df = literal_table(
        df.sparkSession,
        [
            (column_no, name, type_name in ("bigint", "double"))
            for column_no, (name, type_name) in enumerate(df.dtypes)
        ],
        "column_no int, column_name string, is_number boolean",
    )
    return columns_df.join(stats_df, "column_no", "left").selectExpr(
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        *(
            f"IF(is_number, {name}, NULL) AS {name}"
            for name in ("min_number", "max_number")
        ),
        "max_length",
    )


def _get_unpivot_type_and_value(name: str, type_name: str) -> tuple[str, str]:
    """Return the target type and value expression for unpivoting a column. The cast preserves distinctness."""
    if type_name == "double":
        return "double", nan_to_null(name)
    if type_name == "date":
        return "bigint", f"bigint(unix_date({name}))"
    if type_name in ("bigint", "boolean"):
        return "bigint", f"bigint({name})"
    return "string", f"string({name})"


def _compute_column_stats(
    df: DataFrame, unpivot_type: str, stack_args: list[str]
) -> DataFrame:
    finite_value = (
        "double(NULL)"
        if unpivot_type == "string"
        else f"IF(abs(double(value)) < {INFINITY}, double(value), NULL)"
    )
    return (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, value)"
        )
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            *to_aliased_columns(
                row_count="sum(count)",
                null_count="sum(IF(value IS NULL, count, 0))",
                distinct_count="count(value)",
                min_number=f"min({finite_value})",
                max_number=f"max({finite_value})",
                max_length=(
                    "bigint(max(length(value)))"
                    if unpivot_type == "string"
                    else "bigint(NULL)"
                ),
            )
        )
    )
