"""Iterative proportional fitting (raking): reweight a table's cells to match target marginal totals."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsight.functions.text import quoted
from fundsight.operators.joins import Lookup
from fundsight.session import run_concurrently
from fundsight.sources.scratch import checkpoint

# Up to this many levels, a lookup in a constant map is cheaper than the extra job a broadcast requires.
INLINED_LEVELS = 128


def rake(
    cells_df: DataFrame,
    margin_cols: Sequence[str],
    *,
    weight: str,
    target: str,
    sweeps: int,
) -> DataFrame:
    """Rescale each cell's ``weight`` by fitting ``margin_cols`` in order for ``sweeps`` iterations.

    Each step scales the weights of every level, including null, to match that level's sum of ``target``.
    Levels whose weights sum to zero are left unchanged.

    The cells are checkpointed once and never rewritten. A cell's weight is its initial weight times one factor per
    margin, so each step is a single aggregation over the cells that updates one margin's factors.
    """
    checkpointed_df = checkpoint(cells_df)
    if checkpointed_df.isEmpty():
        return checkpointed_df
    margins = run_concurrently(
        cells_df.sparkSession, partial(_Margin, checkpointed_df), margin_cols
    )
    for margin in margins * sweeps:
        joined_df, weight_expr = _apply_margin_factors(
            checkpointed_df, weight, [other for other in margins if other is not margin]
        )
        margin.refit(
            joined_df, f"coalesce(try_divide(sum({target}), sum({weight_expr})), 1D)"
        )
    joined_df, weight_expr = _apply_margin_factors(checkpointed_df, weight, margins)
    return joined_df.withColumn(weight, F.expr(weight_expr)).select(*cells_df.columns)


class _Margin:
    """Per-level scaling factors for one column: a constant map if cardinality is low, otherwise a lookup table."""

    def __init__(self, cells_df: DataFrame, column: str):
        self.column = column
        self.levels = Lookup(
            cells_df.selectExpr(column, f"1D AS _factor_{column}").distinct(), [column]
        )
        self.is_inlined = self.levels.count <= INLINED_LEVELS
        self.factor = "1D" if self.is_inlined else f"_factor_{column}"

    def refit(self, cells_df: DataFrame, agg_expr: str) -> None:
        """Update each level's factor by evaluating the SQL aggregate ``agg_expr`` over its cells."""
        factor = F.expr(f"{agg_expr} AS _factor_{self.column}")
        if self.is_inlined:
            key_expr = f"concat_ws('=', '', string({self.column}))"
            factors_by_key = dict(
                cells_df.groupBy(F.expr(key_expr)).agg(factor).collect()
            )
            self.factor = f"from_json({quoted(json.dumps(factors_by_key))}, 'map<string, double>')[{key_expr}]"
        else:
            self.levels = self.levels.with_values(
                cells_df.groupBy(self.column).agg(factor)
            )


def _apply_margin_factors(
    cells_df: DataFrame, weight: str, margins: Sequence[_Margin]
) -> tuple[DataFrame, str]:
    """Return the cells joined to any non-inlined margin factors, and a SQL expression for the scaled weight."""
    for margin in margins:
        if not margin.is_inlined:
            cells_df = margin.levels.join_to(cells_df, "left")
    return cells_df, " * ".join([weight, *(margin.factor for margin in margins)])
