"""Extract interpretable rules from the leaves of a shallow decision tree to segment campaigns by success rate.

Each feature is binned, and the tree splits on the bin indices. A leaf therefore covers one range of bins
per feature, which translates to at most two SQL predicates on that column.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame

from fundsight.functions.columns import to_aliased_columns
from fundsight.operators.joins import Lookup
from fundsight.operators.outcomes import roll_up_outcomes, count_outcomes
from fundsight.session import run_concurrently
from fundsight.sources.literals import literal_table
from fundsight.sources.scratch import checkpoint_with_metrics

_RULES_SCHEMA = "rule_no bigint, rule_text string, total_campaigns bigint, successful_campaigns bigint"

# A level's bin is its success rate in percent, smoothed towards the overall rate with this pseudo-count.
_PRIOR_CAMPAIGNS = 10

# SQL dialects escape these characters differently, so rules emit them as chr() calls.
_SPECIAL_CHARS = re.compile(r"(['\\$\x00-\x1f\x7f])")

_ALWAYS_TRUE_SQL = "(is_staff_pick IN (true, false) OR is_staff_pick IS NULL)"


class NumericAxis(NamedTuple):
    """A numeric feature whose bins start at round-number ``edges``. Nulls use the bin of the ``typical`` value."""

    column: str
    edges: Sequence[int]
    typical: int

    @property
    def bins(self) -> range:
        return range(len(self.edges) + 1)

    def bin_no(self) -> str:
        when_clauses = " ".join(
            f"WHEN {self.column} < {edge} THEN {index}"
            for index, edge in enumerate(self.edges)
        )
        null_bin = bisect_right(self.edges, self.typical)
        return f"CASE WHEN {self.column} IS NULL THEN {null_bin} {when_clauses} ELSE {self.bins[-1]} END"

    def tests(self, bin_range: range) -> list[str]:
        lower = (
            [f"{self.column} >= {self.edges[bin_range[0] - 1]}"]
            if bin_range[0] > 0
            else []
        )
        upper = (
            [f"{self.column} < {self.edges[bin_range[-1]]}"]
            if bin_range[-1] < self.bins[-1]
            else []
        )
        includes_null = bisect_right(self.edges, self.typical) in bin_range
        return [
            _or_null(predicate, self.column) if includes_null else predicate
            for predicate in lower + upper
        ]


class Levels(NamedTuple):
    """A target-encoded categorical feature.

    Levels are binned by success rate, so one split separates high-rate from low-rate levels at any cardinality.
    ``lookup`` maps every observed level, including null, to its bin. Unseen levels default to the ``usual`` bin.
    """

    column: str
    lookup: Lookup
    usual: int

    @classmethod
    def of(cls, cells: DataFrame, column: str, prior_rate: float) -> "Levels":
        rate = f"(successful_campaigns + {_PRIOR_CAMPAIGNS * prior_rate}D) / (total_campaigns + {_PRIOR_CAMPAIGNS})"
        levels = roll_up_outcomes(cells, [column]).selectExpr(
            column, f"int(rint(100 * {rate})) AS {column}_bin"
        )
        return cls(column, Lookup(levels, [column]), round(100 * prior_rate))

    @property
    def bins(self) -> range:
        return range(101)

    def tests(self, bin_range: range) -> list[str]:
        """Build SQL predicates matching the levels in ``bin_range``.

        If the range contains the default bin, exclude the other levels instead so that unseen levels also match.
        """
        if bin_range == self.bins:
            return []
        negate = self.usual in bin_range
        levels_df = self.lookup.rows.filter(
            f"({self.column}_bin BETWEEN {bin_range[0]} AND {bin_range[-1]}) != {negate}"
        )
        levels = [level for (level,) in levels_df.select(self.column).collect()]
        literals = [
            _to_sql_literal(level)
            for level in sorted(level for level in levels if level is not None)
        ]
        if not literals:
            return [f"{self.column} IS {'NOT ' * negate}NULL"]
        eq_op, in_op = ("<>", "NOT IN") if negate else ("=", "IN")
        predicate = f"{self.column} " + (
            f"{eq_op} {literals[0]}"
            if len(literals) == 1
            else f"{in_op} ({', '.join(literals)})"
        )
        return [
            (
                _or_null(predicate, self.column)
                if (None in levels) != negate
                else predicate
            )
        ]


Axis = NumericAxis | Levels

_FIXED_AXES = (
    NumericAxis(
        "goal_usd",
        [
            step * 10**power
            for power in range(1, 6)
            for step in (10, 15, 20, 30, 50, 75)
        ],
        5000,
    ),
    NumericAxis("campaign_duration_days", (8, 15, 22, 29, 31, 36, 41, 46, 61, 91), 30),
)
_CATEGORICAL_COLUMNS = ("main_category", "country_code", "is_staff_pick")


def learn_rules(
    staged: DataFrame, max_depth: int = 4, min_leaf_fraction: float = 0.01
) -> DataFrame:
    """Learn up to 2**max_depth SQL rules, ordered by descending success rate. Every campaign matches exactly one."""
    fixed_bins = to_aliased_columns(
        **{f"{axis.column}_bin": axis.bin_no() for axis in _FIXED_AXES}
    )
    cells, metrics = checkpoint_with_metrics(
        count_outcomes(staged, [*_CATEGORICAL_COLUMNS, *fixed_bins]),
        rate="sum(successful_campaigns) / sum(total_campaigns)",
    )
    if metrics["rate"] is None:
        return literal_table(staged.sparkSession, [], _RULES_SCHEMA)
    categorical_axes = run_concurrently(
        staged.sparkSession,
        lambda name: Levels.of(cells, name, metrics["rate"]),
        _CATEGORICAL_COLUMNS,
    )
    for axis in categorical_axes:
        cells = axis.lookup.join_to(cells)
    axes = [*categorical_axes, *_FIXED_AXES]
    assembler = VectorAssembler(
        inputCols=[f"{axis.column}_bin" for axis in axes], outputCol="features"
    )
    train_df = assembler.transform(
        cells.selectExpr("*", "successful_campaigns / total_campaigns AS label")
    )
    tree = DecisionTreeRegressor(
        weightCol="total_campaigns",
        leafCol="leaf",
        maxDepth=max_depth,
        maxBins=max(len(axis.bins) for axis in axes),
        minWeightFractionPerNode=min_leaf_fraction,
        seed=0,
    ).fit(train_df)

    # PySpark does not expose tree nodes, so read the splits from the underlying JVM model.
    leaves = _iter_leaf_bins(tree._java_obj.rootNode(), [axis.bins for axis in axes])
    rule_texts = run_concurrently(
        staged.sparkSession, lambda leaf: _build_rule_text(axes, leaf), leaves
    )
    leaf_counts = roll_up_outcomes(tree.transform(train_df), ["leaf"]).collect()
    ranked_leaves = sorted(
        leaf_counts,
        key=lambda row: (-row.successful_campaigns / row.total_campaigns, row.leaf),
    )
    rules = [
        (rank, rule_texts[int(leaf)], *outcomes)
        for rank, (leaf, *outcomes) in enumerate(ranked_leaves, 1)
    ]
    return literal_table(staged.sparkSession, rules, _RULES_SCHEMA)


def _to_sql_literal(level: str | bool) -> str:
    """Render a value as a dialect-independent SQL expression."""
    if isinstance(level, bool):
        return str(level).lower()
    parts = (
        f"chr({ord(part)})" if _SPECIAL_CHARS.match(part) else f"'{part}'"
        for part in _SPECIAL_CHARS.split(level)
        if part
    )
    return " || ".join(parts) or "''"


def _iter_leaf_bins(node, bins: list[range]) -> Iterator[list[range]]:
    """Yield the per-feature bin ranges of each leaf under ``node``, from left to right."""
    if node.numDescendants() == 0:
        yield bins
        return
    axis = node.split().featureIndex()
    split_bin = math.floor(node.split().threshold()) + 1
    children = [
        (node.leftChild(), range(bins[axis].start, split_bin)),
        (node.rightChild(), range(split_bin, bins[axis].stop)),
    ]
    for child, child_range in children:
        yield from _iter_leaf_bins(
            child, [*bins[:axis], child_range, *bins[axis + 1 :]]
        )


def _build_rule_text(axes: Sequence[Axis], leaf: Sequence[range]) -> str:
    return (
        " AND ".join(
            predicate
            for axis, bins in zip(axes, leaf, strict=True)
            for predicate in axis.tests(bins)
        )
        or _ALWAYS_TRUE_SQL
    )


def _or_null(predicate: str, column: str) -> str:
    return f"({predicate} OR {column} IS NULL)"
