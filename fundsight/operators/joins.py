"""Null-safe equi-joins with support for skewed join keys."""

import copy
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsight.operators.skew import build_hot_key_predicate
from fundsight.sources.scratch import checkpoint_with_metrics, checkpoint_as_parquet

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_MAX_SALTS = 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe equality. Keeps the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``rows`` to ``lookup_df``, which has few rows per key, salting hot keys to reduce skew.

    Rows with hot keys are distributed across tasks, and only their matching lookup rows are replicated per salt.
    The salt is derived from the input partition ID, so it is deterministic across task retries.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    is_hot_key = build_hot_key_predicate(rows, keys)
    num_salts = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    salted_df = rows.selectExpr(
        "*", f"IF({is_hot_key}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot_key}, {num_salts - 1}, 0))) AS _salt"
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


class Lookup:
    """A lookup table with few rows per key that is usually small but can grow with the data.

    The table is materialized once and its size is estimated. Up to ``BROADCAST_LIMIT_BYTES`` it is broadcast,
    which avoids shuffling the other side. Larger tables fall back to ``salted_join``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = keys
        self.rows, metrics = checkpoint_with_metrics(
            rows, n="count(*)", size=f"coalesce(sum({_estimate_row_bytes(rows)}), 0)"
        )
        self.count = metrics["n"]
        self.size = metrics["size"]

    @classmethod
    def of_keys(cls, rows: DataFrame, key: str) -> "Lookup":
        """Build a lookup of the distinct keys in ``rows``, for filtering a much larger table."""
        return cls(rows.select(key).distinct(), [key])

    @property
    def is_small(self) -> bool:
        return self.size <= BROADCAST_LIMIT_BYTES

    def select(self, *columns: str) -> "Lookup":
        """Return a copy with only the join keys and the given columns."""
        return self._with_rows(self.rows.select(*self.keys, *columns))

    def with_values(self, rows: DataFrame) -> "Lookup":
        """Return a copy with new numeric values per key. Reuses the size estimate and truncates lineage for iteration."""
        spark = rows.sparkSession
        return self._with_rows(
            spark.createDataFrame(rows.toArrow())
            if self.is_small
            else checkpoint_as_parquet(rows)
        )

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` (left side) to this lookup (right side)."""
        if self.is_small:
            return null_safe_join(rows, F.broadcast(self.rows), self.keys, how)
        return salted_join(rows, self.rows, self.keys, how)

    def _with_rows(self, rows: DataFrame) -> "Lookup":
        clone = copy.copy(self)
        clone.rows = rows
        return clone


def _estimate_row_bytes(rows: DataFrame) -> str:
    """Return a SQL expression that conservatively estimates a row's size in a hash table, in bytes."""
    size_exprs = [str(32 + 16 * len(rows.columns))]
    for name, type_name in rows.dtypes:
        if type_name.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(to_json({name})), 0)")
        elif type_name in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
    return " + ".join(size_exprs)
