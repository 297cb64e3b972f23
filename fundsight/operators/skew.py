"""Skew detection: find hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundsight.functions.epochs import SECONDS_PER_MINUTE, periods_since_epoch

# Size of the approx_top_k sketch: counters per shuffle partition, and the maximum total that Spark allows.
_COUNTERS_PER_PARTITION = 32
_MAX_COUNTERS = 1_000_000


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL predicate that matches every hot key in ``df``, possibly with a few false positives.

    A key is hot if it has at least half the rows of an average shuffle partition, given the session's partition count.
    Detection takes one pass over the key columns and uses bounded memory.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = f"xxhash64({', '.join(keys)})"
    num_counters = min(_COUNTERS_PER_PARTITION * num_partitions, _MAX_COUNTERS)
    top_k_expr = f"approx_top_k({key_hash}, {min(2 * num_partitions, num_counters)}, {num_counters})"
    stats_df = df.selectExpr(
        f"{top_k_expr} AS commonest", f"count(*) / {2 * num_partitions} AS hot_from"
    )
    hot_hashes = stats_df.selectExpr(
        "filter(commonest, key -> key.count >= hot_from).item"
    ).first()[0]
    return (
        f"({key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)}))"
        if hot_hashes
        else "false"
    )


def time_bucket(df: DataFrame, key: str, timestamp: str) -> str:
    """Return a SQL bucket for the ``ordered`` operators: one per minute for hot numeric keys, otherwise one per key."""
    return f"IF({build_hot_key_predicate(df, [key])}, {periods_since_epoch(timestamp, SECONDS_PER_MINUTE)}, {key})"
