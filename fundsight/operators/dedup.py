"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sort order of a campaign's crawls. update_id is not chronological and only serves as a tiebreaker.
CRAWL_ORDER = ("crawled_at", "update_id")


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in the given sort order. Null keys are treated as equal.

    Spark also applies the window group limit before the shuffle, so each input partition emits at most
    one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.select("*", row_number.alias("_position"))
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate_unseen(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], seen_df: DataFrame
) -> DataFrame:
    """Like ``deduplicate``, but also drop keys already present in ``seen_df``.

    Seen keys are unioned in and sort first, so one shuffle covers both the deduplication and the anti-join,
    and hot or null keys need no special handling.
    """
    seen_keys = seen_df.selectExpr(*keys, "false AS _is_new")
    combined = df.selectExpr("*", "true AS _is_new").unionByName(
        seen_keys, allowMissingColumns=True
    )
    return (
        deduplicate(combined, keys, ["_is_new", *order_by])
        .filter("_is_new")
        .drop("_is_new")
    )


def crawl_order_desc() -> list[Column]:
    return [F.desc(name) for name in CRAWL_ORDER]


def get_latest_crawls(updates: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest update per campaign and ``extra_keys`` by ``CRAWL_ORDER``. Rows with a null id are dropped."""
    return deduplicate(
        updates.filter("id IS NOT NULL"), ["id", *extra_keys], crawl_order_desc()
    )
