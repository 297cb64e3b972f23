"""Maintain aggregates incrementally from a crawl feed, without reprocessing unchanged campaigns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsight.operators.dedup import CRAWL_ORDER, deduplicate, crawl_order_desc
from fundsight.operators.joins import Lookup
from fundsight.operators.tallies import roll_up, get_required_measures
from fundsight.plans.staging import IS_FINISHED, IS_STAGED, clean
from fundsight.schemas import UPDATE_SCHEMA
from fundsight.sources import files
from fundsight.sources.literals import literal_table
from fundsight.sources.versioned import VersionedTable

# An extreme outlier causes precision loss in a sum, which retracting it does not undo. From ten billion up, each
# order of magnitude is therefore aggregated in a separate row that is dropped when its last campaign is retracted.
_MAGNITUDE_EXPRS = (
    f"greatest(floor(log10(abs({name}))), 9)"
    for name in ("goal_usd", "pledged_usd", "funding_ratio")
)
_MAGNITUDE_HASH_EXPR = f"hash({', '.join(_MAGNITUDE_EXPRS)}) AS magnitudes"


class Contributions:
    """Per-row contributions to the additive measures needed to compute ``metrics`` grouped by ``keys``."""

    def __init__(self, keys: Sequence[str], metrics: Sequence[str]):
        self.groups = (*keys, "magnitudes")
        self.summands = get_required_measures(metrics)
        self.columns = (*self.groups, *self.summands)

    def of(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return each row's grouping keys and measures. Measures are zero for unfinished campaigns."""
        cleaned_df = clean(df, *passthrough_columns, f"{IS_FINISHED} AS is_finished")
        measure_exprs = (
            f"IF(is_finished, {expr}, 0) AS {name}"
            for name, expr in self.summands.items()
        )
        return cleaned_df.selectExpr(
            *passthrough_columns,
            *self.groups[:-1],
            _MAGNITUDE_HASH_EXPR,
            *measure_exprs,
        )

    def signed(self, contributions: DataFrame, add_condition: str) -> DataFrame:
        """Return signed deltas that add the contributions matching the SQL condition and retract the rest."""
        delta_exprs = (
            f"IF({add_condition}, {name}, -{name}) AS {name}" for name in self.summands
        )
        return contributions.selectExpr(*self.groups, *delta_exprs)

    def table(self, spark: SparkSession, path: str) -> VersionedTable:
        """Return a versioned table that sums the deltas by group."""
        schema = self.of(literal_table(spark, [], UPDATE_SCHEMA)).schema
        return VersionedTable.of_sums(spark, path, schema, self.groups)


class IncrementalAggregates:
    """Aggregates for ``metrics`` grouped by ``keys`` over each campaign's latest crawl, stored in ``state_dir``.

    A ledger records each campaign's contribution. A newer crawl retracts the old contribution and adds the new
    one, so the result is unaffected by late arrivals, duplicates or batch boundaries. The ledger is bucketed by
    id, so only the incoming batch is shuffled, regardless of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        keys: Sequence[str],
        metrics: Sequence[str],
    ):
        self._keys = keys
        self._contributions = Contributions(keys, metrics)
        schema = self._entries(literal_table(spark, [], UPDATE_SCHEMA), batch=0).schema
        self._ledger = VersionedTable(
            spark,
            files.join(state_dir, "ledger"),
            schema,
            _get_latest_entries,
            bucket_key="id",
        )
        self._tallies = self._contributions.table(
            spark, files.join(state_dir, "tallies")
        )

    def start_from(self, raw: DataFrame) -> None:
        """Initialise the aggregates from the raw rows, unless state already exists.

        Each row counts until its campaign's first crawl. Contributions are snapshotted, so later batches do not
        read the raw table and are unaffected by changes to it.
        """
        if self._tallies.last_batch() < 0:
            baseline = roll_up(
                self._contributions.of(raw.filter(IS_STAGED), "id"),
                ["id", *self._contributions.groups],
            )
            self._tallies.commit(
                0,
                self._ledger.start_from(baseline).select(*self._contributions.columns),
            )

    def read(self) -> DataFrame:
        """Return the current aggregates, one row per group with finished campaigns."""
        return roll_up(self._tallies.read(), self._keys)

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of crawls. Aggregates are committed last, so an interrupted batch has no effect."""
        batch = self._tallies.last_batch() + 1
        new_entries = self._ledger.commit(batch, self._entries(updates, batch)).filter(
            f"batch = {batch}"
        )
        self._tallies.commit(batch, self._corrections(new_entries, batch))

    def _entries(self, updates: DataFrame, batch: int) -> DataFrame:
        contributions = self._contributions.of(
            updates.filter("id IS NOT NULL"), "id", *CRAWL_ORDER
        )
        return contributions.withColumn("batch", F.lit(batch).cast("bigint"))

    def _corrections(self, new_entries: DataFrame, batch: int) -> DataFrame:
        """Return deltas that replace the previous contribution of each campaign whose latest crawl is in this batch."""
        entries = new_entries.unionByName(
            self._ledger.matching(Lookup(new_entries.select("id"), ["id"]), batch)
        )

        # Baseline rows have no crawl version, so they tie for the last rank and are retracted together.
        window = Window.partitionBy("id").orderBy(*crawl_order_desc(), "batch")
        ranked = entries.withColumns(
            {
                "place": F.rank().over(window),
                "newest_batch": F.first("batch").over(window),
            }
        )
        return self._contributions.signed(
            ranked.filter(f"newest_batch = {batch} AND place <= 2"), "place = 1"
        )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each campaign's latest entry. For a redelivered crawl, keep the entry from the earliest batch."""
    return deduplicate(entries, ["id"], [*crawl_order_desc(), "batch"])
