"""Incremental updates to the monthly mart between full refreshes."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsight.functions.epochs import SECONDS_PER_DAY, timestamp_to_utc_date
from fundsight.incremental.running_tallies import IncrementalAggregates
from fundsight.plans.marts import MONTHLY_MART, MONTHLY_METRICS
from fundsight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def update_monthly_mart(
    warehouse: Warehouse, state_dir: str, raw: DataFrame, batches: Iterable[DataFrame]
) -> DataFrame:
    """Apply crawl batches on top of the raw table, write the mart after each batch, and return the final mart.

    Only crawled campaigns are processed, so aggregates and rows for other months are unchanged. Later calls with
    the same ``state_dir`` resume from its state and ignore ``raw``. Use a new directory to start from a new load.
    """
    aggregates = IncrementalAggregates(
        warehouse.spark, state_dir, MONTHLY_MART.grain, MONTHLY_METRICS
    )
    aggregates.start_from(raw)

    def write_mart() -> DataFrame:
        return warehouse.write(
            MONTHLY_MART.name, MONTHLY_MART.from_tallies(aggregates.read())
        )

    mart = None
    for batch_number, updates in enumerate(batches, 1):
        aggregates.apply(updates)
        mart = write_mart()
        log.info("applied batch %d to %s", batch_number, MONTHLY_MART.name)
    return write_mart() if mart is None else mart


def split_by_arrival_month(updates: DataFrame) -> list[DataFrame]:
    """Return one batch per UTC arrival month, oldest first. Each uses a range filter to allow predicate pushdown."""
    month = F.trunc(F.expr(timestamp_to_utc_date("arrived_at")), "month")
    month_ranges = (
        updates.select(F.unix_date(month), F.unix_date(F.add_months(month, 1)))
        .distinct()
        .collect()
    )
    return [
        updates.filter(
            f"arrived_at >= timestamp_seconds({start_day * SECONDS_PER_DAY}) "
            f"AND arrived_at < timestamp_seconds({end_day * SECONDS_PER_DAY})"
        )
        for start_day, end_day in sorted(month_ranges)
    ]
