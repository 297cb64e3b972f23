"""Compute point-in-time totals over active intervals with a sweep line instead of a self-join.

Each interval emits a positive delta at its start and a negative delta at its end, so the total at any time
is a running sum over the group's events. This takes one sort, whereas a range join is quadratic in the group size.
Events are partitioned by day, and each day starts with an opening balance carried over from all previous days.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.functions.columns import explode_records, to_aliased_columns
from fundsight.functions.epochs import SECONDS_PER_DAY
from fundsight.operators.joins import Lookup
from fundsight.sources.scratch import checkpoint_with_metrics

# Maximum number of events per group and day to sort in a single task without salting.
CROWDED_DAY_ENTRIES = 4 * SECONDS_PER_DAY


def with_active_interval_totals(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    moment: str,
    start: str,
    end: str,
    amounts: Mapping[str, str],
) -> DataFrame:
    """Add a column for each of the ``amounts``, summed over the group's intervals active at the row's ``moment``.

    ``moment``, ``start`` and ``end`` are SQL expressions in epoch seconds; intervals are half-open, [start, end).
    Events carry the input columns, which avoids a join back to the input.
    """
    event_exprs = [
        {"_second": moment, "_asks": "true", **dict.fromkeys(amounts, "0")},
        {"_second": start, "_asks": "false", **amounts},
        {
            "_second": end,
            "_asks": "false",
            **{name: f"-{amount}" for name, amount in amounts.items()},
        },
    ]
    day_keys = ["_day", *keys]
    events = rows.selectExpr("*", explode_records(event_exprs)).withColumn(
        "_day", F.floor(F.col("_second") / SECONDS_PER_DAY)
    )
    sum_exprs = {name: f"sum({name})" for name in amounts}
    daily_totals, metrics = checkpoint_with_metrics(
        events.groupBy(*day_keys).agg(
            *to_aliased_columns(
                _parts=f"ceil(count(*) / {CROWDED_DAY_ENTRIES})", **sum_exprs
            )
        ),
        is_crowded="bool_or(_parts > 1)",
    )
    day_window = Window.partitionBy(*keys).orderBy("_day")
    opening_balances = daily_totals.withColumns(
        {name: F.sum(name).over(day_window) - F.col(name) for name in amounts}
    )
    if metrics["is_crowded"]:
        timeline = _salt_skewed_days(events, opening_balances, day_keys, sum_exprs)
        partition_keys = [*day_keys, "_part"]
    else:
        timeline = events.unionByName(opening_balances, allowMissingColumns=True)
        partition_keys = day_keys

    # Opening balances have a null _second, so they sort first.
    event_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_second", "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = timeline.withColumns(
        {name: F.sum(name).over(event_window) for name in amounts}
    )
    return running_totals.filter("_asks").select(*rows.columns, *amounts)


def _salt_skewed_days(
    events: DataFrame,
    opening_balances: DataFrame,
    day: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Salt each day's query events, and replicate its opening balance and per-second deltas to every salt bucket."""
    skewed_days = Lookup(
        opening_balances.filter("_parts > 1").select(*day, "_parts"), day
    )

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return skewed_days.join_to(df, "left").fillna(1, ["_parts"])

    salted = with_bucket_count(events.filter("_asks")).selectExpr(
        "*", "pmod(hash(spark_partition_id()), _parts) AS _part"
    )
    deltas = with_bucket_count(
        events.filter("NOT _asks")
        .groupBy(*day, "_second")
        .agg(*to_aliased_columns(**sum_exprs))
    )
    deltas_and_balances = deltas.unionByName(opening_balances, allowMissingColumns=True)
    replicated = deltas_and_balances.selectExpr(
        "*", "explode(sequence(0, _parts - 1)) AS _part"
    )
    return salted.unionByName(replicated, allowMissingColumns=True)
