"""Find the most similar finished campaigns in each live campaign's market (category and country).

This is an exact nearest-neighbour search that avoids a cross join within each market:

1. Range-partition each market's finished campaigns by duration, goal and deadline into cells of roughly equal size.
   As a market grows, the number of cells increases rather than their size.
2. Assign each live campaign to its home cell using the same boundaries, and find its top matches there.
3. Prune every other cell whose lower bound is no better than the worst of those matches. Search any remaining cells,
   then rank the combined matches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsight.analysis.nearest import MATCH_SCHEMA, TIE_BREAKS, search_cell
from fundsight.functions.bands import is_plausible_duration
from fundsight.functions.columns import to_aliased_columns
from fundsight.functions.numbers import INFINITY
from fundsight.operators.copies import replicate_rows
from fundsight.operators.joins import Lookup
from fundsight.plans.staging import IS_LIVE, clean, stage_campaigns
from fundsight.sources.scratch import checkpoint_as_parquet, temporary_tables

MATCHES_PER_TARGET = 10

# Approximate number of campaigns per cell, and of targets per search of a cell.
# Both affect the execution plan, but not the result.
SMALL_CELL_ROWS = 65_536
TARGETS_PER_SEARCH = 32_768

_SAMPLES_PER_CELL = 32

_MARKET_KEYS = ("category_slug", "country_code")
_CELL_KEYS = (*_MARKET_KEYS, "cell")
_TARGET_COLUMNS = ("target_no", "campaign_id", "own_goal", "own_days", "launched")


def comparable_campaigns(raw: DataFrame, k: int = MATCHES_PER_TARGET) -> DataFrame:
    """For each live campaign, return the ``k`` nearest other campaigns in its market that ended before its launch.

    Distance is the goal ratio times the duration ratio, each computed as max / min. Ties are broken by latest deadline,
    lowest id, successful first, then highest pledged amount. A campaign with no matches gets one row with null match
    columns. Only campaigns with a positive goal and a plausible duration are included. Duplicate rows count separately.
    """
    is_eligible = f"goal_usd > 0 AND {is_plausible_duration()}"
    live = clean(raw.filter(IS_LIVE)).filter(is_eligible)
    target_features = to_aliased_columns(
        own_goal="goal_usd",
        own_days="campaign_duration_days",
        launched="unix_seconds(launched_at_ts)",
    )
    finished = stage_campaigns(raw).filter(f"{is_eligible} AND deadline_ts IS NOT NULL")
    candidate_features = to_aliased_columns(
        goal="goal_usd",
        days="campaign_duration_days",
        ended="unix_seconds(deadline_ts)",
    )
    outcome_columns = to_aliased_columns(
        match_id="campaign_id",
        match_successful="is_successful",
        match_pledged_usd="pledged_usd",
    )

    with temporary_tables(raw.sparkSession) as materialize:
        distinct_targets = live.groupBy(
            "campaign_id", *_MARKET_KEYS, *target_features
        ).agg(*to_aliased_columns(copies="count(*)"))
        targets = materialize(
            distinct_targets.withColumn("target_no", F.monotonically_increasing_id())
        )
        candidates = materialize(
            finished.select(
                *_MARKET_KEYS,
                *candidate_features,
                *outcome_columns,
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        matches = _find_nearest_neighbours(
            targets.select(*_MARKET_KEYS, *_TARGET_COLUMNS), candidates, k, materialize
        )
        result = checkpoint_as_parquet(
            targets.select("target_no", "campaign_id", "copies").join(
                matches, "target_no", "left"
            )
        )
    return replicate_rows(result, "copies").drop("target_no", "copy_no")


def _find_nearest_neighbours(
    targets: DataFrame,
    candidates: DataFrame,
    k: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    position = _position("days", "goal", "ended", "match_id", "row_no")
    assign_cell = _build_cell_assigner(candidates, position)
    cell_candidates = assign_cell(candidates, position)
    home_probes = assign_cell(
        targets,
        _position("own_days", "own_goal", "launched", "campaign_id", "target_no"),
    )
    home_matches = materialize(
        _search_cells(
            home_probes.selectExpr("*", f"{INFINITY} AS reach"), cell_candidates, k
        )
    )
    neighbour_probes = materialize(
        _find_neighbour_cells(
            home_probes, home_matches.filter(F.col("place") == k), cell_candidates
        )
    )
    rank_window = Window.partitionBy("target_no").orderBy(
        "distance", *_tie_break_order()
    )
    return (
        home_matches.unionByName(_search_cells(neighbour_probes, cell_candidates, k))
        .withColumn("match_rank", F.row_number().over(rank_window))
        .filter(F.col("match_rank") <= k)
        .withColumn("match_rank", F.col("match_rank").cast("bigint"))
        .select(
            "target_no",
            "match_rank",
            "match_id",
            "distance",
            "match_successful",
            "match_pledged_usd",
        )
    )


def _build_cell_assigner(
    candidates: DataFrame, position: Column
) -> Callable[[DataFrame, Column], DataFrame]:
    """Return a function that adds each row's ``cell`` and an ``is_cut`` flag for markets with multiple cells.

    Cell boundaries come from a sample, which only affects how balanced the cells are.
    """
    stride = SMALL_CELL_ROWS // _SAMPLES_PER_CELL + 1
    sample = candidates.select(*_MARKET_KEYS, position.alias("position")).filter(
        f"xxhash64(position) % {stride} = 0"
    )
    ranked_sample = sample.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*_MARKET_KEYS).orderBy("position")),
    )
    by_market = ranked_sample.filter(
        f"place % {SMALL_CELL_ROWS // stride + 1} = 0"
    ).groupBy(*_MARKET_KEYS)
    boundaries = Lookup(
        by_market.agg(
            *to_aliased_columns(borders="sort_array(collect_list(position))")
        ),
        _MARKET_KEYS,
    )
    max_boundaries = boundaries.rows.selectExpr("max(size(borders))").first()[0] or 0

    def assign_cell(df: DataFrame, sort_key: Column) -> DataFrame:
        df = boundaries.join_to(df, "left").withColumns(
            {"position": sort_key, "cell": F.lit(0)}
        )
        # Binary search for the number of boundaries at or below the sort key.
        for bit in reversed(range(max_boundaries.bit_length())):
            is_past_boundary = f"get(borders, cell + {2**bit - 1}) <= position"
            df = df.withColumn(
                "cell", F.expr(f"cell + IF({is_past_boundary}, {2**bit}, 0)")
            )
        return df.withColumn("is_cut", F.col("borders").isNotNull()).drop(
            "borders", "position"
        )

    return assign_cell


def _search_cells(probes: DataFrame, cell_candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per (target, cell) probe. Cells with many targets are salted across tasks."""
    salt_counts = probes.groupBy(*_CELL_KEYS).agg(
        *to_aliased_columns(shares=f"ceil(count(*) / {TARGETS_PER_SEARCH})")
    )
    cells = Lookup(
        salt_counts.withColumn("cell_no", F.monotonically_increasing_id()), _CELL_KEYS
    )
    salted_targets = cells.join_to(probes).select(
        *to_aliased_columns(
            search_no="cell_no", share="pmod(xxhash64(target_no), shares)"
        ),
        *_TARGET_COLUMNS,
        "reach",
    )
    replicated_candidates = cells.join_to(cell_candidates).select(
        *to_aliased_columns(
            search_no="cell_no", share="explode(sequence(0L, shares - 1))"
        ),
        "goal",
        "days",
        *dict(TIE_BREAKS),
    )
    cogrouped = salted_targets.groupBy("search_no", "share").cogroup(
        replicated_candidates.groupBy("search_no", "share")
    )
    return cogrouped.applyInArrow(
        lambda targets, candidates: search_cell(targets, candidates, k), MATCH_SCHEMA
    )


def _find_neighbour_cells(
    home_probes: DataFrame, kth_matches: DataFrame, cell_candidates: DataFrame
) -> DataFrame:
    """Return the other (target, cell) pairs that may contain a match, with the search radius in ``reach``."""
    range_aggs = {
        "min_goal": "min(goal)",
        "max_goal": "max(goal)",
        "min_ended": "min(ended)",
    }
    tie_break_aggs = {
        name: f"{'max' if order == 'descending' else 'min'}({name})"
        for name, order in TIE_BREAKS
    }
    duration_stats = (
        cell_candidates.filter("is_cut")
        .groupBy(*_CELL_KEYS, "days")
        .agg(*to_aliased_columns(**range_aggs, **tie_break_aggs))
    )
    upper_bounds = kth_matches.selectExpr(
        "target_no", f"{_match_sort_key('distance')} AS bound"
    )
    bounded_targets = (
        home_probes.filter("is_cut")
        .withColumnRenamed("cell", "home")
        .join(upper_bounds, "target_no", "left")
    )
    lower_bound = _match_sort_key(
        _distance_sql("least(greatest(own_goal, min_goal), max_goal)", "days")
    )
    return (
        Lookup(duration_stats, _MARKET_KEYS)
        .join_to(bounded_targets)
        .filter(
            f"cell != home AND min_ended < launched AND (bound IS NULL OR {lower_bound} < bound)"
        )
        .select(
            *_CELL_KEYS,
            *_TARGET_COLUMNS,
            *to_aliased_columns(reach=f"coalesce(bound.distance, {INFINITY})"),
        )
        .distinct()
    )


def _tie_break_order() -> list[Column]:
    return [
        F.desc_nulls_last(name) if order == "descending" else F.asc_nulls_last(name)
        for name, order in TIE_BREAKS
    ]


def _match_sort_key(distance: str) -> str:
    """Build a SQL sort key that is lower for better matches and equal only if they yield the same output row."""
    outcome_fields = f"NOT match_successful AS failed, coalesce(-match_pledged_usd, {INFINITY}) AS less_money"
    return f"struct({distance} AS distance, -ended AS age, match_id, {outcome_fields})"


def _position(
    days: str, goal: str, timestamp: str, campaign_id: str, number: str
) -> Column:
    """Build a row's sort key within its market. ``number`` lets a cell boundary split duplicate rows."""
    return F.struct(
        *to_aliased_columns(
            days=days, goal=goal, age=f"-{timestamp}", id=campaign_id, number=number
        )
    )


def _distance_sql(goal: str, days: str) -> str:
    goal_ratio = f"(greatest(own_goal, {goal}) / least(own_goal, {goal}))"
    return f"{goal_ratio} * (greatest(own_days, {days}) / least(own_days, {days}))"
