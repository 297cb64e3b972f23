"""Executor-side exact nearest-neighbour search within a single cell of finished campaigns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TIE_BREAKS = (
    ("ended", "descending"),
    ("match_id", "ascending"),
    ("match_successful", "descending"),
    ("match_pledged_usd", "descending"),
)
MATCH_SCHEMA = (
    "target_no long, place long, distance double, "
    "ended long, match_id long, match_successful boolean, match_pledged_usd double"
)

_RADII = (
    1,
    *np.exp(
        [2.0**power for power in (-13, -11, -9, -7, -5, -4, -3, -2, -1, 0, 1, 2, 3)]
    ),
    np.inf,
)
_ROUNDING_MARGIN = 1 + 1e-9
_BRUTE_FORCE_MAX_PAIRS = 1 << 12
_MAX_PAIRS = 1 << 17
_TARGETS_PER_BATCH = 1 << 12


def search_cell(targets: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each target's top ``k`` matches within its ``reach`` radius, with the 1-based rank in ``place``."""
    candidates = candidates.sort_by(TIE_BREAKS)
    days, goals, deadlines, ids = (
        candidates[name].to_numpy() for name in ("days", "goal", "ended", "match_id")
    )
    target_arrays = {
        name: targets[name].to_numpy()
        for name in ("target_no", "campaign_id", "own_goal", "own_days", "reach")
    }
    # Deadlines are sorted descending, so all rows from first_row onward are eligible and the lower index wins a tie.
    target_arrays["first_row"] = np.searchsorted(
        -deadlines, -targets["launched"].to_numpy(), "right"
    )
    pending = np.rec.fromarrays(
        list(target_arrays.values()), names=list(target_arrays)
    ).view(np.ndarray)
    sorted_rows = np.lexsort((goals, days))

    # Rebuild a smaller index for earlier targets to avoid scanning all the rows that ended after their launch.
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, int))]
    with np.errstate(over="ignore"):
        while len(pending) and (first_row := pending["first_row"].min()) < len(ids):
            index = _PointIndex(sorted_rows[sorted_rows >= first_row], days, goals, ids)
            is_active = len(ids) - pending["first_row"] >= (len(ids) - first_row) // 4
            active, pending = pending[is_active], pending[~is_active]
            for start in range(0, len(active), _TARGETS_PER_BATCH):
                results.extend(
                    index.nearest(active[start : start + _TARGETS_PER_BATCH], k)
                )
    target_no, rank, distance, row_idx = map(np.concatenate, zip(*results))
    match_columns = {name: candidates[name].take(row_idx) for name, _ in TIE_BREAKS}
    return pa.table(
        {"target_no": target_no, "place": rank, "distance": distance, **match_columns}
    )


class _PointIndex:
    """Index of rows sorted by duration, goal and row number. Rows with the same duration and goal form a point."""

    def __init__(
        self, rows: np.ndarray, days: np.ndarray, goals: np.ndarray, ids: np.ndarray
    ):
        self.rows = rows
        self.ids = ids[rows]
        self.stride = len(ids) + 1
        is_new_point = np.r_[
            True, (np.diff(days[rows]) != 0) | (np.diff(goals[rows]) != 0)
        ]
        self.goals = goals[rows[is_new_point]]
        self.ends = np.r_[np.flatnonzero(is_new_point)[1:], len(rows)]
        self.distinct_days, day_idx = np.unique(
            days[rows[is_new_point]], return_inverse=True
        )
        self.distinct_goals, goal_idx = np.unique(self.goals, return_inverse=True)
        self.point_keys = day_idx * self.stride + goal_idx
        self.row_keys = (np.cumsum(is_new_point) - 1) * self.stride + rows
        is_new_id = np.r_[False, self.ids[1:] != self.ids[:-1]]
        self.next_other_id = np.r_[np.flatnonzero(is_new_id), len(rows)][
            np.cumsum(is_new_id)
        ]

    def nearest(
        self, targets: np.ndarray, k: int, radius_idx: int = 0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (target number, rank, distance, row) arrays, widening the radius until ``k`` matches or ``reach``."""
        if not len(targets):
            return
        radius = np.minimum(
            targets["reach"],
            (
                _RADII[radius_idx]
                if len(targets) * len(self.rows) > _BRUTE_FORCE_MAX_PAIRS
                else np.inf
            ),
        )
        day_ratios = _max_min_ratio(targets["own_days"][:, None], self.distinct_days)
        target_idx, day_idx = np.nonzero(day_ratios <= radius[:, None])
        goal = targets["own_goal"][target_idx]
        day_ratio = day_ratios[target_idx, day_idx]
        max_goal_ratio = radius[target_idx] / day_ratio * _ROUNDING_MARGIN
        low, high = (
            self._first_point(day_idx, bound)
            for bound in (goal / max_goal_ratio, goal * max_goal_ratio)
        )
        if (high - low).sum() > _MAX_PAIRS and len(targets) > 1:
            for half in np.array_split(targets, 2):
                yield from self.nearest(half, k, radius_idx)
            return

        pair_idx = np.repeat(np.arange(len(target_idx)), high - low)
        target_idx = target_idx[pair_idx]
        point_idx = low[pair_idx] + _rank_within_groups(pair_idx)
        distance = (
            _max_min_ratio(goal[pair_idx], self.goals[point_idx]) * day_ratio[pair_idx]
        )
        pair_idx, row_idx = self._best_rows(
            point_idx,
            targets["first_row"][target_idx],
            targets["campaign_id"][target_idx],
            k,
        )
        target_idx = target_idx[pair_idx]
        distance = distance[pair_idx]
        in_radius = distance <= radius[target_idx]
        is_done = (np.bincount(target_idx[in_radius], minlength=len(targets)) >= k) | (
            radius == targets["reach"]
        )
        selected = np.flatnonzero(in_radius & is_done[target_idx])
        selected = selected[
            np.lexsort((row_idx[selected], distance[selected], target_idx[selected]))
        ]
        selected = selected[_rank_within_groups(target_idx[selected]) < k]
        yield targets["target_no"][target_idx[selected]], _rank_within_groups(
            target_idx[selected]
        ) + 1, distance[selected], row_idx[selected]
        yield from self.nearest(targets[~is_done], k, radius_idx + 1)

    def _first_point(self, day_idx: np.ndarray, min_goal: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self.point_keys,
            day_idx * self.stride + np.searchsorted(self.distinct_goals, min_goal),
        )

    def _best_rows(
        self,
        point_idx: np.ndarray,
        first_row: np.ndarray,
        target_ids: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Return (input index, row) arrays of each point's first ``k`` rows from ``first_row``, skipping self-matches."""
        pair_idx = np.arange(len(point_idx))
        cursor = np.searchsorted(self.row_keys, point_idx * self.stride + first_row)
        results = []
        for _ in range(k):
            is_self_match = self.ids.take(cursor, mode="clip") == target_ids[pair_idx]
            cursor = np.where(
                is_self_match, self.next_other_id.take(cursor, mode="clip"), cursor
            )
            in_bounds = cursor < self.ends[point_idx[pair_idx]]
            pair_idx = pair_idx[in_bounds]
            cursor = cursor[in_bounds] + 1
            results.append((pair_idx, self.rows[cursor - 1]))
        return tuple(map(np.concatenate, zip(*results)))


def _max_min_ratio(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(left, right) / np.minimum(left, right)


def _rank_within_groups(numbers: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group, given group indices sorted in ascending order."""
    counts = np.bincount(numbers)
    return np.arange(len(numbers)) - (np.cumsum(counts) - counts)[numbers]
