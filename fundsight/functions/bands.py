"""Fixed bands for bucketing campaign duration and goal amount."""

from itertools import pairwise
from typing import NamedTuple

from fundsight.functions.text import quoted

# Durations outside this range are treated as data errors.
MIN_DURATION_DAYS, MAX_DURATION_DAYS = 1, 120


class Band(NamedTuple):
    """A band's sort key, dashboard label and exclusive upper bound."""

    key: str
    label: str
    limit: int | None


DURATION_BANDS = (
    Band("1_1_to_7_days", "1–7 days", 8),
    Band("2_8_to_14_days", "8–14 days", 15),
    Band("3_15_to_21_days", "15–21 days", 22),
    Band("4_22_to_30_days", "22–30 days", 31),
    Band("5_31_to_45_days", "31–45 days", 46),
    Band("6_46_to_60_days", "46–60 days", 61),
    Band("7_over_60_days", "Over 60 days", None),
)

GOAL_BANDS = (
    Band("1_under_1k", "Under $1k", 1_000),
    Band("2_1k_to_5k", "$1k – $5k", 5_000),
    Band("3_5k_to_10k", "$5k – $10k", 10_000),
    Band("4_10k_to_25k", "$10k – $25k", 25_000),
    Band("5_25k_to_50k", "$25k – $50k", 50_000),
    Band("6_50k_to_100k", "$50k – $100k", 100_000),
    Band("7_over_100k", "Over $100k", None),
)


def is_plausible_duration(days: str = "campaign_duration_days") -> str:
    """Check that the duration is in range, using its distance from the midpoint to evaluate ``days`` only once."""
    midpoint = (MIN_DURATION_DAYS + MAX_DURATION_DAYS) / 2
    return f"(abs({days} - {midpoint}D) <= {MAX_DURATION_DAYS - midpoint}D)"


def duration_band(days: str = "campaign_duration_days") -> str:
    """Look up the band key in a constant array indexed by day. Return null for a null or implausible duration."""
    bounds = pairwise(
        [
            MIN_DURATION_DAYS,
            *(band.limit or MAX_DURATION_DAYS + 1 for band in DURATION_BANDS),
        ]
    )
    key_arrays = (
        f"array_repeat({quoted(band.key)}, {end - start})"
        for band, (start, end) in zip(DURATION_BANDS, bounds, strict=True)
    )
    return f"get(concat({', '.join(key_arrays)}), int({days} - {MIN_DURATION_DAYS}))"


def goal_band(goal_usd: str = "goal_usd") -> str:
    """Return the goal's band key, or null for a null goal. Zero and negative goals fall in the first band."""
    *bounded_bands, last_band = GOAL_BANDS
    when_clauses = " ".join(
        f"WHEN {goal_usd} < {band.limit} THEN {quoted(band.key)}"
        for band in bounded_bands
    )
    return f"CASE {when_clauses} WHEN {goal_usd} IS NOT NULL THEN {quoted(last_band.key)} END"


def band_label(key: str, bands: tuple[Band, ...]) -> str:
    """Map a band key to its label."""
    when_clauses = " ".join(
        f"WHEN {quoted(band.key)} THEN {quoted(band.label)}" for band in bands
    )
    return f"CASE {key} {when_clauses} END"
