"""SQL expressions for converting between epoch seconds, timestamps and UTC dates.

Dates are computed arithmetically, so results do not depend on the session time zone.
"""

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Epochs outside this range (years 1677 to 2262) are invalid, e.g. milliseconds mistaken for seconds.
EPOCH_LIMIT = 9_223_372_036


def valid_epoch_or_null(seconds: str) -> str:
    """Return the epoch seconds, or null if out of range."""
    return f"CASE WHEN {seconds} >= -{EPOCH_LIMIT} AND {seconds} <= {EPOCH_LIMIT} THEN {seconds} END"


def epoch_to_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return f"timestamp_seconds({valid_epoch_or_null(seconds)})"


def epoch_to_utc_date(seconds: str) -> str:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return f"date_from_unix_date(int(floor({valid_epoch_or_null(seconds)} / {SECONDS_PER_DAY})))"


def periods_since_epoch(timestamp: str, period_seconds: int) -> str:
    """Count the whole periods of the given length between the Unix epoch and the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def timestamp_to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return (
        f"date_from_unix_date(int({periods_since_epoch(timestamp, SECONDS_PER_DAY)}))"
    )


def month_no(day: str) -> str:
    """Return the date's month index, which increases by one each calendar month."""
    return f"(year({day}) * 12 + month({day}) - 1)"


def month_start(month_index: str) -> str:
    """Return the first day of the month for an index produced by ``month_no``."""
    return f"make_date(int({month_index} div 12), int({month_index} % 12) + 1, 1)"
