"""Exact sums and means of amounts rounded to a few decimal places.

Summing doubles depends on row order, so means near a rounding tie can differ between runs; summing
decimals is several times slower. Each amount is therefore split into whole units and a scaled fractional
part (e.g. cents). Both are integers, which doubles sum exactly in any order up to 9e15 units.
Larger sums lose precision but never overflow.
"""

from fundsight.functions.numbers import round_half_away, rounded_ratio

MONEY_PLACES = 2
RATIO_PLACES = 4


def whole_part(amount: str) -> str:
    """Round the amount to the nearest integer."""
    return f"rint({amount})"


def fractional_part(amount: str, places: int = MONEY_PLACES) -> str:
    """Return the remainder after ``whole_part``, scaled to an integer (cents for money). It can be negative."""
    return f"rint(({amount} - rint({amount})) * 1e{places})"


def total_from_parts(
    whole_sum: str, fraction_sum: str, places: int = MONEY_PLACES
) -> str:
    """Combine the sums of the whole and fractional parts into a total, as a double."""
    return (
        f"coalesce(double({_as_decimal(whole_sum, fraction_sum, places)}), {whole_sum})"
    )


def mean(
    whole_sum: str, fraction_sum: str, count: str, places: int = MONEY_PLACES
) -> str:
    """Return the mean amount, rounded half away from zero to ``places`` decimals, or null if there are no values."""
    exact_mean = rounded_ratio(
        _as_decimal(whole_sum, fraction_sum, places), count, places
    )
    return f"coalesce({exact_mean}, {round_half_away(f'try_divide({whole_sum}, {count})', places)})"


def _as_decimal(whole_sum: str, fraction_sum: str, places: int) -> str:
    """Return the exact sum as a decimal, or null on overflow, where the fractional part is negligible."""
    return f"(try_cast({whole_sum} AS DECIMAL(18, 0)) + try_cast({fraction_sum} AS DECIMAL(18, 0)) * 1e-{places}BD)"
