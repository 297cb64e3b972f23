"""SQL expressions for numeric cleaning, rounding and safe division."""

# Spark sorts NaN above infinity, so a "< infinity" check excludes both.
INFINITY = "double('inf')"


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def to_bigint(value: str) -> str:
    """Round a double half away from zero to a bigint, or return null if it is NaN, infinite or out of range."""
    limit = f"{2**63}D"
    return f"CASE WHEN {value} >= -{limit} AND {value} < {limit} THEN bigint(round({value})) END"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient if the divisor is positive and finite, otherwise null."""
    return f"CASE WHEN {divisor} > 0 AND {divisor} < {INFINITY} THEN {dividend} / {divisor} END"


def round_half_away(value: str, places: int) -> str:
    """Round a double's shortest decimal representation half away from zero, or return null if it is not finite.

    This matches Spark's ``round``, which converts each value to a string and builds a BigDecimal. Plain arithmetic
    gives the same result when a value's distance from a tie exceeds its floating-point error, so only near ties
    and very large values take the slow path. Adding zero normalises negative zero.
    """
    scaled = f"({value} * 1e{places})"
    is_far_from_tie = (
        f"abs({scaled} - rint({scaled})) + abs({value}) * 1e{places - 15} < 0.5D"
    )
    return (
        f"CASE WHEN {is_far_from_tie} THEN rint({scaled}) / 1e{places} + 0D "
        f"WHEN abs({value}) < {INFINITY} THEN round({value}, {places}) END"
    )


def magnitude_bucket(value: str, width: float = 0.004) -> str:
    """Return a monotonically non-decreasing log-scale bucket index, where ``width`` is the relative bucket width."""
    return f"floor(signum({value}) * log1p(abs({value})) * {round(1 / width)})"


def percentage(part: str, total: str) -> str:
    """Return the unrounded percentage, or null if the total is zero."""
    return f"try_divide(100D * {part}, {total})"


def rounded_ratio(amount: str, count: str, places: int) -> str:
    """Divide an exact amount by a count and round half away from zero, or return null if the count is zero.

    These decimal types give the quotient a scale of 18, enough to distinguish a near tie from an exact tie.
    """
    quotient = (
        f"try_divide(CAST({amount} AS DECIMAL(24, 4)), CAST({count} AS DECIMAL(13, 0)))"
    )
    return f"double(round({quotient}, {places}))"


def rounded_percentage(part: str, total: str) -> str:
    """Return the exact percentage of two counts rounded to two decimal places, or null if the total is zero."""
    return rounded_ratio(f"100 * {part}", total, 2)
