import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsight.functions import amounts, bands
from fundsight.functions.epochs import EPOCH_LIMIT, epoch_to_utc_date
from fundsight.functions.numbers import round_half_away, rounded_percentage, to_bigint
from fundsight.functions.text import WHITE_SPACE, quoted, strip
from fundsight.sources.literals import literal_table
from tests.rows import SECONDS_PER_DAY, INF, NAN


def evaluate(spark, sql: str, values: list, type_name: str = "double") -> list:
    """Evaluate a SQL expression with each value as column ``x``, preserving input order."""
    df = literal_table(
        spark, enumerate(values), f"position int, x {type_name}"
    ).repartition(2)
    return [result for _, result in sorted(df.selectExpr("position", sql).collect())]


def round_half_up(value: float | Decimal, places: int) -> float:
    return float(
        Decimal(str(value)).quantize(
            Decimal(1).scaleb(-places), ROUND_HALF_UP, Context(prec=400)
        )
    )


@pytest.mark.parametrize("places", [2, 4, 6])
def test_rounding_matches_decimal_at_and_near_ties(spark, places):
    rng = random.Random(places)
    ties = [
        float(f"{rng.randrange(-(10**digits), 10**digits)}5e-{places + 1}")
        for digits in [1, 4, 8, 13] * 500
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (INF, -INF)
    ]
    values = [
        *ties,
        *near_ties,
        *(rng.lognormvariate(5, 8) for _ in range(4000)),
        0.0,
        5e-324,
        1e300,
        -1.7e308,
    ]
    assert evaluate(spark, round_half_away("x", places), values) == [
        round_half_up(value, places) for value in values
    ]


def test_rounding_returns_null_for_non_finite_values_and_avoids_negative_zero(spark):
    assert repr(
        evaluate(spark, round_half_away("x", 2), [NAN, INF, -INF, None, -0.001])
    ) == repr([*[None] * 4, 0.0])


def test_to_bigint_rounds_half_away_from_zero(spark):
    values = [0.5, -0.5, 2.5, 2.49, -(2.0**63), 2.0**63, NAN, INF, None]
    assert evaluate(spark, to_bigint("x"), values) == [
        1,
        -1,
        3,
        2,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


def test_percentage_rounds_half_up(spark):
    assert evaluate(spark, rounded_percentage("23", "x"), [160, 23, 0], "bigint") == [
        14.38,
        100.0,
        None,
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_amount_aggregates_are_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(0)
    cents = [rng.randrange(-(10**6), 10**12) for _ in range(2000)]
    df = literal_table(
        spark, [(amount / 100,) for amount in cents], "x double"
    ).repartition(partitions)
    sum_exprs = (
        f"sum({amounts.whole_part('x')})",
        f"sum({amounts.fractional_part('x')})",
    )
    actual = df.selectExpr(
        amounts.total_from_parts(*sum_exprs), amounts.mean(*sum_exprs, "count(x)")
    ).first()
    total = Decimal(sum(cents)) / 100
    assert actual == (float(total), round_half_up(total / len(cents), 2))


def test_epoch_converts_to_utc_date_only_within_range(spark):
    valid = [
        0,
        -1,
        SECONDS_PER_DAY - 1,
        SECONDS_PER_DAY,
        1609459199,
        EPOCH_LIMIT,
        -EPOCH_LIMIT,
    ]
    invalid = [EPOCH_LIMIT + 1, -EPOCH_LIMIT - 1, 2**63 - 1, -(2**63), None]
    expected = [
        date(1970, 1, 1) + timedelta(days=seconds // SECONDS_PER_DAY)
        for seconds in valid
    ] + [None] * len(invalid)
    assert (
        evaluate(spark, epoch_to_utc_date("x"), valid + invalid, "bigint") == expected
    )


def test_duration_bands_have_inclusive_upper_bounds(spark):
    days = [
        -200_000,
        0,
        1,
        7,
        8,
        14,
        15,
        21,
        22,
        30,
        31,
        45,
        46,
        60,
        61,
        120,
        121,
        None,
    ]
    expected = [None, None, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, None, None]
    assert [
        key and int(key[0])
        for key in evaluate(spark, bands.duration_band("x"), days, "bigint")
    ] == expected
    assert evaluate(spark, bands.is_plausible_duration("x"), days, "bigint") == [
        False
    ] * 2 + [True] * 14 + [False, None]


def test_goal_bands_have_exclusive_upper_bounds(spark):
    goals = [
        -5.0,
        999.99,
        1000.0,
        5000.0,
        10000.0,
        25000.0,
        50000.0,
        99999.99,
        100000.0,
        None,
    ]
    keys = evaluate(spark, bands.goal_band("x"), goals)
    assert [key and int(key[0]) for key in keys] == [1, 1, 2, 3, 4, 5, 6, 6, 7, None]


def test_strip_removes_only_unicode_whitespace(spark):
    padding = "".join(map(chr, WHITE_SPACE))
    texts = [f"{padding}a b{padding}", padding, " a b ", "a\n", "\u200ba\x1f", None]
    assert evaluate(spark, strip("x"), texts, "string") == [
        "a b",
        "",
        "a b",
        "a",
        "\u200ba\x1f",
        None,
    ]


@settings(max_examples=20, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("\\'\"${}%_nu0:"), min_size=1))
def test_quoted_strings_round_trip_through_sql(spark, texts):
    texts = [*texts, "${spark.app.name}", "\\${x}"]
    assert (
        spark.sql(f"SELECT array({', '.join(map(quoted, texts))})").first()[0] == texts
    )
