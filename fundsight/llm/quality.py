"""Text quality filtering using two fixed rules and outlier detection on text statistics within peer groups."""

import operator
import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsight.llm import mcd
from fundsight.llm.arrays import Texts
from fundsight.llm.frames import with_arrow_columns, pack, unpack
from fundsight.operators.joins import Lookup
from fundsight.sources.scratch import checkpoint_as_parquet, temporary_tables

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

MAX_DISTANCE = 7.0
MIN_PEERS = 50

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (*BASE_STATISTICS, "n_echo_words", "n_lines", "n_capitals", "n_marks")

# Grouping keys in fallback order. A text is compared against the first group with enough rows.
_PEER_GROUPS = (("lang", "source"), ("lang",), ())

# Transforms that make prose statistics roughly normal, each mapped to its scale (the smallest meaningful difference).
# Denominators are smoothed with pseudocounts so that a single word or line cannot make a short text an outlier.
_FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / (n_words + 20))": 0.06,
    "sqrt(n_dup_lines / (n_lines + 2))": 0.1,
    "sqrt(n_repeat_words / (n_words + 20))": 0.1,
    "sqrt(n_echo_words / (n_words + 20))": 0.05,
    "sqrt(n_capitals / (word_chars + 20))": 0.05,
    "sqrt(n_marks / (word_chars + 20))": 0.07,
}

_SYMBOLS = b"#*$%&|<>"
_NOT_STARTING_A_WORD_CHAR = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for the full ``text``, all zero if it is null. Words split on ASCII whitespace.

    - word_chars: code points in words. n_symbols: those among ``#*$%&|<>``.
    - n_capitals: A-Z. n_marks: ASCII digits and punctuation.
    - n_lines: non-blank lines. n_dup_lines: those that duplicate an earlier line.
    - n_repeat_words: words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    - n_echo_words: words identical to the preceding word.
    """

    def compute_statistics(column: pa.Array) -> np.ndarray:
        return np.array(
            [_compute_text_statistics(data) for data in Texts.of(column).each()]
        ).T

    return with_arrow_columns(
        docs,
        ["text"],
        ", ".join(f"{name} long" for name in STATISTICS),
        compute_statistics,
    )


def evaluate_quality(
    doc_stats: DataFrame, max_distance: float = MAX_DISTANCE, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with ``lang``, ``source`` and the ``STATISTICS``.

    ``base_failed`` flags rows with fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` repeated words.
    Each passing row gets its Mahalanobis ``distance`` from the MCD estimate of the passing rows with the same language
    and source, and is kept if that is at most ``max_distance``. Groups smaller than ``min_peers`` fall back to the
    language, then to the whole table. If that is also too small, the distance is null and the row is kept.
    A null lang or source is treated as an ordinary grouping value, and rows are not deduplicated.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    features = F.array(
        *(F.expr(transform) / scale for transform, scale in _FEATURES.items())
    )
    strata = F.array(*map(_stratum_key, _PEER_GROUPS))
    packed = checkpoint_as_parquet(
        pack(doc_stats, base_failed=failed, x=F.when(~failed, features), strata=strata)
    )

    with temporary_tables(doc_stats.sparkSession) as materialize:
        passing_docs = packed.filter("NOT base_failed").select("strata", "x")
        peer_strata = materialize(_resolve_peer_strata(passing_docs, min_peers))
        memberships = passing_docs.select(F.explode("strata").alias("stratum"), "x")
        vectors = materialize(
            Lookup.of_keys(peer_strata, "stratum").join_to(memberships, "left_semi")
        )
        estimates = Lookup(
            mcd.fit_robust_covariance(vectors, len(_FEATURES)), ["stratum"]
        )
        peer_estimates = Lookup(estimates.join_to(peer_strata), ["finest"])

    scored = peer_estimates.join_to(
        packed.withColumn("finest", F.col("strata")[0]), "left"
    )
    scored = scored.withColumn("distance", F.sqrt(mcd.squared_distance(len(_FEATURES))))
    should_keep = ~F.col("base_failed") & F.nvl(
        F.col("distance") <= max_distance, F.lit(True)
    )
    return unpack(
        scored.withColumn("kept", should_keep), "base_failed", "distance", "kept"
    )


def _stratum_key(columns: Sequence[str]) -> Column:
    return F.xxhash64(
        F.to_json(
            F.array(*(F.col(name).cast("string") for name in columns)).cast(
                "array<string>"
            )
        )
    )


def _resolve_peer_strata(docs: DataFrame, min_peers: int) -> DataFrame:
    """Map each finest-grained stratum to the first stratum in its fallback order with ``min_peers`` rows, if any."""
    counts = docs.groupBy("strata").count()
    groups = counts.selectExpr(
        "strata[0] AS finest", "count", "posexplode(strata) AS (level, stratum)"
    )
    eligible_strata = (
        groups.groupBy("stratum")
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= min_peers)
    )
    candidates = Lookup(eligible_strata, ["stratum"]).join_to(groups)
    return candidates.groupBy("finest").agg(
        F.min_by("stratum", "level").alias("stratum")
    )


def _compute_text_statistics(data: bytes) -> tuple[int, ...]:
    def count_bytes(byte_values: bytes) -> int:
        return len(data) - len(data.translate(None, byte_values))

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data) - count_bytes(_NOT_STARTING_A_WORD_CHAR),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        sum(map(operator.eq, words, words[1:])),
        len(lines),
        count_bytes(string.ascii_uppercase.encode()),
        count_bytes((string.digits + string.punctuation).encode()),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(counts.get, ngrams), np.int64) > 1)
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
