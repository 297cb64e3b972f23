"""Two byte-level Kneser-Ney n-gram models of words, one per class, that back off to a shared model.

The shared model is interpolated Kneser-Ney (Chen and Goodman, 1999) over both classes, with continuation counts at
the lower orders. Each class discounts its own counts and assigns the discounted mass to the shared model, so an
expression that is rare in both classes gets nearly the same probability from each.

An n-gram is a long packing ``ORDER`` bytes, with the predicted byte least significant. Zero bytes pad the start of a
word and mark its end. Several model pairs are fitted at once, in columns suffixed with the model index.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsight.llm.arrays import Texts, list_array, parent_indices, concat_ranges
from fundsight.llm.frames import with_arrow_columns

ORDER = 7
DISCOUNT = 0.75

# A class's own counts outweigh the shared model once a context has been seen about this many times.
SHARED_STRENGTH = 10


def extract_word_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word offsets and packed n-grams: one n-gram per byte, plus one for the end of each word."""
    texts = Texts.of(words)
    padding = (np.arange(len(words) + 1) + 1) * ORDER
    padded = np.zeros(len(texts.data) + padding[-1], np.int64)
    padded[np.arange(len(texts.data)) + padding[parent_indices(texts.offsets)]] = (
        texts.data
    )
    target_idx = concat_ranges((texts.offsets + padding)[:-1], texts.lengths + 1)
    return texts.offsets + np.arange(len(words) + 1), sum(
        padded[target_idx - lag] << 8 * lag for lag in range(ORDER)
    )


def explode_ngrams(words: DataFrame) -> DataFrame:
    """Explode ``word`` into one row per n-gram, in a ``gram`` column."""
    ngrams_df = with_arrow_columns(
        words,
        ["word"],
        "gram array<long>",
        lambda column: [list_array(*extract_word_ngrams(column))],
    )
    return ngrams_df.withColumn("gram", F.explode("gram"))


def context_key(ngram):
    """Return the context key for a NumPy array or Column of n-grams. It is negative to avoid colliding with n-grams."""
    return -1 - (F.shiftright(ngram, 8) if isinstance(ngram, Column) else ngram >> 8)


def log_ratio_weights(counts: DataFrame, models: range) -> DataFrame:
    """Compute (key, weight_k) rows from (gram, toxic_k, ordinary_k) counts for each model k.

    An n-gram's toxic-to-ordinary log probability ratio is its own weight plus its context's weight; missing keys have
    weight zero. The shared probability cancels out for unseen n-grams, so scoring does not need the lower orders.
    """
    context_window = Window.partitionBy("context")
    pooled = counts.withColumns(
        {f"n_{k}": F.col(f"toxic_{k}") + F.col(f"ordinary_{k}") for k in models}
    )

    def compute_factors(count: Column, shared_prob: Column) -> tuple[Column, Column]:
        """Return the n-gram and context factors that multiply the shared probability to give the class probability."""
        backoff_mass = SHARED_STRENGTH + DISCOUNT * F.count_if(count > 0).over(
            context_window
        )
        discounted = F.greatest(count - DISCOUNT, F.lit(0))
        return 1 + discounted / (backoff_mass * shared_prob), backoff_mass / (
            F.sum(count).over(context_window) + SHARED_STRENGTH
        )

    factors = [
        [
            compute_factors(F.col(f"{label}_{k}"), F.col(f"p_{k}"))
            for label in ("toxic", "ordinary")
        ]
        for k in models
    ]

    def build_entry(key: Column, factor_idx: int) -> Column:
        weights = (
            F.log(toxic[factor_idx] / ordinary[factor_idx]).cast("float")
            for toxic, ordinary in factors
        )
        return F.struct(
            key.alias("key"),
            *(weight.alias(f"weight_{k}") for k, weight in zip(models, weights)),
        )

    deduped_context_key = F.when(
        F.col("gram") == F.min("gram").over(context_window), context_key(F.col("gram"))
    )
    entries = F.array(
        build_entry(F.col("gram"), 0), build_entry(deduped_context_key, 1)
    ).alias("entries")
    return (
        _with_interpolated_probabilities(pooled, ORDER, models)
        .select(entries)
        .select(F.inline("entries"))
        .filter("key IS NOT NULL")
    )


def _with_interpolated_probabilities(
    counts: DataFrame, order: int, models: range
) -> DataFrame:
    """Add p_k, the probability of each n-gram's last byte given its context, estimated from the counts n_k.

    At most 256 n-grams share a context or a suffix, so neither the windows nor the joins can be skewed.
    """
    if order == 1:
        counts = counts.withColumns({f"lower_{k}": F.lit(1 / 256) for k in models})
    else:
        counts = counts.withColumn("suffix", F.col("gram") % 256 ** (order - 1))
        continuations = counts.groupBy(F.col("suffix").alias("gram")).agg(
            *(F.count_if(F.col(f"n_{k}") > 0).alias(f"n_{k}") for k in models)
        )
        lower_order_df = _with_interpolated_probabilities(
            continuations, order - 1, models
        )
        suffix_probs = lower_order_df.selectExpr(
            "gram AS suffix", *(f"p_{k} AS lower_{k}" for k in models)
        )
        counts = counts.join(suffix_probs, "suffix", "left")
    counts = counts.withColumn("context", F.shiftright("gram", 8))
    context_window = Window.partitionBy("context")

    def interpolate(count: Column, lower_order_prob: Column) -> Column:
        backoff_mass = DISCOUNT * F.count_if(count > 0).over(context_window)
        mass = F.greatest(count - DISCOUNT, F.lit(0)) + backoff_mass * lower_order_prob
        return F.coalesce(
            F.try_divide(mass, F.sum(count).over(context_window)), lower_order_prob
        )

    return counts.withColumns(
        {f"p_{k}": interpolate(F.col(f"n_{k}"), F.col(f"lower_{k}")) for k in models}
    )
