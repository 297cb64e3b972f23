"""Toxicity scoring based on the likelihood ratio between a toxic and a non-toxic ("ordinary") language model.

A text is a sequence of words, and each word is modelled at the byte level (see ``kneser_ney``), so spelling variants
of an insult share statistics. Most words in a toxic text are non-toxic, so each word's toxic likelihood is
interpolated with its non-toxic likelihood. The mean log-likelihood ratio per word is calibrated to a probability
with Platt scaling, fitted on the out-of-fold scores of all labelled texts.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsight.llm.arrays import Texts, list_array, parent_indices, sums
from fundsight.llm.frames import (
    with_arrow_columns,
    split_batches,
    map_batches,
    pack,
    unpack,
)
from fundsight.llm.kneser_ney import (
    context_key,
    log_ratio_weights,
    explode_ngrams,
    extract_word_ngrams,
)
from fundsight.llm.words import Words
from fundsight.operators.joins import salted_join
from fundsight.sources.scratch import (
    clean_up_shuffle_files,
    checkpoint_as_parquet,
    temporary_tables,
)

# Interpolation weight of the toxic model in a word's toxic likelihood. Kept small so only strong evidence counts.
TOXIC_WORD_SHARE = 0.003

# Cost of a false negative relative to a false positive.
MISS_COST = 2

FOLDS = 3
MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Model k holds out fold k, so the last model is trained on all folds.
_MODEL_INDICES = range(FOLDS + 1)
_WEIGHT_COLUMNS = [f"weight_{k}" for k in _MODEL_INDICES]

_BLOCK_BYTES = 4 * 1024 * 1024
_RATIO_DIGITS = 4


class _TextScorer:
    """Scores texts with n-gram weights, broadcasting the weights if they are small enough and joining otherwise."""

    def __init__(self, weights: DataFrame):
        self.weights, self.shipped = weights, None
        if weights.count() * (8 + 4 * len(_MODEL_INDICES)) <= MAX_BROADCAST_BYTES:
            table = weights.toArrow().sort_by("key")
            # Append a zero-weight sentinel entry for missing keys.
            keys = np.append(table["key"].to_numpy(), np.iinfo(np.int64).max)
            model_weights = [
                np.append(table[name].to_numpy(), np.float32(0))
                for name in _WEIGHT_COLUMNS
            ]
            self.shipped = weights.sparkSession.sparkContext.broadcast(
                (keys, model_weights)
            )

    def rate(self, docs: DataFrame, by_fold: bool) -> DataFrame:
        """Add ``log_ratio``, using each text's out-of-fold model if ``by_fold`` and the full model otherwise."""
        if (broadcast_weights := self.shipped) is None:
            return _log_ratios_by_join(docs, self.weights, by_fold)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                _log_ratios(
                    Words.of(Texts.of(texts)), *broadcast_weights.value, by_fold
                )
            ]

        return with_arrow_columns(
            docs, ["text"], "log_ratio double", score_batch, _BLOCK_BYTES
        )


class ToxicityModel(NamedTuple):
    """The toxic and non-toxic language models, with their Platt scaling parameters."""

    rater: _TextScorer
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``log_ratio`` (toxic minus non-toxic log-likelihood, averaged over all words of ``text``) and ``score``.

        The score is between 0 and 1 and increases with the ratio. A null text or one without words has a ratio of 0.
        """
        docs_with_ratios = self.rater.rate(docs, by_fold=False)
        return docs_with_ratios.withColumn(
            "score", 1 / (1 + F.exp(-self.slope * F.col("log_ratio") - self.intercept))
        )


def fit_toxicity_model(
    labelled: DataFrame, false_negative_cost: float = MISS_COST
) -> ToxicityModel:
    """Fit the model on all rows with a non-null ``text`` and a ``toxic`` label of 0 or 1.

    Each word is counted once per text, so a repetitive text cannot dominate its class; duplicate rows are each
    counted. If either class has no rows, all texts get the same score: the smoothed proportion of toxic rows.
    """
    examples = labelled.selectExpr(
        "string(text) AS text", "try_cast(toxic AS int) AS toxic"
    ).filter("text IS NOT NULL AND toxic IN (0, 1)")
    with temporary_tables(labelled.sparkSession) as materialize:
        examples = materialize(examples)
        counts = materialize(_count_ngrams(examples))
        clean_up_shuffle_files(labelled.sparkSession)
        scorer = _TextScorer(
            checkpoint_as_parquet(log_ratio_weights(counts, _MODEL_INDICES))
        )
        # Binning on the asinh scale keeps the number of bins small, regardless of the number of texts.
        by_bin = scorer.rate(examples, by_fold=True).groupBy(
            F.round(F.asinh("log_ratio"), _RATIO_DIGITS)
        )
        bins = by_bin.agg(
            F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
        ).collect()
    asinh_ratios, toxic_counts, ordinary_counts = (
        np.array(sorted(bins), float).reshape(-1, 3).T
    )
    return ToxicityModel(
        scorer,
        *_fit_platt_scaling(
            np.sinh(asinh_ratios), false_negative_cost * toxic_counts, ordinary_counts
        ),
    )


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count n-grams per class and model. Words are aggregated first, so each is split into n-grams only once."""
    count_exprs = {
        f"{name}_{k}": F.when(F.col("fold") != k, F.col(name)).otherwise(0)
        for name in ("toxic", "ordinary")
        for k in _MODEL_INDICES
    }
    word_counts = map_batches(
        examples, _count_words, "fold int, word binary, toxic long, ordinary long"
    )
    vocabulary = word_counts.groupBy("word").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )
    return (
        explode_ngrams(vocabulary)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BLOCK_BYTES):
        words = Words.of(Texts.of(batch["text"]))
        vocab_size = max(len(words.vocabulary), 1)
        text_word_keys = np.sort(parent_indices(words.offsets) * vocab_size + words.ids)
        text_indices, word_ids = np.divmod(
            text_word_keys[np.diff(text_word_keys, prepend=-1) > 0], vocab_size
        )
        fold_word_keys = _assign_folds(words)[text_indices] * vocab_size + word_ids
        total_counts = np.bincount(fold_word_keys)
        toxic_counts = np.bincount(
            fold_word_keys, batch["toxic"].to_numpy()[text_indices]
        ).astype(np.int64)
        observed_keys = np.flatnonzero(total_counts)
        yield pa.record_batch(
            {
                "fold": (observed_keys // vocab_size).astype(np.int32),
                "word": words.vocabulary.take(observed_keys % vocab_size).cast(
                    pa.binary()
                ),
                "toxic": toxic_counts[observed_keys],
                "ordinary": (total_counts - toxic_counts)[observed_keys],
            }
        )


def _assign_folds(words: Words) -> np.ndarray:
    """Assign each text to a fold by its word count, so that duplicates share a fold."""
    return np.diff(words.offsets) % FOLDS


def _select_model_indices(words: Words, by_fold: bool) -> np.ndarray:
    return (
        _assign_folds(words)
        if by_fold
        else np.full(len(words.offsets) - 1, _MODEL_INDICES[-1])
    )


def _log_ratios(
    words: Words, keys: np.ndarray, model_weights: list[np.ndarray], by_fold: bool
) -> np.ndarray:
    offsets, ngrams = extract_word_ngrams(words.vocabulary)
    ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
    lookup_keys = np.stack((ngrams, context_key(ngrams)))
    key_indices = np.searchsorted(keys, lookup_keys)
    key_indices[keys[key_indices] != lookup_keys] = -1
    model_indices = _select_model_indices(words, by_fold)
    totals = np.zeros(len(words.offsets) - 1)
    for model in np.unique(model_indices):
        word_ratios = sums(
            model_weights[model][key_indices].sum(axis=0, dtype=float)[ngram_indices],
            offsets,
        )
        interpolated = np.logaddexp(
            np.log1p(-TOXIC_WORD_SHARE), np.log(TOXIC_WORD_SHARE) + word_ratios
        )
        totals += sums(interpolated[words.ids], words.offsets) * (
            model_indices == model
        )
    return totals / np.maximum(np.diff(words.offsets), 1)


def _log_ratios_by_join(
    docs: DataFrame, weights: DataFrame, by_fold: bool
) -> DataFrame:
    def tokenize(column: pa.Array) -> tuple:
        words = Words.of(Texts.of(column))
        return _select_model_indices(words, by_fold), list_array(
            words.offsets, words.vocabulary.take(words.ids)
        )

    indexed_docs = checkpoint_as_parquet(
        pack(docs, row_no=F.monotonically_increasing_id())
    )
    tokenized = with_arrow_columns(
        indexed_docs.select("row_no", "row.text"),
        ["text"],
        "model int, words array<binary>",
        tokenize,
    )
    tokens = tokenized.select("row_no", "model", F.explode("words").alias("word"))
    ngrams = explode_ngrams(tokens.select("model", "word").distinct())
    keys = ngrams.withColumn(
        "key", F.explode(F.array("gram", context_key(F.col("gram"))))
    )

    toxic_term = F.nvl(
        F.sum(F.array(*_WEIGHT_COLUMNS)[F.col("model")]), F.lit(0)
    ) + np.log(TOXIC_WORD_SHARE)
    ordinary_term = F.lit(np.log1p(-TOXIC_WORD_SHARE))
    interpolated = F.greatest(toxic_term, ordinary_term) + F.log1p(
        F.exp(-F.abs(toxic_term - ordinary_term))
    )
    word_ratios = (
        salted_join(keys, weights, ["key"], "left")
        .groupBy("model", "word")
        .agg(interpolated.alias("ratio"))
    )
    doc_ratios = (
        salted_join(tokens, word_ratios, ["model", "word"])
        .groupBy("row_no")
        .agg(F.avg("ratio").alias("log_ratio"))
    )
    return unpack(
        indexed_docs.join(doc_ratios, "row_no", "left").fillna(0, "log_ratio"),
        "log_ratio",
    )


def _fit_platt_scaling(
    ratios: np.ndarray, toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Platt's label smoothing keeps them finite for separable classes."""
    total_counts = toxic_counts + ordinary_counts
    n_toxic = toxic_counts.sum()
    n_ordinary = ordinary_counts.sum()
    prior_params = np.array([0, np.log((n_toxic + 1) / (n_ordinary + 1))])
    if not n_toxic or not n_ordinary:
        return tuple(prior_params.tolist())
    smoothed_positives = toxic_counts * (n_toxic + 1) / (
        n_toxic + 2
    ) + ordinary_counts / (n_ordinary + 2)
    design_matrix, params = (
        np.column_stack((ratios, np.ones_like(ratios))),
        prior_params,
    )

    def loss(candidate: np.ndarray) -> float:
        return (
            total_counts @ np.logaddexp(0, design_matrix @ candidate)
            - smoothed_positives @ design_matrix @ candidate
        )

    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ params))
        hessian = design_matrix.T * (total_counts * probs * (1 - probs)) @ design_matrix
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (smoothed_positives - total_counts * probs)
        )[0]
        params = min((params + step / 2**halvings for halvings in range(12)), key=loss)
        if np.abs(step).max() < 1e-8:
            break
    return tuple((params if params[0] > 0 else prior_params).tolist())
