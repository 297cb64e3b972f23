"""Language identification with a byte-level CNN trained on the corpus's own labels.

A softmax over only the known languages would be overconfident on unseen scripts. The network therefore has an extra
noise class, trained on random characters, that absorbs the probability mass of out-of-distribution texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsight.llm import byte_cnn
from fundsight.llm.arrays import (
    Texts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from fundsight.llm.byte_cnn import WINDOW_BYTES, ByteNetwork, extract_windows
from fundsight.llm.frames import with_arrow_columns
from fundsight.operators.joins import Lookup

UNDETERMINED = "und"
MIN_SCORE = 1 / 3

EXAMPLES_PER_LANGUAGE = 1000
MAX_EXAMPLES = 50_000
EXAMPLE_BYTES = 1024

_HAS_LETTER = r"\p{L}"
_TRAINING_WINDOWS = 64
_WINDOWS_PER_BATCH = 4096

_NOISE_EXCERPTS = 1000
_NOISE_CHARS = 256
_NOISE_ALPHABET = 32
_NOISE_WORD_CHARS = 7


class LanguageModel(NamedTuple):
    """A network and its class labels, excluding the final noise class. Without training data, neither is populated."""

    languages: list[str]
    network: ByteNetwork | None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its confidence ``score`` in [0, 1], both computed from ``text`` only.

        The full text is split into windows, whose probabilities are averaged, weighted by length. A text unlike any
        known language gets the closest one with a low score. Null texts and texts without letters get ``und`` with
        score 0, as does every text if the model has no languages.
        """
        predictions = with_arrow_columns(
            docs, ["text"], "lang_pred string, score double", self._predict
        )
        has_letter = F.col("text").rlike(_HAS_LETTER)
        return predictions.withColumns(
            {
                "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(has_letter, F.col("score")).otherwise(0.0),
            }
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Identify languages and keep rows scoring at least ``min_score``. The default keeps bilingual documents.

        If the model has no languages, the threshold is ignored and only texts without letters are dropped.
        """
        meets_threshold = F.col("score") >= (min_score if self.languages else 0)
        return self.identify(docs).filter(
            F.col("text").rlike(_HAS_LETTER) & meets_threshold
        )

    def _predict(self, column: pa.Array) -> tuple:
        if self.network is None:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        texts = Texts.of(column)
        window_counts = -(-texts.lengths // WINDOW_BYTES)
        text_idx = parent_indices(lengths_to_offsets(window_counts))
        starts = texts.offsets[text_idx] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        ends = texts.offsets[text_idx + 1]
        weights = np.minimum(ends - starts, WINDOW_BYTES) / texts.lengths[text_idx]

        scores = np.zeros((len(column), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probabilities = self.network.probabilities(
                extract_windows(texts.data, starts[batch], ends[batch])
            )
            np.add.at(
                scores, text_idx[batch], probabilities[:, :-1] * weights[batch, None]
            )
        return pa.array(self.languages).take(scores.argmax(axis=1)), scores.max(
            axis=1
        ).clip(0, 1)


def fit_language_model(
    labelled_docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    max_examples: int = MAX_EXAMPLES,
    filters_per_width: int = 16,
    steps_per_language: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a sample of the rows with a non-null ``lang`` and at least one letter in ``text``.

    The sample is capped at ``examples_per_language`` excerpts per language and ``max_examples`` in total. Each is up
    to ``EXAMPLE_BYTES`` from anywhere in a text. Sampling is by content hash, so partitioning does not affect it.
    """
    sample = _sample_excerpts(labelled_docs, examples_per_language, max_examples, seed)
    if not len(sample):
        return LanguageModel([], None)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    languages = labels.dictionary.to_pylist()
    rng = np.random.default_rng(seed)
    excerpts = pa.array(
        [*sample["excerpt"].to_pylist(), *_generate_noise_excerpts(rng)], pa.binary()
    )
    class_sizes = np.append(np.bincount(labels.indices), _NOISE_EXCERPTS)
    batches = _generate_training_batches(Texts.of(excerpts), class_sizes, rng)
    steps = steps_per_language * len(class_sizes)
    return LanguageModel(
        languages,
        byte_cnn.train(batches, len(class_sizes), filters_per_width, steps, rng),
    )


def _sample_excerpts(
    labelled_docs: DataFrame, max_per_language: int, max_examples: int, seed: int
) -> pa.Table:
    """Sample excerpts, sorted by language. Each language is downsampled to about twice its cap before the shuffle.

    Duplicate texts share a hash and yield one excerpt, so the sampling rate is based on the distinct hash count.
    """
    eligible_docs = (
        labelled_docs.selectExpr("string(lang) AS lang", "string(text) AS text")
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(_HAS_LETTER))
        .withColumn("draw", F.xxhash64("text", F.lit(seed)))
    )
    start_expr = f"int(pmod(shiftright(draw, 32), greatest(octet_length(text) - {EXAMPLE_BYTES}, 0) + 1)) + 1"
    excerpts = (
        Lookup(
            eligible_docs.select("lang", "draw").distinct().groupBy("lang").count(),
            ["lang"],
        )
        .join_to(eligible_docs)
        .filter(F.pmod("draw", "count") < 2 * max_per_language)
        .selectExpr(
            "lang",
            "draw",
            f"substring(binary(text), {start_expr}, {EXAMPLE_BYTES}) AS excerpt",
        )
        .distinct()
    )
    ranked = excerpts.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = (
        ranked.filter(F.col("place") <= max_per_language)
        .orderBy("place", "lang")
        .limit(max_examples)
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def _generate_noise_excerpts(rng: np.random.Generator) -> Iterator[bytes]:
    """Yield excerpts of random words, each from a narrow code point range of the Basic Multilingual Plane."""
    for range_start in np.geomspace(
        ord("!"), 0xD800 - _NOISE_ALPHABET, _NOISE_EXCERPTS, dtype=int
    ):
        code_points = range_start + rng.integers(_NOISE_ALPHABET, size=_NOISE_CHARS)
        code_points[rng.integers(_NOISE_WORD_CHARS, size=_NOISE_CHARS) == 0] = ord(" ")
        yield "".join(map(chr, code_points)).encode()


def _generate_training_batches(
    excerpts: Texts, class_sizes: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield class-balanced batches of windows and labels. Half are truncated to mimic short texts and final windows.

    Half have up to half of their bytes replaced by noise, so a foreign name or a code does not make a text unknown.
    """
    class_offsets = lengths_to_offsets(class_sizes)
    lengths = excerpts.lengths
    while True:
        labels = rng.integers(len(class_sizes), size=_TRAINING_WINDOWS)
        excerpt_idx = class_offsets[labels] + rng.integers(class_sizes[labels])
        widths = np.minimum(
            rng.integers(8, 2 * WINDOW_BYTES, _TRAINING_WINDOWS), lengths[excerpt_idx]
        )
        starts = excerpts.offsets[excerpt_idx] + rng.integers(
            lengths[excerpt_idx] - widths + 1
        )
        windows = extract_windows(excerpts.data, starts, starts + widths)
        noise_starts = excerpts.offsets[
            rng.integers(class_offsets[-2], class_offsets[-1], _TRAINING_WINDOWS)
        ]
        noise = extract_windows(
            excerpts.data, noise_starts, noise_starts + WINDOW_BYTES
        )
        noise_lengths = rng.uniform(-0.5, 0.5, _TRAINING_WINDOWS) * np.minimum(
            widths, WINDOW_BYTES
        )
        yield np.where(
            np.arange(len(windows))[:, None] < noise_lengths, noise, windows
        ), labels
