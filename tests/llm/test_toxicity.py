import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fundsight.llm import kneser_ney, queries, toxicity
from fundsight.sources.literals import literal_table
from tests.llm.corpus import (
    assert_preserves_other_columns,
    collect_by_doc_id,
    documents,
    generate_text,
    read,
)

# Synthetic insults injected into generated text.
INSULTS = ("grobnik", "grobnak", "skarvo")
TRAINING_EXAMPLES = [
    (
        f"{generate_text(n, 40 + n % 7)} {random.Random(n).choice(INSULTS) * (n % 4 == 0)}",
        int(n % 4 == 0),
    )
    for n in range(200)
]
PROBE_TEXTS = [
    generate_text(900, 50),
    generate_text(901, 50) + " GROBNIK!",
    generate_text(902, 30) + " grobnuk",
    "zzz é",
    "",
    None,
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_EXAMPLES, (None, 1), ("unlabelled", None)]
    return toxicity.fit_toxicity_model(
        literal_table(spark, rows, "text string, toxic int")
    )


def extract_ngrams(word: bytes) -> list[bytes]:
    padded = bytes(kneser_ney.ORDER - 1) + word + b"\0"
    return [padded[pos : pos + kneser_ney.ORDER] for pos in range(len(word) + 1)]


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def build_discounted_model(counts: Counter, strength: float, backoff):
    """Build a textbook discounted n-gram model interpolated with the ``backoff`` model."""
    context_totals = Counter()
    type_counts = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count

    def probability(ngram: bytes) -> float:
        discounted_count = max(counts[ngram] - kneser_ney.DISCOUNT, 0)
        backoff_mass = strength + kneser_ney.DISCOUNT * type_counts[ngram[:-1]]
        return (
            (discounted_count + backoff_mass * backoff(ngram))
            / (context_totals[ngram[:-1]] + strength)
            if backoff_mass
            else backoff(ngram)
        )

    return probability


def build_shared_model(counts: Counter):
    if len(next(iter(counts))) == 1:
        return build_discounted_model(counts, 0, lambda _: 1 / 256)
    lower_order_model = build_shared_model(Counter(ngram[1:] for ngram in counts))
    return build_discounted_model(counts, 0, lambda ngram: lower_order_model(ngram[1:]))


def brute_force_ratios(texts: list[str | None]) -> list[float]:
    words_by_class = [
        [
            word
            for text, toxic in TRAINING_EXAMPLES
            if toxic == label
            for word in set(words_of(text))
        ]
        for label in (0, 1)
    ]
    counts = [
        Counter(ngram for word in class_words for ngram in extract_ngrams(word))
        for class_words in words_by_class
    ]
    shared_model = build_shared_model(counts[0] + counts[1])
    toxic_share = toxicity.TOXIC_WORD_SHARE
    non_toxic_model, toxic_model = (
        build_discounted_model(class_counts, kneser_ney.SHARED_STRENGTH, shared_model)
        for class_counts in counts
    )
    assert sum(
        toxic_model(b"\0\0grob" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)

    def compute_log_ratio(word: bytes) -> float:
        return math.log(
            1
            - toxic_share
            + toxic_share
            * math.prod(
                toxic_model(ngram) / non_toxic_model(ngram)
                for ngram in extract_ngrams(word)
            )
        )

    return [
        sum(map(compute_log_ratio, words)) / max(len(words), 1)
        for words in map(words_of, texts)
    ]


def test_log_ratios_match_reference_models_with_broadcast_or_join(
    spark, model, monkeypatch
):
    expected = pytest.approx(brute_force_ratios(PROBE_TEXTS), abs=1e-6)
    assert (
        collect_by_doc_id(model.score(documents(spark, PROBE_TEXTS)), "log_ratio")
        == expected
    )
    monkeypatch.setattr(model.rater, "shipped", None)
    assert (
        collect_by_doc_id(model.score(documents(spark, PROBE_TEXTS)), "log_ratio")
        == expected
    )


def test_detects_insults_and_unseen_variants(spark, model):
    scores = collect_by_doc_id(model.score(documents(spark, PROBE_TEXTS)), "score")
    assert [score >= queries.TOXIC_FROM_SCORE for score in scores] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_held_out_auc_and_f1_meet_thresholds(spark, large_data):
    labels_by_id = dict(read(large_data, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [
        (labels_by_id[row.doc_id], row.score, row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    labels, scores, predicted = np.array(held_out).T
    assert np.mean(scores[labels == 1, None] > scores[labels == 0]) >= 0.97
    assert 2 * (labels * predicted).sum() / (labels.sum() + predicted.sum()) >= 0.8


def test_scores_every_row(spark, odd_corpus, empty_corpus):
    rows = queries.toxicity_scores(spark, odd_corpus).collect()
    assert len(rows) == len(read(odd_corpus, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert queries.toxicity_scores(spark, empty_corpus).count() == 0


def test_preserves_other_columns(spark, model):
    assert_preserves_other_columns(model.score, documents(spark, ["skarvo", None]))
