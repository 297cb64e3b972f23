import re
from collections import Counter

import numpy as np
import pytest

from fundsight.llm import mcd, quality, queries
from fundsight.sources.literals import literal_table
from tests.llm.corpus import (
    assert_preserves_other_columns,
    collect_by_doc_id,
    generate_text,
    read,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        len(words) < 10 or n_repeated_words * 5 > len(words),
    )


def test_metrics_match_brute_force_and_predictions_match_labels(spark, any_corpus):
    rows = queries.document_quality(spark, any_corpus).collect()
    expected = [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in read(any_corpus, "documents", "doc_id", "text")
    ]
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in rows
    )

    labels = dict(read(any_corpus, "labels", "doc_id", "quality"))
    matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.distance is not None and row.doc_id in labels
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_mcd_estimate_is_robust_to_twenty_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 300], [300, 900]])
    centres = {1: [0, 0], 2: [500, -100]}
    rows = [
        (stratum, point.tolist())
        for stratum, centre in centres.items()
        for samples in (
            rng.multivariate_normal([0, 0], covariance, 4000),
            rng.normal([150, -150], 5, (1000, 2)),
        )
        for point in samples + centre
    ]
    estimates = mcd.fit_robust_covariance(
        literal_table(spark, rows, "stratum long, x array<double>"), 2
    ).collect()
    assert len(estimates) == 2
    for stratum, centre, whitening in estimates:
        factor = np.linalg.inv(np.reshape(whitening, (2, 2)))
        assert centre == pytest.approx(centres[stratum], abs=2)
        assert factor @ factor.T == pytest.approx(covariance, rel=0.15)


def test_stratifies_by_source_with_fallback_to_language(spark):
    rows = [(generate_text(n, 100), "en", None) for n in range(200)]
    rows += [(generate_text(n, 100).upper(), "en", "telex") for n in range(30)]
    test_rows = [
        (generate_text(0, 100).upper(), "en", source)
        for source in ("telex", None, "tiny")
    ]
    test_rows += [(generate_text(0, 100), None, None)]
    docs = literal_table(
        spark, [(n, *row) for n, row in enumerate(test_rows + rows)], DOCUMENTS_SCHEMA
    )
    kept_flags = collect_by_doc_id(
        quality.evaluate_quality(quality.with_statistics(docs), min_peers=20), "kept"
    )
    assert kept_flags == [True, False, False, True] + [True] * len(rows)


def test_preserves_other_columns(spark):
    docs = literal_table(
        spark,
        [(0, generate_text(0, 20), "en", "web"), (1, None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    assert_preserves_other_columns(
        lambda df: quality.evaluate_quality(quality.with_statistics(df)), docs
    )
