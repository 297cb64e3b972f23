import zlib

import numpy as np
import pytest

from fundsight.llm import byte_cnn, queries
from fundsight.llm.language import fit_language_model
from fundsight.sources.literals import literal_table
from tests.llm.corpus import (
    assert_preserves_other_columns,
    collect_by_doc_id,
    documents,
    generate_text,
    read,
)

_SYLLABLES = {"soft": "la le li ma mo é", "hard": "kr tz pf ug ök"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in _SYLLABLES.items()
        for n in range(30)
    ]
    return literal_table(
        spark,
        [*rows, (None, "x"), ("mute", None), ("mute", "123")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps_per_language=40)


def test_predicts_language_of_held_out_documents(spark, typical_data):
    labels = dict(read(typical_data, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, typical_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_every_row_gets_a_prediction(spark, odd_corpus, empty_corpus):
    rows = queries.document_languages(spark, odd_corpus).collect()
    assert len(rows) == len(read(odd_corpus, "documents", "doc_id"))
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {0, 1, 2, 5, None}
    assert queries.document_languages(spark, empty_corpus).count() == 0


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    texts = [
        generate_text(1, 200, _SYLLABLES["soft"])
        + generate_text(2, 2000, _SYLLABLES["hard"]),
        "lalé",
        "42 !",
        None,
    ]
    assert collect_by_doc_id(model.identify(documents(spark, texts)), "lang_pred") == [
        "hard",
        "soft",
        "und",
        "und",
    ]
    assert (
        collect_by_doc_id(model.keep_identified(documents(spark, texts)), "text")
        == texts[:2]
    )


def test_rejects_unknown_scripts_and_keeps_bilingual_texts(spark, model):
    soft, hard = (
        generate_text(99, 150, syllables) for syllables in _SYLLABLES.values()
    )
    unknown = [
        generate_text(1, 80, syllables)
        for syllables in ("на по ст ер", "κα το λη ος", "的 一 是 不 了", "ال من في")
    ]
    known = [
        soft,
        f"{soft} {hard}",
        f"{hard[:60]} {unknown[0][:10]}",
        f"“{soft[:50]}” XQ7ZW9",
    ]
    docs = documents(spark, [*known, *unknown])
    assert collect_by_doc_id(model.keep_identified(docs), "text") == known
    assert set(collect_by_doc_id(model.identify(docs), "lang_pred")) == set(_SYLLABLES)


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(labelled.repartition(5), steps_per_language=40)
    assert refitted.languages == model.languages == ["hard", "soft"]
    assert np.array_equal(refitted.network.filters, model.network.filters)


def test_empty_training_set_predicts_undetermined(spark, labelled):
    assert collect_by_doc_id(
        fit_language_model(labelled.limit(0)).identify(documents(spark, ["text"])),
        "lang_pred",
    ) == ["und"]


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    network = byte_cnn.ByteNetwork(
        *(rng.normal(0, 0.3, weights.shape) for weights in model.network)
    )
    windows = byte_cnn.extract_windows(
        rng.integers(0, 256, 400, np.uint8), np.array([0, 200]), np.array([200, 260])
    )
    labels = np.array([0, 1])

    def loss(weights) -> float:
        return -np.log(
            byte_cnn.ByteNetwork(*weights).probabilities(windows)[[0, 1], labels]
        ).mean()

    for param_index, gradient in enumerate(network.gradients(windows, labels)):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            weights + delta if i == param_index else weights
            for i, weights in enumerate(network)
        ]
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_preserves_other_columns(spark, model):
    assert_preserves_other_columns(model.identify, documents(spark, ["lala", None]))


@pytest.mark.parametrize(
    "filler", ["'lalé'", "string(id)"], ids=["copies", "no letters"]
)
def test_duplicates_and_non_alphabetic_texts_do_not_shrink_training_sample(
    spark, labelled, filler
):
    def fit_with_fillers(n_fillers: int):
        fillers = spark.range(n_fillers).selectExpr(
            "'soft' AS lang", f"{filler} AS text"
        )
        return fit_language_model(
            labelled.unionByName(fillers),
            examples_per_language=10,
            steps_per_language=5,
        )

    baseline_model = fit_with_fillers(1)
    skewed_model = fit_with_fillers(100_000)
    assert skewed_model.languages == baseline_model.languages == ["hard", "soft"]
    assert np.array_equal(skewed_model.network.filters, baseline_model.network.filters)
