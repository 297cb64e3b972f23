import string

import corpus_pipeline
from fundsight.sources.dataset import read_table
from fundsight.sources.literals import literal_table
from fundsight.sources.scratch import checkpoint_as_parquet
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    collect_by_doc_id,
    documents,
    generate_text,
    read,
)


def test_each_stage_filters_its_targets_and_preserves_clean_documents(
    spark, typical_data
):
    passage, long_text, (question,) = (
        generate_text(1, 150),
        generate_text(2, 3000),
        read(typical_data, "benchmark", "text")[0],
    )
    # Synthetic documents: one or two that trigger each stage, plus clean ones.
    texts = {
        0: None,
        1: "12 + 34",
        2: long_text,
        3: long_text + " again",
        4: f"{generate_text(3, 300)}<{passage}>{generate_text(4, 300)}",
        5: f"{generate_text(5, 300)}({passage}){generate_text(6, 300)}",
        6: f"{generate_text(7, 100)} {question}",
        **{doc_id: generate_text(doc_id, 100) for doc_id in range(10, 30)},
    }
    rows = [
        (doc_id, text, "en", "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    docs = literal_table(
        spark, rows, read_table(spark, typical_data, "documents").schema
    )
    passthrough_columns = (
        "score",
        "fingerprint",
        "kept_text",
        "contaminated",
        *COLLIDING_COLUMN_NAMES,
    )
    docs = docs.select("*", *(docs.source.alias(name) for name in passthrough_columns))

    expected_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_as_parquet(stage(spark, docs, typical_data))
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(
            sorted(texts.keys() - {row.doc_id for row in docs.collect()})
        )
    assert dropped_ids == [[0, 1], [0, 1, 3], [0, 1, 3], [0, 1, 3, 6]]

    for row in corpus_pipeline.encode_tokens(spark, docs, typical_data).collect():
        assert row.text == texts[row.doc_id].replace(passage, "")
        assert (row.n_chars, row.n_tokens, row.round_trips) == (
            len(row.text),
            len(row.token_ids),
            True,
        )
        assert {row[name] for name in passthrough_columns} == {"web"}


def test_removes_repeated_passages_over_fifty_words_and_keeps_shorter_phrases(
    spark, typical_data
):
    phrase, passage = (
        " ".join(f"{letter}{n:04}" for n in range(n_words))
        for letter, n_words in (("a", 50), ("b", 51))
    )
    unspaced = generate_text(1, 100).replace(" ", "")
    templates = ("one <{}> two", "three ({}) four")
    docs = documents(
        spark,
        [
            template.format(shared)
            for shared in (phrase, passage, unspaced)
            for template in templates
        ],
    )
    actual = collect_by_doc_id(
        corpus_pipeline.cut_repeated_passages(spark, docs, typical_data), "text"
    )
    assert actual == [
        template.format(shared) for shared in (phrase, "", "") for template in templates
    ]


def test_removes_repeated_passages_of_very_short_words(spark, typical_data):
    shortest_passage = " ".join(string.ascii_letters[:51])
    phrase, passage = (
        " ".join(f"{letter}{n:02}" for n in range(n_words))
        for letter, n_words in (("a", 50), ("b", 51))
    )
    templates = ("one <{}> two", "three ({}) four")
    texts = [
        template.format(shared)
        for shared in (phrase, passage, shortest_passage)
        for template in templates
    ]
    docs = documents(spark, [*texts, shortest_passage])
    actual = collect_by_doc_id(
        corpus_pipeline.cut_repeated_passages(spark, docs, typical_data), "text"
    )
    assert actual == [
        template.format(shared) for shared in (phrase, "", "") for template in templates
    ]


def test_handles_edge_cases_and_deduplicates_rows(spark, odd_corpus):
    rows = corpus_pipeline.run(spark, odd_corpus).collect()
    assert all(row.round_trips for row in rows)
    assert [
        [row.doc_id for row in rows].count(doc_id) for doc_id in (0, 7, 14, 20, None)
    ] == [0, 0, 1, 2, 2]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert (
        corpus_pipeline.run(spark, empty_corpus).select("doc_id", "token_ids").collect()
        == []
    )
