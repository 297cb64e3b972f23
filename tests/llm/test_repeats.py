import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundsight.llm import queries
from fundsight.llm.arrays import lengths_to_offsets
from fundsight.llm.lyndon import suffix_arrays
from fundsight.llm.repeats import remove_repeats
from fundsight.operators import joins
from fundsight.sources.literals import literal_table
from tests.llm.corpus import (
    assert_rows,
    assert_preserves_other_columns,
    collect_by_doc_id,
    documents,
    generate_text,
    read,
    sha256,
)


def brute_force_spans(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    hashes = [
        [hash(data[pos : pos + window]) for pos in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(value for doc_hashes in hashes for value in doc_hashes)
    spans = [[] for _ in texts]
    for doc_spans, doc_hashes in zip(spans, hashes, strict=True):
        for pos in (pos for pos, value in enumerate(doc_hashes) if counts[value] > 1):
            doc_spans.append(
                (
                    (
                        doc_spans.pop()[0]
                        if doc_spans and doc_spans[-1][1] >= pos
                        else pos
                    ),
                    pos + window,
                )
            )
    return spans


def brute_force_passages(
    texts: list[str | None], n_words: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    return [
        [
            (start, end)
            for start, end in spans
            if end - start >= 400 or len(data[start:end].split()) >= n_words
        ]
        for data, spans in zip(
            encoded, brute_force_spans(texts, 2 * n_words - 1), strict=True
        )
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(1, 3), max_size=60), min_size=1, max_size=5))
def test_lyndon_grouping_sorts_the_suffixes_of_each_text(texts):
    texts = [[*text, 0] for text in texts]
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        base + pos
        for text, base in zip(texts, offsets)
        for pos in sorted(range(len(text)), key=lambda pos: text[pos:])
    ]
    assert suffix_arrays(np.concatenate(texts), offsets).tolist() == expected


def test_repeated_passages_matches_brute_force(spark, any_corpus):
    rows = read(any_corpus, "documents", "doc_id", "text")
    texts = [text for _, text in rows]
    rows_with_spans = zip(
        rows,
        brute_force_spans(texts, 400),
        brute_force_passages(texts, 51),
        strict=True,
    )
    expected = []
    for (doc_id, text), spans, passages in rows_with_spans:
        kept_bytes = bytearray(data := (text or "").encode())
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        removal_stats = (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            sha256(bytes(kept_bytes)),
        )
        expected.append(
            (*removal_stats, sum(end - start for start, end in passages), len(passages))
        )
    assert_rows(queries.repeated_passages(spark, any_corpus), expected)


def test_reports_passages_over_fifty_words_below_removal_threshold(spark, tmp_path):
    # Synthetic data: single-letter words produce the shortest possible passages.
    passage, phrase = (
        " ".join(random.Random(n).choices("abcdefgh", k=n)) for n in (51, 50)
    )
    duplicate_text = f"{generate_text(1, 80)}<{passage}>{generate_text(2, 80)}"
    texts = [
        f"({passage})",
        duplicate_text,
        duplicate_text,
        f"(xx{phrase})",
        f"[xx{phrase}]",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_passages(spark, str(tmp_path))
    full_match = (len(duplicate_text), len(duplicate_text), 1)
    no_match = (0, 0, 0)
    expected = [
        (0, 0, 101, 1),
        (1, *full_match),
        (2, *full_match),
        (3, *no_match),
        (4, *no_match),
        (5, *no_match),
    ]
    assert_rows(
        result_df.select("doc_id", "n_removed", "n_passage_bytes", "n_passages"),
        expected,
    )


@pytest.mark.parametrize(
    ("max_group_pieces", "broadcast_limit"), [(64, joins.BROADCAST_LIMIT_BYTES), (3, 0)]
)
def test_passages_overlapping_removed_spans_are_not_split(
    spark, monkeypatch, max_group_pieces, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(0)
    phrases = [generate_text(n, rng.randint(2, 14), "a b é") for n in range(150)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 6))) for _ in range(60)]
    result_df = remove_repeats(
        documents(spark, texts), 40, max_group_pieces, passage_words=7
    )
    assert [
        list(map(tuple, spans))
        for spans in collect_by_doc_id(result_df, "removed_spans")
    ] == brute_force_spans(texts, 40)
    assert [
        list(map(tuple, spans))
        for spans in collect_by_doc_id(result_df, "passage_spans")
    ] == brute_force_passages(texts, 7)


@pytest.mark.parametrize(
    ("window", "max_group_pieces"), [(1, 2), (12, 2), (20, 3), (20, 64)]
)
def test_splitting_skewed_anchors_preserves_results(spark, window, max_group_pieces):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(60)] + [
        "c"
    ]
    removed_spans = collect_by_doc_id(
        remove_repeats(documents(spark, texts), window, max_group_pieces),
        "removed_spans",
    )
    assert [list(map(tuple, spans)) for spans in removed_spans] == brute_force_spans(
        texts, window
    )


def test_detects_high_frequency_passage_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    passage = generate_text(0, 200)
    texts = [
        generate_text(n, 40) + passage[: 380 + n] + generate_text(-n, 40)
        for n in range(1, 200)
    ]
    removed_spans = collect_by_doc_id(
        remove_repeats(documents(spark, texts)), "removed_spans"
    )
    assert [list(map(tuple, spans)) for spans in removed_spans] == brute_force_spans(
        texts, 400
    )


def test_kept_text_is_valid_utf8_and_matches_do_not_cross_document_boundaries(spark):
    texts = ["1é-abcdef-é2", "3©-abcdef-è4", None, "", "uvw", "xyz", "uvwxyz"]
    result_df = remove_repeats(documents(spark, texts), window=6)
    assert collect_by_doc_id(result_df, "kept_text") == [
        "12",
        "34",
        None,
        "",
        "uvw",
        "xyz",
        "uvwxyz",
    ]
    assert collect_by_doc_id(result_df, "kept_bytes")[:3] == [
        b"1\xc3\xa92",
        b"3\xc2\xa84",
        b"",
    ]


def test_texts_with_same_id_and_colliding_hash_keep_separate_spans(spark):
    candidates_df = spark.range(300_000).selectExpr("md5(string(id)) AS text")
    hash_groups_df = candidates_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("copied"), F.max("text").alias("clean")
    )
    _, duplicate_text, unique_text = hash_groups_df.filter("copied != clean").first()
    docs_df = literal_table(
        spark,
        [(1, duplicate_text), (1, unique_text), (2, duplicate_text)],
        "doc_id long, text string",
    )
    assert_rows(
        remove_repeats(docs_df, 20).select("doc_id", "kept_text"),
        [(1, ""), (1, unique_text), (2, "")],
    )


def test_preserves_other_columns(spark):
    assert_preserves_other_columns(
        lambda df: remove_repeats(df, 4), documents(spark, ["abcde", "bcdef", None])
    )
