import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsight.llm import queries
from fundsight.llm.decontamination import mark_contamination, remove_hit_spans
from fundsight.llm.fm_index import FMIndex
from fundsight.sources.literals import literal_table
from tests.llm.corpus import (
    assert_rows,
    assert_preserves_other_columns,
    collect_by_doc_id,
    documents,
    read,
    sha256,
)

SYMBOLS = st.integers(1, 5)


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(
    texts, items, window: int
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, contaminated word count and matching benchmark item ids for each text."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            ids_by_ngram[words[i : i + window]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in ids_by_ngram}
    results = []
    for words in map(words_of, texts):
        spans = [
            (i, i + n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ids_by_ngram
        ]
        hit_positions = {i for start, end in spans for i in range(start, end)}
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(set().union(*(ids_by_ngram[words[a:b]] for a, b in spans))),
            )
        )
    return results


def benchmark(spark, items):
    return literal_table(spark, items, "item_id long, text string")


@settings(deadline=None, max_examples=200)
@given(
    st.lists(SYMBOLS, max_size=150),
    st.lists(SYMBOLS, min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(text, pattern, sample_rate):
    index = FMIndex(np.array([*text, 0]), sample_rate)
    symbols = np.array([symbol if symbol in text else -1 for symbol in pattern])
    (first,), (count,) = index.search(symbols, np.array([0]), np.array([len(pattern)]))
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_query_matches_brute_force(spark, any_corpus):
    rows = read(any_corpus, "documents", "doc_id", "text")
    results = brute_force_contamination(
        [text for _, text in rows], read(any_corpus, "benchmark", "item_id", "text"), 10
    )
    expected = (
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for (doc_id, _), (n_words, n_hit, item_ids) in zip(rows, results, strict=True)
    )
    assert_rows(queries.benchmark_contamination(spark, any_corpus), expected)


def test_small_shards_and_multiple_passes_match_brute_force(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(50)]
    items = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(2, 7)))) for n in range(12)
    ]
    marked = mark_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        4,
        shard_bytes=100,
        bytes_per_pass=90,
    )
    assert list(
        map(
            tuple,
            marked.orderBy("doc_id").select("n_words", "n_hit", "item_ids").collect(),
        )
    ) == brute_force_contamination(texts, items, 4)


def test_overlapping_spans_merge_and_never_cross_document_boundaries(spark):
    texts = ["é: A b, c d! é a b c", "so a b", "c d", None]
    marked = mark_contamination(
        documents(spark, texts), benchmark(spark, [(1, "a b c d")]), window=3
    )
    assert collect_by_doc_id(marked, "hit_spans") == [
        [(1, 5, 4, 12), (6, 9, 17, 22)],
        [],
        [],
        [],
    ]
    assert collect_by_doc_id(marked.withColumn("rest", remove_hit_spans()), "rest") == [
        "é: ! é ",
        "so a b",
        "c d",
        None,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_by_doc_id(
        mark_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        "contaminated",
    ) == [False]


def test_preserves_other_columns(spark):
    items = benchmark(spark, [(1, "b c")])
    assert_preserves_other_columns(
        lambda docs: mark_contamination(docs, items), documents(spark, ["a b c", None])
    )
