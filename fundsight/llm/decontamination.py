"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

A shard is a few megabytes of complete documents within a task, so the corpus is never shuffled. Benchmark phrases
are broadcast to the executors, in as many passes as the benchmark's measured size requires.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsight.llm.arrays import (
    Texts,
    list_array,
    find_marked_runs,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    sums,
)
from fundsight.llm.fm_index import FMIndex
from fundsight.llm.frames import with_arrow_columns
from fundsight.llm.words import Words
from fundsight.sources.scratch import checkpoint_as_parquet

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 1024 * 1024
BENCHMARK_BYTES_PER_PASS = 8 * 1024 * 1024

# Shard alphabet: 0 terminates the shard, 1 terminates a document, and word symbols start at 2.
_SEPARATOR, _FIRST_WORD = 1, 2

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Flag the words in ``text`` that are part of a match with ``window`` consecutive words of a benchmark item.

    ``benchmark`` has item_id and text columns. Items shorter than the window are matched in full, and items with no
    words are skipped. Matching ignores ASCII case, ASCII punctuation and spacing. Adds these columns:

    - n_words, n_hit: total and matched word counts; contaminated: whether any word matched.
    - hit_spans: the maximal runs of matched words, as word and byte ranges.
    - item_ids: matching item IDs, as sorted strings. Rows sharing an ID are one item, and a null ID becomes ``""``.

    A null text has no words. Rows are evaluated independently, so duplicate rows get identical results.
    """
    if window < 1:
        raise ValueError("the window needs at least one word")
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(item_id) + coalesce(octet_length(text), 0) + 8)"
    ).first()[0]
    n_passes = ceil((total_bytes or 1) / bytes_per_pass)

    marked = docs.withColumns(
        {
            "hit_spans": F.array().cast(_SPANS_SCHEMA),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for pass_idx in range(n_passes):
        pass_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_idx
        )
        marked = _search_pass(
            checkpoint_as_parquet(marked) if pass_idx else marked,
            pass_items.toArrow(),
            window,
            shard_bytes,
        )
    return marked.withColumn("contaminated", F.col("n_hit") > 0)


def remove_hit_spans() -> Column:
    """Return an expression for ``text`` with its ``hit_spans`` removed. Null text stays null."""
    clean_segments_expr = """zip_with(
        array_prepend(hit_spans.end, 0), array_append(hit_spans.start, octet_length(text)),
        (since, until) -> string(substring(binary(text), since + 1, until - since)))"""
    return F.when(
        F.col("text").isNotNull(), F.array_join(F.expr(clean_segments_expr), "")
    )


class _Phrases(NamedTuple):
    """Sliding windows over benchmark items, stored as ranges into ``word_ids``."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_no: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = Words.of(Texts.of(items["text"].combine_chunks()))
        n_words = np.diff(words.offsets)
        lengths = np.minimum(n_words, window)
        counts = np.where(n_words > 0, n_words - lengths + 1, 0)
        item_idx = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(words.offsets[:-1], counts)
        return cls(
            words.vocabulary,
            words.ids,
            starts,
            lengths[item_idx],
            item_idx,
            items["item_id"].to_pylist(),
        )


def _search_pass(
    docs: DataFrame, items: pa.Table, window: int, shard_bytes: int
) -> DataFrame:
    """Search the documents for ``items`` and merge the matches with those from previous passes."""
    broadcast_phrases = docs.sparkSession.sparkContext.broadcast(
        tuple(_Phrases.of(items, window))
    )

    def mark_shard(
        column: pa.Array, prev_spans: pa.Array, prev_item_ids: pa.Array
    ) -> tuple:
        texts = Texts.of(column)
        phrases = _Phrases(*broadcast_phrases.value)
        words = Words.of(texts)
        is_hit, doc_item_pairs = _search_shard(words, phrases)

        starts, ends = (
            np.asarray(values) for values in prev_spans.flatten().flatten()[:2]
        )
        is_hit[
            concat_ranges(
                words.offsets[pc.list_parent_indices(prev_spans).to_numpy()] + starts,
                ends - starts,
            )
        ] = True
        item_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
        for doc_idx, item_idx in doc_item_pairs:
            item_ids[doc_idx].add(phrases.item_ids[item_idx])
        return (
            np.diff(words.offsets),
            *_merge_hit_spans(is_hit, words, texts),
            list(map(sorted, item_ids)),
        )

    schema = (
        f"n_words long, n_hit long, hit_spans {_SPANS_SCHEMA}, item_ids array<string>"
    )
    return with_arrow_columns(
        docs, ["text", "hit_spans", "item_ids"], schema, mark_shard, shard_bytes
    )


def _search_shard(
    words: Words, phrases: _Phrases
) -> tuple[np.ndarray, list[list[int]]]:
    """Return a boolean mask of the shard's matched words and the distinct matching (document, item) index pairs."""
    n_words = len(words.ids)
    n_docs = len(words.offsets) - 1
    symbols = np.full(n_words + n_docs + 1, _SEPARATOR, np.int32)
    symbols[np.arange(n_words) + parent_indices(words.offsets)] = (
        words.ids + _FIRST_WORD
    )
    symbols[-1] = 0
    index = FMIndex(symbols)

    word_to_symbol = (
        pc.add(pc.index_in(phrases.vocabulary, words.vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, counts = index.search(
        word_to_symbol[phrases.word_ids], phrases.starts, phrases.lengths
    )
    matched = np.flatnonzero(counts)

    # Items often share a phrase, so deduplicate before locating its occurrences.
    matches = np.column_stack(
        (first_rows[matched], counts[matched], phrases.lengths[matched])
    )
    matches, phrase_to_match = np.unique(matches, axis=0, return_inverse=True)
    match_idx = np.repeat(np.arange(len(matches)), matches[:, 1])
    positions = index.locate(concat_ranges(matches[:, 0], matches[:, 1]))
    doc_idx = parent_indices_at(words.offsets + np.arange(n_docs + 1), positions)

    is_hit = np.zeros(n_words, bool)
    is_hit[concat_ranges(positions - doc_idx, matches[match_idx, 2])] = True
    doc_matches = pd.DataFrame({"match": match_idx, "doc": doc_idx}).drop_duplicates()
    item_matches = pd.DataFrame(
        {"match": phrase_to_match.ravel(), "item": phrases.item_no[matched]}
    ).drop_duplicates()
    return (
        is_hit,
        doc_matches.merge(item_matches)[["doc", "item"]]
        .drop_duplicates()
        .to_numpy()
        .tolist(),
    )


def _merge_hit_spans(
    is_hit: np.ndarray, words: Words, texts: Texts
) -> tuple[np.ndarray, pa.Array]:
    """Return each document's matched word count and its maximal spans of consecutive matched words."""
    starts, ends = find_marked_runs(is_hit, words.offsets)
    doc_idx = parent_indices_at(words.offsets, starts)
    offsets = np.searchsorted(starts, words.offsets)
    word_base = words.offsets[doc_idx]
    byte_base = texts.offsets[doc_idx]
    fields = [
        starts - word_base,
        ends - word_base,
        words.starts[starts] - byte_base,
        words.ends[ends - 1] - byte_base,
    ]
    spans = list_array(offsets, pa.StructArray.from_arrays(fields, _SPAN_FIELDS))
    return sums(ends - starts, offsets).astype(np.int64), spans
