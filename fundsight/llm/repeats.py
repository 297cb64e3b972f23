"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix arrays.

A corpus-wide suffix array would not fit in a single task, so the search uses many small ones:

1. Split texts into pieces such that equal windows have equal anchors (see ``pieces``). Count the anchor hashes to
   filter out pieces with a unique anchor. This step does not shuffle any text.
2. Deduplicate identical pieces, since two copies are enough to detect a repeat.
3. Build one suffix array per anchor (see ``lyndon``), in which repeated windows are adjacent. Skewed anchors with
   too many pieces are first split by extending the anchor until each group is small enough.
4. Join the repeated windows back to every copy of their piece, and merge them into spans per document.

A passage of many short words can have fewer bytes than a window, so a second pass searches with a shorter window.
It only sorts anchors that have a piece outside the first pass's spans, as the others cannot add new matches.

Results are not capped or sampled. Anchors and pieces are identified by 128-bit digests.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsight.llm.arrays import (
    Texts,
    find_equal_runs,
    lengths_to_offsets,
    parent_indices_at,
    slice_by_size,
    find_runs,
)
from fundsight.llm.frames import (
    with_arrow_columns,
    split_batches,
    map_batches,
    pack,
    unpack,
    rebatch_by_key,
)
from fundsight.llm.pieces import Pieces, find_repeated_windows
from fundsight.operators.joins import Lookup
from fundsight.sources.scratch import (
    clean_up_shuffle_files,
    checkpoint_as_parquet,
    temporary_tables,
)

WINDOW_BYTES = 400
PASSAGE_WORDS = 51
MAX_GROUP_PIECES = 64

_MAX_FAN_OUT = 12
_SORT_BATCH_SIZE = 1 << 18
_PIECES_PER_BATCH = 8192

_TEXT_KEY = ["owner", "version"]
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_ANCHOR_SCHEMA = "owner long, version long, start int, anchor long"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_group_pieces: int = MAX_GROUP_PIECES,
    min_words: int = 0,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every substring of ``window`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. A match may overlap itself but never crosses documents. Adds:

    - removed_spans: the maximal removed byte ranges, in order; n_removed: their total length in bytes.
    - kept_bytes: exactly the remaining bytes. kept_text: those bytes decoded, dropping characters split by a span.

    A null text has no spans, empty kept_bytes and a null kept_text. ``doc_id`` may be null or non-unique; duplicate
    rows count as repeats of each other. ``max_group_pieces`` limits suffix array size and does not affect the result.

    With a short window, ``min_words`` preserves common phrases: a span with fewer words (split on ASCII whitespace)
    is kept unless it is at least ``WINDOW_BYTES`` long, which can happen in languages written without spaces.

    ``passage_words`` adds passage_spans without removing more text. These are the maximal byte ranges, in order, that
    are covered by repeats down to the minimum byte length of that many words, and that contain at least that many
    words or ``WINDOW_BYTES``. They include every repeated passage of that many words, even if shorter than a window.
    """
    if window < 1 or max_group_pieces < 2:
        raise ValueError(
            "the window needs at least one byte, and a group at least two pieces"
        )
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage needs at least one word")
    text = F.col("text").cast("string")
    # Texts that share an id are distinguished by a 64-bit hash, and texts without an id by two independent hashes.
    owner = F.coalesce(
        F.col("doc_id").try_cast("long"), F.xxhash64(F.lit("owner"), text)
    )
    keyed_docs = pack(docs, owner=owner, version=F.xxhash64(text))
    texts = keyed_docs.select(*_TEXT_KEY, "row.text")
    spans = _find_repeated_spans(texts, window, max_group_pieces)
    docs_with_spans = keyed_docs.join(
        spans.withColumnRenamed("spans", "removed_spans"), _TEXT_KEY, "left"
    )
    span_cols = ["removed_spans"]
    remove_fn = partial(_remove_spans, min_words=min_words)
    schema = f"removed_spans {_SPANS_SCHEMA}, n_removed long, kept_bytes binary, kept_text string"
    if passage_words is not None:
        # The shortest possible passage consists of one-byte words separated by single spaces.
        extra_spans = _find_repeated_spans(
            texts, min(window, 2 * passage_words - 1), max_group_pieces, known=spans
        )
        docs_with_spans = docs_with_spans.join(
            extra_spans.withColumnRenamed("spans", "passage_spans"), _TEXT_KEY, "left"
        )
        span_cols = [*span_cols, "passage_spans"]
        remove_fn = partial(
            _remove_spans_and_list_passages,
            min_words=min_words,
            passage_words=passage_words,
        )
        schema += f", passage_spans {_SPANS_SCHEMA}"
    return with_arrow_columns(
        unpack(docs_with_spans, *span_cols), ["text", *span_cols], schema, remove_fn
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, max_group_pieces: int, known: DataFrame | None = None
) -> DataFrame:
    """Return the unmerged byte ranges of repeated windows for each text that has any.

    ``known`` is an earlier result for a longer window. If given, windows within its spans may be omitted.
    """
    spark = texts.sparkSession
    fan_out = min(isqrt((window + 1) // 2), _MAX_FAN_OUT)
    reaches = [fan_out**2, fan_out, 1]
    with temporary_tables(spark) as materialize:
        texts = texts.filter(F.octet_length("text") >= window)
        if known is None:
            texts_with_starts = texts.join(
                materialize(_find_unique_pieces(texts, window, reaches[0])),
                _TEXT_KEY,
                "left",
            )
        else:
            texts_with_starts = texts.join(
                materialize(
                    _find_candidate_pieces(
                        texts, known, window, reaches[0], materialize
                    )
                ),
                _TEXT_KEY,
            )
            clean_up_shuffle_files(spark)
        pieces = materialize(
            _extract_pieces_with_context(
                texts_with_starts, window, reaches[0], unlisted=known is None
            )
        )
        clean_up_shuffle_files(spark)
        runs = _with_repeated_windows(pieces, reaches, max_group_pieces, materialize)
        # Runs that start within one window length overlap, so merging them leaves few spans even for periodic text.
        span = F.struct(
            F.min("first").alias("start"), (F.max("last") + window).alias("end")
        )
        merged_runs = runs.groupBy(*_TEXT_KEY, F.floor(F.col("first") / window)).agg(
            span.alias("span")
        )
        spans = checkpoint_as_parquet(
            merged_runs.groupBy(*_TEXT_KEY).agg(F.collect_list("span").alias("spans"))
        )
    clean_up_shuffle_files(spark)
    return spans


def _find_unique_pieces(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """Return each text's start offsets of pieces with a unique anchor, using an aggregation to tolerate hot keys."""
    anchors = map_batches(
        texts, partial(_hash_anchors, window=window, reach=reach), _ANCHOR_SCHEMA
    )
    return (
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in [*_TEXT_KEY, "start"]),
        )
        .filter("n = 1")
        .repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_list("start").alias("starts"))
    )


def _find_candidate_pieces(
    texts: DataFrame,
    known: DataFrame,
    window: int,
    reach: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each text's start offsets of pieces whose anchor repeats and is not confined to ``known`` spans."""
    hash_anchors = partial(_hash_anchors, window=window, reach=reach)
    anchors = materialize(
        map_batches(
            texts.join(known, _TEXT_KEY, "left"),
            hash_anchors,
            f"{_ANCHOR_SCHEMA}, covered boolean",
        )
    )
    clean_up_shuffle_files(texts.sparkSession)
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), F.every("covered").alias("covered")
    )
    candidate_anchors = Lookup(
        anchor_counts.filter("n > 1 AND NOT covered").select("anchor"), ["anchor"]
    )
    return (
        candidate_anchors.join_to(anchors, "left_semi")
        .select(*_TEXT_KEY, "start")
        .distinct()
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_list("start").alias("starts"))
    )


def _extract_pieces_with_context(
    texts: DataFrame, window: int, reach: int, unlisted: bool
) -> DataFrame:
    """Extract the pieces listed in ``starts`` (or all others, if ``unlisted``) with their left and right context."""
    pieces = map_batches(
        texts,
        partial(_extract_pieces, window=window, reach=reach, unlisted=unlisted),
        "owner long, version long, start int, anchor binary, left binary, right binary",
    )
    return pieces.withColumns({"piece": _piece_digest(), "copies": F.lit(1)})


def _with_repeated_windows(
    pieces: DataFrame,
    reaches: list[int],
    max_group_pieces: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per piece and run of repeated windows, adding the run's ``first`` and ``last`` positions."""
    reach, *remaining_reaches = reaches
    distinct_pieces = materialize(
        pieces.groupBy("piece", "anchor", "left", "right").agg(
            F.least(F.sum("copies"), F.lit(2)).alias("copies")
        )
    )
    clean_up_shuffle_files(pieces.sparkSession)
    group_sizes = distinct_pieces.groupBy("anchor").agg(F.sum("copies").alias("size"))
    skewed_anchors = Lookup(
        group_sizes.filter(F.col("size") > max_group_pieces).select("anchor"),
        ["anchor"],
    )

    # Batch groups of similar size together so that their suffix sorts take a similar number of steps.
    groups = (
        skewed_anchors.join_to(distinct_pieces, "left_anti")
        .withColumn("size", F.sum("copies").over(Window.partitionBy("anchor")))
        .filter("size > 1")
        .sortWithinPartitions("size", "anchor")
    )
    runs = map_batches(
        groups,
        partial(_search_groups, reach=reach),
        "piece binary, first int, last int",
    )
    if skewed_anchors.count:
        subpieces = materialize(
            _split_pieces(
                skewed_anchors.join_to(distinct_pieces, "left_semi"),
                reach,
                remaining_reaches[0],
            )
        )
        subpiece_runs = _with_repeated_windows(
            subpieces, remaining_reaches, max_group_pieces, materialize
        )
        runs = runs.unionByName(
            _merge_adjacent_runs(
                subpiece_runs.selectExpr("parent AS piece", "first", "last")
            )
        )
    pieces_with_runs = Lookup(runs, ["piece"]).join_to(pieces)
    return pieces_with_runs.withColumns(
        {name: F.col("start") + F.col(name) for name in ("first", "last")}
    )


def _split_pieces(pieces: DataFrame, reach: int, new_reach: int) -> DataFrame:
    """Split each piece into subpieces with longer anchors.

    A window takes up to ``reach - 1`` bytes from the left context and the rest from the right. Windows that take a
    similar number form a subpiece, whose anchor is extended by all the bytes those windows have in common.
    """
    context_len = reach - 1
    left_len = F.length("left")
    right_len = F.length("right")
    bands = F.sequence(
        F.floor((context_len - right_len) / new_reach), F.floor(left_len / new_reach)
    )
    extend_left = (F.col("band") * new_reach).cast("int")
    extend_right = reach - new_reach - extend_left
    max_left = F.least(left_len, context_len - extend_right)
    max_right = F.least(right_len, context_len - extend_left)
    anchor_extensions = F.substring(
        "left", left_len - extend_left + 1, extend_left
    ), F.substring("right", 1, extend_right)
    subpieces = pieces.withColumn("band", F.explode(bands)).select(
        F.col("piece").alias("parent"),
        (left_len - max_left).alias("start"),
        _digest(F.col("anchor"), _encode_uint16(extend_left), *anchor_extensions).alias(
            "anchor"
        ),
        F.substring("left", left_len - max_left + 1, max_left - extend_left).alias(
            "left"
        ),
        F.substring("right", extend_right + 1, max_right - extend_right).alias("right"),
        "copies",
    )
    return subpieces.withColumn("piece", _piece_digest())


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs within each piece (gaps and islands). Input runs are disjoint, and few per piece."""
    window_spec = Window.partitionBy("piece").orderBy("first")
    cumulative_gap = F.col("last") - F.sum(F.col("last") - F.col("first") + 1).over(
        window_spec
    )
    by_gap = runs.withColumn("skipped", cumulative_gap).groupBy("piece", "skipped")
    return by_gap.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop(
        "skipped"
    )


def _piece_digest() -> Column:
    return _digest(
        F.col("anchor"), _encode_uint16(F.length("left")), F.col("left"), F.col("right")
    )


def _digest(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _encode_uint16(value: Column) -> Column:
    return F.unhex(F.lpad(F.hex(value), 4, "0"))


def _hash_anchors(
    batches: Iterable[pa.RecordBatch], window: int, reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        texts = Texts.of(batch["text"])
        pieces = Pieces.of(texts, window, reach)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, pieces.anchors(texts)), np.uint64
        )
        columns = {"anchor": hashes.view(np.int64)}
        if "spans" in batch.column_names:
            columns["covered"] = _is_covered(pieces, texts, batch["spans"])
        yield pa.record_batch(_piece_locations(batch, texts, pieces) | columns)


def _is_covered(pieces: Pieces, texts: Texts, spans: pa.Array) -> np.ndarray:
    """Return a mask of the pieces that are fully contained in one of their text's spans."""
    text_offsets = texts.offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (
        np.append(0, text_offsets + bounds.to_numpy())
        for bounds in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    return (
        np.maximum.accumulate(ends[order])[
            parent_indices_at(starts[order], pieces.start)
        ]
        >= pieces.end
    )


def _extract_pieces(
    batches: Iterable[pa.RecordBatch], window: int, reach: int, unlisted: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        texts = Texts.of(batch["text"])
        starts_by_text = batch["starts"]
        starts = (
            texts.offsets[pc.list_parent_indices(starts_by_text).to_numpy()]
            + starts_by_text.flatten().to_numpy()
        )
        all_pieces = Pieces.of(texts, window, reach)
        selected_pieces = all_pieces.take(
            np.isin(all_pieces.start, starts, invert=unlisted)
        )
        for offset in range(0, len(selected_pieces.start), _PIECES_PER_BATCH):
            pieces = selected_pieces.take(slice(offset, offset + _PIECES_PER_BATCH))
            columns = {
                "anchor": pa.array(
                    map(xxhash.xxh3_128_digest, pieces.anchors(texts)), pa.binary()
                ),
                "left": texts.excerpts(pieces.start, pieces.anchor_start)
                .to_arrow()
                .cast(pa.binary()),
                "right": texts.excerpts(pieces.anchor_end, pieces.end)
                .to_arrow()
                .cast(pa.binary()),
            }
            yield pa.record_batch(_piece_locations(batch, texts, pieces) | columns)


def _piece_locations(batch: pa.RecordBatch, texts: Texts, pieces: Pieces) -> dict:
    starts = (pieces.start - texts.offsets[pieces.text_no]).astype(np.int32)
    return {name: batch[name].take(pieces.text_no) for name in _TEXT_KEY} | {
        "start": starts
    }


def _search_groups(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        row_indices = np.repeat(np.arange(len(batch)), batch["copies"].to_numpy())
        _, group_sizes = find_equal_runs(
            batch["anchor"].dictionary_encode().indices.to_numpy()[row_indices]
        )
        group_offsets = lengths_to_offsets(group_sizes)
        for chunk in slice_by_size(group_sizes * 2 * reach, _SORT_BATCH_SIZE):
            chunk_rows = row_indices[
                group_offsets[chunk.start] : group_offsets[chunk.stop]
            ]
            left, right = (
                Texts.of(batch[side].take(chunk_rows)) for side in ("left", "right")
            )
            piece_indices, first, last = find_repeated_windows(
                left, right, lengths_to_offsets(group_sizes[chunk]), reach
            )
            columns = [
                batch["piece"].take(chunk_rows[piece_indices]),
                first.astype(np.int32),
                last.astype(np.int32),
            ]
            is_first_copy = np.diff(chunk_rows, prepend=-1) > 0
            yield pa.record_batch(columns, names=["piece", "first", "last"]).filter(
                is_first_copy[piece_indices]
            )


def _remove_spans(
    column: pa.Array, repeated_spans: pa.Array, min_words: int
) -> tuple[list, ...]:
    results = []
    for data, is_valid, windows in zip(
        Texts.of(column).each(), column.is_valid().to_pylist(), repeated_spans
    ):
        spans = _find_passages(data, min_words, windows)
        starts, ends = zip(*spans) if spans else ((), ())
        kept_parts = [
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        ]
        kept_text = (
            "".join(part.decode(errors="ignore") for part in kept_parts)
            if is_valid
            else None
        )
        results.append(
            (spans, sum(ends) - sum(starts), b"".join(kept_parts), kept_text)
        )
    return tuple(map(list, zip(*results)))


def _remove_spans_and_list_passages(
    column: pa.Array,
    repeated_spans: pa.Array,
    extra_spans: pa.Array,
    min_words: int,
    passage_words: int,
) -> tuple[list, ...]:
    rows = zip(Texts.of(column).each(), repeated_spans, extra_spans)
    return *_remove_spans(column, repeated_spans, min_words), [
        _find_passages(data, passage_words, *windows) for data, *windows in rows
    ]


def _find_passages(
    data: bytes, min_words: int, *window_lists: pa.ListScalar
) -> list[tuple[int, int]]:
    """Merge a text's repeated windows and return the spans of at least ``min_words`` words or ``WINDOW_BYTES``."""
    arrays = [windows.values for windows in window_lists if windows.is_valid]
    return [
        (start, end)
        for start, end in (
            _merge_spans(*map(np.asarray, pa.concat_arrays(arrays).flatten()))
            if arrays
            else ()
        )
        if end - start >= WINDOW_BYTES or len(data[start:end].split()) >= min_words
    ]


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    starts, ends = np.sort(starts), np.sort(ends)
    run_starts, run_lengths = find_runs(starts[1:] <= ends[:-1])
    return zip(starts[run_starts].tolist(), ends[run_starts + run_lengths - 1].tolist())
