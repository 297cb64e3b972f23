"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., ICDT 2014).

The anchors are the code words of a Hamming code, which has covering radius one: every word has exactly one home
anchor within one bit. If two words differ in at most t bits, each is within 1 + t bits of the other's home anchor.
Each word therefore probes every anchor in that radius, and each anchor's probe rows are compared with its home rows.

A code over all 64 bits would need about ten thousand probes per fingerprint at distance 3, so each half is coded
separately. Fingerprints within d bits have a half within d // 2 bits, which takes 32 probes and misses no match.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsight.llm.arrays import slice_by_size, concat_ranges
from fundsight.llm.frames import rebatch_by_key
from fundsight.operators.joins import Lookup

COVERING_RADIUS = 1
MAX_DISTANCE = 5
TILE_SIZE = 2048

_HALF_BITS, _PARITY_BITS = 32, 5
_CODE_BITS = 2**_PARITY_BITS - 1
_COMPARISON_BATCH_SIZE = 1 << 20


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` has a ``fingerprint`` column of distinct longs. Each task emits a spanning forest of its matches
    instead of every pair. Skewed anchors are split into tiles of about ``tile_size`` home rows by as many probe rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    assignments = _assign_to_anchors(fingerprints, max_distance // 2)
    is_home = F.col("at_home")
    counts = assignments.groupBy("anchor").agg(
        F.count_if(is_home).alias("homes"), F.count_if(~is_home).alias("n")
    )
    # A fingerprint also probes its home anchor, so an anchor with a single probe row has nothing to compare.
    grids = counts.filter("homes > 0 AND n > 1").select(
        "anchor",
        F.ceil(F.col("homes") / tile_size).alias("height"),
        F.ceil(F.col("n") / tile_size).alias("width"),
    )
    tiles_expr = """IF(at_home,
        transform(sequence(0, width - 1), x -> pmod(xxhash64(fingerprint), height) * width + x),
        transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(fingerprint), width)))"""
    return (
        Lookup(grids, ["anchor"])
        .join_to(assignments)
        .withColumn("tile", F.explode(F.expr(tiles_expr)))
        .select(
            F.concat_ws("/", "anchor", "tile").alias("tile"), "fingerprint", "at_home"
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_compare_tiles, max_distance=max_distance), "a long, b long"
        )
    )


def code_words_within_radius(word: Column, radius: int) -> Column:
    """Return the code words within Hamming distance ``radius`` of a 31-bit word.

    XOR with a bit mask gives a code word if and only if the mask has the same syndrome as the word.
    """
    masks_by_syndrome = [[] for _ in range(_CODE_BITS + 1)]
    for weight in range(radius + 1):
        for bits in combinations(range(_CODE_BITS), weight):
            masks_by_syndrome[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    syndrome_table = F.from_json(F.lit(str(masks_by_syndrome)), "array<array<long>>")
    return F.transform(
        syndrome_table[_syndrome(word)], lambda mask: word.bitwiseXOR(mask)
    )


def _syndrome(word: Column) -> Column:
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if bit + 1 >> row & 1)
        for row in range(_PARITY_BITS)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**row
        for row, mask in enumerate(parity_masks)
    )


def _assign_to_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """For each half of a fingerprint, emit one row for its home anchor and one for every anchor it probes."""
    halves = fingerprints.selectExpr(
        "fingerprint", f"explode(array(0, {_HALF_BITS})) AS shift"
    ).selectExpr("*", f"shiftright(fingerprint, shift) & {2**_CODE_BITS - 1} AS word")

    def assign(radius: int, is_home: bool) -> DataFrame:
        code_words = halves.withColumn(
            "code_word", F.explode(code_words_within_radius(F.col("word"), radius))
        )
        anchor = F.col("shift").cast("long") * 2**_CODE_BITS + F.col("code_word")
        return code_words.select(
            anchor.alias("anchor"), "fingerprint", F.lit(is_home).alias("at_home")
        )

    return assign(COVERING_RADIUS, True).unionByName(
        assign(COVERING_RADIUS + threshold, False)
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tile_idx = batch["tile"].dictionary_encode().indices.to_numpy()
        is_home = batch["at_home"].to_numpy(zero_copy_only=False)
        fingerprints, node_idx = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        bits = fingerprints.view(np.uint64)
        home_nodes = node_idx[is_home]
        probe_nodes = node_idx[~is_home]
        starts, ends = (
            np.searchsorted(tile_idx[~is_home], tile_idx[is_home], side)
            for side in ("left", "right")
        )

        roots = np.arange(len(fingerprints))
        for chunk in slice_by_size(ends - starts, _COMPARISON_BATCH_SIZE):
            counts = ends[chunk] - starts[chunk]
            a = np.repeat(home_nodes[chunk], counts)
            b = probe_nodes[concat_ranges(starts[chunk], counts)]
            is_match = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
            roots = _union_trees(roots, a[is_match], b[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )


def _union_trees(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of every pair ``a[i]``, ``b[i]`` and return each node's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
