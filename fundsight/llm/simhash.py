"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsight.llm.arrays import Texts
from fundsight.llm.components import connected_components
from fundsight.llm.covering import TILE_SIZE, find_similarity_edges
from fundsight.llm.frames import with_arrow_columns, pack, unpack
from fundsight.operators.dedup import deduplicate
from fundsight.operators.joins import Lookup
from fundsight.sources.scratch import checkpoint_as_parquet, temporary_tables

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
SEED = 42

_HASHES_PER_BATCH = np.iinfo(np.uint16).max


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long with the bits that are set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z are lowercased, and every occurrence of a shingle is counted. A text
    with fewer than ``shingle_words`` words is a single shingle. A null text or one without words has fingerprint 0.
    """
    return with_arrow_columns(
        docs,
        ["text"],
        "fingerprint long",
        partial(_compute_fingerprints, shingle_words=shingle_words),
    )


def with_components(
    df: DataFrame, max_distance: int = MAX_DIFFERING_BITS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to a DataFrame with doc_id and fingerprint columns.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``, then grouped into connected
    components. A component's id is its smallest doc_id, or null if all its ids are null. Sharing a doc_id or having
    null fingerprints does not link rows.
    """
    return unpack(
        _assign_components(df, max_distance, tile_size),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Keep the first row of each component, ordered by doc_id and then text, and add its ``fingerprint``.

    Identical rows are also deduplicated. Documents without a near duplicate skip the deduplication shuffle.
    """
    clustered = _assign_components(
        with_fingerprints(docs, shingle_words), max_distance, TILE_SIZE
    )
    order = [F.asc_nulls_last("doc_id"), F.asc_nulls_last("row.text")]
    deduplicated = deduplicate(
        clustered.filter("component_size > 1"), ["component"], order
    )
    return unpack(clustered.filter("component_size = 1").unionByName(deduplicated))


def _assign_components(df: DataFrame, max_distance: int, tile_size: int) -> DataFrame:
    """Return the packed rows with their connected components. Rows with equal fingerprints share one graph node."""
    packed = checkpoint_as_parquet(
        pack(df, doc_id=F.col("doc_id"), node=F.col("fingerprint"))
    )
    with temporary_tables(df.sparkSession) as materialize:
        by_node = packed.filter("node IS NOT NULL").groupBy("node")
        nodes = materialize(
            by_node.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
        )
        edges = find_similarity_edges(
            nodes.selectExpr("node AS fingerprint"), max_distance, tile_size
        )
        duplicate_nodes = materialize(
            nodes.join(connected_components(edges), "node", "left")
            .filter("n > 1 OR component IS NOT NULL")
            .withColumn("component", F.coalesce("component", "node"))
        )
        component_stats = duplicate_nodes.groupBy("component").agg(
            F.min("first_id").alias("smallest"), F.sum("n").alias("size")
        )
        component_lookup = Lookup(
            Lookup(component_stats, ["component"]).join_to(
                duplicate_nodes.select("node", "component")
            ),
            ["node"],
        )
    return component_lookup.join_to(packed, "left").withColumns(
        {
            "component_id": F.coalesce("smallest", "doc_id"),
            "component_size": F.coalesce("size", F.lit(1)),
        }
    )


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    fingerprint_bytes = b"".join(
        _compute_simhash(data.lower().split(), shingle_words)
        for data in Texts.of(column).each()
    )
    return [np.frombuffer(fingerprint_bytes, np.int64)]


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
        ).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
