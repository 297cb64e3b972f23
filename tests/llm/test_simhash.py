import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from fundsight.llm import queries, simhash
from fundsight.llm.components import connected_components
from fundsight.llm.covering import code_words_within_radius
from fundsight.operators import joins
from fundsight.sources.literals import literal_table
from tests.llm.corpus import (
    assert_rows,
    assert_preserves_other_columns,
    collect_by_doc_id,
    documents,
    generate_text,
    read,
)


def brute_force_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def brute_force_components(
    rows: list[tuple[int | None, int]], max_distance: int
) -> list[int | None]:
    labels = list(range(len(rows)))
    for a, (_, first) in enumerate(rows):
        for b, (_, second) in enumerate(rows[:a]):
            if (
                labels[a] != labels[b]
                and ((first ^ second) % 2**64).bit_count() <= max_distance
            ):
                labels = [
                    labels[b] if label == labels[a] else label for label in labels
                ]
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows, strict=True)
        if doc_id is not None
    ]
    return list(map(dict(sorted(labelled_ids, reverse=True)).get, labels))


def test_near_duplicates_matches_brute_force(spark, any_corpus):
    rows = [
        (doc_id, brute_force_fingerprint(text))
        for doc_id, text in read(any_corpus, "documents", "doc_id", "text")
    ]
    expected = (
        (doc_id, f"{bits:016x}", component_id)
        for (doc_id, bits), component_id in zip(rows, brute_force_components(rows, 3))
    )
    assert_rows(
        queries.near_duplicates(spark, any_corpus).drop("component_size"), expected
    )


def test_each_word_has_exactly_one_nearest_code_word_among_probed_anchors(spark):
    words_df = spark.range(300).select(
        F.pmod(F.xxhash64("id"), F.lit(2**31)).alias("word")
    )
    for word, nearest_anchors, probed_anchors in words_df.select(
        "word", *(code_words_within_radius(F.col("word"), r) for r in (1, 2))
    ).collect():
        assert len(nearest_anchors) == 1 and nearest_anchors[0] in probed_anchors
        assert all((word ^ anchor).bit_count() <= 2 for anchor in probed_anchors)


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(0, 2048), (3, 2048), (3, 5), (5, 50)]
)
def test_components_match_brute_force_for_any_tile_size(spark, max_distance, tile_size):
    rng, fingerprints = random.Random(max_distance), []
    for cluster_size in [150, *[3] * 150]:
        centre = rng.getrandbits(64)
        fingerprints += [
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(cluster_size)
        ]
    rows = [(doc_id, bits - 2**63) for doc_id, bits in enumerate(fingerprints)]
    fingerprints_df = literal_table(spark, rows, "doc_id long, fingerprint long")
    components_df = simhash.with_components(fingerprints_df, max_distance, tile_size)
    assert collect_by_doc_id(components_df, "component_id") == brute_force_components(
        rows, max_distance
    )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(500, 900)),
        (7, None),
        (77, 77),
        (900, 500),
    ]
    expected = [(n, 0) for n in chain] + [(n, 500) for n in range(500, 901)]
    assert_rows(
        connected_components(literal_table(spark, edges, "a long, b long")), expected
    )


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    text = generate_text(0, 2000)
    other_text = generate_text(1, 50)
    rows = [
        (5, text),
        (4, text + " more"),
        (None, text.upper()),
        (7, other_text),
        (7, other_text),
        (7, "x"),
        (None, "y"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        literal_table(spark, [*rows, (9, None), (10, " ")], "doc_id long, text string")
    )
    assert_rows(
        deduplicated_df.drop("fingerprint"),
        [(4, text + " more"), (7, other_text), (7, "x"), (None, "y"), (9, None)],
    )


def test_preserves_other_columns(spark):
    assert_preserves_other_columns(
        simhash.drop_near_duplicates, documents(spark, ["a b", "A b", None])
    )
