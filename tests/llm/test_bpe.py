import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundsight.llm import bpe, queries
from fundsight.sources.literals import literal_table
from tests.llm.corpus import (
    assert_rows,
    assert_preserves_other_columns,
    collect_by_doc_id,
    documents,
    read,
    sha256,
)

_FRAGMENTS = [
    "a",
    "aa",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "0",
    "-",
    "=",
    ".",
    "é",
    "\u00a0",
    "<|endoftext|>",
    "<|",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.load_default_vocabulary()


def encode_to_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_query_matches_tokenizers_library(spark, tokenizer, any_corpus):
    rows = read(any_corpus, "documents", "doc_id", "text")
    expected = (
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for (doc_id, _), ids in zip(
            rows,
            encode_to_ids(tokenizer, [text or "" for _, text in rows]),
            strict=True,
        )
    )
    assert_rows(queries.token_round_trip(spark, any_corpus), expected)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(_FRAGMENTS)).map("".join)),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, vocabulary, texts):
    (ids,) = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == encode_to_ids(tokenizer, texts)
    assert vocabulary.decode(ids) == [texts]


def test_pretokenization_matches_reference_across_code_points(tokenizer, vocabulary):
    code_points = [
        cp
        for cp in [*range(0x34000), *range(0xE0000, 0xE0200)]
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [f"{char}'s 1{char}1 {char}.\n\n{char}" for char in map(chr, code_points)]
    comparisons = zip(
        code_points,
        vocabulary.encode(pa.array(texts))[0].to_pylist(),
        encode_to_ids(tokenizer, texts),
        strict=True,
    )
    assert [hex(cp) for cp, actual, expected in comparisons if actual != expected] == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, vocabulary
):
    id_lists = [[64, None, -1, 99999, 65], [127, 64], None]
    df = literal_table(spark, enumerate(id_lists), "doc_id long, token_ids array<int>")
    assert collect_by_doc_id(bpe.decode(df, vocabulary), "decoded_text") == [
        "ab",
        tokenizer.decode([127, 64]),
        "",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_preserves_other_columns(spark, vocabulary):
    docs = documents(spark, ["a text", None])
    assert_preserves_other_columns(
        lambda df: bpe.decode(bpe.encode(df, vocabulary), vocabulary), docs
    )
