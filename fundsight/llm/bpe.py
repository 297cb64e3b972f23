"""Encoding and decoding with a byte-level BPE vocabulary.

Each task splits its texts into words, dictionary-encodes them, and applies BPE merges to all distinct words at once
(see ``pair_index``). Partitions are processed a few megabytes at a time, with bounded memory and no shuffle.
"""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from fundsight.llm.arrays import Texts, list_array, lengths_to_offsets
from fundsight.llm.frames import with_arrow_columns
from fundsight.llm.pair_index import Merges, merge_words

INDEXED_BYTES = 4 * 1024 * 1024

# The standard pre-tokenizer regex that byte-level tokenizers use to split text into words.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which the tokenizers library treats as punctuation.
_NEWER_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)

# Bytes that map to their own code point in vocabulary files. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary(NamedTuple):
    """A byte-level BPE tokenizer. Its size depends only on the vocabulary file, not on the corpus."""

    spellings: pa.Array  # token bytes, indexed by token id
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a local file in the JSON format of the tokenizers library. Truncation and padding are not applied."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(non_printable)
        }

        vocab = spec["model"]["vocab"]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_bytes = [b""] * (max([*vocab.values(), *special_ids.values()]) + 1)
        for token, token_id in (vocab | special_ids).items():
            token_bytes[token_id] = (
                token.encode()
                if token in special_ids
                else bytes(map(char_to_byte.get, token))
            )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        merges = Merges.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        return cls(
            pa.array(token_bytes, pa.large_binary()), byte_ids, merges, special_ids
        )

    def encode(self, column: pa.Array) -> list[pa.Array]:
        split = self._splitter(column)
        doc_words = [
            pa.array(split(data.decode(errors="replace")), pa.string())
            for data in Texts.of(column).each()
        ]
        words = pa.concat_arrays(doc_words).dictionary_encode()
        encoded = list_array(
            *reversed(merge_words(*self._first_tokens(words.dictionary), self.merges))
        )
        tokens = encoded.take(words.indices)
        return [
            list_array(
                tokens.offsets.to_numpy()[
                    lengths_to_offsets(list(map(len, doc_words)))
                ],
                tokens.values,
            )
        ]

    def decode(self, column: pa.Array) -> list[list[str]]:
        ids = column.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings)))
        tokens = Texts.of(self.spellings.take(pc.if_else(in_vocab, ids, None)))
        doc_offsets = lengths_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
        return [
            [
                data.decode(errors="replace")
                for data in Texts(tokens.data, tokens.offsets[doc_offsets]).each()
            ]
        ]

    def _splitter(self, column: pa.Array) -> Callable[[str], list[str]]:
        """Build a pre-tokenizer that splits the column's texts into words, treating each special token as one word."""
        pattern = _WORD_PATTERN
        # Excluding the newer characters makes the regex much slower, so only do it if the column contains any.
        if pc.any(
            pc.match_substring_regex(
                column.cast(pa.large_string()), f"[{_NEWER_CHARACTERS}]"
            )
        ).as_py():
            pattern = "(?V1)" + regex.sub(
                r"\\p\{.\}", rf"[\g<0>--[{_NEWER_CHARACTERS}]]", pattern
            )
        find_words = regex.compile(pattern).findall
        special_re = regex.compile(
            f"({'|'.join(map(regex.escape, sorted(self.special_ids, key=len, reverse=True)))})"
        )

        def split(text: str) -> list[str]:
            if not any(special_token in text for special_token in self.special_ids):
                return find_words(text)
            parts = (
                [part] if part in self.special_ids else find_words(part)
                for part in special_re.split(text)
            )
            return [word for part in parts for word in part]

        return split

    def _first_tokens(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and word offsets before BPE merges: one token per byte, or one per special token."""
        texts = Texts.of(words)
        tokens = self.byte_ids[texts.data]
        lengths = texts.lengths
        keep_mask = np.ones(len(texts.data), bool)
        for special_token, token_id in self.special_ids.items():
            if (word_idx := pc.index(words, special_token).as_py()) >= 0:
                start, end = texts.offsets[word_idx : word_idx + 2]
                tokens[start], lengths[word_idx], keep_mask[start + 1 : end] = (
                    token_id,
                    1,
                    False,
                )
        return tokens[keep_mask], lengths_to_offsets(lengths)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = INDEXED_BYTES
) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text``. Null or empty text produces an empty array.

    No special tokens are inserted, but any that appear in the text are encoded with their own ids.
    """
    return with_arrow_columns(
        docs, ["text"], "token_ids array<int>", vocabulary.encode, batch_bytes
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, including special tokens.

    Null or empty arrays produce an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return with_arrow_columns(
        df, ["token_ids"], "decoded_text string", vocabulary.decode
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = INDEXED_BYTES
) -> DataFrame:
    """Apply ``encode`` and ``decode`` in a single pass, using one Python worker per task instead of two."""

    def encode_decode(texts: pa.Array) -> list:
        (ids,) = vocabulary.encode(texts)
        return [ids, *vocabulary.decode(ids)]

    return with_arrow_columns(
        docs,
        ["text"],
        "token_ids array<int>, decoded_text string",
        encode_decode,
        batch_bytes,
    )


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, affixes or dropout is supported"
        )
