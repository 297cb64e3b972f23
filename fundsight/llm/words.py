"""Tokenize a batch of texts into dictionary-encoded words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fundsight.llm.arrays import Texts, find_marked_runs, lengths_to_offsets

_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, bytes(len(_SEPARATORS))).lower()


class Words(NamedTuple):
    """Tokenized texts. A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased."""

    ids: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array
    offsets: np.ndarray  # index of each text's first word
    starts: np.ndarray  # start and end byte offsets of each word in the batch
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        normalized = texts.data.tobytes().translate(_NORMALIZATION_TABLE)
        starts, ends = find_marked_runs(
            np.frombuffer(normalized, np.uint8) != 0, texts.offsets
        )
        tokens = Texts(
            np.frombuffer(normalized.translate(None, b"\0"), np.uint8),
            lengths_to_offsets(ends - starts),
        )
        encoded = tokens.to_arrow().dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, texts.offsets),
            starts,
            ends,
        )
