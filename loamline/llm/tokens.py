"""Tokenization using a vocabulary file from the ``tokenizers`` library.

DataFrames store token ids as binary values, with four little-endian bytes per id. Training code
can read them with ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)``.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loamline.llm.tasks import build_binary_array, decode_utf8, flatten_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each worker caches token ids for words within these limits, in a hash table of about 50 MB.
_SLOT_BITS, _WORD_BYTES, _WORD_IDS = 20, 23, 12

_WORDS_PER_CALL = 256

# Cache key padding, indexed by word length. Byte 255 never occurs in valid UTF-8.
_PADDING_MASKS = np.triu(
    np.full((_WORD_BYTES + 2, _WORD_BYTES + 1), 255, np.uint8)
).view(np.uint64)
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(
        2**63, size=_PADDING_MASKS.shape[1], dtype=np.uint64
    )
    | 1
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    sha256: str
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> Vocabulary:
        """Load a local tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

        The content is broadcast, so executors don't need access to the file.
        """
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        definition = spark.sparkContext.broadcast(content.decode())
        return cls(definition, hashlib.sha256(content).hexdigest(), end_id)

    def largest_id(self) -> int:
        """Return the largest token id that can appear in an encoded document."""
        return max(
            self.end_id,
            *_get_encoder(self.definition.value).tokenizer.get_vocab().values(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize UTF-8 ``texts``, append ``end_id`` to each, and return the flat ids and offsets."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(
            ids.astype(TOKEN_ID_DTYPE, copy=False), offsets[1:], self.end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))


class _Encoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in decode_utf8(texts)
        )
        arrays = [np.array(token_ids, TOKEN_ID_DTYPE) for token_ids in id_lists]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *arrays]), np.cumsum(
            [0, *map(len, arrays)]
        )


class _CachingWordEncoder(_Encoder):
    """Encoder that caches token ids per word and calls a byte-level tokenizer only on cache misses.

    Byte-level tokens never cross from non-whitespace into whitespace, so encoding a text is
    equivalent to encoding each word with its leading whitespace. The cache is keyed on the full
    word, and an entry is evicted when another word hashes to the same slot.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        max_id = max(vocabulary.values())
        self._token_bytes = np.zeros(max_id + 1, np.int64)
        self._token_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]
        self._keys = np.zeros((2**_SLOT_BITS, _PADDING_MASKS.shape[1]), np.uint64)
        self._ids = np.zeros((2**_SLOT_BITS, _WORD_IDS), np.min_scalar_type(max_id))
        self._counts = np.zeros(2**_SLOT_BITS, np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = flatten_binary_array(_sanitize_utf8(texts))
        is_boundary = _mark_word_starts(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        lengths = np.diff(word_offsets)
        keys = _gather_padded_rows(content, word_offsets[:-1], _WORD_BYTES + 1).view(
            np.uint64
        )
        keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        slots = (keys @ _HASH_MULTIPLIERS >> 64 - _SLOT_BITS).view(np.int64)

        counts = self._counts.take(slots).astype(np.int64)
        is_miss = (counts == 0) | (self._keys.take(slots, axis=0) != keys).any(axis=1)
        cached_ids = self._ids.take(slots[~is_miss], axis=0)[
            np.arange(_WORD_IDS) < counts[~is_miss, None]
        ]
        encoded_ids, counts[is_miss] = self._encode_words(
            content[is_miss.repeat(lengths)], lengths[is_miss]
        )
        self._remember(
            slots[is_miss],
            keys[is_miss],
            lengths[is_miss],
            encoded_ids,
            counts[is_miss],
        )

        is_encoded = is_miss.repeat(counts)
        ids = np.empty(len(is_encoded), TOKEN_ID_DTYPE)
        ids[is_encoded], ids[~is_encoded] = encoded_ids, cached_ids
        return (
            ids,
            np.r_[0, counts.cumsum()][np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(
        self, content: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Encode words in concatenated runs that preserve word boundaries.

        Return the token ids and per-word token counts, derived from the tokens' byte lengths.
        """
        word_offsets = np.r_[0, lengths.cumsum()]
        is_run_boundary = ~_mark_word_starts(content)[word_offsets]
        is_run_boundary[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(
            build_binary_array(content, word_offsets[is_run_boundary])
        )
        token_byte_offsets = np.r_[0, self._token_bytes[ids].cumsum()]
        if token_byte_offsets[-1] != len(content):
            raise ValueError("The byte-level vocabulary lacks a token for some bytes")
        return ids, np.diff(np.searchsorted(token_byte_offsets, word_offsets))

    def _remember(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        cacheable = np.flatnonzero((lengths <= _WORD_BYTES) & (counts <= _WORD_IDS))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        word_indices = cacheable[first_indices]
        self._keys[slots], self._counts[slots] = (
            keys[word_indices],
            counts[word_indices],
        )
        self._ids[slots] = _gather_padded_rows(
            ids, (counts.cumsum() - counts)[word_indices], _WORD_IDS
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return this Python worker's cached encoder.

    It is single-threaded by default because Spark allocates one core per task.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    supports_word_cache = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            not (token["lstrip"] or token["rstrip"])
            and re.fullmatch("[!-~]+", token["content"])
            for token in config.get("added_tokens", [])
        )
    )
    return (
        _CachingWordEncoder(definition) if supports_word_cache else _Encoder(definition)
    )


def _mark_word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines that are known to follow non-whitespace.

    The mask has one extra entry for the end offset. In UTF-8, non-ASCII whitespace starts with C2
    (two-byte sequences) or E1 to E3 (three-byte sequences).
    """
    padded = np.r_[np.zeros(3, np.uint8), content]
    space_indices = np.flatnonzero((content == ord(" ")) | (content == ord("\n")))
    prev3 = padded[space_indices]
    prev2 = padded[space_indices + 1]
    prev1 = padded[space_indices + 2]
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[space_indices] = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    return is_word_start


def _gather_padded_rows(
    values: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a row of ``width`` values from each start index, zero-padded past the end."""
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(decode_utf8(texts), pa.large_string())
