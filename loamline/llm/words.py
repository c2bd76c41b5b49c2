"""Vectorized tokenization and 64-bit hashing of words and word n-grams.

A word is a run of letters and digits, or a single Chinese or Japanese character. Case, punctuation
and whitespace are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 2**20

# Code point range covering kana and CJK unified ideographs, which are written without spaces.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in flat arrays.

    The words of text ``i`` span ``borders[i]`` to ``borders[i + 1]``. ``starts`` and ``ends`` are
    code point offsets into the concatenated texts, with one separator after each text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> TokenizedTexts:
        """Tokenize ``texts`` and hash each word."""
        joined = "\n".join(["", *texts, ""]).encode("utf-32-le")
        codes = _build_lowercase_table().take(np.frombuffer(joined, np.uint32))
        is_alnum = codes > 0
        is_cjk = (codes >= _FIRST_UNSPACED) & (codes <= _LAST_UNSPACED)
        is_boundary = (is_alnum[1:] != is_alnum[:-1]) | is_cjk[1:] | is_cjk[:-1]
        starts = np.flatnonzero(is_boundary & is_alnum[1:])
        ends = np.flatnonzero(is_boundary & is_alnum[:-1])
        powers, inverses = (
            _cached_hash_powers()
            if len(codes) <= _POWER_CACHE_SIZE
            else _compute_hash_powers(len(codes))
        )
        prefix_sums = codes * powers[: len(codes)]
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = _mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
        )
        offsets = np.cumsum([0, *map(len, texts)]) + np.arange(len(texts) + 1)
        return cls(
            hashes.view(np.int64), starts, ends, np.searchsorted(starts, offsets)
        )

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word and a mask of those within one text."""
        hashes = self.hashes.view(np.uint64)
        ngram_hashes = hashes.copy()
        is_valid = np.ones(len(hashes), bool)
        for offset in range(1, size):
            ngram_hashes *= np.uint64(_HASH_BASE)
            ngram_hashes[:-offset] += hashes[offset:]
            is_valid[self.borders[self.borders >= offset] - offset] = False
        return ngram_hashes.view(np.int64), is_valid

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.borders, word_indices, side="right") - 1


@dataclass(frozen=True)
class BloomFilter:
    """A single-hash Bloom filter. The number of 64-bit ``cells`` must be a power of two."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, cell_count: int) -> BloomFilter:
        """Build a filter containing ``hashes``."""
        cells = np.zeros(cell_count, np.int64)
        np.bitwise_or.at(cells, hashes >> 6 & cell_count - 1, 1 << (hashes & 63))
        return cls(cells)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but not false negatives."""
        cells = self.cells.take(hashes >> 6 & len(self.cells) - 1)
        return (cells >> (hashes & 63) & 1).astype(bool)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and all others to 0."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    table = np.where(np.strings.isalnum(characters), codes, 0)
    uppercase_codes = np.flatnonzero(np.strings.isupper(characters) & (table > 0))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = (
        np.full(count, pow(_HASH_BASE, exponent, 2**64), np.uint64)
        for exponent in (1, -1)
    )
    return base.cumprod(out=base), inverse.cumprod(out=inverse)


@cache
def _cached_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_hash_powers(_POWER_CACHE_SIZE)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_HASH_BASE)
    hashes ^= hashes >> np.uint64(29)
    return hashes
