"""Vectorized word splitting, with words represented as byte offsets and 64-bit hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace. The words of text ``i`` start at index ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """Each word's 64-bit hash."""
        return _hash_words(self.data, self.starts, self.ends - self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spelled(self, indices: np.ndarray | slice) -> list[str]:
        """Decode the words at the given indices to strings."""
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.data[start:end].decode(errors="replace") for start, end in spans]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split full texts into words. Null text has no words. ``lower`` lowercases only A-Z."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b" ".join([b"", *encoded, b" " * 8])
    if lower:
        data = data.lower()
    raw = np.frombuffer(data, np.uint8)
    is_whitespace = (raw == 32) | (raw - np.uint8(9) < 5)
    word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2].copy()
    bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )
    return Words(data, starts, ends, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    ends = np.cumsum(lengths, dtype=np.int64)
    indices = np.repeat(starts - ends + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def count_terms(
    words: Words, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term hash, count) arrays, with words hashed to ``hash_bits`` bits."""
    terms = (words.hashes >> (64 - hash_bits)).astype(np.int64)
    packed_keys, counts = np.unique(
        words.owners << hash_bits | terms, return_counts=True
    )
    return packed_keys >> hash_bits, packed_keys & ((1 << hash_bits) - 1), counts


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte chunks, falling back to xxHash for the few long words."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunk ^ lengths.astype(np.uint64) * HASH_MULTIPLIER)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for i in pending.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
