"""Batch tokenization with a word-level cache to avoid re-encoding repeated words."""

import re
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from storeline.llm.words import Words, ranges, split_words

_SLOT_BITS = 22
_POOL_IDS = 1 << 23
_WORDS_PER_CALL = 100
# Words made only of lowercase Latin-1 letters need no normalization or splitting.
_SIMPLE_WORD = re.compile("[a-zß-öø-ÿ]+")
_PROBE_TEXT = " Two  words,\tit's\x0b12\x0c3\r\n\u0301é . -\nIt's it's. No."


class Encoder:
    """Encodes full texts using a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer discards whitespace, lowercases and splits off punctuation, texts can be
    encoded word by word. Token ids are then cached in a fixed-size table keyed by each word's
    64-bit hash, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_text = " ".join(
            [
                _PROBE_TEXT,
                *added_tokens,
                *[token[0].upper() + token[1:] for token in added_tokens],
            ]
        )
        probe_words = _normalize_words(pa.array([probe_text])).spelled(slice(None))
        full_text_ids, *per_word_ids = self._encode_texts([probe_text, *probe_words])
        self._by_word = np.array_equal(full_text_ids, np.concatenate(per_word_ids))
        self._bare = _BareModel(self._tokenizer)
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._places = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self._pool = np.empty(_POOL_IDS, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text. Null text produces an empty array."""
        if not self._by_word:
            return self._encode_texts(texts.fill_null("").to_pylist())
        words = _normalize_words(texts)
        starts, counts = self._look_up(words).T
        ends = np.concatenate([[0], np.cumsum(counts)])[words.bounds[1:]]
        return np.split(self._pool[ranges(starts, counts)], ends[:-1])

    def _look_up(self, words: Words) -> np.ndarray:
        """Return each word's pool offset and token count, encoding any cache misses."""
        if self._used > _POOL_IDS:
            self._keys[:], self._used = 0, 0
        slots = (words.hashes >> (64 - _SLOT_BITS)).astype(np.int64)
        spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != words.hashes)
        _, first_per_hash, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_per_hash]
        ids, counts = self._encode_words(words.spelled(unique_misses))
        new_spans = np.stack([self._used + np.cumsum(counts) - counts, counts], axis=1)
        if self._used + len(ids) > len(self._pool):
            self._pool = np.resize(self._pool, self._used + len(ids))
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        unique_slots, first_per_slot = np.unique(
            slots[unique_misses], return_index=True
        )
        self._keys[unique_slots], self._places[unique_slots] = (
            words.hashes[unique_misses[first_per_slot]],
            new_spans[first_per_slot],
        )
        spans[misses] = new_spans[inverse]
        return spans

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count for each word."""
        if not self._bare.agrees:
            return self._encode_in_full(words)
        is_simple = np.fromiter(
            map(bool, map(_SIMPLE_WORD.fullmatch, words)), bool, len(words)
        )
        simple_encoded = self._bare.encode(list(compress(words, is_simple.tolist())))
        other_encoded = self._encode_in_full(
            list(compress(words, (~is_simple).tolist()))
        )
        ids, counts = map(
            np.concatenate, zip(simple_encoded, other_encoded, strict=True)
        )
        order = (
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )
        return (
            ids[ranges((np.cumsum(counts) - counts)[order], counts[order])],
            counts[order],
        )

    def _encode_in_full(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with the full tokenizer, joining them in chunks to reduce call overhead."""
        ids: list[int] = []
        counts = np.zeros(len(words), np.int64)
        for offset in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[offset : offset + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(chunk), add_special_tokens=False)
            ends = np.cumsum([len(word) + 1 for word in chunk])
            word_indices = ends.searchsorted(
                [start for start, _ in encoding.offsets], "right"
            )
            counts[offset : offset + len(chunk)] = np.bincount(
                word_indices, minlength=len(chunk)
            )
            ids += encoding.ids
        return np.array(ids, np.uint32), counts

    def _encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]


class _BareModel:
    """A tokenizer's model without the normalization and splitting rules that dominate its cost.

    ``agrees`` is true if the model uses an end-of-word suffix and produces the same ids as the
    full tokenizer for simple words.
    """

    def __init__(self, full_tokenizer: Tokenizer):
        self._tokenizer = Tokenizer(full_tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        suffix = getattr(full_tokenizer.model, "end_of_word_suffix", None)
        vocabulary = full_tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]
        ] = True
        letters = "".join(_SIMPLE_WORD.findall(bytes(range(256)).decode("latin-1")))
        probe_words = [letters, letters[::-1], *letters]
        ids, counts = self.encode(probe_words)
        expected_ids = full_tokenizer.encode(
            " ".join(probe_words), add_special_tokens=False
        ).ids
        self.agrees = len(counts) == len(probe_words) and ids.tolist() == expected_ids

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count for each simple word."""
        offsets = range(0, len(words), _WORDS_PER_CALL)
        texts = [
            " ".join(words[offset : offset + _WORDS_PER_CALL]) for offset in offsets
        ]
        ids: list[int] = []
        for encoding in self._tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        ):
            ids += encoding.ids
        id_array = np.array(ids, np.uint32)
        return id_array, np.diff(np.flatnonzero(self._ends_word[id_array]), prepend=-1)


def _normalize_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing initial capitals and separating a trailing "." or ",".

    For example, "Word," becomes "word" and ",". Only punctuation and capitals adjacent to a letter
    in a-z are affected, since those letters never combine with them.
    """
    words = split_words(texts)
    raw = np.frombuffer(words.data, np.uint8).copy()

    def is_letter(offsets: np.ndarray, first_letter: str = "a") -> np.ndarray:
        return raw[offsets] - np.uint8(ord(first_letter)) < 26

    raw[words.starts[is_letter(words.starts, "A") & is_letter(words.starts + 1)]] += 32
    last_bytes = raw[words.ends - 1]
    punct_indices = np.flatnonzero(
        ((last_bytes == ord(".")) | (last_bytes == ord(",")))
        & is_letter(words.ends - 2)
    )
    split_offsets = words.ends[punct_indices] - 1
    starts = np.insert(words.starts, punct_indices + 1, split_offsets)
    ends = np.insert(words.ends, punct_indices, split_offsets)
    return Words(
        raw.tobytes(),
        starts,
        ends,
        words.bounds + np.searchsorted(punct_indices, words.bounds),
    )


@lru_cache(maxsize=1)
def get_worker_encoder(definition: str, job: str) -> Encoder:
    """Return the worker process's cached encoder, shared across the tasks of one job."""
    return Encoder(definition)
