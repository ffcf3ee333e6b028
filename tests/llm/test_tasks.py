"""Tests for the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storeline.llm.tasks import (
    compress_ints,
    rebatch_by_text_size,
    decompress_ints,
    rebatch_by_group,
)
from storeline.llm.words import split_words
from tests.llm.corpus import words_of

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none() | st.text("ab\x00\x08\t\r\x0e é\u00a0😀", max_size=60), min_size=1
    )
)
def test_split_words_matches_reference_and_hashes_consistently(texts):
    words = split_words(pa.array(texts, pa.string()))
    decoded = words.spelled(np.arange(len(words.hashes)))
    assert decoded == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(decoded))
        == len(set(words.hashes))
        == len(set(zip(decoded, words.hashes)))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 6)), st.integers(1, 9), st.sampled_from([0, 40]))
def test_rebatch_by_group_never_splits_a_group(keys, batch_rows, target_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    groups = [
        group["key"].to_pylist()
        for group in rebatch_by_group(iter(batches), "key", target_size)
    ]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))
    assert target_size or len(groups) == len(set(keys))


def test_rebatch_by_text_size_preserves_all_rows():
    texts = [None, "x" * 5000, "", *["word"] * 50]
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(batches, []) == texts and max(map(len, batches)) <= 4


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_integer_compression_round_trips(values):
    assert (
        decompress_ints(compress_ints(np.array(values, np.int64)), np.int64).tolist()
        == values
    )
