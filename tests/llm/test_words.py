"""Property-based tests comparing the vectorized text helpers with plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm import words
from tests.llm.corpus import ascii_lower, split_on_whitespace

TEXTS = st.lists(st.none() | st.text() | st.text("aB é\n\x0b\x00_"), max_size=8)


def to_word_lists(tokenized: words.TokenizedTexts) -> list[list[str]]:
    decoded_words = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.codes).to_pylist()
    ]
    return [
        decoded_words[start:end]
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@given(TEXTS)
def test_split_words_matches_reference_for_each_normalization(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    assert to_word_lists(words.split_words(column, words.PRESERVE_CASE)) == [
        split_on_whitespace(text) for text in texts
    ]
    assert to_word_lists(words.split_words(column, words.LOWER_CASE)) == [
        split_on_whitespace(ascii_lower(text)) for text in texts
    ]
    assert to_word_lists(words.split_words(column, words.NO_PUNCTUATION)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]


@given(TEXTS, st.integers(1, 20))
def test_slice_batches_preserves_all_rows(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text
        for batch_slice in words.slice_batches([batch], "text", max_bytes)
        for text in batch_slice["text"].to_pylist()
    ] == texts


@given(st.lists(st.integers(0, 9)), st.integers(1, 4))
def test_segment_sums_and_splits_match_reference(lengths, max_length):
    offsets = words.lengths_to_offsets(lengths)
    assert words.segment_sums(np.ones(sum(lengths), bool), offsets).tolist() == lengths
    split_offsets, segment_ids = words.split_segments(offsets, max_length)
    assert list(zip(segment_ids, np.diff(split_offsets))) == [
        (segment_id, min(max_length, length - start))
        for segment_id, length in enumerate(lengths)
        for start in range(0, length, max_length)
    ]
