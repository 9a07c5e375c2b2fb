"""Word tokenization and n-gram hashing for batches of texts, using flat arrays. These helpers run on executors."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20
_SPACE = ord(" ")


def _build_translation_table(separators: str, *, lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
NO_PUNCTUATION = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()), lower=True
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_values(to_object_array(self.vocabulary))[self.codes]

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the start positions of the n-grams that do not cross a text boundary."""
        text_ends = np.repeat(self.bounds[1:], self.counts())
        return np.flatnonzero(np.arange(n, len(text_ends) + n) <= text_ends)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``column`` each, to bound a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def dictionary_encode_chunks(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split bytes at ``starts`` and dictionary-encode the chunks, returning ``(indices, dictionary)``."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Normalize texts with one of this module's translation tables and split them into words."""
    data, offsets = concat_bytes(texts)
    normalized = np.frombuffer(data.translate(translation_table), np.uint8)
    in_word = normalized != _SPACE
    is_boundary = np.concatenate([[True], ~in_word])
    is_boundary[offsets] = True
    is_word_start = in_word & is_boundary[:-1]
    codes, vocabulary = dictionary_encode_chunks(
        normalized[in_word], np.flatnonzero(is_word_start[in_word])
    )
    return TokenizedTexts(
        np.searchsorted(np.flatnonzero(is_word_start), offsets), codes, vocabulary
    )


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert strings or binaries to Python objects. About ten times faster than ``to_pylist`` for short values."""
    return values.to_numpy(zero_copy_only=False)


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a polynomial hash of each full sliding window of ``n`` hashes along the first axis."""
    count = max(len(hashes) - n + 1, 0)
    gram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        gram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        gram_hashes += hashes[offset : offset + count]
    return gram_hashes


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive segments that make up ``values``. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def split_segments(
    offsets: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into chunks of at most ``max_length``. Return the chunk offsets and each chunk's segment index."""
    n_chunks = -(-np.diff(offsets) // max_length)
    segment_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
    return (
        np.append(
            offsets[segment_indices] + max_length * segment_positions(n_chunks),
            offsets[-1],
        ),
        segment_indices,
    )
