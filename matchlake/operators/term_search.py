"""Multi-term substring search in a single pass over the texts, without a cross join.

Terms are matched as exact substrings. Use ``WatchListMatcher`` for a small, manually curated list of terms, and
``DictionaryMatcher`` for terms that are derived from the data and grow with it.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators import bloom
from matchlake.operators.relational import with_column_no_pushdown, distinct_values

MAX_WATCHED_TERMS = 1000

# Prefix check interval in bytes: at each multiple, substrings that are not a prefix of any term are pruned.
_STRIDE = 4
_SLICE_BYTES = 2**18
_WHOLE = np.uint64(0xBF58476D1CE4E5B9)
_BEGINNING = np.uint64(0x94D049BB133111EB)


class _TermMatcher(ABC):
    @abstractmethod
    def with_candidates(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, a sorted array of distinct substrings of ``text`` that includes every matching term."""

    def matches(
        self, df: DataFrame, text: Column, output_col: str = "term"
    ) -> DataFrame:
        """Return one row per input row and distinct term found in its ``text``."""
        # Use explode_outer so the optimiser does not infer a filter that evaluates the search twice.
        exploded_df = self.with_candidates(df, text, output_col).withColumn(
            output_col, F.explode_outer(output_col)
        )
        return exploded_df.filter(F.col(output_col).isNotNull())


class WatchListMatcher(_TermMatcher):
    """Match each value of the single-column ``terms`` with a ``contains`` expression, with no false positives."""

    def __init__(self, terms: DataFrame):
        self._terms = distinct_values(terms.toDF("term"), "term", MAX_WATCHED_TERMS)

    def with_candidates(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        empty = F.array().cast("array<string>")
        hits = (
            F.when(F.col("_text").contains(term), F.array(F.lit(term))).otherwise(empty)
            for term in self._terms
        )
        return (
            with_column_no_pushdown(df, "_text", text)
            .withColumn(output_col, F.concat(empty, *hits))
            .drop("_text")
        )


class DictionaryMatcher(_TermMatcher):
    """Match any number of terms without collecting them. ``terms`` has one column and should be materialised.

    A Bloom filter of the term hashes selects candidate substrings, and an equi-join removes the false positives.
    The filter also holds term prefixes, so most start positions are pruned after four bytes.
    """

    def __init__(self, terms: DataFrame):
        self._terms = terms.toDF("term")
        byte_length = F.octet_length("term")
        n_hashes, self._longest = self._terms.agg(
            F.sum(byte_length / _STRIDE + 1), F.max(byte_length)
        ).first()
        hashes_df = self._terms.select(
            F.explode(F.arrow_udf(_term_hashes, "array<bigint>")("term"))
        )
        self._filter = bloom.broadcast_bloom_filter(hashes_df, int(n_hashes or 0))

    def with_candidates(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        broadcast_filter = self._filter
        max_term_bytes = self._longest or 0

        def find_batch_candidates(batch: pa.Array) -> pa.Array:
            return _find_candidates(batch, broadcast_filter.value, max_term_bytes)

        candidates = F.arrow_udf(find_batch_candidates, "array<binary>")(text).cast(
            "array<string>"
        )
        return df.withColumn(output_col, F.sort_array(F.array_distinct(candidates)))

    def matches(
        self, df: DataFrame, text: Column, output_col: str = "term"
    ) -> DataFrame:
        return (
            super()
            .matches(df, text, output_col)
            .join(self._terms.toDF(output_col), output_col, "left_semi")
        )


def substring_join(
    df: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Inner join a watch list where ``df[text_col]`` contains ``terms[term_col]`` (case- and accent-sensitive)."""
    return (
        WatchListMatcher(terms.select(term_col))
        .matches(df, F.col(text_col), term_col)
        .join(terms, term_col)
    )


def _to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of an Arrow string array as NumPy arrays."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    return (
        np.frombuffer(data, np.uint8),
        np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1],
    )


def _finalize_hashes(raw_hashes: np.ndarray, salt: np.uint64) -> np.ndarray:
    mixed = (raw_hashes ^ raw_hashes >> 32) * salt
    return (mixed ^ mixed >> 29).view(np.int64)


def _iter_rolling_hashes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    should_extend: Callable[[np.ndarray], np.ndarray | bool],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Extend substrings byte by byte, yielding each length with the active starts, ends and rolling hashes.

    After each stride, keep only the substrings that have not reached their end and whose hash passes ``should_extend``.
    """
    raw_hashes = np.ones(len(starts), np.uint64)
    length = 0
    while len(starts):
        for length in range(length + 1, length + 1 + _STRIDE):
            raw_hashes = (
                raw_hashes + data.take(starts + (length - 1), mode="clip")
            ) * np.uint64(0x9E3779B97F4A7C15)
            yield length, starts, ends, raw_hashes
        is_active = (starts + length < ends) & should_extend(raw_hashes)
        starts = starts[is_active]
        ends = ends[is_active]
        raw_hashes = raw_hashes[is_active]


def _collect_by_row(
    row_indices: list[np.ndarray], values: list[pa.Array], n_rows: int
) -> pa.Array:
    """Group ``values`` by row index into a list array with one list per row."""
    indices = np.concatenate(row_indices)
    offsets = np.concatenate([[0], np.bincount(indices, minlength=n_rows).cumsum()])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.concat_arrays(values).take(np.argsort(indices)),
    )


def _length_hash(lengths: np.ndarray) -> np.ndarray:
    return _finalize_hashes((lengths.astype(np.uint64) + 1) * _BEGINNING, _WHOLE)


def _term_hashes(terms: pa.Array) -> pa.Array:
    """Return each term's hashes: one for its length, one for the full term, and one for its prefix at each stride."""
    data, offsets = _to_bytes_and_offsets(terms)
    lengths = np.diff(offsets)
    row_indices = [np.flatnonzero(terms.is_valid())]
    hashes = [_length_hash(lengths[row_indices[0]])]
    for length, starts, ends, raw_hashes in _iter_rolling_hashes(
        data, offsets[:-1][lengths > 0], offsets[1:][lengths > 0], lambda _: True
    ):
        is_prefix = (starts + length < ends) & (length % _STRIDE == 0)
        for salt, mask in ((_WHOLE, starts + length == ends), (_BEGINNING, is_prefix)):
            row_indices.append(np.searchsorted(offsets, starts[mask], "right") - 1)
            hashes.append(_finalize_hashes(raw_hashes[mask], salt))
    return _collect_by_row(row_indices, list(map(pa.array, hashes)), len(terms))


def _find_candidates(
    texts: pa.Array, bloom_filter: np.ndarray, max_term_bytes: int
) -> pa.Array:
    def might_be_term_length(length: int) -> bool:
        return bloom.might_contain(bloom_filter, _length_hash(np.array([length])))[0]

    def might_be_prefix(raw_hashes: np.ndarray) -> np.ndarray:
        return bloom.might_contain(
            bloom_filter, _finalize_hashes(raw_hashes, _BEGINNING)
        )

    data, offsets = _to_bytes_and_offsets(texts)
    row_indices = [
        np.flatnonzero(np.asarray(texts.is_valid()) & might_be_term_length(0))
    ]
    candidates = [pa.repeat(b"", len(row_indices[0]))]
    for slice_start in range(offsets[0], offsets[-1], _SLICE_BYTES):
        text_ends = np.repeat(
            offsets[1:], np.diff(offsets.clip(slice_start, slice_start + _SLICE_BYTES))
        )
        positions = slice_start + np.arange(len(text_ends))
        for length, starts, ends, raw_hashes in _iter_rolling_hashes(
            data,
            positions,
            np.minimum(text_ends, positions + max_term_bytes),
            might_be_prefix,
        ):
            if might_be_term_length(length):
                hits = starts[
                    (starts + length <= ends)
                    & bloom.might_contain(
                        bloom_filter, _finalize_hashes(raw_hashes, _WHOLE)
                    )
                ]
                buffer = pa.py_buffer(data[hits[:, None] + np.arange(length)].tobytes())
                row_indices.append(np.searchsorted(offsets, hits, "right") - 1)
                candidates.append(
                    pa.Array.from_buffers(
                        pa.binary(length), len(hits), [None, buffer]
                    ).cast(pa.binary())
                )
    return _collect_by_row(row_indices, candidates, len(texts))
