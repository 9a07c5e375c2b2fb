"""Pack token ids into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, and no tokens are dropped. Chunks are hash-partitioned into pools
of bounded size. Each pool is packed independently, longest chunk first, into the sequence with the tightest fit.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import words
from matchlake.llm.rows import materialize_for_join, row_key
from matchlake.llm.tokenizing import default_tokenizer_path, load_encoder
from matchlake.storage import markers
from matchlake.storage.scratch import ScratchSpace

SEQUENCE_LENGTH = 2048
POOL_BYTES = 4 * 2**20
LAYOUT_FILE = "_layout.json"

_CHUNKS_SCHEMA = "doc_id long, digest long, offset long, salt long, ids binary"
_SEQUENCES_SCHEMA = """pool long, sequence int, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"""
_TEXT_BATCH_BYTES = 8 * 2**20
_DOCUMENT_OVERHEAD_BYTES = 16
_DUPLICATE_COUNT_THRESHOLD = 16


class Layout(NamedTuple):
    """Metadata for decoding packed rows. Types are NumPy dtypes. ``end_id`` is both the EOS and the padding token."""

    sequence_length: int
    id_type: str
    position_type: str
    end_id: int

    def matrices(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode packed rows into token id and position id matrices, with one row per sequence."""
        return tuple(
            np.frombuffer(
                words.concat_bytes(table[name].combine_chunks())[0], dtype
            ).reshape(-1, self.sequence_length)
            for name, dtype in (
                ("input_ids", self.id_type),
                ("position_ids", self.position_type),
            )
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    pool_bytes: int = POOL_BYTES,
) -> tuple[DataFrame, Layout]:
    """Return the packed sequences, keyed by ``(pool, sequence)``, and their layout.

    ``input_ids`` and ``position_ids`` each hold one matrix row. Positions reset at each segment and are 0 in the
    padding after ``n_tokens``. Segment ``i`` spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and holds the chunk
    of document ``doc_ids[i]`` that starts at token ``doc_offsets[i]``.

    The file at ``tokenizer_path`` is broadcast to executors. Null or empty text yields only the EOS token, duplicate
    rows are preserved, and invalid UTF-8 bytes are replaced with U+FFFD.

    Each pool holds about ``pool_bytes`` of text. Rows with enough duplicates to fill a pool are salted to spread
    them across all pools. If there are no such rows, the result is deterministic regardless of partitioning.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer_file = Path(tokenizer_path or default_tokenizer_path())
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_file.suffix, tokenizer_file.read_bytes())
    )
    encoder = load_encoder(*vocabulary.value)
    layout = Layout(
        sequence_length,
        _smallest_uint_dtype(encoder.n_ids),
        _smallest_uint_dtype(sequence_length),
        encoder.end_id,
    )

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(row_key(text), F.make_valid_utf8(text).alias("text"))
    n_pools, hot_keys = _size_pools(texts, pool_bytes)
    texts = texts.join(hot_keys, "key", "left").select(
        F.col("key.id").alias("doc_id"),
        "key.digest",
        "text",
        F.when(
            F.col("copies").isNotNull(), F.xxhash64("key", F.spark_partition_id())
        ).alias("crowd"),
    )
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, vocabulary, layout), _CHUNKS_SCHEMA
    )
    pool_id = F.pmod(F.xxhash64("doc_id", "digest", "offset", "salt"), F.lit(n_pools))
    pools = chunks.withColumn("pool", pool_id).drop("salt").groupBy("pool")
    return (
        pools.applyInArrow(
            lambda pool_chunks: _pack_pool(layout, pool_chunks), _SEQUENCES_SCHEMA
        ),
        layout,
    )


def write_packed(sequences: DataFrame, layout: Layout, path: str) -> None:
    """Write packed sequences to a new directory as Parquet, then write the layout file as a completion marker."""
    sequences.write.parquet(path)
    markers.write(sequences.sparkSession, f"{path}/{LAYOUT_FILE}", layout._asdict())


def read_packed(spark: SparkSession, path: str) -> tuple[DataFrame, Layout]:
    """Read the sequences and layout written by ``write_packed``."""
    layout = markers.read(spark, f"{path}/{LAYOUT_FILE}")
    if layout is None:
        raise FileNotFoundError(f"{path} holds no complete set of packed sequences")
    return spark.read.schema(_SEQUENCES_SCHEMA).parquet(path), Layout(**layout)


class _OpenBins:
    """Bins indexed by free space, using a segment tree whose nodes store the maximum free space in their subtree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = {}

    def put(self, bin_id: int, free_space: int) -> None:
        if free_space:
            self._bins.setdefault(free_space, []).append(bin_id)
            self._mark(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``size`` and return ``(bin_id, free_space)``, or None if no bin fits."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most[2 * node] < size)
        free_space = node - self._first_leaf
        if len(self._bins[free_space]) == 1:
            self._mark(free_space, 0)
        return self._bins[free_space].pop(), free_space

    def _mark(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most[node] != value:
            self._most[node] = value
            node, value = node // 2, max(value, self._most[node ^ 1])


def best_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack items of size 1 to ``capacity`` in input order using best fit. Returns ``(bin_id, offset)`` per item."""
    bins = _OpenBins(capacity)
    n_bins = 0
    placements = []
    for size in sizes:
        bin_id, free_space = bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins.put(bin_id, free_space - size)
        placements.append((bin_id, capacity - free_space))
    return placements


def _smallest_uint_dtype(n_values: int) -> str:
    return "<u2" if n_values <= 2**16 else "<u4"


def _size_pools(texts: DataFrame, pool_bytes: int) -> tuple[int, DataFrame]:
    """Return the pool count and ``(key, copies)`` for hot keys whose duplicates would overflow a single pool."""
    n_bytes = F.sum(
        F.octet_length("text").cast("long") + _DOCUMENT_OVERHEAD_BYTES
    ).alias("n_bytes")
    with ScratchSpace(texts.sparkSession) as scratch:
        sizes = texts.groupBy("key").agg(F.count("*").alias("copies"), n_bytes)
        sizes, metrics = scratch.save_measured(sizes, total=F.sum("n_bytes"))
        hot_keys = sizes.filter(
            (F.col("copies") > _DUPLICATE_COUNT_THRESHOLD)
            & (F.col("n_bytes") > pool_bytes)
        )
        return math.ceil((metrics["total"] or 1) / pool_bytes), materialize_for_join(
            hot_keys.select("key", "copies")
        )


def _split_into_chunks(
    vocabulary: Broadcast, layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk text. Hot keys get a counter salt, retry-safe in any order as their rows are identical."""
    encoder = load_encoder(*vocabulary.value)
    salt_counters = defaultdict(itertools.count)
    for batch in words.slice_batches(batches, "text", _TEXT_BATCH_BYTES):
        salts = [
            None if seed is None else seed ^ next(salt_counters[seed])
            for seed in batch["crowd"].to_pylist()
        ]
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(layout.id_type), bounds[1:], layout.end_id)
        bounds = bounds + np.arange(len(bounds))
        chunk_bounds, doc_indices = words.split_segments(bounds, layout.sequence_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "digest": batch["digest"].take(doc_indices),
                "offset": chunk_bounds[:-1] - bounds[doc_indices],
                "salt": pa.array(salts, pa.int64()).take(doc_indices),
                "ids": words.to_binary_array(ids, chunk_bounds),
            }
        )


def _pack_pool(layout: Layout, chunks: pa.Table) -> pa.Table:
    chunks = chunks.append_column("size", pc.binary_length(chunks["ids"]))
    chunks = chunks.sort_by(
        [
            ("size", "descending"),
            *((name, "ascending") for name in ("doc_id", "digest", "offset")),
        ]
    )
    sizes = chunks["size"].to_numpy() // np.dtype(layout.id_type).itemsize
    seq_len = layout.sequence_length
    bin_ids, starts = np.array(best_fit(sizes.tolist(), seq_len)).T
    order = np.lexsort([starts, bin_ids])
    chunks, sizes, ends = (
        chunks.take(order),
        sizes[order],
        (starts + sizes)[order].astype(np.int32),
    )

    segment_offsets = words.lengths_to_offsets(np.bincount(bin_ids))
    n_tokens = ends[segment_offsets[1:] - 1]
    token_mask = np.arange(seq_len) < n_tokens[:, None]
    ids = np.full(token_mask.shape, layout.end_id, layout.id_type)
    positions = np.zeros(token_mask.shape, layout.position_type)
    ids[token_mask] = np.frombuffer(
        words.concat_bytes(chunks["ids"].combine_chunks())[0], layout.id_type
    )
    positions[token_mask] = words.segment_positions(sizes)
    row_bounds = np.arange(len(token_mask) + 1)
    return pa.table(
        {
            "pool": pa.repeat(chunks["pool"][0], len(token_mask)),
            "sequence": row_bounds[:-1].astype(np.int32),
            "n_tokens": n_tokens,
            "input_ids": words.to_binary_array(ids.ravel(), row_bounds * seq_len),
            "position_ids": words.to_binary_array(
                positions.ravel(), row_bounds * seq_len
            ),
            "cu_seqlens": words.to_list_array(
                np.insert(ends, segment_offsets[:-1], 0), segment_offsets + row_bounds
            ),
            "doc_ids": words.to_list_array(
                chunks["doc_id"].combine_chunks(), segment_offsets
            ),
            "doc_offsets": words.to_list_array(
                chunks["offset"].combine_chunks(), segment_offsets
            ),
        }
    )
