"""Near-duplicate detection by b-bit MinHash (Li and König, 2010).

1. Compute LSH band keys and a signature from each document's shingle set. The signature packs the low bits of
   every MinHash value. Documents with identical sets collapse into one node, so any number of exact duplicates
   costs the same as one document.
2. Treat nodes that share a band key as candidates. Estimate their similarity by counting bits, correcting for
   random collisions in the low bits, and group the candidates that may reach the threshold.
3. Re-read only the members of candidate groups and link them by exact Jaccard similarity of their shingle sets.

There are no false positives. With the default configuration, the false negative rate is three in a million for
pairs at a similarity of 0.8, and one in ten million at 0.85. Bucket and candidate group sizes are not capped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm import words
from matchlake.llm.linking import (
    SimilarityPredicate,
    find_connected_components,
    link_groups,
)
from matchlake.llm.rows import KEY_FIELD, materialize_for_join, to_keyed_rows, row_key
from matchlake.storage.scratch import ScratchSpace, materialize

SIMILARITY_PERCENT = 80

_SKETCH_SCHEMA = f"{KEY_FIELD}, n_shingles long, set_hash binary, bands array<long>, signature array<long>"
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SketchConfig:
    """MinHash and LSH parameters. ``miss_chance`` bounds the estimate's false negative rate at the threshold."""

    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5
    bits: int = 2
    miss_chance: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.n_minima * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the signature must fill whole 64-bit words"
            )

    @property
    def n_minima(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def field_mask(self) -> int:
        """A signed 64-bit mask with the lowest bit of every field set."""
        return -1 if self.bits == 1 else (2**64 - 1) // (2**self.bits - 1)

    def estimate[N: (Column, np.ndarray, int)](self, n_differing: N) -> N:
        """Estimate Jaccard similarity from the number of differing fields, correcting for random collisions."""
        collision_prob = 0.5**self.bits
        return (1 - n_differing / self.n_minima - collision_prob) / (1 - collision_prob)

    def least_estimate(self, similarity: float) -> float:
        """Return the estimate cutoff that rejects a pair of this similarity with probability at most ``miss_chance``."""
        n = self.n_minima
        mismatch_prob = (1 - similarity) * (1 - 0.5**self.bits)
        cdf = accumulate(
            math.comb(n, count)
            * mismatch_prob**count
            * (1 - mismatch_prob) ** (n - count)
            for count in range(n)
        )
        return self.estimate(sum(prob < 1 - self.miss_chance for prob in cdf) + 0.5)


def find_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    sketch: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Cluster near-duplicates into connected components and return ``(doc_id, n_shingles, component_id, kept)``.

    Two documents are linked if their word shingle sets, after ASCII lowercasing, have a Jaccard similarity of at
    least ``percent`` / 100. A text shorter than the shingle size is treated as one shingle. ``component_id`` is the
    minimum id in the component, and that document is marked ``kept``. Shingles are compared by 64-bit hashes.

    Documents with no words or a null id are never linked and always kept. Rows that share an id are treated as
    versions of one document, so a link to any version applies to all of them.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        return materialize(
            _label_duplicates(docs, percent, sketch, scratch).drop("key")
        )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    sketch: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, deduplicating rows with the same id and text."""
    with ScratchSpace(docs.sparkSession) as scratch:
        label_counts = (
            _label_duplicates(docs, percent, sketch, scratch)
            .groupBy("key", "kept")
            .count()
        )
        duplicate_keys = materialize_for_join(
            label_counts.filter("not kept or count > 1")
        )
    rows = to_keyed_rows(docs, row_key("text"))
    retained_rows = rows.join(duplicate_keys, "key", "left_anti")
    keys_to_deduplicate = duplicate_keys.filter("kept")
    if not keys_to_deduplicate.isEmpty():
        retained_rows = retained_rows.union(
            rows.join(keys_to_deduplicate, "key", "left_semi").dropDuplicates(["key"])
        )
    return retained_rows.select("row.*")


def _label_duplicates(
    docs: DataFrame, percent: int, sketch: SketchConfig, scratch: ScratchSpace
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select(row_key("text"), "text")
    sketches = scratch.save(
        texts.mapInArrow(partial(_sketch_texts, sketch), _SKETCH_SCHEMA)
    )
    is_linkable = (F.col("n_shingles") > 0) & F.col("key.id").isNotNull()
    representatives = scratch.save(
        sketches.filter(is_linkable)
        .groupBy("set_hash")
        .agg(
            F.min("key").alias("key"),
            F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        )
    ).withColumn("node", F.col("key.id"))

    candidate_groups = materialize_for_join(
        _find_candidate_groups(representatives, percent, sketch, scratch),
        scratch=scratch,
    )
    members = (
        texts.join(candidate_groups, "key")
        .distinct()
        .mapInArrow(
            partial(_with_shingles, sketch),
            "group long, node long, centrality long, payload array<long>",
        )
    )
    jaccard_predicate = SimilarityPredicate(
        partial(_pair_jaccard_meets_threshold, percent),
        partial(_tile_jaccard_meets_threshold, percent),
    )
    components = find_connected_components(
        link_groups(scratch.save(members), jaccard_predicate, scratch), scratch
    )

    rows = sketches.select("key", "n_shingles", "set_hash").join(
        representatives.select("set_hash", "node"), "set_hash", "left"
    )
    rows = rows.withColumn(
        "node", F.when(is_linkable, F.col("node")).otherwise(F.col("key.id"))
    )
    component_id = F.coalesce("component", "node")
    return rows.join(components, "node", "left").select(
        "key",
        F.col("key.id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.id")).alias("kept"),
    )


def _find_candidate_groups(
    representatives: DataFrame,
    percent: int,
    sketch: SketchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``(key, group, centrality)`` for nodes with a candidate match that passes the estimate cutoff.

    Centrality is the total size of a node's LSH buckets, which is highest for the text that others were derived from.
    """
    node_bands = representatives.select("node", F.explode("bands").alias("group"))
    shared_buckets = materialize_for_join(
        node_bands.groupBy("group").count().filter("count > 1"), scratch=scratch
    )
    candidates = (
        node_bands.join(shared_buckets, "group")
        .groupBy("node")
        .agg(F.collect_set("group").alias("groups"), F.sum("count").alias("centrality"))
    )
    candidates = scratch.save(
        candidates.join(representatives.select("node", "key", "signature"), "node")
    )
    members = candidates.select(
        F.explode("groups").alias("group"),
        "node",
        "centrality",
        F.col("signature").alias("payload"),
    )
    least = sketch.least_estimate(percent / 100)
    estimate_predicate = SimilarityPredicate(
        lambda left, right: estimate_similarity(left, right, sketch) >= least,
        partial(_tile_estimate_meets_threshold, sketch, least),
    )
    components = find_connected_components(
        link_groups(members, estimate_predicate, scratch), scratch
    )
    return candidates.join(components, "node").select(
        "key", F.col("component").alias("group"), "centrality"
    )


def sketch_documents(
    docs: DataFrame, sketch: SketchConfig = SketchConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, bands, signature)`` for custom similarity estimates.

    ``bands`` and ``signature`` are not meaningful for documents with no shingles.
    """
    sketches = docs.select(row_key("text"), "text").mapInArrow(
        partial(_sketch_texts, sketch), _SKETCH_SCHEMA
    )
    return sketches.select(
        F.col("key.id").alias("doc_id"), "n_shingles", "bands", "signature"
    )


def estimate_similarity(
    signature: Column, other_signature: Column, sketch: SketchConfig = SketchConfig()
) -> Column:
    """Estimate the collision-corrected Jaccard similarity from two packed signatures."""

    def count_differing_fields(word_index: int) -> Column:
        diff_bits = signature[word_index].bitwiseXOR(other_signature[word_index])
        folded_bits = reduce(
            lambda acc, x: acc.bitwiseOR(x),
            (F.shiftright(diff_bits, shift) for shift in range(sketch.bits)),
        )
        return F.bit_count(folded_bits.bitwiseAND(sketch.field_mask))

    return sketch.estimate(
        sum(
            count_differing_fields(word_index)
            for word_index in range(sketch.n_minima * sketch.bits // 64)
        )
    )


def _tile_estimate_meets_threshold(
    sketch: SketchConfig, least: float, signatures: pa.ListArray, probes: np.ndarray
) -> np.ndarray:
    n_differing = np.zeros((len(probes), len(signatures)), np.int32)
    for word in signatures.flatten().to_numpy().reshape(len(signatures), -1).T:
        diff_bits = word[probes, None] ^ word
        folded_bits = reduce(
            np.bitwise_or, (diff_bits >> shift for shift in range(sketch.bits))
        )
        n_differing += np.bitwise_count(
            (folded_bits & sketch.field_mask).view(np.uint64)
        )
    return sketch.estimate(n_differing) >= least


def _pair_jaccard_meets_threshold(
    percent: int, shingles: Column, others: Column
) -> Column:
    return (100 + percent) * F.size(F.array_intersect(shingles, others)).cast(
        "long"
    ) >= percent * (F.size(shingles).cast("long") + F.size(others))


def _tile_jaccard_meets_threshold(
    percent: int, sets: pa.ListArray, probes: np.ndarray
) -> np.ndarray:
    """Return whether each (probe, set) pair meets the Jaccard threshold.

    Intersection sizes are products of binary matrices, with one column per shingle shared by two or more sets.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    equals_next = np.append(np.diff(shingles[order]) == 0, False)
    equals_previous = np.roll(equals_next, 1)
    is_shared = equals_next | equals_previous
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1

    intersection_sizes = np.zeros((len(probes), len(sets)))
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        membership = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        membership[set_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += membership[probes] @ membership.T
    return (100 + percent) * intersection_sizes >= percent * (
        sizes[probes, None] + sizes
    )


def _build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the per-text offsets."""
    tokenized = words.split_words(texts, words.LOWER_CASE)
    hashes = tokenized.hashes()
    n_words = tokenized.counts()
    short_indices = np.flatnonzero((n_words > 0) & (n_words < n))
    short_hashes = words.hash_values(
        hashes[tokenized.bounds[i] : tokenized.bounds[i + 1]].tobytes()
        for i in short_indices
    )
    sizes = np.maximum(n_words - n + 1, 0)
    shingles = np.insert(
        words.ngram_hashes(hashes, n)[tokenized.gram_starts(n)],
        words.lengths_to_offsets(sizes)[short_indices],
        short_hashes,
    )
    sizes[short_indices] = 1
    offsets = words.lengths_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return shingles[is_first_occurrence], words.lengths_to_offsets(
        words.segment_sums(is_first_occurrence, offsets)
    )


def _sketch_texts(
    sketch: SketchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    salts = words.splitmix64_finalize(
        np.arange(1, sketch.n_minima + 1) + (sketch.seed << 32)
    )
    field_shifts = np.arange(0, 64, sketch.bits, dtype=np.uint64)

    def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
        return words.to_list_array(
            matrix.ravel().view(np.int64),
            np.arange(0, matrix.size + 1, matrix.shape[1]),
        )

    for batch in words.slice_batches(batches, "text"):
        shingles, offsets = _build_shingle_sets(batch["text"], sketch.shingle_words)
        mixed_hashes = words.splitmix64_finalize(shingles)
        has_shingles = np.diff(offsets) > 0
        values = mixed_hashes.astype(np.uint32)
        starts = offsets[:-1][has_shingles]
        minhashes = np.zeros((len(batch), sketch.n_minima), np.uint64)
        for i, multiplier in enumerate(salts.astype(np.uint32) | 1):
            minhashes[has_shingles, i] = np.minimum.reduceat(
                values * multiplier, starts
            )
        # The low bits of a product depend only on the low bits of its factors, so rehash before truncating.
        minhashes = words.splitmix64_finalize(minhashes ^ salts)
        fields = (minhashes & 2**sketch.bits - 1).reshape(
            len(batch), -1, len(field_shifts)
        )
        set_hashes = np.column_stack(
            [
                words.segment_sums(shingles, offsets),
                words.segment_sums(mixed_hashes, offsets),
            ]
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": np.diff(offsets),
                "set_hash": [hash_pair.tobytes() for hash_pair in set_hashes],
                "bands": matrix_to_list_array(
                    minhashes.reshape(len(batch), sketch.n_bands, -1).sum(axis=2)
                ),
                "signature": matrix_to_list_array((fields << field_shifts).sum(axis=2)),
            }
        )


def _with_shingles(
    sketch: SketchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in words.slice_batches(batches, "text"):
        shingles, offsets = _build_shingle_sets(batch["text"], sketch.shingle_words)
        yield pa.record_batch(
            {
                "group": batch["group"],
                "node": batch["key"].field("id"),
                "centrality": batch["centrality"],
                "payload": words.to_list_array(shingles.view(np.int64), offsets),
            }
        )
