"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of each window of words is its k-gram with the minimum hash. Identical windows have the same
fingerprint, so joining documents to benchmark items on fingerprints finds every shared window. Each candidate
match is then extended in both directions, which verifies it against the actual words and gives the shared span.

A bounded-size Bloom filter drops most document fingerprints before the shuffle. It has no false negatives, so a
benchmark that saturates it affects performance but not correctness.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm import words
from matchlake.llm.rows import KEY_FIELD, materialize_for_join, to_keyed_rows, row_key
from matchlake.operators import bloom
from matchlake.storage.scratch import ScratchSpace, materialize

WINDOW = 10
MAX_WINDOW = 256

_ANCHORS_SCHEMA = """anchors array<struct<
    fingerprint: long, length: int, gram: array<binary>, before: array<binary>, after: array<binary>>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Find each document's overlap with the ``(item_id, text)`` rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's windows are
    its sequences of ``window`` consecutive words; a shorter item is one window, and an item without words has none.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window), the sorted, distinct
    matching ``items``, and the disjoint ``spans`` of matched words as ``(start, end)``, end exclusive. An item
    with a null id produces hits but is omitted from ``items``.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        word_counts, hits, context_items = _find_overlaps(
            docs, benchmark, window, scratch
        )
        hits = scratch.save(hits)
        items = hits.select("key", "context").distinct().join(context_items, "context")
        items = items.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("items")
        )
        report = word_counts.join(_merge_spans(hits), "key", "left").join(
            items, "key", "left"
        )
        return materialize(
            report.select(
                F.col("key.id").alias("doc_id"),
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array()).alias("items"),
                F.coalesce("spans", F.array()).alias("spans"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop documents that overlap the benchmark, as defined by ``find_contamination``."""
    with ScratchSpace(docs.sparkSession) as scratch:
        _, hits, _ = _find_overlaps(docs, benchmark, window, scratch)
        contaminated = materialize_for_join(hits.select("key").distinct())
    return (
        to_keyed_rows(docs, row_key("text"))
        .join(contaminated, "key", "left_anti")
        .select("row.*")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, scratch: ScratchSpace
) -> tuple[DataFrame, ...]:
    """Return DataFrames of ``(key, n_words)``, shared spans ``(key, context, start, end)``, and ``(context, item_id)``.

    A context is a fingerprint with its surrounding words. Contexts are deduplicated across items before the join.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW} words")
    items = benchmark.select("item_id", "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    items = items.mapInArrow(
        partial(_winnow_items, window), f"item_id {id_type}, {_ANCHORS_SCHEMA}"
    )
    items = items.select("item_id", F.explode("anchors").alias("anchor"))
    items = scratch.save(
        items.withColumn("context", F.unhex(F.md5(F.to_json("anchor"))))
    )
    contexts = scratch.save(items.select("context", "anchor").distinct())

    stats = contexts.agg(
        F.count("*").alias("n"), F.collect_set("anchor.length").alias("lengths")
    ).first()
    bloom_filter = bloom.broadcast_bloom_filter(
        contexts.select("anchor.fingerprint"), stats.n
    )
    probe = partial(_winnow_documents, sorted(stats.lengths) or [window], bloom_filter)
    schema = f"{KEY_FIELD}, n_words long, places array<long>, {_ANCHORS_SCHEMA}"
    probed = scratch.save(
        docs.select(row_key("text"), "text").mapInArrow(probe, schema)
    )

    doc_anchor = F.col("anchors")
    item_anchor = F.col("anchor")
    join_condition = [
        doc_anchor[field] == item_anchor[field]
        for field in ("fingerprint", "length", "gram")
    ]
    joined = probed.select("key", F.inline(F.arrays_zip("places", "anchors"))).join(
        contexts, join_condition
    )
    start = F.col("places") - _common_prefix_length(
        doc_anchor["before"], item_anchor["before"]
    )
    end = (
        F.col("places")
        + F.size(doc_anchor["gram"])
        + _common_prefix_length(doc_anchor["after"], item_anchor["after"])
    )
    hits = joined.filter(end - start >= doc_anchor["length"]).select(
        "key", "context", start.alias("start"), end.alias("end")
    )
    return (
        probed.select("key", "n_words"),
        hits,
        items.select("context", "item_id").distinct(),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = F.zip_with(left, right, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.array_position(F.array_append(matches, False), False) - 1


def _merge_spans(hits: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        hits.select("key", "start", "end")
        .distinct()
        .withColumn("apart", F.col("start") > prev_max_end)
    )
    spans = spans.withColumn("island", F.count_if("apart").over(window_spec))
    spans = spans.groupBy("key", "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )


def _kgram_size(length: np.ndarray | int) -> np.ndarray | int:
    """Return k for windows of ``length`` words. Length 10 gives k = 6, so about a third of k-grams are fingerprints."""
    return length // 2 + 1


def _winnow(
    tokenized: words.TokenizedTexts, hashes: np.ndarray, length: int
) -> np.ndarray:
    """Return ``(position, fingerprint, length)`` rows for k-grams with the minimum hash in some ``length``-word window."""
    k = _kgram_size(length)
    gram_hashes = words.ngram_hashes(hashes, k)
    # Pack each k-gram's offset within the window into the low byte, so one minimum gives both min and argmin.
    masked_hashes = gram_hashes & ~np.uint64(MAX_WINDOW - 1)
    window_mins = masked_hashes[: max(len(hashes) - length + 1, 0)].copy()
    for offset in range(1, length - k + 1):
        np.minimum(
            window_mins,
            masked_hashes[offset : offset + len(window_mins)] | offset,
            out=window_mins,
        )
    starts = tokenized.gram_starts(length)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[starts + (window_mins[starts] & MAX_WINDOW - 1).view(np.int64)] = True
    positions = np.flatnonzero(is_selected)
    return np.column_stack(
        [
            positions,
            words.splitmix64_finalize(gram_hashes[positions]).view(np.int64),
            np.full(len(positions), length),
        ]
    )


def _build_anchors(
    tokenized: words.TokenizedTexts, fingerprint_rows: list[np.ndarray]
) -> tuple[pa.Array, pa.Array]:
    """Return each text's fingerprint positions and anchors.

    An anchor is a fingerprint plus the neighboring words that can share a window with it, nearest first.
    """
    rows = np.concatenate(fingerprint_rows)
    positions, fingerprints, lengths = rows[np.argsort(rows[:, 0])].T
    text_indices = np.searchsorted(tokenized.bounds, positions, "right") - 1
    positions_in_text = positions - tokenized.bounds[text_indices]
    k = _kgram_size(lengths)

    def take_words(starts: np.ndarray, counts: np.ndarray, step: int) -> pa.Array:
        indices = np.repeat(starts, counts) + step * words.segment_positions(counts)
        return words.to_list_array(
            tokenized.vocabulary.take(tokenized.codes[indices]).cast(pa.binary()),
            words.lengths_to_offsets(counts),
        )

    anchors = pa.record_batch(
        {
            "fingerprint": fingerprints,
            "length": lengths.astype(np.int32),
            "gram": take_words(positions, k, 1),
            "before": take_words(
                positions - 1, np.minimum(lengths - k, positions_in_text), -1
            ),
            "after": take_words(
                positions + k,
                np.minimum(
                    lengths - k, tokenized.bounds[text_indices + 1] - positions - k
                ),
                1,
            ),
        }
    )
    offsets = np.searchsorted(positions, tokenized.bounds)
    return words.to_list_array(positions_in_text, offsets), words.to_list_array(
        anchors.to_struct_array(), offsets
    )


def _winnow_items(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in words.slice_batches(batches, "text"):
        tokenized = words.split_words(batch["text"], words.NO_PUNCTUATION)
        hashes, window_lengths = (
            tokenized.hashes(),
            np.minimum(tokenized.counts(), window)[tokenized.owners()],
        )
        winnowed = [
            _winnow(tokenized, hashes, length)
            for length in np.unique(window_lengths).tolist() or [window]
        ]
        _, anchors = _build_anchors(
            tokenized,
            [rows[window_lengths[rows[:, 0]] == rows[:, 2]] for rows in winnowed],
        )
        yield pa.record_batch({"item_id": batch["item_id"], "anchors": anchors})


def _winnow_documents(
    lengths: list[int], cells: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in words.slice_batches(batches, "text"):
        tokenized = words.split_words(batch["text"], words.NO_PUNCTUATION)
        hashes = tokenized.hashes()
        winnowed = (_winnow(tokenized, hashes, length) for length in lengths)
        positions, anchors = _build_anchors(
            tokenized,
            [rows[bloom.might_contain(cells.value, rows[:, 1])] for rows in winnowed],
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_words": tokenized.counts(),
                "places": positions,
                "anchors": anchors,
            }
        )
