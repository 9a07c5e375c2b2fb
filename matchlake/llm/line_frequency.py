"""Quality filtering based on cross-document line frequency.

Menus, cookie notices and licence lines recur in many documents from the same host. Lines are normalized and
hashed, and their document frequency is computed per host. Lines above the thresholds are removed, and
documents with too little remaining text are rejected. Only hashes and counts are shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm import words
from matchlake.llm.rows import KEY_FIELD, materialize_for_join, to_keyed_rows, row_key
from matchlake.storage.scratch import ScratchSpace, materialize

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_SEPARATOR_BYTES = (string.punctuation + "\t\v\f\r").encode()
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATOR_BYTES + string.digits.encode(), b" " * len(_SEPARATOR_BYTES) + b"0" * 10
)
_PROFILE_SCHEMA = f"""{KEY_FIELD}, host long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, lines array<struct<number: int, line: long, line_words: int>>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line that appears in at most ``tolerated_documents`` of a host's documents is always kept. Otherwise, it is
    removed if it appears in more than ``max_documents`` or more than ``max_host_share`` of them.

    A document fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of its words in repeated 5-grams. It is also rejected if boilerplate removal leaves fewer than ``min_words``
    words or removes more than ``max_removed_percent`` of its words.
    """

    tolerated_documents: int = 3
    max_documents: int = 1000
    max_host_share: float = 0.005
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_percent: int = 70


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Compute quality metrics and a keep/reject decision for each document.

    Returns ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` for the
    original text; ``base_failed`` if it fails before boilerplate removal; ``kept``; and the zero-based indices
    of the ``removed_lines``, with their total word count in ``n_removed_words``.

    Line matching ignores case, spacing, ASCII punctuation and digit values. Lines containing only whitespace and
    punctuation are kept. Identical texts count as one document, so exact duplicates don't inflate line
    frequencies. Null hosts form their own group. Null or empty texts fail.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        return materialize(
            _apply_quality_rules(docs, thresholds, host_col, scratch).drop("key")
        )


def remove_boilerplate(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the documents kept by ``evaluate_quality``, with boilerplate removed and other columns unchanged."""
    with ScratchSpace(docs.sparkSession) as scratch:
        quality_results = _apply_quality_rules(docs, thresholds, host_col, scratch)
        changes = quality_results.filter(~F.col("kept") | (F.size("removed_lines") > 0))
        changes = materialize_for_join(
            changes.select("key", "kept", "removed_lines").distinct(),
            4 * F.size("removed_lines"),
        )
    rows = (
        to_keyed_rows(docs, row_key("text", host_col))
        .join(changes, "key", "left")
        .filter("kept is not false")
    )
    rows = rows.withColumn("lines", F.when(F.col("kept"), F.split("row.text", "\n")))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    text = F.when(F.col("kept"), cleaned_text).otherwise(F.col("row.text"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds, host_col: str, scratch: ScratchSpace
) -> DataFrame:
    keyed_docs = docs.select(
        row_key("text", host_col), F.xxhash64(host_col).alias("host"), "text"
    )
    profiles = scratch.save(keyed_docs.mapInArrow(_profile_batches, _PROFILE_SCHEMA))
    lines = profiles.select("key", "host", F.inline("lines"))
    boilerplate = materialize_for_join(
        _find_boilerplate_lines(profiles, lines, thresholds), scratch=scratch
    )
    removals = (
        lines.join(boilerplate, ["host", "line"])
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "line_words"))).alias(
                "removed"
            )
        )
    )

    n_words = F.col("n_words")
    zero = F.lit(0).cast("long")
    n_removed = F.coalesce(
        F.aggregate("removed.line_words", zero, lambda acc, x: acc + x), zero
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    failed_after_removal = (n_words - n_removed < thresholds.min_words) | (
        100 * n_removed > thresholds.max_removed_percent * n_words
    )
    return profiles.join(removals, "key", "left").select(
        "key",
        F.col("key.id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~failed_after_removal).alias("kept"),
        F.coalesce("removed.number", F.array()).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
    )


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``(host, line)`` pairs whose document frequency exceeds the thresholds.

    The distinct count shuffles by document first, which reduces skew from very frequent lines.
    """
    distinct_doc_count = F.count_distinct("key.digest")
    doc_frequency = F.col("holders")
    host_counts = profiles.groupBy("host").agg(
        distinct_doc_count.alias("host_documents")
    )
    line_counts = (
        lines.groupBy("host", "line")
        .agg(distinct_doc_count.alias("holders"))
        .filter(doc_frequency > thresholds.tolerated_documents)
    )
    max_frequency = F.least(
        F.lit(thresholds.max_documents),
        thresholds.max_host_share * F.col("host_documents"),
    )
    return (
        line_counts.join(host_counts, "host")
        .filter(doc_frequency > max_frequency)
        .select("host", "line")
    )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slice_batches(batches, "text"):
        texts = batch["text"].fill_null("")
        tokenized = words.split_words(texts, words.PRESERVE_CASE)
        word_lengths = pc.utf8_length(
            tokenized.vocabulary.view(pa.large_string())
        ).to_numpy()
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        yield pa.record_batch(
            {
                "key": batch["key"],
                "host": batch["host"],
                "n_words": tokenized.counts(),
                "word_chars": words.segment_sums(
                    word_lengths[tokenized.codes], tokenized.bounds
                ),
                "n_symbols": [
                    len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
                ],
                "n_dup_lines": [_count_repeated_lines(text) for text in raw_texts],
                "n_repeat_words": _count_repeated_words(tokenized),
                "lines": _hash_lines(raw_texts),
            }
        )


def _count_repeated_lines(text: bytes) -> int:
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    return len(non_blank_lines) - len(set(non_blank_lines))


def _count_repeated_words(tokenized: words.TokenizedTexts) -> np.ndarray:
    """For each text, count the words covered by an n-gram that occurs more than once in that text."""
    starts = tokenized.gram_starts(REPEAT_WINDOW)
    text_word_hashes = words.splitmix64_finalize(
        (tokenized.owners() + 1) << 32 | tokenized.codes
    )
    window_hashes = words.ngram_hashes(text_word_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(tokenized.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return words.segment_sums(is_covered, tokenized.bounds)


def _hash_lines(texts: list[bytes]) -> pa.Array:
    line_numbers = []
    normalized_lines = []
    word_counts = []
    offsets = [0]
    for text in texts:
        for line_number, line in enumerate(
            text.decode(errors="replace").lower().encode().split(b"\n")
        ):
            if normalized := b" ".join(line.translate(_NORMALIZATION_TABLE).split()):
                line_numbers.append(line_number)
                normalized_lines.append(normalized)
                word_counts.append(len(line.split()))
        offsets.append(len(normalized_lines))
    fields = [
        np.array(line_numbers, np.int32),
        words.hash_values(normalized_lines).view(np.int64),
        np.array(word_counts, np.int32),
    ]
    return words.to_list_array(
        pa.StructArray.from_arrays(fields, ["number", "line", "line_words"]),
        np.array(offsets),
    )
