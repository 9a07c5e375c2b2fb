"""Test MinHash near-duplicate detection against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import linking, minhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    ascii_lower,
    random_words,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, to_sorted_tuples


def shingles(text):
    words = tuple(split_on_whitespace(ascii_lower(text)))
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def reference_duplicate_groups(texts, threshold_percent):
    shingle_sets, roots = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_percent * len(shingle_sets[i] | shingle_sets[j]):
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


@pytest.fixture(scope="module")
def texts():
    """Return near-threshold variants and pairs, a long similarity chain, exact duplicates and texts sharing a passage."""
    rng = random.Random(4)
    base_words, chain_words, boundary_words, passage = (
        random_words(rng, size) for size in (150, 400, 104, 60)
    )

    def make_variant(n_edits):
        edit_positions = set(rng.sample(range(len(base_words)), n_edits))
        return " ".join(
            random_text(rng, 1) if position in edit_positions else word
            for position, word in enumerate(base_words)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "A  b\nc d",
        "a b c d e",
        "a " * 30_000,
        "a " * 5,
        *(make_variant(rng.randint(1, 4)) for _ in range(70)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)),
        *(" ".join(boundary_words[:size]) for size in (104, 89)),
        " ".join(boundary_words[16:]),
        *(
            f"{' '.join(passage)} {random_text(rng, rng.randint(1, 40))}"
            for _ in range(40)
        ),
        *[random_text(rng, 50)] * 80,
    ]
    return rng.sample(texts, len(texts))


def test_duplicate_groups_match_brute_force(spark, texts):
    assert_same_rows(
        minhash.find_near_duplicates(make_documents(spark, enumerate(texts)), 85),
        reference_duplicate_groups(texts, 85),
    )


def test_groups_exceeding_task_limits_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 12)
    monkeypatch.setattr(linking, "MAX_TASK_LINKS", 10)
    assert_same_rows(
        minhash.find_near_duplicates(make_documents(spark, enumerate(texts))),
        reference_duplicate_groups(texts, 80),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(5)
    text_a, text_b, text_c = (random_text(rng, 80) for _ in range(3))
    expected = [
        (1, text_a),
        (4, text_b),
        (None, text_a),
        (6, None),
        (7, None),
        (8, text_c),
        (8, "another version"),
    ]
    docs = make_documents(
        spark,
        [
            *expected,
            (2, text_a + " more"),
            (3, text_a.upper().replace("É", "é")),
            (4, text_b),
            (9, text_c),
        ],
    )
    deduplicated = minhash.drop_near_duplicates(docs)
    assert_columns_preserved(deduplicated, docs)
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    "sketch",
    [
        minhash.SketchConfig(),
        minhash.SketchConfig(band_rows=8, bits=1),
        minhash.SketchConfig(bits=8),
    ],
)
def test_similarity_estimates_correct_for_hash_collisions(spark, sketch):
    rng = random.Random(6)
    word_lists = [random_words(rng, 500) for _ in range(90)]
    shifts = [(20, 100, 250)[i % 3] for i in range(len(word_lists))]
    left, right = (
        minhash.sketch_documents(make_documents(spark, enumerate(side)), sketch).select(
            "doc_id", "signature"
        )
        for side in zip(
            *(
                (" ".join(words[:204]), " ".join(words[shift:][:204]))
                for words, shift in zip(word_lists, shifts)
            )
        )
    )
    joined = left.join(right.toDF("doc_id", "other"), "doc_id")
    estimates = to_sorted_tuples(
        joined.select(
            "doc_id",
            minhash.estimate_similarity(F.col("signature"), F.col("other"), sketch),
        )
    )
    assert np.array(estimates)[:, 1].reshape(-1, 3).mean(axis=0) == pytest.approx(
        [180 / 220, 100 / 300, 0], abs=0.035
    )


def test_sketch_config_requires_whole_64_bit_words():
    with pytest.raises(ValueError, match="whole 64-bit words"):
        minhash.SketchConfig(n_bands=3)
