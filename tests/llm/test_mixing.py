"""Test source mixing against a sort-based Python reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchlake.llm import mixing
from matchlake.llm.rows import deterministic_uniform
from matchlake.sources.inline import create_inline_table
from matchlake.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    split_on_whitespace,
)
from tests.support import assert_same_rows, session_settings, to_sorted_tuples

# In code point order, null last. Small, heavily weighted sources hit the epoch cap, one only after the first redistribution.
SOURCE_SIZES = {"B": 900, "a": 2, "b": 60, "é": 40, "ﬁ": 30, "😀": 0, None: 100}
COLUMNS = ("source string", "quality double")


def reference_targets(sizes):
    weights, capped_targets = {source: 1 + i % 3 for i, source in enumerate(sizes)}, {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights[source] for source in sizes.keys() - capped_targets
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes.keys() - capped_targets
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: budget_per_weight * weight for source, weight in weights.items()
            } | capped_targets
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    rows = [
        ("w " * rng.randint(1, 40), source)
        for source, size in SOURCE_SIZES.items()
        for _ in range(size)
    ]
    rows += [(None, "😀"), *((text, "B") for text in EDGE_CASE_TEXTS)]
    return make_documents(
        spark,
        ((doc_id, *row, rng.choice([1.0, 4.0])) for doc_id, row in enumerate(rows)),
        *COLUMNS
    )


@pytest.fixture(scope="module")
def plan(docs):
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, (1, 2, 3)), F.col("quality")
    )


def test_plan_takes_full_epochs_then_weighted_sample(docs, plan):
    rows = docs.withColumn(
        "draw", deterministic_uniform(F.col("doc_id"), F.col("text"), F.lit(0))
    ).collect()
    sizes = {
        source: sum(
            len(split_on_whitespace(row.text)) for row in rows if row.source == source
        )
        for source in SOURCE_SIZES
    }
    targets = reference_targets(sizes)
    cumulative_sizes = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: -math.log(row.draw) / row.quality):
        size = len(split_on_whitespace(row.text))
        target = targets[row.source]
        epochs, remainder = divmod(target, sizes[row.source] or 1)
        copies = (
            int(epochs + (cumulative_sizes[row.source] + size / 2 < remainder))
            if size
            else 0
        )
        cumulative_sizes[row.source] += size
        expected.append(
            (
                row.doc_id,
                size,
                sizes[row.source],
                float(target),
                copies * size,
                row.source,
                copies,
            )
        )
    assert_same_rows(plan, expected)
    for source, sampled_size in to_sorted_tuples(plan.groupBy("source").sum("taken")):
        assert abs(sampled_size - targets[source]) <= 20


def test_higher_quality_documents_are_sampled_more_often(docs, plan):
    downsampled = plan.filter("source = 'B' and size > 0").join(
        docs.select("doc_id", "quality"), "doc_id"
    )
    low_quality_rate, high_quality_rate = (
        rate
        for _, rate in to_sorted_tuples(downsampled.groupBy("quality").avg("copies"))
    )
    assert high_quality_rate == pytest.approx(1 - (1 - low_quality_rate) ** 4, abs=0.1)


def test_mix_matches_plan_regardless_of_partitioning(docs, plan):
    mixed = mixing.mix_sources(
        docs.repartition(7),
        mixing.assign_round_robin_weights(docs, (1, 2, 3)),
        F.col("quality"),
    )
    assert_columns_preserved(mixed, docs)
    assert_same_rows(
        mixed.groupBy("doc_id").count(),
        plan.filter("copies > 0").select("doc_id", "copies"),
    )


def test_handles_invalid_quality_duplicate_rows_and_unweighted_sources(spark):
    rows = [
        (1, "a b", "x", None),
        (1, "a b", "x", None),
        (None, "c", "x", math.nan),
        (2, "d", "x", -math.inf),
    ]
    docs = make_documents(spark, [*rows, (3, "e f g h i j", "unlisted", 1.0)], *COLUMNS)
    mixed = mixing.mix_sources(
        docs,
        create_inline_table(spark, [("x", 1)], "source string, weight int"),
        F.col("quality"),
    )
    assert_same_rows(mixed.select("doc_id", "text"), [row[:2] for row in rows] * 2)


def test_heavily_duplicated_row_is_sampled_as_one_document(spark):
    rows = [(0, "a b", "x", 1.0)] * 300 + [
        (doc_id, "c d", "x", 1.0) for doc_id in range(1, 301)
    ]
    docs = make_documents(spark, rows, *COLUMNS)
    weights = create_inline_table(spark, [("x", 1)], "source string, weight int")
    draws = dict(
        to_sorted_tuples(
            docs.select(
                "doc_id",
                deterministic_uniform(F.col("doc_id"), F.col("text"), F.lit(0)),
            ).distinct()
        )
    )
    preceding_ids = [doc_id for doc_id in draws if draws[doc_id] > draws[0]]
    for remaining_budget, expected in (
        (250, preceding_ids),
        (350, [0] * 300 + preceding_ids),
    ):
        mixed = mixing.mix_sources(
            docs,
            weights,
            F.col("quality"),
            mixing.Budget((2 * len(preceding_ids) + remaining_budget) / 1200),
        )
        assert sorted(row.doc_id for row in mixed.collect()) == expected


def test_mix_avoids_shuffling_text_above_broadcast_limit(docs, monkeypatch, capsys):
    monkeypatch.setattr("matchlake.llm.rows.MAX_BROADCAST_BYTES", 1000)
    materialized = materialize(docs)
    mixed = mixing.mix_sources(
        materialized,
        mixing.assign_round_robin_weights(materialized, (1, 2, 3)),
        F.col("quality"),
    )
    with session_settings(
        docs.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        mixed.explain()
    physical_plan = capsys.readouterr().out
    assert (
        physical_plan.count("Exchange") == physical_plan.count("BroadcastExchange") == 1
    )


def test_symbols_lower_default_quality_score(spark):
    docs = make_documents(spark, enumerate(["a" * 50, "a" * 49 + "#", "", None]))
    assert to_sorted_tuples(
        docs.select("doc_id", mixing.prose_quality(F.col("text")))
    ) == [*enumerate([1, 0.5, None, None])]
