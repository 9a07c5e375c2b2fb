"""Tests for the line-frequency rules against a brute-force reference and hand-computed cases."""

import random
from collections import Counter

import pytest

from matchlake.llm.line_frequency import (
    QualityThresholds,
    evaluate_quality,
    remove_boilerplate,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, to_sorted_tuples

COOKIE_NOTICE = (
    "We use cookies on this site since 2019 and you agree to that by reading on"
)


def reference_metrics(text):
    words = split_on_whitespace(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    alphabet = ["a", "A", "é#", "|", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 100_000,
        *("".join(rng.choices(alphabet, k=size * 8)) for size in range(60)),
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, "no id", "x"),
        (3, "same id", "x"),
    ] * 2
    result = evaluate_quality(make_documents(spark, rows, "source string"))
    assert_same_rows(
        result.select(result.columns[:7]),
        [(doc_id, *reference_metrics(text)) for doc_id, text, _ in rows],
    )
    assert result.filter("base_failed and kept").isEmpty()


@pytest.fixture(scope="module")
def site(spark):
    """Ids 0-3 share a notice on one host, 4 lacks it, 5 has it on another, 10-15 are duplicates, 20-23 have no host."""
    rng = random.Random(2)
    bodies = [random_text(rng, 30) for _ in range(24)]
    rows = [
        (0, f"{COOKIE_NOTICE}\n{bodies[0]}", "a"),
        (1, f"{bodies[1]}\n\n---\n  {COOKIE_NOTICE.upper()}!\r\n{bodies[6]}", "a"),
        (2, f"{bodies[2]}\n{COOKIE_NOTICE.replace('2019', '2024')}", "a"),
        (3, f"{COOKIE_NOTICE}\nfew words left", "a"),
        (4, bodies[4], "a"),
        (5, f"{COOKIE_NOTICE}\n{bodies[5]}", "b"),
        *((doc_id, bodies[10], "a") for doc_id in range(10, 16)),
        *((doc_id, f"Home\n{bodies[doc_id]}", None) for doc_id in (20, 21, 22, 23, 23)),
    ]
    return make_documents(spark, rows, "source string"), bodies


def test_removes_frequent_lines_and_drops_mostly_boilerplate_documents(site):
    docs, bodies = site
    cleaned = remove_boilerplate(docs)
    assert_columns_preserved(cleaned, docs)
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        [
            (1, f"{bodies[1]}\n\n---\n{bodies[6]}"),
            (5, f"{COOKIE_NOTICE}\n{bodies[5]}"),
            *((doc_id, bodies[10]) for doc_id in range(10, 16)),
            *((doc_id, bodies[doc_id]) for doc_id in (0, 2, 4, 20, 21, 22, 23, 23)),
        ],
    )


@pytest.mark.parametrize(
    ("limits", "rejected", "shortened"),
    [
        (QualityThresholds(tolerated_documents=4), [], []),
        (QualityThresholds(max_host_share=0.7), [], [20, 21, 22, 23, 23]),
        (
            QualityThresholds(
                max_host_share=1, max_documents=3, max_removed_percent=30
            ),
            [0, 2, 3],
            [*range(4), 20, 21, 22, 23, 23],
        ),
    ],
)
def test_applies_each_threshold(site, limits, rejected, shortened):
    results = to_sorted_tuples(
        evaluate_quality(site[0], limits).select("doc_id", "kept", "removed_lines")
    )
    assert [doc_id for doc_id, kept, _ in results if not kept] == rejected
    assert [
        doc_id for doc_id, _, removed_lines in results if removed_lines
    ] == shortened
