"""Test winnowing-based contamination detection against brute-force sliding-window comparison."""

import random
import re

import pytest

from matchlake.llm import winnowing
from matchlake.operators import bloom
from matchlake.sources.inline import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    ascii_lower,
    random_words,
    random_text,
)
from tests.support import assert_same_rows, to_sorted_tuples


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_overlap(text, items, window):
    doc_words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        size = min(len(item_words), window)
        windows = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(doc_words)):
            if doc_words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(doc_words), sorted(matched_positions), sorted(matched_item_ids - {None})


@pytest.fixture(scope="module")
def case():
    """Return documents and benchmark items with shared passages and a tiny vocabulary to force k-gram ties and near matches."""
    rng = random.Random(3)
    passage = random_words(rng, 30)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(7, 40))))
        for item_id in range(25)
    ]
    items += [
        (100, " ".join(passage)),
        (101, " ".join(passage[:12])),
        (101, "Ünï, CöDé\xa0Àb"),
        (None, "one"),
    ]
    items += [(7, None), (102, "..."), (103, "z " * 12), (103, "z " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        "z " * 20_000,
        *(" ".join(rng.choices("abcA", k=size * 9)) for size in range(40)),
    ]
    texts += [
        f"{random_text(rng, 5)} {'-'.join(passage[start:][:size])}"
        for start in range(21)
        for size in (9, 10)
    ]
    return [
        *enumerate(texts),
        (None, " ".join(passage)),
        *[(3, "one " + " ".join(passage))] * 2,
    ], items


@pytest.mark.parametrize(("window", "filter_cells"), [(10, bloom.MAX_CELLS), (13, 1)])
def test_contamination_matches_brute_force(
    spark, case, monkeypatch, window, filter_cells
):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    rows, items = case
    benchmark = create_inline_table(spark, items, "item_id int, text string")
    results = winnowing.find_contamination(
        make_documents(spark, rows), benchmark, window
    ).collect()
    matched_positions = [
        [position for span in row.spans for position in range(*span)] for row in results
    ]
    assert [row.n_hit for row in results] == list(map(len, matched_positions))
    assert to_sorted_tuples(
        (row.doc_id, row.n_words, positions, row["items"])
        for row, positions in zip(results, matched_positions)
    ) == to_sorted_tuples(
        (doc_id, *reference_overlap(text, items, window)) for doc_id, text in rows
    )


def test_only_contaminated_documents_are_dropped(spark, case):
    rows, items = case
    docs = make_documents(spark, rows)
    string_id_items = [(str(item_id), text) for item_id, text in items]
    decontaminated = winnowing.drop_contaminated(
        docs, create_inline_table(spark, string_id_items, "item_id string, text string")
    )
    assert_columns_preserved(decontaminated, docs)
    assert_same_rows(
        decontaminated.select("doc_id", "text"),
        [row for row in rows if not reference_overlap(row[1], items, 10)[1]],
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = make_documents(spark, enumerate(EDGE_CASE_TEXTS))
    benchmark = create_inline_table(spark, [], "item_id long, text string")
    assert winnowing.drop_contaminated(docs, benchmark).count() == docs.count()
