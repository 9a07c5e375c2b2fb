"""Test PII detection and redaction. All addresses, numbers and keys here are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import boosting, pii, queries
from matchlake.llm.pii_examples import generate_synthetic_examples
from matchlake.llm.stages import read_corpus_table
from matchlake.sources.inline import create_inline_table
from matchlake.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_preserved, make_documents
from tests.support import assert_same_rows, to_sorted_tuples


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def find_validated_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(generate_synthetic_examples(spark))


def test_forest_learns_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(1).integers(10, size=(900, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 2] > 6)
    forest = boosting.fit_forest(features[:600], labels[:600], n_trees=15, depth=3)
    margins = forest.margins(features[600:])
    assert ((margins > 0) == labels[600:]).all()
    holdout = create_inline_table(
        spark, enumerate(features[600:].tolist()), "nth int, features array<int>"
    )
    assert_same_rows(
        holdout.select("nth", forest.margin(F.col("features"))),
        enumerate(margins.tolist()),
    )


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < boosting.logistic(0.5 * margins - 1)
    assert boosting.fit_sigmoid(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_validated_spans_match_regex_reference(spark, detector):
    rng = random.Random(3)
    fragments = [*"0129 .-+(@_é😀\n", "a@b.c", "255.", "256", "007.1.1.1", "0" * 14]
    fragments += ["4111 1111 1111 1111", "+1 (202) 555-0143"]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(fragments, k=size % 40)) for size in range(400)),
    ]
    rows = [*enumerate(texts), (None, "a@b.c_d@e.f"), *[(1, "é 1.2.3.4, " * 3000)] * 2]
    adversarial_rows = [
        (-1, "1" * 300_000),
        (-2, "a" * 300_000 + "@"),
        (-3, "1-" * 150_000),
        (-4, "+1" + " " * 300_000),
    ]
    detections = pii.find_personal_data(
        make_documents(spark, rows + adversarial_rows), detector
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, [span[:3] for span in row.spans if span.proven])
        for row in detections
    ) == to_sorted_tuples(
        [(doc_id, find_validated_spans(text)) for doc_id, text in rows]
        + [(doc_id, []) for doc_id, _ in adversarial_rows]
    )


def test_redaction_depends_on_context(spark, detector):
    expected_redactions = {
        "é😀 ana@example.com, or ana (at) example (dot) com.": "é😀 [EMAIL], or [EMAIL].",
        "Please call 2025550143 or (202) 555-0199": "Please call [PHONE] or [PHONE]",
        "Her SSN is 078-05-1120.": "Her SSN is [SSN].",
        "Visa 4111 1111 1111 1112 from 2001:db8::8a2e:370:7334": "Visa [CARD] from [IP]",
        'token = "9f2c41d07be85a6310cd94e7f5b28a0c6d13e4f7"': 'token = "[SECRET]"',
        "+1 202 555 0143 10.0.0.1 up": "[PHONE] [IP] up",
        "see 1.2.3.4@example.com": "see [EMAIL]",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "Your order 2025550143 ships at 12:30:45 on 03/04/2021",
        "It says 4111111111111112 here",
        "commit 9f2c41d07be85a6310cd94e7f5b28a0c6d13e4f7",
        "Apache License, Version 2.0.",
        "Find us at example.com",
    ]
    cases = [*expected_redactions.items(), *zip(non_pii_texts, non_pii_texts)]
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)] * 2
    )
    redacted = pii.redact(docs, detector)
    assert_columns_preserved(redacted, docs)
    assert_same_rows(
        redacted.select("doc_id", "text"),
        [(doc_id, text) for doc_id, (_, text) in enumerate(cases)] * 2,
    )


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples = materialize(
        generate_synthetic_examples(spark, 2000, seed=1).withColumn(
            "doc_id", F.monotonically_increasing_id()
        )
    )
    true_spans, predicted_spans = (
        {(row.doc_id, *span[:3]) for row in df.collect() for span in row.spans}
        for df in (examples, pii.find_personal_data(examples, detector))
    )
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_fit_detector_rejects_examples_without_candidates(spark):
    with pytest.raises(ValueError, match="no candidate"):
        pii.fit_detector(generate_synthetic_examples(spark, 0))


def test_query_counts_and_hashes_validated_spans(spark, sample):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample).collect()
    }
    for doc in read_corpus_table(spark, sample, "documents").collect():
        row, spans = results_by_id.pop(doc.doc_id), find_validated_spans(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", doc.text)
    assert not results_by_id
