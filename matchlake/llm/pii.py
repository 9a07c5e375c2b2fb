"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

High-recall patterns generate overlapping candidates, which are scored on format and context and filtered by a
calibrated threshold per PII kind. Spans validated by a strict rule, such as card numbers that pass the Luhn check,
are always accepted. Candidate generation, scoring and redaction are SQL expressions, so no Python runs on executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.boosting import Forest, fit_forest, fit_sigmoid, logistic
from matchlake.llm.pii_candidates import KINDS, generate_candidates
from matchlake.llm.rows import materialize_for_join, to_keyed_rows, row_key
from matchlake.operators.relational import with_column_no_pushdown
from matchlake.storage.scratch import ScratchSpace

MAX_FITTED_CANDIDATES = 20_000
MIN_PRECISION = 0.98

_THRESHOLDS = np.arange(0.5, 1, 0.01)


@dataclass(frozen=True)
class Detector:
    """A trained PII model: boosted trees, sigmoid calibration parameters and a probability threshold per kind."""

    forest: Forest
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate with these features is PII."""
        return 1 / (
            1 + F.exp(-(self.slope * self.forest.margin(features) + self.intercept))
        )


def fit_detector(
    examples: DataFrame,
    max_candidates: int = MAX_FITTED_CANDIDATES,
    min_precision: float = MIN_PRECISION,
) -> Detector:
    """Fit on ``(text, spans)`` rows. A candidate is positive if it exactly matches a ``(kind, start, end)`` span.

    Collects a deterministic sample of at most ``max_candidates``. Candidates from two thirds of the texts train the
    trees. The rest are held out to calibrate them and to select, per kind, the lowest threshold of at least 0.5 that
    reaches ``min_precision``. If none does, only rule-validated spans of that kind are accepted.
    """
    with ScratchSpace(examples.sparkSession) as scratch:
        labelled = scratch.save(
            examples.select(F.xxhash64("text", "spans").alias("key"), "text", "spans")
        )
        candidates = generate_candidates(labelled).join(
            labelled.select("key", "spans").distinct(), "key"
        )
        is_positive = F.coalesce(
            F.array_contains("spans", F.struct("kind", "start", "end")), F.lit(False)
        )
        sample = (
            candidates.select(
                "kind",
                "features",
                is_positive.alias("is_true"),
                (F.pmod("key", F.lit(3)) == 0).alias("held_out"),
                F.xxhash64("key", "start", "features").alias("draw"),
            )
            .orderBy("draw")
            .limit(max_candidates)
            .collect()
        )
    if not sample:
        raise ValueError("the examples hold no candidate to learn from")

    kinds, features, labels, held_out, _ = map(np.array, zip(*sample))
    forest = fit_forest(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        forest.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_sigmoid(margins, labels)
    predicted = logistic(slope * margins + intercept) >= _THRESHOLDS[:, None]

    def select_threshold(kind: str) -> float:
        n_predicted = (predicted & (kinds == kind)).sum(axis=1)
        n_correct = (predicted & (kinds == kind) & labels).sum(axis=1)
        return float(
            _THRESHOLDS[
                (n_predicted > 0) & (n_correct >= min_precision * n_predicted)
            ].min(initial=np.inf)
        )

    return Detector(
        forest, slope, intercept, {kind: select_threshold(kind) for kind in KINDS}
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Detect PII and return ``(doc_id, spans)``, where each span is ``(kind, start, end, proven, probability)``.

    Offsets are in code points, end exclusive. Spans are sorted by start, then by ``KINDS`` order. Rule-validated
    (``proven``) spans are always included. Predicted spans fully contained in another span are dropped, leaving
    only partial overlaps. Null or empty text has no spans.
    """
    doc_spans = docs.select(row_key("text")).join(
        _detect_spans(docs, detector), "key", "left"
    )
    return doc_spans.select(
        F.col("key.id").alias("doc_id"), F.coalesce("spans", F.array()).alias("spans")
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    joined = to_keyed_rows(docs, row_key("text")).join(
        _detect_spans(docs, detector), "key", "left"
    )
    text, spans = F.col("row.text"), F.col("spans")

    def redact_segment(span: Column, prev_end: Column) -> Column:
        prefix = F.substring(
            text, (prev_end + 1).cast("int"), (span["start"] - prev_end).cast("int")
        )
        return F.when(
            span["start"] >= prev_end,
            F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )

    redacted_head = F.array_join(F.zip_with(spans, "covered", redact_segment), "")
    redacted = F.concat(
        redacted_head, F.substr(text, (F.array_max(spans["end"]) + 1).cast("int"))
    )
    return joined.select(
        F.col("row").withField("text", F.coalesce(redacted, text)).alias("row")
    ).select("row.*")


def _detect_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``(key, spans, covered)`` for rows with PII. ``covered[i]`` is the maximum end of spans before ``i``."""
    candidates = generate_candidates(docs.select(row_key("text"), "text"))
    candidates = with_column_no_pushdown(candidates, "features", F.col("features"))
    scored = with_column_no_pushdown(
        candidates, "probability", detector.probability(F.col("features"))
    )
    scored = scored.withColumn(
        "rank", F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int") - 1
    )
    threshold = F.lit([detector.thresholds[kind] for kind in KINDS])[F.col("rank")]

    def max_preceding_end(*order_by: Column | str) -> Column:
        window = (
            Window.partitionBy("key")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.max("end").over(window), F.lit(0))

    accepted = scored.filter(F.col("proven") | (F.col("probability") >= threshold))
    prev_end = max_preceding_end(
        "start", F.desc("end"), F.desc("proven"), F.desc("probability"), "rank"
    )
    accepted = accepted.withColumn("covered", prev_end).filter(
        "proven or end > covered"
    )
    span = F.struct("kind", "start", "end", "proven", "probability").alias("span")
    doc_spans = (
        accepted.withColumn("covered", max_preceding_end("start", "rank", "end"))
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "rank", "end", span, "covered"))
            ).alias("listed")
        )
    )
    return materialize_for_join(
        doc_spans.select("key", F.col("listed.span").alias("spans"), "listed.covered"),
        80 * F.size("spans"),
    )
