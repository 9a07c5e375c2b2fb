"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document is
assigned an exponentially distributed arrival time with its quality as the rate, and documents are selected in
arrival order until the word budget is reached. Higher-quality documents tend to have earlier arrival times.

Prefix sums yield one cutoff time per source, and a document is selected by comparing its arrival time to that
cutoff. Only sizes and arrival times are shuffled; the text is joined only to a table with one row per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.rows import (
    materialize_for_join,
    compute_chunk_offsets,
    deterministic_uniform,
)
from matchlake.operators.ordering import with_row_number
from matchlake.operators.relational import null_safe_join
from matchlake.storage.scratch import ScratchSpace, materialize

MIN_QUALITY = 1e-6
MAX_QUALITY = 1e6

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Budget:
    """Sampling budget: ``share`` times the corpus word count, with at most ``max_epochs`` epochs per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """Return a fallback quality score: 1 for plain prose, halved for every 2% of symbols and exclamation marks."""
    symbol_ratio = F.try_divide(
        F.regexp_count(text, F.lit(r"[#*$%&|<>!]")), F.length(text)
    )
    return F.pow(0.5, symbol_ratio / 0.02)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weight_cycle`` round-robin in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct()).withColumn(
        "unnamed", F.col("source").isNull()
    )
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        (F.col("place") % len(weight_cycle)).cast("int"),
    )
    return with_row_number(sources, [], ["unnamed", "source"], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, quality: Column, budget: Budget = Budget()
) -> DataFrame:
    """Return each document's copy count as ``(doc_id, size, source_size, target, taken, source, copies)``.

    Sizes and targets are in words. The budget is allocated according to the ``(source, weight)`` rows; any amount
    a source can't supply within ``max_epochs`` is redistributed to the others. Documents are never split, so a
    source misses its target by at most half a document. The result is deterministic regardless of partitioning.

    Null is treated as a separate source. Sources without a weight and documents without words are not sampled.
    ``quality`` is clamped to ``[MIN_QUALITY, MAX_QUALITY]``, with null and NaN treated as ``MIN_QUALITY``.
    Duplicate rows are sampled together, as a single document of their combined size.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_stats = scratch.save(_compute_sizes_and_arrivals(docs, quality, budget))
        joined = null_safe_join(
            doc_stats, _compute_cutoffs(doc_stats, weights, budget, scratch), ["source"]
        )
        size = F.col("size")
        copies = _copy_count(size > 0)
        return materialize(
            joined.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                (copies * size).alias("taken"),
                "source",
                copies.alias("copies"),
            )
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, quality: Column, budget: Budget = Budget()
) -> DataFrame:
    """Return the mixed corpus, repeating each row according to its copy count in ``plan_mix``."""
    with ScratchSpace(docs.sparkSession) as scratch:
        cutoffs = _compute_cutoffs(
            scratch.save(_compute_sizes_and_arrivals(docs, quality, budget)),
            weights,
            budget,
            scratch,
        )
    rows = docs.select(
        F.struct("*").alias("row"), "source", _arrival_time(quality, budget)
    )
    copies = _copy_count(F.col("row.text").rlike(_WORD_PATTERN))
    repeats = F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    return (
        null_safe_join(rows, cutoffs, ["source"]).select("row", repeats).select("row.*")
    )


def _arrival_time(quality: Column, budget: Budget) -> Column:
    rate = F.least(
        F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)),
        F.lit(MAX_QUALITY),
    )
    uniform = deterministic_uniform(
        F.col("doc_id").cast("long"), F.col("text"), F.lit(budget.seed)
    )
    return (-F.log(uniform) / rate).alias("arrival")


def _compute_sizes_and_arrivals(
    docs: DataFrame, quality: Column, budget: Budget
) -> DataFrame:
    size = word_count(F.col("text")).alias("size")
    return docs.select(
        F.col("doc_id").cast("long"), "source", size, _arrival_time(quality, budget)
    )


def _copy_count(has_words: Column) -> Column:
    arrival = F.col("arrival")
    cutoff = F.col("cutoff")
    within_cutoff = (arrival < cutoff) | ((arrival == cutoff) & F.col("takes_cutoff"))
    return F.when(
        has_words, F.col("epochs") + within_cutoff.eqNullSafe(True).cast("long")
    ).otherwise(0)


def _compute_cutoffs(
    doc_stats: DataFrame, weights: DataFrame, budget: Budget, scratch: ScratchSpace
) -> DataFrame:
    """Compute each source's target, full ``epochs`` and ``cutoff``, the arrival time that exhausts its budget.

    ``takes_cutoff`` is true if more than half of the words arriving exactly at the cutoff fit in the budget.
    """
    name_bytes = F.coalesce(F.octet_length("source"), F.lit(0))
    source_size = F.col("source_size")
    sources = _compute_source_targets(doc_stats, weights, budget, scratch)
    sources = sources.withColumn("epochs", F.floor(F.try_divide("target", source_size)))
    remainder = (F.col("target") - F.col("epochs") * source_size).alias("rest")
    remainders = materialize_for_join(
        sources.select("source", "n_documents", remainder), name_bytes, scratch
    )

    # The density of the log arrival time is below 1/e for any quality distribution. A source of n documents therefore
    # splits into O(sqrt(n)) chunks of at most about 3 * sqrt(n) rows, which bounds the size of each task's sort.
    chunked = null_safe_join(
        doc_stats.filter("size > 0"), remainders, ["source"]
    ).select(
        "source",
        F.floor(F.log("arrival") * F.sqrt("n_documents") / 8).alias("piece"),
        "arrival",
        "size",
    )
    offsets = null_safe_join(
        compute_chunk_offsets(chunked, "source", "piece", F.col("size")),
        remainders,
        ["source"],
    )
    cutoff_chunks = (
        offsets.filter("before <= rest")
        .groupBy("source")
        .agg(
            F.max("piece").alias("piece"),
            F.min(F.col("rest") - F.col("before")).alias("room"),
        )
    )
    arrivals = null_safe_join(
        chunked,
        materialize_for_join(cutoff_chunks, name_bytes, scratch),
        ["source", "piece"],
    )
    arrivals = arrivals.groupBy("source", "room", "arrival").agg(
        F.sum("size").alias("size")
    )

    size = F.col("size")
    chunk_budget = F.col("room")
    offset = F.col("before")
    cumulative = arrivals.withColumn(
        "before",
        F.sum(size).over(Window.partitionBy("source").orderBy("arrival")) - size,
    )
    cutoffs = cumulative.filter(
        (offset <= chunk_budget) & (chunk_budget < offset + size)
    ).select(
        "source",
        F.col("arrival").alias("cutoff"),
        (offset + size / 2 < chunk_budget).alias("takes_cutoff"),
    )
    return materialize_for_join(
        null_safe_join(sources, cutoffs, ["source"], "left"), name_bytes
    )


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget: Budget, scratch: ScratchSpace
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources cover the shortfall."""
    totals = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources, metrics = scratch.save_measured(
        null_safe_join(totals, weights, ["source"], "left").fillna(0.0, ["weight"]),
        words=F.sum("source_size"),
    )
    max_words = budget.max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = max_words <= words_per_weight * weight
        stats = sources.agg(
            F.count_if(is_capped).alias("n"),
            F.sum(F.when(is_capped, max_words).otherwise(0)).alias("words"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if stats.n <= n_capped or not stats.open_weight:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), words_per_weight * weight)
            ).drop("weight")
        words_per_weight = (
            budget.share * metrics["words"] - stats.words
        ) / stats.open_weight
        n_capped = stats.n
