"""``(spark, data_dir)`` entry points that run each operator with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import (
    hmm,
    language_id,
    line_frequency,
    minhash,
    mixing,
    packing,
    pii,
    sharding,
    templates,
    winnowing,
)
from matchlake.llm.pii_examples import generate_synthetic_examples
from matchlake.llm.stages import N_SHARDS, SOURCE_WEIGHTS, read_corpus_table
from matchlake.storage.scratch import new_scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-validated ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter("proven", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = pii.find_personal_data(
        _read_documents(spark, data_dir),
        pii.fit_detector(generate_synthetic_examples(spark)),
    )
    return detections.withColumn(
        "proven", F.filter("spans", lambda span: span.proven)
    ).select(
        "doc_id",
        *map(count_validated, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(F.col("proven")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("proven")).cast("long").alias("n_added"),
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the template inferred for its host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = templates.extract_main_text(pages, templates.infer_templates(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination counts and a digest of the matched benchmark item ids."""
    overlaps = winnowing.find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, write them to shared scratch storage and read them back."""
    output_dir = new_scratch_path(spark, "packed")
    packing.write_packed(
        *packing.pack_documents(_read_documents(spark, data_dir)), output_dir
    )
    return packing.read_packed(spark, output_dir)[0]


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate line count and whether it passes the filter."""
    results = line_frequency.evaluate_quality(_read_documents(spark, data_dir))
    return results.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")


def hmm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained on 6/7 of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = hmm.train_language_model(docs.filter(~held_out))
    return hmm.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 2/3 of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = language_id.identify_language(
        docs, language_id.train_language_automata(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = _read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        mixing.prose_quality(F.col("text")),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a minimum similarity of 85%."""
    return minhash.find_near_duplicates(_read_documents(spark, data_dir), percent=85)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size including a 16-byte header, and shard after scaling out by one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats = _read_documents(spark, data_dir).select(
        "doc_id",
        "text",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_stats, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), N_SHARDS + 1).alias("grown_shard"),
    )
