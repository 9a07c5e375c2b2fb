"""Pipeline stages that turn raw documents into training shards. Each takes ``(spark, docs, data_dir)``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import line_frequency, minhash, mixing, sharding, winnowing
from matchlake.sources.export import table_path
from matchlake.storage.scratch import ScratchSpace

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``benchmark`` from a directory of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and documents that fail the quality rules. Recompute ``n_chars`` if present."""
    cleaned = line_frequency.remove_boilerplate(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a window of words with the ``benchmark`` table in ``data_dir``."""
    return winnowing.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight. A document sampled twice yields two identical rows."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, mixing.prose_quality(F.col("text")))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within that shard."""
    return sharding.assign_shards(docs, N_SHARDS)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the named stages in order on the ``documents`` table in ``data_dir``.

    Each result is written to shared scratch storage and read back, so losing an executor recomputes at most part
    of one stage. A stage's files are deleted as soon as the next stage has written its output.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    previous_scratch = ScratchSpace(spark)
    for _, stage in stages:
        current_scratch = ScratchSpace(spark)
        docs = current_scratch.save(stage(spark, docs, data_dir))
        previous_scratch.discard()
        previous_scratch = current_scratch
    return docs
