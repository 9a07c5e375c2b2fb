"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored against the record's key, and the record goes to the highest-scoring shard. The assignment
depends only on the key and the shard list, so adding a shard moves records only into that shard, and removing
one reassigns only its own records.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.literals import constant_array
from matchlake.llm.rows import compute_chunk_offsets, deterministic_uniform

type Shards = int | Mapping[int, float]

MAX_CHUNKS = 2**18
_CHUNKS_PER_PARTITION = 8


def shard_of(key: Column, shards: Shards) -> Column:
    """Return the shard for a key, given ``{shard: weight}`` or a count of equally weighted shards numbered from 0.

    A shard's expected share of the keys is proportional to its weight. Keys are hashed as strings, so widening
    their type does not change the assignment. Null is treated like any other key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive and finite"
        )
    entries = [{"shard": shard, "weight": weight} for shard, weight in weights.items()]

    def score_shard(entry: Column) -> Column:
        score = -entry["weight"] / F.log(
            deterministic_uniform(key.cast("string"), entry["shard"])
        )
        return F.struct(score.alias("score"), entry["shard"].alias("shard"))

    return F.array_max(
        F.transform(
            constant_array(entries, "struct<shard: int, weight: double>"), score_shard
        )
    )["shard"]


def assign_shards(docs: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns, replacing any existing ones.

    Slots are consecutive from 0 and ordered by a hash of key and text, giving each shard a deterministic
    pseudorandom order. Rows are numbered in chunks of that order, so no task holds a whole shard or all the texts
    of a skewed key such as null. Rows with the same key and text are adjacent. Both columns are scanned twice.
    """
    shard = shard_of(F.col(key), shards)
    n_shards = shards if isinstance(shards, int) else len(shards)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_per_shard = math.ceil(
        min(n_partitions * _CHUNKS_PER_PARTITION, MAX_CHUNKS) / n_shards
    )
    sort_key = deterministic_uniform(F.col(key).cast("string"), F.col("text"))
    rows = docs.select(
        F.struct("*").alias("row"),
        shard.alias("shard"),
        F.floor(sort_key * chunks_per_shard).alias("piece"),
        sort_key.alias("turn"),
        F.xxhash64(key, "text").alias("tie"),
    )
    # Small enough to broadcast: at most MAX_CHUNKS rows, plus one per shard.
    offsets = F.broadcast(compute_chunk_offsets(rows, "shard", "piece", F.lit(1)))
    chunk_row_number = F.row_number().over(
        Window.partitionBy("shard", "piece").orderBy("turn", "tie")
    )
    numbered = rows.withColumn("in_piece", chunk_row_number).join(
        offsets, ["shard", "piece"], "left"
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return numbered.select(
        *passthrough_cols,
        "shard",
        (F.col("before") + F.col("in_piece") - 1).alias("slot"),
    )


def write_shards(
    docs: DataFrame, path: str, shards: Shards, key: str = "doc_id"
) -> None:
    """Assign shards and write them to a new directory as Parquet, partitioned by shard. Each file is sorted by slot."""
    write_assigned(assign_shards(docs, shards, key), path)


def write_assigned(df: DataFrame, path: str) -> None:
    """Write rows that already have ``shard`` and ``slot`` columns, in the same layout as ``write_shards``."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
