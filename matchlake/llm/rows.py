"""Helpers for joining results back to their source rows, avoiding a shuffle of the text where possible."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.storage.scratch import ScratchSpace

KEY_FIELD = "key struct<id: long, digest: long>"
MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_BYTES = 64


def row_key(*content_cols: Column | str, id_column: str = "doc_id") -> Column:
    """Build a join ``key`` from the row id and a content hash, so joins stay correct with null or duplicate ids."""
    return F.struct(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(*content_cols).alias("digest"),
    ).alias("key")


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``(key, row)``, nesting the input columns in a struct to avoid column name collisions in joins."""
    return docs.select(key, F.struct("*").alias("row"))


def materialize_for_join(
    df: DataFrame, extra_bytes: Column | int = 0, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Materialize ``df`` for a join with the documents, adding a broadcast hint only if it is small enough.

    ``extra_bytes`` is the per-row size beyond a few numeric fields. Larger tables use a shuffle join, where
    adaptive query execution (AQE) handles skewed keys.
    """
    size = F.sum(F.lit(_ROW_BYTES).cast("long") + extra_bytes)
    materialized, metrics = (scratch or ScratchSpace(df.sparkSession)).save_measured(
        df, size=size
    )
    return (
        F.broadcast(materialized)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else materialized
    )


def deterministic_uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a uniform value in the open interval (0, 1), so task retries produce the same result."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2**52


def compute_chunk_offsets(
    df: DataFrame, group_col: str, chunk_col: str, value: Column
) -> DataFrame:
    """Return ``(group_col, chunk_col, before)``, where ``before`` sums ``value`` over the group's preceding chunks.

    Adding this offset to a running sum within each chunk gives the running sum of a group too large for one task.
    """
    chunk_sums = df.groupBy(group_col, chunk_col).agg(F.sum(value).alias("inside"))
    running_sum = F.sum("inside").over(Window.partitionBy(group_col).orderBy(chunk_col))
    return chunk_sums.select(
        group_col, chunk_col, (running_sum - F.col("inside")).alias("before")
    )
