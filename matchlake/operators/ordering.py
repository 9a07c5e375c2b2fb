"""Skew-tolerant ordered window functions.

Spark processes each window partition in one task, so a club or match that dominates a table becomes a straggler.
This module splits oversized groups into consecutive chunks at sampled boundaries. The window runs per chunk, and
state is carried across boundaries through a summary with one row per chunk. When no group is oversized, the
chunk ID is a constant and the optimiser removes the carry-over from the plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions.literals import constant_array
from matchlake.operators.relational import with_column_no_pushdown, null_safe_join

CHUNK_COLUMN = "_piece"
MIN_CHUNK_ROWS = 10_000
MAX_CHUNKS = 20_000
_CHUNKS_PER_PARTITION = 4
_SAMPLES_PER_CHUNK = 16


@dataclass(frozen=True)
class ChunkPlan:
    """Chunk boundaries for groups of ``keys`` in ascending ``order``. Each entry in ``cuts`` is a chunk's first row."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: list[dict]

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by group and chunk."""
        return Window.partitionBy(*self.keys, CHUNK_COLUMN).orderBy(*self.order)

    def assign(self, df: DataFrame, *, overlap: bool = False) -> DataFrame:
        """Add ``CHUNK_COLUMN``: 0 for unsplit groups, otherwise a positive ID that increases with the sort order.

        With ``overlap``, each boundary row is duplicated as the last row of the previous chunk.
        """
        if not self.cuts:
            return df.withColumn(CHUNK_COLUMN, F.lit(0))
        keyed = with_column_no_pushdown(
            df, "_position", _sort_key(self.keys, self.order)
        )
        position = F.col("_position")
        index = F.col("_passed")
        boundaries = constant_array(self.cuts, keyed.schema["_position"].dataType)
        keyed = keyed.withColumn(
            "_passed", _bisect_right(position, boundaries, len(self.cuts))
        )
        lower_bound = F.get(boundaries, index - 1)
        upper_bound = F.get(boundaries, index)
        is_split = (lower_bound["group"] == position["group"]) | (
            upper_bound["group"] == position["group"]
        )
        chunk_ids = F.array(F.when(is_split, index + 1).otherwise(0))
        if overlap:
            chunk_ids = F.when(
                lower_bound == position, F.array(index, index + 1)
            ).otherwise(chunk_ids)
        return keyed.withColumn(CHUNK_COLUMN, F.explode(chunk_ids)).drop(
            "_position", "_passed"
        )

    def join_carry(self, df: DataFrame, carry: DataFrame) -> DataFrame:
        """Join each row to the state carried over from earlier chunks, which is null for unsplit groups.

        ``carry`` is broadcast: it has one row per chunk of a split group, so at most ``2 * MAX_CHUNKS`` rows.
        """
        return null_safe_join(
            df, F.broadcast(carry), [*self.keys, CHUNK_COLUMN], "left"
        )


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(
        F.struct(F.lit(0).alias("_all"), *keys).alias("group"),
        F.struct(*order).alias("place"),
    )


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements ``<= value`` in a sorted array of length ``size``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(size.bit_length()))]), F.lit(0), advance
    )


def plan_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    piece_rows: int | None = None,
) -> ChunkPlan:
    """Plan chunks of about ``piece_rows`` rows for the groups that are too large for one task.

    Reads the key and order columns of ``df``, so it should be a plain scan or a materialised table. The
    boundaries only affect load balancing, not results.
    """
    positions = df.select(_sort_key(keys, order).alias("position"))
    n_rows = positions.count()
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = min(n_partitions * _CHUNKS_PER_PARTITION, MAX_CHUNKS // 2)
    piece_rows = piece_rows or max(MIN_CHUNK_ROWS, n_rows // n_chunks)
    if n_rows <= piece_rows:
        return ChunkPlan(keys, order, [])
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, piece_rows)
    uniform_hash = F.shiftrightunsigned(F.xxhash64("position"), 11) / 2**53
    sample = positions.filter(uniform_hash < samples_per_chunk / piece_rows).distinct()
    row_num = F.row_number().over(
        Window.partitionBy("position.group").orderBy("position")
    )
    boundaries = (
        sample.withColumn("nth", row_num)
        .filter(F.col("nth") % samples_per_chunk == 0)
        .orderBy("position")
        .limit(MAX_CHUNKS)
    )
    return ChunkPlan(
        keys,
        order,
        [row.position.asDict(recursive=True) for row in boundaries.collect()],
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    piece_rows: int | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group as ``name``. With no keys, the whole table is one group."""
    plan = plan_chunks(df, keys, order, piece_rows)
    chunked = plan.assign(df)
    chunk_sizes = (
        chunked.filter(F.col(CHUNK_COLUMN) > 0)
        .groupBy(*keys, CHUNK_COLUMN)
        .agg(F.count("*").alias("_size"))
    )
    running_total = F.sum("_size").over(
        Window.partitionBy(*keys, F.lit(0)).orderBy(CHUNK_COLUMN)
    )
    offsets = chunk_sizes.select(
        *keys, CHUNK_COLUMN, (running_total - F.col("_size")).alias("_before")
    )
    chunked = plan.join_carry(
        chunked.withColumn(name, F.row_number().over(plan.window()) - 1), offsets
    )
    return chunked.withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).drop(
        CHUNK_COLUMN, "_before"
    )


def with_lead_columns(
    df: DataFrame, plan: ChunkPlan, columns: Sequence[str], *, distinct: bool = False
) -> DataFrame:
    """Add the next row's ``columns`` as ``next_<column>``, dropping the last row of each group.

    With ``distinct``, rows with the same sort key are deduplicated without an extra shuffle.
    """
    lead_columns = {
        f"next_{column}": F.lead(column).over(plan.window()) for column in columns
    }
    sort_key = F.struct(*plan.order)
    has_next = (
        F.lead(sort_key).over(plan.window()) != sort_key
        if distinct
        else F.lead(F.lit(True)).over(plan.window())
    )
    chunked = plan.assign(df, overlap=True).withColumns(
        {**lead_columns, "_followed": has_next}
    )
    return chunked.filter("_followed").drop(CHUNK_COLUMN, "_followed")
