"""Exactly-once streaming sinks for lake tables.

A stream's checkpoint and state are stored inside its target table, so they always stay in sync with it:
restarting a job resumes from the checkpoint, and replacing the table resets the stream.

``every`` is the trigger interval, such as ``"30 seconds"``. If it is set, a job runs until stopped. Otherwise the
job processes all available data and exits, which suits scheduled runs.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlake.storage.lake import Lake, Table
from matchlake.storage.merge import Merger

BATCH = "batch"
# Late data is never dropped, so state is unbounded and must be stored on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_append_sink(
    lake: Lake, table: Table, df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append using Spark's file sink, whose metadata log hides uncommitted batches from readers."""
    lake.create(table, df)
    return _start_query(
        lake,
        table,
        df.writeStream.format("parquet").option("path", lake.path(table)),
        every,
    )


def start_upsert_sink(
    lake: Lake,
    table: Table,
    key: Sequence[str],
    totals: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Write a streaming aggregate. Each batch upserts the latest totals for changed keys, so replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        Merger(lake, table, key).upsert(batch_df)

    lake.create(table, totals)
    return _start_query(
        lake,
        table,
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        every,
    )


def start_foreach_batch_sink(
    lake: Lake,
    table: Table,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch for ``table``. The callback must be idempotent."""
    return _start_query(lake, table, df.writeStream.foreachBatch(process_batch), every)


def create_batched_table(lake: Lake, table: Table, template_df: DataFrame) -> None:
    """Create an empty table for ``replace_batch`` so that it is readable before the first batch."""
    lake.create(table, template_df.withColumn(BATCH, F.lit(0).cast("bigint")))


def replace_batch(lake: Lake, table: Table, batch_id: int, df: DataFrame) -> None:
    """Write a micro-batch to its own partition, which is overwritten on replay."""
    create_batched_table(lake, table, df)
    df.write.parquet(f"{lake.path(table)}/{BATCH}={batch_id}", mode="overwrite")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate by ``id`` regardless of how late duplicates arrive. Ids are kept in state indefinitely.

    Stateful deduplication has no map-side step, so each task first deduplicates its Arrow batches locally.
    Otherwise a burst of redeliveries of one event would all be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(["id"])


def _start_query(
    lake: Lake, table: Table, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _with_default_conf(lake.spark, _ROCKSDB_STATE_CONF):
        return writer.option(
            "checkpointLocation", f"{lake.path(table)}/_stream"
        ).start()


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
