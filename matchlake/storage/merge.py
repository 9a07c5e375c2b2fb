"""Crash-safe upserts into a lake table, at a cost roughly proportional to the data changed.

Rows with new keys are written once, as new files alongside the existing ones. A partition is rewritten only if one
of its rows is updated or deleted, or if it has accumulated too many files. Its unchanged rows are copied without a
shuffle or a sort, unless the partition needs compaction.

These writes are not atomic, and a failed partition overwrite would also lose the unchanged rows. A merge therefore
stages all of its output, writes a pending marker, and only then moves the new files in and overwrites the rewritten
partitions. The next merge completes any merge that is still pending. This journal lives under ``_merge`` inside the
table, where readers ignore it and a full rebuild of the table clears it.

Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from matchlake.operators.relational import null_safe_join
from matchlake.operators.sieve import HashPrefilter
from matchlake.session import run_concurrently, clone_session
from matchlake.storage import markers
from matchlake.storage.lake import BUCKET, Lake, Table
from matchlake.storage.scratch import ScratchSpace

MAX_FILES_PER_FOLDER = 64
SIGN_COLUMN = "_sign"
_KEEP_COLUMN = "_keep"
# Concurrent writers let a task that writes to only a few partitions skip sorting its rows by partition.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class _StagedWrite(NamedTuple):
    """A merge's staged output for one table: journal-relative paths and the affected partitions."""

    new_files: str | None = None
    extended: Sequence[str] = ()
    new_content: str | None = None
    emptied: Sequence[str] = ()


type _Plan = dict[str, _StagedWrite]


class Merger:
    """Merges rows into ``table`` by ``key``. Any interrupted merge is completed on construction.

    Two auxiliary tables are committed together with the merged rows, or not at all:

    - The receipts table records what has been applied. It holds the latest receipt for each ``receipt_key`` value
      and is bucketed by that key in ranges of ``receipt_span``.
    - The tally table, once initialized, holds partial aggregates that sum to the table's totals. Each merge appends
      the ``tally`` of its added and removed rows, whose ``SIGN_COLUMN`` is 1 and -1 respectively. When it has
      accumulated too many files, it is compacted to one row per ``tally_key`` value.
    """

    def __init__(
        self,
        lake: Lake,
        table: Table,
        key: Sequence[str] = (),
        receipt_key: str = "id",
        receipt_span: int = 1,
        tally: Callable[[DataFrame], DataFrame] | None = None,
        tally_key: Sequence[str] = (),
    ):
        self._lake = lake
        self._table = table
        self.key = list(key)
        self._tally_of = tally
        self._spark = lake.spark
        self._journal = f"{lake.path(table)}/_merge"
        self._pending = f"{self._journal}/pending.json"
        self._receipts = Table(
            f"{table}/_merge", "receipts", bucket_by=(receipt_key,), span=receipt_span
        )
        self._tally = Table(f"{table}/_merge", "tally")
        self._tally_key = tally_key
        self._finish()

    def stored(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read the current table, pruned to the buckets that ``lookup_df`` maps to if it is given."""
        return (
            self._lake.read(self._table)
            if lookup_df is None
            else self._buckets_of(self._table, lookup_df)
        )

    def has_receipts(self) -> bool:
        """Return whether any receipts have been committed."""
        return any(
            name.startswith(BUCKET)
            for name in markers.list_folder(
                self._spark, self._lake.path(self._receipts)
            )
        )

    def receipts(self, lookup_df: DataFrame) -> DataFrame:
        """Read the receipts in the buckets that ``lookup_df`` maps to. ``lookup_df`` must have the receipt schema."""
        return (
            self._buckets_of(self._receipts, lookup_df)
            if self.has_receipts()
            else lookup_df.limit(0)
        )

    def start_receipts(self, receipts: DataFrame) -> None:
        """Write the receipts for the table's initial load."""
        self._lake.create(self._receipts, receipts, expected_rows=receipts.count())
        self._commit(lambda _: {}, receipts)

    def tally(self) -> DataFrame | None:
        """Return the partial aggregates, possibly several rows per group, or ``None`` if uninitialized."""
        return self._lake.read(self._tally) if self._lake.has(self._tally) else None

    def start_tally(self, subtotals: DataFrame | None = None) -> None:
        """Initialize or reset the tally from the full table, or from its precomputed ``subtotals``."""
        totals = (
            self._tally_of(self.stored().withColumn(SIGN_COLUMN, F.lit(1)))
            if subtotals is None
            else subtotals
        )
        self._lake.replace(self._tally, totals)

    def upsert(
        self,
        changes: DataFrame,
        *,
        keep: Column | None = None,
        receipts: DataFrame | None = None,
    ) -> None:
        """Update or insert one row per key in ``changes``, deleting the keys for which ``keep`` is false or null."""
        if not self._table.folders:
            raise ValueError(
                f"{self._table} has no partition or bucket folders to merge into"
            )
        self._commit(
            partial(self._stage, self._table, self.key, changes, keep), receipts
        )

    def append(self, df: DataFrame, receipts: DataFrame) -> None:
        """Append rows without matching on keys. Table columns missing from ``df`` are set to null."""
        target = self._lake.read(self._table, keep_bucket=True).limit(0)
        df = target.unionByName(
            self._lake.with_bucket(self._table, df), allowMissingColumns=True
        ).to(target.schema)

        def stage_append(staging: ScratchSpace) -> _Plan:
            return self._stage_files(staging, self._table, df) | self._stage_tally(
                staging, df, df.limit(0)
            )

        self._commit(stage_append, receipts)

    def _buckets_of(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        bucket_ids = (
            self._lake.with_bucket(table, lookup_df)
            .agg(F.collect_set(BUCKET))
            .first()[0]
        )
        return (
            self._lake.read(table, keep_bucket=True)
            .filter(F.col(BUCKET).isin(bucket_ids))
            .drop(BUCKET)
        )

    def _commit(
        self, stage_rows: Callable[[ScratchSpace], _Plan], receipts: DataFrame | None
    ) -> None:
        # Not used as a context manager: after a failure, the next merge needs the staged files to recover.
        staging = self._lake.scratch(self._journal)
        stage_fns = [stage_rows]
        if receipts is not None:
            self._lake.create(self._receipts, receipts)
            stage_fns.append(partial(self._stage_receipts, receipts))
        plans = run_concurrently(
            self._spark, (partial(stage_fn, staging) for stage_fn in stage_fns)
        )
        markers.write(
            self._spark,
            self._pending,
            {name: staged for plan in plans for name, staged in plan.items()},
        )
        self._finish()
        staging.discard()
        if self._is_crowded(self._tally) and self._lake.has(self._tally):
            self._compact_tally()

    def _compact_tally(self) -> None:
        """Compact the tally to one row per key. An interruption leaves it uninitialized, forcing a safe rebuild."""
        subtotals = self.tally()
        sums = (
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in subtotals.drop(*self._tally_key).dtypes
        )
        compacted = subtotals.groupBy(*self._tally_key).agg(*sums)
        with ScratchSpace(self._spark) as scratch:
            self.start_tally(scratch.save(compacted.select(subtotals.columns)))

    def _stage_receipts(self, receipts: DataFrame, staging: ScratchSpace) -> _Plan:
        table = self._receipts
        if self.has_receipts():
            return self._stage(table, table.bucket_by, receipts, None, staging)
        return self._stage_files(
            staging, table, self._lake.with_bucket(table, receipts)
        )

    def _stage_tally(
        self, staging: ScratchSpace, added: DataFrame, removed: DataFrame
    ) -> _Plan:
        if not self._lake.has(self._tally):
            return {}
        signed = added.withColumn(SIGN_COLUMN, F.lit(1)).union(
            removed.withColumn(SIGN_COLUMN, F.lit(-1))
        )
        return self._stage_files(staging, self._tally, self._tally_of(signed))

    def _stage_files(self, staging: ScratchSpace, table: Table, df: DataFrame) -> _Plan:
        return {
            str(table): _StagedWrite(
                *self._set_aside(staging, table, df, as_stored=True)
            )
        }

    def _stage(
        self,
        table: Table,
        key: Sequence[str],
        changes: DataFrame,
        keep: Column | None,
        staging: ScratchSpace,
    ) -> _Plan:
        target = self._lake.read(table, keep_bucket=True)
        partition = _folder(table)
        keep = F.lit(True) if keep is None else keep.eqNullSafe(True)
        bucketed = self._lake.with_bucket(table, changes.withColumn(_KEEP_COLUMN, keep))
        changes, metrics = staging.save_measured(
            bucketed,
            n=F.count("*"),
            named=F.collect_set(partition),
            entered=F.collect_set(F.when(F.col(_KEEP_COLUMN), partition)),
        )
        change_keys = changes.select(*key)
        key_hash = F.xxhash64(*key)
        # Cast keys to the target types, since equal numbers of different types hash differently.
        typed_key = (F.col(name).try_cast(target.schema[name].dataType) for name in key)
        prefilter = HashPrefilter(
            change_keys.select(F.xxhash64(*typed_key)), metrics["n"]
        )
        key_determines_partition = set(table.bucket_by or table.partition_by) <= set(
            key
        )
        pruned = (
            target.filter(partition.isin(metrics["named"]))
            if key_determines_partition
            else target
        )
        candidates, _ = prefilter.split(pruned, key_hash)
        matched_partitions = (
            null_safe_join(candidates, change_keys, key, "left_semi")
            .agg(F.collect_set(partition))
            .first()[0]
        )
        to_compact = [
            name
            for name in {*matched_partitions, *metrics["entered"]}
            if self._is_crowded(table, name)
        ]
        to_rewrite = sorted({*matched_partitions, *to_compact})

        upserts = changes.filter(_KEEP_COLUMN).select(target.columns)
        staged = _StagedWrite()
        if not set(metrics["entered"]) <= set(to_rewrite):
            staged = _StagedWrite(
                *self._set_aside(
                    staging,
                    table,
                    upserts.filter(~partition.isin(to_rewrite)),
                    as_stored=True,
                )
            )
        if to_rewrite:
            maybe_matched, unchanged = prefilter.split(
                target.filter(partition.isin(to_rewrite)), key_hash
            )
            merged = null_safe_join(maybe_matched, change_keys, key, "left_anti").union(
                upserts.filter(partition.isin(to_rewrite))
            )
            rebalanced = merged.union(
                unchanged.filter(partition.isin(to_compact))
            ).hint("rebalance", *table.folders)
            path, written_partitions = self._set_aside(
                staging,
                table,
                unchanged.filter(~partition.isin(to_compact)).union(rebalanced),
            )
            staged = staged._replace(
                new_content=path,
                emptied=sorted(set(to_rewrite) - set(written_partitions)),
            )
        removed = null_safe_join(
            candidates.filter(partition.isin(matched_partitions)),
            change_keys,
            key,
            "left_semi",
        )
        return {str(table): staged} | (
            self._stage_tally(staging, upserts, removed) if table == self._table else {}
        )

    def _is_crowded(self, table: Table, folder: str = "") -> bool:
        return (
            len(markers.list_folder(self._spark, f"{self._lake.path(table)}/{folder}"))
            >= MAX_FILES_PER_FOLDER
        )

    def _set_aside(
        self,
        staging: ScratchSpace,
        table: Table,
        df: DataFrame,
        *,
        as_stored: bool = False,
    ) -> tuple[str, list]:
        """Stage ``df``, partitioned like the table if ``as_stored``. Return its journal path and its partitions."""
        observation = Observation()
        partition_cols = table.folders if as_stored else ()
        df = df.hint("rebalance", *partition_cols) if as_stored else df
        path = staging.write(
            df.observe(observation, F.collect_set(_folder(table)).alias("filled")),
            partition_cols,
        )
        return path.removeprefix(self._journal), sorted(observation.get["filled"])

    def _finish(self) -> None:
        """Apply the staged writes of the pending merge, if any. Idempotent."""
        if pending := markers.read(self._spark, self._pending):
            for table in (self._table, self._receipts, self._tally):
                if str(table) in pending:
                    self._put_in_place(table, _StagedWrite(*pending[str(table)]))
            markers.write(self._spark, self._pending, {})

    def _put_in_place(self, table: Table, staged: _StagedWrite) -> None:
        target = self._lake.path(table)
        if staged.new_content:
            reader = clone_session(self._spark, _CONCURRENT_WRITER_CONF).read.schema(
                self._lake.schema(table)
            )
            df = reader.parquet(self._journal + staged.new_content)
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                target,
                mode="overwrite",
                partitionBy=list(table.folders),
                compression=self._lake.codec,
            )
            # Dynamic overwrite skips partitions with no output rows, so overwrite those with an empty file.
            for partition in staged.emptied:
                df.drop(*table.folders).limit(0).write.parquet(
                    f"{target}/{partition}", mode="overwrite"
                )
        for partition in staged.extended:
            markers.move_data_files(
                self._spark,
                f"{self._journal}{staged.new_files}/{partition}",
                f"{target}/{partition}",
            )


def _folder(table: Table) -> Column:
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), name) for name in table.folders)
    )
