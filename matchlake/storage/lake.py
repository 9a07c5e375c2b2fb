"""Plain Parquet tables stored at ``<root>/<layer>/<name>``, each with a completion marker."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.storage import markers
from matchlake.storage.scratch import ScratchSpace, new_scratch_path

log = logging.getLogger(__name__)

BUCKET = "bucket"
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 100_000
_TABLE_MARKER = "_table.json"
_REBUILD_MARKER = "_rebuild.json"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its last write did not finish."""


@dataclass(frozen=True)
class Table:
    """A table's location in the lake and its physical layout.

    Data is partitioned by the integer columns in ``partition_by`` or by a hash of ``bucket_by``. Each range of
    ``span`` consecutive integer keys shares a bucket, so changes to recent IDs touch only a few partitions.
    ``unstored`` columns are used only to compute the bucket and are not written.

    Rows are sorted by the measure ``largest_first`` descending, then by ``order_by``, which also prevents a frequent
    value of the measure from skewing a single sort task.
    """

    layer: str
    name: str
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    span: int = 1
    unstored: tuple[str, ...] = ()
    largest_first: str | None = None
    order_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def folders(self) -> tuple[str, ...]:
        """The table's partition columns."""
        return (BUCKET,) if self.bucket_by else self.partition_by

    @property
    def ordering(self) -> list[Column]:
        """The table's sort expressions; empty if it is unsorted."""
        descending_keys = [F.desc(self.largest_first)] if self.largest_first else []
        return descending_keys + [F.asc(column) for column in self.order_by]


class Lake:
    """Reads and writes the tables under one root path.

    ``mounts`` maps tables to existing Parquet data, which is read-only and not copied. ``buckets`` is the
    minimum bucket count for new bucketed tables; more buckets make small corrections cheaper.
    Files are compressed with Zstandard unless the session configures a Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        mounts: Mapping[Table, str] | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.codec = spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        self._mounts = dict(mounts or {})
        self._buckets = buckets or spark.sparkContext.defaultParallelism

    @classmethod
    def in_shared_folder(
        cls, spark: SparkSession, mounts: Mapping[Table, str] | None = None
    ) -> "Lake":
        """Create an empty lake for a single run."""
        return cls(spark, new_scratch_path(spark, "lake"), mounts=mounts)

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table}"

    def scratch(self, parent: str | None = None) -> ScratchSpace:
        """Create scratch space for intermediate tables, using the lake's compression codec."""
        return ScratchSpace(self.spark, parent, self.codec)

    def read(self, table: Table, *, keep_bucket: bool = False) -> DataFrame:
        """Read a table. Tables written by other Spark jobs are accepted if they have a ``_SUCCESS`` marker."""
        if table in self._mounts:
            return self.spark.read.parquet(self._mounts[table])
        path = self.path(table)
        marker = self._marker(table)
        if marker:
            schema = StructType.fromJson(marker["schema"])
            df = self.spark.read.schema(schema).parquet(path)
            return df if keep_bucket or not marker["buckets"] else df.drop(BUCKET)
        if markers.exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        raise IncompleteTableError(f"{table} is missing or half-written in {self.root}")

    def schema(self, table: Table) -> StructType:
        """Return the stored schema, including the bucket column, avoiding a file listing where possible."""
        marker = self._marker(table)
        return (
            StructType.fromJson(marker["schema"]) if marker else self.read(table).schema
        )

    def read_sorted(self, table: Table) -> DataFrame:
        """Read a table and apply its sort order, which a parallel read doesn't preserve."""
        df = self.read(table)
        return df.orderBy(*table.ordering) if table.ordering else df

    def preview(self, table: Table, n: int = 5) -> DataFrame:
        """Return the first ``n`` rows of a sorted table, or ``n`` arbitrary rows of an unsorted one."""
        return self.read_sorted(table).limit(n)

    def replace(self, table: Table, df: DataFrame, expected_rows: int = 0) -> int:
        """Overwrite the table, including all existing partitions, and return the row count observed during the write.

        A bucketed table gets one bucket per ``ROWS_PER_BUCKET`` rows in ``expected_rows``.
        """
        if table in self._mounts:
            raise ValueError(f"{table} is mounted read-only")
        buckets = self._buckets_for(table, expected_rows)
        df = _with_bucket(table, df, buckets)
        if table.folders:
            # Write one file per partition where possible; adaptive query execution splits oversized partitions.
            df = df.hint("rebalance", *table.folders)
        elif table.ordering:
            df = df.orderBy(*table.ordering)
        # Observe last: upstream of a sort or shuffle, sampling and task retries would double-count rows.
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self.path(table),
            mode="overwrite",
            partitionBy=list(table.folders),
            compression=self.codec,
        )
        self._mark_complete(table, df.schema, buckets)
        log.info("%s: %d rows", table, observation.get["rows"])
        return observation.get["rows"]

    def create(
        self, table: Table, template_df: DataFrame, expected_rows: int = 0
    ) -> None:
        """Create an empty table with the schema of ``template_df`` if it doesn't already exist."""
        if not self.has(table):
            buckets = self._buckets_for(table, expected_rows)
            self._mark_complete(
                table, _with_bucket(table, template_df, buckets).schema, buckets
            )

    def with_bucket(self, table: Table, df: DataFrame) -> DataFrame:
        """Add the bucket column using the stored table's bucket count. No-op for unbucketed tables."""
        return (
            _with_bucket(table, df, self._marker(table)["buckets"])
            if table.bucket_by
            else df
        )

    def has(self, table: Table) -> bool:
        """Return whether the table has a completed write in this lake."""
        return self._marker(table) is not None

    def start_rebuild(self) -> None:
        """Mark all stored tables as stale. They stay readable until they are overwritten."""
        markers.write(
            self.spark, f"{self.root}/{_REBUILD_MARKER}", {"id": uuid.uuid4().hex}
        )

    def is_current(self, table: Table) -> bool:
        """Return whether a write to the table has completed since the last rebuild started."""
        marker = self._marker(table)
        return marker is not None and marker["rebuild"] == self._rebuild()

    def _buckets_for(self, table: Table, expected_rows: int) -> int:
        return (
            max(self._buckets, min(expected_rows // ROWS_PER_BUCKET, MAX_BUCKETS))
            if table.bucket_by
            else 0
        )

    def _mark_complete(self, table: Table, schema: StructType, buckets: int) -> None:
        marker = {
            "rebuild": self._rebuild(),
            "buckets": buckets,
            "schema": schema.jsonValue(),
        }
        markers.write(self.spark, f"{self.path(table)}/{_TABLE_MARKER}", marker)

    def _marker(self, table: Table) -> dict | None:
        return markers.read(self.spark, f"{self.path(table)}/{_TABLE_MARKER}")

    def _rebuild(self) -> str | None:
        return (markers.read(self.spark, f"{self.root}/{_REBUILD_MARKER}") or {}).get(
            "id"
        )


def _with_bucket(table: Table, df: DataFrame, buckets: int) -> DataFrame:
    if not table.bucket_by:
        return df
    bucket_keys = (
        F.expr(f"{name} div {table.span}") if table.span > 1 else F.col(name)
        for name in table.bucket_by
    )
    return df.withColumn(
        BUCKET, F.pmod(F.xxhash64(*bucket_keys), F.lit(buckets)).cast("int")
    ).drop(*table.unstored)
