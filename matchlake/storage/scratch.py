"""Scratch storage for intermediate results, written to the shared folder to survive executor loss."""

import atexit
import itertools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matchlake.session import run_concurrently
from matchlake.storage import markers

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_FOLDER = f"matchlake-{uuid.uuid4().hex}"
_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="matchlake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's subdirectory of the shared folder."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{prefix}-{uuid.uuid4().hex}"


def delete_run_folder(spark: SparkSession) -> None:
    """Delete this run's data from the shared folder. Call this last, as lazy DataFrames may still read from it."""
    _delete_folder(spark, f"{get_shared_folder(spark)}/{_RUN_FOLDER}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that a reused result is computed only once.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics, so Spark
    broadcasts the result only if it really is small.
    """
    return ScratchSpace(df.sparkSession).save(df)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class ScratchSpace:
    """A unique directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(
        self, spark: SparkSession, parent: str | None = None, codec: str | None = None
    ):
        self._spark, self._codec = spark, codec
        self._folder = (
            f"{parent}/{uuid.uuid4().hex}"
            if parent
            else new_scratch_path(spark, "scratch")
        )
        self._numbers = itertools.count(1)

    def write(self, df: DataFrame, partition_cols: Sequence[str] = ()) -> str:
        """Write ``df`` to Parquet, partitioned by ``partition_cols``, and return its path."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(
            path, partitionBy=list(partition_cols), compression=self._codec
        )
        return path

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a DataFrame backed by the written files."""
        return self._spark.read.schema(df.schema).parquet(self.write(df))

    def save_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``save``, but also return the named aggregates, observed during the write without an extra job."""
        observation = Observation()
        return (
            self.save(
                df.observe(
                    observation,
                    *(expr.alias(name) for name, expr in aggregates.items()),
                )
            ),
            observation.get,
        )

    def discard(self) -> None:
        """Delete the scratch directory and its tables."""
        _delete_folder(self._spark, self._folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def _delete_folder(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = markers.resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)
