"""Write a layer's tables concurrently and report the results."""

import logging
import threading
from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matchlake.session import run_concurrently
from matchlake.sources.inline import create_inline_table
from matchlake.storage.lake import Lake, Table

log = logging.getLogger(__name__)

# Maps each table to a function that writes it and returns its row count.
Steps = Mapping[Table, Callable[[], int]]


class StepResult(NamedTuple):
    """A table's row count after a run, and whether that run rebuilt it."""

    table: Table
    n_rows: int
    rebuilt: bool


def make_overwrite_steps(
    lake: Lake, builders: Mapping[Table, Callable[[], DataFrame]]
) -> Steps:
    """Create steps that overwrite each table with the DataFrame returned by its builder."""

    def overwrite_table(table: Table) -> int:
        return lake.replace(table, builders[table]())

    return {table: partial(overwrite_table, table) for table in builders}


def memoize[T](compute: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe getter that caches a result on first use, so nothing is computed if all steps are skipped."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def get() -> T:
        with lock:
            return cached_compute()

    return get


def run_steps(lake: Lake, steps: Steps, *, resume: bool = False) -> list[StepResult]:
    """Run independent steps concurrently. With ``resume``, up-to-date tables are counted but not rewritten."""

    def run_step(table: Table) -> StepResult:
        if resume and lake.is_current(table):
            return StepResult(table, lake.read(table).count(), rebuilt=False)
        return StepResult(table, steps[table](), rebuilt=True)

    return run_concurrently(lake.spark, (partial(run_step, table) for table in steps))


def step_report(spark: SparkSession, step_results: Iterable[StepResult]) -> DataFrame:
    """Return ``(layer, table_name, n_rows, rebuilt)`` for each table."""
    rows = [
        (table.layer, table.name, n_rows, rebuilt)
        for table, n_rows, rebuilt in step_results
    ]
    return create_inline_table(
        spark, rows, "layer string, table_name string, n_rows bigint, rebuilt boolean"
    )


def log_previews(lake: Lake, tables: Iterable[Table], n_rows: int) -> None:
    """Log the first ``n_rows`` rows of each stored table to help monitor the run."""

    def log_preview(table: Table) -> None:
        rows = lake.preview(table, n_rows).collect()
        log.info(
            "%s begins with:%s",
            table,
            "".join(f"\n  {row.asDict()!s:.240}" for row in rows),
        )

    if n_rows:
        run_concurrently(lake.spark, (partial(log_preview, table) for table in tables))
