"""Run a full rebuild of the lake, or resume an interrupted one."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from matchlake.plans.analysis import segmentation_steps
from matchlake.plans.bronze import Sources, load_bronze
from matchlake.plans.gold import build_gold
from matchlake.plans.incremental import start_events_tally
from matchlake.plans.silver import build_silver
from matchlake.plans.steps import StepResult, run_steps, step_report
from matchlake.storage.lake import Lake


def refresh_lake(
    lake: Lake,
    sources: Sources,
    names: DataFrame | None = None,
    topics: Sequence[str] | None = None,
    *,
    updatable: bool = False,
) -> DataFrame:
    """Overwrite all 21 tables, layer by layer, and return ``(layer, table_name, n_rows, rebuilt)`` for each.

    ``topics`` replaces the lake's topic list. Only a lake built as ``updatable`` supports ``update.update_lake``.
    """
    lake.start_rebuild()
    return _build_layers(lake, sources, names, topics, updatable, resume=False)


def resume_lake(
    lake: Lake,
    sources: Sources,
    names: DataFrame | None = None,
    topics: Sequence[str] | None = None,
    *,
    updatable: bool = False,
) -> DataFrame:
    """Write only the tables that the last rebuild didn't complete, and return the same report as ``refresh_lake``.

    A table is complete only if its marker references that rebuild, so partially written tables and tables
    from an earlier rebuild are both rewritten.
    """
    return _build_layers(lake, sources, names, topics, updatable, resume=True)


def _build_layers(
    lake: Lake,
    sources: Sources,
    names: DataFrame | None,
    topics: Sequence[str] | None,
    updatable: bool,
    *,
    resume: bool,
) -> DataFrame:
    step_results: list[StepResult] = []

    def can_resume() -> bool:
        """Check whether tables can still be skipped. Any rewrite makes later layers stale, regardless of markers."""
        return resume and not any(result.rebuilt for result in step_results)

    step_results += load_bronze(lake, sources, resume=can_resume())
    step_results += build_silver(
        lake, topics=topics, updatable=updatable, resume=can_resume()
    )
    aggregate_events = partial(start_events_tally, lake) if updatable else None
    step_results += build_gold(
        lake, names, tally_events=aggregate_events, resume=can_resume()
    )
    step_results += run_steps(lake, segmentation_steps(lake), resume=can_resume())
    return step_report(lake.spark, step_results)
