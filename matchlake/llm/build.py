"""Resumable training shard builds, checkpointed in a dedicated output folder."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.sharding import write_assigned
from matchlake.llm.stages import Stage
from matchlake.sources.export import table_path
from matchlake.sources.inline import create_inline_table
from matchlake.storage import markers

MANIFEST_FILE = "_build.json"


def build_shards(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
) -> DataFrame:
    """Run named stages on ``documents`` in ``data_dir`` and return ``(step, stage, n_rows, path)`` for each.

    Each stage's output is kept under ``out_dir`` so documents can be traced through the pipeline. The last stage
    must assign each row a ``shard`` and a ``slot``, which determine the output layout.

    A stage is recorded in the manifest once its output is fully written, and reruns skip recorded stages.
    Each attempt writes to a new folder, so nothing is overwritten and partial output is never read. Raises
    ``ValueError`` if an existing manifest has different stages or a different input path or size.
    """
    manifest_path = f"{out_dir}/{MANIFEST_FILE}"
    path = table_path(data_dir, "documents")
    build_config = {
        "documents": path,
        "bytes": _get_size_bytes(spark, path),
        "stages": [name for name, _ in stages],
    }
    manifest = markers.read(spark, manifest_path) or {
        "recipe": build_config,
        "finished": [],
    }
    if manifest["recipe"] != build_config:
        raise ValueError(
            f"{out_dir} holds a build of {manifest['recipe']}; choose a new folder for {build_config}"
        )

    completed_stages = manifest["finished"]
    report_rows = []
    for step, (name, stage) in enumerate(stages, start=1):
        if step > len(completed_stages):
            stage_df = stage(spark, spark.read.parquet(path), data_dir)
            folder = f"{step}-{name}-{uuid.uuid4().hex[:8]}"
            n_rows = _write_stage_output(
                stage_df, f"{out_dir}/{folder}", as_shards=step == len(stages)
            )
            completed_stages.append({"folder": folder, "n_rows": n_rows})
            markers.write(spark, manifest_path, manifest)
        path = f"{out_dir}/{completed_stages[step - 1]['folder']}"
        report_rows.append((step, name, completed_stages[step - 1]["n_rows"], path))
    return create_inline_table(
        spark, report_rows, "step int, stage string, n_rows long, path string"
    )


def _write_stage_output(df: DataFrame, path: str, *, as_shards: bool) -> int:
    if as_shards:
        write_assigned(df, path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def _get_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = markers.resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()
