"""Version history (SCD Type 2) of match results, for auditing figures published before a correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators.ordering import with_row_number, plan_chunks, with_lead_columns
from matchlake.storage.scratch import ScratchSpace, materialize

_TRACKED_COLUMNS = sorted(set(schemas.MATCH.names) - {"id"})


def build_result_history(
    original: DataFrame, updates: DataFrame, piece_rows: int | None = None
) -> DataFrame:
    """Build each result's history from its ``original`` row and its updates in ``update_id`` order, skipping no-ops.

    The output has ``id``, a 1-based ``version``, ``update_id``, ``valid_from``, ``valid_to``, ``is_current`` and the
    sorted ``changed_columns``, then the other result columns. Duplicate and out-of-order updates don't affect it.
    Only results with updates are sorted; those with more than ``piece_rows`` updates are sorted in chunks.
    """
    updated_ids = updates.select("id").distinct()
    distinct_updates = updates.withColumnRenamed("changed_at", "valid_from").distinct()
    states = distinct_updates.unionByName(
        original.join(updated_ids, "id", "left_semi"), allowMissingColumns=True
    )
    # Prepend a null sentinel row per result so its first version is handled like any other change.
    states = states.withColumn("is_real", F.lit(True)).unionByName(
        updated_ids, allowMissingColumns=True
    )
    lead_cols = ["update_id", "valid_from", *_TRACKED_COLUMNS]
    diff_exprs = (
        F.when(F.col("is_real") & ~F.col(name).eqNullSafe(F.col(f"next_{name}")), name)
        for name in _TRACKED_COLUMNS
    )

    with ScratchSpace(original.sparkSession) as scratch:
        states = scratch.save(states)
        transitions = with_lead_columns(
            states,
            plan_chunks(states, ["id"], ["is_real", "update_id"], piece_rows),
            lead_cols,
        )
        transitions = transitions.withColumn(
            "changed_columns", F.array_compact(F.array(*diff_exprs))
        )
        changes = transitions.filter(
            F.col("is_real").isNull() | (F.size("changed_columns") > 0)
        )
        next_values = (F.col(f"next_{name}").alias(name) for name in lead_cols)
        changes = scratch.save(changes.select("id", "changed_columns", *next_values))
        versions = materialize(
            with_row_number(changes, ["id"], ["update_id"], "nth", piece_rows)
        )

    next_versions = versions.select(
        "id", (F.col("nth") - 1).alias("nth"), F.struct("valid_from").alias("successor")
    )
    history = versions.join(next_versions, ["id", "nth"], "left")
    history = history.unionByName(
        original.join(updated_ids, "id", "left_anti"), allowMissingColumns=True
    )
    return history.select(
        "id",
        (F.coalesce("nth", F.lit(0)) + 1).cast("int").alias("version"),
        "update_id",
        "valid_from",
        F.col("successor.valid_from").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
        F.coalesce("changed_columns", F.array()).alias("changed_columns"),
        *schemas.MATCH.names[1:],
    )
