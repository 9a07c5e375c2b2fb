"""Recover intact records from JSON files that were quarantined during a load.

Single-object files, JSON Lines files and truncated arrays can all contain valid records. Recovered records
are stored separately from bronze for manual review, and the quarantine tables are left unchanged.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.plans import tables
from matchlake.session import run_concurrently
from matchlake.sources.files import with_match_id
from matchlake.sources.json_files import (
    select_bad_files,
    explode_json_records,
    build_merged_schema,
    parse_json_files,
)
from matchlake.sources.json_salvage import salvage_records
from matchlake.storage.lake import Lake, Table
from matchlake.storage.scratch import ScratchSpace


def quarantine_files(
    lake: Lake, event_files: DataFrame, match_files: DataFrame
) -> None:
    """Overwrite both quarantine tables with the bad files in these DataFrames, as a bronze load does for folders."""
    bad_files_by_table = {
        tables.BAD_EVENT_FILES: select_bad_files(
            parse_json_files(event_files), "match_id"
        ),
        tables.BAD_MATCH_FILES: select_bad_files(parse_json_files(match_files)),
    }
    run_concurrently(
        lake.spark,
        (
            partial(lake.replace, *write_args)
            for write_args in bad_files_by_table.items()
        ),
    )


def recover_quarantine(lake: Lake) -> DataFrame:
    """Overwrite the recovered events and matches, preserving nesting and all fields, and return the stored report.

    The report has columns ``(folder, file_name, n_records, outcome)``, where ``outcome`` is ``whole`` (fully
    recovered), ``part`` (partially recovered) or ``nothing`` (no records recovered).
    """
    event_files = lake.read(tables.BAD_EVENT_FILES)
    match_files = lake.read(tables.BAD_MATCH_FILES)
    event_files = (
        event_files if "match_id" in event_files.columns else with_match_id(event_files)
    )
    with ScratchSpace(lake.spark) as scratch:
        reports = run_concurrently(
            lake.spark,
            [
                partial(
                    _recover_files,
                    lake,
                    scratch,
                    event_files,
                    schemas.RAW_EVENT,
                    tables.RECOVERED_EVENTS,
                ),
                partial(
                    _recover_files,
                    lake,
                    scratch,
                    match_files,
                    schemas.MATCH_DETAILS,
                    tables.RECOVERED_MATCHES,
                ),
            ],
        )
        lake.replace(tables.RECOVERY_REPORT, reduce(DataFrame.union, reports))
    return lake.read(tables.RECOVERY_REPORT)


def recovered_records(lake: Lake) -> DataFrame:
    """Return the source file, position and identifying columns of each recovered event and match."""
    extra_cols_by_table = {
        tables.RECOVERED_EVENTS: ["id", F.col("type.name").alias("type_name")],
        tables.RECOVERED_MATCHES: ["last_updated"],
    }
    events, matches = (
        lake.read(table).select(
            F.lit(table.name).alias("folder"),
            "file_name",
            "place",
            "match_id",
            *extra_cols,
        )
        for table, extra_cols in extra_cols_by_table.items()
    )
    return events.unionByName(matches, allowMissingColumns=True)


def _recover_files(
    lake: Lake,
    scratch: ScratchSpace,
    files: DataFrame,
    declared: StructType,
    table: Table,
) -> DataFrame:
    metadata_cols = files.drop("status", "body").columns
    recovered = scratch.save(
        files.select(
            *metadata_cols, salvage_records(F.col("body"), declared).alias("read")
        )
    )
    records = recovered.select(
        *metadata_cols, F.posexplode("read.records").alias("place", "record")
    )
    inferred_schema = records.agg(
        F.schema_of_variant_agg(F.try_parse_json("record"))
    ).first()[0]
    parsed = F.array(
        F.from_json(
            "record", build_merged_schema(f"ARRAY<{inferred_schema}>", declared)
        )
    )
    numbered = records.withColumns({"place": F.col("place") + 1, "records": parsed})
    lake.replace(table, explode_json_records(numbered, *metadata_cols, "place"))

    n_records = F.size("read.records")
    outcome = (
        F.when(n_records == 0, "nothing")
        .when(F.col("read.is_whole"), "whole")
        .otherwise("part")
    )
    return recovered.select(
        F.lit(table.name).alias("folder"),
        "file_name",
        n_records.alias("n_records"),
        outcome.alias("outcome"),
    )
