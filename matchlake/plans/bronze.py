"""Bronze: ingest the seven sources as Parquet, preserving all columns and values."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.plans import tables
from matchlake.plans.steps import Steps, StepResult, make_overwrite_steps, run_steps
from matchlake.sources import export
from matchlake.sources.csv_files import infer_header_schema, scan_csv
from matchlake.sources.files import (
    is_avg_size_small,
    list_empty_files,
    list_files,
    read_files,
    with_match_id,
)
from matchlake.sources.jdbc import scan_jdbc
from matchlake.sources.json_files import (
    select_bad_files,
    explode_json_records,
    build_merged_schema,
    merged_shape_agg,
    parse_json_files,
)
from matchlake.sources.sqlite import scan_sqlite
from matchlake.storage.lake import Lake, Table

DATABASE_TABLES = {
    tables.BRONZE_RESULTS: "Match",
    tables.BRONZE_TEAMS: "Team",
    tables.BRONZE_LEAGUES: "League",
    tables.BRONZE_COUNTRIES: "Country",
}
EXPORTED_TABLES = {
    tables.BRONZE_RESULTS: "league_matches",
    tables.BRONZE_TEAMS: "teams",
    tables.BRONZE_LEAGUES: "leagues",
    tables.BRONZE_COUNTRIES: "countries",
    tables.BRONZE_MATCH_DETAILS: "match_details",
    tables.BRONZE_EVENTS: "match_events",
    tables.BRONZE_NEWS: "news_articles",
}


class Sources(Protocol):
    """Data sources for the seven bronze tables."""

    def steps(self, lake: Lake) -> Steps:
        """Return the ingestion step for each bronze table."""


@dataclass(frozen=True)
class RawSources:
    """Sources in their native formats: SQLite, match and event JSON, and CSV.

    Each is a file or directory path, and ``database`` may also be a JDBC URL.
    """

    database: str
    matches: str
    events: str
    news: str

    def steps(self, lake: Lake) -> Steps:
        return {
            tables.BRONZE_EVENTS: partial(land_event_files, lake, self.events),
            tables.BRONZE_MATCH_DETAILS: partial(land_match_files, lake, self.matches),
            tables.BRONZE_NEWS: partial(land_news_files, lake, self.news),
            **database_steps(lake, self.database),
        }


@dataclass(frozen=True)
class ExportedSources:
    """Sources provided as a directory of Parquet exports."""

    data_dir: str

    def locations(self) -> dict[Table, str]:
        """Return each bronze table's export path, so a lake can mount the exports instead of copying them."""
        return {
            table: export.table_path(self.data_dir, name)
            for table, name in EXPORTED_TABLES.items()
        }

    def steps(self, lake: Lake) -> Steps:
        reader = lake.spark.read
        return make_overwrite_steps(
            lake,
            {
                table: partial(reader.parquet, path)
                for table, path in self.locations().items()
            },
        )


def load_bronze(
    lake: Lake, sources: Sources, *, resume: bool = False
) -> list[StepResult]:
    """Overwrite the seven bronze tables from ``sources``."""
    return run_steps(lake, sources.steps(lake), resume=resume)


def database_steps(lake: Lake, database: str) -> Steps:
    """Return steps that copy the four tables of the results database from SQLite files or a JDBC URL."""
    scan = (
        partial(scan_jdbc, split_column="id")
        if database.startswith("jdbc:")
        else scan_sqlite
    )
    scans = {
        table: partial(scan, lake.spark, database, name)
        for table, name in DATABASE_TABLES.items()
    }
    return make_overwrite_steps(lake, scans)


def land_match_files(lake: Lake, path: str) -> int:
    """Ingest valid match files as one nested row per match, with its ``file_name``."""
    files_df = read_files(lake.spark, path)
    return _ingest_json(
        lake,
        path,
        files_df,
        schemas.MATCH_DETAILS,
        tables.BRONZE_MATCH_DETAILS,
        tables.BAD_MATCH_FILES,
    )


def land_event_files(lake: Lake, path: str) -> int:
    """Ingest valid event files as one nested row per event, with its ``file_name`` and the file's ``match_id``."""
    files_df = with_match_id(read_files(lake.spark, path))
    return _ingest_json(
        lake,
        path,
        files_df,
        schemas.RAW_EVENT,
        tables.BRONZE_EVENTS,
        tables.BAD_EVENT_FILES,
    )


def land_news_files(lake: Lake, path: str) -> int:
    """Ingest news files as one row per CSV record, reading the union of all header columns as strings."""
    schema = infer_header_schema(lake.spark, path) or schemas.RAW_ARTICLE
    from_small_files = (
        list_files(lake.spark, path).agg(is_avg_size_small(F.col("length"))).first()[0]
    )
    return _write_bronze_table(
        lake, tables.BRONZE_NEWS, scan_csv(lake.spark, path, schema), from_small_files
    )


def _ingest_json(
    lake: Lake,
    path: str,
    files: DataFrame,
    declared_schema: StructType,
    table: Table,
    quarantine: Table,
) -> int:
    """Ingest JSON in two passes: quarantine bad files and merge the valid files' schemas, then load the valid files."""
    observation = Observation()
    metrics = merged_shape_agg().alias("shape"), is_avg_size_small(
        F.octet_length("body")
    ).alias("small")
    observed_df = parse_json_files(files, declared_schema).observe(
        observation, *metrics
    )
    lake.replace(
        quarantine,
        select_bad_files(observed_df).union(
            select_bad_files(parse_json_files(list_empty_files(lake.spark, path)))
        ),
    )
    parsed_df = parse_json_files(
        files, build_merged_schema(observation.get["shape"], declared_schema)
    )
    return _write_bronze_table(
        lake,
        table,
        explode_json_records(parsed_df, *files.drop("body").columns),
        observation.get["small"],
    )


def _write_bronze_table(
    lake: Lake, table: Table, df: DataFrame, from_small_files: bool
) -> int:
    """Overwrite ``table``, rebalancing small-file input because avoiding small Parquet files is worth a shuffle."""
    return lake.replace(table, df.hint("rebalance") if from_small_files else df)
