"""Readers for an export directory that stores each source table as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake import schemas
from matchlake.sources.files import FILES_PER_BATCH

TABLES = {
    "countries": schemas.COUNTRY,
    "leagues": schemas.LEAGUE,
    "teams": schemas.TEAM,
    "league_matches": schemas.MATCH,
    "match_updates": schemas.MATCH_UPDATE,
    "match_details": schemas.MATCH_DETAILS,
    "match_events": schemas.EVENT,
    "news_articles": schemas.ARTICLE,
    "watch_names": schemas.WATCH_NAME,
    "event_files": schemas.EVENT_FILE,
    "match_files": schemas.FILE,
    "news_files": schemas.FILE,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an exported table."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job to infer it from the Parquet footers."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table, including files added to it later. Streaming equivalent of ``read_table``."""
    # Streaming sources treat a plain path as a directory. A glob also matches a single file.
    return stream_parquet(
        spark, table_path(data_dir, "{" + table_name + "}"), TABLES[table_name]
    )


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
