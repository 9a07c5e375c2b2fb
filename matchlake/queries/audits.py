"""Data quality checks on the raw data."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import audits
from matchlake.plans import gold, recovery
from matchlake.queries import inputs
from matchlake.sources.export import read_table
from matchlake.storage.lake import Lake


def json_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every delivered JSON file."""
    folder_to_table = {"events": "event_files", "matches": "match_files"}
    return audits.json_file_audit(
        {
            folder: read_table(spark, data_dir, name)
            for folder, name in folder_to_table.items()
        }
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover intact records from quarantined JSON files: single objects, JSON Lines and truncated arrays."""
    lake = Lake.in_shared_folder(spark)
    recovery.quarantine_files(
        lake,
        *(read_table(spark, data_dir, name) for name in ("event_files", "match_files"))
    )
    recovery.recover_quarantine(lake)
    return recovery.recovered_records(lake)


def event_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each field in the event files to detect schema drift in the feed."""
    return audits.profile_json_fields(read_table(spark, data_dir, "event_files"))


def silver_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that silver keeps, and those it drops by reason."""
    raw_dfs = (
        read_table(spark, data_dir, name)
        for name in ("league_matches", "match_events", "news_articles")
    )
    return audits.silver_drop_audit(*raw_dfs)


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the league, country and team join keys that would cause missing names or join fan-out in gold."""
    return audits.lookup_key_audit(
        inputs.results(spark, data_dir),
        {
            "league": gold.league_lookup(read_table(spark, data_dir, "leagues")),
            "country": gold.country_lookup(read_table(spark, data_dir, "countries")),
            "team": gold.team_lookup(read_table(spark, data_dir, "teams")),
        },
    )


def duplicate_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches recorded under multiple ids, and report whether the duplicates agree on the score."""
    return audits.duplicate_result_audit(inputs.results(spark, data_dir))


def event_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each match's redelivered events, missing or conflicting sequence numbers, and sequence gaps."""
    return audits.event_sequence_audit(read_table(spark, data_dir, "match_events"))
