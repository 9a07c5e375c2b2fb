"""Queries that load tables from the export, then update them incrementally from its change log and new files."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics.history import build_result_history
from matchlake.operators.relational import distinct_values
from matchlake.operators.term_search import MAX_WATCHED_TERMS
from matchlake.plans import gold, incremental, press_tables, rebuild, tables, update
from matchlake.plans.bronze import ExportedSources
from matchlake.queries import inputs
from matchlake.sources.export import read_table, stream_table
from matchlake.storage.lake import Lake
from matchlake.storage.scratch import materialize
from matchlake.streaming import jobs


def matches_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected matches into the affected monthly partitions of the silver results."""
    lake = Lake.in_shared_folder(spark)
    lake.replace(tables.SILVER_RESULTS, inputs.results(spark, data_dir))
    incremental.merge_results(lake, read_table(spark, data_dir, "match_updates"))
    return lake.read(tables.SILVER_RESULTS)


def league_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league statistics after applying the change log to the affected groups."""
    lake = Lake.in_shared_folder(spark)
    base_matches, updates, leagues, countries = (
        read_table(spark, data_dir, name)
        for name in ("league_matches", "match_updates", "leagues", "countries")
    )
    incremental.init_league_stats(lake, base_matches, leagues, countries)
    incremental.merge_league_stats(lake, base_matches, updates, leagues, countries)
    return lake.read(tables.LIVE_LEAGUE_STATS).drop(*gold.GOAL_SUM_COLUMNS)


def events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events from the incoming files and return the latest version of each event."""
    lake = Lake.in_shared_folder(spark)
    incremental.init_live_events(lake, read_table(spark, data_dir, "match_events"))
    incremental.merge_events(lake, read_table(spark, data_dir, "event_files"))
    return lake.read(tables.LIVE_EVENTS).select(
        "id",
        "match_id",
        "index",
        "event_type",
        "team",
        "player",
        "duration",
        "under_pressure",
        "file_name",
    )


def keyword_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keyword counts from the incoming news files into the archive's counts."""
    lake = Lake.in_shared_folder(spark)
    incremental.init_keyword_counts(lake, read_table(spark, data_dir, "news_articles"))
    incremental.merge_keyword_counts(lake, read_table(spark, data_dir, "news_files"))
    return lake.read(tables.LIVE_KEYWORDS)


def lake_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full lake, apply all incremental updates, and return each table's row count and checksum."""
    lake = Lake.in_shared_folder(spark)
    watch_names = read_table(spark, data_dir, "watch_names")
    rebuild.refresh_lake(lake, ExportedSources(data_dir), watch_names, updatable=True)
    deliveries = update.Deliveries(
        *(read_table(spark, data_dir, name) for name in update.Deliveries._fields)
    )
    return update.update_lake(lake, deliveries, watch_names)


def press_topic_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch topics to the watch list names, ingest the news files, and return new and previous keyword counts."""
    lake = inputs.create_lake(spark, data_dir)
    press_tables.rebuild_press_tables(lake)
    previous_counts = materialize(
        lake.read(tables.KEYWORDS).withColumnRenamed("frecuencia", "previous")
    )
    watch_names = distinct_values(
        read_table(spark, data_dir, "watch_names"), "name", MAX_WATCHED_TERMS
    )
    press_tables.switch_topics(lake, [name.lower() for name in watch_names if name])
    jobs.start_press_files_stream(
        lake, stream_table(spark, data_dir, "news_files")
    ).awaitTermination()
    return (
        lake.read(tables.KEYWORDS)
        .join(previous_counts, "palabra", "left")
        .fillna(0, ["previous"])
    )


def match_result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 result history, with each version's validity interval and changed columns."""
    history = build_result_history(
        *(
            read_table(spark, data_dir, name)
            for name in ("league_matches", "match_updates")
        )
    )
    return inputs.stored(tables.RESULT_HISTORY, history).select(
        "id",
        "version",
        "update_id",
        "valid_from",
        "valid_to",
        "is_current",
        "date",
        "home_team_api_id",
        "away_team_api_id",
        "home_team_goal",
        "away_team_goal",
        "changed_columns",
    )
