"""Queries that run each streaming job over a full export and return its sink table."""

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.plans import tables
from matchlake.sources.csv_files import parse_csv_records
from matchlake.sources.export import read_table, stream_table
from matchlake.storage.lake import Lake
from matchlake.streaming import jobs


def stream_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files into silver and report the count and index range of the events added by each file."""
    lake = Lake.in_shared_folder(spark)
    jobs.ingest_event_files(
        lake, stream_table(spark, data_dir, "event_files")
    ).awaitTermination()
    return jobs.summarize_ingested_files(lake)


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest news files and count keywords in the on-topic articles."""
    lake = Lake.in_shared_folder(spark)
    articles_df = parse_csv_records(
        stream_table(spark, data_dir, "news_files"), schemas.RAW_ARTICLE
    )
    jobs.ingest_articles(lake, articles_df).awaitTermination()
    jobs.start_keyword_counts_stream(lake).awaitTermination()
    return lake.read(tables.STREAMED_KEYWORDS)


def stream_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action count and mean duration per player, deduplicating redelivered events."""
    lake = Lake.in_shared_folder(spark)
    jobs.start_player_stats_stream(
        lake, stream_table(spark, data_dir, "match_events")
    ).awaitTermination()
    return lake.read(tables.LIVE_PLAYER_STATS)


def stream_match_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events per match and team in five-minute tumbling windows of match time."""
    lake = Lake.in_shared_folder(spark)
    jobs.start_match_momentum_stream(
        lake, stream_table(spark, data_dir, "match_events")
    ).awaitTermination()
    return lake.read(tables.LIVE_MOMENTUM)


def stream_daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-topic articles per day and watchlist name."""
    lake = Lake.in_shared_folder(spark)
    names_df = read_table(spark, data_dir, "watch_names")
    jobs.start_daily_mentions_stream(
        lake, stream_table(spark, data_dir, "news_articles"), names_df
    ).awaitTermination()
    return lake.read(tables.LIVE_MENTIONS)


def stream_team_home_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stream of match updates and return each team's home totals."""
    lake = Lake.in_shared_folder(spark)
    snapshot_df = read_table(spark, data_dir, "league_matches")
    jobs.start_team_totals_stream(
        lake, snapshot_df, stream_table(spark, data_dir, "match_updates")
    ).awaitTermination()
    return lake.read(tables.LIVE_TEAM_TOTALS)
