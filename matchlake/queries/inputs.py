"""Cleaned views of the exported tables, used as inputs by most queries."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import gold, silver
from matchlake.plans.bronze import ExportedSources
from matchlake.sources.export import read_table
from matchlake.storage.lake import Lake, Table


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the results that have both scores and a valid date."""
    return silver.clean_results(read_table(spark, data_dir, "league_matches"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flattened events with a non-null type, including their match, pass and shot fields."""
    return silver.filter_typed_events(read_table(spark, data_dir, "match_events"))


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-topic articles with a non-null title and content."""
    return silver.filter_on_topic_articles(read_table(spark, data_dir, "news_articles"))


def load_normalized_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same articles as ``load_articles`` in their silver format, with normalized whitespace."""
    return silver.clean_news(read_table(spark, data_dir, "news_articles"))


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home matches and goals per team."""
    return gold.team_home_stats(
        results(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def load_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the action count and mean action duration per player."""
    return gold.player_stats(events(spark, data_dir))


def create_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create an empty lake that uses the exported tables as its bronze layer."""
    return Lake.in_shared_folder(spark, ExportedSources(data_dir).locations())


def stored(table: Table, df: DataFrame) -> DataFrame:
    """Write ``df`` to ``table`` in a new lake, using the table's sort order, and read it back."""
    lake = Lake.in_shared_folder(df.sparkSession)
    lake.replace(table, df)
    return lake.read(table)
