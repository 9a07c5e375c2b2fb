"""Reports that join the results database, event feed and news articles."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import club_matching, cross_source
from matchlake.queries import inputs
from matchlake.sources.export import read_table


def watch_mentions_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count press mentions of watched players using case- and accent-insensitive whole-word matching."""
    watch_names = read_table(spark, data_dir, "watch_names")
    return cross_source.watched_player_mentions_normalized(
        inputs.events(spark, data_dir),
        inputs.load_articles(spark, data_dir),
        watch_names,
    )


def all_player_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count press mentions for every player in the event feed."""
    return cross_source.all_player_mentions(
        inputs.events(spark, data_dir), inputs.load_articles(spark, data_dir)
    )


def club_cross_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, home results and press mentions per club."""
    return cross_source.club_cross_source_profile(
        inputs.events(spark, data_dir),
        inputs.results(spark, data_dir),
        read_table(spark, data_dir, "teams"),
        inputs.load_articles(spark, data_dir),
    )


def match_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed match against the results database and report whether the scores agree."""
    match_details = read_table(spark, data_dir, "match_details")
    teams = read_table(spark, data_dir, "teams")
    return cross_source.match_source_reconciliation(
        match_details, inputs.results(spark, data_dir), teams
    )


def post_match_press(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles mentioning each match's teams on the match date and the following two days."""
    return cross_source.post_match_press(
        read_table(spark, data_dir, "match_details"),
        inputs.load_articles(spark, data_dir),
    )


def club_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each club in the feed to a database team id by name, validated against the fixtures."""
    match_details = read_table(spark, data_dir, "match_details")
    teams = read_table(spark, data_dir, "teams")
    return club_matching.match_clubs(
        match_details, teams, inputs.results(spark, data_dir)
    )
