"""Queries that provide the data for the dashboard charts."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import dashboard, gold
from matchlake.plans.analysis import PLAYERS, TEAMS, SegmentationSpec
from matchlake.queries import inputs
from matchlake.session import run_concurrently
from matchlake.sources.export import read_table
from matchlake.storage.scratch import materialize


def goal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goals per match by league and season, with the season-over-season change."""
    totals = dashboard.to_match_totals(inputs.results(spark, data_dir))
    return dashboard.goal_trend(totals, read_table(spark, data_dir, "leagues"))


def country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match count, total goals and share of all matches per country."""
    totals = dashboard.to_match_totals(inputs.results(spark, data_dir))
    return dashboard.country_distribution(
        totals, read_table(spark, data_dir, "countries")
    )


def team_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty teams by home goals."""
    return dashboard.team_ranking(inputs.team_stats(spark, data_dir))


def cluster_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the team and player clusters as weak, middle or top, and compute each cluster's share."""

    def fit_and_assign_clusters(spec: SegmentationSpec, stats: DataFrame) -> DataFrame:
        stats = materialize(stats)
        return spec.assign(stats, spec.fit(stats))

    return dashboard.cluster_shares(
        *run_concurrently(
            spark,
            [
                lambda: fit_and_assign_clusters(
                    TEAMS, inputs.team_stats(spark, data_dir)
                ),
                lambda: fit_and_assign_clusters(
                    PLAYERS, inputs.load_player_stats(spark, data_dir)
                ),
            ],
        )
    )


def tactical_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's share of a team's events."""
    return dashboard.tactical_mix(gold.event_type_stats(inputs.events(spark, data_dir)))


def player_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players per team by action count."""
    return dashboard.player_ranking(inputs.load_player_stats(spark, data_dir))


def keyword_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent keywords, weighted for a word cloud."""
    return dashboard.keyword_weights(
        gold.keyword_frequencies(inputs.load_articles(spark, data_dir))
    )
