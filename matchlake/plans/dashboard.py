"""Dashboard: one table per chart on the league, play and press pages.

The tables are derived from gold, so a refresh does not scan results, events or articles. Ratios are always
computed from gold's sums, never by averaging its rounded means.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.defaults import TIERS
from matchlake.operators.relational import (
    lookup_join,
    drop_null_rows,
    share_of_group,
    top_n_per_group,
)
from matchlake.plans import tables
from matchlake.plans.gold import country_lookup, league_lookup
from matchlake.plans.steps import StepResult, make_overwrite_steps, run_steps
from matchlake.storage.lake import Lake
from matchlake.storage.scratch import materialize

_TEAM_KEY = "home_team_api_id"


def to_match_totals(results: DataFrame) -> DataFrame:
    """Add the league statistics' measure columns to valid results, for reports run without a gold layer."""
    return results.withColumns(
        {"total_partidos": F.lit(1), "total_goles": F.col("total_goals")}
    )


def _aggregate_matches_and_goals(league_stats: DataFrame, *key: str) -> DataFrame:
    totals_df = league_stats.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in ("total_partidos", "total_goles"))
    )
    return totals_df.withColumn(
        "goals_per_match", F.col("total_goles") / F.col("total_partidos")
    )


def goal_trend(league_stats: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return goals per match by league and season, and the change from the league's previous season with matches."""
    seasons_df = _aggregate_matches_and_goals(
        drop_null_rows(league_stats, "league_id", "season"), "league_id", "season"
    )
    previous_rate = F.lag("goals_per_match").over(
        Window.partitionBy("league_id").orderBy("season")
    )
    trend_df = lookup_join(
        seasons_df.withColumn("goals_change", F.col("goals_per_match") - previous_rate),
        league_lookup(leagues),
    )
    return trend_df.select(
        "league_id",
        "season",
        "liga",
        "total_partidos",
        "total_goles",
        "goals_per_match",
        "goals_change",
    )


def country_distribution(league_stats: DataFrame, countries: DataFrame) -> DataFrame:
    """Return matches, goals and match share per country. Unmatched country ids keep separate rows with a null name."""
    totals_df = materialize(_aggregate_matches_and_goals(league_stats, "country_id"))
    shares_df = totals_df.withColumn(
        "match_share",
        F.col("total_partidos") / totals_df.agg(F.sum("total_partidos")).scalar(),
    )
    return lookup_join(shares_df, country_lookup(countries)).select(
        "country_id",
        "pais",
        "total_partidos",
        "total_goles",
        "goals_per_match",
        "match_share",
    )


def team_ranking(team_stats: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` teams by home goals. Ties share a rank, and the smaller id breaks ties at the cutoff.

    A team listed under several names is deduplicated, keeping the name that sorts first.
    """
    metric_cols = ("partidos_local", "total_goles_marcados")
    team_name = F.min("nombre_equipo").alias("nombre_equipo")
    teams_df = (
        drop_null_rows(team_stats, _TEAM_KEY)
        .groupBy(_TEAM_KEY, *metric_cols)
        .agg(team_name)
    )
    goals_desc = F.desc("total_goles_marcados")
    rank = F.rank().over(Window.orderBy(goals_desc)).alias("place")
    return (
        teams_df.orderBy(goals_desc, _TEAM_KEY)
        .limit(n)
        .select(rank, _TEAM_KEY, "nombre_equipo", *metric_cols)
    )


def cluster_shares(
    team_clusters: DataFrame, player_clusters: DataFrame, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Return each cluster's share of teams or players, assigning ``tiers`` by ascending mean goals or actions."""

    def aggregate_clusters(entity: str, clusters: DataFrame, feature: str) -> DataFrame:
        grouped = clusters.groupBy(F.lit(entity).alias("entity"), "cluster")
        return grouped.agg(
            F.count("*").alias("n_members"), F.avg(feature).alias("feature_mean")
        )

    teams_df = aggregate_clusters("teams", team_clusters, "media_goles_marcados")
    players_df = aggregate_clusters("players", player_clusters, "total_acciones")
    tier_rank = F.row_number().over(
        Window.partitionBy("entity").orderBy("feature_mean", "n_members")
    )
    return teams_df.union(players_df).select(
        "entity",
        F.get(F.lit(list(tiers)), tier_rank - 1).alias("tier"),
        "n_members",
        share_of_group("n_members", "entity").alias("share"),
        "feature_mean",
    )


def tactical_mix(event_type_stats: DataFrame) -> DataFrame:
    """Return each event type's share of a team's events."""
    share = share_of_group("total_eventos", "team").alias("share")
    return event_type_stats.select("team", "event_type", "total_eventos", share)


def player_ranking(player_stats: DataFrame, n: int = 10) -> DataFrame:
    """Return each team's top ``n`` players by action count. Ties share a rank, so a team can exceed ``n`` rows."""
    players_df = player_stats.select("team", "player", "total_acciones")
    return top_n_per_group(
        players_df, ["team"], [F.desc("total_acciones")], n, share_ties=True
    )


def keyword_weights(frequencies: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` keywords for the word cloud, weighted relative to the highest frequency."""
    sort_cols = tables.KEYWORDS.ordering
    window = Window.orderBy(*sort_cols)
    return (
        frequencies.orderBy(*sort_cols)
        .limit(n)
        .select(
            F.row_number().over(window).alias("place"),
            "palabra",
            "frecuencia",
            (F.col("frecuencia") / F.first("frecuencia").over(window)).alias("weight"),
        )
    )


def build_dashboard(lake: Lake) -> list[StepResult]:
    """Rebuild the seven dashboard tables from the stored gold tables, including the cluster tables."""
    read = lake.read
    return run_steps(
        lake,
        make_overwrite_steps(
            lake,
            {
                tables.GOAL_TREND: lambda: goal_trend(
                    read(tables.LEAGUE_STATS), read(tables.BRONZE_LEAGUES)
                ),
                tables.COUNTRY_SHARES: lambda: country_distribution(
                    read(tables.LEAGUE_STATS), read(tables.BRONZE_COUNTRIES)
                ),
                tables.TEAM_RANKING: lambda: team_ranking(read(tables.TEAM_STATS)),
                tables.CLUSTER_SHARES: lambda: cluster_shares(
                    read(tables.TEAM_CLUSTERS), read(tables.PLAYER_CLUSTERS)
                ),
                tables.TACTICAL_MIX: lambda: tactical_mix(
                    read(tables.EVENT_TYPE_STATS)
                ),
                tables.PLAYER_RANKING: lambda: player_ranking(
                    read(tables.PLAYER_STATS)
                ),
                tables.WORD_CLOUD: lambda: keyword_weights(read(tables.KEYWORDS)),
            },
        ),
    )
