"""Additional team and player segmentations, and metrics for evaluating them."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matchlake.analytics.play import deduplicate_events
from matchlake.defaults import CLUSTER_COUNT, SEED, TIERS
from matchlake.operators.clustering import (
    Scaling,
    Segmentation,
    fit_kmeans,
    fit_kmeans_sweep,
    fit_kmeans_from_assignment,
    fit_vector_centres,
    nearest_centre,
    with_silhouette,
)
from matchlake.operators.neighbours import nearest_neighbours
from matchlake.operators.ordering import with_row_number
from matchlake.operators.relational import null_safe_join, drop_null_rows
from matchlake.plans import tables
from matchlake.plans.analysis import PLAYERS, TEAMS
from matchlake.plans.gold import BY_PLAYER, activity_subtotals
from matchlake.session import run_concurrently
from matchlake.sources.inline import create_inline_table
from matchlake.storage.lake import Lake
from matchlake.storage.scratch import ScratchSpace, materialize

MIN_PROFILE_EVENTS = 20
_TEAM_ID_COLUMN = "home_team_api_id"


class _ScoredModel(NamedTuple):
    model: Segmentation
    clusters: list[Row]
    silhouette: float


def _evaluate_model(points: DataFrame, model: Segmentation) -> _ScoredModel:
    scored = with_silhouette(
        model.assign(points, distance="cost"), "cluster", model.scaling.coordinates()
    )
    cluster_aggs = (
        F.count("*").alias("size"),
        F.sum("cost").alias("cost"),
        F.sum("silhouette").alias("score"),
    )
    clusters = sorted(scored.groupBy("cluster").agg(*cluster_aggs).collect())
    return _ScoredModel(
        model,
        clusters,
        sum(row.score for row in clusters) / sum(row.size for row in clusters),
    )


def cluster_count_sweep(
    points: DataFrame, features: Sequence[str], k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Fit and evaluate k-means for each ``k`` with enough distinct points, and flag the best silhouette score."""
    spark = points.sparkSession
    models = {
        k: model
        for k, model in fit_kmeans_sweep(points, features, k_values).items()
        if len(model.centres) == k
    }
    scored_models = dict(
        zip(
            models,
            run_concurrently(
                spark,
                (partial(_evaluate_model, points, model) for model in models.values()),
            ),
        )
    )
    best_k = max(
        scored_models, key=lambda k: (scored_models[k].silhouette, -k), default=None
    )
    rows = (
        (
            k,
            row.cluster,
            scored.model.centres[row.cluster],
            row.size,
            row.cost,
            scored.silhouette,
            k == best_k,
        )
        for k, scored in scored_models.items()
        for row in scored.clusters
    )
    schema = "k int, cluster int, centre array<double>, size bigint, cost double, silhouette double, is_best boolean"
    return create_inline_table(spark, rows, schema)


def _compute_home_features(results: DataFrame, *key: str) -> DataFrame:
    """Aggregate home match features by ``key``, without rounding the means."""
    return (
        drop_null_rows(results, *key)
        .groupBy(*key)
        .agg(
            F.count("*").alias("partidos_local"),
            F.avg("home_team_goal").alias("media_goles_marcados"),
            F.avg("away_team_goal").alias("media_goles_recibidos"),
        )
    )


def team_seasons(results: DataFrame) -> DataFrame:
    """Materialize home features per team and season, flagging the latest season with ``is_new``."""
    seasons = materialize(_compute_home_features(results, _TEAM_ID_COLUMN, "season"))
    latest_season = seasons.agg(F.max("season")).first()[0]
    return seasons.withColumn("is_new", F.col("season") == F.lit(latest_season))


def train_season_model(
    lake: Lake, seasons: DataFrame, k: int = CLUSTER_COUNT, seed: int = SEED
) -> None:
    """Fit team segments on past seasons only, and save the scaling parameters and cluster centres."""
    model = fit_kmeans(seasons.filter(~F.col("is_new")), list(TEAMS.features), k, seed)
    lake.replace(tables.TEAM_SEASON_MODEL, model.to_table(lake.spark).coalesce(1))


def score_seasons(lake: Lake, seasons: DataFrame) -> DataFrame:
    """Assign team seasons to clusters with the saved model, without refitting. An empty model assigns none."""
    return Segmentation.from_table(lake.read(tables.TEAM_SEASON_MODEL)).assign(seasons)


def team_tiers(results: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """Tier teams by k-means on home features, initialized deterministically from quantiles of mean goals scored."""
    teams = materialize(_compute_home_features(results, _TEAM_ID_COLUMN))
    ranked_teams = with_row_number(
        teams, [], ["media_goles_marcados", _TEAM_ID_COLUMN], "place"
    )
    initial_cluster = F.call_function(
        "div", F.col("place") * len(tiers), F.lit(teams.count())
    )
    model = fit_kmeans_from_assignment(
        ranked_teams, list(TEAMS.features), initial_cluster
    )
    tier = F.get(F.lit(list(tiers)), F.col("cluster"))
    return model.assign(teams).select(
        _TEAM_ID_COLUMN, "partidos_local", tier.alias("tier")
    )


def position_silhouette(events: DataFrame) -> DataFrame:
    """Compute each playing position's silhouette score on the activity features, as a baseline for the clusters."""
    player_keys = ["player", "team"]
    subtotals = materialize(
        activity_subtotals(drop_null_rows(events, "player"), *player_keys, "position")
    )
    most_frequent_position = F.min(F.struct(-F.col("n_events"), "position"))[
        "position"
    ].alias("position")
    primary_positions = (
        drop_null_rows(subtotals, "position")
        .groupBy(*player_keys)
        .agg(most_frequent_position)
    )
    points = materialize(
        null_safe_join(
            PLAYERS.points(BY_PLAYER.from_subtotals(subtotals)),
            primary_positions,
            player_keys,
        )
    )
    scored = with_silhouette(
        points, "position", Scaling.fit(points, list(PLAYERS.features)).coordinates()
    )
    return scored.groupBy("position").agg(
        F.count("*").alias("n_players"), F.avg("silhouette").alias("silhouette")
    )


def style_profiles(
    events: DataFrame, min_events: int = MIN_PROFILE_EVENTS
) -> DataFrame:
    """Materialize the action count and ``mix`` for each player with at least ``min_events`` events.

    ``mix`` is a sparse map from event type index (in alphabetical order) to its share of the player's events.
    """
    key = ("player", "team", "event_type")
    with ScratchSpace(events.sparkSession) as scratch:
        counts = scratch.save(
            deduplicate_events(drop_null_rows(events, *key), *key).groupBy(*key).count()
        )
        type_indices = with_row_number(
            scratch.save(counts.select("event_type").distinct()),
            [],
            ["event_type"],
            "axis",
        )
        players = (
            null_safe_join(counts, type_indices, ["event_type"])
            .groupBy("player", "team")
            .agg(
                F.sum("count").alias("total_acciones"),
                F.map_from_entries(
                    F.sort_array(F.collect_list(F.struct("axis", "count")))
                ).alias("mix"),
            )
        )
        total = F.col("total_acciones")
        shares = F.transform_values("mix", lambda _, count: count / total)
        return materialize(
            players.filter(total >= min_events).withColumn("mix", shares)
        )


def player_style_clusters(
    events: DataFrame, k: int = CLUSTER_COUNT, seed: int = SEED
) -> DataFrame:
    """Cluster players with k-means on their event type distribution rather than their event volume."""
    profiles = style_profiles(events)
    max_index = profiles.agg(F.max(F.array_max(F.map_keys("mix")))).first()[0] or 0
    dense_vector = F.transform(
        F.sequence(F.lit(0), F.lit(max_index)),
        lambda i: F.coalesce(F.col("mix")[i], F.lit(0.0)),
    )
    points = profiles.withColumn("mix", dense_vector)
    nearest = nearest_centre(F.col("mix"), fit_vector_centres(points, "mix", k, seed))
    return points.withColumn("cluster", nearest["cluster"]).drop("mix")


def similar_players(events: DataFrame, n: int = 5) -> DataFrame:
    """Find each profiled player's ``n`` nearest neighbours by event type distribution, for scouting."""
    points = style_profiles(events).select(
        F.struct("player", "team").alias("key"), F.col("mix").alias("point")
    )
    return nearest_neighbours(points, n).select(
        "key.*",
        "place",
        F.col("neighbour.player").alias("similar_player"),
        F.col("neighbour.team").alias("similar_team"),
        "distance",
    )
