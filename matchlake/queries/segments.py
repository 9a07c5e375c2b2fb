"""Team and player segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import segments
from matchlake.plans import analysis
from matchlake.plans.analysis import PLAYERS, TEAMS, SegmentationSpec
from matchlake.plans.steps import run_steps
from matchlake.queries import inputs
from matchlake.storage.lake import Lake, Table
from matchlake.storage.scratch import ScratchSpace, materialize


def _create_lake_with_stats(
    spark: SparkSession, statistics: dict[Table, DataFrame]
) -> Lake:
    """Create a lake that uses the given unsorted statistics in place of the corresponding gold tables."""
    return Lake.in_shared_folder(
        spark,
        {table: ScratchSpace(spark).write(df) for table, df in statistics.items()},
    )


def _build_cluster_table(kind: SegmentationSpec, stats_df: DataFrame) -> DataFrame:
    lake = _create_lake_with_stats(stats_df.sparkSession, {kind.source: stats_df})
    analysis.store_segments(lake, kind)
    return lake.read(kind.target)


def _profile_clusters(kind: SegmentationSpec, stats_df: DataFrame) -> DataFrame:
    stats_df = materialize(stats_df)
    model = kind.fit(stats_df)
    return kind.profile(kind.assign(stats_df, model), model)


def team_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign teams to three clusters by goals scored, goals conceded and matches played at home.

    Also writes the centroids and silhouette score.
    """
    return _build_cluster_table(TEAMS, inputs.team_stats(spark, data_dir))


def player_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign players to three clusters by action count and mean duration. Also writes the silhouette score."""
    return _build_cluster_table(PLAYERS, inputs.load_player_stats(spark, data_dir))


def segmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both segmentations and report their stored scaling parameters, centroids, profiles and silhouette scores."""
    lake = _create_lake_with_stats(
        spark,
        {
            TEAMS.source: inputs.team_stats(spark, data_dir),
            PLAYERS.source: inputs.load_player_stats(spark, data_dir),
        },
    )
    run_steps(lake, analysis.segmentation_steps(lake))
    return analysis.segmentation_report(lake)


def team_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team cluster's size, mean goals and centroid, with the silhouette score."""
    return _profile_clusters(TEAMS, inputs.team_stats(spark, data_dir))


def player_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player cluster's size, mean activity and centroid, with the silhouette score."""
    return _profile_clusters(PLAYERS, inputs.load_player_stats(spark, data_dir))


def team_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate team clusterings for k from 2 to 8 to validate the choice of k=3."""
    features_df = materialize(
        inputs.team_stats(spark, data_dir).select(*TEAMS.features)
    )
    return segments.cluster_count_sweep(
        features_df, list(TEAMS.features)
    ).withColumnRenamed("size", TEAMS.size)


def team_season_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team season to a cluster using a saved model trained only on past seasons."""
    lake = Lake.in_shared_folder(spark)
    seasons_df = segments.team_seasons(inputs.results(spark, data_dir))
    segments.train_season_model(lake, seasons_df)
    return segments.score_seasons(lake, seasons_df)


def team_tiers_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign teams to weak, middle and top tiers using k-means with deterministic initialization."""
    return segments.team_tiers(inputs.results(spark, data_dir))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign players to three clusters by event type distribution."""
    return segments.player_style_clusters(inputs.events(spark, data_dir))


def position_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores on player activity features, using playing positions as cluster labels."""
    return segments.position_silhouette(inputs.events(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbors by event type distribution."""
    return segments.similar_players(inputs.events(spark, data_dir))
