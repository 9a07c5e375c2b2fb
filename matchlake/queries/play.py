"""Reports on the event feed."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import play, threat
from matchlake.plans import tables
from matchlake.queries import inputs
from matchlake.sources.export import read_table


def match_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, passes and shots per match and team, and join the final score."""
    return play.match_team_summary(
        inputs.events(spark, data_dir), read_table(spark, data_dir, "match_details")
    )


def player_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected threat (xT) added by each player's passes, carries and shots, using stored zone values."""
    moves_df = threat.zone_moves(inputs.events(spark, data_dir))
    return threat.player_threat(
        moves_df,
        inputs.stored(tables.ZONE_THREAT, threat.zone_threats(moves_df).coalesce(1)),
    )


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last appearance dates, match count and actions per match for each player and team."""
    return play.player_club_spells(
        inputs.events(spark, data_dir), read_table(spark, data_dir, "match_details")
    )


def possession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one row per possession."""
    return play.possession_chains(inputs.events(spark, data_dir))


def pitch_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's event distribution across pitch zones."""
    return play.pitch_zone_activity(inputs.events(spark, data_dir))


def player_pressure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's pass completion rate with and without pressure."""
    return play.player_pressure_profile(inputs.events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities between event types for each team."""
    return play.event_transitions(inputs.events(spark, data_dir))


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passes per team, passer and recipient."""
    return play.pass_network(inputs.events(spark, data_dir))


def pass_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player centrality in each team's pass network."""
    return play.pass_centrality(inputs.events(spark, data_dir))


def event_sample_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 100 events per type."""
    return play.event_sample_by_type(inputs.events(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of duration per event type."""
    return play.approx_duration_quantiles(inputs.events(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per season, per competition and overall."""
    return play.approx_active_players(
        inputs.events(spark, data_dir), read_table(spark, data_dir, "match_details")
    )
