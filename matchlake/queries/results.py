"""Reports on the results database."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import forecast
from matchlake.analytics import results as reports
from matchlake.plans import tables
from matchlake.queries import inputs


def monthly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes and goals by the stored table's year and month partition columns."""
    return reports.monthly_outcomes(
        inputs.stored(tables.SILVER_RESULTS, inputs.results(spark, data_dir))
    )


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league and season."""
    return reports.league_standings(inputs.results(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling points, unbeaten streak and rest days before each match."""
    return reports.team_form(inputs.results(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time record for each pair of teams that have played each other."""
    return reports.head_to_head(inputs.results(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's home minus away points per match."""
    return reports.home_advantage(inputs.results(spark, data_dir))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by points per match, adjusted for opponent strength."""
    return reports.team_strength_ratings(inputs.results(spark, data_dir))


def connected_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of teams linked by matches."""
    return reports.connected_team_groups(inputs.results(spark, data_dir))


def match_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for the latest season, training on earlier seasons."""
    return forecast.forecast_latest_season(inputs.results(spark, data_dir))
