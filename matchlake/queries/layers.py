"""Queries that build the silver and gold tables, individually or as whole layers."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import analysis, gold, silver, tables
from matchlake.plans.steps import make_overwrite_steps, run_steps, step_report
from matchlake.queries import inputs
from matchlake.sources.export import read_table
from matchlake.sources.inline import create_inline_table

PREVIEW_ROWS = 5


def silver_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid results with total goals and outcome, partitioned by year and month.

    Rows with unparseable dates are quarantined.
    """
    lake = inputs.create_lake(spark, data_dir)
    silver.store_results(lake)
    return lake.read(tables.SILVER_RESULTS)


def silver_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the event feed's match records and add total goals and outcome."""
    details_df = read_table(spark, data_dir, "match_details")
    return inputs.stored(
        tables.SILVER_MATCH_DETAILS, silver.clean_match_details(details_df)
    )


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten events and drop those with no event type."""
    return inputs.stored(
        tables.SILVER_EVENTS,
        silver.clean_events(read_table(spark, data_dir, "match_events")),
    )


def silver_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-topic articles with normalized whitespace."""
    return inputs.stored(
        tables.SILVER_NEWS, inputs.load_normalized_articles(spark, data_dir)
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer and report input and output row counts per table."""
    lake = inputs.create_lake(spark, data_dir)
    outputs = silver.build_silver(lake, preview=PREVIEW_ROWS)
    rows = [
        (table.name, lake.read(silver.SILVER_TO_BRONZE[table]).count(), n_rows)
        for table, n_rows, _ in outputs
    ]
    return create_inline_table(
        spark, rows, "table_name string, rows_in bigint, rows_out bigint"
    )


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver layer, preview each table, and profile each column's missing values, cardinality and range."""
    lake = inputs.create_lake(spark, data_dir)
    silver.build_silver(lake)
    return silver.profile_silver(lake, PREVIEW_ROWS)


def league_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches and goals by season, league and country."""
    lookups = (read_table(spark, data_dir, name) for name in ("leagues", "countries"))
    return inputs.stored(
        tables.LEAGUE_STATS,
        gold.league_season_stats(inputs.results(spark, data_dir), *lookups),
    )


def team_home_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home matches and goals by team, and write them in descending order of goals."""
    return inputs.stored(tables.TEAM_STATS, inputs.team_stats(spark, data_dir))


def event_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count and mean duration per event type and team."""
    return inputs.stored(
        tables.EVENT_TYPE_STATS, gold.event_type_stats(inputs.events(spark, data_dir))
    )


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute action count and mean duration per player."""
    return inputs.stored(tables.PLAYER_STATS, inputs.load_player_stats(spark, data_dir))


def player_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's actions by event type."""
    return inputs.stored(
        tables.PLAYER_EVENT_STATS,
        gold.player_event_stats(inputs.events(spark, data_dir)),
    )


def player_press_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each watchlist player's stats with the number of articles that mention them."""
    players_df = inputs.load_player_stats(spark, data_dir)
    watchlist_df = read_table(spark, data_dir, "watch_names")
    mentions_df = gold.player_press_mentions(
        players_df, inputs.load_articles(spark, data_dir), watchlist_df
    )
    return inputs.stored(tables.PLAYER_PRESS, mentions_df)


def gold_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold articles table for the dashboard."""
    return inputs.stored(
        tables.GOLD_NEWS,
        gold.gold_news(inputs.load_normalized_articles(spark, data_dir)),
    )


def keyword_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword occurrences in on-topic articles, and write them in descending order of frequency."""
    return inputs.stored(
        tables.KEYWORDS, gold.keyword_frequencies(inputs.load_articles(spark, data_dir))
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upstream silver tables, build the gold layer from them, and report its row counts."""
    lake = inputs.create_lake(spark, data_dir)
    run_steps(
        lake,
        make_overwrite_steps(
            lake,
            {
                tables.SILVER_RESULTS: lambda: inputs.results(spark, data_dir),
                tables.SILVER_EVENTS: lambda: silver.clean_events(
                    read_table(spark, data_dir, "match_events")
                ),
                tables.SILVER_NEWS: lambda: inputs.load_normalized_articles(
                    spark, data_dir
                ),
            },
        ),
    )
    outputs = gold.build_gold(
        lake, read_table(spark, data_dir, "watch_names"), preview=PREVIEW_ROWS
    )
    return step_report(spark, outputs).select("table_name", "n_rows")


def analysis_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upstream gold tables, run the analysis, and report row counts and silhouette scores."""
    lake = inputs.create_lake(spark, data_dir)
    run_steps(
        lake,
        make_overwrite_steps(
            lake,
            {
                tables.TEAM_STATS: lambda: inputs.team_stats(spark, data_dir),
                tables.PLAYER_STATS: lambda: inputs.load_player_stats(spark, data_dir),
                tables.GOLD_NEWS: lambda: gold.gold_news(
                    inputs.load_normalized_articles(spark, data_dir)
                ),
            },
        ),
    )
    return analysis.analysis_report(spark, analysis.build_analysis(lake))
