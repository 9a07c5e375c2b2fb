"""Gold: the league, team, player and press tables that feed the dashboard.

Every table aggregates before joining name lookups, so hot keys are reduced before any shuffle or join.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.defaults import MIN_KEYWORD_LENGTH, STOP_WORDS, WATCHED_NAMES
from matchlake.functions.means import (
    decimal_terms,
    mean_of_sums,
    mean_of_terms,
    rounded_ratio,
)
from matchlake.functions.text import normalize_search_text, words_of
from matchlake.operators.relational import (
    Lookup,
    lookup_join,
    drop_null_rows,
    star_join,
)
from matchlake.operators.term_search import WatchListMatcher, substring_join
from matchlake.plans import tables
from matchlake.plans.steps import (
    StepResult,
    log_previews,
    make_overwrite_steps,
    run_steps,
    memoize,
)
from matchlake.schemas import PUBLISH_TIME, WATCH_NAME
from matchlake.sources.inline import create_inline_table
from matchlake.storage.lake import Lake

LEAGUE_SEASON_KEY = ("country_id", "league_id", "season")
HOME_TEAM_KEY = ("home_team_api_id",)
GOAL_SUM_COLUMNS = ("goles_local", "goles_visitante")
NEWS_COLUMNS = ("title", "content", "author", "source", PUBLISH_TIME)
_DURATION_TERMS = ("seconds", "microseconds", "vast_seconds", "n_durations")


def league_lookup(leagues: DataFrame) -> Lookup:
    """Return the lookup from ``league_id`` to league name (``liga``)."""
    return Lookup("league_id", leagues, "id", {"liga": "name"})


def country_lookup(countries: DataFrame) -> Lookup:
    """Return the lookup from ``country_id`` to country name (``pais``)."""
    return Lookup("country_id", countries, "id", {"pais": "name"})


def team_lookup(teams: DataFrame) -> Lookup:
    """Return the lookup from ``home_team_api_id`` to team name (``nombre_equipo``)."""
    return Lookup(
        "home_team_api_id", teams, "team_api_id", {"nombre_equipo": "team_long_name"}
    )


def goal_totals(
    results: DataFrame, key: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Aggregate ``partidos``, ``goles_local`` and ``goles_visitante`` per key. A ``weight`` of -1 retracts a result."""
    weight = F.lit(1) if weight is None else weight
    return results.groupBy(*key).agg(
        F.sum(weight).alias("partidos"),
        F.sum(weight * F.col("home_team_goal")).alias("goles_local"),
        F.sum(weight * F.col("away_team_goal")).alias("goles_visitante"),
    )


def describe_league_seasons(
    totals: DataFrame, leagues: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute league statistics from ``goal_totals``, keeping the home and away goal sums as the last two columns."""
    n_matches = F.col("partidos")
    home_goals = F.col("goles_local")
    away_goals = F.col("goles_visitante")
    return star_join(totals, league_lookup(leagues), country_lookup(countries)).select(
        *LEAGUE_SEASON_KEY,
        n_matches.alias("total_partidos"),
        rounded_ratio(home_goals + away_goals, n_matches).alias("media_goles"),
        rounded_ratio(home_goals, n_matches).alias("media_goles_local"),
        rounded_ratio(away_goals, n_matches).alias("media_goles_visitante"),
        (home_goals + away_goals).alias("total_goles"),
        "liga",
        "pais",
        home_goals,
        away_goals,
    )


def league_season_stats(
    results: DataFrame, leagues: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate matches and goals by season, league and country, and look up the names. Null keys form groups."""
    stats_df = describe_league_seasons(
        goal_totals(results, LEAGUE_SEASON_KEY), leagues, countries
    )
    return stats_df.drop(*GOAL_SUM_COLUMNS)


def team_stats_from_totals(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute team statistics from ``goal_totals`` by home team. Duplicate keys in ``teams`` fan out the join."""
    n_matches = F.col("partidos")
    scored = F.col("goles_local")
    conceded = F.col("goles_visitante")
    stats_df = totals.select(
        *HOME_TEAM_KEY,
        n_matches.alias("partidos_local"),
        rounded_ratio(scored, n_matches).alias("media_goles_marcados"),
        rounded_ratio(conceded, n_matches).alias("media_goles_recibidos"),
        scored.alias("total_goles_marcados"),
        conceded.alias("total_goles_recibidos"),
    )
    return lookup_join(stats_df, team_lookup(teams))


def team_home_stats(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate home matches and goals per team, and look up the team name."""
    return team_stats_from_totals(goal_totals(results, HOME_TEAM_KEY), teams)


def _with_additive_measures(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "n_events": F.lit(1),
            **dict(zip(_DURATION_TERMS, decimal_terms(F.col("duration")))),
        }
    )


def activity_subtotals(
    events: DataFrame, *key: str, weight: Column | int = 1
) -> DataFrame:
    """Pre-aggregate exact event counts and duration sums per key.

    Any coarser ``ActivityAggregation`` can roll these up without rescanning. A ``weight`` of -1 retracts an event.
    """
    sum_exprs = (
        F.sum(F.col(name) * weight).alias(name)
        for name in ("n_events", *_DURATION_TERMS)
    )
    return _with_additive_measures(events).groupBy(*key).agg(*sum_exprs)


class ActivityAggregation(NamedTuple):
    """An aggregation of event count and mean duration per ``key``. ``count`` and ``mean`` name the output columns.

    Events with a null duration are counted but not averaged. Aggregations by player exclude events with a null player.
    """

    key: tuple[str, ...]
    count: str
    mean: str

    def from_subtotals(self, subtotals: DataFrame) -> DataFrame:
        """Roll up ``activity_subtotals`` computed at the grain of ``key`` or finer."""
        mean_duration = mean_of_terms(*map(F.col, _DURATION_TERMS))
        return (
            self._known(subtotals)
            .groupBy(*self.key)
            .agg(F.sum("n_events").alias(self.count), mean_duration.alias(self.mean))
        )

    def from_totals(self, totals: DataFrame) -> DataFrame:
        """Compute the statistics without a shuffle from ``activity_subtotals`` that already have one row per key."""
        mean_duration = mean_of_sums(*map(F.col, _DURATION_TERMS))
        return self._known(totals).select(
            *self.key,
            F.col("n_events").alias(self.count),
            mean_duration.alias(self.mean),
        )

    def _known(self, df: DataFrame) -> DataFrame:
        return drop_null_rows(df, "player") if "player" in self.key else df


BY_EVENT_TYPE = ActivityAggregation(
    ("event_type", "team"), "total_eventos", "duracion_media"
)
BY_PLAYER = ActivityAggregation(
    ("player", "team"), "total_acciones", "duracion_media_accion"
)
BY_PLAYER_AND_TYPE = ActivityAggregation(
    ("player", "team", "event_type"), "total_eventos", "duracion_media"
)


def event_type_stats(events: DataFrame) -> DataFrame:
    """Return the count and mean duration per event type and team, including events with a null player."""
    return BY_EVENT_TYPE.from_subtotals(_with_additive_measures(events))


def player_stats(events: DataFrame) -> DataFrame:
    """Return the action count and mean duration per player, keyed by exact player name and team."""
    return BY_PLAYER.from_subtotals(_with_additive_measures(events))


def player_event_stats(events: DataFrame) -> DataFrame:
    """Return ``player_stats`` broken down by event type."""
    return BY_PLAYER_AND_TYPE.from_subtotals(_with_additive_measures(events))


def watch_list(spark: SparkSession, names: Sequence[str] = WATCHED_NAMES) -> DataFrame:
    """Create a DataFrame of the names to search for in news articles, with a single ``name`` column."""
    return create_inline_table(spark, ([name] for name in names), WATCH_NAME)


def count_term_mentions(
    articles: DataFrame,
    names: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count the articles that contain each name (``jugador``) in a single scan. Unmatched names get a count of 0.

    Matching is case-insensitive and accent-sensitive, and ignores word boundaries. Pass ``normalize`` to change
    this: it is applied to both the lower-cased names and the texts before they are compared.
    """
    normalize = normalize or (lambda text: text)
    terms_df = names.select(
        F.col("name").alias("jugador"), normalize(F.lower("name")).alias("term")
    )
    hits_df = WatchListMatcher(terms_df.select("term")).matches(
        articles.select("content"), normalize(normalize_search_text(F.col("content")))
    )
    counts_df = terms_df.join(hits_df.groupBy("term").count(), "term", "left")
    return counts_df.select(
        "jugador", F.coalesce("count", F.lit(0)).alias("menciones_prensa")
    )


def player_press_mentions(
    players: DataFrame, articles: DataFrame, names: DataFrame
) -> DataFrame:
    """Add mention counts to ``player_stats``, one row per watched name that is an exact substring of ``player``."""
    return with_mentions(players, names, count_term_mentions(articles, names))


def with_mentions(
    players: DataFrame, names: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Build ``player_press_mentions`` from precomputed ``count_term_mentions`` output."""
    matched_df = substring_join(
        players, "player", names.select(F.col("name").alias("jugador")), "jugador"
    )
    return matched_df.join(mentions, "jugador").drop("jugador")


def gold_news(articles: DataFrame) -> DataFrame:
    """Select the dashboard columns from the cleaned articles that have non-null content."""
    return drop_null_rows(articles, "content").select(*NEWS_COLUMNS)


def extract_keywords(
    articles: DataFrame,
    *passthrough_cols: str,
    stop_words: Sequence[str] = STOP_WORDS,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> DataFrame:
    """Explode article content into one row per keyword occurrence: ``passthrough_cols`` followed by ``palabra``."""
    words_df = articles.select(
        *passthrough_cols,
        F.explode(words_of(F.col("content"), min_length)).alias("palabra"),
    )
    return words_df.filter(
        ~F.col("palabra").isin([word for word in stop_words if len(word) >= min_length])
    )


def keyword_frequencies(
    articles: DataFrame,
    stop_words: Sequence[str] = STOP_WORDS,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> DataFrame:
    """Count the occurrences of each keyword.

    Raw space-delimited tokens are counted before they are cleaned, so the regexes run once per
    distinct token instead of once per occurrence.
    """
    token_counts_df = (
        articles.select(F.explode(F.split("content", " ")).alias("content"))
        .groupBy("content")
        .count()
    )
    keywords_df = extract_keywords(
        token_counts_df, "count", stop_words=stop_words, min_length=min_length
    )
    return keywords_df.groupBy("palabra").agg(F.sum("count").alias("frecuencia"))


def build_gold(
    lake: Lake,
    names: DataFrame | None = None,
    *,
    tally_events: Callable[[], DataFrame] | None = None,
    resume: bool = False,
    preview: int = 0,
) -> list[StepResult]:
    """Rebuild the eight gold tables from stored silver tables and bronze lookups, and log previews of the sorted ones.

    Events are by far the largest input, so they are scanned once for all three activity tables. A caller that persists
    ``activity_subtotals`` by player and event type can pass ``tally_events`` to run that scan itself.
    """
    names = watch_list(lake.spark) if names is None else names
    results_df, events_df, news_df = map(
        lake.read, (tables.SILVER_RESULTS, tables.SILVER_EVENTS, tables.SILVER_NEWS)
    )
    with lake.scratch() as scratch:
        get_subtotals = memoize(
            tally_events
            or (
                lambda: scratch.save(
                    activity_subtotals(events_df, *BY_PLAYER_AND_TYPE.key)
                )
            )
        )
        base_steps = make_overwrite_steps(
            lake,
            {
                tables.LEAGUE_STATS: lambda: league_season_stats(
                    results_df,
                    lake.read(tables.BRONZE_LEAGUES),
                    lake.read(tables.BRONZE_COUNTRIES),
                ),
                tables.TEAM_STATS: lambda: team_home_stats(
                    results_df, lake.read(tables.BRONZE_TEAMS)
                ),
                tables.EVENT_TYPE_STATS: lambda: BY_EVENT_TYPE.from_subtotals(
                    get_subtotals()
                ),
                tables.PLAYER_STATS: lambda: BY_PLAYER.from_subtotals(get_subtotals()),
                tables.PLAYER_EVENT_STATS: lambda: BY_PLAYER_AND_TYPE.from_totals(
                    get_subtotals()
                ),
                tables.GOLD_NEWS: lambda: gold_news(news_df),
                tables.KEYWORDS: lambda: keyword_frequencies(news_df),
            },
        )
        step_results = run_steps(lake, base_steps, resume=resume)
    downstream_steps = make_overwrite_steps(
        lake,
        {
            tables.PLAYER_PRESS: lambda: player_press_mentions(
                lake.read(tables.PLAYER_STATS), news_df, names
            ),
        },
    )
    step_results += run_steps(lake, downstream_steps, resume=resume)
    log_previews(lake, (table for table in base_steps if table.ordering), preview)
    return step_results
