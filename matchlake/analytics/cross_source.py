"""Reports that join the results database, event feed and press articles on their only shared keys: names and dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.play import get_latest_match_details
from matchlake.functions.dates import parse_date
from matchlake.functions.text import (
    fold,
    mark_word_boundaries,
    name_join_key,
    normalize_search_text,
)
from matchlake.operators.relational import null_safe_join, drop_null_rows
from matchlake.operators.term_search import DictionaryMatcher, WatchListMatcher
from matchlake.plans.gold import count_term_mentions
from matchlake.schemas import PUBLISH_TIME
from matchlake.storage.scratch import materialize

PRESS_WINDOW_DAYS = 3


def _normalize_for_word_match(text: Column) -> Column:
    return mark_word_boundaries(fold(text))


def _get_club_names(teams: DataFrame) -> DataFrame:
    """Return the database's distinct ``(team_api_id, club)`` pairs. Ids and names are many-to-many."""
    names = teams.select(
        "team_api_id", name_join_key(F.col("team_long_name")).alias("club")
    )
    return drop_null_rows(names, "team_api_id", "club").distinct()


def watched_player_mentions_normalized(
    events: DataFrame, articles: DataFrame, watch_list: DataFrame
) -> DataFrame:
    """Count actions and press mentions for watched players, matching whole words and ignoring case and accents."""
    players = (
        drop_null_rows(events, "player")
        .groupBy("player", "team")
        .agg(F.count("*").alias("total_acciones"))
    )
    watch_list = watch_list.select("name")
    terms = materialize(
        watch_list.select(
            F.col("name").alias("jugador"),
            _normalize_for_word_match(F.col("name")).alias("term"),
        )
    )
    watched = (
        WatchListMatcher(terms.select("term"))
        .matches(players, _normalize_for_word_match(F.col("player")))
        .join(terms, "term")
    )
    return watched.join(
        count_term_mentions(articles, watch_list, _normalize_for_word_match), "jugador"
    ).select("jugador", "player", "team", "total_acciones", "menciones_prensa")


def all_player_mentions(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Count each feed player's actions, the articles containing their full name, and those articles' sources."""
    action_counts = (
        events.filter(F.col("player") != "")
        .groupBy("player")
        .agg(F.count("*").alias("total_acciones"))
    )
    players = materialize(action_counts.withColumn("term", F.lower("player")))
    matcher = DictionaryMatcher(players.select("term"))
    mentions = (
        matcher.matches(
            articles.select("source", "content"),
            normalize_search_text(F.col("content")),
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("menciones_prensa"),
            F.count_distinct("source").alias("n_sources"),
        )
    )
    return (
        players.join(mentions, "term", "left")
        .drop("term")
        .fillna(0, ["menciones_prensa", "n_sources"])
    )


def club_cross_source_profile(
    events: DataFrame, results: DataFrame, teams: DataFrame, articles: DataFrame
) -> DataFrame:
    """Aggregate events, home results and press mentions for each feed club. Clubs that share a name are combined."""
    counts_by_raw_name = events.groupBy("team").count()
    event_counts = counts_by_raw_name.groupBy(
        name_join_key(F.col("team")).alias("club")
    ).agg(F.sum("count").alias("total_eventos"))
    clubs = materialize(event_counts.filter(F.col("club") != ""))
    team_home_stats = results.groupBy(
        F.col("home_team_api_id").alias("team_api_id")
    ).agg(F.count("*").alias("played"), F.sum("home_team_goal").alias("scored"))
    club_home_stats = (
        null_safe_join(_get_club_names(teams), team_home_stats, ["team_api_id"])
        .groupBy("club")
        .agg(
            F.sum("played").alias("partidos_local"),
            F.sum("scored").alias("total_goles_marcados"),
        )
    )
    hits = DictionaryMatcher(clubs.select("club")).matches(
        articles.select("content"), normalize_search_text(F.col("content")), "club"
    )
    mentions = hits.groupBy("club").agg(F.count("*").alias("menciones_prensa"))
    return (
        clubs.join(club_home_stats, "club", "left")
        .join(mentions, "club", "left")
        .fillna(0)
    )


def match_source_reconciliation(
    details: DataFrame, results: DataFrame, teams: DataFrame
) -> DataFrame:
    """Join each feed match to the database on date and team names, and report whether the scores agree.

    The database side is pre-aggregated to one row per join key, so duplicate results don't cause
    join fan-out.
    """
    fixture_key = ["day", "home", "away"]
    feed = get_latest_match_details(
        details, "match_date", "home_team", "away_team", "home_score", "away_score"
    ).withColumns(
        {
            "day": F.when(
                F.length("match_date") == len("yyyy-MM-dd"),
                parse_date(F.col("match_date")),
            ),
            "home": name_join_key(F.col("home_team")),
            "away": name_join_key(F.col("away_team")),
        }
    )
    feed = materialize(
        feed.select("match_id", *fixture_key, "home_score", "away_score")
    )
    feed_clubs = feed.select(
        F.explode(F.array("home", "away")).alias("club")
    ).distinct()
    club_names = (
        _get_club_names(teams)
        .join(feed_clubs, "club", "left_semi")
        .select("team_api_id", "club")
    )
    feed_day_results = results.withColumnRenamed("date", "day").join(
        feed.select("day").distinct(), "day", "left_semi"
    )
    fixtures = feed_day_results.groupBy(
        "day", "home_team_api_id", "away_team_api_id"
    ).agg(
        F.count("*").alias("n_candidates"),
        F.min(F.struct("id", "home_team_goal", "away_team_goal")).alias("first"),
    )
    for side in ("home", "away"):
        fixtures = fixtures.join(
            club_names.toDF(f"{side}_team_api_id", side), f"{side}_team_api_id"
        )
    candidates = fixtures.groupBy(*fixture_key).agg(
        F.sum("n_candidates").alias("n_candidates"), F.min("first").alias("first")
    )
    home_goals = F.col("first.home_team_goal")
    away_goals = F.col("first.away_team_goal")
    same_score = (F.col("home_score") == home_goals) & (
        F.col("away_score") == away_goals
    )
    status = (
        F.when(F.col("first").isNull(), "unmatched")
        .when(F.col("home_score").isNull() | F.col("away_score").isNull(), "no_score")
        .when(same_score, "agree")
        .otherwise("differ")
    )
    return null_safe_join(feed, candidates, fixture_key, "left").select(
        "match_id",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        F.col("first.id").alias("league_match_id"),
        status.alias("status"),
    )


def post_match_press(
    details: DataFrame, articles: DataFrame, window_days: int = PRESS_WINDOW_DAYS
) -> DataFrame:
    """Count the articles mentioning either or both teams of each match, over ``window_days`` starting on match day.

    Mentions are counted per day and club, and "either" is derived by inclusion-exclusion. "Both" only checks
    articles about the less mentioned club, so a club that appears in every article adds no extra cost.
    """
    latest = get_latest_match_details(
        details, "match_date", "home_team", "away_team"
    ).select(
        "match_id",
        parse_date(F.col("match_date")).alias("match_day"),
        *(
            F.nullif(name_join_key(F.col(f"{side}_team")), F.lit("")).alias(side)
            for side in ("home", "away")
        ),
    )
    matches = materialize(drop_null_rows(latest, "match_day"))
    matcher = DictionaryMatcher(
        matches.select(F.explode(F.array("home", "away"))).distinct()
    )
    dated_articles = drop_null_rows(
        articles.select(parse_date(F.col(PUBLISH_TIME)).alias("day"), "content"), "day"
    )
    tagged_articles = matcher.with_candidates(
        dated_articles, normalize_search_text(F.col("content")), "clubs"
    )
    club_sets = (
        tagged_articles.groupBy("day", "clubs")
        .count()
        .withColumn("set", F.unhex(F.md5(F.to_json("clubs"))))
    )
    mentions = materialize(
        club_sets.select("day", "set", "count", F.explode("clubs").alias("club"))
    )
    daily_mentions = mentions.groupBy("day", "club").agg(F.sum("count").alias("n"))

    match_days = matches.withColumn(
        "day",
        F.explode(F.sequence("match_day", F.date_add("match_day", window_days - 1))),
    )
    for side in ("home", "away"):
        match_days = null_safe_join(
            match_days,
            daily_mentions.toDF("day", side, f"n_{side}"),
            ["day", side],
            "left",
        )
    home_is_rarer = F.col("n_home") <= F.col("n_away")
    match_days = match_days.withColumns(
        {
            "club": F.when(home_is_rarer, F.col("home")).when(
                ~home_is_rarer, F.col("away")
            ),
            "other": F.when(home_is_rarer, F.col("away")).when(
                ~home_is_rarer, F.col("home")
            ),
        }
    )
    pair_key = ["day", "club", "other"]
    rarer_mentions = (
        match_days.select(*pair_key).distinct().join(mentions, ["day", "club"])
    )
    co_mentions = rarer_mentions.join(
        mentions.withColumnRenamed("club", "other"),
        ["day", "set", "other"],
        "left_semi",
    )
    co_mention_counts = co_mentions.groupBy(*pair_key).agg(
        F.sum("count").alias("n_both")
    )
    counts = null_safe_join(match_days, co_mention_counts, pair_key, "left").fillna(
        0, ["n_home", "n_away", "n_both"]
    )
    return counts.groupBy("match_id", "match_day").agg(
        F.sum(F.col("n_home") + F.col("n_away") - F.col("n_both")).alias("n_either"),
        F.sum("n_both").alias("n_both"),
    )
