"""Reference SQL for the building block queries."""

from matchlake.defaults import TOPICS
from matchlake.queries.inputs_sql import (
    EVENTS_CTE,
    RESULTS_CTE,
    WHITESPACE_PATTERN,
    STOP_WORD_LIST,
    TOPIC_LIST,
    parse_date,
    lowercase,
    mentions_topic,
    match_outcome,
    rounded_mean,
    transform_results,
    collapse_whitespace,
)
from matchlake.queries.layers_sql import PLAYER_POINTS, SILVER_MATCH_DETAILS
from matchlake.queries.segments_sql import z_score
from matchlake.sources.export import TABLES

_LETTERS_EXPR = (
    rf"regexp_replace({lowercase('content')}, '[^a-z \t\n\x0B\f\r]', '', 'g')"
)
_TOKENS_EXPR = f"regexp_split_to_array(content, '{WHITESPACE_PATTERN}+')"
_TOTAL_GOALS_EXPR = "home_team_goal + away_team_goal"


def _word_counts_sql(words_expr: str, condition: str) -> str:
    exploded_sql = f"SELECT unnest({words_expr}) AS palabra FROM news_articles"
    return f"SELECT palabra, count(*) AS frecuencia FROM ({exploded_sql}) WHERE {condition} GROUP BY palabra"


def _home_goals_sql(aggregate) -> str:
    agg_exprs = ", ".join(
        f"{aggregate(goal_col)} AS {goal_col}"
        for goal_col in ("home_team_goal", "away_team_goal")
    )
    return f"SELECT home_team_api_id, {agg_exprs} FROM league_matches GROUP BY home_team_api_id"


ALL_TEAMS = "SELECT * FROM teams"
RESULT_MONTHS = f"WITH {RESULTS_CTE} SELECT id, date, year, month FROM results"
NAMED_TEAMS = "SELECT * FROM teams WHERE team_long_name IS NOT NULL"
ROWS_PER_PARTITION = f"""
WITH {RESULTS_CTE} SELECT 'year=' || year || '/month=' || month AS folder, count(*) AS n_rows FROM results GROUP BY ALL"""
ARTICLES_PER_TOPIC = f"""
SELECT topic, count(text) AS n_articles FROM (SELECT unnest({TOPIC_LIST}) AS topic)
LEFT JOIN (SELECT {collapse_whitespace(lowercase("content"))} AS text FROM news_articles WHERE title IS NOT NULL)
    ON contains(text, topic)
GROUP BY topic"""

SELECTED_COLUMNS = (
    'SELECT publish_time AS "publish-time", source, title FROM news_articles'
)
RENAMED_TEAMS = """
SELECT id, team_api_id AS home_team_api_id, team_long_name AS nombre_equipo, team_short_name FROM teams"""
FLATTENED_MATCH_DETAILS = f"SELECT match_id, home_team, away_team, competition, season, stadium FROM ({SILVER_MATCH_DETAILS})"
CONFORMED_RESULTS = transform_results("league_matches")
RESULTS_WITHOUT_CARDS = "SELECT * EXCLUDE (card) FROM league_matches"
NON_NULL_RESULTS = f"""
SELECT id, home_team_goal, away_team_goal, date FROM league_matches WHERE {_TOTAL_GOALS_EXPR} IS NOT NULL AND date IS NOT NULL"""
ARTICLES_ON_ANY_TOPIC = (
    f"SELECT link, title FROM news_articles WHERE {mentions_topic('content')}"
)
ARTICLES_ON_FIRST_TOPIC = f"SELECT link, title FROM news_articles WHERE contains({lowercase('content')}, '{TOPICS[0]}')"
TITLED_ARTICLES = "SELECT link, title FROM news_articles WHERE trim(title, ' ') <> ''"
WORDS_WITHOUT_STOP_WORDS = _word_counts_sql(
    f"regexp_extract_all({_LETTERS_EXPR}, '[a-z]+')",
    f"NOT list_contains({STOP_WORD_LIST}, palabra)",
)
LONG_WORDS = _word_counts_sql(
    f"regexp_extract_all({_LETTERS_EXPR}, '[a-z]+')", "length(palabra) >= 4"
)

HOME_TEAM_NAMES = """
SELECT home_team_api_id, m.id, team_long_name AS nombre_equipo
FROM league_matches m LEFT JOIN teams ON team_api_id = home_team_api_id"""
LEAGUE_AND_COUNTRY_NAMES = """
SELECT m.country_id, league_id, m.id, leagues.name AS liga, countries.name AS pais
FROM league_matches m LEFT JOIN leagues ON leagues.id = league_id LEFT JOIN countries ON countries.id = m.country_id"""
WATCHED_PLAYERS = f"""
WITH {EVENTS_CTE} SELECT DISTINCT player, team, name FROM events JOIN watch_names ON contains(player, name)"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in TABLES
)
RESULTS_PER_LEAGUE_SEASON = "SELECT country_id, league_id, season, count(*) AS n_rows FROM league_matches GROUP BY ALL"
GOAL_SUMS = _home_goals_sql(lambda goal_col: f"sum({goal_col})::BIGINT")
GOAL_MEANS = _home_goals_sql(lambda goal_col: f"avg({goal_col})")
ROUNDED_GOAL_MEANS = _home_goals_sql(rounded_mean)
RESULTS_BY_SEASON = """
SELECT season, id, row_number() OVER (ORDER BY season NULLS FIRST, id) AS place FROM league_matches"""
RESULTS_BY_GOALS = f"""
SELECT id, {_TOTAL_GOALS_EXPR} AS total_goals, row_number() OVER (ORDER BY {_TOTAL_GOALS_EXPR} DESC NULLS LAST, id) AS place
FROM league_matches"""
HIGHEST_SCORING_RESULTS = f"""
WITH {RESULTS_CTE} SELECT id, date, total_goals FROM results ORDER BY total_goals DESC, id LIMIT 10"""

RESULT_DAYS = f"SELECT id, {parse_date('date')} AS day FROM league_matches"
RESULT_YEARS = f"SELECT id, year FROM ({CONFORMED_RESULTS})"
RESULT_MONTH_NUMBERS = f"SELECT id, month FROM ({CONFORMED_RESULTS})"
RESULT_TOTALS = f"SELECT id, {_TOTAL_GOALS_EXPR} AS total_goals FROM league_matches"
RESULT_OUTCOMES = f"SELECT id, {match_outcome('home_team_goal', 'away_team_goal')} AS resultado FROM league_matches"
ROUNDED_DURATIONS = "SELECT id, round(duration::DECIMAL(18, 6), 2)::DOUBLE AS duration FROM match_events"
LOWERCASE_TITLES = f"SELECT link, {lowercase('title')} AS title FROM news_articles"
TRIMMED_TITLES = "SELECT link, trim(title, ' ') AS title FROM news_articles"
COLLAPSED_CONTENT = f"SELECT link, trim({collapse_whitespace('content')}, ' ') AS content FROM news_articles"
LETTERS_ONLY_CONTENT = f"SELECT link, {_LETTERS_EXPR} AS content FROM news_articles"
CONTENT_TOKENS = f"SELECT link, {_TOKENS_EXPR} AS tokens FROM news_articles"
TOKEN_COUNTS = _word_counts_sql(_TOKENS_EXPR, "true")

PLAYER_FEATURES = f"""
SELECT player, team, [total_acciones::DOUBLE, duracion_media_accion] AS features FROM ({PLAYER_POINTS})"""
STANDARDISED_PLAYERS = f"""
SELECT player, team, {z_score("total_acciones")} AS total_acciones,
       {z_score("duracion_media_accion")} AS duracion_media_accion
FROM ({PLAYER_POINTS})"""
