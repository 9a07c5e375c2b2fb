"""SQL definitions of the silver and gold tables."""

from matchlake.queries.inputs_sql import (
    ARTICLES_CTE,
    EVENTS_CTE,
    KEYWORDS_CTE,
    RESULTS_CTE,
    lowercase,
    match_outcome,
    rounded_mean,
    collapse_whitespace,
)

SILVER_MATCHES = f"WITH {RESULTS_CTE} SELECT * FROM results"

SILVER_MATCH_DETAILS = f"""
SELECT match_id, match_date, kick_off, match_week, home_score, away_score, home_team.home_team_name AS home_team,
       away_team.away_team_name AS away_team, competition.competition_name AS competition,
       season.season_name AS season, stadium.name AS stadium, home_score + away_score AS total_goals,
       {match_outcome("home_score", "away_score")} AS resultado
FROM match_details"""

SILVER_EVENTS = f"""WITH {EVENTS_CTE}
SELECT id, index, period, minute, second, event_type, team, player, position, location, possession,
       possession_team, play_pattern, duration, under_pressure
FROM events"""

SILVER_NEWS = f"""WITH {ARTICLES_CTE}
SELECT link, trim(title, ' ') AS title, trim({collapse_whitespace("content")}, ' ') AS content, author, source,
       publish_time AS "publish-time"
FROM articles"""

GOLD_NEWS = f"SELECT * EXCLUDE (link) FROM ({SILVER_NEWS})"

SILVER_TABLES = {
    "partidos": ("league_matches", SILVER_MATCHES),
    "matches": ("match_details", SILVER_MATCH_DETAILS),
    "events": ("match_events", SILVER_EVENTS),
    "noticias": ("news_articles", SILVER_NEWS),
}

SILVER_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {source}) AS rows_in, count(*) AS rows_out FROM ({sql})"
    for name, (source, sql) in SILVER_TABLES.items()
)

LEAGUE_SEASON_STATS_SELECT = f"""
SELECT s.*, leagues.name AS liga, countries.name AS pais
FROM (
    SELECT country_id, league_id, season, count(*) AS total_partidos, {rounded_mean("total_goals")} AS media_goles,
           {rounded_mean("home_team_goal")} AS media_goles_local,
           {rounded_mean("away_team_goal")} AS media_goles_visitante,
           sum(total_goals)::BIGINT AS total_goles
    FROM results GROUP BY country_id, league_id, season
) s
LEFT JOIN leagues ON leagues.id = s.league_id
LEFT JOIN countries ON countries.id = s.country_id"""

LEAGUE_SEASON_STATS = f"WITH {RESULTS_CTE} {LEAGUE_SEASON_STATS_SELECT}"

TEAM_HOME_STATS = f"""WITH {RESULTS_CTE}
SELECT s.*, team_long_name AS nombre_equipo
FROM (
    SELECT home_team_api_id, count(*) AS partidos_local, {rounded_mean("home_team_goal")} AS media_goles_marcados,
           {rounded_mean("away_team_goal")} AS media_goles_recibidos,
           sum(home_team_goal)::BIGINT AS total_goles_marcados,
           sum(away_team_goal)::BIGINT AS total_goles_recibidos
    FROM results GROUP BY home_team_api_id
) s LEFT JOIN teams ON team_api_id = home_team_api_id"""

EVENT_TYPE_STATS = f"""WITH {EVENTS_CTE}
SELECT event_type, team, count(*) AS total_eventos, {rounded_mean("duration")} AS duracion_media
FROM events GROUP BY event_type, team"""

PLAYER_STATS_SELECT = f"""
SELECT player, team, count(*) AS total_acciones, {rounded_mean("duration")} AS duracion_media_accion
FROM events WHERE player IS NOT NULL GROUP BY player, team"""

PLAYER_STATS = f"WITH {EVENTS_CTE} {PLAYER_STATS_SELECT}"

PLAYER_EVENT_STATS = f"""WITH {EVENTS_CTE}
SELECT player, team, event_type, count(*) AS total_eventos, {rounded_mean("duration")} AS duracion_media
FROM events WHERE player IS NOT NULL GROUP BY player, team, event_type"""

TERM_MENTIONS = f"""WITH {ARTICLES_CTE}
SELECT name AS jugador, count(text) AS menciones_prensa
FROM watch_names LEFT JOIN articles ON contains(text, {lowercase("name")}) GROUP BY name"""

PLAYER_PRESS_MENTIONS = f"""
SELECT players.*, menciones_prensa FROM ({PLAYER_STATS}) players JOIN ({TERM_MENTIONS}) ON contains(player, jugador)"""

KEYWORD_FREQUENCIES = f"WITH {KEYWORDS_CTE} SELECT palabra, count(*) AS frecuencia FROM keywords GROUP BY palabra"

GOLD_TABLES = {
    "stats_liga": LEAGUE_SEASON_STATS,
    "stats_equipos": TEAM_HOME_STATS,
    "eventos_tipos": EVENT_TYPE_STATS,
    "jugadores": PLAYER_STATS,
    "cruce_jugadores_prensa": PLAYER_PRESS_MENTIONS,
    "jugadores_eventos": PLAYER_EVENT_STATS,
    "noticias": GOLD_NEWS,
    "palabras_clave": KEYWORD_FREQUENCIES,
}

GOLD_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})"
    for name, sql in GOLD_TABLES.items()
)

PLAYER_POINTS = (
    f"SELECT * FROM ({PLAYER_STATS}) WHERE duracion_media_accion IS NOT NULL"
)
