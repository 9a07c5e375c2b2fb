"""Batch SQL over the full input, defining the expected final state of the streaming sink tables."""

from matchlake.queries.incremental_sql import UPDATED_RESULTS_CTE
from matchlake.queries.inputs_sql import (
    ARTICLES_CTE,
    DEDUPED_EVENTS_CTE,
    parse_csv_articles,
    explode_json_records,
    lowercase,
)
from matchlake.queries.layers_sql import KEYWORD_FREQUENCIES, PLAYER_STATS_SELECT

EVENTS_PER_FILE = f"""
SELECT file_name, match_id, count(*) AS n_events, min(index) AS first_index, max(index) AS last_index
FROM (SELECT *, (record ->> 'index')::BIGINT AS index FROM ({explode_json_records("event_files")}))
WHERE (record ->> '$.type.name') IS NOT NULL GROUP BY file_name, match_id"""

INGESTED_KEYWORD_FREQUENCIES = f"WITH news_articles AS ({parse_csv_articles('news_files')}) SELECT * FROM ({KEYWORD_FREQUENCIES})"

DEDUPED_PLAYER_STATS = f"WITH {DEDUPED_EVENTS_CTE} {PLAYER_STATS_SELECT}"

MATCH_MOMENTUM = f"""WITH {DEDUPED_EVENTS_CTE}
SELECT match_id, period, (floor(minute / 5) * 5)::BIGINT AS window_minute, team, count(*) AS total_eventos,
       count(*) FILTER (event_type = 'Shot') AS n_shots, count(*) FILTER (under_pressure) AS n_pressed
FROM events WHERE team IS NOT NULL AND period IS NOT NULL AND minute IS NOT NULL GROUP BY ALL"""

DAILY_MENTIONS = f"""WITH {ARTICLES_CTE}
SELECT day, name AS jugador, count(*) AS menciones_prensa
FROM articles JOIN watch_names ON contains(text, {lowercase("name")}) GROUP BY day, name"""

UPDATED_TEAM_TOTALS = f"""WITH {UPDATED_RESULTS_CTE}
SELECT home_team_api_id, count(*) AS partidos_local, sum(home_team_goal)::BIGINT AS total_goles_marcados,
       sum(away_team_goal)::BIGINT AS total_goles_recibidos
FROM results GROUP BY home_team_api_id"""
