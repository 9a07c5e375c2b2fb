"""SQL queries for the dashboard tables."""

from matchlake.queries.inputs_sql import EVENTS_CTE, RESULTS_CTE
from matchlake.queries.layers_sql import KEYWORD_FREQUENCIES

GOAL_TREND = f"""WITH {RESULTS_CTE}
SELECT league_id, season, any_value(name) AS liga, count(*) AS total_partidos, sum(total_goals)::BIGINT AS total_goles,
       total_goles / total_partidos AS goals_per_match,
       goals_per_match - lag(sum(total_goals) / count(*)) OVER (PARTITION BY league_id ORDER BY season) AS goals_change
FROM results LEFT JOIN leagues ON leagues.id = league_id
WHERE league_id IS NOT NULL AND season IS NOT NULL GROUP BY league_id, season"""

TEAM_RANKING = f"""WITH {RESULTS_CTE}, totals AS (
    SELECT home_team_api_id, count(*) AS partidos_local, sum(home_team_goal)::BIGINT AS total_goles_marcados
    FROM results WHERE home_team_api_id IS NOT NULL GROUP BY home_team_api_id
)
SELECT (rank() OVER (ORDER BY total_goles_marcados DESC))::INT AS place, home_team_api_id,
       (SELECT min(team_long_name) FROM teams WHERE team_api_id = home_team_api_id) AS nombre_equipo,
       partidos_local, total_goles_marcados
FROM totals ORDER BY place, home_team_api_id LIMIT 20"""

COUNTRY_DISTRIBUTION = f"""WITH {RESULTS_CTE}
SELECT country_id, any_value(name) AS pais, count(*) AS total_partidos, sum(total_goals)::BIGINT AS total_goles,
       total_goles / total_partidos AS goals_per_match, count(*) / sum(count(*)) OVER () AS match_share
FROM results LEFT JOIN countries ON countries.id = country_id GROUP BY country_id"""

TACTICAL_MIX = f"""WITH {EVENTS_CTE}
SELECT team, event_type, count(*) AS total_eventos, count(*) / sum(count(*)) OVER (PARTITION BY team) AS share
FROM events GROUP BY team, event_type"""

PLAYER_RANKING = f"""WITH {EVENTS_CTE}
SELECT team, player, count(*) AS total_acciones, (rank() OVER (PARTITION BY team ORDER BY count(*) DESC))::INT AS place
FROM events WHERE player IS NOT NULL GROUP BY team, player QUALIFY place <= 10"""

KEYWORD_WEIGHTS = f"""
SELECT (row_number() OVER (ORDER BY frecuencia DESC, palabra))::INT AS place, palabra, frecuencia,
       frecuencia / max(frecuencia) OVER () AS weight
FROM ({KEYWORD_FREQUENCIES}) QUALIFY place <= 20"""
