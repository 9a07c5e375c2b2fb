"""SQL definitions of the event feed reports."""

from matchlake.queries.inputs_sql import DETAILS_CTE, DEDUPED_EVENTS_CTE, parse_date

MATCH_TEAM_SUMMARY = f"""WITH {DEDUPED_EVENTS_CTE}, {DETAILS_CTE}, sides AS (
    SELECT match_id, team, count(*) AS total_eventos, count(*) FILTER (event_type = 'Pass') AS n_passes,
           count(*) FILTER (event_type = 'Shot') AS n_shots,
           count(*) / sum(count(*)) OVER (PARTITION BY match_id) AS event_share
    FROM events WHERE team IS NOT NULL GROUP BY match_id, team
)
SELECT sides.*, competition, CASE team WHEN home_team THEN 'home' WHEN away_team THEN 'away' END AS venue,
       CASE venue WHEN 'home' THEN home_score WHEN 'away' THEN away_score END AS goals_for,
       CASE venue WHEN 'home' THEN away_score WHEN 'away' THEN home_score END AS goals_against
FROM sides LEFT JOIN details USING (match_id)"""

POSSESSION_CHAINS = f"""WITH {DEDUPED_EVENTS_CTE}
SELECT match_id, possession, first(possession_team ORDER BY index, id) AS possession_team,
       first(play_pattern ORDER BY index, id) AS play_pattern, last(event_type ORDER BY index, id) AS last_type,
       count(*) AS n_events, count(*) FILTER (event_type = 'Pass') AS n_passes,
       bool_or(event_type = 'Shot') AS has_shot,
       max(60 * minute + second) - min(60 * minute + second) AS span_seconds
FROM events WHERE possession IS NOT NULL AND index IS NOT NULL GROUP BY match_id, possession"""

PITCH_ZONE_ACTIVITY = f"""WITH {DEDUPED_EVENTS_CTE}
SELECT team, least(floor(location[1] / 10), 11)::INT AS zone_x, least(floor(location[2] / 10), 7)::INT AS zone_y,
       count(*) AS total_eventos, count(*) / sum(count(*)) OVER (PARTITION BY team) AS share
FROM events WHERE team IS NOT NULL AND location[1] BETWEEN 0 AND 120 AND location[2] BETWEEN 0 AND 80
GROUP BY team, zone_x, zone_y"""

PLAYER_PRESSURE_PROFILE = f"""WITH {DEDUPED_EVENTS_CTE}
SELECT player, team, count(*) AS total_acciones, count(*) FILTER (under_pressure) AS n_pressed,
       count(*) FILTER (event_type = 'Pass') AS n_passes,
       avg((pass.outcome.name IS NULL)::INT) FILTER (event_type = 'Pass' AND under_pressure) AS completion_pressed,
       avg((pass.outcome.name IS NULL)::INT)
           FILTER (event_type = 'Pass' AND under_pressure IS NOT TRUE) AS completion_free
FROM events WHERE player IS NOT NULL GROUP BY player, team"""

EVENT_TRANSITIONS = f"""WITH {DEDUPED_EVENTS_CTE}, steps AS (
    SELECT team, event_type AS from_type, lead(event_type) OVER half AS to_type, lead(team) OVER half AS next_team
    FROM events WHERE index IS NOT NULL AND period IS NOT NULL AND team IS NOT NULL
    WINDOW half AS (PARTITION BY match_id, period ORDER BY index, id)
)
SELECT team, from_type, to_type, count(*) AS n_steps, count(*) FILTER (next_team = team) AS n_same_team,
       count(*) / sum(count(*)) OVER (PARTITION BY team, from_type) AS probability
FROM steps WHERE to_type IS NOT NULL GROUP BY team, from_type, to_type"""

PASS_NETWORK = f"""WITH {DEDUPED_EVENTS_CTE}
SELECT team, player AS passer, pass.recipient.name AS recipient, count(*) AS n_passes,
       count(*) FILTER (pass.outcome.name IS NULL) AS n_completed, count(DISTINCT match_id) AS n_matches
FROM events WHERE event_type = 'Pass' AND team IS NOT NULL AND player <> pass.recipient.name
GROUP BY team, passer, recipient"""

PLAYER_CLUB_SPELLS = f"""WITH {DEDUPED_EVENTS_CTE}, {DETAILS_CTE}
SELECT player, team, min(day) AS first_day, max(day) AS last_day, count(DISTINCT match_id) AS n_matches,
       count(*) / n_matches AS actions_per_match
FROM events LEFT JOIN (SELECT match_id, {parse_date("match_date")} AS day FROM details) USING (match_id)
WHERE player IS NOT NULL AND team IS NOT NULL GROUP BY player, team"""
