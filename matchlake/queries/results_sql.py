"""SQL definitions of the match result reports."""

from matchlake.queries.inputs_sql import RESULTS_CTE, SIDES_CTE

MONTHLY_OUTCOMES = f"""WITH {RESULTS_CTE}
SELECT year, month, count(*) AS total_partidos, count(*) FILTER (home_team_goal > away_team_goal) AS home_wins,
       count(*) FILTER (home_team_goal = away_team_goal) AS draws,
       count(*) FILTER (home_team_goal < away_team_goal) AS away_wins,
       sum(total_goals)::BIGINT AS total_goles, home_wins / total_partidos AS home_win_share
FROM results GROUP BY year, month"""

LEAGUE_STANDINGS = f"""WITH {SIDES_CTE}, records AS (
    SELECT league_id, season, team_api_id, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
           count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, sum(points)::BIGINT AS points
    FROM sides WHERE league_id IS NOT NULL AND season IS NOT NULL GROUP BY league_id, season, team_api_id
)
SELECT *, (rank() OVER (
    PARTITION BY league_id, season ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
))::INT AS place
FROM records"""

TEAM_FORM = f"""WITH {SIDES_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_api_id ORDER BY date, id) AS nth FROM sides
)
SELECT id, team_api_id, date AS match_day, points,
       coalesce(sum(points) OVER (history ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0)::INT AS form_points,
       (nth - 1 - coalesce(max(CASE WHEN points = 0 THEN nth END) OVER (
           history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0))::INT AS unbeaten_run,
       (date - lag(date) OVER history)::INT AS rest_days
FROM numbered WINDOW history AS (PARTITION BY team_api_id ORDER BY nth)"""

HEAD_TO_HEAD = f"""WITH {SIDES_CTE}
SELECT team_api_id AS team_a, opponent AS team_b, count(*) AS played, count(*) FILTER (scored > conceded) AS wins_a,
       count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS wins_b,
       sum(scored)::BIGINT AS goals_a, sum(conceded)::BIGINT AS goals_b, max(date) AS last_day
FROM sides WHERE team_api_id < opponent GROUP BY team_a, team_b"""

CONNECTED_TEAM_GROUPS = f"""WITH RECURSIVE {RESULTS_CTE}, links AS (
    SELECT home_team_api_id AS a, away_team_api_id AS b FROM results
    UNION SELECT away_team_api_id, home_team_api_id FROM results
), reached AS (
    SELECT DISTINCT a AS team_api_id, a AS origin FROM links WHERE a IS NOT NULL
    UNION SELECT b, origin FROM reached JOIN links ON a = team_api_id WHERE b > origin
)
SELECT team_api_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY team_api_id"""

HOME_ADVANTAGE = f"""WITH {SIDES_CTE}
SELECT team_api_id,
       count(*) FILTER (at_home) AS home_played, avg(points) FILTER (at_home) AS home_points_per_match,
       count(*) FILTER (NOT at_home) AS away_played, avg(points) FILTER (NOT at_home) AS away_points_per_match,
       home_points_per_match - away_points_per_match AS advantage
FROM (SELECT team_api_id, points, team_api_id = home_team_api_id AS at_home FROM sides JOIN results USING (id))
GROUP BY team_api_id"""
