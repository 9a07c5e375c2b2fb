"""Reference SQL for the cross-source reports, using plain nested-loop joins for text matching."""

from matchlake.queries.inputs_sql import (
    ARTICLES_CTE,
    DETAILS_CTE,
    EVENTS_CTE,
    RESULTS_CTE,
    parse_date,
    lowercase,
)


def _normalize_club_name(name: str) -> str:
    return lowercase(f"trim({name}, ' ')")


def _fold_case_and_accents(text: str) -> str:
    return f"strip_accents({lowercase(text)})"


def _contains_whole_word(name: str, normalized_text: str) -> str:
    word_boundary = r"[^\p{L}\p{Nd}]"
    return f"regexp_matches({normalized_text}, '(^|{word_boundary})' || regexp_escape({_fold_case_and_accents(name)}) || '($|{word_boundary})')"


WATCH_MENTIONS_FOLDED = f"""WITH {EVENTS_CTE}, {ARTICLES_CTE}, mentions AS (
    SELECT name AS jugador, count(folded) AS menciones_prensa
    FROM watch_names LEFT JOIN (SELECT {_fold_case_and_accents("text")} AS folded FROM articles) ON {_contains_whole_word("name", "folded")}
    GROUP BY name
)
SELECT jugador, player, team, total_acciones, menciones_prensa
FROM (SELECT player, team, count(*) AS total_acciones FROM events GROUP BY player, team)
JOIN mentions ON {_contains_whole_word("jugador", _fold_case_and_accents("player"))}"""

ALL_PLAYER_MENTIONS = f"""WITH {EVENTS_CTE}, {ARTICLES_CTE}
SELECT player, total_acciones, count(text) AS menciones_prensa, count(DISTINCT source) AS n_sources
FROM (SELECT player, {lowercase("player")} AS term, count(*) AS total_acciones
      FROM events WHERE player <> '' GROUP BY player)
LEFT JOIN articles ON contains(text, term) GROUP BY player, total_acciones"""

CLUB_CROSS_SOURCE_PROFILE = f"""WITH {EVENTS_CTE}, {RESULTS_CTE}, {ARTICLES_CTE}, at_home AS (
    SELECT club, count(*) AS played, sum(home_team_goal) AS scored
    FROM results JOIN (SELECT DISTINCT team_api_id, {_normalize_club_name("team_long_name")} AS club FROM teams)
        ON team_api_id = home_team_api_id
    GROUP BY club
)
SELECT club, total_eventos, coalesce(played, 0) AS partidos_local, coalesce(scored, 0)::BIGINT AS total_goles_marcados,
       (SELECT count(*) FROM articles WHERE contains(text, clubs.club)) AS menciones_prensa
FROM (SELECT {_normalize_club_name("team")} AS club, count(*) AS total_eventos FROM events GROUP BY club) clubs
LEFT JOIN at_home USING (club) WHERE club <> ''"""

MATCH_SOURCE_RECONCILIATION = f"""WITH {DETAILS_CTE}, {RESULTS_CTE}, candidates AS (
    SELECT match_id, count(DISTINCT results.id) AS n, min(results.id) AS id
    FROM results
    JOIN teams home ON home.team_api_id = home_team_api_id
    JOIN teams away ON away.team_api_id = away_team_api_id
    JOIN details ON match_date = date::VARCHAR AND {_normalize_club_name("home_team")} = {_normalize_club_name("home.team_long_name")}
                AND {_normalize_club_name("away_team")} = {_normalize_club_name("away.team_long_name")}
    GROUP BY match_id
)
SELECT match_id, coalesce(n, 0) AS n_candidates, id AS league_match_id,
       CASE WHEN id IS NULL THEN 'unmatched' WHEN home_score + away_score IS NULL THEN 'no_score'
            WHEN home_score = home_team_goal AND away_score = away_team_goal THEN 'agree' ELSE 'differ' END AS status
FROM details LEFT JOIN candidates USING (match_id) LEFT JOIN results USING (id)"""

POST_MATCH_PRESS = f"""WITH {DETAILS_CTE}, {ARTICLES_CTE}, timely AS (
    SELECT match_id, match_day, contains(text, nullif({_normalize_club_name("home_team")}, '')) AS names_home,
           contains(text, nullif({_normalize_club_name("away_team")}, '')) AS names_away
    FROM (SELECT *, {parse_date("match_date")} AS match_day FROM details)
    LEFT JOIN articles ON day BETWEEN match_day AND match_day + 2
    WHERE match_day IS NOT NULL
)
SELECT match_id, match_day, count(*) FILTER (names_home OR names_away) AS n_either,
       count(*) FILTER (names_home AND names_away) AS n_both
FROM timely GROUP BY match_id, match_day"""
