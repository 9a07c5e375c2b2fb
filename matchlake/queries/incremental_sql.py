"""Reference SQL for the incremental queries: merged tables must equal a full rebuild from the latest records."""

from matchlake.queries.inputs_sql import (
    DEDUPED_EVENTS_CTE,
    parse_csv_articles,
    explode_json_records,
    filter_articles,
    explode_keywords,
    lowercase,
    collapse_whitespace,
    select_valid_results,
)
from matchlake.queries.layers_sql import KEYWORD_FREQUENCIES, LEAGUE_SEASON_STATS_SELECT
from matchlake.schemas import MATCH

UPDATED_RESULTS_CTE = f"""newest AS (
    SELECT DISTINCT ON (id) * FROM (SELECT * FROM match_updates UNION ALL BY NAME SELECT * FROM league_matches)
    ORDER BY id, update_id DESC NULLS LAST
), results AS ({select_valid_results("newest")})"""

UPDATED_MATCHES = f"WITH {UPDATED_RESULTS_CTE} SELECT * FROM results"

UPDATED_LEAGUE_STATS = f"WITH {UPDATED_RESULTS_CTE} {LEAGUE_SEASON_STATS_SELECT}"

UPDATED_EVENTS = f"""WITH {DEDUPED_EVENTS_CTE}, delivered AS (
    SELECT DISTINCT ON (id) record ->> 'id' AS id, match_id, (record ->> 'index')::BIGINT AS index,
           record ->> '$.type.name' AS event_type, record ->> '$.team.name' AS team,
           record ->> '$.player.name' AS player,
           (record ->> 'duration')::DOUBLE AS duration, (record ->> 'under_pressure')::BOOLEAN AS under_pressure,
           file_name
    FROM ({explode_json_records("event_files")}) WHERE id IS NOT NULL
    ORDER BY id, delivered_at DESC, file_name DESC, nth DESC
)
SELECT * FROM delivered WHERE event_type IS NOT NULL
UNION ALL
SELECT id, match_id, index, event_type, team, player, duration, under_pressure, NULL
FROM events ANTI JOIN delivered USING (id)"""

UPDATED_KEYWORD_COUNTS = f"""WITH everything AS (
    SELECT *, false AS is_new FROM news_articles UNION ALL SELECT *, true FROM ({parse_csv_articles("news_files")})
), articles AS ({filter_articles("everything")})
SELECT palabra, count(*) AS frecuencia, count(*) FILTER (is_new) AS added
FROM ({explode_keywords("articles")}) GROUP BY palabra"""

WATCHED_NAME_KEYWORDS = f"""WITH texts AS (
    SELECT content, trim({collapse_whitespace(lowercase("content"))}, ' ') AS text
    FROM (SELECT * FROM news_articles UNION ALL {parse_csv_articles("news_files")}) WHERE title IS NOT NULL
), kept AS (
    SELECT * FROM texts SEMI JOIN watch_names ON name <> '' AND contains(text, {lowercase("name")})
)
SELECT palabra, count(*) AS frecuencia, coalesce(any_value(earlier.frecuencia), 0) AS previous
FROM ({explode_keywords("kept")}) LEFT JOIN ({KEYWORD_FREQUENCIES}) earlier USING (palabra) GROUP BY palabra"""

_CHANGED_COLUMNS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER own, '{name}', NULL)"
    for name in sorted(MATCH.names)
)

RESULT_VERSIONS = f"""WITH states AS (
    SELECT DISTINCT * FROM match_updates UNION ALL BY NAME SELECT * FROM league_matches
), changes AS (
    SELECT *, [name FOR name IN [{_CHANGED_COLUMNS}] IF name IS NOT NULL] AS changed, row_number() OVER own = 1 AS is_first
    FROM states WINDOW own AS (PARTITION BY id ORDER BY update_id NULLS FIRST)
)
SELECT id, (row_number() OVER own)::INT AS version, update_id, changed_at AS valid_from,
       lead(changed_at) OVER own AS valid_to, lead(id) OVER own IS NULL AS is_current, date,
       home_team_api_id, away_team_api_id, home_team_goal, away_team_goal, if(is_first, [], changed) AS changed_columns
FROM changes WHERE is_first OR len(changed) > 0 WINDOW own AS (PARTITION BY id ORDER BY update_id NULLS FIRST)"""
