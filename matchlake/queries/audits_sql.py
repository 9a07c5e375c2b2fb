"""Reference SQL for the raw data quality audits."""

from matchlake.queries.inputs_sql import (
    RESULTS_CTE,
    WHITESPACE_PATTERN,
    validate_json_files,
    parse_date,
    explode_json_records,
    mentions_topic,
)

JSON_FILE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{folder}' AS folder, file_name,
               CASE WHEN is_good AND len(records) > 0 THEN 'ok' WHEN is_good THEN 'empty'
                    WHEN regexp_full_match(body, '{WHITESPACE_PATTERN}*') THEN 'blank' ELSE 'malformed' END AS status,
               CASE WHEN is_good THEN len(records) ELSE 0 END AS n_records, strlen(body) AS n_bytes
        FROM ({validate_json_files(table_name)})"""
    for folder, table_name in (("events", "event_files"), ("matches", "match_files"))
)

EVENT_FIELD_CENSUS = f"""WITH RECURSIVE members AS (
    SELECT file_name, nth, NULL::VARCHAR AS path, record AS value FROM ({explode_json_records("event_files")})
    UNION ALL
    SELECT file_name, nth, concat_ws('.', members.path, member.key), member.value
    FROM members, json_each(members.value) member WHERE json_type(members.value) = 'OBJECT'
)
SELECT path,
       CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                             WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS json_type,
       count(DISTINCT (file_name, nth)) AS n_events, count(DISTINCT file_name) AS n_files
FROM members WHERE path IS NOT NULL AND json_type(value) <> 'NULL' GROUP BY ALL"""

SILVER_DROP_AUDIT = f"""
SELECT table_name, reason, count(*) AS n_rows FROM (
    SELECT 'partidos' AS table_name,
           CASE WHEN home_team_goal IS NULL OR away_team_goal IS NULL THEN 'no_score' WHEN date IS NULL THEN 'no_date'
                WHEN {parse_date("date")} IS NULL THEN 'bad_date' ELSE 'kept' END AS reason
    FROM league_matches
    UNION ALL SELECT 'events', CASE WHEN type.name IS NULL THEN 'no_type' ELSE 'kept' END FROM match_events
    UNION ALL SELECT 'noticias', CASE WHEN content IS NULL THEN 'no_content' WHEN title IS NULL THEN 'no_title'
                                      WHEN NOT {mentions_topic("content")} THEN 'off_topic' ELSE 'kept' END
    FROM news_articles
) GROUP BY table_name, reason"""

LOOKUP_KEY_AUDIT = f"""WITH {RESULTS_CTE}, used AS (
    SELECT 'league' AS lookup, league_id AS key_value, count(*) AS n_matches,
           (SELECT count(*) FROM leagues WHERE leagues.id = results.league_id) AS n_lookup_rows
    FROM results GROUP BY league_id
    UNION ALL
    SELECT 'country', country_id, count(*), (SELECT count(*) FROM countries WHERE countries.id = country_id)
    FROM results GROUP BY country_id
    UNION ALL
    SELECT 'team', home_team_api_id, count(*), (SELECT count(*) FROM teams WHERE team_api_id = home_team_api_id)
    FROM results GROUP BY home_team_api_id
)
SELECT lookup, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' WHEN n_lookup_rows = 0 THEN 'missing' ELSE 'repeated' END AS problem,
       n_matches, n_lookup_rows
FROM used WHERE n_lookup_rows <> 1"""

DUPLICATE_RESULT_AUDIT = f"""WITH {RESULTS_CTE}
SELECT date AS match_day, home_team_api_id, away_team_api_id, count(*) AS n_entries, min(id) AS first_id,
       max(id) AS last_id, count(DISTINCT (home_team_goal, away_team_goal)) = 1 AS scores_agree
FROM results WHERE home_team_api_id IS NOT NULL AND away_team_api_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

EVENT_SEQUENCE_AUDIT = """
SELECT match_id, count(DISTINCT id) AS n_events, count(*) - n_events AS n_redelivered,
       count(DISTINCT id) FILTER (index IS NULL) AS n_unnumbered,
       n_events - n_unnumbered - count(DISTINCT index) AS n_clashing,
       coalesce(max(index) - min(index) + 1 - count(DISTINCT index), 0) AS n_missing
FROM match_events GROUP BY match_id"""
