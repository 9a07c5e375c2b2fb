"""Shared cleaning CTEs and reusable expressions for the DuckDB SQL queries."""

from matchlake.defaults import STOP_WORDS, TOPICS

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
TOPIC_LIST = repr(list(TOPICS))
STOP_WORD_LIST = repr(list(STOP_WORDS))


def parse_date(expr: str) -> str:
    is_iso = rf"regexp_matches({expr}, '^\d{{4}}-\d{{2}}-\d{{2}}') AND NOT starts_with({expr}, '0000')"
    return f"CASE WHEN {is_iso} THEN try_cast({expr}[:10] AS DATE) END"


def lowercase(expr: str) -> str:
    """Build a lowercase expression that maps dotted capital I to two code points per Unicode (DuckDB uses one)."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def collapse_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def mentions_topic(expr: str) -> str:
    return (
        f"regexp_matches({collapse_whitespace(lowercase(expr))}, '{'|'.join(TOPICS)}')"
    )


def match_outcome(home: str, away: str) -> str:
    return f"CASE WHEN {home} > {away} THEN 'local' WHEN {home} < {away} THEN 'visitante' ELSE 'empate' END"


def rounded_mean(value: str) -> str:
    """Build an expression for the mean, rounded half away from zero to two decimals.

    Inputs are rounded to six decimals and scaled so that the mean can use integer arithmetic.
    """
    total = f"sum(CAST(round({value} * 1e6) AS HUGEINT))"
    count = f"nullif(count({value}), 0)"
    return f"sign({total}) * ((abs({total}) * 2 + {count} * 10000) // ({count} * 20000)) / 100"


def transform_results(source: str) -> str:
    return f"""
        SELECT id, country_id, league_id, season, stage, day AS date, match_api_id, home_team_api_id,
               away_team_api_id, home_team_goal, away_team_goal, home_team_goal + away_team_goal AS total_goals,
               {match_outcome("home_team_goal", "away_team_goal")} AS resultado,
               year(day)::INT AS year, month(day)::INT AS month
        FROM (SELECT *, {parse_date("date")} AS day FROM {source})"""


def select_valid_results(source: str) -> str:
    return f"SELECT * FROM ({transform_results(source)}) WHERE total_goals IS NOT NULL AND date IS NOT NULL"


def flatten_events(source: str) -> str:
    return f"""
        SELECT * EXCLUDE (type) REPLACE (
                   team.name AS team, player.name AS player, position.name AS position,
                   possession_team.name AS possession_team, play_pattern.name AS play_pattern
               ), type.name AS event_type
        FROM {source} WHERE type.name IS NOT NULL"""


def filter_articles(source: str) -> str:
    return f"""
        SELECT *, {collapse_whitespace(lowercase("content"))} AS text, {parse_date("publish_time")} AS day
        FROM {source} WHERE title IS NOT NULL AND {mentions_topic("content")}"""


def explode_keywords(articles: str) -> str:
    """Build a query that explodes articles into one row per keyword occurrence, in column ``palabra``."""
    return f"""
        SELECT * FROM (
            SELECT * EXCLUDE (text, content),
                   unnest(string_split(regexp_replace(text, '[^a-z ]', '', 'g'), ' ')) AS palabra
            FROM {articles}
        ) WHERE length(palabra) >= 4 AND NOT list_contains({STOP_WORD_LIST}, palabra)"""


def explode_json_records(files: str) -> str:
    """Build a query that explodes valid JSON files into one row per ``record``, with its 1-based index ``nth``."""
    return f"""
        SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS nth
        FROM ({validate_json_files(files)}) WHERE is_good"""


def validate_json_files(files: str) -> str:
    return f"""
        SELECT *, coalesce(list_bool_and(list_append([json_type(r) = 'OBJECT' FOR r IN records], true))
                           AND records IS NOT NULL, false) AS is_good
        FROM (
            SELECT *, CASE WHEN json_valid(body) THEN
                CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
            END AS records
            FROM {files}
        )"""


def parse_csv_articles(files: str) -> str:
    """Build a query that parses CSV file contents into rows with the ``news_articles`` schema."""
    fields = ", ".join(
        f"fields[{index}] AS {name}"
        for index, name in enumerate(
            ("link", "title", "content", "author", "source", "publish_time"), start=1
        )
    )
    return rf"""
        SELECT {fields} FROM (
            SELECT [
                nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
            ] AS fields
            FROM (SELECT unnest(regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line FROM {files})
        )"""


RESULTS_CTE = f"results AS ({select_valid_results('league_matches')})"
EVENTS_CTE = f"events AS ({flatten_events('match_events')})"
DEDUPED_EVENTS_CTE = (
    f"events AS (SELECT DISTINCT ON (id) * FROM ({flatten_events('match_events')}))"
)
ARTICLES_CTE = f"articles AS ({filter_articles('news_articles')})"
KEYWORDS_CTE = f"{ARTICLES_CTE}, keywords AS ({explode_keywords('articles')})"
DETAILS_CTE = """details AS (
    SELECT DISTINCT ON (match_id) match_id, match_date, home_score, away_score,
           home_team.home_team_name AS home_team, away_team.away_team_name AS away_team,
           competition.competition_name AS competition, season.season_name AS season
    FROM match_details ORDER BY match_id, last_updated DESC
)"""
SIDES_CTE = f"""{RESULTS_CTE}, sides AS (
    SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS points
    FROM (
        SELECT id, league_id, season, date, home_team_api_id AS team_api_id, away_team_api_id AS opponent,
               home_team_goal AS scored, away_team_goal AS conceded FROM results
        UNION ALL
        SELECT id, league_id, season, date, away_team_api_id, home_team_api_id, away_team_goal, home_team_goal
        FROM results
    ) WHERE team_api_id <> opponent
)"""
