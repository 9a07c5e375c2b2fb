"""SQL definitions of the news article reports."""

from matchlake.queries.inputs_sql import (
    ARTICLES_CTE,
    KEYWORDS_CTE,
    TOPIC_LIST,
    parse_date,
    explode_keywords,
    lowercase,
    collapse_whitespace,
)
from matchlake.queries.layers_sql import TERM_MENTIONS

NAME_CO_MENTIONS = f"""WITH {ARTICLES_CTE}, mentions AS ({TERM_MENTIONS})
SELECT a.jugador AS name_a, b.jugador AS name_b, count(*) AS n_both, a.menciones_prensa AS n_a,
       b.menciones_prensa AS n_b,
       count(*) / (n_a + n_b - count(*)) AS jaccard
FROM articles
JOIN mentions a ON contains(text, {lowercase("a.jugador")})
JOIN mentions b ON contains(text, {lowercase("b.jugador")}) AND a.jugador < b.jugador
GROUP BY name_a, name_b, n_a, n_b"""

TOPIC_COVERAGE = f"""WITH offered AS (
    SELECT source, strftime({parse_date("publish_time")}, '%Y-%m') AS month, {collapse_whitespace(lowercase("content"))} AS text,
           unnest({TOPIC_LIST}) AS topic
    FROM news_articles WHERE title IS NOT NULL AND content IS NOT NULL
)
SELECT source, month, topic, count(*) FILTER (contains(text, topic)) AS n_articles, n_articles / count(*) AS share
FROM offered GROUP BY source, month, topic HAVING n_articles > 0"""

MONTHLY_TOP_KEYWORDS = f"""WITH {KEYWORDS_CTE}, counts AS (
    SELECT date_trunc('month', day) AS start, palabra, count(*) AS frecuencia
    FROM keywords WHERE day IS NOT NULL GROUP BY ALL
)
SELECT strftime(this.start, '%Y-%m') AS month, this.palabra,
       (row_number() OVER (PARTITION BY this.start ORDER BY this.frecuencia DESC, this.palabra))::INT AS place,
       this.frecuencia, coalesce(before.frecuencia, 0) AS previous
FROM counts this LEFT JOIN counts before
    ON before.palabra = this.palabra AND before.start = this.start - INTERVAL 1 MONTH
QUALIFY place <= 10"""

SOURCE_DISTINCTIVE_KEYWORDS = f"""WITH {ARTICLES_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS article FROM articles),
words AS ({explode_keywords("numbered")}),
rarity AS (
    SELECT palabra, ln((SELECT count(*) FROM articles) / count(DISTINCT article)) AS idf FROM words GROUP BY palabra
)
SELECT source, palabra, count(*) AS frecuencia, round(count(*) * any_value(idf), 6) AS score
FROM words JOIN rarity USING (palabra) GROUP BY source, palabra
QUALIFY row_number() OVER (PARTITION BY source ORDER BY score DESC, palabra) <= 20"""
