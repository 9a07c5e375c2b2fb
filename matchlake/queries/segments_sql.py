"""SQL definition of the position silhouette score, computed from pairwise distances between players.

This is the only segmentation metric that requires no model fitting.
"""

from matchlake.queries.inputs_sql import EVENTS_CTE
from matchlake.queries.layers_sql import PLAYER_POINTS


def z_score(feature: str) -> str:
    return f"coalesce(({feature} - avg({feature}) OVER ()) / nullif(stddev_samp({feature}) OVER (), 0), 0)"


POSITION_SILHOUETTE = f"""WITH {EVENTS_CTE}, usual AS (
    SELECT DISTINCT ON (player, team) player, team, position
    FROM events WHERE position IS NOT NULL
    GROUP BY player, team, position ORDER BY player, team, count(*) DESC, position
), points AS MATERIALIZED (
    SELECT row_number() OVER () AS point, position, {z_score("total_acciones")} AS x,
           {z_score("duracion_media_accion")} AS y
    FROM ({PLAYER_POINTS}) stats JOIN usual
        ON usual.player = stats.player AND usual.team IS NOT DISTINCT FROM stats.team
), gaps AS (
    SELECT p.point, p.position, p.position = q.position AS is_own,
           avg((p.x - q.x) ** 2 + (p.y - q.y) ** 2) FILTER (p.point <> q.point) AS gap
    FROM points p, points q GROUP BY p.point, p.position, q.position
), scores AS (
    SELECT position, min(gap) FILTER (is_own) AS a, min(gap) FILTER (NOT is_own) AS b FROM gaps GROUP BY point, position
)
SELECT position, count(*) AS n_players,
       avg(CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END) AS silhouette
FROM scores GROUP BY position"""
