"""Definitions of all lake tables. Table and column names are in Spanish because the dashboard depends on them."""

from matchlake.storage.lake import Table

# Number of consecutive match ids per bucket.
MATCH_BUCKET_SPAN = 16

# Bronze: raw source data.
BRONZE_RESULTS = Table("bronze", "partidos")
BRONZE_TEAMS = Table("bronze", "teams")
BRONZE_LEAGUES = Table("bronze", "leagues")
BRONZE_COUNTRIES = Table("bronze", "countries")
BRONZE_MATCH_DETAILS = Table("bronze", "matches")
BRONZE_EVENTS = Table("bronze", "events")
BRONZE_NEWS = Table("bronze", "noticias")
DELIVERED_PRESS_FILES = Table("bronze", "noticias_entregas")

# Silver: cleaned and flattened.
SILVER_RESULTS = Table("silver", "partidos", partition_by=("year", "month"))
SILVER_MATCH_DETAILS = Table("silver", "matches")
SILVER_EVENTS = Table("silver", "events")
SILVER_NEWS = Table("silver", "noticias")
# Layout of the silver events in an updatable lake: deduplicated by id and bucketed by match.
UPDATABLE_EVENTS = Table(
    "silver",
    "events",
    bucket_by=("match_id",),
    span=MATCH_BUCKET_SPAN,
    unstored=("match_id",),
)
RESULT_HISTORY = Table("silver", "partidos_historial")

# Gold: aggregated and enriched with names, ready for analysis.
LEAGUE_STATS = Table(
    "gold", "stats_liga", order_by=("season", "liga", "league_id", "country_id")
)
TEAM_STATS = Table(
    "gold",
    "stats_equipos",
    largest_first="total_goles_marcados",
    order_by=("home_team_api_id",),
)
EVENT_TYPE_STATS = Table(
    "gold",
    "eventos_tipos",
    largest_first="total_eventos",
    order_by=("team", "event_type"),
)
PLAYER_STATS = Table(
    "gold", "jugadores", largest_first="total_acciones", order_by=("player", "team")
)
PLAYER_PRESS = Table("gold", "cruce_jugadores_prensa")
PLAYER_EVENT_STATS = Table(
    "gold",
    "jugadores_eventos",
    largest_first="total_eventos",
    order_by=("player", "team", "event_type"),
)
GOLD_NEWS = Table("gold", "noticias")
KEYWORDS = Table(
    "gold", "palabras_clave", largest_first="frecuencia", order_by=("palabra",)
)
TEAM_CLUSTERS = Table("gold", "clusters_equipos")
PLAYER_CLUSTERS = Table("gold", "clusters_jugadores")
ZONE_THREAT = Table("gold", "amenaza_zonas")

# Dashboard: one table per chart.
GOAL_TREND = Table("dashboard", "evolucion_goles")
COUNTRY_SHARES = Table("dashboard", "paises")
TEAM_RANKING = Table("dashboard", "ranking_equipos")
CLUSTER_SHARES = Table("dashboard", "niveles")
TACTICAL_MIX = Table("dashboard", "perfil_tactico")
PLAYER_RANKING = Table("dashboard", "ranking_jugadores")
WORD_CLOUD = Table("dashboard", "nube_palabras")

# Fitted models.
TEAM_SEGMENTATION = Table("models", "equipos")
PLAYER_SEGMENTATION = Table("models", "jugadores")
TEAM_SEASON_MODEL = Table("models", "equipos_temporada")

# Quarantine: rejected input, with the rejection reason.
BAD_MATCH_FILES = Table("quarantine", "match_files")
BAD_EVENT_FILES = Table("quarantine", "event_files")
INVALID_DATE_RESULTS = Table("quarantine", "partidos")
REJECTED_EVENT_DELIVERIES = Table(
    "quarantine", "event_deliveries", bucket_by=("file_name",)
)
REJECTED_MATCH_DELIVERIES = Table(
    "quarantine", "match_deliveries", bucket_by=("file_name",)
)
INVALID_DATE_UPDATES = Table(
    "quarantine", "partidos_cambios", bucket_by=("update_id",), span=1024
)
EVENTS_WITHOUT_ID = Table("quarantine", "events")

# Recovered: intact records from quarantined JSON files, and each file's recovery outcome.
RECOVERED_EVENTS = Table("recovered", "events")
RECOVERED_MATCHES = Table("recovered", "matches")
RECOVERY_REPORT = Table("recovered", "files")

# Live: updated incrementally by merges and streams instead of being rebuilt.
LIVE_EVENTS = Table("live", "events", bucket_by=("match_id",), span=MATCH_BUCKET_SPAN)
LIVE_LEAGUE_STATS = Table("live", "stats_liga", bucket_by=("season",))
LIVE_TEAM_TOTALS = Table("live", "totales_equipos", bucket_by=("home_team_api_id",))
LIVE_PLAYER_STATS = Table("live", "jugadores", bucket_by=("team",))
LIVE_MOMENTUM = Table(
    "live", "momentum", bucket_by=("match_id",), span=MATCH_BUCKET_SPAN
)
LIVE_MENTIONS = Table("live", "menciones_diarias", bucket_by=("day",))
LIVE_KEYWORDS = Table("live", "palabras_clave", bucket_by=("palabra",))
# Nested in the silver articles directory, so overwriting the articles also resets their keyword counts.
SILVER_NEWS_KEYWORDS = Table(
    "silver", "noticias/_counts/palabras_clave", bucket_by=("palabra",)
)

# Sinks that streaming jobs append to.
STREAMED_EVENTS = Table("silver", "events_stream", partition_by=("batch",))
STREAMED_NEWS = Table("silver", "noticias_stream")
STREAMED_BAD_FILES = Table("quarantine", "event_files_stream", partition_by=("batch",))
STREAMED_KEYWORDS = Table("live", "palabras_clave_stream", bucket_by=("palabra",))
