"""Streaming jobs. Each starts or resumes a query and returns it.

No job uses a watermark: the feed sends corrections days later and the match clock is not an event timestamp, so
late rows must still be counted. See ``sinks`` for the ``every`` trigger interval and checkpointing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake import schemas
from matchlake.analytics.play import SHOT
from matchlake.analytics.press import daily_mentions
from matchlake.operators.relational import drop_null_rows
from matchlake.plans import gold, incremental, press_tables, silver, tables
from matchlake.plans.topics import get_topics
from matchlake.sources.export import stream_parquet
from matchlake.sources.files import (
    FILES_PER_BATCH,
    list_empty_files,
    stream_files,
    with_match_id,
)
from matchlake.sources.json_files import (
    select_bad_files,
    explode_json_records,
    parse_json_files,
)
from matchlake.storage.lake import Lake
from matchlake.storage.scratch import cached
from matchlake.streaming import sinks

WINDOW_MINUTES = 5
# Zero-byte files never appear in a micro-batch, so they are quarantined under a sentinel batch id.
_NO_BATCH = -1


def ingest_event_files(
    lake: Lake,
    files: DataFrame,
    *,
    every: str | None = None,
    after_batch: Callable[[], None] = lambda: None
) -> StreamingQuery:
    """Append the flattened events from a stream of ``(file_name, match_id, body)`` to silver exactly once.

    Invalid files are quarantined.
    """

    def extract_events(parsed: DataFrame) -> DataFrame:
        return silver.clean_events(
            explode_json_records(parsed, "file_name", "match_id"),
            "file_name",
            "match_id",
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sinks.replace_batch(
                lake, tables.STREAMED_EVENTS, batch_id, extract_events(batch_df)
            )
            sinks.replace_batch(
                lake, tables.STREAMED_BAD_FILES, batch_id, select_bad_files(batch_df)
            )
        after_batch()

    parsed = parse_json_files(files, schemas.RAW_EVENT)
    sinks.create_batched_table(lake, tables.STREAMED_EVENTS, extract_events(parsed))
    sinks.create_batched_table(
        lake, tables.STREAMED_BAD_FILES, select_bad_files(parsed)
    )
    without_valid_bodies = parsed.withColumn(
        "body", F.when(F.col("records").isNull(), F.col("body"))
    )
    return sinks.start_foreach_batch_sink(
        lake, tables.STREAMED_EVENTS, without_valid_bodies, write_batch, every
    )


def ingest_event_folder(
    lake: Lake,
    folder: str,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Run ``ingest_event_files`` on a folder of JSON files whose names start with the match id."""

    def quarantine_empty_files() -> None:
        empty_files = select_bad_files(
            parse_json_files(list_empty_files(lake.spark, folder))
        )
        sinks.replace_batch(lake, tables.STREAMED_BAD_FILES, _NO_BATCH, empty_files)

    files = with_match_id(stream_files(lake.spark, folder, files_per_batch))
    return ingest_event_files(
        lake, files, every=every, after_batch=quarantine_empty_files
    )


def summarize_ingested_files(lake: Lake) -> DataFrame:
    """Return the event count and index range for each file loaded by ``ingest_event_files``."""
    return (
        lake.read(tables.STREAMED_EVENTS)
        .groupBy("file_name", "match_id")
        .agg(
            F.count("*").alias("n_events"),
            F.min("index").alias("first_index"),
            F.max("index").alias("last_index"),
        )
    )


def start_player_stats_stream(
    lake: Lake, raw_events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each player's action count and mean duration, deduplicating by event id."""
    actions = drop_null_rows(silver.filter_typed_events(raw_events), "player").select(
        "id", "player", "team", "duration"
    )
    stats = gold.player_stats(sinks.deduplicate_by_id(actions))
    return sinks.start_upsert_sink(
        lake, tables.LIVE_PLAYER_STATS, ["player", "team"], stats, every
    )


def start_match_momentum_stream(
    lake: Lake, raw_events: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain each team's counts of events, shots and actions under pressure per five-minute match clock window."""
    key = ["match_id", "period", "window_minute", "team"]
    windowed_events = drop_null_rows(
        silver.filter_typed_events(raw_events), "team", "period", "minute"
    ).select(
        "id",
        "match_id",
        "period",
        (F.col("minute") - F.pmod("minute", F.lit(WINDOW_MINUTES))).alias(
            "window_minute"
        ),
        "team",
        (F.col("event_type") == SHOT).alias("is_shot"),
        "under_pressure",
    )
    window_counts = (
        sinks.deduplicate_by_id(windowed_events)
        .groupBy(*key)
        .agg(
            F.count("*").alias("total_eventos"),
            F.count_if("is_shot").alias("n_shots"),
            F.count_if("under_pressure").alias("n_pressed"),
        )
    )
    return sinks.start_upsert_sink(
        lake, tables.LIVE_MOMENTUM, key, window_counts, every
    )


def start_daily_mentions_stream(
    lake: Lake, raw_articles: DataFrame, names: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Maintain daily on-topic article counts per tracked name. Late articles count toward their original date."""
    mentions = daily_mentions(
        silver.filter_on_topic_articles(raw_articles, get_topics(lake)), names
    )
    return sinks.start_upsert_sink(
        lake, tables.LIVE_MENTIONS, ["day", "jugador"], mentions, every
    )


def ingest_articles(
    lake: Lake, raw_articles: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Clean a stream of raw articles and append the on-topic ones to silver exactly once."""
    return sinks.start_append_sink(
        lake,
        tables.STREAMED_NEWS,
        silver.clean_news(raw_articles, get_topics(lake)),
        every,
    )


def start_keyword_counts_stream(
    lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Maintain keyword counts over the articles committed by ``ingest_articles``."""
    articles = stream_parquet(
        lake.spark, lake.path(tables.STREAMED_NEWS), lake.schema(tables.STREAMED_NEWS)
    )
    counts = (
        gold.extract_keywords(articles)
        .groupBy("palabra")
        .agg(F.count("*").alias("frecuencia"))
    )
    return sinks.start_upsert_sink(
        lake, tables.STREAMED_KEYWORDS, ["palabra"], counts, every
    )


def start_press_files_stream(
    lake: Lake, files: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of CSV files, as ``(file_name, body)``, into the lake's main silver and gold press tables.

    Each micro-batch uses the lake's topic list as of the time it is processed.
    """

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        press_tables.add_press_files(lake, batch_df)

    return sinks.start_foreach_batch_sink(
        lake, tables.DELIVERED_PRESS_FILES, files, ingest_batch, every
    )


def start_team_totals_stream(
    lake: Lake, snapshot: DataFrame, updates: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Initialize each team's home totals from the raw results in ``snapshot`` and update them from a change log.

    A correction first retracts the match's previous contribution. The merge tracks the latest update per match, so
    replayed batches and stale updates are no-ops.
    """
    if not lake.has(tables.LIVE_TEAM_TOTALS):
        incremental.init_team_totals(lake, snapshot)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incremental.merge_team_totals(lake, snapshot, batch_df)

    return sinks.start_foreach_batch_sink(
        lake, tables.LIVE_TEAM_TOTALS, updates, merge_batch, every
    )
