"""Check that each stream matches the batch result when a failure after a write forces a micro-batch replay."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchlake import cli
from matchlake.defaults import TOPICS
from matchlake.plans import press_tables, tables
from matchlake.queries import audits_sql, incremental_sql, streams_sql
from matchlake.sources.export import TABLES, read_table, stream_parquet, table_path
from matchlake.storage.merge import Merger
from matchlake.streaming import jobs, sinks
from tests.odd_export import WATCHED_NAMES
from tests.raw_sources import read_file_bodies, write_files
from tests.support import assert_same_rows, run_sql, inject_failure, to_sorted_tuples


def split_randomly(items):
    """Split items into two random halves so that some duplicates and older versions arrive after the failure."""
    shuffled = random.Random(1).sample(list(items), len(items))
    return shuffled[::2], shuffled[1::2]


def run_with_restart(write_input, batches, run_stream, injected_failure):
    write_input(batches[0])
    with injected_failure, pytest.raises(StreamingQueryException, match="Stop"):
        run_stream()
    write_input(batches[1])
    run_stream()


@pytest.fixture
def follow(spark, odd, tmp_path):
    """Return a function that streams an exported table through a job, with one injected failure and a restart."""

    def run(table_name, start_job):
        source_table = pq.read_table(table_path(odd, table_name))
        input_dir = write_files(tmp_path / "inbox", {})
        run_with_restart(
            lambda indices: pq.write_table(
                source_table.take(indices), f"{input_dir}/{indices[0]}.parquet"
            ),
            split_randomly(range(len(source_table))),
            lambda: start_job(
                stream_parquet(spark, input_dir, TABLES[table_name])
            ).awaitTermination(),
            inject_failure(Merger, "upsert", after=True),
        )

    return run


def test_player_stats_stream_matches_batch(lake, odd, follow):
    follow(
        "match_events",
        lambda events_df: jobs.start_player_stats_stream(lake, events_df),
    )
    assert_same_rows(
        lake.read(tables.LIVE_PLAYER_STATS),
        run_sql(odd, streams_sql.DEDUPED_PLAYER_STATS),
    )


def test_match_momentum_stream_matches_batch(lake, odd, follow):
    follow(
        "match_events",
        lambda events_df: jobs.start_match_momentum_stream(lake, events_df),
    )
    assert_same_rows(
        lake.read(tables.LIVE_MOMENTUM), run_sql(odd, streams_sql.MATCH_MOMENTUM)
    )


def test_daily_mentions_stream_matches_batch(spark, lake, odd, follow):
    names_df = read_table(spark, odd, "watch_names")
    follow(
        "news_articles",
        lambda articles_df: jobs.start_daily_mentions_stream(
            lake, articles_df, names_df
        ),
    )
    assert_same_rows(
        lake.read(tables.LIVE_MENTIONS), run_sql(odd, streams_sql.DAILY_MENTIONS)
    )


def test_team_totals_stream_matches_batch(spark, lake, odd, follow):
    initial_df = read_table(spark, odd, "league_matches")
    follow(
        "match_updates",
        lambda updates_df: jobs.start_team_totals_stream(lake, initial_df, updates_df),
    )
    assert_same_rows(
        lake.read(tables.LIVE_TEAM_TOTALS),
        run_sql(odd, streams_sql.UPDATED_TEAM_TOTALS),
    )


def test_event_file_stream_matches_batch(lake, odd, tmp_path):
    input_dir = tmp_path / "inbox"
    run_with_restart(
        lambda batch: write_files(input_dir, dict(batch)),
        split_randomly(read_file_bodies(odd, "event_files").items()),
        lambda: jobs.ingest_event_folder(
            lake, str(input_dir), files_per_batch=10
        ).awaitTermination(),
        inject_failure(sinks, "replace_batch", after=True),
    )
    expected = run_sql(odd, streams_sql.EVENTS_PER_FILE).drop("file_name")
    assert_same_rows(jobs.summarize_ingested_files(lake).drop("file_name"), expected)
    bad_files_sql = f"""
        SELECT status FROM ({audits_sql.JSON_FILE_AUDIT})
        WHERE folder = 'events' AND status IN ('blank', 'malformed')"""
    assert_same_rows(
        lake.read(tables.STREAMED_BAD_FILES).select("status"),
        run_sql(odd, bad_files_sql),
    )


def test_news_file_stream_matches_batch(lake, odd, tmp_path):
    input_dir = tmp_path / "inbox"
    run_with_restart(
        lambda batch: write_files(input_dir, dict(batch)),
        split_randomly(read_file_bodies(odd, "news_files").items()),
        lambda: cli.main(["stream", "--lake", lake.root, "news-files", str(input_dir)]),
        inject_failure(Merger, "upsert", after=True),
    )
    assert_same_rows(
        lake.read(tables.STREAMED_KEYWORDS),
        run_sql(odd, streams_sql.INGESTED_KEYWORD_FREQUENCIES),
    )


def test_running_stream_quarantines_empty_file(lake, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"1.json": "[]"})
    query = jobs.ingest_event_folder(lake, input_dir, every="0 seconds")
    try:
        query.processAllAvailable()
        write_files(tmp_path / "inbox", {"2.json": ""})
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        lake.read(tables.STREAMED_BAD_FILES).select("file_name", "status"),
        [("2.json", "blank")],
    )


def test_press_stream_uses_stored_topics_and_retains_articles_after_topic_switch(
    spark, lake, odd, tmp_path
):
    lake.replace(tables.BRONZE_NEWS, read_table(spark, odd, "news_articles"))
    cli.main(["topics", "--lake", lake.root, *WATCHED_NAMES])
    run_with_restart(
        lambda batch: write_files(tmp_path / "inbox", dict(batch)),
        split_randomly(read_file_bodies(odd, "news_files").items()),
        lambda: cli.main(
            ["stream", "--lake", lake.root, "press", str(tmp_path / "inbox")]
        ),
        inject_failure(Merger, "upsert", after=True),
    )
    expected = run_sql(odd, incremental_sql.WATCHED_NAME_KEYWORDS).drop("previous")
    assert_same_rows(lake.read(tables.KEYWORDS), expected)
    assert_same_rows(
        lake.read(tables.GOLD_NEWS),
        to_sorted_tuples(lake.read(tables.SILVER_NEWS).drop("link")),
    )
    press_tables.switch_topics(lake, TOPICS)
    assert_same_rows(
        lake.read(tables.KEYWORDS),
        run_sql(odd, incremental_sql.UPDATED_KEYWORD_COUNTS).drop("added"),
    )
