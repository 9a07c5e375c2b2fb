"""Tests that incremental merges match a full rebuild despite partial, out-of-order and replayed batches."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.analytics.history import build_result_history
from matchlake.operators import bloom, sieve
from matchlake.plans import gold, incremental, silver, tables
from matchlake.queries import incremental_sql
from matchlake.sources.export import read_table
from matchlake.storage.lake import Lake
from matchlake.storage.merge import Merger
from tests.support import (
    PAYLOAD_BYTES,
    Stop,
    assert_same_rows,
    list_data_files,
    incompressible_payload,
    run_sql,
    measure_shuffle_bytes,
    inject_failure,
    table,
    to_sorted_tuples,
)


def merge_out_of_order(merge_fn, changes_df, key):
    """Merge half the changes, failing between the data and receipt writes, then merge all and replay the half."""
    half_df = changes_df.filter(F.xxhash64(key) < 0)
    with inject_failure(Merger, "_put_in_place", 2), pytest.raises(Stop):
        merge_fn(half_df)
    merge_fn(changes_df)
    merge_fn(half_df)


def result(match_id, match_date, league=10, **overrides):
    return {
        "id": match_id,
        "league_id": league,
        "date": match_date,
        "home_team_goal": 1,
        "away_team_goal": 0,
    } | overrides


def test_merge_results_matches_full_rebuild(spark, lake, odd):
    lake.replace(
        tables.SILVER_RESULTS,
        silver.clean_results(read_table(spark, odd, "league_matches")),
    )
    updates_df = read_table(spark, odd, "match_updates")
    merge_out_of_order(
        lambda batch_df: incremental.merge_results(lake, batch_df),
        updates_df,
        "update_id",
    )
    assert_same_rows(
        lake.read(tables.SILVER_RESULTS), run_sql(odd, incremental_sql.UPDATED_MATCHES)
    )


def test_merge_league_stats_matches_full_rebuild(spark, lake, odd):
    original_df, updates_df, *lookups = (
        read_table(spark, odd, name)
        for name in ("league_matches", "match_updates", "leagues", "countries")
    )
    incremental.init_league_stats(lake, original_df, *lookups)
    merge_out_of_order(
        lambda batch_df: incremental.merge_league_stats(
            lake, original_df, batch_df, *lookups
        ),
        updates_df,
        "update_id",
    )
    stored_df = lake.read(tables.LIVE_LEAGUE_STATS).drop(*gold.GOAL_SUM_COLUMNS)
    assert_same_rows(stored_df, run_sql(odd, incremental_sql.UPDATED_LEAGUE_STATS))


def test_merge_events_matches_full_rebuild(spark, lake, odd):
    incremental.init_live_events(lake, read_table(spark, odd, "match_events"))
    files_df = read_table(spark, odd, "event_files")
    merge_out_of_order(
        lambda batch_df: incremental.merge_events(lake, batch_df), files_df, "file_name"
    )
    expected = run_sql(odd, incremental_sql.UPDATED_EVENTS)
    assert_same_rows(
        lake.read(tables.LIVE_EVENTS).select(expected.column_names), expected
    )
    rejected = to_sorted_tuples(
        lake.read(tables.REJECTED_EVENT_DELIVERIES).select(
            "reason", "file_name", "place_in_file"
        )
    )
    assert {reason for reason, *_ in rejected} == {"blank", "malformed", "no_id"}
    assert len(rejected) == len(set(rejected))


def test_events_are_shuffled_on_initial_load_but_not_on_merge(spark, lake):
    template_df = table(
        spark, [{"match_id": 1, "type": {"name": "Pass"}}], schemas.EVENT
    ).drop("id")
    raw_df = spark.range(2000).select(F.col("id").cast("string")).crossJoin(template_df)
    raw_df = raw_df.withColumn(
        "player", F.struct(incompressible_payload("id").alias("name"))
    )
    body = json.dumps([{"id": "7", "type": {"name": "Shot"}}])
    files_df = table(
        spark, [{"file_name": "late", "match_id": 1, "body": body}], schemas.EVENT_FILE
    )
    with_duplicates_df = raw_df.union(raw_df.filter(F.length("id") == 1))
    assert (
        1900
        < measure_shuffle_bytes(
            spark, lambda: incremental.init_live_events(lake, with_duplicates_df)
        )
        / PAYLOAD_BYTES
        < 3000
    )
    assert (
        measure_shuffle_bytes(spark, lambda: incremental.merge_events(lake, files_df))
        / PAYLOAD_BYTES
        < 100
    )
    assert_same_rows(
        lake.read(tables.LIVE_EVENTS).groupBy("event_type").count(),
        [("Pass", 1999), ("Shot", 1)],
    )


@pytest.mark.parametrize("filter_cells", [bloom.MAX_CELLS, 1])
def test_merge_events_when_duplicate_and_updated_ids_exceed_broadcast_limit(
    spark, lake, odd, monkeypatch, filter_cells
):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    incremental.init_live_events(lake, read_table(spark, odd, "match_events"))
    incremental.merge_events(lake, read_table(spark, odd, "event_files"))
    expected = run_sql(odd, incremental_sql.UPDATED_EVENTS)
    assert_same_rows(
        lake.read(tables.LIVE_EVENTS).select(expected.column_names), expected
    )


def test_merge_keyword_counts_matches_full_rebuild(spark, lake, odd):
    incremental.init_keyword_counts(lake, read_table(spark, odd, "news_articles"))
    files_df = read_table(spark, odd, "news_files")
    merge_out_of_order(
        lambda batch_df: incremental.merge_keyword_counts(lake, batch_df),
        files_df,
        "file_name",
    )
    assert_same_rows(
        lake.read(tables.LIVE_KEYWORDS),
        run_sql(odd, incremental_sql.UPDATED_KEYWORD_COUNTS),
    )


def test_rescheduled_and_voided_results_rewrite_only_affected_partitions(spark, lake):
    original = [
        result(1, "2020-01-05"),
        result(2, "2020-02-05"),
        result(3, "2020-03-05"),
    ]
    updates = [
        result(1, "2020-04-01", update_id=1),
        result(2, "2020-02-05", update_id=2, home_team_goal=None),
    ]
    lake.replace(
        tables.SILVER_RESULTS,
        silver.clean_results(table(spark, original, schemas.MATCH)),
    )
    march_partition = f"{lake.path(tables.SILVER_RESULTS)}/year=2020/month=3"
    files_before = list_data_files(march_partition)
    incremental.merge_results(lake, table(spark, updates, schemas.MATCH_UPDATE))
    assert_same_rows(
        lake.read(tables.SILVER_RESULTS).select("id", "month"), [(1, 4), (3, 3)]
    )
    assert list_data_files(march_partition) == files_before


def test_league_season_is_deleted_when_last_match_is_removed(spark, lake):
    original_df = table(spark, [result(1, "2020-01-05")], schemas.MATCH)
    updates_df = table(spark, [result(1, None, update_id=1)], schemas.MATCH_UPDATE)
    lookups = table(spark, [], schemas.LEAGUE), table(spark, [], schemas.COUNTRY)
    assert incremental.init_league_stats(lake, original_df, *lookups) == 1
    incremental.merge_league_stats(lake, original_df, updates_df, *lookups)
    assert lake.read(tables.LIVE_LEAGUE_STATS).isEmpty()


def test_new_matches_are_appended_and_an_update_rewrites_one_partition(
    spark, sample, tmp_path
):
    lake = Lake(spark, str(tmp_path), buckets=64)
    raw_df = read_table(spark, sample, "match_events")
    rekeyed_df = raw_df.withColumn("match_id", F.pmod(F.xxhash64("id"), F.lit(10_000)))
    n_stored = incremental.init_live_events(lake, rekeyed_df)

    def count_rows_by_file():
        files = (
            file
            for file in list_data_files(lake.path(tables.LIVE_EVENTS))
            if "_merge" not in file.parts
        )
        return {file: pq.read_metadata(file).num_rows for file in files}

    def merge_and_count_rows(event_ids_by_match):
        before = count_rows_by_file()
        events = {
            match_id: [{"id": event_id, "type": {"name": "Pass"}} for event_id in ids]
            for match_id, ids in event_ids_by_match
        }
        files = [
            {
                "file_name": str(match_id),
                "match_id": match_id,
                "body": json.dumps(records),
            }
            for match_id, records in events.items()
        ]
        incremental.merge_events(lake, table(spark, files, schemas.EVENT_FILE))
        after = count_rows_by_file()
        return sum(after[file] for file in after.keys() - before), sum(
            before[file] for file in before.keys() - after
        )

    new_matches = [
        (match_id, [f"{match_id}-{i}" for i in range(50)])
        for match_id in range(20_000, 20_012)
    ]
    assert merge_and_count_rows(new_matches) == (600, 0)
    existing_event = lake.read(tables.LIVE_EVENTS).filter("match_id < 10000").first()
    n_written, n_replaced = merge_and_count_rows(
        [(existing_event.match_id, [existing_event.id])]
    )
    assert 0 < n_written == n_replaced < n_stored / 20


def test_history_of_heavily_updated_result_is_unaffected_by_chunking(spark, odd):
    original_df = read_table(spark, odd, "league_matches")
    updates = [
        result(1, "2020-01-05", league=i // 3 % 2, update_id=i) for i in range(60)
    ]
    history_df = build_result_history(
        original_df, table(spark, updates * 2, schemas.MATCH_UPDATE), piece_rows=4
    ).filter("id = 1")
    assert_same_rows(
        history_df.filter("version > 2").select(
            "version", "update_id", "is_current", "changed_columns"
        ),
        [(i + 2, 3 * i, i == 19, ["league_id"]) for i in range(1, 20)],
    )
