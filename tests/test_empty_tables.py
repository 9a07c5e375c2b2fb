"""Tests that model-fitting, iterative, search and streaming queries handle empty input."""

import pytest

from matchlake.queries import (
    audits,
    cross_source,
    incremental,
    layers,
    play,
    press,
    results,
    segments,
    streams,
)
from tests import odd_export
from tests.support import to_sorted_tuples

QUERIES = [
    audits.event_field_census,
    audits.quarantine_recovery,
    cross_source.all_player_mentions,
    cross_source.club_name_matching,
    cross_source.post_match_press,
    incremental.events_upsert,
    incremental.match_result_history,
    incremental.matches_upsert,
    incremental.press_topic_switch,
    play.player_threat,
    play.pass_centrality,
    press.approx_top_keywords,
    press.news_themes,
    results.connected_team_groups,
    results.match_outcome_forecast,
    results.team_strength_ratings,
    segments.player_style_clusters,
    segments.position_silhouette,
    segments.segmentation_report,
    segments.similar_players,
    segments.team_cluster_count_sweep,
    segments.team_season_scoring,
    segments.team_tiers_reproducible,
    streams.stream_event_files,
    streams.stream_keyword_counts,
    streams.stream_player_stats,
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return odd_export.write_empty_export(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_analysis_stage_writes_empty_tables(spark, empty):
    assert (
        to_sorted_tuples(layers.analysis_build(spark, empty).drop("table_name"))
        == [(0, None)] * 3
    )


def test_silver_profile_includes_columns_of_empty_tables(spark, empty):
    profile_df = layers.silver_profile(spark, empty).drop("table_name", "column_name")
    assert to_sorted_tuples(profile_df) == [(0, 0, 0, 0, None, None)] * 49
