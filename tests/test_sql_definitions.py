"""Check each query that can be expressed in SQL against its SQL definition, on clean and edge-case data."""

import pytest

from matchlake.queries import (
    audits,
    audits_sql,
    building_blocks,
    building_blocks_sql,
    cross_source,
    cross_source_sql,
    dashboard,
    dashboard_sql,
    incremental,
    incremental_sql,
    layers,
    layers_sql,
    play,
    play_sql,
    press,
    press_sql,
    results,
    results_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    layers.silver_build: layers_sql.SILVER_ROW_COUNTS,
    layers.gold_build: layers_sql.GOLD_ROW_COUNTS,
    layers.silver_matches: layers_sql.SILVER_MATCHES,
    layers.silver_match_details: layers_sql.SILVER_MATCH_DETAILS,
    layers.silver_events: layers_sql.SILVER_EVENTS,
    layers.silver_news: layers_sql.SILVER_NEWS,
    layers.league_season_stats: layers_sql.LEAGUE_SEASON_STATS,
    layers.team_home_stats: layers_sql.TEAM_HOME_STATS,
    layers.event_type_stats: layers_sql.EVENT_TYPE_STATS,
    layers.player_stats: layers_sql.PLAYER_STATS,
    layers.player_event_stats: layers_sql.PLAYER_EVENT_STATS,
    layers.player_press_mentions: layers_sql.PLAYER_PRESS_MENTIONS,
    layers.gold_news: layers_sql.GOLD_NEWS,
    layers.keyword_frequencies: layers_sql.KEYWORD_FREQUENCIES,
    dashboard.goal_trend: dashboard_sql.GOAL_TREND,
    dashboard.team_ranking: dashboard_sql.TEAM_RANKING,
    dashboard.country_distribution: dashboard_sql.COUNTRY_DISTRIBUTION,
    dashboard.tactical_mix: dashboard_sql.TACTICAL_MIX,
    dashboard.player_ranking: dashboard_sql.PLAYER_RANKING,
    dashboard.keyword_weights: dashboard_sql.KEYWORD_WEIGHTS,
    audits.json_file_audit: audits_sql.JSON_FILE_AUDIT,
    audits.event_field_census: audits_sql.EVENT_FIELD_CENSUS,
    audits.silver_drop_audit: audits_sql.SILVER_DROP_AUDIT,
    audits.lookup_key_audit: audits_sql.LOOKUP_KEY_AUDIT,
    audits.duplicate_result_audit: audits_sql.DUPLICATE_RESULT_AUDIT,
    audits.event_sequence_audit: audits_sql.EVENT_SEQUENCE_AUDIT,
    incremental.press_topic_switch: incremental_sql.WATCHED_NAME_KEYWORDS,
    incremental.match_result_history: incremental_sql.RESULT_VERSIONS,
    incremental.matches_upsert: incremental_sql.UPDATED_MATCHES,
    incremental.league_stats_incremental: incremental_sql.UPDATED_LEAGUE_STATS,
    incremental.events_upsert: incremental_sql.UPDATED_EVENTS,
    incremental.keyword_counts_incremental: incremental_sql.UPDATED_KEYWORD_COUNTS,
    results.monthly_outcomes: results_sql.MONTHLY_OUTCOMES,
    results.league_standings: results_sql.LEAGUE_STANDINGS,
    results.team_form: results_sql.TEAM_FORM,
    results.head_to_head: results_sql.HEAD_TO_HEAD,
    results.home_advantage: results_sql.HOME_ADVANTAGE,
    results.connected_team_groups: results_sql.CONNECTED_TEAM_GROUPS,
    play.match_team_summary: play_sql.MATCH_TEAM_SUMMARY,
    play.player_club_spells: play_sql.PLAYER_CLUB_SPELLS,
    play.possession_chains: play_sql.POSSESSION_CHAINS,
    play.pitch_zone_activity: play_sql.PITCH_ZONE_ACTIVITY,
    play.player_pressure_profile: play_sql.PLAYER_PRESSURE_PROFILE,
    play.event_transitions: play_sql.EVENT_TRANSITIONS,
    play.pass_network: play_sql.PASS_NETWORK,
    press.term_mentions: layers_sql.TERM_MENTIONS,
    press.name_co_mentions: press_sql.NAME_CO_MENTIONS,
    press.topic_coverage: press_sql.TOPIC_COVERAGE,
    press.monthly_top_keywords: press_sql.MONTHLY_TOP_KEYWORDS,
    press.source_distinctive_keywords: press_sql.SOURCE_DISTINCTIVE_KEYWORDS,
    cross_source.watch_mentions_folded: cross_source_sql.WATCH_MENTIONS_FOLDED,
    cross_source.all_player_mentions: cross_source_sql.ALL_PLAYER_MENTIONS,
    cross_source.club_cross_source_profile: cross_source_sql.CLUB_CROSS_SOURCE_PROFILE,
    cross_source.match_source_reconciliation: cross_source_sql.MATCH_SOURCE_RECONCILIATION,
    cross_source.post_match_press: cross_source_sql.POST_MATCH_PRESS,
    segments.position_silhouette: segments_sql.POSITION_SILHOUETTE,
    streams.stream_event_files: streams_sql.EVENTS_PER_FILE,
    streams.stream_keyword_counts: streams_sql.INGESTED_KEYWORD_FREQUENCIES,
    streams.stream_player_stats: streams_sql.DEDUPED_PLAYER_STATS,
    streams.stream_match_momentum: streams_sql.MATCH_MOMENTUM,
    streams.stream_daily_mentions: streams_sql.DAILY_MENTIONS,
    streams.stream_team_home_stats: streams_sql.UPDATED_TEAM_TOTALS,
    building_blocks.scan_parquet: building_blocks_sql.ALL_TEAMS,
    building_blocks.scan_partitioned: building_blocks_sql.RESULT_MONTHS,
    building_blocks.sink_parquet: building_blocks_sql.NAMED_TEAMS,
    building_blocks.sink_partitioned: building_blocks_sql.ROWS_PER_PARTITION,
    building_blocks.inline_table: building_blocks_sql.ARTICLES_PER_TOPIC,
    building_blocks.select_columns: building_blocks_sql.SELECTED_COLUMNS,
    building_blocks.rename_columns: building_blocks_sql.RENAMED_TEAMS,
    building_blocks.flatten_structs: building_blocks_sql.FLATTENED_MATCH_DETAILS,
    building_blocks.derive_columns: building_blocks_sql.CONFORMED_RESULTS,
    building_blocks.drop_columns: building_blocks_sql.RESULTS_WITHOUT_CARDS,
    building_blocks.require_not_null: building_blocks_sql.NON_NULL_RESULTS,
    building_blocks.filter_topics: building_blocks_sql.ARTICLES_ON_ANY_TOPIC,
    building_blocks.filter_contains: building_blocks_sql.ARTICLES_ON_FIRST_TOPIC,
    building_blocks.filter_non_empty: building_blocks_sql.TITLED_ARTICLES,
    building_blocks.filter_stopwords: building_blocks_sql.WORDS_WITHOUT_STOP_WORDS,
    building_blocks.filter_token_shape: building_blocks_sql.LONG_WORDS,
    building_blocks.lookup_join: building_blocks_sql.HOME_TEAM_NAMES,
    building_blocks.star_join: building_blocks_sql.LEAGUE_AND_COUNTRY_NAMES,
    building_blocks.substring_join: building_blocks_sql.WATCHED_PLAYERS,
    building_blocks.row_counts: building_blocks_sql.TABLE_ROW_COUNTS,
    building_blocks.group_count: building_blocks_sql.RESULTS_PER_LEAGUE_SEASON,
    building_blocks.group_sum: building_blocks_sql.GOAL_SUMS,
    building_blocks.group_mean: building_blocks_sql.GOAL_MEANS,
    building_blocks.group_mean_rounded: building_blocks_sql.ROUNDED_GOAL_MEANS,
    building_blocks.sort_ascending: building_blocks_sql.RESULTS_BY_SEASON,
    building_blocks.sort_descending: building_blocks_sql.RESULTS_BY_GOALS,
    building_blocks.top_k: building_blocks_sql.HIGHEST_SCORING_RESULTS,
    building_blocks.parse_date: building_blocks_sql.RESULT_DAYS,
    building_blocks.date_year: building_blocks_sql.RESULT_YEARS,
    building_blocks.date_month: building_blocks_sql.RESULT_MONTH_NUMBERS,
    building_blocks.score_total: building_blocks_sql.RESULT_TOTALS,
    building_blocks.outcome_label: building_blocks_sql.RESULT_OUTCOMES,
    building_blocks.round_half_up: building_blocks_sql.ROUNDED_DURATIONS,
    building_blocks.lower_text: building_blocks_sql.LOWERCASE_TITLES,
    building_blocks.trim_text: building_blocks_sql.TRIMMED_TITLES,
    building_blocks.collapse_whitespace: building_blocks_sql.COLLAPSED_CONTENT,
    building_blocks.strip_non_letters: building_blocks_sql.LETTERS_ONLY_CONTENT,
    building_blocks.split_tokens: building_blocks_sql.CONTENT_TOKENS,
    building_blocks.explode_tokens: building_blocks_sql.TOKEN_COUNTS,
    building_blocks.assemble_features: building_blocks_sql.PLAYER_FEATURES,
    building_blocks.standardize: building_blocks_sql.STANDARDISED_PLAYERS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, export, query):
    assert_same_rows(query(spark, export), run_sql(export, SQL_BY_QUERY[query]))
