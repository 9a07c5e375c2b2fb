"""Tests for silver and gold transformations on inputs small enough to verify by hand. The articles are synthetic."""

from datetime import date

import pytest

from matchlake import schemas
from matchlake.plans import gold, silver, tables
from matchlake.sources.inline import create_inline_table
from tests.support import assert_same_rows, table, to_sorted_tuples

SEASON = "2010/2011"


@pytest.fixture(scope="module")
def raw_results(spark):
    columns = "id country_id league_id date home_team_api_id away_team_api_id home_team_goal away_team_goal".split()
    rows = [
        (1, 1, 10, "2010-08-21 00:00:00", 100, 200, 3, 1),
        (2, 1, 10, "2010-09-04", 200, 100, 0, 0),
        (3, 1, 10, "2011-01-15 00:00:00", 100, 300, 0, 1),
        (4, 9, 99, "2011-01-16 00:00:00", 400, 100, 2, 2),
        (5, 1, 10, None, 100, 200, 1, 0),
        (6, 1, 10, "2011-02-01 00:00:00", 100, 200, None, 2),
        (7, 1, 10, "postponed", 100, 200, 1, 1),
    ]
    return table(
        spark, (dict(zip(columns, row), season=SEASON) for row in rows), schemas.MATCH
    )


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        ("Pass", "A", "Ana Soler", 1.0),
        ("Pass", "A", "Ana Soler", 2.0),
        ("Shot", "A", "Ana Soler", None),
        ("Pass", "A", "Eva Ríos", 0.5),
        ("Pass", "A", "Ida de Luz", None),
        ("Half Start", "A", None, 0.0),
        (None, "A", "Ana Soler", 9.0),
        ("Pass", "B", "Nuno Romano", 3.0),
    ]
    nested_records = (
        {
            "type": {"name": event_type},
            "team": {"name": team},
            "player": {"name": player},
            "duration": duration,
        }
        for event_type, team, player, duration in rows
    )
    return silver.clean_events(table(spark, nested_records, schemas.EVENT))


@pytest.fixture(scope="module")
def articles(spark):
    rows = [
        (" One ", "Soler,  Soler and\nBarcelona's left-back"),
        ("Two", "REAL\n Madrid said Romania beat De Luz"),
        ("Barcelona", "Atlético beat Soler"),
        (None, "Barcelona"),
        ("Five", None),
        ("Six", 'Ríos visits "Sevilla" in 2020'),
    ]
    return silver.clean_news(
        table(
            spark,
            ({"title": title, "content": text} for title, text in rows),
            schemas.ARTICLE,
        )
    )


def test_results_require_both_scores_and_a_valid_date(lake, raw_results):
    lake.replace(tables.BRONZE_RESULTS, raw_results)
    assert silver.store_results(lake) == 4
    assert_same_rows(
        lake.read(tables.SILVER_RESULTS).select(
            "date", "total_goals", "resultado", "year", "month"
        ),
        [
            (date(2010, 8, 21), 4, "local", 2010, 8),
            (date(2010, 9, 4), 0, "empate", 2010, 9),
            (date(2011, 1, 15), 1, "visitante", 2011, 1),
            (date(2011, 1, 16), 4, "empate", 2011, 1),
        ],
    )
    assert_same_rows(
        lake.read(tables.INVALID_DATE_RESULTS).select("id", "date"), [(7, "postponed")]
    )


def test_league_stats_keep_matches_with_unknown_league(spark, raw_results):
    leagues_df = create_inline_table(spark, [(10, 1, "Liga A")], schemas.LEAGUE)
    countries_df = create_inline_table(spark, [(1, "Norte")], schemas.COUNTRY)
    assert_same_rows(
        gold.league_season_stats(
            silver.clean_results(raw_results), leagues_df, countries_df
        ),
        [
            (1, 10, SEASON, 3, 1.67, 1.0, 0.67, 5, "Liga A", "Norte"),
            (9, 99, SEASON, 1, 4.0, 2.0, 2.0, 4, None, None),
        ],
    )


def test_team_home_stats_have_one_row_per_team_name(spark, raw_results):
    team_rows = [(100, "Alpha"), (200, "Beta"), (200, "Beta II"), (300, "Gamma")]
    teams_df = create_inline_table(
        spark, team_rows, "team_api_id bigint, team_long_name string"
    )
    assert_same_rows(
        gold.team_home_stats(silver.clean_results(raw_results), teams_df),
        [
            (100, 2, 1.5, 1.0, 3, 2, "Alpha"),
            (200, 1, 0.0, 0.0, 0, 0, "Beta"),
            (200, 1, 0.0, 0.0, 0, 0, "Beta II"),
            (400, 1, 2.0, 2.0, 2, 2, None),
        ],
    )


def test_events_with_null_duration_are_counted_but_not_averaged(events):
    assert_same_rows(
        gold.event_type_stats(events),
        [
            ("Pass", "A", 4, 1.17),
            ("Shot", "A", 1, None),
            ("Half Start", "A", 1, 0.0),
            ("Pass", "B", 1, 3.0),
        ],
    )
    assert_same_rows(
        gold.player_stats(events),
        [
            ("Ana Soler", "A", 3, 1.5),
            ("Eva Ríos", "A", 1, 0.5),
            ("Ida de Luz", "A", 1, None),
            ("Nuno Romano", "B", 1, 3.0),
        ],
    )


def test_topic_filter_matches_multiline_content_and_is_accent_sensitive(articles):
    assert to_sorted_tuples(articles.select("title")) == [("One",), ("Six",), ("Two",)]


def test_mentions_ignore_case_but_player_join_is_case_sensitive(
    spark, events, articles
):
    watch_list = gold.watch_list(spark, ["Soler", "Roman", "Nuno", "De Luz", "Rios"])
    assert dict(to_sorted_tuples(gold.count_term_mentions(articles, watch_list))) == {
        "Soler": 1,
        "Roman": 1,
        "Nuno": 0,
        "De Luz": 1,
        "Rios": 0,
    }
    assert_same_rows(
        gold.player_press_mentions(gold.player_stats(events), articles, watch_list),
        [
            ("Ana Soler", "A", 3, 1.5, 1),
            ("Nuno Romano", "B", 1, 3.0, 1),
            ("Nuno Romano", "B", 1, 3.0, 0),
        ],
    )


def test_keyword_frequencies_count_long_normalized_tokens(articles):
    single_occurrence_words = [
        "barcelonas",
        "leftback",
        "real",
        "madrid",
        "romania",
        "beat",
        "visits",
        "sevilla",
    ]
    assert dict(to_sorted_tuples(gold.keyword_frequencies(articles))) == {
        "soler": 2
    } | dict.fromkeys(single_occurrence_words, 1)
