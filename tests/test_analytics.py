"""Tests for reports with no SQL equivalent, checked against brute force, error bounds or held-out data."""

import itertools
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.analytics import club_matching, forecast, themes
from matchlake.analytics import play as play_reports
from matchlake.analytics import press as press_reports
from matchlake.analytics import results as result_reports
from matchlake.plans import silver
from matchlake.queries import (
    cross_source,
    inputs,
    layers_sql,
    play,
    play_sql,
    press,
    results,
    results_sql,
)
from matchlake.queries.inputs_sql import (
    DETAILS_CTE,
    EVENTS_CTE,
    DEDUPED_EVENTS_CTE,
    KEYWORDS_CTE,
    RESULTS_CTE,
    SIDES_CTE,
)
from matchlake.sources.export import read_table
from matchlake.sources.inline import create_inline_table
from tests.support import (
    assert_same_rows,
    dense_pagerank,
    run_sql,
    table,
    to_sorted_tuples,
)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("piece_rows", [2, 16])
def test_team_form_spans_chunk_boundaries(spark, odd, piece_rows):
    assert_same_rows(
        result_reports.team_form(inputs.results(spark, odd), piece_rows),
        run_sql(odd, results_sql.TEAM_FORM),
    )


def test_event_transitions_span_chunk_boundaries(spark, odd):
    assert_same_rows(
        play_reports.event_transitions(inputs.events(spark, odd), 20),
        run_sql(odd, play_sql.EVENT_TRANSITIONS),
    )


def test_strength_ratings_match_linear_system_solution(spark, export):
    sides = to_sorted_tuples(
        run_sql(
            export, f"WITH {SIDES_CTE} SELECT team_api_id, opponent, points FROM sides"
        )
    )
    team_index = {team: i for i, team in enumerate(sorted({side[0] for side in sides}))}
    matchups = np.zeros((len(team_index), len(team_index)))
    points = np.zeros(len(team_index))
    for team, opponent, match_points in sides:
        matchups[team_index[team], team_index[opponent]] += 1
        points[team_index[team]] += match_points
    n_matches = matchups.sum(axis=1)
    ratings = np.linalg.solve(
        np.eye(len(team_index)) - matchups / n_matches[:, None] / 2,
        points / n_matches / 2,
    )
    assert_same_rows(
        results.team_strength_ratings(spark, export),
        zip(team_index, n_matches, points / n_matches, ratings),
    )


def test_centrality_is_pagerank_on_completed_passes(spark, export):
    networks = defaultdict(dict)
    passes_made = Counter()
    passes_received = Counter()
    for team, passer, recipient, _, completed, _ in to_sorted_tuples(
        run_sql(export, play_sql.PASS_NETWORK)
    ):
        if completed:
            networks[team][passer, recipient] = completed
            passes_made[team, passer] += completed
            passes_received[team, recipient] += completed
    expected = [
        (team, player, passes_made[team, player], passes_received[team, player], rank)
        for team, edges in networks.items()
        for player, rank in dense_pagerank(edges).items()
    ]
    assert_same_rows(play.pass_centrality(spark, export), expected)


def test_forecast_beats_class_prior_baseline_on_holdout_season(spark, sample):
    rows = results.match_outcome_forecast(spark, sample).collect()
    holdout_filter = "season = (SELECT max(season) FROM results)"
    outcomes = run_sql(
        sample,
        f"WITH {RESULTS_CTE} SELECT id, resultado FROM results WHERE {holdout_filter}",
    )
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(outcomes)
    train_counts = dict(
        to_sorted_tuples(
            run_sql(
                sample,
                f"WITH {RESULTS_CTE} SELECT resultado, count(*) FROM results WHERE NOT {holdout_filter} GROUP BY ALL",
            )
        )
    )
    log_loss = np.mean([-math.log(row[f"p_{row.resultado}"]) for row in rows])
    assert (
        log_loss
        < np.mean(
            [
                -math.log(train_counts[row.resultado] / sum(train_counts.values()))
                for row in rows
            ]
        )
        - 0.02
    )


def test_forecast_does_not_leak_latest_season_goals(spark, odd):
    raw_df = read_table(spark, odd, "league_matches")
    perturbed_df = raw_df.withColumn(
        "home_team_goal",
        F.col("home_team_goal")
        + F.when(F.col("season") == "2021/2022", 9).otherwise(0),
    )
    baseline, perturbed = (
        to_sorted_tuples(
            forecast.forecast_latest_season(silver.clean_results(df)).drop("resultado")
        )
        for df in (raw_df, perturbed_df)
    )
    assert baseline == perturbed
    assert all(
        min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
        for _, *probabilities in baseline
    )


def test_forecast_is_uniform_without_history(spark, odd):
    single_season_df = inputs.results(spark, odd).where("season = '2018/2019'")
    probabilities_df = forecast.forecast_latest_season(single_season_df).drop(
        "id", "resultado"
    )
    assert to_sorted_tuples(probabilities_df.distinct()) == [
        pytest.approx((1 / 3,) * 3)
    ]


def test_stratified_sample_is_unbiased_weighted_and_deterministic(spark, export):
    population = to_sorted_tuples(
        run_sql(
            export,
            f"WITH {DEDUPED_EVENTS_CTE} SELECT id, match_id, event_type, team, player, period FROM events",
        )
    )
    sampled = to_sorted_tuples(play.event_sample_by_type(spark, export))
    assert {row[:5] for row in sampled} <= {event[:5] for event in population}
    for event_type, size in Counter(event[2] for event in population).items():
        weights = {row[0]: row[5] for row in sampled if row[2] == event_type}
        assert list(weights.values()) == [size / min(size, 100)] * min(size, 100)
        is_first_half = {
            event[0]: event[5] == 1 for event in population if event[2] == event_type
        }
        assert (
            abs(
                np.mean([is_first_half[key] for key in weights])
                - np.mean(list(is_first_half.values()))
            )
            < 0.25
        )
    events_df = inputs.events(spark, export)
    assert (
        to_sorted_tuples(
            play_reports.event_sample_by_type(events_df.union(events_df).repartition(5))
        )
        == sampled
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, export):
    sql = f"""WITH {EVENTS_CTE}
        SELECT event_type, list(duration ORDER BY duration) FILTER (duration IS NOT NULL) FROM events GROUP BY ALL"""
    estimates = to_sorted_tuples(play.approx_duration_quantiles(spark, export))
    for (event_type, durations), row in zip(
        to_sorted_tuples(run_sql(export, sql)), estimates, strict=True
    ):
        n = len(durations or [])
        assert row[:2] == (event_type, n)
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            if n == 0:
                assert value is None
            else:
                min_rank = bisect_left(durations, value) + 1
                max_rank = bisect_right(durations, value)
                assert (
                    min_rank <= max_rank
                    and min_rank - 1 - 0.005 * n
                    <= quantile * n
                    <= max_rank + 1 + 0.005 * n
                )


def test_approx_active_players_within_tolerance_at_each_rollup_level(spark, export):
    exact = to_sorted_tuples(
        run_sql(
            export,
            f"""WITH {EVENTS_CTE}, {DETAILS_CTE}
        SELECT CASE grouping(competition, season) WHEN 0 THEN 'season' WHEN 1 THEN 'competition' ELSE 'all' END,
               competition, season, count(*), count(DISTINCT player)
        FROM events LEFT JOIN details USING (match_id) WHERE player IS NOT NULL
        GROUP BY ROLLUP (competition, season)""",
        )
    )
    for row, expected in zip(
        to_sorted_tuples(play.approx_active_players(spark, export)), exact, strict=True
    ):
        assert row[:4] == expected[:4] and is_within_tolerance(row[4], expected[4])


def test_approx_vocabulary_within_tolerance_per_source(spark, export):
    exact = to_sorted_tuples(
        run_sql(
            export,
            f"WITH {KEYWORDS_CTE} SELECT source, count(*), count(DISTINCT palabra) FROM keywords GROUP BY source",
        )
    )
    for row, expected in zip(
        to_sorted_tuples(press.approx_vocabulary(spark, export)), exact, strict=True
    ):
        assert row[:2] == expected[:2] and is_within_tolerance(row[2], expected[2])


def assert_heavy_hitters(estimates, counts):
    total = sum(counts.values())
    assert {word for word, count in counts.items() if count >= total / 1000} <= {
        word for word, *_ in estimates
    }
    for word, estimate, n_words in estimates:
        assert (
            n_words == total
            and counts[word] >= total / 2000
            and abs(estimate - counts[word]) <= total / 2000
        )


def test_top_keywords_within_error_bound(spark, export):
    assert_heavy_hitters(
        to_sorted_tuples(press.approx_top_keywords(spark, export)),
        dict(to_sorted_tuples(run_sql(export, layers_sql.KEYWORD_FREQUENCIES))),
    )


def test_top_keywords_within_error_bound_when_sketch_overflows(spark):
    digits_to_letters = str.maketrans("0123456789", "bcdfgjkmnp")
    words = [
        f"{rank:04d}".translate(digits_to_letters)
        for rank in np.random.default_rng(1).zipf(1.1, 400_000)
    ]
    texts = ([" ".join(words[start::40])] for start in range(40))
    articles_df = create_inline_table(spark, texts, "content string").repartition(3)
    assert_heavy_hitters(
        to_sorted_tuples(press_reports.approx_top_keywords(articles_df)), Counter(words)
    )


def test_recovers_synthetic_themes(spark):
    rng = random.Random(2)
    theme_sizes = {
        ("loan", "clause", "agent", "wages"): 90,
        ("knee", "scan", "surgery", "setback"): 60,
        ("card", "appeal", "hearing", "referee"): 30,
    }
    noise_words = ["".join(rng.choices("bcdfg", k=6)) for _ in range(200)]
    texts = [
        " ".join(
            rng.choices(words, k=12)
            + rng.choices(noise_words, k=25)
            + ["said", "football"]
        )
        for words, size in theme_sizes.items()
        for _ in range(size)
    ]
    themes_df = themes.news_themes(
        create_inline_table(
            spark, ([text] for text in texts + texts[:20]), "content string"
        ),
        n_words=4,
    )
    assert [
        (set(row.top_words), row.n_articles, row.share) for row in themes_df.collect()
    ] == [
        (set(words), size, size / 200)
        for words, size in zip(theme_sizes, (110, 60, 30))
    ]


def test_recovers_small_theme_with_rare_words(spark):
    rng = random.Random(3)
    noise_words = [
        "".join(letters) for letters in itertools.product("bcdfghj", repeat=4)
    ]
    theme_sizes = {
        ("loan", "clause", "agent"): 700,
        ("knee", "scan", "surgery"): 500,
        ("turf", "frost", "drains"): 12,
    }
    texts = [
        " ".join([*words * 4, *rng.sample(noise_words, 50)])
        for words, size in theme_sizes.items()
        for _ in range(size)
    ]
    assert (
        sum(
            count > 12
            for count in Counter(
                word for text in texts for word in set(text.split())
            ).values()
        )
        > 2000
    )
    themes_df = themes.news_themes(
        create_inline_table(spark, ([text] for text in texts), "content string"),
        n_words=3,
    )
    assert [(set(row.top_words), row.n_articles) for row in themes_df.collect()] == [
        (set(words), size) for words, size in theme_sizes.items()
    ]


def test_player_threat_matches_fixed_point_iteration(spark, sample):
    actions = run_sql(
        sample,
        f"""WITH {DEDUPED_EVENTS_CTE}
        SELECT player, team, event_type = 'Shot' AS is_shot, coalesce(shot.outcome.name = 'Goal', false) AS is_goal,
               (least(floor(location[1] / 10), 11) * 8 + least(floor(location[2] / 10), 7))::INT AS zone,
               lead(zone, 1, 96) OVER (PARTITION BY match_id, possession ORDER BY index, id) AS next_zone
        FROM events
        WHERE event_type IN ('Pass', 'Carry', 'Shot') AND index + possession IS NOT NULL AND team = possession_team
              AND location[1] BETWEEN 0 AND 120 AND location[2] BETWEEN 0 AND 80""",
    ).to_pandas()
    threats = np.zeros(97)
    for _ in range(500):
        action_values = np.where(
            actions.is_shot, actions.is_goal, threats[actions.next_zone]
        )
        threats = np.bincount(actions.zone, action_values, 97) / np.maximum(
            np.bincount(actions.zone, minlength=97), 1
        )
    scored_actions = actions.assign(
        n=1, before=threats[actions.zone], after=action_values
    )
    expected = (
        scored_actions.groupby(["player", "team"])[["n", "before", "after"]]
        .sum()
        .reset_index()
    )
    assert threats.max() > 0.01
    assert_same_rows(
        play.player_threat(spark, sample), expected.itertuples(index=False)
    )


def test_separates_themes_in_small_corpus(spark, sample):
    theme_words = [
        set(row.top_words) for row in press.news_themes(spark, sample).collect()
    ]
    topics = {"goal", "injury", "transfer", "referee"}
    assert sorted(len(words & topics) for words in theme_words if words & topics) == [
        1
    ] * len(topics)


def test_themes_cover_all_articles_and_are_deterministic(spark, odd):
    theme_rows = to_sorted_tuples(press.news_themes(spark, odd))
    assert sum(row[2] for row in theme_rows) == inputs.load_articles(spark, odd).count()
    assert (
        to_sorted_tuples(
            themes.news_themes(inputs.load_articles(spark, odd).repartition(5))
        )
        == theme_rows
    )


def test_clubs_are_matched_by_name_and_by_fixtures(spark):
    team_names = {
        1: "Unión Ávila",
        2: "FC Norte",
        3: "Sur",
        4: "Sur",
        5: "Old Harbour",
        6: None,
        7: "Este",
        8: "Oeste",
        9: "Oeste",
    }
    feed_names = {
        1: " UNION AVILA",
        2: "Norte F.C. II",
        3: "Sur",
        4: "Sur",
        5: "New Docks",
        6: "Lago",
        7: "Norte",
    }
    fixtures = [(1, 2), (3, 1), (1, 4), (5, 1), (1, 6), (7, 1), (1, 7), (7, 1)]
    dates = [str(date(2020, 1, 1) + timedelta(days=i)) for i in range(len(fixtures))]

    def make_feed_match(match_id, day, home, away, names=feed_names):
        sides = {
            f"{side}_team": {
                f"{side}_team_id": 100 + club,
                f"{side}_team_name": names[club],
            }
            for side, club in (("home", home), ("away", away))
        }
        return {
            "match_id": match_id,
            "match_date": day,
            "home_score": 2,
            "away_score": 1,
            "last_updated": "1",
            **sides,
        }

    details = [
        make_feed_match(i, day, *fixture)
        for i, (day, fixture) in enumerate(zip(dates, fixtures))
    ]
    details += [make_feed_match(50, None, 8, 10, {8: "Oeste", 10: "Guests"})]
    league_matches = [
        {
            "id": i,
            "date": day,
            "home_team_api_id": home,
            "away_team_api_id": away,
            "home_team_goal": 2,
            "away_team_goal": 1,
        }
        for i, (day, (home, away)) in enumerate(zip(dates, fixtures))
    ]
    matched_df = club_matching.match_clubs(
        table(spark, details, schemas.MATCH_DETAILS),
        table(
            spark,
            (
                {"id": key, "team_api_id": key, "team_long_name": name}
                for key, name in team_names.items()
            ),
            schemas.TEAM,
        ),
        silver.clean_results(table(spark, league_matches, schemas.MATCH)),
    )
    assert_same_rows(
        matched_df.select("feed_team_id", "team_api_id", "method"),
        [
            (101, 1, "name"),
            (102, 2, "name"),
            (103, 3, "fixtures"),
            (104, 4, "fixtures"),
            (105, 5, "fixtures"),
            (106, 6, "fixtures"),
            (107, 7, "fixtures"),
            (108, None, "ambiguous"),
            (110, None, "unmatched"),
        ],
    )


def test_clubs_with_missing_names_are_matched_by_fixtures(spark, sample):
    expected = {
        row.feed_team_id: row.team_api_id
        for row in cross_source.club_name_matching(spark, sample).collect()
        if row.method == "name"
    }
    held_out_ids = sorted(expected.values())[::4]
    teams_df = read_table(spark, sample, "teams").where(
        ~F.col("team_api_id").isin(held_out_ids)
    )
    matched_df = club_matching.match_clubs(
        read_table(spark, sample, "match_details"),
        teams_df,
        inputs.results(spark, sample),
    )
    assert len(held_out_ids) > 5
    assert {
        row.feed_team_id: row.team_api_id
        for row in matched_df.collect()
        if row.feed_team_id in expected
    } == expected


def test_each_club_name_variant_is_matched_once(spark, odd):
    clubs = to_sorted_tuples(
        cross_source.club_name_matching(spark, odd).select("feed_team_id", "feed_name")
    )
    assert clubs and len(clubs) == len(set(clubs))
