"""Tests for k-means and the segmentations built on it, checked against reference calculations."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import functions as F

from matchlake.analytics import segments as analytics
from matchlake.operators import clustering
from matchlake.plans.analysis import PLAYERS, TEAMS
from matchlake.queries import (
    building_blocks,
    dashboard,
    inputs,
    layers,
    layers_sql,
    segments,
)
from matchlake.queries.inputs_sql import DEDUPED_EVENTS_CTE, RESULTS_CTE
from matchlake.sources.inline import create_inline_table
from tests.support import (
    assert_same_rows,
    data_folder,
    nearest_distances,
    run_sql,
    squared_distances,
    reference_silhouette,
    to_sorted_tuples,
    z_scores,
)

XY_COLUMNS = ["x", "y"]
PAIRED_POINTS = [
    (0.0, 0.0),
    (0.0, 1.0),
    (10.0, 10.0),
    (10.0, 11.0),
    (20.0, 0.0),
    (20.0, 1.0),
]


def make_points_df(spark, points):
    return create_inline_table(spark, points, "x double, y double")


def assert_converged(points, labels, k=3):
    """Assert that no cluster is empty and at least 95% of points are assigned to their nearest centroid."""
    assert set(labels) == set(range(k))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    assert (
        squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_standardize_uses_sample_stddev_and_zeroes_constant_columns(spark):
    df = make_points_df(spark, [(0.0, 0.1), (1.0, 0.1), (2.0, 0.1)]).repartition(7)
    assert to_sorted_tuples(clustering.standardize(df, XY_COLUMNS)) == [
        (-1, 0),
        (0, 0),
        (1, 0),
    ]


def test_kmeans_recovers_known_centroids_ids_and_silhouette(spark):
    df = make_points_df(spark, PAIRED_POINTS)
    model = clustering.fit_kmeans(df, XY_COLUMNS, standardised=False)
    assert model.centres == {0: (0, 0.5), 1: (10, 10.5), 2: (20, 0.5)}
    profile_df = clustering.cluster_profile(model.assign(df), model, "size", {})
    assert [round(row.silhouette, 6) for row in profile_df.collect()] == [0.995] * 3


@pytest.mark.parametrize("groups_per_pass", [clustering.GROUPS_PER_PASS, 3])
def test_silhouette_matches_mllib_and_reference(spark, monkeypatch, groups_per_pass):
    monkeypatch.setattr(clustering, "GROUPS_PER_PASS", groups_per_pass)
    points = np.random.default_rng(1).normal(size=(60, 2))
    labels = np.array([0] + [1, 2] * 20 + [3] * 19)
    df = create_inline_table(
        spark,
        zip(*points.T.tolist(), labels.tolist()),
        "x double, y double, prediction int",
    )
    actual = (
        clustering.with_silhouette(df, "prediction", [F.col("x"), F.col("y")])
        .agg(F.avg("silhouette"))
        .first()[0]
    )
    assert actual == pytest.approx(reference_silhouette(points, labels))
    assert actual == pytest.approx(
        ClusteringEvaluator().evaluate(clustering.assemble_features(df, XY_COLUMNS))
    )


@pytest.mark.parametrize("n_distinct", [0, 1, 2, 3])
def test_up_to_k_distinct_points_each_get_a_cluster(spark, n_distinct):
    df = make_points_df(spark, PAIRED_POINTS[:n_distinct] * 5)
    model = clustering.fit_kmeans(df, XY_COLUMNS)
    profile_df = clustering.cluster_profile(model.assign(df), model, "size", {})
    assert to_sorted_tuples(profile_df.drop("centre")) == [
        (cluster, 5, 1.0 if n_distinct > 1 else None) for cluster in range(n_distinct)
    ]


def test_extreme_outliers_do_not_cause_empty_clusters(spark):
    df = make_points_df(spark, [(10.0**power, 0.0) for power in range(8)])
    assert (
        len(
            to_sorted_tuples(
                clustering.fit_kmeans(df, XY_COLUMNS, k=8)
                .assign(df)
                .select("cluster")
                .distinct()
            )
        )
        == 8
    )


def test_fit_does_not_depend_on_partitioning(spark):
    df = make_points_df(spark, np.random.default_rng(2).random((150, 2)).tolist())
    first, second = (
        to_sorted_tuples(
            clustering.fit_kmeans(df.repartition(n), XY_COLUMNS).assign(df)
        )
        for n in (1, 7)
    )
    assert first == second


def test_model_round_trips_through_table(spark):
    model = clustering.fit_kmeans(make_points_df(spark, PAIRED_POINTS), XY_COLUMNS)
    assert clustering.Segmentation.from_table(model.to_table(spark)) == model


@pytest.mark.parametrize(
    ("kind", "points_sql", "clusters_query", "profile_query"),
    [
        (
            TEAMS,
            layers_sql.TEAM_HOME_STATS,
            segments.team_clusters,
            segments.team_cluster_profile,
        ),
        (
            PLAYERS,
            layers_sql.PLAYER_POINTS,
            segments.player_clusters,
            segments.player_cluster_profile,
        ),
    ],
    ids=["teams", "players"],
)
def test_clusters_and_profile_match_reference(
    spark, export, kind, points_sql, clusters_query, profile_query
):
    clusters_df = clusters_query(spark, export)
    features_df = clusters_df.drop("cluster")
    assert_same_rows(
        features_df, run_sql(export, points_sql).select(features_df.columns)
    )
    clusters_pdf = clusters_df.toPandas()
    points = z_scores(clusters_pdf[list(kind.features)].to_numpy(float))
    labels = clusters_pdf.cluster.to_numpy()
    assert_converged(points, labels)

    profile = profile_query(spark, export).toPandas()
    assert (
        squared_distances(
            points, profile[list(kind.features.values())].to_numpy()
        ).argmin(axis=1)
        == labels
    ).all()
    assert list(profile[kind.size]) == list(np.bincount(labels))
    for name, feature in kind.means.items():
        assert list(profile[name]) == pytest.approx(
            list(clusters_pdf.groupby("cluster")[feature].mean())
        )
    assert list(profile.silhouette) == pytest.approx(
        [reference_silhouette(points, labels)] * 3
    )


def test_cluster_shares_and_analysis_stage_match_profiles(spark, odd):
    teams, players = (
        query(spark, odd).collect()
        for query in (segments.team_cluster_profile, segments.player_cluster_profile)
    )
    expected = []
    for entity, profile in (("teams", teams), ("players", players)):
        total = sum(cluster[1] for cluster in profile)
        by_mean = sorted((cluster[2], cluster[1]) for cluster in profile)
        expected += [
            (entity, tier, size, size / total, mean)
            for tier, (mean, size) in zip(("weak", "middle", "top"), by_mean)
        ]
    assert_same_rows(dashboard.cluster_shares(spark, odd), expected)
    assert_same_rows(
        layers.analysis_build(spark, odd),
        [
            (
                "clusters_equipos",
                len(run_sql(odd, layers_sql.TEAM_HOME_STATS)),
                teams[0].silhouette,
            ),
            (
                "clusters_jugadores",
                len(run_sql(odd, layers_sql.PLAYER_POINTS)),
                players[0].silhouette,
            ),
            ("palabras_clave", len(run_sql(odd, layers_sql.KEYWORD_FREQUENCIES)), None),
        ],
    )


def test_segmentation_report_describes_team_and_player_models(spark, odd):
    report = segments.segmentation_report(spark, odd).toPandas()
    for spec, sql in (
        (TEAMS, layers_sql.TEAM_HOME_STATS),
        (PLAYERS, layers_sql.PLAYER_POINTS),
    ):
        entity_report = report[report.entity == spec.entity].pivot(
            index="cluster", columns="feature"
        )
        stats = {
            name: entity_report[name][list(spec.features)].to_numpy(float)
            for name in report.columns[3:]
        }
        features = run_sql(odd, sql).to_pandas()[list(spec.features)].to_numpy(float)
        points = (features - stats["overall_mean"][0]) / stats["overall_deviation"][0]
        labels = squared_distances(points, stats["centre"]).argmin(axis=1)
        assert points == pytest.approx(z_scores(features))
        assert list(stats["n_members"][:, 0]) == list(np.bincount(labels))
        assert stats["member_mean"] == pytest.approx(
            np.array([features[labels == i].mean(0) for i in range(3)])
        )
        assert stats["silhouette"] == pytest.approx(
            reference_silhouette(points, labels)
        )


def test_building_block_queries_describe_same_model(spark, odd):
    assignments = building_blocks.kmeans_assign(spark, odd).toPandas()
    features = assignments[list(PLAYERS.features)].to_numpy(float)
    labels = assignments.cluster.to_numpy()
    centroids = building_blocks.cluster_centers(spark, odd).toPandas()
    distances = squared_distances(
        z_scores(features), centroids.centre.to_numpy().reshape(3, 2)
    )
    assert (distances.argmin(axis=1) == labels).all()
    assert list(assignments.distance) == pytest.approx(distances.min(axis=1))
    means = [
        (cluster, (labels == cluster).sum(), *features[labels == cluster].mean(axis=0))
        for cluster in range(3)
    ]
    assert_same_rows(building_blocks.cluster_profile(spark, odd), means)
    assert list(centroids.value) == pytest.approx(
        [value for row in means for value in row[2:]]
    )
    assert_same_rows(
        building_blocks.silhouette(spark, odd),
        [(len(labels), reference_silhouette(z_scores(features), labels))],
    )


def test_sweep_scores_each_cluster_count(spark, export):
    points = z_scores(
        run_sql(export, layers_sql.TEAM_HOME_STATS)
        .to_pandas()[list(TEAMS.features)]
        .to_numpy(float)
    )
    sweep = segments.team_cluster_count_sweep(spark, export).toPandas()
    assert set(sweep.k) == set(range(2, 9))
    for k, clusters in sweep.groupby("k"):
        distances = squared_distances(points, np.stack(clusters.centre))
        labels = distances.argmin(axis=1)
        assert_converged(points, labels, k)
        assert list(clusters.num_equipos) == list(np.bincount(labels))
        assert list(clusters.cost) == pytest.approx(
            np.bincount(labels, distances.min(axis=1)), abs=1e-9
        )
        assert list(clusters.silhouette) == pytest.approx(
            [reference_silhouette(points, labels)] * k
        )
    assert set(sweep.k[sweep.is_best]) == {sweep.k[sweep.silhouette.idxmax()]}


def test_sweep_caps_k_at_distinct_point_count(spark):
    assert {
        row.k
        for row in analytics.cluster_count_sweep(
            make_points_df(spark, PAIRED_POINTS[:3] * 2), XY_COLUMNS
        ).collect()
    } == {2, 3}


def reference_home_stats(export_dir, key):
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in key.split(", ")
    )
    return run_sql(
        export_dir,
        f"""WITH {RESULTS_CTE}
        SELECT {key}, count(*) AS partidos_local, avg(home_team_goal) AS media_goles_marcados,
               avg(away_team_goal) AS media_goles_recibidos
        FROM results WHERE {not_null_filter} GROUP BY ALL ORDER BY media_goles_marcados, home_team_api_id""",
    )


def test_latest_season_is_scored_by_model_trained_on_prior_seasons(spark, export):
    scored_df = segments.team_season_scoring(spark, export)
    assert_same_rows(
        scored_df.drop("is_new", "cluster"),
        reference_home_stats(export, "home_team_api_id, season"),
    )
    pdf = scored_df.toPandas()
    assert (pdf.is_new == (pdf.season == pdf.season.max())).all()
    features = pdf[list(TEAMS.features)].to_numpy(float)
    labels = pdf.cluster.to_numpy()
    is_train = ~pdf.is_new.to_numpy()
    points = z_scores(features, features[is_train])
    centroids = np.array(
        [points[is_train & (labels == cluster)].mean(axis=0) for cluster in range(3)]
    )
    assert (
        squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_new_rows_do_not_affect_persisted_model(spark, odd, lake):
    seasons_df = analytics.team_seasons(inputs.results(spark, odd))
    perturbed_df = seasons_df.withColumn(
        "partidos_local", F.col("partidos_local") + F.col("is_new").cast("int") * 1000
    )
    predictions = []
    for df in (seasons_df, perturbed_df, seasons_df.where("is_new")):
        analytics.train_season_model(lake, df)
        predictions.append(to_sorted_tuples(analytics.score_seasons(lake, seasons_df)))
    assert predictions[0] == predictions[1]
    assert {row[-1] for row in predictions[2]} == {None}


def test_tiers_match_kmeans_with_deterministic_init(spark, export):
    teams = reference_home_stats(export, "home_team_api_id").to_pandas()
    points = z_scores(teams[list(TEAMS.features)].to_numpy(float))
    labels = 3 * np.arange(len(points)) // len(points)
    for _ in range(20):
        nonempty_clusters = np.unique(labels)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in nonempty_clusters]
        )
        labels = nonempty_clusters[squared_distances(points, centroids).argmin(axis=1)]
    tiers = np.array(["weak", "middle", "top"])[labels]
    assert_same_rows(
        segments.team_tiers_reproducible(spark, export),
        zip(teams.home_team_api_id, teams.partidos_local, tiers),
    )


def reference_style_profiles(export_dir):
    counts = run_sql(
        export_dir,
        f"WITH {DEDUPED_EVENTS_CTE} SELECT player, team, event_type, count(*) AS n FROM events GROUP BY ALL",
    )
    counts = counts.to_pandas().pivot_table(
        index=["player", "team"], columns="event_type", values="n", fill_value=0
    )
    return counts[counts.sum(axis=1) >= 20].sort_index()


def test_style_clusters_group_players_by_event_distribution(spark, export):
    counts = reference_style_profiles(export)
    rows = to_sorted_tuples(segments.player_style_clusters(spark, export))
    assert [row[:3] for row in rows] == [
        (*player, total) for player, total in counts.sum(axis=1).items()
    ]
    assert_converged(
        counts.div(counts.sum(axis=1), axis=0).to_numpy(),
        np.array([row[3] for row in rows]),
    )


def test_similar_players_are_nearest_neighbours_by_event_distribution(spark, export):
    counts = reference_style_profiles(export)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    rows = to_sorted_tuples(segments.similar_players(spark, export))
    distances = [row[-1] for row in rows]
    assert distances == pytest.approx(nearest_distances(profiles.to_numpy(), 5).ravel())
    assert distances == pytest.approx(
        [np.linalg.norm(profiles.loc[row[:2]] - profiles.loc[row[3:5]]) for row in rows]
    )


def test_similar_players_within_error_bound_across_many_blocks(spark):
    counts = reference_style_profiles(data_folder("sf0.1"))
    exact = nearest_distances(
        counts.div(counts.sum(axis=1), axis=0).to_numpy(), 5
    ).ravel()
    actual = np.array(
        [
            row[-1]
            for row in to_sorted_tuples(
                segments.similar_players(spark, data_folder("sf0.1"))
            )
        ]
    )
    assert len(counts) > 2048
    assert (actual <= 1.1 * exact + 0.001).mean() >= 0.9


def test_style_profiles_support_high_cardinality_event_types(spark):
    player, style = F.col("id") % 6, F.col("id") % 3
    events_df = spark.range(3000).select(
        "id",
        player.cast("string").alias("player"),
        F.lit("A").alias("team"),
        F.concat_ws("-", style, F.floor(F.col("id") / 6)).alias("event_type"),
    )
    clusters = [
        cluster
        for *_, cluster in to_sorted_tuples(analytics.player_style_clusters(events_df))
    ]
    assert clusters[:3] == clusters[3:] and len(set(clusters)) == 3
    expected = [(str(i), str((i + 3) % 6), 0.0) for i in range(6)]
    assert_same_rows(
        analytics.similar_players(events_df, 1).select(
            "player", "similar_player", "distance"
        ),
        expected,
    )
