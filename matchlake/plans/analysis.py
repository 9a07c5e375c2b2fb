"""Analysis: segment teams and players with k-means on their gold statistics, and evaluate the clusters."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.defaults import CLUSTER_COUNT, SEED
from matchlake.operators.clustering import Segmentation, cluster_profile, fit_kmeans
from matchlake.operators.relational import drop_null_rows
from matchlake.plans import tables
from matchlake.plans.gold import keyword_frequencies
from matchlake.plans.steps import Steps, log_previews
from matchlake.session import run_concurrently
from matchlake.sources.inline import create_inline_table
from matchlake.storage.lake import Lake, Table

log = logging.getLogger(__name__)

TOP_KEYWORDS = 20
_REPORT_SCHEMA = """entity string, cluster int, feature string, overall_mean double, overall_deviation double, centre double,
    n_members bigint, member_mean double, silhouette double"""


@dataclass(frozen=True)
class SegmentationSpec:
    """Configuration for a segmentation: its gold source table, two output tables and profile columns.

    ``features`` maps each feature to its centroid column in the profile, and ``means`` maps the profile's mean
    columns to the features they average.
    """

    entity: str
    source: Table
    target: Table
    report: Table
    columns: tuple[str, ...]
    features: Mapping[str, str]
    size: str
    means: Mapping[str, str]

    def points(self, stats: DataFrame) -> DataFrame:
        """Return the rows with no null features."""
        return drop_null_rows(stats, *self.features)

    def fit(
        self, stats: DataFrame, k: int = CLUSTER_COUNT, seed: int = SEED
    ) -> Segmentation:
        """Fit k-means on the standardised features."""
        return fit_kmeans(self.points(stats), list(self.features), k, seed)

    def assign(self, stats: DataFrame, model: Segmentation) -> DataFrame:
        """Assign rows to clusters and select the cluster table's columns."""
        return model.assign(self.points(stats)).select(*self.columns)

    def profile(self, clusters: DataFrame, model: Segmentation) -> DataFrame:
        """Return each cluster's size, unweighted means and standardised centroid, with the model's silhouette score."""
        mean_exprs = {name: F.avg(feature) for name, feature in self.means.items()}
        centroid_cols = (
            F.col("centre")[i].alias(name)
            for i, name in enumerate(self.features.values())
        )
        profile_df = cluster_profile(clusters, model, self.size, mean_exprs)
        return profile_df.select(
            "cluster", self.size, *mean_exprs, *centroid_cols, "silhouette"
        ).orderBy("cluster")


TEAMS = SegmentationSpec(
    entity="teams",
    source=tables.TEAM_STATS,
    target=tables.TEAM_CLUSTERS,
    report=tables.TEAM_SEGMENTATION,
    columns=(
        "home_team_api_id",
        "cluster",
        "media_goles_marcados",
        "media_goles_recibidos",
        "partidos_local",
        "nombre_equipo",
    ),
    features={
        "media_goles_marcados": "centre_scored",
        "media_goles_recibidos": "centre_conceded",
        "partidos_local": "centre_matches",
    },
    size="num_equipos",
    means={
        "media_goles_marcados": "media_goles_marcados",
        "media_goles_recibidos": "media_goles_recibidos",
    },
)
PLAYERS = SegmentationSpec(
    entity="players",
    source=tables.PLAYER_STATS,
    target=tables.PLAYER_CLUSTERS,
    report=tables.PLAYER_SEGMENTATION,
    columns=("player", "team", "cluster", "total_acciones", "duracion_media_accion"),
    features={
        "total_acciones": "centre_actions",
        "duracion_media_accion": "centre_duration",
    },
    size="num_jugadores",
    means={
        "media_acciones": "total_acciones",
        "media_duracion": "duracion_media_accion",
    },
)


class AnalysisResult(NamedTuple):
    """An analysis output table and its row count, with the mean silhouette score if it has at least two clusters."""

    table: Table
    n_rows: int
    silhouette: float | None = None


def store_segments(
    lake: Lake, segments: SegmentationSpec, k: int = CLUSTER_COUNT, seed: int = SEED
) -> AnalysisResult:
    """Fit k-means on the stored statistics, then overwrite the report table followed by the cluster table."""
    stats_df = lake.read(segments.source)
    model = segments.fit(stats_df, k, seed)
    clusters_df = segments.assign(stats_df, model)
    scaling = model.scaling
    mean_exprs = {name: F.avg(name) for name in scaling.features}
    profile_rows = sorted(
        cluster_profile(clusters_df, model, "size", mean_exprs).collect()
    )
    report_rows = [
        (
            segments.entity,
            row.cluster,
            name,
            mean,
            stddev,
            centroid,
            row.size,
            row[name],
            row.silhouette,
        )
        for row in profile_rows
        for name, mean, stddev, centroid in zip(
            scaling.features, scaling.means, scaling.deviations, row.centre
        )
    ]
    lake.replace(
        segments.report,
        create_inline_table(lake.spark, report_rows, _REPORT_SCHEMA).coalesce(1),
    )
    log.info(
        "%s has the clusters:%s",
        segments.target,
        "".join(f"\n  {row.asDict()}" for row in profile_rows),
    )
    n_rows = lake.replace(segments.target, clusters_df)
    return AnalysisResult(
        segments.target, n_rows, profile_rows[0].silhouette if profile_rows else None
    )


def segmentation_report(lake: Lake) -> DataFrame:
    """Read the scaling, centroids, member means and silhouette scores of both segmentations without refitting."""
    return lake.read(TEAMS.report).union(lake.read(PLAYERS.report))


def segmentation_steps(lake: Lake) -> Steps:
    """Return the rebuild steps for the team and player cluster tables."""

    def write_clusters(segments: SegmentationSpec) -> int:
        return store_segments(lake, segments).n_rows

    return {
        segments.target: partial(write_clusters, segments)
        for segments in (TEAMS, PLAYERS)
    }


def build_analysis(
    lake: Lake, k: int = CLUSTER_COUNT, seed: int = SEED
) -> list[AnalysisResult]:
    """Rebuild both cluster tables and the keyword table from the stored gold tables, and log the top keywords."""

    def refresh_keywords() -> AnalysisResult:
        n_rows = lake.replace(
            tables.KEYWORDS, keyword_frequencies(lake.read(tables.GOLD_NEWS))
        )
        log_previews(lake, [tables.KEYWORDS], TOP_KEYWORDS)
        return AnalysisResult(tables.KEYWORDS, n_rows)

    clustering_jobs = [
        partial(store_segments, lake, segments, k, seed)
        for segments in (TEAMS, PLAYERS)
    ]
    return run_concurrently(lake.spark, [*clustering_jobs, refresh_keywords])


def analysis_report(
    spark: SparkSession, results: Iterable[AnalysisResult]
) -> DataFrame:
    """Return one ``(table_name, n_rows, silhouette)`` row per output table."""
    rows = [(result.table.name, result.n_rows, result.silhouette) for result in results]
    return create_inline_table(
        spark, rows, "table_name string, n_rows bigint, silhouette double"
    )
