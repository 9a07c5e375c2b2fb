"""Reproducible k-means clustering on numeric columns, with silhouette scoring.

Only means, standard deviations and centres are collected to the driver. A fitted model is small enough that
cluster assignment is a plain column expression.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.defaults import CLUSTER_COUNT, SEED
from matchlake.functions.literals import constant_array
from matchlake.session import run_concurrently
from matchlake.sources.inline import create_inline_table
from matchlake.storage.scratch import ScratchSpace, cached, materialize

Centres = Mapping[int, tuple[float, ...]]

MAX_ITERATIONS = 20
GROUPS_PER_PASS = 10_000
_POINTS_PER_TASK = 20_000
_ENOUGH_TASKS, _MAX_TASK_GROWTH = 4000, 50
# Squared distances below this are floating-point error between equal points.
_DISTANCE_EPSILON = 1e-20
# A centre that moves less than this has the same members; only the summation order changed.
_CONVERGENCE_TOLERANCE = 1e-13


def assemble_features(
    df: DataFrame, columns: Sequence[str], name: str = "features"
) -> DataFrame:
    """Assemble ``columns`` into an MLlib vector column. Null values raise an error."""
    return VectorAssembler(inputCols=list(columns), outputCol=name).transform(df)


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and sample standard deviation. A constant feature has deviation 0 and scales to 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute each feature's mean and standard deviation in one pass."""
        # Comparing min and max detects constants exactly; merged floating-point moments may give a nonzero stddev.
        stddevs = (
            F.when(F.min(name) < F.max(name), F.stddev_samp(name)).otherwise(0.0)
            for name in features
        )
        means = (F.coalesce(F.avg(name), F.lit(0.0)) for name in features)
        stats = df.agg(F.array(*means), F.array(*stddevs)).first()
        return cls(tuple(features), tuple(stats[0]), tuple(stats[1]))

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaling":
        """Return a scaling that leaves the features unchanged."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    def coordinates(self) -> list[Column]:
        """Return one standardised column per feature."""
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def point(self) -> Column:
        """Return the ``coordinates`` as a single array column."""
        return F.array(*self.coordinates()).cast("array<double>")


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature with its z-score."""
    return df.withColumns(dict(zip(features, Scaling.fit(df, features).coordinates())))


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model: the feature scaling and the centres in scaled units, keyed by cluster ID."""

    scaling: Scaling
    centres: Centres

    def assign(self, df: DataFrame, *, distance: str | None = None) -> DataFrame:
        """Add ``cluster``, the nearest centre's ID (lowest on ties), and optionally the squared distance to it."""
        nearest = nearest_centre(self.scaling.point(), self.centres)
        return df.withColumns(
            {
                "cluster": nearest["cluster"],
                **({distance: nearest["distance"]} if distance else {}),
            }
        )

    def centre(self) -> Column:
        """Return the centre coordinates of each row's ``cluster``."""
        centres_by_id = [
            self.centres.get(cluster_id)
            for cluster_id in range(max(self.centres, default=-1) + 1)
        ]
        return F.get(constant_array(centres_by_id, "array<double>"), F.col("cluster"))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as one row per cluster and feature, for storage or inspection."""
        feature_stats = list(
            zip(self.scaling.features, self.scaling.means, self.scaling.deviations)
        )
        rows = [
            (cluster, axis, *feature_stats[axis], value)
            for cluster, centre in self.centres.items()
            for axis, value in enumerate(centre)
        ]
        return create_inline_table(
            spark,
            rows,
            "cluster int, axis int, feature string, mean double, deviation double, centre double",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Segmentation":
        """Load a model serialised by ``to_table``."""
        rows = sorted(table.collect(), key=lambda row: (row.cluster, row.axis))
        feature_rows = [row for row in rows if row.cluster == rows[0].cluster]
        scaling = Scaling(
            *(
                tuple(row[name] for row in feature_rows)
                for name in ("feature", "mean", "deviation")
            )
        )
        cluster_ids = sorted({row.cluster for row in rows})
        return cls(
            scaling,
            {
                i: tuple(row.centre for row in rows if row.cluster == i)
                for i in cluster_ids
            },
        )


def _squared_distance(point: Column, other: Column) -> Column:
    return F.aggregate(
        F.zip_with(point, other, lambda x, y: x - y),
        F.lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )


def nearest_centre(point: Column, centres: Centres) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and ``cluster`` ID, or null if there is none.

    The centres are a single literal, so plan size is independent of the number of centres and dimensions.
    """
    entries = [
        {"cluster": cluster_id, "centre": centre}
        for cluster_id, centre in centres.items()
    ]

    def score_centre(entry: Column) -> Column:
        return F.struct(
            _squared_distance(point, entry["centre"]).alias("distance"),
            entry["cluster"].alias("cluster"),
        )

    return F.array_min(
        F.transform(
            constant_array(entries, "struct<cluster: int, centre: array<double>>"),
            score_centre,
        )
    )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int = CLUSTER_COUNT,
    seed: int = SEED,
    *,
    standardised: bool = True,
) -> Segmentation:
    """Fit Euclidean k-means with ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

    Cluster IDs follow the sort order of the centres. ``df`` is read several times, so it should be materialised.
    """
    return fit_kmeans_sweep(df, features, [k], seed, standardised=standardised)[k]


def fit_kmeans_sweep(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seed: int = SEED,
    *,
    standardised: bool = True,
) -> dict[int, Segmentation]:
    """Like ``fit_kmeans``, but fit several values of ``k`` concurrently on one cached copy of the points."""
    scaling = Scaling.fit(df, features) if standardised else Scaling.identity(features)
    with _weighted_distinct_points(df, features, scaling.point()) as (points, n_points):
        fits = run_concurrently(
            df.sparkSession,
            (partial(_fit_centres, points, min(k, n_points), seed) for k in k_values),
        )
    return {k: Segmentation(scaling, centres) for k, centres in zip(k_values, fits)}


def fit_vector_centres(
    df: DataFrame, column: str, k: int = CLUSTER_COUNT, seed: int = SEED
) -> Centres:
    """Fit centres as in ``fit_kmeans``, but on an ``array<double>`` column and without scaling."""
    with _weighted_distinct_points(df, [column], F.col(column)) as (points, n_points):
        return _fit_centres(points, min(k, n_points), seed)


def repartition_deterministically(
    df: DataFrame, columns: Sequence[str], n_rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition and sort ``df`` so its layout depends only on ``n_rows`` and the values of ``columns``.

    MLlib samples initial centres per partition, so a seed alone doesn't make it reproducible. Tasks target
    ``rows_per_task`` rows until there are enough tasks for a large cluster, then grow to at most 50 times that.
    """
    uncapped_tasks = n_rows / rows_per_task
    n_partitions = math.ceil(
        max(1, min(uncapped_tasks, _ENOUGH_TASKS), uncapped_tasks / _MAX_TASK_GROWTH)
    )
    return df.repartition(n_partitions, *columns).sortWithinPartitions(*columns)


@contextmanager
def _weighted_distinct_points(
    df: DataFrame, columns: Sequence[str], point: Column
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the cached points, deduplicated on ``columns`` with their frequency as ``weight``, and their count."""
    with ScratchSpace(df.sparkSession) as scratch:
        distinct, metrics = scratch.save_measured(
            df.groupBy(*columns).agg(F.count("*").alias("_copies")), n=F.count("*")
        )
        repartitioned = repartition_deterministically(
            distinct, columns, metrics["n"], _POINTS_PER_TASK
        )
        with cached(
            repartitioned.select(point.alias("point"), F.col("_copies").alias("weight"))
        ) as points:
            yield points, metrics["n"]


def _fit_centres(points: DataFrame, k: int, seed: int) -> Centres:
    if k < 2:
        return _compute_centroids(points, F.lit(0))
    kmeans = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, weightCol="weight")
    model = kmeans.fit(points.withColumn("features", array_to_vector(F.col("point"))))
    sizes = model.summary.clusterSizes
    centres = [
        tuple(centre.tolist())
        for centre, size in zip(model.clusterCenters(), sizes)
        if size
    ]

    def find_nearest() -> Column:
        return nearest_centre(F.col("point"), dict(enumerate(centres)))

    # Extreme outliers can leave MLlib with fewer than k clusters. Seed each missing one with the farthest point.
    for _ in range(k - len(centres)):
        centres.append(
            tuple(
                points.orderBy(find_nearest()["distance"].desc(), "point").first().point
            )
        )
        centres = list(
            _run_lloyd(points, find_nearest()["cluster"], MAX_ITERATIONS).values()
        )
    return dict(enumerate(sorted(centres)))


def fit_kmeans_from_assignment(
    df: DataFrame,
    features: Sequence[str],
    start: Column,
    max_iterations: int = MAX_ITERATIONS,
) -> Segmentation:
    """Fit k-means deterministically from the initial assignment ``start``. Clusters that become empty are dropped."""
    scaling = Scaling.fit(df, features)
    columns = (
        scaling.point().alias("point"),
        F.lit(1).alias("weight"),
        start.cast("int").alias("start"),
    )
    with cached(df.select(*columns)) as points:
        return Segmentation(scaling, _run_lloyd(points, F.col("start"), max_iterations))


def _compute_centroids(points: DataFrame, cluster: Column) -> Centres:
    values = points.withColumn("cluster", cluster).select(
        "cluster", "weight", F.posexplode("point").alias("axis", "x")
    )
    weighted_mean = (F.sum(F.col("x") * F.col("weight")) / F.sum("weight")).alias(
        "mean"
    )
    rows = sorted(values.groupBy("cluster", "axis").agg(weighted_mean).collect())
    return {
        cluster_id: tuple(row.mean for row in group)
        for cluster_id, group in groupby(rows, lambda row: row.cluster)
    }


def _run_lloyd(points: DataFrame, cluster: Column, max_iterations: int) -> Centres:
    """Run Lloyd's algorithm until the centres converge or ``max_iterations`` is reached."""
    centres: Centres = {}
    for _ in range(max_iterations):
        previous, centres = centres, _compute_centroids(points, cluster)
        if all(
            i in previous
            and math.dist(previous[i], centres[i]) < _CONVERGENCE_TOLERANCE
            for i in centres
        ):
            break
        cluster = nearest_centre(F.col("point"), centres)["cluster"]
    return centres


def with_silhouette(
    df: DataFrame, label_col: str, point: Sequence[Column], name: str = "silhouette"
) -> DataFrame:
    """Add each point's squared Euclidean silhouette: 0 in singleton clusters, null if there is only one cluster.

    A point's mean squared distance to a cluster equals its squared distance to the cluster mean plus the cluster
    variance, so a single aggregation replaces pairwise comparison. Clusters are processed in batches of
    ``GROUPS_PER_PASS``, so any number of them is supported.
    """
    moments = df.groupBy(F.col(label_col).alias("label")).agg(
        F.count("*").alias("size"),
        F.array(*(F.avg(x) for x in point)).alias("mean"),
        reduce(add, (F.var_pop(x) for x in point)).alias("variance"),
    )

    def mean_squared_distance(group: Column) -> Column:
        return _squared_distance(F.array(*point), group["mean"]) + group["variance"]

    def intra_cluster_distance(group: Column) -> Column:
        is_own_cluster = group["label"].eqNullSafe(F.col(label_col)) & (
            group["size"] > 1
        )
        return F.when(
            is_own_cluster,
            mean_squared_distance(group) * group["size"] / (group["size"] - 1),
        )

    def inter_cluster_distance(group: Column) -> Column:
        return F.when(
            ~group["label"].eqNullSafe(F.col(label_col)), mean_squared_distance(group)
        )

    distance_fns = {"_own": intra_cluster_distance, "_other": inter_cluster_distance}
    n_groups = 0
    df = df.withColumns(dict.fromkeys(distance_fns, F.lit(None).cast("double")))
    for batch in batched(moments.toLocalIterator(), GROUPS_PER_PASS):
        groups = constant_array(
            [row.asDict() for row in batch], StructType(moments.schema.fields)
        )
        minima = {
            column: F.least(column, F.array_min(F.transform(groups, fn)))
            for column, fn in distance_fns.items()
        }
        df = (materialize(df) if n_groups else df).withColumns(minima)
        n_groups = n_groups + len(batch)
    intra, inter = F.col("_own"), F.col("_other")
    max_distance = F.greatest(intra, inter)
    score = F.when(
        intra.isNotNull() & (max_distance > _DISTANCE_EPSILON),
        (inter - intra) / max_distance,
    ).otherwise(0.0)
    return df.withColumn(name, F.when(F.lit(n_groups > 1), score)).drop(*distance_fns)


def cluster_profile(
    assigned: DataFrame, model: Segmentation, size: str, means: Mapping[str, Column]
) -> DataFrame:
    """Summarise each cluster with its ``size``, the given ``means``, its ``centre`` and the overall silhouette."""
    scored = with_silhouette(assigned, "cluster", model.scaling.coordinates())
    clusters = scored.groupBy("cluster").agg(
        F.count("*").alias(size),
        F.sum("silhouette").alias("_score"),
        *(mean.alias(name) for name, mean in means.items()),
    )
    overall_score = F.expr(f"sum(_score) OVER () / sum(`{size}`) OVER ()")
    return clusters.select(
        "cluster",
        size,
        *means,
        model.centre().alias("centre"),
        overall_score.alias("silhouette"),
    )
