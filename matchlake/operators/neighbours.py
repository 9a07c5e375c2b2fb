"""Approximate nearest neighbours in near-linear time, using locality-sensitive hashing (LSH).

Random hyperplanes hash each point to a bit string, and sorting by it places nearby points together. The sorted
points are split into fixed-size blocks and compared only within their block. Multiple orderings recover the
neighbours that a single ordering would separate. Blocks are assigned by row position, so even a large number of
identical points is spread across many tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.defaults import SEED
from matchlake.operators.ordering import with_row_number
from matchlake.storage.scratch import materialize

BLOCK_SIZE = 1024
_CODE_BITS = 62
_PIVOTS = 1024


def nearest_neighbours(
    points: DataFrame, n: int, *, block_size: int = BLOCK_SIZE, seed: int = SEED
) -> DataFrame:
    """Find ``n`` approximate nearest neighbours per ``(key, point)`` row, as ``(key, place, neighbour, distance)``.

    Keys must be unique. Each point is a sparse vector: a map from integer axis to value, with missing axes treated
    as 0. Distances are exact Euclidean distances. ``points`` should be materialised.
    """
    if block_size < 2 * (n + 1):
        raise ValueError(f"blocks of {block_size} can't guarantee {n} neighbours")
    n_points = points.count()
    if not n_points:
        return points.select("key", F.lit(1), "key", F.lit(0.0)).toDF(
            "key", "place", "neighbour", "distance"
        )
    n_blocks = math.ceil(n_points / block_size)
    # More blocks separate more neighbours, so add one ordering per doubling to maintain recall.
    codes = _lsh_codes(points, 2 + math.ceil(math.log2(n_blocks)), seed)
    hashed = materialize(
        points.select("key", "point", F.posexplode(codes).alias("ordering", "code"))
    )
    numbered = with_row_number(hashed, ["ordering"], ["code", "key"], "position")
    blocks = numbered.withColumn(
        "block", F.floor(F.col("position") / (n_points / n_blocks))
    )

    pair_schema = points.select(
        "key", F.col("key").alias("neighbour"), F.lit(0.0).alias("distance")
    ).schema
    candidates = (
        blocks.select("ordering", "block", "key", "point")
        .groupBy("ordering", "block")
        .applyInArrow(lambda block: _nearest_in_block(block, n), pair_schema)
    )
    nearest = F.slice(
        F.array_sort(F.collect_set(F.struct("distance", "neighbour"))), 1, n
    )
    ranked = (
        candidates.groupBy("key")
        .agg(nearest.alias("nearest"))
        .select("key", F.posexplode("nearest"))
    )
    return ranked.select(
        "key", (F.col("pos") + 1).alias("place"), "col.neighbour", "col.distance"
    )


def _to_coo(points: pa.MapArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse points to COO format: arrays of row indices, axes and values."""
    offsets = points.offsets.to_numpy()
    axes, values = (
        child.to_numpy()[offsets[0] : offsets[-1]]
        for child in (points.keys, points.items)
    )
    return np.repeat(np.arange(len(points)), np.diff(offsets)), axes, values


def _to_dense_matrix(
    points: pa.MapArray, axes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the points as a dense matrix, and its axes. ``axes`` must be ascending and defaults to all those used."""
    rows, entry_axes, values = _to_coo(points)
    axes = np.unique(entry_axes) if axes is None else axes
    matrix = np.zeros((len(points), len(axes)))
    mask = np.isin(entry_axes, axes)
    matrix[rows[mask], np.searchsorted(axes, entry_axes[mask])] = values[mask]
    return matrix, axes


def _lsh_codes(points: DataFrame, n_orderings: int, seed: int) -> Column:
    """Compute one LSH code per ordering. Each bit marks the nearer of two sampled pivots, adapting to the data."""
    sample = (
        points.orderBy(F.xxhash64("key", F.lit(seed)), "key")
        .limit(_PIVOTS)
        .select("point")
        .toArrow()
    )
    pivots, axes = _to_dense_matrix(sample["point"].combine_chunks())
    pivots_a, pivots_b = pivots[
        np.random.default_rng(seed).integers(
            len(pivots), size=(2, n_orderings * _CODE_BITS)
        )
    ]
    normals = pivots_a - pivots_b
    offsets = ((pivots_a + pivots_b) / 2 * normals).sum(axis=1)
    bit_values = 1 << np.arange(_CODE_BITS)[::-1]

    def encode(batch: pa.Array) -> pa.Array:
        chunks = (
            _to_dense_matrix(batch[start : start + _PIVOTS], axes)[0]
            for start in range(0, len(batch), _PIVOTS)
        )
        bits = np.vstack([chunk @ normals.T > offsets for chunk in chunks]).reshape(
            len(batch), n_orderings, _CODE_BITS
        )
        return pa.FixedSizeListArray.from_arrays(
            (bits @ bit_values).ravel(), n_orderings
        ).cast(pa.list_(pa.int64()))

    return F.arrow_udf(encode, "array<bigint>")("point")


def _nearest_in_block(block: pa.Table, n: int) -> pa.Table:
    # Sort first so that ties between equidistant points are broken deterministically.
    block = block.sort_by("key")
    points = _to_dense_matrix(block["point"].combine_chunks())[0]
    n = min(n, len(block) - 1)
    distance_scores = (points * points).sum(axis=1) - 2 * points @ points.T
    np.fill_diagonal(distance_scores, np.inf)
    queries = np.repeat(np.arange(len(block)), n)
    nearest = np.argpartition(distance_scores, n, axis=1)[:, :n].ravel()
    # Sum in axis order so that a pair gets exactly the same distance in blocks that use different axes.
    distance = np.sqrt(
        np.square(points[queries] - points[nearest]).cumsum(axis=1)[:, -1]
    )
    return pa.table(
        {
            "key": block["key"].take(queries),
            "neighbour": block["key"].take(nearest),
            "distance": distance,
        }
    )
