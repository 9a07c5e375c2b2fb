"""Link similar members within groups without materializing all pairs."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.graphs import connected_components
from matchlake.operators.relational import null_safe_join
from matchlake.storage.scratch import ScratchSpace

BLOCK_MEMBERS = 1024
BLOCK_VALUES = 2**20
MAX_TASK_LINKS = 1_000_000


class SimilarityPredicate(NamedTuple):
    """A symmetric predicate on payloads (arrays of longs), in the two forms that ``link_groups`` needs.

    ``of_pair`` takes two payload columns. ``of_tile`` takes an array of payloads and the indices of the probe
    payloads, and returns a Boolean matrix with one row per probe and one column per payload.
    """

    of_pair: Callable[[Column, Column], Column]
    of_tile: Callable[[pa.ListArray, np.ndarray], np.ndarray]


def link_groups(
    members: DataFrame, predicate: SimilarityPredicate, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all similar pairs within each group.

    ``members`` has columns ``(group, node, centrality, payload)``. Each member is first compared with its group's
    pivot (the most central member), which resolves a group of near-duplicates in linear time using a join that
    Spark can split. Members that don't match the pivot are then compared with the whole group in tiles, one block
    of unmatched members against one block of the group per task. Each tile emits at most one edge per member.
    """
    pivot = F.max_by(
        F.struct("node", "payload"),
        F.struct("centrality", "node", F.xxhash64("payload")),
    )
    pivots = members.groupBy("group").agg(
        pivot.alias("pivot"), F.count("*").alias("size")
    )
    pivot_comparisons = scratch.save(
        null_safe_join(members, pivots, ["group"]).select(
            "group",
            "node",
            F.col("pivot.node").alias("other"),
            (~predicate.of_pair(F.col("payload"), F.col("pivot.payload"))).alias(
                "loose"
            ),
            F.when(F.col("size") > 2, F.col("payload")).alias("payload"),
            F.when(
                F.col("size") > 2, F.size("payload") / BLOCK_VALUES + 1 / BLOCK_MEMBERS
            ).alias("load"),
        )
    )
    tiles = _assign_tiles(pivot_comparisons.filter(F.col("load").isNotNull()))
    tile_edges = tiles.groupBy("group", "row", "column").applyInArrow(
        lambda tile: _link_tile(tile, predicate.of_tile), "node long, other long"
    )
    return (
        pivot_comparisons.filter(~F.col("loose"))
        .select("node", "other")
        .union(tile_edges)
        .filter("node != other")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member across one column of its group's tile grid, and unmatched members across one row too."""
    grids = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("loose"), F.col("load").cast("decimal(18, 9)"))))
        .cast("long")
        .alias("n_rows"),
        F.ceil(F.sum(F.col("load").cast("decimal(18, 9)")))
        .cast("long")
        .alias("n_columns"),
    )
    assignments = null_safe_join(
        members, grids.filter("n_rows > 0"), ["group"]
    ).withColumns(
        {
            "own_row": F.when(F.col("loose"), F.pmod(F.xxhash64("node"), "n_rows")),
            "own_column": F.pmod(F.xxhash64("node"), "n_columns"),
        }
    )

    def build_cells(
        length_col: str, to_coordinates: Callable[[Column], tuple]
    ) -> Column:
        cells = F.transform(
            F.sequence(F.lit(0), F.col(length_col) - 1),
            lambda index: F.struct(*to_coordinates(index)),
        )
        return cells.cast("array<struct<row: long, column: long>>")

    column_cells = build_cells("n_rows", lambda row: (row, "own_column"))
    row_cells = build_cells("n_columns", lambda column: ("own_row", column))
    cells = F.when(
        F.col("loose"), F.array_distinct(F.concat(column_cells, row_cells))
    ).otherwise(column_cells)
    tiled_members = assignments.select(
        "group", "node", "payload", "own_row", F.inline(cells)
    )
    return tiled_members.withColumn(
        "probing", F.col("row").eqNullSafe(F.col("own_row"))
    ).drop("own_row")


def _link_tile(
    tile: pa.Table, tile_predicate: Callable[[pa.ListArray, np.ndarray], np.ndarray]
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    probes = np.flatnonzero(tile["probing"].to_numpy())
    rows, columns = np.nonzero(tile_predicate(tile["payload"].combine_chunks(), probes))
    roots = nodes[_find_component_roots(len(nodes), probes[rows], columns)]
    return pa.table({"node": nodes[roots != nodes], "other": roots[roots != nodes]})


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges``, labelling components by their minimum node id.

    Graphs with at most ``MAX_TASK_LINKS`` distinct edges are solved in one task. Larger ones use distributed joins.
    """
    edges, metrics = scratch.save_measured(edges.distinct(), n=F.count("*"))
    if metrics["n"] > MAX_TASK_LINKS:
        return connected_components(edges)
    return scratch.save(
        edges.coalesce(1).mapInArrow(_label_components, "node long, component long")
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = _find_component_roots(len(nodes), *node_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each zero-based node index to its component's minimum, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
