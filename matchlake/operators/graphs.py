"""Graph algorithms built on joins and aggregations. Intermediate results are materialised to truncate lineage."""

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.relational import null_safe_join
from matchlake.storage.scratch import ScratchSpace, materialize

TOLERANCE = 1e-9
MAX_EDGES_PER_TASK = 500_000
# Must be odd so that one of the Chebyshev steps has size 1 (an unaccelerated step).
_ITERATIONS_PER_CHECKPOINT = 7


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list. A component's ID is its smallest node.

    Nodes with only self-loops or edges to null are excluded. Uses the alternating large-star and small-star
    steps of Kiveris et al. (2014), which converge in about log n steps regardless of graph diameter.
    """
    a, b = (F.col(column) for column in edges.columns)
    links = (
        edges.filter(a != b)
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        links, unchanged_steps = scratch.save(links), 0
        for step in itertools.cycle((_large_star, _small_star)):
            relinked = (
                step(links).groupBy("high", "low").agg(F.max("moved").alias("moved"))
            )
            links, metrics = scratch.save_measured(relinked, moved=F.count_if("moved"))
            unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
            if unchanged_steps == 2:
                break
        roots = links.select("low", "low").toDF("node", "component").distinct()
        return materialize(roots.union(links.select("high", "low")))


def _min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = null_safe_join(links, _min_neighbours(links, "low"), ["low"], "left")
    return joined.select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    moved = F.col("low") != F.col("least")
    joined = null_safe_join(links, _min_neighbours(links, "high"), ["high"])
    high = F.when(moved, F.col("low")).otherwise(F.col("high"))
    return joined.select(
        high.alias("high"), F.col("least").alias("low"), moved.alias("moved")
    )


def propagate(
    base: DataFrame,
    links: DataFrame,
    damping: float,
    norm: Callable[[Column], Column],
    *,
    mutual: bool = False,
) -> DataFrame:
    """Solve ``value(target) = base(target) + damping * sum(share * value(node))`` over each node's incoming edges.

    ``base`` is ``(node, value)`` and ``links`` is ``(node, target, share)``. Pass ``F.max`` as ``norm`` if each
    target's incoming shares sum to at most 1, or ``F.sum`` if each node's outgoing shares do. An unaccelerated step
    then shrinks the error in that norm by a factor of ``damping``, giving a bound to check against ``TOLERANCE``.

    Set ``mutual`` only if the shares come from symmetric edge weights. It enables Chebyshev acceleration, which
    roughly halves the number of iterations.
    """
    # Self-loops bring each node's base value and previous value into the same aggregation.
    self_loops = base.select(
        "node", F.col("node").alias("target"), F.col("value").alias("base")
    )
    is_self_loop = F.col("base").isNotNull()
    new = F.sum(F.coalesce("base", F.col("share") * F.col("value") * damping))
    old = F.sum(F.when(is_self_loop, F.col("value")))

    with ScratchSpace(base.sparkSession) as scratch:
        links = scratch.save(links.unionByName(self_loops, allowMissingColumns=True))
        values, error = (
            links.filter(is_self_loop).select("node", F.col("base").alias("value")),
            math.inf,
        )
        while error > TOLERANCE:
            for step_size in _chebyshev_step_sizes(damping if mutual else 0.0):
                incoming = null_safe_join(links, values, ["node"]).groupBy(
                    F.col("target").alias("node")
                )
                updated = incoming.agg(
                    (old + (new - old) * step_size).alias("value"), old.alias("before")
                )
                values = updated.drop("before")
            updated, metrics = scratch.save_measured(
                updated, change=norm(F.abs(F.col("value") - F.col("before")))
            )
            values, error = updated.drop("before"), (
                metrics["change"] or 0.0
            ) * damping / (1 - damping)
        return materialize(values)


def _chebyshev_step_sizes(spectral_radius: float) -> list[float]:
    """Return Chebyshev step sizes for real eigenvalues bounded by ``spectral_radius``. The last step size is 1."""
    roots = (
        math.cos((i + 0.5) * math.pi / _ITERATIONS_PER_CHECKPOINT)
        for i in range(_ITERATIONS_PER_CHECKPOINT)
    )
    return [
        1 / (1 - spectral_radius * root)
        for root in sorted(roots, key=abs, reverse=True)
    ]


def pagerank_by_group(
    edges: DataFrame, damping: float = 0.85, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute PageRank as ``(group, node, rank)`` from ``(group, source, target, weight)``. Ranks sum to 1 per group.

    Dangling nodes distribute their rank uniformly. This only scales the solution, so it is handled by normalising
    rather than in the iteration. Graphs with at most ``max_task_edges`` edges are each solved in a single task,
    and larger ones with distributed joins. ``edges`` should be materialised.
    """
    large = (
        edges.groupBy("group")
        .count()
        .filter(F.col("count") > max_task_edges)
        .select("group")
    )
    if large.isEmpty():
        return _pagerank_local(edges, damping)
    large = materialize(large)
    small_ranks = _pagerank_local(
        null_safe_join(edges, large, ["group"], "left_anti"), damping
    )
    return small_ranks.unionByName(
        _pagerank_distributed(
            null_safe_join(edges, large, ["group"], "left_semi"), damping
        )
    )


def _pagerank_local(edges: DataFrame, damping: float) -> DataFrame:
    ranks = edges.select(
        "group", F.col("source").alias("node"), F.lit(0.0).alias("rank")
    )
    return edges.groupBy("group").applyInArrow(
        lambda graph: _pagerank_single_graph(graph, damping), ranks.schema
    )


def _pagerank_single_graph(edges: pa.Table, damping: float) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*edges["source"].chunks, *edges["target"].chunks]
    ).dictionary_encode()
    source, target = np.split(endpoints.indices.to_numpy(), 2)
    n_nodes = len(endpoints.dictionary)
    weight = edges["weight"].to_numpy()
    share = damping * weight / np.bincount(source, weight, n_nodes)[source]
    rank = np.ones(n_nodes)
    for _ in range(math.ceil(math.log(TOLERANCE / 100, damping))):
        rank = 1 + np.bincount(target, share * rank[source], n_nodes)
    group = pa.repeat(edges["group"][0], n_nodes)
    return pa.table(
        {"group": group, "node": endpoints.dictionary, "rank": rank / rank.sum()}
    )


def _pagerank_distributed(edges: DataFrame, damping: float) -> DataFrame:
    def node_id(endpoint: str) -> Column:
        return F.struct("group", F.col(endpoint).alias("name"))

    def normalise(values: DataFrame) -> DataFrame:
        values = values.withColumn("group", F.col("node.group"))
        totals = values.groupBy("group").agg(F.sum("value").alias("total"))
        return null_safe_join(values, totals, ["group"]).select(
            "node", (F.col("value") / F.col("total")).alias("value")
        )

    out_weights = edges.groupBy("group", "source").agg(F.sum("weight").alias("given"))
    links = null_safe_join(edges, out_weights, ["group", "source"]).select(
        node_id("source").alias("node"),
        node_id("target").alias("target"),
        (F.col("weight") / F.col("given")).alias("share"),
    )
    nodes = edges.select(
        F.explode(F.array(node_id("source"), node_id("target"))).alias("node")
    ).distinct()
    ranks = normalise(
        propagate(
            normalise(nodes.withColumn("value", F.lit(1.0))), links, damping, F.sum
        )
    )
    return ranks.select(
        "node.group", F.col("node.name").alias("node"), F.col("value").alias("rank")
    )
