"""Expected threat (xT): the value of each pitch zone, and the value players add by moving the ball between zones.

A shot has value 1 if it scores and 0 otherwise. A pass or carry takes the threat of the zone where the
possession's next action occurs, or 0 if there is none. A zone's threat is the mean value of its actions.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.play import (
    CARRY,
    PASS,
    PITCH_WIDTH,
    SHOT,
    ZONE_SIZE,
    deduplicate_events,
    with_zone,
)
from matchlake.operators.ordering import plan_chunks, with_lead_columns
from matchlake.operators.relational import drop_null_rows
from matchlake.sources.inline import create_inline_table
from matchlake.storage.scratch import ScratchSpace, materialize

GOAL = "Goal"
_ZONES_ACROSS = PITCH_WIDTH // ZONE_SIZE


def zone_moves(events: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Materialize ``n_actions`` and ``n_goals`` per player, team and ``zone``, plus ``n_moves`` to each ``next_zone``.

    Actions are in-bounds passes, carries and shots by the team in possession, deduplicated by event ID.
    """
    in_possession = drop_null_rows(events, "index", "possession").filter(
        F.col("team") == F.col("possession_team")
    )
    is_shot = F.col("event_type") == SHOT
    actions = deduplicate_events(
        with_zone(in_possession.filter(F.col("event_type").isin(PASS, CARRY, SHOT))),
        "match_id",
        "possession",
        "index",
        "player",
        "team",
        (F.col("zone_x") * _ZONES_ACROSS + F.col("zone_y")).alias("zone"),
        is_shot.alias("is_shot"),
        (is_shot & F.col("shot.outcome.name").eqNullSafe(GOAL)).alias("is_goal"),
    )
    group_keys = ["player", "team", "zone"]
    with ScratchSpace(events.sparkSession) as scratch:
        actions = scratch.save(actions)
        counts = actions.groupBy(*group_keys).agg(
            F.count("*").alias("n_actions"), F.count_if("is_goal").alias("n_goals")
        )
        chunk_plan = plan_chunks(
            actions, ["match_id", "possession"], ["index", "id"], chunk_size
        )
        transitions = with_lead_columns(actions, chunk_plan, ["zone"])
        moves = (
            transitions.filter(~F.col("is_shot"))
            .groupBy(*group_keys, "next_zone")
            .agg(F.count("*").alias("n_moves"))
        )
        return materialize(counts.unionByName(moves, allowMissingColumns=True))


def zone_threats(moves: DataFrame) -> DataFrame:
    """Return ``(zone, zone_x, zone_y, n_actions, threat)`` for each zone with at least one action.

    Transition counts between the 96 zones form a small linear system. It has a unique solution because every
    possession ends.
    """
    zone_counts = (
        moves.groupBy("zone", "next_zone")
        .sum("n_actions", "n_goals", "n_moves")
        .collect()
    )
    totals = sorted(
        (zone, n_actions, n_goals)
        for zone, next_zone, n_actions, n_goals, _ in zone_counts
        if next_zone is None
    )
    zones, n_actions, n_goals = np.array(totals, int).reshape(-1, 3).T
    coefficients = np.diag(n_actions.astype(float))
    for zone, next_zone, *_, n_moves in zone_counts:
        if next_zone is not None:
            coefficients[*np.searchsorted(zones, [zone, next_zone])] -= n_moves
    columns = (
        zones,
        *np.divmod(zones, _ZONES_ACROSS),
        n_actions,
        np.linalg.solve(coefficients, n_goals),
    )
    rows = zip(*(column.tolist() for column in columns))
    return create_inline_table(
        moves.sparkSession,
        rows,
        "zone int, zone_x int, zone_y int, n_actions bigint, threat double",
    )


def player_threat(moves: DataFrame, threats: DataFrame) -> DataFrame:
    """Count each player's actions and sum the threat before and after them. The difference is the threat added."""
    origin_threats = F.broadcast(threats.select("zone", "threat"))
    destination_threats = origin_threats.toDF("next_zone", "next_threat")
    moves_with_threat = (
        drop_null_rows(moves, "player")
        .join(origin_threats, "zone")
        .join(destination_threats, "next_zone", "left")
    )
    return moves_with_threat.groupBy("player", "team").agg(
        F.sum("n_actions").alias("n_actions"),
        F.sum(F.col("n_actions") * F.col("threat")).alias("threat_before"),
        F.sum(F.coalesce(F.col("n_moves") * F.col("next_threat"), "n_goals")).alias(
            "threat_after"
        ),
    )
