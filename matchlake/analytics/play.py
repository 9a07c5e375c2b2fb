"""Reports on the event feed. Inputs are flattened, typed events that retain their match, pass and shot columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.defaults import SEED, SKETCH_BITS
from matchlake.functions.dates import parse_date
from matchlake.operators.graphs import pagerank_by_group
from matchlake.operators.ordering import plan_chunks, with_lead_columns
from matchlake.operators.relational import (
    flatten_structs,
    null_safe_join,
    get_latest_records,
    drop_null_rows,
    share_of_group,
    top_n_per_group,
)
from matchlake.plans.silver import MATCH_DETAIL_FIELD_PATHS
from matchlake.storage.scratch import materialize

PASS, CARRY, SHOT = "Pass", "Carry", "Shot"
PITCH_LENGTH, PITCH_WIDTH, ZONE_SIZE = 120, 80, 10
# Maximum rank error of approximate quantiles, as a fraction of the row count.
QUANTILE_ERROR = 0.0005
EVENTS_PER_TASK = 200_000
_EVENTS_PER_CHUNK = 64


def deduplicate_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per event id with the given columns.

    Rows that share an id are exact duplicates, so a ``distinct`` on just the selected columns is enough, and
    drops duplicates before the shuffle.
    """
    return events.select("id", *columns).distinct()


def get_latest_match_details(details: DataFrame, *columns: str) -> DataFrame:
    """Flatten the feed's raw match records and return the given columns from each match's latest version."""
    flattened = flatten_structs(details, MATCH_DETAIL_FIELD_PATHS).select(
        "match_id", "last_updated", *columns
    )
    return get_latest_records(flattened, ["match_id"], ["last_updated"]).drop(
        "last_updated"
    )


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _is_pass_completed() -> Column:
    return F.col("pass.outcome.name").isNull()


def match_team_summary(events: DataFrame, details: DataFrame) -> DataFrame:
    """Count events, passes and shots per match and team, adding venue and score where match details exist."""
    team_events = deduplicate_events(
        drop_null_rows(events, "team"), "match_id", "team", "event_type"
    )
    team_stats = team_events.groupBy("match_id", "team").agg(
        F.count("*").alias("total_eventos"),
        F.count_if(_is_event_type(PASS)).alias("n_passes"),
        F.count_if(_is_event_type(SHOT)).alias("n_shots"),
    )
    team_stats = team_stats.withColumn(
        "event_share", share_of_group("total_eventos", "match_id")
    )
    matches = get_latest_match_details(
        details, "competition", "home_team", "away_team", "home_score", "away_score"
    )

    def select_by_venue(home: Column, away: Column) -> Column:
        return F.when(F.col("team") == F.col("home_team"), home).when(
            F.col("team") == F.col("away_team"), away
        )

    return team_stats.join(matches, "match_id", "left").select(
        *team_stats.columns,
        "competition",
        select_by_venue(F.lit("home"), F.lit("away")).alias("venue"),
        select_by_venue(F.col("home_score"), F.col("away_score")).alias("goals_for"),
        select_by_venue(F.col("away_score"), F.col("home_score")).alias(
            "goals_against"
        ),
    )


def player_club_spells(events: DataFrame, details: DataFrame) -> DataFrame:
    """Return the first and last match date, match count and actions per match for each player and team.

    Actions are averaged per match because totals mostly reflect feed coverage. Matches with no details
    or an unparseable date are counted, but don't affect the date range.
    """
    key = ("player", "team", "match_id")
    appearances = (
        deduplicate_events(drop_null_rows(events, "player", "team"), *key)
        .groupBy(*key)
        .count()
    )
    match_dates = get_latest_match_details(details, "match_date").withColumn(
        "day", parse_date(F.col("match_date"))
    )
    return (
        null_safe_join(appearances, match_dates, ["match_id"], "left")
        .groupBy("player", "team")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_matches"),
            F.avg("count").alias("actions_per_match"),
        )
    )


def possession_chains(events: DataFrame) -> DataFrame:
    """Return one row per possession with its team, opening play pattern, last event type and duration.

    Events are shuffled once, partitioned by small chunks of a possession. Each chunk is deduplicated and partially
    aggregated in place, so only aggregates are shuffled again and long possessions are spread across tasks. Events are
    counted first to cap each task at about ``EVENTS_PER_TASK``, regardless of the session's shuffle partition count.
    """
    clock_seconds = (F.col("minute") * 60 + F.col("second")).alias("clock")
    chunk_id = F.floor(F.col("index") / _EVENTS_PER_CHUNK).alias("stretch")
    valid_events = drop_null_rows(events, "possession", "index")
    n_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism,
        valid_events.count() // EVENTS_PER_TASK + 1,
    )
    distinct_events = (
        valid_events.select(
            "id",
            "match_id",
            "possession",
            "index",
            "event_type",
            "possession_team",
            "play_pattern",
            clock_seconds,
            chunk_id,
        )
        .repartition(n_partitions, "match_id", "possession", "stretch")
        .distinct()
    )
    possessions = distinct_events.groupBy("match_id", "possession").agg(
        F.min(F.struct("index", "id", "possession_team", "play_pattern")).alias(
            "first"
        ),
        F.max(F.struct("index", "id", "event_type"))["event_type"].alias("last_type"),
        F.count("*").alias("n_events"),
        F.count_if(_is_event_type(PASS)).alias("n_passes"),
        F.bool_or(_is_event_type(SHOT)).alias("has_shot"),
        (F.max("clock") - F.min("clock")).alias("span_seconds"),
    )
    return possessions.select(
        "match_id",
        "possession",
        "first.possession_team",
        "first.play_pattern",
        "last_type",
        "n_events",
        "n_passes",
        "has_shot",
        "span_seconds",
    )


def with_zone(events: DataFrame) -> DataFrame:
    """Filter to events on the pitch and add their ``zone_x`` and ``zone_y`` on a 12 by 8 grid."""
    x, y = F.get("location", 0), F.get("location", 1)

    def to_zone_index(coordinate: Column, extent: int) -> Column:
        return F.least(
            F.floor(coordinate / ZONE_SIZE), F.lit(extent // ZONE_SIZE - 1)
        ).cast("int")

    on_pitch = events.filter(x.between(0, PITCH_LENGTH) & y.between(0, PITCH_WIDTH))
    return on_pitch.withColumns(
        {
            "zone_x": to_zone_index(x, PITCH_LENGTH),
            "zone_y": to_zone_index(y, PITCH_WIDTH),
        }
    )


def pitch_zone_activity(events: DataFrame) -> DataFrame:
    """Count each team's events per zone of a 12 by 8 grid, for heat maps. Events off the pitch are excluded."""
    zoned_events = deduplicate_events(
        with_zone(drop_null_rows(events, "team")), "team", "zone_x", "zone_y"
    )
    counts = zoned_events.groupBy("team", "zone_x", "zone_y").agg(
        F.count("*").alias("total_eventos")
    )
    return counts.withColumn("share", share_of_group("total_eventos", "team"))


def player_pressure_profile(events: DataFrame) -> DataFrame:
    """Count each player's actions under pressure and compute pass completion rates with and without pressure."""
    actions = deduplicate_events(
        drop_null_rows(events, "player"),
        "player",
        "team",
        F.col("under_pressure").eqNullSafe(True).alias("pressed"),
        F.when(_is_event_type(PASS), _is_pass_completed().cast("int")).alias(
            "completed"
        ),
    )
    pressed = F.col("pressed")
    completed = F.col("completed")
    return actions.groupBy("player", "team").agg(
        F.count("*").alias("total_acciones"),
        F.count_if(pressed).alias("n_pressed"),
        F.count(completed).alias("n_passes"),
        F.avg(F.when(pressed, completed)).alias("completion_pressed"),
        F.avg(F.when(~pressed, completed)).alias("completion_free"),
    )


def event_transitions(events: DataFrame, chunk_size: int | None = None) -> DataFrame:
    """Compute each team's transition probabilities between consecutive event types within a match period.

    Periods with more than ``chunk_size`` events are processed in chunks; see ``operators.ordering``.
    """
    valid_events = drop_null_rows(events, "index", "period", "team")
    chunk_plan = plan_chunks(
        valid_events, ["match_id", "period"], ["index", "id"], chunk_size
    )
    projected = valid_events.select(
        "id", "match_id", "period", "index", "team", "event_type"
    )
    transitions = with_lead_columns(
        projected, chunk_plan, ["team", "event_type"], distinct=True
    )
    transitions = transitions.withColumnsRenamed(
        {"event_type": "from_type", "next_event_type": "to_type"}
    )
    counts = transitions.groupBy("team", "from_type", "to_type").agg(
        F.count("*").alias("n_steps"),
        F.count_if(F.col("team") == F.col("next_team")).alias("n_same_team"),
    )
    return counts.withColumn(
        "probability", share_of_group("n_steps", "team", "from_type")
    )


def _get_distinct_passes(events: DataFrame) -> DataFrame:
    """Return deduplicated passes between two different, non-null players of a team."""
    passes = events.filter(
        _is_event_type(PASS)
        & F.col("team").isNotNull()
        & (F.col("player") != F.col("pass.recipient.name"))
    )
    player_cols = (
        F.col("player").alias("passer"),
        F.col("pass.recipient.name").alias("recipient"),
    )
    return deduplicate_events(
        passes,
        "match_id",
        "team",
        *player_cols,
        _is_pass_completed().alias("completed"),
    )


def pass_network(events: DataFrame) -> DataFrame:
    """Count passes, completed passes and distinct matches for each team, passer and recipient."""
    return (
        _get_distinct_passes(events)
        .groupBy("team", "passer", "recipient")
        .agg(
            F.count("*").alias("n_passes"),
            F.count_if("completed").alias("n_completed"),
            F.count_distinct("match_id").alias("n_matches"),
        )
    )


def pass_centrality(events: DataFrame) -> DataFrame:
    """Compute player centrality as weighted PageRank over each team's completed passes."""
    completed_counts = (
        _get_distinct_passes(events)
        .filter("completed")
        .groupBy("team", "passer", "recipient")
        .count()
    )
    edges = materialize(completed_counts.toDF("group", "source", "target", "weight"))

    def sum_passes(endpoint: str) -> Column:
        return F.sum(F.when(F.col("end") == endpoint, F.col("weight")).otherwise(0))

    endpoints = edges.unpivot(["group", "weight"], ["source", "target"], "end", "node")
    players = endpoints.groupBy("group", "node").agg(
        sum_passes("source"), sum_passes("target")
    )
    ranked = players.join(pagerank_by_group(edges), ["group", "node"])
    return ranked.toDF(
        "team", "player", "passes_given", "passes_received", "centrality"
    )


def event_sample_by_type(
    events: DataFrame, n_per_type: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a deterministic stratified sample of up to ``n_per_type`` events per type, with sampling weights.

    Events are selected by a hash of their id, so the sample is independent of row order, partitioning and duplicates.
    """
    distinct_events = deduplicate_events(
        events, "match_id", "event_type", "team", "player"
    )
    sample = top_n_per_group(
        distinct_events,
        ["event_type"],
        [F.xxhash64("id", F.lit(seed)), F.col("id")],
        n_per_type,
    )
    # Count the same deduplicated rows so that the sample and the counts share one scan and one shuffle.
    type_counts = distinct_events.groupBy("event_type").agg(F.count("*").alias("size"))
    weight = F.col("size") / F.least(F.col("size"), F.lit(n_per_type))
    return null_safe_join(sample, type_counts, ["event_type"]).select(
        *distinct_events.columns, weight.alias("weight")
    )


def approx_duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of each event type, using mergeable sketches to avoid a sort."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles_agg = F.percentile_approx(
        "duration", list(percentiles.values()), round(1 / QUANTILE_ERROR)
    ).alias("quantiles")
    type_stats = events.groupBy("event_type").agg(
        F.count("duration").alias("n_durations"), quantiles_agg
    )
    quantile_cols = (
        F.get("quantiles", i).alias(name) for i, name in enumerate(percentiles)
    )
    return type_stats.select("event_type", "n_durations", *quantile_cols)


def approx_active_players(events: DataFrame, details: DataFrame) -> DataFrame:
    """Estimate the feed's distinct player count per competition and season, per competition and overall.

    Each season gets one HyperLogLog sketch, and the higher rollup levels union those sketches.
    """
    appearances = drop_null_rows(events, "player").groupBy("match_id", "player").count()
    enriched = null_safe_join(
        appearances,
        get_latest_match_details(details, "competition", "season"),
        ["match_id"],
        "left",
    )
    season_sketches = enriched.groupBy("competition", "season").agg(
        F.sum("count").alias("count"),
        F.hll_sketch_agg(F.xxhash64("player"), SKETCH_BITS).alias("players"),
    )
    level = F.when(F.grouping("competition") == 1, "all").when(
        F.grouping("season") == 1, "competition"
    )
    rolled_up = season_sketches.rollup("competition", "season").agg(
        level.otherwise("season").alias("level"),
        F.sum("count").alias("total_eventos"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("n_players"),
    )
    return rolled_up.select(
        "level", "competition", "season", "total_eventos", "n_players"
    )
