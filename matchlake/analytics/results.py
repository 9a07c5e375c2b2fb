"""Reports on valid match results: league standings, form, head-to-head records and the opponent graph."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.defaults import AWAY_WIN, DRAW, HOME_WIN
from matchlake.functions.scores import league_points
from matchlake.operators.graphs import connected_components, propagate
from matchlake.operators.ordering import CHUNK_COLUMN, plan_chunks
from matchlake.operators.relational import null_safe_join, drop_null_rows
from matchlake.storage.scratch import materialize

FORM_MATCHES = 5
_HOME = "home_team_api_id"
_AWAY = "away_team_api_id"
_TEAM = "team_api_id"


def monthly_outcomes(results: DataFrame) -> DataFrame:
    """Aggregate home wins, draws, away wins and goals by calendar month."""
    outcomes = {"home_wins": HOME_WIN, "draws": DRAW, "away_wins": AWAY_WIN}
    monthly_totals = results.groupBy("year", "month").agg(
        F.count("*").alias("total_partidos"),
        *(
            F.count_if(F.col("resultado") == label).alias(name)
            for name, label in outcomes.items()
        ),
        F.sum("total_goals").alias("total_goles"),
    )
    return monthly_totals.withColumn(
        "home_win_share", F.col("home_wins") / F.col("total_partidos")
    )


def explode_team_sides(results: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each match into one row per team, dropping matches with null or identical team IDs."""

    def build_side_struct(
        team_col: str, opponent_col: str, scored_col: str, conceded_col: str
    ) -> Column:
        fields = {
            _TEAM: team_col,
            "opponent": opponent_col,
            "scored": scored_col,
            "conceded": conceded_col,
        }
        return F.struct(*(F.col(column).alias(name) for name, column in fields.items()))

    home = build_side_struct(_HOME, _AWAY, "home_team_goal", "away_team_goal")
    away = build_side_struct(_AWAY, _HOME, "away_team_goal", "home_team_goal")
    sides = results.filter(F.col(_HOME) != F.col(_AWAY)).select(
        *extra_cols, F.inline(F.array(home, away))
    )
    return sides.withColumn("points", league_points(F.col("scored"), F.col("conceded")))


def _team_record_aggregates(
    played: str, won: str, drawn: str, lost: str, scored: str, conceded: str
) -> list[Column]:
    """Build team record aggregates over ``explode_team_sides`` output, using the arguments as column aliases."""
    return [
        F.count("*").alias(played),
        F.count_if(F.col("scored") > F.col("conceded")).alias(won),
        F.count_if(F.col("scored") == F.col("conceded")).alias(drawn),
        F.count_if(F.col("scored") < F.col("conceded")).alias(lost),
        F.sum("scored").alias(scored),
        F.sum("conceded").alias(conceded),
    ]


def league_standings(results: DataFrame) -> DataFrame:
    """Rank teams per league and season by points, goal difference and goals scored, over home and away matches.

    Teams tied on all three share a rank. The window runs over distinct combinations of these values rather than
    over teams. A season is short, so there are few combinations regardless of the number of teams.
    """
    league_keys = ["league_id", "season"]
    sides = explode_team_sides(drop_null_rows(results, *league_keys), *league_keys)
    record_aggs = _team_record_aggregates(
        "played", "won", "drawn", "lost", "goals_for", "goals_against"
    )
    team_totals = materialize(
        sides.groupBy(*league_keys, _TEAM).agg(
            *record_aggs, F.sum("points").alias("points")
        )
    )

    rank_cols = ["points", "goal_difference", "goals_for"]
    teams = team_totals.withColumn(
        "goal_difference", F.col("goals_for") - F.col("goals_against")
    )
    n_ahead = F.sum("count").over(
        Window.partitionBy(*league_keys).orderBy(*map(F.desc, rank_cols))
    ) - F.col("count")
    ranks = (
        teams.groupBy(*league_keys, *rank_cols)
        .count()
        .select(*league_keys, *rank_cols, (n_ahead + 1).cast("int").alias("place"))
    )
    return null_safe_join(teams, ranks, [*league_keys, *rank_cols]).drop(
        "goal_difference"
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of opponents, from the perspective of the team with the lower ID."""
    sides = explode_team_sides(results, "date").filter(F.col(_TEAM) < F.col("opponent"))
    return sides.groupBy(
        F.col(_TEAM).alias("team_a"), F.col("opponent").alias("team_b")
    ).agg(
        *_team_record_aggregates(
            "played", "wins_a", "draws", "wins_b", "goals_a", "goals_b"
        ),
        F.max("date").alias("last_day"),
    )


def home_advantage(results: DataFrame) -> DataFrame:
    """Compute each team's home and away points per match. Their difference shows the bias in home-only statistics."""

    def build_venue_aggs(venue: str, is_at_venue: Column) -> tuple[Column, Column]:
        points = F.when(is_at_venue, F.col("points"))
        return F.count(points).alias(f"{venue}_played"), F.avg(points).alias(
            f"{venue}_points_per_match"
        )

    is_home = F.col(_TEAM) == F.col(_HOME)
    teams = (
        explode_team_sides(results, _HOME)
        .groupBy(_TEAM)
        .agg(*build_venue_aggs("home", is_home), *build_venue_aggs("away", ~is_home))
    )
    return teams.withColumn(
        "advantage", F.col("home_points_per_match") - F.col("away_points_per_match")
    )


def team_form(results: DataFrame, piece_rows: int | None = None) -> DataFrame:
    """Compute each team's pre-match form: points from its last five matches, unbeaten run and rest days.

    Teams with more than ``piece_rows`` matches are processed in chunks; see ``operators.ordering``.
    """
    sides = explode_team_sides(results, "date", "id").select(
        _TEAM, "date", "id", "points"
    )
    chunk_plan = plan_chunks(sides, [_TEAM], ["date", "id"], piece_rows)
    window = chunk_plan.window()
    numbered = chunk_plan.assign(sides).withColumn("nth", F.row_number().over(window))
    numbered = numbered.withColumn("loss", F.when(F.col("points") == 0, F.col("nth")))
    form_within_chunk = numbered.withColumns(
        {
            "recent_points": F.sum("points").over(
                window.rowsBetween(-FORM_MATCHES, -1)
            ),
            "last_loss": F.max("loss").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "last_day": F.lag("date").over(window),
        }
    )

    zero, row_num = F.lit(0), F.col("nth")
    carryover_points = sum(
        F.coalesce(
            F.when(
                row_num + lookback <= FORM_MATCHES, F.get("points_before", lookback)
            ),
            zero,
        )
        for lookback in range(FORM_MATCHES)
    )
    run_offset = F.coalesce(-F.col("last_loss"), "run_before", zero)
    return chunk_plan.join_carry(
        form_within_chunk, _get_form_before_chunks(numbered, window)
    ).select(
        "id",
        _TEAM,
        F.col("date").alias("match_day"),
        "points",
        (F.coalesce("recent_points", zero) + carryover_points)
        .cast("int")
        .alias("form_points"),
        (row_num - 1 + run_offset).cast("int").alias("unbeaten_run"),
        F.datediff("date", F.coalesce("last_day", "day_before")).alias("rest_days"),
    )


def _get_form_before_chunks(numbered: DataFrame, window: WindowSpec) -> DataFrame:
    """For chunked teams, return the recent points (latest first), unbeaten run and last date before each chunk."""
    chunk_size = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    chunked_rows = numbered.filter(F.col(CHUNK_COLUMN) > 0).withColumn(
        "from_end", chunk_size - F.col("nth")
    )
    trailing_points = F.when(
        F.col("from_end") < FORM_MATCHES, F.struct("nth", "points")
    )
    chunk_stats = chunked_rows.groupBy(_TEAM, CHUNK_COLUMN).agg(
        F.count("*").alias("size"),
        F.max("loss").alias("loss"),
        F.max("date").alias("day"),
        F.array_sort(F.collect_list(trailing_points))["points"].alias("points"),
    )
    team_window = Window.partitionBy(_TEAM).orderBy(CHUNK_COLUMN)
    preceding_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = team_window.rowsBetween(-FORM_MATCHES, -1)
    offset = F.col("offset")
    return chunk_stats.withColumn(
        "offset", F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
    ).select(
        _TEAM,
        CHUNK_COLUMN,
        F.reverse(F.flatten(F.collect_list("points").over(recent_window))).alias(
            "points_before"
        ),
        (
            offset
            - F.coalesce(F.max(offset + F.col("loss")).over(preceding_window), F.lit(0))
        ).alias("run_before"),
        F.lag("day").over(team_window).alias("day_before"),
    )


def team_strength_ratings(results: DataFrame, base_weight: float = 0.5) -> DataFrame:
    """Rate each team as a weighted average of its points per match and its opponents' mean rating."""
    grouped_pairs = explode_team_sides(results).groupBy(_TEAM, "opponent")
    pair_totals = materialize(
        grouped_pairs.agg(F.count("*").alias("met"), F.sum("points").alias("points"))
    )
    teams = pair_totals.groupBy(_TEAM).agg(
        F.sum("met").alias("played"),
        (F.sum("points") / F.sum("met")).alias("points_per_match"),
    )
    edges = null_safe_join(pair_totals, teams, [_TEAM]).select(
        F.col("opponent").alias("node"),
        F.col(_TEAM).alias("target"),
        (F.col("met") / F.col("played")).alias("share"),
    )
    base_ratings = teams.select(
        F.col(_TEAM).alias("node"),
        (F.col("points_per_match") * base_weight).alias("value"),
    )
    ratings = propagate(base_ratings, edges, 1 - base_weight, F.max, mutual=True)
    return teams.join(ratings.toDF(_TEAM, "rating"), _TEAM)


def connected_team_groups(results: DataFrame) -> DataFrame:
    """Find the connected components of the opponent graph. Ratings are only comparable within a component."""
    edge_cols = (F.least(_HOME, _AWAY).alias("a"), F.greatest(_HOME, _AWAY).alias("b"))
    edges = materialize(results.select(*edge_cols).distinct())
    teams = drop_null_rows(
        edges.select(F.explode(F.array("a", "b")).alias(_TEAM)), _TEAM
    ).distinct()
    components = connected_components(edges).toDF(_TEAM, "group_id")
    members = teams.join(components, _TEAM, "left").withColumn(
        "group_id", F.coalesce("group_id", _TEAM)
    )
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return null_safe_join(members, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
