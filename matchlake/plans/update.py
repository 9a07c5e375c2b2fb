"""Propagate deliveries from all three sources through an existing lake, from silver to the cluster tables."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.plans import gold, incremental, silver, tables
from matchlake.plans.analysis import segmentation_steps
from matchlake.plans.press_tables import add_press_files, current_mentions
from matchlake.plans.steps import make_overwrite_steps, run_steps, memoize
from matchlake.session import run_concurrently
from matchlake.sources.json_files import (
    select_bad_files,
    explode_json_records,
    parse_json_files,
)
from matchlake.storage.lake import BUCKET, Lake

# The column summed to produce each table's control total in the report.
CONTROL_TOTAL_COLUMNS = {
    tables.SILVER_RESULTS: "total_goals",
    tables.SILVER_MATCH_DETAILS: "total_goals",
    tables.SILVER_EVENTS: "duration",
    tables.SILVER_NEWS: None,
    tables.LEAGUE_STATS: "total_goles",
    tables.TEAM_STATS: "total_goles_marcados",
    tables.EVENT_TYPE_STATS: "total_eventos",
    tables.PLAYER_STATS: "total_acciones",
    tables.PLAYER_EVENT_STATS: "duracion_media",
    tables.PLAYER_PRESS: "menciones_prensa",
    tables.GOLD_NEWS: None,
    tables.KEYWORDS: "frecuencia",
    tables.TEAM_CLUSTERS: "partidos_local",
    tables.PLAYER_CLUSTERS: "total_acciones",
}


class Deliveries(NamedTuple):
    """Input received since the lake was built: a change log of results and three DataFrames of files."""

    match_updates: DataFrame
    match_files: DataFrame
    event_files: DataFrame
    news_files: DataFrame


def update_lake(
    lake: Lake, deliveries: Deliveries, names: DataFrame | None = None
) -> DataFrame:
    """Merge the deliveries into silver, update gold, fit both segmentations, and return ``lake_totals``.

    The lake must have been built as ``updatable``. Missing running aggregates for the silver tables are computed
    first. Each merge then adjusts them for the rows it inserts and replaces, so gold is derived without rescanning
    silver. Every merge records what it has applied, so repeating the call also resumes an interrupted run.
    """
    if BUCKET not in lake.schema(tables.UPDATABLE_EVENTS).names:
        raise ValueError(
            f"{lake.root} can't take corrected events: build its silver layer as updatable"
        )
    mergers = incremental.results_merger(lake), incremental.events_merger(
        lake, tables.UPDATABLE_EVENTS
    )
    run_concurrently(
        lake.spark, (merger.start_tally for merger in mergers if merger.tally() is None)
    )
    run_concurrently(
        lake.spark,
        [
            partial(incremental.merge_results, lake, deliveries.match_updates),
            partial(_append_match_files, lake, deliveries.match_files),
            partial(
                incremental.merge_events,
                lake,
                deliveries.event_files,
                tables.UPDATABLE_EVENTS,
            ),
            partial(add_press_files, lake, deliveries.news_files),
            partial(_quarantine_invalid_dates, lake, deliveries.match_updates),
        ],
    )
    _update_gold(
        lake,
        *(merger.tally() for merger in mergers),
        gold.watch_list(lake.spark) if names is None else names,
    )
    run_steps(lake, segmentation_steps(lake))
    return lake_totals(lake)


def lake_totals(lake: Lake) -> DataFrame:
    """Return ``(layer, table_name, n_rows, total)`` for each silver and gold table in ``CONTROL_TOTAL_COLUMNS``."""
    return reduce(
        DataFrame.union,
        (
            lake.read(table).agg(
                F.lit(table.layer).alias("layer"),
                F.lit(table.name).alias("table_name"),
                F.count("*").alias("n_rows"),
                (F.coalesce(F.sum(column), F.lit(0)) if column else F.lit(None))
                .cast("double")
                .alias("total"),
            )
            for table, column in CONTROL_TOTAL_COLUMNS.items()
        ),
    )


def _roll_up_subtotals(
    subtotals: DataFrame, key: Sequence[str], count_col: str, *sum_cols: str
) -> DataFrame:
    """Sum the subtotals by ``key``, keeping only groups with a positive net row count."""
    return (
        subtotals.groupBy(*key)
        .agg(*(F.sum(name).alias(name) for name in (count_col, *sum_cols)))
        .filter(F.col(count_col) > 0)
    )


def _update_gold(
    lake: Lake, goals: DataFrame, activity: DataFrame, names: DataFrame
) -> None:
    league_totals = _roll_up_subtotals(
        goals, gold.LEAGUE_SEASON_KEY, "partidos", *gold.GOAL_SUM_COLUMNS
    )
    team_totals = _roll_up_subtotals(
        goals, gold.HOME_TEAM_KEY, "partidos", *gold.GOAL_SUM_COLUMNS
    )
    leagues, countries, teams = map(
        lake.read, (tables.BRONZE_LEAGUES, tables.BRONZE_COUNTRIES, tables.BRONZE_TEAMS)
    )
    activity = _roll_up_subtotals(
        activity,
        gold.BY_PLAYER_AND_TYPE.key,
        *activity.drop(*gold.BY_PLAYER_AND_TYPE.key).columns,
    )
    with lake.scratch() as scratch:
        get_subtotals = memoize(lambda: scratch.save(activity))
        run_steps(
            lake,
            make_overwrite_steps(
                lake,
                {
                    tables.LEAGUE_STATS: lambda: (
                        gold.describe_league_seasons(
                            league_totals, leagues, countries
                        ).drop(*gold.GOAL_SUM_COLUMNS)
                    ),
                    tables.TEAM_STATS: lambda: gold.team_stats_from_totals(
                        team_totals, teams
                    ),
                    tables.EVENT_TYPE_STATS: lambda: gold.BY_EVENT_TYPE.from_subtotals(
                        get_subtotals()
                    ),
                    tables.PLAYER_STATS: lambda: gold.BY_PLAYER.from_subtotals(
                        get_subtotals()
                    ),
                    tables.PLAYER_EVENT_STATS: lambda: gold.BY_PLAYER_AND_TYPE.from_totals(
                        get_subtotals()
                    ),
                },
            ),
        )
    players = lake.read(tables.PLAYER_STATS)
    lake.replace(
        tables.PLAYER_PRESS,
        gold.with_mentions(players, names, current_mentions(lake, names)),
    )


def _quarantine_invalid_dates(lake: Lake, updates: DataFrame) -> None:
    incremental.quarantine_records(
        lake,
        tables.INVALID_DATE_UPDATES,
        ["update_id"],
        silver.find_invalid_dates(updates).distinct(),
    )


def _append_match_files(lake: Lake, files: DataFrame) -> None:
    def process_match_files(new_files: DataFrame) -> DataFrame:
        parsed = parse_json_files(new_files, schemas.MATCH_DETAILS)
        incremental.quarantine_records(
            lake,
            tables.REJECTED_MATCH_DELIVERIES,
            ["file_name"],
            select_bad_files(parsed),
        )
        return silver.clean_match_details(explode_json_records(parsed))

    incremental.append_files(
        lake, tables.SILVER_MATCH_DETAILS, files, process_match_files
    )
