"""Silver layer: drop invalid rows, flatten nested fields, and derive the columns shared by all reports.

Records are not deduplicated by default; jobs that need unique records deduplicate explicitly.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.defaults import TOPICS
from matchlake.functions.dates import parse_date
from matchlake.functions.scores import outcome_label
from matchlake.functions.text import collapse_whitespace, has_any_phrase
from matchlake.operators.profiling import column_profile
from matchlake.operators.relational import (
    with_column_no_pushdown,
    flatten_structs,
    drop_null_rows,
)
from matchlake.operators.sieve import get_latest_records_prefiltered
from matchlake.plans import tables
from matchlake.plans.steps import (
    StepResult,
    log_previews,
    make_overwrite_steps,
    run_steps,
)
from matchlake.plans.topics import get_topics, set_topics
from matchlake.schemas import PUBLISH_TIME
from matchlake.storage.lake import Lake, Table

RESULT_COLUMNS = (
    "id",
    "country_id",
    "league_id",
    "season",
    "stage",
    "date",
    "match_api_id",
    "home_team_api_id",
    "away_team_api_id",
    "home_team_goal",
    "away_team_goal",
)
MATCH_DETAIL_COLUMNS = (
    "match_id",
    "match_date",
    "kick_off",
    "match_week",
    "home_score",
    "away_score",
)
MATCH_DETAIL_FIELD_PATHS = {
    "home_team": "home_team.home_team_name",
    "away_team": "away_team.away_team_name",
    "competition": "competition.competition_name",
    "season": "season.season_name",
    "stadium": "stadium.name",
}
EVENT_COLUMNS = (
    "id",
    "index",
    "period",
    "minute",
    "second",
    "event_type",
    "team",
    "player",
    "position",
    "location",
    "possession",
    "possession_team",
    "play_pattern",
    "duration",
    "under_pressure",
)
EVENT_FIELD_PATHS = {
    "event_type": "type.name",
    "team": "team.name",
    "player": "player.name",
    "position": "position.name",
    "possession_team": "possession_team.name",
    "play_pattern": "play_pattern.name",
}
SILVER_TO_BRONZE = {
    tables.SILVER_RESULTS: tables.BRONZE_RESULTS,
    tables.SILVER_MATCH_DETAILS: tables.BRONZE_MATCH_DETAILS,
    tables.SILVER_EVENTS: tables.BRONZE_EVENTS,
    tables.SILVER_NEWS: tables.BRONZE_NEWS,
}


def _score_columns(home_col: str, away_col: str) -> dict[str, Column]:
    return {
        "total_goals": F.col(home_col) + F.col(away_col),
        "resultado": outcome_label(F.col(home_col), F.col(away_col)),
    }


def conform_results(raw: DataFrame) -> DataFrame:
    """Conform results to the silver schema without dropping invalid rows. Unparseable dates become null."""
    parsed = with_column_no_pushdown(
        raw.select(*RESULT_COLUMNS), "date", parse_date(F.col("date"))
    )
    date_parts = {"year": F.year("date"), "month": F.month("date")}
    return parsed.withColumns(
        _score_columns("home_team_goal", "away_team_goal") | date_parts
    )


def is_valid_result() -> Column:
    """Return a predicate that checks whether a conformed result has both scores and a valid date."""
    return (
        F.col("home_team_goal").isNotNull()
        & F.col("away_team_goal").isNotNull()
        & F.col("date").isNotNull()
    )


def clean_results(raw: DataFrame) -> DataFrame:
    """Return the valid results, with total goals, outcome, year and month added."""
    return conform_results(raw).filter(is_valid_result())


def find_invalid_dates(raw: DataFrame) -> DataFrame:
    """Return the raw results whose date is non-null but unparseable. These must be corrected at the source."""
    return raw.filter(F.col("date").isNotNull() & parse_date(F.col("date")).isNull())


def clean_match_details(raw: DataFrame) -> DataFrame:
    """Flatten every version of the feed's matches and add total goals and outcome. Dates and times remain strings."""
    flattened = flatten_structs(raw, MATCH_DETAIL_FIELD_PATHS).select(
        *MATCH_DETAIL_COLUMNS, *MATCH_DETAIL_FIELD_PATHS
    )
    return flattened.withColumns(_score_columns("home_score", "away_score"))


def flatten_events(raw: DataFrame) -> DataFrame:
    """Replace each event's ``(id, name)`` structs with their names, leaving other columns unchanged."""
    return flatten_structs(raw, EVENT_FIELD_PATHS).drop("type")


def filter_typed_events(raw: DataFrame) -> DataFrame:
    """Return the flattened events that have a non-null event type."""
    return drop_null_rows(flatten_events(raw), "event_type")


def clean_events(raw: DataFrame, *carried: str) -> DataFrame:
    """Return the events that have a type, with the silver columns followed by any ``carried`` passthrough columns."""
    return filter_typed_events(raw).select(*EVENT_COLUMNS, *carried)


def filter_complete_articles(raw: DataFrame) -> DataFrame:
    """Return the articles whose title and content are both non-null."""
    return drop_null_rows(raw, "title", "content").withColumnRenamed(
        "publish_time", PUBLISH_TIME
    )


def filter_topics(
    df: DataFrame, column: str, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return the rows where ``column`` contains a topic as a substring (case-insensitive but accent-sensitive)."""
    lowercased = with_column_no_pushdown(df, "_lowered", F.lower(column))
    return lowercased.filter(has_any_phrase(F.col("_lowered"), topics)).drop("_lowered")


def filter_on_topic_articles(
    raw: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return the complete articles whose content mentions a topic, with text unchanged. Titles are not searched."""
    return filter_topics(filter_complete_articles(raw), "content", topics)


def clean_news(raw: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Return the on-topic articles with normalized whitespace, keeping all source columns."""
    normalized_cols = {
        "title": F.trim("title"),
        "content": collapse_whitespace(F.col("content")),
    }
    return filter_on_topic_articles(raw, topics).withColumns(normalized_cols)


def store_results(lake: Lake) -> int:
    """Quarantine results with unparseable dates, then overwrite the silver results."""
    raw = lake.read(tables.BRONZE_RESULTS)
    lake.replace(tables.INVALID_DATE_RESULTS, find_invalid_dates(raw))
    return lake.replace(tables.SILVER_RESULTS, clean_results(raw))


def store_events_once(lake: Lake, table: Table, raw: DataFrame, *carried: str) -> int:
    """Quarantine events without an id, then overwrite ``table`` with each event's latest version, if it has a type.

    Raw events loaded from files can include corrections. The greatest ``file_name`` holds the latest version.
    """
    lake.replace(tables.EVENTS_WITHOUT_ID, raw.filter(F.col("id").isNull()))
    with_file_name = (
        raw
        if "file_name" in raw.columns
        else raw.withColumn("file_name", F.lit(None).cast("string"))
    )
    versions = drop_null_rows(flatten_events(with_file_name), "id").select(
        *EVENT_COLUMNS, "match_id", "file_name"
    )
    versions = versions.withColumn("tie", F.xxhash64(*versions.columns))
    with lake.scratch() as scratch:
        latest = get_latest_records_prefiltered(
            scratch, versions, ["id"], ["file_name", "tie"]
        )
        events = drop_null_rows(latest, "event_type").select(
            *EVENT_COLUMNS, "match_id", *carried
        )
        return lake.replace(table, events, raw.count())


def build_silver(
    lake: Lake,
    *,
    topics: Sequence[str] | None = None,
    updatable: bool = False,
    resume: bool = False,
    preview: int = 0
) -> list[StepResult]:
    """Rebuild the four silver tables from the stored bronze tables, and log ``preview`` rows of each.

    ``topics`` replaces the lake's topic list. ``updatable`` deduplicates events by id so corrections can be merged.
    """
    if topics is not None:
        set_topics(lake, topics)
    steps = {
        tables.SILVER_RESULTS: partial(store_results, lake)
    } | make_overwrite_steps(
        lake,
        {
            tables.SILVER_MATCH_DETAILS: lambda: clean_match_details(
                lake.read(tables.BRONZE_MATCH_DETAILS)
            ),
            tables.SILVER_EVENTS: lambda: clean_events(lake.read(tables.BRONZE_EVENTS)),
            tables.SILVER_NEWS: lambda: clean_news(
                lake.read(tables.BRONZE_NEWS), get_topics(lake)
            ),
        },
    )
    if updatable:
        raw_events = lake.read(tables.BRONZE_EVENTS)
        steps[tables.SILVER_EVENTS] = partial(
            store_events_once, lake, tables.UPDATABLE_EVENTS, raw_events
        )
    step_results = run_steps(lake, steps, resume=resume)
    log_previews(lake, steps, preview)
    return step_results


def profile_silver(lake: Lake, preview: int = 0) -> DataFrame:
    """Return the ``table_name`` and ``column_profile`` of each stored silver table. Log ``preview`` rows of each."""
    log_previews(lake, SILVER_TO_BRONZE, preview)
    named_dfs = (
        (F.lit(table.name).alias("table_name"), lake.read(table))
        for table in SILVER_TO_BRONZE
    )
    profiles = (column_profile(df).select(name_col, "*") for name_col, df in named_dfs)
    return reduce(DataFrame.union, profiles)
