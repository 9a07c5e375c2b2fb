"""Incremental updates to stored tables from change logs and newly delivered files.

Each merge writes receipts (records of the applied changes) in the same commit as its rows. Merges are therefore
idempotent: duplicate changes, out-of-order changes and retries after an interruption all give the same result.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators.relational import (
    null_safe_join,
    get_latest_records,
    drop_null_rows,
)
from matchlake.operators.sieve import get_latest_records_prefiltered
from matchlake.plans import gold, silver, tables
from matchlake.plans.topics import get_topics
from matchlake.session import run_concurrently
from matchlake.sources.csv_files import parse_csv_records
from matchlake.sources.json_files import BAD_STATUSES, parse_json_files
from matchlake.storage.lake import Lake, Table
from matchlake.storage.merge import SIGN_COLUMN, Merger
from matchlake.storage.scratch import ScratchSpace

_TEAM_SUM_COLUMNS = ("partidos_local", "total_goles_marcados", "total_goles_recibidos")
_EVENT_VERSION = ("delivered_at", "file_name", "place_in_file")
# Number of consecutive result ids per receipt partition.
_RESULT_SPAN = 1024


def _get_unapplied_changes(
    scratch: ScratchSpace,
    latest: DataFrame,
    applied: DataFrame,
    version_cols: Sequence[str],
) -> DataFrame | None:
    """Return the ``latest`` changes that are newer than any applied version of their id, or ``None`` if none are."""
    applied_versions = applied.select(
        F.col("id").alias("_id"), F.struct(*version_cols).alias("_version")
    )
    is_applied = (F.col("id") == F.col("_id")) & (
        F.col("_version") >= F.struct(*version_cols)
    )
    pending = latest.join(applied_versions, is_applied, "left_anti")
    return _materialize_if_nonempty(scratch, drop_null_rows(pending, "id"))


def get_unapplied_files(
    scratch: ScratchSpace, merger: Merger, files: DataFrame
) -> DataFrame | None:
    """Materialize and return the files whose ``file_name`` has no receipt, or ``None`` if there are none."""
    applied = merger.receipts(files.select("file_name"))
    return _materialize_if_nonempty(
        scratch, files.join(applied, "file_name", "left_anti")
    )


def _materialize_if_nonempty(scratch: ScratchSpace, df: DataFrame) -> DataFrame | None:
    materialized, metrics = scratch.save_measured(df, n=F.count("*"))
    return materialized if metrics["n"] else None


def append_files(
    lake: Lake,
    table: Table,
    files: DataFrame,
    rows_of: Callable[[DataFrame], DataFrame],
) -> None:
    """Transform the files not yet ingested into ``table`` with ``rows_of`` and append the resulting rows."""
    merger = Merger(lake, table, receipt_key="file_name")
    with lake.scratch() as scratch:
        if (new_files := get_unapplied_files(scratch, merger, files)) is not None:
            merger.append(rows_of(new_files), new_files.select("file_name"))


def quarantine_records(
    lake: Lake, quarantine_table: Table, key: Sequence[str], rejected: DataFrame
) -> None:
    """Upsert rejected records into a quarantine table by ``key``, so that redeliveries don't create duplicates."""
    if lake.has(quarantine_table):
        Merger(lake, quarantine_table, key).upsert(rejected)
    else:
        lake.replace(quarantine_table, rejected)


def results_merger(lake: Lake) -> Merger:
    """Return a merger for the silver results that maintains ``gold.goal_totals`` by league season and home team."""
    key = gold.LEAGUE_SEASON_KEY + gold.HOME_TEAM_KEY
    aggregate_goals = partial(gold.goal_totals, key=key, weight=F.col(SIGN_COLUMN))
    return Merger(
        lake,
        tables.SILVER_RESULTS,
        ["id"],
        receipt_span=_RESULT_SPAN,
        tally=aggregate_goals,
        tally_key=key,
    )


def events_merger(lake: Lake, table: Table) -> Merger:
    """Return a merger for an events table that maintains ``gold.activity_subtotals`` by player and event type."""

    def aggregate_activity(events: DataFrame) -> DataFrame:
        return gold.activity_subtotals(
            events, *gold.BY_PLAYER_AND_TYPE.key, weight=F.col(SIGN_COLUMN)
        )

    return Merger(
        lake,
        table,
        ["id"],
        tally=aggregate_activity,
        tally_key=gold.BY_PLAYER_AND_TYPE.key,
    )


def start_events_tally(lake: Lake) -> DataFrame:
    """Recompute and return the running aggregates of an updatable lake's silver events, with one row per group."""
    merger = events_merger(lake, tables.UPDATABLE_EVENTS)
    merger.start_tally()
    return merger.tally()


def merge_results(lake: Lake, updates: DataFrame) -> None:
    """Apply a full-row change log to the silver results, rewriting only the affected month partitions.

    An update can insert, correct or move a match, or delete it by setting its score or date to null.
    """
    merger = results_merger(lake)
    updates = updates.select("update_id", *silver.RESULT_COLUMNS)
    receipt_cols = ["id", "update_id"]
    with lake.scratch() as scratch:
        latest = get_latest_records(updates, ["id"], ["update_id"])
        pending = _get_unapplied_changes(
            scratch,
            latest,
            merger.receipts(updates.select(receipt_cols)),
            ["update_id"],
        )
        if pending is not None:
            merger.upsert(
                silver.conform_results(pending),
                keep=silver.is_valid_result(),
                receipts=pending.select(receipt_cols),
            )


def _merge_goal_totals(
    merger: Merger,
    base_results: DataFrame,
    updates: DataFrame,
    sum_cols: Sequence[str],
    to_table_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Update goal totals by retracting each changed result's previous version and adding its new version.

    The receipts hold each result's current version, and a merge reads only the partitions of the changed ids.
    The first merge seeds them from ``base_results``, the raw results that the table was built from.
    ``to_table_rows`` converts ``gold.goal_totals`` to the table's schema, which stores the sums in ``sum_cols``.
    """
    updates = updates.select("update_id", *silver.RESULT_COLUMNS)
    if not merger.has_receipts():
        merger.start_receipts(
            base_results.withColumn("update_id", F.lit(None)).to(
                updates.schema.toNullable()
            )
        )
    applied = merger.receipts(updates)
    with ScratchSpace(base_results.sparkSession) as scratch:
        pending = _get_unapplied_changes(
            scratch,
            get_latest_records(updates, ["id"], ["update_id"]),
            applied,
            ["update_id"],
        )
        if pending is None:
            return
        added = silver.clean_results(pending).withColumn(SIGN_COLUMN, F.lit(1))
        retracted = silver.clean_results(
            applied.join(pending, "id", "left_semi")
        ).withColumn(SIGN_COLUMN, F.lit(-1))
        deltas = scratch.save(
            gold.goal_totals(added.union(retracted), merger.key, F.col(SIGN_COLUMN))
        )
        current_totals = merger.stored(deltas).select(
            *merger.key, F.array(*sum_cols).alias("_before")
        )
        updated_totals = null_safe_join(
            deltas, current_totals, merger.key, "left"
        ).withColumns(
            {
                column: F.col(column) + F.coalesce(F.col("_before")[i], F.lit(0))
                for i, column in enumerate(deltas.drop(*merger.key).columns)
            }
        )
        merger.upsert(
            to_table_rows(updated_totals.drop("_before")),
            keep=F.col(sum_cols[0]) > 0,
            receipts=pending,
        )


def init_league_stats(
    lake: Lake, base_results: DataFrame, leagues: DataFrame, countries: DataFrame
) -> int:
    """Initialize the live league statistics from raw results. Goal sums are stored because means aren't additive."""
    totals = gold.goal_totals(
        silver.clean_results(base_results), gold.LEAGUE_SEASON_KEY
    )
    return lake.replace(
        tables.LIVE_LEAGUE_STATS,
        gold.describe_league_seasons(totals, leagues, countries),
    )


def merge_league_stats(
    lake: Lake,
    base_results: DataFrame,
    updates: DataFrame,
    leagues: DataFrame,
    countries: DataFrame,
) -> None:
    """Upsert the old and new league seasons of each updated match, and delete those with no matches left."""
    merger = Merger(
        lake,
        tables.LIVE_LEAGUE_STATS,
        gold.LEAGUE_SEASON_KEY,
        receipt_span=_RESULT_SPAN,
    )
    to_table_rows = partial(
        gold.describe_league_seasons, leagues=leagues, countries=countries
    )
    _merge_goal_totals(
        merger,
        base_results,
        updates,
        ("total_partidos", *gold.GOAL_SUM_COLUMNS),
        to_table_rows,
    )


def _to_team_totals(totals: DataFrame) -> DataFrame:
    return totals.toDF(*gold.HOME_TEAM_KEY, *_TEAM_SUM_COLUMNS)


def init_team_totals(lake: Lake, base_results: DataFrame) -> int:
    """Initialize each team's live home totals from raw results."""
    totals = gold.goal_totals(silver.clean_results(base_results), gold.HOME_TEAM_KEY)
    return lake.replace(tables.LIVE_TEAM_TOTALS, _to_team_totals(totals))


def merge_team_totals(lake: Lake, base_results: DataFrame, updates: DataFrame) -> None:
    """Upsert the totals of each updated match's old and new home teams, and delete teams with no matches left."""
    merger = Merger(
        lake, tables.LIVE_TEAM_TOTALS, gold.HOME_TEAM_KEY, receipt_span=_RESULT_SPAN
    )
    _merge_goal_totals(
        merger, base_results, updates, _TEAM_SUM_COLUMNS, _to_team_totals
    )


def init_live_events(lake: Lake, raw_events: DataFrame) -> int:
    """Initialize the live table with the events that have a type, deduplicated, flattened and bucketed by match."""
    return silver.store_events_once(lake, tables.LIVE_EVENTS, raw_events, "file_name")


def merge_events(
    lake: Lake, files: DataFrame, table: Table = tables.LIVE_EVENTS
) -> None:
    """Merge event files, given as ``(file_name, match_id, delivered_at, body)``, into an events table by id.

    Versions are ordered by delivery time, file name and position in the file. The latest version replaces the
    whole event, or deletes it if that version has no type. Bad files and events without an id are quarantined.
    """
    parsed = parse_json_files(files, schemas.RAW_EVENT)
    bad_body = F.when(F.col("status").isin(*BAD_STATUSES), F.col("body")).alias("body")
    exploded = parsed.select(
        "file_name",
        "match_id",
        "delivered_at",
        "status",
        bad_body,
        F.posexplode_outer("records").alias("place_in_file", "event"),
    )
    with lake.scratch() as scratch:
        delivered = scratch.save(exploded)
        steps = partial(_upsert_events, lake, table, delivered), partial(
            _quarantine_deliveries, lake, delivered
        )
        run_concurrently(lake.spark, steps)


def _upsert_events(lake: Lake, table: Table, delivered: DataFrame) -> None:
    merger = events_merger(lake, table)
    receipt_cols = ["id", *_EVENT_VERSION]
    events = silver.flatten_events(
        delivered.select("match_id", *_EVENT_VERSION, "event.*")
    )
    versions = events.select(*silver.EVENT_COLUMNS, "match_id", *_EVENT_VERSION)
    with lake.scratch() as scratch:
        latest = get_latest_records_prefiltered(
            scratch, versions, ["id"], _EVENT_VERSION
        )
        pending = _get_unapplied_changes(
            scratch,
            latest,
            merger.receipts(versions.select(receipt_cols)),
            _EVENT_VERSION,
        )
        if pending is not None:
            merger.upsert(
                pending,
                keep=F.col("event_type").isNotNull(),
                receipts=pending.select(receipt_cols),
            )


def _quarantine_deliveries(lake: Lake, delivered: DataFrame) -> None:
    is_missing_id = F.col("place_in_file").isNotNull() & F.col("event.id").isNull()
    rejected = delivered.filter(F.col("body").isNotNull() | is_missing_id).select(
        "file_name",
        "place_in_file",
        F.when(is_missing_id, "no_id").otherwise(F.col("status")).alias("reason"),
        F.coalesce("body", F.to_json("event")).alias("body"),
    )
    quarantine_records(
        lake, tables.REJECTED_EVENT_DELIVERIES, ["file_name", "place_in_file"], rejected
    )


def init_keyword_counts(lake: Lake, raw_articles: DataFrame) -> int:
    """Initialize the live keyword counts from raw articles. ``added`` tracks occurrences from later deliveries."""
    counts = gold.keyword_frequencies(
        silver.filter_on_topic_articles(raw_articles, get_topics(lake))
    )
    return lake.replace(
        tables.LIVE_KEYWORDS, counts.withColumn("added", F.lit(0).cast("bigint"))
    )


def merge_keyword_counts(lake: Lake, files: DataFrame) -> None:
    """Increment the keyword counts from CSV files given as ``(file_name, body)``, skipping processed file names."""
    merger = Merger(lake, tables.LIVE_KEYWORDS, ["palabra"], "file_name")
    with lake.scratch() as scratch:
        if (
            new_files := get_unapplied_files(
                scratch, merger, files.select("file_name", "body")
            )
        ) is None:
            return
        articles = silver.filter_on_topic_articles(
            parse_csv_records(new_files, schemas.RAW_ARTICLE), get_topics(lake)
        )
        deltas = gold.keyword_frequencies(articles).withColumnRenamed(
            "frecuencia", "_new"
        )
        sum_exprs = (
            (F.coalesce(column, F.lit(0)) + F.col("_new")).alias(column)
            for column in ("frecuencia", "added")
        )
        counts = deltas.join(merger.stored(), "palabra", "left").select(
            "palabra", *sum_exprs
        )
        merger.upsert(counts, receipts=new_files.select("file_name"))
