"""Build, update and query a football data lake."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchlake import defaults, schemas
from matchlake.plans import (
    analysis,
    bronze,
    dashboard,
    gold,
    incremental,
    press_tables,
    rebuild,
    recovery,
    silver,
    tables,
    update,
)
from matchlake.plans.steps import step_report
from matchlake.plans.topics import set_topics
from matchlake.queries.catalogue import discover_queries
from matchlake.session import get_session
from matchlake.sources.csv_files import stream_csv
from matchlake.sources.export import read_table, stream_parquet
from matchlake.sources.files import stream_files
from matchlake.storage.lake import IncompleteTableError, Lake
from matchlake.storage.scratch import delete_run_folder
from matchlake.streaming import jobs

_RAW_LOCATIONS = {
    "database": "SQLite file, folder of them or JDBC URL, with the tables Match, Team, League and Country",
    "matches": "JSON file, or folder of them, with the feed's match lists",
    "events": "folder of JSON event files whose names start with the match id",
    "news": "CSV file, or folder of them, with press articles",
}
_STREAMS = {
    "event-files": "append the events of arriving JSON files to silver",
    "news-files": "append the articles of arriving CSV files to silver and count their keywords",
    "press": "add the articles of arriving CSV files to the lake's silver and gold press tables",
    "player-stats": "keep player activity current from arriving Parquet events",
    "momentum": "keep five-minute team activity current from arriving Parquet events",
    "mentions": "keep daily mentions current from arriving Parquet articles",
    "team-totals": "keep home totals current from arriving Parquet result changes",
}


def _build_parser() -> argparse.ArgumentParser:
    lake, sources, topics, watch, preview, buckets, layout = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    for name, help_text in _RAW_LOCATIONS.items():
        sources.add_argument(f"--{name}", help=help_text)
    sources.add_argument(
        "--export", help="folder of Parquet exports, in place of the four raw locations"
    )
    topics.add_argument(
        "--topics",
        nargs="+",
        help="terms that make an article on topic; the lake keeps them",
    )
    layout.add_argument(
        "--updatable",
        action="store_true",
        help="store each event once, so that 'update' can be used",
    )
    watch.add_argument(
        "--watch",
        nargs="+",
        default=defaults.WATCHED_NAMES,
        help="names to look for in the press",
    )
    preview.add_argument(
        "--preview", type=int, default=5, help="rows of each table to log"
    )
    buckets.add_argument(
        "--buckets",
        type=int,
        help="folders of a live table that is new; by default one per core",
    )

    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _run_refresh, lake, sources, topics, watch, layout)
    add_command("resume", _run_resume, lake, sources, topics, watch, layout)
    add_command("bronze", _run_bronze, lake, sources)
    add_command("silver", _run_silver, lake, topics, preview, layout)
    add_command("gold", _run_gold, lake, watch, preview)
    add_command("analysis", _run_analysis, lake).add_argument(
        "--clusters", type=int, default=defaults.CLUSTER_COUNT
    )
    add_command("dashboard", _run_dashboard, lake)
    add_command("profile", _run_profile, lake, preview)
    add_command("segments", _run_segments, lake)
    add_command("recover", _run_recover, lake)
    add_command("topics", _run_topics, lake).add_argument("terms", nargs="+")
    add_command("update", _run_update, lake, watch).add_argument(
        "deliveries", help="folder with the changes as Parquet"
    )
    merge = add_command("merge", _merge, lake, topics, buckets)
    merge.add_argument(
        "table", choices=("results", "league-stats", "events", "keywords")
    )
    merge.add_argument(
        "changes", help="Parquet table of result changes, event files or press files"
    )
    stream = add_command("stream", _run_stream, lake, topics, watch, buckets)
    stream.add_argument(
        "job",
        choices=_STREAMS,
        metavar="job",
        help="; ".join(map(": ".join, _STREAMS.items())),
    )
    stream.add_argument("inbox", help="folder in which the files arrive")
    stream.add_argument(
        "--every", help='keep running with this interval, such as "30 seconds"'
    )
    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that 'list' shows",
    )
    query.add_argument("--export", required=True, help="folder of Parquet exports")
    query.add_argument(
        "--out",
        help="store the result as Parquet in this new folder instead of showing it",
    )
    add_command("list", _list_queries)
    return parser


def _lake(args: argparse.Namespace) -> Lake:
    lake = Lake(get_session(), args.lake, buckets=getattr(args, "buckets", None))
    if topics := getattr(args, "topics", None):
        set_topics(lake, topics)
    return lake


def _resolve_sources(args: argparse.Namespace) -> bronze.Sources:
    raw_locations = [getattr(args, name) for name in _RAW_LOCATIONS]
    if args.export and not any(raw_locations):
        return bronze.ExportedSources(args.export)
    if all(raw_locations) and not args.export:
        return bronze.RawSources(*raw_locations)
    raise SystemExit(
        f"give either --export or all of {', '.join(f'--{name}' for name in _RAW_LOCATIONS)}"
    )


def _show_report(report: DataFrame) -> None:
    report.show(60, truncate=60)


def _run_refresh(args: argparse.Namespace) -> None:
    """Rebuild all tables from the sources."""
    sources = _resolve_sources(args)
    lake = _lake(args)
    _show_report(
        rebuild.refresh_lake(
            lake,
            sources,
            gold.watch_list(lake.spark, args.watch),
            updatable=args.updatable,
        )
    )


def _run_resume(args: argparse.Namespace) -> None:
    """Resume an interrupted rebuild."""
    sources = _resolve_sources(args)
    lake = _lake(args)
    _show_report(
        rebuild.resume_lake(
            lake,
            sources,
            gold.watch_list(lake.spark, args.watch),
            updatable=args.updatable,
        )
    )


def _run_bronze(args: argparse.Namespace) -> None:
    """Ingest the sources into the bronze layer unchanged."""
    sources = _resolve_sources(args)
    lake = _lake(args)
    _show_report(step_report(lake.spark, bronze.load_bronze(lake, sources)))


def _run_silver(args: argparse.Namespace) -> None:
    """Clean the stored bronze tables."""
    lake = _lake(args)
    _show_report(
        step_report(
            lake.spark,
            silver.build_silver(lake, updatable=args.updatable, preview=args.preview),
        )
    )


def _run_gold(args: argparse.Namespace) -> None:
    """Aggregate the stored silver tables."""
    lake = _lake(args)
    names = gold.watch_list(lake.spark, args.watch)
    _show_report(
        step_report(lake.spark, gold.build_gold(lake, names, preview=args.preview))
    )


def _run_analysis(args: argparse.Namespace) -> None:
    """Segment teams and players from the stored gold tables, and refresh the keywords."""
    lake = _lake(args)
    _show_report(
        analysis.analysis_report(
            lake.spark, analysis.build_analysis(lake, args.clusters)
        )
    )


def _run_dashboard(args: argparse.Namespace) -> None:
    """Build the table for each dashboard chart from the stored gold tables."""
    lake = _lake(args)
    _show_report(step_report(lake.spark, dashboard.build_dashboard(lake)))


def _run_profile(args: argparse.Namespace) -> None:
    """Preview the stored silver tables and profile their columns."""
    _show_report(silver.profile_silver(_lake(args), args.preview))


def _run_segments(args: argparse.Namespace) -> None:
    """Show the centroids, profiles and silhouette scores of the stored segmentations."""
    _show_report(analysis.segmentation_report(_lake(args)))


def _run_recover(args: argparse.Namespace) -> None:
    """Recover complete records from quarantined JSON files and show the files that could not be fully parsed."""
    _show_report(recovery.recover_quarantine(_lake(args)).filter("outcome != 'whole'"))


def _run_topics(args: argparse.Namespace) -> None:
    """Apply a new topic list to the lake's press tables and all subsequent jobs."""
    press_tables.switch_topics(_lake(args), args.terms)


def _run_update(args: argparse.Namespace) -> None:
    """Incrementally apply result changes and incoming match, event and press files to an updatable lake."""
    lake = _lake(args)
    deliveries = (
        read_table(lake.spark, args.deliveries, name)
        for name in update.Deliveries._fields
    )
    _show_report(
        update.update_lake(
            lake,
            update.Deliveries(*deliveries),
            gold.watch_list(lake.spark, args.watch),
        )
    )


def _merge(args: argparse.Namespace) -> None:
    """Merge changes into a table. A missing live table is first initialized from bronze."""
    lake = _lake(args)
    changes = lake.spark.read.parquet(args.changes)
    if args.table == "results":
        incremental.merge_results(lake, changes)
    elif args.table == "league-stats":
        base_results = lake.read(tables.BRONZE_RESULTS)
        leagues = lake.read(tables.BRONZE_LEAGUES)
        countries = lake.read(tables.BRONZE_COUNTRIES)
        if not lake.has(tables.LIVE_LEAGUE_STATS):
            incremental.init_league_stats(lake, base_results, leagues, countries)
        incremental.merge_league_stats(lake, base_results, changes, leagues, countries)
    elif args.table == "events":
        if not lake.has(tables.LIVE_EVENTS):
            incremental.init_live_events(lake, lake.read(tables.BRONZE_EVENTS))
        incremental.merge_events(lake, changes)
    else:
        if not lake.has(tables.LIVE_KEYWORDS):
            incremental.init_keyword_counts(lake, lake.read(tables.BRONZE_NEWS))
        incremental.merge_keyword_counts(lake, changes)


def _run_stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job. Without --every, process the available data and exit."""
    lake = _lake(args)
    input_dir = args.inbox
    every = args.every
    names = gold.watch_list(lake.spark, args.watch)
    read_stream = partial(stream_parquet, lake.spark, input_dir)
    launchers = {
        "event-files": [lambda: jobs.ingest_event_folder(lake, input_dir, every=every)],
        "news-files": [
            lambda: jobs.ingest_articles(
                lake,
                stream_csv(lake.spark, input_dir, schemas.RAW_ARTICLE),
                every=every,
            ),
            lambda: jobs.start_keyword_counts_stream(lake, every=every),
        ],
        "press": [
            lambda: jobs.start_press_files_stream(
                lake, stream_files(lake.spark, input_dir), every=every
            )
        ],
        "player-stats": [
            lambda: jobs.start_player_stats_stream(
                lake, read_stream(schemas.EVENT), every=every
            )
        ],
        "momentum": [
            lambda: jobs.start_match_momentum_stream(
                lake, read_stream(schemas.EVENT), every=every
            )
        ],
        "mentions": [
            lambda: jobs.start_daily_mentions_stream(
                lake, read_stream(schemas.ARTICLE), names, every=every
            )
        ],
        "team-totals": [
            lambda: jobs.start_team_totals_stream(
                lake,
                lake.read(tables.BRONZE_RESULTS),
                read_stream(schemas.MATCH_UPDATE),
                every=every,
            )
        ],
    }
    for start_query in launchers[args.job]:
        query = start_query()
        if not every:
            query.awaitTermination()
    if every:
        lake.spark.streams.awaitAnyTermination()


def _run_query(args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet exports."""
    result = discover_queries()[args.name](get_session(), args.export)
    if args.out:
        result.write.parquet(args.out)
    else:
        _show_report(result)


def _list_queries(_args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its intermediate results."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    try:
        args.run(args)
    except IncompleteTableError as error:
        raise SystemExit(
            f"{error}: run the stage before this one, or 'resume'"
        ) from error
    finally:
        if spark := SparkSession.getActiveSession():
            delete_run_folder(spark)
