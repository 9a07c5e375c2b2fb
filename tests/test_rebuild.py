"""End-to-end tests for full rebuilds from raw sources, the CLI, and recovery from interrupted rebuilds."""

import logging
from collections import Counter
from dataclasses import asdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake import cli
from matchlake.plans import gold, rebuild, silver, tables, update
from matchlake.plans.bronze import ExportedSources
from matchlake.queries import (
    building_blocks,
    dashboard_sql,
    incremental_sql,
    layers,
    layers_sql,
    streams_sql,
)
from matchlake.queries.catalogue import discover_queries
from matchlake.queries.inputs_sql import explode_json_records
from matchlake.sources.export import read_table
from matchlake.storage.lake import Lake
from matchlake.storage.merge import Merger
from tests import raw_sources
from tests.odd_export import WATCHED_NAMES
from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    run_sql,
    inject_failure,
    to_sorted_tuples,
)

EXPECTED_SQL_BY_TABLE = {
    tables.SILVER_RESULTS: layers_sql.SILVER_MATCHES,
    tables.SILVER_MATCH_DETAILS: layers_sql.SILVER_MATCH_DETAILS,
    tables.SILVER_EVENTS: layers_sql.SILVER_EVENTS,
    tables.SILVER_NEWS: layers_sql.SILVER_NEWS,
    tables.LEAGUE_STATS: layers_sql.LEAGUE_SEASON_STATS,
    tables.TEAM_STATS: layers_sql.TEAM_HOME_STATS,
    tables.EVENT_TYPE_STATS: layers_sql.EVENT_TYPE_STATS,
    tables.PLAYER_STATS: layers_sql.PLAYER_STATS,
    tables.PLAYER_PRESS: layers_sql.PLAYER_PRESS_MENTIONS,
    tables.PLAYER_EVENT_STATS: layers_sql.PLAYER_EVENT_STATS,
    tables.GOLD_NEWS: layers_sql.GOLD_NEWS,
    tables.KEYWORDS: layers_sql.KEYWORD_FREQUENCIES,
    tables.GOAL_TREND: dashboard_sql.GOAL_TREND,
    tables.COUNTRY_SHARES: dashboard_sql.COUNTRY_DISTRIBUTION,
    tables.TEAM_RANKING: dashboard_sql.TEAM_RANKING,
    tables.TACTICAL_MIX: dashboard_sql.TACTICAL_MIX,
    tables.PLAYER_RANKING: dashboard_sql.PLAYER_RANKING,
    tables.WORD_CLOUD: dashboard_sql.KEYWORD_WEIGHTS,
}


@pytest.fixture(scope="module")
def built(spark, odd, tmp_path_factory):
    """Build a lake one stage at a time, with each stage reading the previous stage's persisted output."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("built")))
    for stage_args in (
        ["bronze", "--export", odd],
        ["silver"],
        ["gold", "--watch", *WATCHED_NAMES],
        ["analysis"],
        ["dashboard"],
    ):
        cli.main([*stage_args, "--lake", lake.root])
    return lake


@pytest.mark.parametrize("table", EXPECTED_SQL_BY_TABLE, ids=str)
def test_stage_output_matches_reference_sql(built, odd, table):
    assert_same_rows(built.read(table), run_sql(odd, EXPECTED_SQL_BY_TABLE[table]))


def test_refresh_from_raw_sources_is_idempotent(lake, odd, tmp_path):
    sources = raw_sources.build_raw_sources(odd, tmp_path)
    cli.main(
        [
            "refresh",
            "--lake",
            lake.root,
            *(f"--{name}={path}" for name, path in asdict(sources).items()),
        ]
    )
    compared_tables = (
        tables.TEAM_CLUSTERS,
        tables.PLAYER_CLUSTERS,
        tables.SILVER_EVENTS,
        tables.BAD_EVENT_FILES,
    )
    first_run_rows = [to_sorted_tuples(lake.read(table)) for table in compared_tables]
    report = to_sorted_tuples(rebuild.refresh_lake(lake, sources))
    assert (
        all(first_run_rows)
        and [to_sorted_tuples(lake.read(table)) for table in compared_tables]
        == first_run_rows
    )
    assert len(report) == 21
    for layer, name, n_rows, rebuilt in report:
        n_stored = sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(f"{lake.root}/{layer}/{name}")
        )
        assert (n_rows, rebuilt) == (n_stored, True)
    assert_same_rows(
        lake.read(tables.TEAM_STATS), run_sql(odd, layers_sql.TEAM_HOME_STATS)
    )
    assert_same_rows(
        lake.read(tables.KEYWORDS),
        run_sql(odd, streams_sql.INGESTED_KEYWORD_FREQUENCIES),
    )

    cli.main(["merge", "--lake", lake.root, "events", f"{odd}/event_files.parquet"])
    id_counts = Counter(
        event_id
        for event_id, in to_sorted_tuples(lake.read(tables.LIVE_EVENTS).select("id"))
    )
    assert None not in id_counts and set(id_counts.values()) == {1}
    assert not lake.read(tables.EVENTS_WITHOUT_ID).isEmpty()


def test_resume_skips_completed_layers_and_rebuilds_stale_layers(built, odd):
    sources = ExportedSources(odd)
    watch_list = gold.watch_list(built.spark, WATCHED_NAMES)
    with inject_failure(rebuild, "build_gold"), pytest.raises(Stop):
        rebuild.refresh_lake(built, sources, watch_list)
    completed_files = list_data_files(f"{built.root}/bronze") + list_data_files(
        f"{built.root}/silver"
    )
    report = rebuild.resume_lake(built, sources, watch_list).collect()
    assert {(row.layer, row.rebuilt) for row in report} == {
        ("bronze", False),
        ("silver", False),
        ("gold", True),
    }
    assert (
        list_data_files(f"{built.root}/bronze")
        + list_data_files(f"{built.root}/silver")
        == completed_files
    )
    second_report_df = rebuild.resume_lake(built, sources, watch_list)
    assert_same_rows(
        second_report_df,
        [(row.layer, row.table_name, row.n_rows, False) for row in report],
    )


def test_stage_reports_missing_input_table(lake):
    with pytest.raises(SystemExit, match="silver/partidos is missing"):
        cli.main(["gold", "--lake", lake.root])


def test_export_and_raw_source_options_are_mutually_exclusive(lake, odd):
    with pytest.raises(SystemExit, match="either --export or all of"):
        cli.main(["bronze", "--lake", lake.root, "--export", odd, "--news", odd])


def test_cli_initializes_and_merges_live_table(built, odd):
    cli.main(
        [
            "merge",
            "--lake",
            built.root,
            "--buckets",
            "3",
            "keywords",
            f"{odd}/news_files.parquet",
        ]
    )
    data_files = list_data_files(built.path(tables.LIVE_KEYWORDS))
    assert (
        len(
            {
                file.parent
                for file in data_files
                if file.match("palabras_clave/bucket=*/*")
            }
        )
        == 3
    )
    assert_same_rows(
        built.read(tables.LIVE_KEYWORDS),
        run_sql(odd, incremental_sql.UPDATED_KEYWORD_COUNTS),
    )


def test_queries_are_listed_and_run_by_name(spark, odd, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    cli.main(["query", "team_ranking", "--export", odd, "--out", str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(odd, dashboard_sql.TEAM_RANKING),
    )


def test_incremental_update_matches_full_rebuild_after_failure(lake, odd, monkeypatch):
    cli.main(["refresh", "--lake", lake.root, "--export", odd, "--updatable"])
    delivery_dfs = (
        read_table(lake.spark, odd, name) for name in update.Deliveries._fields
    )
    partial_dfs = (df.filter(F.xxhash64(df.columns[0]) < 0) for df in delivery_dfs)
    with monkeypatch.context() as compaction_patch:
        compaction_patch.setattr(
            Merger, "_is_crowded", lambda _, table, folder="": table.name == "tally"
        )
        update.update_lake(
            lake,
            update.Deliveries(*partial_dfs),
            gold.watch_list(lake.spark, WATCHED_NAMES),
        )
    full_update_args = ["update", "--lake", lake.root, odd, "--watch", *WATCHED_NAMES]
    with inject_failure(Merger, "_put_in_place", 3), pytest.raises(Stop):
        cli.main(full_update_args)
    cli.main(full_update_args)

    events_cte = f"WITH events AS ({incremental_sql.UPDATED_EVENTS})"
    assert lake.read(tables.SILVER_EVENTS).columns == list(silver.EVENT_COLUMNS)
    for table, sql in {
        tables.SILVER_RESULTS: incremental_sql.UPDATED_MATCHES,
        tables.SILVER_EVENTS: f"{events_cte} SELECT * EXCLUDE (match_id, file_name) FROM events",
        tables.LEAGUE_STATS: incremental_sql.UPDATED_LEAGUE_STATS,
        tables.PLAYER_STATS: f"{events_cte} {layers_sql.PLAYER_STATS_SELECT}",
        tables.PLAYER_CLUSTERS: f"{events_cte} {layers_sql.PLAYER_STATS_SELECT} HAVING count(duration) > 0",
        tables.KEYWORDS: f"SELECT * EXCLUDE (added) FROM ({incremental_sql.UPDATED_KEYWORD_COUNTS})",
        tables.SILVER_MATCH_DETAILS: f"""SELECT match_id FROM match_details
            UNION ALL SELECT (record ->> 'match_id')::BIGINT FROM ({explode_json_records("match_files")})""",
    }.items():
        expected = run_sql(odd, sql)
        assert_same_rows(lake.read(table).select(expected.column_names), expected)
    quarantine_tables = (
        tables.REJECTED_EVENT_DELIVERIES,
        tables.REJECTED_MATCH_DELIVERIES,
        tables.INVALID_DATE_UPDATES,
    )
    assert not any(lake.read(table).isEmpty() for table in quarantine_tables)
    totals = {
        (layer, name): metrics
        for layer, name, *metrics in to_sorted_tuples(update.lake_totals(lake))
    }
    assert (
        len(totals) == 14 and totals["silver", "noticias"] == totals["gold", "noticias"]
    )
    assert totals["silver", "partidos"][1] == totals["gold", "stats_liga"][1]
    assert totals["silver", "events"][0] == totals["gold", "eventos_tipos"][1]

    updated_rows = {
        table: to_sorted_tuples(lake.read(table))
        for table in EXPECTED_SQL_BY_TABLE
        if table.layer == "gold"
    }
    gold.build_gold(lake, gold.watch_list(lake.spark, WATCHED_NAMES))
    assert updated_rows == {
        table: to_sorted_tuples(lake.read(table)) for table in updated_rows
    }


def test_update_rejects_lake_with_duplicate_events(built, odd):
    with pytest.raises(ValueError, match="as updatable"):
        cli.main(["update", "--lake", built.root, odd])


def test_silver_profile_matches_python_reference(spark, odd):
    expected = []
    for name, (_, sql) in layers_sql.SILVER_TABLES.items():
        for column, values in run_sql(odd, sql).to_pydict().items():
            counts = Counter(
                tuple(item) if isinstance(item, list) else item
                for item in values
                if item is not None
            )
            numeric_values = [value for value in counts if type(value) in (int, float)]
            min_max = min(numeric_values, default=None), max(
                numeric_values, default=None
            )
            expected.append(
                (
                    name,
                    column,
                    len(values),
                    values.count(None),
                    len(counts),
                    max(counts.values()),
                    *min_max,
                )
            )
    assert_same_rows(layers.silver_profile(spark, odd), expected)


def test_preview_returns_five_stored_rows(spark, odd):
    preview_rows = to_sorted_tuples(building_blocks.preview(spark, odd))
    stored_rows = to_sorted_tuples(run_sql(odd, layers_sql.SILVER_EVENTS))
    assert len(preview_rows) == 5 and all(row in stored_rows for row in preview_rows)


@pytest.mark.parametrize(
    ("stage", "n_lines"),
    [
        (
            layers.silver_build,
            {f"{table} begins with": 5 for table in silver.SILVER_TO_BRONZE},
        ),
        (
            layers.gold_build,
            {
                f"{table} begins with": 5
                for table in EXPECTED_SQL_BY_TABLE
                if table.order_by
            },
        ),
        (
            layers.analysis_build,
            {
                "gold/clusters_equipos has the clusters": 3,
                "gold/clusters_jugadores has the clusters": 3,
                "gold/palabras_clave begins with": 20,
            },
        ),
    ],
    ids=["silver", "gold", "analysis"],
)
def test_each_stage_logs_its_previews_and_reports(
    spark, sample, caplog, stage, n_lines
):
    with caplog.at_level(logging.INFO, "matchlake"):
        stage(spark, sample)
    assert {
        message.split(":")[0]: message.count("\n")
        for message in caplog.messages
        if "\n" in message
    } == n_lines
