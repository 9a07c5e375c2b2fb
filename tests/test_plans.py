"""Tests for the physical plan properties that jobs depend on to run at cluster scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.play import event_transitions
from matchlake.analytics.results import team_form
from matchlake.operators.clustering import fit_kmeans
from matchlake.operators.relational import null_safe_join
from matchlake.plans import gold, tables
from matchlake.queries import (
    building_blocks,
    cross_source,
    dashboard,
    inputs,
    play,
    play_sql,
    press,
)
from tests.support import assert_same_rows, run_sql, session_settings


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and captures its final adaptive query execution (AQE) plan."""

    def explain(df):
        df.collect()
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


def test_unused_nested_fields_are_pruned(spark, sample, final_plan):
    plan = final_plan(gold.player_stats(inputs.events(spark, sample)))
    [scan] = find_file_scans(plan, "match_events")
    name_struct = "struct<name:string>"
    assert (
        f"ReadSchema: struct<type:{name_struct},team:{name_struct},player:{name_struct},duration:double>"
        in scan
    )
    assert "IsNotNull(type.name)" in scan and "IsNotNull(player.name)" in scan
    assert plan.count("Exchange") == 1


def test_month_filter_prunes_partitions(spark, odd, final_plan):
    stored_df = inputs.stored(tables.SILVER_RESULTS, inputs.results(spark, odd))
    assert re.search(
        r"PartitionFilters: \[.*\(month#\d+ = 3\)",
        final_plan(stored_df.filter("month = 3")),
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (press.term_mentions, "news_articles"),
        (press.topic_coverage, "news_articles"),
        (press.monthly_top_keywords, "news_articles"),
        (play.event_sample_by_type, "match_events"),
        (play.match_team_summary, "match_events"),
        (play.possession_chains, "match_events"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_query_uses_single_scan_and_no_python_udfs(
    spark, sample, final_plan, query, name
):
    plan = final_plan(query(spark, sample))
    assert len(find_file_scans(plan, name)) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("source", "job", "n_passes"),
    [
        pytest.param(
            inputs.results,
            team_form,
            3,
            id="team form: a count, a sample for the cuts, and the windows",
        ),
        pytest.param(
            inputs.events,
            lambda df: event_transitions(df, 10**6),
            2,
            id="transitions: nothing to cut",
        ),
        pytest.param(
            inputs.team_stats,
            lambda df: fit_kmeans(df, ["partidos_local"]),
            2,
            id="k-means",
        ),
    ],
)
def test_input_scan_count_across_all_jobs(spark, sample, source, job, n_passes):
    source_df = source(spark, sample)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    result = job(source_df.mapInArrow(count_rows, source_df.schema))
    if isinstance(result, DataFrame):
        result.collect()
    assert n_rows_read.value == n_passes * source_df.count()


@pytest.mark.parametrize(
    "query",
    [play.possession_chains, play.event_transitions],
    ids=lambda query: query.__name__,
)
def test_event_rows_are_shuffled_once_by_match_id(spark, sample, final_plan, query):
    *later_shuffles, first_shuffle = re.findall(
        r"Exchange hashpartitioning\((.*)", final_plan(query(spark, sample))
    )
    assert first_shuffle.startswith("match_id") and not any(
        re.search(r"\b(id|index)#", keys) for keys in [first_shuffle, *later_shuffles]
    )


def test_possession_chain_task_count_scales_with_event_count(
    spark, sample, final_plan, monkeypatch
):
    expected = run_sql(sample, play_sql.POSSESSION_CHAINS)
    monkeypatch.setattr(
        "matchlake.analytics.play.EVENTS_PER_TASK",
        sum(expected["n_events"].to_pylist()) // 50,
    )
    chains_df = play.possession_chains(spark, sample)
    [n_tasks] = re.findall(
        r"Exchange hashpartitioning\(.*stretch#\w+, (\d+)\)", final_plan(chains_df)
    )
    assert int(n_tasks) >= 50
    assert_same_rows(chains_df, expected)


@pytest.mark.parametrize(
    "query",
    [
        building_blocks.substring_join,
        cross_source.all_player_mentions,
        cross_source.post_match_press,
    ],
    ids=lambda query: query.__name__,
)
def test_name_matching_avoids_cartesian_and_nested_loop_joins(
    spark, sample, final_plan, query
):
    assert not re.search("NestedLoop|Cartesian", final_plan(query(spark, sample)))


def test_rankings_apply_limit_before_shuffle(spark, sample, final_plan):
    assert "TakeOrderedAndProject" in final_plan(
        dashboard.keyword_weights(spark, sample)
    )
    assert re.search(
        "WindowGroupLimit.*Partial", final_plan(dashboard.player_ranking(spark, sample))
    )


def test_join_to_group_totals_splits_skewed_partition(spark, final_plan):
    join_key = F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 1000)
    df = spark.range(200_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    }
    with session_settings(spark, skew_join_conf):
        assert "skew=true" in final_plan(
            null_safe_join(df, df.groupBy("key").count(), ["key"]).agg(F.max("value"))
        )
