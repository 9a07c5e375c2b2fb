"""Tests for lake tables, scratch space and merges, including recovery from a failure at each merge step."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from matchlake.operators import bloom, sieve
from matchlake.session import clone_session
from matchlake.sources.inline import create_inline_table
from matchlake.storage import markers, merge
from matchlake.storage.lake import IncompleteTableError, Lake, Table
from matchlake.storage.merge import Merger
from matchlake.storage.scratch import CHECKPOINT_DIR_KEY, ScratchSpace
from tests.support import (
    PAYLOAD_BYTES,
    Stop,
    assert_same_rows,
    list_data_files,
    incompressible_payload,
    session_settings,
    measure_shuffle_bytes,
    inject_failure,
)

SCORES_TABLE = Table("silver", "scores", partition_by=("month",))
SCORES = [(1, 0, 1), (2, 0, 1), (3, 0, 2), (4, 0, 3)]
# Updates id 1, moves id 3 to a new partition (emptying its old one), inserts id 5 and deletes id 2.
CHANGES = [(1, 7, 1), (3, 7, 4), (5, 7, 4), (2, None, None)]
EXPECTED_MERGED = [(1, 7, 1), (3, 7, 4), (4, 0, 3), (5, 7, 4)]


def make_scores_df(spark, rows):
    return create_inline_table(spark, rows, "id int, goals int, month int")


def merge_changes(lake):
    changes_df = make_scores_df(lake.spark, CHANGES)
    Merger(lake, SCORES_TABLE, ["id"]).upsert(
        changes_df, keep=F.col("goals") > 0, receipts=changes_df.select("id")
    )


def test_replace_removes_stale_partitions_in_dynamic_overwrite_mode(spark, lake):
    lake.replace(SCORES_TABLE, make_scores_df(spark, SCORES))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert lake.replace(SCORES_TABLE, make_scores_df(spark, SCORES[:2])) == 2
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [
        partition_dir.name
        for partition_dir in Path(lake.path(SCORES_TABLE)).glob("month=*")
    ] == ["month=1"]
    assert_same_rows(lake.read(SCORES_TABLE), SCORES[:2])


def test_empty_table_preserves_columns(spark, lake):
    assert lake.replace(SCORES_TABLE, make_scores_df(spark, [])) == 0
    assert lake.read(SCORES_TABLE).columns == ["id", "goals", "month"]


def test_sorted_table_is_written_in_order_without_double_counting(spark, lake):
    table = Table("gold", "ranked", largest_first="goals", order_by=("id",))
    assert (
        lake.replace(table, spark.range(1000).withColumn("goals", F.col("id") % 7))
        == 1000
    )
    stored_ids = [
        row_id
        for file in list_data_files(lake.path(table))
        for row_id in pq.read_table(file)["id"].to_pylist()
    ]
    assert stored_ids == sorted(range(1000), key=lambda row_id: -(row_id % 7))
    assert [row.id for row in lake.preview(table, 3).collect()] == [6, 13, 20]


@pytest.mark.parametrize(
    "table",
    [Table("gold", "plain"), Table("gold", "sorted", order_by=("id",)), SCORES_TABLE],
    ids=str,
)
def test_task_retries_do_not_lose_or_duplicate_rows(spark, lake, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = spark.range(50_000, numPartitions=2).withColumn(
        "month", (F.col("id") % 3).cast("int")
    )
    assert lake.replace(table, df.mapInArrow(fail_first_attempt, df.schema)) == 50_000
    assert_same_rows(lake.read(table), df)


def test_read_rejects_table_without_success_marker(spark, lake):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    make_scores_df(spark, SCORES).write.options(**no_marker_options).parquet(
        lake.path(SCORES_TABLE)
    )
    with pytest.raises(IncompleteTableError):
        lake.read(SCORES_TABLE)


def test_mounted_table_is_read_only(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path / "lake"), mounts={SCORES_TABLE: str(tmp_path / "theirs")}
    )
    with pytest.raises(ValueError, match="read-only"):
        lake.replace(SCORES_TABLE, make_scores_df(spark, SCORES))


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with ScratchSpace(spark) as scratch:
        path = Path(scratch.write(spark.range(3)))
        assert path.is_dir() and path.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert not path.exists()


def test_merge_rewrites_only_affected_partitions(spark, lake):
    lake.replace(SCORES_TABLE, make_scores_df(spark, SCORES))
    unaffected_files = list_data_files(f"{lake.path(SCORES_TABLE)}/month=3")
    merge_changes(lake)
    assert list_data_files(f"{lake.path(SCORES_TABLE)}/month=3") == unaffected_files
    assert_same_rows(spark.read.parquet(lake.path(SCORES_TABLE)), EXPECTED_MERGED)


@pytest.mark.parametrize(
    ("module", "step", "call", "takes_effect"),
    [
        pytest.param(markers, "write", 2, False, id="before it is pending"),
        pytest.param(Merger, "_put_in_place", 1, True, id="before its rows"),
        pytest.param(Merger, "_put_in_place", 2, True, id="before its receipts"),
        pytest.param(markers, "write", 3, True, id="before it is done"),
    ],
)
def test_interrupted_merge_is_atomic(spark, lake, module, step, call, takes_effect):
    lake.replace(SCORES_TABLE, make_scores_df(spark, SCORES))
    with inject_failure(module, step, call), pytest.raises(Stop):
        merge_changes(lake)
    merger = Merger(lake, SCORES_TABLE, ["id"])
    assert_same_rows(merger.stored(), EXPECTED_MERGED if takes_effect else SCORES)
    assert merger.receipts(make_scores_df(spark, CHANGES).select("id")).count() == (
        len(CHANGES) if takes_effect else 0
    )


def test_merge_recovery_restores_lost_partition(spark, lake):
    lake.replace(SCORES_TABLE, make_scores_df(spark, [*SCORES, (9, 0, 1)]))
    with inject_failure(Merger, "_put_in_place"), pytest.raises(Stop):
        merge_changes(lake)
    make_scores_df(spark, []).drop("month").write.parquet(
        f"{lake.path(SCORES_TABLE)}/month=1", mode="overwrite"
    )
    assert_same_rows(
        Merger(lake, SCORES_TABLE, ["id"]).stored(), [*EXPECTED_MERGED, (9, 0, 1)]
    )


def test_merge_interrupted_between_file_moves_appends_exactly_once(spark, lake):
    lake.replace(SCORES_TABLE, make_scores_df(spark, SCORES))
    new_rows = [(7, 0, 1), (8, 0, 2), (9, 0, 9)]
    with inject_failure(markers, "move_data_files", 2), pytest.raises(Stop):
        Merger(lake, SCORES_TABLE, ["id"]).upsert(make_scores_df(spark, new_rows))
    assert_same_rows(Merger(lake, SCORES_TABLE, ["id"]).stored(), SCORES + new_rows)


def test_merge_keeps_only_latest_receipt_per_key(spark, lake):
    lake.replace(SCORES_TABLE, make_scores_df(spark, []))
    for rows in (SCORES, EXPECTED_MERGED):
        Merger(lake, SCORES_TABLE, ["id"]).upsert(
            make_scores_df(spark, rows), receipts=make_scores_df(spark, rows)
        )
    assert_same_rows(
        Merger(lake, SCORES_TABLE, ["id"]).receipts(
            make_scores_df(spark, SCORES + EXPECTED_MERGED)
        ),
        [*EXPECTED_MERGED, SCORES[1]],
    )


def test_merge_compacts_small_files_without_data_loss(spark, lake, monkeypatch):
    monkeypatch.setattr(merge, "MAX_FILES_PER_FOLDER", 2)
    rows = [(row_id, 0, 1) for row_id in range(3)]
    lake.replace(SCORES_TABLE, make_scores_df(spark, []))
    for row in rows:
        Merger(lake, SCORES_TABLE, ["id"]).upsert(make_scores_df(spark, [row]))
    assert_same_rows(lake.read(SCORES_TABLE), rows)
    assert len(list_data_files(f"{lake.path(SCORES_TABLE)}/month=1")) == 1


def test_compaction_sums_aggregate_deltas_to_one_row_per_group(
    spark, lake, monkeypatch
):
    def sum_goals(df):
        return df.groupBy("month").agg(
            F.sum(F.col("goals") * F.col(merge.SIGN_COLUMN)).cast("int").alias("goals")
        )

    lake.replace(SCORES_TABLE, make_scores_df(spark, SCORES))
    merger = Merger(lake, SCORES_TABLE, ["id"], tally=sum_goals, tally_key=["month"])
    merger.start_tally()
    with monkeypatch.context() as patch:
        patch.setattr(merge, "MAX_FILES_PER_FOLDER", 1)
        merger.upsert(make_scores_df(spark, CHANGES), keep=F.col("goals") > 0)
    compacted_totals = [(1, 7), (2, 0), (3, 0), (4, 14)]
    assert_same_rows(merger.tally(), compacted_totals)
    merger.upsert(make_scores_df(spark, [(5, 2, 4)]))
    assert_same_rows(merger.tally(), [*compacted_totals, (4, -5)])


@pytest.mark.parametrize(
    "max_broadcast",
    [sieve.MAX_BROADCAST_HASHES, 0],
    ids=["few changes", "many changes"],
)
def test_merge_does_not_shuffle_unchanged_rows(spark, lake, monkeypatch, max_broadcast):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_HASHES", max_broadcast)
    target_df = spark.range(2000).withColumns(
        {"text": incompressible_payload("id"), "month": (F.col("id") % 3).cast("int")}
    )
    changes_df = target_df.filter("id < 10").withColumn("text", F.lit("corrected"))
    lake.replace(SCORES_TABLE, target_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: Merger(lake, SCORES_TABLE, ["id"]).upsert(changes_df)
        )
    assert shuffle_bytes < 100 * PAYLOAD_BYTES
    assert_same_rows(
        lake.read(SCORES_TABLE), target_df.filter("id >= 10").union(changes_df)
    )


@pytest.mark.parametrize("filter_cells", [bloom.MAX_CELLS, 1])
def test_merge_matches_null_duplicate_and_upcast_keys_at_any_bloom_filter_size(
    spark, lake, monkeypatch, filter_cells
):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    target_rows = [(row_id, 0, row_id % 20) for row_id in range(200)] * 2 + [
        (None, 0, 1)
    ]
    changes = [(row_id, 1, 1) for row_id in (None, *range(100))]
    lake.replace(
        SCORES_TABLE,
        make_scores_df(spark, target_rows).withColumn("id", F.col("id").cast("bigint")),
    )
    Merger(lake, SCORES_TABLE, ["id"]).upsert(make_scores_df(spark, changes))
    assert_same_rows(lake.read(SCORES_TABLE), changes + target_rows[100:200] * 2)


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    records_key = "spark.sql.files.maxRecordsPerFile"
    with session_settings(spark, {records_key: "7"}):
        clone = clone_session(spark, {writers_key: "3"})
    assert (
        clone.conf.get(records_key),
        clone.conf.get(writers_key),
        spark.conf.get(writers_key),
    ) == ("7", "3", "0")
