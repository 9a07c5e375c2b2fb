"""Test rendezvous hashing properties and slot numbering within shards."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake.llm.sharding import assign_shards, shard_of, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_preserved, make_documents
from tests.support import list_data_files, session_settings, to_sorted_tuples

N_KEYS = 20_000


def moves(spark, old_shards, new_shards):
    return to_sorted_tuples(
        spark.range(N_KEYS).select(
            shard_of(F.col("id"), old_shards),
            shard_of(F.col("id").cast("int"), new_shards),
        )
    )


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    destinations = [new for old, new in moves(spark, 9, 10) if old != new]
    assert set(destinations) == {9}
    assert len(destinations) == pytest.approx(N_KEYS / 10, rel=0.1)


def test_shard_sizes_follow_weights_and_removing_shard_moves_only_its_keys(spark):
    assignments = moves(spark, {3: 1, 5: 2, 8: 5}, {3: 1, 8: 5})
    assert Counter(old for old, _ in assignments) == pytest.approx(
        {3: 2500, 5: 5000, 8: 12_500}, rel=0.06
    )
    assert {old for old, new in assignments if old != new} == {5}


@pytest.mark.parametrize("shards", [0, {}, {1: 0}, {1: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError, match="at least one shard"):
        shard_of(F.lit(1), shards)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1] * 60),
        *[(7, "again")] * 30,
        (None, "a"),
        (None, "b"),
        (-(2**63), EDGE_CASE_TEXTS[-1]),
    ]
    return make_documents(spark, rows)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, docs):
    sharded = assign_shards(docs.withColumn("slot", F.lit("old")), 5)
    assert_columns_preserved(sharded, docs)
    assignments = to_sorted_tuples(sharded.select("shard", "slot", "doc_id", "text"))
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(5) for slot in range(shard_sizes[shard])
    ]
    assert to_sorted_tuples(row[2:] for row in assignments) == to_sorted_tuples(
        docs.select("doc_id", "text")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            to_sorted_tuples(
                assign_shards(docs.coalesce(1), 5).select(
                    "shard", "slot", "doc_id", "text"
                )
            )
            == assignments
        )


def test_null_keys_are_numbered_without_partition_skew(spark):
    docs = make_documents(spark, [(None, f"text {i}") for i in range(2000)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = to_sorted_tuples(
            assign_shards(docs, 2).select("slot", F.spark_partition_id())
        )
    assert [slot for slot, _ in assignments] == list(range(2000))
    assert max(Counter(partition_id for _, partition_id in assignments).values()) < 700


def test_written_shards_are_sorted_by_slot(spark, docs, tmp_path):
    write_shards(docs, str(tmp_path / "shards"), 3)
    slots_by_file = {
        file: pq.read_table(file)["slot"].to_pylist()
        for file in list_data_files(tmp_path)
    }
    assert {file.parent.name for file in slots_by_file} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
    assert all(slots == sorted(slots) for slots in slots_by_file.values())
    assert sum(map(len, slots_by_file.values())) == docs.count()
