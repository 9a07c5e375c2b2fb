"""Tests that an interrupted training shard build resumes, and refuses to resume if its inputs have changed."""

import pytest

from matchlake.llm import stages
from matchlake.llm.build import build_shards
from matchlake.sources.export import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_rows, to_sorted_tuples


def write_documents(spark, data_dir, texts):
    make_documents(spark, enumerate(texts)).write.parquet(
        table_path(data_dir, "documents"), mode="append"
    )


def test_resumed_build_skips_completed_stages(spark, tmp_path):
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    calls = []
    write_documents(spark, input_dir, EDGE_CASE_TEXTS)

    def drop_empty(spark, docs, data_dir):
        calls.append("filled")
        return docs.filter("text != ''")

    def fail_sharding(spark, docs, data_dir):
        return docs.selectExpr(
            "text",
            "0 as shard",
            "if(doc_id = 4, raise_error('stopped'), doc_id) as slot",
        )

    with pytest.raises(Exception, match="stopped"):
        build_shards(
            spark,
            [("filled", drop_empty), ("sharding", fail_sharding)],
            input_dir,
            output_dir,
        )
    pipeline = [("filled", drop_empty), ("sharding", stages.shard)]
    report = to_sorted_tuples(build_shards(spark, pipeline, input_dir, output_dir))
    assert [row[:3] for row in report] == [(1, "filled", 6), (2, "sharding", 6)]
    assert (
        to_sorted_tuples(
            build_shards(
                spark,
                [("filled", drop_empty), ("sharding", fail_sharding)],
                input_dir,
                output_dir,
            )
        )
        == report
    )
    assert calls == ["filled"]

    columns = ["doc_id", "text", "shard", "slot"]
    assert list(tmp_path.glob("out/2-sharding-*/shard=*"))
    written = spark.read.parquet(report[-1][3])
    assert_same_rows(
        written.select(columns),
        stages.run_stages(spark, pipeline, input_dir).select(columns),
    )


def test_resume_rejects_changed_stages_or_documents(spark, tmp_path):
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    write_documents(spark, input_dir, [])
    assert (
        build_shards(spark, [("sharding", stages.shard)], input_dir, output_dir)
        .first()
        .n_rows
        == 0
    )
    with pytest.raises(ValueError, match="choose a new folder"):
        build_shards(
            spark,
            [("mixing", stages.mix), ("sharding", stages.shard)],
            input_dir,
            output_dir,
        )
    write_documents(spark, input_dir, ["a late arrival"])
    with pytest.raises(ValueError, match="choose a new folder"):
        build_shards(spark, [("sharding", stages.shard)], input_dir, output_dir)
