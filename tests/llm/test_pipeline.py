"""Test the built-in queries against reference SQL, and the full pipeline on synthetic cases and empty tables."""

import inspect
import random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchlake.llm import queries, queries_sql
from matchlake.llm.stages import read_corpus_table
from matchlake.sources.export import table_path
from matchlake.sources.inline import create_inline_table
from matchlake.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
)
from tests.support import assert_same_rows, to_sorted_tuples

TABLES = ("documents", "pages", "benchmark")
QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["benchmark_overlap", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(sample, name)).create_view(name)
        assert_same_rows(query(spark, sample), connection.sql(sql).to_arrow_table())


@pytest.fixture(scope="module")
def empty(spark, sample, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_corpus_table(spark, sample, name).limit(0).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng, data_dir = random.Random(1), str(tmp_path)
    question = random_text(rng, 20)
    texts = [random_text(rng, 60) for _ in range(41)]
    clean = {doc_id: f"Subscribe now\n{texts[doc_id]}" for doc_id in range(40)} | {
        None: texts[40]
    }
    low_quality = dict(enumerate([*EDGE_CASE_TEXTS, "buy it now " * 30], start=100))
    duplicates = {200: texts[0], 201: f"{texts[1]} and more"}
    contaminated = {300: f"{random_text(rng, 40)} {question}"}
    cases = [*(clean | low_quality | duplicates | contaminated).items(), (2, clean[2])]
    rows = [
        (doc_id, text, None, None if doc_id in (0, 1, 3, 4) else "large", None)
        for doc_id, text in cases
    ]
    docs = original = make_documents(
        spark, rows, "lang string", "source string", "n_chars long"
    )
    docs.write.parquet(table_path(data_dir, "documents"))
    create_inline_table(
        spark, [(1, question)], "item_id long, text string"
    ).write.parquet(table_path(data_dir, "benchmark"))

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert_columns_preserved(docs, original)
        ids_by_stage.append(
            [doc_id for doc_id, in to_sorted_tuples(docs.select("doc_id"))]
        )
    clean_ids = [None, *range(40)]
    assert ids_by_stage[:3] == [
        [*clean_ids[:4], *clean_ids[3:], *duplicates, *contaminated],
        [*clean_ids, *contaminated],
        clean_ids,
    ]
    assert (
        ids_by_stage[3] == ids_by_stage[4]
        and len(ids_by_stage[3]) == len(clean_ids)
        and ids_by_stage[3].count(0) == 3
    )
    assert docs.columns == [*original.columns, "shard", "slot"]
    assert docs.filter(
        F.col("text").contains("Subscribe") | (F.col("n_chars") != F.length("text"))
    ).isEmpty()
    assert_same_rows(corpus_pipeline.run(spark, data_dir), docs)
