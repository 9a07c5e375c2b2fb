"""Tests for the generic operators against brute-force results, including code paths used only for very large inputs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.operators import bloom, graphs, ordering
from matchlake.operators.neighbours import nearest_neighbours
from matchlake.operators.relational import distinct_values, get_latest_records
from matchlake.operators.term_search import DictionaryMatcher, WatchListMatcher
from matchlake.sources.inline import create_inline_table
from tests.support import (
    assert_same_rows,
    dense_pagerank,
    nearest_distances,
    to_sorted_tuples,
)


def test_get_latest_records_treats_null_version_as_oldest(spark):
    df = create_inline_table(
        spark,
        [(1, None, "a"), (1, 2, None), (1, 1, "c"), (None, None, "d")],
        "k int, v int, x string",
    )
    assert_same_rows(
        get_latest_records(df, ["k"], ["v"]), [(1, 2, None), (None, None, "d")]
    )


def test_distinct_values_raises_above_cardinality_limit(spark):
    with pytest.raises(ValueError, match="more than 3"):
        distinct_values(spark.range(4), "id", 3)


@pytest.mark.parametrize(
    ("method", "filter_cells"),
    [
        (WatchListMatcher, 0),
        (DictionaryMatcher, bloom.MAX_CELLS),
        (DictionaryMatcher, 1),
    ],
)
def test_all_matchers_find_the_same_terms(spark, monkeypatch, method, filter_cells):
    monkeypatch.setattr(bloom, "MAX_CELLS", filter_cells)
    rng = random.Random(1)
    terms = ["", " ", "a", "é😀", "a.b", None, "ab", "ab"] + [
        "".join(rng.choices("ab é", k=length)) for length in range(3, 24)
    ]
    texts = ["", None, "a.b", "axb é😀"] + [
        "".join(rng.choices([*"ab é", *terms[8:]], k=12)) for _ in range(40)
    ]
    matcher = method(
        create_inline_table(spark, ([term] for term in terms), "term string")
    )
    matches_df = matcher.matches(
        create_inline_table(spark, enumerate(texts), "nth int, text string"),
        F.col("text"),
    )
    expected = [
        (i, term)
        for i, text in enumerate(texts)
        for term in set(terms)
        if None not in (text, term) and term in text
    ]
    assert_same_rows(matches_df.select("nth", "term"), expected)


def test_large_dictionary_yields_few_false_positive_candidates(spark):
    def format_name(first, last):
        return F.format_string("name%03d of the family%04d", first, last)

    id_col = F.col("id")
    matcher = DictionaryMatcher(
        spark.range(460_000).select(format_name(id_col % 1000, F.floor(id_col / 1000)))
    )
    texts_df = spark.range(5000).select(
        F.concat(
            F.lit("about "), format_name(id_col % 1000, F.floor(id_col / 5))
        ).alias("text")
    )
    assert matcher.matches(texts_df, F.col("text")).count() == 2300
    assert (
        matcher.with_candidates(texts_df, F.col("text"), "found")
        .agg(F.sum(F.size("found")))
        .first()[0]
        < 2310
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: one hot key with half the rows, a large null group and many small groups."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, str(i % 50), str(i % 50)]),
            rng.choice([None, 1, 2, 3]),
            i,
        )
        for i in range(3000)
    ]
    return create_inline_table(spark, rows, "team string, day int, id int")


def group_in_order(df):
    groups = defaultdict(list)
    for team, day, row_id in to_sorted_tuples(df):
        groups[team].append((day, row_id))
    return groups


def test_only_large_groups_are_split_into_balanced_chunks(lopsided):
    chunk_plan = ordering.plan_chunks(lopsided, ["team"], ["day", "id"], piece_rows=200)
    chunk_sizes = to_sorted_tuples(
        chunk_plan.assign(lopsided).groupBy("team", ordering.CHUNK_COLUMN).count()
    )
    assert {team for team, chunk, _ in chunk_sizes if chunk} == {"hot", None}
    assert max(size for *_, size in chunk_sizes) < 400


@pytest.mark.parametrize("piece_rows", [None, 200, 3])
def test_row_numbers_are_unaffected_by_chunking(lopsided, piece_rows):
    expected = [
        (team, *row, i)
        for team, rows in group_in_order(lopsided).items()
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        ordering.with_row_number(lopsided, ["team"], ["day", "id"], "nth", piece_rows),
        expected,
    )


@pytest.mark.parametrize("piece_rows", [None, 200, 3])
def test_lead_columns_span_chunk_boundaries(lopsided, piece_rows):
    chunk_plan = ordering.plan_chunks(lopsided, ["team"], ["day", "id"], piece_rows)
    expected = [
        (team, *row, next_row[1])
        for team, rows in group_in_order(lopsided).items()
        for row, next_row in zip(rows, rows[1:])
    ]
    assert_same_rows(ordering.with_lead_columns(lopsided, chunk_plan, ["id"]), expected)


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(3).sample(range(-500, 500), 300)
    chains = [nodes[:250], nodes[250:290], sorted(nodes[290:])]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (900, 900),
        (901, None),
    ]
    components_df = graphs.connected_components(
        create_inline_table(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )


def test_task_local_and_join_based_pagerank_agree(spark):
    rng = random.Random(4)
    networks = {
        "large": Counter(
            (rng.choice("abcdef"), rng.choice("cdefgh")) for _ in range(60)
        ),
        "small": Counter([("a", "b"), ("b", "a"), ("b", "z")]),
    }
    edges = [
        (group, *pair, weight)
        for group, weights in networks.items()
        for pair, weight in weights.items()
    ]
    edges_df = create_inline_table(
        spark, edges, "group string, source string, target string, weight bigint"
    )
    expected = [
        (group, *node_rank)
        for group, weights in networks.items()
        for node_rank in dense_pagerank(weights, 0.6).items()
    ]
    assert_same_rows(graphs.pagerank_by_group(edges_df, 0.6), expected)
    assert_same_rows(
        graphs.pagerank_by_group(edges_df, 0.6, max_task_edges=5), expected
    )


def compute_neighbours(spark, points, **options):
    points_df = create_inline_table(
        spark,
        enumerate([*enumerate(point)] for point in points),
        "key int, point map<int, double>",
    )
    return to_sorted_tuples(nearest_neighbours(points_df, 5, **options))


@pytest.mark.parametrize("n_points", [0, 1, 3, 40])
def test_neighbours_are_exact_within_one_block(spark, n_points):
    points = np.random.default_rng(5).random((n_points, 3))
    distances = [distance for *_, distance in compute_neighbours(spark, points)]
    assert distances == pytest.approx(nearest_distances(points, 5).ravel())


def test_approximate_neighbours_are_within_tolerance_across_blocks(spark):
    random_points = np.random.default_rng(6).dirichlet(
        [8, 6, 4, 2, 1, 1, 0.5, 0.5], 2000
    )
    points = np.vstack([random_points, np.repeat(random_points[:1], 1000, axis=0)])
    neighbours = compute_neighbours(spark, points, block_size=128)
    assert [(key, rank) for key, rank, *_ in neighbours] == [
        (key, rank) for key in range(3000) for rank in range(1, 6)
    ]
    assert len(
        {(key, neighbour) for key, _, neighbour, _ in neighbours if key != neighbour}
    ) == len(neighbours)
    distances = np.array([distance for *_, distance in neighbours])
    assert distances == pytest.approx(
        [
            np.linalg.norm(points[key] - points[neighbour])
            for key, _, neighbour, _ in neighbours
        ]
    )
    assert (distances <= nearest_distances(points, 5).ravel() * 1.1 + 0.001)[
        :10_000
    ].mean() > 0.95
