"""Tests comparing inner product search and graph-based nearest neighbour search with brute-force results."""

import numpy as np
import pytest

from spyhop.llm import queries
from spyhop.llm.graph_search import search_neighbours
from spyhop.llm.inner_product import (
    compute_upper_bound_vectors,
    quantize,
    find_top_inner_products,
)
from spyhop.llm.neighbour_graph import build_neighbour_index
from tests.llm.support import run_reference_sql
from tests.support.rows import assert_same_rows, collect_values

EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (2, [1.0, 0.0]),
    (2, [1.0, 0.0]),
    (3, [4.0]),
    (4, [1.0, -4.0]),
    (5, [0.0, 0.0]),
    (6, None),
    (7, [1.0, None]),
    (8, [float("nan"), 1.0]),
    (9, [float("-inf"), 1.0]),
    (None, [1.0, 1.0]),
]


def table(spark, rows):
    """Build a DataFrame of vectors with extra columns that collide with the searches' internal column names."""
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    )
    return vectors_df.selectExpr(
        "*", "'x' AS id", "'x' AS score", "'x' AS node", "'x' AS block"
    )


def collect_hits(result_df):
    return sorted(collect_values(result_df, "query_id", "rank", "vec_id", "score"))


def test_inner_products_match_reference_sql_on_sample_corpus(spark, corpus_dir):
    assert_same_rows(
        queries.best_inner_products(spark, corpus_dir),
        run_reference_sql("best_inner_products", corpus_dir),
    )


@pytest.mark.parametrize("kind", ["long", "double"])
def test_inner_products_match_brute_force_across_blocks_with_ties_and_varying_norms(
    spark, kind
):
    rng = np.random.default_rng(1)
    vectors = np.rint(
        rng.normal(size=(3000, 12)) * rng.lognormal(size=(3000, 1)) * np.arange(12) / 3
    )
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist())).selectExpr(
        "vec_id", f"cast(embedding AS array<{kind}>)"
    )
    expected = []
    for query_id in range(0, 3000, 5):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:8]
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert (
        collect_hits(find_top_inner_products(df.filter("vec_id % 5 = 0"), df, k=7))
        == expected
    )


def test_upper_bound_vectors_are_low_dimensional_and_bound_inner_products():
    vectors = np.random.default_rng(2).normal(size=(300, 32)) * 0.7 ** np.arange(32)
    left, right = compute_upper_bound_vectors(vectors[:50], vectors)
    assert left.shape[1] < 10 and (left @ right.T >= vectors[:50] @ vectors.T).all()


def test_inner_product_search_handles_edge_case_vectors(spark):
    df = table(spark, [*EDGE_CASE_VECTORS, (10, [1e30, 0.0]), (11, [-0.001]), (12, [])])
    df = df.withColumn("embedding", quantize("embedding", 2))
    hits = collect_hits(find_top_inner_products(df.filter("vec_id IN (1, 6, 8)"), df))
    assert [hit[2:] for hit in hits] == [
        (3, 16),
        (2, 4),
        (4, 4),
        (5, 0),
        (12, 0),
        (11, -2),
    ]
    assert (
        collect_hits(find_top_inner_products(df, df.limit(0)))
        == collect_hits(find_top_inner_products(df.limit(0), df))
        == []
    )


def test_graph_search_has_high_recall_for_indexed_and_unseen_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(3100, 16))
        + 8 * rng.normal(size=(12, 16))[rng.integers(12, size=3100)]
    )
    vectors[:3000:3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()))
    query_ids = range(2900, 3100)

    index = build_neighbour_index(df.filter("vec_id < 3000"), degree=16)
    hits = collect_hits(search_neighbours(index, df.filter("vec_id >= 2900"), beam=40))

    assert index.members.count() == 3000
    assert [hit[:2] for hit in hits] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    ground_truth = set()
    for query_id in query_ids:
        ranked_ids = np.argsort(
            np.linalg.norm(vectors[:3000] - vectors[query_id], axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:10]
        }
    assert sum(
        (query_id, vec_id) in ground_truth for query_id, _, vec_id, _ in hits
    ) >= 0.95 * len(ground_truth)
    assert [hit[3] for hit in hits] == pytest.approx(
        [np.linalg.norm(vectors[q] - vectors[v]) for q, _, v, _ in hits]
    )


def test_graph_search_handles_edge_case_vectors(spark):
    df = table(spark, [*EDGE_CASE_VECTORS, (12, [])])
    hits = collect_hits(
        search_neighbours(
            build_neighbour_index(df), df.filter("vec_id IN (2, 3, 5, 6, 8)")
        )
    )
    assert hits == [
        (2, 1, 1, 0),
        (2, 2, 3, 3),
        (2, 3, 4, 4),
        (3, 1, 1, 3),
        (3, 2, 2, 3),
        (3, 3, 4, 5),
    ]


@pytest.mark.parametrize("size", [0, 1])
def test_graph_search_returns_no_hits_without_candidates(spark, size):
    df = table(spark, EDGE_CASE_VECTORS[:1])
    assert (
        collect_hits(search_neighbours(build_neighbour_index(df.limit(size)), df)) == []
    )
