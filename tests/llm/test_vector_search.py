import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from driftwatch.llm import queries, queries_sql, vector_search
from driftwatch.llm.vector_search import exact_top_k, segment_sizes, segment_statistics
from tests.compare import assert_same_rows, rows_of
from tests.llm.statements import run_sql
from tests.sites import make_dataframe

COLUMNS = ("query_id", "rank", "vec_id", "score")


@pytest.mark.parametrize("width", [1, 7, 64])
def test_every_segment_size_gives_an_upper_bound_on_inner_product(width):
    vectors = np.random.default_rng(width).normal(size=(50, width))
    for size in segment_sizes(width):
        statistics = segment_statistics(vectors, size)
        assert (statistics @ statistics.T >= vectors @ vectors.T - 1e-9).all()


def test_pruning_skips_most_exact_distances_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(50, 16)).repeat(4, axis=1)
    vectors = centroids[rng.integers(50, size=5000)] + rng.normal(
        scale=0.1, size=(5000, 64)
    )
    table = pa.table({"vec_id": range(5000), "embedding": list(vectors)})
    original_cost_fn = vector_search._costs
    computed_costs = []

    def record_costs(*args):
        computed_costs.extend(costs := original_cost_fn(*args))
        return costs

    monkeypatch.setattr(vector_search, "_costs", record_costs)
    blocks = vector_search._VectorBlock(table[:20], 64), vector_search._VectorBlock(
        table, 64
    )
    vector_search._search_top_k(*blocks, 5, "squared_distance")
    assert len(computed_costs) < 0.1 * 20 * 5000


@pytest.mark.parametrize("metric", vector_search.METRICS)
def test_top_k_matches_brute_force_with_many_blocks_and_ties(spark, metric):
    vectors = np.random.default_rng(2).integers(-3, 4, size=(1500, 6))
    vectors[::3] = vectors[0]
    df = make_dataframe(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<long>"
    )
    expected = []
    for query_id in range(0, 1500, 2):
        products = vectors @ vectors[query_id]
        sq_dists = np.square(vectors - vectors[query_id]).sum(axis=1)
        scores, costs = (
            (products, -products) if metric == "inner_product" else (sq_dists, sq_dists)
        )
        top_k = [
            vec_id
            for vec_id in np.argsort(costs, kind="stable")[:5]
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    result_df = exact_top_k(
        df.filter("vec_id % 2 = 0"), df, 4, metric, block_components=3500
    )
    assert rows_of(result_df, *COLUMNS) == expected


def test_invalid_vectors_are_ignored_and_duplicate_rows_count_once(spark):
    rows = [
        *[(1, [1.0, 2.0])] * 2,
        (2, [3.0]),
        (2, [-9.0, 0.0]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = make_dataframe(spark, rows, "vec_id long, embedding array<float>").withColumn(
        "cost", F.lit("x")
    )
    result_df = exact_top_k(df.filter("vec_id != 2 AND vec_id != 3"), df, 5)
    assert rows_of(result_df, *COLUMNS) == [(1, 1, 2, 3), (1, 2, 3, 0)]
    assert exact_top_k(df, df.limit(0), 5).isEmpty()
    assert exact_top_k(df.limit(0), df.limit(0), 5).isEmpty()


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1])]
    df = make_dataframe(spark, rows, "vec_id long, embedding array<long>")
    result_df = exact_top_k(df.filter("vec_id = 0"), df, 1)
    assert rows_of(result_df, *COLUMNS) == [(0, 1, 2, 2**60 + 1)]


def test_job_matches_reference_sql(spark, examples):
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, examples)
    assert_same_rows(queries.nearest_embeddings(spark, examples), expected)
