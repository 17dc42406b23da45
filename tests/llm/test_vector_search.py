"""Tests comparing vantage-point tree search with brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_rows, make_df, shared_tables_path
from throngmeter.llm.vector_search import build_index, run_nearest_vectors, search_index
from throngmeter.schemas import DOUBLE, LONG, schema


def vectors(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, schema(vec_id=LONG, embedding=ArrayType(DOUBLE)))
    )


def nearest(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def recall(result_df, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(
        expected_pairs & {(row.query_id, row.vec_id) for row in result_df.collect()}
    ) / len(expected_pairs)


def test_job_recall_is_at_least_90_percent(spark):
    data_dir = shared_tables_path("sf0.1")
    rows = run_corpus_sql(data_dir, "SELECT vec_id, embedding FROM embeddings")
    queries = [row for row in rows if row[0] % 20 == 0]
    assert (
        recall(run_nearest_vectors(spark, data_dir), nearest(queries, rows, 20)) >= 0.9
    )


def test_large_norm_outlier_does_not_reduce_recall(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(2000, 64))
    points[1] *= 10
    rows = list(enumerate(points.tolist()))
    vectors(spark, rows).select("vec_id", "embedding").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert (
        recall(run_nearest_vectors(spark, str(tmp_path)), nearest(rows[::20], rows, 20))
        == 1
    )


def test_factor_one_is_exact_and_larger_factors_prune_more(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 6)) * rng.lognormal(sigma=0.5, size=(900, 1))
    points[600:] = points[0]
    rows = list(enumerate(rng.permutation(points).tolist()))
    index_df = build_index(vectors(spark, rows), shard_values=2000, leaf_size=8)
    queries_df = vectors(spark, rows[::10])
    expected = list(nearest(rows[::10], rows, 7))
    assert index_df.count() == 3
    assert_rows(
        search_index(index_df, queries_df, 7, factor=1, block_values=200), expected
    )
    moderate_df = search_index(index_df, queries_df, 7, factor=1.25)
    aggressive_df = search_index(index_df, queries_df, 7, factor=100)
    assert recall(aggressive_df, expected) < 0.9 <= recall(moderate_df, expected)


def test_ignores_invalid_and_duplicate_vectors(large_spark):
    valid = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-2.0]), (4, [0.5, 1.0, 9.0])]
    invalid = [
        (5, None),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (10, []),
    ]
    vectors_df = vectors(
        large_spark, [*valid, *valid[:2], *invalid, (None, [1.0, 1.0])]
    )
    assert_rows(
        search_index(build_index(vectors_df, shard_values=4), vectors_df),
        nearest(valid, valid, 20),
    )


def test_match_own_id_allows_self_matches(spark):
    vectors_df = vectors(spark, [(1, [3.0])])
    assert search_index(build_index(vectors_df), vectors_df).isEmpty()
    assert_rows(
        search_index(build_index(vectors_df), vectors_df, match_own_id=True),
        [(1, 1, 1, 9.0)],
    )


def test_handles_empty_inputs_and_rejects_invalid_factor(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).isEmpty()
    assert search_index(build_index(single_row_df), empty_df).isEmpty()
    with pytest.raises(ValueError, match="factor"):
        search_index(empty_df, single_row_df, factor=0.5)
